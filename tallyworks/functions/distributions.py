"""Tail probabilities for test statistics.

Spark SQL has no error function or incomplete beta function, but it ships Commons Math, and
``reflect`` calls that without leaving the JVM. These are meant for aggregated rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.core import ColumnOrName, all_not_null, as_column

SPECIAL_FUNCTIONS_PACKAGE = "org.apache.commons.math3.special"

# Above this many degrees of freedom, the normal approximation is more accurate than evaluating
# the incomplete beta function in double precision.
NORMAL_APPROX_MIN_DOF = 1e9


def normal_cdf(z: ColumnOrName) -> Column:
    """Evaluate the standard normal cumulative distribution function at ``z``."""
    return _call_special_function("Erf", "erfc", -as_column(z) / math.sqrt(2)) / 2


def normal_two_sided_p_value(z: ColumnOrName) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return normal_cdf(-F.abs(z)) * 2


def student_t_two_sided_p_value(t: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the two-sided p-value of a Student's t-statistic with ``dof`` degrees of freedom."""
    t = as_column(t)
    dof = as_column(dof).cast("double")
    beta_x = F.try_divide(dof, dof + t * t)
    exact_p = _call_special_function(
        "Beta", "regularizedBeta", beta_x, dof / 2, F.lit(0.5)
    )
    return F.when(dof > NORMAL_APPROX_MIN_DOF, normal_two_sided_p_value(t)).otherwise(
        exact_p
    )


def _call_special_function(class_name: str, method: str, *arguments: Column) -> Column:
    value = F.reflect(
        F.lit(f"{SPECIAL_FUNCTIONS_PACKAGE}.{class_name}"), F.lit(method), *arguments
    )
    return F.when(all_not_null(arguments), value.cast("double"))
