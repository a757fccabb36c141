"""Two-sided significance tests.

Samples are aggregated to sufficient statistics on the executors, and tail probabilities are
computed on the aggregated rows. Each test returns ``p_value`` and ``reject``, which are null when
undefined.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.core import ColumnOrName, all_not_null
from tallyworks.functions.distributions import (
    normal_cdf,
    normal_two_sided_p_value,
    student_t_two_sided_p_value,
)
from tallyworks.functions.numeric import or_zero, ratio
from tallyworks.operators.aggregates import sample_variance
from tallyworks.operators.ordered import with_prefix_sum
from tallyworks.operators.reshape import aggregate_cases

ALPHA = 0.05

# P-values below this threshold add no information and are reported as 0.
MIN_P_VALUE = 1e-12


def t_test(
    df: DataFrame,
    value: str,
    comparisons: Mapping[str, tuple[Column, Column]],
    by: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Run Student's pooled-variance t-test on ``mean_a - mean_b`` for all comparisons in one scan.

    Each ``comparison`` is a pair of conditions that select its samples. Nulls are ignored.
    """
    cases = {name: {} for name in comparisons}
    for name, conditions in comparisons.items():
        for side, condition in zip("ab", conditions, strict=True):
            sample = F.when(condition, F.col(value).cast("double"))
            cases[name] |= {
                f"n_{side}": F.count(sample),
                f"mean_{side}": F.avg(sample),
                f"squares_{side}": or_zero(sample_variance(sample))
                * (F.count(sample) - 1),
            }
    moments = aggregate_cases(df, "comparison", cases, by)

    degrees_of_freedom = F.col("n_a") + F.col("n_b") - 2
    pooled_variance = ratio(F.col("squares_a") + F.col("squares_b"), degrees_of_freedom)
    t = ratio(
        F.col("mean_a") - F.col("mean_b"),
        F.sqrt(pooled_variance * _reciprocal_sum("n_a", "n_b")),
    )
    test_stats = moments.select(
        *by, "comparison", "n_a", "n_b", "mean_a", "mean_b", t.alias("t")
    )
    return _with_significance(
        test_stats, student_t_two_sided_p_value("t", degrees_of_freedom), alpha
    )


def proportion_z_test(
    counts: DataFrame, successes: str, trials: str, alpha: float = ALPHA
) -> DataFrame:
    """Add a pooled two-proportion z-test (sample a minus sample b) to each row of counts.

    Reads ``<successes>_a``, ``<trials>_a`` and the corresponding ``_b`` columns. No
    multiple-testing correction is applied; lower ``alpha`` if one is needed.
    """
    successes_a = F.col(f"{successes}_a")
    successes_b = F.col(f"{successes}_b")
    n_a = F.col(f"{trials}_a")
    n_b = F.col(f"{trials}_b")
    pooled_rate = ratio(successes_a + successes_b, n_a + n_b)
    std_error = F.sqrt(pooled_rate * (1 - pooled_rate) * _reciprocal_sum(n_a, n_b))
    test_stats = counts.withColumn(
        "z", ratio(ratio(successes_a, n_a) - ratio(successes_b, n_b), std_error)
    )
    return _with_significance(test_stats, normal_two_sided_p_value("z"), alpha)


def mann_whitney_u_test(
    df: DataFrame,
    group: str,
    value: str,
    sides: tuple[Any, Any],
    weight: str | None = None,
    by: Sequence[str] = (),
    alpha: float = ALPHA,
    two_sided: bool = True,
) -> DataFrame:
    """Run a Mann-Whitney U test using the normal approximation with tie and continuity corrections.

    ``weight`` is an optional frequency weight column. ``u_a`` counts the pairs in which sample a
    is larger, with ties counted as 0.5. It is computed from a prefix sum over distinct values to
    avoid a cross join. If ``two_sided`` is false, the p-value is one-sided in the observed
    direction.
    """
    row_weight = F.lit(1) if weight is None else F.col(weight)
    weight_sums = [
        F.sum(F.when(F.col(group) == label, row_weight).otherwise(0)).alias(side)
        for side, label in zip(("_a", "_b"), sides, strict=True)
    ]
    observations = df.filter(
        F.col(group).isin(*sides) & all_not_null([value]) & (row_weight > 0)
    )
    ranked = with_prefix_sum(
        observations.groupBy(*by, value).agg(*weight_sums), by, [value], ["_b"]
    )

    # Cast to double because cubed counts overflow a bigint at about two million ties.
    a = F.col("_a").cast("double")
    b = F.col("_b").cast("double")
    rank_stats = ranked.groupBy(*by).agg(
        or_zero(F.sum("_a")).alias("n_a"),
        or_zero(F.sum("_b")).alias("n_b"),
        ratio(F.sum(a * F.col(value)), F.sum(a)).alias("mean_a"),
        ratio(F.sum(b * F.col(value)), F.sum(b)).alias("mean_b"),
        or_zero(F.sum(a * (F.col("_b_before") + b / 2))).alias("u_a"),
        F.sum(F.pow(a + b, 3) - (a + b)).alias("_ties"),
        F.count("*").alias("_values"),
    )

    n = (F.col("n_a") + F.col("n_b")).cast("double")
    n_pairs = F.col("n_a").cast("double") * F.col("n_b")
    variance = n_pairs / 12 * (n + 1 - ratio("_ties", n * (n - 1)))
    u_deviation = F.greatest(F.abs(F.col("u_a") - n_pairs / 2) - 0.5, F.lit(0.0))
    test_stats = rank_stats.withColumn(
        "z", F.when(F.col("_values") > 1, ratio(u_deviation, F.sqrt(variance)))
    )
    p_value = normal_two_sided_p_value("z") if two_sided else normal_cdf(-F.col("z"))
    return _with_significance(test_stats.drop("_ties", "_values"), p_value, alpha)


def compute_fitted_normal_cdf(
    df: DataFrame, by: Sequence[str], value: str, limit: Column
) -> DataFrame:
    """Fit a normal distribution per group and return its CDF at ``limit`` as ``probability``."""
    moments = df.groupBy(*by).agg(
        F.count(value).alias("n"),
        F.avg(value).alias("mean_value"),
        F.sqrt(sample_variance(value)).alias("std_value"),
    )
    z = ratio(F.col("limit") - F.col("mean_value"), "std_value")
    return moments.withColumn("limit", limit).withColumn("probability", normal_cdf(z))


def _reciprocal_sum(n_a: ColumnOrName, n_b: ColumnOrName) -> Column:
    return ratio(F.lit(1), n_a) + ratio(F.lit(1), n_b)


def _with_significance(
    test_stats: DataFrame, p_value: Column, alpha: float
) -> DataFrame:
    raw_p = F.col("p_value")
    return test_stats.withColumn("p_value", p_value).withColumns(
        {
            "p_value": F.when(raw_p < MIN_P_VALUE, 0.0).otherwise(raw_p),
            "reject": raw_p < alpha,
        }
    )
