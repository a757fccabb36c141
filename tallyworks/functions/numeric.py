"""Arithmetic expressions that are safe from division by zero and independent of partitioning."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.core import ColumnOrName, as_column

MONEY_TYPE = "decimal(24,2)"
PLAIN_DECIMAL_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"

# Values within this tolerance of a bin edge or outlier bound are treated as equal to it.
EDGE_TOLERANCE = 1e-9


def to_money(amount: ColumnOrName) -> Column:
    """Cast an amount to a two-place decimal so that sums are exact and order-independent."""
    return as_column(amount).cast(MONEY_TYPE)


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the divisor is zero."""
    return F.try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def lift(test: ColumnOrName, control: ColumnOrName) -> Column:
    """Return the relative lift of ``test`` over ``control``, or null if ``control`` is 0."""
    return ratio(test, control) - 1


def row_sum(columns: Iterable[ColumnOrName]) -> Column:
    """Sum across columns, treating nulls as 0."""
    return reduce(operator.add, map(or_zero, columns))


def floor_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division by a positive divisor, rounding toward negative infinity."""
    dividend = as_column(dividend)
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def round_half_even(value: ColumnOrName, decimals: int = 0) -> Column:
    """Round like NumPy: scale the double and take the nearest integer, with ties to even."""
    scale = float(10**decimals)
    return F.rint(as_column(value) * scale) / scale


def divide_half_even(
    dividend: ColumnOrName, divisor: ColumnOrName, decimals: int
) -> Column:
    """Divide exactly and round half to even at ``decimals`` places; null unless ``divisor`` > 0.

    ``dividend`` is an integer or a decimal with at most ``decimals`` places, and ``divisor`` is a
    count. Floating-point division could round a tie such as 2.01 / 2 in either direction.
    """
    count = F.when(as_column(divisor) > 0, as_column(divisor))
    scaled = (as_column(dividend) * 10**decimals).cast("decimal(37,0)")
    quotient = floor_divide(scaled, count)
    twice_remainder = F.pmod(scaled, count) * 2
    rounds_up = (twice_remainder > count) | (
        (twice_remainder == count) & (quotient % 2 != 0)
    )
    return (quotient + rounds_up.cast("int")) / float(10**decimals)


def parse_plain_decimal(text: ColumnOrName) -> Column:
    """Parse text like ``7`` or `` 7.5 `` as a double; null for anything else, such as ``tbd``."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(PLAIN_DECIMAL_PATTERN), trimmed.try_cast("double"))


def truncate_to_long(value: ColumnOrName) -> Column:
    """Truncate a number to a long, returning null outside the signed 64-bit range."""
    value = as_column(value)
    # The cast clamps the double 2**63 to the maximum bigint (2**63 - 1) instead of rejecting it.
    overflows = F.typeof(value).isin("double", "float") & (value >= 2.0**63)
    return F.when(~overflows, value.try_cast("bigint"))


def format_percent(fraction: ColumnOrName, decimals: int = 1) -> Column:
    """Format a fraction as a percentage: 0.081 becomes ``8.1%``."""
    percent = round_half_even(as_column(fraction) * 100, decimals)
    return F.when(percent.isNotNull(), F.format_string(f"%.{decimals}f%%", percent))
