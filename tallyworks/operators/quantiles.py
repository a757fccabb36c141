"""Exact quantiles and summary statistics for groups of any size.

Spark's ``percentile`` keeps all of a group's distinct values in one task's memory. This module
instead counts each distinct value, then derives ranks from a distributed prefix sum of the counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.core import (
    ColumnOrName,
    as_column,
    alias_columns,
    has_multiple_values,
)
from tallyworks.functions.numeric import EDGE_TOLERANCE, or_zero, ratio
from tallyworks.operators.joins import LookupTable
from tallyworks.operators.ordered import with_prefix_sum
from tallyworks.operators.reshape import melt
from tallyworks.sources.tables import inline_table

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5


def compute_quantiles(
    df: DataFrame,
    value: ColumnOrName,
    levels: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the count ``n``, sum ``total`` and quantiles of each group with non-null values.

    The quantile at level ``p`` is linearly interpolated at sorted position ``p * (n - 1)``.
    """
    return (
        _compute_cumulative_frequencies(df, value, by)
        .groupBy(*by)
        .agg(
            or_zero(F.sum("_n")).alias("n"),
            F.sum("_mass").alias("total"),
            *_quantile_columns(levels),
        )
    )


def compute_approx_quantiles(
    df: DataFrame,
    value: str,
    percentiles: Sequence[int],
    by: Sequence[str],
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute the count ``n`` and approximate quantile for each group and percentile ``pct``.

    The rank error is at most about ``n / accuracy``. Runs in one pass, shuffling only a small
    sketch per task and group.
    """
    levels = [percentile / 100 for percentile in percentiles]
    summaries = df.groupBy(*by).agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, levels, accuracy).alias(value),
    )
    with_percentiles = summaries.withColumn("pct", F.lit(list(percentiles)))
    return with_percentiles.select(*by, "n", F.inline(F.arrays_zip("pct", value)))


def summarize(
    df: DataFrame,
    value: ColumnOrName,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and quartiles per group with non-null values.

    ``weight`` names an optional column of frequency weights, which must be positive integers.
    """
    deviation = F.col("_value") - F.col("_mass_overall") / F.col("_n_overall")
    sum_squares = F.when(
        has_multiple_values("_value"), F.sum(F.col("_n") * deviation * deviation)
    ).otherwise(0.0)
    return (
        _compute_cumulative_frequencies(df, value, by, weight)
        .groupBy(*by)
        .agg(
            or_zero(F.sum("_n")).alias("n"),
            ratio(F.sum("_mass"), F.sum("_n")).alias("mean_value"),
            F.sqrt(ratio(sum_squares, F.sum("_n") - 1)).alias("std_value"),
            F.min("_value").alias("min_value"),
            *_quantile_columns(QUARTILES),
            F.max("_value").alias("max_value"),
        )
    )


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`summarize` to each column's non-null values.

    Without ``by``, columns with no non-null values are also included in the result.
    """
    values = melt(df, _as_doubles(columns), "column_name", "_value", keep=by)
    summary = summarize(values, "_value", [*by, "column_name"])
    if by:
        return summary
    columns_df = inline_table(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return columns_df.join(F.broadcast(summary), "column_name", "left").fillna({"n": 0})


def compute_box_stats(
    df: DataFrame, value: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Compute box plot statistics: ``n``, quartiles, whiskers and the number of ``outliers``.

    The whiskers are the most extreme values within 1.5 interquartile ranges (IQR) of the box.
    """
    frequencies = _compute_cumulative_frequencies(df, value, by)
    quartiles = frequencies.groupBy(*by).agg(
        F.struct(*_quantile_columns(QUARTILES)).alias("_box")
    )
    values = frequencies.select(*by, "_value", "_n")
    if by:
        values = LookupTable(quartiles).join_onto(values, by, null_safe=True)
    else:
        values = values.withColumn("_box", quartiles.scalar())

    q1, q3 = F.col("q1"), F.col("q3")
    fence_offset = (q3 - q1) * IQR_MULTIPLIER + EDGE_TOLERANCE
    is_inlier = F.col("_value").between(q1 - fence_offset, q3 + fence_offset)
    return (
        values.select("*", "_box.*")
        .groupBy(*by, *QUARTILES)
        .agg(
            F.sum("_n").alias("n"),
            F.min(F.when(is_inlier, F.col("_value"))).alias("low_whisker"),
            F.max(F.when(is_inlier, F.col("_value"))).alias("high_whisker"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("_n"))).alias("outliers"),
        )
        .select(*by, "n", *QUARTILES, "low_whisker", "high_whisker", "outliers")
    )


def _as_doubles(columns: Sequence[str]) -> dict[str, Column]:
    return {name: F.col(name).cast("double") for name in columns}


def _compute_cumulative_frequencies(
    df: DataFrame, value: ColumnOrName, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return each distinct ``_value`` with its count ``_n``, sum ``_mass`` and prefix sums."""
    counts = (
        df.withColumn("_value", as_column(value).cast("double"))
        .filter(F.col("_value").isNotNull())
        .groupBy(*by, "_value")
        .agg((F.sum(weight) if weight else F.count("*")).alias("_n"))
        .withColumn("_mass", F.col("_value") * F.col("_n"))
    )
    return with_prefix_sum(counts, by, ["_value"], ["_n", "_mass"])


def _quantile_columns(levels: Mapping[str, float]) -> list[Column]:
    return alias_columns({name: _quantile(level) for name, level in levels.items()})


def _quantile(level: float) -> Column:
    if not 0 <= level <= 1:
        raise ValueError(f"a quantile level lies between 0 and 1, not at {level}")
    position = (F.col("_n_overall") - 1) * float(level)
    lower = F.max(F.when(F.col("_n_before") <= F.floor(position), F.col("_value")))
    upper = F.max(F.when(F.col("_n_before") <= F.ceil(position), F.col("_value")))
    return lower + (upper - lower) * F.max(position - F.floor(position))
