"""Cumulative metrics over calendar periods.

These windows process at most one or two rows per key and period, regardless of the raw row count.
For high-cardinality ordering columns, use :mod:`tallyworks.operators.ordered`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.core import ColumnOrName, alias_columns
from tallyworks.functions.numeric import or_zero, ratio
from tallyworks.operators.reshape import union_all


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    totals: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Add running totals, including the current period, to a DataFrame aggregated by period."""
    window = Window.partitionBy(*keys).orderBy(period_col)
    return df.withColumns(
        {name: F.sum(column).over(window) for name, column in totals.items()}
    )


def aggregate_with_first_period(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    output_col: str,
    aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per key and active period, with the key's first period as ``output_col``."""
    if aggregates:
        activity = df.groupBy(*keys, period_col).agg(*alias_columns(aggregates))
    else:
        activity = df.select(*keys, period_col).distinct()
    return activity.withColumn(
        output_col, F.min(period_col).over(Window.partitionBy(*keys))
    )


def count_cumulative_distinct(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    entity_col: str,
    output_col: str,
) -> DataFrame:
    """Count distinct entities per key up to and including each period in which the key has rows."""
    activity = aggregate_with_first_period(
        df, [*keys, entity_col], period_col, "_first"
    )
    is_new = (F.col(period_col) == F.col("_first")) & F.col(entity_col).isNotNull()
    new_entity_counts = activity.groupBy(*keys, period_col).agg(
        F.count_if(is_new).alias(output_col)
    )
    return with_running_totals(
        new_entity_counts, keys, period_col, {output_col: output_col}
    )


def aggregate_as_of(
    spine: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    period_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """For each key and period in ``spine``, sum the matching facts on or before that period.

    Uses a union and a running sum to avoid a quadratic inequality join.
    """
    period_totals = facts.groupBy(*keys, period_col).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    combined = union_all([spine.withColumn("_on_spine", F.lit(True)), period_totals])
    totals = with_running_totals(
        combined, keys, period_col, {name: or_zero(name) for name in columns}
    )
    return totals.filter("_on_spine").drop("_on_spine")


def with_ratio_to_first(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    value_col: str,
    base_col: str,
    output_col: str,
) -> DataFrame:
    """Add each key's first-period value as ``base_col`` and the ratio to it as ``output_col``."""
    first_value = F.first(value_col).over(Window.partitionBy(*keys).orderBy(period_col))
    return df.withColumn(base_col, first_value).withColumn(
        output_col, ratio(value_col, base_col)
    )
