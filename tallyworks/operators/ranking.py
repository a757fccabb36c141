"""Sorting, top-k and min/max queries. Ties are broken by ascending label for determinism."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.core import ColumnOrName, all_not_null, any_of, alias_columns
from tallyworks.operators.reshape import melt, explode_groups


def build_sort_order(by: Mapping[str, bool]) -> list[Column]:
    """Build sort keys from ``{column: ascending}``, with nulls last in both directions."""
    return [
        F.asc_nulls_last(name) if ascending else F.desc_nulls_last(name)
        for name, ascending in by.items()
    ]


def build_descending_order(measure: str, label: str) -> list[Column]:
    """Build the top-k sort order: ``measure`` descending, then ``label`` ascending."""
    return build_sort_order({measure: False, label: True})


def get_top_k(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows of each group, with the row number in ``place``.

    Spark applies the limit before the shuffle, so each task emits at most ``k`` rows per group.
    """
    if not by:
        df = df.orderBy(*order_by).limit(k)
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    other_cols = [name for name in df.columns if name not in by]
    return (
        df.withColumn("place", rank)
        .filter(F.col("place") <= k)
        .select(*by, "place", *other_cols)
    )


def get_top_k_by_frequency(
    df: DataFrame, by: Sequence[str], item: str, k: int, count_col: str
) -> DataFrame:
    """Return the ``k`` most frequent non-null items per group, with counts in ``count_col``."""
    counts = (
        df.filter(all_not_null([*by, item]))
        .groupBy(*by, item)
        .agg(F.count("*").alias(count_col))
    )
    return get_top_k(counts, build_descending_order(count_col, item), k, by)


def get_top_k_per_measure(
    df: DataFrame,
    item: str,
    measures: Mapping[str, Column],
    k: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` non-null items for each ``measure``, with its value in ``total``."""
    totals = (
        df.filter(all_not_null([item])).groupBy(*by, item).agg(*alias_columns(measures))
    )
    unpivoted = melt(totals, list(measures), "measure", "total", keep=[*by, item])
    return get_top_k(
        unpivoted, build_descending_order("total", item), k, ["measure", *by]
    )


def get_min_max_rows(df: DataFrame, column: str) -> DataFrame:
    """Return all rows tied at the maximum or minimum, with ``max`` or ``min`` in ``extreme``."""
    max_value, min_value = df.agg(F.max(column), F.min(column)).first()
    groups = {"max": F.col(column) == max_value, "min": F.col(column) == min_value}
    min_max_rows = df.filter(any_of(groups.values()))
    return explode_groups(min_max_rows, "extreme", groups).select(
        "extreme", *df.columns
    )
