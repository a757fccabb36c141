"""Reshaping between wide and long formats, so that multiple aggregations can share one scan."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.core import (
    ColumnOrName,
    all_not_null,
    as_column,
    alias_columns,
)
from tallyworks.functions.numeric import floor_divide
from tallyworks.session import get_shuffle_partitions

Cases = Mapping[Any, Mapping[str, ColumnOrName]]

COPIES_PER_CHUNK = 100_000


def explode_cases(label: str, cases: Cases) -> Column:
    """Build a generator column emitting one row per case: its key in ``label``, then its fields."""
    return F.inline(_build_case_array(label, cases))


def aggregate_cases(
    df: DataFrame, label: str, cases: Cases, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one row per group and case. Without ``by``, empty input still yields rows."""
    aggregated = df.groupBy(*by).agg(_build_case_array(label, cases).alias("_cases"))
    return aggregated.select(*by, F.inline("_cases"))


def melt(
    df: DataFrame,
    values: Mapping[str, ColumnOrName] | Iterable[str],
    label: str,
    value_name: str,
    keep: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Unpivot columns or named expressions into rows, storing each name in ``label``."""
    expressions = (
        values if isinstance(values, Mapping) else {name: name for name in values}
    )
    cases = {name: {value_name: expression} for name, expression in expressions.items()}
    return df.select(*keep, explode_cases(label, cases))


def explode_groups(
    df: DataFrame, label: str, groups: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per matching group condition, with the group name in ``label``."""
    group_names = F.array(
        *(F.when(condition, name) for name, condition in groups.items())
    )
    return df.withColumn(label, F.explode(group_names)).filter(F.col(label).isNotNull())


def pivot_table(
    df: DataFrame,
    index: Sequence[str],
    column: str,
    aliases: Mapping[Any, str],
    value: ColumnOrName,
    agg_fn: Callable[[Column], Column] = F.avg,
) -> DataFrame:
    """Pivot from long to wide. ``aliases`` maps values of ``column`` to output column names.

    Explicit pivot values keep the schema fixed and avoid a scan to discover them. Rows with a
    null in any index column are dropped.
    """
    agg_exprs = {
        alias: agg_fn(F.when(F.col(column) == pivot_value, as_column(value)))
        for pivot_value, alias in aliases.items()
    }
    return df.filter(all_not_null(index)).groupBy(*index).agg(*alias_columns(agg_exprs))


def crosstab(
    df: DataFrame, row: str, column: str, aliases: Mapping[Any, str]
) -> DataFrame:
    """Count rows by non-null ``row`` and each ``column`` value in ``aliases``, plus a ``total``."""
    counts = {
        alias: F.count_if(F.col(column) == value) for value, alias in aliases.items()
    }
    return (
        df.filter(all_not_null([row]))
        .groupBy(row)
        .agg(*alias_columns(counts), F.count("*").alias("total"))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_distinct(dfs: Iterable[DataFrame]) -> DataFrame:
    """Like :func:`union_all`, but with duplicate rows removed."""
    return union_all(dfs).distinct()


def union_labelled(dfs: Mapping[Any, DataFrame], label: str) -> DataFrame:
    """Union DataFrames, adding each one's key as a leading ``label`` column."""
    return union_all(df.select(F.lit(key).alias(label), "*") for key, df in dfs.items())


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, distributing large counts across tasks in chunks."""
    last_chunk = floor_divide(F.col(count_col) - 1, COPIES_PER_CHUNK)
    chunks = df.filter(F.col(count_col) > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), last_chunk))
    )
    size = F.least(
        F.col(count_col) - F.col("_chunk") * COPIES_PER_CHUNK, F.lit(COPIES_PER_CHUNK)
    )
    # An explicit partition count stops AQE from coalescing chunks that look small before exploding.
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks.columns
    )
    return repartitioned.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), size))
    ).drop(count_col, "_chunk", "_copy")


def _build_case_array(label: str, cases: Cases) -> Column:
    return F.array(
        *(
            F.struct(F.lit(key).alias(label), *alias_columns(fields))
            for key, fields in cases.items()
        )
    )
