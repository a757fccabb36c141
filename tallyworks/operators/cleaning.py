"""Data cleaning: imputation, value replacement and deduplication."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyworks.functions.numeric import round_half_even
from tallyworks.operators.joins import LookupTable
from tallyworks.operators.quantiles import compute_quantiles
from tallyworks.operators.ranking import build_descending_order
from tallyworks.operators.reshape import melt


@dataclass(frozen=True, eq=False)
class ImputationRule:
    """Rule for replacing values that match ``invalid`` with a statistic of the ``valid`` rows.

    The mean is rounded to two decimals, and mode ties resolve to the lowest value. For integer
    columns, the statistic is rounded down.
    """

    statistic: Literal["median", "mean", "mode"]
    invalid: Column
    valid: Column


def impute_statistic(df: DataFrame, rules: Mapping[str, ImputationRule]) -> DataFrame:
    """Apply one imputation rule per column. All statistics are computed on the original ``df``."""
    valid_values = {
        name: F.when(rule.valid, F.col(name)) for name, rule in rules.items()
    }
    medians = _compute_medians(
        df,
        {
            name: valid_values[name]
            for name, rule in rules.items()
            if rule.statistic == "median"
        },
    )

    imputed_cols = {}
    for name, rule in rules.items():
        if rule.statistic == "median":
            statistic = medians[name]
        elif rule.statistic == "mean":
            statistic = df.agg(round_half_even(F.avg(valid_values[name]), 2)).scalar()
        elif rule.statistic == "mode":
            statistic = _compute_mode(df, valid_values[name])
        else:
            raise ValueError(f"unknown statistic {rule.statistic!r} for {name}")
        data_type = df.schema[name].dataType
        if isinstance(data_type, IntegralType):
            statistic = F.floor(statistic)
        imputed_cols[name] = F.when(rule.invalid, statistic.cast(data_type)).otherwise(
            F.col(name)
        )
    return df.withColumns(imputed_cols)


def fill_missing_where(
    df: DataFrame, column: str, condition: Column, value: Any
) -> DataFrame:
    """Fill nulls in ``column`` with ``value``, only in rows that match ``condition``."""
    return df.withColumn(column, F.coalesce(column, F.when(condition, value)))


def replace_values(
    df: DataFrame, column: str, mapping: Mapping[Any, Any] | DataFrame
) -> DataFrame:
    """Replace exact matches, such as sentinels and synonyms, leaving other values unchanged.

    A large mapping can be passed as a DataFrame of (old, new) pairs. If an old value has multiple
    replacements, the lowest is used.
    """
    if not isinstance(mapping, DataFrame):
        return df.replace(dict(mapping), subset=[column])
    lookup_df = (
        mapping.toDF(column, "_new").groupBy(column).agg(F.min("_new").alias("_new"))
    )
    joined_df = LookupTable(lookup_df).join_onto(df, [column], "left")
    return joined_df.withColumn(column, F.coalesce("_new", column)).select(*df.columns)


def lowercase_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert string columns to lowercase, including non-ASCII characters."""
    return df.withColumns({name: F.lower(name) for name in columns})


def deduplicate(df: DataFrame, row_id: str) -> DataFrame:
    """Deduplicate on all columns but ``row_id``, keeping the lowest ID and counting ``copies``."""
    dedup_keys = [name for name in df.columns if name != row_id]
    deduped_df = df.groupBy(*dedup_keys).agg(
        F.min(row_id).alias(row_id), F.count("*").alias("copies")
    )
    return deduped_df.select(*df.columns, "copies")


def _compute_medians(df: DataFrame, columns: Mapping[str, Column]) -> dict[str, Column]:
    """Return each column's median as a literal, scanning once and collecting one row per column."""
    if not columns:
        return {}
    double_cols = {name: column.cast("double") for name, column in columns.items()}
    medians_df = compute_quantiles(
        melt(df, double_cols, "name", "value"), "value", {"median": 0.5}, ["name"]
    )
    medians = dict(medians_df.select("name", "median").collect())
    return {name: F.lit(medians.get(name)).cast("double") for name in columns}


def _compute_mode(df: DataFrame, column: Column) -> Column:
    counts_df = df.filter(column.isNotNull()).groupBy(column.alias("value")).count()
    return (
        counts_df.orderBy(*build_descending_order("count", "value"))
        .limit(1)
        .select("value")
        .scalar()
    )
