"""Data quality reports. Each scans its table once, regardless of the number of columns or rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyworks.functions.core import all_not_null, any_of, alias_columns
from tallyworks.functions.numeric import (
    or_zero,
    parse_plain_decimal,
    ratio,
    truncate_to_long,
)
from tallyworks.functions.temporal import to_calendar_date
from tallyworks.operators.reshape import aggregate_cases, explode_cases, melt
from tallyworks.sources.tables import inline_table


class DataQualityError(ValueError):
    """Raised when data violates a constraint that a job relies on."""


def assert_no_violations(violations: DataFrame, message: str) -> None:
    """Raise :class:`DataQualityError` with an example row if ``violations`` is not empty."""
    example = violations.first()
    if example is not None:
        raise DataQualityError(f"{message}, for example {example.asDict()}")


def null_profile(df: DataFrame) -> DataFrame:
    """Report each column's data type, non-null count, null count and null rate."""
    n_rows = F.count("*")
    cases = {
        name: {
            "data_type": F.lit(data_type),
            "non_null": F.count(name),
            "n_null": n_rows - F.count(name),
        }
        for name, data_type in df.dtypes
    }
    return aggregate_cases(df, "column_name", cases).withColumn(
        "null_share", ratio("n_null", F.col("non_null") + F.col("n_null"))
    )


def profile_zeros(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Report the row count, zero count and zero rate for each group and numeric column."""
    cases = {
        name: {"n_rows": F.count("*"), "n_zero": F.count_if(F.col(name) == 0)}
        for name in columns
    }
    counts = aggregate_cases(df, "column_name", cases, by)
    return counts.withColumn("zero_share", ratio("n_zero", "n_rows"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Report each column's type, null count, exact distinct count and, if numeric, zero count."""
    types = {field.name: field.dataType for field in df.schema}
    # Use one value column per data type, so that values are compared without casting to string.
    slots = {
        f"_slot_{i}": data_type
        for i, data_type in enumerate(dict.fromkeys(types.values()))
    }
    typed_nulls = {
        slot: F.lit(None).cast(data_type) for slot, data_type in slots.items()
    }
    cases = {
        name: {
            slot: name if slots[slot] == types[name] else typed_nulls[slot]
            for slot in slots
        }
        for name in types
    }
    counts = (
        df.select(explode_cases("column_name", cases))
        .groupBy("column_name", *slots)
        .count()
    )

    is_not_null = any_of(F.col(slot).isNotNull() for slot in slots)
    is_zero = any_of(
        F.col(slot) == 0 for slot in slots if isinstance(slots[slot], NumericType)
    )
    totals = counts.groupBy("column_name").agg(
        F.sum("count").alias("n_rows"),
        F.sum(F.when(is_not_null, F.col("count"))).alias("non_null"),
        F.count_if(is_not_null).alias("n_distinct"),
        F.sum(F.when(is_zero, F.col("count"))).alias("zeros"),
    )

    columns_df = inline_table(
        df.sparkSession,
        [
            (name, dtype, isinstance(types[name], NumericType))
            for name, dtype in df.dtypes
        ],
        "column_name string, data_type string, is_numeric boolean",
    )
    n_null = F.col("n_rows") - F.col("non_null")
    n_zero = F.when(F.col("is_numeric"), F.col("zeros"))
    return _join_column_stats(columns_df, totals).select(
        "column_name",
        "data_type",
        "non_null",
        n_null.alias("n_null"),
        ratio(n_null, "n_rows").alias("null_share"),
        "n_distinct",
        n_zero.alias("n_zero"),
        ratio(n_zero, "n_rows").alias("zero_share"),
    )


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report each text column's non-null count, distinct count and mode.

    ``n_modes`` values tie for the highest frequency, ``top_count``; ``top_value`` is the smallest.
    """
    values = melt(df, columns, "column_name", "value").filter(all_not_null(["value"]))
    counts = values.groupBy("column_name", "value").agg(F.count("*").alias("uses"))
    by_frequency = counts.groupBy("column_name", "uses").agg(
        F.count("*").alias("values"), F.min("value").alias("lowest")
    )
    summary = by_frequency.groupBy("column_name").agg(
        F.sum(F.col("uses") * F.col("values")).alias("n"),
        F.sum("values").alias("n_distinct"),
        F.max_by("lowest", "uses").alias("top_value"),
        F.max("uses").alias("top_count"),
        F.max_by("values", "uses").alias("n_modes"),
    )
    columns_df = inline_table(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return _join_column_stats(columns_df, summary)


def profile_time_columns(df: DataFrame, ts_exprs: Mapping[str, Column]) -> DataFrame:
    """Report each time column's value count, distinct count, earliest mode and time range.

    ``ts_exprs`` maps each column name to its parsed timestamp, which is null if parsing fails.
    """
    cases = {
        name: {"is_null": F.col(name).isNull(), "time": ts_expr.cast("timestamp_ntz")}
        for name, ts_expr in ts_exprs.items()
    }
    values = df.select(explode_cases("column_name", cases))
    counts = values.groupBy(*values.columns).agg(F.count("*").alias("uses"))
    daily = counts.groupBy(
        "column_name", "is_null", to_calendar_date("time").alias("day")
    ).agg(
        F.sum("uses").alias("n_rows"),
        F.count("time").alias("n_distinct"),
        F.min(F.struct((-F.col("uses")).alias("rank"), "time")).alias("top"),
        F.min("time").alias("first_ts"),
        F.max("time").alias("last_ts"),
    )

    n_rows = F.col("n_rows")
    is_parsed = F.col("day").isNotNull()
    mode = F.min(F.when(is_parsed, F.col("top")))
    summary = daily.groupBy("column_name").agg(
        F.sum(F.when(is_parsed, n_rows)).alias("n"),
        F.sum(F.when(F.col("is_null"), n_rows)).alias("n_null"),
        F.sum(F.when(~is_parsed & ~F.col("is_null"), n_rows)).alias("n_unreadable"),
        F.sum("n_distinct").alias("n_distinct"),
        F.count("day").alias("n_dates"),
        mode["time"].alias("top_ts"),
        (-mode["rank"]).alias("top_count"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    columns_df = inline_table(
        df.sparkSession, [(name,) for name in ts_exprs], "column_name string"
    )
    span_days = F.datediff(to_calendar_date("last_ts"), to_calendar_date("first_ts"))
    return _join_column_stats(columns_df, summary).withColumn("span_days", span_days)


def check_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count the rows that pass each rule, violate it, or are unchecked because it returns null."""
    cases = {
        name: {
            "passed": F.count_if(condition),
            "violations": F.count_if(~condition),
            "unchecked": F.count_if(condition.isNull()),
        }
        for name, condition in rules.items()
    }
    return aggregate_cases(df, "rule_name", cases)


def check_castability(
    df: DataFrame, target_types: Mapping[str, Literal["integer", "number"]]
) -> DataFrame:
    """Check whether each column can be fully cast: numeric to ``integer``, or text to ``number``.

    Nulls are counted separately from cast failures. They block only ``integer`` casts, because
    tools without nullable integer types can't represent them.
    """
    cases = {}
    for name, target_type in target_types.items():
        value = F.col(name)
        if target_type == "integer":
            converted = truncate_to_long(value)
            is_truncated = converted != value
        elif target_type == "number":
            converted = parse_plain_decimal(value)
            is_truncated = F.lit(False)
        else:
            raise ValueError(f"unknown target type {target_type!r} for {name}")
        cases[name] = {
            "target_type": F.lit(target_type),
            "n_null": F.count_if(value.isNull()),
            "n_failed": F.count(value) - F.count(converted),
            "n_converted": F.count(converted),
            "n_truncated": F.count_if(is_truncated),
        }
    passes_null_check = (F.col("target_type") != "integer") | (F.col("n_null") == 0)
    report = aggregate_cases(df, "column_name", cases)
    return report.withColumn(
        "convertible", (F.col("n_failed") == 0) & passes_null_check
    )


def repeated_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row counts in ``copies``. Nulls compare as equal."""
    return (
        df.groupBy(*columns)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )


def duplicate_report(df: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Return a one-row summary of the duplicates in ``df``.

    ``repeated`` is the output of :func:`repeated_keys`; by default, entire rows are compared.
    """
    if repeated is None:
        repeated = repeated_keys(df, df.columns)
    totals = repeated.agg(
        or_zero(F.sum(F.col("copies") - 1)).alias("repeats"),
        F.count("*").alias("repeated_keys"),
    )
    return totals.withColumn("n_rows", df.agg(F.count("*")).scalar()).select(
        "n_rows",
        (F.col("n_rows") - F.col("repeats")).alias("distinct_keys"),
        "repeats",
        ratio("repeats", "n_rows").alias("repeat_share"),
        "repeated_keys",
    )


def reconcile_counts(
    df: DataFrame, stages: Mapping[str, Column], key: str | None = None
) -> DataFrame:
    """Count remaining rows, ``removed`` rows and distinct non-null ``keys`` per cleaning stage.

    Each stage's expression gives the number of rows an input row represents after that stage.
    """
    remaining = {
        f"_left_{i}": expr.cast("bigint") for i, expr in enumerate(stages.values())
    }
    if key is None:
        counts = df.select(*alias_columns(remaining))
    else:
        counts = df.groupBy(key).agg(
            *(F.sum(expr).alias(name) for name, expr in remaining.items())
        )

    cases, prev_n_rows = {}, None
    for stage_no, (stage, name) in enumerate(zip(stages, remaining), start=1):
        n_rows = or_zero(F.sum(name))
        cases[stage_no] = {"stage": F.lit(stage), "n_rows": n_rows}
        if key is not None:
            cases[stage_no]["keys"] = F.count(F.when(F.col(name) > 0, F.col(key)))
        cases[stage_no]["removed"] = (
            n_rows if prev_n_rows is None else prev_n_rows
        ) - n_rows
        prev_n_rows = n_rows
    return aggregate_cases(counts, "stage_no", cases)


def _join_column_stats(columns_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Left-join ``stats_df`` (at most one row per column), filling missing counts with 0."""
    return columns_df.join(F.broadcast(stats_df), "column_name", "left").fillna(0)
