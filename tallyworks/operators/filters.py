"""Row filtering and sampling."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.categories import indicator, is_in
from tallyworks.functions.core import all_of
from tallyworks.functions.temporal import from_epoch_ms
from tallyworks.timerange import TimeRange

Bounds = Mapping[str, tuple[float | None, float | None]]


def within_bounds(bounds: Bounds) -> Column:
    """Check that each column is non-null and in its inclusive ``(low, high)``. None is unbounded."""
    conditions = []
    for name, (low, high) in bounds.items():
        conditions.append(F.col(name).isNotNull())
        if low is not None:
            conditions.append(F.col(name) >= low)
        if high is not None:
            conditions.append(F.col(name) <= high)
    return all_of(conditions)


def filter_ranges(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Trim outliers with fixed bounds per column."""
    return df.filter(within_bounds(bounds))


def filter_in(
    df: DataFrame, allowed_values: Mapping[str, Collection[Any]]
) -> DataFrame:
    """Keep rows with an allowed value in each listed column. An empty collection matches nothing."""
    return df.filter(
        all_of(is_in(name, values) for name, values in allowed_values.items())
    )


def drop_all_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows in which every listed column is non-null and equal to 0."""
    return df.filter(~all_of(indicator(name, 0) for name in columns))


def filter_regex(
    df: DataFrame, text_col: str, pattern: str, match: str | None = None
) -> DataFrame:
    """Keep rows matching ``pattern``. ``match`` names an output column for capture group 1."""
    matched = df.filter(F.col(text_col).rlike(pattern))
    return (
        matched
        if match is None
        else matched.withColumn(match, F.regexp_extract(text_col, pattern, 1))
    )


def filter_time_range(
    df: DataFrame, epoch_ms_col: str, time_range: TimeRange, output_col: str
) -> DataFrame:
    """Keep rows in ``time_range`` and add their whole-second UTC timestamp as ``output_col``."""
    return df.filter(time_range.holds_epoch_ms(epoch_ms_col)).withColumn(
        output_col, from_epoch_ms(epoch_ms_col)
    )


def sample_rows(df: DataFrame, n: int, key_col: str, seed: int) -> DataFrame:
    """Sample ``n`` keys without replacement and return one row per key.

    The sampled keys depend only on the seed and key values, not on duplicates, row order or
    partitioning. Only the key column is shuffled to sample; a broadcast semi-join fetches the rows.
    """
    keys = df.select(key_col).filter(F.col(key_col).isNotNull()).distinct()
    sampled_keys = keys.orderBy(F.xxhash64(F.lit(seed), key_col), key_col).limit(n)
    return (
        df.join(F.broadcast(sampled_keys), key_col, "left_semi")
        .dropDuplicates([key_col])
        .select(*df.columns)
    )
