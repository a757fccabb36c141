"""Column selection, renaming and casting."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def select_columns(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    span: tuple[str, str] | None = None,
) -> DataFrame:
    """Select columns by list, inclusive range or exclusion. Unknown names raise ``ValueError``."""
    unknown = [
        name for name in (*(keep or ()), *drop, *(span or ())) if name not in df.columns
    ]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    names = list(df.columns if keep is None else keep)
    if span is not None:
        names = names[names.index(span[0]) : names.index(span[1]) + 1]
    return df.select(*(name for name in names if name not in drop))


def normalize_names(raw_names: Iterable[str]) -> list[str]:
    """Lowercase names and replace whitespace with underscores. Collisions raise ``ValueError``."""
    names = [re.sub(r"\s+", "_", raw_name.strip().lower()) for raw_name in raw_names]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"column names clash once normalized: {duplicates}")
    return names


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Normalize all column names, e.g. ``Start Ts`` to ``start_ts``."""
    return df.toDF(*normalize_names(df.columns))


def cast_decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for output. Call only after all monetary arithmetic."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
