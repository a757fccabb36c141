"""Read and write CSV files with a header row, enforcing an explicit schema on read."""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tallyworks.operators.columns import normalize_names

# Spark can't distinguish an empty field from a quoted empty string without a null sentinel.
# U+FFFF is a Unicode noncharacter, so it should not appear in real data.
NULL_MARKER = "\uffff"

LINE_BREAKS_SETTING = "spark.tallyworks.csvLineBreaks"
LINE_BREAK_CHOICES = {"detect": None, "true": True, "false": False}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    *,
    drop_index: bool = False,
    by_position: bool = False,
    separator: str = ",",
    line_breaks: bool | None = None,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, using ``schema``.

    Headers are normalized to snake_case, so ``Start Ts`` maps to ``start_ts``. Duplicate or missing
    headers raise an error, and columns not in the schema are dropped. Empty fields and NaNs become
    null. A value that can't be cast to its type fails the job instead of becoming null.

    :param drop_index: treat the first column as a row index and drop it.
    :param by_position: match columns to the schema by position, ignoring header names.
    :param line_breaks: whether quoted fields span lines. If so, each file is read by one task;
        otherwise Spark splits large files. Defaults to ``spark.tallyworks.csvLineBreaks``, which
        in turn defaults to auto-detection with a quick parallel scan.
    """
    target_schema = StructType.fromDDL(schema)
    header = _read_header(spark, path, separator)
    n_index_cols = 1 if drop_index else 0

    names = (
        target_schema.names if by_position else normalize_names(header[n_index_cols:])
    )
    if len(names) != len(header) - n_index_cols:
        raise ValueError(
            f"{path} has {len(header) - n_index_cols} columns, expected {len(names)}"
        )
    missing = [name for name in target_schema.names if name not in names]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}")

    raw_schema = StructType(
        [StructField(raw_name, StringType()) for raw_name in header]
    )
    raw_df = spark.read.options(
        header=True,
        enforceSchema=False,
        sep=separator,
        escape='"',
        multiLine=_has_line_breaks(spark, path) if line_breaks is None else line_breaks,
        nullValue=NULL_MARKER,
        mode="FAILFAST",
    ).csv(path, schema=raw_schema)
    return raw_df.toDF(*["_index"] * n_index_cols, *names).select(
        *map(_cast_field, target_schema)
    )


def write_csv(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write CSV files to a new directory so that :func:`read_csv` reads them back losslessly."""
    df.write.options(
        header=True,
        sep=separator,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    ).csv(path)


def _cast_field(field: StructField) -> Column:
    text = value = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return text
    if isinstance(field.dataType, IntegralType):
        # pandas exports integer columns containing nulls as floats (7.0, 8.0, ...).
        value = F.when(text.endswith(".0"), F.left(text, F.length(text) - 2)).otherwise(
            text
        )
    error_message = F.concat(
        F.lit(f"{field.name} is no valid {field.dataType.simpleString()}: "), text
    )
    value = F.coalesce(value.try_cast(field.dataType), F.raise_error(error_message))
    if isinstance(field.dataType, DoubleType):
        value = F.nanvl(value, F.lit(None))
    return F.when(text != "", value).alias(field.name)


def _has_line_breaks(spark: SparkSession, path: str) -> bool:
    setting = spark.conf.get(LINE_BREAKS_SETTING, "detect")
    if setting not in LINE_BREAK_CHOICES:
        raise ValueError(
            f"{LINE_BREAKS_SETTING} must be one of {list(LINE_BREAK_CHOICES)}"
        )
    if (configured := LINE_BREAK_CHOICES[setting]) is not None:
        return configured
    line = F.col("value")
    n_quotes = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    # Without multiLine, a row of tabs and empty fields would be skipped as blank.
    is_blank = (line < "!") & line.rlike(r"^[\x00-\x20]+\z")
    flagged_lines = spark.read.text(path).where(
        (line.contains('"') & (n_quotes % 2 == 1)) | is_blank
    )
    return flagged_lines.count() > 0


def _read_header(spark: SparkSession, path: str, separator: str) -> list[str]:
    line = spark.read.text(path).first()
    if line is None:
        raise ValueError(f"{path} has no header line")
    raw_names = next(csv.reader([line.value], delimiter=separator))
    return [raw_name or NULL_MARKER for raw_name in raw_names]
