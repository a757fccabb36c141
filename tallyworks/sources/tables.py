"""Parquet source tables and inline lookup tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.sources import schemas


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from literal rows.

    Passing the rows through Arrow embeds them in the query plan, so Spark knows their size and
    needs no Python worker to read them.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
