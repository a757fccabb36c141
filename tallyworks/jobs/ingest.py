"""Shared staging step for jobs that build several outputs from the same text files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tallyworks.workspace import map_concurrently, scratch_folder


@contextmanager
def parsed_once(*exports: DataFrame) -> Iterator[list[DataFrame]]:
    """Stage text exports as Parquet for the duration of the ``with`` block.

    The text is parsed once rather than for each output, all outputs see the same rows, and each
    reads only the columns it needs.
    """
    spark = exports[0].sparkSession
    with scratch_folder(spark) as scratch_dir:

        def stage_export(index: int) -> DataFrame:
            exports[index].write.parquet(f"{scratch_dir}/{index}")
            return spark.read.schema(exports[index].schema).parquet(
                f"{scratch_dir}/{index}"
            )

        yield map_concurrently(spark, stage_export, range(len(exports)))
