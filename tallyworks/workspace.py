"""Helpers for materializing intermediate results and running Spark actions concurrently."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyworks.session import is_local_mode
from tallyworks.sources.folders import resolve_hadoop_path

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A temporary folder stands in only when the setting is absent and Spark runs on one machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyworks-"))
    return sc.getCheckpointDir()


def make_run_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder for intermediate files and delete it on exit."""
    scratch_dir = make_run_path(spark, "scratch")
    path, file_system = resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    try:
        yield scratch_dir
    finally:
        file_system.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, so it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def materialize_table(df: DataFrame, parent: str | None = None) -> DataFrame:
    """Materialize ``df`` as a new Parquet table under ``parent`` or the shared folder.

    Unlike a checkpoint, the table is compressed, gives Spark size statistics, and supports
    column pruning on later reads.
    """
    spark = df.sparkSession
    path = f"{parent or shared_folder(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on the items concurrently, so short Spark jobs don't leave executors idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
