"""Shared streaming helpers for reading landing files, deduplicating and running micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.session import SHUFFLE_PARTITIONS_SETTING, is_local_mode
from tallyworks.sources.folders import Folder
from tallyworks.sources.stored import VersionedTable

BATCH_BYTES_SETTING = "spark.tallyworks.batchBytes"
DEFAULT_BATCH_BYTES = 256 * 1024**3

# By default, Spark ignores a file that is moved in over a week after it was written.
UNLIMITED_FILE_AGE = "36500d"

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# State grows with users and orders, so keep it on disk in RocksDB and upload only the changelog.
# No-data micro-batches are disabled because they would emit nothing in update mode.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# On a local disk, the default file manager starts several processes for every file it renames.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


def read_landing_stream(
    spark: SparkSession, landing_dir: str, schema: str
) -> DataFrame:
    """Stream the Parquet files that arrive in ``landing_dir`` or its subfolders.

    A backlog is processed in batches of ``spark.tallyworks.batchBytes``, oldest files first.
    """
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .option(
            "maxBytesPerTrigger",
            spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)),
        )
        .option("maxFileAge", UNLIMITED_FILE_AGE)
        .parquet(landing_dir)
    )


def flag_new_keys(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each batch's distinct ``keys``, with ``is_new`` set if no earlier batch had them.

    Streaming ``dropDuplicates`` shuffles every duplicate of a row to one task, whereas an
    aggregation combines them before the shuffle. The state stores the timestamp of each key's first
    batch. Spark logs batch timestamps, so a replayed batch produces the same result.
    """
    timestamped_df = stream_df.withColumn("batch_time", F.current_timestamp())
    return timestamped_df.groupBy(*keys).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )


def catch_up(
    stream_df: DataFrame,
    table: VersionedTable,
    write_batch: Callable[[DataFrame, int], None],
    preaggregate: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Process all data that has arrived since the last run, then stop.

    ``write_batch`` receives each batch of updated rows, after ``preaggregate``, and its ID. The last
    batch is replayed after a crash, so the write must be idempotent: either upsert by key or commit
    the batch ID with the data. The checkpoint is stored under the path of ``table`` to keep the two
    together. Data folders that this run wrote to the table and then superseded are deleted at the end.
    """

    def process_batch(df: DataFrame, batch_id: int) -> None:
        batch_df = preaggregate(df).persist()
        try:
            # Force full evaluation, since Spark commits state only if the whole batch is computed.
            batch_df.write.format("noop").mode("append").save()
            write_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    checkpoint_dir = f"{table.path}/_progress"
    with _apply_default_settings(
        table.spark, _get_stream_settings(table.spark, checkpoint_dir)
    ):
        query = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .foreachBatch(process_batch)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
    table.discard_own_superseded()


def _get_stream_settings(spark: SparkSession, checkpoint_dir: str) -> dict[str, str]:
    settings = dict(STREAM_SETTINGS)
    if Folder(spark, checkpoint_dir).is_local():
        settings |= LOCAL_DISK_SETTINGS
    if is_local_mode(spark):
        # Each shuffle partition has its own state store, and AQE never coalesces those.
        settings[SHUFFLE_PARTITIONS_SETTING] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that aren't already configured on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
