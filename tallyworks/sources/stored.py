"""Versioned Parquet tables with atomic writes.

Overwriting Parquet in place deletes before it writes, can't read from its own target, and leaves
a partition unchanged when it has no new rows. Instead, every write goes to a new folder and then
commits a small version file listing the table's current folders. A failed write leaves the table
unchanged, and readers keep the snapshot they opened.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from dataclasses import replace as amended
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.sources.folders import Folder, resolve_hadoop_path
from tallyworks.workspace import map_concurrently

PartitionFolders = dict[str, list[str]]

PARTITION_COLUMN = "table_partition"
UNPARTITIONED = "none"


@dataclass(frozen=True)
class TableSnapshot:
    """Table metadata after a commit: the schema, data folders by partition and last batch ID.

    ``mark`` is a writer-defined number that is committed atomically with the data.
    """

    number: int = 0
    schema: dict | None = None
    folders: PartitionFolders = field(default_factory=dict)
    batch_id: int | None = None
    mark: int | None = None


class VersionedTable:
    """A Parquet table that supports a single writer and concurrent readers.

    ``partition`` is the partitioning expression, such as the row's date. Partial reads and
    overwrites touch only the requested partitions, identified by the expression's string value.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition: Column | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self._partition = partition
        self._versions = Folder(spark, f"{path}/_versions")
        self._written: set[str] = set()

    def version(self) -> TableSnapshot:
        """Return the latest snapshot, or an empty version 0 before the first write."""
        latest_file = self._versions.last_name("*.json")
        return (
            TableSnapshot(**json.loads(self._versions.read_text(latest_file)))
            if latest_file
            else TableSnapshot()
        )

    def read(
        self,
        partitions: Collection[str] | None = None,
        if_absent: StructType | None = None,
    ) -> DataFrame:
        """Read the latest snapshot. Given an ``if_absent`` schema, a missing table is empty."""
        snapshot = self.version()
        schema = StructType.fromJson(snapshot.schema) if snapshot.schema else if_absent
        if schema is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        paths = [
            f"{self.path}/{folder}"
            for partition, folders in snapshot.folders.items()
            if partitions is None or partition in partitions
            for folder in folders
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether a micro-batch has already been committed."""
        if batch_id is None:
            return False
        last_batch_id = self.version().batch_id
        return last_batch_id is not None and batch_id <= last_batch_id

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partitions that ``df`` would be written to."""
        if self._partition is None:
            return [UNPARTITIONED]
        return [
            name for (name,) in df.select(self._partition_name()).distinct().collect()
        ]

    def append(
        self, df: DataFrame, batch_id: int | None = None, mark: int | None = None
    ) -> None:
        """Append rows without a shuffle, skipping a batch that is already committed."""
        if not self.has_batch(batch_id):
            base = self.version()
            batch_id = base.batch_id if batch_id is None else batch_id
            self._add(df, amended(base, batch_id=batch_id, mark=mark), rebalance=False)

    def replace(self, df: DataFrame, partitions: Collection[str] | None = None) -> None:
        """Atomically drop the given partitions (all by default) and append ``df``."""
        base = self.version()
        dropped = base.folders if partitions is None else partitions
        retained = {
            name: folders
            for name, folders in base.folders.items()
            if name not in dropped
        }
        self._add(df, amended(base, folders=retained), rebalance=True)

    def clear(self) -> None:
        """Truncate the table by committing an empty snapshot."""
        base = self.version()
        self._commit(amended(base, number=base.number + 1, folders={}))

    def superseded_folders(self) -> list[str]:
        """List data folders that the latest snapshot doesn't reference, for retention cleanup."""
        current_folders = self.version().folders.values()
        referenced = {
            folder.split("/")[0] for folders in current_folders for folder in folders
        }
        return [
            f"{self.path}/{name}"
            for name in Folder(self.spark, self.path).names()
            if name.startswith("data-") and name not in referenced
        ]

    def discard_own_superseded(self) -> None:
        """Delete superseded folders written by this instance, keeping those from earlier runs."""
        for folder in self._written.intersection(self.superseded_folders()):
            path, file_system = resolve_hadoop_path(self.spark, folder)
            file_system.delete(path, True)

    def _add(self, df: DataFrame, base: TableSnapshot, rebalance: bool) -> None:
        existing = base.folders
        schema = df.schema.jsonValue()
        if (
            existing
            and StructType.fromJson(base.schema).simpleString()
            != df.schema.simpleString()
        ):
            raise ValueError(
                f"{df.schema.simpleString()} is not the schema of {self.path}"
            )
        added = self._write(df, rebalance)
        folders = existing | {
            name: [*existing.get(name, []), folder] for name, folder in added.items()
        }
        self._commit(
            amended(base, number=base.number + 1, schema=schema, folders=folders)
        )

    def _commit(self, snapshot: TableSnapshot) -> None:
        self._versions.create_text(
            f"{snapshot.number:012d}.json", json.dumps(asdict(snapshot))
        )

    def _partition_name(self) -> Column:
        return F.coalesce(
            F.nullif(self._partition.cast("string"), F.lit("")), F.lit(UNPARTITIONED)
        )

    def _write(self, df: DataFrame, rebalance: bool) -> dict[str, str]:
        folder = f"data-{uuid.uuid4().hex}"
        target_path = f"{self.path}/{folder}"
        self._written.add(target_path)
        if self._partition is None:
            df.write.parquet(target_path)
            return {UNPARTITIONED: folder}
        output_df = df.withColumn(PARTITION_COLUMN, self._partition_name())
        if rebalance:
            # Rebalancing merges a small partition into one file and splits a large one across tasks.
            output_df = output_df.hint("rebalance", PARTITION_COLUMN)
        output_df.write.partitionBy(PARTITION_COLUMN).parquet(target_path)
        return {
            unquote(name.removeprefix(f"{PARTITION_COLUMN}=")): f"{folder}/{name}"
            for name in Folder(self.spark, target_path).names()
            if name.startswith(f"{PARTITION_COLUMN}=")
        }


def publish(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite the table ``name`` with ``df`` and read it back."""
    table = VersionedTable(df.sparkSession, f"{output_dir}/{name}")
    table.replace(df)
    return table.read()


def publish_all(
    spark: SparkSession,
    outputs: Mapping[str, DataFrame | Callable[[], DataFrame]],
    output_dir: str,
) -> dict[str, DataFrame]:
    """Publish independent tables concurrently and read each one back.

    An output that runs Spark jobs during planning, as exact quantiles do, can be given as a callable.
    """

    def publish_output(name: str) -> DataFrame:
        output = outputs[name]
        return publish(
            output if isinstance(output, DataFrame) else output(), output_dir, name
        )

    return dict(zip(outputs, map_concurrently(spark, publish_output, outputs)))


def read_published(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the latest snapshot of a published table."""
    return VersionedTable(spark, f"{output_dir}/{name}").read()
