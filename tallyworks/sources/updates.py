"""Incremental updates to versioned tables that rewrite only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.temporal import to_calendar_date
from tallyworks.operators.joins import equi_join
from tallyworks.sources.stored import VersionedTable
from tallyworks.timerange import TimeRange


def get_daily_table(spark: SparkSession, path: str, time_col: str) -> VersionedTable:
    """Return a versioned table partitioned by the date of ``time_col``."""
    return VersionedTable(spark, path, partition=to_calendar_date(time_col))


def overwrite_time_range(
    table: VersionedTable, df: DataFrame, time_col: str, time_range: TimeRange
) -> None:
    """Overwrite a daily table with ``df`` within ``time_range``, leaving other rows unchanged."""
    days = time_range.days()
    retained_df = table.read(days, if_absent=df.schema).filter(
        ~time_range.holds(time_col)
    )
    table.replace(retained_df.unionByName(df.filter(time_range.holds(time_col))), days)


def upsert_rows(
    table: VersionedTable,
    updates_df: DataFrame,
    keys: Sequence[str],
    partitions: Collection[str] | None = None,
) -> None:
    """Upsert ``updates_df``, replacing existing rows with the same keys.

    The keys must identify a row and determine its partition. If the caller passes the affected
    ``partitions``, ``updates_df`` is computed only once.
    """
    partitions = table.partitions_of(updates_df) if partitions is None else partitions
    existing_df = table.read(partitions, if_absent=updates_df.schema)
    # The union rejects mismatched columns and preserves the table's column order.
    row_struct = F.struct(*existing_df.unionByName(updates_df).columns)
    old_df = existing_df.select(*keys, row_struct.alias("_old"))
    new_df = updates_df.select(*keys, row_struct.alias("_new"))
    joined_df = equi_join(old_df, new_df, keys, "full", null_safe=True)
    table.replace(
        joined_df.select(F.coalesce("_new", "_old").alias("_row")).select("_row.*"),
        partitions,
    )


@dataclass(frozen=True)
class IncrementalAggregate:
    """A keyed aggregate stored as one partial aggregate per batch.

    ``combine`` must give the same result for partial aggregates as for their input rows. A batch's
    cost then depends only on its own keys, not on the table size, and the parts are merged on read.
    """

    parts: VersionedTable
    combine: Callable[[DataFrame], DataFrame]

    @classmethod
    def of_totals(
        cls, parts: VersionedTable, keys: Sequence[str]
    ) -> IncrementalAggregate:
        """Create an aggregate that groups by ``keys`` and sums all other columns."""

        def sum_by_key(df: DataFrame) -> DataFrame:
            measures = [(name, dtype) for name, dtype in df.dtypes if name not in keys]
            sums = [F.sum(name).cast(dtype).alias(name) for name, dtype in measures]
            return df.groupBy(*keys).agg(*sums)

        return cls(parts, sum_by_key)

    def add(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Aggregate and append a batch, unless ``batch_id`` is already committed."""
        self.parts.append(self.combine(df), batch_id)

    def read(self) -> DataFrame:
        """Merge the partial aggregates into one row per key."""
        return self.combine(self.parts.read())

    def compact(self) -> None:
        """Compact the partial aggregates to speed up later reads without changing the result."""
        self.parts.replace(self.read())
