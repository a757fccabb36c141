"""Per-minute feed rollups, updated incrementally from the event stream.

Each batch is pre-aggregated and stored in daily partitions, and the affected minutes are recomputed
from those rows. Every batch has a few late events for old minutes, so those minutes are only
recorded, and a repair step recomputes them together. Neither step rereads the landing files.

Spark's watermark is not used, as a single future-dated event would advance it permanently. Lateness
is measured against an event-time percentile of the previous batch, and affects only when a minute
is recomputed.
"""

from __future__ import annotations

import operator
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.functions.temporal import from_epoch
from tallyworks.operators.joins import broadcast_if_small
from tallyworks.operators.rollups import (
    ALLOWED_LATENESS,
    ENGAGEMENT,
    VISITS,
    MinuteRollup,
)
from tallyworks.sources import schemas
from tallyworks.sources.feed_store import FeedStore
from tallyworks.sources.stored import VersionedTable
from tallyworks.sources.updates import get_daily_table, upsert_rows
from tallyworks.streaming.runner import catch_up, read_landing_stream
from tallyworks.workspace import map_concurrently

# A batch's event-time progress is this percentile of the minutes in its pre-aggregated rows.
FRONT_SHARE = 0.75


class RollupStream:
    """Maintain one rollup table from the events that arrive in ``landing_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        rollup: MinuteRollup,
        landing_dir: str,
        store_dir: str,
        delay: timedelta = ALLOWED_LATENESS,
    ) -> None:
        self._spark, self._rollup = spark, rollup
        self._landing_dir = landing_dir
        self._delay = delay
        self.table = FeedStore(spark, store_dir).table(rollup)
        self.late_minutes = VersionedTable(spark, f"{self.table.path}/late_minutes")
        self._condensed = get_daily_table(spark, f"{self.table.path}/condensed", "dt")

    def catch_up(self) -> None:
        """Aggregate new events for open minutes and record the closed minutes with late events."""
        events = read_landing_stream(
            self._spark, self._landing_dir, schemas.FEED_LOG_SCHEMA
        )
        catch_up(events, self.table, self._apply, self._rollup.condense)

    def repair(self) -> None:
        """Recompute the minutes that received late events."""
        self._recount(
            self.late_minutes.read(if_absent=StructType.fromDDL("dt timestamp_ntz"))
        )
        self.late_minutes.clear()

    def _apply(self, preaggregated_df: DataFrame, batch_id: int) -> None:
        batch_df = preaggregated_df.withColumn("dt", from_epoch("minute", "minute"))
        (progress_minute,) = batch_df.agg(
            F.percentile_approx("minute", FRONT_SHARE)
        ).first()
        is_open = self._is_open(progress_minute)
        writes = [
            partial(
                self.late_minutes.append,
                batch_df.filter(~is_open).select("dt").distinct(),
            ),
            partial(self._condensed.append, batch_df, batch_id, progress_minute),
        ]
        map_concurrently(self._spark, operator.call, writes)
        self._recount(batch_df.filter(is_open), is_open)
        if not self.table.version().number:
            # Create a readable table even if the first batch has nothing to aggregate.
            self.table.replace(self._rollup.finish(batch_df.limit(0)))

    def _is_open(self, progress_minute: int | None) -> Column:
        """Return a predicate for minutes within the allowed lateness of the last batch's progress.

        If this batch's own progress is before that cutoff, one of the two batches is an outlier,
        so every minute is treated as open.
        """
        last_progress_minute = self._condensed.version().mark
        if last_progress_minute is None or progress_minute is None:
            return F.lit(True)
        cutoff = last_progress_minute - self._delay // timedelta(minutes=1)
        return F.col("minute") >= cutoff if progress_minute >= cutoff else F.lit(True)

    def _recount(self, minutes_df: DataFrame, prefilter: Column | None = None) -> None:
        """Recompute and upsert totals for the minutes in ``dt``, which must all pass ``prefilter``."""
        if days := self._condensed.partitions_of(minutes_df):
            preaggregated_df = self._condensed.read(days)
            preaggregated_df = (
                preaggregated_df
                if prefilter is None
                else preaggregated_df.filter(prefilter)
            )
            affected_minutes = broadcast_if_small(minutes_df.select("dt").distinct())
            totals = self._rollup.finish(
                preaggregated_df.join(affected_minutes, "dt", "left_semi")
            )
            upsert_rows(self.table, totals, self._rollup.keys, days)


def update_rollups(spark: SparkSession, landing_dir: str, store_dir: str) -> None:
    """Update both minute rollups with all available events, including late ones."""
    for rollup in (VISITS, ENGAGEMENT):
        stream = RollupStream(spark, rollup, landing_dir, store_dir)
        stream.catch_up()
        stream.repair()
