"""Storage, incremental refresh and backfill for the content feed tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.core import any_of
from tallyworks.functions.temporal import (
    EPOCH,
    format_date,
    elapsed,
    round_to_minute,
    timestamp_literal,
)
from tallyworks.operators import dashboards
from tallyworks.operators.filters import filter_time_range
from tallyworks.operators.joins import LookupTable, join_left
from tallyworks.operators.reshape import union_labelled
from tallyworks.operators.rollups import (
    ENGAGEMENT,
    MINUTE_ROUNDING_MARGIN,
    VISITS,
    MinuteRollup,
)
from tallyworks.sources.stored import VersionedTable
from tallyworks.sources.updates import get_daily_table, overwrite_time_range
from tallyworks.timerange import TimeRange, coalesce_ranges
from tallyworks.workspace import map_concurrently

ROLLUPS = (VISITS, ENGAGEMENT)

# Maximum number of time ranges in a single filter on the event log.
MAX_SCAN_RANGES = 16


class FeedStore:
    """Date-partitioned minute rollups and raw extracts stored under one directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self.extracts = get_daily_table(spark, f"{path}/extracts", "event_time")

    def table(self, rollup: MinuteRollup) -> VersionedTable:
        """Return the versioned table that stores ``rollup``."""
        return get_daily_table(self._spark, f"{self._path}/{rollup.name}", "dt")

    def append_extract(self, log: DataFrame, time_range: TimeRange) -> None:
        """Append the events in ``time_range`` to the extracts table with the next ``load_no``."""
        load_no = F.lit(self.extracts.version().number + 1).alias("load_no")
        events = filter_time_range(log, "ts", time_range, "event_time")
        self.extracts.append(
            events.select(
                load_no, "event_id", "event_time", "event_name", "item_id", "user_id"
            )
        )

    def rebuild(self, log: DataFrame) -> None:
        """Recompute and overwrite both rollups from the full event log."""
        map_concurrently(
            self._spark,
            lambda rollup: self.table(rollup).replace(rollup.build(log)),
            ROLLUPS,
        )

    def refresh(self, log: DataFrame, time_range: TimeRange) -> None:
        """Recompute and overwrite ``time_range`` in both rollups. This is idempotent."""

        def refresh_rollup(rollup: MinuteRollup) -> None:
            overwrite_time_range(
                self.table(rollup),
                rollup.build_range(log, time_range),
                "dt",
                time_range,
            )

        map_concurrently(self._spark, refresh_rollup, ROLLUPS)

    def reload_minutes(
        self, rollup: MinuteRollup, log: DataFrame, minutes: DataFrame
    ) -> DataFrame:
        """Backfill the minutes listed in ``dt`` from the event log, leaving other rows unchanged.

        Returns the updated and inserted rows, with their measure before and after.
        """
        target_minutes = LookupTable(minutes.select("dt").distinct())
        # Collect times as numbers and strings, since Python datetimes can't exceed year 9999.
        epoch_ms = elapsed(timestamp_literal(EPOCH), "dt") * 1000
        margin_ms = MINUTE_ROUNDING_MARGIN // timedelta(milliseconds=1)
        bounds = F.min(epoch_ms) - margin_ms, F.max(epoch_ms) + margin_ms + 999
        daily_bounds = (
            target_minutes.rows.groupBy(format_date("dt")).agg(*bounds).collect()
        )
        days = [day for day, _, _ in daily_bounds]
        scan_ranges = coalesce_ranges(
            [(start, end) for _, start, end in daily_bounds], MAX_SCAN_RANGES
        )
        in_scan_range = any_of(
            F.col("ts").between(start, end) for start, end in scan_ranges
        )
        events = log.filter(in_scan_range).withColumn("dt", round_to_minute("ts"))
        rebuilt = rollup.build(target_minutes.join_onto(events, ["dt"], "left_semi"))

        table = self.table(rollup)
        before = table.read(days, if_absent=rebuilt.schema)
        table.replace(
            target_minutes.join_onto(before, ["dt"], "left_anti").unionByName(rebuilt),
            days,
        )
        after = target_minutes.join_onto(table.read(days), ["dt"], "left_semi")

        before_col = f"{rollup.measure}_before"
        after_col = f"{rollup.measure}_after"
        return (
            join_left({"_after": after, "_before": before}, rollup.keys)
            .filter(~F.col(before_col).eqNullSafe(F.col(after_col)))
            .select(*rollup.keys, before_col, after_col)
            .fillna({before_col: 0})
        )

    def choices(self) -> DataFrame:
        """Return the dashboard's filter options, reading only the visits rollup."""
        return dashboards.feed_choices(self.table(VISITS).read())

    def panels(
        self, feed_filter: dashboards.FeedFilter = dashboards.FeedFilter()
    ) -> DataFrame:
        """Union the three dashboard panels, reading only the selected date partitions.

        Rows aggregated over the whole time range use its start as ``dt``.
        """
        time_range = feed_filter.span
        visits, engagement = (
            self.table(rollup).read(time_range and time_range.days())
            for rollup in ROLLUPS
        )
        start = (
            timestamp_literal(time_range.start)
            if time_range
            else visits.agg(F.min("dt")).scalar()
        )
        panels = {
            "history": dashboards.compute_topic_history(visits, feed_filter).toDF(
                "label", "dt", "amount"
            ),
            "sources": dashboards.compute_source_share(visits, feed_filter).toDF(
                "label", "amount", "share"
            ),
            "depth": dashboards.compute_engagement_depth(engagement, feed_filter).toDF(
                "label", "amount", "share"
            ),
        }
        dt = F.coalesce("dt", start).alias("dt")
        return union_labelled(panels, "panel").select(
            "panel", "label", dt, "amount", "share"
        )
