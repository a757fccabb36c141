"""Scheduled loads and dashboard queries for the content feed. Times are ISO strings in UTC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.temporal import is_valid_epoch_ms
from tallyworks.operators.dashboards import FeedFilter
from tallyworks.operators.rollups import ENGAGEMENT, VISITS, late_minutes, with_lateness
from tallyworks.sources import schemas
from tallyworks.sources.feed_store import FeedStore
from tallyworks.sources.stored import VersionedTable
from tallyworks.timerange import TimeRange
from tallyworks.workspace import materialize


def refresh_rollups(
    spark: SparkSession, log_parquet: str, store_dir: str, start: str, end: str
) -> None:
    """Recompute both stored per-minute rollups from start to end."""
    time_range = TimeRange.parse(start, end)
    FeedStore(spark, store_dir).refresh(_read_log(spark, log_parquet), time_range)


def extract_range(
    spark: SparkSession, log_parquet: str, store_dir: str, start: str, end: str
) -> None:
    """Append the raw events from start to end to the stored extracts."""
    time_range = TimeRange.parse(start, end)
    FeedStore(spark, store_dir).append_extract(
        _read_log(spark, log_parquet), time_range
    )


def backfill_late_events(
    spark: SparkSession, log_parquet: str, store_dir: str
) -> DataFrame:
    """Backfill both rollups for minutes with late-arriving events, and return the changed visits.

    The job checkpoints the last processed event and checks only later arrivals on the next run.
    """
    log = _read_log(spark, log_parquet)
    store = FeedStore(spark, store_dir)
    checkpoint_table = VersionedTable(spark, f"{store_dir}/backfill_progress")
    valid_events = log.filter(is_valid_epoch_ms("ts")).select("event_id", "ts")
    checkpoint = checkpoint_table.read(if_absent=valid_events.schema)
    last_id, max_ts = checkpoint.first() or (None, None)
    new_events = (
        valid_events
        if last_id is None
        else valid_events.filter(F.col("event_id") > last_id)
    )

    affected_minutes = materialize(
        late_minutes(with_lateness(new_events, earlier_peak=max_ts))
    )
    store.reload_minutes(ENGAGEMENT, log, affected_minutes)
    changes = store.reload_minutes(VISITS, log, affected_minutes)
    checkpoint_table.replace(
        checkpoint.union(new_events).groupBy().max().toDF(*valid_events.columns)
    )
    return changes


def dashboard_choices(spark: SparkSession, store_dir: str) -> DataFrame:
    """List the feed dashboard's filter options: topics, age segments and minutes."""
    return FeedStore(spark, store_dir).choices()


def dashboard_panels(
    spark: SparkSession,
    store_dir: str,
    topics: Sequence[str] | None = None,
    ages: Sequence[str] | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Build the feed dashboard panels from the stored rollups, filtered by topic, age and time.

    Defaults to all topics, all ages and the full stored time range.
    """
    feed_filter = FeedFilter(topics, ages, TimeRange.parse_optional(start, end))
    return FeedStore(spark, store_dir).panels(feed_filter)


def _read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.FEED_LOG_SCHEMA).parquet(path)
