"""Content feed event log analysis: rollups, funnels, reach and late-arriving events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators import funnels, rollups
from tallyworks.operators.dashboards import FeedFilter
from tallyworks.operators.reshape import union_labelled
from tallyworks.operators.rollups import ENGAGEMENT, VISITS
from tallyworks.sources.feed_store import FeedStore
from tallyworks.sources.tables import load_table
from tallyworks.sources.updates import get_daily_table
from tallyworks.timerange import TimeRange
from tallyworks.workspace import materialize, make_run_path

FUNNEL_STEPS = ("show", "click", "view")

# Default time range for the queries: the evening peak of 24 September 2019.
PEAK_HOUR = TimeRange.parse("2019-09-24 18:00", "2019-09-24 19:00")
PEAK_FILTER = FeedFilter(
    ("gardening", "recipes", "рукоделие"), ("18-25", "26-30"), PEAK_HOUR
)
PEAK_LOAD_RANGES = (
    TimeRange.parse("2019-09-24 18:00", "2019-09-24 18:30"),
    TimeRange.parse("2019-09-24 18:30", "2019-09-24 19:00"),
)

# Scheduled refreshes overlap, and the last one is rerun to pick up any further late events.
PEAK_REFRESH_RANGES = (
    TimeRange.parse("2019-09-24 18:00", "2019-09-24 18:40"),
    TimeRange.parse("2019-09-24 18:20", "2019-09-24 19:00"),
    TimeRange.parse("2019-09-24 18:20", "2019-09-24 19:00"),
)


def visits_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by minute, item topic, source topic and age segment."""
    return VISITS.build(_load_feed_log(spark, data_dir))


def engagement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users by minute, item topic, event and age segment."""
    return ENGAGEMENT.build(_load_feed_log(spark, data_dir))


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users at each funnel step: show, click and view."""
    return funnels.product_funnel(
        _load_feed_log(spark, data_dir), "user_id", "event_name", FUNNEL_STEPS
    )


def funnel_z_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run z-tests comparing age segments on the proportion of users reaching each funnel step."""
    events = _load_feed_log(spark, data_dir)
    return funnels.run_segment_funnel_z_tests(
        events, "user_id", "age_segment", "event_name", FUNNEL_STEPS
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late event counts and maximum delay per minute, for sizing the refresh lookback."""
    return rollups.late_minutes(rollups.with_lateness(_load_feed_log(spark, data_dir)))


def reach_approx(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write daily distinct-user sketches per topic and event, then estimate reach from them."""
    table = get_daily_table(
        spark, f"{store_dir or make_run_path(spark, 'feed')}/reach", "day"
    )
    table.replace(rollups.build_daily_reach_sketches(_load_feed_log(spark, data_dir)))
    return rollups.reach(table.read())


def range_append(
    spark: SparkSession,
    data_dir: str,
    loads: Sequence[TimeRange] = PEAK_LOAD_RANGES,
    store_dir: str | None = None,
) -> DataFrame:
    """Append each time range of the log to the extracts table in order, and return the table."""
    store = FeedStore(spark, store_dir or make_run_path(spark, "feed"))
    for time_range in loads:
        store.append_extract(_load_feed_log(spark, data_dir), time_range)
    return store.extracts.read()


def refresh_rollups(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[TimeRange] = PEAK_REFRESH_RANGES,
    store_dir: str | None = None,
) -> DataFrame:
    """Refresh both stored rollups over possibly overlapping time ranges and return their union."""
    store = FeedStore(spark, store_dir or make_run_path(spark, "feed"))
    for time_range in runs:
        store.refresh(_load_feed_log(spark, data_dir), time_range)
    tables = {
        rollup.name: store.table(rollup)
        .read()
        .withColumnsRenamed({detail_col: "detail", rollup.measure: "total"})
        for rollup, detail_col in ((VISITS, "source_topic"), (ENGAGEMENT, "event_name"))
    }
    return union_labelled(tables, "rollup_name").select(
        "rollup_name", "dt", "item_topic", "age_segment", "detail", "total"
    )


def dashboard_panels(
    spark: SparkSession,
    data_dir: str,
    selection: FeedFilter = PEAK_FILTER,
    store_dir: str | None = None,
) -> DataFrame:
    """Rebuild both stored rollups from the full log and query them for the dashboard panels."""
    store = FeedStore(spark, store_dir or make_run_path(spark, "feed"))
    store.rebuild(_load_feed_log(spark, data_dir))
    return store.panels(selection)


def dashboard_choices(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the visits rollup and return filter options: topics, age segments and time range."""
    store = FeedStore(spark, store_dir or make_run_path(spark, "feed"))
    store.table(VISITS).replace(VISITS.build(_load_feed_log(spark, data_dir)))
    return store.choices()


def late_backfill(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the on-time visits rollup, backfill late events and return the changed rows."""
    events = _load_feed_log(spark, data_dir)
    counts = materialize(VISITS.condense(rollups.with_lateness(events), "is_late"))
    store = FeedStore(spark, store_dir or make_run_path(spark, "feed"))
    store.table(VISITS).replace(VISITS.finish(counts.filter(~F.col("is_late"))))
    return store.reload_minutes(VISITS, events, VISITS.finish(counts.filter("is_late")))


def _load_feed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "feed_log")
