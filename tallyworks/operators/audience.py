"""Audience metrics: active users, session frequency and session length.

``visits`` has one row per session: ``uid``, ``device``, ``source_id``, ``start_ts``, ``end_ts``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.categories import ALL
from tallyworks.functions.core import all_not_null
from tallyworks.functions.numeric import floor_divide, ratio
from tallyworks.functions.sketches import (
    distinct_sketch,
    estimate_merged_distinct_count,
)
from tallyworks.functions.temporal import (
    GRAINS,
    to_calendar_date,
    elapsed,
    format_month,
    month_start,
    period_start,
)
from tallyworks.operators.aggregates import aggregate, compute_mean_and_modes
from tallyworks.operators.reshape import explode_cases, melt

# Maps each breakdown dimension to its column in ``visits``.
DIMENSIONS = {"device": "device", "source": "source_id"}


def active_users(visits: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Count distinct users per day, week and month, with each grain's mean rounded down.

    Each user is shuffled once, with a set of active dates whose size is bounded by the date range.
    """
    user_days_df = aggregate(
        visits, ["uid"], {"days": F.collect_set(to_calendar_date("start_ts"))}
    )
    starts_by_grain = {
        grain: _distinct_period_starts("days", grain) for grain in grains
    }
    counts_df = (
        melt(user_days_df, starts_by_grain, "grain", "starts")
        .select("grain", F.explode("starts").alias("period_start"))
        .groupBy("grain", "period_start")
        .agg(F.count("*").alias("active_users"))
    )
    grain_window = Window.partitionBy("grain")
    mean = floor_divide(
        F.sum("active_users").over(grain_window), F.count("*").over(grain_window)
    )
    return counts_df.withColumn("mean_active_users", mean)


def estimate_active_users(
    visits: DataFrame, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Return the session count and approximate distinct user count per period.

    User IDs are not shuffled: tasks exchange daily sketches, which are merged for coarser grains.
    """
    daily_df = (
        _filter_identified_visits(visits)
        .groupBy(to_calendar_date("start_ts").alias("day"))
        .agg(F.count("*").alias("sessions"), distinct_sketch("uid").alias("users"))
    )
    return (
        melt(
            daily_df,
            _period_starts("day", grains),
            "grain",
            "period_start",
            ["sessions", "users"],
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("sessions").alias("sessions"),
            estimate_merged_distinct_count("users").alias("approx_users"),
        )
    )


def sessions_per_user(visits: DataFrame) -> DataFrame:
    """Return daily sessions per distinct user, with the unweighted mean across days."""
    daily_df = (
        _filter_identified_visits(visits)
        .groupBy(to_calendar_date("start_ts").alias("visit_date"))
        .agg(F.count("*").alias("sessions"), F.count_distinct("uid").alias("users"))
        .withColumn("sessions_per_user", ratio("sessions", "users"))
    )
    global_window = Window.partitionBy()
    return daily_df.withColumn(
        "mean_sessions_per_user", F.avg("sessions_per_user").over(global_window)
    )


def summarize_session_length(
    visits: DataFrame,
    dimensions: Mapping[str, str] = DIMENSIONS,
    wrap_day: bool = False,
) -> DataFrame:
    """Return the mean and modes of session length in seconds, overall and per segment and month."""
    all_label = F.lit(ALL)
    breakdowns = {ALL: {"segment": all_label, "month": F.lit(None).cast("date")}} | {
        name: {
            "segment": F.col(column).cast("string"),
            "month": month_start("start_ts"),
        }
        for name, column in dimensions.items()
    }
    durations_df = visits.filter(all_not_null(["end_ts"])).select(
        elapsed("start_ts", "end_ts", wrap_day=wrap_day).alias("seconds"),
        explode_cases("dimension", breakdowns),
    )
    segmented_df = durations_df.filter(all_not_null(["segment"]))
    return compute_mean_and_modes(
        segmented_df, "seconds", ["dimension", "segment", "month"]
    ).select(
        "dimension",
        "segment",
        F.coalesce(format_month("month"), all_label).alias("period"),
        F.col("n").alias("sessions"),
        F.col("mean").alias("mean_seconds"),
        F.col("modes").alias("mode_seconds"),
    )


def first_visits(visits: DataFrame) -> DataFrame:
    """Return each user's first-visit timestamp, source and device, and last-visit timestamp.

    Timestamp ties are broken by source, then device, both ascending with nulls last.
    """
    return merge_visit_spans(get_visit_spans(visits))


def get_visit_spans(visits: DataFrame) -> DataFrame:
    """Convert each visit to a single-visit span, using the column names of :func:`first_visits`."""
    return _filter_identified_visits(visits).select(
        "uid",
        F.col("start_ts").alias("first_ts"),
        F.col("source_id").alias("first_source_id"),
        F.col("device").alias("first_device"),
        F.col("start_ts").alias("last_ts"),
    )


def merge_visit_spans(spans: DataFrame) -> DataFrame:
    """Merge spans into one per user. Row order and duplicates do not affect the result."""
    sort_key = F.struct(
        "first_ts",
        F.isnull("first_source_id"),
        "first_source_id",
        F.isnull("first_device"),
        "first_device",
    )
    return (
        spans.groupBy("uid")
        .agg(F.min(sort_key).alias("first"), F.max("last_ts").alias("last_ts"))
        .select(
            "uid",
            "first.first_ts",
            "first.first_source_id",
            "first.first_device",
            month_start("first.first_ts").alias("cohort_month"),
            "last_ts",
        )
    )


def _filter_identified_visits(visits: DataFrame) -> DataFrame:
    return visits.filter(F.col("uid").isNotNull())


def _period_starts(time_col: str, grains: Sequence[str]) -> dict[str, Column]:
    return {grain: period_start(time_col, grain) for grain in grains}


def _distinct_period_starts(days_col: str, grain: str) -> Column:
    return F.array_distinct(F.transform(days_col, lambda day: period_start(day, grain)))
