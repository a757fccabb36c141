"""Queries for the content feed and call centre dashboards."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.categories import ALL, is_in
from tallyworks.functions.core import all_not_null
from tallyworks.functions.numeric import ratio, round_half_even
from tallyworks.functions.temporal import format_date, strip_offset
from tallyworks.operators.aggregates import aggregate, with_global_aggregate, with_share
from tallyworks.operators.filters import filter_in
from tallyworks.operators.reshape import explode_cases, melt
from tallyworks.timerange import TimeRange
from tallyworks.workspace import materialize

FILTER_COLUMNS = ("item_topic", "age_segment")


@dataclass(frozen=True)
class FeedFilter:
    """Dashboard filters on card topic, age segment and time range. None disables a filter."""

    topics: Collection[str] | None = None
    ages: Collection[str] | None = None
    span: TimeRange | None = None

    def apply(self, rollup: DataFrame) -> DataFrame:
        """Return the rows of a per-minute rollup that match the filters."""
        selections = zip(FILTER_COLUMNS, (self.topics, self.ages))
        filtered = filter_in(
            rollup, {name: values for name, values in selections if values is not None}
        )
        return filtered.filter(self.span.holds("dt")) if self.span else filtered


def feed_choices(visits: DataFrame) -> DataFrame:
    """List each ``selector``'s filter options with visit counts and the overall time range."""
    options = aggregate(
        melt(visits, FILTER_COLUMNS, "selector", "choice", keep=["dt", "visits"]),
        ["selector", "choice"],
        {"visits": F.sum("visits"), "first_dt": F.min("dt"), "last_dt": F.max("dt")},
    )
    time_bounds = F.struct(
        F.min("first_dt").alias("first_dt"), F.max("last_dt").alias("last_dt")
    )
    return with_global_aggregate(materialize(options), "extent", time_bounds).select(
        "selector", "choice", "visits", "extent.*"
    )


def compute_topic_history(visits: DataFrame, feed_filter: FeedFilter) -> DataFrame:
    """Count events per card topic and minute."""
    return aggregate(
        feed_filter.apply(visits), ["item_topic", "dt"], {"visits": F.sum("visits")}
    )


def compute_source_share(visits: DataFrame, feed_filter: FeedFilter) -> DataFrame:
    """Compute each source topic's event count and share of the total."""
    sources = aggregate(
        feed_filter.apply(visits), ["source_topic"], {"visits": F.sum("visits")}
    )
    return with_share(sources, "visits")


def compute_engagement_depth(
    engagement: DataFrame, feed_filter: FeedFilter
) -> DataFrame:
    """Compute each event's mean distinct users per rollup row and its ratio to the largest mean."""
    means = aggregate(
        feed_filter.apply(engagement),
        ["event_name"],
        {"mean_users": F.avg("unique_users")},
    )
    return with_global_aggregate(means, "largest", F.max("mean_users")).select(
        *means.columns,
        round_half_even(ratio("mean_users", "largest"), 2).alias("share"),
    )


def find_invalid_call_dates(calls: DataFrame) -> DataFrame:
    """Return rows whose ``call_date`` is non-null but not a valid timestamp with a UTC offset."""
    return calls.filter(
        F.col("call_date").isNotNull() & strip_offset("call_date").isNull()
    )


def build_call_overview(
    calls: DataFrame, directions: Collection[str], internal_flags: Collection[bool]
) -> DataFrame:
    """Build four dashboard panels from deduplicated calls with no nulls and a parseable date.

    ``directions`` filters ``talk_time`` (per direction and local day) and ``internal_split``.
    ``internal_flags`` filters ``daily_rows`` and ``direction_split``. All panels except
    ``talk_time`` count rows. An empty filter leaves its panels empty.
    """
    direction_filter = is_in("direction", directions)
    internal_filter = is_in("internal", internal_flags)
    call_totals = (
        calls.filter(all_not_null(calls.columns) & (direction_filter | internal_filter))
        .distinct()
        .groupBy("call_date", "direction", "internal")
        .agg(F.count("*").alias("n_rows"), F.sum("call_duration").alias("talk"))
    )
    totals_with_day = call_totals.withColumn(
        "day", format_date(strip_offset("call_date"))
    )

    direction = F.col("direction")
    internal_label = F.col("internal").cast("string")
    all_periods = F.lit(ALL)
    panels = {
        "talk_time": (direction_filter, direction, "day", "talk"),
        "internal_split": (direction_filter, internal_label, all_periods, "n_rows"),
        "daily_rows": (internal_filter, internal_label, "day", "n_rows"),
        "direction_split": (internal_filter, direction, all_periods, "n_rows"),
    }
    has_valid_date = F.col("day").isNotNull()
    cases = {
        panel: {
            "label": F.when(condition & has_valid_date, label),
            "period": period,
            "amount": amount,
        }
        for panel, (condition, label, period, amount) in panels.items()
    }
    return aggregate(
        totals_with_day.select(explode_cases("panel", cases)),
        ["panel", "label", "period"],
        {"amount": F.sum("amount")},
    )
