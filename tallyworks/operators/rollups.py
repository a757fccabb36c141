"""Per-minute rollups and daily reach summaries of a content feed's event log.

Each event has an ``event_id`` that increases in arrival order and an event time ``ts`` in epoch
milliseconds. Events are assigned to the nearest minute, ``dt``, even if the time is implausible.
A ``ts`` is treated as missing only if it cannot be represented as a timestamp.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.categories import ALL
from tallyworks.functions.core import all_not_null
from tallyworks.functions.numeric import floor_divide
from tallyworks.functions.sketches import (
    distinct_sketch,
    estimate_merged_distinct_count,
)
from tallyworks.functions.temporal import (
    SECONDS_PER_UNIT,
    format_date,
    from_epoch,
    is_valid_epoch_ms,
    nearest_epoch_minute,
    round_to_minute,
)
from tallyworks.operators.aggregates import aggregate
from tallyworks.operators.ordered import with_prefix_max
from tallyworks.timerange import TimeRange

# Maximum difference between an event time and the minute it is rounded to.
MINUTE_ROUNDING_MARGIN = timedelta(seconds=30)

# An event is late if it lags the maximum event time seen so far by more than this.
ALLOWED_LATENESS = timedelta(minutes=10)

# Event ids are unique, so this also bounds the number of events per block.
IDS_PER_BLOCK = 2**16


@dataclass(frozen=True)
class MinuteRollup:
    """A rollup that counts events, or ``distinct`` values, by minute and ``dimensions``.

    Events with a missing timestamp or a null dimension are skipped.
    """

    name: str
    dimensions: tuple[str, ...]
    measure: str
    distinct: str | None = None

    @property
    def keys(self) -> list[str]:
        """The columns that uniquely identify a rollup row."""
        return ["dt", *self.dimensions]

    def counted_events(self, events: DataFrame) -> DataFrame:
        """Keep events with a valid time and non-null dimensions, and add their epoch ``minute``."""
        valid_events = events.filter(
            is_valid_epoch_ms("ts") & all_not_null(self.dimensions)
        )
        return valid_events.withColumn("minute", nearest_epoch_minute("ts"))

    def build(self, events: DataFrame) -> DataFrame:
        """Build the rollup from all the given events."""
        return self.finish(self.counted_events(events).withColumn("events", F.lit(1)))

    def condense(self, events: DataFrame, *extra_keys: str) -> DataFrame:
        """Pre-aggregate events into mergeable partial aggregates for :meth:`finish`."""
        group_keys = [
            "minute",
            *self.dimensions,
            *filter(None, [self.distinct]),
            *extra_keys,
        ]
        return (
            self.counted_events(events)
            .groupBy(*group_keys)
            .agg(F.count("*").alias("events"))
        )

    def finish(self, partial_aggregates: DataFrame) -> DataFrame:
        """Merge partial aggregates from :meth:`condense` into the final rollup."""
        total = F.count_distinct(self.distinct) if self.distinct else F.sum("events")
        return (
            partial_aggregates.groupBy("minute", *self.dimensions)
            .agg(total.alias(self.measure))
            .select(
                from_epoch("minute", "minute").alias("dt"),
                *self.dimensions,
                self.measure,
            )
        )

    def build_range(self, events: DataFrame, time_range: TimeRange) -> DataFrame:
        """Build the rollup for ``time_range``, with complete counts for the boundary minutes."""
        candidates = events.filter(
            time_range.widened(MINUTE_ROUNDING_MARGIN).holds_epoch_ms("ts")
        )
        return self.build(candidates).filter(time_range.holds("dt"))


VISITS = MinuteRollup("visits", ("item_topic", "source_topic", "age_segment"), "visits")
ENGAGEMENT = MinuteRollup(
    "engagement",
    ("item_topic", "event_name", "age_segment"),
    "unique_users",
    distinct="user_id",
)


def with_lateness(
    events: DataFrame,
    max_delay: timedelta = ALLOWED_LATENESS,
    earlier_peak: int | None = None,
) -> DataFrame:
    """Return events with a valid timestamp, adding ``late_by_ms`` and ``is_late``.

    Lateness is the lag behind the maximum event time seen so far. This running maximum is computed
    within blocks of ids, and only each block's maximum is propagated, so no window is larger than
    a block. ``earlier_peak`` is the maximum ``ts`` seen before any of ``events`` arrived.
    """
    block = floor_divide("event_id", IDS_PER_BLOCK)
    valid_events = events.filter(is_valid_epoch_ms("ts")).withColumn("block", block)
    block_max = valid_events.groupBy("block").agg(F.max("ts").alias("peak"))
    prefix_max = with_prefix_max(block_max, [], ["block"], ["peak"]).select(
        "block", "peak_before"
    )
    arrival_order = Window.partitionBy("block").orderBy("event_id")
    window = arrival_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lag = F.greatest(
        "peak_before", F.lit(earlier_peak), F.max("ts").over(window)
    ) - F.col("ts")
    return (
        valid_events.join(prefix_max, "block")
        .select(*events.columns, lag.alias("late_by_ms"))
        .withColumn(
            "is_late", F.col("late_by_ms") > max_delay // timedelta(milliseconds=1)
        )
    )


def late_minutes(events: DataFrame) -> DataFrame:
    """Aggregate :func:`with_lateness` output into late event counts and maximum lag per minute."""
    late_events = events.filter("is_late").withColumn("dt", round_to_minute("ts"))
    aggregations = {"late_events": F.count("*"), "max_late_by_ms": F.max("late_by_ms")}
    return aggregate(late_events, ["dt"], aggregations)


def build_daily_reach_sketches(events: DataFrame) -> DataFrame:
    """Build an event count and a distinct ``users`` sketch per topic, event and UTC ``day``."""
    day = F.date_from_unix_date(
        floor_divide("ts", SECONDS_PER_UNIT["day"] * 1000).cast("int")
    )
    return aggregate(
        events.filter(is_valid_epoch_ms("ts") & all_not_null(["user_id"])).withColumn(
            "day", day
        ),
        ["item_topic", "event_name", "day"],
        {"n_events": F.count("*"), "users": distinct_sketch("user_id")},
    )


def reach(daily_sketches: DataFrame) -> DataFrame:
    """Count events and estimate distinct users per topic and event, by day and for ``all`` days."""
    return aggregate(
        daily_sketches.withColumn(
            "period", F.explode(F.array(format_date("day"), F.lit(ALL)))
        ),
        ["item_topic", "event_name", "period"],
        {
            "n_events": F.sum("n_events"),
            "approx_users": estimate_merged_distinct_count("users"),
        },
    )
