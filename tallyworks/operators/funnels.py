"""Product funnels over an event log. A user reaches a step with any event of that name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.categories import indicator
from tallyworks.functions.numeric import ratio
from tallyworks.operators.aggregates import aggregate
from tallyworks.operators.ordered import with_row_number
from tallyworks.operators.reshape import aggregate_cases, explode_cases
from tallyworks.operators.significance import proportion_z_test


def product_funnel(
    events: DataFrame, user_col: str, event_col: str, steps: Sequence[str]
) -> DataFrame:
    """Count distinct users per step, with conversion rates from the first and previous steps."""
    user_counts = [F.count_if(f"_step_{i}") for i in range(len(steps))]
    previous_counts = [F.lit(None), *user_counts]
    cases = {
        i
        + 1: {
            event_col: F.lit(step),
            "users": user_counts[i],
            "share_of_first": ratio(user_counts[i], user_counts[0]),
            "share_of_previous": ratio(user_counts[i], previous_counts[i]),
        }
        for i, step in enumerate(steps)
    }
    funnel_events = events.filter(F.col(event_col).isin(*steps))
    return aggregate_cases(
        _flag_steps_reached(funnel_events, [user_col], event_col, steps),
        "step_no",
        cases,
    )


def run_segment_funnel_z_tests(
    events: DataFrame,
    user_col: str,
    segment_col: str,
    event_col: str,
    steps: Sequence[str],
) -> DataFrame:
    """Run pairwise z-tests between segments on the share of users who reach each step.

    The event log is aggregated to one row per segment before the segments are paired.
    """
    segment_totals = (
        _flag_steps_reached(events, [segment_col, user_col], event_col, steps)
        .groupBy(F.col(segment_col).alias("segment"))
        .agg(
            F.count("*").alias("users"),
            F.array(*(F.count_if(f"_step_{i}") for i in range(len(steps)))).alias(
                "steps"
            ),
        )
    )
    numbered = with_row_number(segment_totals, [], ["segment"])
    segments_a, segments_b = (
        numbered.toDF(*(f"{name}_{suffix}" for name in numbered.columns))
        for suffix in "ab"
    )
    segment_pairs = (
        segments_b.filter(F.col("place_b") > 1)
        .withColumn("place_a", F.explode(F.sequence(F.lit(1), F.col("place_b") - 1)))
        .join(segments_a, "place_a")
    )
    cases = {
        step: {
            "users_a": "users_a",
            "reached_a": F.col("steps_a")[i],
            "users_b": "users_b",
            "reached_b": F.col("steps_b")[i],
        }
        for i, step in enumerate(steps)
    }
    counts = segment_pairs.select(
        "segment_a", "segment_b", explode_cases(event_col, cases)
    )
    return proportion_z_test(counts, "reached", "users")


def _flag_steps_reached(
    events: DataFrame, group_cols: Sequence[str], event_col: str, steps: Sequence[str]
) -> DataFrame:
    flags = {
        f"_step_{i}": F.max(indicator(event_col, step)) for i, step in enumerate(steps)
    }
    return aggregate(events, group_cols, flags)
