"""Prioritization of growth ideas by ICE and RICE scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyworks.operators.filters import filter_ranges, within_bounds

SCORE_COLUMNS = ("reach", "impact", "confidence", "efforts")
SCORE_BOUNDS = dict.fromkeys(SCORE_COLUMNS, (1, 10))


def invalid_ideas(ideas: DataFrame) -> DataFrame:
    """Return the ideas with a missing or out-of-range score."""
    return ideas.filter(~within_bounds(SCORE_BOUNDS))


def prioritize(ideas: DataFrame) -> DataFrame:
    """Score and rank the valid ideas, whose four scores are integers from 1 to 10.

    Ties share a rank. ``rank_gain`` is the improvement from the ICE rank to the RICE rank.
    """
    for name in SCORE_COLUMNS:
        if not isinstance(ideas.schema[name].dataType, IntegralType):
            raise TypeError(f"the score {name} must be an integer")
    valid_ideas = filter_ranges(ideas, SCORE_BOUNDS)

    # Divide exact integers only once, so that equal fractions produce identical doubles.
    benefit = F.col("impact").cast("int") * F.col("confidence")
    score_groups = (
        valid_ideas.groupBy(*SCORE_COLUMNS)
        .agg(F.count("*").alias("_ideas"))
        .withColumn("ice", benefit / F.col("efforts"))
        .withColumn("rice", benefit * F.col("reach") / F.col("efforts"))
    )
    # There are at most 10**4 score combinations, so they can be ranked in one task and broadcast.
    for score in ("ice", "rice"):
        at_or_below = Window.orderBy(F.desc(score)).rangeBetween(
            0, Window.unboundedFollowing
        )
        n_higher = F.sum("_ideas").over(Window.partitionBy()) - F.sum("_ideas").over(
            at_or_below
        )
        score_groups = score_groups.withColumn(f"{score}_rank", n_higher + 1)

    return valid_ideas.join(F.broadcast(score_groups), list(SCORE_COLUMNS)).select(
        *ideas.columns,
        "ice",
        "rice",
        "ice_rank",
        "rice_rank",
        (F.col("ice_rank") - F.col("rice_rank")).alias("rank_gain"),
    )
