"""Product lifecycle analysis: entity lifespans and active catalog filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.aggregates import aggregate, with_global_aggregate
from tallyworks.operators.joins import join_semi
from tallyworks.workspace import materialize


def compute_entity_lifespans(df: DataFrame, entity: str, period: str) -> DataFrame:
    """Return each entity's row count, first and last period and lifespan, and the mean lifespan."""
    lifespans_df = materialize(_aggregate_lifespans(df, entity, period))
    return with_global_aggregate(lifespans_df, "mean_lifespan", F.avg("lifespan"))


def filter_active_catalog(
    df: DataFrame,
    entity: str,
    period: str,
    current: int | None = None,
    lookback: int | None = None,
) -> DataFrame:
    """Keep rows from ``current - lookback`` onward for entities present in the current period.

    ``current`` defaults to the latest period and ``lookback`` to the rounded mean lifespan.
    """
    entity_periods_df = df.select(entity, period)
    if current is None or lookback is None:
        entity_periods_df = materialize(entity_periods_df.distinct())
        lifespans_df = _aggregate_lifespans(entity_periods_df, entity, period)
        latest_period, mean_lifespan = lifespans_df.agg(
            F.max("last_period"), F.avg("lifespan")
        ).first()
        if latest_period is None:
            return df.filter(F.lit(False))
        current = latest_period if current is None else current
        lookback = round(mean_lifespan) if lookback is None else lookback
    recent_df = df.filter(F.col(period) >= current - lookback)
    return join_semi(
        recent_df, entity_periods_df.filter(F.col(period) == current), [entity]
    )


def _aggregate_lifespans(df: DataFrame, entity: str, period: str) -> DataFrame:
    return aggregate(
        df,
        [entity],
        {
            "n_rows": F.count("*"),
            "first_period": F.min(period),
            "last_period": F.max(period),
            "lifespan": F.max(period) - F.min(period),
        },
    )
