"""Marketing metrics: spend, customer acquisition cost (CAC), ROMI and payback period.

``costs`` has the columns ``source_id``, ``dt`` and ``costs``. Visits and orders are each
aggregated per user before being joined, which avoids a many-to-many join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.categories import ALL, label_or_unknown
from tallyworks.functions.core import ColumnOrName, alias_columns
from tallyworks.functions.numeric import divide_half_even, to_money, or_zero, ratio
from tallyworks.functions.temporal import format_date, format_month, month_start
from tallyworks.operators.aggregates import aggregate
from tallyworks.operators.audience import DIMENSIONS, first_visits
from tallyworks.operators.cohorts import compute_cohort_ltv, distinct_orders
from tallyworks.operators.reshape import melt, union_all

TREND_KEYS = ["dimension", "segment", "visit_month"]


def aggregate_marketing_spend(costs: DataFrame) -> DataFrame:
    """Sum spend by ``ad_source`` and ``period`` (day or month), with ``all`` totals for both."""
    daily_spend = _aggregate_spend(costs, {"source_id": "source_id", "dt": "dt"})
    sources = F.array(label_or_unknown("source_id"), F.lit(ALL))
    periods = F.array(format_date("dt"), format_month("dt"), F.lit(ALL))
    return (
        daily_spend.withColumn("ad_source", F.explode(sources))
        .withColumn("period", F.explode(periods))
        .groupBy("ad_source", "period")
        .agg(F.sum("spend").alias("spend"))
    )


def compute_overall_romi(orders: DataFrame, costs: DataFrame) -> DataFrame:
    """Return one row with total revenue, total spend and gross ROMI (revenue / spend)."""
    revenue = distinct_orders(orders, "revenue").agg(
        or_zero(F.sum(to_money("revenue"))).alias("revenue")
    )
    return revenue.withColumn("spend", _aggregate_spend(costs, {}).scalar()).withColumn(
        "romi", ratio("revenue", "spend")
    )


def compute_cohort_cac(orders: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute cohort size, spend and CAC for each month with new buyers."""
    cohort_sizes = (
        aggregate(orders, ["uid"], {"cohort_month": month_start(F.min("buy_ts"))})
        .groupBy("cohort_month")
        .agg(F.count("*").alias("cohort_size"))
    )
    return _with_cac(cohort_sizes, costs)


def compute_cohort_romi(
    orders: DataFrame, costs: DataFrame, margin: float = 1.0
) -> DataFrame:
    """Compute ROMI by cohort and age as cumulative lifetime value (LTV) divided by CAC."""
    ltv_with_cac = _with_cac(compute_cohort_ltv(orders, margin), costs)
    return ltv_with_cac.drop("spend").withColumn("romi", ratio("ltv", "cac"))


def compute_payback_period(romi: DataFrame) -> DataFrame:
    """Compute mean ROMI across the cohorts observed at each age, and the first age it reaches 1."""
    romi_by_age = (
        romi.filter(F.col("romi").isNotNull())
        .groupBy("age")
        .agg(F.count("*").alias("cohorts"), F.avg("romi").alias("mean_romi"))
    )
    global_window = Window.partitionBy()
    break_even_age = F.when(F.col("mean_romi") >= 1, F.col("age"))
    return romi_by_age.withColumn(
        "payback_age", F.min(break_even_age).over(global_window)
    )


def source_economics(
    visits: DataFrame, orders: DataFrame, costs: DataFrame
) -> DataFrame:
    """Compute CAC and LTV per source using first-touch attribution."""
    attributed = (
        first_visits(visits)
        .join(_aggregate_buyer_totals(orders), "uid")
        .select(F.col("first_source_id").alias("source_id"), "revenue")
    )
    revenue_and_costs = union_all([attributed, costs.select("source_id", "costs")])
    aggregations = {
        "buyers": F.count("revenue"),
        "revenue": or_zero(F.sum("revenue")),
        "spend": _total_costs(),
    }
    return aggregate(revenue_and_costs, ["source_id"], aggregations).withColumns(
        {"cac": ratio("spend", "buyers"), "ltv": ratio("revenue", "buyers")}
    )


def compute_source_economics_all_visits(
    visits: DataFrame, orders: DataFrame, costs: DataFrame
) -> DataFrame:
    """Compute CAC and LTV per source, attributing all of a user's orders to each of their visits.

    ``pairs`` is the number of visit-order pairs, computed by multiplying the per-user counts.
    """
    visit_counts = aggregate(visits, ["uid", "source_id"], {"visits": F.count("*")})
    attributed = (
        visit_counts.join(_aggregate_buyer_totals(orders), "uid")
        .groupBy("source_id")
        .agg(
            F.sum(F.col("visits") * F.col("n_orders")).alias("pairs"),
            F.count("*").alias("buyers"),
            F.sum(F.col("visits") * F.col("revenue")).alias("paired_revenue"),
        )
    )
    return (
        attributed.join(
            _aggregate_spend(costs, {"source_id": "source_id"}), "source_id", "left"
        )
        .withColumns(
            {"ltv": ratio("paired_revenue", "buyers"), "cac": ratio("spend", "buyers")}
        )
        .drop("spend")
    )


def compute_segment_trend(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate buyers and their total revenue by first-visit month, device and source."""
    buyers = first_visits(visits).join(_aggregate_buyer_totals(orders), "uid")
    segments = {
        name: label_or_unknown(f"first_{column}") for name, column in DIMENSIONS.items()
    }
    keep_columns = [F.col("cohort_month").alias("visit_month"), "revenue"]
    return (
        melt(buyers, segments, "dimension", "segment", keep_columns)
        .groupBy(*TREND_KEYS)
        .agg(F.count("*").alias("buyers"), F.sum("revenue").alias("revenue"))
    )


def compute_segment_trend_all_visits(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate buyers by visit month, device and source, counting their revenue once per visit."""
    segments = {name: label_or_unknown(column) for name, column in DIMENSIONS.items()}
    keep_columns = ["uid", month_start("start_ts").alias("visit_month")]
    visit_counts = aggregate(
        melt(visits, segments, "dimension", "segment", keep_columns),
        ["uid", *TREND_KEYS],
        {"visits": F.count("*")},
    )
    return (
        visit_counts.join(_aggregate_buyer_totals(orders), "uid")
        .groupBy(*TREND_KEYS)
        .agg(
            F.count("*").alias("buyers"),
            F.sum(F.col("visits") * F.col("revenue")).alias("paired_revenue"),
        )
    )


def _aggregate_buyer_totals(orders: DataFrame) -> DataFrame:
    aggregations = {"n_orders": F.count("*"), "revenue": F.sum(to_money("revenue"))}
    return aggregate(distinct_orders(orders, "uid", "revenue"), ["uid"], aggregations)


def _total_costs() -> Column:
    return or_zero(F.sum(to_money("costs")))


def _aggregate_spend(costs: DataFrame, keys: Mapping[str, ColumnOrName]) -> DataFrame:
    return costs.groupBy(*alias_columns(keys)).agg(_total_costs().alias("spend"))


def _with_cac(cohorts: DataFrame, costs: DataFrame) -> DataFrame:
    """Add the cohort month's spend and CAC, rounded to cents. Both are null if it has no costs."""
    monthly_spend = _aggregate_spend(costs, {"cohort_month": month_start("dt")})
    return cohorts.join(monthly_spend, "cohort_month", "left").withColumn(
        "cac", divide_half_even("spend", "cohort_size", 2)
    )
