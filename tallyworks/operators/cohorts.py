"""Monthly cohorts of visitors and buyers: retention, spending and lifetime value.

``orders`` has ``transaction_id``, ``uid``, ``buy_ts`` and ``revenue``, and may contain duplicate
rows. All metrics are pre-aggregated to one row per user and month, so highly active users do not
cause skew. Monetary amounts remain decimals in the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.categories import ALL
from tallyworks.functions.core import all_not_null
from tallyworks.functions.numeric import to_money, ratio
from tallyworks.functions.temporal import (
    elapsed,
    calendar_months_between,
    format_month,
    month_start,
)
from tallyworks.operators.aggregates import aggregate
from tallyworks.operators.quantiles import compute_quantiles
from tallyworks.operators.reshape import pivot_table
from tallyworks.operators.windows import (
    aggregate_with_first_period,
    with_ratio_to_first,
    with_running_totals,
)

COHORT_KEYS = ["cohort_month"]


def distinct_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate orders, keeping only the ID and ``columns`` to reduce shuffle size."""
    return orders.select("transaction_id", *columns).distinct()


def compute_cohort_retention(
    activity: DataFrame, user_col: str, time_col: str
) -> DataFrame:
    """Return the retention rate by cohort (first active month) and age in months."""
    dated_df = activity.filter(all_not_null([user_col, time_col])).withColumn(
        "month", month_start(time_col)
    )
    active_users_df = (
        aggregate_with_first_period(dated_df, [user_col], "month", "cohort_month")
        .groupBy(
            *COHORT_KEYS, calendar_months_between("cohort_month", "month").alias("age")
        )
        .agg(F.count("*").alias("active_users"))
    )
    return with_ratio_to_first(
        active_users_df, COHORT_KEYS, "age", "active_users", "cohort_size", "retention"
    )


def aggregate_cohort_orders(orders: DataFrame) -> DataFrame:
    """Aggregate orders, buyers, revenue and average spend by first-order month and order month."""
    dated_df = distinct_orders(orders, "uid", "buy_ts", "revenue").withColumn(
        "order_month", month_start("buy_ts")
    )
    order_aggs = {"n_orders": F.count("*"), "revenue": F.sum(to_money("revenue"))}
    return (
        aggregate_with_first_period(
            dated_df, ["uid"], "order_month", "cohort_month", order_aggs
        )
        .groupBy(*COHORT_KEYS, "order_month")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            F.count("*").alias("buyers"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumn("revenue_per_buyer", ratio("revenue", "buyers"))
        .withColumn("revenue_per_order", ratio("revenue", "n_orders"))
    )


def compute_cohort_ltv(orders: DataFrame, margin: float = 1.0) -> DataFrame:
    """Return LTV (cumulative gross profit / initial cohort size) at each cohort age with orders."""
    by_age_df = aggregate_cohort_orders(orders).withColumn(
        "age", calendar_months_between("cohort_month", "order_month")
    )
    retention_df = with_ratio_to_first(
        by_age_df, COHORT_KEYS, "age", "buyers", "cohort_size", "buyer_retention"
    )
    return with_running_totals(
        retention_df, COHORT_KEYS, "age", {"revenue_so_far": "revenue"}
    ).select(
        *COHORT_KEYS,
        "age",
        "cohort_size",
        "revenue",
        (ratio("revenue_so_far", "cohort_size") * margin).alias("ltv"),
    )


def pivot_cohorts(by_age_df: DataFrame, value: str, n_ages: int = 12) -> DataFrame:
    """Pivot a cohort table to one row per ``cohort`` with columns ``age_0``, ``age_1``, etc."""
    labelled_df = by_age_df.withColumn("cohort", format_month("cohort_month"))
    return pivot_table(
        labelled_df,
        ["cohort"],
        "age",
        {age: f"age_{age}" for age in range(n_ages)},
        value,
    )


def compute_time_to_first_purchase(
    visits: DataFrame, orders: DataFrame, wrap_day: bool = False
) -> DataFrame:
    """Return median whole hours from first visit to first order, per visit cohort and overall."""
    first_visits_df = aggregate(visits, ["uid"], {"first_ts": F.min("start_ts")})
    conversions_df = _with_hours_to_purchase(
        first_visits_df, orders, wrap_day
    ).withColumn("cohort", F.explode(F.array(format_month("first_ts"), F.lit(ALL))))
    return _compute_median_hours_to_purchase(conversions_df, ["cohort"])


def compute_time_to_first_purchase_by_age(
    visits: DataFrame, orders: DataFrame, wrap_day: bool = False
) -> DataFrame:
    """Return median hours to first order among each cohort's buyers who visited at each age."""
    user_months_df = aggregate(
        visits.withColumn("month", month_start("start_ts")),
        ["uid", "month"],
        {"first_ts": F.min("start_ts")},
    )
    activity_df = user_months_df.withColumn(
        "first_ts", F.min("first_ts").over(Window.partitionBy("uid"))
    )
    conversions_df = _with_hours_to_purchase(activity_df, orders, wrap_day).withColumns(
        {
            "cohort_month": month_start("first_ts"),
            "age": calendar_months_between("first_ts", "month"),
        }
    )
    return _compute_median_hours_to_purchase(conversions_df, [*COHORT_KEYS, "age"])


def _with_hours_to_purchase(
    first_visits_df: DataFrame, orders: DataFrame, wrap_day: bool
) -> DataFrame:
    first_orders_df = aggregate(orders, ["uid"], {"first_buy_ts": F.min("buy_ts")})
    hours = elapsed("first_ts", "first_buy_ts", "hour", wrap_day)
    return first_visits_df.join(first_orders_df, "uid").withColumn("hours", hours)


def _compute_median_hours_to_purchase(
    conversions_df: DataFrame, by: list[str]
) -> DataFrame:
    medians_df = compute_quantiles(conversions_df, "hours", {"median_hours": 0.5}, by)
    return medians_df.select(*by, F.col("n").alias("buyers"), "median_hours")
