"""E-commerce A/B test analysis: daily metrics, outlier detection and significance tests.

Only rows whose ``test_group`` is ``A`` (control) or ``B`` are included, and a user seen in both
counts in each. The analyses take ``orders`` from :func:`clean_experiment_orders` and ``visitors``
from :func:`count_daily_visitors`, so a report that runs several of them prepares each input once.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.core import ColumnOrName, as_column, alias_columns
from tallyworks.functions.numeric import lift, to_money, ratio, round_half_even
from tallyworks.functions.temporal import to_calendar_date
from tallyworks.operators.aggregates import aggregate
from tallyworks.operators.cohorts import distinct_orders
from tallyworks.operators.joins import join_anti
from tallyworks.operators.quantiles import compute_quantiles, summarize
from tallyworks.operators.reshape import (
    aggregate_cases,
    explode_cases,
    union_all,
    union_distinct,
    union_labelled,
)
from tallyworks.operators.significance import mann_whitney_u_test, proportion_z_test
from tallyworks.operators.windows import (
    aggregate_as_of,
    count_cumulative_distinct,
    with_running_totals,
)
from tallyworks.sources.tables import inline_table

GROUP = "test_group"
CONTROL, TREATMENT = "A", "B"
TEST_GROUPS = {"a": CONTROL, "b": TREATMENT}
METRICS = ["conversion", "order_value"]
VARIANTS = ["raw", "filtered"]
PURCHASE_STEPS = {"ordered": 1, "ordered_again": 2}


@dataclass(frozen=True)
class OutlierThresholds:
    """The per-group order count and single-order revenue above which a buyer is an outlier."""

    orders: float | None
    revenue: float | None


def filter_experiment_rows(df: DataFrame) -> DataFrame:
    """Keep orders or visits in group A or B that have a non-null ``uid``."""
    return df.filter(F.col(GROUP).isin(CONTROL, TREATMENT) & F.col("uid").isNotNull())


def clean_experiment_orders(raw_orders: DataFrame) -> DataFrame:
    """Filter orders to the two test groups, add a ``day`` column and deduplicate."""
    orders_with_day = filter_experiment_rows(raw_orders).withColumn(
        "day", to_calendar_date("buy_ts")
    )
    return distinct_orders(orders_with_day, GROUP, "uid", "day", "revenue")


def count_daily_visitors(visits: DataFrame) -> DataFrame:
    """Count distinct ``visitors`` per group and ``day``."""
    return (
        filter_experiment_rows(visits)
        .groupBy(GROUP, to_calendar_date("start_ts").alias("day"))
        .agg(F.count_distinct("uid").alias("visitors"))
    )


def compute_cumulative_metrics(orders: DataFrame, visitors: DataFrame) -> DataFrame:
    """Compute each group's cumulative totals, average order value and conversion per order date."""
    buyers = count_cumulative_distinct(orders, [GROUP], "day", "uid", "buyers")
    return (
        _compute_cumulative_totals(orders, visitors)
        .join(buyers, [GROUP, "day"])
        .select(
            GROUP,
            F.col("day").alias("order_date"),
            "n_orders",
            "buyers",
            "revenue",
            "visitors",
            "avg_check",
            "conversion",
        )
    )


def compute_cumulative_lift(orders: DataFrame, visitors: DataFrame) -> DataFrame:
    """Compute B's lift over A in cumulative order value and conversion, on dates A has orders."""
    lifts = {
        f"{metric}_lift": lift(
            _value_for_group(TREATMENT, metric), _value_for_group(CONTROL, metric)
        )
        for metric in ("avg_check", "conversion")
    }
    return (
        _compute_cumulative_totals(orders, visitors)
        .groupBy(F.col("day").alias("order_date"))
        .agg(*alias_columns(lifts), F.max(F.col(GROUP) == CONTROL).alias("has_control"))
        .filter("has_control")
        .drop("has_control")
    )


def build_daily_report(orders: DataFrame, visitors: DataFrame) -> DataFrame:
    """Pivot both groups' daily and cumulative metrics into one row per date with orders in A.

    A metric and its running total are null on days when the group has no data for that metric.
    """
    daily_metrics = union_all([_aggregate_daily_orders(orders), visitors])
    source_cols = {"orders": "n_orders", "revenue": "revenue", "visitors": "visitors"}
    totals = with_running_totals(
        daily_metrics,
        [GROUP],
        "day",
        {f"cum_{name}": source for name, source in source_cols.items()},
    )
    metrics = source_cols | {
        f"cum_{name}": F.when(F.col(source).isNotNull(), F.col(f"cum_{name}"))
        for name, source in source_cols.items()
    }
    pivot_exprs = {
        f"{name}_{suffix}": _value_for_group(group, metric)
        for suffix, group in TEST_GROUPS.items()
        for name, metric in metrics.items()
    }
    report = totals.groupBy(F.col("day").alias("report_date")).agg(
        *alias_columns(pivot_exprs)
    )
    return report.filter(F.col("orders_a").isNotNull())


def compute_orders_per_visitor_distribution(
    orders: DataFrame, visitors: DataFrame
) -> DataFrame:
    """Count each group's daily visitors by number of orders placed, as ``weight``.

    Each group's non-buyers are represented by a single weighted row with 0 orders.
    """
    return _count_buyers_by_order_count(orders).unionByName(
        _count_non_buyers(orders, visitors)
    )


def compute_order_percentiles(
    orders: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles for each ``measure``: ``orders_per_buyer`` and ``order_revenue``."""
    samples = {
        "orders_per_buyer": orders.groupBy("uid").agg(F.count("*").alias("value")),
        "order_revenue": orders.select("uid", F.col("revenue").alias("value")),
    }
    return compute_quantiles(
        union_labelled(samples, "measure"), "value", quantiles, ["measure"]
    ).drop("total")


def compute_percentile_thresholds(
    orders: DataFrame, order_quantile: float = 0.99, revenue_quantile: float = 0.95
) -> OutlierThresholds:
    """Derive outlier thresholds from order quantiles. Both are None if there are no orders."""
    quantiles = {"orders_per_buyer": order_quantile, "order_revenue": revenue_quantile}
    thresholds = {
        row.measure: row[row.measure]
        for row in compute_order_percentiles(orders, quantiles).collect()
    }
    return OutlierThresholds(
        thresholds.get("orders_per_buyer"), thresholds.get("order_revenue")
    )


def find_outlier_users(
    orders: DataFrame, threshold_sets: Mapping[str, OutlierThresholds]
) -> DataFrame:
    """Return the buyers who exceed either threshold, for each named set of thresholds."""
    agg_exprs = {"n_orders": F.count("*"), "dearest": F.max("revenue")}
    user_maxima = (
        aggregate(orders, [GROUP, "uid"], agg_exprs)
        .groupBy("uid")
        .agg(
            F.max("n_orders").alias("max_group_orders"),
            F.max("dearest").alias("max_revenue"),
        )
    )
    cases = {
        name: {
            "order_limit": F.lit(thresholds.orders).cast("double"),
            "revenue_limit": F.lit(thresholds.revenue).cast("double"),
        }
        for name, thresholds in threshold_sets.items()
    }
    exceeds_order_limit = F.col("max_group_orders") > F.col("order_limit")
    exceeds_revenue_limit = F.col("max_revenue") > F.col("revenue_limit")
    return (
        user_maxima.select("*", explode_cases("limits", cases))
        .filter(exceeds_order_limit | exceeds_revenue_limit)
        .select("limits", *user_maxima.columns, "order_limit", "revenue_limit")
    )


def get_outlier_buyer_ids(
    orders: DataFrame, thresholds: OutlierThresholds
) -> DataFrame:
    """Return the distinct ``uid`` values of buyers who exceed either outlier threshold."""
    exceeds_order_limit = F.col("n_orders") > thresholds.orders
    frequent_buyers = aggregate(
        orders, [GROUP, "uid"], {"n_orders": F.count("*")}, having=exceeds_order_limit
    )
    high_value_orders = orders.filter(F.col("revenue") > thresholds.revenue)
    return union_distinct(
        df.select("uid") for df in (frequent_buyers, high_value_orders)
    )


def run_purchase_funnel_z_tests(
    orders: DataFrame, visits: DataFrame, steps: Mapping[str, int] = PURCHASE_STEPS
) -> DataFrame:
    """Run a z-test per step on the share of each group's visitors who reach its order count."""
    visit_flags = filter_experiment_rows(visits).select(
        GROUP, "uid", F.lit(True).alias("visited")
    )
    users = aggregate(
        union_all([visit_flags, orders]),
        [GROUP, "uid"],
        {"visited": F.max("visited"), "n_orders": F.count("transaction_id")},
        having=F.col("visited"),
    )
    cases = {step: {} for step in steps}
    for step, min_orders in steps.items():
        for suffix, group in TEST_GROUPS.items():
            in_group = F.col(GROUP) == group
            reached_step = F.col("n_orders") >= min_orders
            cases[step][f"users_{suffix}"] = F.count_if(in_group)
            cases[step][f"reached_{suffix}"] = F.count_if(in_group & reached_step)
    return proportion_z_test(aggregate_cases(users, "step", cases), "reached", "users")


def build_metric_samples(
    orders: DataFrame, visitors: DataFrame, excluded_users: DataFrame
) -> DataFrame:
    """Build weighted samples (``value``, ``weight``) per group, ``metric`` and ``variant``.

    ``conversion`` measures orders per visitor, and ``order_value`` measures revenue per order. The
    ``filtered`` variant drops ``excluded_users`` but keeps all non-buyers.
    """
    variants = dict(zip(VARIANTS, [orders, join_anti(orders, excluded_users, ["uid"])]))
    variant_orders = union_labelled(variants, "variant")
    non_buyers = _count_non_buyers(orders, visitors).withColumn(
        "variant", F.explode(F.lit(VARIANTS))
    )
    conversion = _count_buyers_by_order_count(variant_orders, "variant").unionByName(
        non_buyers
    )
    order_value = variant_orders.withColumns(
        {"value": F.col("revenue"), "weight": F.lit(1)}
    )
    metrics = dict(
        zip(METRICS, [conversion.withColumnRenamed("n_orders", "value"), order_value])
    )
    return union_labelled(metrics, "metric").select(
        "metric", "variant", GROUP, "value", "weight"
    )


def summarize_metric_samples(
    orders: DataFrame, visitors: DataFrame, excluded_users: DataFrame
) -> DataFrame:
    """Compute the size, mean, spread and exact quartiles of each of the eight metric samples."""
    sample_grid = inline_table(
        orders.sparkSession,
        product(METRICS, VARIANTS, TEST_GROUPS.values()),
        f"metric string, variant string, {GROUP} string",
    )
    stats = summarize(
        build_metric_samples(orders, visitors, excluded_users),
        "value",
        sample_grid.columns,
        "weight",
    )
    return sample_grid.join(F.broadcast(stats), sample_grid.columns, "left").fillna(
        {"n": 0}
    )


def verdict(
    orders: DataFrame, visitors: DataFrame, excluded_users: DataFrame
) -> DataFrame:
    """Compute Mann-Whitney U p-values and lift per metric and variant, to four decimals."""
    keys = ["metric", "variant"]
    samples = build_metric_samples(orders, visitors, excluded_users)
    test_results = mann_whitney_u_test(
        samples, GROUP, "value", (CONTROL, TREATMENT), "weight", keys
    )

    test_grid = inline_table(
        orders.sparkSession, product(METRICS, VARIANTS), "metric string, variant string"
    )
    return (
        test_grid.join(F.broadcast(test_results), keys, "left")
        .fillna(0, ["n_a", "n_b", "u_a"])
        .select(
            *keys,
            "n_a",
            "n_b",
            "u_a",
            round_half_even("p_value", 4).alias("p_value"),
            round_half_even(lift("mean_b", "mean_a"), 4).alias("lift"),
            "reject",
        )
    )


def _value_for_group(group: str, metric: ColumnOrName) -> Column:
    return F.max(F.when(F.col(GROUP) == group, as_column(metric)))


def _aggregate_daily_orders(orders: DataFrame) -> DataFrame:
    agg_exprs = {"n_orders": F.count("*"), "revenue": F.sum(to_money("revenue"))}
    return aggregate(orders, [GROUP, "day"], agg_exprs)


def _compute_cumulative_totals(orders: DataFrame, visitors: DataFrame) -> DataFrame:
    daily_metrics = aggregate_as_of(
        _aggregate_daily_orders(orders), visitors, [GROUP], "day", ["visitors"]
    )
    totals = with_running_totals(
        daily_metrics, [GROUP], "day", {"n_orders": "n_orders", "revenue": "revenue"}
    )
    return totals.withColumns(
        {
            "avg_check": ratio("revenue", "n_orders"),
            "conversion": ratio("n_orders", "visitors"),
        }
    )


def _count_buyers_by_order_count(orders: DataFrame, *group_cols: str) -> DataFrame:
    """Count buyers per group and order count, as ``weight``."""
    buyers = aggregate(orders, [*group_cols, GROUP, "uid"], {"n_orders": F.count("*")})
    return aggregate(buyers, [*group_cols, GROUP, "n_orders"], {"weight": F.count("*")})


def _count_non_buyers(orders: DataFrame, visitors: DataFrame) -> DataFrame:
    """Return a zero-order row per group, weighted by daily visitors minus buyers, if positive."""
    visitor_counts = visitors.select(GROUP, F.col("visitors").alias("weight"))
    negated_buyer_counts = _count_buyers_by_order_count(orders).select(
        GROUP, (-F.col("weight")).alias("weight")
    )
    agg_exprs = {"n_orders": F.lit(0), "weight": F.sum("weight")}
    return aggregate(
        visitor_counts.unionByName(negated_buyer_counts),
        [GROUP],
        agg_exprs,
        having=F.col("weight") > 0,
    )
