"""A/B test analysis of the shop's visits and orders."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import experiments
from tallyworks.operators.columns import cast_decimals_to_doubles
from tallyworks.operators.histograms import compute_histogram, spanning_bins
from tallyworks.operators.quantiles import summarize
from tallyworks.sources.stored import publish_all
from tallyworks.sources.tables import load_table
from tallyworks.workspace import map_concurrently, materialize, make_run_path

# A buyer is an outlier if their order count in one group or any order's revenue exceeds these.
FIXED_THRESHOLDS = experiments.OutlierThresholds(orders=4, revenue=28_000)
UPPER_PERCENTILES = {"p95": 0.95, "p99": 0.99}
REVENUE_BINS = 50


def cumulative_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals, average order value and conversion per group to check convergence."""
    return cast_decimals_to_doubles(
        experiments.compute_cumulative_metrics(
            *_load_orders_and_visitors(spark, data_dir)
        )
    )


def lift_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative lift of group B over group A for each day."""
    return experiments.compute_cumulative_lift(
        *_load_orders_and_visitors(spark, data_dir)
    )


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both groups' metrics in wide format, with one row per day."""
    return cast_decimals_to_doubles(
        experiments.build_daily_report(*_load_orders_and_visitors(spark, data_dir))
    )


def user_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of orders per visitor in each group as frequency weights."""
    return experiments.compute_orders_per_visitor_distribution(
        *_load_orders_and_visitors(spark, data_dir)
    )


def order_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute upper percentiles of orders per buyer and order revenue to set outlier thresholds."""
    return experiments.compute_order_percentiles(
        _load_orders(spark, data_dir), UPPER_PERCENTILES
    )


def abnormal_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier buyers who would skew the test, using fixed and percentile thresholds."""
    orders = _load_orders(spark, data_dir)
    thresholds = {
        "fixed": FIXED_THRESHOLDS,
        "percentile": experiments.compute_percentile_thresholds(orders),
    }
    return experiments.find_outlier_users(orders, thresholds)


def sample_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the distributions of the tested metrics, with and without outlier buyers.

    Publishes ``abnormal_buyers``, plus ``revenue_summary`` and ``revenue_histogram`` computed over
    all orders.
    """
    output_dir = output_dir or make_run_path(spark, "experiment-samples")
    orders, visitors = map_concurrently(
        spark, materialize, _load_orders_and_visitors(spark, data_dir)
    )
    compute_bins = partial(spanning_bins, orders, ["revenue"], REVENUE_BINS)
    outputs = {
        "abnormal_buyers": experiments.get_outlier_buyer_ids(orders, FIXED_THRESHOLDS),
        "revenue_summary": lambda: summarize(orders, "revenue"),
        "revenue_histogram": lambda: compute_histogram(orders, compute_bins()).drop(
            "column_name"
        ),
    }
    outlier_buyers = publish_all(spark, outputs, output_dir)["abnormal_buyers"]
    return experiments.summarize_metric_samples(orders, visitors, outlier_buyers)


def funnel_z_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether visitors' purchase and repeat purchase rates differ between groups."""
    visits = load_table(spark, data_dir, "site_visits")
    return experiments.run_purchase_funnel_z_tests(
        _load_orders(spark, data_dir), visits
    )


def _load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.clean_experiment_orders(
        load_table(spark, data_dir, "site_orders")
    )


def _load_orders_and_visitors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    visitors = experiments.count_daily_visitors(
        load_table(spark, data_dir, "site_visits")
    )
    return _load_orders(spark, data_dir), visitors
