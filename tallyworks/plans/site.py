"""Audience, cohort and return on marketing investment (ROMI) reports for an online shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.categories import ALL
from tallyworks.functions.temporal import elapsed, format_month
from tallyworks.operators import audience, cohorts, marketing
from tallyworks.operators.columns import cast_decimals_to_doubles
from tallyworks.operators.filters import sample_rows
from tallyworks.operators.histograms import Bins, compute_histogram
from tallyworks.operators.quantiles import compute_approx_quantiles
from tallyworks.sources.tables import load_table

REVENUE_PERCENTILES = (25, 50, 75, 95, 99)
SESSION_LENGTH_BINS = Bins(60, 0, 3_600)


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, weekly and monthly active user counts, with the mean for each grain."""
    return audience.active_users(_load_visits(spark, data_dir))


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users without shuffling user IDs."""
    return audience.estimate_active_users(_load_visits(spark, data_dir))


def sessions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sessions per active user."""
    return audience.sessions_per_user(_load_visits(spark, data_dir))


def session_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and modal session lengths, overall and by month for each device and source."""
    lengths = audience.summarize_session_length(_load_visits(spark, data_dir))
    return lengths.withColumn("mode_seconds", F.array_join("mode_seconds", ","))


def session_length_histogram(
    spark: SparkSession, data_dir: str, bins: Bins = SESSION_LENGTH_BINS
) -> DataFrame:
    """Bin sessions by length: 60 one-minute bins by default, plus underflow and overflow bins."""
    lengths = _load_visits(spark, data_dir).select(
        elapsed("start_ts", "end_ts").alias("seconds")
    )
    return compute_histogram(lengths, {"seconds": bins}, outside=True).drop(
        "column_name"
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly retention rate of each first-visit cohort."""
    return cohorts.compute_cohort_retention(
        _load_visits(spark, data_dir), "uid", "start_ts"
    )


def cohort_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by first-purchase cohort and order month."""
    return cast_decimals_to_doubles(
        cohorts.aggregate_cohort_orders(_load_orders(spark, data_dir))
    )


def ltv_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot cumulative revenue per buyer (LTV) by cohort and age, for the first 12 months."""
    return cohorts.pivot_cohorts(
        cohorts.compute_cohort_ltv(_load_orders(spark, data_dir)), "ltv"
    )


def time_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from first visit to first purchase, overall and by first-visit cohort."""
    return cohorts.compute_time_to_first_purchase(
        _load_visits(spark, data_dir), _load_orders(spark, data_dir)
    )


def time_to_first_purchase_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time to first purchase of active buyers, by cohort and cohort age."""
    return cohorts.compute_time_to_first_purchase_by_age(
        _load_visits(spark, data_dir), _load_orders(spark, data_dir)
    )


def marketing_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by source, day and month, with all subtotals and ROMI on the grand total."""
    costs = _load_costs(spark, data_dir)
    romi = (
        marketing.compute_overall_romi(_load_orders(spark, data_dir), costs)
        .select("romi")
        .scalar()
    )
    is_grand_total = (F.col("ad_source") == ALL) & (F.col("period") == ALL)
    spend = marketing.aggregate_marketing_spend(costs).withColumn(
        "romi", F.when(is_grand_total, romi)
    )
    return cast_decimals_to_doubles(spend)


def cac_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer acquisition cost (CAC) of each monthly cohort."""
    cac = marketing.compute_cohort_cac(
        _load_orders(spark, data_dir), _load_costs(spark, data_dir)
    )
    return cast_decimals_to_doubles(cac)


def payback_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean ROMI by cohort age, along with the payback period."""
    romi = marketing.compute_cohort_romi(
        _load_orders(spark, data_dir), _load_costs(spark, data_dir)
    )
    return marketing.compute_payback_period(romi)


def source_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CAC and LTV for each ad source using first-touch attribution."""
    return cast_decimals_to_doubles(
        marketing.source_economics(*_load_site_tables(spark, data_dir))
    )


def source_all_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CAC and visit-weighted LTV, attributing buyers to every source they came from."""
    return cast_decimals_to_doubles(
        marketing.compute_source_economics_all_visits(
            *_load_site_tables(spark, data_dir)
        )
    )


def segment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buyers and revenue by acquisition month for each first-touch device and source."""
    trend = marketing.compute_segment_trend(
        _load_visits(spark, data_dir), _load_orders(spark, data_dir)
    )
    return cast_decimals_to_doubles(trend)


def segment_trend_all_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly active buyers and visit-weighted revenue for each device and source."""
    trend = marketing.compute_segment_trend_all_visits(
        _load_visits(spark, data_dir), _load_orders(spark, data_dir)
    )
    return cast_decimals_to_doubles(trend)


def order_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and upper percentiles of order revenue, by month and overall."""
    orders = cohorts.distinct_orders(_load_orders(spark, data_dir), "buy_ts", "revenue")
    period_orders = orders.withColumn(
        "period", F.explode(F.array(format_month("buy_ts"), F.lit(ALL)))
    )
    return compute_approx_quantiles(
        period_orders, "revenue", REVENUE_PERCENTILES, ["period"]
    ).select(
        "period",
        "pct",
        F.col("n").alias("n_orders"),
        F.col("revenue").alias("approx_revenue"),
    )


def orders_sample(
    spark: SparkSession, data_dir: str, n: int = 10, seed: int = 1
) -> DataFrame:
    """Return a random sample of ``n`` orders, deterministic for a given seed."""
    return sample_rows(_load_orders(spark, data_dir), n, "transaction_id", seed)


def _load_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "site_visits")


def _load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "site_orders")


def _load_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "ad_costs")


def _load_site_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        _load_visits(spark, data_dir),
        _load_orders(spark, data_dir),
        _load_costs(spark, data_dir),
    )
