"""Mobile operator analysis: subscriber usage, and revenue by tariff and city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.functions.categories import indicator
from tallyworks.functions.core import alias_columns
from tallyworks.functions.numeric import round_half_even
from tallyworks.operators import billing
from tallyworks.operators.aggregates import compute_group_stats
from tallyworks.operators.histograms import compute_histogram, spanning_bins
from tallyworks.operators.quantiles import summarize
from tallyworks.operators.reshape import union_all
from tallyworks.operators.significance import compute_fitted_normal_cdf, t_test
from tallyworks.sources.stored import publish
from tallyworks.sources.tables import inline_table, load_table
from tallyworks.workspace import materialize, make_run_path

CAPITAL_CITY = "Korvessa"
HISTOGRAM_BINS = 20
AMOUNT_BINS = 100

# Name and fee; included minutes, messages and megabytes; overage rates per minute, message and GB.
TARIFFS = [
    ("smart", 550, 500, 50, 15_360, 3, 3, 200),
    ("ultra", 1_950, 3_000, 1_000, 30_720, 1, 1, 150),
]


def build_tariff_table(spark: SparkSession) -> DataFrame:
    """Build the lookup table of current tariffs."""
    return inline_table(spark, TARIFFS, billing.TARIFF_SCHEMA)


def usage_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly metered usage per user, including months when only some services were used."""
    return billing.enrich_usage(*_load_usage_and_users(spark, data_dir)).select(
        "user_id",
        "usage_month",
        "city",
        "tariff",
        "calls",
        "minutes",
        "messages",
        "sessions",
        "mb",
    )


def tariff_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, variance and standard deviation of usage and revenue by month and tariff."""
    measures = {name: name for name in ("minutes", "messages", "revenue")}
    measures["gb"] = round_half_even(F.col("mb") / billing.MB_PER_GB, 3)
    stats = compute_group_stats(
        _compute_bills(spark, data_dir), ["bill_month", "tariff"], measures
    )
    return stats.withColumnRenamed("n", "bills")


def usage_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-tariff histograms of monthly minutes, messages and megabytes, using shared bins."""
    bills = materialize(
        _compute_bills(spark, data_dir).select("tariff", *billing.BILLED_MEASURES)
    )
    bins = spanning_bins(bills, billing.BILLED_MEASURES, HISTOGRAM_BINS)
    return compute_histogram(bills, bins, ["tariff"])


def amount_histograms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute histograms of call durations and session volumes (raw and metered) and bill amounts.

    Measures with no values are omitted. Publishes ``bill_summary``.
    """
    amount, measures = F.col("amount"), {}
    for service in ("call", "internet"):
        matches_service = F.col("service") == service
        measures[service] = F.when(matches_service, amount)
        measures[f"{service}_metered"] = F.when(
            matches_service & (amount > 0), F.ceil(amount)
        )
    usage = load_table(spark, data_dir, "mobile_usage").filter(amount.isNotNull())

    bills = materialize(
        _compute_bills(spark, data_dir).select(F.col("revenue").alias("bill"))
    )
    publish(
        summarize(bills, "bill"),
        output_dir or make_run_path(spark, "amounts"),
        "bill_summary",
    )
    bin_counts = union_all(
        compute_histogram(df, spanning_bins(df, df.columns, AMOUNT_BINS))
        for df in (usage.select(*alias_columns(measures)), bills)
    ).withColumnRenamed("column_name", "measure")
    n_values = F.sum("n").over(Window.partitionBy("measure"))
    return (
        bin_counts.withColumn("n_values", n_values)
        .filter("n_values > 0")
        .drop("n_values")
    )


def revenue_t_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run t-tests comparing mean revenue between tariffs and between the capital and elsewhere."""
    tariff = F.col("tariff")
    in_capital = indicator("city", CAPITAL_CITY)
    comparisons = {
        "tariff": (tariff == "ultra", tariff == "smart"),
        "city": (in_capital, ~in_capital),
    }
    return t_test(_compute_bills(spark, data_dir), "revenue", comparisons)


def revenue_normal_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a bill is below the mean of the (month, tariff) group means.

    Fits separate normal distributions to bills in and outside the capital.
    """
    area = (
        F.when(indicator("city", CAPITAL_CITY), "capital")
        .otherwise("other")
        .alias("area")
    )
    bills = materialize(
        _compute_bills(spark, data_dir).select("bill_month", "tariff", area, "revenue")
    )
    monthly_means = bills.groupBy("bill_month", "tariff").agg(
        F.avg("revenue").alias("revenue")
    )
    threshold = monthly_means.agg(F.avg("revenue")).scalar()
    return compute_fitted_normal_cdf(
        bills, ["area"], "revenue", threshold
    ).withColumnsRenamed(
        {
            "n": "bills",
            "mean_value": "mean_revenue",
            "std_value": "std_revenue",
            "limit": "typical",
        }
    )


def _load_usage_and_users(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    usage = billing.aggregate_monthly_usage(load_table(spark, data_dir, "mobile_usage"))
    return usage, load_table(spark, data_dir, "mobile_users")


def _compute_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.compute_monthly_bills(
        *_load_usage_and_users(spark, data_dir), build_tariff_table(spark)
    )
