"""A/B testing jobs: hypothesis prioritization, integrity audit and final report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.temporal import to_calendar_date
from tallyworks.jobs.ingest import parsed_once
from tallyworks.operators import experiments, integrity, priorities
from tallyworks.operators.columns import cast_decimals_to_doubles
from tallyworks.operators.reshape import union_labelled
from tallyworks.plans.experiment import FIXED_THRESHOLDS, UPPER_PERCENTILES
from tallyworks.sources import schemas
from tallyworks.sources.csv_files import read_csv
from tallyworks.sources.stored import publish, publish_all
from tallyworks.workspace import map_concurrently, materialize

IDEAS_SCHEMA = "hypothesis string, reach int, impact int, confidence int, efforts int"


def idea_priorities(spark: SparkSession, ideas_csv: str, output_dir: str) -> DataFrame:
    """Rank growth ideas from a CSV file by their ICE and RICE scores."""
    return publish_priorities(read_csv(spark, ideas_csv, IDEAS_SCHEMA), output_dir)


def publish_priorities(ideas: DataFrame, output_dir: str) -> DataFrame:
    """Publish ``invalid_ideas`` and ``priorities`` (ranked valid ideas), and return the latter."""
    outputs = {
        "invalid_ideas": priorities.invalid_ideas(ideas),
        "priorities": priorities.prioritize(ideas).drop(*priorities.SCORE_COLUMNS),
    }
    return publish_all(ideas.sparkSession, outputs, output_dir)["priorities"]


def experiment_report(
    spark: SparkSession, orders_csv: str, visits_csv: str, output_dir: str
) -> DataFrame:
    """Test whether group B differs in conversion or spend, with and without outlier buyers.

    Publishes ``inputs`` (duplicates, groups and date range), ``cumulative``, ``percentiles``,
    ``abnormal_buyers`` and ``verdict``. Returns ``verdict``.
    """
    with parsed_once(
        read_csv(spark, orders_csv, schemas.SITE_ORDERS_SCHEMA),
        read_csv(spark, visits_csv, schemas.SITE_VISITS_SCHEMA),
    ) as (raw_orders, visits):
        group_summaries = {
            "orders": _summarize_groups(raw_orders, "buy_ts"),
            "visits": _summarize_groups(visits, "start_ts"),
        }
        prepared = [
            experiments.clean_experiment_orders(raw_orders),
            experiments.count_daily_visitors(visits),
            union_labelled(group_summaries, "input"),
        ]
        orders, visitors, input_summary = map_concurrently(spark, materialize, prepared)

    outlier_users = experiments.find_outlier_users(orders, {"fixed": FIXED_THRESHOLDS})
    outputs = {
        "verdict": lambda: experiments.verdict(
            orders, visitors, publish(outlier_users, output_dir, "abnormal_buyers")
        ),
        "percentiles": lambda: experiments.compute_order_percentiles(
            orders, UPPER_PERCENTILES
        ),
        "cumulative": cast_decimals_to_doubles(
            experiments.compute_cumulative_metrics(orders, visitors)
        ),
        "inputs": input_summary,
    }
    return publish_all(spark, outputs, output_dir)["verdict"]


def integrity_audit(
    spark: SparkSession, orders_csv: str, visits_csv: str, output_dir: str
) -> DataFrame:
    """Check experiment data for duplicates, users in both groups, and buyers without a visit.

    Publishes ``outside_rows`` (counts of rows with an unexpected or null group), ``shared_users``
    and ``audit``. Returns ``audit``.
    """
    with parsed_once(
        read_csv(spark, orders_csv, schemas.SITE_ORDERS_SCHEMA),
        read_csv(spark, visits_csv, schemas.SITE_VISITS_SCHEMA),
    ) as (orders, visits):
        membership = materialize(integrity.build_group_membership(orders, visits))
        inputs = {"orders": orders, "visits": visits}
        excluded_counts = {
            name: integrity.count_rows_outside_experiment(df)
            for name, df in inputs.items()
        }
        outputs = {
            "outside_rows": union_labelled(excluded_counts, "input"),
            "shared_users": membership.filter("is_shared").select("uid").distinct(),
            "audit": integrity.audit_groups(membership),
        }
        return publish_all(spark, outputs, output_dir)["audit"]


def _summarize_groups(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Compute row count, duplicate count and date range per group, including unexpected groups."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(experiments.GROUP)
        .agg(
            F.sum("copies").alias("n_rows"),
            F.sum(F.col("copies") - 1).alias("repeats"),
            to_calendar_date(F.min(timestamp_col)).alias("first_date"),
            to_calendar_date(F.max(timestamp_col)).alias("last_date"),
        )
    )
