"""Monthly bills, updated incrementally from the stream of usage records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.billing import compute_monthly_bills, aggregate_monthly_usage
from tallyworks.plans.mobile import build_tariff_table
from tallyworks.sources import schemas
from tallyworks.sources.stored import VersionedTable
from tallyworks.sources.updates import upsert_rows
from tallyworks.streaming.runner import catch_up, read_landing_stream


def update_bills(
    spark: SparkSession, landing_dir: str, users_parquet: str, output_dir: str
) -> DataFrame:
    """Update and return ``bills``, revising any month with new usage records, however old it is.

    The state holds one usage aggregate per user and month. A batch rewrites only the affected months.
    """
    users = spark.read.schema(schemas.MOBILE_USERS_SCHEMA).parquet(users_parquet)
    tariffs = build_tariff_table(spark)
    table = VersionedTable(spark, f"{output_dir}/bills", partition=F.col("bill_month"))

    def write_batch(monthly_usage: DataFrame, _batch_id: int) -> None:
        bills = compute_monthly_bills(monthly_usage, users, tariffs).drop(
            "city", "calls"
        )
        upsert_rows(table, bills, ["user_id", "bill_month"])

    catch_up(
        aggregate_monthly_usage(
            read_landing_stream(spark, landing_dir, schemas.MOBILE_USAGE_SCHEMA)
        ),
        table,
        write_batch,
    )
    return table.read()
