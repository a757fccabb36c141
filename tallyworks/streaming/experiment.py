"""Daily metrics for a running experiment, updated from the visit and order streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.numeric import to_money
from tallyworks.functions.temporal import to_calendar_date
from tallyworks.operators.columns import cast_decimals_to_doubles
from tallyworks.operators.experiments import GROUP, filter_experiment_rows
from tallyworks.operators.reshape import explode_cases, union_all
from tallyworks.sources import schemas
from tallyworks.sources.stored import VersionedTable
from tallyworks.sources.updates import IncrementalAggregate
from tallyworks.streaming.runner import catch_up, flag_new_keys, read_landing_stream

DAILY_METRIC_KEYS = [GROUP, "metric_date"]


def get_daily_metrics_table(
    spark: SparkSession, output_dir: str
) -> IncrementalAggregate:
    """Return the table maintained by :func:`update_daily_metrics`."""
    return IncrementalAggregate.of_totals(
        VersionedTable(spark, f"{output_dir}/daily_metric_parts"), DAILY_METRIC_KEYS
    )


def update_daily_metrics(
    spark: SparkSession,
    visits_landing_dir: str,
    orders_landing_dir: str,
    output_dir: str,
) -> DataFrame:
    """Update and return each group's daily visitors, orders, buyers and revenue.

    Rows count toward their event date however late they arrive, so there is no watermark. The state
    has one entry per order and per daily visitor or buyer, and is bounded by the experiment's length.
    """
    visits = filter_experiment_rows(
        read_landing_stream(spark, visits_landing_dir, schemas.SITE_VISITS_SCHEMA)
    )
    orders = filter_experiment_rows(
        read_landing_stream(spark, orders_landing_dir, schemas.SITE_ORDERS_SCHEMA)
    )
    facts = _union_daily_facts(visits, orders)
    table = get_daily_metrics_table(spark, output_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(_compute_metric_increments(batch_df.filter("is_new")), batch_id)

    catch_up(flag_new_keys(facts, facts.columns), table.parts, write_batch)
    table.compact()
    return cast_decimals_to_doubles(table.read())


def _union_daily_facts(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """Union visitor, order and buyer facts for daily deduplication, avoiding a stream-stream join."""
    user_fields = {"id": "uid", "revenue": to_money(F.lit(0))}
    order_fields = {
        "id": F.col("transaction_id").cast("string"),
        "revenue": to_money("revenue"),
    }
    return union_all(
        df.select(
            GROUP,
            to_calendar_date(time_col).alias("metric_date"),
            explode_cases("counts_as", cases),
        )
        for df, time_col, cases in (
            (visits, "start_ts", {"visitors": user_fields}),
            (orders, "buy_ts", {"n_orders": order_fields, "buyers": user_fields}),
        )
    )


def _compute_metric_increments(facts: DataFrame) -> DataFrame:
    counts = (
        (F.col("counts_as") == name).cast("bigint").alias(name)
        for name in ("visitors", "n_orders", "buyers")
    )
    return facts.select(*DAILY_METRIC_KEYS, *counts, "revenue")
