"""Data quality checks for an experiment's raw orders and visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.core import alias_columns
from tallyworks.functions.numeric import to_money
from tallyworks.functions.temporal import to_calendar_date
from tallyworks.operators.aggregates import aggregate
from tallyworks.operators.experiments import GROUP, TEST_GROUPS
from tallyworks.operators.reshape import union_all
from tallyworks.sources.tables import inline_table


def count_rows_outside_experiment(df: DataFrame) -> DataFrame:
    """Return one row counting the records with a null group and with a group other than A or B."""
    return df.agg(
        F.count_if(F.col(GROUP).isNull()).alias("no_group"),
        F.count_if(~_is_in_experiment()).alias("other_group"),
    )


def build_group_membership(orders: DataFrame, visits: DataFrame) -> DataFrame:
    """Aggregate visits and orders to one row per group and ``uid``, including a null ``uid``.

    ``is_shared`` flags users who also have a visit or an order in the other group.
    """
    deduped_visits = _deduplicate_with_counts(visits, "visit_rows").withColumn(
        "time", F.col("start_ts")
    )
    deduped_orders = _deduplicate_with_counts(orders, "order_rows").withColumn(
        "time", F.col("buy_ts")
    )
    agg_exprs = {
        "visit_rows": F.sum("visit_rows"),
        "distinct_visits": F.count("visit_rows"),
        "order_rows": F.sum("order_rows"),
        "distinct_orders": F.count("order_rows"),
        "revenue": F.sum(to_money("revenue")),
        "bought_early": F.min("buy_ts") < F.min("start_ts"),
        "first_date": to_calendar_date(F.min("time")),
        "last_date": to_calendar_date(F.max("time")),
    }
    members = (
        union_all([deduped_visits, deduped_orders])
        .groupBy(GROUP, "uid")
        .agg(*alias_columns(agg_exprs))
    )
    n_groups = F.count("uid").over(Window.partitionBy("uid"))
    return members.withColumn("is_shared", n_groups > 1)


def audit_groups(members: DataFrame) -> DataFrame:
    """Summarize :func:`build_group_membership` output per group, with zeros for an empty group."""
    has_uid = F.col("uid").isNotNull()
    is_visitor, is_buyer = (
        has_uid & (F.col(f"distinct_{kind}") > 0) for kind in ("visits", "orders")
    )
    agg_exprs = {
        "visit_rows": F.sum("visit_rows"),
        "repeated_visits": F.sum("visit_rows") - F.sum("distinct_visits"),
        "order_rows": F.sum("order_rows"),
        "repeated_orders": F.sum("order_rows") - F.sum("distinct_orders"),
        "visitors": F.count_if(is_visitor),
        "buyers": F.count_if(is_buyer),
        "shared_users": F.count_if("is_shared"),
        "shared_revenue": F.sum(F.when(F.col("is_shared"), F.col("revenue"))).cast(
            "double"
        ),
        "unseen_buyers": F.count_if(is_buyer & ~is_visitor),
        "early_buyers": F.count_if(is_buyer & F.col("bought_early")),
        "first_date": F.min("first_date"),
        "last_date": F.max("last_date"),
    }
    groups = inline_table(
        members.sparkSession, zip(TEST_GROUPS.values()), f"{GROUP} string"
    )
    return groups.join(
        F.broadcast(aggregate(members, [GROUP], agg_exprs)), GROUP, "left"
    ).fillna(0)


def _is_in_experiment() -> Column:
    return F.col(GROUP).isin(*TEST_GROUPS.values())


def _deduplicate_with_counts(df: DataFrame, count_col: str) -> DataFrame:
    return (
        df.filter(_is_in_experiment())
        .groupBy(*df.columns)
        .agg(F.count("*").alias(count_col))
    )
