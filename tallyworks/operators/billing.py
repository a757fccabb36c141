"""Metering and billing of mobile usage.

A usage record has ``user_id``, ``service``, ``usage_date`` and ``amount``. The amount is in minutes
for a ``call``, in megabytes for an ``internet`` session, and unused for a ``message``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.core import all_of
from tallyworks.functions.numeric import or_zero, round_half_even
from tallyworks.functions.temporal import month_start
from tallyworks.operators.aggregates import aggregate
from tallyworks.operators.joins import LookupTable, equi_join
from tallyworks.operators.reshape import aggregate_cases

MB_PER_GB = 1024
BILLED_MEASURES = ("minutes", "messages", "mb")

# Eligibility checks that a user-month must pass, in order, to be billed.
BILLING_STAGES = [
    "any_service",
    "calls",
    "calls_and_messages",
    "all_services",
    "known_user",
    "billed",
]

# A tariff defines a monthly fee, included allowances and overage rates.
TARIFF_SCHEMA = """
    tariff string, fee double, minutes_included bigint, messages_included bigint,
    mb_included bigint, per_minute double, per_message double, per_gb double
"""


def aggregate_monthly_usage(records: DataFrame) -> DataFrame:
    """Compute monthly usage per user for all three services in one batch or streaming aggregation.

    Calls and sessions are rounded up individually, and those without a positive amount are
    excluded. Unused services are reported as zero.
    """
    service = F.col("service")
    has_usage = F.col("amount") > 0
    is_call = (service == "call") & has_usage
    is_session = (service == "internet") & has_usage
    is_message = service == "message"
    return (
        records.filter(
            F.col("usage_date").isNotNull() & (is_call | is_message | is_session)
        )
        .groupBy("user_id", month_start("usage_date").alias("usage_month"))
        .agg(
            F.count_if(is_call).alias("calls"),
            F.sum(F.when(is_call, F.ceil("amount")).otherwise(0)).alias("minutes"),
            F.count_if(is_message).alias("messages"),
            F.count_if(is_session).alias("sessions"),
            F.sum(F.when(is_session, F.ceil("amount")).otherwise(0)).alias("mb"),
        )
    )


def enrich_usage(usage: DataFrame, users: DataFrame) -> DataFrame:
    """Add each user's ``city`` and ``tariff`` to metered usage; both are null for unknown users."""
    return equi_join(users.select("user_id", "city", "tariff"), usage, how="right")


def compute_monthly_bills(
    usage: DataFrame, users: DataFrame, tariffs: DataFrame, all_services: bool = True
) -> DataFrame:
    """Compute monthly bills for users on a known tariff, rounded half-even to cents.

    Data overage is prorated. With ``all_services``, only user-months with call, message and data
    usage are billed.
    """
    if all_services:
        usage = usage.filter(all_of(F.col(measure) > 0 for measure in BILLED_MEASURES))
    charge = (
        F.col("fee")
        + _overage("minutes") * F.col("per_minute")
        + _overage("messages") * F.col("per_message")
        + _overage("mb") / MB_PER_GB * F.col("per_gb")
    )
    return (
        LookupTable(tariffs)
        .join_onto(enrich_usage(usage, users), ["tariff"])
        .select(
            "user_id",
            F.col("usage_month").alias("bill_month"),
            "city",
            "tariff",
            "calls",
            *BILLED_MEASURES,
            round_half_even(charge, 2).alias("revenue"),
        )
    )


def trace_billing(usage: DataFrame, users: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Add ``city``, ``tariff`` and the number of ``BILLING_STAGES`` ``passed`` to each user-month.

    ``dropped_at`` is the first failed stage, or null if the user-month is billed.
    """
    known_users_df = users.select(
        "user_id", "city", "tariff", F.lit(True).alias("is_known")
    )
    tariff_lookup = LookupTable(
        tariffs.select("tariff", F.lit(True).alias("is_priced")).distinct()
    )
    user_months_df = equi_join(
        tariff_lookup.join_onto(known_users_df, ["tariff"], "left"), usage, how="right"
    )
    checks = [
        F.lit(True),
        *(F.col(name) > 0 for name in BILLED_MEASURES),
        "is_known",
        "is_priced",
    ]
    check_results = F.array(
        *(F.coalesce(check, F.lit(False)) for check in checks), F.lit(False)
    )
    n_passed = (F.array_position(check_results, False) - 1).cast("int")
    dropped_at = F.get(F.lit(BILLING_STAGES), n_passed)
    return user_months_df.select(
        *usage.columns,
        "city",
        "tariff",
        n_passed.alias("passed"),
        dropped_at.alias("dropped_at"),
    )


def reconcile_billing(trace_df: DataFrame) -> DataFrame:
    """Total the user-months, users and usage left after each stage of :func:`trace_billing`."""
    stage_no = F.explode(F.sequence(F.lit(1), F.col("passed")))
    measures = {
        "user_months": F.lit(1),
        "without_city": F.col("city").isNull().cast("int"),
        **{name: F.col(name) for name in BILLED_MEASURES},
    }
    sums = {name: F.sum(measure) for name, measure in measures.items()}
    user_stages_df = aggregate(
        trace_df.withColumn("stage_no", stage_no), ["user_id", "stage_no"], sums
    )

    def sum_at_stage(position: int, measure: Column) -> Column:
        return or_zero(F.sum(F.when(F.col("stage_no") == max(position, 1), measure)))

    user_months = F.col("user_months")
    cases = {
        position: {
            "stage": F.lit(stage),
            "user_months": sum_at_stage(position, user_months),
            "users": sum_at_stage(position, F.lit(1)),
            "removed": sum_at_stage(position - 1, user_months)
            - sum_at_stage(position, user_months),
        }
        | {name: sum_at_stage(position, F.col(name)) for name in measures}
        for position, stage in enumerate(BILLING_STAGES, start=1)
    }
    return aggregate_cases(user_stages_df, "stage_no", cases)


def _overage(measure: str) -> Column:
    return F.greatest(F.col(measure) - F.col(f"{measure}_included"), F.lit(0))
