"""Call totals per operator, updated incrementally from a stream of call statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.scorecards import (
    with_operator_kpis,
    aggregate_operator_totals,
    filter_valid_calls,
)
from tallyworks.sources import schemas
from tallyworks.sources.stored import VersionedTable
from tallyworks.sources.updates import IncrementalAggregate
from tallyworks.streaming.runner import catch_up, flag_new_keys, read_landing_stream


def get_operator_totals_table(
    spark: SparkSession, output_dir: str
) -> IncrementalAggregate:
    """Return the table maintained by :func:`update_operator_totals`."""
    parts = VersionedTable(spark, f"{output_dir}/operator_total_parts")
    return IncrementalAggregate.of_totals(parts, ["operator_id"])


def update_operator_totals(
    spark: SparkSession, landing_dir: str, output_dir: str, compact: bool = False
) -> DataFrame:
    """Update the operator totals and return them with each operator's wait share.

    A batch writes one row for each operator in it; ``compact`` then merges the partial aggregates.
    Duplicates are dropped however late they arrive, so every distinct row stays in the state
    store, which is distributed across the executors' disks.
    """
    calls = filter_valid_calls(
        read_landing_stream(spark, landing_dir, schemas.CALL_STATS_SCHEMA)
    )
    table = get_operator_totals_table(spark, output_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(aggregate_operator_totals(batch_df.filter("is_new")), batch_id)

    catch_up(flag_new_keys(calls, calls.columns), table.parts, write_batch)
    if compact:
        table.compact()
    return with_operator_kpis(table.read()).select(
        "operator_id", "n_rows", "calls", "missed_rows", "wait_seconds", "wait_share"
    )
