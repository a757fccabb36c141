"""Jobs that build the shop's unit economics report and maintain its first-seen visitor table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.jobs.ingest import parsed_once
from tallyworks.operators import audience, cohorts, marketing
from tallyworks.operators.columns import cast_decimals_to_doubles
from tallyworks.sources import schemas
from tallyworks.sources.csv_files import read_csv
from tallyworks.sources.stored import VersionedTable, publish_all
from tallyworks.sources.updates import IncrementalAggregate


def unit_economics_report(
    spark: SparkSession,
    visits_csv: str,
    orders_csv: str,
    costs_csv: str,
    output_dir: str,
) -> DataFrame:
    """Report lifetime value, acquisition cost and return on marketing investment by cohort.

    The exports start with an index column. Publishes ``active_users``, ``retention``,
    ``source_economics`` and ``cohort_economics``, and returns ``cohort_economics``.
    """
    with parsed_once(
        read_csv(spark, visits_csv, schemas.SITE_VISITS_SCHEMA, drop_index=True),
        read_csv(spark, orders_csv, schemas.SITE_ORDERS_SCHEMA, drop_index=True),
        read_csv(
            spark,
            costs_csv,
            schemas.AD_COSTS_SCHEMA,
            drop_index=True,
            line_breaks=False,
        ),
    ) as (visits, orders, costs):
        source_metrics = marketing.source_economics(visits, orders, costs)
        outputs = {
            "active_users": audience.active_users(visits),
            "retention": cohorts.compute_cohort_retention(visits, "uid", "start_ts"),
            "source_economics": cast_decimals_to_doubles(source_metrics),
            "cohort_economics": cast_decimals_to_doubles(
                marketing.compute_cohort_romi(orders, costs)
            ),
        }
        return publish_all(spark, outputs, output_dir)["cohort_economics"]


def merge_first_seen(
    spark: SparkSession, visits_parquet: str, output_dir: str, compact: bool = False
) -> DataFrame:
    """Merge a batch of visits into the stored table of each visitor's first and latest visit.

    The merge is idempotent and order-independent. It writes one row per visitor in the batch
    without reading existing data; ``compact`` then rewrites the table as a single part.
    """
    table = get_first_seen_table(spark, output_dir)
    table.add(
        audience.get_visit_spans(
            spark.read.schema(schemas.SITE_VISITS_SCHEMA).parquet(visits_parquet)
        )
    )
    if compact:
        table.compact()
    return table.read()


def get_first_seen_table(spark: SparkSession, output_dir: str) -> IncrementalAggregate:
    """Return the incremental table maintained by :func:`merge_first_seen`."""
    parts = VersionedTable(spark, f"{output_dir}/first_seen_parts")
    return IncrementalAggregate(parts, audience.merge_visit_spans)
