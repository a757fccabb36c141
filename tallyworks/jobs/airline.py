"""Jobs for analyzing airline ticket demand around music festivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.jobs.ingest import parsed_once
from tallyworks.operators.demand import run_festival_t_test
from tallyworks.sources.csv_files import read_csv
from tallyworks.sources.html_tables import parse_html_tables
from tallyworks.sources.stored import publish, publish_all

PAGES_SCHEMA = "page_id bigint, html string"
WEEKLY_TICKETS_SCHEMA = "week_start date, ticket_amount bigint, festival_name string"


def festival_table(
    spark: SparkSession,
    pages_parquet: str,
    output_dir: str,
    table_id: str = "best_festivals",
) -> DataFrame:
    """Extract the list of festivals from stored web pages.

    Publishes ``page_problems`` (malformed pages) and ``festival_cells``, and returns the latter.
    """
    pages = spark.read.schema(PAGES_SCHEMA).parquet(pages_parquet)
    with parsed_once(parse_html_tables(pages, "page_id", "html", table_id)) as (
        parsed,
    ):
        outputs = {
            "page_problems": parsed.select(
                "page_id", F.explode("problems").alias("problem")
            ),
            "festival_cells": parsed.select("page_id", F.inline("cells")),
        }
        return publish_all(spark, outputs, output_dir)["festival_cells"]


def festival_demand(spark: SparkSession, weeks_csv: str, output_dir: str) -> DataFrame:
    """Test whether ticket sales differ in festival weeks, and publish the result as ``verdict``."""
    weekly_sales = read_csv(spark, weeks_csv, WEEKLY_TICKETS_SCHEMA)
    return publish(run_festival_t_test(weekly_sales), output_dir, "verdict")
