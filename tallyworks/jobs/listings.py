"""Jobs that import apartment listings and report on their prices."""

from __future__ import annotations

from itertools import accumulate
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.numeric import ratio
from tallyworks.jobs.ingest import parsed_once
from tallyworks.operators.filters import filter_ranges, within_bounds
from tallyworks.operators.quality import null_profile, reconcile_counts
from tallyworks.operators.quantiles import compute_quantiles
from tallyworks.operators.reshape import melt
from tallyworks.plans.listings import OUTLIER_BOUNDS, prepare_listings
from tallyworks.sources import schemas
from tallyworks.sources.csv_files import read_csv
from tallyworks.sources.delimited import STATUS_MALFORMED, read_multi_delimited
from tallyworks.sources.stored import publish, publish_all

SHORT_EXPORT_SCHEMA = """
    row_no bigint, last_price double, total_area double, rooms int, locality_name string,
    days_exposition int
"""
FACTOR_COLUMNS = {
    "floor": "floor_group",
    "weekday": "listed_weekday",
    "month": "listed_month",
    "year": "listed_year",
}


def import_listings(
    spark: SparkSession, listings_text: str, output_dir: str
) -> DataFrame:
    """Read short-format listing files that mix comma and tab delimiters.

    Returns a typed row with a ``status`` for every line, and publishes ``broken_lines``.
    """
    parsed_df = read_multi_delimited(spark, listings_text, SHORT_EXPORT_SCHEMA)
    malformed_df = parsed_df.filter(F.col("status") == STATUS_MALFORMED).select(
        "row_no", "raw_line"
    )
    publish(malformed_df, output_dir, "broken_lines")
    return parsed_df.drop("raw_line")


def price_report(spark: SparkSession, listings_tsv: str, output_dir: str) -> DataFrame:
    """Summarize apartment prices by floor and by listing weekday, month and year.

    Publishes ``missing_values``, ``listings``, ``outlier_stages`` and ``price_factors``, and
    returns ``price_factors``.
    """
    range_checks = (
        within_bounds({name: bounds}) for name, bounds in OUTLIER_BOUNDS.items()
    )
    stages = dict(
        zip(
            ["raw", *OUTLIER_BOUNDS],
            accumulate(range_checks, and_, initial=F.lit(True)),
        )
    )
    export_df = read_csv(
        spark, listings_tsv, schemas.FLAT_LISTINGS_SCHEMA, separator="\t"
    )
    with parsed_once(export_df) as (raw_df,):
        outputs = {
            "listings": prepare_listings(raw_df),
            "missing_values": null_profile(raw_df),
            "outlier_stages": reconcile_counts(raw_df, stages),
        }
        listings = publish_all(spark, outputs, output_dir)["listings"]
    return publish(
        _summarize_prices_by_factor(filter_ranges(listings, OUTLIER_BOUNDS)),
        output_dir,
        "price_factors",
    )


def _summarize_prices_by_factor(listings: DataFrame) -> DataFrame:
    labels = {
        factor: F.col(column).cast("string")
        for factor, column in FACTOR_COLUMNS.items()
    }
    prices = melt(listings, labels, "factor", "label", keep=["last_price"])
    labelled_df = prices.filter(F.col("label").isNotNull())
    return compute_quantiles(
        labelled_df, "last_price", {"median_price": 0.5}, ["factor", "label"]
    ).select(
        "factor",
        "label",
        F.col("n").alias("listings"),
        ratio("total", "n").alias("mean_price"),
        "median_price",
        F.col("total").alias("total_price"),
    )
