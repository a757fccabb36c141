"""Analysis of flats listed for sale: data quality and price drivers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.categories import ALL, classify_position
from tallyworks.functions.core import all_not_null
from tallyworks.functions.numeric import ratio, round_half_even
from tallyworks.functions.temporal import to_calendar_date, parse_timestamp
from tallyworks.operators import quality
from tallyworks.operators.aggregates import aggregate
from tallyworks.operators.cleaning import fill_missing_where
from tallyworks.operators.columns import select_columns
from tallyworks.operators.correlation import compute_target_correlations
from tallyworks.operators.filters import filter_ranges
from tallyworks.operators.histograms import Bins, compute_histogram
from tallyworks.operators.quantiles import compute_box_stats, describe
from tallyworks.operators.ranking import (
    get_min_max_rows,
    build_descending_order,
    get_top_k,
)
from tallyworks.operators.reshape import explode_groups
from tallyworks.sources.tables import load_table

CAPITAL = "Korvessa"

# Radius of the capital's centre, and the radius within which a listing counts parks and ponds.
CENTRE_RADIUS_KM = 3
NEARBY_RADIUS_METRES = 3_000

# Listings outside these inclusive bounds are outliers.
OUTLIER_BOUNDS = {
    "total_area": (20, 120),
    "ceiling_height": (2.5, 5),
    "rooms": (None, 9),
    "last_price": (None, 200_000_000),
}

# The number of bins and the range of each histogram.
HISTOGRAM_BINS = {
    "total_area": Bins(50, 20, 120),
    "last_price": Bins(100, 0, 20_000_000),
    "rooms": Bins(35, 0, 9),
    "ceiling_height": Bins(100, 2.5, 5),
    "days_exposition": Bins(130, 0, 1_000),
}

PRICE_FACTORS = (
    "total_area",
    "rooms",
    "floor_no",
    "city_centers_nearest",
    "days_exposition",
)
DATE_PARTS = {
    "listed_weekday": F.weekday,
    "listed_month": F.month,
    "listed_year": F.year,
}


def prepare_listings(listings: DataFrame) -> DataFrame:
    """Fill nulls that have an obvious default and derive the columns used in price analysis.

    A null balcony count means no balcony. A null pond distance becomes 0 if no pond is nearby.
    """
    filled = fill_missing_where(
        listings.fillna({"balcony": 0, "is_apartment": False}),
        "ponds_nearest",
        F.col("ponds_around3000") == 0,
        0.0,
    )
    derived_cols = {
        "square_price": ratio("last_price", "total_area"),
        "living_share": round_half_even(ratio("living_area", "total_area"), 2),
        "kitchen_share": round_half_even(ratio("kitchen_area", "total_area"), 2),
        "listed_on": to_calendar_date(parse_timestamp("first_day_exposition")),
    }
    return (
        filled.withColumns(derived_cols)
        .withColumns(
            {
                name: extract_part("listed_on")
                for name, extract_part in DATE_PARTS.items()
            }
        )
        .withColumn("floor_group", classify_position("floor_no", "floors_total"))
    )


def enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputed and derived columns for every listing."""
    return prepare_listings(_load_listings(spark, data_dir)).select(
        "row_no",
        "balcony",
        "is_apartment",
        "ponds_nearest",
        "square_price",
        "living_share",
        "kitchen_share",
        "listed_on",
        *DATE_PARTS,
        "floor_group",
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, zeros and distinct values in each raw column."""
    return quality.profile_columns(
        select_columns(_load_listings(spark, data_dir), drop=["row_no"])
    )


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings that violate each consistency rule."""
    rules = {
        "floor_below_roof": F.col("floor_no") <= F.col("floors_total"),
        "parts_within_area": F.col("living_area") + F.col("kitchen_area")
        <= F.col("total_area"),
    }
    for amenity in ("parks", "ponds"):
        is_near = F.col(f"{amenity}_nearest") <= NEARBY_RADIUS_METRES
        rules[f"{amenity}_counted_if_near"] = is_near == (
            F.col(f"{amenity}_around3000") > 0
        )
    return quality.check_rules(_load_listings(spark, data_dir), rules)


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of area, price, room count, ceiling height and days on market."""
    return compute_histogram(_load_listings(spark, data_dir), HISTOGRAM_BINS)


def time_on_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of days on market, to identify unusually fast or slow sales."""
    box_stats = compute_box_stats(_load_listings(spark, data_dir), "days_exposition")
    return box_stats.withColumnRenamed("n", "listings")


def top_localities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` localities by listing count, with their mean price per square metre."""
    agg_exprs = {
        "listings": F.count("*"),
        "mean_square_price": F.avg(ratio("last_price", "total_area")),
    }
    locality_stats = aggregate(
        _load_listings_without_outliers(spark, data_dir), ["locality_name"], agg_exprs
    )
    return get_top_k(
        locality_stats, build_descending_order("listings", "locality_name"), k
    )


def price_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest- and lowest-priced listings after removing outliers, including ties."""
    prices = _load_listings_without_outliers(spark, data_dir).select(
        "row_no", "locality_name", "last_price"
    )
    return get_min_max_rows(prices, "last_price")


def distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listing count and mean price by distance from the capital's centre, in whole km."""
    capital_listings = _load_listings_without_outliers(spark, data_dir).filter(
        _in_capital() & all_not_null(["city_centers_nearest"])
    )
    stats_by_km = aggregate(
        capital_listings.withColumn("km", _km_from_centre().cast("bigint")),
        ["km"],
        {"listings": F.count("*"), "mean_price": F.avg("last_price")},
    )
    return stats_by_km.withColumn("is_centre", F.col("km") <= CENTRE_RADIUS_KM)


def centre_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare area, price, rooms and ceiling height between the centre and the whole capital."""
    capital_listings = _load_listings_without_outliers(spark, data_dir).filter(
        _in_capital()
    )
    return describe(
        explode_groups(capital_listings, "area", _capital_area_filters()),
        list(OUTLIER_BOUNDS),
        ["area"],
    )


def price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate price with each price factor for all listings, the capital and its centre."""
    area_filters = {ALL: F.lit(True), **_capital_area_filters()}
    listings = explode_groups(
        _load_listings_without_outliers(spark, data_dir), "area", area_filters
    )
    return compute_target_correlations(listings, "last_price", PRICE_FACTORS, ["area"])


def date_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate price with the weekday, month and year of the listing date."""
    listings = prepare_listings(_load_listings_without_outliers(spark, data_dir))
    return compute_target_correlations(listings, "last_price", list(DATE_PARTS))


def _load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "flat_listings")


def _load_listings_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_ranges(_load_listings(spark, data_dir), OUTLIER_BOUNDS)


def _in_capital() -> Column:
    return F.col("locality_name") == CAPITAL


def _km_from_centre() -> Column:
    return round_half_even(F.col("city_centers_nearest") / 1000)


def _capital_area_filters() -> dict[str, Column]:
    return {
        "city": _in_capital(),
        "centre": _in_capital() & (_km_from_centre() <= CENTRE_RADIUS_KM),
    }
