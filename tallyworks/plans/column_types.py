"""Data quality checks to run before casting columns or relying on their timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.temporal import strip_offset
from tallyworks.operators import quality
from tallyworks.operators.reshape import union_all, union_labelled
from tallyworks.sources.tables import load_table

# Target column types requested by analysts, keyed by table.
TARGET_TYPES = {
    "flat_listings": {
        "total_area": "integer",
        "floors_total": "integer",
        "balcony": "integer",
        "airports_nearest": "integer",
        "parks_around3000": "integer",
        "ponds_around3000": "integer",
        "days_exposition": "integer",
    },
    "game_titles": {"user_score": "number"},
}

# Date and timestamp columns and their parsers, keyed by table.
TIME_COLUMNS = {
    "site_visits": {"start_ts": F.col, "end_ts": F.col},
    "site_orders": {"buy_ts": F.col},
    "ad_costs": {"dt": F.col},
    "call_stats": {"call_date": strip_offset},
}


def castability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns can be cast to their target type and why the others cannot."""
    return union_all(
        quality.check_castability(load_table(spark, data_dir, table), target_types)
        for table, target_types in TARGET_TYPES.items()
    )


def time_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and date range of the shop and call-centre time columns."""
    profiles = {
        table: quality.profile_time_columns(
            load_table(spark, data_dir, table),
            {name: parse(name) for name, parse in parsers.items()},
        )
        for table, parsers in TIME_COLUMNS.items()
    }
    return union_labelled(profiles, "table_name")
