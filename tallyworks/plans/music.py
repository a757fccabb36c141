"""Data profiling and listening activity reports for a music service's play log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.categories import UNKNOWN
from tallyworks.functions.text import whole_word_pattern
from tallyworks.operators import quality
from tallyworks.operators.cleaning import replace_values
from tallyworks.operators.filters import filter_regex
from tallyworks.operators.reshape import crosstab
from tallyworks.sources.tables import load_table

# Maps alternative genre spellings to their canonical name.
GENRE_SYNONYMS = {"hip": "hiphop", "hop": "hiphop", "hip-hop": "hiphop"}
LOGGED_WEEKDAYS = ("Monday", "Wednesday", "Friday")
VERSION_KEYWORDS = ("live", "remix")


def clean_plays(plays: DataFrame) -> DataFrame:
    """Fill null names with ``unknown``, drop null genres, deduplicate and normalize genres."""
    filled = plays.fillna({"track_name": UNKNOWN, "artist_name": UNKNOWN})
    deduplicated = filled.filter(F.col("genre_name").isNotNull()).distinct()
    return replace_values(deduplicated, "genre_name", GENRE_SYNONYMS)


def text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null count, distinct count and mode of each raw column."""
    plays = _load_plays(spark, data_dir)
    return quality.profile_text_columns(plays, plays.columns)


def city_weekday_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays by city and weekday."""
    weekday_columns = {weekday: weekday.lower() for weekday in LOGGED_WEEKDAYS}
    return crosstab(
        clean_plays(_load_plays(spark, data_dir)), "city", "weekday", weekday_columns
    )


def live_and_remix_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays of live versions and remixes, with the keyword matched in the track name."""
    pattern = whole_word_pattern(VERSION_KEYWORDS)
    matches = filter_regex(
        _load_plays(spark, data_dir), "track_name", pattern, match="matched_word"
    )
    return matches.withColumn("matched_word", F.lower("matched_word"))


def _load_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "music_plays")
