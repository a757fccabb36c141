"""Job that compares the music service's top genres across cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.categories import ALL, in_daypart
from tallyworks.jobs.ingest import parsed_once
from tallyworks.operators.filters import filter_in
from tallyworks.operators.quality import (
    duplicate_report,
    null_profile,
    assert_no_violations,
)
from tallyworks.operators.ranking import get_top_k_by_frequency
from tallyworks.operators.reshape import explode_groups, union_labelled
from tallyworks.plans.music import GENRE_SYNONYMS, clean_plays
from tallyworks.sources import schemas
from tallyworks.sources.csv_files import read_csv
from tallyworks.sources.stored import publish, publish_all

# Start and end of the working week, as (weekday, start time, end time). Both times are exclusive.
DAYPARTS = {
    "monday_morning": ("Monday", "07:00:00", "11:00:00"),
    "friday_evening": ("Friday", "17:00:00", "23:00:00"),
}
TOP_K = 10


def city_taste_report(
    spark: SparkSession, plays_csv: str, output_dir: str
) -> DataFrame:
    """List each city's most played genres: overall, on Monday morning and on Friday evening.

    The export starts with an index column, and its other columns are mapped by position. Publishes
    ``plays``, ``nulls``, ``repeats`` and ``top_genres``, and returns ``top_genres``.
    """
    export_df = read_csv(
        spark, plays_csv, schemas.MUSIC_PLAYS_SCHEMA, drop_index=True, by_position=True
    )
    with parsed_once(export_df) as (raw_df,):
        plays = publish(clean_plays(raw_df), output_dir, "plays")
        assert_no_violations(
            filter_in(plays, {"genre_name": GENRE_SYNONYMS}), "a genre synonym remains"
        )
        outputs = {
            name: union_labelled(
                {"raw": report_fn(raw_df), "clean": report_fn(plays)}, "stage"
            )
            for name, report_fn in (
                ("nulls", null_profile),
                ("repeats", duplicate_report),
            )
        }
        outputs["top_genres"] = _get_top_genres(plays)
        return publish_all(spark, outputs, output_dir)["top_genres"]


def _get_top_genres(plays: DataFrame) -> DataFrame:
    slot_filters = {
        name: in_daypart("weekday", "play_time", *slot)
        for name, slot in DAYPARTS.items()
    }
    plays_by_slot = explode_groups(plays, "slot", {ALL: F.lit(True), **slot_filters})
    return get_top_k_by_frequency(
        plays_by_slot, ["city", "slot"], "genre_name", TOP_K, "plays"
    )
