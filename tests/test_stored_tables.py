from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyworks import workspace
from tallyworks.operators.dashboards import FeedFilter
from tallyworks.operators.rollups import (
    ENGAGEMENT,
    IDS_PER_BLOCK,
    VISITS,
    late_minutes,
    with_lateness,
)
from tallyworks.sources import schemas
from tallyworks.sources.feed_store import FeedStore
from tallyworks.sources.folders import Folder
from tallyworks.sources.stored import VersionedTable
from tallyworks.sources.updates import IncrementalAggregate, upsert_rows
from tallyworks.timerange import TimeRange
from tests.comparison import cast_to_strings, assert_rows
from tests.events import OUTLIER_TIMESTAMPS, MIDNIGHT, make_event, make_event_at, minute

SCHEMA = "k string, n bigint"


@pytest.fixture
def stored(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), partition=F.col("k"))


@pytest.fixture
def store(spark, tmp_path):
    return FeedStore(spark, str(tmp_path))


@pytest.fixture
def log(table):
    """Build a feed log with one event per offset, given in seconds from midnight."""
    return lambda *seconds: table(
        [make_event(n, s) for n, s in enumerate(seconds)], schemas.FEED_LOG_SCHEMA
    )


def read_visits_by_minute(store):
    return store.table(VISITS).read().select("dt", "visits")


def test_read_raises_for_missing_table(stored):
    with pytest.raises(FileNotFoundError):
        stored.read()


def test_upsert_rewrites_only_affected_partitions(table, stored):
    keys = ["a/b=c%20", "", None]
    stored.replace(table([("kept", 1)] + [(key, 1) for key in keys], SCHEMA))
    original_files = stored.read(["kept"]).inputFiles()
    upsert_rows(stored, table([("new", 2)] + [(key, 2) for key in keys], SCHEMA), ["k"])
    assert_rows(stored.read(), [("kept", 1), ("new", 2)] + [(key, 2) for key in keys])
    assert stored.read(["kept"]).inputFiles() == original_files


def test_incremental_totals_accumulate_across_batches(table, stored):
    totals = IncrementalAggregate.of_totals(stored, ["k"])
    totals.add(table([("a", 1), ("a", 2), ("b", None)], SCHEMA), batch_id=0)
    for _ in range(2):
        totals.add(table([("a", 4)], SCHEMA), batch_id=1)
    stored.append(table([("c", 1)], SCHEMA))
    assert_rows(totals.read(), [("a", 7), ("b", None), ("c", 1)])
    totals.compact()
    assert_rows(stored.read(), [("a", 7), ("b", None), ("c", 1)])
    assert stored.version().batch_id == 1


def test_writer_deletes_only_its_own_superseded_data(spark, table, stored):
    VersionedTable(spark, stored.path).replace(table([("earlier run", 1)], SCHEMA))
    snapshot_df = stored.read()
    for n in (2, 3):
        stored.replace(table([("a", n)], SCHEMA))
    assert len(stored.superseded_folders()) == 2
    stored.discard_own_superseded()
    assert len(stored.superseded_folders()) == 1
    assert_rows(snapshot_df.union(stored.read()), [("earlier run", 1), ("a", 3)])


def test_failed_write_leaves_table_unchanged(table, stored):
    stored.replace(table([("a", 1)], SCHEMA))
    with pytest.raises(PySparkException, match="lost"):
        stored.replace(
            stored.read().withColumn("n", F.raise_error("lost").cast("bigint"))
        )
    assert_rows(stored.read(), [("a", 1)])


def test_replace_preserves_reader_snapshot_and_superseded_files(table, stored):
    stored.replace(table([("a", 1)], SCHEMA))
    snapshot_df = stored.read()
    stored.replace(table([("b", 2)], SCHEMA))
    assert_rows(snapshot_df, [("a", 1)])
    assert_rows(stored.read(), [("b", 2)])
    (superseded_dir,) = stored.superseded_folders()
    assert all(superseded_dir in path for path in snapshot_df.inputFiles())


def test_append_rejects_schema_mismatch(table, stored):
    stored.replace(table([("a", 1)], SCHEMA))
    with pytest.raises(ValueError, match="schema"):
        stored.append(table([("a", "one")], "k string, n string"))


def test_version_file_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_mock_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        workspace.shared_folder(
            make_mock_session({"spark.checkpoint.dir": "hdfs:///x/"})
        )
        == "hdfs:///x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(make_mock_session({}))


def test_adjacent_and_repeated_refreshes_match_single_refresh(store, log):
    events = log(*range(-200, 200, 10))
    for start, end in ((-2, 0), (1, 2), (1, 2)):
        store.refresh(events, TimeRange(minute(start), minute(end)))
    for rollup in (VISITS, ENGAGEMENT):
        all_rows = rollup.build(events).collect()
        expected = [row for row in all_rows if minute(-2) <= row.dt <= minute(2)]
        assert_rows(store.table(rollup).read(), expected)


def test_refresh_adds_late_events_and_removes_deleted_events(store, log):
    store.rebuild(log(-60, 60, 600))
    store.refresh(log(60, 61), TimeRange(minute(-5), minute(5)))
    assert_rows(read_visits_by_minute(store), [(minute(1), 2), (minute(10), 1)])


def test_refresh_can_be_retried_after_failure_between_table_commits(
    store, log, monkeypatch
):
    time_range = TimeRange(minute(0), minute(5))
    original_commit = VersionedTable._commit
    store.rebuild(log(600))

    def fail_engagement_commit(table, version):
        if table.path.endswith(ENGAGEMENT.name):
            raise InterruptedError
        original_commit(table, version)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "_commit", fail_engagement_commit)
        store.refresh(log(60, 600), time_range)
    assert store.table(ENGAGEMENT).read().count() == 1
    store.refresh(log(60, 600), time_range)
    assert [store.table(rollup).read().count() for rollup in (VISITS, ENGAGEMENT)] == [
        2,
        2,
    ]


def test_backfill_is_idempotent(table, store, log, either_size):
    store.rebuild(log(0, 600))
    full_log_df = log(0, 600, 29, -86_400, 601)
    minutes = table([(minute(0),), (minute(-1_440),)], "dt timestamp_ntz")
    changes = store.reload_minutes(VISITS, full_log_df, minutes)
    assert_rows(
        changes.drop(*VISITS.dimensions), [(minute(0), 1, 2), (minute(-1_440), 0, 1)]
    )
    assert store.reload_minutes(VISITS, full_log_df, minutes).isEmpty()
    assert_rows(
        read_visits_by_minute(store),
        [(minute(-1_440), 1), (minute(0), 2), (minute(10), 1)],
    )


def test_backfill_handles_outlier_timestamps(table, store):
    events = [
        *(make_event_at(n, ts) for n, ts in enumerate(OUTLIER_TIMESTAMPS)),
        make_event(9, 0),
    ]
    full_log_df = table(events, schemas.FEED_LOG_SCHEMA)
    store.rebuild(with_lateness(full_log_df).filter("not is_late"))
    assert (
        store.reload_minutes(
            VISITS, full_log_df, late_minutes(with_lateness(full_log_df))
        ).count()
        == 3
    )
    assert_rows(
        cast_to_strings(store.table(VISITS).read()),
        cast_to_strings(VISITS.build(full_log_df)).collect(),
    )


def test_dashboard_filters_list_stored_values_and_default_to_all(store, log):
    store.rebuild(log(-86_400, 60, 61))
    count_and_time_range = 3, minute(-1_440), minute(1)
    choices = [
        ("item_topic", "pets", *count_and_time_range),
        ("age_segment", "18-25", *count_and_time_range),
    ]
    assert_rows(store.choices(), choices)
    sources = store.panels().filter("panel = 'sources'")
    assert_rows(sources, [("sources", "news", minute(-1_440), 3.0, 1.0)])


def test_late_events_are_detected_across_id_blocks(table, either_size):
    seconds = [1_000, 400, 399, 2_000, 1_399, 1_400]
    events = [
        make_event(n * IDS_PER_BLOCK * 2 // 3, second)
        for n, second in enumerate(seconds)
    ]
    late_df = with_lateness(table(events[::-1], schemas.FEED_LOG_SCHEMA)).filter(
        "is_late"
    )
    assert_rows(
        late_df.select("event_id", "late_by_ms"),
        [(events[n][0], 601_000) for n in (2, 4)],
    )


def test_depth_panel_averages_rollup_rows_and_normalizes_by_max(table, store):
    user_counts = {(0, "show"): 10, (60, "show"): 30, (0, "click"): 5}
    events = [
        make_event(0, *key, user)
        for key, count in user_counts.items()
        for user in range(count)
    ]
    store.rebuild(table(events, schemas.FEED_LOG_SCHEMA))
    time_range = TimeRange(MIDNIGHT, minute(1))

    depth = store.panels(FeedFilter(["pets"], ["18-25"], time_range)).filter(
        "panel = 'depth'"
    )
    assert_rows(depth.drop("panel", "dt"), [("show", 20.0, 1.0), ("click", 5.0, 0.25)])
    assert store.panels(FeedFilter([], ["18-25"], time_range)).isEmpty()


def test_upsert_evaluates_source_once(spark, tmp_path, saved_plans):
    target = VersionedTable(spark, f"{tmp_path}/totals")
    target.replace(spark.range(2).selectExpr("id", "'old' AS note"))
    updates_df = spark.range(1, 3).selectExpr("if(id = 1, null, 'new') AS note", "id")
    upsert_rows(target, updates_df, ["id"])
    assert saved_plans[-1].count("Range (1, 3") == 1
    assert_rows(target.read(), [(0, "old"), (1, None), (2, "new")])
