"""Test that streams converge to their batch results despite late data, duplicates and crashes."""

import os
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyworks.operators.rollups import ENGAGEMENT, VISITS
from tallyworks.sources import schemas
from tallyworks.sources.feed_store import FeedStore
from tallyworks.sources.stored import VersionedTable
from tallyworks.streaming.calls import get_operator_totals_table, update_operator_totals
from tallyworks.streaming.experiment import update_daily_metrics
from tallyworks.streaming.feed import RollupStream
from tallyworks.streaming.mobile import update_bills
from tallyworks.streaming.runner import BATCH_BYTES_SETTING, STREAM_SETTINGS
from tests.comparison import cast_to_strings, assert_rows
from tests.events import OUTLIER_TIMESTAMPS, make_event, make_event_at, minute


@pytest.fixture
def deliver(table, tmp_path):
    """Append rows as one Parquet file to a table's landing directory and return the directory."""

    def write_batch(table_name, *rows):
        landing_dir = f"{tmp_path}/{table_name}"
        table(rows, schemas.TABLE_SCHEMAS[table_name]).coalesce(1).write.mode(
            "append"
        ).parquet(landing_dir)
        return landing_dir

    return write_batch


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


@pytest.mark.parametrize("rollup", [VISITS, ENGAGEMENT], ids=lambda rollup: rollup.name)
def test_updates_open_windows_and_backfills_closed_windows(
    spark, table, deliver, output, rollup
):
    batches = [
        [make_event(1, 0), make_event(2, 3_600), make_event(3, 3_660, user=None)],
        [make_event(4, 3_600)],
        [make_event(5, 3_600, user=2), make_event(6, 0, user=2), make_event(7, -120)],
    ]
    for events in batches:
        stream = RollupStream(spark, rollup, deliver("feed_log", *events), output)
        stream.catch_up()
    expected = rollup.build(table(sum(batches, []), schemas.FEED_LOG_SCHEMA)).collect()

    assert_rows(stream.late_minutes.read(), [(minute(0),), (minute(-2),)])
    assert {row for row in expected if row.dt > minute(0)} <= set(
        stream.table.read().collect()
    )
    stream.repair()
    assert_rows(stream.table.read(), expected)
    assert stream.late_minutes.read().isEmpty()
    assert all(spark.conf.get(key, None) is None for key in STREAM_SETTINGS)


@pytest.mark.parametrize("rollup", [VISITS, ENGAGEMENT], ids=lambda rollup: rollup.name)
def test_stream_does_not_double_count_events_after_batch_rebuild(
    spark, deliver, output, rollup
):
    landing_dir = deliver("feed_log", make_event(1, 0), make_event(2, 0, user=2))
    FeedStore(spark, output).rebuild(spark.read.parquet(landing_dir))
    stream = RollupStream(spark, rollup, landing_dir, output)
    stream.catch_up()
    assert_rows(stream.table.read().select(rollup.measure), [(2,)])


@pytest.mark.parametrize("rollup", [VISITS, ENGAGEMENT], ids=lambda rollup: rollup.name)
def test_outlier_timestamps_do_not_block_later_batches(
    spark, table, deliver, output, tmp_path, rollup
):
    batches = [
        [make_event(1, 0)],
        [make_event_at(2 + n, ts) for n, ts in enumerate(OUTLIER_TIMESTAMPS)],
        [make_event(10, 60), make_event(11, 7_200)],
        [
            make_event(12, 7_200, user=2),
            make_event(13, 7_260),
            make_event_at(14, OUTLIER_TIMESTAMPS[3]),
        ],
    ]
    for events in batches:
        stream = RollupStream(spark, rollup, deliver("feed_log", *events), output)
        stream.catch_up()
    current_day_df = stream.table.read(["2019-09-24"]).select("dt", rollup.measure)
    assert_rows(
        current_day_df,
        [(minute(0), 1), (minute(1), 1), (minute(120), 2), (minute(121), 1)],
    )

    RollupStream(spark, rollup, f"{tmp_path}/no_files_here", output).repair()
    expected_df = rollup.build(table(sum(batches, []), schemas.FEED_LOG_SCHEMA))
    assert_rows(
        cast_to_strings(stream.table.read()), cast_to_strings(expected_df).collect()
    )
    assert expected_df.count() == 8


def test_first_batch_without_valid_events_produces_empty_rollup(spark, deliver, output):
    stream = RollupStream(
        spark, VISITS, deliver("feed_log", make_event_at(1, None)), output
    )
    stream.catch_up()
    stream.repair()
    assert stream.table.read().isEmpty()


@pytest.fixture(params=[False, True], ids=["before_write", "after_write"])
def crash_at(request, monkeypatch):
    """Return a context manager that fails a stream just before or after the named table's commit."""
    original_commit = VersionedTable._commit

    @contextmanager
    def inject_crash(table_name):
        def crash_on_commit(table, version):
            if request.param or not table.path.endswith(table_name):
                original_commit(table, version)
            if table.path.endswith(table_name):
                raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(VersionedTable, "_commit", crash_on_commit)
            yield

    return inject_crash


def test_operator_totals_count_rows_exactly_once_after_crash(
    spark, deliver, output, crash_at
):
    answered_row, missed_row = [
        (1, "day", "in", False, 7, is_missed, 2, 30, 40) for is_missed in (False, True)
    ]
    update_operator_totals(
        spark, deliver("call_stats", answered_row, answered_row), output
    )
    with crash_at("parts"):
        update_operator_totals(
            spark, deliver("call_stats", answered_row, missed_row), output
        )

    totals = update_operator_totals(
        spark, deliver("call_stats", missed_row), output, compact=True
    )
    assert_rows(totals, [(7, 2, 4, 1, 20, 0.25)])


@pytest.mark.parametrize(
    ("rollup", "name"), [(VISITS, "condensed"), (ENGAGEMENT, "engagement")]
)
def test_feed_stream_recovers_from_crash(
    spark, table, deliver, output, crash_at, rollup, name
):
    events = [
        make_event(1, 0),
        make_event(2, 0, user=2),
        make_event(3, 3_600),
        make_event(4, 3_660),
        make_event(5, -3_600),
    ]
    stream = RollupStream(spark, rollup, deliver("feed_log", events[0]), output)
    stream.catch_up()
    deliver("feed_log", *events[1:])
    with crash_at(name):
        stream.catch_up()
    stream.catch_up()
    stream.repair()
    assert_rows(
        stream.table.read(),
        rollup.build(table(events, schemas.FEED_LOG_SCHEMA)).collect(),
    )


def test_experiment_stream_recovers_from_crash(spark, deliver, output, crash_at):
    monday = datetime(2019, 3, 4, 9)
    visits_dir = deliver("site_visits", ("1", "touch", 1, monday, None, "A"))
    orders_dir = deliver("site_orders", (1, "1", monday, 2.5, "A"))
    with crash_at("parts"):
        update_daily_metrics(spark, visits_dir, orders_dir, output)
    metrics = update_daily_metrics(spark, visits_dir, orders_dir, output)
    assert_rows(metrics, [("A", monday.date(), 1, 1, 1, 2.5)])


def test_billing_stream_recovers_from_crash(spark, deliver, output, crash_at):
    may = date(2018, 5, 1)
    users_dir = deliver("mobile_users", (1, None, None, None, may, None, None, "smart"))
    records = [
        (service, 1, service, may, 1.0) for service in ("call", "message", "internet")
    ]
    landing_dir = deliver("mobile_usage", *records)
    with crash_at("bills"):
        update_bills(spark, landing_dir, users_dir, output)
    assert_rows(
        update_bills(spark, landing_dir, users_dir, output),
        [(1, may, "smart", 1, 1, 1, 550.0)],
    )


def test_backlog_is_split_into_micro_batches_and_includes_old_files(
    spark, deliver, output, request
):
    spark.conf.set(BATCH_BYTES_SETTING, "1")
    request.addfinalizer(lambda: spark.conf.unset(BATCH_BYTES_SETTING))
    rows = [
        (1, day, "in", False, 7, False, 1, 3, 4) for day in ("first", "second", "third")
    ]
    landing_dir = deliver("call_stats", rows[0])
    update_operator_totals(spark, landing_dir, output)

    processed_files = set(Path(landing_dir).glob("*.parquet"))
    for row in rows[1:]:
        deliver("call_stats", row)
    for path in set(Path(landing_dir).glob("*.parquet")) - processed_files:
        os.utime(path, (1e9, 1e9))
    assert update_operator_totals(spark, landing_dir, output).first().n_rows == 3
    assert get_operator_totals_table(spark, output).parts.version().batch_id == 2


def test_visit_and_order_streams_progress_independently(spark, deliver, output):
    monday = datetime(2019, 3, 4, 9)
    tuesday = datetime(2019, 3, 5, 9)
    visit = ("1", "touch", 1, monday, None, "A")
    order = (1, "1", monday, 0.1, "A")
    orders_dir = deliver("site_orders", order, (3, "2", tuesday, 5.0, "B"))
    update_daily_metrics(spark, deliver("site_visits"), orders_dir, output)

    deliver(
        "site_orders", order, (2, "1", monday, 0.2, "A"), (4, "1", monday, 9.0, None)
    )
    metrics = update_daily_metrics(
        spark, deliver("site_visits", visit, visit), orders_dir, output
    )
    expected = [("A", monday.date(), 1, 2, 1, 0.3), ("B", tuesday.date(), 0, 1, 1, 5.0)]
    assert_rows(metrics, expected, tolerance=0)


def test_bill_is_emitted_once_all_services_have_usage_then_updated(
    spark, deliver, output
):
    may = date(2018, 5, 1)
    users_dir = deliver("mobile_users", (1, None, None, None, may, None, None, "smart"))

    def process_usage_batch(*records):
        rows = [
            (f"{service}{amount}", 1, service, may, amount)
            for service, amount in records
        ]
        return update_bills(spark, deliver("mobile_usage", *rows), users_dir, output)

    assert process_usage_batch(("call", 499.5), ("internet", 1.0)).isEmpty()
    assert_rows(
        process_usage_batch(("message", None)), [(1, may, "smart", 500, 1, 1, 550.0)]
    )
    assert_rows(
        process_usage_batch(("call", 0.2)), [(1, may, "smart", 501, 1, 1, 553.0)]
    )
