"""Tests for summaries and reports on small synthetic datasets with hand-computed results."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.functions.temporal import strip_offset
from tallyworks.operators import (
    aggregates,
    audience,
    catalog,
    cohorts,
    dashboards,
    demand,
    experiments,
    funnels,
    marketing,
    quality,
    scorecards,
)
from tallyworks.operators.histograms import Bins, compute_histogram
from tallyworks.plans import listings, mobile
from tallyworks.sources import schemas
from tallyworks.sources.stored import read_published
from tallyworks.timerange import TimeRange
from tests.comparison import assert_rows, get_physical_plan

JANUARY = date(2019, 1, 1)
FEBRUARY = date(2019, 2, 1)
FIRST, SECOND, THIRD = (date(2019, 1, day) for day in (1, 2, 3))


def at(day, hour=0, month=1):
    return datetime(2019, month, day, hour)


@pytest.fixture
def rows_of(table):
    """Build a DataFrame with the named table's schema, filling unspecified columns with nulls."""

    def make_df(table_name, columns, *rows):
        field_names = StructType.fromDDL(schemas.TABLE_SCHEMAS[table_name]).names
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        return table(
            [tuple(map(row.get, field_names)) for row in records],
            schemas.TABLE_SCHEMAS[table_name],
        )

    return make_df


@pytest.fixture
def trial_visits(rows_of):
    """Return A/B test visits for days 1 and 2; day 3 has no visits."""
    users_by_group_day = {
        ("A", 1): "xyzz",
        ("A", 2): "x",
        ("B", 1): "vx",
        ("B", 2): "vw",
    }
    rows = [
        (group, uid, at(day))
        for (group, day), users in users_by_group_day.items()
        for uid in users
    ]
    return rows_of("site_visits", "test_group uid start_ts", *rows)


@pytest.fixture
def trial(rows_of, trial_visits):
    """Return cleaned orders and daily visitor counts for an A/B test.

    Group B has no orders on day 2, and user x has orders in both groups.
    """
    orders = rows_of(
        "site_orders",
        "transaction_id test_group uid buy_ts revenue",
        *[(1, "A", "x", at(1), 10.0)] * 2,
        (2, "B", "x", at(1), 30.0),
        (3, "A", "x", at(2), 20.0),
        (4, "A", "y", at(3), 30.0),
        (5, "B", "v", at(3), 50.0),
    )
    return experiments.clean_experiment_orders(
        orders
    ), experiments.count_daily_visitors(trial_visits)


def test_cumulative_metrics(trial):
    assert_rows(
        experiments.compute_cumulative_metrics(*trial),
        [
            ("A", FIRST, 1, 1, 10.0, 3, 10.0, 1 / 3),
            ("A", SECOND, 2, 1, 30.0, 4, 15.0, 0.5),
            ("A", THIRD, 3, 2, 60.0, 4, 20.0, 0.75),
            ("B", FIRST, 1, 1, 30.0, 2, 30.0, 0.5),
            ("B", THIRD, 2, 2, 80.0, 4, 40.0, 0.5),
        ],
    )


def test_lift_is_null_on_days_without_group_b_orders(trial):
    expected = [(FIRST, 2.0, 0.5), (SECOND, None, None), (THIRD, 1.0, -1 / 3)]
    assert_rows(experiments.compute_cumulative_lift(*trial), expected)


def test_daily_report(trial):
    columns = [
        "report_date",
        "cum_revenue_a",
        "orders_b",
        "cum_revenue_b",
        "cum_visitors_b",
    ]
    expected = [
        (FIRST, 10.0, 1, 30.0, 2),
        (SECOND, 30.0, None, None, 4),
        (THIRD, 60.0, 1, 80.0, None),
    ]
    assert_rows(experiments.build_daily_report(*trial).select(*columns), expected)


def test_sample_summary_keeps_non_buyers_when_outliers_are_excluded(trial):
    assert_rows(
        experiments.get_outlier_buyer_ids(
            trial[0], experiments.OutlierThresholds(1, 25)
        ),
        zip("xyv"),
    )
    outliers_df = experiments.get_outlier_buyer_ids(
        trial[0], experiments.OutlierThresholds(1, 40)
    )
    summary = experiments.summarize_metric_samples(*trial, outliers_df)
    assert_rows(
        summary.select("metric", "variant", "test_group", "n", "mean_value", "q3"),
        [
            ("conversion", "raw", "A", 4, 0.75, 1.25),
            ("conversion", "raw", "B", 4, 0.5, 1.0),
            ("conversion", "filtered", "A", 3, 1 / 3, 0.5),
            ("conversion", "filtered", "B", 2, 0.0, 0.0),
            ("order_value", "raw", "A", 3, 20.0, 25.0),
            ("order_value", "raw", "B", 2, 40.0, 45.0),
            ("order_value", "filtered", "A", 1, 30.0, 30.0),
            ("order_value", "filtered", "B", 0, None, None),
        ],
    )


def test_purchase_funnel_z_test_counts(trial, trial_visits):
    results = experiments.run_purchase_funnel_z_tests(trial[0], trial_visits)
    expected = [("ordered", 3, 2, 3, 2), ("ordered_again", 3, 1, 3, 0)]
    assert_rows(
        results.select("step", "users_a", "reached_a", "users_b", "reached_b"), expected
    )


def test_segment_funnel_z_test_counts(table):
    rows = [(1, "a", "show"), (1, "a", "click"), (1, "a", "click"), (2, "a", None)]
    rows += [(1, "b", "show"), (None, "b", "click"), (3, None, "show")]
    events = table(rows, "u int, age string, e string")
    results = funnels.run_segment_funnel_z_tests(
        events, "u", "age", "e", ["show", "click"]
    )
    expected = [("a", "b", "show", 2, 1, 1, 1), ("a", "b", "click", 2, 1, 1, 0)]
    assert_rows(results.select(results.columns[:7]), expected)


def test_penalty_z_test_counts(table):
    rows = [
        (1, "day", "in", False, 7, True, 1, 0, 30),
        (1, "day", "in", False, 8, False, 20, 900, 1_000),
        (1, "day", "out", False, 8, False, 20, 900, 1_000),
    ]
    comparisons = {
        "direction": (F.col("direction") == "in", F.col("direction") == "out")
    }
    results = scorecards.run_penalty_z_tests(
        table(rows, schemas.CALL_STATS_SCHEMA), comparisons
    ).filter("scored_a > 0")
    counts = results.select(
        "penalty", "operators_a", "scored_a", "operators_b", "scored_b"
    )
    assert_rows(counts, [(0, 2, 1, 1, 1), (3, 2, 1, 1, 0)])


@pytest.fixture
def visits(rows_of):
    return rows_of(
        "site_visits",
        "uid device source_id start_ts end_ts",
        ("x", "touch", 1, at(1), at(1, 1)),
        ("x", "desktop", 2, at(1, 5), at(1, 6)),
        ("y", "touch", None, at(1), at(2, 1)),
        ("z", "touch", 1, at(2, month=2), None),
    )


@pytest.fixture
def orders(rows_of):
    return rows_of(
        "site_orders",
        "transaction_id uid buy_ts revenue",
        *[(1, "x", at(1, 2), 10.0)] * 2,
        (2, "x", at(9), 20.0),
        (3, "y", at(2, 3), 30.0),
        (4, "x", at(1, month=2), 5.0),
        (5, "z", at(2, 7, month=2), 15.0),
    )


def test_sessions_per_user_and_session_length(visits):
    expected = [(FIRST, 3, 2, 1.5, 1.25), (date(2019, 2, 2), 1, 1, 1.0, 1.25)]
    assert_rows(audience.sessions_per_user(visits), expected)
    assert_rows(
        audience.summarize_session_length(visits)
        .filter("segment in ('all', 'touch')")
        .drop("dimension"),
        [
            ("all", "all", 3, 32_400.0, [3_600]),
            ("touch", "2019-01", 2, 46_800.0, [3_600, 90_000]),
        ],
    )


def test_time_to_first_purchase(visits, orders):
    expected = [("2019-01", 2, 14.5), ("2019-02", 1, 7.0), ("all", 3, 7.0)]
    assert_rows(cohorts.compute_time_to_first_purchase(visits, orders), expected)


def test_cohort_orders(orders):
    assert_rows(
        cohorts.aggregate_cohort_orders(orders),
        [
            (JANUARY, JANUARY, 3, 2, 60.0, 30.0, 20.0),
            (JANUARY, FEBRUARY, 1, 1, 5.0, 5.0, 5.0),
            (FEBRUARY, FEBRUARY, 1, 1, 15.0, 15.0, 15.0),
        ],
    )


def test_segment_trend_uses_first_touch_attribution(visits, orders):
    assert_rows(
        marketing.compute_segment_trend(visits, orders).filter(
            "visit_month = '2019-01-01'"
        ),
        [
            ("device", "touch", JANUARY, 2, 65.0),
            ("source", "1", JANUARY, 1, 35.0),
            ("source", "unknown", JANUARY, 1, 30.0),
        ],
    )


def test_marketing_spend_and_overall_romi(rows_of, orders):
    cost_rows = [
        (1, FIRST, 20.0),
        (1, FIRST, 20.0),
        (None, SECOND, -8.0),
        (1, FIRST, None),
    ]
    costs = rows_of("ad_costs", "source_id dt costs", *cost_rows)
    daily_spend = [("1", "2019-01-01", 40.0), ("unknown", "2019-01-02", -8.0)]
    totals = {"1": 40.0, "unknown": -8.0, "all": 32.0}
    assert_rows(
        marketing.aggregate_marketing_spend(costs),
        daily_spend
        + [("all", day, spend) for _, day, spend in daily_spend]
        + [
            (source, period, totals[source])
            for source in totals
            for period in ("2019-01", "all")
        ],
    )
    assert_rows(marketing.compute_overall_romi(orders, costs), [(80.0, 32.0, 2.5)])


def test_grouped_summaries(table):
    df = table(
        [("a", 1), ("a", 5), ("a", None), ("b", 9), (None, 100)], "k string, x int"
    )
    counts = [("k", "a", 3, 0.75, 1), ("k", "b", 1, 0.25, 2)]
    assert_rows(aggregates.value_counts(df, ["k"]), counts)
    stats = [("a", "x", 2, 3.0, 8.0, 8**0.5), ("b", "x", 1, 9.0, None, None)]
    assert_rows(aggregates.compute_group_stats(df, ["k"], {"x": "x"}), stats)
    profile = [("a", "x", 2, 3.0, 5.0), ("b", "x", 1, 9.0, 5.0)]
    assert_rows(aggregates.profile_segments(df, ["k"], ["x"]), profile)
    lifespans = [("a", 3, 1, 5, 4, 2.0), ("b", 1, 9, 9, 0, 2.0)]
    assert_rows(catalog.compute_entity_lifespans(df, "k", "x"), lifespans)


def test_histogram_supports_underflow_and_overflow_bins(table):
    df = table(zip([-1.0, 0.0, 2.0, 2.5, 1e308, None]), "x double")
    expected = [
        (0, None, 0.0, 1),
        (1, 0.0, 1.0, 1),
        (2, 1.0, 2.0, 1),
        (3, 2.0, None, 2),
    ]
    assert_rows(
        compute_histogram(df, {"x": Bins(2, 0, 2)}, outside=True).drop("column_name"),
        expected,
    )


def test_time_profile_uses_local_time_and_breaks_ties_by_earliest_timestamp(table):
    timestamps = [
        f"2019-01-0{day} 0{hour}:00:00+0{offset}:00"
        for day, hour in ("13", "31")
        for offset in "35"
    ]
    df = table(zip([*timestamps, "2019-01-01 00:00:00-04:00", "n/a", None]), "t string")
    expected = ("t", 5, 1, 1, 3, 2, at(1, 3), 2, at(1), at(3, 1), 2)
    assert_rows(quality.profile_time_columns(df, {"t": strip_offset("t")}), [expected])
    expected_unparseable = ("t", 0, 0, 1, 0, 0, None, 0, None, None, None)
    assert_rows(
        quality.profile_time_columns(df.filter("t = 'n/a'"), {"t": strip_offset("t")}),
        [expected_unparseable],
    )


def test_topic_history_sums_visits_across_selected_age_segments(table):
    rows = [(at(1), "pets", age, 2) for age in "abc"]
    rows += [(at(1), "cars", "a", 1), (at(3), "pets", "a", 1)]
    visits = table(
        rows, "dt timestamp_ntz, item_topic string, age_segment string, visits bigint"
    )
    feed_filter = dashboards.FeedFilter(["pets"], ["a", "b"], TimeRange(at(1), at(2)))
    assert_rows(
        dashboards.compute_topic_history(visits, feed_filter), [("pets", at(1), 4)]
    )


def test_flights_are_scanned_once_and_aggregated_before_join(spark, table, tmp_path):
    arrivals = [
        (1, at(1)),
        (2, at(1, 5)),
        (1, at(2)),
        (3, at(2)),
        (3, at(2)),
        (3, None),
        (9, at(1)),
    ]
    table(arrivals, "airport int, arrival_time timestamp_ntz").write.parquet(
        f"{tmp_path}/flights"
    )
    flights = spark.read.parquet(f"{tmp_path}/flights")
    airports = table([(1, "Twin"), (2, "Twin"), (3, "Hub")], "airport int, city string")

    top_cities = demand.get_top_cities(flights, airports)
    assert get_physical_plan(top_cities).count(") Scan parquet") == 1
    assert_rows(top_cities, [(1, "Hub", 2, 2.0), (2, "Twin", 3, 1.5)])
    aircraft = airports.toDF("aircraft", "model")
    flights_by_model = demand.count_flights_by_model(
        flights.toDF("aircraft", "at"), aircraft
    )
    assert_rows(flights_by_model, [("Twin", 3, 0.5), ("Hub", 3, 0.5)])


def test_distance_profile(spark, rows_of, tmp_path):
    flats = [(2_500.0, 4e6), (1_501.0, 6e6), (3_500.0, 3e6), (None, 9e6)]
    columns = (
        "locality_name total_area rooms ceiling_height city_centers_nearest last_price"
    )
    rows = [
        (locality, 50.0, 2, 2.7, *flat)
        for flat in flats
        for locality in ("Korvessa", "Elsewhere")
    ]
    rows_of("flat_listings", columns, *rows).write.parquet(
        f"{tmp_path}/flat_listings.parquet"
    )
    expected = [(2, 2, 5e6, True), (4, 1, 3e6, False)]
    assert_rows(listings.distance_profile(spark, str(tmp_path)), expected)


def test_amount_histograms_omit_measures_without_values(spark, rows_of, tmp_path):
    usage = rows_of(
        "mobile_usage", "user_id service amount", (1, "call", 0.0), (1, "call", 0.5)
    )
    usage.write.parquet(f"{tmp_path}/mobile_usage.parquet")
    rows_of("mobile_users", "user_id").write.parquet(f"{tmp_path}/mobile_users.parquet")
    bins = mobile.amount_histograms(spark, str(tmp_path), str(tmp_path))
    non_empty_bins = [
        ("call", 1, 0.0, 0.005),
        ("call", 100, 0.495, 0.5),
        ("call_metered", 51, 1.0, 1.01),
    ]
    assert_rows(bins.filter("n = 1").drop("n"), non_empty_bins)
    assert bins.count() == 200
    assert read_published(spark, str(tmp_path), "bill_summary").first().n == 0
