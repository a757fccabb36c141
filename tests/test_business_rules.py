"""Tests for billing, scorecard and catalogue logic, using inputs small enough to verify by hand."""

from datetime import date, datetime

import pytest

from tallyworks.operators import (
    billing,
    catalog,
    dashboards,
    demand,
    feedback,
    scorecards,
)
from tallyworks.plans.mobile import build_tariff_table
from tallyworks.sources import schemas
from tests.comparison import assert_rows

DAY = date(2018, 5, 20)
MIDNIGHT = "2019-08-09 00:00:00+03:00"


@pytest.fixture
def usage(table):
    def make_monthly_usage(*records):
        rows = [
            (str(n), 1, service, DAY, amount)
            for n, (service, amount) in enumerate(records)
        ]
        return billing.aggregate_monthly_usage(table(rows, schemas.MOBILE_USAGE_SCHEMA))

    return make_monthly_usage


@pytest.fixture
def subscriber(table):
    return lambda tariff: table(
        [(1, None, tariff)], "user_id bigint, city string, tariff string"
    )


def test_usage_rounds_up_each_call_and_excludes_zero_duration_calls(usage):
    usage_df = usage(("call", 0.0), ("call", 0.1), ("call", 1.2), ("internet", None))
    assert_rows(usage_df, [(1, date(2018, 5, 1), 2, 3, 0, 0, 0)])


def test_overage_is_added_to_monthly_fee(spark, usage, subscriber):
    usage_df = usage(("call", 510.0), ("internet", 15_872.0), *[("message", None)] * 52)
    for tariff, expected in (
        ("smart", [(686.0,)]),
        ("ultra", [(1950.0,)]),
        ("legacy", []),
    ):
        bills_df = billing.compute_monthly_bills(
            usage_df, subscriber(tariff), build_tariff_table(spark)
        )
        assert_rows(bills_df.select("revenue"), expected)


def test_month_with_unused_services_is_billed_only_if_all_services_is_false(
    spark, usage, subscriber
):
    inputs = usage(("call", 501.0)), subscriber("smart"), build_tariff_table(spark)
    assert billing.compute_monthly_bills(*inputs).isEmpty()
    assert (
        billing.compute_monthly_bills(*inputs, all_services=False).first().revenue
        == 553
    )


def test_penalty_score_uses_strict_thresholds_and_skips_null_metrics(table):
    rows = [(0.12, 0.35, None, 1.5), (0.13, 0.35, 10, 1.5), (None, 0.34, 11, 1.6)]
    schema = "missed_ratio double, wait_share double, outbound_calls int, calls_per_row double"
    scored_df = scorecards.with_penalty_score(table(rows, schema))
    assert [row.penalty for row in scored_df.collect()] == [2, 4, 0]


def test_clean_and_rejected_rows_reconcile_with_input(table):
    valid = (1, MIDNIGHT, "in", False, 7, False, 2, 10, 86_400)
    too_long = (1, MIDNIGHT, "in", False, 8, False, 2, 10, 86_401)
    no_operator = (1, MIDNIGHT, "in", False, None, True, 1, 0, 5)
    incomplete = (1, MIDNIGHT, None, False, 9, True, 1, 0, 5)
    rows = [valid] * 3 + [too_long] * 2 + [no_operator] * 2 + [incomplete]
    audit = scorecards.CleaningAudit(table(rows, schemas.CALL_STATS_SCHEMA))

    assert_rows(audit.clean().union(audit.set_aside().drop("stage")), rows)
    assert_rows(
        audit.counts(),
        [
            (1, "raw", 8, 3, 0),
            (2, "has_operator", 6, 3, 2),
            (3, "complete", 5, 2, 1),
            (4, "distinct", 2, 2, 3),
            (5, "plausible", 1, 1, 1),
        ],
    )


def test_dashboard_filters_apply_independently(table):
    calls = table(
        [(1, MIDNIGHT, "in", True, 7, False, 2, 10, 12)] * 2, schemas.CALL_STATS_SCHEMA
    )
    assert_rows(
        dashboards.build_call_overview(calls, ["in"], []),
        [("talk_time", "in", "2019-08-09", 10), ("internal_split", "true", "all", 1)],
    )
    assert dashboards.build_call_overview(calls, [], []).isEmpty()


def test_lookback_is_mean_lifespan_rounded_half_even(table):
    rows = [("new", year) for year in (2012, 2013, 2014, 2016)] + [
        ("old", 2014),
        ("old", 2015),
    ]
    active_df = catalog.filter_active_catalog(
        table(rows, "platform string, year int"), "platform", "year"
    )
    assert_rows(active_df, [("new", 2014), ("new", 2016)])


def test_ratings_join_does_not_fan_out_review_counts(table):
    books = table([(1, None), (2, "unreviewed")], "book_id int, title string")
    ratings = table([(1, 3), (1, 4), (1, 5), (2, 1)], "book_id int, rating int")
    reviews = table([(1,), (1,)], "book_id int")
    assert_rows(
        feedback.aggregate_book_feedback(books, ratings, reviews),
        [(1, None, 2, 3, 4.0, 6, 1)],
    )


def test_authors_are_ranked_by_mean_of_per_book_means(table):
    books = table([(1, 1), (2, 1), (3, 2)], "book_id int, author_id int")
    authors = table([(1, "One"), (2, "Two")], "author_id int, author string")
    ratings = table(
        [(1, 5)] * 8 + [(2, 1)] * 2 + [(3, 4)] * 2, "book_id int, rating int"
    )
    assert_rows(feedback.top_author(books, ratings, authors, 2), [("Two", 4.0)])
    assert_rows(feedback.top_author(books, ratings, authors, 9), [(None, None)])


def test_year_boundary_week_with_two_festivals_is_counted_once(table):
    sale_timestamps = [
        datetime(2018, 12, 31),
        datetime(2019, 1, 6),
        datetime(2019, 1, 7),
        None,
    ]
    festivals = [("Frost", date(2019, 1, 1)), ("Sleet", date(2019, 1, 2))]
    weekly_df = demand.count_weekly_tickets(
        table([(ts,) for ts in sale_timestamps], "sold_at timestamp_ntz"),
        table(festivals, "festival_name string, festival_date date"),
    )
    assert_rows(
        weekly_df, [(date(2018, 12, 31), 2, "Frost"), (date(2019, 1, 7), 1, None)]
    )
