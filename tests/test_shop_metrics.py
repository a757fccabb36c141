"""Tests for cohort, marketing and experiment operators against hand-computed results."""

from datetime import date, datetime

import pytest

from tallyworks.operators import (
    audience,
    cohorts,
    experiments,
    funnels,
    marketing,
    priorities,
)
from tallyworks.operators.experiments import (
    OutlierThresholds,
    count_daily_visitors,
    clean_experiment_orders,
)
from tallyworks.sources import schemas
from tests.comparison import assert_rows

JANUARY, FEBRUARY, MARCH = (date(2019, month, 1) for month in (1, 2, 3))


def at(month, day=15, hour=0):
    return datetime(2019, month, day, hour)


def make_visit(uid, start_ts, source=1, device="touch", group=None):
    return uid, device, source, start_ts, None, group


@pytest.fixture
def visits(table):
    return lambda *rows: table(rows, schemas.SITE_VISITS_SCHEMA)


@pytest.fixture
def orders(table):
    """Build an orders DataFrame from (uid, time, revenue, group) tuples, duplicating each row."""
    return lambda *rows: table(
        [(n, *row) for n, row in enumerate(rows)] * 2, schemas.SITE_ORDERS_SCHEMA
    )


@pytest.fixture
def costs(table):
    return lambda *rows: table(rows, schemas.AD_COSTS_SCHEMA)


def test_retention_omits_cohort_ages_without_visits(visits):
    df = visits(
        make_visit("u1", at(1)),
        make_visit("u1", at(3)),
        make_visit("u2", at(1)),
        make_visit(None, at(2)),
    )
    retention = cohorts.compute_cohort_retention(df, "uid", "start_ts")
    assert_rows(retention, [(JANUARY, 0, 2, 2, 1.0), (JANUARY, 2, 1, 2, 0.5)])


def test_first_visits_breaks_ties_by_lowest_non_null_source(visits):
    df = visits(
        make_visit("u", at(1), source=None, device="a"),
        make_visit("u", at(1), source=5, device=None),
        make_visit("u", at(1), source=5, device="z"),
        make_visit("u", at(2), source=1),
    )
    assert_rows(audience.first_visits(df), [("u", at(1), 5, "z", JANUARY, at(2))])


def test_cohort_ltv_romi_and_payback_period(orders, costs):
    orders_df = orders(
        ("u1", at(1), 10.0, None), ("u1", at(3), 6.0, None), ("u2", at(1), 20.0, None)
    )
    romi = marketing.compute_cohort_romi(
        orders_df, costs((1, JANUARY, 40.0), (2, JANUARY, -4.0))
    )
    assert_rows(
        romi.select("age", "ltv", "cac", "romi"),
        [(0, 15.0, 18.0, 15 / 18), (2, 18.0, 18.0, 1.0)],
    )
    assert_rows(
        marketing.compute_payback_period(romi), [(0, 1, 15 / 18, 2), (2, 1, 1.0, 2)]
    )
    assert_rows(
        cohorts.compute_cohort_ltv(orders_df, margin=0.5).select("ltv"),
        [(7.5,), (9.0,)],
    )


def test_cac_distinguishes_missing_cost_rows_from_zero_spend(orders, costs):
    orders_df = orders(("u1", at(1), 1.0, None), ("u2", at(2), 1.0, None))
    cac = marketing.compute_cohort_cac(orders_df, costs((1, FEBRUARY, None)))
    assert_rows(cac, [(JANUARY, 1, None, None), (FEBRUARY, 1, 0.0, 0.0)])


def test_first_touch_and_all_visits_attribution(visits, orders, costs):
    inputs = (
        visits(
            make_visit("u", at(1), source=7), *[make_visit("u", at(2), source=1)] * 3
        ),
        orders(
            ("u", at(2), 10.0, None),
            ("u", at(3), 20.0, None),
            ("stranger", at(1), 5.0, None),
        ),
        costs((1, JANUARY, 12.0)),
    )
    assert_rows(
        marketing.source_economics(*inputs),
        [(1, 0, 0.0, 12.0, None, None), (7, 1, 30.0, 0.0, 0.0, 30.0)],
    )
    assert_rows(
        marketing.compute_source_economics_all_visits(*inputs),
        [(1, 6, 1, 90.0, 90.0, 12.0), (7, 2, 1, 30.0, 30.0, None)],
    )


def test_funnel_includes_steps_with_zero_users(table):
    rows = [(1, "show"), (1, "show"), (1, "view"), (2, "view"), (None, "click")]
    events = table(rows, "u int, e string")
    assert_rows(
        funnels.product_funnel(events, "u", "e", ["show", "click", "view"]),
        [
            (1, "show", 1, 1.0, None),
            (2, "click", 0, 0.0, 0.0),
            (3, "view", 2, 2.0, None),
        ],
    )


def test_tied_priority_scores_share_a_rank(table):
    valid_rows = [
        ("a", 10, 7, 8, 5),
        ("b", 3, 1, 1, 10),
        ("c", 1, 3, 1, 10),
        ("d", 1, 1, 1, 10),
    ]
    invalid_rows = [("e", 1, 1, 1, 0), ("f", None, 1, 1, 1)]
    ideas = table(
        valid_rows + invalid_rows,
        "id string, reach int, impact int, confidence int, efforts int",
    )
    assert_rows(
        priorities.prioritize(ideas).drop(*priorities.SCORE_COLUMNS),
        [
            ("a", 11.2, 112.0, 1, 1, 0),
            ("b", 0.1, 0.3, 3, 2, 1),
            ("c", 0.3, 0.3, 2, 2, 0),
            ("d", 0.1, 0.1, 3, 4, -1),
        ],
    )
    assert_rows(priorities.invalid_ideas(ideas), invalid_rows)


def test_non_buyers_are_aggregated_into_one_weighted_row(visits, orders):
    visits_df = visits(*(make_visit(f"u{n}", at(3), group="A") for n in range(10)))
    orders_df = orders(
        *((uid, at(3), 1.0, "A") for uid in ("u1", "u2", "u2")), ("x", at(3), 1.0, "B")
    )
    expected = [("A", 0, 8), ("A", 1, 1), ("A", 2, 1), ("B", 1, 1)]
    assert_rows(
        experiments.compute_orders_per_visitor_distribution(
            clean_experiment_orders(orders_df), count_daily_visitors(visits_df)
        ),
        expected,
    )


def test_outlier_order_count_threshold_applies_per_group(orders):
    orders_df = orders(
        *[("split", at(3), 100.0, group) for group in "AABB"],
        *[("busy", at(3), 1.0, "A")] * 3,
        ("rich", at(3), 100.01, "B"),
        ("outsider", at(3), 999.0, None),
    )
    outliers_df = experiments.find_outlier_users(
        clean_experiment_orders(orders_df), {"fixed": OutlierThresholds(2, 100)}
    )
    assert_rows(outliers_df.select("uid"), [("busy",), ("rich",)])


def test_outlier_filter_removes_excluded_buyers_and_keeps_non_buyers(
    table, visits, orders
):
    visits_df = visits(
        *(make_visit(f"u{n}", at(3), group=group) for n in range(5) for group in "AB")
    )
    orders_df = orders(
        ("u0", at(3), 10.0, "A"), ("u1", at(3), 15.0, "B"), ("u2", at(3), 45.0, "B")
    )
    excluded_df = table([("u2",)], "uid string")
    result = experiments.verdict(
        clean_experiment_orders(orders_df), count_daily_visitors(visits_df), excluded_df
    )
    assert_rows(
        result.select("metric", "variant", "n_a", "n_b", "u_a", "lift"),
        [
            ("conversion", "raw", 5, 5, 10.0, 1.0),
            ("conversion", "filtered", 5, 4, 9.5, 0.25),
            ("order_value", "raw", 1, 2, 0.0, 2.0),
            ("order_value", "filtered", 1, 1, 0.0, 0.5),
        ],
    )
