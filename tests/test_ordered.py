"""Test cumulative aggregates and quantiles against plain Python and NumPy."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworks.operators import ordered, quantiles, windows
from tests.comparison import assert_rows

GROUPS = ("hot", "cold", None)


@pytest.fixture(scope="module")
def rows():
    """Generate rows with skewed keys and values, nulls in both, and extreme outliers."""
    rng = random.Random(1)
    values = [
        rng.choice([7, 7, None, -(10**9), rng.randint(-50, 50)]) for _ in range(400)
    ]
    return [
        (rng.choices(GROUPS, (8, 1, 1))[0], i, value) for i, value in enumerate(values)
    ]


@pytest.fixture
def df(table, rows):
    return table(rows, "k string, id int, v bigint").repartition(5)


def get_group_values(rows, group):
    return [value for key, _, value in rows if key == group and value is not None]


def test_exclusive_prefix_sum(df, rows, either_size):
    expected = []
    for group in GROUPS:
        group_rows = [row for row in rows if row[0] == group]
        prefix_sums = accumulate((value or 0 for _, _, value in group_rows), initial=0)
        expected += [
            (*row, s, sum(get_group_values(rows, group)))
            for row, s in zip(group_rows, prefix_sums)
        ]
    assert_rows(ordered.with_prefix_sum(df, ["k"], ["id"], ["v"]), expected)


def test_exclusive_prefix_max(df, rows, either_size):
    expected = [
        (i, max((v for _, _, v in rows[:i] if v is not None), default=None))
        for _, i, _ in rows
    ]
    assert_rows(
        ordered.with_prefix_max(df, [], ["id"], ["v"]).select("id", "v_before"),
        expected,
    )


def test_row_numbers_follow_descending_order(df, rows, either_size):
    numbered = ordered.with_row_number(df, [], [F.desc("id")])
    assert_rows(numbered, [(*row, len(rows) - row[1]) for row in rows])


def test_quantiles_match_numpy_interpolation(df, rows, either_size):
    levels = {"least": 0.0, "low": 0.21, "median": 0.5, "high": 0.99, "most": 1.0}
    values_by_group = {group: get_group_values(rows, group) for group in GROUPS}
    expected = [
        (
            group,
            len(values),
            float(sum(values)),
            *np.quantile(values, list(levels.values())),
        )
        for group, values in values_by_group.items()
    ]
    assert_rows(quantiles.compute_quantiles(df, "v", levels, ["k"]), expected)


def test_describe_handles_constant_single_value_and_all_null_columns(table):
    df = table(
        [(0.1, 4, None), (0.1, None, None), (0.1, None, None)], "a double, b int, c int"
    )
    summary = quantiles.describe(df, ["a", "b", "c"])
    assert_rows(
        summary,
        [
            ("a", 3, 0.1, 0.0, *[0.1] * 5),
            ("b", 1, 4.0, None, *[4.0] * 5),
            ("c", 0, *[None] * 7),
        ],
    )
    assert summary.filter("column_name = 'a'").first().std_value == 0


def test_value_on_iqr_fence_is_not_an_outlier(table, either_size):
    df = table([(value,) for value in (-9.0, 2.0, 3.0, 4.0, 7.0)], "v double")
    assert_rows(quantiles.compute_box_stats(df, "v"), [(5, 2.0, 3.0, 4.0, 2.0, 7.0, 1)])


def test_cumulative_distinct_counts_each_entity_once(table):
    df = table(
        [(1, "a"), (1, "a"), (2, "a"), (3, "b"), (3, None)], "day int, user string"
    )
    assert_rows(
        windows.count_cumulative_distinct(df, [], "day", "user", "n"),
        [(1, 1), (2, 1), (3, 2)],
    )


def test_as_of_aggregate_includes_facts_between_spine_rows(table):
    spine = table([("a", 1), ("a", 3), ("b", 3)], "k string, day int")
    facts = table(
        [("a", 2, 5), ("a", 3, 1), ("a", 3, 1), ("a", 4, 9)], "k string, day int, n int"
    )
    totals = windows.aggregate_as_of(spine, facts, ["k"], "day", ["n"])
    assert_rows(totals, [("a", 1, 0), ("a", 3, 7), ("b", 3, 0)])
