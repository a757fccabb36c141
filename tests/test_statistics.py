import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyworks.operators import correlation, significance
from tests.comparison import assert_rows


@pytest.fixture
def samples(table):
    def make_samples(a, b):
        return table(
            [("a", v) for v in a] + [("b", v) for v in b], "side string, v double"
        )

    return make_samples


def run_t_test(df):
    group_filters = (F.col("side") == "a", F.col("side") == "b")
    return significance.t_test(df, "v", {"sides": group_filters}).first()


def run_mann_whitney(df, **options):
    return significance.mann_whitney_u_test(
        df, "side", "v", ("a", "b"), **options
    ).first()


def test_t_test_matches_reference_values(samples):
    result = run_t_test(samples([1, 2, 3, None], [4, 5, 6]))
    assert (result.n_a, result.reject) == (3, True)
    assert (result.t, result.p_value) == pytest.approx((-3.6742, 0.0213), abs=1e-4)


def test_t_test_uses_pooled_variance_with_single_observation(samples):
    assert run_t_test(samples([1], [4, 5, 6])).t == pytest.approx(-4 / math.sqrt(4 / 3))


@pytest.mark.parametrize(
    ("a", "b"), [([], [1, 2, 3]), ([1], [2]), ([0.1] * 7, [0.3] * 9)]
)
def test_t_test_returns_null_when_undefined(samples, a, b):
    result = run_t_test(samples(a, b).repartition(3))
    assert (result.t, result.p_value, result.reject) == (None, None, None)


def test_proportion_z_test_handles_typical_extreme_and_undefined_cases(table):
    counts = [(50, 100, 40, 100), (900, 1000, 100, 1000), (5, 5, 9, 9), (0, 0, 1, 2)]
    df = table(counts, "hits_a int, n_a int, hits_b int, n_b int")
    expected_stats = [
        (1.42134, 0.155218, False),
        (35.77709, 0.0, True),
        *[(None, None, None)] * 2,
    ]
    expected = [row + stats for row, stats in zip(counts, expected_stats)]
    assert_rows(
        significance.proportion_z_test(df, "hits", "n"), expected, tolerance=1e-5
    )


def test_mann_whitney_matches_reference_values(samples):
    df = samples([1, 2, 3], [4, 5, 6])
    result = run_mann_whitney(df)
    assert (result.u_a, result.z, result.p_value) == pytest.approx(
        (0, 1.7457, 0.0809), abs=1e-4
    )
    assert run_mann_whitney(df, two_sided=False).p_value == pytest.approx(
        result.p_value / 2
    )


def test_mann_whitney_u_matches_brute_force_pair_count(samples, either_size):
    rng = random.Random(2)
    a, b = ([rng.randint(0, 25) for _ in range(size)] for size in (60, 90))
    expected_u = sum((x > y) + (x == y) / 2 for x in a for y in b)
    weighted_df = samples(a, b).groupBy("side", "v").count()
    result = run_mann_whitney(weighted_df, weight="count")
    assert (result.n_a, result.n_b, result.u_a) == (60, 90, expected_u)


def test_mann_whitney_does_not_overflow_on_large_tie_counts(table):
    rows = [("a", 0, 5 * 10**9), ("b", 0, 5 * 10**9), ("a", 1, 10**6), ("b", 1, 10**6)]
    assert (
        run_mann_whitney(
            table(rows, "side string, v int, n bigint"), weight="n"
        ).p_value
        == 1
    )


@pytest.mark.parametrize(("a", "b"), [([], [1, 2]), ([3, 3], [3])])
def test_mann_whitney_returns_null_when_undefined(samples, a, b):
    result = run_mann_whitney(samples(a, b))
    assert (result.p_value, result.reject) == (None, None)


def test_fitted_normal_cdf_requires_nonzero_variance(samples):
    result = significance.compute_fitted_normal_cdf(
        samples([1, 2, 3], [5, 5]), ["side"], "v", F.lit(3.0)
    )
    assert_rows(
        result.select("side", "probability"), [("a", 0.8413447461), ("b", None)]
    )


def test_correlations_use_pairwise_complete_rows_like_pandas(table):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(rng.normal(size=(80, 3)).cumsum(axis=1), columns=["a", "b", "c"])
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    rows = pdf.astype(object).where(pdf.notna(), None).itertuples(index=False)
    matrix = correlation.compute_correlation_matrix(
        table(rows, "a double, b double, c double"), "abc"
    )
    expected = [
        (a, b, int((pdf[a] + pdf[b]).count()), pdf[a].corr(pdf[b]))
        for a in "abc"
        for b in "abc"
    ]
    assert_rows(matrix, expected)


def test_linear_trend_handles_constant_x_or_y(table):
    points = {
        "line": [(1.0, 3.0), (2.0, 5.0), (9.0, None)],
        "flat": [(1.0, 0.1 + 0.2), (2.0, 0.3)],
        "upright": [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0)],
    }
    df = table(
        [(k, *xy) for k in points for xy in points[k]], "k string, x double, y double"
    )
    assert_rows(
        correlation.fit_linear_trend(df, "x", "y", ["k"], y_decimals=2),
        [
            ("line", 2, 2.0, 1.0, 1.0),
            ("flat", 2, 0.0, 0.3, None),
            ("upright", 3, None, None, None),
        ],
    )
