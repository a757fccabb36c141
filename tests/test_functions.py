import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyworks.functions import categories, distributions, numeric, temporal, text
from tallyworks.timerange import TimeRange, coalesce_ranges


@pytest.fixture
def evaluate(table):
    """Return a helper that evaluates an expression per row. Single-column rows may be scalars."""

    def evaluate_expression(expression, schema, *rows):
        tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            value for (value,) in table(tuples, schema).select(expression).collect()
        ]

    return evaluate_expression


def test_round_half_even_matches_numpy(evaluate):
    values = [0.5, 1.5, 2.5, -2.5, 1.005, 1.015, 2.675, 0.125]
    for scale in (0, 2):
        rounded = evaluate(numeric.round_half_even("x", scale), "x double", *values)
        assert rounded == np.round(values, scale).tolist()


def test_exact_division_rounds_ties_to_even_cent(evaluate):
    cases = list(product((-203, -201, 0, 1, 201, 203, 10**15), (1, 2, 6)))
    rows = [(Decimal(cents) / 100, count) for cents, count in cases]
    actual = evaluate(
        numeric.divide_half_even("x", "n", 2), "x decimal(24,2), n bigint", *rows
    )
    assert actual == [round(Fraction(cents, count)) / 100 for cents, count in cases]


def test_division_by_zero_returns_null(evaluate):
    for divide in (
        numeric.ratio,
        numeric.lift,
        lambda x, n: numeric.divide_half_even(x, n, 1),
    ):
        assert evaluate(divide("x", "n"), "x int, n int", (1, 0), (None, 1)) == [
            None,
            None,
        ]


def test_row_sum_skips_nulls(evaluate):
    assert evaluate(numeric.row_sum("ab"), "a int, b int", (1, None), (None, None)) == [
        1,
        0,
    ]


def test_parse_plain_decimal_returns_null_for_other_formats(evaluate):
    texts = ["7", " 7.5 ", "tbd", "1e3", "7.", "-1", "NaN", "7\n", "", None]
    assert (
        evaluate(numeric.parse_plain_decimal("x"), "x string", *texts)
        == [7.0, 7.5] + [None] * 8
    )


def test_truncate_to_long_returns_null_on_overflow(evaluate):
    actual = evaluate(
        numeric.truncate_to_long("x"), "x double", -1.9, 2.0**63, -(2.0**63), 1e300
    )
    assert actual == [-1, None, -(2**63), None]
    assert evaluate(numeric.truncate_to_long("x"), "x bigint", 2**63 - 1) == [2**63 - 1]


def test_format_percent(evaluate):
    assert evaluate(numeric.format_percent("x"), "x double", 0.081, 1.0, None) == [
        "8.1%",
        "100.0%",
        None,
    ]


def test_strip_offset_preserves_local_time(evaluate):
    texts = ["2019-08-04 00:00:00+03:00", "2019-03-10 02:30:00-04:00"]
    invalid_texts = [
        "2019-09-31 00:00:00+03:00",
        "2019-08-04 00:00:00",
        "14.10.2019",
        None,
    ]
    assert evaluate(temporal.strip_offset("x"), "x string", *texts, *invalid_texts) == [
        datetime(2019, 8, 4),
        datetime(2019, 3, 10, 2, 30),
        *[None] * 4,
    ]


def test_parses_only_complete_valid_iso_timestamps(evaluate):
    texts = [
        "2016-02-29T23:59:59",
        "2017-02-29T00:00:00",
        "2017-03-09",
        "2017-03-09T24:00:00",
    ]
    parsed = evaluate(temporal.parse_timestamp("x"), "x string", *texts)
    assert parsed == [datetime(2016, 2, 29, 23, 59, 59), None, None, None]


def test_round_to_minute_rounds_ties_to_even(evaluate):
    timestamps = evaluate(
        temporal.round_to_minute("x"), "x bigint", 30_900, 31_000, 90_000, -30_500
    )
    assert [(ts - temporal.EPOCH) / timedelta(minutes=1) for ts in timestamps] == [
        0,
        1,
        2,
        -1,
    ]


def test_elapsed_preserves_days_and_sign_unless_wrapped(evaluate):
    start = datetime(2019, 3, 9, 12)
    rows = [
        (start, start + timedelta(seconds=offset)) for offset in (90_000, -60, -0.5)
    ]
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert evaluate(temporal.elapsed("a", "b"), schema, *rows) == [90_000, -60, 0]
    assert evaluate(temporal.elapsed("a", "b", "hour"), schema, *rows) == [25, 0, 0]
    assert evaluate(temporal.elapsed("a", "b", wrap_day=True), schema, *rows) == [
        3_600,
        86_340,
        0,
    ]


def test_calendar_periods(evaluate):
    new_year = ("x timestamp_ntz", datetime(2019, 1, 1, 0, 30))
    assert evaluate(temporal.period_start("x", "week"), *new_year) == [
        date(2018, 12, 31)
    ]
    assert evaluate(temporal.format_month("x"), *new_year) == ["2019-01"]
    assert evaluate(temporal.format_month("x", list("JFMAMJJASOND")), *new_year) == [
        "J"
    ]
    assert evaluate(
        temporal.calendar_months_between(F.lit(date(2017, 12, 31)), "x"), *new_year
    ) == [13]
    with pytest.raises(ValueError, match="grain"):
        temporal.period_start("x", "fortnight")


def test_bucket_lower_bounds_are_inclusive(evaluate):
    bucket = categories.bucketize("x", [25, 50], ["low", "middle", "high"])
    assert evaluate(bucket, "x double", 24.9, 25.0, 50.0, None) == [
        "low",
        "middle",
        "high",
        None,
    ]
    with pytest.raises(ValueError, match="rise"):
        categories.bucketize("x", [2, 1], "abc")


def test_classify_position_prefers_first_over_last(evaluate):
    rows = [(1, 1), (5, 5), (3, None), (None, None)]
    actual = evaluate(categories.classify_position("a", "b"), "a int, b int", *rows)
    assert actual == ["first", "last", "other", "other"]


def test_negated_indicator_is_true_for_nulls(evaluate):
    assert evaluate(~categories.indicator("x", "a"), "x string", "a", "b", None) == [
        0,
        1,
        1,
    ]


def test_daypart_bounds_are_exclusive(evaluate):
    is_morning = categories.in_daypart(
        F.lit("Monday"), "x", "Monday", "07:00:00", "11:00:00"
    )
    assert evaluate(is_morning, "x string", "07:00:00", "07:00:01", "11:00:00") == [
        0,
        1,
        0,
    ]


def test_whole_word_pattern_rejects_adjacent_letters_and_digits(evaluate):
    match = F.regexp_extract("x", text.whole_word_pattern(["live", "remix"]), 1)
    names = [
        "(Remix)",
        "Alive [LIVE]",
        "x_live",
        "Remixed",
        "live2",
        "éLive",
        "𐐀live",
        "lıve",
    ]
    assert evaluate(match, "x string", *names) == ["Remix", "LIVE", "live"] + [""] * 5


def test_normal_p_values_are_accurate_in_extreme_tails(evaluate):
    z_scores = [-7.0, -1.0, 0.0, 1.96, 30.0]
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores]
    *actual, null_result = evaluate(
        distributions.normal_two_sided_p_value("z"), "z double", *z_scores, None
    )
    assert actual == pytest.approx(expected, rel=1e-10, abs=0)
    assert null_result is None


def test_student_t_p_values_match_closed_forms(evaluate):
    rows = [(2.0, 1), (-2.0, 2), (0.0, 5), (1.96, 10**12)]
    expected = [1 - 2 * math.atan(2) / math.pi, 1 - 2 / math.sqrt(6), 1, 0.04999579]
    actual = evaluate(
        distributions.student_t_two_sided_p_value("t", "n"), "t double, n bigint", *rows
    )
    assert actual == pytest.approx(expected)


def test_time_ranges_are_validated_and_converted_to_utc():
    time_range = TimeRange.parse("2019-09-24T02:00+03:00", "2019-09-24 01:00")
    assert time_range.start == datetime(2019, 9, 23, 23)
    assert time_range.days() == ["2019-09-23", "2019-09-24"]
    for start, end in [("2019-09-25", "2019-09-24"), ("soon", "2019-09-24")]:
        with pytest.raises(ValueError):
            TimeRange.parse(start, end)


@given(st.lists(st.tuples(st.integers(0, 500), st.integers(0, 30))), st.integers(1, 5))
def test_coalesced_ranges_respect_limit_and_cover_all_inputs(intervals, max_ranges):
    ranges = [(start, start + length) for start, length in intervals]
    coalesced = coalesce_ranges(ranges, max_ranges)
    assert len(coalesced) <= max_ranges
    for start, end in ranges:
        assert any(lower <= start and end <= upper for lower, upper in coalesced)
