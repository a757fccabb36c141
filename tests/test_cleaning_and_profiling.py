import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworks.operators import aggregates, cleaning, lemmas, quality
from tallyworks.operators.cleaning import ImputationRule
from tallyworks.operators.histograms import Bins, compute_histogram, spanning_bins
from tests.comparison import assert_rows


def test_imputation_statistics_use_only_valid_values(table):
    rows = [(1, "M", 1.0), (2, "F", 2.335), (20, "XNA", None), (None, None, -4.0)]
    df = table(rows, "children int, gender string, income double")
    rules = {
        "children": ImputationRule(
            "median", F.col("children") == 20, F.col("children") <= 5
        ),
        "gender": ImputationRule(
            "mode", F.col("gender") == "XNA", F.col("gender") != "XNA"
        ),
        "income": ImputationRule("mean", F.col("income").isNull(), F.col("income") > 0),
    }
    assert_rows(
        cleaning.impute_statistic(df, rules), [*rows[:2], (1, "F", 1.67), rows[3]]
    )


@pytest.mark.parametrize("statistic", ["median", "mean", "mode"])
def test_imputes_null_when_no_values_are_valid(table, statistic):
    rule = ImputationRule(statistic, F.col("age") == 0, F.col("age") > 0)
    assert_rows(
        cleaning.impute_statistic(table([(0,)], "age int"), {"age": rule}), [(None,)]
    )


def test_fills_nulls_only_in_matching_rows(table):
    df = table([(0, None), (0, 5), (2, None), (None, None)], "ponds int, metres int")
    filled_df = cleaning.fill_missing_where(df, "metres", F.col("ponds") == 0, 0)
    assert_rows(filled_df, [(0, 0), (0, 5), (2, None), (None, None)])


def test_deduplication_treats_nulls_as_equal(table):
    df = table([(3, None), (1, None), (7, None), (2, "a")], "id int, x string")
    assert_rows(cleaning.deduplicate(df, "id"), [(1, None, 3), (2, "a", 1)])
    assert_rows(quality.duplicate_report(df.drop("id")), [(4, 2, 2, 0.5, 1)])


def test_empty_table_profiles_list_every_column(table):
    df = table([], "n int, s string")
    assert_rows(
        quality.profile_columns(df),
        [
            ("n", "int", 0, 0, None, 0, 0, None),
            ("s", "string", 0, 0, None, 0, None, None),
        ],
    )
    assert_rows(quality.profile_text_columns(df, ["s"]), [("s", 0, 0, None, 0, 0)])
    assert_rows(
        quality.null_profile(df),
        [("n", "int", 0, 0, None), ("s", "string", 0, 0, None)],
    )
    assert_rows(quality.duplicate_report(df), [(0, 0, 0, None, 0)])


def test_distinct_counts_use_native_column_types(table):
    df = table([(2**62, 0.0), (2**62 + 1, -0.0), (None, None)], "id bigint, x double")
    profile = quality.profile_columns(df).select("column_name", "n_distinct", "n_zero")
    assert_rows(profile, [("id", 2, 0), ("x", 1, 2)])


def test_null_rule_results_count_as_unchecked(table):
    df = table([(30,), (17,), (None,), (None,)], "age int")
    assert_rows(
        quality.check_rules(df, {"adult": F.col("age") >= 18}), [("adult", 1, 1, 2)]
    )


def test_nulls_fail_castability_check_only_for_integers(table):
    df = table([(1.5, "7.5"), (None, None)], "area double, score string")
    assert_rows(
        quality.check_castability(df, {"area": "integer", "score": "number"}),
        [("area", "integer", 1, 0, 1, 1, False), ("score", "number", 1, 0, 1, 0, True)],
    )


def test_reconciliation_counts_rows_and_distinct_keys(table):
    df = table([(1, 5), (1, 50), (2, 50), (None, 5)], "operator int, seconds int")
    stages = {"raw": F.lit(True), "short": F.col("seconds") < 10}
    assert_rows(
        quality.reconcile_counts(df, stages, "operator"),
        [(1, "raw", 4, 2, 0), (2, "short", 2, 1, 2)],
    )


def test_data_quality_error_includes_sample_violation(table):
    quality.assert_no_violations(table([], "id int"), "unused")
    with pytest.raises(quality.DataQualityError, match="orphan.*42"):
        quality.assert_no_violations(table([(42,)], "id int"), "an orphan")


def test_all_modes_are_listed(table, either_size):
    df = table([(None, value) for value in (60, 5, 60, 5, 20, None)], "k string, v int")
    assert_rows(
        aggregates.compute_mean_and_modes(df, "v", ["k"]), [(None, 5, 30.0, [5, 60])]
    )


def test_target_rate_skips_unknown_outcomes_and_rounds_half_even(table):
    df = table(
        [("a", 1)] + [("a", 0)] * 15 + [("a", 2), ("a", None), (None, 1)],
        "k string, y int",
    )
    assert_rows(
        aggregates.compute_target_rate(df, {"kind": "k"}, "y"),
        [("kind", "a", 16, 1, 6.2)],
    )


def test_histogram_matches_numpy(table):
    values = np.random.default_rng(0).normal(size=300)
    df = table([(value,) for value in [*values, None]], "x double")
    counts, edges = np.histogram(values, bins=12)
    expected = [("x", i + 1, edges[i], edges[i + 1], counts[i]) for i in range(12)]
    assert_rows(compute_histogram(df, spanning_bins(df, ["x"], 12)), expected)


def test_histogram_edges_are_exact(table):
    df = table(
        [(value,) for value in (2.4, 2.5 - 1e-10, 2.55, 5.0, 5.1, 1e308)], "x double"
    )
    non_empty_bins = (
        compute_histogram(df, {"x": Bins(100, 2.5, 5)})
        .filter("n > 0")
        .select("bin_no", "n")
    )
    assert_rows(non_empty_bins, [(1, 1), (3, 1), (100, 1)])


@pytest.fixture
def purposes(table):
    rows = [(2, "Сыграть,\nСВАДЬБУ и жилье"), (1, "жилье"), (3, "123"), (4, None)]
    return table(rows, "id int, purpose string")


@pytest.fixture(params=[0, 10_000], ids=["short", "long"])
def lexicon(table, request):
    padding = [(f"form{n}", "unused") for n in range(request.param)]
    entries = [
        ("свадьбу", "торжество"),
        ("свадьбу", "свадьба"),
        ("и", None),
        (None, "ничто"),
    ]
    return table(padding + entries, "form string, lemma string")


def test_lemmatize_preserves_word_order(purposes, lexicon, either_size):
    assert_rows(
        lemmas.lemmatize(purposes, "purpose", lexicon).drop("purpose"),
        [(1, ["жилье"]), (2, ["сыграть", "свадьба", "и", "жилье"]), (3, []), (4, [])],
    )


def test_lemmatize_handles_null_and_duplicate_keys(table, lexicon):
    rows = [
        (1, "на свадьбу"),
        (1, "жилье"),
        (1, "жилье"),
        (None, "свадьбу"),
        (None, ""),
    ]
    actual_df = lemmas.lemmatize(
        table(rows, "id int, purpose string"), "purpose", lexicon
    )
    expected = [["на", "свадьба"], ["жилье"], ["жилье"], ["свадьба"], []]
    assert_rows(
        actual_df, [(*row, row_lemmas) for row, row_lemmas in zip(rows, expected)]
    )


def test_categorizes_by_first_keyword_in_text(purposes, lexicon):
    actual_df = lemmas.categorize_by_keyword(
        purposes, "purpose", ["жилье", "свадьба"], lexicon
    )
    expected = [(1, "жилье"), (2, "свадьба"), (3, None), (4, None)]
    assert_rows(actual_df.select("id", "category"), expected)


def test_vocabulary_is_ordered_by_first_occurrence(purposes, lexicon):
    assert_rows(
        lemmas.build_vocabulary(purposes, "id", "purpose", lexicon),
        [
            ("жилье", 2, 1, 1),
            ("сыграть", 1, 2, 2),
            ("свадьба", 1, 2, 3),
            ("и", 1, 2, 4),
        ],
    )
