from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm import queries
from tallyworks.llm.lines import LineBatch
from tallyworks.llm.quality_rules import (
    QualityThresholds,
    fit_boilerplate_model,
    evaluate_documents,
    filter_and_strip_boilerplate,
    build_rule_model,
)
from tests.comparison import assert_rows, get_physical_plan
from tests.llm.made_up import EDGE_CASE_ROWS, make_low_quality_text, prose, split_words

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def paragraph(seed, n_words=40):
    return prose(seed, n_words).replace("\n", " ")


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(["a b ", "a b c d ", "\n", "é#", "\r", " "]))))
def test_metrics_do_not_leak_between_adjacent_texts(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists] + [""]
    lines = LineBatch(pa.array(texts))
    counts = [
        lines.words,
        lines.characters,
        lines.bytes_of_kind["symbols"],
        lines.is_duplicate,
    ]
    actual = np.column_stack(
        [lines.by_text(count) for count in [*counts, lines.repeated_words]]
    )
    assert actual.tolist() == [
        list(compute_reference_metrics(text)[:-1]) for text in texts
    ]


def test_metrics_match_reference_on_edge_cases(odd_documents):
    evaluated_df = evaluate_documents(
        odd_documents, fit_boilerplate_model(odd_documents)
    )
    expected = [
        (doc_id, *compute_reference_metrics(text)) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(evaluated_df.select("doc_id", *METRIC_COLUMNS), expected)
    assert evaluated_df.where(
        "kept and base_failed or n_words = 0 and content_share != 0"
    ).isEmpty()


def test_base_rules_fail_only_beyond_thresholds(documents):
    def make_text(n_repeated, n_words):
        repeated_words = [f"r{n}" for n in range(n_repeated // 2)]
        return " ".join(
            [
                *repeated_words,
                *(f"w{n}" for n in range(n_words - n_repeated)),
                *repeated_words,
            ]
        )

    rows = enumerate(
        [make_text(0, 19), make_text(0, 20), make_text(30, 100), make_text(30, 99)]
    )
    evaluated_df = evaluate_documents(documents(rows), build_rule_model()).select(
        "doc_id", "base_failed"
    )
    assert_rows(evaluated_df, enumerate([True, False, False, True]))


def test_same_line_is_content_in_article_and_boilerplate_in_footer(documents):
    article = [paragraph(1), "Latest news", paragraph(2)]
    footer = ["Home | Shop | Help", "Latest news", "Contact", "All rights reserved."]
    evaluated_df = evaluate_documents(
        documents([(1, "\n".join(article + footer))]), build_rule_model()
    )
    assert_rows(
        evaluated_df.select("boilerplate_lines", "kept"), [([3, 4, 5, 6], True)]
    )


def test_strips_only_boilerplate_from_retained_pages(odd_documents, documents):
    article = f"{paragraph(1)}\r\n\nLatest news\n{paragraph(2)}"
    pages = [
        (1, f"Home | Shop | Help\n{article}\nAll rights reserved."),
        (2, make_low_quality_text(3)),
    ]
    docs = odd_documents.unionByName(documents(pages), allowMissingColumns=True)
    filtered_df = filter_and_strip_boilerplate(docs, build_rule_model())
    assert (
        filtered_df.dtypes == docs.dtypes
        and get_physical_plan(filtered_df).count(") ArrowEvalPython") == 1
    )

    actual = filtered_df.select("doc_id", "text", "row").collect()
    prose_doc_ids = [1, 110, 7, 7, None, -(2**63), 2**63 - 1]
    assert Counter(row.doc_id for row in actual) == Counter(prose_doc_ids)
    assert {(1, article, None), (7, prose(7), "extra")} <= set(map(tuple, actual))


def test_filters_documents_by_content_share(documents):
    def make_page(n_content_words, n_boilerplate_words):
        return (
            paragraph(1, n_content_words)
            + "\n"
            + paragraph(2, n_boilerplate_words).replace(" ", " | ")
        )

    docs = documents(
        [
            (1, make_page(90, 30)),
            (2, make_page(30, 90)),
            (3, make_low_quality_text(4)),
            (4, prose(5)),
        ]
    )
    evaluated_df = evaluate_documents(docs, fit_boilerplate_model(docs)).where(
        "not base_failed"
    )
    assert_rows(
        evaluated_df.select("doc_id", "kept"),
        [(1, True), (2, False), (3, False), (4, True)],
    )
    strict_df = evaluate_documents(
        docs, build_rule_model(), QualityThresholds(min_content_share=0.9)
    )
    assert_rows(strict_df.where("kept").select("doc_id", "content_share"), [(4, 1.0)])


def test_detects_sentence_endings_across_scripts():
    lines = LineBatch(pa.array(["Yes.\nда!»  \n好。\nno\n\n3.5\nü?\r"]))
    assert lines.ends_sentence.tolist() == [True, True, True, False, False, False, True]


def test_fit_on_empty_table_keeps_rule_model_weights(documents):
    model = fit_boilerplate_model(documents([]))
    assert np.array_equal(model.weights, build_rule_model().weights)
    assert evaluate_documents(documents([]), model).isEmpty()


def test_predictions_match_held_out_labels(spark, small_dir):
    predictions = queries.rule_verdicts(spark, small_dir).toPandas()
    labelled = predictions[~predictions.base_failed].merge(
        pd.read_parquet(f"{small_dir}/labels.parquet")
    )
    pass_rate = labelled.groupby("quality").kept.mean()
    assert pass_rate[1] >= 0.99 and pass_rate[0] <= 0.05
