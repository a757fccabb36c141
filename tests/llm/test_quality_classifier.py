import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tallyworks.llm import queries
from tallyworks.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    score_lines,
    score_quality,
)
from tallyworks.sources.tables import inline_table
from tests.comparison import assert_rows, get_physical_plan
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    make_low_quality_text,
    prose,
    split_words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
TRAINING_ROWS = [
    (n, make_low_quality_text(n) if n % 4 == 0 else prose(n)) for n in range(200)
]
TRAINING_LABELS = [(n, int(n % 4 != 0)) for n in range(200)]


@pytest.fixture(scope="module")
def model(spark):
    docs = inline_table(spark, TRAINING_ROWS, DOCUMENTS_SCHEMA)
    return fit_quality_model(docs, inline_table(spark, TRAINING_LABELS, LABELS_SCHEMA))


def test_quality_filter_generalizes_to_unseen_documents(documents, model):
    docs = documents(
        [(n, make_low_quality_text(n) if n % 2 else prose(n)) for n in range(300, 360)]
    )
    assert_rows(
        drop_low_quality(docs, model).select("doc_id"),
        [(n,) for n in range(300, 360, 2)],
    )


def test_score_is_length_weighted_mean_of_line_marginals(documents, model):
    good_lines = prose(500, 300).split("\n")
    bad_lines = make_low_quality_text(501, 90).split("\n")
    docs = documents([(1, "\n".join(good_lines + bad_lines))])
    marginals = [
        row.good for row in score_lines(docs, model).orderBy("line_no").collect()
    ]
    lengths = [len("".join(split_words(line))) + 1 for line in good_lines + bad_lines]

    assert (
        np.median(marginals[: len(good_lines)]) > 0.9
        and np.median(marginals[len(good_lines) :]) < 0.1
    )
    assert_rows(
        score_quality(docs, model),
        [(1, np.average(marginals, weights=lengths), 1)],
        1e-8,
    )


def test_ambiguous_line_is_classified_by_neighbouring_lines(documents, model):
    good_line = prose(1, 25).replace("\n", " ")
    bad_line = make_low_quality_text(3, 25).replace("\n", " ")
    docs = documents(
        [
            (1, f"{good_line}\nOf.\n{good_line[::-1]}"),
            (2, f"{bad_line}\nOf.\n{bad_line[::-1]}"),
        ]
    )
    middle_line_scores = dict(
        score_lines(docs, model).where("line_no = 1").drop("line_no").collect()
    )
    assert middle_line_scores[1] > 0.5 > middle_line_scores[2]


def test_scores_every_edge_case_row(odd_documents, model):
    rows = score_quality(odd_documents, model).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert len({row.score for row in rows if row.doc_id in (100, 101)}) == 1

    filtered = drop_low_quality(odd_documents, model)
    assert filtered.schema == odd_documents.schema
    assert filtered.count() == sum(row.predicted for row in rows)


def test_scoring_evaluates_udf_once_without_shuffle(table, model):
    plan = get_physical_plan(
        score_quality(table(TRAINING_ROWS, DOCUMENTS_SCHEMA), model).where(
            "predicted = 1"
        )
    )
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan


def test_scores_default_to_one_half_without_valid_labels(table, documents):
    docs = documents(TRAINING_ROWS[:3])
    labels = table([(None, 1), (0, None), (1, 5), (999, 0)], LABELS_SCHEMA)
    untrained_model = fit_quality_model(docs, labels)
    assert_rows(score_quality(docs, untrained_model), [(n, 0.5, 1) for n in range(3)])
    assert score_quality(
        documents([]), fit_quality_model(documents([]), labels)
    ).isEmpty()


def test_fit_is_independent_of_data_layout_and_duplicate_labels(
    table, documents, model
):
    refitted = fit_quality_model(
        documents(TRAINING_ROWS[::-1]), table(TRAINING_LABELS * 2, LABELS_SCHEMA)
    )
    assert np.array_equal(refitted.weights, model.weights)


def test_predicts_held_out_labels_without_leakage(spark, small_dir, tmp_path):
    labels = pd.read_parquet(f"{small_dir}/labels.parquet")
    scores = queries.quality_scores(spark, small_dir).toPandas()
    assert scores.held_out.equals(
        scores.doc_id.map(lambda n: zlib.crc32(b"%d" % n) % 5 == 0)
    )
    held_out = scores[scores.held_out].merge(labels)
    assert (held_out.predicted == held_out.quality).mean() >= 0.97

    labels.loc[labels.doc_id.isin(held_out.doc_id), "quality"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    assert_rows(
        queries.quality_scores(spark, str(tmp_path)), scores.itertuples(index=False)
    )
