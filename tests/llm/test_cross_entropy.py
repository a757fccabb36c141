import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyworks.llm import cross_entropy, queries
from tallyworks.llm.cross_entropy import cross_entropy_difference
from tallyworks.llm.queries_sql import NEAR_DUPLICATES_SQL
from tests.comparison import assert_rows, connect_duckdb
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_low_quality_text,
    split_lowercase_words,
    prose,
)

END, UNKNOWN = " end", " unknown"


def compute_reference_scores(rows, is_target, order, min_count=2):
    """Score each document with leave-one-out target and background n-gram models in pure Python."""
    word_counts = Counter(
        word for n, text in rows if is_target(n) for word in split_lowercase_words(text)
    )
    oov_cutoff = min_count - 1
    doc_ngrams = []
    for _, text in rows:
        words = [
            word if word_counts[word] > oov_cutoff else UNKNOWN
            for word in split_lowercase_words(text)
        ]
        padded = [END] * (order - 1) + words + [END]
        doc_ngrams.append([tuple(padded[i : i + order]) for i in range(len(words) + 1)])
    counts_by_doc = [
        Counter(ngram[k:] for ngram in ngrams for k in range(order + 1))
        for ngrams in doc_ngrams
    ]
    vocab_size = 2 + sum(count > oov_cutoff for count in word_counts.values())

    def compute_loss(doc, training_docs):
        counts, total = Counter(), 0
        for other in training_docs - {doc}:
            counts.update(counts_by_doc[other])
        scale = (
            sum(len(doc_ngrams[other]) for other in target_docs - {doc}) / counts[()]
        )
        counts = Counter({ngram: count * scale for ngram, count in counts.items()})
        for ngram in doc_ngrams[doc]:
            prob = (counts[ngram[-1:]] + 1) / (counts[()] + vocab_size)
            for size in range(2, order + 1):
                context_count = (
                    counts[(END,)] if ngram[-2] == END else counts[ngram[-size:-1]]
                )
                backoff = 10 + context_count / 2
                prob = (counts[ngram[-size:]] + backoff * prob) / (
                    context_count + backoff
                )
            total -= math.log2(prob)
        return total / len(doc_ngrams[doc])

    all_docs = set(range(len(rows)))
    target_docs = {doc for doc in all_docs if is_target(rows[doc][0])}
    for doc, (doc_id, _) in enumerate(rows):
        losses = compute_loss(doc, target_docs), compute_loss(doc, all_docs)
        yield doc_id, doc in target_docs, len(doc_ngrams[doc]), *losses, losses[
            0
        ] - losses[1]


@pytest.mark.parametrize(
    ("order", "min_count"), [(1, 2), (2, 2), (2, 1), (2, 5), (3, 2), (4, 2), (9, 2)]
)
def test_scores_match_reference_implementation(documents, order, min_count):
    rows = [
        (n, make_low_quality_text(n) if n % 5 == 1 else prose(n)) for n in range(40)
    ]
    is_target = F.col("doc_id") % 5 > 2
    actual = cross_entropy_difference(
        documents(rows), is_target, order, min_count=min_count
    )
    assert_rows(
        actual,
        compute_reference_scores(rows, lambda n: n % 5 > 2, order, min_count),
        1e-7,
    )


def test_large_vocabulary_is_not_truncated(documents, either_size):
    # The target has 70,000 synthetic words that each occur twice, too many for 16-bit IDs.
    spans = [range(70_000), range(70_500), range(0, 80_000, 7), range(69_900, 70_100)]
    rows = [(n, " ".join(f"w{word}" for word in span)) for n, span in enumerate(spans)]
    actual = cross_entropy_difference(documents(rows), F.col("doc_id") < 2)
    assert_rows(actual, compute_reference_scores(rows, lambda n: n < 2, 2), 1e-7)


def test_words_are_counted_across_chunks(documents, monkeypatch):
    monkeypatch.setattr(cross_entropy, "LOOKUP_BYTES", 1)
    rows = [*((n, prose(n)) for n in range(12)), (12, " "), (13, "unseen"), (14, None)]
    actual = cross_entropy_difference(documents(rows), F.col("doc_id") < 8)
    assert_rows(actual, compute_reference_scores(rows, lambda n: n < 8, 2), 1e-7)


def test_edge_case_rows(odd_documents):
    actual = cross_entropy_difference(odd_documents, F.col("doc_id") < 110)
    expected = compute_reference_scores(
        EDGE_CASE_ROWS, lambda n: n is not None and n < 110, 2
    )
    assert_rows(actual, expected, 1e-7)


def test_empty_input_empty_target_and_invalid_order(documents):
    assert cross_entropy_difference(documents([]), F.lit(True)).isEmpty()
    empty_target_scores = cross_entropy_difference(
        documents([(1, "a b")]), F.lit(False)
    )
    assert_rows(empty_target_scores, [(1, False, 3, 1.0, 1.0, 0.0)])
    with pytest.raises(ValueError, match="order 0"):
        cross_entropy_difference(documents([]), F.lit(True), order=0)


def test_low_quality_documents_have_higher_cross_entropy_difference(
    spark, small_dir, either_size
):
    scores = queries.target_likeness(spark, small_dir).toPandas()
    # Exclude near-duplicates: the background model gives them a low loss regardless of quality.
    with connect_duckdb(small_dir) as connection:
        singletons = (
            connection.sql(NEAR_DUPLICATES_SQL)
            .df()
            .drop_duplicates("component_id", keep=False)
        )
    labelled = scores.merge(singletons).merge(
        pd.read_parquet(f"{small_dir}/labels.parquet")
    )
    bad_scores, good_scores = (
        labelled[labelled.quality == label].score.to_numpy() for label in (0, 1)
    )
    assert (bad_scores[:, None] > good_scores).mean() >= 0.9
