import math
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyworks.llm import queries
from tallyworks.llm.corpus import deterministic_uniform
from tallyworks.llm.mixing import (
    compute_document_stats,
    mix_sources,
    resample_documents,
)
from tests.comparison import assert_rows
from tests.llm.made_up import EDGE_CASE_ROWS, make_low_quality_text, prose, split_words

DOC_METRICS_SCHEMA = "doc_id bigint, source string, size bigint, quality double"


def compute_reference_targets(sizes, weight_cycle=(5, 2, 1)):
    """Allocate the budget by weight, cap each source at 3 epochs, and redistribute the excess."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {
        name: weight_cycle[n % len(weight_cycle)] for n, name in enumerate(names)
    }
    capped = {}
    while True:
        rate = (sum(sizes.values()) - sum(capped.values())) / (
            sum(weights.values()) or 1
        )
        over_cap = [
            name for name, weight in weights.items() if rate * weight > 3 * sizes[name]
        ]
        if not over_cap:
            return capped | {name: rate * weight for name, weight in weights.items()}
        for name in over_cap:
            capped[name] = 3 * sizes[name]
            del weights[name]


def assert_meets_targets(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in compute_reference_targets(sizes).items():
        source_rows = by_source[source]
        assert all(row.source_size == sizes[source] for row in source_rows)
        assert all(row.target == pytest.approx(target) for row in source_rows)
        abs_error = abs(sum(row.taken for row in source_rows) - target)
        assert abs_error <= max(row.size for row in source_rows) / 2 + 1e-6
        epochs = target / (sizes[source] or 1)
        assert {row.copies for row in source_rows} <= {
            math.floor(epochs),
            math.ceil(epochs),
        }


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(table, either_size):
    counts = {"B": 1, "a": 400, "b": 30, "Ａ": 70, "😀": 300, None: 2, "": 0}
    rows = [
        (1_000 * source_index + n, source, 1 + n % 9 if n else 0, 1.0)
        for source_index, (source, count) in enumerate(counts.items())
        for n in range(count + 1)
    ]
    assert_meets_targets(
        mix_sources(table(rows, DOC_METRICS_SCHEMA), (5, 2, 1)).collect()
    )


def test_fractional_epoch_selects_lowest_sampling_keys(table, shuffle_partitions):
    doc_stats = table(
        [(n, "s", 10, 1.0 if n % 2 else 0.1) for n in range(400)], DOC_METRICS_SCHEMA
    )
    draws = doc_stats.select(
        "doc_id", "quality", deterministic_uniform(5, "doc_id")
    ).collect()
    sampled = sorted(draws, key=lambda row: -math.log(row[2]) / row.quality)[:100]
    assert Counter(row.quality for row in sampled)[1.0] > 80

    for partitions in (2, 11):
        shuffle_partitions(partitions)
        mix = mix_sources(doc_stats.repartition(partitions), [1], share=2.25, seed=5)
        expected = [(row.doc_id, 2 + (row in sampled)) for row in draws]
        assert_rows(mix.select("doc_id", "copies"), expected)


def test_weights_by_source_name_and_missing_metrics(table):
    rows = [
        (1, "a", 4, None),
        (2, None, 4, math.nan),
        (3, "other", 4, 1.0),
        (4, "a", None, -1.0),
    ]
    mix = mix_sources(table(rows, DOC_METRICS_SCHEMA), {"a": 2, None: 1, "absent": 9})
    expected = [(1, 8, 8), (2, 4, 4), (3, 0, 0), (4, 8, 0)]
    assert_rows(mix.select("doc_id", "target", "taken"), expected)
    with pytest.raises(ValueError, match="negative"):
        mix_sources(table(rows, DOC_METRICS_SCHEMA), [-1])


def test_oversized_budget_caps_every_source_at_three_epochs(table):
    mix = mix_sources(
        table([(1, "a", 5, 1.0), (2, "b", 7, 1.0)], DOC_METRICS_SCHEMA),
        (5, 2),
        share=10,
    )
    assert_rows(mix.select("doc_id", "taken"), [(1, 15), (2, 21)])


def test_edge_case_rows(odd_documents, either_size):
    docs = odd_documents.withColumn("source", F.when(F.col("doc_id") > 103, "late"))
    mix = mix_sources(compute_document_stats(docs), (5, 2, 1))
    assert_rows(
        mix.select("doc_id", "size"),
        [(n, len(split_words(text))) for n, text in EDGE_CASE_ROWS],
    )
    assert_meets_targets(mix.collect())

    copies = dict(mix.groupBy("doc_id").max("copies").collect())
    resampled = resample_documents(docs, mix)
    assert resampled.dtypes == docs.dtypes
    expected = [row for row in EDGE_CASE_ROWS for _ in range(copies[row[0]])]
    assert_rows(resampled.select("doc_id", "text"), expected)


def test_symbols_lower_quality_and_empty_corpora_yield_no_samples(documents):
    def build_stats(rows):
        return compute_document_stats(documents(rows).withColumn("source", F.lit("s")))

    quality = dict(
        build_stats([(1, prose(1)), (2, make_low_quality_text(3))])
        .select("doc_id", "quality")
        .collect()
    )
    assert quality[1] == 1 and quality[2] < 0.3
    assert mix_sources(build_stats([]), [1]).isEmpty()
    assert_rows(mix_sources(build_stats([(1, None)]), [1]), [(1, "s", 0, 0, 0.0, 0, 0)])


def test_corpus_mix_meets_source_targets(spark, small_dir):
    docs = pd.read_parquet(f"{small_dir}/documents.parquet")
    assert_meets_targets(
        queries.source_mix(spark, small_dir).toPandas().merge(docs).itertuples()
    )
