from collections import Counter
from itertools import groupby

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyworks.llm.corpus import load_corpus_table
from tallyworks.llm.queries import PACKING_TOKENIZER, packing_layout
from tallyworks.workspace import materialize_table
from tests.comparison import assert_rows
from tests.llm import test_exact_dedup, test_near_dedup
from tests.llm.made_up import prose, split_words
from tests.llm.test_mixing import compute_reference_targets
from tests.llm.test_packing import assert_contiguous_packing
from tests.llm.test_tokens import compute_reference_token_ids


def run_stages(spark, docs, data_dir):
    results = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        results.append(
            materialize_table(stage(spark, results[-1] if results else docs, data_dir))
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return [result.collect() for result in results]


def count_words_by_source(rows):
    return sum(
        (Counter({row.source: len(split_words(row.text))}) for row in rows), Counter()
    )


def test_each_stage_processes_full_output_of_previous_stage(spark, tiny_dir):
    docs = load_corpus_table(spark, tiny_dir, "documents")
    filtered, exact_deduped, near_deduped, mixed, packed = run_stages(
        spark, docs, tiny_dir
    )

    labels = pd.read_parquet(f"{tiny_dir}/labels.parquet")
    assert (
        labels.doc_id.isin([row.doc_id for row in filtered]) == labels.quality
    ).mean() >= 0.97
    exact_flags = test_exact_dedup.compute_reference_dedup_flags(
        [row[:2] for row in filtered]
    )
    assert sorted(row.doc_id for row in exact_deduped) == sorted(
        row[0] for row in exact_flags if row[3]
    )
    near_flags = test_near_dedup.plain_marks([row[:2] for row in exact_deduped], 5)
    assert sorted(row.doc_id for row in near_deduped) == sorted(
        row[0] for row in near_flags if row[3]
    )
    assert docs.count() > len(filtered) > len(exact_deduped) > len(near_deduped)

    assert set(mixed) <= set(near_deduped)
    sampled_sizes = count_words_by_source(mixed)
    max_doc_size = max(len(split_words(row.text)) for row in near_deduped)
    for source, target in compute_reference_targets(
        count_words_by_source(near_deduped)
    ).items():
        assert abs(sampled_sizes[source] - target) <= max_doc_size / 2

    first_pieces = Counter(row.doc_id for row in packed if row.piece == 0)
    assert first_pieces == Counter(row.doc_id for row in mixed)
    assert_contiguous_packing(packed, 1_024)
    assert_rows(corpus_pipeline.run(spark, tiny_dir), packed)


def test_packing_stage_stores_token_ids_contiguously_by_sequence(
    spark, tiny_dir, documents
):
    texts = {n: prose(n, 40 * n) for n in range(15)}
    docs = documents(texts.items())
    packed = materialize_table(corpus_pipeline.pack_sequences(spark, docs, tiny_dir))
    rows = packed.collect()

    actual = {n: [] for n in texts}
    for row in sorted(rows, key=lambda row: row.piece):
        actual[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert actual == {
        n: compute_reference_token_ids(PACKING_TOKENIZER, text)
        for n, text in texts.items()
    }

    sequence_offsets = [
        [row.offset for row in group]
        for _, group in groupby(rows, lambda row: row.sequence_id)
    ]
    assert len(sequence_offsets) == len({row.sequence_id for row in rows})
    assert all(offsets == sorted(offsets) for offsets in sequence_offsets)
    assert_rows(packed.drop("ids"), packing_layout(docs).collect())


@pytest.mark.parametrize("has_rows", [True, False], ids=["odd_rows", "no_rows"])
def test_all_stages_handle_edge_case_and_empty_input(
    spark, tiny_dir, odd_documents, has_rows
):
    docs = odd_documents.withColumn("source", F.lit(None).cast("string")).where(
        F.lit(has_rows)
    )
    *_, mixed, packed = run_stages(spark, docs, tiny_dir)
    assert [row.doc_id for row in mixed].count(7) == has_rows
    assert sum(row.piece == 0 for row in packed) == len(mixed)
