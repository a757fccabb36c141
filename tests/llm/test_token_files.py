import heapq
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tallyworks.llm import queries
from tallyworks.llm.arrays import lengths_to_bounds, parent_indices
from tallyworks.llm.huffman import (
    HuffmanCode,
    compute_block_sizes,
    compute_code_lengths,
)
from tallyworks.llm.token_files import read_token_files, write_token_files
from tallyworks.llm.tokens import get_tokenizer_path
from tests.comparison import assert_rows
from tests.llm.made_up import EDGE_CASE_ROWS, prose
from tests.llm.test_tokens import compute_reference_token_ids

TOKENIZER = queries.STORAGE_TOKENIZER
COUNT_STRATEGY = st.integers(1, 5) | st.integers(1, 10**12)


def write_small_files(docs, output_dir):
    write_token_files(
        docs, output_dir, get_tokenizer_path(TOKENIZER), end_id=2, file_tokens=30_000
    )


@given(st.lists(COUNT_STRATEGY, min_size=2, max_size=8), st.integers(3, 5))
def test_length_limited_code_is_optimal(counts, max_bits):
    counts = sorted(counts, reverse=True)
    candidates = combinations_with_replacement(range(1, max_bits + 1), len(counts))
    min_cost = min(
        np.dot(counts, candidate)
        for candidate in candidates
        if sum(0.5**n for n in candidate) <= 1
    )
    lengths = compute_code_lengths(np.array(counts), max_bits).astype(int)
    assert (np.dot(counts, lengths), sum(0.5**lengths)) == (
        min_cost,
        1,
    ) and lengths.max() <= max_bits


@given(st.lists(COUNT_STRATEGY, min_size=2, max_size=24))
def test_large_length_limit_matches_standard_huffman_cost(counts):
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        cost += (merged := heapq.heappop(heap) + heapq.heappop(heap))
        heapq.heappush(heap, merged)
    assert np.dot(counts, compute_code_lengths(np.array(counts), 24)) == cost


def test_codes_are_canonical_and_written_msb_first():
    encoded = HuffmanCode([3, 0, 1, 3, 2], 2).encode(
        np.array([2, 4, 0, 3, 2]), np.array([0, 4, 5])
    )
    assert encoded.data.tolist() == [0b0_10_110_11, 0b1_0000000, 0]
    assert encoded.checkpoints.tolist() == [0, 3, 0]


def test_rejects_too_many_symbols_for_length_limit():
    with pytest.raises(ValueError, match="at most 3 bits"):
        compute_code_lengths(np.ones(9, np.int64), 3)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 29), min_size=1), min_size=1),
    st.sampled_from([5, 24]),
)
def test_blocks_decode_independently(docs, max_bits):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(30), max_bits), block_ids=3)
    ids = np.concatenate(docs)
    n_tokens = np.array([len(doc) for doc in docs])
    encoded = code.encode(ids, lengths_to_bounds(n_tokens))
    sizes, block_bounds = compute_block_sizes(n_tokens, 3)
    bit_offsets = (
        encoded.checkpoints + 8 * encoded.data_bounds[parent_indices(block_bounds)]
    )
    decoded_blocks = [
        code.decode(encoded.data, bit_offsets[[i]], sizes[[i]])
        for i in range(len(sizes))
    ]
    assert np.array_equal(np.concatenate(decoded_blocks), ids)
    assert np.array_equal(code.decode(encoded.data, bit_offsets, sizes), ids)


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, odd_documents, tmp_path, either_size
):
    write_small_files(odd_documents, f"{tmp_path}/out")
    stored_df = read_token_files(spark, f"{tmp_path}/out")
    expected = [
        (doc_id, np.array(compute_reference_token_ids(TOKENIZER, text), "<u4"))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(
        stored_df.drop("start"),
        [(doc_id, len(ids), ids.tobytes()) for doc_id, ids in expected],
    )

    rows = stored_df.drop("ids").orderBy("start").collect()
    assert [row.doc_id for row in rows] == [None] * 2 + sorted(
        doc_id for doc_id, _ in expected if doc_id is not None
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    n_bytes = sum(file.stat().st_size for file in tmp_path.glob("out/*.huff"))
    assert n_bytes < 1.2 * sum(row.n_tokens for row in rows)


@pytest.mark.parametrize("rows", [[], [(5, None)]], ids=["no_ids", "one_id"])
def test_empty_and_single_token_corpora_round_trip(spark, documents, tmp_path, rows):
    write_token_files(
        documents(rows), f"{tmp_path}/out", get_tokenizer_path(TOKENIZER), end_id=70_000
    )
    expected = [(5, 0, 1, (70_000).to_bytes(4, "little"))] * len(rows)
    assert_rows(read_token_files(spark, f"{tmp_path}/out"), expected)


def test_range_read_prunes_frames_and_full_scan_detects_corruption(
    spark, documents, tmp_path
):
    output_dir = f"{tmp_path}/out"
    write_small_files(documents([(n, prose(n, 1_000)) for n in range(80)]), output_dir)
    # Truncate the last file to simulate corruption.
    last_file = max(tmp_path.glob("out/*.huff"))
    last_file.write_bytes(last_file.read_bytes()[:-1])

    assert_rows(
        read_token_files(spark, output_dir, (1, 2)).select("doc_id"), [(1,), (2,)]
    )
    with pytest.raises(PySparkException, match="damaged frame"):
        read_token_files(spark, output_dir).collect()


def test_corpus_is_stored_with_contiguous_offsets(spark, tiny_dir):
    rows = queries.stored_token_ids(spark, tiny_dir).orderBy("doc_id").collect()
    assert len(rows) == spark.read.parquet(f"{tiny_dir}/documents.parquet").count()
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
