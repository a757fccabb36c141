import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyworks.llm import queries
from tallyworks.llm.bin_packing import (
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from tallyworks.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tallyworks.llm.tokens import get_tokenizer_path
from tests.comparison import assert_rows
from tests.llm.made_up import EDGE_CASE_ROWS, prose
from tests.llm.test_tokens import compute_reference_token_ids

TOKENIZER = queries.PACKING_TOKENIZER
PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def expand_packing_plan(plan):
    return [
        sorted(length for length, count in pattern for _ in range(count))
        for pattern, n_bins in plan
        for _ in range(n_bins)
    ]


def compute_min_bin_count(items, capacity):
    @cache
    def pack(remaining, free_space):
        if not remaining:
            return 0
        remainders = {
            item: remaining[:i] + remaining[i + 1 :]
            for i, item in enumerate(remaining)
            if item <= free_space
        }
        bin_counts = [
            pack(remainder, free_space - item) for item, remainder in remainders.items()
        ]
        return min(bin_counts) if bin_counts else 1 + pack(remaining, capacity)

    return pack(tuple(sorted(items)), 0)


def assert_contiguous_packing(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 40) | st.integers(9, 20), max_size=9))
def test_dominance_reduction_preserves_optimal_bin_count(items):
    fixed_plan, remaining_counts = reduce_by_dominance(Counter(items), 40)
    remaining = list(Counter(remaining_counts).elements())
    assert sorted(sum(expand_packing_plan(fixed_plan), remaining)) == sorted(items)
    assert all(sum(bin_items) <= 40 for bin_items in expand_packing_plan(fixed_plan))
    assert len(expand_packing_plan(fixed_plan)) + compute_min_bin_count(
        remaining, 40
    ) == compute_min_bin_count(items, 40)


@pytest.mark.parametrize(
    ("items", "first_bin"),
    [
        ([99, 5, 5], [99]),
        ([70, 30, 1, 1, 1], [30, 70]),
        ([60, 39, 18, 18], [39, 60]),
        ([40, 33, 26, 26, 26], [26, 33, 40]),
    ],
    ids=["alone", "exact_pair", "pair_beats_all_pairs", "triple"],
)
def test_reduction_packs_each_kind_of_dominant_set(items, first_bin):
    assert (
        expand_packing_plan(reduce_by_dominance(Counter(items), 100)[0])[0] == first_bin
    )


@given(st.lists(st.integers(1, 30), max_size=60))
def test_histogram_best_fit_matches_per_item_best_fit(items):
    loads = []
    for item in sorted(items, reverse=True):
        if feasible_loads := [load for load in loads if load + item <= 30]:
            loads[loads.index(max(feasible_loads))] += item
        else:
            loads.append(item)
    bins = expand_packing_plan(best_fit_decreasing(Counter(items), 30))
    assert sorted(map(sum, bins)) == sorted(loads) and sorted(sum(bins, [])) == sorted(
        items
    )


def test_plan_size_is_bounded_for_a_trillion_pieces():
    counts = {
        length: random.Random(length).randrange(2 * 10**9) for length in range(1, 1_025)
    }
    plan = plan_bins(counts, 1_024)
    packed_counts = Counter()
    for pattern, n_bins in plan:
        for length, count in pattern:
            packed_counts[length] += count * n_bins
    assert packed_counts == counts and len(plan) <= 4 * 1_024


def test_edge_case_rows_are_split_and_packed(odd_documents):
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids = np.array(compute_reference_token_ids(TOKENIZER, text), "<u4")
        for piece, end in enumerate(
            range((len(ids) - 1) % 1_024 + 1, len(ids) + 1, 1_024)
        ):
            start = max(end - 1_024, 0)
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    layout = queries.packing_layout(odd_documents)
    assert_rows(layout.drop("sequence_id", "offset"), expected)
    assert_contiguous_packing(layout.collect(), 1_024)


def test_assembled_sequences_preserve_token_ids(documents):
    texts = {n: prose(n, n % 9) for n in range(40)}
    pieces = tokenize_and_split(
        documents(texts.items()), get_tokenizer_path(TOKENIZER), 64, end_id=2
    )
    actual = {}
    for sequence in assemble_sequences(pack_pieces(pieces, 64)).collect():
        parts = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        actual |= {
            n: part.tolist() for n, part in zip(sequence.doc_ids, parts, strict=True)
        }
    assert actual == {
        n: compute_reference_token_ids(TOKENIZER, text) for n, text in texts.items()
    }


def test_packing_is_independent_of_partitioning_and_extra_columns(
    table, shuffle_partitions
):
    pieces = table(
        [(n, 0, 10 if n % 3 == 0 else 1 + n % 7) for n in range(500)], PIECES_SCHEMA
    )
    baseline = pack_pieces(pieces, 10).collect()
    assert assert_contiguous_packing(baseline, 10) == -(
        -sum(row.length for row in baseline) // 10
    )

    shuffle_partitions(9)
    extra_columns = dict.fromkeys(
        ["rank", "row", "draw", "offset", "first_rank"], F.lit("extra")
    )
    actual = pack_pieces(pieces.repartition(5).withColumns(extra_columns), 10)
    assert_rows(actual.select(*baseline[0].asDict()), baseline)


def test_empty_input_and_invalid_lengths(table, documents):
    assert queries.packing_layout(documents([])).isEmpty()
    for length in (None, 0, 11):
        with pytest.raises(ValueError, match="between 1 and 10"):
            plan_bins({length: 1}, 10)


def test_corpus_padding_overhead_is_at_most_one_percent(spark, small_dir):
    rows = queries.packed_pieces(spark, small_dir).collect()
    assert (
        assert_contiguous_packing(rows, 1_024)
        <= 1.01 * sum(row.length for row in rows) / 1_024
    )
