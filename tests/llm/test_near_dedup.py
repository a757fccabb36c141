import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyworks.llm import census, hamming_join, near_dedup
from tallyworks.llm.components import EDGES_SCHEMA, connected_components
from tallyworks.llm.hamming_join import (
    LshScheme,
    find_cross_label_pairs,
    filter_bucket_collisions,
)
from tallyworks.llm.minhash import compute_shingle_sets, compute_signatures
from tallyworks.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from tests.comparison import assert_rows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    replace_random_words,
    split_lowercase_words,
    prose,
)


def build_shingle_set(text, width):
    words = split_lowercase_words(text)
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def plain_marks(rows, width):
    shingles = {n: build_shingle_set(text, width) for n, text in rows if n is not None}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap >= 80 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    roots = find_connected_components(shingles, edges)
    return [
        (n, len(build_shingle_set(text, width)), roots.get(n), roots.get(n) == n)
        for n, text in rows
    ]


@pytest.fixture(autouse=True)
def small_groups(monkeypatch):
    """Lower the size limits so that small inputs still span multiple blocks and groups."""
    monkeypatch.setattr(census, "BLOCK_VALUES", 20_000)
    monkeypatch.setattr(hamming_join, "GROUP_SEATS", 5_000)
    monkeypatch.setattr(near_dedup, "GROUP_SHINGLES", 20_000)


def make_numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


@settings(deadline=None)
@given(st.lists(st.text("aAbÉé \n", max_size=14), min_size=1), st.integers(1, 4))
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashes, bounds = compute_shingle_sets(pa.array(texts), width)
    actual = [set(hashes[start:end]) for start, end in pairwise(bounds)]
    expected = [build_shingle_set(text, width) for text in texts]
    assert np.diff(bounds).tolist() == [len(shingles) for shingles in expected]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_signature_distances_are_binomial_at_similarity_threshold():
    texts = [
        make_numbered_words(100 * n + shift, 100 * n + 45 + shift)
        for n in range(2_000)
        for shift in (0, 5)
    ]
    signatures = compute_signatures(
        *compute_shingle_sets(pa.array(texts), 1), LshScheme().length, LshScheme().bits
    )
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(144 * 0.2, rel=0.02)
    assert distances.var() == pytest.approx(144 * 0.2 * 0.8, rel=0.1)


def test_rejects_lsh_scheme_with_high_false_negative_rate(documents):
    assert LshScheme().miss_rate(0.8) == pytest.approx(1.09e-4, rel=0.01)
    with pytest.raises(ValueError, match="shorter chunks"):
        mark_near_duplicates(documents([]), min_percent=70)


@pytest.mark.parametrize(
    "scheme", [LshScheme(3, 4, 0, 1), LshScheme(2, 6, 1, 1), LshScheme(2, 5, 2, 2)]
)
def test_hamming_join_returns_each_matching_cross_label_pair_once(
    table, monkeypatch, scheme
):
    monkeypatch.setattr(hamming_join, "CELL_MEMBERS", 3)
    signatures = np.random.default_rng(0).integers(
        0, 2**scheme.bits, (150, scheme.length), np.uint8
    )
    rows = [
        (n, n % 40 if n % 2 else -1, n % 7 - 3, row.tobytes())
        for n, row in enumerate(signatures)
    ]
    labelled = table(
        rows, "doc_id bigint, label bigint, slack bigint, signature binary"
    )
    actual = find_cross_label_pairs(filter_bucket_collisions(labelled, scheme), scheme)

    expected = [
        [a, b]
        for (a, label_a, slack_a, _), (b, label_b, slack_b, _) in combinations(rows, 2)
        if label_a != label_b and slack_a + slack_b >= 0
        if (signatures[a] != signatures[b]).sum() <= scheme.max_distance
    ]
    pairs = actual.select("doc_id", F.explode("partners")).collect()
    assert len(expected) > 50 and sorted(map(sorted, pairs)) == expected


def test_connected_components_on_path_and_star_graphs(spark, table, tmp_path, request):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    )
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *pairwise(path),
        *((999, n) for n in range(100, 150)),
        (7, 7),
        (200, 201),
        (201, 200),
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        table(edges, EDGES_SCHEMA).repartition(4), str(tmp_path)
    )
    assert_rows(actual, [(node, root) for node, root in roots.items() if node != root])


@pytest.mark.parametrize("width", [2, 5])
def test_duplicate_groups_match_brute_force(documents, monkeypatch, width):
    monkeypatch.setattr(hamming_join, "CELL_MEMBERS", 16)
    variants = [
        replace_random_words(prose(0, 60 * width), n, n % 12) for n in range(150)
    ]
    sliding_windows = [make_numbered_words(8 * n, 8 * n + 100) for n in range(25)]
    shared_prefix_texts = [prose(1, 80) + " " + prose(n, n % 40) for n in range(2, 60)]
    texts = [
        *variants,
        *sliding_windows,
        *shared_prefix_texts,
        *map(prose, range(100, 130)),
    ]
    rows = list(
        zip(random.Random(0).sample(range(10**6), len(texts)), texts, strict=True)
    )
    assert_rows(mark_near_duplicates(documents(rows), width), plain_marks(rows, width))


def test_finds_duplicates_without_leader_pairs(documents, monkeypatch):
    def empty_leader_pairs(*args):
        return hamming_join.leader_pairs(*args).filter("false")

    monkeypatch.setattr(near_dedup, "leader_pairs", empty_leader_pairs)
    at_threshold = [make_numbered_words(0, 91), make_numbered_words(10, 101)]
    below_threshold = [make_numbered_words(200, 290), make_numbered_words(210, 301)]
    rows = list(enumerate([*at_threshold, *below_threshold, "One", "oNE\n", "É", "é"]))
    actual = mark_near_duplicates(documents(rows), 2).select("doc_id", "component_id")
    assert_rows(actual, enumerate([0, 0, 2, 3, 4, 4, 6, 7]))


@pytest.mark.parametrize("has_template", [True, False])
def test_templated_documents_avoid_all_pairs_comparison(
    documents, monkeypatch, has_template
):
    def confirm_pairs_spy(pairs, *args):
        pair_counts.append(pairs.select(F.explode("partners")).count())
        return original_confirm_pairs(pairs, *args)

    pair_counts = []
    original_confirm_pairs = near_dedup._confirm_pairs
    monkeypatch.setattr(near_dedup, "_confirm_pairs", confirm_pairs_spy)
    template = make_numbered_words(0, 85)
    rows = [
        (n, f"{template} {make_numbered_words(100 * n, 100 * n + 15)}")
        for n in range(1, 501)
    ]
    flags = mark_near_duplicates(documents(rows + [(999, template)] * has_template))
    assert flags.filter("kept").count() == (1 if has_template else 500)
    assert sum(pair_counts) <= 500


def test_edge_case_rows(odd_documents, documents, as_if_large):
    duplicates = [
        (1, replace_random_words(prose(7), 1, 1)),
        (2, prose(8)),
        (3, replace_random_words(EDGE_CASE_ROWS[10][1], 1, 50)),
    ]
    docs = odd_documents.unionByName(documents(duplicates), allowMissingColumns=True)
    assert_rows(mark_near_duplicates(docs), plain_marks(EDGE_CASE_ROWS + duplicates, 5))
    deduped = drop_near_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    assert_rows(
        deduped.select("doc_id"),
        [(n,) for n, _ in EDGE_CASE_ROWS + duplicates if n not in (7, 110)],
    )


def test_duplicate_id_with_different_texts_and_empty_input(documents):
    rows = [(5, prose(1)), (5, prose(2)), (6, prose(1)), (7, prose(2)), (8, prose(3))]
    actual = mark_near_duplicates(documents(rows)).select("doc_id", "component_id")
    assert_rows(actual, [(5, 5), (5, 5), (6, 5), (7, 5), (8, 8)])
    assert drop_near_duplicates(documents([])).isEmpty()
