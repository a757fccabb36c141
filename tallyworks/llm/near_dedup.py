"""Near-duplicate clustering using b-bit MinHash signatures and a multi-index Hamming join.

Documents with similar signatures form candidate pairs, which become edges once verified against
their full shingle sets. Clusters are the connected components of that graph, computed without
enumerating every pair in a cluster:

1. Deduplicate identical shingle sets, keeping the smallest id as the representative.
2. For documents that share an LSH key, count the shingles unique to each. This gives an upper bound
   on similarity that prunes most pairs whose only overlap is a common passage.
3. Compare each candidate with its bucket leaders, which connects most of each cluster.
4. Compare all candidate pairs still in different components, so no connection is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numeric import or_zero
from tallyworks.llm.arrays import (
    from_binary,
    splitmix64,
    concat_ranges,
    run_bounds,
    iter_runs,
    segment_sums,
    to_binary,
)
from tallyworks.llm.census import KeyedValues, map_blocks_with_global_totals
from tallyworks.llm.components import EDGES_SCHEMA, connected_components
from tallyworks.llm.corpus import (
    compute_num_groups,
    select_id_and_text,
    filter_by_keep_flag,
)
from tallyworks.llm.hamming_join import (
    LshScheme,
    leader_pairs,
    find_cross_label_pairs,
    filter_bucket_collisions,
)
from tallyworks.llm.minhash import compute_shingle_sets, compute_signatures
from tallyworks.llm.texts import rebatch_by_bytes
from tallyworks.operators.joins import broadcast_if_small, join_salted
from tallyworks.workspace import materialize_table, scratch_folder

MAX_MISS_RATE = 0.01
GROUP_SHINGLES = 4_000_000

SHINGLE_SETS_SCHEMA = "doc_id bigint, digest binary, n_shingles bigint, shingles binary"
SLACK_SCHEMA = "doc_id bigint, slack bigint"
SKETCHES_SCHEMA = "doc_id bigint, digest binary, n_shingles bigint, signature binary"


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    scheme: LshScheme = LshScheme(),
) -> DataFrame:
    """Flag near-duplicates, returning ``doc_id, n_shingles, component_id, kept`` per input row.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``min_percent``
    percent; lower thresholds need a ``scheme`` with shorter chunks. ``component_id`` is the
    smallest id in the connected component, and that document is kept.

    Rows with a null id, null text or no words never match. Duplicate rows get the same result. If
    rows share an id but differ in text, each is grouped with its exact duplicates, but only one is
    compared with other texts. Empty input returns no rows.
    """
    if scheme.miss_rate(min_percent / 100) > MAX_MISS_RATE:
        raise ValueError(
            f"{scheme} would miss many links at {min_percent}%; use shorter chunks"
        )
    texts = select_id_and_text(docs)
    sketches = materialize_table(
        texts.mapInArrow(
            partial(_compute_sketches, shingle_words, scheme), SKETCHES_SCHEMA
        )
    )
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)

    with scratch_folder(docs.sparkSession) as scratch_dir:
        representatives = materialize_table(
            _deduplicate_by_digest(sketches.filter(is_eligible)), scratch_dir
        )
        signatures = _deduplicate_by_doc_id(representatives, scratch_dir)
        candidates = materialize_table(
            filter_bucket_collisions(signatures, scheme), scratch_dir
        )
        sets = materialize_table(
            _recompute_candidate_shingles(texts, candidates, shingle_words), scratch_dir
        )
        parents = _cluster_candidates(
            candidates, sets, min_percent, scheme, scratch_dir
        )
        components = materialize_table(
            representatives.join(parents.toDF("doc_id", "parent"), "doc_id", "left")
            .filter("n_copies > 1 or parent is not null")
            .select("digest", F.coalesce("parent", "doc_id").alias("component_id"))
        )

    with_components = join_salted(
        sketches, components, ["digest"], "left", spread_by=["doc_id"]
    )
    component_id = F.coalesce(F.when(is_eligible, F.col("component_id")), "doc_id")
    return with_components.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    scheme: LshScheme = LshScheme(),
) -> DataFrame:
    """Return the rows of ``docs`` kept by :func:`mark_near_duplicates`, with all columns.

    Rows are dropped by id, so rows with a null id are retained. Duplicate rows are returned once.
    """
    return filter_by_keep_flag(
        docs, mark_near_duplicates(docs, shingle_words, min_percent, scheme)
    )


def _deduplicate_by_digest(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.first("signature").alias("signature"),
        F.count("*").alias("n_copies"),
    )


def _deduplicate_by_doc_id(representatives: DataFrame, scratch_dir: str) -> DataFrame:
    by_id = representatives.groupBy("doc_id").agg(
        F.min("digest").alias("chosen"), F.count("*").alias("n")
    )
    duplicate_ids = materialize_table(by_id.filter("n > 1"), scratch_dir)
    deduplicated = representatives.join(duplicate_ids, "doc_id", "left").filter(
        "n is null or digest = chosen"
    )
    return deduplicated.select("doc_id", "digest", "signature")


def _recompute_candidate_shingles(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute shingle sets for LSH candidates only, since the sets are larger than the texts."""
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("doc_id", "digest")), "doc_id"
    )
    return candidate_texts.mapInArrow(
        partial(_compute_requested_shingle_sets, shingle_words), SHINGLE_SETS_SCHEMA
    )


def _cluster_candidates(
    candidates: DataFrame,
    sets: DataFrame,
    min_percent: int,
    scheme: LshScheme,
    scratch_dir: str,
) -> DataFrame:
    """Return connected components as ``node, parent``. Candidates must have distinct shingle sets."""
    n_sets, n_shingles = sets.agg(F.count("*"), or_zero(F.sum("n_shingles"))).first()
    compute_slack = partial(_compute_overlap_slack, min_percent)
    slacks = map_blocks_with_global_totals(
        sets.select("doc_id", "shingles"),
        "doc_id",
        n_shingles,
        _uses,
        compute_slack,
        SLACK_SCHEMA,
    )
    viable_candidates = materialize_table(
        candidates.drop("digest").join(slacks, "doc_id"), scratch_dir
    )

    def build_edges(pairs: DataFrame) -> DataFrame:
        edges = _confirm_pairs(
            materialize_table(pairs, scratch_dir), sets, n_sets, n_shingles, min_percent
        )
        # Materialize here: two Python operators in one stage would double the workers per executor.
        return materialize_table(edges, scratch_dir)

    parents = connected_components(
        build_edges(leader_pairs(viable_candidates, scheme, scratch_dir)), scratch_dir
    )
    with_parents = viable_candidates.join(
        parents.toDF("doc_id", "parent"), "doc_id", "left"
    )
    labelled = with_parents.select(
        *viable_candidates.columns, F.coalesce("parent", "doc_id").alias("label")
    )
    return connected_components(
        parents.union(build_edges(find_cross_label_pairs(labelled, scheme))),
        scratch_dir,
    )


def _confirm_pairs(
    pairs: DataFrame, sets: DataFrame, n_sets: int, n_shingles: int, min_percent: int
) -> DataFrame:
    """Return edges for the ``doc_id, partners`` pairs whose ``sets`` meet the Jaccard threshold.

    Ids are hash-partitioned into cells, and all pairs between two cells are verified together. Each
    set is therefore shuffled at most once per cell, regardless of its number of partners, and each
    task holds few sets in memory.
    """
    (n_pairs,) = pairs.agg(or_zero(F.sum(F.size("partners")))).first()
    n_tiles = compute_num_groups(
        pairs.sparkSession, n_shingles + n_pairs, GROUP_SHINGLES
    )
    n_cells = math.ceil(max(math.sqrt(2 * n_tiles), 2 * n_shingles / GROUP_SHINGLES))
    replication_factor = min(2 * n_pairs / max(n_sets, 1), n_cells)
    n_groups = max(n_tiles, math.ceil(replication_factor * n_shingles / GROUP_SHINGLES))

    partition_pairs = partial(_partition_pairs, n_cells, n_groups)
    grouped_pairs = pairs.mapInArrow(
        partition_pairs, "group bigint, pairs binary"
    ).groupBy("group")
    required_ids = grouped_pairs.applyInArrow(
        _get_required_doc_ids, "group bigint, doc_id bigint"
    )
    grouped_sets = required_ids.join(
        sets.select("doc_id", "shingles"), "doc_id"
    ).groupBy("group")
    return grouped_pairs.cogroup(grouped_sets).applyInArrow(
        partial(_verify_candidate_pairs, min_percent), EDGES_SCHEMA
    )


def _summarize_shingle_sets(
    batch: pa.RecordBatch, hashes: np.ndarray, bounds: np.ndarray
) -> pa.RecordBatch:
    digest_halves = np.column_stack(
        [
            segment_sums(values, bounds, np.uint64)
            for values in (hashes, splitmix64(hashes))
        ]
    )
    digests = to_binary(digest_halves.ravel(), 2 * np.arange(len(bounds)))
    columns = {
        "doc_id": batch["doc_id"],
        "digest": digests,
        "n_shingles": np.diff(bounds),
    }
    return pa.record_batch(columns)


def _compute_sketches(
    shingle_words: int, scheme: LshScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        hashes, bounds = compute_shingle_sets(batch["text"], shingle_words)
        signatures = compute_signatures(hashes, bounds, scheme.length, scheme.bits)
        signature_column = to_binary(
            signatures.ravel(), scheme.length * np.arange(len(bounds))
        )
        yield _summarize_shingle_sets(batch, hashes, bounds).append_column(
            "signature", signature_column
        )


def _compute_requested_shingle_sets(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        hashes, bounds = compute_shingle_sets(batch["text"], shingle_words)
        sets = _summarize_shingle_sets(batch, hashes, bounds)
        digest_matches = pc.equal(sets["digest"], batch["digest"].cast(pa.binary()))
        yield sets.append_column("shingles", to_binary(hashes, bounds)).filter(
            digest_matches
        )


def _uses(sets: pa.Table) -> KeyedValues:
    shingles, _ = from_binary(sets["shingles"], np.int64)
    return shingles, np.ones((1, len(shingles)), np.int64)


def _compute_overlap_slack(
    min_percent: int, sets: pa.Table, _: np.ndarray, uses: np.ndarray
) -> pa.Table:
    """Return the overlap slack of each document with enough shared shingles to possibly match.

    The intersection size of two sets is at most the mean of their shared-shingle counts. This upper
    bound meets the threshold if and only if their slacks sum to at least 0.
    """
    _, bounds = from_binary(sets["shingles"], np.int64)
    sizes = np.diff(bounds)
    shared_counts = segment_sums(uses[0] > 1, bounds)
    slack = (100 + min_percent) * shared_counts - 2 * min_percent * sizes
    _, unique_indices = np.unique(sets["doc_id"], return_index=True)
    viable_indices = unique_indices[
        100 * shared_counts[unique_indices] >= min_percent * sizes[unique_indices]
    ]
    return pa.table(
        {"doc_id": sets["doc_id"].take(viable_indices), "slack": slack[viable_indices]}
    )


def _partition_pairs(
    n_cells: int, n_groups: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids = batch["doc_id"].take(pc.list_parent_indices(batch["partners"]))
        pairs = np.column_stack([doc_ids, batch["partners"].flatten()])
        cells = splitmix64(pairs.view(np.uint64)) % n_cells
        high, low = cells.max(axis=1), cells.min(axis=1)
        groups = (high * (high + 1) // 2 + low) % n_groups
        order = np.argsort(groups, kind="stable")
        bounds = run_bounds(groups[order])
        yield pa.record_batch(
            {
                "group": groups[order[bounds[:-1]]].view(np.int64),
                "pairs": to_binary(pairs[order].ravel(), 2 * bounds),
            }
        )


def _get_required_doc_ids(dealt: pa.Table) -> pa.Table:
    doc_ids = np.unique(from_binary(dealt["pairs"], np.int64)[0])
    return pa.table(
        {"group": pa.repeat(dealt["group"][0], len(doc_ids)), "doc_id": doc_ids}
    )


def _verify_candidate_pairs(
    min_percent: int, dealt: pa.Table, sets: pa.Table
) -> pa.Table:
    doc_ids = sets["doc_id"].to_numpy()
    hashes, bounds = from_binary(sets["shingles"], np.uint64)
    sizes = np.diff(bounds)
    endpoint_indices = pc.index_in(
        from_binary(dealt["pairs"], np.int64)[0], sets["doc_id"]
    )
    pairs = endpoint_indices.to_numpy().reshape(-1, 2)
    pairs = pairs[
        100 * sizes[pairs].min(axis=1) >= min_percent * sizes[pairs].max(axis=1)
    ]
    left, right = pairs[np.argsort(pairs[:, 0])].T

    intersection_sizes = np.zeros(len(pairs), np.int64)
    for doc_index, run in iter_runs(left):
        doc_hashes = hashes[bounds[doc_index] : bounds[doc_index + 1]]
        partners = right[run]
        partner_hashes = hashes[concat_ranges(bounds[partners], sizes[partners])]
        is_common = (
            doc_hashes.take(np.searchsorted(doc_hashes, partner_hashes), mode="clip")
            == partner_hashes
        )
        intersection_sizes[run] = np.add.reduceat(
            is_common, np.cumsum(sizes[partners]) - sizes[partners]
        )
    is_match = 100 * intersection_sizes >= min_percent * (
        sizes[left] + sizes[right] - intersection_sizes
    )
    return pa.table(
        {"node": doc_ids[left[is_match]], "parent": doc_ids[right[is_match]]}
    )
