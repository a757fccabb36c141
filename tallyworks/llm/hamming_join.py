"""A multi-index Hamming join that finds all signature pairs within a maximum Hamming distance.

Signatures are split into ``chunks``. By the pigeonhole principle, two that differ in fewer than
``chunks * (chunk_errors + 1)`` positions differ in at most ``chunk_errors`` positions of some
chunk. Each chunk is therefore indexed once per combination of that many positions, with those
positions masked, so every close pair is guaranteed to share a key. Rows sharing a key form a
bucket.

Input rows have a unique ``doc_id`` and a ``signature``. Pair generation also requires ``slack``:
two rows whose slacks sum to less than 0 are known not to match and are pruned. Set it to 0 for all
rows to disable this pruning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import (
    from_binary,
    splitmix64,
    parent_indices,
    concat_ranges,
    run_bounds,
    iter_chunk_slices,
    to_binary,
)
from tallyworks.llm.census import KeyedValues, add_up, map_blocks_with_global_totals
from tallyworks.llm.corpus import compute_num_groups, map_groups
from tallyworks.operators.joins import join_salted
from tallyworks.workspace import materialize_table

KEY_INDEX_SHIFT = 48
GROUP_SEATS = 200_000

# Each bucket is partitioned into cells of about this many members.
CELL_MEMBERS = 1_024

PAIRS_SCHEMA = "doc_id bigint, partners array<bigint>"
FOLLOWERS_SCHEMA = "doc_id bigint, signature binary, leader bigint"
TILE_ASSIGNMENTS_SCHEMA = (
    "first_group bigint, last_group bigint, step bigint, seats binary"
)


@dataclass(frozen=True)
class LshScheme:
    """The layout of signatures and their bucket keys, with ``bits`` bits per position.

    Longer chunks give fewer false positives; more chunks lower the :meth:`miss_rate`.
    """

    chunks: int = 24
    chunk_length: int = 6
    chunk_errors: int = 1
    bits: int = 8

    def __post_init__(self) -> None:
        if not (0 <= self.chunk_errors < self.chunk_length <= 8 and 0 < self.bits <= 8):
            raise ValueError(
                f"{self} needs chunks of up to 8 places, and places of up to 8 bits"
            )

    @property
    def length(self) -> int:
        """The number of positions in a signature."""
        return self.chunks * self.chunk_length

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance between the signatures of a close pair."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def blanks(self) -> np.ndarray:
        """One boolean mask per allowed set of mismatches in a chunk, true at those positions."""
        position_sets = combinations(range(self.chunk_length), self.chunk_errors)
        return np.array(
            [
                np.isin(np.arange(self.chunk_length), positions)
                for positions in position_sets
            ]
        )

    @property
    def n_keys(self) -> int:
        """The number of bucket keys per signature."""
        return self.chunks * len(self.blanks)

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that MinHash signatures are not close at this set similarity."""
        mismatch_prob = (1 - similarity) * (1 - 0.5**self.bits)
        distance_pmf = np.ones(1)
        for _ in range(self.length):
            distance_pmf = np.convolve(distance_pmf, [1 - mismatch_prob, mismatch_prob])
        return distance_pmf[self.max_distance + 1 :].sum()

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return bucket keys ordered by key index (stored in the high bits), then by row."""
        keep_masks = _pack_uint64(np.uint8(0xFF) * ~self.blanks)
        masked_chunks = (
            _pack_uint64(signatures.reshape(-1, self.chunk_length))[:, None]
            & keep_masks
        )
        hashes = splitmix64(masked_chunks.reshape(len(signatures), -1)) >> (
            64 - KEY_INDEX_SHIFT
        )
        return (
            hashes.view(np.int64) | np.arange(self.n_keys) << KEY_INDEX_SHIFT
        ).T.ravel()

    def first_shared_key(self, mismatches: np.ndarray) -> np.ndarray:
        """Return the index of each close pair's first shared key, given its mismatch mask."""
        error_masks = self.blanks
        position_bits = 1 << np.arange(self.chunk_length, dtype=np.uint8)
        is_covered = (
            np.arange(256, dtype=np.uint8)[:, None] & ~(error_masks @ position_bits)
            == 0
        )
        by_chunk = mismatches.reshape(
            len(mismatches), self.chunks, self.chunk_length
        ).view(np.uint8)
        error_bits = sum(
            by_chunk[..., position] * bit for position, bit in enumerate(position_bits)
        )
        chunk_idx = (np.bitwise_count(error_bits) <= self.chunk_errors).argmax(axis=1)
        return (
            chunk_idx * len(error_masks)
            + is_covered.argmax(axis=1)[
                error_bits[np.arange(len(error_bits)), chunk_idx]
            ]
        )

    def read(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Decode a binary signature column into a matrix with one row per signature."""
        return from_binary(column, np.uint8)[0].reshape(-1, self.length)


def filter_bucket_collisions(signatures_df: DataFrame, scheme: LshScheme) -> DataFrame:
    """Keep rows that share a bucket with another row. Only these can be in a close pair."""

    def filter_block(
        block: pa.Table, _keys: np.ndarray, totals: np.ndarray
    ) -> pa.Table:
        return block.filter((totals.reshape(-1, len(block)) > 1).any(axis=0))

    def emit_values(block: pa.Table) -> KeyedValues:
        return _emit_keyed_values(scheme, block, 1)

    n_keys = signatures_df.count() * scheme.n_keys
    return map_blocks_with_global_totals(
        signatures_df,
        "doc_id",
        n_keys,
        emit_values,
        filter_block,
        signatures_df.schema.toDDL(),
    )


def leader_pairs(
    signatures_df: DataFrame, scheme: LshScheme, scratch: str
) -> DataFrame:
    """Pair each row with the leader of each of its buckets, if their signatures are close.

    A bucket's leader is its row with the highest slack. The result has ``PAIRS_SCHEMA``.
    """

    def emit_values(block: pa.Table) -> KeyedValues:
        return _emit_keyed_values(scheme, block, block["slack"], block["doc_id"])

    n_values = 2 * signatures_df.count() * scheme.n_keys
    followers_df = map_blocks_with_global_totals(
        signatures_df,
        "doc_id",
        n_values,
        emit_values,
        _assign_leaders,
        FOLLOWERS_SCHEMA,
        _select_leaders,
    )
    leaders_df = signatures_df.select(
        F.col("doc_id").alias("leader"), F.col("signature").alias("other")
    )
    joined_df = join_salted(
        materialize_table(followers_df, scratch),
        leaders_df,
        ["leader"],
        spread_by=["doc_id"],
    )
    return joined_df.mapInArrow(partial(_filter_close_to_leader, scheme), PAIRS_SCHEMA)


def find_cross_label_pairs(labelled: DataFrame, scheme: LshScheme) -> DataFrame:
    """Return each close pair of rows whose ``label`` differs exactly once, as ``PAIRS_SCHEMA``.

    A bucket's bulk is its members with the majority-vote label, or those with negative slack if
    they outnumber the vote margin. Pairs within the bulk need no comparison, so only the remaining
    rows probe the bucket, and a large, already connected component has linear cost. Probes and
    members are compared in tiles, one per pair of cells, so no bucket has to fit in one task.
    """

    def emit_values(block: pa.Table) -> KeyedValues:
        return _emit_keyed_values(
            scheme, block, 1, block["slack"].to_numpy() < 0, 1, block["label"]
        )

    n_keys = labelled.count() * scheme.n_keys
    assign_tiles = partial(
        _assign_tiles,
        scheme,
        compute_num_groups(labelled.sparkSession, n_keys, GROUP_SEATS),
    )
    assignments_df = map_blocks_with_global_totals(
        labelled,
        "doc_id",
        4 * n_keys,
        emit_values,
        assign_tiles,
        TILE_ASSIGNMENTS_SCHEMA,
        _combine_majority_votes,
    )
    group = F.explode(F.sequence("first_group", "last_group", "step")).alias("group")
    return map_groups(
        assignments_df.select(group, "seats"),
        "group",
        partial(_find_close_pairs, scheme),
        PAIRS_SCHEMA,
    )


def _pack_uint64(rows: np.ndarray) -> np.ndarray:
    return np.pad(rows, ((0, 0), (0, 8 - rows.shape[1]))).view("<u8").ravel()


def _emit_keyed_values(
    scheme: LshScheme, block: pa.Table, *values: np.typing.ArrayLike
) -> KeyedValues:
    """Return all bucket keys for a block, each paired with its row's values."""
    by_row = np.array(
        [np.broadcast_to(value, len(block)) for value in values], np.int64
    )
    return scheme.keys(scheme.read(block["signature"])), np.tile(by_row, scheme.n_keys)


def _select_leaders(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Select the highest-scoring (score, ID) column per group, breaking ties by lowest ID."""
    scores, ids = values
    max_scores = np.maximum.reduceat(scores, bounds[:-1])
    candidate_ids = np.where(
        scores == max_scores[parent_indices(bounds)], ids, np.iinfo(np.int64).max
    )
    return np.array([max_scores, np.minimum.reduceat(candidate_ids, bounds[:-1])])


def _combine_majority_votes(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum two counts, and find the majority-vote label and its margin over all others combined.

    The margin is a lower bound on the label's row count, and is exact if it is the only label.
    """
    bucket_idx = parent_indices(bounds)
    margins, labels = values[2:, np.lexsort((values[3], bucket_idx))]
    label_bounds = np.union1d(bounds, run_bounds(labels))
    label_votes = np.array(
        [np.add.reduceat(margins, label_bounds[:-1]), labels[label_bounds[:-1]]]
    )
    top_votes, top_label = _select_leaders(
        label_votes, np.searchsorted(label_bounds, bounds)
    )
    size, n_negative_slack, total_votes = add_up(values[:3], bounds)
    return np.array(
        [size, n_negative_slack, np.maximum(2 * top_votes - total_votes, 0), top_label]
    )


def _assign_leaders(block: pa.Table, _keys: np.ndarray, totals: np.ndarray) -> pa.Table:
    leader_slack, leader_ids = totals.reshape(2, -1, len(block))
    may_match = (leader_ids != block["doc_id"].to_numpy()) & (
        leader_slack + block["slack"].to_numpy() >= 0
    )
    candidate_pairs = pa.table(
        {"row": may_match.nonzero()[1].copy(), "leader": leader_ids[may_match]}
    )
    distinct_pairs = candidate_pairs.group_by(
        ["row", "leader"], use_threads=False
    ).aggregate([])
    followers = block.select(["doc_id", "signature"]).take(distinct_pairs["row"])
    return followers.append_column("leader", distinct_pairs["leader"])


def _filter_close_to_leader(
    scheme: LshScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        mismatches = scheme.read(batch["signature"]) != scheme.read(batch["other"])
        close_pairs = batch.filter(mismatches.sum(axis=1) <= scheme.max_distance)
        yield _build_adjacency_lists(
            close_pairs["doc_id"].to_numpy(), close_pairs["leader"].to_numpy()
        )


def _tile_entry_dtype(scheme: LshScheme) -> np.dtype:
    int_fields = [(name, "<i8") for name in ("key", "doc_id", "label", "slack")]
    flag_fields = [("is_probe", "?"), ("in_bulk", "?")]
    return np.dtype([*int_fields, *flag_fields, ("signature", "u1", scheme.length)])


def _assign_tiles(
    scheme: LshScheme,
    n_groups: int,
    block: pa.Table,
    keys: np.ndarray,
    totals: np.ndarray,
) -> pa.Table:
    """Assign each member to one column of its bucket's tile grid, and each probe to one row."""
    is_mixed = totals[0] > totals[1:3].max(axis=0)
    (size, n_negative_slack, margin, top_label), row_idx = totals[
        :, is_mixed
    ], np.flatnonzero(is_mixed) % len(block)
    members = np.zeros(len(row_idx), _tile_entry_dtype(scheme))
    members["key"], members["signature"] = (
        keys[is_mixed],
        scheme.read(block["signature"])[row_idx],
    )
    for name in ("doc_id", "label", "slack"):
        members[name] = block[name].to_numpy()[row_idx]
    members["in_bulk"] = np.where(
        n_negative_slack > margin, members["slack"] < 0, members["label"] == top_label
    )

    width = -(-size // CELL_MEMBERS)
    height = -((np.maximum(n_negative_slack, margin) - size) // CELL_MEMBERS)
    doc_hashes = (splitmix64(members["doc_id"].astype(np.uint64)) >> 1).view(np.int64)
    column_start = doc_hashes % width
    row_start = doc_hashes % height * width
    column_ranges = np.array([column_start, column_start + (height - 1) * width, width])
    row_ranges = np.array([row_start, row_start + width - 1, np.ones_like(row_start)])
    is_probe = ~members["in_bulk"]
    entries = np.append(members, members[is_probe])
    tile_ranges = np.hstack([column_ranges, row_ranges[:, is_probe]])
    entries["is_probe"][len(members) :] = True

    # Tiles with the same index share a group if their key hashes are equal modulo n_groups.
    group_ranges = tile_ranges * n_groups
    group_ranges[:2] += (splitmix64(entries["key"].astype(np.uint64)) % n_groups).view(
        np.int64
    )
    order = np.lexsort(group_ranges)
    range_bounds = np.unique(
        np.concatenate([run_bounds(part) for part in group_ranges[:, order]])
    )
    first_group, last_group, step = group_ranges[:, order[range_bounds[:-1]]]
    packed = to_binary(entries[order], range_bounds)
    return pa.table(
        {
            "first_group": first_group,
            "last_group": last_group,
            "step": step,
            "seats": packed,
        }
    )


def _find_close_pairs(scheme: LshScheme, group: pa.Table) -> pa.Table:
    entries, _ = from_binary(group["seats"], _tile_entry_dtype(scheme))
    probes = entries[entries["is_probe"]]
    members = entries[~entries["is_probe"]]
    members = members[np.argsort(members["key"])]
    starts = np.searchsorted(members["key"], probes["key"], "left")
    n_candidates = np.searchsorted(members["key"], probes["key"], "right") - starts

    pair_batches = [_build_adjacency_lists(starts[:0], starts[:0])]
    for probe_slice in iter_chunk_slices(n_candidates, 20_000):
        probe_idx = np.repeat(
            np.arange(probe_slice.start, probe_slice.stop), n_candidates[probe_slice]
        )
        member_idx = concat_ranges(starts[probe_slice], n_candidates[probe_slice])
        probe_labels = probes["label"][probe_idx]
        member_labels = members["label"][member_idx]
        # A pair of probes appears in both orders, so keep only one to avoid duplicates.
        should_compare = np.where(
            members["in_bulk"][member_idx],
            probe_labels != member_labels,
            probe_labels > member_labels,
        )
        should_compare &= probes["slack"][probe_idx] + members["slack"][member_idx] >= 0
        probe_idx = probe_idx[should_compare]
        member_idx = member_idx[should_compare]

        mismatches = probes["signature"][probe_idx] != members["signature"][member_idx]
        close_idx = np.flatnonzero(mismatches.sum(axis=1) <= scheme.max_distance)
        key_idx = probes["key"][probe_idx[close_idx]] >> KEY_INDEX_SHIFT
        deduped_idx = close_idx[
            scheme.first_shared_key(mismatches[close_idx]) == key_idx
        ]
        pair_batches.append(
            _build_adjacency_lists(
                probes["doc_id"][probe_idx[deduped_idx]],
                members["doc_id"][member_idx[deduped_idx]],
            )
        )
    return pa.Table.from_batches(pair_batches).combine_chunks()


def _build_adjacency_lists(doc_ids: np.ndarray, partners: np.ndarray) -> pa.RecordBatch:
    bounds = run_bounds(doc_ids)
    adjacency_lists = pa.ListArray.from_arrays(bounds, partners)
    return pa.record_batch(
        {"doc_id": doc_ids[bounds[:-1]], "partners": adjacency_lists}
    )
