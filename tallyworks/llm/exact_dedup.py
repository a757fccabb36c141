"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts its digests into runs, which are then merged in binomial-tree rounds: nodes
whose ids differ only in that round's bits exchange runs, merge them, and keep one entry per text
with its smallest document id. A single tree would send every digest to one task, so the leading
bits of a digest select its root node, and all trees are merged in the same rounds. Each node
therefore holds about the same number of entries at every level, and even a heavily duplicated text
reaches a node as one entry per sender. The texts themselves are never shuffled.

To guard against hash collisions, texts are duplicates only if their SHA-256, their length and a
second, independent hash all match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import from_binary, run_bounds, to_binary
from tallyworks.llm.corpus import select_id_and_text, filter_by_keep_flag, map_groups
from tallyworks.operators.joins import join_salted
from tallyworks.session import get_shuffle_partitions
from tallyworks.workspace import materialize_table

# Matches any run of whitespace except a single space, which is already normalized.
IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

DIGEST_BYTES = 32
ENTRY_DTYPE = np.dtype(
    [("fingerprint", "S48"), ("keep_id", "<i8"), ("group_size", "<i8")]
)
ENTRIES_PER_NODE = 1_000_000
NULL_ID_SENTINEL = np.iinfo(np.int64).max

RUNS_SCHEMA = "node bigint, run binary"
DUPLICATE_GROUPS_SCHEMA = "fingerprint binary, keep_id bigint, group_size bigint"


class MergeLevel(NamedTuple):
    """One round of the tree merge, which resolves the node id bits selected by ``mask``."""

    node_bits: int
    mask: int


def mark_exact_duplicates(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each input row.

    Texts are compared after collapsing each run of ASCII whitespace to a single space, and the
    smallest id in each duplicate group is kept. A null text is treated as empty. Repeated rows each
    count toward ``group_size`` and get the same ``kept`` flag. Null ids sort last. Empty input
    returns no rows. ``fan_in`` is the number of nodes merged per round and must be a power of two.
    """
    normalized_df = select_id_and_text(docs).withColumn(
        "text", F.regexp_replace("text", IRREGULAR_WHITESPACE_PATTERN, " ")
    )
    fingerprints_df = materialize_table(
        normalized_df.select("doc_id", _fingerprint(F.col("text")).alias("fingerprint"))
    )
    groups_df = merge_digest_runs(fingerprints_df, fan_in)
    joined_df = join_salted(
        fingerprints_df, groups_df, ["fingerprint"], "left", spread_by=["doc_id"]
    )
    keep_id = F.coalesce(F.nullif("keep_id", F.lit(NULL_ID_SENTINEL)), "doc_id")
    return joined_df.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.lower(F.hex(F.substring("fingerprint", 1, DIGEST_BYTES))).alias(
            "text_sha256"
        ),
    )


def drop_exact_duplicates(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """Return the rows of ``docs`` that :func:`mark_exact_duplicates` keeps, with all columns.

    Rows are dropped by id, so rows with a null id are kept. A repeated row is returned once.
    """
    return filter_by_keep_flag(docs, mark_exact_duplicates(docs, fan_in))


def merge_digest_runs(fingerprints_df: DataFrame, fan_in: int = 8) -> DataFrame:
    """Return the smallest id and row count for each ``fingerprint`` that occurs more than once."""
    if fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError(f"fan_in must be a power of two, not {fan_in}")
    min_nodes = max(
        get_shuffle_partitions(fingerprints_df.sparkSession),
        fingerprints_df.count() / ENTRIES_PER_NODE,
        2,
    )
    leaf_level, *remaining_levels = _plan_merge_levels(
        math.ceil(math.log2(min_nodes)), fan_in.bit_length() - 1
    )

    runs_df = fingerprints_df.mapInArrow(
        partial(_partition_leaf_runs, leaf_level), RUNS_SCHEMA
    )
    for level in remaining_levels:
        runs_df = map_groups(
            runs_df, "node", partial(_merge_and_partition, level), RUNS_SCHEMA
        )
    return map_groups(runs_df, "node", _merge_at_root, DUPLICATE_GROUPS_SCHEMA)


def _fingerprint(text: Column) -> Column:
    collision_checks = [F.octet_length(text), F.xxhash64(text)]
    return F.unhex(
        F.concat(
            F.sha2(text, 256),
            *(F.lpad(F.hex(check), 16, "0") for check in collision_checks),
        )
    )


def _plan_merge_levels(node_bits: int, bits_per_level: int) -> list[MergeLevel]:
    high_bits = range(node_bits, 0, -bits_per_level)
    return [
        MergeLevel(
            node_bits, (1 << high_bit) - (1 << max(high_bit - bits_per_level, 0))
        )
        for high_bit in high_bits
    ]


def _partition_leaf_runs(
    level: MergeLevel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    node_id = TaskContext.get().partitionId() % (1 << level.node_bits)
    for batch in batches:
        entries = np.empty(len(batch), ENTRY_DTYPE)
        entries["fingerprint"], _ = from_binary(
            batch["fingerprint"], ENTRY_DTYPE["fingerprint"]
        )
        entries["keep_id"] = batch["doc_id"].fill_null(NULL_ID_SENTINEL).to_numpy()
        entries["group_size"] = 1
        yield from _partition_run(_merge_runs(entries), node_id, level).to_batches()


def _merge_and_partition(level: MergeLevel, received: pa.Table) -> pa.Table:
    entries, _ = from_binary(received["run"], ENTRY_DTYPE)
    return _partition_run(_merge_runs(entries), received["node"][0].as_py(), level)


def _merge_at_root(received: pa.Table) -> pa.Table:
    run = _merge_runs(from_binary(received["run"], ENTRY_DTYPE)[0])
    groups = run[run["group_size"] > 1]
    columns = {name: groups[name].copy() for name in ENTRY_DTYPE.names}
    columns["fingerprint"] = to_binary(
        columns["fingerprint"], np.arange(len(groups) + 1)
    )
    return pa.table(columns)


def _merge_runs(entries: np.ndarray) -> np.ndarray:
    """Merge concatenated runs into a single sorted run with one entry per fingerprint."""
    # NumPy's stable sort is a merge sort that detects presorted runs and only merges those.
    merged = entries[np.argsort(entries["fingerprint"], kind="stable")]
    group_starts = run_bounds(merged["fingerprint"])[:-1]
    run = merged[group_starts]
    run["keep_id"] = np.minimum.reduceat(merged["keep_id"], group_starts)
    run["group_size"] = np.add.reduceat(merged["group_size"], group_starts)
    return run


def _partition_run(run: np.ndarray, node_id: int, level: MergeLevel) -> pa.Table:
    """Split a node's sorted run into one slice per destination node for this round."""
    prefixes = run["fingerprint"].astype("S4").view(">u4").astype(np.int64)
    root_nodes = prefixes >> (32 - level.node_bits)
    dest_nodes = (node_id & ~level.mask) | (root_nodes & level.mask)
    bounds = run_bounds(dest_nodes)
    return pa.table({"node": dest_nodes[bounds[:-1]], "run": to_binary(run, bounds)})
