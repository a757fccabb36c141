"""Corpus-wide aggregation of the keys in each block of documents.

This is a grouped aggregate joined back to its input, for inputs with hundreds of keys per document.
Each block pre-aggregates its keys and sends each bucket its partition as one compressed request
row. The bucket merges its requests and responds to each sender with totals for only the keys it
sent. A key arrives at most once per sender, however frequent it is, which avoids hot-key skew.

With very many blocks those rows would be tiny, so buckets form a multi-tier aggregation: each
merges the requests of a few blocks and forwards the result to the next tier as a sender itself.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tallyworks.llm.arrays import (
    lengths_to_bounds,
    splitmix64,
    parent_indices,
    run_bounds,
    iter_runs,
)
from tallyworks.llm.corpus import compute_num_groups, hash_group, map_groups

BLOCK_VALUES = 600_000
MOST_RECIPIENTS = 2_048

MESSAGES_SCHEMA = "sender bigint, bucket bigint, numbers binary"

# Keys (duplicates allowed) and a matrix with one column of values per key; all are 64-bit integers.
KeyedValues = tuple[np.ndarray, np.ndarray]
# Reduces the columns between consecutive bounds to one column. Also applied to partial aggregates.
Combiner = Callable[[np.ndarray, np.ndarray], np.ndarray]


def add_up(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the columns between consecutive bounds. This is the default combiner."""
    return np.add.reduceat(values, bounds[:-1], axis=1)


def map_blocks_with_global_totals(
    df: DataFrame,
    spread_by: str,
    n_values: int,
    extract_fn: Callable[[pa.Table], KeyedValues],
    finalize_fn: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    schema: str,
    combine: Combiner = add_up,
) -> DataFrame:
    """Apply ``finalize_fn`` to each block of rows, its keys and their global totals.

    Rows are hash-partitioned into blocks on the ``spread_by`` column. ``extract_fn`` returns a
    block's keys and values (at least one); ``n_values`` estimates their count across all blocks.
    """
    n_blocks = compute_num_groups(df.sparkSession, n_values, BLOCK_VALUES)
    n_tiers = max(math.ceil(math.log(n_blocks, MOST_RECIPIENTS)), 1)
    tiers = [
        _AggregationTier(n, math.ceil(n_blocks ** (1 / n_tiers)), combine)
        for n in range(n_tiers)
    ]

    def build_requests(block: pa.Table) -> pa.Table:
        return tiers[0].ask(block["sender"][0].as_py(), *extract_fn(block))

    def finalize_block(block: pa.Table, answers: pa.Table) -> pa.Table:
        keys, _ = extract_fn(block)
        return finalize_fn(
            block.drop_columns("sender"), keys, tiers[0].read(keys, answers)
        )

    blocks = df.withColumn("sender", hash_group(n_blocks, spread_by))
    answers = _resolve_requests(
        map_groups(blocks, "sender", build_requests, MESSAGES_SCHEMA),
        tiers[1:],
        combine,
    )
    return (
        blocks.groupBy("sender")
        .cogroup(answers.groupBy("sender"))
        .applyInArrow(finalize_block, schema)
    )


class _AggregationTier(NamedTuple):
    """Routes each key to a bucket: the sender ID with this tier's digit taken from the key hash."""

    number: int
    base: int
    combine: Combiner

    def ask(self, sender: int, keys: np.ndarray, values: np.ndarray) -> pa.Table:
        order, key_bounds = _group_by_key(keys)
        keys, values = keys[order[key_bounds[:-1]]], self.combine(
            values[:, order], key_bounds
        )
        order, digits = self._by_digit(keys)
        keys, values, stride = keys[order], values[:, order], self.base**self.number
        first_bucket = sender - sender // stride % self.base * stride
        return _serialize_messages(
            (
                sender,
                first_bucket + digit * stride,
                np.vstack([np.diff(keys[run], prepend=0), values[:, run]]),
            )
            for digit, run in iter_runs(digits)
        )

    def read(self, keys: np.ndarray, answers: pa.Table) -> np.ndarray:
        order, key_bounds = _group_by_key(keys)
        received = np.hstack(_deserialize_messages(answers.sort_by("bucket")))
        totals = np.empty_like(received)
        totals[:, self._by_digit(keys[order[key_bounds[:-1]]])[0]] = received
        return _expand_group_totals(totals, order, key_bounds)

    def _by_digit(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        digits = (
            splitmix64(keys.view(np.uint64)) // self.base**self.number % self.base
        ).astype(np.uint16)
        order = np.argsort(digits, kind="stable")
        return order, digits[order]


def _resolve_requests(
    requests: DataFrame, upper_tiers: list[_AggregationTier], combine: Combiner
) -> DataFrame:
    if not upper_tiers:
        return map_groups(requests, "bucket", partial(_total, combine), MESSAGES_SCHEMA)
    forwarded_df = map_groups(
        requests, "bucket", partial(_forward_requests, upper_tiers[0]), MESSAGES_SCHEMA
    )
    answers = _resolve_requests(forwarded_df, upper_tiers[1:], combine).groupBy(
        "sender"
    )
    cogrouped = requests.groupBy("bucket").cogroup(answers)
    return cogrouped.applyInArrow(
        partial(_relay_responses, upper_tiers[0]), MESSAGES_SCHEMA
    )


def _total(combine: Combiner, asked: pa.Table) -> pa.Table:
    keys, values, bounds = _concat_requests(asked)
    order, key_bounds = _group_by_key(keys)
    return _build_responses(
        asked,
        _expand_group_totals(combine(values[:, order], key_bounds), order, key_bounds),
        bounds,
    )


def _forward_requests(tier: _AggregationTier, asked: pa.Table) -> pa.Table:
    keys, values, _ = _concat_requests(asked)
    return tier.ask(asked["bucket"][0].as_py(), keys, values)


def _relay_responses(
    tier: _AggregationTier, asked: pa.Table, answers: pa.Table
) -> pa.Table:
    keys, _, bounds = _concat_requests(asked)
    return _build_responses(asked, tier.read(keys, answers), bounds)


def _group_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    return order, run_bounds(keys[order])


def _expand_group_totals(
    totals: np.ndarray, order: np.ndarray, key_bounds: np.ndarray
) -> np.ndarray:
    group_ids = np.empty_like(order)
    group_ids[order] = parent_indices(key_bounds)
    return totals.take(group_ids, axis=1)


def _concat_requests(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated keys and values of all requests, and each request's bounds."""
    requests = _deserialize_messages(asked)
    keys = np.concatenate([request[0].cumsum() for request in requests])
    values = np.hstack([request[1:] for request in requests])
    return keys, values, lengths_to_bounds([request.shape[1] for request in requests])


def _build_responses(
    asked: pa.Table, totals: np.ndarray, bounds: np.ndarray
) -> pa.Table:
    routing_ids = asked["sender"].to_pylist(), asked["bucket"].to_pylist()
    return _serialize_messages(
        zip(*routing_ids, np.hsplit(totals, bounds[1:-1]), strict=True)
    )


def _serialize_messages(messages: Iterable[tuple[int, int, np.ndarray]]) -> pa.Table:
    """Encode each matrix as its row count and byte planes, so unused high bytes compress away."""
    compress = zstandard.ZstdCompressor(level=1).compress
    rows = []
    for sender, bucket, matrix in messages:
        byte_planes = matrix.astype("<i8").reshape(-1, 1).view(np.uint8).T
        payload = bytes([len(matrix)]) + compress(byte_planes.tobytes())
        rows.append({"sender": sender, "bucket": bucket, "numbers": payload})
    return pa.Table.from_pylist(rows)


def _deserialize_messages(messages: pa.Table) -> list[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    matrices = []
    for payload in messages["numbers"].to_pylist():
        byte_planes = np.frombuffer(decompress(payload[1:]), np.uint8).reshape(8, -1)
        matrices.append(byte_planes.T.copy().view("<i8").reshape(payload[0], -1))
    return matrices
