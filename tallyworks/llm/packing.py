"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Spark computes a histogram of piece lengths, which has at most ``capacity`` rows.
:mod:`~tallyworks.llm.bin_packing` uses it to build one packing plan for the whole corpus. Spark
then ranks the pieces within each length, and the rank determines a piece's placement in the plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import (
    lengths_to_bounds,
    parent_indices,
    local_indices,
    to_binary,
)
from tallyworks.llm.bin_packing import BinPattern, plan_bins
from tallyworks.llm.corpus import select_id_and_text, deterministic_uniform
from tallyworks.llm.texts import rebatch_by_bytes
from tallyworks.llm.tokens import TOKENIZE_BATCH_BYTES, SharedEncoder
from tallyworks.operators.ordered import with_bucketed_prefix_sum
from tallyworks.sources.tables import inline_table
from tallyworks.workspace import materialize_table

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
PLACEMENTS_SCHEMA = """
    length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, n_sequences bigint,
    first_offset bigint
"""


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into the fewest pieces that fit ``capacity``.

    Returns ``doc_id, piece, start, length, ids``, with token ids encoded as little-endian uint32.
    Only a document's first piece can be shorter than ``capacity``. Null or empty text yields one
    piece containing only ``end_id``. Rows with duplicate or null ids are processed too.
    """
    encoder = SharedEncoder(docs.sparkSession, tokenizer_path, end_id)
    return select_id_and_text(docs).mapInArrow(
        partial(_tokenize_and_split_batches, encoder, capacity), PIECES_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have ``doc_id, piece, length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are
    placed in an order determined only by their ids and ``seed``. Duplicate rows are placed
    separately, in different sequences where the plan allows. Existing ``sequence_id`` and
    ``offset`` columns are replaced and all others are preserved. Empty input returns no rows.
    """
    keyed_pieces = materialize_table(
        pieces.drop("sequence_id", "offset").select(
            "length",
            deterministic_uniform(seed, "doc_id", "piece").alias("draw"),
            F.struct("*").alias("row"),
        )
    )
    plan = plan_bins(dict(keyed_pieces.groupBy("length").count().collect()), capacity)
    placements = inline_table(
        pieces.sparkSession, _iter_placements(plan), PLACEMENTS_SCHEMA
    )

    tiebreakers = ["row.doc_id", "row.piece"]
    ranked = with_bucketed_prefix_sum(
        keyed_pieces, ["length"], "draw", tiebreakers, F.lit(1), "rank"
    )
    placed = ranked.join(F.broadcast(placements), "length").filter(
        "first_rank <= rank and rank < end_rank"
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    slot_index = F.call_function("div", relative_rank, F.col("n_sequences"))
    return placed.select(
        "row.*",
        (F.col("first_sequence") + relative_rank % F.col("n_sequences")).alias(
            "sequence_id"
        ),
        (F.col("first_offset") + slot_index * F.col("length")).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's pieces in offset order into ``sequence_id, ids, doc_ids, offsets``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _tokenize_and_split_batches(
    encoder: SharedEncoder, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, size=TOKENIZE_BATCH_BYTES):
        token_ids, bounds = encoder.local().encode(batch["text"])
        n_extra_pieces, remainders = np.divmod(np.diff(bounds) - 1, capacity)
        doc_piece_bounds = lengths_to_bounds(n_extra_pieces + 1)
        doc_indices = parent_indices(doc_piece_bounds)
        piece_indices = local_indices(doc_piece_bounds)
        lengths = np.where(piece_indices == 0, remainders[doc_indices] + 1, capacity)
        piece_bounds = lengths_to_bounds(lengths)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_bounds[:-1] - bounds[doc_indices],
                "length": lengths,
                "ids": to_binary(token_ids, piece_bounds),
            }
        )


def _iter_placements(plan: Sequence[BinPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range, sequence range and start offset for each length in each bin pattern."""
    next_rank, first_sequence = Counter(), 0
    for length_counts, n_sequences in plan:
        offset = 0
        for length, count in length_counts:
            first_rank = next_rank[length]
            next_rank[length] += count * n_sequences
            yield length, first_rank, next_rank[
                length
            ], first_sequence, n_sequences, offset
            offset += count * length
        first_sequence += n_sequences
