"""Moore-Lewis cross-entropy difference scoring for data selection.

Two n-gram models are trained, one on the target documents and one on the full corpus. To keep them
comparable, they share the same order, smoothing and vocabulary (built from the target), and the
background counts are scaled down to the target's size. A document with a lower loss under the
target model than under the background model resembles the target.

The vocabulary and the n-gram counts grow with the corpus, so both stay distributed. Each chunk of
texts joins its distinct words to the vocabulary, so a word is looked up once per chunk regardless
of its frequency. Each block of documents then fetches only the counts it needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import (
    from_binary,
    splitmix64,
    parent_indices,
    run_bounds,
    to_binary,
)
from tallyworks.llm.census import KeyedValues, map_blocks_with_global_totals
from tallyworks.llm.corpus import select_id_and_text
from tallyworks.llm.texts import TextBuffer, rebatch_by_bytes
from tallyworks.operators.ordered import with_row_number
from tallyworks.workspace import materialize_table, scratch_folder

BOUNDARY, UNKNOWN_WORD, FIRST_WORD = 0, 1, 2
ORDER_SHIFT = 56
LOOKUP_BYTES = 4 << 20
ENTRY_DTYPE = np.dtype("<i4")

# Estimated occurrences of each distinct n-gram in a block of documents, averaged over all orders.
NGRAM_USES = 4

# The lower-order model is weighted by BACKOFF_COUNT + BACKOFF_SHARE * the context count.
BACKOFF_COUNT = 10.0
BACKOFF_SHARE = 0.5

WORD_LISTS_SCHEMA = """
    doc_id bigint, in_target boolean, chunk bigint, entries binary, words array<bigint>,
    target_uses array<bigint>
"""
ENCODED_SCHEMA = "doc_id bigint, in_target boolean, n_tokens bigint, tokens binary"
SCORED_SCHEMA = """
    doc_id bigint, in_target boolean, n_tokens bigint, target_loss double, background_loss double
"""


class NgramConfig(NamedTuple):
    """The n-gram order and vocabulary size shared by both models."""

    order: int
    n_symbols: int

    @property
    def token_type(self) -> np.dtype:
        """The smallest dtype that can hold every token id."""
        return np.min_scalar_type(self.n_symbols - 1)

    def grams(self, tokens: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each order from 0 up, the key of the n-gram ending at each token.

        The key packs the n-gram's token ids if they fit, and is a 64-bit hash otherwise.
        """
        packed = np.zeros(len(tokens), np.uint64)
        yield packed.view(np.int64)
        for order in range(1, self.order + 1):
            context = np.roll(packed, 1)
            context[bounds[:-1]] = BOUNDARY
            if self.n_symbols**order <= 1 << ORDER_SHIFT:
                packed = context * self.n_symbols + tokens
            else:
                packed = splitmix64(splitmix64(splitmix64(context) + order) + tokens)
            yield (packed ^ np.uint64(order) << ORDER_SHIFT).view(np.int64)


def cross_entropy_difference(
    docs: DataFrame, is_target: Column, order: int = 2, *, min_count: int = 2
) -> DataFrame:
    """Return ``doc_id, in_target, n_tokens, target_loss, background_loss, score`` for each row.

    Losses are in bits per token. ``score`` is ``target_loss - background_loss``, so lower is closer
    to the target. Tokens are ASCII-lowercased words plus an end-of-document token. The vocabulary
    contains words that occur at least ``min_count`` times in the target; all others map to a single
    unknown token. Scoring is leave-one-out: a document's own n-grams are excluded from the counts,
    so being in the target is no advantage. Its duplicates still count, so deduplicate first.

    A null text is treated as empty and has only the end token. A null ``is_target`` is treated as
    false, and every score is 0 if there is no target text. Rows with duplicate or null ids are
    still scored. Empty input returns no rows.
    """
    if order < 1:
        raise ValueError(f"order {order} is not possible; it must be at least 1")
    input_df = select_id_and_text(
        docs, F.coalesce(is_target, F.lit(False)).alias("in_target")
    )
    with scratch_folder(docs.sparkSession) as scratch_dir:
        word_lists_df = materialize_table(
            input_df.mapInArrow(
                partial(_build_word_lists, LOOKUP_BYTES), WORD_LISTS_SCHEMA
            ),
            scratch_dir,
        )
        vocab_df = materialize_table(
            _build_vocabulary(word_lists_df, min_count), scratch_dir
        )
        shape = NgramConfig(order, vocab_df.count() + FIRST_WORD)
        encoded_df = _lookup_token_ids(shape, word_lists_df, vocab_df)
        indexed_df = materialize_table(
            encoded_df.withColumn("row_no", F.monotonically_increasing_id())
        )

    (n_tokens,) = indexed_df.agg(F.sum("n_tokens")).first()
    count_fn = partial(_count_ngrams, shape)
    score_fn = partial(_score_block, shape)
    scored_df = map_blocks_with_global_totals(
        indexed_df,
        "row_no",
        order * (n_tokens or 0) // NGRAM_USES,
        count_fn,
        score_fn,
        SCORED_SCHEMA,
    )
    return scored_df.withColumn(
        "score", F.col("target_loss") - F.col("background_loss")
    )


def _build_word_lists(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each chunk's word hashes, storing the dictionary in its first row."""
    first_chunk_id = TaskContext.get().partitionId() << 32
    for chunk_id, batch in enumerate(
        rebatch_by_bytes(batches, size=chunk_bytes), first_chunk_id
    ):
        texts = TextBuffer(pc.ascii_lower(batch["text"]))
        encoded = pa.array(texts.word_hashes.view(np.int64)).dictionary_encode()
        words = encoded.dictionary
        word_indices = encoded.indices.to_numpy().astype(ENTRY_DTYPE)
        in_target = batch["in_target"].to_numpy(zero_copy_only=False)[
            parent_indices(texts.words_of_texts)
        ]
        target_counts = np.bincount(word_indices[in_target], minlength=len(words))
        list_offsets = pa.array([0] + [len(words)] * len(batch), pa.int32())
        yield (
            batch.drop_columns("text")
            .append_column("chunk", pa.repeat(chunk_id, len(batch)))
            .append_column("entries", to_binary(word_indices, texts.words_of_texts))
            .append_column("words", pa.ListArray.from_arrays(list_offsets, words))
            .append_column(
                "target_uses", pa.ListArray.from_arrays(list_offsets, target_counts)
            )
        )


def _build_vocabulary(word_lists_df: DataFrame, min_count: int) -> DataFrame:
    """Return ``word, token`` rows. Frequent words get the smallest ids, which compress best."""
    chunk_counts_df = word_lists_df.select(
        F.inline(F.arrays_zip("words", "target_uses"))
    ).toDF("word", "n")
    counts_df = (
        chunk_counts_df.filter("n > 0").groupBy("word").agg(F.sum("n").alias("n"))
    )
    ranked_df = with_row_number(
        counts_df.filter(F.col("n") >= min_count), [], [F.desc("n"), "word"]
    )
    return ranked_df.select("word", (F.col("place") - 1 + FIRST_WORD).alias("token"))


def _lookup_token_ids(
    shape: NgramConfig, word_lists_df: DataFrame, vocab_df: DataFrame
) -> DataFrame:
    chunk_words_df = word_lists_df.select(
        "chunk", F.posexplode("words").alias("entry", "word")
    )
    matched_df = chunk_words_df.join(vocab_df, "word").select(
        F.col("chunk").alias("asker"), "entry", "token"
    )
    chunks = word_lists_df.select("doc_id", "in_target", "chunk", "entries").groupBy(
        "chunk"
    )
    return chunks.cogroup(matched_df.groupBy("asker")).applyInArrow(
        partial(_encode_chunk, shape), ENCODED_SCHEMA
    )


def _encode_chunk(shape: NgramConfig, chunk: pa.Table, known: pa.Table) -> pa.Table:
    word_indices, word_bounds = from_binary(chunk["entries"], ENTRY_DTYPE)
    token_lookup = np.full(
        word_indices.max(initial=0) + 1, UNKNOWN_WORD, shape.token_type
    )
    token_lookup[known["entry"].to_numpy()] = known["token"].to_numpy()
    tokens = np.insert(token_lookup[word_indices], word_bounds[1:], BOUNDARY)
    bounds = word_bounds + np.arange(len(chunk) + 1)
    return (
        chunk.select(["doc_id", "in_target"])
        .append_column("n_tokens", pa.array(np.diff(bounds)))
        .append_column("tokens", to_binary(tokens, bounds))
    )


def _count_ngrams(shape: NgramConfig, block: pa.Table) -> KeyedValues:
    """Return a block's sorted n-gram keys of all orders, with their target and overall counts."""
    tokens, bounds = from_binary(block["tokens"], shape.token_type)
    in_target = np.repeat(block["in_target"].to_numpy(), np.diff(bounds))
    ngrams = np.vstack(list(shape.grams(tokens, bounds)))
    keys, background_counts = np.unique(ngrams, return_counts=True)
    target_keys, target_counts = np.unique(ngrams[:, in_target], return_counts=True)
    counts = np.vstack([np.zeros_like(background_counts), background_counts])
    counts[0, np.searchsorted(keys, target_keys)] = target_counts
    return keys, counts


def _score_block(
    shape: NgramConfig, block: pa.Table, keys: np.ndarray, totals: np.ndarray
) -> pa.Table:
    chunks = rebatch_by_bytes(block.to_batches(), "tokens", 1 << 18)
    target_loss, background_loss = np.hstack(
        [_compute_losses(shape, keys, totals, chunk) for chunk in chunks]
    )
    return (
        block.select(["doc_id", "in_target", "n_tokens"])
        .append_column("target_loss", pa.array(target_loss))
        .append_column("background_loss", pa.array(background_loss))
    )


def _compute_losses(
    shape: NgramConfig, keys: np.ndarray, totals: np.ndarray, docs: pa.RecordBatch
) -> np.ndarray:
    """Return each document's mean loss under the target (row 0) and background (row 1) models."""
    tokens, bounds = from_binary(docs["tokens"], shape.token_type)
    doc_idx = parent_indices(bounds)
    in_target = docs["in_target"].to_numpy(zero_copy_only=False)[doc_idx]

    counts = []
    for ngrams in shape.grams(tokens, bounds):
        sort_idx = np.argsort(ngrams, kind="stable")
        key_idx = np.searchsorted(keys, ngrams[sort_idx])
        run_lengths = np.diff(run_bounds(key_idx * len(docs) + doc_idx[sort_idx]))
        own_counts = np.repeat(run_lengths, run_lengths)
        other_counts = np.empty((2, len(tokens)))
        other_counts[0, sort_idx] = (
            totals[0, key_idx] - own_counts * in_target[sort_idx]
        )
        other_counts[1, sort_idx] = totals[1, key_idx] - own_counts
        counts.append(other_counts)

    background_scale = counts[0][0] / np.maximum(counts[0][1], 1)
    for count in counts:
        count[1] *= background_scale

    probs = (counts[1] + 1) / (counts[0] + shape.n_symbols)
    for lower_order_counts, ngram_counts in zip(counts[1:], counts[2:], strict=False):
        context_counts = np.roll(lower_order_counts, 1, axis=1)
        context_counts[:, bounds[:-1]] = counts[1][:, bounds[1:] - 1]
        backoff = BACKOFF_COUNT + BACKOFF_SHARE * context_counts
        probs = (ngram_counts + backoff * probs) / (context_counts + backoff)
    return np.add.reduceat(-np.log2(probs), bounds[:-1], axis=1) / np.diff(bounds)
