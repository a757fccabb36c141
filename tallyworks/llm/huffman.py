"""Canonical, length-limited Huffman codes for token ids."""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np

from tallyworks.llm.arrays import (
    lengths_to_bounds,
    parent_indices,
    local_indices,
    run_bounds,
    segment_sums,
)

# A code of this length fits in a four-byte read, at any bit offset within the first byte.
MAX_CODE_BITS = 24


class EncodedDocuments(NamedTuple):
    """Byte-aligned encoded documents, with a checkpoint at the start of each block.

    Checkpoints are bit offsets relative to the start of their document.
    """

    data: np.ndarray
    data_bounds: np.ndarray
    checkpoints: np.ndarray
    checkpoint_bounds: np.ndarray


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths up to ``max_bits`` using package-merge. Unused ids get 0."""
    used_ids = np.flatnonzero(counts)
    if not 0 < max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"can't give {len(used_ids)} ids codes of at most {max_bits} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]

    leaves_by_level, weights = [], counts[:0]
    for _ in range(max_bits):
        merged = np.concatenate([counts[used_ids], weights[:-1:2] + weights[1::2]])
        sort_idx = np.argsort(merged, kind="stable")
        weights = merged[sort_idx]
        leaves_by_level.append(sort_idx < len(used_ids))

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaves_by_level):
        n_leaves = is_leaf[:n_selected].sum()
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


def compute_block_sizes(
    n_tokens: np.ndarray, block_ids: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count of each block, and the bounds of each document's blocks."""
    bounds = lengths_to_bounds(-(-n_tokens // block_ids))
    return (
        np.minimum(
            n_tokens[parent_indices(bounds)] - local_indices(bounds) * block_ids,
            block_ids,
        ),
        bounds,
    )


class HuffmanCode:
    """A canonical Huffman code with the given code lengths, ordered by length and then by id."""

    def __init__(self, lengths: np.ndarray, block_ids: int) -> None:
        self.lengths = np.asarray(lengths, np.uint8)
        self.block_ids = block_ids
        self._width = max(int(self.lengths.max(initial=0)), 1)

    def encode(self, ids: np.ndarray, bounds: np.ndarray) -> EncodedDocuments:
        """Encode documents from their concatenated token ids. Every id must have a code."""
        ids = ids.astype(np.intp)
        unpadded_offsets = lengths_to_bounds(self.lengths[ids])
        data_bounds = lengths_to_bounds(-(-np.diff(unpadded_offsets[bounds]) // 8))
        padding = 8 * data_bounds - unpadded_offsets[bounds]
        bit_offsets = unpadded_offsets[:-1] + np.repeat(padding[:-1], np.diff(bounds))

        # Group codes by the 32-bit word they start in; a code may overflow into the next word.
        word_idx = bit_offsets >> 5
        word_bounds = run_bounds(word_idx)
        shifted = self._left_aligned[ids] >> (bit_offsets & 31).view(np.uint64)
        packed = segment_sums(shifted, word_bounds, np.uint64)
        output_idx = word_idx[word_bounds[:-1]]
        words = np.zeros(data_bounds[-1] // 4 + 2, np.uint32)
        words[output_idx] = packed >> 32
        words[output_idx + 1] |= packed.astype(np.uint32)

        block_sizes, block_bounds = compute_block_sizes(np.diff(bounds), self.block_ids)
        checkpoints = (
            bit_offsets[lengths_to_bounds(block_sizes)[:-1]]
            - 8 * data_bounds[parent_indices(block_bounds)]
        )
        data = words.astype(">u4").view(np.uint8)[: data_bounds[-1]]
        return EncodedDocuments(data, data_bounds, checkpoints, block_bounds)

    def decode(
        self, data: np.ndarray, bit_offsets: np.ndarray, block_sizes: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks of ``data`` that start at ``bit_offsets`` and hold ``block_sizes`` ids.

        Blocks are independent, so decoding is vectorized across them, with one table lookup per id.
        """
        n_steps = int(block_sizes.max(initial=0))
        padded = np.concatenate(
            [data, np.zeros(n_steps * self._width // 8 + 8, np.uint8)]
        )
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        ids = np.empty((n_steps, len(block_sizes)), np.uint32)
        bit_pos = bit_offsets.astype(np.int64)
        for step in range(n_steps):
            lookahead = windows.take(bit_pos >> 3) << (bit_pos & 7).astype(np.uint32)
            entries = self._table.take(lookahead >> (32 - self._width))
            ids[step] = entries >> 8
            bit_pos += entries & 0xFF
        return ids.T[np.arange(n_steps) < block_sizes[:, None]]

    @cached_property
    def _in_code_order(self) -> tuple[np.ndarray, np.ndarray]:
        """The used ids in ascending code order, and the number of decode table entries for each."""
        ids = np.argsort(self.lengths, kind="stable")[
            np.count_nonzero(self.lengths == 0) :
        ]
        return ids, 1 << (self._width - self.lengths[ids].astype(np.int64))

    @cached_property
    def _left_aligned(self) -> np.ndarray:
        ids, spans = self._in_code_order
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[ids] = lengths_to_bounds(spans)[:-1]
        return codes << (64 - self._width)

    @cached_property
    def _table(self) -> np.ndarray:
        """Decode table: ``id << 8 | length`` for the leading code of each full-width bit string."""
        ids, spans = self._in_code_order
        entries = np.repeat((ids << 8 | self.lengths[ids]).astype(np.uint32), spans)
        return np.pad(entries, (0, (1 << self._width) - len(entries)))
