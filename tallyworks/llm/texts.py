"""Vectorized word and line operations on batches of UTF-8 text.

Words are delimited by ASCII whitespace, and lines are terminated by a line feed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.llm.arrays import (
    SPLITMIX_GAMMA,
    lengths_to_bounds,
    from_binary,
    splitmix64,
    local_indices,
    iter_chunk_slices,
    segment_sums,
)

# Small enough for a chunk's temporary arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 20

LINE_FEED = 0x0A
LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``size`` bytes of ``column``."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from (batch[row_slice] for row_slice in iter_chunk_slices(lengths, size))
    # Python workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def byte_lookup_table(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table for membership in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


class TextBuffer:
    """A non-null text column concatenated into one buffer, with a line feed after each text."""

    def __init__(self, column: pa.Array) -> None:
        terminated = pc.binary_join_element_wise(column.cast(pa.binary()), b"", b"\n")
        self.data, self.bounds = from_binary(terminated, np.uint8)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """The start offset and length of each word, in bytes."""
        edges = np.flatnonzero(np.diff(is_space(self.data), prepend=True))
        return edges[::2].copy(), edges[1::2] - edges[::2]

    @cached_property
    def words_of_texts(self) -> np.ndarray:
        """The bounds of each text, as word indices."""
        return np.searchsorted(self.words[0], self.bounds)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        return self.hash_spans(*self.words)

    @cached_property
    def lines(self) -> np.ndarray:
        """The byte bounds of each line, including its line feed. An empty text has one line."""
        return np.concatenate([[0], np.flatnonzero(self.data == LINE_FEED) + 1])

    @cached_property
    def lines_of_texts(self) -> np.ndarray:
        """The bounds of each text, as line indices."""
        return np.searchsorted(self.lines, self.bounds)

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first word index of each word n-gram. N-grams never span texts."""
        n_windows = max(len(self.word_hashes) - ngram_size + 1, 0)
        hashes = self.word_hashes[:n_windows].copy()
        for offset in range(1, ngram_size):
            hashes ^= hashes >> 29
            hashes *= SPLITMIX_GAMMA
            hashes += self.word_hashes[offset : offset + n_windows]
        text_ends = np.repeat(self.words_of_texts[1:], np.diff(self.words_of_texts))
        starts = np.flatnonzero(
            np.arange(n_windows) + ngram_size <= text_ends[:n_windows]
        )
        return splitmix64(hashes[starts]), starts

    def hash_spans(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        hashes = splitmix64(
            uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )

        long_spans = np.flatnonzero(lengths > 8)
        tail_bounds = lengths_to_bounds((lengths[long_spans] - 1) // 8)
        span_indices = np.repeat(long_spans, np.diff(tail_bounds))
        offsets = (local_indices(tail_bounds) + 1) * 8
        tail_blocks = (
            uint64_view[starts[span_indices] + offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
        )
        hashes[long_spans] += segment_sums(
            splitmix64(splitmix64(tail_blocks) + offsets.view(np.uint64)),
            tail_bounds,
            np.uint64,
        )
        return hashes + lengths.view(np.uint64) * SPLITMIX_GAMMA
