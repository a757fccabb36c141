"""Word shingling and b-bit MinHash signatures."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.llm.arrays import (
    SPLITMIX_GAMMA,
    lengths_to_bounds,
    splitmix64,
    local_indices,
    segment_sums,
)
from tallyworks.llm.texts import TextBuffer


def compute_shingle_sets(
    column: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, with their bounds.

    Texts are ASCII-lowercased. A text with fewer than ``shingle_size`` words produces a single
    shingle, and a text with no words produces none.
    """
    texts = TextBuffer(pc.ascii_lower(column))
    hashes, window_starts = texts.windows(shingle_size)
    bounds = np.searchsorted(window_starts, texts.words_of_texts)

    n_words = np.diff(texts.words_of_texts)
    is_short = (n_words > 0) & (n_words < shingle_size)
    short_bounds = lengths_to_bounds(n_words[is_short])
    word_hashes = texts.word_hashes[np.repeat(is_short, n_words)]
    short_text_hashes = segment_sums(
        splitmix64(
            splitmix64(word_hashes) + local_indices(short_bounds).view(np.uint64)
        ),
        short_bounds,
        np.uint64,
    )
    hashes = np.insert(hashes, bounds[:-1][is_short], short_text_hashes)
    bounds += lengths_to_bounds(is_short)

    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_first = np.append(hashes != np.roll(hashes, 1), True)
    is_first[bounds] = True
    return hashes[is_first[:-1]], lengths_to_bounds(segment_sums(is_first[:-1], bounds))


def compute_signatures(
    hashes: np.ndarray, bounds: np.ndarray, n_permutations: int, bits: int
) -> np.ndarray:
    """Compute each set's MinHash signature: ``n_permutations`` values of ``bits`` bits each.

    Two signatures match at a position with probability equal to the sets' Jaccard similarity, plus
    the probability of a random collision.
    """
    nonempty_idx = np.flatnonzero(np.diff(bounds))
    multipliers = (
        splitmix64(
            np.arange(1, n_permutations + 1, dtype=np.uint64) * SPLITMIX_GAMMA
        ).astype(np.uint32)
        | 1
    )
    elements = hashes.astype(np.uint32) | 1
    permuted = np.empty(len(hashes), np.uint32)
    min_hashes = np.zeros((n_permutations, len(bounds) - 1), np.uint64)
    for position, multiplier in enumerate(multipliers):
        np.multiply(elements, multiplier, out=permuted)
        min_hashes[position, nonempty_idx] = np.minimum.reduceat(
            permuted, bounds[nonempty_idx]
        )
    return (splitmix64(min_hashes.T) >> (64 - bits)).astype(np.uint8, order="C")
