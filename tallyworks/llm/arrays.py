"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array.

``bounds`` always means the n + 1 ascending offsets that delimit n such sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    mixed = (values ^ (values >> 30)) * SPLITMIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= SPLITMIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to bounds: their cumulative sum with a leading 0."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def local_indices(bounds: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its sequence."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each sequence, or 0 for an empty sequence."""
    totals = np.zeros(len(bounds) - 1, dtype)
    non_empty = bounds[:-1] < bounds[1:]
    totals[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return totals


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield ``(value, slice)`` for each run of consecutive equal values."""
    bounds = run_bounds(values)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        yield int(values[start]), slice(start, end)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def iter_chunk_slices(lengths: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Yield slices of consecutive sequences, each totalling about ``chunk_size`` elements."""
    return (
        chunk for _, chunk in iter_runs(lengths_to_bounds(lengths)[:-1] // chunk_size)
    )


def is_repeated(hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of duplicate hashes, including their first occurrences."""
    sorted_hashes = np.sort(hashes)
    duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    return pc.is_in(hashes, pa.array(duplicates)).to_numpy(zero_copy_only=False)


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy Arrow binary array with each sequence's raw bytes as one value."""
    offsets = pa.array(bounds * values.itemsize).cast(pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into ``(values, bounds)``; the inverse of :func:`to_binary`."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize
