"""Language-agnostic, line-level text features."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyworks.llm.arrays import (
    from_binary,
    is_repeated,
    parent_indices,
    local_indices,
    segment_sums,
    to_binary,
)
from tallyworks.llm.corpus import deterministic_uniform
from tallyworks.llm.texts import TextBuffer, byte_lookup_table, rebatch_by_bytes

REPEAT_WINDOW = 8
SHORT_WORD_BYTES = 3

# Byte classes to count. A continuation is any byte of a UTF-8 character after the first.
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "symbols": b"#*$%&|<>",
    "stops": b".,;:",
    "exclamations": b"!?",
    "signs": b"+/=@[\\]^_`{}~",
    "continuations": bytes(range(0x80, 0xC0)),
}
BYTE_CLASS_LOOKUP = sum(
    class_id * byte_lookup_table(members)
    for class_id, members in enumerate(BYTE_CLASSES.values(), 1)
)
SENTENCE_END_PATTERN = r"[.!?…。！？।؟][\"')\]»”’]*$"
# Enough bytes for a terminal punctuation mark and a closing quote, in any script.
ENDING_BYTES = 6


class LineBatch:
    """Line-level statistics for a text column. Each is an array with one value per line."""

    def __init__(self, column: pa.Array) -> None:
        self._texts = TextBuffer(column)
        self.bounds = self._texts.lines_of_texts
        self._word_bounds = np.searchsorted(self._texts.words[0], self._texts.lines)
        self.words = np.diff(self._word_bounds)

    def by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line values for each text."""
        return segment_sums(values, self.bounds, np.result_type(values, np.int64))

    @cached_property
    def bytes_of_kind(self) -> dict[str, np.ndarray]:
        """The byte count for each class in ``BYTE_CLASSES``."""
        class_ids = BYTE_CLASS_LOOKUP.astype(np.uint8).take(self._texts.data)
        n_classes = len(BYTE_CLASSES) + 1
        byte_idx = np.flatnonzero(class_ids > 0)
        bin_idx = (
            parent_indices(np.searchsorted(byte_idx, self._texts.lines)) * n_classes
            + class_ids[byte_idx]
        )
        counts = np.bincount(bin_idx, minlength=len(self.words) * n_classes).reshape(
            -1, n_classes
        )
        return dict(zip(BYTE_CLASSES, counts.T[1:], strict=True))

    @cached_property
    def characters(self) -> np.ndarray:
        """The number of code points in the line's words."""
        return (
            segment_sums(self._texts.words[1], self._word_bounds)
            - self.bytes_of_kind["continuations"]
        )

    @cached_property
    def short_words(self) -> np.ndarray:
        """The number of words up to ``SHORT_WORD_BYTES``, a proxy for articles and prepositions."""
        return segment_sums(self._texts.words[1] <= SHORT_WORD_BYTES, self._word_bounds)

    @cached_property
    def echoed_words(self) -> np.ndarray:
        """The number of words that repeat the previous word on the same line."""
        hashes = self._texts.word_hashes
        repeats_previous = np.append(hashes == np.roll(hashes, 1), False)
        repeats_previous[self._word_bounds] = False
        return segment_sums(repeats_previous, self._word_bounds)

    @cached_property
    def repeated_words(self) -> np.ndarray:
        """The number of words covered by an 8-gram that occurs more than once in the text."""
        hashes, window_starts = self._texts.windows(REPEAT_WINDOW)
        text_idx = parent_indices(
            np.searchsorted(window_starts, self._texts.words_of_texts)
        )
        repeat_starts = window_starts[is_repeated(hashes + text_idx.view(np.uint64))]
        is_covered = np.zeros(len(self._texts.word_hashes), bool)
        for offset in range(REPEAT_WINDOW):
            is_covered[repeat_starts + offset] = True
        return segment_sums(is_covered, self._word_bounds)

    @cached_property
    def is_duplicate(self) -> np.ndarray:
        """Whether the line contains a word and duplicates an earlier line of the same text."""
        line_codes = self._strings.dictionary_encode().indices.to_numpy()
        _, first_occurrences = np.unique(
            parent_indices(self.bounds) * len(line_codes) + line_codes,
            return_index=True,
        )
        is_duplicate = self.words > 0
        is_duplicate[first_occurrences] = False
        return is_duplicate

    @cached_property
    def ends_sentence(self) -> np.ndarray:
        """Whether the line's last word ends a sentence."""
        trimmed = pc.ascii_rtrim_whitespace(self._strings).view(pa.binary())
        suffixes = pc.binary_slice(trimmed, -ENDING_BYTES, len(self._texts.data))
        matches = pc.match_substring_regex(
            suffixes.view(pa.string()), SENTENCE_END_PATTERN
        )
        return matches.to_numpy(zero_copy_only=False)

    def contain(self, pattern: str, among: np.ndarray) -> np.ndarray:
        """Flag the lines selected by the ``among`` mask that match a case-insensitive regex."""
        matches = np.zeros(len(among), bool)
        matches[among] = pc.match_substring_regex(
            self._strings.filter(among), f"(?i){pattern}"
        )
        return matches

    @cached_property
    def _strings(self) -> pa.StringArray:
        return to_binary(self._texts.data, self._texts.lines).view(pa.string())


def collect_line_features(
    sample_df: DataFrame,
    describe: Callable[[LineBatch], np.ndarray],
    max_lines: int,
    seed: int,
) -> tuple[np.ndarray, pa.Table]:
    """Extract line features on the executors and collect up to ``max_lines`` rows to the driver.

    Returns the feature matrix and a table with each line's ``line_no`` and its document's non-text
    columns. Documents are in a seeded random order, and line order is preserved within each.
    """
    schema = f"{sample_df.drop('text').schema.toDDL()}, line_no bigint, features binary"
    lines_df = sample_df.mapInArrow(partial(_extract_line_features, describe), schema)
    sort_keys = [deterministic_uniform(seed, "doc_id"), "doc_id", "line_no", "features"]
    collected = lines_df.orderBy(*sort_keys).limit(max_lines).toArrow()
    n_features = describe(LineBatch(pa.array([""]))).shape[1]
    features, _ = from_binary(collected["features"], np.float32)
    return features.reshape(-1, n_features).astype(np.float64), collected.drop_columns(
        "features"
    )


def _extract_line_features(
    describe: Callable[[LineBatch], np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        lines = LineBatch(batch["text"])
        features = describe(lines).astype(np.float32)
        row_bounds = np.arange(len(features) + 1) * features.shape[1]
        yield (
            batch.drop_columns("text")
            .take(parent_indices(lines.bounds))
            .append_column("line_no", pa.array(local_indices(lines.bounds)))
            .append_column("features", to_binary(features.ravel(), row_bounds))
        )
