"""Cached tokenization using a tokenizer file from the ``tokenizers`` library.

Tokenization is the most expensive step of corpus preparation, and nearly all of that time is spent
on repeated words. Texts are therefore split into fragments at points that no token can span, and
each worker caches the ids per fragment. The output is identical to tokenizing the whole text.
"""

from __future__ import annotations

import json
import os
import string
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyworks.llm.arrays import lengths_to_bounds, from_binary, to_binary
from tallyworks.llm.texts import byte_lookup_table, is_space

TOKEN_ID_DTYPE = np.dtype("<u4")
TOKENIZE_BATCH_BYTES = 4 << 20
KNOWN_FRAGMENTS = 1_500_000
WORDS_PER_TEXT = 128
TEXTS_PER_CALL = 64

# Pre-tokenizers known to split at all of our split points, omitting options that don't affect ids.
WORD_SPLIT_PATTERN = {
    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
}
SPLIT_SAFE_PRE_TOKENIZERS = [
    [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": WORD_SPLIT_PATTERN,
            "behavior": "Removed",
            "invert": True,
        },
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    ],
]
# Normalizers that never use context across a split point.
SPLIT_SAFE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]

ASCII_LETTERS = byte_lookup_table(string.ascii_letters.encode())
# Every non-ASCII whitespace character has one of these as its second-to-last UTF-8 byte.
MULTIBYTE_SPACE_BYTES = byte_lookup_table(b"\x80\x81\x9a\xc2")
# The character that represents a space in a byte-level vocabulary.
BYTE_LEVEL_SPACE = "Ġ"


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class SharedEncoder:
    """Broadcasts a tokenizer definition, from which each worker lazily builds one encoder."""

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int) -> None:
        definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._shared = spark.sparkContext.broadcast({"definition": definition})
        self._end_id = end_id

    def local(self) -> TextEncoder:
        """Return this process's encoder, cached in the broadcast value for reuse across tasks."""
        worker_cache = self._shared.value
        if "encoder" not in worker_cache:
            worker_cache["encoder"] = TextEncoder(
                worker_cache["definition"], self._end_id
            )
        return worker_cache["encoder"]


class TextEncoder:
    """Encodes texts as token ids, appending ``end_id`` to each but no other special tokens."""

    def __init__(self, definition: str, end_id: int) -> None:
        self._definition = definition
        self._end_id = end_id
        self._known = self._known_ids = pa.array([], pa.binary())

    @cached_property
    def n_ids(self) -> int:
        """The size of the token id space: the maximum possible id plus one."""
        return max(self._end_id, *self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the bounds of each text's ids."""
        if self._splits_at_cuts:
            data, text_bounds = from_binary(texts, np.uint8)
            split_points = _find_safe_split_points(data, text_bounds)
            fragments = to_binary(data, split_points).dictionary_encode()
            ids_by_fragment = self._recall(fragments.dictionary).take(fragments.indices)
            ids, fragment_bounds = from_binary(ids_by_fragment, TOKEN_ID_DTYPE)
            bounds = fragment_bounds[np.searchsorted(split_points, text_bounds)]
        else:
            ids, bounds = self._ask_library(texts.cast(pa.binary()))
        return np.insert(ids, bounds[1:], self._end_id), bounds + np.arange(len(bounds))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _splits_at_cuts(self) -> bool:
        definition = json.loads(self._definition)
        added_tokens = definition["added_tokens"]
        data, bounds = from_binary(
            pa.array([t["content"] for t in added_tokens], pa.string()), np.uint8
        )
        return (
            _steps(definition["pre_tokenizer"]) in SPLIT_SAFE_PRE_TOKENIZERS
            and all(
                step in SPLIT_SAFE_NORMALIZERS
                for step in _steps(definition["normalizer"])
            )
            and definition["model"]["type"] == "BPE"
            and not definition["model"].get("dropout")
            and not any(
                t["lstrip"] or t["rstrip"] or t["single_word"] for t in added_tokens
            )
            and len(_find_safe_split_points(data, bounds)) == len(bounds)
        )

    @cached_property
    def _word_marks(self) -> np.ndarray:
        """A mask of word-final ids if the model has an end-of-word suffix, else word-initial ids."""
        suffix = self._tokenizer.model.end_of_word_suffix
        is_boundary = np.zeros(self.n_ids, bool)
        for token, token_id in self._tokenizer.get_vocab().items():
            is_boundary[token_id] = (
                token.endswith(suffix) if suffix else token.startswith(BYTE_LEVEL_SPACE)
            )
        return is_boundary

    def _recall(self, fragments: pa.BinaryArray) -> pa.BinaryArray:
        """Return token ids for the given distinct fragments, tokenizing only cache misses."""
        hit_indices = pc.index_in(self._known, fragments)
        is_miss = np.ones(len(fragments), bool)
        is_miss[hit_indices.drop_null()] = False
        miss_indices = np.flatnonzero(is_miss)
        new_fragments = fragments.take(miss_indices)
        new_ids = self._learn(new_fragments)

        ids = pa.concat_arrays(
            [self._known_ids.filter(hit_indices.is_valid()), new_ids]
        )
        if len(self._known) < KNOWN_FRAGMENTS:
            is_cacheable = pc.less(pc.binary_length(new_fragments), 32)
            self._known = pa.concat_arrays(
                [self._known, new_fragments.filter(is_cacheable)]
            )
            self._known_ids = pa.concat_arrays(
                [self._known_ids, new_ids.filter(is_cacheable)]
            )
        return ids.take(
            np.argsort(np.concatenate([hit_indices.drop_null(), miss_indices]))
        )

    def _learn(self, fragments: pa.BinaryArray) -> pa.BinaryArray:
        is_word = pc.match_substring_regex(fragments.view(pa.string()), r"^ \pL+$")
        word_ids = to_binary(*self._encode_words(fragments.filter(is_word)))
        non_word_ids = to_binary(
            *self._ask_library(fragments.filter(pc.invert(is_word)))
        )
        words_first_order = pc.array_sort_indices(is_word, order="descending")
        return pa.concat_arrays([word_ids, non_word_ids]).take(
            np.argsort(words_first_order, kind="stable")
        )

    def _encode_words(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize plain words in concatenated groups to halve the cost, then split ids by word."""
        data, bounds = from_binary(words, np.uint8)
        joined = to_binary(data, np.append(bounds[:-1:WORDS_PER_TEXT], bounds[-1]))
        ids, _ = self._ask_library(joined)
        boundary_indices = np.flatnonzero(self._word_marks[ids])
        if len(boundary_indices) != len(words):
            return self._ask_library(words)
        if self._tokenizer.model.end_of_word_suffix:
            return ids, np.append(0, boundary_indices + 1)
        return ids, np.append(boundary_indices, len(ids))

    def _ask_library(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        strings = [text.decode(errors="replace") for text in texts.to_pylist()]
        ids_by_text = [
            encoding.ids
            for start in range(0, len(strings), TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                strings[start : start + TEXTS_PER_CALL], add_special_tokens=False
            )
        ]
        bounds = lengths_to_bounds(np.fromiter(map(len, ids_by_text), np.int64))
        return (
            np.fromiter(chain.from_iterable(ids_by_text), TOKEN_ID_DTYPE, bounds[-1]),
            bounds,
        )


def _steps(component: dict | None) -> list[dict]:
    if component is None:
        return []
    steps = (
        component.get("pretokenizers") or component.get("normalizers") or [component]
    )
    return [
        {key: value for key, value in step.items() if key != "trim_offsets"}
        for step in steps
    ]


def _find_safe_split_points(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Find text bounds, spaces after non-whitespace, and periods or commas after ASCII letters."""
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[text_bounds] = True
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    prev_bytes = data[spaces - 1]
    is_split_point[
        spaces[
            ~is_space(prev_bytes)
            & ((prev_bytes < 0x80) | ~MULTIBYTE_SPACE_BYTES[data[spaces - 2]])
        ]
    ] = True
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    is_split_point[punctuation[ASCII_LETTERS[data[punctuation - 1]]]] = True
    return np.flatnonzero(is_split_point)
