"""Rule-based quality filter that keeps documents that are mostly content rather than boilerplate.

The rules produce per-line features, and Viterbi decoding of a linear-chain conditional random field
(CRF) labels the lines jointly. A heading between paragraphs is therefore labelled content, while
the same words in a menu are labelled boilerplate. Evaluation takes a single pass with no shuffle.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.corpus import sample_documents, apply_text_udf
from tallyworks.llm.crf import (
    UNKNOWN_STATE,
    LinearChainCRF,
    fit_crf,
    add_neighbour_features,
)
from tallyworks.llm.lines import LineBatch, collect_line_features

BOILERPLATE, CONTENT = 0, 1

# Initial weight of each rule for the line it matches, as log-odds of content.
RULE_WEIGHTS = {
    "symbols": -8.0,
    "shouting": -8.0,
    "figures": -8.0,
    "repetitive": -8.0,
    "duplicate": -8.0,
    "notice": -8.0,
    "fragment": -1.5,
    "sentence": 2.0,
    "paragraph": 2.0,
}
DECISIVE_WEIGHT = -4.0
TRANSITION_WEIGHT = -1.0
TRAINING_CHAIN_LINES = 64

# Common phrases in legal and technical notices on web pages.
NOTICE_PATTERN = (
    "all rights reserved|privacy policy|cookie policy|uses? cookies|terms of (use|service)"
    "|enable javascript|lorem ipsum"
)

VERDICT_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, content_share double, boilerplate_lines array<bigint>
"""


class QualityThresholds(NamedTuple):
    """Content share, word count and repetition thresholds that a document must meet to be kept."""

    min_content_share: float = 0.5
    min_words: int = 20
    max_repeat_percent: int = 30


def build_rule_model() -> LinearChainCRF:
    """Build a CRF from ``RULE_WEIGHTS`` with a fixed transition penalty for changing labels."""
    rule_weights = np.array(list(RULE_WEIGHTS.values()))
    return LinearChainCRF(
        np.pad(rule_weights, (0, 2 * len(rule_weights) + 1)),
        TRANSITION_WEIGHT * (1 - np.eye(2)),
    )


def fit_boilerplate_model(
    docs: DataFrame,
    max_documents: int = 2_000,
    max_lines: int = 50_000,
    penalty: float = 1.0,
    seed: int = 0,
) -> LinearChainCRF:
    """Fine-tune the :func:`build_rule_model` CRF on a corpus using high-confidence pseudo-labels.

    Lines matching a decisive rule and fragments between other fragments are labelled boilerplate.
    Remaining sentences are labelled content, and all other lines stay unlabelled. Training uses a
    sample of at most ``max_documents`` documents and ``max_lines`` lines. Empty input leaves the
    model unchanged.
    """
    sample = sample_documents(
        docs, docs.select("doc_id").distinct(), max_documents, seed
    )
    hits, lines = collect_line_features(sample, rule_hits, max_lines, seed)
    is_chain_start = lines["line_no"].to_numpy() % TRAINING_CHAIN_LINES == 0
    bounds = np.append(np.flatnonzero(is_chain_start), len(hits))
    features = add_neighbour_features(hits, bounds)

    rule_names = list(RULE_WEIGHTS)
    is_decisive = [weight <= DECISIVE_WEIGHT for weight in RULE_WEIGHTS.values()]
    in_menu = features[:, rule_names.index("fragment") :: len(rule_names)].all(axis=1)
    label_conditions = [
        hits[:, is_decisive].any(axis=1) | in_menu,
        hits[:, rule_names.index("sentence")] > 0,
    ]
    states = np.select(label_conditions, [BOILERPLATE, CONTENT], UNKNOWN_STATE)
    return fit_crf(features, states, bounds, build_rule_model(), penalty)


def evaluate_documents(
    docs: DataFrame,
    model: LinearChainCRF,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return metrics, line labels and a keep flag for every row, including duplicate and null ids.

    - ``n_words``, ``word_chars``: number of words and of code points in those words.
    - ``n_symbols``: number of characters from ``#*$%&|<>``.
    - ``n_dup_lines``: number of lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by an 8-gram that occurs more than once.
    - ``boilerplate_lines``: zero-based indices of the boilerplate lines.
    - ``content_share``: fraction of ``word_chars`` in content lines.
    - ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` repeated.
    - ``kept``: not ``base_failed``, and ``content_share`` is at least ``min_content_share``.

    Null text is treated as empty: its metrics are 0 and it fails. Empty input returns no rows.
    """
    return docs.select("doc_id", _verdict_column(model, limits)).select(
        "doc_id", "verdict.*"
    )


def filter_and_strip_boilerplate(
    docs: DataFrame,
    model: LinearChainCRF,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows kept by :func:`evaluate_documents`, with boilerplate removed from ``text``.

    All other columns are unchanged, and duplicate rows get the same result.
    """
    evaluated = docs.select(F.struct("*").alias("row"), _verdict_column(model, limits))
    passing_docs = evaluated.filter("verdict.kept").withColumn(
        "lines", F.split("row.text", "\n")
    )
    line_nos = F.sequence(F.lit(0), F.size("lines") - 1)
    content_line_nos = F.array_except(
        line_nos, F.col("verdict.boilerplate_lines").cast("array<int>")
    )
    cleaned_text = F.array_join(
        F.transform(content_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
    )
    return passing_docs.select(
        F.col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


def rule_hits(lines: LineBatch) -> np.ndarray:
    """Return a 0/1 match matrix with one row per line and one column per rule in ``RULE_WEIGHTS``."""
    word_counts = lines.words
    char_counts = lines.characters
    byte_counts = lines.bytes_of_kind
    hits = {
        "symbols": (byte_counts["symbols"] >= 2)
        & (4 * byte_counts["symbols"] > word_counts),
        "shouting": (word_counts >= 3)
        & (2 * (byte_counts["capitals"] + byte_counts["exclamations"]) > char_counts),
        "figures": 2 * byte_counts["digits"] > char_counts,
        "repetitive": (4 * lines.repeated_words > 3 * word_counts)
        | (2 * lines.echoed_words > word_counts),
        "duplicate": lines.is_duplicate,
        "notice": lines.contain(NOTICE_PATTERN, among=word_counts <= 30),
        "fragment": (word_counts > 0) & (word_counts < 5) & ~lines.ends_sentence,
        "sentence": lines.ends_sentence,
        "paragraph": word_counts >= 10,
    }
    return np.column_stack([hits[name] for name in RULE_WEIGHTS]).astype(np.float64)


def _verdict_column(model: LinearChainCRF, limits: QualityThresholds) -> Column:
    return apply_text_udf(
        partial(_evaluate_texts, model, limits), VERDICT_SCHEMA, "text"
    ).alias("verdict")


def _evaluate_texts(
    model: LinearChainCRF, limits: QualityThresholds, texts: pa.Array
) -> pa.StructArray:
    lines = LineBatch(texts)
    states = model.viterbi(
        add_neighbour_features(rule_hits(lines), lines.bounds), lines.bounds
    )
    char_counts = lines.by_text(lines.characters)
    content_share = lines.by_text(lines.characters * (states == CONTENT)) / np.maximum(
        char_counts, 1
    )
    word_counts = lines.by_text(lines.words)
    repeat_counts = lines.by_text(lines.repeated_words)
    base_failed = (word_counts < limits.min_words) | (
        100 * repeat_counts > limits.max_repeat_percent * word_counts
    )

    boilerplate_indices = np.flatnonzero(states == BOILERPLATE)
    boilerplate_bounds = np.searchsorted(boilerplate_indices, lines.bounds)
    line_nos = boilerplate_indices - np.repeat(
        lines.bounds[:-1], np.diff(boilerplate_bounds)
    )
    columns = {
        "n_words": word_counts,
        "word_chars": char_counts,
        "n_symbols": lines.by_text(lines.bytes_of_kind["symbols"]),
        "n_dup_lines": lines.by_text(lines.is_duplicate),
        "n_repeat_words": repeat_counts,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= limits.min_content_share),
        "content_share": content_share,
        "boilerplate_lines": pa.ListArray.from_arrays(boilerplate_bounds, line_nos),
    }
    return pa.record_batch(columns).to_struct_array()
