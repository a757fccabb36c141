"""Score document quality with a conditional random field (CRF) that labels lines good or bad.

Each line is classified using its own features and those of adjacent lines. The forward-backward
algorithm gives each line's probability of being good, and the document score is the length-weighted
mean of those probabilities. Scoring takes a single pass and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import parent_indices, local_indices
from tallyworks.llm.corpus import select_id_and_text, sample_documents, apply_text_udf
from tallyworks.llm.crf import LinearChainCRF, fit_crf, add_neighbour_features
from tallyworks.llm.lines import LineBatch, collect_line_features
from tallyworks.llm.texts import rebatch_by_bytes

QUALITY_THRESHOLD = 0.3
TRAINING_CHAIN_LINES = 16
RATIO_FEATURES = ("capitals", "digits", "symbols", "stops", "exclamations", "signs")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4_000,
    max_lines: int = 100_000,
    penalty: float = 0.05,
    seed: int = 0,
) -> LinearChainCRF:
    """Fit a CRF on the documents whose ``quality`` in ``labels`` is 0 or 1.

    Training uses a sample of at most ``max_documents`` documents and ``max_lines`` lines. Each line
    inherits its document's label. The lines are concatenated and split into chains that cross
    document boundaries, so the model also sees transitions between good and bad lines.

    Labels with a null id, no matching document or any other value are ignored. If an id has several
    labels, the minimum is used. With no labels, the model scores every document 0.5.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1))
    labels_by_id = valid_labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = sample_documents(docs, labels_by_id, max_documents, seed)
    base_features, lines = collect_line_features(sample, line_features, max_lines, seed)

    bounds = np.append(
        np.arange(0, len(base_features), TRAINING_CHAIN_LINES), len(base_features)
    )
    features = add_neighbour_features(base_features, bounds)
    initial_model = LinearChainCRF(np.zeros(features.shape[1]), np.zeros((2, 2)))
    return fit_crf(
        features, lines["quality"].to_numpy(), bounds, initial_model, penalty
    )


def quality_score(model: LinearChainCRF, text_col: str = "text") -> Column:
    """Return a column of quality scores in [0, 1]. Null text is scored as a single empty line."""

    def score_texts(texts: pa.Array) -> pa.Array:
        lines = LineBatch(texts)
        lengths = lines.characters + 1
        scores = lines.by_text(
            _predict_line_probabilities(model, lines) * lengths
        ) / lines.by_text(lengths)
        # Round off floating-point noise that depends on how the texts are batched.
        return pa.array(scores.round(9))

    return apply_text_udf(score_texts, "double", text_col)


def score_quality(
    docs: DataFrame, model: LinearChainCRF, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id, score, predicted`` for every row, including duplicate and null ids.

    ``predicted`` is 1 if the score is at least ``threshold``, else 0. Empty input returns no rows.
    """
    scored = docs.select("doc_id", quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: LinearChainCRF, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, with all columns."""
    return docs.filter(quality_score(model) >= threshold)


def score_lines(docs: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Return per-line probabilities as ``doc_id, line_no, good`` to help explain document scores."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            lines = LineBatch(batch["text"])
            doc_ids = batch["doc_id"].take(parent_indices(lines.bounds))
            columns = {
                "line_no": local_indices(lines.bounds),
                "good": _predict_line_probabilities(model, lines),
            }
            yield pa.record_batch({"doc_id": doc_ids, **columns})

    return select_id_and_text(docs).mapInArrow(
        score_batches, "doc_id bigint, line_no bigint, good double"
    )


def line_features(lines: LineBatch) -> np.ndarray:
    """Return a feature matrix with one row per line and values mostly in [0, 1]."""
    word_counts = np.maximum(lines.words, 1)
    char_counts = np.maximum(lines.characters, 1)
    return np.column_stack(
        [
            *(
                np.sqrt(lines.bytes_of_kind[kind] / char_counts)
                for kind in RATIO_FEATURES
            ),
            lines.short_words / word_counts,
            lines.echoed_words / word_counts,
            lines.repeated_words / word_counts,
            np.log1p(lines.words) / 5,
            np.log1p(lines.characters / word_counts) / 2,
            lines.ends_sentence,
            lines.is_duplicate,
        ]
    )


def _predict_line_probabilities(model: LinearChainCRF, lines: LineBatch) -> np.ndarray:
    return model.marginals(
        add_neighbour_features(line_features(lines), lines.bounds), lines.bounds
    )
