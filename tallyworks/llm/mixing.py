"""Mix sources to target weights using Efraimidis-Spirakis sampling.

Each source gets a word budget. All of its documents are included once for every full epoch that
fits in the budget. The remainder is filled by weighted sampling without replacement: each document
gets an exponentially distributed key divided by its quality, and documents are selected in
ascending key order until the budget is met. Keys are hashes of the id and a seed, so sampling is
deterministic.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numeric import or_zero, ratio
from tallyworks.llm.corpus import select_id_and_text, deterministic_uniform
from tallyworks.llm.texts import TextBuffer, byte_lookup_table, rebatch_by_bytes
from tallyworks.operators.joins import LookupTable, broadcast_if_small, equi_join
from tallyworks.operators.ordered import (
    with_row_number,
    with_prefix_sum,
    with_bucketed_prefix_sum,
)
from tallyworks.sources.tables import inline_table
from tallyworks.workspace import materialize_table

Weights = Mapping[str | None, float] | Sequence[float]

MIN_QUALITY = 0.01

# Digits and ASCII symbols that are rare in prose.
NON_PROSE_BYTES = byte_lookup_table(string.digits.encode() + b"!#$%&*+/<=>@[\\]^_`{|}~")
NON_PROSE_PENALTY = 3


def compute_document_stats(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, source, size, quality`` for each row.

    ``size`` is the word count. ``quality`` is a heuristic sampling weight that falls from 1 to 0 as
    digits and symbols approach a third of the text. Null text is treated as empty.
    """
    texts = select_id_and_text(docs, F.col("source").cast("string"))
    return texts.mapInArrow(
        _compute_batch_stats,
        "doc_id bigint, source string, size bigint, quality double",
    )


def mix_sources(
    doc_stats: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each ``doc_id, source, size, quality`` row to include in the mix.

    ``weights`` maps sources to weights, defaulting to 0. A sequence is cycled over the sources in
    code point order, nulls last. The overall budget is ``share`` times the total size. Each source
    is capped at ``max_epochs`` times its own size, and the excess is redistributed by weight.

    Returns ``doc_id, source, size, source_size, target, copies, taken``. Documents are never
    split, so a source can miss its target by up to half a document.

    A null source is its own group. Null size defaults to 0 and null quality to 1; quality is
    clamped to at least 0.01. Duplicate rows are separate documents with the same sampling key, and
    ties are broken by id. Empty input returns no rows.
    """
    quality = F.coalesce(
        F.nanvl(F.col("quality").cast("double"), F.lit(None)), F.lit(1.0)
    )
    cleaned_stats = materialize_table(
        doc_stats.select(
            "doc_id",
            "source",
            or_zero("size").cast("bigint").alias("size"),
            F.greatest(quality, F.lit(MIN_QUALITY)).alias("quality"),
        )
    )
    sources = cleaned_stats.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.max("quality").alias("best_quality")
    )
    targets = LookupTable(
        compute_source_targets(_with_weights(sources, weights), share, max_epochs)
    )

    sampling_key = (
        -F.log(deterministic_uniform(seed, "doc_id"))
        / F.col("quality")
        * F.col("best_quality")
    )
    keyed = targets.join_onto(cleaned_stats, ["source"], null_safe=True).withColumn(
        "key", sampling_key
    )
    normalized_key = F.col("key") / (F.col("key") + 1)
    tiebreakers = ["key", "doc_id", "size"]
    cumulative = with_bucketed_prefix_sum(
        keyed, ["source"], normalized_key, tiebreakers, "size", "before"
    )

    full_epochs = or_zero(F.floor(ratio("target", "source_size")))
    remaining_budget = F.col("target") - full_epochs * F.col("source_size")
    copies = full_epochs + (
        F.col("before") + F.col("size") / 2 < remaining_budget
    ).cast("int")
    return cumulative.select(
        *("doc_id", "source", "size", "source_size", "target"),
        copies.cast("int").alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def compute_source_targets(
    sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Add a ``target`` column to rows of ``source, source_size, weight``.

    Uses water-filling: sources reach their cap in order of size-to-weight ratio. For each source,
    assuming all earlier ones are capped gives a candidate budget per unit weight for the rest. The
    actual rate is the maximum of these candidates.
    """
    order_by = [ratio("source_size", "weight").asc_nulls_last(), "source"]
    cumulative = with_prefix_sum(sources, [], order_by, ["source_size", "weight"])
    remaining_budget = share * F.col("source_size_overall") - max_epochs * F.col(
        "source_size_before"
    )
    remaining_weight = F.greatest(
        F.col("weight_overall") - F.col("weight_before"), "weight"
    )
    (rate,) = (
        cumulative.filter("weight > 0")
        .agg(or_zero(F.max(ratio(remaining_budget, remaining_weight))))
        .first()
    )
    target = F.least(max_epochs * F.col("source_size"), rate * F.col("weight"))
    return cumulative.select(*sources.columns, target.alias("target"))


def resample_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` according to the ``copies`` for its id in ``mix``.

    Rows with the same id, including null, all use the maximum ``copies`` for that id.
    """
    copies_by_id = mix.groupBy(F.col("doc_id").alias("id")).agg(
        F.max("copies").alias("copies")
    )
    overrides = broadcast_if_small(
        materialize_table(copies_by_id.filter("copies != 1"))
    )
    joined = docs.join(overrides, docs["doc_id"].eqNullSafe(overrides["id"]), "left")
    copies = F.coalesce(overrides["copies"], F.lit(1))
    return joined.select(F.inline(F.array_repeat(F.struct(docs["*"]), copies)))


def _compute_batch_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        texts = TextBuffer(batch["text"])
        non_prose_counts = np.diff(
            np.searchsorted(
                np.flatnonzero(NON_PROSE_BYTES.take(texts.data)), texts.bounds
            )
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "source": batch["source"],
                "size": np.diff(texts.words_of_texts),
                "quality": np.maximum(
                    1 - NON_PROSE_PENALTY * non_prose_counts / np.diff(texts.bounds), 0
                ),
            }
        )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    is_mapping = isinstance(weights, Mapping)
    values = [float(value) for value in (weights.values() if is_mapping else weights)]
    if not values or min(values) < 0:
        raise ValueError("weights must be given, and none may be negative")
    if is_mapping:
        pairs = zip(weights, values, strict=True)
        source_weights = inline_table(
            sources.sparkSession, pairs, "source string, weight double"
        )
        weighted = equi_join(
            sources, F.broadcast(source_weights), ["source"], "left", null_safe=True
        )
        return weighted.fillna({"weight": 0.0})
    numbered = with_row_number(sources, [], [F.col("source").asc_nulls_last()])
    weight_index = ((F.col("place") - 1) % len(values)).cast("int")
    return numbered.select(
        *sources.columns, F.get(F.lit(values), weight_index).alias("weight")
    )
