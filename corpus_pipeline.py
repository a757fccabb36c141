"""Five-stage pipeline that turns raw documents into packed, tokenized training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
Its output is written to Parquet and read back as the next stage's ``docs``.

Every stage treats null text as empty, never truncates text, and returns no rows for empty input.
All but the last return rows of ``docs`` unchanged, including any extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.llm import exact_dedup, mixing, near_dedup, quality_classifier
from tallyworks.llm.corpus import load_corpus_table
from tallyworks.llm.queries import SOURCE_WEIGHTS, packed_ids, quality_model
from tallyworks.workspace import materialize_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled tables.

    Only the text is scored, so duplicate rows get the same prediction. A score equal to the
    threshold passes.
    """
    return quality_classifier.drop_low_quality(docs, quality_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the smallest id.

    Duplicate rows are returned once. Rows with a null id are otherwise retained.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked by 80% overlap of five-word shingles.

    The smallest id is kept. Rows with no words or a null id are not clustered, and duplicate rows
    are returned once.
    """
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to give each source its target share of words.

    Null is treated as its own source. Rows with the same id, including a null id, are sampled the
    same number of times.
    """
    mixture = mixing.mix_sources(mixing.compute_document_stats(docs), SOURCE_WEIGHTS)
    return mixing.resample_documents(docs, mixture)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including duplicates, into sequences of 1,024 tokens.

    Each chunk has its token ``ids``, and a sequence's chunks are stored together in ``offset``
    order. Empty text yields a chunk with only the EOS token. Rows with a null id are also packed.
    """
    return packed_ids(docs)


PIPELINE_STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs
