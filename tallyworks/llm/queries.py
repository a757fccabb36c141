"""Queries that run each corpus operator with production settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm import (
    cross_entropy,
    exact_dedup,
    mixing,
    near_dedup,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    token_files,
    warc,
)
from tallyworks.llm.corpus import select_id_and_text, load_corpus_table
from tallyworks.llm.crf import LinearChainCRF
from tallyworks.llm.tokens import get_tokenizer_path
from tallyworks.operators.joins import broadcast_if_small
from tallyworks.workspace import make_run_path, materialize_table

NUM_FOLDS = 5
EOS_TOKEN_ID = 2
SEQUENCE_LENGTH = 1_024
PACKING_TOKENIZER = "byte_bpe_50k.json"
STORAGE_TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 8


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    model = quality_model(spark, data_dir)
    scored = quality_classifier.score_quality(_load_documents(spark, data_dir), model)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_model(spark: SparkSession, data_dir: str) -> LinearChainCRF:
    """Fit the quality classifier, holding out one fifth of the labels for testing."""
    train_labels = load_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return quality_classifier.fit_quality_model(
        _load_documents(spark, data_dir), train_labels
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, content share and whether it passes the quality rules."""
    docs = _load_documents(spark, data_dir)
    evaluated = quality_rules.evaluate_documents(
        docs, quality_rules.fit_boilerplate_model(docs)
    )
    return evaluated.drop("boilerplate_lines")


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cross-entropy difference, using those labelled good as the target set."""
    labels = load_corpus_table(spark, data_dir, "labels")
    positive_labels = (
        labels.filter("quality = 1").select("doc_id", "quality").distinct()
    )
    docs = _load_documents(spark, data_dir).join(
        broadcast_if_small(positive_labels), "doc_id", "left"
    )
    return cross_entropy.cross_entropy_difference(docs, F.col("quality") == 1)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at 80% Jaccard similarity of word bigrams."""
    return near_dedup.mark_near_duplicates(
        _load_documents(spark, data_dir), shingle_words=2
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    output_dir = make_run_path(spark, "warc")
    warc.write_warc(load_corpus_table(spark, data_dir, "pages"), output_dir)
    return warc.read_warc(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in packed 1,024-token sequences."""
    return packing_layout(_load_documents(spark, data_dir))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return the placement of each piece of ``docs``, with its token ids replaced by a checksum."""
    pieces = packing.tokenize_and_split(
        docs, get_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_LENGTH, EOS_TOKEN_ID
    )
    with_checksums = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(with_checksums, SEQUENCE_LENGTH)


def packed_ids(docs: DataFrame) -> DataFrame:
    """Return the :func:`packing_layout` rows with ``ids``, partitioned by sequence in offset order."""
    pieces = packing.tokenize_and_split(
        docs, get_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_LENGTH, EOS_TOKEN_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    packed = packing.pack_pieces(pieces, SEQUENCE_LENGTH).select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )
    return packed.repartition("sequence_id").sortWithinPartitions(
        "sequence_id", "offset"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as Huffman-coded token ids, read them back and return their metadata."""
    output_dir = make_run_path(spark, "tokens")
    docs = _load_documents(spark, data_dir)
    token_files.write_token_files(
        docs, output_dir, get_tokenizer_path(STORAGE_TOKENIZER), EOS_TOKEN_ID
    )
    stored = token_files.read_token_files(spark, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, cycling weights 5, 2 and 1 over the sources."""
    doc_stats = mixing.compute_document_stats(_load_documents(spark, data_dir))
    return mixing.mix_sources(doc_stats, SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight size-balanced shards and a ``slot`` within it.

    ``grown_shard`` is null because shards are balanced by bytes: the id alone does not determine
    a row's assignment after adding a shard.
    """
    records = materialize_table(
        select_id_and_text(_load_documents(spark, data_dir)).select(
            "doc_id",
            sharding.record_size().alias("size"),
            F.crc32("text").alias("text_crc32"),
        )
    )
    slot_map = sharding.update_slot_map(
        records, F.col("size"), make_run_path(spark, "slots"), NUM_SHARDS
    )
    return sharding.assign_shards(records, slot_map).select(
        *records.columns,
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and keep flag after whitespace normalization."""
    return exact_dedup.mark_exact_duplicates(_load_documents(spark, data_dir))


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_corpus_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0
