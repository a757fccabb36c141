"""Corpus table schemas and DataFrame helpers shared by several operators.

A documents table has ``doc_id`` and ``text`` columns. Operators select their input columns
explicitly, so additional columns can have any name.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.core import ColumnOrName
from tallyworks.llm.texts import rebatch_by_bytes
from tallyworks.operators.joins import broadcast_if_small
from tallyworks.session import get_shuffle_partitions
from tallyworks.sources.tables import get_table_path
from tallyworks.workspace import materialize_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def select_id_and_text(docs: DataFrame, *extra_columns: ColumnOrName) -> DataFrame:
    """Select ``doc_id`` as bigint, ``text`` with nulls as empty strings, and ``extra_columns``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("bigint"), text.alias("text"), *extra_columns
    )


def deterministic_uniform(seed: int, *columns: ColumnOrName) -> Column:
    """Hash the seed and columns to a uniform pseudorandom value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + 0.5) / 2**52


def compute_num_groups(spark: SparkSession, total: float, max_group_size: int) -> int:
    """Return the number of groups needed to hold ``total`` with at most ``max_group_size`` each.

    The count is raised towards the number of shuffle partitions to keep all tasks busy, but only
    until groups shrink to about 1/50 of ``max_group_size``.
    """
    min_groups = max(total, 1) / max_group_size
    return math.ceil(
        max(min_groups, min(get_shuffle_partitions(spark), 50 * min_groups))
    )


def hash_group(n_groups: Column | int, *columns: ColumnOrName) -> Column:
    """Hash the columns to a deterministic group ID in ``[0, n_groups)``."""
    return F.pmod(F.xxhash64(*columns), F.lit(n_groups))


def map_groups(
    df: DataFrame, key: str, function: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply a function to each group as an Arrow table. The caller must keep groups small."""
    # Wrap in a lambda because Spark inspects the function's type hints and fails on a partial.
    return df.groupBy(key).applyInArrow(lambda group: function(group), schema)


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str, text_column: str
) -> Column:
    """Apply ``function`` to batches of a text column as an Arrow UDF, treating nulls as empty."""

    def process_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch_by_bytes(
            pa.record_batch({"text": array}) for array in arrays
        ):
            yield function(batch["text"].fill_null(""))

    # Mark the UDF nondeterministic so it runs once per row, however many expressions use it.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()(
        F.col(text_column).cast("string")
    )


def sample_documents(
    docs: DataFrame, candidates: DataFrame, n: int, seed: int
) -> DataFrame:
    """Sample up to ``n`` rows of ``candidates`` by a hash of ``doc_id`` and join in their text."""
    matched_df = candidates.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_df = matched_df.orderBy(
        deterministic_uniform(seed, "doc_id"), "doc_id"
    ).limit(n)
    return select_id_and_text(docs).join(F.broadcast(sampled_df), "doc_id")


def filter_by_keep_flag(docs: DataFrame, flags: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``doc_id`` is only marked as not ``kept`` in ``flags``.

    Rows are also deduplicated on ID and text, which shuffles only the texts of duplicate IDs.
    Apart from that, rows with a null ID are retained. Row contents are unchanged.
    """

    def join_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("id"))
        return docs.join(ids, docs["doc_id"].eqNullSafe(ids["id"]), how)

    by_id = flags.select(F.col("doc_id").alias("id"), "kept").groupBy("id")
    id_summary = by_id.agg(
        F.expr("bool_or(kept) or id is null AS stays"), F.count("*").alias("n")
    )
    affected_ids = materialize_table(id_summary.filter("not stays or n > 1"))
    unique_docs = join_ids(affected_ids, "left_anti")
    duplicate_ids = affected_ids.filter("stays")
    if duplicate_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_ids(duplicate_ids, "left_semi").dropDuplicates(["doc_id", "text"])
    )
