"""Lemmatization of free text using a lexicon table with ``form`` and ``lemma`` columns.

A token is a maximal run of letters, lowercased. Tokens missing from the lexicon are left unchanged.
If a form has several entries, the lemma that sorts first is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.text import extract_letter_runs
from tallyworks.operators.aggregates import aggregate
from tallyworks.operators.cleaning import replace_values
from tallyworks.operators.joins import LookupTable
from tallyworks.operators.ordered import with_row_number


def lemmatize(df: DataFrame, text_col: str, lexicon: DataFrame) -> DataFrame:
    """Add a ``lemmas`` array in text order. Null text produces an empty array.

    Each distinct text is tokenized and looked up once, keyed by its hash, so no row key is needed.
    """
    hashed = df.withColumn(
        "_text", F.unhex(F.sha2(F.coalesce(text_col, F.lit("")), 256))
    )
    tokens = _tokenize(hashed.select("_text", text_col).distinct(), "_text", text_col)
    indexed_lemma = F.when(F.col("lemma").isNotNull(), F.struct("position", "lemma"))
    lemmas_by_text = (
        _to_lemmas(tokens, lexicon)
        .groupBy("_text")
        .agg(F.sort_array(F.collect_list(indexed_lemma))["lemma"].alias("lemmas"))
    )
    return (
        LookupTable(lemmas_by_text)
        .join_onto(hashed, ["_text"])
        .select(*df.columns, "lemmas")
    )


def categorize_by_keyword(
    df: DataFrame, text_col: str, keywords: Sequence[str], lexicon: DataFrame
) -> DataFrame:
    """Add ``lemmas`` and set ``category`` to the first lemma that is a keyword, or null if none."""
    matches_in_text_order = F.array_intersect(
        "lemmas", F.lit(list(keywords)).cast("array<string>")
    )
    return lemmatize(df, text_col, lexicon).withColumn(
        "category", F.get(matches_in_text_order, 0)
    )


def build_vocabulary(
    df: DataFrame, key_col: str, text_col: str, lexicon: DataFrame
) -> DataFrame:
    """List each lemma with its ``occurrences``, ``first_key`` and rank (``place``) by first use.

    Tokens are aggregated before the lexicon lookup so that common words don't skew the join.
    """
    agg_exprs = {
        "occurrences": F.count("*"),
        "first_use": F.min(F.struct(key_col, "position")),
    }
    lemmas = (
        _to_lemmas(
            aggregate(_tokenize(df, key_col, text_col), ["form"], agg_exprs), lexicon
        )
        .groupBy("lemma")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.min("first_use").alias("first_use"),
        )
    )
    return with_row_number(lemmas, [], ["first_use"]).select(
        "lemma", "occurrences", F.col("first_use")[key_col].alias("first_key"), "place"
    )


def _tokenize(df: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Explode text into a ``position`` and ``form`` per token, or one null row if it has none."""
    tokens = df.select(
        key_col,
        F.posexplode_outer(extract_letter_runs(text_col)).alias("position", "form"),
    )
    return tokens.withColumn("form", F.lower("form"))


def _to_lemmas(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    renamed = tokens.withColumnRenamed("form", "lemma")
    return replace_values(renamed, "lemma", lexicon.select("form", "lemma"))
