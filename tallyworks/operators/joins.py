"""Equi-joins, including broadcast and salted joins for skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.categories import is_in
from tallyworks.functions.core import all_of
from tallyworks.functions.numeric import or_zero
from tallyworks.session import get_shuffle_partitions
from tallyworks.workspace import materialize

BROADCAST_BYTES_SETTING = "spark.tallyworks.broadcastBytes"
BROADCAST_BYTES = 32 * 1024 * 1024
HASH_ENTRY_BYTES = 48

MAX_SALT_BUCKETS = 2_048
SALTABLE_JOINS = ("inner", "left", "left_semi", "left_anti")


def equi_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | None = None,
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join on the named columns, or on all shared ones. With ``null_safe``, null keys match."""
    join_keys = (
        list(on)
        if on is not None
        else [name for name in left.columns if name in right.columns]
    )
    if not join_keys:
        raise ValueError("there is no column to join on")
    if not null_safe:
        return left.join(right, join_keys, how)

    right_aliases = {key: f"_right_{key}" for key in join_keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), join_condition, how)
    coalesced_keys = {
        key: F.coalesce(key, alias)
        for key, alias in right_aliases.items()
        if alias in joined.columns
    }
    return joined.withColumns(coalesced_keys).drop(*right_aliases.values())


def join_left(dfs_by_suffix: Mapping[str, DataFrame], on: Sequence[str]) -> DataFrame:
    """Left-join DataFrames onto the first, appending each one's suffix to its non-key columns."""
    suffixed = [
        df.withColumnsRenamed(
            {name: name + suffix for name in df.columns if name not in on}
        )
        for suffix, df in dfs_by_suffix.items()
    ]
    return reduce(lambda left, right: left.join(right, list(on), "left"), suffixed)


def join_salted(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Run a shuffle join, salting the hot keys of ``facts`` to spread them across tasks.

    A key is hot if it has more than one task's share of the rows; with no hot keys, this is a plain
    join. Only hot dimension rows are replicated per salt. Hot fact rows are salted by a hash of
    ``spread_by``, or else by input partition ID, which blocks predicate pushdown.
    """
    if how not in SALTABLE_JOINS:
        raise ValueError(f"a salted join is one of {SALTABLE_JOINS}, not {how!r}")
    num_salts = min(get_shuffle_partitions(facts.sparkSession), MAX_SALT_BUCKETS)
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(facts.schema[name].dataType) for name in on)
    )
    hot_keys = find_hot_keys(facts, key_hash, num_salts)
    if not hot_keys:
        return equi_join(facts, dimension, on, how, null_safe)

    is_hot = is_in(key_hash, hot_keys)
    salt_source = F.hash(*spread_by) if spread_by else F.spark_partition_id()
    salt = F.when(is_hot, F.pmod(salt_source, F.lit(num_salts))).otherwise(0)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    salted_facts = facts.withColumn("_salt", salt)
    replicated_dim = dimension.withColumn("_salt", exploded_salts)
    return equi_join(salted_facts, replicated_dim, [*on, "_salt"], how, null_safe).drop(
        "_salt"
    )


def find_hot_keys(df: DataFrame, key_expr: Column, num_partitions: int) -> list:
    """Return the keys that occur in more than ``1 / num_partitions`` of the rows.

    There are always fewer than ``num_partitions`` such keys. A frequent-items sketch finds
    candidates in one pass, and an exact count then removes its false positives.
    """
    keys = df.select(key_expr.alias("value"))
    (candidates,) = keys.freqItems(["value"], 1 / num_partitions).first()
    if not candidates:
        return []
    candidate_key = F.when(is_in("value", candidates), F.col("value"))
    counts = keys.groupBy(candidate_key).count().collect()
    skew_threshold = max(sum(count for _, count in counts) / num_partitions, 1)
    return [key for key, count in counts if key is not None and count > skew_threshold]


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to check whether its hash table fits in ``spark.tallyworks.broadcastBytes``."""
    row_bytes = F.octet_length(F.to_json(F.struct(*df.columns))) + HASH_ENTRY_BYTES
    (total_bytes,) = df.agg(or_zero(F.sum(row_bytes))).first()
    return total_bytes <= int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(BROADCAST_BYTES))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the size limit; otherwise return it unchanged."""
    return F.broadcast(df) if fits_broadcast(df) else df


class LookupTable:
    """A materialized lookup table for joining onto large tables with potentially skewed keys.

    Spark can't reliably estimate the size of an aggregate, so it would shuffle the large side
    regardless. The table is therefore materialized and measured first. It is broadcast if it is
    within ``spark.tallyworks.broadcastBytes``, and joined with :func:`join_salted` otherwise.
    """

    def __init__(self, df: DataFrame) -> None:
        self.rows = materialize(df)
        self._fits_broadcast = fits_broadcast(self.rows)

    def join_onto(
        self,
        facts: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        null_safe: bool = False,
    ) -> DataFrame:
        """Join ``facts`` (left side) with this table (right side)."""
        if self._fits_broadcast:
            return equi_join(facts, F.broadcast(self.rows), on, how, null_safe)
        return join_salted(facts, self.rows.hint("merge"), on, how, null_safe)


def join_semi(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep the rows whose key occurs in ``keys_df``."""
    return (
        _build_key_lookup(keys_df, on)
        .join_onto(df, on, "left_semi")
        .select(*df.columns)
    )


def join_anti(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Drop the rows whose key occurs in ``keys_df``. Unlike ``NOT IN``, null keys drop no rows."""
    return (
        _build_key_lookup(keys_df, on)
        .join_onto(df, on, "left_anti")
        .select(*df.columns)
    )


def _build_key_lookup(keys_df: DataFrame, on: Sequence[str]) -> LookupTable:
    return LookupTable(keys_df.select(*on).distinct())
