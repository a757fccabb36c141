"""Size-balanced sharding using a fixed number of virtual slots.

Each record's key is hashed to one of thousands of slots, and that assignment never changes. A small
slot map assigns slots to shards based on their size in bytes, so that shards are evenly sized.
Rebalancing updates only a few entries, and every version of the map is retained. Records that are
partitioned by slot therefore never need to be rewritten when the shards change.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.categories import is_in
from tallyworks.functions.numeric import or_zero
from tallyworks.llm.corpus import hash_group, deterministic_uniform
from tallyworks.operators.ordered import with_bucketed_prefix_sum
from tallyworks.sources.folders import Folder
from tallyworks.sources.tables import inline_table

DEFAULT_NUM_SLOTS = 4_096
DEFAULT_SHARD_KEY = ("doc_id",)

SLOT_RANGES_SCHEMA = "virtual_slot int, shard int, start double, width double"


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping, where ``shard_of[slot]`` is the slot's shard.

    ``key`` lists the columns that are hashed to compute a record's slot.
    """

    version: int
    n_shards: int
    shard_of: list[int]
    key: list[str] = field(default_factory=lambda: list(DEFAULT_SHARD_KEY))

    @classmethod
    def balanced(
        cls,
        slot_bytes: np.ndarray,
        n_shards: int,
        key: Sequence[str] = DEFAULT_SHARD_KEY,
    ) -> SlotMap:
        """Build the initial map by assigning slots, largest first, to the least loaded shard."""
        unassigned = np.full(len(slot_bytes), n_shards)
        return cls(
            1,
            n_shards,
            _assign_orphaned_slots(unassigned, slot_bytes, n_shards).tolist(),
            list(key),
        )

    def rebalanced(
        self, slot_bytes: np.ndarray, n_shards: int, tolerance: float = 0.01
    ) -> SlotMap:
        """Return a new, rebalanced version of the map, or ``self`` if nothing changes.

        Slots move from the most loaded shard to the least loaded until their loads differ by at
        most ``tolerance`` times the mean, or no move reduces the gap. Other slots are not moved.
        """
        shard_of = _assign_orphaned_slots(np.array(self.shard_of), slot_bytes, n_shards)
        loads = np.bincount(shard_of, slot_bytes, n_shards)
        while (gap := np.ptp(loads)) > tolerance * loads.mean():
            source_shard = loads.argmax()
            target_shard = loads.argmin()
            gain = np.where(
                shard_of == source_shard, slot_bytes * (gap - slot_bytes), 0
            )
            slot = gain.argmax()
            if gain[slot] <= 0:
                break
            shard_of[slot] = target_shard
            loads[[source_shard, target_shard]] += [-slot_bytes[slot], slot_bytes[slot]]
        if (n_shards, shard_of.tolist()) == (self.n_shards, self.shard_of):
            return self
        return SlotMap(self.version + 1, n_shards, shard_of.tolist(), self.key)

    def moves_since(self, previous: SlotMap) -> list[tuple[int, int, int]]:
        """Return ``(slot, old shard, new shard)`` for each slot reassigned since ``previous``."""
        assignments = enumerate(zip(previous.shard_of, self.shard_of, strict=True))
        return [(slot, old, new) for slot, (old, new) in assignments if old != new]


def record_size(text_col: str = "text") -> Column:
    """Return the text's length in UTF-8 bytes (0 for null), plus one byte for the separator."""
    return or_zero(F.octet_length(text_col)).cast("bigint") + 1


def virtual_slot(n_slots: int, key: Sequence[str] = DEFAULT_SHARD_KEY) -> Column:
    """Hash each row to a slot. Rows with equal ``key`` values, including nulls, share a slot."""
    return hash_group(n_slots, *_normalize_key_columns(key)).cast("int")


def load_slot_map(
    spark: SparkSession, map_dir: str, version: int | None = None
) -> SlotMap | None:
    """Load a slot map version. Defaults to the latest, or ``None`` if no map has been saved."""
    folder = Folder(spark, map_dir)
    file_name = (
        folder.last_name("slot-map-*.json")
        if version is None
        else _slot_map_file_name(version)
    )
    return SlotMap(**json.loads(folder.read_text(file_name))) if file_name else None


def update_slot_map(
    df: DataFrame,
    size: Column,
    map_dir: str,
    n_shards: int,
    n_slots: int = DEFAULT_NUM_SLOTS,
    key: Sequence[str] = DEFAULT_SHARD_KEY,
) -> SlotMap:
    """Sum ``size`` per slot, then save and return a slot map that balances the shards.

    ``n_slots`` and ``key`` are fixed by the first call. If many rows have duplicate or null ids,
    add the text column to the key to avoid skewing them onto one shard. Later calls rebalance the
    latest map and save a new version only if it changes. Null sizes count as zero, and slots are
    assigned round-robin for an empty input.
    """
    spark = df.sparkSession
    latest = load_slot_map(spark, map_dir)
    if latest:
        n_slots, key = len(latest.shard_of), latest.key
    if not 0 < n_shards <= n_slots:
        raise ValueError(f"n_shards must be between 1 and {n_slots}, not {n_shards}")
    slot_bytes = _sum_by_slot(df, size, n_slots, key)
    if latest:
        slot_map = latest.rebalanced(slot_bytes, n_shards)
    else:
        slot_map = SlotMap.balanced(slot_bytes, n_shards, key)
    if slot_map != latest:
        map_json = json.dumps(asdict(slot_map))
        Folder(spark, map_dir).create_text(
            _slot_map_file_name(slot_map.version), map_json
        )
    return slot_map


def assign_shards(df: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and ``position`` columns, replacing any existing ones.

    ``position`` is a contiguous, zero-based row number within the shard, ordered by slot and then
    by key hash. Duplicate rows get distinct positions. Each shard is numbered in roughly equal
    buckets that can split a slot, so no slot has to fit in a single task.
    """
    n_slots = len(slot_map.shard_of)
    key = slot_map.key
    slot_counts = _sum_by_slot(df, F.lit(1), n_slots, key)
    slot_ranges_df = inline_table(
        df.sparkSession, _iter_slot_ranges(slot_map, slot_counts), SLOT_RANGES_SCHEMA
    )

    hashed_df = df.drop("virtual_slot", "shard", "position").select(
        F.struct("*").alias("row"),
        virtual_slot(n_slots, key).alias("virtual_slot"),
        deterministic_uniform(0, *_normalize_key_columns(key)).alias("draw"),
    )
    joined_df = hashed_df.join(F.broadcast(slot_ranges_df), "virtual_slot")
    relative_position = F.col("start") + F.col("draw") * F.col("width")
    tiebreakers = ["virtual_slot", *(F.col("row")[name] for name in key)]
    sharded_df = with_bucketed_prefix_sum(
        joined_df, ["shard"], relative_position, tiebreakers, F.lit(1), "position"
    )
    return sharded_df.select("row.*", "virtual_slot", "shard", "position")


def append_by_slot(df: DataFrame, slot_map: SlotMap, table_dir: str) -> None:
    """Append records to a Parquet table partitioned by ``virtual_slot``."""
    slotted_df = df.withColumn(
        "virtual_slot", virtual_slot(len(slot_map.shard_of), slot_map.key)
    )
    writer = slotted_df.hint("rebalance", "virtual_slot").write.partitionBy(
        "virtual_slot"
    )
    writer.parquet(table_dir, mode="append")


def filter_to_shard(slotted_df: DataFrame, slot_map: SlotMap, shard: int) -> DataFrame:
    """Select one shard of a slot-partitioned table by partition pruning, for any map version."""
    shard_slots = [
        slot for slot, owner in enumerate(slot_map.shard_of) if owner == shard
    ]
    return slotted_df.filter(is_in("virtual_slot", shard_slots))


def write_shards(df: DataFrame, slot_map: SlotMap, output_dir: str) -> None:
    """Assign shards and write Parquet partitioned by ``shard``. ``output_dir`` must not exist."""
    sharded_df = assign_shards(df, slot_map).sortWithinPartitions("shard", "position")
    sharded_df.write.partitionBy("shard").parquet(output_dir)


def _slot_map_file_name(version: int) -> str:
    return f"slot-map-{version:06d}.json"


def _normalize_key_columns(key: Sequence[str]) -> list[Column]:
    """Cast ``doc_id`` to bigint so that its hash does not depend on the source integer type."""
    return [
        F.col(name).cast("bigint") if name == "doc_id" else F.col(name) for name in key
    ]


def _iter_slot_ranges(
    slot_map: SlotMap, slot_counts: np.ndarray
) -> Iterator[tuple[int, int, float, float]]:
    """Yield ``(slot, shard, start, width)``, with ranges as fractions of the shard's row count."""
    shard_counts = np.bincount(slot_map.shard_of, slot_counts)
    widths = slot_counts / np.maximum(shard_counts[slot_map.shard_of], 1)
    shard_offsets = [0.0] * slot_map.n_shards
    for slot, (shard, width) in enumerate(
        zip(slot_map.shard_of, widths.tolist(), strict=True)
    ):
        yield slot, shard, shard_offsets[shard], width
        shard_offsets[shard] += width


def _sum_by_slot(
    df: DataFrame, value: Column, n_slots: int, key: Sequence[str]
) -> np.ndarray:
    totals_df = df.groupBy(virtual_slot(n_slots, key)).agg(or_zero(F.sum(value)))
    totals = np.zeros(n_slots, np.int64)
    for slot, total in totals_df.collect():
        totals[slot] = total
    return totals


def _assign_orphaned_slots(
    shard_of: np.ndarray, slot_bytes: np.ndarray, n_shards: int
) -> np.ndarray:
    """Greedily assign slots whose shard doesn't exist. Empty slots are assigned round-robin."""
    is_assigned = shard_of < n_shards
    loads = np.bincount(shard_of[is_assigned], slot_bytes[is_assigned], n_shards)
    assignments = shard_of.copy()
    for slot in sorted(
        np.flatnonzero(~is_assigned), key=lambda slot: -slot_bytes[slot]
    ):
        assignments[slot] = loads.argmin() if slot_bytes[slot] else slot % n_shards
        loads[assignments[slot]] += slot_bytes[slot]
    return assignments
