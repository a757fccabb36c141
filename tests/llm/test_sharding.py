import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyworks.llm import queries
from tallyworks.llm.sharding import (
    SlotMap,
    append_by_slot,
    load_slot_map,
    assign_shards,
    record_size,
    filter_to_shard,
    update_slot_map,
    write_shards,
)
from tests.comparison import assert_rows, get_physical_plan
from tests.llm.made_up import EDGE_CASE_ROWS

SLOT_BYTES = np.random.default_rng(0).integers(0, 1_000, 4_096)


def compute_shard_skew(slot_map, slot_bytes):
    shard_bytes = np.bincount(slot_map.shard_of, slot_bytes)
    assert len(shard_bytes) == slot_map.n_shards
    return np.ptp(shard_bytes) / shard_bytes.mean()


def assert_contiguous_positions(assignments, position_col):
    for _, positions in assignments.groupby("shard")[position_col]:
        assert sorted(positions) == list(range(len(positions)))


def test_scale_out_moves_slots_only_to_new_shard():
    initial_map = SlotMap.balanced(SLOT_BYTES, 8)
    expanded_map = initial_map.rebalanced(SLOT_BYTES, 9)
    assert (
        compute_shard_skew(initial_map, SLOT_BYTES) < 1e-4
        and compute_shard_skew(expanded_map, SLOT_BYTES) <= 0.01
    )
    assert expanded_map.version == 2 and {
        new for _, _, new in expanded_map.moves_since(initial_map)
    } == {8}
    assert initial_map.rebalanced(SLOT_BYTES, 8) is initial_map


def test_rebalance_moves_slots_only_from_removed_or_oversized_shard():
    initial_map = SlotMap.balanced(SLOT_BYTES, 8)
    skewed_bytes = SLOT_BYTES * np.where(np.array(initial_map.shard_of) == 7, 2, 1)
    for slot_bytes, n_shards in ((SLOT_BYTES, 7), (skewed_bytes, 8)):
        rebalanced_map = initial_map.rebalanced(slot_bytes, n_shards)
        assert compute_shard_skew(rebalanced_map, slot_bytes) <= 0.01
        assert {old for _, old, _ in rebalanced_map.moves_since(initial_map)} == {7}


def test_slot_map_versions_persist_and_record_slots_are_stable(spark, tmp_path):
    records = spark.range(3_000).selectExpr("id AS doc_id", "id % 50 AS size")
    maps_dir = f"{tmp_path}/maps"
    maps = [update_slot_map(records, F.col("size"), maps_dir, n) for n in (4, 4, 5)]
    assert [slot_map.version for slot_map in maps] == [1, 1, 2]
    assert (load_slot_map(spark, maps_dir, 1), load_slot_map(spark, maps_dir)) == (
        maps[0],
        maps[2],
    )

    write_shards(records, maps[2], f"{tmp_path}/shards")
    resharded = spark.read.parquet(f"{tmp_path}/shards").toPandas()
    joined = (
        assign_shards(records, maps[0])
        .toPandas()
        .merge(resharded, on=["doc_id", "virtual_slot"])
    )
    assert len(joined) == 3_000 and set(
        joined[joined.shard_x != joined.shard_y].shard_y
    ) == {4}
    assert_contiguous_positions(resharded, "position")


def test_slot_partitioned_records_are_readable_with_any_map_version(spark, tmp_path):
    records = spark.range(400).selectExpr("id AS doc_id", "id % 50 AS size")
    maps = [
        update_slot_map(records, F.col("size"), f"{tmp_path}/maps", n, 16)
        for n in (2, 3)
    ]
    for predicate in ("doc_id < 200", "doc_id >= 200"):
        append_by_slot(records.where(predicate), maps[0], f"{tmp_path}/records")

    stored_df = spark.read.parquet(f"{tmp_path}/records")
    for slot_map, shard in zip(maps, (1, 2), strict=True):
        actual_df = filter_to_shard(stored_df, slot_map, shard).select("doc_id")
        expected_df = assign_shards(records, slot_map).where(F.col("shard") == shard)
        assert "PartitionFilters: [virtual_slot" in get_physical_plan(actual_df)
        assert_rows(actual_df, expected_df.select("doc_id").collect())


def test_large_slot_positions_are_deterministic_without_per_slot_window(
    spark, shuffle_partitions
):
    records = spark.range(2_000).toDF("doc_id")
    single_slot_map = SlotMap(1, 1, [0])
    assignments = assign_shards(records, single_slot_map)
    assert "windowspecdefinition(virtual_slot" not in get_physical_plan(assignments)
    assert_contiguous_positions(assignments.toPandas(), "position")

    expected = assignments.collect()
    shuffle_partitions(11)
    assert_rows(assign_shards(records.repartition(3), single_slot_map), expected)


def test_composite_key_avoids_skew_from_null_ids(spark, tmp_path):
    records = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, null, id) doc_id", "string(id) text"
    )
    update_slot_map(records, record_size(), str(tmp_path), 7, key=["doc_id", "text"])
    expanded_map = update_slot_map(records, record_size(), str(tmp_path), 8)
    assert expanded_map.key == ["doc_id", "text"]

    assignments = assign_shards(
        records.withColumn("size", record_size()), expanded_map
    ).toPandas()
    shard_bytes = assignments.groupby("shard")["size"].sum()
    assert len(shard_bytes) == 8 and np.ptp(shard_bytes) <= 0.01 * shard_bytes.mean()
    assert_contiguous_positions(assignments, "position")
    slots_by_shard = assignments.sort_values("position").groupby("shard").virtual_slot
    assert slots_by_shard.is_monotonic_increasing.all()


def test_assigns_shards_to_edge_case_rows(odd_documents, tmp_path):
    slot_map = update_slot_map(odd_documents, record_size(), str(tmp_path), 3)
    assignments = assign_shards(odd_documents, slot_map)
    expected = [
        (doc_id, text, len((text or "").encode()) + 1, "extra")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(assignments.select("doc_id", "text", record_size(), "row"), expected)
    assert_contiguous_positions(
        assignments.select("shard", "position").toPandas(), "position"
    )


def test_handles_empty_table_and_rejects_more_shards_than_slots(documents, tmp_path):
    slot_map = update_slot_map(
        documents([]), record_size(), str(tmp_path), 2, n_slots=4
    )
    assert (
        slot_map.shard_of == [0, 1, 0, 1]
        and assign_shards(documents([]), slot_map).isEmpty()
    )
    with pytest.raises(ValueError, match="between 1 and 4"):
        update_slot_map(documents([]), record_size(), str(tmp_path), 5)


def test_corpus_shards_are_balanced_by_bytes(spark, small_dir):
    docs = pd.read_parquet(f"{small_dir}/documents.parquet")
    assignments = queries.shard_places(spark, small_dir).toPandas().merge(docs)
    assert len(assignments) == len(docs)
    assert assignments.text_crc32.equals(
        assignments.text.map(lambda text: zlib.crc32(text.encode()))
    )
    shard_bytes = assignments.groupby("shard")["size"].sum()
    assert (
        shard_bytes.index.tolist() == list(range(8))
        and shard_bytes.max() <= 1.01 * shard_bytes.min()
    )
    assert_contiguous_positions(assignments, "slot")
