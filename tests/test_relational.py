from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyworks.operators import columns, filters, joins, ranking, reshape
from tallyworks.sources.tables import load_table
from tallyworks.timerange import TimeRange
from tests.comparison import assert_rows, get_physical_plan


def test_selects_columns_by_list_span_or_exclusion(table):
    df = table([], "a int, b int, c int, d int")
    assert columns.select_columns(df, keep=["c", "a"]).columns == ["c", "a"]
    assert columns.select_columns(df, span=("b", "d"), drop=["c"]).columns == ["b", "d"]
    with pytest.raises(ValueError, match="unknown"):
        columns.select_columns(df, drop=["e"])


def test_normalizes_column_names_and_rejects_collisions(table):
    df = table([], "`Start Ts` int, Uid int")
    assert columns.normalize_column_names(df).columns == ["start_ts", "uid"]
    with pytest.raises(ValueError, match="start_ts"):
        columns.normalize_names(["Start Ts", "start_ts"])


def test_range_filters_are_inclusive_and_drop_nulls(table):
    df = table(
        [(20, -5), (120, 9), (19, 1), (50, 10), (50, None)], "area int, rooms int"
    )
    filtered = filters.filter_ranges(df, {"area": (20, 120), "rooms": (None, 9)})
    assert_rows(filtered, [(20, -5), (120, 9)])


def test_filter_in_with_empty_list_returns_no_rows(table):
    df = table([("a",), (None,)], "x string")
    assert_rows(filters.filter_in(df, {"x": ["a"]}), [("a",)])
    assert_rows(filters.filter_in(df, {"x": []}), [])


def test_drop_all_zero_does_not_treat_null_as_zero(table):
    df = table([(0, 0), (0, None), (0, 1)], "a int, b int")
    assert_rows(filters.drop_all_zero(df, ["a", "b"]), [(0, None), (0, 1)])


def test_time_range_includes_entire_last_second(table):
    df = table([(999,), (1_000,), (2_999,), (3_000,), (None,)], "ts bigint")
    time_range = TimeRange.parse("1970-01-01 00:00:01", "1970-01-01 00:00:02")
    assert_rows(
        filters.filter_time_range(df, "ts", time_range, "time").select("ts"),
        [(1_000,), (2_999,)],
    )


def test_time_range_filter_is_pushed_down(spark, tiny_dir):
    time_range = TimeRange.parse("2019-09-24 18:00", "2019-09-24 19:00")
    filtered = filters.filter_time_range(
        load_table(spark, tiny_dir, "feed_log"), "ts", time_range, "time"
    )
    assert "GreaterThanOrEqual(ts,1569348000000)" in get_physical_plan(filtered)


def test_sampling_depends_only_on_seed_and_keys(spark):
    df = spark.range(200)
    sample = filters.sample_rows(df, 10, "id", seed=3).collect()
    duplicated_df = df.union(df.filter("id < 50")).repartition(7)
    assert len(set(sample)) == 10
    assert_rows(filters.sample_rows(duplicated_df, 10, "id", seed=3), sample)
    assert filters.sample_rows(spark.range(4), 10, "id", seed=3).count() == 4


def test_sampling_is_unbiased_across_keys(spark):
    samples = (
        filters.sample_rows(spark.range(10_000), 250, "id", seed) for seed in range(4)
    )
    sampled_keys = [row.id for row in reshape.union_all(samples).collect()]
    assert len(set(sampled_keys)) > 900
    assert 440 < sum(key < 5_000 for key in sampled_keys) < 560
    assert 440 < sum(key % 2 for key in sampled_keys) < 560


def test_null_keys_match_only_in_null_safe_join(table):
    left = table([(1, "l1"), (None, "l2")], "k int, a string")
    right = table([(2, "r1"), (None, "r2")], "k int, b string")
    assert_rows(joins.equi_join(left, right), [])
    assert_rows(joins.equi_join(left, right, null_safe=True), [(None, "l2", "r2")])
    assert_rows(
        joins.equi_join(left, right, ["k"], "right", null_safe=True),
        [(None, "l2", "r2"), (2, None, "r1")],
    )
    with pytest.raises(ValueError, match="no column"):
        joins.equi_join(left.drop("k"), right)


def test_chained_left_joins_suffix_non_key_columns(table):
    dfs = {
        suffix: table([(key, 7)], "k int, n int")
        for suffix, key in zip("xyz", (1, 2, 1))
    }
    joined = joins.join_left(dfs, ["k"])
    assert joined.columns == ["k", "nx", "ny", "nz"]
    assert_rows(joined, [(1, 7, None, 7)])


def test_semi_and_anti_joins_ignore_duplicate_and_null_lookup_keys(table, either_size):
    df = table([("a", 1), ("b", 2), ("c", None)], "name string, k int")
    lookup_keys = table([(1,), (1,), (None,)], "k int")
    assert_rows(joins.join_semi(df, lookup_keys, ["k"]), [("a", 1)])
    assert_rows(joins.join_anti(df, lookup_keys, ["k"]), [("b", 2), ("c", None)])


@pytest.mark.parametrize("how", joins.SALTABLE_JOINS)
def test_salted_join_matches_unsalted_join(spark, table, how):
    facts = spark.range(90, numPartitions=9).selectExpr(
        "nullif(if(id % 3 = 0, 7, id), 1) AS k"
    )
    dimension = table(
        [(7, "hot"), (7, "twin"), (8, "cold"), (None, "null")], "k int, name string"
    )
    expected = facts.join(dimension, "k", how).collect()
    assert_rows(joins.join_salted(facts, dimension, ["k"], how), expected)


def test_salted_join_spreads_hot_key_across_partitions(spark, request):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    request.addfinalizer(lambda: spark.conf.set("spark.sql.adaptive.enabled", "true"))
    facts = spark.range(800, numPartitions=8).select(
        F.lit(7).cast("bigint").alias("id")
    )
    joined = joins.join_salted(facts, spark.range(10).hint("merge"), ["id"])
    partition_sizes = [
        count for _, count in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 800 and len(partition_sizes) > 1


def test_only_keys_above_skew_threshold_are_hot(spark):
    uniform = spark.range(20_000, numPartitions=4).selectExpr("id % 1001 AS k")
    assert joins.find_hot_keys(uniform, F.col("k"), 200) == []
    assert joins.find_hot_keys(uniform, F.least("k", F.lit(990)), 200) == [990]
    assert "_salt" not in get_physical_plan(
        joins.join_salted(uniform, uniform.distinct(), ["k"])
    )


def test_column_based_salting_preserves_predicate_pushdown(spark, tmp_path):
    spark.range(100).selectExpr("id", "7 AS k").write.parquet(f"{tmp_path}/facts")
    facts = spark.read.parquet(f"{tmp_path}/facts")
    dimension = spark.range(9).toDF("k")
    joined = joins.join_salted(facts, dimension, ["k"], spread_by=["id"]).filter(
        "id = 5"
    )
    assert "_salt" in get_physical_plan(
        joined
    ) and "EqualTo(id,5)" in get_physical_plan(joined)


def test_lookup_is_broadcast_only_within_size_limit(spark, request):
    def get_join_plan():
        return get_physical_plan(
            joins.LookupTable(spark.range(10)).join_onto(spark.range(1_000), ["id"])
        )

    assert "BroadcastHashJoin" in get_join_plan()
    request.getfixturevalue("as_if_large")
    assert "Broadcast" not in get_join_plan()


def test_pivot_averages_values_and_leaves_missing_cells_null(table):
    rows = [("x", 0, 1.0), ("x", 0, 3.0), ("y", 1, 5.0), (None, 0, 9.0)]
    df = table(rows, "k string, c int, v double")
    pivoted = reshape.pivot_table(df, ["k"], "c", {0: "zero", 1: "one"}, "v")
    assert_rows(pivoted, [("x", 2.0, None), ("y", None, 5.0)])
    assert_rows(reshape.crosstab(df, "k", "c", {0: "zero"}), [("x", 2, 2), ("y", 0, 1)])


def test_repeat_rows_is_exact_and_spreads_large_counts_across_partitions(table):
    counts = {"hot": 10 * reshape.COPIES_PER_CHUNK + 1, "one": 1, "none": 0}
    repeated_df = reshape.repeat_rows(table(counts.items(), "k string, n bigint"), "n")
    counts_by_partition = (
        repeated_df.groupBy("k", F.spark_partition_id()).count().collect()
    )
    totals = Counter()
    for key, _, count in counts_by_partition:
        totals[key] += count
    assert totals == Counter(counts)
    assert sum(row.k == "hot" for row in counts_by_partition) > 1


def test_top_k_breaks_ties_by_label_and_skips_nulls(table):
    plays = [("x", genre) for genre in ("b", "b", "a", "a", "c", None, None, None)] + [
        (None, "a")
    ]
    top_k = ranking.get_top_k_by_frequency(
        table(plays, "city string, g string"), ["city"], "g", 2, "n"
    )
    assert_rows(top_k, [("x", 1, "a", 2), ("x", 2, "b", 2)])
    assert "WindowGroupLimit" in get_physical_plan(top_k)


def test_nulls_sort_last_in_both_directions(table):
    df = table([(None,), (1,), (2,)], "x int")
    for ascending, expected in ((True, [1, 2, None]), (False, [2, 1, None])):
        sorted_df = df.orderBy(ranking.build_sort_order({"x": ascending}))
        assert [x for (x,) in sorted_df.collect()] == expected


def test_min_max_rows_include_ties_and_can_overlap(table):
    df = table([(1, 5), (2, 5), (3, None)], "id int, price int")
    expected = [(extreme, row_id, 5) for extreme in ("max", "min") for row_id in (1, 2)]
    assert_rows(ranking.get_min_max_rows(df, "price"), expected)
