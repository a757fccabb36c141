import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyworks.llm import census
from tests.comparison import assert_rows, get_physical_plan


@pytest.mark.parametrize(("recipients", "tiers"), [(2_048, 1), (4, 2), (3, 3)])
def test_global_totals_match_window_sum_for_any_tier_count(
    spark, monkeypatch, recipients, tiers
):
    monkeypatch.setattr(census, "BLOCK_VALUES", 50)
    monkeypatch.setattr(census, "MOST_RECIPIENTS", recipients)
    df = spark.range(600).selectExpr(
        "id", "xxhash64(if(id % 3 = 0, 0, id % 200)) AS key"
    )

    def extract_key_values(block):
        return block["key"].to_numpy(), np.array([-block["id"].to_numpy()])

    def attach_totals(block, keys, totals):
        return pa.table({"id": block["id"], "key": keys, "total": totals[0]})

    actual = census.map_blocks_with_global_totals(
        df,
        "id",
        600,
        extract_key_values,
        attach_totals,
        "id bigint, key bigint, total bigint",
    )
    assert get_physical_plan(actual).count(") FlatMapCoGroupsInArrow") == tiers
    expected = df.withColumn("total", -F.sum("id").over(Window.partitionBy("key")))
    assert_rows(actual, expected.collect())
