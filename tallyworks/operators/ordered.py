"""Distributed prefix sums, prefix maxima and row numbers for groups of any size.

A window function processes an entire group in one task, so the row count is checked first. Inputs
of up to ``spark.tallyworks.oneTaskRows`` rows can safely use a plain window. Larger inputs are
range-partitioned into buckets by sort order. Each bucket is scanned independently and combined
with the aggregate of the preceding buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.core import ColumnOrName, as_column
from tallyworks.functions.numeric import or_zero, row_sum
from tallyworks.session import get_shuffle_partitions
from tallyworks.workspace import materialize

SINGLE_TASK_MAX_ROWS_SETTING = "spark.tallyworks.oneTaskRows"
SINGLE_TASK_MAX_ROWS = 200_000
MAX_BUCKET_ROWS = 5_000_000

# Buckets are hash-partitioned across tasks, so several per task are needed to avoid skew.
BUCKETS_PER_TASK = 4


def with_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
) -> DataFrame:
    """Add each column's exclusive prefix sum and total within its group.

    The results are ``<column>_before`` and ``<column>_overall``. ``order_by`` must not have ties.
    """
    scanned = _compute_prefix_scan(
        df, keys, order_by, columns, F.sum, lambda *cols: row_sum(cols)
    )
    return scanned.withColumns(
        {f"{name}_before": or_zero(f"{name}_before") for name in columns}
    )


def with_prefix_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
) -> DataFrame:
    """Like :func:`with_prefix_sum`, but for maxima. The prefix is null on a group's first row."""
    return _compute_prefix_scan(df, keys, order_by, columns, F.max, F.greatest)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str = "place",
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group. ``order_by`` must not have ties."""
    counted = with_prefix_sum(df.withColumn("_row", F.lit(1)), keys, order_by, ["_row"])
    return counted.select(*df.columns, (F.col("_row_before") + 1).alias(output_col))


def with_bucketed_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    sort_key: ColumnOrName,
    tiebreakers: Sequence[ColumnOrName],
    value: ColumnOrName,
    output_col: str,
) -> DataFrame:
    """Add each group's exclusive prefix sum of ``value``, ordered by ``sort_key``, ``tiebreakers``.

    ``sort_key`` must be evenly distributed between 0 and 1, like a hash or random key. Buckets are
    derived directly from it, so no sampling or materialization is needed. ``df`` is read twice.
    """
    bucket_id = F.floor(as_column(sort_key) * get_shuffle_partitions(df.sparkSession))
    bucketed = df.withColumn("_part", F.struct(bucket_id.alias("_slice"), *keys))
    prior_buckets = (
        Window.partitionBy(*(F.col("_part")[key] for key in keys))
        .orderBy("_part._slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_prefixes = (
        bucketed.groupBy("_part")
        .agg(F.sum(value).alias("_total"))
        .select("_part", F.sum("_total").over(prior_buckets).alias("_carried"))
    )
    prior_rows = (
        Window.partitionBy("_part")
        .orderBy(sort_key, *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sum = row_sum([F.col("_carried"), F.sum(value).over(prior_rows)])
    return bucketed.join(bucket_prefixes, "_part").select(
        *df.columns, prefix_sum.alias(output_col)
    )


def _compute_prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
    agg_fn: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    rows, is_bucketed = _assign_range_buckets(df, keys, order_by)
    # Struct fields are compared null-safely, so the join keeps groups with null keys.
    rows = rows.withColumn("_part", F.struct("_slice", *keys))
    bucket_window = Window.partitionBy("_part")
    prior_rows = bucket_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    if not is_bucketed:
        return rows.select(
            *df.columns,
            *(
                agg_fn(name).over(prior_rows).alias(f"{name}_before")
                for name in columns
            ),
            *(
                agg_fn(name).over(bucket_window).alias(f"{name}_overall")
                for name in columns
            ),
        )

    group_window = Window.partitionBy(*(F.col("_part")[key] for key in keys))
    prior_buckets = group_window.orderBy("_part._slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_prefixes = (
        rows.groupBy("_part")
        .agg(*(agg_fn(name).alias(name) for name in columns))
        .select(
            "_part",
            *(
                agg_fn(name).over(prior_buckets).alias(f"{name}_carried")
                for name in columns
            ),
            *(
                agg_fn(name).over(group_window).alias(f"{name}_overall")
                for name in columns
            ),
        )
    )
    return rows.join(bucket_prefixes, "_part").select(
        *df.columns,
        *(
            combine(F.col(f"{name}_carried"), agg_fn(name).over(prior_rows)).alias(
                f"{name}_before"
            )
            for name in columns
        ),
        *(f"{name}_overall" for name in columns),
    )


def _assign_range_buckets(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> tuple[DataFrame, bool]:
    spark = df.sparkSession
    rows = materialize(df.withColumn("_slice", F.lit(0)))
    n_rows = rows.count()
    if n_rows <= int(
        spark.conf.get(SINGLE_TASK_MAX_ROWS_SETTING, str(SINGLE_TASK_MAX_ROWS))
    ):
        return rows, False
    n_buckets = max(
        get_shuffle_partitions(spark) * BUCKETS_PER_TASK, n_rows // MAX_BUCKET_ROWS
    )
    partitioned = rows.repartitionByRange(n_buckets, *keys, *order_by)
    # Range bounds are sampled, so materialize the bucket ids to keep both later reads consistent.
    return materialize(partitioned.withColumn("_slice", F.spark_partition_id())), True
