"""Pearson correlation and least-squares regression over pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.core import (
    ColumnOrName,
    all_not_null,
    as_column,
    has_multiple_values,
)
from tallyworks.functions.numeric import ratio, round_half_even
from tallyworks.operators.reshape import melt
from tallyworks.sources.tables import inline_table


def fit_linear_trend(
    df: DataFrame,
    x: ColumnOrName,
    y: ColumnOrName,
    group_cols: Sequence[str] = (),
    y_decimals: int | None = None,
) -> DataFrame:
    """Regress ``y`` on ``x`` per group and compute their ``correlation`` over ``n`` non-null pairs.

    ``slope`` and ``intercept`` are null unless ``x`` varies; ``correlation`` is null unless both do.
    If ``y`` is a floating-point sum, ``y_decimals`` sets the precision at which it must vary.
    """
    is_complete = all_not_null([x, y])
    pairs = df.select(
        *group_cols,
        F.when(is_complete, as_column(x).cast("double")).alias("_x"),
        F.when(is_complete, as_column(y).cast("double")).alias("_y"),
    )
    covariance = F.covar_pop("_x", "_y")
    slope = F.when(
        has_multiple_values("_x"),
        F.when(has_multiple_values("_y"), ratio(covariance, F.var_pop("_x"))).otherwise(
            0.0
        ),
    )
    pearson = ratio(covariance, F.sqrt(F.var_pop("_x")) * F.sqrt(F.var_pop("_y")))
    clamped_pearson = F.when(F.abs(pearson) > 1, F.signum(pearson)).otherwise(pearson)
    rounded_y = "_y" if y_decimals is None else round_half_even("_y", y_decimals)
    return pairs.groupBy(*group_cols).agg(
        F.count("_x").alias("n"),
        slope.alias("slope"),
        (F.avg("_y") - slope * F.avg("_x")).alias("intercept"),
        F.when(
            has_multiple_values("_x") & has_multiple_values(rounded_y), clamped_pearson
        ).alias("correlation"),
    )


def compute_target_correlations(
    df: DataFrame,
    target_col: str,
    columns: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Correlate each column with ``target_col`` per group, over ``n`` non-null pairs."""
    long_df = melt(df, columns, "column_name", "_value", keep=[*group_cols, target_col])
    keys = [*group_cols, "column_name"]
    return fit_linear_trend(long_df, "_value", target_col, keys).select(
        *keys, "n", "correlation"
    )


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation of every ordered pair of columns in a single scan.

    Only the upper triangle is computed, and each task shuffles one row of moments per cell.
    """
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    x_indices, y_indices = (
        F.lit(np.array(indices, dtype=np.int32)) for indices in zip(*index_pairs)
    )
    values = F.col("_values")
    exploded = df.select(
        F.array(*columns).cast("array<double>").alias("_values")
    ).withColumn("_cell", F.explode(F.sequence(F.lit(0), F.lit(len(index_pairs) - 1))))
    cell = F.col("_cell")
    upper_triangle = fit_linear_trend(
        exploded, values[x_indices[cell]], values[y_indices[cell]], ["_cell"]
    )

    cell_lookup = inline_table(
        df.sparkSession,
        [
            (columns[a], columns[b], cell_index)
            for cell_index, pair in enumerate(index_pairs)
            for a, b in sorted({pair, pair[::-1]})
        ],
        "column_a string, column_b string, _cell int",
    )
    matrix = cell_lookup.join(F.broadcast(upper_triangle), "_cell", "left").fillna(
        {"n": 0}
    )
    return matrix.select("column_a", "column_b", "n", "correlation")
