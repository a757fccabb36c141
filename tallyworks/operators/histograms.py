"""Equal-width histograms of several columns in one scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.core import all_not_null
from tallyworks.functions.numeric import EDGE_TOLERANCE, or_zero, ratio
from tallyworks.operators.reshape import explode_cases
from tallyworks.workspace import materialize


@dataclass(frozen=True)
class Bins:
    """``count`` equal-width bins from ``low`` to ``high``. A zero-width range uses only bin 1."""

    count: int
    low: float
    high: float

    def __post_init__(self) -> None:
        if self.count < 1 or self.low > self.high:
            raise ValueError(
                f"{self} needs at least one bin and a range that isn't reversed"
            )


def spanning_bins(
    df: DataFrame, columns: Sequence[str], count: int, margin: float = 0.5
) -> dict[str, Bins]:
    """Build bins that span each column's minimum to maximum value.

    A constant column is padded by ``margin`` on both sides. A column with no values is treated as
    the constant 0.
    """
    bounds = df.agg(
        *(F.array(or_zero(F.min(name)), or_zero(F.max(name))) for name in columns)
    ).first()
    return {
        name: (
            Bins(count, low, high)
            if low < high
            else Bins(count, low - margin, high + margin)
        )
        for name, (low, high) in zip(columns, bounds)
    }


def compute_histogram(
    df: DataFrame,
    bins: Mapping[str, Bins],
    group_cols: Sequence[str] = (),
    outside: bool = False,
) -> DataFrame:
    """Count each column's values per bin, including empty bins. Bins are numbered from 1.

    Each bin includes its lower edge, and the last also includes its upper edge. Nulls and
    out-of-range values are dropped for that column only. With ``outside``, out-of-range values go
    to an underflow bin (0) and a final overflow bin, whose outer edges are null. A group is
    included only if it has a value in at least one bin.
    """
    spec_cols = {name: _bin_spec_columns(spec) for name, spec in bins.items()}
    cases = {
        name: {"_value": F.col(name).cast("double"), **spec_cols[name]} for name in bins
    }
    long_df = df.filter(all_not_null(group_cols)).select(
        *group_cols, explode_cases("column_name", cases)
    )

    value, num_bins, low, high = (
        F.col(name) for name in ("_value", "_count", "_low", "_high")
    )
    position = or_zero(ratio((value - low) * num_bins, high - low))
    on_edge = F.abs(value - _bin_edge(F.rint(position))) <= EDGE_TOLERANCE
    edge_index = F.when(on_edge, F.rint(position)).otherwise(position).cast("int")
    bin_no = (
        F.when(value < low - EDGE_TOLERANCE, 0)
        .when(value > high + EDGE_TOLERANCE, num_bins + 1)
        .otherwise(F.least(edge_index + 1, num_bins))
    )
    in_range = value.between(low - EDGE_TOLERANCE, high + EDGE_TOLERANCE)
    counts = (
        long_df.filter(value.isNotNull() if outside else in_range)
        .groupBy(*group_cols, "column_name", bin_no.alias("bin_no"))
        .agg(F.count("*").alias("n"))
    )

    groups = df.sparkSession.range(1, numPartitions=1)
    if group_cols:
        counts = materialize(counts)
        groups = counts.select(*group_cols).distinct()
    bin_no, extra_bins = F.col("bin_no"), int(outside)
    bin_grid = (
        groups.select(*group_cols, explode_cases("column_name", spec_cols))
        .withColumn(
            "bin_no",
            F.explode(F.sequence(F.lit(1 - extra_bins), num_bins + extra_bins)),
        )
        .select(
            *group_cols,
            "column_name",
            "bin_no",
            F.when(bin_no > 0, _bin_edge(bin_no - 1)).alias("lower_edge"),
            F.when(bin_no <= num_bins, _bin_edge(bin_no)).alias("upper_edge"),
        )
    )
    return bin_grid.join(counts, [*group_cols, "column_name", "bin_no"], "left").fillna(
        {"n": 0}
    )


def _bin_spec_columns(bins: Bins) -> dict[str, Column]:
    return {
        "_count": F.lit(bins.count),
        "_low": F.lit(float(bins.low)),
        "_high": F.lit(float(bins.high)),
    }


def _bin_edge(edge_index: Column) -> Column:
    return F.col("_low") + (F.col("_high") - F.col("_low")) * edge_index / F.col(
        "_count"
    )
