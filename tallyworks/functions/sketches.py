"""HyperLogLog sketches for approximate distinct counts. Sketches can be stored and merged."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.core import ColumnOrName, as_column

# 2**14 registers: at most 16 KB per sketch, with a standard error of about 0.8%.
REGISTER_BITS = 14


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate function: build an HLL sketch of the non-null values, which may be of any type."""
    return F.hll_sketch_agg(
        F.when(as_column(value).isNotNull(), F.xxhash64(value)), REGISTER_BITS
    )


def estimate_merged_distinct_count(sketch: ColumnOrName) -> Column:
    """Aggregate function: merge the sketches and estimate the distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))
