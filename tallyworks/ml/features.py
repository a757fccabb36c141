"""Feature preparation: train/test splitting, scaling and vector assembly."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.core import ColumnOrName, as_column, has_multiple_values

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
SEED = 2024
TEST_FRACTION = 0.3
SPLIT_HASH_BUCKETS = 1_000_000

# Training tasks scale with the square root of the row count: 3 for 9,000 rows, 1,000 for a billion.
ROWS_PER_SQUARED_TASK = 1_000


def build_feature_aggregates(measures: Mapping[str, ColumnOrName]) -> dict[str, Column]:
    """Build per-entity feature aggregates: means of numeric columns and rates of boolean flags."""
    return {
        name: F.avg(as_column(value).cast("double")) for name, value in measures.items()
    }


def train_test_split(
    df: DataFrame,
    key: str,
    label: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: ``train`` or ``test`` where the label is 0 or 1, otherwise ``unlabelled``.

    The split is based on a hash of the key, so it is stable when rows are reordered or added.
    """
    scaled_hash = (
        F.pmod(F.xxhash64(F.lit(seed), key), F.lit(SPLIT_HASH_BUCKETS))
        / SPLIT_HASH_BUCKETS
    )
    split = F.when(scaled_hash < test_fraction, TEST).otherwise(TRAIN)
    return df.withColumn(
        "split", F.when(F.col(label).isin(0, 1), split).otherwise(UNLABELLED)
    )


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and population standard deviation, fitted on ``n_rows`` rows."""

    n_rows: int
    moments: dict[str, tuple[float | None, float]]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Scaler:
        """Compute the moments in one pass. Constant features get a standard deviation of 1."""
        moment_exprs = [
            F.when(
                has_multiple_values(name), F.array(F.avg(name), F.stddev_pop(name))
            ).otherwise(F.array(F.min(name).cast("double"), F.lit(1.0)))
            for name in features
        ]
        n_rows, *moments = df.agg(F.count("*"), *moment_exprs).first()
        return cls(n_rows, dict(zip(features, map(tuple, moments))))

    def standardized(self, prefix: str = "") -> dict[str, Column]:
        """Return z-score expressions keyed by ``prefix`` plus the feature name."""
        return {
            prefix + name: (F.col(name) - F.lit(mean).cast("double")) / stddev
            for name, (mean, stddev) in self.moments.items()
        }

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add the z-scores as an array (``point``) and as an MLlib vector (``features``)."""
        metadata = {"ml_attr": {"num_attrs": len(self.moments)}}
        return df.withColumn("point", F.array(*self.standardized().values())).select(
            "*", array_to_vector("point").alias("features", metadata=metadata)
        )


@contextmanager
def fitting_rows(df: DataFrame, key: str, n_rows: int) -> Iterator[DataFrame]:
    """Cache ``df`` for an iterative fit, partitioned and sorted by ``key``.

    MLlib's random sampling depends on partitioning and row order. Here both depend only on the
    data, so seeded fits are reproducible across sessions and partitions lost with an executor are
    recomputed identically.
    """
    n_partitions = max(math.isqrt(n_rows // ROWS_PER_SQUARED_TASK), 1)
    cached_df = df.repartition(n_partitions, key).sortWithinPartitions(key).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()
