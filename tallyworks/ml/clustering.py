"""Clustering of entities on standardized features. Features must be non-null."""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.numeric import row_sum
from tallyworks.ml.features import SEED, Scaler, fitting_rows
from tallyworks.operators.aggregates import aggregate
from tallyworks.operators.ranking import build_sort_order
from tallyworks.operators.reshape import melt
from tallyworks.workspace import map_concurrently


@dataclass(frozen=True)
class KMeansConfig:
    """Initialization and convergence settings for ``starts`` independent k-means runs.

    A run converges when no centroid moves by more than ``tolerance`` standard deviations. A run
    that has not converged after ``iterations`` is stopped with a warning.
    """

    starts: int = 3
    iterations: int = 1_000
    tolerance: float = 0.01
    seeding_passes: int = 2
    seed: int = SEED


DEFAULT_LEAF_CLUSTERS = 64


def assign_kmeans_clusters(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    config: KMeansConfig = KMeansConfig(),
) -> DataFrame:
    """Add each row's ``cluster_no`` and its ``squared_distance`` to the cluster centroid."""
    assigned_df = _assign_clusters(df, key, features, k, k, config)
    stats = _compute_cluster_stats(assigned_df, len(features))
    centroid = [
        _lookup_by_cluster(stats.numbers, stats.means[:, axis].tolist(), "double")
        for axis in range(len(features))
    ]
    distance = row_sum(
        F.pow(F.col("point")[axis] - mean, 2) for axis, mean in enumerate(centroid)
    )
    return assigned_df.select(
        *df.columns, "cluster_no", distance.alias("squared_distance")
    )


def assign_hierarchical_clusters(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    cuts: Sequence[int],
    n_leaves: int = DEFAULT_LEAF_CLUSTERS,
) -> DataFrame:
    """Add a ``cluster_<k>`` column for each cluster count in ``cuts``. The clusters are nested.

    Ward linkage is quadratic in its input size, so k-means first reduces the rows to ``n_leaves``
    leaf clusters. The dendrogram is built on their centroids, weighted by cluster size.
    """
    if max(cuts) > n_leaves:
        raise ValueError(f"{n_leaves} leaves can't be cut into {max(cuts)} clusters")
    assigned_df = _assign_clusters(
        df, key, features, n_leaves, max(cuts), KMeansConfig()
    )
    stats = _compute_cluster_stats(assigned_df, len(features))
    labels = compute_ward_labels(stats.means, stats.sizes, cuts)
    return assigned_df.select(
        *df.columns,
        *(
            _lookup_by_cluster(stats.numbers, labels[k], "int").alias(f"cluster_{k}")
            for k in cuts
        ),
    )


def compute_ward_labels(
    centroids: np.ndarray, sizes: np.ndarray, cuts: Sequence[int]
) -> dict[int, list[int]]:
    """Merge size-weighted centroids using Ward linkage and return their labels at each cut."""
    centroids = centroids.astype(float)
    sizes = sizes.astype(float)
    labels = np.arange(len(sizes))
    labels_by_cut = {}
    for k in sorted(cuts, reverse=True):
        while len(sizes) > k:
            squared_distances = ((centroids[:, None] - centroids[None, :]) ** 2).sum(
                axis=2
            )
            costs = (
                squared_distances * np.outer(sizes, sizes) / np.add.outer(sizes, sizes)
            )
            np.fill_diagonal(costs, np.inf)
            target, source = pair = sorted(
                np.unravel_index(costs.argmin(), costs.shape)
            )
            centroids[target] = np.average(centroids[pair], axis=0, weights=sizes[pair])
            sizes[target] += sizes[source]
            centroids = np.delete(centroids, source, axis=0)
            sizes = np.delete(sizes, source)
            labels = np.where(labels == source, target, labels - (labels > source))
        labels_by_cut[k] = labels.tolist()
    return labels_by_cut


def summarize_cuts(
    segments: DataFrame, features: Sequence[str], cuts: Sequence[int]
) -> DataFrame:
    """Return the size and sum of squared errors per cut and cluster, and each cut's total error."""
    z_scores = Scaler.fit(segments, features).standardized()
    memberships_df = melt(
        segments,
        {k: f"cluster_{k}" for k in cuts},
        "n_clusters",
        "cluster_no",
        keep=features,
    )
    sse = F.count("*") * row_sum(F.var_pop(z_score) for z_score in z_scores.values())
    clusters_df = aggregate(
        memberships_df,
        ["n_clusters", "cluster_no"],
        {"members": F.count("*"), "error": sse},
    )
    return clusters_df.withColumn(
        "cut_error", F.sum("error").over(Window.partitionBy("n_clusters"))
    )


def relabel_clusters_by_outcome(segments: DataFrame, outcome: str) -> DataFrame:
    """Renumber clusters from 0 in ascending order of mean ``outcome``, nulls last."""
    means_df = segments.groupBy("cluster_no").agg(F.avg(outcome).alias("mean"))
    ranked_df = means_df.orderBy(*build_sort_order({"mean": True, "cluster_no": True}))
    cluster_ids = [row.cluster_no for row in ranked_df.collect()]
    return segments.withColumn(
        "cluster_no", _lookup_by_cluster(cluster_ids, range(len(cluster_ids)), "int")
    )


def summarize_clusters(
    segments: DataFrame, features: Sequence[str], outcome: str
) -> DataFrame:
    """Return each cluster's size, labelled row count, mean outcome and feature means."""
    summary_aggs = {
        "members": F.count("*"),
        "labelled": F.count(outcome),
        "mean_outcome": F.avg(outcome),
    }
    return aggregate(
        segments,
        ["cluster_no"],
        summary_aggs | {name: F.avg(name) for name in features},
    )


@dataclass(frozen=True, eq=False)
class _ClusterStats:
    numbers: list[int]
    sizes: np.ndarray
    means: np.ndarray


def _assign_clusters(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    min_clusters: int,
    config: KMeansConfig,
) -> DataFrame:
    """Add the standardized ``point`` and its k-means ``cluster_no``.

    Refits once if fewer than ``min_clusters`` (capped at the row count) clusters are non-empty.
    """
    scaler = Scaler.fit(df, features)
    scaled_df = scaler.with_features(df)
    if scaler.n_rows == 0:
        return scaled_df.withColumn("cluster_no", F.lit(0))

    with fitting_rows(
        scaled_df.select(key, "features"), key, scaler.n_rows
    ) as cached_df:
        model = _fit_best_model(cached_df, k, config)
        if np.count_nonzero(model.summary.clusterSizes) < min(
            min_clusters, scaler.n_rows
        ):
            # Initialization can miss rare points among many duplicates. Each init step finds one.
            model = _fit_best_model(
                cached_df, k, replace(config, seeding_passes=min_clusters)
            )
    return model.transform(scaled_df)


def _fit_best_model(df: DataFrame, k: int, config: KMeansConfig) -> KMeansModel:
    def fit(run_index: int) -> KMeansModel:
        return KMeans(
            k=k,
            maxIter=config.iterations,
            tol=config.tolerance,
            initSteps=config.seeding_passes,
            seed=config.seed + run_index,
            predictionCol="cluster_no",
            # The block solver fails when there are fewer than k distinct points.
            solver="row",
        ).fit(df)

    models = map_concurrently(df.sparkSession, fit, range(config.starts))
    if any(model.summary.numIter >= config.iterations for model in models):
        warnings.warn(
            f"k-means did not converge in {config.iterations} iterations", stacklevel=2
        )
    return min(models, key=lambda model: model.summary.trainingCost)


def _compute_cluster_stats(assigned_df: DataFrame, n_features: int) -> _ClusterStats:
    """Collect the size and centroid of each non-empty cluster."""
    centroid = F.array(*(F.avg(F.col("point")[axis]) for axis in range(n_features)))
    rows = sorted(
        assigned_df.groupBy("cluster_no").agg(F.count("*"), centroid).collect()
    )
    return _ClusterStats(
        numbers=[row[0] for row in rows],
        sizes=np.array([row[1] for row in rows]),
        means=np.array([row[2] for row in rows]).reshape(len(rows), n_features),
    )


def _lookup_by_cluster(
    cluster_ids: Sequence[int], values: Sequence[float], data_type: str
) -> Column:
    """Build an expression that maps each row's ``cluster_no`` to the corresponding value."""
    lookup = np.zeros(max(cluster_ids, default=0) + 1)
    lookup[list(cluster_ids)] = values
    return F.lit(lookup)[F.col("cluster_no")].cast(data_type)
