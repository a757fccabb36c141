"""NumPy reference implementations for validating the distributed models."""

from __future__ import annotations

import numpy as np


def standardize(points: np.ndarray, by: np.ndarray | None = None) -> np.ndarray:
    by = points if by is None else by
    std = by.std(axis=0)
    return (points - by.mean(axis=0)) / np.where(std == 0, 1, std)


def ridge_probabilities(
    x_train: np.ndarray, y_train: np.ndarray, x_test: np.ndarray
) -> np.ndarray:
    """Fit L2-regularized logistic regression and return probabilities for ``x_test``.

    Uses Newton's method to minimize the summed log loss plus half the sum of squared weights.
    """
    design_matrix = np.c_[x_train, np.ones(len(x_train))]
    penalty = np.diag([1.0] * x_train.shape[1] + [0.0])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = design_matrix.T @ (probabilities - y_train) + penalty @ weights
        hessian = (
            design_matrix.T * probabilities * (1 - probabilities)
        ) @ design_matrix + penalty
        weights -= np.linalg.solve(hessian, gradient)
    return 1 / (1 + np.exp(-np.c_[x_test, np.ones(len(x_test))] @ weights))


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def clustering_sse(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = (points[labels == label] for label in np.unique(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def best_kmeans_sse(points: np.ndarray, k: int, n_init: int = 10) -> float:
    """Return the lowest SSE of ``n_init`` converged k-means runs with k-means++ initialization."""
    rng = np.random.default_rng(0)
    sse_values = []
    for _ in range(n_init):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            min_sq_dists = squared_distances(points, centroids).min(axis=1)
            centroids = np.r_[
                centroids,
                points[[rng.choice(len(points), p=min_sq_dists / min_sq_dists.sum())]],
            ]
        labels = squared_distances(points, centroids).argmin(axis=1)
        previous_labels = None
        while not np.array_equal(labels, previous_labels):
            previous_labels = labels
            labels = squared_distances(points, cluster_means(points, labels)).argmin(
                axis=1
            )
        sse_values.append(clustering_sse(points, labels))
    return min(sse_values)


def ward_sse_by_k(points: np.ndarray) -> dict[int, float]:
    """Return the SSE for each cluster count, using agglomerative clustering with Ward linkage."""
    sizes = np.ones(len(points))
    costs = squared_distances(points, points) / 2
    np.fill_diagonal(costs, np.inf)
    sse_by_k = {len(points): 0.0}
    for k in range(len(points) - 1, 0, -1):
        a, b = np.unravel_index(costs.argmin(), costs.shape)
        sse_by_k[k] = sse_by_k[k + 1] + costs[a, b]
        merged = (
            (sizes[a] + sizes) * costs[a]
            + (sizes[b] + sizes) * costs[b]
            - sizes * costs[a, b]
        )
        costs[a] = costs[:, a] = merged / (sizes[a] + sizes[b] + sizes)
        costs[b] = costs[:, b] = np.inf
        sizes[a] += sizes[b]
    return sse_by_k
