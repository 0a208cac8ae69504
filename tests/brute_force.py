"""In-memory NumPy reference implementations for validating the fitted models."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tests.support import run_sql
from tillwise.operators.rfm import FEATURES
from tillwise.plans.shared_sql import RFM


def load_rfm_features(sf_dir: str) -> pd.DataFrame:
    return (
        run_sql(sf_dir, f"SELECT * FROM {RFM} ORDER BY customer_id")
        .df()
        .set_index("customer_id")[list(FEATURES)]
    )


def standardize(features_pdf: pd.DataFrame) -> np.ndarray:
    values = features_pdf[list(FEATURES)].to_numpy(float)
    has_variance = np.ptp(values, axis=0) > 0
    return np.where(has_variance, values - values.mean(axis=0), 0) / np.where(
        has_variance, values.std(axis=0), 1
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def run_lloyd_kmeans(
    points: np.ndarray, centroids: np.ndarray, tolerance: float = 0.0
) -> tuple[np.ndarray, np.ndarray, int]:
    """Run Lloyd's algorithm and return the final centroids, last cluster assignments and iteration count."""
    for iteration in range(1, 301):
        labels = squared_distances(points, centroids).argmin(axis=1)
        new_centroids = np.array(
            [
                points[labels == i].mean(axis=0) if i in labels else c
                for i, c in enumerate(centroids)
            ]
        )
        if ((new_centroids - centroids) ** 2).sum() <= tolerance:
            return new_centroids, labels, iteration
        centroids = new_centroids
    return centroids, labels, 300


def best_kmeans_cost(points: np.ndarray, k: int, n_init: int = 20) -> float:
    """Return the lowest cost across ``n_init`` k-means runs with k-means++ initialization."""
    rng, costs = np.random.default_rng(7), []
    for _ in range(n_init):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            weights = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        costs.append(
            squared_distances(points, run_lloyd_kmeans(points, centroids)[0])
            .min(axis=1)
            .sum()
        )
    return min(costs)


def evaluate_clusters(points: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the within-cluster sum of squares and the fraction of points assigned to their nearest centroid."""
    _, labels = np.unique(labels, return_inverse=True)
    sq_distances = squared_distances(
        points,
        np.array([points[labels == i].mean(axis=0) for i in range(labels.max() + 1)]),
    )
    return (
        sq_distances[np.arange(len(points)), labels].sum(),
        (sq_distances.argmin(axis=1) == labels).mean(),
    )


def compute_principal_components(points: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the top two principal components as rows, using SVD, and their total explained variance ratio."""
    _, singular_values, axes = np.linalg.svd(points, full_matrices=False)
    oriented_axes = [axis if max(axis, key=abs) > 0 else -axis for axis in axes[:2]]
    return (
        np.array(oriented_axes),
        (singular_values[:2] ** 2).sum() / (singular_values**2).sum(),
    )
