"""Tests for scoring with the saved model: results with no SQL equivalent, and malformed model handling."""

from __future__ import annotations

from math import nan

import numpy as np
import pytest

from tests import brute_force, samples
from tests.support import assert_rows, write_tables
from tillwise.errors import ModelError
from tillwise.operators.personas import AT_RISK, LOYAL, NEW, VIP
from tillwise.plans import scoring
from tillwise.sources.store import Store

IDENTITY_SCALING = [
    (feature, 0.0, 1.0, 1.0, 0.0) for feature in ("recency", "frequency", "monetary")
]


def load_model_and_points(spark, data_dir):
    """Return the saved model, the customers' scaled RFM features and the model's centroids."""
    model = scoring.load_model(Store(spark, data_dir))
    points = (
        brute_force.load_rfm_features(data_dir).to_numpy(float) - model.scaling.center
    ) / model.scaling.spread
    return model, points, np.array([cluster.centroid for cluster in model.clusters])


@pytest.mark.parametrize("data", ["medium", "awkward"])
def test_warm_start_matches_reference_lloyd_kmeans(spark, request, data):
    data_dir = request.getfixturevalue(data)
    model, points, centroids = load_model_and_points(spark, data_dir)
    final_centroids, labels, iterations = brute_force.run_lloyd_kmeans(
        points, centroids, tolerance=1e-4
    )
    expected = [
        (
            cluster.cluster_id,
            *final_centroids[index].tolist(),
            int((labels == index).sum()),
            iterations,
        )
        for index, cluster in enumerate(model.clusters)
    ]
    assert_rows(scoring.kmeans_warm_start(spark, data_dir), expected)


def test_warm_start_preserves_centroids_of_empty_clusters(spark, empty):
    expected = [
        (cluster_id, *centroid, 0, 1)
        for cluster_id, _, *centroid in samples.MODEL_TABLES["model_centroids"]
    ]
    assert_rows(scoring.kmeans_warm_start(spark, empty), expected)


@pytest.mark.parametrize("data", ["small", "awkward"])
def test_silhouette_matches_pairwise_definition(spark, request, data):
    data_dir = request.getfixturevalue(data)
    model, points, centroids = load_model_and_points(spark, data_dir)
    labels = brute_force.squared_distances(points, centroids).argmin(axis=1)
    distances = brute_force.squared_distances(points, points)

    def compute_silhouette(index: int) -> float:
        same_cluster = labels == labels[index]
        if same_cluster.sum() == 1:
            return 0.0
        intra_distance = distances[index, same_cluster].sum() / (same_cluster.sum() - 1)
        inter_distance = min(
            distances[index, labels == other].mean()
            for other in set(labels) - {labels[index]}
        )
        return (inter_distance - intra_distance) / max(intra_distance, inter_distance)

    members = {
        model.clusters[label]: np.flatnonzero(labels == label) for label in set(labels)
    }
    expected = [
        (
            cluster.cluster_id,
            cluster.persona,
            len(indices),
            float(np.mean([compute_silhouette(i) for i in indices])),
        )
        for cluster, indices in members.items()
    ]
    assert_rows(scoring.cluster_silhouette(spark, data_dir), expected)


def test_centroid_distance_ties_resolve_to_lowest_cluster_id(spark, tmp_path):
    centroids = [
        (9, VIP, 1, 1, 4),
        (4, NEW, 1, 1, 6),
        (6, LOYAL, 1, 2, 5),
        (1, AT_RISK, 9, 1, 5),
    ]
    sales = samples.make_sales_from_profiles([(1, 1, 5)])
    data_dir = write_tables(
        tmp_path,
        fact_sales=sales,
        model_features=IDENTITY_SCALING,
        model_centroids=centroids,
    )
    assert_rows(
        scoring.assign_clusters(spark, data_dir), [(0, 4, NEW, 1.0, LOYAL, 1.0)]
    )
    assert_rows(scoring.cluster_silhouette(spark, data_dir), [(4, NEW, 1, 0.0)])
    assert_rows(
        scoring.cluster_variance_explained(spark, data_dir), [(1, 0.0, 0.0, 1.0, None)]
    )


@pytest.mark.parametrize("monetary", [None, nan])
def test_scoring_fails_when_no_persona_can_be_assigned(spark, awkward, monetary):
    schema = "customer_id long, recency long, frequency long, monetary double"
    features_df = spark.createDataFrame([(1, 1, 1, monetary)], schema)
    with pytest.raises(Exception, match="without a persona"):
        scoring.load_model(Store(spark, awkward)).score_with_runner_up(
            features_df
        ).collect()


@pytest.mark.parametrize(
    "broken",
    [
        {"model_features": IDENTITY_SCALING[:2]},
        {"model_features": [*IDENTITY_SCALING, IDENTITY_SCALING[0]]},
        {"model_features": [*IDENTITY_SCALING[:2], ("monetary", 0.0, 0.0, 1.0, 0.0)]},
        {"model_centroids": []},
        {"model_centroids": [(1, VIP, nan, 0.0, 0.0)]},
        {"model_centroids": [(n, VIP, 0.0, 0.0, 0.0) for n in range(100)]},
    ],
)
def test_malformed_model_is_rejected(spark, tmp_path, broken):
    with pytest.raises(ModelError, match="saved model"):
        scoring.load_model(
            Store(spark, write_tables(tmp_path, **(samples.MODEL_TABLES | broken)))
        )


def test_write_back_and_history_are_idempotent(spark, awkward, tmp_path):
    for job in (scoring.segment_write_back, scoring.segment_history):
        first_run_rows = job(spark, awkward, str(tmp_path)).collect()
        assert_rows(job(spark, awkward, str(tmp_path)), first_run_rows)
