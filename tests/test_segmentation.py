"""Test fitted models against NumPy reference implementations, synthetic clusters and degenerate inputs."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from itertools import permutations

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler

from tests import brute_force, samples
from tests.support import assert_rows, run_sql, write_tables
from tillwise.errors import MissingTableError, ModelError
from tillwise.operators import kmeans, personas, rfm
from tillwise.operators.kmeans import fit_kmeans
from tillwise.operators.personas import AT_RISK, LOYAL, NEW, PERSONAS, VIP
from tillwise.plans import scoring, segmentation
from tillwise.sources.files import Location
from tillwise.sources.store import Store, read_table, read_tables


def to_pandas_by_customer(df):
    return df.toPandas().set_index("customer_id").sort_index()


def load_scaled_points(data_dir: str) -> np.ndarray:
    return brute_force.standardize(brute_force.load_rfm_features(data_dir))


@pytest.fixture
def planted(tmp_path) -> str:
    customers = [
        (n, f"Customer {n}", f"c{n}@example.com", "Stale", date(2024, 1, 1), 9.0, None)
        for n in range(1, 402)
    ]
    sales = samples.make_sales_from_profiles(samples.make_clustered_profiles())
    return write_tables(tmp_path / "planted", fact_sales=sales, dim_customers=customers)


@pytest.mark.parametrize("order", list(permutations(range(4))))
def test_personas_do_not_depend_on_cluster_ids(order):
    means = [(4, 212, 71760), (21, 14, 4813), (78, 13, 4260), (175, 11, 3550)]
    assert personas.assign_persona_names(dict(zip(order, means, strict=True))) == dict(
        zip(order, PERSONAS, strict=True)
    )


@pytest.mark.parametrize(
    ("recency", "monetary", "expected"),
    [
        ((5, 200, 20, 30), (900, 800, 100, 300), (VIP, AT_RISK, NEW, LOYAL)),
        ((5, 20, 30, 200), (900, 300, 300, 100), (VIP, NEW, LOYAL, AT_RISK)),
        ((5, 5, 200, 200), (900, 900, 1, 1), (LOYAL, VIP, NEW, AT_RISK)),
    ],
)
def test_persona_assignment_and_tie_breaking(recency, monetary, expected):
    means = {cluster: (recency[cluster], 1, monetary[cluster]) for cluster in range(4)}
    assert personas.assign_persona_names(means) == dict(enumerate(expected))


def test_persona_collision_raises():
    with pytest.raises(ModelError, match="two personas"):
        personas.assign_persona_names(
            {0: (200, 1, 900), 1: (5, 1, 300), 2: (20, 1, 200), 3: (30, 1, 100)}
        )


@pytest.mark.parametrize("data", ["small", "medium", "awkward"])
def test_kmeans_converges_near_optimum(spark, request, data):
    data_dir = request.getfixturevalue(data)
    actual = to_pandas_by_customer(segmentation.kmeans_fit(spark, data_dir))
    expected = brute_force.load_rfm_features(data_dir)
    np.testing.assert_allclose(actual[expected.columns], expected, atol=1e-8)
    points = brute_force.standardize(actual)
    cost, stable_fraction = brute_force.evaluate_clusters(
        points, actual.cluster_id.to_numpy()
    )
    assert stable_fraction >= 0.99
    assert cost <= 1.02 * brute_force.best_kmeans_cost(points, 4)
    np.testing.assert_allclose(actual.variance_explained, 1 - cost / (points**2).sum())
    assert list(actual.groupby("cluster_id").monetary.mean().sort_values().index) == [
        0,
        1,
        2,
        3,
    ]


def test_kmeans_is_at_least_as_good_as_mllib(spark, medium):
    rfm_df = rfm.materialize_rfm(read_table(spark, medium, "fact_sales"))
    feature_space, model = personas.fit_clusters(rfm_df, 4)
    vectors_df = VectorAssembler(
        inputCols=list(rfm.SCALED), outputCol="features"
    ).transform(feature_space.scaling.apply(rfm_df))
    assert (
        model.runs.first().cost
        <= 1.001
        * KMeans(k=4, seed=42, maxIter=300).fit(vectors_df).summary.trainingCost
    )


def test_all_restarts_converge_on_full_data_and_lowest_cost_is_selected(spark, medium):
    rfm_df = rfm.materialize_rfm(read_table(spark, medium, "fact_sales"))
    points = load_scaled_points(medium)
    all_runs, (best_run,) = (
        personas.fit_clusters(rfm_df, 7, keep=num_runs)[1].runs.collect()
        for num_runs in (10, 1)
    )
    assert sorted(run.start for run in all_runs) == list(range(10))
    for run in all_runs:
        labels = brute_force.squared_distances(points, np.array(run.centroids)).argmin(
            axis=1
        )
        cost, stable_fraction = brute_force.evaluate_clusters(points, labels)
        assert (
            run.sizes == list(np.bincount(labels))
            and run.cost == pytest.approx(cost)
            and stable_fraction >= 0.98
        )
    assert best_run.cost == pytest.approx(min(run.cost for run in all_runs))


def test_over_relaxation_lowers_cost_monotonically_in_fewer_iterations(medium):
    points = load_scaled_points(medium)
    iterations = 0
    lloyd_iterations = 0
    for seed in range(10):
        initial_centroids = points[
            np.random.default_rng(seed).choice(len(points), 4, replace=False)
        ]
        run = kmeans.KMeansRun(None, 4, seed, initial_centroids.tolist())
        costs = []
        for _ in range(kmeans.MAX_ITERATIONS):
            sq_distances = brute_force.squared_distances(
                points, np.array(run.centroids)
            )
            costs.append(sq_distances.min(axis=1).sum())
            run = replace(
                run,
                means=[
                    points[sq_distances.argmin(axis=1) == n].mean(axis=0).tolist()
                    for n in range(4)
                ],
            )
            if run.at_rest:
                break
            run = run.advanced()
        assert run.at_rest and costs == sorted(costs, reverse=True)
        iterations += len(costs)
        lloyd_iterations += brute_force.run_lloyd_kmeans(
            points, initial_centroids, kmeans.TOLERANCE
        )[2]
    assert iterations < 0.8 * lloyd_iterations


def test_kmeans_does_not_depend_on_partitioning(spark, medium):
    rfm_df = rfm.materialize_rfm(read_table(spark, medium, "fact_sales"))
    single_partition_df, multi_partition_df = (
        personas.fit_clusters(rfm_df.repartition(num_partitions), 4)[1]
        .assign()
        .select("customer_id", "cluster_id")
        for num_partitions in (1, 7)
    )
    assert_rows(single_partition_df, multi_partition_df.collect())


def test_nearly_identical_points_get_separate_clusters(spark, tmp_path):
    profiles = [(1, 1, 10.00), (1, 1, 10.01), (1, 1, 10.05)] * 5 + [(1, 1, 5e8)]
    actual = to_pandas_by_customer(
        segmentation.kmeans_fit(
            spark,
            write_tables(
                tmp_path, fact_sales=samples.make_sales_from_profiles(profiles)
            ),
        )
    )
    assert list(actual.cluster_id) == [0, 1, 2] * 5 + [3]


@pytest.mark.parametrize(
    "job", [segmentation.kmeans_fit, segmentation.model_save_and_reload]
)
def test_fewer_than_four_distinct_points_raises(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path,
        fact_sales=samples.make_sales_from_profiles(
            [(1, 1, 0.1), (9, 2, 0.7), (50, 3, 0.3)] * 7
        ),
    )
    with pytest.raises(ModelError, match="distinct"):
        job(spark, data_dir)


def test_segmentation_raises_on_missing_or_empty_sales(spark, empty, tmp_path):
    with pytest.raises(MissingTableError):
        segmentation.customer_segmentation_run(spark, str(tmp_path / "nowhere"))
    with pytest.raises(ModelError, match="no sales"):
        segmentation.customer_segmentation_run(spark, empty)


def test_segmentation_recovers_synthetic_personas_and_records_metrics(
    spark, planted, tmp_path
):
    target = str(tmp_path / "store")
    actual = to_pandas_by_customer(
        segmentation.customer_segmentation_run(spark, planted, target)
    )
    assert actual.segment.to_dict() == {n: PERSONAS[n % 4] for n in range(1, 400)} | {
        400: "Stale",
        401: "Stale",
    }
    assert actual.pca_1[401] == 9.0 and np.isnan(actual.pca_2[401])

    report = Store(spark, target).marks[segmentation.SEGMENTATION]
    assert {row["persona"]: row["customers"] for row in report} == dict.fromkeys(
        PERSONAS, 100
    )
    assert report[0]["variance_explained"] > 0.99 and report[0]["variance_kept"] > 0.99
    assert {
        row.segment for row in read_table(spark, planted, "dim_customers").collect()
    } == {"Stale"}
    assert_rows(
        scoring.segment_write_back(spark, target),
        read_table(spark, target, "dim_customers").collect(),
    )


@pytest.mark.parametrize("data", ["small", "medium"])
def test_segmentation_labels_exactly_the_known_purchasers(spark, request, data):
    data_dir = request.getfixturevalue(data)
    actual = to_pandas_by_customer(
        segmentation.customer_segmentation_run(spark, data_dir)
    )
    features = brute_force.load_rfm_features(data_dir)
    original = to_pandas_by_customer(read_table(spark, data_dir, "dim_customers"))
    is_purchaser = actual.index.isin(features.index)
    assert actual[~is_purchaser].equals(original[~is_purchaser])
    assert actual.drop(columns=["segment", "pca_1", "pca_2"]).equals(
        original.drop(columns=["segment", "pca_1", "pca_2"])
    )

    points = brute_force.standardize(features)
    matched_points = points[features.index.isin(actual.index)]
    components, _ = brute_force.compute_principal_components(points)
    np.testing.assert_allclose(
        actual[is_purchaser][["pca_1", "pca_2"]],
        matched_points @ components.T,
        atol=1e-9,
    )
    means = features.join(actual.segment).groupby("segment").mean()
    assert set(means.index) == set(PERSONAS)
    assert (means.monetary.idxmax(), means.recency.idxmax()) == (VIP, AT_RISK)
    assert means.monetary[LOYAL] > means.monetary[NEW]


def test_fitted_profiles_match_synthetic_clusters(spark, planted):
    features = brute_force.load_rfm_features(planted)
    points = brute_force.standardize(features)
    labels = features.index.to_numpy() % 4
    explained_variance = (
        1 - brute_force.evaluate_clusters(points, labels)[0] / (points**2).sum()
    )
    _, retained_variance = brute_force.compute_principal_components(points)
    means = features.groupby(labels).mean()
    expected = [
        (persona, 100, *means.loc[label], explained_variance, retained_variance)
        for label, persona in enumerate(PERSONAS)
    ]
    assert_rows(segmentation.fitted_persona_profiles(spark, planted), expected)


def test_persona_collision_writes_nothing(spark, tmp_path):
    profiles = [(300, 9, 9000), (1, 5, 300), (40, 3, 200), (90, 1, 100)]
    customers = [
        (0, "Only One", "one@example.com", "Stale", date(2024, 1, 1), None, None)
    ]
    data_dir = write_tables(
        tmp_path,
        fact_sales=samples.make_sales_from_profiles(profiles),
        dim_customers=customers,
    )
    with pytest.raises(ModelError, match="two personas"):
        segmentation.customer_segmentation_run(spark, data_dir, data_dir)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "dim_customers.parquet",
        "fact_sales.parquet",
    ]


def test_rerun_into_same_target_reflects_new_source(spark, small, planted, tmp_path):
    segmentation.customer_segmentation_run(spark, small, str(tmp_path / "store"))
    actual = to_pandas_by_customer(
        segmentation.customer_segmentation_run(spark, planted, str(tmp_path / "store"))
    )
    assert list(actual.segment.loc[:399]) == [PERSONAS[n % 4] for n in range(1, 400)]


def test_interrupted_segmentation_leaves_table_unchanged_and_can_be_rerun(
    spark, planted, stop_at
):
    with stop_at(Location, "create_text"):
        segmentation.customer_segmentation_run(spark, planted, planted)
    store = Store(spark, planted)
    assert {row.segment for row in store.read("dim_customers").collect()} == {"Stale"}
    assert not store.has("model_centroids")
    first_result = segmentation.customer_segmentation_run(
        spark, planted, planted
    ).collect()
    assert_rows(
        segmentation.customer_segmentation_run(spark, planted, planted), first_result
    )


@pytest.mark.parametrize("data", ["medium", "awkward"])
def test_reloaded_model_matches_fitted_model(spark, request, data):
    data_dir = request.getfixturevalue(data)
    model = (
        segmentation.model_save_and_reload(spark, data_dir)
        .toPandas()
        .set_index("feature")
        .loc[list(rfm.FEATURES)]
    )
    features = brute_force.load_rfm_features(data_dir)
    points = brute_force.standardize(features)
    np.testing.assert_allclose(model.center, features.mean())
    np.testing.assert_allclose(model.spread, features.std(ddof=0))
    np.testing.assert_allclose(
        model[["loading_1", "loading_2"]].T,
        brute_force.compute_principal_components(points)[0],
        atol=1e-9,
    )
    centroids = model[["vip", "loyal", "newcomer", "at_risk"]].T
    assert brute_force.squared_distances(points, centroids.to_numpy()).min(
        axis=1
    ).sum() <= 1.02 * brute_force.best_kmeans_cost(points, 4)
    assert (centroids.monetary.idxmax(), centroids.recency.idxmax()) == (
        "vip",
        "at_risk",
    )
    assert centroids.monetary["loyal"] >= centroids.monetary["newcomer"]


@pytest.mark.parametrize("data", ["medium", "awkward"])
def test_pca_projection_matches_svd(spark, request, data):
    data_dir = request.getfixturevalue(data)
    actual = to_pandas_by_customer(segmentation.pca_projection(spark, data_dir))
    points = load_scaled_points(data_dir)
    components, retained_variance = brute_force.compute_principal_components(points)
    np.testing.assert_allclose(
        actual[["pca_1", "pca_2"]], points @ components.T, atol=1e-9
    )
    np.testing.assert_allclose(actual.variance_kept, retained_variance)


def test_pca_projects_identical_customers_to_origin(spark, tmp_path, empty):
    data_dir = write_tables(
        tmp_path, fact_sales=samples.make_sales_from_profiles([(1, 2, 0.1)] * 3)
    )
    assert_rows(
        segmentation.pca_projection(spark, data_dir),
        [(n, 0.0, 0.0, None) for n in range(3)],
    )
    assert segmentation.pca_projection(spark, empty).isEmpty()


@pytest.mark.parametrize("data", ["medium", "awkward"])
def test_sweep_is_near_optimal_for_every_k(spark, request, data):
    data_dir = request.getfixturevalue(data)
    actual = segmentation.kmeans_k_sweep(spark, data_dir).toPandas()
    points = load_scaled_points(data_dir)
    assert sorted(set(actual.k)) == list(range(2, 9))
    for k, clusters in actual.groupby("k"):
        assert (
            list(clusters.cluster_id) == list(range(k))
            and clusters.z_monetary.is_monotonic_increasing
        )
        sq_distances = brute_force.squared_distances(
            points, clusters[list(rfm.SCALED)].to_numpy()
        )
        assert list(clusters.customers) == list(
            np.bincount(sq_distances.argmin(axis=1))
        )
        assert sq_distances.min(axis=1).sum() <= 1.1 * brute_force.best_kmeans_cost(
            points, k
        )
        np.testing.assert_allclose(
            clusters.variance_explained,
            1 - sq_distances.min(axis=1).sum() / (points**2).sum(),
        )


def test_sweep_skips_k_above_distinct_point_count(spark, tmp_path, empty):
    data_dir = write_tables(
        tmp_path,
        fact_sales=samples.make_sales_from_profiles(
            [(1, 1, 0.1), (9, 2, 0.7), (50, 3, 0.3)] * 3
        ),
    )
    assert sorted(
        row.k for row in segmentation.kmeans_k_sweep(spark, data_dir).collect()
    ) == [2, 2, 3, 3, 3]
    assert segmentation.kmeans_k_sweep(spark, empty).isEmpty()


@pytest.mark.parametrize("data", ["medium", "awkward", "empty"])
def test_clustering_converges_per_category(spark, request, data):
    data_dir = request.getfixturevalue(data)
    result_df = segmentation.category_segmentation(spark, data_dir)
    expected_sql = """
        SELECT category, customer_id, (SELECT max(sale_date) FROM fact_sales) - max(sale_date) + 1, count(*),
               round(sum(total_price::DECIMAL(28, 10)), 2)::DOUBLE
        FROM fact_sales JOIN dim_products USING (product_id) GROUP BY category, customer_id"""
    assert_rows(
        result_df.drop("cluster_id"), run_sql(data_dir, expected_sql).fetchall()
    )
    for _, buyers in result_df.toPandas().groupby("category"):
        k = min(4, len(buyers.drop_duplicates(list(rfm.FEATURES))))
        assert sorted(set(buyers.cluster_id)) == list(range(k))
        assert (
            buyers.groupby("cluster_id")
            .monetary.mean()
            .round(8)
            .is_monotonic_increasing
        )
        points = brute_force.standardize(buyers)
        cost, stable_fraction = brute_force.evaluate_clusters(
            points, buyers.cluster_id.to_numpy()
        )
        assert (
            stable_fraction >= 0.98
            and cost <= 1.15 * brute_force.best_kmeans_cost(points, k) + 1e-9
        )


def test_tiny_categories_get_one_cluster_per_distinct_point(spark, tmp_path):
    sales = samples.make_sales_from_profiles([(1, 1, 5)] * 3, product=1)
    sales += samples.make_sales_from_profiles(
        [(4, 1, 9), (2, 1, 3)] * 2, product=2, first_customer=3
    )
    products = [(1, "Soap", "Bath", 5.0), (2, "Tent", "Camping", 3.0)]
    data_dir = write_tables(tmp_path, fact_sales=sales, dim_products=products)
    assert list(
        to_pandas_by_customer(
            segmentation.category_segmentation(spark, data_dir)
        ).cluster_id
    ) == [0, 0, 0, 1, 0, 1, 0]


def test_grouped_kmeans_does_not_depend_on_batch_size(spark, small):
    category_rfm_df = rfm.materialize_category_rfm(
        *read_tables(spark, small, "fact_sales", "dim_products")
    )
    scaled_df = rfm.standardize_by_group(category_rfm_df, "category")
    multi_batch_df, single_batch_df = (
        fit_kmeans(scaled_df, [4], group="category", runs_at_once=batch_size)
        .assign()
        .drop("cost", "squared_distance")
        for batch_size in (80, 1000)
    )
    assert_rows(multi_batch_df, single_batch_df.collect())


def test_well_separated_personas_are_stable(spark, planted):
    actual = to_pandas_by_customer(segmentation.persona_stability(spark, planted))
    assert list(actual.persona) == [PERSONAS[n % 4] for n in range(400)]
    assert (
        (actual.stability == 1).all()
        and actual.other_persona.isna().all()
        and (actual.refits == 10).all()
    )


@pytest.mark.parametrize("data", ["medium", "awkward"])
def test_stability_measures_agreement_across_restarts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    actual = to_pandas_by_customer(segmentation.persona_stability(spark, data_dir))
    points = load_scaled_points(data_dir)
    _, model = personas.fit_clusters(
        rfm.materialize_rfm(read_table(spark, data_dir, "fact_sales")), 4, keep=10
    )
    labels_by_run = []
    for run in sorted(model.runs.collect(), key=lambda run: run.cost):
        persona_by_cluster = personas.assign_persona_names(dict(enumerate(run.means)))
        labels_by_run.append(
            [
                persona_by_cluster[cluster]
                for cluster in brute_force.squared_distances(
                    points, np.array(run.centroids)
                ).argmin(axis=1)
            ]
        )
    for row, labels in zip(
        actual.itertuples(), zip(*labels_by_run, strict=True), strict=True
    ):
        other_personas = [
            name for name in PERSONAS if name in labels and name != labels[0]
        ]
        assert (row.persona, row.agreeing, row.stability) == (
            labels[0],
            labels.count(labels[0]),
            labels.count(labels[0]) / 10,
        )
        assert row.other_persona == max(other_personas, key=labels.count, default=None)
