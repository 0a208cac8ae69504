"""Fitting, persistence and scoring for the segmentation model, which clusters purchasers into four personas."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_min,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    lag,
    lead,
    lit,
    raise_error,
    sequence,
    sqrt,
    struct,
    when,
)

from tillwise.errors import ModelError
from tillwise.functions.dates import truncate_to_month, calendar_months_between
from tillwise.functions.numbers import mean_point, squared_distance
from tillwise.operators.kmeans import (
    MAX_ITERATIONS,
    SEED,
    NUM_STARTS,
    TOLERANCE,
    KMeansModels,
    fit_kmeans,
    with_nearest_centroid,
)
from tillwise.operators.rfm import (
    FEATURES,
    SCALED,
    FeatureSpace,
    Projection,
    Scaling,
    Vector,
    customer_totals,
    last_sale_day,
    with_recency,
)
from tillwise.session import run_concurrently
from tillwise.sources.schemas import (
    CHART_COLUMNS,
    TABLE_SCHEMAS,
    MODEL_CENTROIDS,
    MODEL_FEATURES,
)
from tillwise.sources.scratch import create_local_table

# Persona names as stored in the customer table.
VIP = "VIP Champions"
LOYAL = "Loyal Customers"
NEW = "New Customers"
AT_RISK = "At Risk / Hibernating"
PERSONAS = (VIP, LOYAL, NEW, AT_RISK)

# Saved models are collected to the driver, so a centroid table with more rows than this is rejected as invalid.
MAX_CLUSTERS = 64


def assign_persona_names(means: Mapping[int, Sequence[float]]) -> dict[int, str]:
    """Map four clusters to personas using their mean recency, frequency and monetary value, raw or scaled.

    The highest-spending cluster is VIP and the longest-inactive is at risk. Of the other two, the higher-spending one
    is loyal and the other is new. Ties go to the higher cluster id. Raises ``ModelError`` if one cluster matches two
    personas, since that would leave some customers unlabeled.
    """
    if len(means) != len(PERSONAS):
        raise ModelError(
            f"the {len(PERSONAS)} personas need as many non-empty clusters, but there are {len(means)}"
        )
    *other_ids, vip_id = sorted(
        means, key=lambda cluster: (means[cluster][FEATURES.index("monetary")], cluster)
    )
    at_risk_id = max(
        means, key=lambda cluster: (means[cluster][FEATURES.index("recency")], cluster)
    )
    if at_risk_id == vip_id:
        raise ModelError(
            f"cluster {vip_id} spends most and has been away longest, so it fits two personas"
        )
    other_ids.remove(at_risk_id)
    return dict(zip((vip_id, *reversed(other_ids), at_risk_id), PERSONAS, strict=True))


@dataclass(frozen=True)
class Cluster:
    cluster_id: int
    persona: str
    centroid: Vector


def _to_finite_vector(values: Iterable[float | None]) -> Vector:
    vector = tuple(values)
    if not all(value is not None and math.isfinite(value) for value in vector):
        raise ModelError(f"a saved model must hold finite numbers, not {vector}")
    return vector


def read_features(features: DataFrame) -> tuple[Scaling, Projection]:
    """Read and validate the scaling and chart projection from a saved model's feature table."""
    rows = features.take(len(FEATURES) + 1)
    rows_by_feature = {row.feature: row for row in rows}
    if len(rows) != len(FEATURES) or set(rows_by_feature) != set(FEATURES):
        raise ModelError(f"a saved model must describe exactly the features {FEATURES}")
    center, spread, *axes = (
        _to_finite_vector(rows_by_feature[feature][column] for feature in FEATURES)
        for column in ("center", "spread", "loading_1", "loading_2")
    )
    if min(spread) <= 0:
        raise ModelError(f"a saved model must hold positive spreads, not {spread}")
    return Scaling(center, spread), Projection(tuple(axes))


def read_clusters(centroids: DataFrame) -> tuple[Cluster, ...]:
    """Read and validate the clusters from a saved model's centroid table, sorted by id."""
    rows = sorted(centroids.take(MAX_CLUSTERS + 1), key=lambda row: row.cluster_id)
    if not 0 < len(rows) <= MAX_CLUSTERS:
        raise ModelError(
            f"a saved model must have between 1 and {MAX_CLUSTERS} centroids"
        )
    return tuple(
        Cluster(row.cluster_id, row.persona, _to_finite_vector(row[z] for z in SCALED))
        for row in rows
    )


@dataclass(frozen=True)
class PersonaModel:
    """Feature scaling, chart projection and labeled centroids. Scoring needs no joins, shuffles or Python UDFs."""

    scaling: Scaling
    projection: Projection
    clusters: tuple[Cluster, ...]

    @classmethod
    def from_tables(cls, features: DataFrame, centroids: DataFrame) -> PersonaModel:
        """Load and validate a model from its feature and centroid tables."""
        (scaling, projection), clusters = run_concurrently(
            features.sparkSession,
            partial(read_features, features),
            partial(read_clusters, centroids),
        )
        return cls(scaling, projection, clusters)

    def to_tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Serialize the model to two tables keyed by name. Unlike a pickle, they are portable and cannot run code."""
        rows_by_table = {
            MODEL_FEATURES: zip(
                FEATURES,
                self.scaling.center,
                self.scaling.spread,
                *self.projection.axes,
                strict=True,
            ),
            MODEL_CENTROIDS: (
                (cluster.cluster_id, cluster.persona, *cluster.centroid)
                for cluster in self.clusters
            ),
        }
        return {
            name: create_local_table(spark, rows, TABLE_SCHEMAS[name]).coalesce(1)
            for name, rows in rows_by_table.items()
        }

    def persona_of(self, cluster_id: str = "cluster_id") -> Column:
        """Map a column of cluster ids to persona names."""
        entries = (
            lit(part)
            for cluster in self.clusters
            for part in (cluster.cluster_id, cluster.persona)
        )
        return create_map(*entries)[col(cluster_id)]

    def assign(self, rfm: DataFrame) -> DataFrame:
        """Add z-scores, the nearest ``cluster_id`` (the lower on a tie) and the ``squared_distance`` to its centroid.

        A row with a missing feature cannot be assigned to a cluster and fails the job.
        """
        ids_sql = ", ".join(f"{cluster.cluster_id}L" for cluster in self.clusters)
        unassigned_error = raise_error("a purchaser was left without a persona")
        cluster_id = coalesce(expr(f"get(array({ids_sql}), nearest)"), unassigned_error)
        assigned = with_nearest_centroid(
            self.scaling.apply(rfm), [cluster.centroid for cluster in self.clusters]
        )
        return assigned.withColumn("cluster_id", cluster_id).drop("nearest")

    def score(self, rfm: DataFrame) -> DataFrame:
        """Apply :meth:`assign`, then add the ``persona`` and chart coordinates."""
        return self.projection.apply(
            self.assign(rfm).withColumn("persona", self.persona_of())
        )

    def score_with_runner_up(self, rfm: DataFrame) -> DataFrame:
        """Return each purchaser's nearest and second-nearest persona, with the distances to both."""
        candidates = [
            when(
                col("cluster_id") != cluster.cluster_id,
                struct(
                    squared_distance(SCALED, cluster.centroid).alias("gap"),
                    lit(cluster.cluster_id).alias("id"),
                ),
            )
            for cluster in self.clusters
        ]
        return (
            self.score(rfm)
            .withColumn("second", array_min(array(*candidates)))
            .select(
                "customer_id",
                "cluster_id",
                "persona",
                sqrt("squared_distance").alias("distance"),
                self.persona_of("second.id").alias("next_persona"),
                sqrt("second.gap").alias("next_distance"),
            )
        )

    def recentred(self, rfm: DataFrame) -> tuple[PersonaModel, dict[int, int]]:
        """Run one Lloyd iteration and return the model with updated centroids, along with the cluster sizes.

        Empty clusters keep their centroids. Ids and personas do not change.
        """
        cluster_stats = (
            self.assign(rfm)
            .groupBy("cluster_id")
            .agg(count("*"), mean_point(SCALED))
            .collect()
        )
        means = {cluster_id: tuple(mean) for cluster_id, _, mean in cluster_stats}
        clusters = tuple(
            replace(c, centroid=means.get(c.cluster_id, c.centroid))
            for c in self.clusters
        )
        sizes = {c.cluster_id: 0 for c in clusters} | {
            cluster_id: size for cluster_id, size, _ in cluster_stats
        }
        return replace(self, clusters=clusters), sizes

    def moves_since(self, previous_model: PersonaModel) -> list[float]:
        """Return the distance each centroid has shifted since a previous version of this model."""
        pairs = zip(self.clusters, previous_model.clusters, strict=True)
        return [
            math.dist(current.centroid, previous.centroid)
            for current, previous in pairs
        ]


@dataclass(frozen=True)
class PersonaFitResult:
    """A fitted model and its goodness-of-fit metrics on the training data."""

    model: PersonaModel
    variance_explained: float
    variance_kept: float


def fit_clusters(
    rfm: DataFrame, k: int, **options
) -> tuple[FeatureSpace, KMeansModels]:
    """Scale the RFM features and fit k clusters. Raise ``ModelError`` if there are fewer than k distinct points."""
    space = FeatureSpace.fit(rfm)
    if not space.purchasers:
        raise ModelError("there are no sales to segment")
    fitted = fit_kmeans(space.scaling.apply(rfm), [k], **options)
    if not fitted.runs.filter("clusters < k").isEmpty():
        raise ModelError(
            f"{k} clusters need at least {k} purchasers with distinct recency, frequency and spend"
        )
    return space, fitted


def fit_personas(
    rfm: DataFrame, seed: int = SEED, starts: int = NUM_STARTS
) -> PersonaFitResult:
    """Fit a persona model to a materialized RFM table. Clusters are numbered by ascending spend."""
    space, fitted = fit_clusters(rfm, len(PERSONAS), seed=seed, starts=starts)
    run = fitted.runs.first()
    means = dict(enumerate(sorted(run.means, key=lambda mean: mean[::-1])))
    names = assign_persona_names(means)
    clusters = tuple(
        Cluster(index, names[index], tuple(mean)) for index, mean in means.items()
    )
    model = PersonaModel(space.scaling, space.projection, clusters)
    return PersonaFitResult(
        model,
        variance_explained=1 - run.cost / space.total_ss,
        variance_kept=space.variance_kept,
    )


def warm_start(
    model: PersonaModel, rfm: DataFrame
) -> tuple[PersonaModel, dict[int, int], int]:
    """Refit from the existing centroids to keep ids stable. Return the model, cluster sizes and iteration count."""
    iterations, squared_shift = 0, math.inf
    while squared_shift > TOLERANCE and iterations < MAX_ITERATIONS:
        previous_model, (model, sizes) = model, model.recentred(rfm)
        squared_shift = sum(shift**2 for shift in model.moves_since(previous_model))
        iterations += 1
    return model, sizes, iterations


def write_back(customers: DataFrame, scored: DataFrame) -> DataFrame:
    """Update the segment and chart coordinates of scored customers. Other rows are unchanged; none are inserted."""
    scores = scored.select(
        "customer_id",
        struct(col("persona").alias("segment"), *CHART_COLUMNS).alias("new"),
    )
    merged_cols = {
        name: expr(f"IF(new IS NULL, {name}, new.{name})")
        for name in ("segment", *CHART_COLUMNS)
    }
    return (
        customers.join(scores, "customer_id", "left")
        .withColumns(merged_cols)
        .drop("new")
    )


def persona_history(model: PersonaModel, sales: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each purchaser's persona from month-end snapshots of their sales to date.

    Sales are first aggregated by customer and month. The remaining steps run within each customer's partition on at
    most one row per calendar month, and only persona changes are emitted.
    """
    final_month = truncate_to_month(last_sale_day(sales))
    month_window = Window.partitionBy("customer_id").orderBy("month")
    cumulative_window = month_window.rowsBetween(Window.unboundedPreceding, 0)
    running_totals = customer_totals(
        sales, truncate_to_month("sale_date").alias("month")
    ).withColumns(
        {
            "frequency": F.sum("frequency").over(cumulative_window),
            "monetary": F.sum("monetary").over(cumulative_window),
            "quiet_until": coalesce(
                add_months(lead("month").over(month_window), -1), final_month
            ),
        }
    )
    snapshots = running_totals.withColumn(
        "step",
        explode(sequence(lit(0), calendar_months_between("quiet_until", "month"))),
    )
    snapshots = snapshots.withColumn(
        "valid_from", expr("last_day(add_months(month, step))")
    )
    snapshot_window = Window.partitionBy("customer_id").orderBy("valid_from")
    return (
        model.score(with_recency(snapshots, col("valid_from")))
        .withColumn("before", lag("persona").over(snapshot_window))
        .filter("NOT (persona <=> before)")
        .withColumn("valid_to", lead("valid_from").over(snapshot_window))
        .withColumn("ends", coalesce("valid_to", add_months(final_month, 1)))
        .withColumn(
            "months", calendar_months_between("ends", "valid_from").cast("long")
        )
        .select("customer_id", "valid_from", "valid_to", "persona", "months")
    )
