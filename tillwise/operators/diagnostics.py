"""Diagnostics for segmentation model quality and drift, used to decide when to refit."""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    desc,
    expr,
    get,
    inline,
    least,
    lit,
    stddev_pop,
    struct,
    when,
)

from tillwise.errors import ModelError
from tillwise.functions.money import total
from tillwise.functions.numbers import mean_point, squared_distance, sum_of_squares
from tillwise.operators.kmeans import SEED, NUM_STARTS, fit_kmeans
from tillwise.operators.personas import (
    PERSONAS,
    PersonaFitResult,
    PersonaModel,
    fit_clusters,
    assign_persona_names,
)
from tillwise.operators.rfm import FEATURES, SCALED, FeatureSpace, Scaling
from tillwise.sources.scratch import create_local_table

MEAN_COLUMNS = tuple(f"mean_{feature}" for feature in FEATURES)


def profile_groups(rfm: DataFrame, *group_cols: str) -> DataFrame:
    """Return the purchaser count and mean unscaled features for each group."""
    means = [
        avg(feature).alias(name)
        for feature, name in zip(FEATURES, MEAN_COLUMNS, strict=True)
    ]
    return rfm.groupBy(*group_cols).agg(count("*").alias("customers"), *means)


def segment_summary(rfm: DataFrame, customers: DataFrame) -> DataFrame:
    """Profile the purchasers in the customer table by stored segment, largest segment first."""
    return profile_groups(rfm.join(customers, "customer_id"), "segment").orderBy(
        desc("customers"), "segment"
    )


def fit_report(fit: PersonaFitResult, rfm: DataFrame) -> DataFrame:
    """Profile each fitted persona, with the variance explained by the clusters and retained by the projection."""
    variance_ratios = {
        "variance_explained": lit(fit.variance_explained),
        "variance_kept": lit(fit.variance_kept),
    }
    return profile_groups(fit.model.score(rfm), "persona").withColumns(variance_ratios)


def segment_migration(scored: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the count and revenue of known purchasers that would move from each stored segment to each persona."""
    transitions = (
        scored.select("customer_id", "persona", "monetary")
        .join(customers, "customer_id")
        .groupBy(
            col("segment").alias("old_segment"), col("persona").alias("new_segment")
        )
        .agg(count("*").alias("customers"), total("monetary").alias("revenue"))
    )
    return transitions.withColumn(
        "share",
        col("customers") / F.sum("customers").over(Window.partitionBy("old_segment")),
    )


def rename_clusters(model: PersonaModel, rfm: DataFrame) -> DataFrame:
    """Return each cluster's current profile, its ``saved_persona``, and the ``persona`` derived from that profile."""
    profiles = profile_groups(model.assign(rfm), "cluster_id").withColumn(
        "saved_persona", model.persona_of()
    )
    clusters = profiles.collect()
    names = assign_persona_names(
        {
            cluster.cluster_id: [cluster[mean] for mean in MEAN_COLUMNS]
            for cluster in clusters
        }
    )
    rows = [(*cluster, names[cluster.cluster_id]) for cluster in sorted(clusters)]
    return create_local_table(
        rfm.sparkSession, rows, dict(profiles.dtypes) | {"persona": "string"}
    )


def variance_explained(assigned: DataFrame) -> DataFrame:
    """Return one row with the total and within-cluster sums of squares, inertia and explained variance ratio."""
    rollup = assigned.rollup("cluster_id").agg(
        expr("grouping(cluster_id) = 1 AS overall"),
        count("*").alias("members"),
        sum_of_squares(SCALED).alias("squares"),
        F.sum("squared_distance").alias("to_centroids"),
    )
    sums = rollup.selectExpr(
        "coalesce(sum(members) FILTER (WHERE overall), 0) AS customers",
        "coalesce(sum(squares) FILTER (WHERE overall), 0) AS total_ss",
        "coalesce(sum(squares) FILTER (WHERE NOT overall), 0) AS within_ss",
        "coalesce(sum(to_centroids) FILTER (WHERE overall), 0) AS inertia",
    )
    # within_ss is mathematically the smallest of the three; clamp it to guard against floating-point error.
    sums = sums.withColumn("within_ss", least("within_ss", "total_ss", "inertia"))
    return sums.withColumn(
        "variance_explained", expr("1 - try_divide(within_ss, total_ss)")
    )


def silhouette(model: PersonaModel, rfm: DataFrame) -> DataFrame:
    """Compute the exact mean silhouette of each non-empty cluster in two passes, using squared Euclidean distance.

    A point's mean squared distance to a cluster's members is its squared distance to their mean plus their variance,
    so no pairwise distances are needed.
    """
    assigned = model.assign(rfm)
    clusters = (
        assigned.groupBy("cluster_id")
        .agg(count("*"), mean_point(SCALED), sum_of_squares(SCALED))
        .collect()
    )
    intra_distances = [lit(None).cast("double")]
    inter_distances = [lit(None).cast("double")]
    for cluster_id, size, mean, within_ss in clusters:
        mean_distance = squared_distance(SCALED, mean) + within_ss / size
        if size > 1:
            # If all members are identical, their distance is 0 even when the computed mean has rounding error.
            intra_distance = (
                mean_distance * size / (size - 1) if within_ss else lit(0.0)
            )
            intra_distances.append(
                when(col("cluster_id") == cluster_id, intra_distance)
            )
        inter_distances.append(when(col("cluster_id") != cluster_id, mean_distance))
    return (
        assigned.withColumns(
            {"a": coalesce(*intra_distances), "b": array_min(array(*inter_distances))}
        )
        .groupBy("cluster_id")
        .agg(
            count("*").alias("customers"),
            expr("avg(coalesce(try_divide(b - a, greatest(a, b)), 0)) AS score"),
        )
        .select(
            "cluster_id",
            model.persona_of().alias("persona"),
            "customers",
            col("score").alias("mean_silhouette"),
        )
    )


def feature_drift(
    rfm: DataFrame, scaling: Scaling, z_threshold: float = 3.0
) -> DataFrame:
    """Compare each feature's current mean and standard deviation with a saved scaling, and count outliers."""
    feature_stats = [
        struct(
            lit(name).alias("feature"),
            avg(name).alias("current_mean"),
            stddev_pop(name).alias("current_spread"),
            ((avg(name) - center) / spread).alias("mean_shift"),
            (stddev_pop(name) / spread).alias("spread_ratio"),
            count_if(F.abs(col(name) - center) > z_threshold * spread).alias(
                "outliers"
            ),
        )
        for name, center, spread in zip(
            FEATURES, scaling.center, scaling.spread, strict=True
        )
    ]
    return rfm.agg(array(*feature_stats).alias("features")).select(inline("features"))


def cluster_count_sweep(
    rfm: DataFrame, k_values: Sequence[int], seed: int = SEED
) -> DataFrame:
    """Return centroids, sizes and explained variance for each k, skipping any k with too few distinct points."""
    space = FeatureSpace.fit(rfm)
    runs = fit_kmeans(space.scaling.apply(rfm), k_values, seed=seed).runs.filter(
        "clusters = k"
    )
    rows = []
    for run in runs.collect():
        clusters = zip(run.sizes, run.centroids, run.means, strict=True)
        inertia = run.cost + sum(
            size * math.dist(centroid, mean) ** 2 for size, centroid, mean in clusters
        )
        by_spend = sorted(
            zip(run.centroids, run.sizes, strict=True),
            key=lambda cluster: cluster[0][::-1],
        )
        explained = 1 - inertia / space.total_ss if space.total_ss else None
        rows += [
            (run.k, index, *centroid, size, explained)
            for index, (centroid, size) in enumerate(by_spend)
        ]
    schema = {"k": "int", "cluster_id": "int", **dict.fromkeys(SCALED, "double")}
    schema |= {"customers": "bigint", "variance_explained": "double"}
    return create_local_table(rfm.sparkSession, sorted(rows), schema)


def persona_stability(
    rfm: DataFrame, num_refits: int = NUM_STARTS, seed: int = SEED
) -> DataFrame:
    """Measure how often each purchaser gets the same persona across fits with different random initializations.

    ``persona`` comes from the lowest-cost fit and ``stability`` is the fraction of fits that agree with it.
    ``other_persona`` is the most frequent alternative. Fits whose clusters cannot be mapped to personas are excluded
    from the ``refits`` column. All fits share the same passes over the data.
    """
    _, fitted = fit_clusters(
        rfm, len(PERSONAS), starts=num_refits, keep=num_refits, seed=seed
    )
    labels_by_start = {}
    for run in sorted(fitted.runs.collect(), key=lambda run: (run.cost, run.start)):
        with suppress(ModelError):
            names = assign_persona_names(dict(enumerate(run.means)))
            labels_by_start[run.start] = [
                PERSONAS.index(names[index]) for index in sorted(names)
            ]
    if not labels_by_start:
        raise ModelError(
            "none of the fits gave clusters that the four personas can name"
        )
    label_map = create_map(
        *(lit(part) for entry in labels_by_start.items() for part in entry)
    )
    labels = range(len(PERSONAS))
    alternatives_sql = ", ".join(
        f"IF(own <> {i} AND tally[{i}] > 0, array(-tally[{i}], {i}), NULL)"
        for i in labels
    )
    return (
        fitted.assign()
        .withColumn("vote", get(label_map[col("start")], "nearest"))
        .groupBy("customer_id")
        .agg(
            expr(
                f"max(vote) FILTER (WHERE start = {next(iter(labels_by_start))}) AS own"
            ),
            array(*(expr(f"INT(count_if(vote = {label}))") for label in labels)).alias(
                "tally"
            ),
            lit(list(PERSONAS)).alias("personas"),
        )
        .selectExpr(
            "customer_id",
            "get(personas, own) AS persona",
            f"{len(labels_by_start)} AS refits",
            "tally[own] AS agreeing",
            f"tally[own] / {len(labels_by_start)} AS stability",
            f"get(personas, get(least({alternatives_sql}), 1)) AS other_persona",
        )
    )
