"""Batched K-Means on scaled RFM features, sharing passes across random starts, cluster counts and groups.

MLlib fits one start of one model at a time, and each takes dozens of passes over the data. Here ten starts, or a model
for each of a thousand categories, share their passes. Every pass is an aggregation over all points:

1. Greedy k-means++ (Arthur and Vassilvitskii, 2007) adds one centroid to every run per pass.
2. Lloyd's algorithm with over-relaxation updates all runs until they converge.
3. The run with the lowest cost over all points is kept.

Only centroids and their aggregates are exchanged with the driver between passes.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    collect_list,
    count,
    expr,
    get,
    inline,
    struct,
)

from tillwise.functions.numbers import Coordinates, mean_point, squared_distance
from tillwise.operators.ranking import add_row_numbers
from tillwise.operators.relational import attach, union_by_name
from tillwise.operators.rfm import SCALED
from tillwise.sources.scratch import materialize, create_local_table

# Default random seed, number of random starts per model, and iteration limit per run.
SEED = 42
NUM_STARTS = 10
MAX_ITERATIONS = 300

# Number of candidates sampled per centroid during initialization. The one that reduces the cost most is chosen.
NUM_INIT_TRIALS = 3

# A run has converged when the sum of squared centroid shifts in one iteration is at most this value.
TOLERANCE = 1e-4

# Step multiplier for a centroid that moves in the same direction in two consecutive iterations. With a factor below 2
# the centroid still ends up closer to its cluster mean, so the cost decreases in every pass.
OVERRELAXATION_FACTOR = 1.8

# Maximum number of runs (a few hundred bytes each) fitted together. Remaining groups are fitted in later batches.
MAX_RUNS_PER_BATCH = 20_000

POINTS_TYPE = "array<array<double>>"


def with_nearest_centroid(
    scaled: DataFrame, centroids: Sequence[Coordinates]
) -> DataFrame:
    """Add ``nearest``, the index of the closest centroid (the first on a tie), and the ``squared_distance`` to it."""
    distances = {
        f"_to_{index}": squared_distance(SCALED, centroid)
        for index, centroid in enumerate(centroids)
    }
    when_clauses = " ".join(
        f"WHEN {name} THEN {index}" for index, name in enumerate(distances)
    )
    return (
        scaled.withColumns(distances)
        .withColumn(
            "squared_distance",
            expr(f"least({', '.join(distances)}, DOUBLE('Infinity'))"),
        )
        .withColumn("nearest", expr(f"CASE squared_distance {when_clauses} END"))
        .drop(*distances)
    )


@dataclass(frozen=True)
class KMeansRun:
    """State of one random start of one model: the last assigned ``centroids`` and the resulting cluster statistics.

    ``cost`` is the sum of squared distances to the cluster ``means``. ``pulls`` holds the displacement vectors from
    the centroids to the means in the previous iteration.
    """

    group: Any
    k: int
    start: int
    centroids: Sequence[Sequence[float]] = ()
    sizes: Sequence[int] = ()
    means: Sequence[Sequence[float]] = ()
    cost: float = math.inf
    pulls: Sequence[Sequence[float]] = ()

    @property
    def at_rest(self) -> bool:
        return (
            sum(
                math.dist(*pair) ** 2
                for pair in zip(self.centroids, self.means, strict=True)
            )
            <= TOLERANCE
        )

    def advanced(self) -> KMeansRun:
        """Return a copy with each centroid moved to its cluster mean, over-relaxing if its direction persists."""
        shifts = np.subtract(self.means, self.centroids)
        same_direction = (shifts * (self.pulls or 0)).sum(axis=1, keepdims=True) > 0
        centroids = self.means + (OVERRELAXATION_FACTOR - 1) * same_direction * shifts
        return replace(self, centroids=centroids.tolist(), pulls=shifts.tolist())


def _with_nearest_row_centroid(df: DataFrame, max_k: int) -> DataFrame:
    """Apply :func:`with_nearest_centroid` using each row's ``centroids`` column."""
    axes = range(len(SCALED))
    return with_nearest_centroid(
        df, [[f"get(get(centroids, {i}), {j})" for j in axes] for i in range(max_k)]
    )


def _sample_weighted_point(seed: int, trial: int) -> Column:
    """Build an aggregate that samples a point weighted by squared distance, or uniformly if that is infinite.

    Each point gets an exponentially distributed key with its weight as the rate, and the smallest key is selected.
    Randomness comes from hashing the customer id, so the sample does not depend on partitioning.
    """
    uniform = f"(pmod(xxhash64(customer_id, {seed}, start, size(centroids), {trial}), {2**52}) + 0.5D) / {2**52}"
    sample_key = f"try_divide(-ln({uniform}), IF(squared_distance < DOUBLE('Infinity'), squared_distance, 1))"
    return expr(f"array({', '.join(f'min_by({z}, {sample_key})' for z in SCALED)})")


@dataclass(frozen=True)
class _BatchedKMeans:
    """Fits multiple K-Means runs together using shared passes over the points."""

    points: DataFrame
    group: str | None
    seed: int

    def _members(self, runs: Sequence[KMeansRun]) -> DataFrame:
        """Assign each point to its nearest centroid in every run of its group; ``run`` is the index into ``runs``."""
        columns = {"run": "int", "start": "int", "centroids": POINTS_TYPE}
        if self.group:
            rows = [
                (index, run.start, run.centroids, run.group)
                for index, run in enumerate(runs)
            ]
            runs_df = create_local_table(
                self.points.sparkSession,
                rows,
                columns | dict(self.points.select(self.group).dtypes),
            )
            joined = attach(self.points, broadcast(runs_df), self.group, how="inner")
        else:
            rows = [
                {"run": index, "start": run.start, "centroids": run.centroids}
                for index, run in enumerate(runs)
            ]
            schema = f"array<struct<{', '.join(map(' '.join, columns.items()))}>>"
            joined = self.points.selectExpr(
                "*", f"inline(from_json('{json.dumps(rows)}', '{schema}'))"
            )
        return _with_nearest_row_centroid(joined, max(run.k for run in runs))

    def seeded(self, runs: Sequence[KMeansRun]) -> list[KMeansRun]:
        """Add centroids with greedy k-means++ until each run has k or its distinct points are exhausted.

        Each pass computes the cost of every candidate for the latest centroid and samples its candidates for the next.
        """
        samples_expr = array(
            *(
                _sample_weighted_point(self.seed, trial)
                for trial in range(NUM_INIT_TRIALS)
            )
        )
        initialized, candidates = [], runs
        while candidates:
            evaluated = (
                self._members(candidates)
                .groupBy("run")
                .agg(expr("FLOAT(sum(squared_distance))"), samples_expr)
            )
            best = {}
            for index, cost, samples in sorted(
                evaluated.collect(), key=lambda row: (row[1], row[0])
            ):
                run = candidates[index]
                best.setdefault(
                    (run.group, run.k, run.start), (run, samples if cost else [])
                )
            candidates = []
            for run, samples in best.values():
                if samples and len(run.centroids) < run.k:
                    candidates += [
                        replace(run, centroids=[*run.centroids, point])
                        for point in samples
                    ]
                else:
                    initialized.append(run)
        return initialized

    def _assigned(self, runs: Sequence[KMeansRun]) -> list[KMeansRun]:
        """Run the assignment step and return the runs with updated cluster statistics. Empty clusters are dropped."""
        agg_exprs = [count("*"), mean_point(SCALED), F.sum("squared_distance")]
        rows = self._members(runs).groupBy("run", "nearest").agg(*agg_exprs).collect()
        clusters_by_run = defaultdict(list)
        for index, nearest, size, mean, inertia in sorted(rows):
            centroid = runs[index].centroids[nearest]
            within_ss = max(inertia - size * math.dist(centroid, mean) ** 2, 0.0)
            clusters_by_run[index].append((centroid, size, mean, within_ss))
        assigned = []
        for index, clusters in clusters_by_run.items():
            centroids, sizes, means, costs = zip(*clusters, strict=True)
            assigned.append(
                replace(
                    runs[index],
                    centroids=centroids,
                    sizes=sizes,
                    means=means,
                    cost=sum(costs),
                )
            )
        return assigned

    def converged(self, runs: Sequence[KMeansRun]) -> list[KMeansRun]:
        """Initialize the runs and iterate up to ``MAX_ITERATIONS``. Converged runs are excluded from later passes."""
        finished, active = [], self.seeded(runs)
        target_k = {(run.group, run.k): len(run.centroids) for run in active}
        for iteration in range(1, MAX_ITERATIONS + 1):
            if not active:
                break
            assigned, active, to_reseed = self._assigned(active), [], []
            for run in assigned:
                has_all_clusters = len(run.centroids) >= target_k[run.group, run.k]
                if (has_all_clusters and run.at_rest) or iteration == MAX_ITERATIONS:
                    finished.append(run)
                elif has_all_clusters:
                    active.append(run.advanced())
                else:
                    to_reseed.append(replace(run, centroids=run.means, pulls=()))
            active += self.seeded(to_reseed) if to_reseed else []
        return finished


def _select_best_runs(runs: Sequence[KMeansRun], keep: int) -> list[KMeansRun]:
    """Return the ``keep`` lowest-cost runs per model, ignoring rounding noise between runs with the same clusters."""
    by_model = defaultdict(list)
    for run in sorted(runs, key=lambda run: (np.float32(run.cost), run.start)):
        by_model[run.group, run.k].append(run)
    return [run for model_runs in by_model.values() for run in model_runs[:keep]]


@dataclass(frozen=True)
class KMeansModels:
    """K-Means models over the same points. ``runs`` has one row per :class:`KMeansRun`, with its ``clusters`` count."""

    points: DataFrame
    runs: DataFrame
    group: str | None
    largest_k: int

    def assign(self) -> DataFrame:
        """Return each point once per run of its group, with the run's ``cost`` and a ``cluster_id`` by ascending spend."""
        # Spend is the last coordinate, so reversed means compare by spend first.
        cluster_ids = expr(
            "transform(means, own -> size(filter(means, other -> reverse(other) < reverse(own))))"
        )
        runs = self.runs.withColumn("ids", cluster_ids).drop(
            "sizes", "means", "clusters"
        )
        if self.group:
            joined = attach(self.points, runs, self.group, how="inner")
        else:
            all_runs = (
                runs.coalesce(1).agg(collect_list(struct(*runs.columns))).scalar()
            )
            joined = self.points.withColumn("_runs", all_runs).select(
                *self.points.columns, inline("_runs")
            )
        assigned = _with_nearest_row_centroid(joined, self.largest_k)
        return assigned.withColumn("cluster_id", get("ids", "nearest")).drop(
            "ids", "centroids"
        )


def fit_kmeans(
    scaled: DataFrame,
    k_values: Sequence[int],
    *,
    group: str | None = None,
    starts: int = NUM_STARTS,
    keep: int = 1,
    seed: int = SEED,
    runs_at_once: int = MAX_RUNS_PER_BATCH,
) -> KMeansModels:
    """Fit ``starts`` runs for each k in ``k_values`` and each value of ``group``; retain the ``keep`` lowest-cost ones.

    A model has fewer than k clusters only if there are fewer than k distinct points. The result depends on the seed
    and the ``customer_id`` of the points, but not on partitioning or ``runs_at_once``. The points are cached during
    fitting; ``scaled`` should come from a materialized table so that lost cache blocks are cheap to recompute.
    """
    schema = dict(scaled.select(group).dtypes) if group else {"_group": "int"}
    schema |= {"k": "int", "start": "int", "centroids": POINTS_TYPE}
    schema |= {"sizes": "array<bigint>", "means": POINTS_TYPE, "cost": "double"}

    def fit_batch(groups: Sequence) -> DataFrame:
        points = scaled.select(
            "customer_id", *SCALED, *([group] if group else [])
        ).persist()
        try:
            runs = _BatchedKMeans(points, group, seed).converged(
                [KMeansRun(*key) for key in product(groups, k_values, range(starts))]
            )
        finally:
            points.unpersist()
        rows = [
            (r.group, r.k, r.start, r.centroids, r.sizes, r.means, r.cost)
            for r in _select_best_runs(runs, keep)
        ]
        return create_local_table(scaled.sparkSession, rows, schema)

    if group:
        numbered, num_groups = add_row_numbers(scaled.select(group).distinct(), group)
        batch_size = max(runs_at_once // (len(k_values) * starts), 1)
        batches = (
            numbered.filter(f"(position - 1) DIV {batch_size} = {n}")
            for n in range(max(math.ceil(num_groups / batch_size), 1))
        )
        runs = union_by_name(
            materialize(fit_batch([row[group] for row in batch.collect()]))
            for batch in batches
        )
    else:
        runs = fit_batch([None]).drop("_group")
    return KMeansModels(
        scaled, runs.withColumn("clusters", F.size("centroids")), group, max(k_values)
    )
