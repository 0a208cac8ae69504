"""Exact Jaccard similarity self-join using recursive Voronoi partitioning.

Pivots sampled from a region partition it into cells. A set's primary cell is that of its nearest pivot. If it matches a
set with a different primary cell, the triangle inequality guarantees that cell's pivot is at most twice the distance
threshold farther away than its own. Each set is therefore replicated to the lower-numbered cells within that margin,
so every cell can be joined independently. The ``visits`` bitmask has one bit for each level at which a row is a
replica. Rows that share a bit are not compared, so each pair is evaluated exactly once.

Spark splits regions that are too large for one task. Each task then splits its regions recursively until the cells are
small or stop shrinking. A large region whose sets all fall within each other's margins cannot be reduced to task size
this way. It is split into bounded-size tiles instead, which distributes the comparisons but does not prune any.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    greatest,
    least,
    lit,
    size,
    sort_array,
    xxhash64,
)

from tillwise.llm.components import local_connected_components
from tillwise.llm.corpus import broadcast_if_small
from tillwise.llm.shingles import JaccardThreshold, to_numpy_sets
from tillwise.llm.tasks import checkpoint_to_storage, map_slices
from tillwise.operators.ranking import top_per_group
from tillwise.operators.relational import attach, union_by_name

NUM_PIVOTS = 8

# Task capacity in sets. To bound memory, a set larger than ``SHINGLES_PER_SET`` counts as several.
SETS_PER_TASK = 2048
SHINGLES_PER_SET = 1024

# A cell of at most this many sets is not split any further.
SETS_PER_LEAF = 32

# A split is accepted if its cells need at most this fraction of the parent region's comparisons.
MAX_SPLIT_RATIO = 0.75

# ``visits`` has 63 bits: the lowest for Spark-level splits, the next two for tiles and the rest for in-task splits.
MAX_SPARK_LEVELS = 24
TASK_LEVELS = range(MAX_SPARK_LEVELS + 2, 63)

MATRIX_CELLS = 2**22

# Pairs are emitted for this many sets at a time, so a dense region never holds all its pairs in memory.
SETS_PER_BAND = 128


def _jaccard_distance(left: np.ndarray, right: np.ndarray) -> float:
    overlap = np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )
    return 1 - overlap / (len(left) + len(right) - overlap)


def find_cells(
    shingles: np.ndarray, pivots: list[np.ndarray], threshold: JaccardThreshold
) -> np.ndarray:
    """Return a set's cell indices in ascending order. The last is its primary cell; the others receive replicas."""
    distances = np.array([_jaccard_distance(shingles, pivot) for pivot in pivots])
    nearest = distances.argmin()
    return np.flatnonzero(
        distances[: nearest + 1] <= distances[nearest] + 2 * threshold.distance + 1e-9
    )


def _pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose in column blocks."""
    _, shingle_ids, shingle_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = shingle_counts[shingle_ids] > 1
    row_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))[is_shared]
    col_indices = (np.cumsum(shingle_counts > 1) - 1)[shingle_ids[is_shared]]
    n_columns = np.count_nonzero(shingle_counts > 1)
    block_width = MATRIX_CELLS // len(sets)
    sizes = np.zeros((len(sets), len(sets)), np.int32)
    for start in range(0, n_columns, block_width):
        in_block = (col_indices >= start) & (col_indices < start + block_width)
        block = np.zeros((len(sets), min(block_width, n_columns - start)), np.float32)
        block[row_indices[in_block], col_indices[in_block] - start] = 1
        sizes += (block @ block.T).astype(np.int32)
    return sizes


def _find_similar_pairs(
    sets: list[np.ndarray],
    rows: np.ndarray,
    replica_bits: np.ndarray,
    threshold: JaccardThreshold,
    level: int,
) -> Iterator[np.ndarray]:
    """Yield the pairs among ``rows`` that meet the threshold, as two-column arrays of indices into ``sets``."""
    members = [sets[row] for row in rows]
    is_cell = level > TASK_LEVELS[0]
    if not is_cell or (len(rows) > SETS_PER_LEAF and level in TASK_LEVELS):
        pivots = random.Random(level).sample(
            members, min(NUM_PIVOTS, math.ceil(math.sqrt(len(rows))))
        )
        in_cell = np.zeros((len(pivots), len(rows)), bool)
        primary_cells = np.zeros(len(rows), int)
        for index, shingles in enumerate(members):
            cells = find_cells(shingles, pivots, threshold)
            in_cell[cells, index], primary_cells[index] = True, cells[-1]
        if (
            not is_cell
            or (in_cell.sum(axis=1) ** 2).sum() <= MAX_SPLIT_RATIO * len(rows) ** 2
        ):
            for cell in np.flatnonzero(in_cell.sum(axis=1) > 1):
                updated_bits = replica_bits | np.where(
                    primary_cells == cell, 0, 1 << level
                )
                yield from _find_similar_pairs(
                    sets,
                    rows[in_cell[cell]],
                    updated_bits[in_cell[cell]],
                    threshold,
                    level + 1,
                )
            return
    sizes = np.array(list(map(len, members)))
    intersections = _pairwise_intersection_sizes(members)
    for start in range(0, len(rows), SETS_PER_BAND):
        band = slice(start, start + SETS_PER_BAND)
        overlap = intersections[band].astype(np.int64)
        is_match = threshold.links(overlap, sizes[band, None] + sizes - overlap) & (
            replica_bits[band, None] & replica_bits == 0
        )
        yield rows[np.argwhere(np.triu(is_match, start + 1)) + (start, 0)]


def _join_region(region: pa.Table, threshold: JaccardThreshold) -> pa.Table:
    nodes, copies, replica_bits = (
        region[name].to_numpy() for name in ("node", "copies", "visits")
    )
    sets = to_numpy_sets(region["shingles"].combine_chunks())
    degrees = np.zeros(len(sets), np.int64)
    roots = np.arange(len(sets))
    for pairs in _find_similar_pairs(
        sets, np.arange(len(sets)), replica_bits, threshold, TASK_LEVELS[0]
    ):
        np.add.at(degrees, pairs.ravel(), copies[pairs[:, ::-1].ravel()])
        roots = local_connected_components(len(sets), *roots[pairs.T])[roots]
    return pa.table(
        {
            "node": nodes[degrees > 0],
            "partner": nodes[roots[degrees > 0]],
            "links": degrees[degrees > 0],
        }
    )


def _assign_cells(
    oversized_df: DataFrame, threshold: JaccardThreshold, level: int
) -> DataFrame:
    sampled_df = top_per_group(
        oversized_df, "region", NUM_PIVOTS, xxhash64("node", lit(level)), "node"
    )
    pivots_df = sampled_df.groupBy("region").agg(
        sort_array(collect_list("shingles")).alias("pivots")
    )

    def assign_batch(batch: pa.RecordBatch) -> dict:
        rows = zip(to_numpy_sets(batch["shingles"]), batch["pivots"], strict=True)
        return {
            "cells": [
                find_cells(shingles, to_numpy_sets(pivots.values), threshold).tolist()
                for shingles, pivots in rows
            ]
        }

    return map_slices(
        attach(oversized_df, pivots_df, "region"),
        assign_batch,
        f"{oversized_df.schema.toDDL()}, cells array<int>",
    )


def _explode_cells(assigned_df: DataFrame, level: int) -> DataFrame:
    replica_bits = expr(f"visits | IF(cell = array_max(cells), 0, {1 << level}L)")
    exploded_df = assigned_df.withColumn("cell", explode("cells"))
    return exploded_df.withColumns(
        {"region": concat_ws("/", "region", "cell"), "visits": replica_bits}
    )


def _split_into_tiles(oversized_df: DataFrame) -> DataFrame:
    """Hash each region into half-task blocks and create one region per block pair, comparing only across the pair."""
    sized_df = oversized_df.withColumn("blocks", ceil(2 * col("load")))
    exploded_df = sized_df.selectExpr(
        "*",
        "pmod(xxhash64(node), blocks) AS own",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    side_bit = f"CASE WHEN own < other THEN {1 << MAX_SPARK_LEVELS} WHEN own > other THEN {2 << MAX_SPARK_LEVELS} ELSE 0 END"
    region = concat_ws(":", "region", least("own", "other"), greatest("own", "other"))
    return exploded_df.withColumns(
        {"region": region, "visits": expr(f"visits | {side_bit}")}
    )


def partition_into_regions(
    members: DataFrame, threshold: JaccardThreshold, sets_per_task: int = SETS_PER_TASK
) -> DataFrame:
    """Partition each ``island`` level by level until every ``region`` fits in one task."""
    columns = ["region", "visits", "node", "copies", "shingles"]
    row_load = least(
        greatest(size("shingles") / SHINGLES_PER_SET, lit(1)) / sets_per_task, lit(0.25)
    )
    pending_df = members.withColumns(
        {"region": col("island").cast("string"), "visits": lit(0).cast("bigint")}
    )
    completed_dfs = []
    for level in range(MAX_SPARK_LEVELS + 1):
        pending_df = pending_df.select(*columns)
        region_loads = checkpoint_to_storage(
            pending_df.groupBy("region")
            .agg(F.sum(row_load).alias("load"))
            .filter("load > 1")
        )
        if region_loads.isEmpty():
            completed_dfs.append(pending_df)
            break
        region_loads = broadcast_if_small(region_loads)
        completed_dfs.append(pending_df.join(region_loads, "region", "left_anti"))
        oversized_df = pending_df.join(region_loads, "region")
        if level == MAX_SPARK_LEVELS:
            completed_dfs.append(_split_into_tiles(oversized_df))
            break
        assigned_df = checkpoint_to_storage(
            _assign_cells(oversized_df, threshold, level)
        )
        load_fractions = assigned_df.select(
            "region",
            (row_load / col("load")).alias("part"),
            explode("cells").alias("cell"),
        )
        load_fractions = load_fractions.groupBy("region", "cell").agg(
            F.sum("part").alias("part")
        )
        split_ratios = load_fractions.groupBy("region").agg(
            expr("sum(part * part) AS effort")
        )
        dense_regions = broadcast_if_small(
            checkpoint_to_storage(split_ratios.filter(col("effort") > MAX_SPLIT_RATIO))
        )
        completed_dfs.append(
            _split_into_tiles(assigned_df.join(dense_regions, "region", "left_semi"))
        )
        pending_df = _explode_cells(
            assigned_df.join(dense_regions, "region", "left_anti"), level
        )
    return union_by_name(regions.select(*columns) for regions in completed_dfs)


def join(
    members: DataFrame, threshold: JaccardThreshold, sets_per_task: int = SETS_PER_TASK
) -> DataFrame:
    """Self-join the sets within each island. ``members`` has ``island``, ``node``, ``copies`` and sorted ``shingles``.

    Pairs are aggregated inside each task and never shuffled. Returns one row per ``node`` and region in which it has
    matches: ``links`` is the total ``copies`` of the sets it matches there, and ``partner`` is the representative of
    its connected component within the region.
    """
    regions = partition_into_regions(members, threshold, sets_per_task).groupBy(
        "region"
    )
    schema = "node bigint, partner bigint, links bigint"
    return regions.applyInArrow(lambda region: _join_region(region, threshold), schema)
