"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from tillwise.llm.tasks import checkpoint_to_storage, map_partitions
from tillwise.operators.relational import attach, union_by_name

# Graphs with at most this many edges (16 MB) are processed in a single task.
EDGES_PER_TASK = 1_000_000


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's component, for an in-memory graph with nodes numbered from 0."""
    root = np.arange(num_nodes)
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
    return root


def _contract_partition_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    endpoints = np.hstack(
        [
            np.zeros((2, 0), np.int64),
            *([batch["node"], batch["parent"]] for batch in batches),
        ]
    )
    nodes, endpoint_indices = np.unique(endpoints.ravel(), return_inverse=True)
    parents = nodes[
        local_connected_components(len(nodes), *np.split(endpoint_indices, 2))
    ]
    yield {"node": nodes[nodes != parents], "parent": parents[nodes != parents]}


def _hook_and_jump(edges: DataFrame) -> DataFrame:
    """Run one iteration: hook each node's other parents to its smallest parent, then apply pointer jumping."""
    min_parents = checkpoint_to_storage(
        edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    )
    other_parents = attach(edges, min_parents, "node").filter("parent != lowest")
    hooked = union_by_name(
        [
            other_parents.selectExpr(
                "parent AS node", "lowest AS parent", "true AS moved"
            ),
            min_parents.selectExpr("node", "lowest AS parent", "false AS moved"),
        ]
    )
    with_grandparents = attach(
        hooked, min_parents.selectExpr("node AS parent", "lowest"), "parent"
    )
    return with_grandparents.groupBy(
        "node", coalesce("lowest", "parent").alias("parent")
    ).agg(expr("bool_or(moved OR lowest IS NOT NULL) AS moved"))


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` (the smallest reachable node id) for every node with an edge to another node.

    ``edges`` must have two bigint columns. Iterations use aggregations and joins whose skewed keys Spark can split,
    and the number of iterations is logarithmic in the length of the longest path.
    """
    ordered = edges.toDF("one", "other").selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS parent"
    )
    edges = checkpoint_to_storage(
        ordered.filter("node != parent").distinct().withColumn("moved", lit(True))
    )
    if edges.count() <= edges_per_task:
        edges = checkpoint_to_storage(
            map_partitions(
                edges.coalesce(1),
                _contract_partition_edges,
                "node bigint, parent bigint",
            )
        )
    else:
        while not edges.filter("moved").isEmpty():
            edges = checkpoint_to_storage(_hook_and_jump(edges))
    roots = edges.selectExpr("parent AS node", "parent AS component").distinct()
    return edges.selectExpr("node", "parent AS component").unionByName(roots)
