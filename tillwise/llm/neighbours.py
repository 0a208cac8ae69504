"""Approximate nearest neighbour search using a permutation index (Amato and Savino, 2008).

Similar vectors have the same nearest pivots, in roughly the same order. Each vector is represented by its ordered
nearest pivots and added to their posting lists. A query reads the posting lists of its own nearest pivots, ranks the
candidates by Spearman's footrule distance, and computes exact cosine similarity only for the top candidates.

The index is sharded by id and vector, with one inverted index per shard, so hot pivots, duplicate vectors and duplicate
ids do not cause skew. Queries are sent to the shards in blocks, and each shard returns only its top k results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillwise.llm.tasks import checkpoint_to_storage, batch_to_columns, map_partitions
from tillwise.llm.words import to_list_array, list_offsets, lengths_to_offsets
from tillwise.operators.ranking import top_per_group

VECTORS_PER_SHARD = 8192
QUERIES_PER_BLOCK = 16384
VECTORS_PER_MATMUL = 512


@dataclass(frozen=True)
class PermutationIndex:
    """An index over unit-length ``pivots``. ``rows`` holds each distinct ``vec_id`` and ``vector`` with its occurrence
    count (``repeats``) and its ``depth`` nearest pivots (``nearest``).
    """

    pivots: Broadcast
    depth: int
    rows: DataFrame


def _distinct_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return distinct rows with an id and a non-null, non-zero, finite vector, counting occurrences in ``repeats``."""
    rows = vectors.selectExpr(
        "BIGINT(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = "forall(vector, x -> coalesce(abs(x) < DOUBLE('inf'), false))"
    valid_rows = rows.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    return valid_rows.groupBy("vec_id", "vector").agg(count("*").alias("repeats"))


def _to_scaled_matrix(vectors: pa.ListArray, min_width: int = 1) -> np.ndarray:
    """Stack vectors into a zero-padded matrix.

    Each row is scaled by a power of two, which is exact and prevents overflow when squaring.
    """
    lengths = np.diff(list_offsets(vectors))
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _with_permutations(rows: DataFrame, pivots: Broadcast, depth: int) -> DataFrame:
    def add_nearest_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        width = pivots.value.shape[1]
        for batch in batches:
            for start in range(0, batch.num_rows, VECTORS_PER_MATMUL):
                chunk = batch.slice(start, VECTORS_PER_MATMUL)
                distance = (
                    -_to_scaled_matrix(chunk["vector"], width)[:, :width]
                    @ pivots.value.T
                )
                nearest = np.argpartition(distance, depth - 1, axis=1)[:, :depth]
                order = np.argsort(
                    np.take_along_axis(distance, nearest, axis=1), axis=1
                )
                nearest = np.take_along_axis(nearest, order, axis=1).astype(np.int32)
                yield batch_to_columns(chunk) | {
                    "nearest": to_list_array(
                        np.arange(len(chunk) + 1) * depth, nearest.ravel()
                    )
                }

    return map_partitions(
        rows,
        add_nearest_pivots,
        "vec_id bigint, vector array<double>, repeats bigint, nearest array<int>",
    )


def build_index(
    vectors: DataFrame, max_pivots: int = 4096, depth: int = 96
) -> PermutationIndex:
    """Index each valid (``vec_id``, ``embedding``) row by its ``depth`` nearest pivots.

    The pivots are up to ``max_pivots`` vectors, sampled by row hash. Rows with a null id are skipped, as are vectors
    that are null, zero, or contain a null or non-finite component.
    """
    rows = checkpoint_to_storage(_distinct_valid_vectors(vectors))
    sample = (
        rows.orderBy(xxhash64("vec_id", "vector"), "vec_id").limit(max_pivots).toArrow()
    )
    pivots = _to_scaled_matrix(sample["vector"].combine_chunks())
    pivots = np.unique(pivots / np.linalg.norm(pivots, axis=1, keepdims=True), axis=0)
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(pivots)
    depth = min(depth, len(pivots))
    return PermutationIndex(
        broadcast_pivots,
        depth,
        checkpoint_to_storage(_with_permutations(rows, broadcast_pivots, depth)),
    )


class InvertedFiles:
    """One shard's inverted index, mapping each pivot to the vectors that list it and its position in each list."""

    def __init__(self, nearest: np.ndarray, num_pivots: int):
        self._size, self._depth = nearest.shape
        self._vector, self._position = np.divmod(
            np.argsort(nearest.ravel(), kind="stable"), self._depth
        )
        self._starts = lengths_to_offsets(
            np.bincount(nearest.ravel(), minlength=num_pivots)
        )

    def footrule(self, query_pivots: np.ndarray) -> np.ndarray:
        """Return each vector's footrule distance to the query: the sum of absolute differences in pivot position.

        An unlisted pivot is ranked just past the end of the list. Disjoint lists therefore have a distance of
        ``depth * (depth + 1)``, and only the postings of the query's own pivots can reduce it.
        """
        lengths = self._starts[query_pivots + 1] - self._starts[query_pivots]
        postings = np.repeat(
            self._starts[query_pivots] - lengths_to_offsets(lengths)[:-1], lengths
        ) + np.arange(lengths.sum())
        max_position = np.maximum(
            self._position[postings], np.repeat(np.arange(self._depth), lengths)
        )
        reduction = np.bincount(
            self._vector[postings], 2 * (self._depth - max_position), self._size
        )
        return self._depth * (self._depth + 1) - reduction.astype(np.int64)


def _rerank(
    candidates: np.ndarray,
    query_idx: int,
    vectors: np.ndarray,
    norms: np.ndarray,
    k: int,
    initial_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top k candidates and their cosine scores, doubling the number scored until the top k is unchanged."""
    top_rows = candidates[:0]
    top_scores = np.zeros(0)
    start = 0
    stop = initial_size
    while start < len(candidates):
        new_rows = candidates[start:stop]
        rows = np.append(top_rows, new_rows)
        scores = np.append(
            top_scores,
            (vectors[new_rows] * vectors[query_idx]).sum(axis=1)
            / (norms[new_rows] * norms[query_idx]),
        )
        top_idx = np.lexsort((rows, -scores))[:k]
        if top_idx.max() < len(top_rows):
            break
        top_rows = rows[top_idx]
        top_scores = scores[top_idx]
        start = stop
        stop = 2 * stop
    return top_rows, top_scores


def _search_shard(
    shard: pa.Table, queries: pa.Table, num_pivots: int, k: int, rerank_size: int
) -> pa.Table:
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if shard.num_rows and queries.num_rows:
        combined = pa.concat_tables(
            [shard.sort_by("vec_id"), queries], promote_options="default"
        )
        ids = combined["vec_id"].to_numpy()
        vectors = _to_scaled_matrix(combined["vector"].combine_chunks())
        nearest = (
            combined["nearest"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(ids), -1)
        )
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        shard_size = shard.num_rows
        inverted_index = InvertedFiles(nearest[:shard_size], num_pivots)
        repeats = np.minimum(combined["repeats"].to_numpy(), k)
        for query_idx in range(shard_size, len(ids)):
            candidates = np.flatnonzero(ids[:shard_size] != ids[query_idx])
            # Rows are sorted by id, so adding the row index to the scaled distance breaks ties by smallest id.
            ranked = (
                np.sort(
                    inverted_index.footrule(nearest[query_idx])[candidates] * shard_size
                    + candidates
                )
                % shard_size
            )
            top_rows, top_scores = _rerank(
                ranked, query_idx, vectors, norms, k, rerank_size
            )
            output_idx = np.repeat(np.arange(len(top_rows)), repeats[top_rows])[:k]
            results.append(
                (
                    np.full(len(output_idx), ids[query_idx]),
                    ids[top_rows[output_idx]],
                    top_scores[output_idx],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results, strict=True))),
        names=["query_id", "vec_id", "score"],
    )


def search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 5,
    rerank_size: int = 200,
    shard_vectors: int = VECTORS_PER_SHARD,
) -> DataFrame:
    """Find the ``k`` approximate nearest neighbours of each query.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact cosine similarity as ``score``.

    ``queries`` has the same schema and validity rules as the indexed table. A query never matches its own id, and ties
    are broken by smallest id. Each shard reranks its first ``rerank_size`` candidates and continues while the result
    improves. Shard size is constant, so recall does not drop as the index grows. Shorter vectors are zero-padded.
    Rows with duplicate ids are separate candidates. Duplicate query rows are searched once, and different vectors with
    the same query id share one ranking.
    """
    index_size = index.rows.count()
    num_pivots = len(index.pivots.value)
    query_rows = checkpoint_to_storage(
        _with_permutations(
            _distinct_valid_vectors(queries).filter(lit(index_size > 0)),
            index.pivots,
            index.depth,
        )
    )
    num_shards = max(math.ceil(index_size / shard_vectors), 1)
    num_blocks = max(math.ceil(query_rows.count() / QUERIES_PER_BLOCK), 1)

    def bucket_and_replicate(
        rows: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        bucketed = rows.withColumn(
            bucket_col, pmod(F.hash("vec_id", "vector"), lit(num_buckets))
        )
        replicated = bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return replicated.select("shard", "block", *rows.columns).groupBy(
            "shard", "block"
        )

    cogrouped = bucket_and_replicate(
        index.rows, "shard", num_shards, "block", num_blocks
    ).cogroup(
        bucket_and_replicate(query_rows, "block", num_blocks, "shard", num_shards)
    )
    shard_results = cogrouped.applyInArrow(
        lambda shard, block: _search_shard(shard, block, num_pivots, k, rerank_size),
        "query_id bigint, vec_id bigint, score double",
    )
    top_k = top_per_group(shard_results, "query_id", k, desc("score"), "vec_id")
    return top_k.select("query_id", col("position").alias("rank"), "vec_id", "score")
