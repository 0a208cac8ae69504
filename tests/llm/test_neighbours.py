"""Tests for the permutation index against brute-force cosine similarity search."""

from __future__ import annotations

from math import inf, nan, sqrt

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import read_rows
from tests.support import assert_rows
from tillwise.llm import jobs, neighbours
from tillwise.sources.scratch import create_local_table


def make_vectors_df(spark, rows):
    schema = {
        "vec_id": "bigint",
        "embedding": "array<double>",
        "vector": "string",
        "shard": "string",
    }
    return create_local_table(spark, [(*row, "extra", "extra") for row in rows], schema)


def assert_recall(results, vectors: np.ndarray, query_stride: int) -> None:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    query_ids = range(0, len(unit_vectors), query_stride)
    true_neighbours = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in np.argsort(-unit_vectors @ unit_vectors[query_id])[1:6]
    }
    assert [(row.query_id, row.rank) for row in results] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    assert [row.score for row in results] == pytest.approx(
        [unit_vectors[row.query_id] @ unit_vectors[row.vec_id] for row in results]
    )
    assert len(
        true_neighbours & {(row.query_id, row.vec_id) for row in results}
    ) >= 0.95 * len(true_neighbours)


def test_inverted_files_compute_footrule_distance():
    rng = np.random.default_rng(0)
    prefixes = np.array([rng.permutation(12)[:5] for _ in range(30)])
    ranks = np.full((30, 12), 5)
    np.put_along_axis(ranks, prefixes, np.arange(5), axis=1)
    assert list(neighbours.InvertedFiles(prefixes, 12).footrule(prefixes[3])) == list(
        np.abs(ranks - ranks[3]).sum(axis=1)
    )


def test_recall_with_full_shards_and_skewed_data(spark):
    vectors = np.random.default_rng(1).normal(size=(16_000, 64))
    vectors[::3] = 0.1 * vectors[::3] + vectors[1]
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    )
    neighbours_df = neighbours.search(
        neighbours.build_index(vectors_df), vectors_df.filter("vec_id % 100 = 0")
    )
    assert_recall(neighbours_df.orderBy("query_id", "rank").collect(), vectors, 100)


def test_handles_edge_case_vectors_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (7, [3.0, 0.0]),
        (5, [1e300, 0.0]),
        (6, [1.0, 1.0, 0.0]),
        (6, [1.0, 1.0]),
    ]
    valid_rows += [(2, [-1e-300])]
    invalid_rows = [
        (10, None),
        (11, []),
        (12, [0.0, 0.0]),
        (13, [1.0, None]),
        (14, [nan, 1.0]),
        (15, [-inf]),
    ]
    invalid_rows += [(None, [1.0])]
    vectors_df = make_vectors_df(spark, valid_rows + invalid_rows)
    neighbours_df = neighbours.search(
        neighbours.build_index(vectors_df),
        vectors_df.filter("vec_id % 10 = 0"),
        k=9,
        shard_vectors=2,
    )
    assert_rows(
        neighbours_df,
        [
            (0, 1, 5, 1),
            (0, 2, 7, 1),
            (0, 3, 6, sqrt(0.5)),
            (0, 4, 6, sqrt(0.5)),
            (0, 5, 2, -1),
        ],
    )


def test_breaks_ties_by_id_when_duplicates_exceed_rerank_limit(spark):
    vectors_df = make_vectors_df(
        spark, [(n, [0.3, 0.7, 0.1]) for n in range(500, -1, -1)]
    )
    neighbours_df = neighbours.search(
        neighbours.build_index(vectors_df), vectors_df.filter("vec_id = 2"), k=3
    )
    assert_rows(neighbours_df.select("rank", "vec_id"), [(1, 0), (2, 1), (3, 3)])


def test_deduplicates_query_rows(spark):
    vectors_df = make_vectors_df(
        spark, [(0, [1.0, 0.0])] * 3 + [(n, [1.0, n / 10]) for n in range(1, 9)]
    )
    neighbours_df = neighbours.search(
        neighbours.build_index(vectors_df), vectors_df.filter("vec_id = 0"), k=3
    )
    assert_rows(neighbours_df.select("rank", "vec_id"), [(1, 1), (2, 2), (3, 3)])


def test_duplicate_rows_are_indexed_once_and_still_fill_top_k(spark):
    vectors_df = make_vectors_df(
        spark,
        [(0, [1.0, 0.0]), (1, [1.0, 0.1]), (3, [1.0, 0.3])] + [(2, [1.0, 0.2])] * 5000,
    )
    index = neighbours.build_index(vectors_df)
    assert index.rows.count() == 4
    neighbours_df = neighbours.search(index, vectors_df.filter("vec_id = 0"), k=3)
    assert_rows(neighbours_df.select("rank", "vec_id"), [(1, 1), (2, 2), (3, 2)])


def test_handles_empty_input(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1.0])])
    for vectors_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert neighbours.search(
            neighbours.build_index(vectors_df), queries_df
        ).isEmpty()


def test_job_finds_nearest_neighbours(spark, medium):
    rows = sorted(read_rows(medium, "embeddings"), key=lambda row: row["vec_id"])
    assert_recall(
        jobs.nearest_neighbours(spark, medium).collect(),
        np.array([row["embedding"] for row in rows]),
        50,
    )
