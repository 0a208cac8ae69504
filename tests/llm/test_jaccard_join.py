"""Tests for the Jaccard join against an all-pairs reference, and for the bounds that guarantee exact results."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import make_documents_df, mutate_text, generate_text, read_rows
from tests.support import assert_rows
from tillwise.llm import components, islands, jaccard_join, jobs, voronoi
from tillwise.llm.shingles import JaccardThreshold
from tillwise.sources.scratch import create_local_table


def reference_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_similarity_groups(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = tuple((text or "").encode().lower().split())
        shingle_sets.append(
            {
                words[start : start + shingle_size]
                for start in range(max(len(words) - shingle_size + 1, 1))
            }
            - {()}
        )
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
    ]
    labels = reference_components(range(len(rows)), edges)
    degree = Counter(node for edge in edges for node in edge)
    ids_by_component = {
        root: [
            rows[i][0] for i in labels if labels[i] == root and rows[i][0] is not None
        ]
        for root in labels
    }
    return [
        (
            row[0],
            len(shingle_sets[i]),
            min(ids_by_component[labels[i]], default=None),
            degree[i],
        )
        for i, row in enumerate(rows)
    ]


def make_near_duplicate_chain(seed: int, length: int) -> list[str]:
    """Generate a chain of texts in which neighbours are near duplicates but distant texts do not overlap."""
    words = generate_text(seed, 100 + 2 * length).split()
    return [" ".join(words[2 * step : 2 * step + 100]) for step in range(length)]


def make_dense_corpus() -> list[tuple]:
    base_text = generate_text(1, 120)
    shared_passage = generate_text(2, 60)
    texts = [
        mutate_text(base_text, seed % 4, seed) for seed in range(90)
    ] + make_near_duplicate_chain(3, 150)
    texts += [
        f"{shared_passage} {mutate_text(generate_text(100 + seed // 2, 30), seed % 2, seed)}"
        for seed in range(80)
    ]
    texts += [generate_text(seed, seed % 9) for seed in range(300, 330)]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("size", "percent", "sets_per_task"), [(3, 90, 2048), (5, 80, 48)]
)
def test_matches_brute_force_on_dense_groups_chains_and_shared_passages(
    spark, size, percent, sets_per_task
):
    rows = make_dense_corpus()
    groups_df = jaccard_join.similarity_groups(
        make_documents_df(spark, rows), size, percent / 100, sets_per_task
    )
    assert_rows(
        groups_df.drop("text_hash"), brute_force_similarity_groups(rows, size, percent)
    )


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    words = generate_text(5, 12).split()
    long_text = generate_text(6, 40_000)
    rows = [(1, " ".join(words)), (2, " ".join(words[:11])), (3, " ".join(words[:9]))]
    rows += [
        (4, None),
        (5, ""),
        (6, " \x0b\n"),
        (7, "Two\tWORDS"),
        (8, " two words "),
        (9, "two"),
        (10, "words two"),
    ]
    rows += [
        (11, "É"),
        (12, "é"),
        (13, "two words"),
        (-14, long_text),
        (2**62, mutate_text(long_text, 200, 1)),
    ]
    rows += [
        (7, "Two\tWORDS"),
        (None, "two words"),
        (None, "no id at all"),
        (9, "same id, other text"),
    ]
    expected = brute_force_similarity_groups(rows, 3, 90)
    assert expected[:3] == [(1, 10, 1, 1), (2, 9, 1, 1), (3, 7, 3, 0)]
    assert_rows(
        jaccard_join.similarity_groups(make_documents_df(spark, rows), 3, 0.9).drop(
            "text_hash"
        ),
        expected,
    )


def test_job_matches_brute_force(spark, medium):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(medium, "documents")]
    assert_rows(
        jobs.jaccard_groups(spark, medium), brute_force_similarity_groups(rows, 3, 90)
    )


def test_deduplication_keeps_one_document_per_group(spark, either_route):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    expected = [
        (1, mutate_text(text, 1, 0)),
        (5, other_text),
        (7, generate_text(3)),
        (8, ""),
        (9, ""),
        (10, None),
    ]
    docs_df = make_documents_df(
        spark,
        [
            (2, text),
            (3, text),
            (None, text),
            (5, other_text),
            (6, other_text),
            *expected,
        ],
    )
    deduplicated_df = jaccard_join.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_handles_empty_input(spark):
    assert jaccard_join.drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_partitions_chains_by_pivot_and_dense_groups_by_tile(spark):
    chain_rows = [(1, n, 1, list(range(2 * n, 2 * n + 100))) for n in range(120)]
    dense_rows = [(2, 1000 + n, 1, [*range(100), 100 + n]) for n in range(120)]
    schema = {
        "island": "bigint",
        "node": "bigint",
        "copies": "bigint",
        "shingles": "array<bigint>",
    }
    regions_df = voronoi.partition_into_regions(
        create_local_table(spark, chain_rows + dense_rows, schema),
        JaccardThreshold.at(0.9),
        sets_per_task=60,
    )
    region_sizes = dict(regions_df.groupBy("region").count().collect())
    assert max(region_sizes.values()) <= 75
    assert {region[:2] for region in region_sizes} == {"1/", "2:"}


def test_edges_and_components_span_bands_in_dense_region():
    rng = random.Random(5)
    n_sets = 3 * voronoi.SETS_PER_BAND + 7
    shingle_sets = [{*range(50), *rng.sample(range(50, 74), 8)} for _ in range(n_sets)]
    columns = {
        "node": range(n_sets),
        "copies": [2] * n_sets,
        "visits": [0] * n_sets,
        "shingles": list(map(sorted, shingle_sets)),
    }
    result = voronoi._join_region(pa.table(columns), JaccardThreshold.at(0.93))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if 100 * len(a & b) >= 93 * len(a | b)
    ]
    labels = reference_components(range(n_sets), edges)
    degree = Counter(node for edge in edges for node in edge)
    assert len({labels[node] for node in degree}) > 1
    assert [tuple(row.values()) for row in result.to_pylist()] == [
        (n, labels[n], 2 * degree[n]) for n in sorted(degree)
    ]


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.integers(1, 300),
    st.floats(0, 1),
    st.sampled_from([0.3, 0.5, 0.8, 0.9, 1.0]),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_share_a_signature_and_a_cell(
    overlap, left_fraction, similarity, seed
):
    threshold = JaccardThreshold.at(similarity)
    rng = np.random.default_rng(seed)
    all_shingles = rng.integers(
        -(2**63), 2**63, overlap + threshold.most_differences(overlap)
    )
    n_left_only = int(left_fraction * (len(all_shingles) - overlap))
    left = np.sort(all_shingles[: n_left_only + overlap])
    right = np.sort(all_shingles[n_left_only:])
    assert set(islands.compute_signatures(left, threshold)) & set(
        islands.compute_signatures(right, threshold)
    )

    pivots = [
        np.sort(
            rng.choice(
                all_shingles, rng.integers(1, len(all_shingles) + 1), replace=False
            )
        )
        for _ in range(6)
    ]
    left_cells, right_cells = (
        voronoi.find_cells(shingles, pivots, threshold) for shingles in (left, right)
    )
    assert min(left_cells[-1], right_cells[-1]) in set(left_cells) & set(right_cells)


@pytest.mark.parametrize("edges_per_task", [0, 10_000])
def test_distributed_and_single_task_components_match_reference(spark, edges_per_task):
    rng = random.Random(4)
    path = rng.sample(range(-40, 0), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, n) for n in range(400, 480)),
        (7, 7),
        (500, 400),
    ]
    edges += [(rng.randrange(10, 200), rng.randrange(200, 390)) for _ in range(120)]
    components_df = components.connected_components(
        create_local_table(spark, edges, {"a": "bigint", "b": "bigint"}), edges_per_task
    )
    edges.remove((7, 7))
    assert_rows(
        components_df,
        reference_components({node for edge in edges for node in edge}, edges).items(),
    )
