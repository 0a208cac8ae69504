"""Exact n-gram Jaccard self-join and near-duplicate removal for a corpus.

1. Documents with equal shingle sets collapse into one node, so a large group of duplicates costs the same as one.
2. :mod:`islands` prunes the nodes that provably have no match and groups the rest into blocks.
3. :mod:`voronoi` finds all matches within each block using pivots and triangle-inequality windows.
4. :mod:`components` groups the matches into connected components.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
)

from tillwise.llm import islands, voronoi
from tillwise.llm.components import connected_components
from tillwise.llm.corpus import (
    ROW_KEY,
    select_keyed_texts,
    row_key,
    row_key_join_condition,
    prepare_document_join,
    without,
)
from tillwise.llm.shingles import JaccardThreshold, set_digests, shingle_sets
from tillwise.llm.tasks import checkpoint_to_storage, map_slices
from tillwise.operators.relational import attach

SET_DIGEST = ("set_key", "set_check")

# Blocks with more sets than this may be caused by a common passage, so they are re-blocked by rare shingles.
LARGE_BLOCK_THRESHOLD = 32


def _summarise_shingle_sets(texts: DataFrame, shingle_size: int) -> DataFrame:
    def summarise_batch(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch["text"], shingle_size)
        return dict(
            zip(SET_DIGEST, set_digests(sets).T, strict=True),
            n_shingles=list(map(len, sets)),
        )

    schema = "doc_id bigint, text_hash bigint, n_shingles bigint, set_key bigint, set_check bigint"
    return map_slices(texts, summarise_batch, schema)


def _deduplicate_sets(summaries: DataFrame) -> DataFrame:
    """Return a ``node`` id per distinct non-empty set, with its lowest-id document's row key and a ``copies`` count."""
    sort_key = coalesce("doc_id", lit(2**63 - 1))
    by_set = summaries.filter("n_shingles > 0").groupBy(*SET_DIGEST)
    nodes = by_set.agg(
        *(min_by(key, sort_key).alias(key) for key in ROW_KEY),
        count("*").alias("copies"),
    )
    return nodes.withColumn("node", monotonically_increasing_id())


def _find_block_members(
    texts: DataFrame, nodes: DataFrame, shingle_size: int, threshold: JaccardThreshold
) -> DataFrame:
    """Return nodes in non-singleton blocks with their ``island`` and ``shingles``. No other sets are materialised."""
    blocked_nodes = checkpoint_to_storage(
        nodes.join(
            islands.block_by_signature(texts.select("text"), shingle_size, threshold),
            "set_key",
        )
    )
    block_sizes = (
        blocked_nodes.groupBy("island")
        .agg(count("*").alias("population"))
        .filter("population > 1")
    )
    candidate_nodes = attach(blocked_nodes, block_sizes, "island", how="inner").drop(
        *SET_DIGEST
    )
    node_lookup, is_candidate = prepare_document_join(
        checkpoint_to_storage(candidate_nodes)
    )
    candidate_texts = (
        attach(texts.filter(is_candidate), node_lookup, *ROW_KEY, how="inner")
        .drop(*ROW_KEY)
        .distinct()
    )
    members = checkpoint_to_storage(
        map_slices(
            candidate_texts,
            lambda batch: {"shingles": shingle_sets(batch["text"], shingle_size)},
            "island bigint, population bigint, node bigint, copies bigint, shingles array<bigint>",
        )
    )
    large_block_members = members.filter(
        col("population") > LARGE_BLOCK_THRESHOLD
    ).drop("island")
    reblocked = large_block_members.join(
        islands.block_by_rare_shingles(large_block_members, threshold), "node"
    )
    return members.filter(col("population") <= LARGE_BLOCK_THRESHOLD).unionByName(
        checkpoint_to_storage(reblocked)
    )


def similarity_groups(
    documents: DataFrame,
    shingle_size: int = 5,
    similarity: float = 0.8,
    sets_per_task: int = voronoi.SETS_PER_TASK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``n_links`` and ``text_hash`` for each row.

    Two rows match if the Jaccard similarity of their shingle sets is at least ``similarity`` (inclusive). ``n_links``
    counts the other rows that a row matches, including duplicate texts and rows. ``component_id`` is the smallest id
    in the row's connected component. Rows with a null id can match but never supply the component id. Texts without
    words never match. The result is exact barring 64-bit hash collisions, and does not depend on ``sets_per_task``.
    """
    threshold = JaccardThreshold.at(similarity)
    texts = select_keyed_texts(documents)
    summaries = checkpoint_to_storage(_summarise_shingle_sets(texts, shingle_size))
    nodes = checkpoint_to_storage(_deduplicate_sets(summaries))
    edges = checkpoint_to_storage(
        voronoi.join(
            _find_block_members(texts, nodes, shingle_size, threshold),
            threshold,
            sets_per_task,
        )
    )

    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    matched_nodes = nodes.join(degrees, "node").join(
        connected_components(edges.select("node", "partner")), "node"
    )
    matched_nodes = checkpoint_to_storage(
        matched_nodes.select("node", "doc_id", "links", "component")
    )
    labelled_nodes = attach(
        matched_nodes,
        matched_nodes.groupBy("component").agg(F.min("doc_id").alias("lowest")),
        "component",
    )
    groups = nodes.join(
        labelled_nodes.select("node", "links", "lowest"), "node", "left"
    ).selectExpr(
        *SET_DIGEST,
        "coalesce(lowest, doc_id) AS lowest",
        "copies - 1 + coalesce(links, 0) AS links",
    )
    return attach(summaries, groups.filter("links > 0"), *SET_DIGEST).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(lowest, doc_id) AS component_id",
        "coalesce(links, 0) AS n_links",
        "text_hash",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_size: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each group, with all its columns. Texts without words are all kept.

    Rows with that id and identical text are deduplicated to one. Different texts that share the id are all kept.
    """
    matched = similarity_groups(documents, shingle_size, similarity).filter(
        "n_links > 0"
    )
    key_counts = checkpoint_to_storage(
        matched.groupBy(*ROW_KEY, expr("doc_id <=> component_id AS stays")).count()
    )
    unique_documents = without(documents, key_counts.filter("NOT stays OR count > 1"))
    duplicate_keys = key_counts.filter("stays AND count > 1").select(*ROW_KEY)
    if duplicate_keys.isEmpty():
        return unique_documents
    duplicate_keys, is_candidate = prepare_document_join(duplicate_keys)
    duplicates = documents.filter(is_candidate).join(
        duplicate_keys, row_key_join_condition(documents, duplicate_keys), "left_semi"
    )
    return unique_documents.union(
        duplicates.groupBy(*row_key(duplicates))
        .agg(first(struct("*")).alias("row"))
        .select("row.*")
    )
