"""Blocking for the Jaccard join: group shingle sets so that matching sets always share a block (``island``).

Unrelated documents are all at a Jaccard distance of almost 1, from each other and from any pivot, so the triangle
inequality cannot prune them. Pigeonhole signatures and prefix filtering can. Neither compares documents or enumerates
pairs: candidate sets are only connected transitively, with one edge per shared key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, row_number

from tillwise.llm.components import connected_components
from tillwise.llm.shingles import JaccardThreshold, set_digests, shingle_sets
from tillwise.llm.tasks import checkpoint_to_storage, map_slices
from tillwise.llm.words import sorted_distinct
from tillwise.operators.relational import attach


def compute_signatures(shingles: np.ndarray, threshold: JaccardThreshold) -> np.ndarray:
    """Compute blocking keys such that any two sets that meet the threshold share at least one.

    Shingles are hash-partitioned into buckets. Sets that differ in d shingles differ in at most d buckets, so their
    d + 1 largest buckets include one with equal contents. A bucket holds several shingles, which makes false positives
    rare. The bucket count depends on the power of two above the smaller set's size, so a set also emits signatures for
    each size class down to that of its smallest possible match.
    """
    size, keys = len(shingles), [shingles[:0]]
    for size_class in range(
        max(threshold.least_overlap(size).bit_length(), 1), size.bit_length() + 1
    ):
        max_size = 2**size_class - 1
        num_buckets = 3 * (threshold.most_differences(max_size) + 1) // 2
        bucket_ids = shingles % num_buckets
        bucket_hashes = np.arange(num_buckets) + (size_class << 56)
        np.add.at(bucket_hashes, bucket_ids, shingles)
        buckets_by_size = np.argsort(
            -np.bincount(bucket_ids, minlength=num_buckets), kind="stable"
        )
        keys.append(
            bucket_hashes[
                buckets_by_size[: threshold.most_differences(min(size, max_size)) + 1]
            ]
        )
    return np.concatenate(keys)


def _emit_signatures(
    texts: pa.Array, shingle_size: int, threshold: JaccardThreshold
) -> dict:
    """Emit each distinct signature once per slice to avoid hot keys in the shuffle.

    Other sets with that signature connect to the first via postings under its set key. Each set also emits its own key.
    """
    sets = list(
        {
            shingles.tobytes(): shingles
            for shingles in shingle_sets(texts, shingle_size)
            if len(shingles)
        }.values()
    )
    set_keys = set_digests(sets)[:, 0]
    signatures = [compute_signatures(shingles, threshold) for shingles in sets]
    set_idx = np.repeat(np.arange(len(sets)), np.fromiter(map(len, signatures), int))
    keys, first_idx, key_idx = np.unique(
        np.concatenate([set_keys[:0], *signatures]),
        return_index=True,
        return_inverse=True,
    )
    packed_edges = np.concatenate(
        [
            set_idx[first_idx][key_idx] * len(sets) + set_idx,
            np.arange(len(sets)) * (len(sets) + 1),
        ]
    )
    src_idx, dst_idx = np.divmod(sorted_distinct(packed_edges), max(len(sets), 1))
    return {
        "key": np.append(keys, set_keys[src_idx]),
        "set_key": set_keys[np.append(set_idx[first_idx], dst_idx)],
    }


def block_by_signature(
    texts: DataFrame, shingle_size: int, threshold: JaccardThreshold
) -> DataFrame:
    """Return ``set_key`` and block id (``island``) for each set that shares a signature with a different set."""
    postings = map_slices(
        texts,
        lambda batch: _emit_signatures(batch["text"], shingle_size, threshold),
        "key bigint, set_key bigint",
    )
    edges = postings.select("set_key", F.min("set_key").over(Window.partitionBy("key")))
    return connected_components(edges).toDF("set_key", "island")


def block_by_rare_shingles(
    members: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return ``node`` and block id (``island``) for ``members`` that share one of their rarest ``shingles``.

    This is prefix filtering: matching sets share at least k shingles, so each can ignore its k - 1 most frequent. It
    splits blocks connected only by a common passage, at the cost of shuffling every shingle of their members.
    """
    postings = members.select(
        "node", F.size("shingles").alias("size"), explode("shingles").alias("shingle")
    )
    shared_postings = attach(
        postings,
        postings.groupBy("shingle").count().filter("count > 1"),
        "shingle",
        how="inner",
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    ranked = shared_postings.withColumn(
        "position", row_number().over(frequency_window).cast("bigint")
    )
    rare_postings = ranked.filter(
        threshold.links(col("position"), col("size").cast("bigint"))
    )
    rare_postings = checkpoint_to_storage(rare_postings.select("node", "shingle"))
    edges = attach(
        rare_postings,
        rare_postings.groupBy("shingle").agg(F.min("node").alias("leader")),
        "shingle",
    )
    return connected_components(edges.select("node", "leader")).toDF("node", "island")
