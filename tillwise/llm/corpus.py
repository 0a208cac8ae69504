"""Helpers for reading corpus tables and joining operator results back to the documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    xxhash64,
)

from tillwise.operators.relational import build_bloom_filter
from tillwise.sources.files import Location

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}

ROW_KEY = ("doc_id", "text_hash")

# Tables of fixed-width keys with at most this many rows are broadcast to avoid shuffling the document text.
BROADCAST_KEYS = 500_000

# A single-file documents table up to SINGLE_FILE_MAX_BYTES is repartitioned, with at least MIN_TASK_BYTES per task.
SINGLE_FILE_MAX_BYTES = 128 * 2**20
MIN_TASK_BYTES = 2**20


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``<source>/<name>.parquet``, which is expected to have at least the columns listed in ``TABLES``."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def read_partitioned_documents(
    spark: SparkSession, source: str, least_task_bytes: int = MIN_TASK_BYTES
) -> DataFrame:
    """Read the ``documents`` table, partitioned for compute-heavy processing.

    Only one task can read a Parquet row group, and a single small file often has just one, leaving the other cores
    idle. Such a file is repartitioned. Any other table is returned as is, so the shuffle size is bounded.
    """
    documents = read_corpus_table(spark, source, "documents")
    location = Location(spark, f"{source}/documents.parquet")
    if (
        location.exists()
        and location.is_file()
        and 2 * least_task_bytes <= location.size() <= SINGLE_FILE_MAX_BYTES
    ):
        return documents.repartition(
            min(
                location.size() // least_task_bytes,
                spark.sparkContext.defaultParallelism,
            )
        )
    return documents


def clean_text(documents: DataFrame) -> Column:
    """Clean ``text`` for all operators: null becomes empty and invalid UTF-8 becomes the replacement character."""
    return make_valid_utf8(coalesce(documents["text"].cast("string"), lit("")))


def row_key(documents: DataFrame) -> list[Column]:
    """Return the row key columns, ``doc_id`` and ``text_hash``."""
    return [
        documents["doc_id"].cast("bigint").alias("doc_id"),
        xxhash64(documents["text"]).alias("text_hash"),
    ]


def select_keyed_texts(documents: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select each document's row key and cleaned text, plus any extra columns."""
    return documents.select(
        *row_key(documents), clean_text(documents).alias("text"), *extra_columns
    )


def row_key_join_condition(documents: DataFrame, results: DataFrame) -> Column:
    """Build the condition for joining documents to results on the row key, null-safe on ``doc_id``."""
    doc_id, text_hash = row_key(documents)
    return doc_id.eqNullSafe(results["doc_id"]) & (text_hash == results["text_hash"])


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_KEYS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``limit`` rows. It is read twice, so it should be materialised."""
    return broadcast(df) if df.count() <= limit else df


def prepare_document_join(
    results: DataFrame, num_entries: int | None = None
) -> tuple[DataFrame, Column]:
    """Return ``results`` prepared for a join to documents, and a predicate that selects the candidate documents.

    ``results`` should be materialised and have a bigint ``doc_id``. It is broadcast if ``num_entries`` (by default its
    row count) is small. Otherwise the predicate is a Bloom filter, which keeps non-candidate texts out of the shuffle.
    """
    if (results.count() if num_entries is None else num_entries) <= BROADCAST_KEYS:
        return broadcast(results), lit(True)
    return results, build_bloom_filter(results, "BIGINT(doc_id)")


def without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join documents against ``rejected`` on the row key, preserving all document columns."""
    rejected_keys, is_candidate = prepare_document_join(rejected.select(*ROW_KEY))
    unmatched = documents.filter(is_candidate).join(
        rejected_keys, row_key_join_condition(documents, rejected_keys), "left_anti"
    )
    return unmatched.union(documents.filter(~is_candidate))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )
