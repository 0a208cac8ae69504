"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, redaction and byte-level BPE.

Each stage takes a SparkSession, the previous stage's output and the directory of the corpus tables. All stages except
the last preserve the input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from tillwise.llm import bpe, decontamination, jaccard_join, jobs, quality, secret_scan
from tillwise.llm.corpus import read_corpus_table
from tillwise.llm.tasks import checkpoint_to_storage


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or unusually high perplexity for their language."""
    return quality.drop_low_quality(docs, jobs.train_trusted_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs, shingle_size=5, similarity=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item. Null and empty texts are retained."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, except example values shared by many owners. No rows are dropped."""
    return secret_scan.redact(docs, secret_scan.find_secrets(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and the decoded text's SHA-256. Null text yields no tokens."""
    tokenized_df = bpe.round_trip(docs, jobs.resolve_tokenizer_path(jobs.RANK_FILE))
    n_tokens = size("token_ids").cast("bigint").alias("n_tokens")
    return tokenized_df.select(
        "doc_id", "token_ids", n_tokens, sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokenization", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
    return docs
