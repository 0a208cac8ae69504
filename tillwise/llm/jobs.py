"""Batch jobs that run the corpus operators on full tables. Each takes a Spark session and the corpus location."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    concat_ws,
    count_if,
    lit,
    sha2,
    sort_array,
    struct,
    when,
)

from tillwise.errors import TillwiseError
from tillwise.llm import (
    bpe,
    decontamination,
    jaccard_join,
    kneser_ney,
    language,
    neighbours,
    quality,
    secret_scan,
    token_files,
    toxicity,
    url_filter,
)
from tillwise.llm.corpus import (
    ROW_KEY,
    in_fold,
    read_corpus_table,
    row_key,
    read_partitioned_documents,
)
from tillwise.operators.relational import attach
from tillwise.sources.scratch import resolve_output_dir

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"

# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def resolve_tokenizer_path(name: str) -> str:
    """Resolve a relative path against ``TOKENIZER_DIR``. Absolute paths are returned unchanged."""
    if not os.path.isabs(name) and "TOKENIZER_DIR" not in os.environ:
        raise TillwiseError(
            f"give the absolute path of {name}, or set TOKENIZER_DIR to its folder"
        )
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)


def train_trusted_model(spark: SparkSession, corpus: str) -> kneser_ney.NgramModel:
    """Train a language model on all documents in the corpus that are labelled as high quality."""
    documents = read_partitioned_documents(spark, corpus)
    labels = read_corpus_table(spark, corpus, "labels")
    return kneser_ney.train(quality.filter_trusted_documents(documents, labels))


def perplexity_quality(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's perplexity under a model trained on high-quality documents, and flag whether to keep it."""
    return quality.classify(
        read_partitioned_documents(spark, source), train_trusted_model(spark, source)
    ).drop("text_hash")


def nearest_neighbours(
    spark: SparkSession, source: str, every: int = 50, k: int = 5
) -> DataFrame:
    """Find the k nearest neighbours by cosine similarity for each embedding whose id is a multiple of ``every``."""
    vectors = read_corpus_table(spark, source, "embeddings")
    results = neighbours.search(
        neighbours.build_index(vectors), vectors.filter(col("vec_id") % every == 0), k
    )
    return results.orderBy("query_id", "rank")


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage, allowing a few word substitutions."""
    documents = read_partitioned_documents(spark, source)
    benchmark = read_corpus_table(spark, source, "benchmark")
    return decontamination.flag_contaminated(documents, benchmark)


def language_id(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents; the rest are held out."""
    documents = read_partitioned_documents(spark, source)
    is_held_out = in_fold(3, 1)
    predictions = language.identify_languages(
        documents, language.train(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def jaccard_groups(
    spark: SparkSession, source: str, shingle_size: int = 3, similarity: float = 0.9
) -> DataFrame:
    """Group near-duplicates by word-shingle Jaccard similarity, returning each document's group and match count."""
    return jaccard_join.similarity_groups(
        read_partitioned_documents(spark, source), shingle_size, similarity
    ).drop("text_hash")


def toxicity_scores(
    spark: SparkSession, source: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's toxicity with a model trained on three quarters of the labels; the rest are held out."""
    documents = read_partitioned_documents(spark, source)
    labels = read_corpus_table(spark, source, "labels")
    is_held_out = in_fold(4, 2)
    scored = toxicity.score(
        documents, toxicity.train(documents, labels.filter(~is_held_out)), threshold
    )
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def bpe_round_trip(
    spark: SparkSession, source: str, ranks: str = RANK_FILE
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of the token ids and decoded bytes."""
    results = bpe.round_trip(
        read_partitioned_documents(spark, source), resolve_tokenizer_path(ranks)
    )
    return results.selectExpr(
        "doc_id",
        "BIGINT(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its host and path."""
    return url_filter.apply_url_rules(
        read_corpus_table(spark, source, "pages"),
        url_filter.create_rules_df(spark, URL_RULES),
    )


def token_file_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizer: str = TOKENIZER_FILE,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents to Arrow files as packed token sequences, then read back and summarise each document."""
    output_dir = resolve_output_dir(spark, target, "tokens")
    token_files.write(
        read_corpus_table(spark, source, "documents"),
        resolve_tokenizer_path(tokenizer),
        output_dir,
        end_id,
    )
    exported_documents = token_files.read_documents(spark, output_dir)
    return exported_documents.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """List the credential spans in each document, with counts by kind and by status (likely live or common example)."""
    documents = read_corpus_table(spark, source, "documents")
    kind_order = array_position(
        lit([detector.kind for detector in secret_scan.DETECTORS]), col("kind")
    )
    span = struct(
        "start", kind_order, concat_ws(":", "kind", "start", "end").alias("label")
    )

    def concat_span_labels(condition: Column) -> Column:
        return array_join(sort_array(collect_list(when(condition, span)))["label"], ",")

    kind_counts = {
        f"n_{kind}": count_if(col("kind") == kind) for kind in secret_scan.BASE_KINDS
    }
    status_counts = {
        f"n_{name}": count_if(col("status") == name)
        for name in (secret_scan.LIVE, secret_scan.EXAMPLE)
    }
    span_lists = {
        "base": concat_span_labels(col("kind").isin(*secret_scan.BASE_KINDS)),
        "spans": concat_span_labels(lit(True)),
    }
    by_document = secret_scan.find_secrets(documents).groupBy(*ROW_KEY)
    summaries = by_document.agg(
        *(
            column.alias(name)
            for name, column in (kind_counts | status_counts | span_lists).items()
        )
    )
    report = attach(documents.select(*row_key(documents)), summaries, *ROW_KEY)
    report = report.fillna(0, [*kind_counts, *status_counts]).fillna(
        "", list(span_lists)
    )
    return report.select(
        "doc_id",
        *kind_counts,
        sha2("base", 256).alias("base_sha256"),
        "spans",
        *status_counts,
    )
