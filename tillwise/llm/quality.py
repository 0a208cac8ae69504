"""Document quality filtering by perplexity under a model trained on trusted text, with per-language thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, expr, lit, log, percentile

from tillwise.llm import kneser_ney
from tillwise.llm.corpus import broadcast_if_small, prepare_document_join, without
from tillwise.llm.tasks import checkpoint_to_storage
from tillwise.operators.relational import attach

# Histogram bins per unit of log perplexity. Quantiles computed from the histogram are accurate to within 0.05%.
HISTOGRAM_RESOLUTION = 1000


def filter_trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents with quality 1 in ``labels``."""
    trusted_ids, prefilter = prepare_document_join(
        labels.filter("quality = 1").select("doc_id")
    )
    return documents.filter(prefilter).join(trusted_ids, "doc_id", "left_semi")


def _language_quantiles(
    scored: DataFrame, lower_quantile: float, upper_quantile: float
) -> DataFrame:
    log_bin = (
        F.round(log("perplexity") * HISTOGRAM_RESOLUTION) / HISTOGRAM_RESOLUTION
    ).alias("step")
    histogram = (
        scored.select("lang", "text_hash", log_bin)
        .distinct()
        .groupBy("lang", "step")
        .count()
    )
    return histogram.groupBy("lang").agg(
        exp(percentile("step", lower_quantile, col("count"))).alias("head_end"),
        exp(percentile("step", upper_quantile, col("count"))).alias("tail_start"),
    )


def classify(
    documents: DataFrame,
    model: kneser_ney.NgramModel,
    quantiles: tuple[float, float] = (1 / 3, 2 / 3),
    tolerance: float = 1.5,
    max_excess_nats: float = 40.0,
) -> DataFrame:
    """Return the output of :func:`kneser_ney.compute_perplexities` with ``bucket``, ``threshold`` and ``keep`` added.

    The two perplexity ``quantiles``, computed over all documents in a language, split it into head, middle and tail
    buckets. The rejection threshold is ``tolerance`` times the upper quantile, because the quantile alone would drop
    the same fraction of a clean corpus as of a noisy one. One unusual name can double a short text's perplexity, so a
    document is rejected only if its total log loss above the threshold exceeds ``max_excess_nats``. With
    ``tolerance=1`` and ``max_excess_nats=0``, the entire tail is rejected.

    Identical texts in a language get the same decision and count once towards its quantiles, so duplicates cannot skew
    them. A null language is treated as its own group. Texts without words have a null perplexity and bucket and are
    rejected.
    """
    scored = checkpoint_to_storage(kneser_ney.compute_perplexities(documents, model))
    with_quantiles = attach(
        scored,
        broadcast_if_small(
            checkpoint_to_storage(_language_quantiles(scored, *quantiles))
        ),
        "lang",
    )
    bucket = expr(
        """CASE WHEN perplexity <= head_end THEN 'head' WHEN perplexity <= tail_start THEN 'middle'
                            WHEN perplexity > tail_start THEN 'tail' END"""
    )
    threshold = col("tail_start") * tolerance
    excess_nats = (col("n_symbols") + 1) * log(col("perplexity") / threshold)
    keep = coalesce(excess_nats <= max_excess_nats, lit(False))
    return with_quantiles.select(
        *scored.columns,
        bucket.alias("bucket"),
        threshold.alias("threshold"),
        keep.alias("keep"),
    )


def drop_low_quality(documents: DataFrame, model: kneser_ney.NgramModel) -> DataFrame:
    """Drop the documents rejected by :func:`classify`, preserving all input columns."""
    return without(documents, classify(documents, model).filter("NOT keep"))
