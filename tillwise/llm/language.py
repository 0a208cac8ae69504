"""Word-based language identification with character n-gram backoff (Jauhiainen, Lindén and Jauhiainen, 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word gets the
mean score of its longest known character n-grams, backing off to shorter n-grams until at least one matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, length, lit, when

from tillwise.llm.corpus import broadcast_if_small, select_keyed_texts
from tillwise.llm.tasks import checkpoint_to_storage, map_partitions, map_slices
from tillwise.llm.words import (
    to_list_array,
    character_ngrams,
    letter_words,
    list_parent_indices,
    positions_in,
    lengths_to_offsets,
)

UNDETERMINED = "und"

# Sentinel ``size`` for whole-word features.
WORD_FEATURE_SIZE = 0

# Longer words are represented only by their n-grams, which bounds the model's size in bytes as well as in entries.
MAX_WORD_LENGTH = 32

FEATURE_COUNTS_SCHEMA = "lang string, size int, feature string, count bigint"


@dataclass(frozen=True)
class FeatureFrequencies:
    """Features of one size, each with the ``languages`` it occurs in and its ``gains`` in those languages.

    A gain is the feature's log frequency relative to the penalty score for an unseen feature.
    """

    features: pa.Array
    languages: pa.ListArray
    gains: pa.ListArray

    def mean_gains(
        self, features: pa.Array, word_idx: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Add each word's mean gain over its known features to ``scores`` in place; return a mask of matched words."""
        feature_idx = positions_in(self.features, features)
        word_idx = word_idx[feature_idx >= 0]
        feature_idx = feature_idx[feature_idx >= 0]
        match_counts = np.bincount(word_idx, minlength=len(scores))
        languages = self.languages.take(feature_idx)
        rows = word_idx[list_parent_indices(languages)]
        gains = self.gains.take(feature_idx).flatten().to_numpy() / match_counts[rows]
        np.add.at(
            scores.reshape(-1),
            rows * scores.shape[1] + languages.flatten().to_numpy(),
            gains,
        )
        return match_counts > 0


@dataclass(frozen=True)
class LanguageModel:
    """The ``languages``, in descending order of training word count, and their ``frequencies`` by feature size."""

    languages: list[str]
    frequencies: dict[int, FeatureFrequencies]

    def _word_scores(self, words: pa.Array) -> np.ndarray:
        scores = np.zeros((len(words), len(self.languages)))
        unscored = np.arange(len(words))
        for size in sorted(
            self.frequencies, key=lambda size: (size != WORD_FEATURE_SIZE, -size)
        ):
            features = words.take(unscored)
            word_idx = np.arange(len(unscored))
            if size != WORD_FEATURE_SIZE:
                features, word_idx = character_ngrams(features, size)
            unscored = unscored[
                ~self.frequencies[size].mean_gains(
                    features, unscored[word_idx], scores
                )[unscored]
            ]
        return scores

    def predict(self, texts: pa.Array) -> dict:
        """Return ``lang_pred`` and ``score`` for a batch of texts."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        words, text_idx, word_idx = letter_words(texts)
        totals = np.column_stack(
            [
                np.bincount(text_idx, scores[word_idx], len(texts))
                for scores in self._word_scores(words).T
            ]
        )
        posterior = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\p{L}")
        predictions = pc.if_else(
            has_letter,
            pa.array(self.languages).take(totals.argmax(axis=1)),
            UNDETERMINED,
        )
        return {
            "lang_pred": predictions,
            "score": pc.if_else(has_letter, posterior, 0.0),
        }


def _count_words(batch: pa.RecordBatch) -> dict:
    words, text_idx, word_idx = letter_words(batch["text"])
    languages = batch["lang"].dictionary_encode()
    pairs, counts = np.unique(
        languages.indices.to_numpy().astype(np.int64)[text_idx] << 32 | word_idx,
        return_counts=True,
    )
    return {
        "lang": languages.dictionary.take(pairs >> 32),
        "text": words.take(pairs & 0xFFFFFFFF),
        "count": counts,
    }


def _count_ngrams(
    word_counts: Iterator[pa.RecordBatch], longest_ngram: int
) -> Iterator[dict]:
    for batch in word_counts:
        for size in range(1, longest_ngram + 1):
            ngrams, word_idx = character_ngrams(batch["text"], size)
            rows = pa.table(
                {
                    "lang": batch["lang"].take(word_idx),
                    "feature": ngrams,
                    "count": batch["count"].take(word_idx),
                }
            )
            totals = rows.group_by(["lang", "feature"], use_threads=False).aggregate(
                [("count", "sum")]
            )
            lang, feature, count = (
                totals[name].combine_chunks()
                for name in ("lang", "feature", "count_sum")
            )
            yield {
                "lang": lang,
                "size": np.full(len(lang), size),
                "feature": feature,
                "count": count,
            }


def _select_top_features(counts: DataFrame, max_entries: int) -> DataFrame:
    """Keep the most frequent features, splitting ``max_entries`` evenly across (language, size) groups.

    Each row includes its group's ``total`` count before pruning. The cutoff is computed from a histogram of the counts,
    so features are never sorted, and features with equal counts are kept or dropped together.
    """
    histogram = checkpoint_to_storage(
        counts.groupBy("lang", "size", "count").agg(F.count("*").alias("features"))
    )
    quota = max_entries // max(histogram.select("lang", "size").distinct().count(), 1)
    count_desc_window = Window.partitionBy("lang", "size").orderBy(desc("count"))
    ranked = histogram.withColumn("rank", F.sum("features").over(count_desc_window))
    cutoffs = ranked.groupBy("lang", "size").agg(
        F.min(when(col("rank") <= quota, col("count"))).alias("least"),
        expr("sum(count * features) AS total"),
    )
    return (
        counts.join(
            broadcast_if_small(checkpoint_to_storage(cutoffs)), ["lang", "size"]
        )
        .filter("count >= least")
        .drop("least")
    )


def _build_frequencies(entries: pa.Table, languages: list[str]) -> FeatureFrequencies:
    entries = entries.sort_by([("feature", "ascending"), ("lang", "ascending")])
    features = entries["feature"].combine_chunks().dictionary_encode()
    offsets = lengths_to_offsets(np.bincount(features.indices))
    count = entries["count"].to_numpy()
    total = entries["total"].to_numpy()
    # An unseen feature counts as half an occurrence in the language with the largest total.
    gains = np.log(count / total) - np.log(0.5 / total.max())
    lang_idx = positions_in(pa.array(languages), entries["lang"].combine_chunks())
    return FeatureFrequencies(
        features.dictionary,
        to_list_array(offsets, lang_idx),
        to_list_array(offsets, gains),
    )


def train(
    labelled_documents: DataFrame, longest_ngram: int = 4, max_entries: int = 1_000_000
) -> LanguageModel:
    """Train a model from per-language word and n-gram counts, ignoring rows with a null ``lang``.

    The model keeps each language's most frequent features, up to ``max_entries`` in total, so it is safe to broadcast.
    Pruned words are scored by their n-grams, like unseen words.
    """
    texts = (
        select_keyed_texts(labelled_documents, col("lang").cast("string"))
        .filter("lang IS NOT NULL")
        .select("lang", "text")
    )
    partial_counts = map_slices(
        texts, _count_words, "lang string, text string, count bigint"
    )
    word_counts = checkpoint_to_storage(
        partial_counts.groupBy("lang", "text").agg(F.sum("count").alias("count"))
    )
    ngram_counts = map_partitions(
        word_counts,
        lambda batches: _count_ngrams(batches, longest_ngram),
        FEATURE_COUNTS_SCHEMA,
    )
    ngram_counts = checkpoint_to_storage(
        ngram_counts.groupBy("lang", "size", "feature").agg(
            F.sum("count").alias("count")
        )
    )
    short_words = word_counts.filter(
        length("text") <= MAX_WORD_LENGTH
    ).withColumnRenamed("text", "feature")
    counts = ngram_counts.filter("feature != ' '").unionByName(
        short_words.withColumn("size", lit(WORD_FEATURE_SIZE))
    )

    entries = _select_top_features(counts, max_entries).toArrow()
    lang_totals = entries.group_by("lang").aggregate([("total", "min")])
    languages = lang_totals.sort_by(
        [("total_min", "descending"), ("lang", "ascending")]
    )["lang"].to_pylist()
    by_size = {
        size: entries.filter(pc.field("size") == size)
        for size in entries["size"].unique().to_pylist()
    }
    return LanguageModel(
        languages,
        {size: _build_frequencies(group, languages) for size, group in by_size.items()},
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``lang_pred`` and its posterior probability as ``score``.

    Predictions use the full text and no other columns. If a text has no letters or the model is empty, the result is
    ``und`` with score 0. Ties, such as for an unknown script, resolve to the language with the most training words.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    schema = "doc_id bigint, text_hash bigint, lang_pred string, score double"
    return map_slices(
        select_keyed_texts(documents),
        lambda batch: broadcast_model.value.predict(batch["text"]),
        schema,
    )
