"""Tests for the distributed Kneser-Ney model against a reference implementation, and for perplexity filtering."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import make_documents_df, generate_text, read_rows
from tests.support import assert_rows
from tillwise.llm import jobs, kneser_ney, quality
from tillwise.llm.corpus import read_corpus_table

NGRAM_ORDER = 4
TRUSTED_TEXTS = [
    generate_text(seed, lang=lang) for seed in range(30) for lang in ("en", "de")
] + ["", "so so so so 1984", None]


def reference_normalise(text: str | None) -> bytes:
    words = (text or "").encode().split()
    encoded_words = (
        b"\xfd" if word == prev_word else b" " + word
        for prev_word, word in zip([None, *words], words, strict=False)
    )
    return re.sub(rb"\d", b"0", b"".join(encoded_words)[1:])


class ReferenceKneserNeyModel:
    def __init__(self, texts: list[str | None]):
        normalised_texts = [
            re.sub(b"\xfd+", b"\xfd", reference_normalise(text))
            for text in texts
            if reference_normalise(text)
        ]
        counts = Counter(
            ngram for text in normalised_texts for ngram in self.grams(text)
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        for order in range(NGRAM_ORDER, 0, -1):
            n = Counter(counts.values())
            estimated_discounts = [0]
            if all(n[count] for count in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                estimated_discounts = [
                    1 - 2 * y * n[2] / n[1],
                    2 - 3 * y * n[3] / n[2],
                    3 - 4 * y * n[4] / n[3],
                ]
            self.discounts[order] = [
                0,
                *(
                    estimated_discounts
                    if min(estimated_discounts) > 0
                    else (0.5, 1, 1.5)
                ),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def grams(text: bytes) -> list[bytes]:
        padded = b"\xfe" * (NGRAM_ORDER - 1) + text + b"\xff"
        return [padded[start : start + NGRAM_ORDER] for start in range(len(text) + 1)]

    def probability(self, ngram: bytes) -> float:
        if not ngram:
            return 1 / 256
        lower_order_prob = self.probability(ngram[1:])
        next_counts = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not next_counts:
            return lower_order_prob
        count, backoff_mass = next_counts.get(ngram[-1], 0), sum(
            discounts[min(count, 3)] for count in next_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(next_counts.values())

    def perplexity(self, text: str | None) -> float | None:
        log_probs = [
            math.log(self.probability(ngram))
            for ngram in self.grams(reference_normalise(text))
        ]
        return (
            math.exp(-sum(log_probs) / len(log_probs))
            if reference_normalise(text)
            else None
        )


@pytest.fixture(scope="module")
def model(spark):
    return kneser_ney.train(
        make_documents_df(spark, enumerate(TRUSTED_TEXTS)), NGRAM_ORDER
    )


def test_perplexities_match_reference_across_blocks(spark, model):
    reference = ReferenceKneserNeyModel(TRUSTED_TEXTS)
    for context in (b"ing", b"\xfe\xfe\xfe", b"zzz"):
        assert sum(
            reference.probability(context + bytes([symbol])) for symbol in range(256)
        ) == pytest.approx(1)
    assert list(model.discounts[NGRAM_ORDER]) == pytest.approx(
        reference.discounts[NGRAM_ORDER]
    )
    assert tuple(model.discounts[NGRAM_ORDER, 1:]) != kneser_ney.FALLBACK_DISCOUNTS

    texts = [
        TRUSTED_TEXTS[0],
        generate_text(99),
        generate_text(98, lang="ru"),
        "a",
        "la la la\n\n 2024",
        "",
        " \t",
        None,
        generate_text(97, 5000),
    ]
    rows = [*enumerate(texts), (1, texts[1]), (1, "another text"), (None, "no id")]
    scored_df = kneser_ney.compute_perplexities(
        make_documents_df(spark, rows), model, block_bytes=3000
    )
    assert_rows(
        scored_df.select("doc_id", "perplexity"),
        [(doc_id, reference.perplexity(text)) for doc_id, text in rows],
    )


def test_text_exceeding_lookup_batch_size_is_fully_scored(spark, model):
    reference = ReferenceKneserNeyModel(TRUSTED_TEXTS)
    text = f"{generate_text(1, 50_000)} {generate_text(2, 9000, 'ru')}"
    ngram_counts = Counter(reference.grams(reference_normalise(text)))
    assert ngram_counts.total() > kneser_ney.GRAMS_PER_LOOKUP
    mean_log_prob = (
        sum(
            count * math.log(reference.probability(ngram))
            for ngram, count in ngram_counts.items()
        )
        / ngram_counts.total()
    )
    scored_df = kneser_ney.compute_perplexities(
        make_documents_df(spark, [(1, text)]), model
    )
    assert_rows(scored_df.select("perplexity"), [(math.exp(-mean_log_prob),)])


def test_duplicate_rows_are_preaggregated_and_spread_across_blocks(spark, model):
    rows = [(1, generate_text(1))] * 4000 + [(2, generate_text(2))]
    docs_df = make_documents_df(spark, rows).repartition(8)
    partitioned_rows = (
        kneser_ney.partition_into_blocks(docs_df, 16).where("doc_id = 1").collect()
    )
    assert (
        len(partitioned_rows) == 8 and len({row.block for row in partitioned_rows}) >= 4
    )
    scored_df = kneser_ney.compute_perplexities(docs_df, model)
    reference = ReferenceKneserNeyModel(TRUSTED_TEXTS)
    expected = [
        (doc_id, reference.perplexity(text), count)
        for (doc_id, text), count in Counter(rows).items()
    ]
    assert_rows(scored_df.groupBy("doc_id", "perplexity").count(), expected)


def test_texts_are_shuffled_once(spark, model, small, capsys):
    scored_df = kneser_ney.compute_perplexities(
        read_corpus_table(spark, small, "documents"), model
    )
    scored_df.collect()
    scored_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert final_plan.count("MapInArrow") == 1 and "ReusedExchange" in final_plan


def test_computes_thresholds_per_language(spark, model):
    rows = [
        (n, generate_text(100 + n, lang=lang), lang)
        for n, lang in enumerate(["en", "de", "ru"] * 9)
    ]
    rows += [(50, generate_text(50, lang="ru"), "en"), (51, generate_text(51), None)]
    result_pdf = quality.classify(make_documents_df(spark, rows), model).toPandas()
    assert list(result_pdf[~result_pdf.keep].doc_id) == [50]
    for _, lang_pdf in result_pdf.groupby("lang", dropna=False):
        np.testing.assert_allclose(
            lang_pdf.threshold,
            1.5 * np.exp(np.log(lang_pdf.perplexity).quantile(2 / 3)),
            rtol=1e-3,
        )
    assert Counter(result_pdf[result_pdf.lang == "de"].bucket) == {
        "head": 3,
        "middle": 3,
        "tail": 3,
    }


def test_drops_low_quality_and_blank_texts_and_preserves_columns(spark, model):
    clean_rows = [(n, generate_text(200 + n)) for n in range(15)]
    clean_rows += [
        (0, generate_text(200)),
        (None, generate_text(1)),
        (20, "Qxz"),
        (21, generate_text(2, 9000)),
    ]
    low_quality_rows = [
        (30, generate_text(3).upper()),
        (31, generate_text(4).replace(" ", "### ")),
        (32, "thing " * 200),
    ]
    low_quality_rows += [(None, "%%% " + "$#" * 90)]
    docs_df = make_documents_df(
        spark, clean_rows + low_quality_rows + [(40, ""), (41, None), (42, "\n")]
    )
    filtered_df = quality.drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df.select("doc_id", "text"), clean_rows)


def test_duplicate_texts_do_not_skew_threshold(spark, model):
    rows = [
        (n, generate_text(300 + n) if n < 10 else "%%% " + "$#" * 90)
        for n in range(100)
    ]
    assert_rows(
        quality.classify(make_documents_df(spark, rows), model)
        .where("keep")
        .select("doc_id"),
        zip(range(10)),
    )


def test_handles_empty_input(spark, model):
    empty_df = make_documents_df(spark, [])
    assert quality.classify(empty_df, model).isEmpty()
    untrained_result_df = quality.classify(
        make_documents_df(spark, [(1, "any text")]), kneser_ney.train(empty_df)
    )
    assert_rows(untrained_result_df.select("perplexity", "keep"), [(256, True)])


def test_job_matches_quality_labels(spark, medium):
    keep_by_id = {
        row.doc_id: row.keep for row in jobs.perplexity_quality(spark, medium).collect()
    }
    high_quality_kept, low_quality_kept = (
        [
            keep_by_id[row["doc_id"]]
            for row in read_rows(medium, "labels")
            if row["quality"] == label
        ]
        for label in (1, 0)
    )
    assert np.mean(high_quality_kept) >= 0.99 and np.mean(low_quality_kept) <= 0.05
