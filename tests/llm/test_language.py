"""Tests for language identification: hand-computed back-off scores, edge cases and held-out accuracy."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import make_documents_df, generate_text, read_rows, write_corpus
from tests.support import assert_rows
from tillwise.llm import jobs, language
from tillwise.llm.corpus import in_fold


def test_backs_off_from_words_to_shorter_ngrams(spark):
    model = language.train(
        make_documents_df(spark, [(1, "ab ab ab cd", "xx"), (2, "ab ef ef ef", "yy")]),
        longest_ngram=2,
    )
    predictions = model.predict(pa.array(["AB!", "cd", "cdq", "qfq", "qqq"]))
    assert predictions["lang_pred"].to_pylist() == ["xx", "xx", "xx", "yy", "xx"]
    # Counts: word "ab" 3 vs 1; word "cd" and two bigrams of "cdq" 1 vs 0.5 (unseen); letter "f" 3 vs 0.5.
    assert predictions["score"].to_pylist() == pytest.approx(
        [3 / 4, 1 / 1.5, 1 / 1.5, 3 / 3.5, 1 / 2]
    )


def test_size_limited_model_handles_edge_case_rows(spark):
    training_rows = [
        (n, generate_text(n, lang=lang), lang)
        for n, lang in enumerate(["en", "en", "de", "ru"] * 8)
    ]
    model = language.train(
        make_documents_df(
            spark, [*training_rows, (50, None, "fr"), (51, "words", None)]
        ),
        max_entries=600,
    )
    assert (
        sum(len(table.gains.flatten()) for table in model.frequencies.values()) <= 600
    )
    mostly_german = f"{generate_text(61, 2000)} {generate_text(62, 50_000, 'de')}"
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 + 34 ́", "und"),
        ("漢字", "en"),
        (generate_text(60, 5, "ru").upper(), "ru"),
    ]
    cases += [(mostly_german, "de"), (mostly_german, "de"), ("schung" * 50_000, "de")]
    predictions = language.identify_languages(
        make_documents_df(spark, [(None, text, "fr") for text, _ in cases]), model
    ).collect()
    assert [row.lang_pred for row in predictions] == [expected for _, expected in cases]
    assert [row.score for row in predictions[:4]] == pytest.approx([0, 0, 0, 1 / 3])


def test_handles_empty_input(spark):
    untrained_model = language.train(make_documents_df(spark, []))
    assert language.identify_languages(
        make_documents_df(spark, []), untrained_model
    ).isEmpty()
    assert_rows(
        language.identify_languages(
            make_documents_df(spark, [(1, "text")]), untrained_model
        ).drop("text_hash"),
        [(1, "und", 0.0)],
    )


def test_job_excludes_held_out_documents_from_training(spark, tmp_path):
    docs_df = make_documents_df(spark, [(n, generate_text(n)) for n in range(12)])
    held_out_ids = {row.doc_id for row in docs_df.filter(in_fold(3, 1)).collect()}
    rows = [
        (
            (n, generate_text(n, lang="ru"), "ru")
            if n in held_out_ids
            else (n, generate_text(n), "en")
        )
        for n in range(12)
    ]
    predictions_df = jobs.language_id(
        spark, write_corpus(tmp_path, documents=make_documents_df(spark, rows))
    )
    assert held_out_ids
    assert_rows(predictions_df, [(n, n in held_out_ids, "en", 1.0) for n in range(12)])


def test_held_out_accuracy(spark, medium):
    true_labels = {row["doc_id"]: row["lang"] for row in read_rows(medium, "documents")}
    predictions = jobs.language_id(spark, medium).collect()
    assert len(predictions) == len(true_labels) and all(
        math.isfinite(row.score) and 0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )
