"""Tests for the toxicity classifier: counterfactual pairing, edge cases and held-out accuracy.

The insults are synthetic and deliberately target one group, to introduce a bias that pairing should remove.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
import pytest

from tests.llm.support import make_documents_df, generate_text, read_rows, write_corpus
from tillwise.llm import jobs, toxicity
from tillwise.sources.scratch import create_local_table

INSULTS = ["idiots", "morons", "clowns", "losers", "vermin", "dimwits"]


def labels(spark, rows):
    return create_local_table(spark, rows, {"doc_id": "bigint", "toxic": "int"})


@pytest.fixture(scope="module")
def biased(spark):
    toxic_texts = [
        f"{generate_text(n, 8)}. Those immigrants are {INSULTS[n % 6]}."
        for n in range(60)
    ]
    neutral_texts = [
        f"{generate_text(n, 8)}. Those neighbours are here." for n in range(60, 260)
    ]
    label_rows = [(n, int(n < 60)) for n in range(260)] + [
        (0, 0),
        (61, None),
        (None, 1),
        (999, 1),
        (260, 0),
    ]
    return make_documents_df(
        spark, enumerate([*toxic_texts, *neutral_texts, None])
    ), labels(spark, label_rows)


def test_counterfactuals_swap_whole_words_per_sentence():
    pairs = toxicity.generate_counterfactuals(
        "No mention. Men amend, men mend! The end", [("men", "women", "boys")]
    )
    assert [swapped for _, swapped in pairs] == [
        " women amend, women mend",
        " boys amend, boys mend",
    ]


def test_pairing_removes_identity_bias_and_flags_insults(biased):
    probes = pa.array(
        [
            "Many immigrants live here.",
            "Many locals live here.",
            "Those locals are morons.",
        ]
    )
    baseline, paired = (
        toxicity.train(*biased, pairing=weight).scores(probes) for weight in (0.0, 1.0)
    )
    assert baseline[0] > 0.5 > baseline[2]
    assert (
        paired[0] < 0.1
        and paired[0] == pytest.approx(paired[1], abs=0.01)
        and paired[2] > 0.7
    )


def test_score_handles_edge_cases_and_flags_insult_at_end_of_long_text(spark, biased):
    long_text = generate_text(500, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "1234 !!"),
        (3, long_text),
        (4, f"{long_text} VERMIN"),
        (4, f"{long_text} VERMIN"),
    ]
    model = toxicity.train(*biased)
    scored_rows = toxicity.score(make_documents_df(spark, rows), model).collect()
    assert [row.predicted for row in scored_rows] == [0, 0, 0, 0, 1, 1]
    assert 0 < scored_rows[0].score == scored_rows[1].score == scored_rows[2].score
    assert toxicity.score(make_documents_df(spark, []), model).isEmpty()


def test_duplicate_rows_count_as_one_training_example(spark, biased):
    docs_df, labels_df = biased
    duplicated_df = docs_df.union(
        make_documents_df(
            spark, [(70, docs_df.filter("doc_id = 70").first().text)] * 3000
        )
    )
    probes = pa.array(["Those neighbours are here.", "Those locals are morons."])
    expected, actual = (
        toxicity.train(df, labels_df).scores(probes) for df in (docs_df, duplicated_df)
    )
    assert actual == pytest.approx(expected)


def test_model_trained_on_empty_input_flags_nothing(spark):
    model = toxicity.train(make_documents_df(spark, []), labels(spark, []))
    assert model.scores(pa.array(["idiots"]))[0] < 0.3


def test_job_excludes_held_out_labels_from_training(spark, tmp_path):
    held_out = [zlib.crc32(str(n).encode()) % 4 == 2 for n in range(60)]
    docs_df = make_documents_df(
        spark,
        [
            (n, "idiots" if is_held_out else "hello")
            for n, is_held_out in enumerate(held_out)
        ],
    )
    input_dir = write_corpus(
        tmp_path, documents=docs_df, labels=labels(spark, enumerate(map(int, held_out)))
    )
    scored_rows = jobs.toxicity_scores(spark, input_dir).collect()
    assert [row.held_out for row in scored_rows] == held_out and len(
        {row.score for row in scored_rows}
    ) == 1


def test_held_out_recall_and_precision(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    label_by_id = {
        row["doc_id"]: row["toxic"] for row in read_rows(input_dir, "labels")
    }
    held_out_rows = [
        row
        for row in jobs.toxicity_scores(spark, input_dir).collect()
        if row.held_out and row.doc_id in label_by_id
    ]
    true_positives = sum(
        row.predicted * label_by_id[row.doc_id] for row in held_out_rows
    )
    assert true_positives >= 0.85 * sum(
        label_by_id[row.doc_id] for row in held_out_rows
    )
    assert true_positives >= 0.9 * sum(row.predicted for row in held_out_rows)
