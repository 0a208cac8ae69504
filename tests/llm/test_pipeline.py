"""End-to-end pipeline tests on a corpus that exercises every stage. The test credential is fake."""

from __future__ import annotations

import hashlib

import corpus_pipeline
from tests.llm.support import make_documents_df, generate_text, write_corpus
from tests.support import assert_rows
from tillwise.sources.scratch import create_local_table

BENCHMARK_QUESTION = generate_text(500, 20)


def write_test_corpus(spark, output_dir, rows) -> str:
    labels_df = create_local_table(
        spark, [(n, 1) for n in range(20)], {"doc_id": "bigint", "quality": "int"}
    )
    benchmark_df = create_local_table(
        spark, [(1, BENCHMARK_QUESTION)], {"item_id": "bigint", "text": "string"}
    )
    return write_corpus(
        output_dir,
        documents=make_documents_df(spark, rows),
        labels=labels_df,
        benchmark=benchmark_df,
    )


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 150)) for n in range(30)] + [
        (30, generate_text(30, 30_000), None, None),
        (None, generate_text(31)),
    ]
    low_quality_rows = [(40, generate_text(40).upper()), (41, ""), (42, None)]
    duplicate_rows = [
        clean_rows[0],
        (50, clean_rows[1][1]),
        (51, clean_rows[2][1] + " thing"),
    ]
    contaminated_row = (
        60,
        f"{generate_text(60)} {BENCHMARK_QUESTION} {generate_text(61)}",
    )
    secret_template = generate_text(70, 900) + " {}"
    corpus_dir = write_test_corpus(
        spark,
        tmp_path,
        [
            *clean_rows,
            *low_quality_rows,
            *duplicate_rows,
            contaminated_row,
            (70, secret_template.format("token=a1B2c3D4e5F6")),
        ],
    )

    retained_rows = [*clean_rows, (70, secret_template.format("<SECRET>"))]
    result_df = corpus_pipeline.run_pipeline(spark, corpus_dir)
    expected = [
        (row[0], hashlib.sha256(row[1].encode()).hexdigest()) for row in retained_rows
    ]
    assert_rows(result_df.select("doc_id", "decoded_sha256"), expected)
    assert result_df.filter("n_tokens = 0 OR n_tokens != size(token_ids)").isEmpty()


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(
        spark, write_test_corpus(spark, tmp_path, [])
    ).isEmpty()
