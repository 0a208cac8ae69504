"""Tests for token file layout and contents, using the tokenizers library as the reference encoder."""

from __future__ import annotations

import shutil
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import make_documents_df, generate_text, read_rows
from tests.support import assert_rows
from tillwise.llm import jobs, token_files
from tillwise.session import session_settings

END_ID = 2


def load_reference_encoder(path: str):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def expected_documents(rows: list[tuple], tokenizer_path: str) -> list[tuple]:
    encode = load_reference_encoder(tokenizer_path)
    offset = 0
    expected = []
    for doc_id, text in rows:
        ids = np.array([*encode(text), END_ID], "<u4")
        expected.append((doc_id, offset, len(ids), ids.tobytes()))
        offset += len(ids)
    return expected


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return jobs.resolve_tokenizer_path(jobs.TOKENIZER_FILE)


@pytest.fixture(scope="module", params=[jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    path = jobs.resolve_tokenizer_path(request.param)
    return token_files.TextEncoder(
        Path(path).read_text(encoding="utf-8")
    ), load_reference_encoder(path)


@settings(deadline=None, max_examples=200, database=None)
@given(st.lists(st.text(" \n\t\r\x1c\x85\xa0    　'sal1.é—漢"), min_size=1, max_size=6))
def test_splitting_on_spaces_preserves_token_ids(encoders, texts):
    encoder, reference_encode = encoders
    assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == [
        reference_encode(text) for text in texts
    ]


def test_edge_case_rows_round_trip_across_multiple_files(spark, tokenizer, tmp_path):
    rows = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        (1, "# is the end id, <|endoftext|> is text"),
        (2, "twice"),
    ]
    rows += [
        (2, "twice"),
        (3, generate_text(3, 500_000)),
        *((n, generate_text(n, n)) for n in range(4, 60)),
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        token_files.write(
            make_documents_df(spark, rows[::-1]),
            tokenizer,
            str(tmp_path),
            END_ID,
            sequence_length=64,
        )
    manifest = token_files.read_manifest(spark, str(tmp_path)).collect()
    shutil.copy(
        tmp_path / manifest[0].file, tmp_path / "sequences/left-by-a-failed-task.arrows"
    )
    assert_rows(
        token_files.read_documents(spark, str(tmp_path)),
        expected_documents(rows, tokenizer),
    )

    assert len(manifest) > 1 and manifest[1].first_sequence == manifest[0].n_sequences
    for entry in manifest:
        allocated_before = pa.total_allocated_bytes()
        sequences = token_files.open_sequences(str(tmp_path), entry.file)
        assert pa.total_allocated_bytes() <= allocated_before
        assert sequences.schema.field("input_ids").type == pa.list_(pa.uint16(), 64)
        mask = sequences["attention_mask"].combine_chunks().flatten()
        assert (
            mask[: entry.n_tokens].false_count == 0
            and mask.false_count == -entry.n_tokens % 64
        )


def test_sequence_dataset_supports_zero_copy_random_access(spark, tokenizer, tmp_path):
    rows = [(n, generate_text(n, n)) for n in range(40)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        token_files.write(
            make_documents_df(spark, rows),
            tokenizer,
            str(tmp_path),
            END_ID,
            sequence_length=16,
        )
    dataset = token_files.SequenceDataset(str(tmp_path), open_files=2)
    allocated_before = pa.total_allocated_bytes()
    reversed_seqs = [dataset[-i] for i in range(1, len(dataset) + 1)]
    assert pa.total_allocated_bytes() <= allocated_before
    assert {len(column) for seq in reversed_seqs for column in seq.values()} == {16}
    ids = np.concatenate(
        [seq["input_ids"].filter(seq["attention_mask"]) for seq in reversed_seqs[::-1]],
        dtype="<u4",
    )
    assert ids.tobytes() == b"".join(
        document[3] for document in expected_documents(rows, tokenizer)
    )
    with pytest.raises(IndexError):
        dataset[len(dataset)]


def test_reading_file_with_missing_last_batch_raises(spark, tokenizer, tmp_path):
    token_files.write(
        make_documents_df(spark, [(1, "a" + " a" * 20)]),
        tokenizer,
        str(tmp_path),
        END_ID,
        sequence_length=16,
    )
    (path,) = (tmp_path / "sequences").iterdir()
    first_batch, _ = pa.ipc.open_stream(path.read_bytes())
    with pa.ipc.new_stream(str(path), first_batch.schema) as writer:
        writer.write_batch(first_batch)
    with pytest.raises(Exception, match="does not hold the 22 ids"):
        token_files.read_documents(spark, str(tmp_path)).collect()


def test_write_accepts_empty_input_and_rejects_existing_output(
    spark, tokenizer, tmp_path
):
    token_files.write(make_documents_df(spark, []), tokenizer, str(tmp_path), END_ID)
    assert token_files.read_documents(spark, str(tmp_path)).isEmpty()
    assert len(token_files.SequenceDataset(str(tmp_path))) == 0
    with pytest.raises(Exception, match="already exists"):
        token_files.write(
            make_documents_df(spark, [(1, "text")]), tokenizer, str(tmp_path), END_ID
        )


def test_export_job_reports_offsets_lengths_and_checksums(spark, small, tokenizer):
    rows = sorted((row["doc_id"], row["text"]) for row in read_rows(small, "documents"))
    expected = [
        (*row[:3], zlib.crc32(row[3])) for row in expected_documents(rows, tokenizer)
    ]
    assert_rows(jobs.token_file_export(spark, small), expected)
