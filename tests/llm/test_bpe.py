"""Tests for the SQL tokenizer: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

import base64
import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import make_documents_df, generate_text, read_rows
from tests.support import assert_rows
from tillwise.llm import bpe, jobs
from tillwise.llm.words import CachedExpansion


def load_reference_encoder(path: str):
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def ranks() -> str:
    return jobs.resolve_tokenizer_path(jobs.RANK_FILE)


@pytest.fixture(scope="module", params=[jobs.RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def agrees(request):
    path = jobs.resolve_tokenizer_path(request.param)
    codec = bpe.Codec(Path(path).read_bytes())
    reference_encode = load_reference_encoder(path)

    def assert_matches_reference(texts: list[str]) -> None:
        token_ids = codec.encode(pa.array(texts, pa.string()))
        assert token_ids.to_pylist() == [reference_encode(text) for text in texts]
        assert codec.decode(token_ids) == [text.encode() for text in texts]

    return assert_matches_reference


@settings(deadline=None, max_examples=25, database=None)
@given(
    st.lists(
        st.text(
            st.characters(exclude_categories=["Cs", "Cn"])
            | st.sampled_from(" \n'sate1")
        ),
        max_size=8,
    )
)
def test_matches_tiktoken_on_arbitrary_text(agrees, texts):
    agrees(texts)


def test_matches_tiktoken_on_every_vocabulary_token(agrees, ranks):
    tokens = (
        base64.b64decode(line.split()[0])
        for line in Path(ranks).read_bytes().splitlines()
    )
    agrees([token.decode(errors="replace") for token in tokens])


def test_matches_tiktoken_on_overlapping_pairs_and_long_words(agrees):
    rng = random.Random(1)
    runs = [
        pattern * count
        for pattern in ("a", "-", " ", "0", "ab", "漢")
        for count in (3, 7, 128, 129, 1001)
    ]
    agrees(
        [
            *runs,
            "a" * 50_001,
            "".join(rng.choices("acgt", k=3000)),
            "".join(rng.choices("0123456789", k=600)),
        ]
    )
    agrees(["<|endoftext|>", "it's  we'll 　 x \x1c\x85\n\n y  "])


def test_round_trip_preserves_edge_case_rows(spark, ranks):
    rows = [
        (1, None),
        (2, ""),
        (None, "\x00 😀"),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(1, 120_000, "de")),
    ]
    encoded_df = bpe.encode(make_documents_df(spark, rows), ranks)
    reference_encode = load_reference_encoder(ranks)
    assert_rows(
        encoded_df.drop("text_hash"),
        [(doc_id, reference_encode(text or "")) for doc_id, text in rows],
    )
    decoded_df = bpe.decode(encoded_df, ranks).drop("text_hash")
    assert_rows(decoded_df, [(doc_id, (text or "").encode()) for doc_id, text in rows])
    assert bpe.round_trip(make_documents_df(spark, []), ranks).isEmpty()


def test_decode_rejects_unknown_token_id(ranks):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        bpe.Codec(Path(ranks).read_bytes()).decode(
            pa.array([[5, 10**6]], pa.list_(pa.int32()))
        )


@pytest.mark.parametrize(
    ("max_bytes", "expanded"),
    [(10**6, ["a", "bb", "ccc"]), (1, ["a", "bb", "ccc", "a"])],
)
def test_caches_word_encodings_up_to_memory_limit(max_bytes, expanded):
    cache_misses = []

    def compute_lengths(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pa.array([[len(word)] for word in words.to_pylist()])

    cached_lengths = CachedExpansion(compute_lengths, max_bytes)
    cached_lengths(pa.array(["a", "bb"]))
    assert (
        cached_lengths(pa.array(["ccc", "a"])).to_pylist() == [[3], [1]]
        and cache_misses == expanded
    )


def test_job_reports_token_counts_and_digests(spark, small, ranks):
    reference_encode = load_reference_encoder(ranks)
    expected = []
    for row in read_rows(small, "documents"):
        token_ids = reference_encode(row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, token_ids)), row["text"])
        )
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert_rows(jobs.bpe_round_trip(spark, small), expected)
