"""Byte-level BPE encoding and decoding in SQL, run by an embedded DuckDB in each task.

Texts are split into words by a regex. A word's bytes become token-position rows, and a recursive query joins them to
the merge table and merges the leftmost lowest-rank pair until none is left. Each Python worker caches encoded words.
Decoding joins token ids to the vocabulary and concatenates their bytes in order. Neither requires a shuffle.
"""

from __future__ import annotations

import base64
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tillwise.llm.corpus import ROW_KEY, select_keyed_texts
from tillwise.llm.tasks import map_slices, resident
from tillwise.llm.words import (
    CachedExpansion,
    to_list_array,
    flat_map,
    list_offsets,
    utf8_bytes,
)

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Two tokens merge if their concatenation is also a token. That token's id is the merge rank.
MERGE_TABLE_SQL = """
SELECT head.token, tail.token AS following, whole.token AS rank
FROM (SELECT token, hex, unnest(range(2, length(hex), 2)) AS split FROM vocabulary) AS whole
JOIN vocabulary AS head ON head.hex = substr(whole.hex, 1, split)
JOIN vocabulary AS tail ON tail.hex = substr(whole.hex, split + 1)
"""

# Each step drops the pair's left row, replaces the right one with the merged token and shifts later positions down.
MERGE_LEFTMOST_PAIR_SQL = """
WITH RECURSIVE state(word, position, token, following, done) AS (
    SELECT word, position, token, following, false FROM letters
    UNION ALL (
        WITH lowest AS (
            SELECT word, min((rank::BIGINT << 32) + position) AS pair
            FROM state JOIN merges USING (token, following)
            GROUP BY word
        ), chosen AS (
            SELECT word, (pair >> 32)::INTEGER AS rank, (pair & 4294967295)::INTEGER AS place FROM lowest
        )
        SELECT word,
               if(position > place, position - 1, position),
               if(position = place + 1, rank, token),
               if(position = place - 1, rank, following),
               rank IS NULL
        FROM state LEFT JOIN chosen USING (word)
        WHERE NOT done AND position IS DISTINCT FROM place
    )
)
SELECT word, token FROM state WHERE done ORDER BY word, position
"""

# One merge per step is quadratic in word length. In a trained vocabulary a merge only enables merges of higher rank,
# so all occurrences of the lowest rank can merge in one step. Where they overlap, every other one from the left merges.
MERGE_ALL_OCCURRENCES_SQL = """
WITH RECURSIVE state(word, position, token, following, done) AS (
    SELECT word, position, token, following, false FROM letters
    UNION ALL (
        WITH ranked AS (
            SELECT word, position, token, rank, min(rank) OVER (PARTITION BY word) AS lowest
            FROM state LEFT JOIN merges USING (token, following)
            WHERE NOT done
        ), chosen AS (
            SELECT *, (position - max(if(rank = lowest, -1, position)) OVER along) % 2 = 1 AS contracts
            FROM ranked WINDOW along AS (PARTITION BY word ORDER BY position)
        ), merged AS (
            SELECT word, position, if(contracts, rank, token) AS token, lowest
            FROM chosen QUALIFY NOT lag(contracts, 1, false) OVER (PARTITION BY word ORDER BY position)
        )
        SELECT word, (row_number() OVER along - 1)::INTEGER, token, lead(token, 1, -1) OVER along, lowest IS NULL
        FROM merged WINDOW along AS (PARTITION BY word ORDER BY position)
    )
)
SELECT word, token FROM state WHERE done ORDER BY word, position
"""

CONCATENATE_TOKENS_SQL = """
SELECT text, unhex(string_agg(hex, '' ORDER BY position)) AS decoded, count(*) AS tokens
FROM ids JOIN vocabulary USING (token)
GROUP BY text
"""

LONG_WORD_BYTES = 128

# Input rows per DuckDB query, to bound memory usage.
ROWS_PER_QUERY = 2**18


def _connect_duckdb(**tables: pa.Table) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect(config={"threads": 1, "temp_directory": ""})
    for name, table in tables.items():
        conn.from_arrow(table).create(name)
    return conn


class Codec:
    """BPE encoder and decoder for one rank file. Each call opens and closes its own database to release memory."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        lines = (line.split() for line in rank_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._pattern = regex.compile(pattern)
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._adjacent = np.zeros((256, 256), bool)
        for token in ranks:
            self._adjacent[list(token[:-1]), list(token[1:])] = True
        vocab_columns = {
            "token": pa.array(ranks.values(), pa.int32()),
            "hex": [token.hex() for token in ranks],
        }
        self._vocabulary = pa.table(vocab_columns)
        with _connect_duckdb(vocabulary=self._vocabulary) as conn:
            self._merges = conn.sql(MERGE_TABLE_SQL).to_arrow_table()
        self._word_ids = CachedExpansion(self.encode_words)

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. Words split into independent segments at byte pairs that no token contains."""
        data, offsets = utf8_bytes(words)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._adjacent[data[:-1], data[1:]]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        segment_ids = np.cumsum(is_boundary[:-1], dtype=np.int32) - 1
        tokens = self._byte_tokens[data]
        token_columns = {
            "word": segment_ids,
            "position": (np.arange(len(data)) - bounds[segment_ids]).astype(np.int32),
            "token": tokens,
            "following": np.where(is_boundary[1:], -1, np.roll(tokens, -1)),
        }
        query_ids = (
            2 * (bounds[:-1] // ROWS_PER_QUERY) + (np.diff(bounds) > LONG_WORD_BYTES)
        )[segment_ids]
        results = []
        with _connect_duckdb(merges=self._merges) as conn:
            for query_id in np.flatnonzero(np.bincount(query_ids)):
                conn.register(
                    "letters", pa.table(token_columns).filter(query_ids == query_id)
                )
                statement = (
                    MERGE_ALL_OCCURRENCES_SQL
                    if query_id % 2
                    else MERGE_LEFTMOST_PAIR_SQL
                )
                results.append(conn.sql(statement).to_arrow_table())
        merged = pa.concat_tables(results).sort_by("word")
        first_segments = np.searchsorted(bounds, offsets)
        return to_list_array(
            np.searchsorted(merged["word"].to_numpy(), first_segments),
            merged["token"].to_numpy(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids. Special token strings are encoded as ordinary text."""
        words = pa.array(
            map(self._pattern.findall, texts.to_pylist()),
            pa.list_(pa.string()),
            size=len(texts),
        )
        return flat_map(words, self._word_ids)

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """Decode each list of token ids to bytes. Raise ``ValueError`` if an id is not in the vocabulary."""
        tokens, offsets = ids.flatten(), list_offsets(ids)
        decoded_parts: list[list[bytes]] = [[] for _ in range(len(ids))]
        with _connect_duckdb(vocabulary=self._vocabulary) as conn:
            for start in range(0, len(tokens), ROWS_PER_QUERY):
                chunk = tokens[start : start + ROWS_PER_QUERY]
                text_indices = np.repeat(
                    np.arange(len(ids)),
                    np.diff(np.clip(offsets, start, start + len(chunk))),
                )
                conn.register(
                    "ids",
                    pa.table(
                        {
                            "text": text_indices,
                            "position": np.arange(len(chunk)),
                            "token": chunk,
                        }
                    ),
                )
                result = conn.sql(CONCATENATE_TOKENS_SQL).fetchall()
                if sum(count for _, _, count in result) != len(chunk):
                    raise ValueError("an id to decode is not in the vocabulary")
                for index, decoded, _ in result:
                    decoded_parts[index].append(decoded)
        return [b"".join(parts) for parts in decoded_parts]


def _get_cached_codec(rank_file: Broadcast, pattern: str = SPLIT_PATTERN) -> Codec:
    return resident(Codec, rank_file.value, pattern)


def _broadcast_rank_file(df: DataFrame, ranks_path: str) -> Broadcast:
    """Read the rank file on the driver and broadcast it to the executors. A vocabulary is only a few MB."""
    return df.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())


def encode(
    documents: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the full text's ``token_ids`` per row. Null or empty text yields no tokens.

    ``ranks_path`` points to a file with a base64 token and its rank on each line.
    """
    rank_file = _broadcast_rank_file(documents, ranks_path)
    return map_slices(
        select_keyed_texts(documents),
        lambda batch: {
            "token_ids": _get_cached_codec(rank_file, pattern).encode(batch["text"])
        },
        "doc_id bigint, text_hash bigint, token_ids array<int>",
        uses_resident=True,
    )


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Return the row key and ``decoded`` bytes per row of :func:`encode`. Null or empty ids yield empty bytes."""
    rank_file = _broadcast_rank_file(encoded, ranks_path)
    return map_slices(
        encoded.selectExpr(*ROW_KEY, "coalesce(token_ids, array()) AS token_ids"),
        lambda batch: {
            "decoded": _get_cached_codec(rank_file).decode(batch["token_ids"])
        },
        "doc_id bigint, text_hash bigint, decoded binary",
        uses_resident=True,
    )


def round_trip(
    documents: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Compute the columns of both :func:`encode` and :func:`decode` in a single pass."""
    rank_file = _broadcast_rank_file(documents, ranks_path)

    def encode_and_decode(batch: pa.RecordBatch) -> dict:
        codec = _get_cached_codec(rank_file, pattern)
        ids = codec.encode(batch["text"])
        return {"token_ids": ids, "decoded": codec.decode(ids)}

    schema = "doc_id bigint, text_hash bigint, token_ids array<int>, decoded binary"
    return map_slices(
        select_keyed_texts(documents), encode_and_decode, schema, uses_resident=True
    )
