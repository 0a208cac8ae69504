"""Read and write training token ids, packed into fixed-length sequences in Arrow stream files.

Documents are concatenated in id order, each terminated by an end-of-sequence (EOS) token, and may span sequence
boundaries. Each file has one row per sequence::

    input_ids       fixed_size_list<uint16 or uint32>
    attention_mask  fixed_size_list<bool>    false for padding, which only occurs in a file's last sequence
    document_end    fixed_size_list<bool>    true for each document's last token; the EOS id may also occur mid-text
    doc_ids         list<int64>              the documents that end in the sequence

A trainer can memory-map a file for zero-copy random access to its sequences. Each task writes one uniquely named
file, and the Parquet table ``manifest``, which Spark commits last, lists the valid files. A retried task or an aborted
job therefore cannot add a partial or duplicate file to the dataset.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer, pre_tokenizers

from tillwise.errors import DataQualityError
from tillwise.llm.corpus import ROW_KEY, select_keyed_texts
from tillwise.llm.tasks import map_partitions, resident
from tillwise.llm.words import (
    CachedExpansion,
    to_list_array,
    split_at_boundaries,
    flat_map,
    list_offsets,
    lengths_to_offsets,
)
from tillwise.sources.files import Location

MANIFEST_SCHEMA = (
    "part int, file string, n_sequences bigint, n_tokens bigint, n_documents bigint"
)

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

TEXTS_PER_CALL = 8192


def _space_after_word(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and line feeds that are guaranteed to follow a non-whitespace character."""
    mask = (data == 0x20) | (data == 0x0A)
    mask[:2] = False
    indices = np.flatnonzero(mask)
    mask[indices] = (data[indices - 1] > 0x20) & ~np.isin(
        data[indices - 2], MULTIBYTE_SPACE_BYTES
    )
    return mask


class TextEncoder:
    """Wrapper around a ``tokenizers`` tokenizer that encodes without truncation, padding or special tokens.

    The byte-level pre-tokenizer always splits where whitespace follows a word. For such tokenizers, texts are split at
    those boundaries first and each distinct piece is encoded once, which produces the same ids several times faster.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.highest_id = max(tokenizer.get_vocab().values())
        pre_tokenizer = tokenizer.pre_tokenizer
        self._splits_at_spaces = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        self._piece_ids = CachedExpansion(self._encode_each)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        chunks = []
        for start in range(0, len(strings), TEXTS_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                strings[start:][:TEXTS_PER_CALL], add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
            )
        return pa.concat_arrays(chunks)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._splits_at_spaces:
            return flat_map(
                split_at_boundaries(texts, _space_after_word), self._piece_ids
            )
        return self._encode_each(texts)


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path or URI to an Arrow filesystem and path."""
    scheme, _, path = folder.partition(":")
    if scheme == "file" or not path:
        return fs.LocalFileSystem(use_mmap=True), os.path.normpath(path or folder)
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else folder)


def _build_sequence_batch(
    ids: np.ndarray, end_mask: np.ndarray, doc_ids: pa.Array, seq_len: int
) -> pa.RecordBatch:
    padding = (0, -len(ids) % seq_len)
    end_mask = np.pad(end_mask, padding)
    flat_columns = {
        "input_ids": np.pad(ids, padding),
        "attention_mask": np.pad(np.ones(len(ids), bool), padding),
        "document_end": end_mask,
    }
    columns = {
        name: pa.FixedSizeListArray.from_arrays(pa.array(values), seq_len)
        for name, values in flat_columns.items()
    }
    return pa.record_batch(
        columns
        | {
            "doc_ids": to_list_array(
                lengths_to_offsets(end_mask.reshape(-1, seq_len).sum(1)), doc_ids
            )
        }
    )


def _pack_sequences(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, eos_id: int, seq_len: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize a stream of documents and yield batches of full sequences, followed by the padded remainder."""
    id_dtype = np.uint16 if max(encoder.highest_id, eos_id) < 2**16 else np.uint32
    ids = np.zeros(0, id_dtype)
    end_mask = np.zeros(0, bool)
    doc_ids = pa.array([], pa.int64())
    for batch in batches:
        encoded = encoder.encode(batch["text"])
        tokens = encoded.flatten().to_numpy().astype(id_dtype)
        end_offsets = list_offsets(encoded)[1:]
        ids = np.append(ids, np.insert(tokens, end_offsets, eos_id))
        end_mask = np.append(
            end_mask, np.insert(np.zeros(len(tokens), bool), end_offsets, True)
        )
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        if n_packed := len(ids) // seq_len * seq_len:
            n_docs = np.count_nonzero(end_mask[:n_packed])
            yield _build_sequence_batch(
                ids[:n_packed], end_mask[:n_packed], doc_ids[:n_docs], seq_len
            )
            ids = ids[n_packed:]
            end_mask = end_mask[n_packed:]
            doc_ids = doc_ids[n_docs:]
    if len(ids):
        yield _build_sequence_batch(ids, end_mask, doc_ids, seq_len)


def _write_file(
    folder: str, partition_id: int, sequences: Iterator[pa.RecordBatch]
) -> dict:
    filesystem, root = _resolve_filesystem(folder)
    entry = {
        "part": partition_id,
        "file": f"sequences/{partition_id:06d}-{uuid.uuid4().hex}.arrows",
    }
    entry |= dict.fromkeys(("n_sequences", "n_tokens", "n_documents"), 0)
    first_batch = next(sequences)
    filesystem.create_dir(f"{root}/sequences")
    with filesystem.open_output_stream(
        f"{root}/{entry['file']}"
    ) as sink, pa.ipc.new_stream(sink, first_batch.schema) as writer:
        for batch in chain([first_batch], sequences):
            writer.write_batch(batch)
            entry["n_sequences"] += batch.num_rows
            entry["n_tokens"] += batch["attention_mask"].flatten().true_count
            entry["n_documents"] += batch["document_end"].flatten().true_count
    return entry


def write(
    documents: DataFrame,
    tokenizer_path: str,
    folder: str,
    eos_id: int,
    sequence_length: int = 2048,
) -> None:
    """Tokenize every text without truncation and write the dataset to ``folder``, which must not already contain one.

    A null or empty text produces only the EOS token. Null document ids sort first, and rows with duplicate ids are all
    written, ordered by text hash. Executors write through Arrow, so its filesystem API must be able to access ``folder``.
    """
    spark = documents.sparkSession
    folder = str(Location(spark, folder))
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        if (first_batch := next(batches, None)) is not None:
            encoder = resident(TextEncoder, tokenizer_broadcast.value)
            sequences = _pack_sequences(
                chain([first_batch], batches), encoder, eos_id, sequence_length
            )
            entry = _write_file(folder, first_batch["part"][0].as_py(), sequences)
            yield {name: [value] for name, value in entry.items()}

    sorted_df = (
        select_keyed_texts(documents)
        .repartitionByRange(*ROW_KEY)
        .sortWithinPartitions(*ROW_KEY)
    )
    partitioned_df = sorted_df.withColumn("part", spark_partition_id())
    manifest = map_partitions(
        partitioned_df, write_partition, MANIFEST_SCHEMA, uses_resident=True
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with its counts and its global ``first_sequence`` and ``first_token`` offsets."""
    window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    offsets = {
        "first_sequence": F.sum("n_sequences").over(window),
        "first_token": F.sum("n_tokens").over(window),
    }
    return manifest.withColumns(offsets).fillna(0, list(offsets))


def _read_batches(folder: str, file: str) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_filesystem(folder)
    with filesystem.open_input_file(f"{root}/{file}") as source:
        yield from pa.ipc.open_stream(source)


def open_sequences(folder: str, file: str) -> pa.Table:
    """Open a file listed in the manifest. Local files are memory-mapped, so slicing one row does not read the rest."""
    return pa.Table.from_batches(_read_batches(folder, file))


class SequenceDataset:
    """Map-style training dataset that looks up sequences by global index. Does not require a Spark session.

    Each item contains ``input_ids`` and the two masks as zero-copy Arrow arrays. An LRU cache keeps up to
    ``open_files`` files memory-mapped. Remote files cannot be mapped and are loaded in full, so train from a local copy.
    """

    def __init__(self, folder: str, open_files: int = 64):
        filesystem, root = _resolve_filesystem(folder)
        manifest = pq.read_table(f"{root}/manifest", filesystem=filesystem).sort_by(
            "part"
        )
        self._files = manifest["file"].to_pylist()
        self._starts = lengths_to_offsets(manifest["n_sequences"].to_numpy())
        self._open = lru_cache(open_files)(partial(open_sequences, folder))

    def __len__(self) -> int:
        return int(self._starts[-1])

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        sequence_idx = range(len(self))[index]
        file_idx = np.searchsorted(self._starts, sequence_idx, side="right") - 1
        sequences = self._open(self._files[file_idx])
        row = sequence_idx - self._starts[file_idx]
        return {
            name: sequences[name][row].values
            for name in ("input_ids", "attention_mask", "document_end")
        }


def _unpack_documents(folder: str, entry: dict) -> Iterator[dict]:
    """Yield a file's documents in batches. Validates the token count, as truncation between batches raises no error."""
    remainder = np.zeros(0, "<u4")
    start = entry["first_token"]
    for batch in _read_batches(folder, entry["file"]):
        ids, attention_mask, end_mask = (
            column.flatten().to_numpy(zero_copy_only=False)
            for column in batch.columns[:3]
        )
        offsets = np.append(0, len(remainder) + np.flatnonzero(end_mask) + 1)
        ids = np.concatenate([remainder, ids[attention_mask]], dtype="<u4")
        buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids)]
        yield {
            "doc_id": batch["doc_ids"].flatten(),
            "start": start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers),
        }
        remainder = ids[offsets[-1] :]
        start = start + offsets[-1]
    if start - entry["first_token"] != entry["n_tokens"]:
        raise DataQualityError(
            f"{entry['file']} does not hold the {entry['n_tokens']} ids that the manifest lists"
        )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` as little-endian 32-bit integers.

    ``start`` is the document's global token offset, excluding padding. Offsets, counts and ids all include the EOS
    token. Reading fails if a file's token count does not match the manifest.
    """
    folder = str(Location(spark, folder))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _unpack_documents(folder, entry)

    manifest = read_manifest(spark, folder)
    manifest = manifest.repartitionById(max(manifest.count(), 1), "part")
    return map_partitions(
        manifest, read_files, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
