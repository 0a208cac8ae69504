"""A distributed, interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

The symbols are the UTF-8 bytes of lightly normalised text, so the model needs no vocabulary and supports any script.
Each n-gram is losslessly encoded as one integer: a leading 1 bit followed by its bytes. A right shift drops the last
byte to give the context, and the empty context is 1.

The counts are stored in a DataFrame. To score documents, each block emits its distinct n-grams, joins them to the
counts on the n-gram, and interpolates the result. Shuffles therefore carry the distinct n-grams of each block rather
than every position of every text, and even a very frequent n-gram costs only one row per block.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)

from tillwise.llm.corpus import ROW_KEY, select_keyed_texts
from tillwise.llm.tasks import (
    to_record_batch,
    checkpoint_to_storage,
    batch_to_columns,
    map_partitions,
    map_slices,
    release_memory,
    slice_batch,
    prepare_task_schema,
    slice_text_batches,
)
from tillwise.llm.words import (
    to_list_array,
    list_offsets,
    sorted_distinct,
    split_on_whitespace,
)
from tillwise.operators.relational import sum_by_key

# Sentinel bytes that never occur in UTF-8. DITTO marks a repeated word.
DITTO, BEGIN, END = b"\xfd", b"\xfe", b"\xff"
REPEAT_MARKER_RUN = re.compile(DITTO + DITTO + b"+")
ALPHABET_SIZE = 256
MAX_ORDER = 7
FOLD_DIGITS = bytes.maketrans(b"123456789", b"000000000")

# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

BLOCK_BYTES = 24 * 2**20
BLOCK_ROW_SCHEMA = (
    "doc_id bigint, text_hash bigint, lang string, n_symbols bigint, repeats int"
)

# Each byte of text expands to an eight-byte n-gram, so slices are smaller here than in other operators.
SYMBOLS_PER_SLICE = 2**20
GRAMS_PER_LOOKUP = 2**18


@dataclass(frozen=True)
class NgramModel:
    """A trained Kneser-Ney model.

    ``counts`` has one row per ``gram`` of any order, with its Kneser-Ney ``count`` and, for its use as a context, the
    ``total`` count of its continuations and the backoff mass ``reserved`` for the lower order.
    ``discounts[order, count]`` is the discount subtracted from a count of 0, 1, 2 or 3+.
    """

    order: int
    counts: DataFrame
    discounts: np.ndarray


def normalise(texts: pa.Array) -> list[bytes]:
    """Encode each text as symbols: collapse whitespace, map digits to 0 and replace repeated words with a marker.

    Without the marker, a long run of the same word would be as predictable as good prose.
    """
    word_lists = split_on_whitespace(texts)
    words = word_lists.flatten().cast(pa.binary())
    offsets = list_offsets(word_lists)
    is_repeat = np.zeros(len(words) + 1, bool)
    is_repeat[1:-1] = pc.equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False)
    is_repeat[offsets] = False
    joined = pc.binary_join(
        to_list_array(offsets, pc.if_else(is_repeat[:-1], DITTO, words)), b" "
    )
    return [
        text.replace(b" " + DITTO, DITTO).translate(FOLD_DIGITS)
        for text in joined.to_pylist()
    ]


def _extract_ngrams(texts: Iterable[bytes], order: int) -> np.ndarray:
    """Return the encoded n-gram ending at each symbol of each text, including the end-of-text marker."""
    stream = b"".join(BEGIN * (order - 1) + text + END for text in texts) + BEGIN * 8
    windows = np.ndarray(len(stream) - 7, ">u8", stream, strides=1)
    last_symbols = np.frombuffer(stream, np.uint8, len(windows), order - 1)
    ngrams = (
        windows[last_symbols != BEGIN[0]]
        .byteswap(inplace=True)
        .view("<u8")
        .astype(np.uint64, copy=False)
    )
    ngrams >>= 8 * (8 - order)
    ngrams |= 1 << 8 * order
    return ngrams.view(np.int64)


def _suffix(ngrams: np.ndarray | Column, length: int) -> np.ndarray | Column:
    return ngrams % ALPHABET_SIZE**length + ALPHABET_SIZE**length


def _count_sorted_in_place(ngrams: np.ndarray) -> dict:
    """Return the distinct n-grams and their counts, sorting the input in place to avoid a hash table or a copy."""
    ngrams.sort()
    is_first = np.ones(len(ngrams), bool)
    is_first[1:] = ngrams[1:] != ngrams[:-1]
    return {
        "gram": ngrams[is_first],
        "count": np.diff(np.flatnonzero(is_first), append=len(ngrams)),
    }


def _count_ngrams(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[dict]:
    for batch in slice_text_batches(batches, SYMBOLS_PER_SLICE):
        # Collapse runs of repeat markers: even a few in the training text would teach the model that runs continue.
        texts = (
            REPEAT_MARKER_RUN.sub(DITTO, text)
            for text in normalise(batch["text"])
            if text
        )
        yield _count_sorted_in_place(_extract_ngrams(texts, order))


def _estimate_discounts(frequencies: list[int]) -> tuple[float, ...]:
    """Estimate the three discounts for one order from the number of n-grams with counts 1, 2, 3 and 4."""
    if not all(frequencies):
        return FALLBACK_DISCOUNTS
    scale = frequencies[0] / (frequencies[0] + 2 * frequencies[1])
    discounts = tuple(
        count - (count + 1) * scale * frequencies[count] / frequencies[count - 1]
        for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def train(trusted_documents: DataFrame, order: int = 5) -> NgramModel:
    """Train a model on all n-grams in the trusted documents. Empty input gives a uniform distribution over symbols."""
    if not 2 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 2 to {MAX_ORDER}")
    texts = select_keyed_texts(trusted_documents).select("text")
    partial_counts = map_partitions(
        texts,
        lambda batches: _count_ngrams(batches, order),
        "gram bigint, count bigint",
    )
    highest_order = checkpoint_to_storage(
        partial_counts.groupBy("gram").agg(
            F.sum("count").alias("count"), lit(order).alias("order")
        )
    )

    # Lower orders use continuation counts: the number of distinct symbols that precede the n-gram.
    ngram = col("gram")
    extensions = [
        struct(
            lit(n).alias("order"),
            _suffix(ngram, n).alias("gram"),
            _suffix(ngram, n + 1).alias("longer"),
        )
        for n in range(1, order)
    ]
    lower_orders = (
        highest_order.select(inline(array(*extensions)))
        .distinct()
        .groupBy("order", "gram")
        .count()
    )
    adjusted = checkpoint_to_storage(highest_order.unionByName(lower_orders))

    histogram_rows = (
        adjusted.filter("count <= 4")
        .groupBy("order", "count")
        .agg(F.count("*"))
        .collect()
    )
    counts_of_counts = {
        (n, count): num_ngrams for n, count, num_ngrams in histogram_rows
    }
    discounts = np.zeros((order + 1, 4))
    for n in range(1, order + 1):
        discounts[n, 1:] = _estimate_discounts(
            [counts_of_counts.get((n, count), 0) for count in (1, 2, 3, 4)]
        )

    discount = lit(discounts.ravel())[expr("INT(4 * order + least(count, 3))")]
    contexts = adjusted.select(
        expr("gram >> 8 AS gram"),
        col("count").alias("total"),
        discount.alias("reserved"),
    )
    counts = sum_by_key(
        [adjusted.drop("order"), contexts], ["gram"], ["count", "total", "reserved"]
    )
    return NgramModel(order, checkpoint_to_storage(counts), discounts)


def _compress_batch(batch: pa.RecordBatch) -> dict:
    """Deduplicate a batch, adding each row's occurrence count (``repeats``) and compressed symbols (``packed``)."""
    keys = list(
        zip(*(batch[name].to_pylist() for name in (*ROW_KEY, "lang")), strict=True)
    )
    row_by_key = {key: row for row, key in enumerate(keys)}
    key_counts = Counter(keys)
    distinct = batch.take([row_by_key[key] for key in key_counts])
    texts = normalise(distinct["text"])
    compressed = list(map(zstandard.ZstdCompressor(level=1).compress, texts))
    return batch_to_columns(distinct) | {
        "n_symbols": list(map(len, texts)),
        "repeats": [*key_counts.values()],
        "packed": compressed,
    }


def partition_into_blocks(documents: DataFrame, num_blocks: int) -> DataFrame:
    """Compress the documents and repartition them into one partition per ``block``.

    The hash is salted with the source partition id, so even duplicates of a single row are spread across blocks.
    """
    texts = select_keyed_texts(
        documents, col("lang").cast("string"), spark_partition_id().alias("origin")
    )
    compressed = map_slices(
        texts, _compress_batch, f"{BLOCK_ROW_SCHEMA}, origin int, packed binary"
    )
    with_block = compressed.withColumn(
        "block", pmod(F.hash(*ROW_KEY, "origin"), lit(num_blocks))
    ).drop("origin")
    return with_block.repartitionById(num_blocks, "block")


def _iter_block_ngrams(
    block: pa.Table, order: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in block.to_batches():
        for chunk in slice_batch(
            batch, batch["n_symbols"].to_numpy(), SYMBOLS_PER_SLICE
        ):
            yield chunk, _extract_ngrams(
                map(decompress, chunk["packed"].to_pylist()), order
            )


def _required_ngrams(block: pa.Table, order: int) -> np.ndarray:
    """Return the distinct n-grams of all orders in a block, along with their contexts."""
    distinct_ngrams = np.zeros(0, np.int64)
    required = []
    for _, ngrams in _iter_block_ngrams(block, order):
        distinct_ngrams = sorted_distinct(
            np.concatenate([distinct_ngrams, _count_sorted_in_place(ngrams)["gram"]])
        )
    for n in range(order, 0, -1):
        distinct_ngrams = sorted_distinct(_suffix(distinct_ngrams, n))
        required += [distinct_ngrams, sorted_distinct(distinct_ngrams >> 8)]
    return sorted_distinct(np.concatenate(required))


def _log_probabilities(
    counts: pa.Table, order: int, discounts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted highest-order n-grams and the interpolated log probability of each one's last symbol."""
    sort_indices = np.argsort(counts["gram"].to_numpy())
    ngrams, count, total, reserved = (
        counts[name].to_numpy()[sort_indices]
        for name in ("gram", "count", "total", "reserved")
    )

    def interpolate(chunk: np.ndarray) -> np.ndarray:
        probability = np.full(len(chunk), 1 / ALPHABET_SIZE)
        for n in range(1, order + 1):
            suffix = _suffix(chunk, n)
            suffix_count = count[np.searchsorted(ngrams, suffix)]
            context_idx = np.searchsorted(ngrams, suffix >> 8)
            mass = (
                suffix_count
                - discounts[n, np.minimum(suffix_count, 3)]
                + reserved[context_idx] * probability
            )
            np.divide(
                mass, total[context_idx], out=probability, where=total[context_idx] > 0
            )
        return np.log(probability)

    highest_order = ngrams[ngrams >= ALPHABET_SIZE**order]
    chunks = np.array_split(highest_order, len(highest_order) // GRAMS_PER_LOOKUP + 1)
    return highest_order, np.concatenate(list(map(interpolate, chunks)))


def _lookup_ngram_values(
    sorted_keys: np.ndarray, values: np.ndarray, ngrams: np.ndarray
) -> np.ndarray:
    """Look up the value of each n-gram. Binary search in sorted chunks is fast and avoids a hash table."""
    result = np.empty(len(ngrams))
    for start in range(0, len(ngrams), GRAMS_PER_LOOKUP):
        indices = start + np.argsort(ngrams[start : start + GRAMS_PER_LOOKUP])
        result[indices] = values[np.searchsorted(sorted_keys, ngrams[indices])]
    return result


def compute_perplexities(
    documents: DataFrame, model: NgramModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``lang``, ``n_symbols`` and full-text ``perplexity`` per symbol.

    The end-of-text marker counts as one extra symbol. Texts without words have a null perplexity. ``block_bytes`` sets
    how much input text each task holds (in compressed form); it does not affect the result.
    """
    order, discounts = model.order, model.discounts
    text_bytes = (
        documents.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 64)).first()[0]
        or 0
    )
    num_blocks = max(
        math.ceil(text_bytes / block_bytes),
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    blocks = partition_into_blocks(documents, num_blocks)

    def build_lookup_keys(block: pa.Table) -> pa.Table:
        ngrams = _required_ngrams(block, order)
        return pa.table(
            {"asker": pa.repeat(block["block"][0], len(ngrams)), "gram": ngrams}
        )

    lookup_keys = blocks.groupBy("block").applyInArrow(
        build_lookup_keys, "asker int, gram bigint"
    )
    ngram_counts = lookup_keys.join(model.counts, "gram", "left").fillna(
        0, ["count", "total", "reserved"]
    )
    schema = f"{BLOCK_ROW_SCHEMA}, perplexity double"
    arrow_schema = prepare_task_schema(documents, schema)

    def score_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        sorted_keys, log_probs = _log_probabilities(block_counts, order, discounts)
        release_memory()
        scored_batches = []
        for chunk, ngrams in _iter_block_ngrams(block, order):
            lengths = chunk["n_symbols"].to_numpy() + 1
            totals = np.add.reduceat(
                _lookup_ngram_values(sorted_keys, log_probs, ngrams),
                np.cumsum(lengths) - lengths,
            )
            perplexity = pa.array(np.exp(-totals / lengths), mask=lengths == 1)
            scored_batches.append(
                to_record_batch(
                    batch_to_columns(chunk) | {"perplexity": perplexity}, arrow_schema
                )
            )
        return pa.Table.from_batches(scored_batches, arrow_schema)

    counts_by_block = ngram_counts.repartitionById(num_blocks, "asker").groupBy("asker")
    scored = (
        blocks.groupBy("block")
        .cogroup(counts_by_block)
        .applyInArrow(score_block, schema)
    )
    return scored.withColumn("repeats", explode(sequence(lit(1), "repeats"))).drop(
        "repeats"
    )
