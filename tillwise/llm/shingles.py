"""Word shingling for documents, and set overlap bounds derived from a Jaccard similarity threshold."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillwise.llm.words import list_offsets, sorted_distinct, split_on_whitespace

# An odd 64-bit constant with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity, stored as a fraction for exact comparisons. The methods also accept arrays."""

    shared: int
    of: int

    @classmethod
    def at(cls, similarity: float) -> JaccardThreshold:
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        return cls(*Fraction(similarity).limit_denominator(10_000).as_integer_ratio())

    @property
    def distance(self) -> float:
        return 1 - self.shared / self.of

    def links(self, intersection_size, union_size):
        return self.of * intersection_size >= self.shared * union_size

    def least_overlap(self, set_size):
        """Return the minimum number of shingles a set of this size must share with another to meet the threshold."""
        return -(-set_size * self.shared // self.of)

    def most_differences(self, set_size):
        """Return the maximum symmetric difference size of two sets that meet the threshold, given either set's size."""
        return set_size * (self.of - self.shared) // self.shared


def _hash_windows(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - window_size + 1, 0), np.uint64)
    for offset in range(window_size):
        hashes ^= word_hashes[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes.view(np.int64)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_size`` words produces one
    shingle, and a text without words produces none.
    """
    word_lists = split_on_whitespace(pc.ascii_lower(texts))
    encoded = word_lists.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]
    shingle_hashes = _hash_windows(word_hashes, shingle_size)
    return [
        (
            sorted_distinct(shingle_hashes[start : stop - shingle_size + 1])
            if stop - start >= shingle_size
            else _hash_windows(word_hashes[start:stop], max(stop - start, 1))
        )
        for start, stop in pairwise(list_offsets(word_lists).tolist())
    ]


def set_digests(sets: list[np.ndarray]) -> np.ndarray:
    """Return a 128-bit digest of each set as a row of two 64-bit integers."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64).reshape(
        -1, 2
    )


def to_numpy_sets(shingle_lists: pa.ListArray) -> list[np.ndarray]:
    """Return zero-copy NumPy views of the shingle sets in an Arrow list array."""
    values = shingle_lists.flatten().to_numpy()
    return [
        values[start:stop]
        for start, stop in pairwise(list_offsets(shingle_lists).tolist())
    ]
