"""Vectorized tokenization of text batches into words and character n-grams, using one Arrow list per text."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Expansion = Callable[[pa.Array], pa.ListArray]


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the start offset of each list in ``lists.flatten()``, followed by the final end offset."""
    offsets = lists.offsets.to_numpy() if len(lists) else np.zeros(1, np.int32)
    return offsets - offsets[0]


def list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent list index of each item in ``lists.flatten()``."""
    return np.repeat(np.arange(len(lists)), np.diff(list_offsets(lists)))


def to_list_array(offsets: np.ndarray, items: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to list offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values. For 64-bit keys, sorting is several times faster than hash-based ``np.unique``."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their byte offsets."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[binary.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_boundaries(
    texts: pa.Array, is_boundary: Callable[[np.ndarray], np.ndarray]
) -> pa.ListArray:
    """Split each text before every byte flagged by ``is_boundary``, without copying the text data."""
    data, offsets = utf8_bytes(texts)
    boundary_mask = np.append(is_boundary(data), True)
    boundary_mask[offsets] = True
    boundaries = np.flatnonzero(boundary_mask).astype(np.int32)
    substrings = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return to_list_array(np.searchsorted(boundaries, offsets), substrings)


def _drop_empty_items(lists: pa.ListArray) -> pa.ListArray:
    items = lists.flatten()
    offsets = list_offsets(lists)
    is_nonempty = pc.binary_length(items).to_numpy() > 0
    return to_list_array(
        offsets - np.searchsorted(np.flatnonzero(~is_nonempty), offsets),
        items.filter(is_nonempty),
    )


def split_on_whitespace(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace (space, tab, LF, VT, FF and CR), dropping empty tokens."""
    return _drop_empty_items(pc.ascii_split_whitespace(texts))


def flat_map(lists: pa.ListArray, expand: Expansion) -> pa.ListArray:
    """Flat-map ``expand`` over each list, evaluating each distinct item only once."""
    encoded = lists.flatten().dictionary_encode()
    expanded = expand(encoded.dictionary).take(encoded.indices)
    return to_list_array(
        list_offsets(expanded)[list_offsets(lists)], expanded.flatten()
    )


def letter_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Extract lowercase alphabetic words. Return the vocabulary and each occurrence's text index and word index."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    letter_runs = _drop_empty_items(
        pc.split_pattern_regex(pc.utf8_lower(encoded.dictionary), r"[^\p{L}\p{M}]+")
    )
    words = letter_runs.flatten().dictionary_encode()
    occurrences = to_list_array(list_offsets(letter_runs), words.indices).take(
        encoded.indices
    )
    return (
        words.dictionary,
        list_parent_indices(tokens)[list_parent_indices(occurrences)],
        occurrences.flatten().to_numpy(),
    )


def character_ngrams(words: pa.Array, size: int) -> tuple[pa.Array, np.ndarray]:
    """Return character n-grams and their source word indices, padding each word with a space on both sides."""
    padded = pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    char_lists = split_at_boundaries(padded, lambda data: data & 0xC0 != 0x80)
    chars = char_lists.flatten()
    word_indices = list_parent_indices(char_lists)
    starts = np.flatnonzero(
        np.arange(len(word_indices)) + size
        <= list_offsets(char_lists)[word_indices + 1]
    )
    return (
        pc.binary_join_element_wise(
            *(chars.take(starts + offset) for offset in range(size)), ""
        ),
        word_indices[starts],
    )


def positions_in(value_set: pa.Array, items: pa.Array) -> np.ndarray:
    """Return the index of each item in ``value_set``, or -1 if it is missing."""
    return pc.index_in(items, value_set=value_set).fill_null(-1).to_numpy()


class CachedExpansion:
    """Memoize the expansion of distinct words into token ids, clearing the cache once it exceeds ``max_bytes``."""

    def __init__(self, expand: Expansion, max_bytes: int = 48 * 2**20):
        self._expand, self._max_bytes = expand, max_bytes
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def __call__(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        # Build the hash table on the requested words, which are the smaller side of the lookup.
        request_indices = positions_in(words, self._words)
        cache_indices = np.full(len(words), -1)
        cache_indices[request_indices[request_indices >= 0]] = np.flatnonzero(
            request_indices >= 0
        )
        cache_misses = words.filter(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(cache_misses)
            )
            self._ids = pa.concat_arrays(
                [self._ids, self._expand(cache_misses).cast(self._ids.type)]
            )
            self._words = pa.concat_arrays([self._words, cache_misses])
        return self._ids.take(cache_indices)
