"""Detect benchmark passages in training text with spaced-seed hashing, tolerating some word substitutions.

A mask such as ``1011111`` hashes the words at its 1s and ignores those at its 0s. Hashes of every position of the
training text are joined to those of the benchmark, and each hit is verified word by word in the windows around it.
Only built-in Spark functions are used. Unless the benchmark is too large to broadcast, only the hits are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    explode,
    expr,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
)

from tillwise.llm.corpus import ROW_KEY, select_keyed_texts, row_key, without
from tillwise.llm.tasks import checkpoint_to_storage
from tillwise.operators.relational import attach

# A benchmark of at most this many words, about 200 MB with its seeds, is broadcast. A larger one is shuffled.
MAX_BROADCAST_WORDS = 2_000_000

WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"

# Kana and Han characters, which are written without spaces.
CJK_CHARACTERS = r"\u3040-\u30ff\u3400-\u9fff"


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced-seed settings. An overlap is ``window`` aligned words with at most ``substitutions`` mismatches.

    An item too short for that must match in full and have at least ``shortest_item`` words.
    The masks must be lossless: for any mismatch positions, at least one mask fits in the window and avoids them all.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1011111", "1110010101")
    shortest_item: int = 8

    def __post_init__(self):
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError(
                "the window must have at most 32 words and more words than substitutions"
            )
        if any(
            mask.strip("0") != mask or set(mask) - set("01") or not mask
            for mask in self.masks
        ):
            raise ValueError(
                "a mask is a string of 0 and 1 that begins and ends with 1"
            )
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(self._avoids(offsets, mismatches) for offsets in self.offsets):
                raise ValueError(
                    f"the masks miss an overlap that differs at the positions {mismatches}"
                )
        if self.shortest_item < min(map(len, self.masks)):
            raise ValueError("no mask fits in the shortest item")

    @property
    def offsets(self) -> list[list[int]]:
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    def _avoids(self, offsets: Sequence[int], mismatches: Sequence[int]) -> bool:
        starts = range(self.window - offsets[-1])
        return any(
            all(start + offset not in mismatches for offset in offsets)
            for start in starts
        )


def _words() -> Column:
    """Split ``text`` into lowercase alphanumeric words, so matching ignores case, punctuation and line breaks.

    Each Chinese or Japanese character counts as a word; otherwise a whole clause would become a single word.
    """
    word_pattern = f"[{WORD_CHARACTERS}&&[^{CJK_CHARACTERS}]]+|[{WORD_CHARACTERS}]"
    return regexp_extract_all(lower("text"), lit(word_pattern), 0)


def _explode_seeds(
    df: DataFrame, words_col: str, position_col: str, seeds: SpacedSeeds
) -> DataFrame:
    """Explode to one row per word position and mask. ``seed`` is null where the mask extends past the last word."""
    hash_exprs = []
    for mask_index, offsets in enumerate(seeds.offsets):
        hash_args = ", ".join(
            f"{words_col}[{position_col} + {offset}]" for offset in offsets
        )
        hash_exprs.append(
            f"IF({position_col} + {offsets[-1]} < size({words_col}), xxhash64({mask_index}, {hash_args}), NULL)"
        )
    positions = df.selectExpr(
        "*",
        f"explode(sequence(0, greatest(size({words_col}) - 1, 0))) AS {position_col}",
    )
    return positions.selectExpr("*", f"explode(array({', '.join(hash_exprs)})) AS seed")


def _verify_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Keep hits that have a window within the substitution limit, adding the best window's ``matching_words``.

    ``agreement`` is a bitmask of the matching words around the hit. The words are compared by exploding their offsets,
    since unrolling the comparisons makes the generated method too large for the JVM to compile.
    """
    radius = seeds.window - 1
    exploded_hits = hits.withColumn(
        "step", explode(sequence(lit(-radius), lit(radius)))
    )
    match_expr = "get(words, position + step) = get(item_words, item_position + step)"
    min_matches = least(
        size("item_words"), lit(seeds.window - seeds.substitutions)
    ).alias("needed")
    match_masks = exploded_hits.groupBy(
        *ROW_KEY, "item", "item_id", min_matches, "position", "item_position"
    ).agg(
        expr(
            f"bit_or(IF({match_expr}, shiftleft(1L, step + {radius}), 0L)) AS agreement"
        )
    )
    count_exprs = [
        f"bit_count(agreement & {(2**seeds.window - 1) << start}L)"
        for start in range(seeds.window)
    ]
    scored_hits = match_masks.withColumn(
        "matching_words", expr(f"greatest(0, {', '.join(count_exprs)})")
    )
    return scored_hits.filter("matching_words >= needed")


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``item_id`` and match details for each overlapping document-item pair.

    ``matching_words`` is the highest match count in any window. ``first_word`` and ``last_word`` are the zero-based
    word positions of the document's first and last verified seed. Items with the same words are deduplicated, keeping
    the smallest id. A window may extend past the end of a text, where nothing matches. Null texts never overlap, nor
    do items with fewer than ``seeds.shortest_item`` words, which are too short to indicate contamination.
    """
    items = benchmark.filter("text IS NOT NULL").groupBy(_words().alias("item_words"))
    items = items.agg(F.min("item_id").alias("item_id")).filter(
        size("item_words") >= seeds.shortest_item
    )
    items = checkpoint_to_storage(
        items.withColumn("item", monotonically_increasing_id())
    )
    item_seeds = _explode_seeds(items, "item_words", "item_position", seeds).select(
        "seed", "item", "item_position"
    )
    tokenised = select_keyed_texts(documents).select(*ROW_KEY, _words().alias("words"))
    text_seeds = _explode_seeds(tokenised, "words", "position", seeds)
    if (items.agg(F.sum(size("item_words"))).first()[0] or 0) <= max_broadcast_words:
        hits = text_seeds.join(broadcast(item_seeds), "seed").join(
            broadcast(items), "item"
        )
    else:
        # Deduplicate both sides so that duplicate documents do not fan out in the row key join.
        hits = (
            text_seeds.drop("words")
            .join(item_seeds, "seed")
            .distinct()
            .join(items, "item")
        )
        hits = attach(hits, tokenised.distinct(), *ROW_KEY, how="inner")
    overlaps = _verify_hits(hits, seeds).groupBy(*ROW_KEY, "item", "item_id")
    return overlaps.agg(
        F.max("matching_words").alias("matching_words"),
        F.min("position").alias("first_word"),
        F.max("position").alias("last_word"),
    ).drop("item")


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` overlapped and the best window's ``matching_words`` per row."""
    overlaps = find_overlaps(documents, benchmark, seeds).groupBy(*ROW_KEY)
    overlaps = overlaps.agg(
        count("*").alias("n_items"), F.max("matching_words").alias("matching_words")
    )
    flagged = attach(documents.select(*row_key(documents)), overlaps, *ROW_KEY).fillna(
        0, ["n_items", "matching_words"]
    )
    return flagged.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "matching_words"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop documents that overlap any benchmark item, preserving all columns."""
    return without(
        documents, checkpoint_to_storage(find_overlaps(documents, benchmark, seeds))
    )
