"""Tests for spaced-seed decontamination against a brute-force sliding-window reference."""

from __future__ import annotations

import re
from itertools import combinations

import pytest

from tests.llm.support import make_documents_df, mutate_text, generate_text, read_rows
from tests.support import assert_rows
from tillwise.llm import decontamination, jobs
from tillwise.llm.decontamination import SpacedSeeds
from tillwise.sources.scratch import create_local_table

BENCHMARK_ITEMS = [
    (1, generate_text(1, 13)),
    (2, generate_text(2, 40)),
    (3, generate_text(3, 11)),
    (4, generate_text(4, 10)),
    (5, ""),
    (6, None),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_local_table(spark, items, {"item_id": "bigint", "text": "string"})


def max_window_matches(text: str | None, item: str | None) -> int:
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    max_matches = 0
    for offset in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= offset + i < len(doc_words) and doc_words[offset + i] == word
            for i, word in enumerate(item_words)
        ]
        max_matches = max(
            [
                max_matches,
                *(sum(matches[start : start + 13]) for start in range(len(item_words))),
            ]
        )
    return max_matches


@pytest.mark.parametrize("broadcast_words", [0, 10_000])
def test_overlaps_match_brute_force_with_and_without_broadcast(spark, broadcast_words):
    item_words = BENCHMARK_ITEMS[0][1].split()
    texts = [
        " ".join(
            "swapped" if position in changed_positions else word
            for position, word in enumerate(item_words)
        )
        for n_changes in (2, 3)
        for changed_positions in combinations(range(13), n_changes)
    ]
    texts += [
        f"{generate_text(50 + n, n % 7)} {mutate_text(BENCHMARK_ITEMS[1][1], n % 20, n)} {generate_text(90 + n, n % 3)}"
        for n in range(60)
    ]
    texts += [
        BENCHMARK_ITEMS[1][1].upper().replace(" ", ",\n"),
        *(text for _, text in BENCHMARK_ITEMS),
        f"{BENCHMARK_ITEMS[0][1]} {BENCHMARK_ITEMS[2][1]}",
    ]
    overlaps_df = decontamination.find_overlaps(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, [*BENCHMARK_ITEMS, (9, BENCHMARK_ITEMS[0][1])]),
        SpacedSeeds(),
        broadcast_words,
    )
    pairs = [
        (n, item_id, max_window_matches(text, item))
        for n, text in enumerate(texts)
        for item_id, item in BENCHMARK_ITEMS
    ]
    min_matches = {1: 11, 2: 11, 3: 11, 4: 10}
    expected = [
        (n, item_id, n_matches)
        for n, item_id, n_matches in pairs
        if item_id in min_matches and n_matches >= min_matches[item_id]
    ]
    assert_rows(overlaps_df.select("doc_id", "item_id", "matching_words"), expected)


def test_short_item_requires_full_match(spark):
    eight_word_item = generate_text(8, 8)
    seven_word_item = generate_text(7, 7)
    quotes = [
        eight_word_item,
        mutate_text(eight_word_item, 1, 0),
        eight_word_item.rpartition(" ")[0],
        seven_word_item,
    ]
    docs_df = make_documents_df(
        spark,
        [
            (n, f"{generate_text(20)} {quote} {generate_text(21)}")
            for n, quote in enumerate(quotes)
        ],
    )
    overlaps_df = decontamination.find_overlaps(
        docs_df, make_benchmark_df(spark, [(8, eight_word_item), (7, seven_word_item)])
    )
    assert_rows(overlaps_df.select("doc_id", "item_id", "matching_words"), [(0, 8, 8)])


def test_detects_contamination_in_cjk_text(spark):
    characters = "".join(map(chr, range(0x4E00, 0x4E40)))
    item = characters[20:33]
    texts = [f"abc{characters}", characters.replace(item[6], "あ"), characters[::-1]]
    overlaps_df = decontamination.find_overlaps(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, [(1, item)]),
    )
    assert_rows(overlaps_df.select("doc_id", "matching_words"), [(0, 13), (1, 12)])


def test_handles_edge_case_rows_and_contamination_at_end_of_long_text(spark):
    clean_rows = [
        (1, None),
        (2, ""),
        (3, generate_text(30)),
        (3, generate_text(30)),
        (None, generate_text(31)),
        (4, generate_text(32)),
    ]
    contaminated_rows = [
        (4, BENCHMARK_ITEMS[0][1]),
        (None, BENCHMARK_ITEMS[1][1]),
        (5, f"{generate_text(33, 100_000)} {BENCHMARK_ITEMS[2][1]}"),
    ]
    docs_df = make_documents_df(spark, clean_rows + contaminated_rows)
    flags_df = decontamination.flag_contaminated(
        docs_df, make_benchmark_df(spark)
    ).select("doc_id", "contaminated")
    assert_rows(
        flags_df,
        [(row[0], row in contaminated_rows) for row in clean_rows + contaminated_rows],
    )
    clean_df = decontamination.drop_contaminated(docs_df, make_benchmark_df(spark))
    assert clean_df.columns == docs_df.columns
    assert_rows(clean_df.select("doc_id", "text"), clean_rows)


def test_handles_empty_input(spark):
    assert decontamination.flag_contaminated(
        make_documents_df(spark, []), make_benchmark_df(spark)
    ).isEmpty()
    assert decontamination.drop_contaminated(
        make_documents_df(spark, BENCHMARK_ITEMS), make_benchmark_df(spark, [])
    ).count() == len(BENCHMARK_ITEMS)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SpacedSeeds(masks=("111111",))
    with pytest.raises(ValueError, match="no mask fits"):
        SpacedSeeds(shortest_item=6)


def test_job_flags_all_exact_matches_without_python_udfs(spark, medium, capsys):
    result_df = jobs.benchmark_contamination(spark, medium)
    result_df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
    items = [row["text"] for row in read_rows(medium, "benchmark")]
    exact_match_ids = {
        row["doc_id"]
        for row in read_rows(medium, "documents")
        if any(item in row["text"] for item in items)
    }
    flagged_ids = {row.doc_id for row in result_df.collect() if row.contaminated}
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < 0.1 * result_df.count()
    )
