"""Detect credentials in text and use corpus-wide ownership counts to distinguish leaks from examples.

Regular expressions find candidates, then distinct repositories and owners are counted for each value hash. A value
shared by many owners is assumed to come from documentation. A high-entropy value with a single owner is probably live,
however often that owner repeats it. Scan tasks emit hashes and offsets, never the raw values.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_distinct,
    isnotnull,
    least,
    length,
    sort_array,
    struct,
    when,
)

from tillwise.llm.corpus import (
    ROW_KEY,
    clean_text,
    select_keyed_texts,
    row_key_join_condition,
    prepare_document_join,
)
from tillwise.llm.tasks import checkpoint_to_storage, map_slices, ship_library
from tillwise.operators.relational import attach


@dataclass(frozen=True)
class Detector:
    """A regex whose last group (or full match, if it has none) is a value of at least ``least_length`` characters.

    Matches from ``base`` detectors are always reported. Other detectors produce too many false positives, so their
    matches are reported only when the value is classified as live.
    """

    kind: str
    pattern: str
    least_length: int = 0
    base: bool = True


DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
    Detector("login", r"://[^\s/:@]+:([^\s/@]+)@", 8, base=False),
    Detector("opaque", r"[A-Za-z0-9+_-]{32,}", base=False),
)
BASE_KINDS = tuple(detector.kind for detector in DETECTORS if detector.base)

LIVE = "live"
EXAMPLE = "example"
UNCERTAIN = "uncertain"

# Minimum Shannon entropy per character for a value to look random. It must also contain both letters and digits.
MIN_ENTROPY_BITS = 3.0

PLACEHOLDER = "<SECRET>"


def _looks_random(value: str) -> bool:
    entropy = -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    ) / len(value)
    return (
        entropy >= MIN_ENTROPY_BITS
        and any(map(str.isdigit, value))
        and any(map(str.isalpha, value))
    )


def find_candidates(text: str) -> Iterator[tuple[str, int, int, str]]:
    """Yield ``(kind, start, end, value)`` for each detector's leftmost non-overlapping matches.

    Offsets are in code points. A match whose value is too short is skipped but still consumes its text. Matches from
    non-base detectors are yielded only if they look random and do not overlap an earlier candidate.
    """
    is_matched = np.zeros(len(text), bool)
    for detector in DETECTORS:
        for match in re.finditer(detector.pattern, text, re.ASCII):
            value, (start, end) = match[match.lastindex or 0], match.span()
            if len(value) < detector.least_length:
                continue
            if detector.base or (
                _looks_random(value) and not is_matched[start:end].any()
            ):
                is_matched[start:end] = True
                yield detector.kind, start, end, value


def _scan_batch(batch: pa.RecordBatch) -> dict:
    # Prefilter with a single Arrow regex pass so that most texts are never scanned in Python.
    has_match = pc.match_substring_regex(
        batch["text"], "|".join(detector.pattern for detector in DETECTORS)
    )
    batch = batch.filter(has_match)
    matches = [
        (row, *match)
        for row, text in enumerate(batch["text"].to_pylist())
        for match in find_candidates(text)
    ]
    rows, kinds, starts, ends, values = (
        zip(*matches, strict=True) if matches else [()] * 5
    )
    return {
        name: batch[name].take(pa.array(rows, pa.int32()))
        for name in (*ROW_KEY, "repository", "owner")
    } | {
        "kind": kinds,
        "start": starts,
        "end": ends,
        "value_hash": [hashlib.sha256(value.encode()).digest() for value in values],
        "looks_random": list(map(_looks_random, values)),
    }


def find_secrets(
    documents: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    min_example_owners: int = 5,
) -> DataFrame:
    """Scan documents for secrets and return one row per span.

    The output has the row key, ``kind``, ``start``, ``end``, ``n_repositories``, ``n_owners`` and ``status``.

    Null counts as a distinct value in ``repository_col`` and ``owner_col``. A value is an ``example`` if it occurs
    under at least ``min_example_owners`` owners and in at least that many distinct texts, so that mirrors of one leaked
    file do not qualify. It is ``live`` if it looks random and has only one owner or one text, and ``uncertain``
    otherwise. Spans from duplicate rows are reported once.
    """
    texts = select_keyed_texts(
        documents,
        col(repository_col).cast("string").alias("repository"),
        col(owner_col).cast("string").alias("owner"),
    )
    schema = """doc_id bigint, text_hash bigint, repository string, owner string,
                kind string, start int, end int, value_hash binary, looks_random boolean"""
    candidates = checkpoint_to_storage(map_slices(texts, _scan_batch, schema))
    ownership_counts = candidates.groupBy("value_hash").agg(
        count_distinct(struct("owner", "repository")).alias("n_repositories"),
        count_distinct(struct("owner")).alias("n_owners"),
        count_distinct("text_hash").alias("n_texts"),
    )
    num_sources = least("n_owners", "n_repositories", "n_texts")
    status = when(num_sources >= min_example_owners, EXAMPLE).when(
        (num_sources == 1) & col("looks_random"), LIVE
    )
    spans = attach(
        candidates.drop("repository", "owner").distinct(),
        ownership_counts,
        "value_hash",
    )
    spans = spans.withColumn("status", status.otherwise(UNCERTAIN))
    findings = spans.filter(col("kind").isin(*BASE_KINDS) | (col("status") == LIVE))
    return findings.select(
        *ROW_KEY, "kind", "start", "end", "n_repositories", "n_owners", "status"
    )


def _redact_spans(
    text: str | None, spans: Sequence[Sequence[int]] | None
) -> str | None:
    if text is None:
        return None
    segments, cursor = [], 0
    for start, end in spans:
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return PLACEHOLDER.join([*segments, text[cursor:]])


def redact(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace each non-example span from :func:`find_secrets` with ``PLACEHOLDER``.

    Overlapping spans are merged into one placeholder. No rows are dropped, and all other texts, including nulls, are
    unchanged. If an ``n_chars`` column exists, it is recomputed for the redacted texts.
    """
    spans = checkpoint_to_storage(
        spans.filter(col("status") != EXAMPLE).select(*ROW_KEY, "start", "end")
    )
    edits = spans.groupBy(*ROW_KEY).agg(
        sort_array(collect_list(array("start", "end"))).alias("spans")
    )
    edits, prefilter = prepare_document_join(edits, spans.count())
    ship_library(documents.sparkSession.sparkContext)

    @arrow_udf("string")
    def redact_texts(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_redact_spans, texts.to_pylist(), span_lists.to_pylist())),
            pa.string(),
        )

    # Send only the texts that need redaction to the Python UDF.
    redacted = redact_texts(
        when(isnotnull("edits.spans"), clean_text(documents)), "edits.spans"
    )
    updates = {"text": redacted, "n_chars": length(redacted)}
    with_edits = documents.filter(prefilter).join(
        edits.alias("edits"), row_key_join_condition(documents, edits), "left"
    )
    columns = [
        (
            coalesce(updates[name], documents[name]).alias(name)
            if name in updates
            else documents[f"`{name}`"]
        )
        for name in documents.columns
    ]
    return with_edits.select(columns).union(documents.filter(~prefilter))
