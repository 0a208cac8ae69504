"""Helpers for building small test corpora. All texts are synthetic, and the edge-case rows are intentional."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tillwise.sources.scratch import create_local_table

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "text_hash words seed position block packed score count spans start node island part row toxic keep".split()

SYLLABLES = {
    "en": ["th", "er", "on", "an", "ing", "wh", "ea", "st", "ly", "ed"],
    "de": ["sch", "ein", "ung", "ä", "ver", "keit", "ß", "pf", "ie", "zu"],
    "ru": ["ов", "ст", "на", "ко", "пр", "ый", "же", "ла", "ть", "щи"],
}


def generate_text(seed: int, n_words: int = 80, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def mutate_text(text: str, n_changes: int, seed: int) -> str:
    """Replace ``n_changes`` randomly chosen words in the text with new ones."""
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_changes):
        words[position] = f"x{rng.getrandbits(30)}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, with extra columns to test name collisions."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    docs_df = create_local_table(spark, padded_rows, DOCUMENT_COLUMNS).coalesce(3)
    return docs_df.withColumns(
        {"n_chars": length("text").cast("bigint")}
        | dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))
    )


def read_rows(sf_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(sf_dir) / f"{table_name}.parquet").to_pylist()


def write_corpus(output_dir: Path, **tables: DataFrame | pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(
            table.toArrow() if isinstance(table, DataFrame) else table,
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
