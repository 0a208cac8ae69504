"""Exports for downstream tools: directories published at fixed paths, and CSV in the dialect that BI tools expect."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.files import Location
from tillwise.sources.schemas import Columns, to_ddl

# Lossless RFC 4180 quoting. Spark's defaults escape quotes with a backslash, strip spaces and drop NULs.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable and must be read by a single task, so cap the rows per file.
CSV_ROWS_PER_FILE = 5_000_000


@contextmanager
def publishing(
    spark: SparkSession, folder: str, table: str = "", also_replaces: Iterable[str] = ()
) -> Iterator[str]:
    """Yield a staging directory and, if the block succeeds, publish its subdirectories under ``folder``.

    Readers use a fixed path and never see a partially written subdirectory, and a failed block leaves the previous
    export intact. Replaced data is retained in ``folder/_replaced`` for rollback. If the subdirectories are partitions
    of a ``table``, they are published to ``folder/table`` so that a full scan of that path finds only table data.
    ``also_replaces`` lists stale subdirectories to archive even if the block writes no replacement for them.
    """
    root = Location(spark, folder)
    run_id = uuid.uuid4().hex
    staging_dir = root / f"_staging/{run_id}"
    yield str(staging_dir)
    staged_names = set(staging_dir.names())
    (root / table).make_folder()
    for name in sorted(staged_names.union(also_replaces)):
        target_dir = root / table / name
        if target_dir.exists():
            target_dir.move_to(root / f"_replaced/{run_id}" / table / name)
        if name in staged_names:
            (staging_dir / name).move_to(target_dir)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a new directory of CSV files, each with a header. Nulls and empty strings both become empty fields."""
    rows.write.options(**CSV_DIALECT, maxRecordsPerFile=CSV_ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read CSV files written by :func:`write_csv`, failing on a malformed record or an unexpected header."""
    multiline = "string" in columns.values()
    options = {
        **CSV_DIALECT,
        "multiLine": multiline,
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    return spark.read.schema(to_ddl(columns)).options(**options).csv(path)
