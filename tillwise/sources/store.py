"""A directory of Parquet tables with atomic multi-table commits.

Plain Parquet has no UPDATE, and overwriting a directory loses data if the job fails midway, so data files are
immutable here. A job writes new directories with Spark and then creates one small commit file that lists the paths of
each table::

    store/_commits/00000002.json
    store/fact_sales/<id>/part-*.parquet

Readers use the latest commit, so they see all of a transaction or none of it. The commit also holds progress markers
(``marks``), such as the extracts loaded or a stream's last batch ID, which make reruns idempotent.

A directory without commits is read as plain Parquet, with one ``<table>.parquet`` file or directory per table. A store
supports one writer at a time. Nothing is ever deleted; :meth:`Store.superseded_paths` lists what a retention job may
remove.
"""

from __future__ import annotations

import copy
import json
import re
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwise.errors import ConcurrentChangeError, DataQualityError, MissingTableError
from tillwise.operators.relational import clustered
from tillwise.sources.files import Location
from tillwise.sources.schemas import TABLE_SCHEMAS, Columns, to_ddl
from tillwise.sources.scratch import (
    COMPACT_CODEC,
    resolve_output_dir,
    create_local_table,
)

SOURCE_FILE = "source_file"

# Appends smaller than this are candidates for compaction.
SMALL_APPEND_BYTES = 128 * 2**20

# An upsert writes the rows below or above its key range to separate files if that side has more than this many.
MANY_BYSTANDERS = 1_000_000

PLAIN_TABLE_PATTERN = re.compile(rf".*/({'|'.join(TABLE_SCHEMAS)})\.parquet(?=/|$)")


def scan_parquet(
    spark: SparkSession,
    columns: Columns,
    paths: Iterable[str],
    with_files: bool = False,
) -> DataFrame:
    """Read any number of Parquet files and directories, optionally adding a ``source_file`` column.

    A plain table may have partition directories such as ``sale_date=2025-01-31``. Its paths are therefore read
    separately, with the table root as base path; mixed with other paths, Spark would drop partition columns or rows.
    """
    paths_by_root = defaultdict(list)
    for path in paths:
        plain_match = PLAIN_TABLE_PATTERN.match(path)
        paths_by_root[plain_match.group() if plain_match else None].append(path)
    if not paths_by_root:
        return create_local_table(
            spark, [], columns | ({SOURCE_FILE: "string"} if with_files else {})
        )
    projection = [
        *columns,
        *([col("_metadata.file_path").alias(SOURCE_FILE)] if with_files else []),
    ]
    dfs = []
    for root, root_paths in paths_by_root.items():
        options = {"basePath": root} if root and root_paths != [root] else {}
        dfs.append(
            spark.read.schema(to_ddl(columns))
            .options(**options)
            .parquet(*root_paths)
            .select(*projection)
        )
    return reduce(DataFrame.unionByName, dfs)


def _uri_to_path(file_uri: str) -> str:
    """Convert a file URI reported by Spark to the path format used by :class:`Location`."""
    return unquote(file_uri).replace(":///", ":/", 1)


class Store:
    """The tables at a location, as of its latest commit."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = Location(spark, location)
        self.version = self._latest_version()
        state = (
            json.loads(self._commit_file(self.version).read_text())
            if self.version
            else {}
        )
        self._tables: dict[str, dict] = state.get("tables", {})
        self.marks: dict[str, Any] = state.get("marks", {})

    def _commit_file(self, version: int) -> Location:
        return self.location / f"_commits/{version:08d}.json"

    def _latest_version(self) -> int:
        """Find the latest commit by binary search, since versions are contiguous and a stream can create many."""
        upper = 1
        while self._commit_file(upper).exists():
            upper *= 2
        candidates = range(upper // 2 + 1, upper)
        return upper // 2 + bisect_left(
            candidates,
            True,
            key=lambda version: not self._commit_file(version).exists(),
        )

    def _table(self, name: str) -> dict:
        if not self.has(name):
            raise MissingTableError(f"there is no table {name} at {self.location}")
        return self._tables[name]

    def _resolve(self, path: str) -> str:
        """Return an absolute path. The store's own paths are relative so it can be moved; shared paths are absolute."""
        return path if ":/" in path else f"{self.location}/{path}"

    def has(self, name: str) -> bool:
        if (
            name not in self._tables
            and name in TABLE_SCHEMAS
            and (self.location / f"{name}.parquet").exists()
        ):
            self._tables[name] = {
                "columns": TABLE_SCHEMAS[name],
                "paths": [f"{name}.parquet"],
            }
        return name in self._tables

    def table_names(self) -> list[str]:
        return sorted(
            name for name in {*TABLE_SCHEMAS, *self._tables} if self.has(name)
        )

    def columns(self, name: str) -> Columns:
        return dict(self._table(name)["columns"])

    def paths(self, name: str) -> list[str]:
        """Return a table's files and directories, for use with any Parquet reader."""
        return [self._resolve(path) for path in self._table(name)["paths"]]

    def files(self, *names: str) -> DataFrame:
        """List the ``path``, ``length`` and ``modificationTime`` of the given tables' files without reading data."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load([path for name in names for path in self.paths(name)]).drop(
            "content"
        )

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table. Later commits do not affect the returned DataFrame."""
        return scan_parquet(self.spark, self.columns(name), self.paths(name))

    def read_with_files(self, name: str) -> DataFrame:
        """Read a table with the ``source_file`` column that :meth:`Transaction.upsert` requires on replaced rows."""
        return scan_parquet(
            self.spark, self.columns(name), self.paths(name), with_files=True
        )

    def fingerprint(self, *names: str) -> str:
        """Hash the paths, sizes and modification times of the given tables' current files without reading data."""
        hash_expr = (
            "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
        )
        return self.files(*names).selectExpr(hash_expr).first()[0]

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction over any number of tables and commit it atomically if the block exits without an error."""
        txn = Transaction(self)
        yield txn
        tables = self._tables | txn.tables
        marks = self.marks | txn.marks
        try:
            self._commit_file(self.version + 1).create_text(
                json.dumps({"tables": tables, "marks": marks}, indent=1)
            )
        except FileExistsError as error:
            raise ConcurrentChangeError(
                f"{self.location} changed while this job ran; run it again"
            ) from error
        self.version, self._tables, self.marks = self.version + 1, tables, marks

    def working_copy(self, target: str | None, *names: str) -> Store:
        """Shallow-clone the given tables into a store at ``target`` that can be modified without affecting this one.

        The clone references this store's files, so those must remain unchanged. Tables that already exist in the target
        are kept, so a restarted job finds its earlier output, and ``target`` may be this store itself.
        """
        clone = Store(self.spark, resolve_output_dir(self.spark, target, "store"))
        missing_tables = [name for name in names if not clone.has(name)]
        if missing_tables:
            with clone.change() as txn:
                for name in missing_tables:
                    txn.share(self, name)
        return clone

    def create_missing(self, tables: dict[str, Columns]) -> None:
        """Create an empty table for each of ``tables`` that does not exist yet."""
        missing_tables = {
            name: columns for name, columns in tables.items() if not self.has(name)
        }
        if missing_tables:
            with self.change() as txn:
                for name, columns in missing_tables.items():
                    txn.create(name, columns)

    def superseded_paths(self) -> list[str]:
        """List this store's data paths that the latest commit does not reference: old versions and failed jobs' output.

        They can be deleted once no job is writing and no reader or working copy uses an older snapshot.
        """
        unreferenced = []
        for name in self._tables:
            table_dir = self.location / name
            live_paths = set(self.paths(name))
            live_parents = {path.rpartition("/")[0] for path in live_paths}
            for entry in (table_dir / child for child in table_dir.names()):
                parts = (
                    [f"{entry}/{part}" for part in entry.names()]
                    if str(entry) in live_parents
                    else [entry]
                )
                unreferenced += [
                    str(part) for part in parts if str(part) not in live_paths
                ]
        return unreferenced


class Transaction:
    """Writes staged on disk but not yet visible to readers. Different tables may be written concurrently."""

    def __init__(self, store: Store):
        self.store = store
        self.tables: dict[str, dict] = {}
        self.marks: dict[str, Any] = {}

    def _draft(self, name: str) -> dict:
        if name not in self.tables:
            self.tables[name] = copy.deepcopy(self.store._table(name))
        return self.tables[name]

    def _write(self, name: str, rows: DataFrame) -> str:
        path = f"{name}/{uuid.uuid4().hex}"
        rows.write.parquet(self.store._resolve(path), compression=COMPACT_CODEC)
        return path

    def paths(self, name: str) -> list[str]:
        """Return the files and directories a table will have once this transaction commits."""
        return [self.store._resolve(path) for path in self._draft(name)["paths"]]

    def read(self, name: str) -> DataFrame:
        """Read a table, including this transaction's uncommitted writes."""
        return scan_parquet(
            self.store.spark, self._draft(name)["columns"], self.paths(name)
        )

    def create(self, name: str, columns: Columns, paths: Sequence[str] = ()) -> None:
        """Define a table that is empty or backed by existing Parquet files."""
        self.tables[name] = {"columns": dict(columns), "paths": list(paths)}

    def share(self, source: Store, name: str) -> None:
        """Shallow-clone a table from ``source``, referencing the same files."""
        if str(source.location) != str(self.store.location):
            self.create(name, source.columns(name), source.paths(name))

    def replace(self, name: str, rows: DataFrame) -> None:
        """Overwrite a table with ``rows``, creating it if needed."""
        self.create(name, dict(rows.dtypes), [self._write(name, rows)])

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows without rewriting existing data, creating the table if needed.

        Columns that are not in the table's schema are dropped, and columns missing from ``rows`` read as null.
        """
        if name not in self.tables and not self.store.has(name):
            self.replace(name, rows)
            return
        table = self._draft(name)
        incoming = dict(rows.dtypes)
        expected = {
            column: dtype
            for column, dtype in table["columns"].items()
            if column in incoming
        }
        if expected.items() - incoming.items():
            raise DataQualityError(
                f"{name} holds {to_ddl(expected)}, but the rows to add hold {to_ddl(incoming)}"
            )
        table["paths"].append(self._write(name, rows.select(*expected)))

    def add_columns(self, name: str, columns: Columns) -> None:
        """Add any missing columns to a table's schema. No files are rewritten; existing rows read them as null."""
        table = self._draft(name)
        for column, dtype in columns.items():
            table["columns"].setdefault(column, dtype)

    def upsert(
        self, name: str, rows: DataFrame, key: str | list[str], replaced_df: DataFrame
    ) -> None:
        """Upsert ``rows`` in place of ``replaced_df``, which must come from :meth:`Store.read_with_files`.

        Only files containing a replaced row are rewritten, so cost scales with the change rather than the table. Only
        their names are collected, and Spark has already listed those to plan the scan. The new files cover disjoint key
        ranges so that later upserts can skip most of them. As an exception, large sets of rows below or above the
        changed key range are copied in their existing order.
        """
        table = self._draft(name)
        file_rows = replaced_df.select(SOURCE_FILE).distinct().collect()
        touched_files = {_uri_to_path(file) for (file,) in file_rows}
        stored_df = scan_parquet(
            self.store.spark, table["columns"], sorted(touched_files)
        )
        table["paths"] = self._without(table["paths"], touched_files)
        if (
            isinstance(key, str)
            and touched_files
            and stored_df.count() > MANY_BYSTANDERS
        ):
            stored_df = self._copy_bystanders(
                name, stored_df, rows.select(key).union(replaced_df.select(key)), key
            )
        unchanged_df = stored_df.join(replaced_df.select(key), key, "left_anti")
        self.append(
            name,
            clustered(unchanged_df.unionByName(rows.select(*table["columns"])), key),
        )

    def _copy_bystanders(
        self, name: str, stored_df: DataFrame, changed_keys_df: DataFrame, key: str
    ) -> DataFrame:
        """Append large sets of rows outside the changed key range without a shuffle, and return the remaining rows."""
        min_key, max_key = changed_keys_df.agg(F.min(key), F.max(key)).first()
        for out_of_range in (col(key) < min_key, col(key) > max_key):
            if stored_df.filter(out_of_range).count() > MANY_BYSTANDERS:
                self.append(name, stored_df.filter(out_of_range))
                stored_df = stored_df.filter(~out_of_range | col(key).isNull())
        return stored_df

    def compact(self, name: str, latest: int) -> None:
        """Compact the small appends among a table's ``latest`` paths, so streams do not accumulate small files."""
        table = self._draft(name)
        recent = {
            path: Location(self.store.spark, self.store._resolve(path))
            for path in table["paths"][-latest:]
        }
        small = {
            path: str(location)
            for path, location in recent.items()
            if location.size() < SMALL_APPEND_BYTES
        }
        if len(small) > 1:
            table["paths"] = [path for path in table["paths"] if path not in small]
            self.append(
                name,
                scan_parquet(self.store.spark, table["columns"], small.values()).hint(
                    "rebalance"
                ),
            )

    def _without(self, paths: Sequence[str], files: set[str]) -> list[str]:
        """Return ``paths`` excluding ``files``. A directory containing one is expanded into its other entries."""
        ancestor_dirs = {
            file.rsplit("/", depth)[0]
            for file in files
            for depth in range(1, file.count("/"))
        }
        pending = list(paths)
        remaining = []
        unmatched = set(files)
        while pending:
            path = pending.pop()
            resolved = self.store._resolve(path)
            if resolved in ancestor_dirs:
                pending += [
                    f"{path}/{child}"
                    for child in Location(self.store.spark, resolved).names()
                ]
            elif resolved in files:
                unmatched.discard(resolved)
            else:
                remaining.append(path)
        if unmatched:
            raise ConcurrentChangeError(
                f"the rows to replace come from files no longer in use: {sorted(unmatched)}"
            )
        return remaining[::-1]


def read_tables(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    """Read several tables from the same snapshot. Raise :class:`MissingTableError` if any is missing."""
    store = Store(spark, location)
    return [store.read(name) for name in names]


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Raise :class:`MissingTableError` if it is missing."""
    return Store(spark, location).read(name)


def register_views(spark: SparkSession, location: str) -> list[str]:
    """Register every table at a location as a temporary view for ad hoc SQL, and return the view names."""
    store = Store(spark, location)
    names = store.table_names()
    for name in names:
        store.read(name).createOrReplaceTempView(name)
    return names
