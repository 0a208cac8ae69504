"""Test helpers for writing small tables, querying them with DuckDB and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tillwise.sources.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in TABLE_SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write each table as a single Parquet file. Rows must be tuples in schema column order."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def append_table_file(data_dir: Path, name: str, rows: Iterable[Sequence]) -> None:
    """Atomically add a Parquet part file to a table directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), table_dir / "_landing")
    (table_dir / "_landing").rename(
        table_dir / f"part-{len(list(table_dir.glob('part-*'))):03d}.parquet"
    )


def run_sql(data_dir: str | Path, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection.sql(sql)


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        round(value, 6)
        for value in row
        if isinstance(value, float) and not math.isnan(value)
    ]


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float | int):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-10, abs_tol=1e-7)
    return found == expected


def assert_rows(
    found: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    ordered: bool = False,
) -> None:
    """Assert that the rows are equal within floating-point tolerance."""
    found = [
        tuple(row)
        for row in (found.collect() if isinstance(found, DataFrame) else found)
    ]
    expected = [tuple(row) for row in expected]
    if not ordered:
        found, expected = sorted(found, key=_sort_key), sorted(expected, key=_sort_key)
    for found_row, expected_row in zip(found, expected, strict=False):
        assert len(found_row) == len(expected_row) and all(
            map(_values_match, found_row, expected_row)
        ), f"found {found_row}, expected {expected_row}"
    assert len(found) == len(
        expected
    ), f"found {len(found)} rows, expected {len(expected)}"


def assert_matches_sql(
    found: DataFrame, data_dir: str | Path, sql: str, ordered: bool = False
) -> None:
    expected = run_sql(data_dir, sql)
    types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert found.dtypes == list(
        zip(expected.columns, types, strict=True)
    ), f"{found.dtypes} against {types}"
    assert_rows(found, expected.fetchall(), ordered)
