"""Tests for export compatibility with external readers, and how reruns and failures affect existing exports."""

from __future__ import annotations

import csv
from datetime import date
from itertools import product
from pathlib import Path

import duckdb
import pytest

from tests import samples
from tests.support import assert_matches_sql, assert_rows, write_tables
from tillwise.errors import DataQualityError, MissingTableError
from tillwise.operators.personas import PERSONAS
from tillwise.plans import exports, exports_sql
from tillwise.sources.exports import read_csv, write_csv
from tillwise.sources.schemas import TABLE_SCHEMAS, PRODUCTS
from tillwise.sources.scratch import create_local_table


def read_csv_records(csv_dir: Path) -> list[dict[str, str]]:
    records = []
    for part_path in sorted(csv_dir.glob("part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file, strict=True)
    return records


def test_standard_csv_reader_returns_original_values(spark, awkward, tmp_path):
    exports.dashboard_export(spark, awkward, str(tmp_path))
    records = read_csv_records(tmp_path / "csv/dim_customers")
    assert list(records[0]) == list(TABLE_SCHEMAS["dim_customers"])
    customers = samples.make_edge_case_tables()["dim_customers"]
    expected = [
        (str(n), name, email, segment or "", str(join_date))
        for n, name, email, segment, join_date, *_ in customers
    ]
    assert_rows([tuple(record.values())[:5] for record in records], expected)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic text: every string of 1-3 characters drawn from those CSV parsers treat specially, plus one letter.
    alphabet = ['"', ",", "\n", "\r", "\\", " ", "\t", "\0", "\ufeff", "#", "a"]
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(alphabet, repeat=length)
    ]
    rows = [(index, text, text[::-1], index / 7) for index, text in enumerate(texts)]
    write_csv(create_local_table(spark, rows, PRODUCTS.columns), str(tmp_path / "csv"))
    assert (
        sorted(
            map(
                tuple,
                read_csv(spark, str(tmp_path / "csv"), PRODUCTS.columns).collect(),
            )
        )
        == rows
    )


@pytest.mark.parametrize(
    "text",
    [
        "product_id,product_name,category,price\n1,Soap,Bath,cheap\n",
        "product_id,product_name,category,price\n1,Soap,Bath\n",
        "product_id,category,product_name,price\n1,Bath,Soap,1.0\n",
    ],
)
def test_reading_malformed_csv_raises(spark, tmp_path, text):
    (tmp_path / "part-0.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_csv(spark, str(tmp_path), PRODUCTS.columns).collect()


def test_export_is_not_published_when_round_trip_check_fails(
    spark, awkward, tmp_path, monkeypatch
):
    exports.csv_export_round_trip(spark, awkward, str(tmp_path))
    published_paths = sorted((tmp_path / "csv").rglob("*"))
    monkeypatch.setattr(
        exports,
        "write_csv",
        lambda df, path: write_csv(df.replace("Bath ", "Bath"), path),
    )
    with pytest.raises(DataQualityError, match="dim_products"):
        exports.csv_export_round_trip(spark, awkward, str(tmp_path))
    assert sorted((tmp_path / "csv").rglob("*")) == published_paths


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (exports.dashboard_export, exports_sql.DASHBOARD_PANELS),
        (exports.csv_export_round_trip, exports_sql.CUSTOMERS_READ_BACK),
        (exports.sales_wide_extract, exports_sql.WIDE_SALES),
    ],
    ids=["dashboard", "csv", "wide"],
)
def test_rerun_overwrites_export_and_preserves_unrelated_files(
    spark, small, awkward, tmp_path, job, statement
):
    (tmp_path / "notes.txt").write_text("kept")
    job(spark, small, str(tmp_path))
    assert_matches_sql(job(spark, awkward, str(tmp_path)), awkward, statement)
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_dashboard_export_raises_on_missing_tables(spark, tmp_path):
    with pytest.raises(MissingTableError):
        exports.dashboard_export(spark, str(tmp_path / "nowhere"))


def test_rebuild_overwrites_only_selected_month_partitions(spark, tmp_path):
    def write_source(name: str, price: float, months: list[int]) -> str:
        sales = [(month, 1, 1, 1, price, date(2025, month, 28)) for month in months]
        return write_tables(
            tmp_path / name, fact_sales=sales, dim_customers=[], dim_products=[]
        )

    january_partition = tmp_path / "out" / exports.WIDE_SALES / "sales_month=2025-01"
    exports.sales_wide_extract(
        spark, write_source("before", 1.0, [1, 2, 3]), str(tmp_path / "out")
    )
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in january_partition.iterdir()
    }
    months = ["2025-02", "2025-03"]
    rebuilt_df = exports.sales_wide_extract(
        spark, write_source("after", 2.0, [1, 2]), str(tmp_path / "out"), months
    )
    assert_rows(
        rebuilt_df.select("sales_month", "total_price"),
        [("2025-01", 1.0), ("2025-02", 2.0)],
    )
    assert {
        path: path.stat().st_mtime_ns for path in january_partition.iterdir()
    } == original_mtimes


def test_external_reader_sees_no_duplicates_after_rerun(spark, tmp_path):
    sales = [(month, 1, 1, 1, 5.0, date(2025, month, 28)) for month in (1, 2)]
    input_dir = write_tables(
        tmp_path / "source", fact_sales=sales, dim_customers=[], dim_products=[]
    )
    for _ in range(2):
        exports.sales_wide_extract(spark, input_dir, str(tmp_path))
    parquet_glob = tmp_path / exports.WIDE_SALES / "**" / "*.parquet"
    assert_rows(
        duckdb.read_parquet(str(parquet_glob)).select("sale_id").fetchall(),
        [(1,), (2,)],
    )


def test_exports_ranked_contact_list_per_persona(spark, small, awkward, tmp_path):
    exports.persona_audience_export(spark, small, str(tmp_path))
    audience_rows = (
        exports.persona_audience_export(spark, awkward, str(tmp_path))
        .orderBy("position")
        .collect()
    )
    for persona in PERSONAS:
        exported_emails = [
            record["email"]
            for record in read_csv_records(tmp_path / exports.audience_folder(persona))
        ]
        assert exported_emails == [
            row.email for row in audience_rows if row.segment == persona
        ]
