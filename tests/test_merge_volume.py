"""Tests that a merge shuffles only the necessary rows and preserves all the others."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.support import assert_rows, write_tables
from tillwise.operators import quality, screening
from tillwise.plans import merges
from tillwise.sources import store as stores
from tillwise.sources.schemas import QUARANTINE, SALES
from tillwise.sources.scratch import create_local_table
from tillwise.sources.store import Store

SOAP_PRODUCT = (1, "Soap", "Bath", 2.0)


def make_raw_sale(
    arrival_seq, sale_id, customer_id=1, product_id=1, units=1.0, day="2025-02-01"
) -> tuple:
    return (
        sale_id,
        customer_id,
        product_id,
        units,
        None,
        day,
        datetime(2025, 2, 2),
        arrival_seq,
    )


def run_merge(
    spark,
    base_dir: Path,
    raw_sales: list[tuple],
    products: list[tuple],
    stored_ids=range(100),
) -> Store:
    stored_sales = [
        (sale_id, 1, 1, 9, 18.0, date(2025, 1, 1)) for sale_id in stored_ids
    ]
    source = write_tables(
        base_dir / "source",
        fact_sales=stored_sales,
        raw_sales=raw_sales,
        dim_products=products,
    )
    merges.sales_corrections_merge(spark, source, str(base_dir / "store"))
    return Store(spark, str(base_dir / "store"))


def test_valid_unique_new_sales_skip_deduplication_and_matching(
    spark, tmp_path, monkeypatch
):
    input_counts = {}

    def spy_on_input_count(module, name: str, arg_index: int) -> None:
        original = getattr(module, name)

        def spy(*args) -> DataFrame:
            input_counts[name] = args[arg_index].count()
            return original(*args)

        monkeypatch.setattr(module, name, spy)

    spy_on_input_count(screening, "latest_versions", 0)
    spy_on_input_count(screening, "quarantine_records", 0)
    spy_on_input_count(merges, "matching", 1)
    # One synthetic invalid row per rejection reason, arriving after the valid versions of the same sales.
    invalid_sales = {
        "no_id": make_raw_sale(5001, None),
        "missing_value": make_raw_sale(5002, 201, customer_id=None),
        "bad_date": make_raw_sale(5003, 202, day="2025-02-30"),
        "no_price": make_raw_sale(5004, 203, product_id=2),
        "no_units": make_raw_sale(5005, 204, units=1e30),
    }
    raw_sales = [
        *(make_raw_sale(n, n) for n in range(90, 3000)),
        make_raw_sale(5000, 200, units=3.0),
        *invalid_sales.values(),
    ]
    store = run_merge(spark, tmp_path, raw_sales, [SOAP_PRODUCT])

    expected_units = (
        dict.fromkeys(range(90), 9) | dict.fromkeys(range(90, 3000), 1) | {200: 3}
    )
    assert_rows(
        store.read(SALES.name).select(SALES.key, "units_sold"), expected_units.items()
    )
    quarantined_df = store.read(QUARANTINE).select("reason", "arrival_seq")
    assert_rows(
        quarantined_df, [(reason, row[-1]) for reason, row in invalid_sales.items()]
    )
    assert len(input_counts) == 3 and max(input_counts.values()) < 100
    output_files = (tmp_path / "store" / SALES.name).rglob("*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in output_files
    } == {"ZSTD"}


def test_stored_rows_outside_changed_key_range_are_copied_without_shuffle(
    spark, tmp_path, monkeypatch
):
    shuffled_keys = []
    original_clustered = stores.clustered

    def clustered_spy(df: DataFrame, key: str) -> DataFrame:
        shuffled_keys.extend(df.select(key).collect())
        return original_clustered(df, key)

    monkeypatch.setitem(vars(stores), "MANY_BYSTANDERS", 10)
    monkeypatch.setattr(stores, "clustered", clustered_spy)
    ids = [*range(100), None]
    store = run_merge(
        spark,
        tmp_path,
        [make_raw_sale(1, 50), make_raw_sale(2, 52)],
        [SOAP_PRODUCT],
        ids,
    )
    assert_rows(
        store.read(SALES.name).select(SALES.key, "units_sold"),
        [(n, 1 if n in (50, 52) else 9) for n in ids],
    )
    assert_rows(shuffled_keys, [(50,), (51,), (52,), (None,)])


def test_duplicate_product_does_not_duplicate_sales(spark, tmp_path):
    store = run_merge(
        spark,
        tmp_path,
        [make_raw_sale(1, 99), make_raw_sale(2, 100)],
        [SOAP_PRODUCT, SOAP_PRODUCT],
    )
    assert_rows(
        store.read(SALES.name).select(SALES.key), [(sale_id,) for sale_id in range(101)]
    )


def test_duplicate_count_is_exact_across_bigint_range(spark):
    distinct_ids = [*range(-130, 130), 2**32, 2**32 + 64, 2**63 - 1, -(2**63)]
    duplicate_ids = [-65, -64, -1, 0, 31, 32, 63, 63, 64, 2**63 - 1, -(2**63)]
    ids_df = create_local_table(
        spark,
        [(value,) for value in (*distinct_ids, *duplicate_ids, None, None)],
        {SALES.key: "bigint"},
    )
    assert_rows(
        quality.uniqueness_checks(ids_df, SALES),
        [("repeated_sale_id", len(duplicate_ids), False)],
    )
