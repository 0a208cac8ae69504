"""Tests for load and merge jobs: a worked example, quarantine handling, failure recovery and idempotency."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

import pytest

from tests import samples
from tests.support import (
    assert_matches_sql,
    assert_rows,
    append_table_file,
    run_sql,
    write_tables,
)
from tillwise.errors import DataQualityError
from tillwise.operators import personas, screening
from tillwise.operators.personas import LOYAL, PERSONAS, VIP
from tillwise.plans import (
    customers,
    dashboard,
    end_to_end,
    loading,
    loading_sql,
    merges,
    merges_sql,
    quality,
    reports,
)
from tillwise.sources.files import Location
from tillwise.sources.schemas import CUSTOMERS, PRODUCTS, QUARANTINE, SALES, STAR_TABLES
from tillwise.sources.scratch import create_local_table
from tillwise.sources.store import Transaction, Store
from tillwise.streaming.sales import stream_kpi_summary
from tillwise.streaming.sales_sql import CURRENT_KPIS


def records_an_extract(_, text: str) -> bool:
    return any(f'"{job_type}:' in text for job_type in ("load", "merge", "refresh"))


def test_worked_example_from_raw_rows_to_reports(spark, tmp_path):
    raw_path = write_tables(tmp_path / "raw", **samples.make_worked_example())
    store_path = str(tmp_path / "store")
    sales_df = loading.etl_star_schema_load(spark, raw_path, store_path).select(
        "sale_id", "units_sold", "total_price"
    )
    assert_rows(
        sales_df, [(1, 1, 10.0), (2, 4, 120.0), (3, 1, 20.0), (4, 1, 5.0), (5, 2, 40.0)]
    )
    assert_rows(
        reports.category_revenue_share(spark, store_path),
        [("A", 190.0, 97.44), ("B", 5.0, 2.56)],
        ordered=True,
    )
    assert_rows(
        reports.segment_spending(spark, store_path),
        [
            (VIP, 1, 150.0, 50.0, 150.0),
            (LOYAL, 2, 45.0, 22.5, 22.5),
            ("Unsegmented", 1, None, None, None),
        ],
        ordered=True,
    )
    assert_rows(
        reports.monthly_activity(spark, store_path),
        [
            ("2025-01", 2, 15.0, 2.0),
            ("2025-02", 2, 160.0, 6.0),
            ("2025-03", 1, 20.0, 1.0),
        ],
        ordered=True,
    )
    assert [
        row.customer_id for row in reports.top_customers(spark, store_path).collect()
    ] == [1, 3, 2]
    assert [
        row.total_units_sold
        for row in reports.product_performance(spark, store_path).collect()
    ] == [4, 3, 1, 1, None]
    assert [
        card.display for card in dashboard.kpi_cards(spark, store_path).collect()
    ] == ["$195.00", "4", "5", "$39.00"]
    highlights_df = dashboard.trend_highlights(spark, store_path).select(
        "month_label", "is_peak", "is_latest"
    )
    assert_rows(highlights_df, [("Feb 2025", True, False), ("Mar 2025", False, True)])
    features_df = customers.rfm_features(spark, store_path).select(
        "customer_id", "recency", "frequency", "monetary"
    )
    assert_rows(features_df, [(1, 1, 3, 150.0), (2, 36, 1, 5.0), (3, 15, 1, 40.0)])
    assert (
        dashboard.segment_scatter(spark, store_path).where("pca_1 IS NULL").count() == 4
    )


def test_every_raw_row_is_loaded_or_quarantined_intact(spark, awkward, tmp_path):
    extracts = Store(spark, awkward)
    store = Store(spark, str(tmp_path))
    report = loading.load_extracts(extracts, store)
    assert_matches_sql(
        store.read(QUARANTINE).drop("record"), awkward, loading_sql.REJECTED_ROWS
    )
    for table in STAR_TABLES:
        raw_df, loaded_df = extracts.read(table.extract).distinct(), store.read(
            table.name
        )
        restored_df = screening.restore_quarantined_records(
            store.read(QUARANTINE), table
        ).drop("reason")
        assert restored_df.exceptAll(raw_df).isEmpty()
        assert (
            loaded_df.count()
            == report[table.name]["appended"]
            == raw_df.count() - restored_df.count()
        )
        assert loaded_df.dropna().count() == loaded_df.count()
        assert all(
            loaded_df.select(column).distinct().count() == loaded_df.count()
            for column in table.unique
        )


def test_sales_with_null_or_out_of_range_units_are_quarantined(spark, tmp_path):
    received_at = datetime(2025, 3, 2)
    for name, units in (("unknown", None), ("huge", 1e30)):
        tables = samples.make_worked_example() | {
            "raw_sales": [(1, 1, 1, units, None, "2025-01-10", received_at, 1)]
        }
        rejected_df = loading.etl_rejected_rows(
            spark, write_tables(tmp_path / name, **tables)
        )
        assert_rows(rejected_df, [("raw_sales", 1, "no_units")])


def test_load_interrupted_between_tables_commits_nothing(
    spark, awkward, tmp_path, stop_at
):
    with stop_at(Transaction, "append", when=lambda _, name, df: name == "fact_sales"):
        loading.etl_star_schema_load(spark, awkward, str(tmp_path))
    assert all(
        Store(spark, str(tmp_path)).read(table.name).isEmpty() for table in STAR_TABLES
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (loading.etl_star_schema_load, loading_sql.LOADED_SALES),
        (loading.warehouse_append_load, loading_sql.APPEND_REPORT),
        (merges.customer_dimension_upsert, merges_sql.MERGED_CUSTOMERS),
        (merges.product_catalog_upsert, merges_sql.MERGED_PRODUCTS),
        (merges.sales_corrections_merge, merges_sql.RESTATED_MONTHS),
        (merges.rfm_incremental_refresh, merges_sql.REFRESHED_RFM),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_is_idempotent_after_interruption(
    spark, awkward, tmp_path, stop_at, job, statement
):
    target = str(tmp_path)
    with stop_at(Location, "create_text", when=records_an_extract):
        job(spark, awkward, target)
    assert_matches_sql(job(spark, awkward, target), awkward, statement)
    version = Store(spark, target).version
    assert_matches_sql(job(spark, awkward, target), awkward, statement)
    assert Store(spark, target).version == version


def test_rows_redelivered_in_new_files_are_not_reloaded(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    for batch_name in ("monday", "tuesday"):
        extracts = Store(
            spark, write_tables(tmp_path / batch_name, **samples.make_worked_example())
        )
        report = loading.load_extracts(extracts, store)
    assert report["fact_sales"] == {"refused": 5, "rejected": 0, "appended": 0}
    assert [store.read(table.name).count() for table in STAR_TABLES] == [4, 5, 5]
    assert {row.reason for row in store.read(QUARANTINE).collect()} == {
        "already_stored"
    }


def test_append_enforces_constraints_and_applies_default_segment(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    joined_date = date(2025, 1, 5)
    loading.create_star_schema(store)

    def append_customers(*rows):
        columns = {
            name: data_type
            for name, data_type in CUSTOMERS.columns.items()
            if name != "segment"
        }
        loading.append_table(store, CUSTOMERS, create_local_table(spark, rows, columns))

    append_customers((1, "Ann Lee", "ann@example.com", joined_date))
    for rows, expected_error in (
        ([(1, "Bo Park", "bo@example.com", joined_date)], "repeated_customer_id"),
        ([(2, "Bo Park", "ann@example.com", joined_date)], "repeated_email"),
        (
            [
                (2, "Bo Park", "bo@example.com", joined_date),
                (2, "Cy Roy", "cy@example.com", joined_date),
            ],
            "repeated_customer_id",
        ),
        ([(2, None, "bo@example.com", joined_date)], "missing_value"),
    ):
        with pytest.raises(DataQualityError, match=expected_error):
            append_customers(*rows)
    with pytest.raises(DataQualityError, match="missing_value"):
        loading.append_table(
            store,
            PRODUCTS,
            create_local_table(
                spark, [(1, "Soap", "Bath", float("nan"))], PRODUCTS.columns
            ),
        )
    assert_rows(
        store.read(CUSTOMERS.name),
        [(1, "Ann Lee", "ann@example.com", "Unsegmented", joined_date)],
    )


def test_quality_gate_loads_clean_extracts_and_blocks_on_duplicate_key(spark, tmp_path):
    tables = samples.make_worked_example()
    target = str(tmp_path / "store")
    with_duplicate = tables | {
        "raw_sales": tables["raw_sales"] + tables["raw_sales"][:1]
    }
    report_df = loading.strict_load_gate(
        spark,
        write_tables(tmp_path / "repeated", **with_duplicate),
        target,
        str(tmp_path),
    )
    assert_rows(
        report_df.where("NOT passed"), [("raw_sales", "repeated_key", 1, 6, False)]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / loading.GATE_REPORT)), report_df.collect()
    )
    assert not (tmp_path / "store").exists()

    report_df = loading.strict_load_gate(
        spark, write_tables(tmp_path / "clean", **tables), target
    )
    assert report_df.where("NOT passed").isEmpty()
    assert Store(spark, target).read("fact_sales").count() == 5


def test_corrections_are_upserted_into_sales_table(spark, awkward, tmp_path):
    merges.sales_corrections_merge(spark, awkward, str(tmp_path))
    expected_sql = f"""
        WITH incoming AS (SELECT * EXCLUDE (category) FROM {merges_sql.VALID_SALES})
        SELECT * FROM incoming UNION ALL SELECT * FROM fact_sales ANTI JOIN incoming USING (sale_id)"""
    store = Store(spark, str(tmp_path))
    assert_matches_sql(store.read("fact_sales"), awkward, expected_sql)
    reasons = {row.reason for row in store.read(QUARANTINE).collect()}
    assert reasons == {"no_id", "missing_value", "bad_date", "no_price"}


def test_partitioned_sources_are_read_without_data_loss(spark, awkward, tmp_path):
    source = tmp_path / "partitioned"
    for table, column in (
        (SALES, "units_sold"),
        (PRODUCTS, "price"),
        (CUSTOMERS, "joined_date"),
    ):
        for name, partition_cols in ((table.name, [column]), (table.extract, [])):
            Store(spark, awkward).read(name).write.partitionBy(partition_cols).parquet(
                str(source / f"{name}.parquet")
            )
    assert_matches_sql(
        loading.warehouse_append_load(spark, str(source)),
        awkward,
        loading_sql.APPEND_REPORT,
    )
    assert_matches_sql(
        merges.product_catalog_upsert(spark, str(source)),
        awkward,
        merges_sql.MERGED_PRODUCTS,
    )
    assert_matches_sql(
        merges.customer_dimension_upsert(spark, str(source)),
        awkward,
        merges_sql.MERGED_CUSTOMERS,
    )
    assert_matches_sql(stream_kpi_summary(spark, str(source)), awkward, CURRENT_KPIS)


def test_overlapping_extracts_count_each_sale_once(spark, tmp_path):
    tables = samples.make_edge_case_tables()
    sale_ids = sorted({row[0] for row in tables["raw_sales"]} - {None})
    for name, batch_ids in (("first", sale_ids[:150]), ("second", sale_ids[100:])):
        batch = tables | {
            "raw_sales": [row for row in tables["raw_sales"] if row[0] in batch_ids]
        }
        result_df = merges.rfm_incremental_refresh(
            spark, write_tables(tmp_path / name, **batch), str(tmp_path / "state")
        )
    expected = run_sql(
        write_tables(tmp_path / "whole", **tables), merges_sql.REFRESHED_RFM
    )
    assert_rows(result_df, expected.fetchall())


@pytest.mark.parametrize("through_the_store", [True, False])
def test_incremental_refresh_includes_sales_stored_since_last_run(
    spark, tmp_path, through_the_store
):
    tables = samples.make_edge_case_tables()
    state_path = str(tmp_path / "state")
    source = write_tables(
        tmp_path / "source",
        **{name: rows for name, rows in tables.items() if name != SALES.name},
    )
    append_table_file(tmp_path / "source", SALES.name, tables[SALES.name])
    merges.rfm_incremental_refresh(spark, source, state_path)
    sales_desc_sql = f"SELECT * EXCLUDE (category) FROM {merges_sql.VALID_SALES} ORDER BY sale_id DESC"
    extract_sale = run_sql(source, sales_desc_sql).fetchall()[0]
    new_sales = [extract_sale, (2**40, 777, 1, 1, 5.0, date(2026, 1, 1))]
    if through_the_store:
        loading.append_table(
            Store(spark, source),
            SALES,
            create_local_table(spark, new_sales, SALES.columns),
        )
    else:
        append_table_file(tmp_path / "source", SALES.name, new_sales)

    full_source = write_tables(
        tmp_path / "enlarged",
        **(tables | {"fact_sales": tables["fact_sales"] + new_sales}),
    )
    assert_matches_sql(
        merges.rfm_incremental_refresh(spark, source, state_path),
        full_source,
        merges_sql.REFRESHED_RFM,
    )
    assert all(
        "fact_sales" not in commit.read_text()
        for commit in (tmp_path / "state/_commits").glob("*.json")
    )


def test_incremental_refresh_applies_corrections_to_aggregated_sales(spark, tmp_path):
    received_at = datetime(2025, 3, 2)
    state_path = str(tmp_path / "state")
    stored_sales = [
        (1, 1, 1, 1, 10.0, date(2025, 1, 10)),
        (2, 2, 1, 1, 10.0, date(2025, 1, 20)),
    ]
    source = write_tables(
        tmp_path, fact_sales=stored_sales, dim_products=[(1, "Soap", "Bath", 10.0)]
    )
    corrections = [
        (1, 1, 1, 5.0, None, "2025-01-10", received_at, 1),
        (2, 1, 1, 1.0, None, "2025-01-05", received_at, 2),
    ]
    append_table_file(
        tmp_path,
        "raw_sales",
        [*corrections, (3, 3, 1, 2.0, None, "2025-01-01", received_at, 3)],
    )
    refresh = partial(merges.rfm_incremental_refresh, spark, source, state_path)
    assert_rows(
        refresh(), [(1, 11, 1, 10.0, 0), (2, 1, 1, 10.0, 0), (3, 20, 1, 20.0, 1)]
    )
    append_table_file(
        tmp_path, "raw_sales", [(3, 2, 1, 7.0, None, "2025-01-01", received_at, 4)]
    )
    assert_rows(refresh(), [(1, 11, 1, 10.0, 0), (2, 1, 2, 80.0, 1)])
    merges.sales_corrections_merge(spark, source, source)
    assert_rows(refresh(), [(1, 1, 2, 60.0, 0), (2, 10, 1, 70.0, 0)])


@pytest.mark.parametrize(
    ("customer_id", "email", "sale_id", "expected"),
    [
        (
            50,
            "new@example.com",
            50,
            [(4, 0, 0, True, 5), (5, 0, 0, True, 5), (5, 0, 0, True, 6)],
        ),
        (
            50,
            "new@example.com",
            5,
            [(4, 0, 0, False, 1), (5, 0, 0, False, 0), (5, 1, 0, False, 1)],
        ),
        (50, None, 50, [(4, 0, 1, False, 1), (5, 0, 0, False, 0), (5, 0, 0, False, 1)]),
        (1, None, 50, [(4, 1, 1, False, 1), (5, 0, 0, False, 0), (5, 0, 0, False, 1)]),
    ],
    ids=["no clash", "a sale", "an email", "a whole customer"],
)
def test_strict_append_is_atomic(
    spark, tmp_path, stop_at, customer_id, email, sale_id, expected
):
    tables = samples.make_worked_example()
    day = date(2024, 1, 1)
    target = str(tmp_path / "store")
    customer = (
        customer_id,
        "Stored",
        email or tables["raw_customers"][0][2],
        None,
        day,
        None,
        None,
    )
    tables |= {
        "dim_customers": [customer],
        "dim_products": [],
        "fact_sales": [(sale_id, 9, 9, 1, 1.0, day)],
    }
    append = partial(
        loading.strict_append_load,
        spark,
        write_tables(tmp_path / "source", **tables),
        target,
    )
    if expected[0][3]:
        with stop_at(Location, "create_text", when=records_an_extract):
            append()
        assert [
            Store(spark, target).read(table.name).count() for table in STAR_TABLES
        ] == [1, 0, 1]
        append()
    assert_rows(append().drop("table_name"), expected, ordered=True)
    assert [Store(spark, target).read(table.name).count() for table in STAR_TABLES] == [
        row[-1] for row in expected
    ]


def test_store_refresh_resumes_after_interruption_at_each_stage(
    spark, awkward, tmp_path, stop_at
):
    refresh = partial(end_to_end.store_refresh_run, spark, awkward, str(tmp_path))
    for stage in ("merge_sales", "stage_scores", "export_dashboard"):
        with stop_at(end_to_end, stage):
            refresh()
    assert not (tmp_path / "export").exists()
    assert_matches_sql(refresh(), awkward, merges_sql.REFRESHED_CUSTOMERS)
    store = Store(spark, str(tmp_path / "store"))
    assert_matches_sql(refresh(), awkward, merges_sql.REFRESHED_CUSTOMERS)
    assert Store(spark, str(tmp_path / "store")).version == store.version

    quarantined = store.read(QUARANTINE).select("table_name", "arrival_seq").collect()
    assert len(quarantined) == len(set(quarantined)) and {
        row.table_name for row in quarantined
    } == {table.extract for table in STAR_TABLES}
    exported_df = spark.read.parquet(str(tmp_path / "export/dashboard/kpis"))
    assert_rows(
        exported_df, dashboard.kpi_summary(spark, str(store.location)).collect()
    )


def test_duplicate_key_in_refreshed_store_blocks_export(spark, tmp_path):
    tables = samples.make_edge_case_tables()
    tables["fact_sales"] += [(2**50, 1, 1, 1, 5.0, date(2025, 1, 1))] * 2
    with pytest.raises(DataQualityError, match="repeated_sale_id = 1"):
        end_to_end.store_refresh_run(
            spark, write_tables(tmp_path / "source", **tables), str(tmp_path)
        )
    assert not (tmp_path / "export").exists()


def test_nightly_run_resumes_without_rerunning_completed_stages(
    spark, small, tmp_path, stop_at, monkeypatch
):
    target = str(tmp_path)
    with stop_at(end_to_end, "stage_segmentation"):
        end_to_end.raw_to_dashboard_run(spark, small, target)
    monkeypatch.setattr(
        screening, "screen_sales", lambda *_: pytest.fail("the finished load ran again")
    )
    with stop_at(end_to_end, "export_dashboard"):
        end_to_end.raw_to_dashboard_run(spark, small, target)
    monkeypatch.setattr(
        end_to_end,
        "stage_segmentation",
        lambda *_: pytest.fail("the finished fit ran again"),
    )
    first_run_rows = end_to_end.raw_to_dashboard_run(spark, small, target).collect()
    monkeypatch.setattr(
        end_to_end,
        "export_dashboard",
        lambda *_: pytest.fail("the finished export ran again"),
    )
    assert_rows(end_to_end.raw_to_dashboard_run(spark, small, target), first_run_rows)

    assert_matches_sql(
        Store(spark, f"{target}/store").read("fact_sales"),
        small,
        loading_sql.LOADED_SALES,
    )
    assert (
        quality.segmentation_acceptance_checks(spark, f"{target}/store", 1000)
        .where("NOT passed")
        .isEmpty()
    )
    assert sorted(path.name for path in (tmp_path / "export/csv").iterdir()) == [
        table.name for table in STAR_TABLES
    ]


def test_persona_assigned_only_to_rejected_customer_blocks_export(
    spark, awkward, tmp_path
):
    """In the edge-case dataset, the hot-key customer is the only VIP and its customer record is rejected."""
    with pytest.raises(DataQualityError, match="personas_present = 3"):
        end_to_end.raw_to_dashboard_run(spark, awkward, str(tmp_path))
    checks_df = quality.segmentation_acceptance_checks(
        spark, str(tmp_path / "store"), 1
    )
    assert_rows(checks_df.where("NOT passed"), [("personas_present", 3, False)])
    assert not (tmp_path / "export").exists()


def test_nightly_run_segments_customers_with_loaded_sales(spark, medium):
    actual = (
        end_to_end.raw_to_dashboard_run(spark, medium)
        .toPandas()
        .set_index("customer_id")
    )
    sales = run_sql(medium, loading_sql.LOADED_SALES).df()
    expected = sales.groupby("customer_id").agg(
        last=("sale_date", "max"),
        rows=("sale_id", "size"),
        spend=("total_price", "sum"),
    )
    buyers = actual.join(expected, how="inner")
    non_buyers = actual.drop(expected.index, errors="ignore")
    assert list(buyers.recency) == list(
        (sales.sale_date.max() - buyers["last"]).dt.days + 1
    )
    assert list(buyers.frequency) == list(buyers.rows) and list(
        buyers.monetary
    ) == pytest.approx(list(buyers.spend))
    assert set(buyers.segment) == set(PERSONAS)
    assert (
        set(non_buyers.segment) <= {"Unsegmented", ""}
        and non_buyers.frequency.isna().all()
    )


@pytest.mark.parametrize("label", [None, LOYAL])
def test_persona_missing_after_write_back_blocks_export(
    spark, small, tmp_path, monkeypatch, label
):
    write_back = personas.write_back
    monkeypatch.setattr(
        personas,
        "write_back",
        lambda *tables: write_back(*tables).replace(VIP, label, "segment"),
    )
    with pytest.raises(DataQualityError, match="nothing was exported"):
        end_to_end.raw_to_dashboard_run(spark, small, str(tmp_path))
    assert not (tmp_path / "export").exists()
