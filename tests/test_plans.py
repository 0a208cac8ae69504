"""Tests for the physical plan properties the jobs need to scale: scan pruning, skew handling and no Python UDFs."""

from __future__ import annotations

import re
from itertools import pairwise

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillwise.operators import baskets, cleaning, quality, reports, rfm, screening
from tillwise.operators.relational import attach, clustered, matching, prune_dimension
from tillwise.plans import customers, dashboard, estimates, scoring
from tillwise.plans import reports as report_plans
from tillwise.session import session_settings
from tillwise.sources.schemas import SALES
from tillwise.sources.scratch import materialize
from tillwise.sources.store import Store, read_table

# Simulate large tables: disable automatic broadcast joins and treat partitions of a few kilobytes as large.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(df: DataFrame) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture(scope="module")
def hot(spark) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return sales, customers and products, skewed so one customer, product and name each cover a third of the rows."""
    ids_df = spark.range(0, 90_000, 1, 8)
    sales_df = ids_df.selectExpr(
        "id AS sale_id",
        "IF(id % 3 = 0, 7, id) AS customer_id",
        "IF(id % 3 = 1, 7, id) AS product_id",
        "1L AS units_sold",
        "id / 7 AS total_price",
        "date_add(DATE '2025-01-01', INT(id % 365)) AS sale_date",
    )
    customers_df = ids_df.selectExpr(
        "id AS customer_id",
        "IF(id % 3 = 0, 'Guest', 'Name ' || id) AS customer_name",
        "'Unsegmented' AS segment",
        "DATE '2025-06-01' AS joined_date",
    )
    products_df = ids_df.selectExpr(
        "id AS product_id",
        "'Soap' AS product_name",
        "'Bath' AS category",
        "2.5D AS price",
    )
    return materialize(sales_df), materialize(customers_df), materialize(products_df)


SKEWED_JOINS = {
    "pricing": lambda sales_df, _, products_df: cleaning.price_sales(
        sales_df, products_df
    ),
    "clamping": lambda sales_df, customers_df, _: cleaning.clamp_to_join_date(
        sales_df, customers_df
    ),
    "orphans": quality.orphan_sales,
    "wide": reports.wide_sales,
    "shared name": lambda _, customers_df, __: cleaning.derive_emails(customers_df),
    "grouped after": lambda sales_df, customers_df, _: rfm.customer_totals(
        attach(sales_df, customers_df, "customer_id", how="inner")
    ),
}


@pytest.mark.parametrize("operator", SKEWED_JOINS.values(), ids=SKEWED_JOINS.keys())
def test_skewed_join_partition_is_split(spark, hot, plan_of, operator):
    with session_settings(spark, LARGE_TABLE_CONF):
        result_df = operator(*hot)
        result_df.toArrow()
    assert "skew=true" in plan_of(result_df)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (report_plans.category_revenue_share, {"product_id", "total_price"}),
        (report_plans.segment_spending, {"customer_id", "total_price"}),
        (report_plans.top_customers, {"customer_id", "units_sold", "total_price"}),
        (
            report_plans.monthly_revenue_growth,
            {"product_id", "total_price", "sale_date"},
        ),
        (customers.purchase_intervals, {"customer_id", "sale_date"}),
        (dashboard.kpi_cards, {"total_price", "sale_date"}),
        (scoring.assign_clusters, {"customer_id", "total_price", "sale_date"}),
        (estimates.approx_best_sellers, {"product_id", "sale_date"}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_column_pruning_and_partial_aggregation_precede_shuffle(
    spark, small, plan_of, query, columns
):
    plan = plan_of(query(spark, small))
    scans = re.findall(r"FileScan parquet \[(.*?)] .*fact_sales", plan)
    assert {
        column for scan in scans for column in re.findall(r"(\w+)#", scan)
    } == columns
    for plan_above_scan in plan.split("fact_sales.parquet")[:-1]:
        assert "partial_" in plan_above_scan.rpartition("Exchange")[2]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_top_n_limit_is_applied_per_partition_before_shuffle(spark, small, plan_of):
    assert "TakeOrderedAndProject" in plan_of(report_plans.top_customers(spark, small))
    assert re.search(
        r"WindowGroupLimit .* 250, Partial",
        plan_of(dashboard.sample_scatter_points(spark, small)),
    )


def test_small_batch_is_broadcast_to_prune_large_dimension(spark, hot, plan_of):
    sales_df, _, products_df = hot
    batch_df = materialize(sales_df.filter("sale_id < 50"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        plan = plan_of(prune_dimension(products_df, batch_df, "product_id"))
    assert (
        "BroadcastHashJoin" in plan and "Exchange" not in plan.partition("FileScan")[0]
    )


def test_key_and_month_range_filters_are_pushed_down(spark, small, plan_of):
    sales_df = read_table(spark, small, "fact_sales")
    key_filter_plan = plan_of(
        matching(sales_df, spark.range(5, 9).toDF("sale_id"), "sale_id")
    )
    assert (
        "GreaterThanOrEqual(sale_id,5), LessThanOrEqual(sale_id,8)" in key_filter_plan
    )
    month_filter_plan = plan_of(reports.filter_sales_by_months(sales_df, ["2024-02"]))
    assert (
        "GreaterThanOrEqual(sale_date,2024-02-01), LessThanOrEqual(sale_date,2024-02-29)"
        in month_filter_plan
    )


def test_quarantine_join_input_excludes_null_ids_and_most_valid_rows(
    spark, monkeypatch
):
    raw_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS sale_id", "id AS arrival_seq"
    )
    validation_cols = {
        "first_arrival": col("arrival_seq"),
        "reason": expr("IF(sale_id % 30 = 1, 'bad_date', NULL)"),
    }
    join_inputs = []

    def attach_spy(df: DataFrame, *args, how: str) -> DataFrame:
        join_inputs.append(df)
        return attach(df, *args, how=how)

    monkeypatch.setattr(screening, "attach", attach_spy)
    rejected_df = screening.get_rejected_rows(
        raw_df, raw_df.dropna().withColumns(validation_cols), SALES
    )
    assert dict(rejected_df.groupBy("reason").count().collect()) == {
        "no_id": 10_000,
        "bad_date": 1000,
    }
    assert join_inputs[0].count() == join_inputs[0].dropna().count() < 1400


def test_merged_files_keep_disjoint_key_ranges(spark, hot, tmp_path):
    store = Store(spark, str(tmp_path))
    sales_df = hot[0].filter("sale_id < 8000")
    with session_settings(
        spark,
        LARGE_TABLE_CONF
        | {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"},
    ):
        with store.change() as txn:
            txn.replace(SALES.name, clustered(sales_df, SALES.key))
        updates_df = materialize(sales_df.filter("sale_id % 20 = 0"))
        with store.change() as txn:
            matched_df = matching(
                store.read_with_files(SALES.name), updates_df, SALES.key
            )
            txn.upsert(SALES.name, updates_df, SALES.key, matched_df)
    by_file = store.read_with_files(SALES.name).groupBy("source_file")
    key_ranges = sorted(
        row[1:] for row in by_file.agg(F.min(SALES.key), F.max(SALES.key)).collect()
    )
    assert len(key_ranges) > 3 and all(
        previous[1] < current[0] for previous, current in pairwise(key_ranges)
    )


def test_skewed_product_pair_tile_is_split_across_tasks(spark):
    blocks_df = spark.range(1001).selectExpr(
        "id AS customer_id",
        "DATE '2025-01-01' AS sale_date",
        "0L AS band_a",
        "id DIV 1000 AS band_b",
        "sequence(1, 100) AS rows",
        "sequence(1, 90) AS columns",
    )
    cells_df = spark.range(0).selectExpr(
        "id AS band_a", "id AS band_b", "id AS cell", "id AS count"
    )
    split_counts = (
        baskets.partition_tiles(blocks_df, cells_df, work_per_task=10**6)
        .groupBy("band_b", "share")
        .count()
        .collect()
    )
    assert (
        sorted(row.band_b for row in split_counts) == [0] * 10 + [1]
        and max(row["count"] for row in split_counts) < 140
    )
