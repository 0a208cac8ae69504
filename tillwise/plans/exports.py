"""File exports for BI and campaign tools. A rerun overwrites the previous export; a failed run leaves it intact."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from tillwise.errors import DataQualityError
from tillwise.functions.money import exact_total
from tillwise.operators import audiences, dashboard, reports
from tillwise.operators.personas import PERSONAS
from tillwise.operators.relational import union_by_name
from tillwise.session import run_concurrently
from tillwise.sources.exports import publishing, read_csv, write_csv
from tillwise.sources.files import Location
from tillwise.sources.schemas import CUSTOMERS, STAR_TABLES
from tillwise.sources.scratch import resolve_output_dir
from tillwise.sources.store import Store, read_tables

WIDE_SALES = "sales_wide"


def export_dashboard(store: Store, target: str) -> dict[str, DataFrame]:
    """Write the four dashboard datasets as Parquet and the star schema as CSV; return the datasets as written."""
    tables = {table.name: store.read(table.name) for table in STAR_TABLES}
    customers, products, sales = tables.values()
    datasets = {
        "kpis": dashboard.kpi_summary(sales, customers),
        "monthly_trend": dashboard.monthly_trend(sales),
        "category_revenue": dashboard.category_revenue(sales, products),
        "scatter": dashboard.segment_scatter(customers),
    }
    with publishing(store.spark, target) as staging_dir:
        run_concurrently(
            store.spark,
            *(
                partial(rows.write.parquet, f"{staging_dir}/dashboard/{name}")
                for name, rows in datasets.items()
            ),
            *(
                partial(write_csv, rows, f"{staging_dir}/csv/{name}")
                for name, rows in tables.items()
            ),
        )
    reader = store.spark.read
    return {
        name: reader.schema(rows.schema).parquet(f"{target}/dashboard/{name}")
        for name, rows in datasets.items()
    }


def dashboard_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the dashboard datasets and the CSV tables for BI, and return the exported metrics for each panel."""
    exported = export_dashboard(
        Store(spark, source), resolve_output_dir(spark, target, "dashboard")
    )
    kpi_columns = (
        f"total_{metric} AS {metric}"
        for metric in ("revenue", "units", "orders", "customers")
    )
    point_count = expr("count(pca_1, pca_2) AS customers")
    return union_by_name(
        [
            exported["kpis"].selectExpr(
                "'kpi' AS panel",
                "'all' AS label",
                *kpi_columns,
                "first_sale",
                "last_sale",
            ),
            exported["monthly_trend"].selectExpr(
                "'month' AS panel", "month AS label", "revenue", "units"
            ),
            exported["category_revenue"].selectExpr(
                "'category' AS panel", "category AS label", "revenue"
            ),
            exported["scatter"]
            .groupBy(col("segment").alias("label"))
            .agg(lit("scatter").alias("panel"), point_count),
        ]
    )


def _compute_digest(rows: DataFrame) -> DataFrame:
    """Compute the row count, revenue (if applicable) and a checksum of all values, treating empty strings as null."""
    values = (
        f"nullif({name}, '')" if dtype == "string" else name
        for name, dtype in rows.dtypes
    )
    checksum = expr(
        f"sum(DECIMAL(hash({', '.join(f'{value}, {value} IS NULL' for value in values)}))) AS checksum"
    )
    revenue = (
        [exact_total("total_price").alias("revenue")]
        if "total_price" in rows.columns
        else []
    )
    return rows.agg(count("*").alias("rows"), *revenue, checksum)


def _export_and_verify(rows: DataFrame, path: str) -> None:
    write_csv(rows, path)
    stored_digest, exported_digest = union_by_name(
        [
            _compute_digest(rows),
            _compute_digest(read_csv(rows.sparkSession, path, dict(rows.dtypes))),
        ]
    ).collect()
    if stored_digest != exported_digest:
        raise DataQualityError(
            f"{path} does not read back as what was exported: {stored_digest} against {exported_digest}"
        )


def csv_export_round_trip(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the star schema as CSV, publish it once the round trip is verified, and return the exported customers."""
    store = Store(spark, source)
    target = resolve_output_dir(spark, target, "csv")
    with publishing(spark, target) as staging_dir:
        run_concurrently(
            spark,
            *(
                partial(
                    _export_and_verify,
                    store.read(t.name),
                    f"{staging_dir}/csv/{t.name}",
                )
                for t in STAR_TABLES
            ),
        )
    return read_csv(
        spark, f"{target}/csv/{CUSTOMERS.name}", store.columns(CUSTOMERS.name)
    )


def sales_wide_extract(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    months: Sequence[str] = (),
) -> DataFrame:
    """Denormalize the star schema into one table partitioned by month, and return that table.

    If ``months`` (``yyyy-MM``) is given, only those months are read and overwritten; other partitions are untouched.
    """
    sales, customers, products = read_tables(
        spark, source, "fact_sales", "dim_customers", "dim_products"
    )
    target = resolve_output_dir(spark, target, "wide-sales")
    table_dir = Location(spark, target) / WIDE_SALES
    if months:
        sales = reports.filter_sales_by_months(sales, months)
        stale_partitions = [f"sales_month={month}" for month in months]
    else:
        stale_partitions = [
            name for name in table_dir.names() if name.startswith("sales_month=")
        ]
    wide_sales = reports.wide_sales(sales, customers, products)
    with publishing(
        spark, target, WIDE_SALES, also_replaces=stale_partitions
    ) as staging_dir:
        # Rebalance by month to avoid small files while still splitting a skewed month across many tasks.
        wide_sales.hint("rebalance", "sales_month").write.partitionBy(
            "sales_month"
        ).parquet(staging_dir)
    return (
        spark.read.schema(wide_sales.schema)
        .parquet(str(table_dir))
        .select(*wide_sales.columns)
    )


def audience_folder(persona: str) -> str:
    """Return a persona's contact list directory relative to the export target, such as ``audiences/vip_champions``."""
    return "audiences/" + re.sub(r"\W+", "_", persona.lower())


def persona_audience_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write one ranked CSV contact list per persona, with each purchaser's value and favourite category."""
    contacts = audiences.persona_audiences(
        *read_tables(spark, source, "fact_sales", "dim_customers", "dim_products")
    )

    def write_contact_list(output_dir: str, persona: str) -> None:
        write_csv(
            contacts.filter(col("segment") == persona),
            f"{output_dir}/{audience_folder(persona)}",
        )

    with publishing(
        spark, resolve_output_dir(spark, target, "audiences")
    ) as staging_dir:
        run_concurrently(
            spark,
            *(
                partial(write_contact_list, staging_dir, persona)
                for persona in PERSONAS
            ),
        )
    return contacts
