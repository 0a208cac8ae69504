"""Data quality audits of the raw extracts and the store. Violations are reported and never fail the job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import quality
from tillwise.operators.relational import union_by_name
from tillwise.sources.schemas import SALES, STAR_TABLES
from tillwise.sources.store import Store, read_tables


def null_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count rows, nulls and NaN values for every column of the three raw extracts."""
    extracts = Store(spark, source)
    return quality.null_audit(
        {table.extract: extracts.read(table.extract) for table in STAR_TABLES}
    )


def duplicate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate IDs and emails in each raw extract."""
    extracts = Store(spark, source)
    return union_by_name(
        quality.find_duplicate_keys(extracts.read(table.extract), table.extract, key)
        for table in STAR_TABLES
        for key in table.unique
    )


def orphan_sales(spark: SparkSession, source: str) -> DataFrame:
    """Find stored sales whose customer or product is missing from its dimension table."""
    return quality.orphan_sales(
        *read_tables(spark, source, "fact_sales", "dim_customers", "dim_products")
    )


def row_counts(
    spark: SparkSession, source: str, minimum_sales: int = quality.MINIMUM_SALES
) -> DataFrame:
    """Return each star schema table's row count and whether it meets the expected minimum."""
    store = Store(spark, source)
    return quality.row_counts(
        {table.name: store.read(table.name) for table in STAR_TABLES},
        {SALES.name: minimum_sales},
    )


def persona_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Count purchasers per segment value to help detect misspelt or stale labels."""
    return quality.persona_coverage(
        *read_tables(spark, source, "dim_customers", "fact_sales")
    )


def unlabeled_purchasers(spark: SparkSession, source: str) -> DataFrame:
    """Count the purchasers in the customer dimension, and those among them with no segment."""
    return quality.count_unlabeled_purchasers(
        *read_tables(spark, source, "dim_customers", "fact_sales")
    )


def segmentation_acceptance_checks(
    spark: SparkSession, source: str, minimum_sales: int = quality.MINIMUM_SALES
) -> DataFrame:
    """Check that purchasers span exactly the four personas, none is unlabeled and the sales count meets the minimum."""
    return quality.acceptance_checks(
        *read_tables(spark, source, "dim_customers", "fact_sales"), minimum_sales
    )
