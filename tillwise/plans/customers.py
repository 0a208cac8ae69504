"""Customer analyses that need no fitted model: RFM values and scores, purchase intervals, retention and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import audiences, behaviour, diagnostics, rfm
from tillwise.sources.store import read_table, read_tables


def rfm_features(spark: SparkSession, source: str) -> DataFrame:
    """Compute each purchaser's recency, frequency and monetary value, raw and as z-scores over all purchasers."""
    rfm_values = rfm.materialize_rfm(read_table(spark, source, "fact_sales"))
    return rfm.FeatureSpace.fit(rfm_values).scaling.apply(rfm_values)


def rfm_quintile_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each purchaser from 1 (worst) to 5 (best) on recency, frequency and monetary value."""
    return rfm.quintile_scores(
        rfm.materialize_rfm(read_table(spark, source, "fact_sales"))
    )


def segment_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the purchaser count and mean recency, frequency and monetary value for each stored segment."""
    sales, customers = read_tables(spark, source, "fact_sales", "dim_customers")
    return diagnostics.segment_summary(rfm.compute_rfm(sales), customers)


def purchase_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Compare each purchaser's recency with their past purchase intervals to flag those who are overdue."""
    return behaviour.purchase_intervals(read_table(spark, source, "fact_sales"))


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute active customers and revenue for each monthly signup cohort, by months since joining."""
    return behaviour.cohort_retention(
        *read_tables(spark, source, "dim_customers", "fact_sales")
    )


def customer_lifecycle_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Count each month's active customers (first-time, retained and reactivated) and lapsed customers."""
    return behaviour.lifecycle_by_month(read_table(spark, source, "fact_sales"))


def rolling_active_customers(
    spark: SparkSession, source: str, days: int = 30
) -> DataFrame:
    """Compute active customers, orders and revenue over a trailing window for every calendar day."""
    return behaviour.rolling_active_customers(
        read_table(spark, source, "fact_sales"), days
    )


def duplicate_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate accounts whose emails differ only by case or surrounding spaces, with their combined purchases."""
    return audiences.duplicate_accounts(
        *read_tables(spark, source, "dim_customers", "fact_sales")
    )
