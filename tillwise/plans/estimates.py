"""Queries that return estimates: sketch-based approximate aggregations and customer behaviour predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import forecasts, rfm, sketches
from tillwise.sources.scratch import resolve_output_dir
from tillwise.sources.store import Store, read_table, read_tables

BUYER_SKETCHES = "buyer_sketches"


def approx_active_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per category by month, by year and overall, persisting the sketches to ``target``."""
    monthly_sketches = sketches.buyer_sketches(
        *read_tables(spark, source, "fact_sales", "dim_products")
    )
    store = Store(spark, resolve_output_dir(spark, target, "sketches"))
    with store.change() as transaction:
        transaction.replace(BUYER_SKETCHES, monthly_sketches)
    return sketches.active_customers_by_period(store.read(BUYER_SKETCHES))


def approx_best_sellers(spark: SparkSession, source: str) -> DataFrame:
    """Return products that account for about 1% or more of a month's orders, with their estimated order counts."""
    return sketches.best_sellers(read_table(spark, source, "fact_sales"))


def approx_rfm_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate quantiles of recency, frequency and monetary value, such as the 80th percentile of spend."""
    return sketches.rfm_quantiles(
        rfm.compute_rfm(read_table(spark, source, "fact_sales"))
    )


def lapse_prediction(
    spark: SparkSession, source: str, horizon: int = forecasts.HORIZON_DAYS
) -> DataFrame:
    """Predict each customer's churn probability (no purchase in ``horizon`` days), backtested on the latest such period."""
    return forecasts.predict_churn(read_table(spark, source, "fact_sales"), horizon)


def future_spend_prediction(
    spark: SparkSession, source: str, horizon: int = forecasts.HORIZON_DAYS
) -> DataFrame:
    """Predict each customer's spend over the next ``horizon`` days, backtested on the latest such period."""
    return forecasts.predict_spend(read_table(spark, source, "fact_sales"), horizon)
