"""Reports on revenue, products and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import baskets, behaviour, concentration, reports
from tillwise.sources.store import read_table, read_tables


def category_revenue_share(spark: SparkSession, source: str) -> DataFrame:
    """Return each product category's revenue and its percentage of total revenue."""
    return reports.category_revenue_share(
        *read_tables(spark, source, "fact_sales", "dim_products")
    )


def segment_spending(spark: SparkSession, source: str) -> DataFrame:
    """Return each stored segment's customer count, total spend, and average spend per sale and per customer."""
    return reports.segment_spending(
        *read_tables(spark, source, "dim_customers", "fact_sales")
    )


def monthly_activity(spark: SparkSession, source: str) -> DataFrame:
    """Return the active customer count, revenue and units sold for each month."""
    return reports.monthly_activity(read_table(spark, source, "fact_sales"))


def top_customers(spark: SparkSession, source: str, limit: int = 10) -> DataFrame:
    """Return the highest-spending customers, with their details and purchase counts."""
    return reports.top_customers(
        *read_tables(spark, source, "dim_customers", "fact_sales"), limit
    )


def join_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly signup cohort sizes by current segment."""
    return reports.signup_cohorts(read_table(spark, source, "dim_customers"))


def product_performance(spark: SparkSession, source: str) -> DataFrame:
    """Return units sold and revenue for every product, including those with no sales."""
    return reports.product_performance(
        *read_tables(spark, source, "dim_products", "fact_sales")
    )


def monthly_revenue_growth(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly revenue by category, with month-over-month and year-over-year growth and a running total."""
    return reports.monthly_revenue_growth(
        *read_tables(spark, source, "fact_sales", "dim_products")
    )


def top_products_per_segment(
    spark: SparkSession, source: str, limit: int = 10
) -> DataFrame:
    """Return each segment's top products by revenue, with their lift relative to all customers."""
    tables = read_tables(spark, source, "fact_sales", "dim_customers", "dim_products")
    return reports.top_products_per_segment(*tables, limit)


def reprice_stored_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return sales whose stored total differs from the total at current prices, or that cannot be repriced."""
    return reports.reprice_sales(
        *read_tables(spark, source, "fact_sales", "dim_products")
    )


def pareto_share(spark: SparkSession, source: str, top_percent: int = 20) -> DataFrame:
    """Return the revenue share of the top ``top_percent`` percent of purchasers, overall and by segment."""
    return concentration.pareto_share(
        *read_tables(spark, source, "fact_sales", "dim_customers"), top_percent
    )


def revenue_concentration_curve(spark: SparkSession, source: str) -> DataFrame:
    """Return the cumulative revenue share of the top N% of purchasers, for N from 1 to 100."""
    return concentration.concentration_curve(read_table(spark, source, "fact_sales"))


def product_repeat_buyers(spark: SparkSession, source: str) -> DataFrame:
    """Return each product's repeat buyer count, repeat purchase rate and median days to repurchase."""
    return behaviour.product_repeat_buyers(read_table(spark, source, "fact_sales"))


def products_bought_together(
    spark: SparkSession, source: str, min_baskets: int = 5
) -> DataFrame:
    """Return product pairs bought by the same customer on the same day, with their lift, for cross-selling."""
    return baskets.find_frequent_pairs(
        read_table(spark, source, "fact_sales"), min_baskets
    )
