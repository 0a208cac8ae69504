"""Dashboard queries, one per dataset. ``exports.dashboard_export`` writes the main datasets to files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import dashboard
from tillwise.sources.store import read_table, read_tables


def kpi_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return one row of KPIs: revenue, orders, units, customers, average order value and date range."""
    return dashboard.kpi_summary(
        *read_tables(spark, source, "fact_sales", "dim_customers")
    )


def kpi_cards(spark: SparkSession, source: str) -> DataFrame:
    """Return the four KPI cards and their date range, formatted for display."""
    return dashboard.kpi_cards(
        *read_tables(spark, source, "fact_sales", "dim_customers")
    )


def monthly_trend(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate revenue and units by month for the trend chart."""
    return dashboard.monthly_trend(read_table(spark, source, "fact_sales"))


def trend_highlights(spark: SparkSession, source: str) -> DataFrame:
    """Return the peak and latest months of the revenue trend, with their chart labels."""
    return dashboard.trend_highlights(read_table(spark, source, "fact_sales"))


def category_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate revenue by product category, in descending order, for the bar chart."""
    return dashboard.category_revenue(
        *read_tables(spark, source, "fact_sales", "dim_products")
    )


def segment_scatter(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's segment and scatter plot coordinates."""
    return dashboard.segment_scatter(read_table(spark, source, "dim_customers"))


def scatter_density_grid(
    spark: SparkSession, source: str, cells_per_unit: int = 4
) -> DataFrame:
    """Bin the scatter plot points into counts per grid cell, so the chart scales to any number of customers."""
    return dashboard.scatter_density_grid(
        read_table(spark, source, "dim_customers"), cells_per_unit
    )


def sample_scatter_points(
    spark: SparkSession, source: str, per_segment: int = 250
) -> DataFrame:
    """Return a deterministic sample of scored customers, stratified by segment and small enough to plot."""
    return dashboard.scatter_sample(
        read_table(spark, source, "dim_customers"), per_segment
    )


def persona_slicer_cube(spark: SparkSession, source: str) -> DataFrame:
    """Compute the dashboard measures for every slicer combination of segment, category and month."""
    return dashboard.slicer_cube(
        *read_tables(spark, source, "fact_sales", "dim_customers", "dim_products")
    )
