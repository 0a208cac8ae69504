"""Sales dashboard datasets: KPIs, monthly trend, category revenue, slicers and the customer scatter plot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_if,
    date_format,
    desc,
    expr,
    floor,
    format_number,
    greatest,
    inline,
    lag,
    lit,
    row_number,
    struct,
    xxhash64,
)

from tillwise.functions.dates import month_label, truncate_to_month
from tillwise.functions.money import format_dollars, exact_total, total
from tillwise.functions.numbers import finite_or_null
from tillwise.operators.ranking import top_per_group
from tillwise.operators.relational import attach
from tillwise.session import small_tasks
from tillwise.sources.schemas import CHART_COLUMNS
from tillwise.sources.scratch import materialize


def sales_totals(sales: DataFrame) -> DataFrame:
    """Aggregate batch or streaming sales into one row with exact revenue, orders, units and date range."""
    return sales.agg(
        exact_total("total_price").alias("total_revenue"),
        count("*").alias("total_orders"),
        F.sum("units_sold").alias("total_units"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )


def headline_figures(totals: DataFrame, total_customers: Column) -> DataFrame:
    """Derive the headline KPIs from :func:`sales_totals` and the customer count."""
    return totals.select(
        col("total_revenue").cast("double"),
        "total_orders",
        "total_units",
        total_customers.cast("long").alias("total_customers"),
        expr("try_divide(DOUBLE(total_revenue), total_orders) AS avg_order_value"),
        "first_sale",
        "last_sale",
    )


def kpi_summary(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the headline KPIs over all sales and customers, including customers with no purchases."""
    return headline_figures(sales_totals(sales), customers.agg(count("*")).scalar())


def kpi_cards(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the four KPI cards formatted for display, with their reporting period."""
    avg_order_value = expr(
        "try_divide(total_revenue, CAST(total_orders AS DECIMAL(18, 0)))"
    )
    # Keyed by card label, in display order.
    display_values = {
        "Total Revenue": format_dollars(col("total_revenue"), commas=True),
        "Total Customers": format_number("total_customers", 0),
        "Total Transactions": format_number("total_orders", 0),
        "Avg Order Value (AOV)": format_dollars(avg_order_value, commas=False),
    }
    cards = [
        struct(
            lit(position).alias("position"),
            lit(label).alias("label"),
            display.alias("display"),
        )
        for position, (label, display) in enumerate(display_values.items(), start=1)
    ]
    kpis = sales_totals(sales).withColumn(
        "total_customers", customers.agg(count("*")).scalar()
    )
    period = expr("STRING(first_sale) || ' to ' || STRING(last_sale) AS period")
    return kpis.select(inline(array(*cards)), period)


def _monthly_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy(truncate_to_month("sale_date").alias("month")).agg(
        exact_total("total_price").alias("revenue"), F.sum("units_sold").alias("units")
    )


def monthly_trend(sales: DataFrame) -> DataFrame:
    """Return revenue and units for each month with sales, in chronological order."""
    display_cols = {
        "month": month_label("month"),
        "revenue": col("revenue").cast("double"),
    }
    return _monthly_totals(sales).withColumns(display_cols).orderBy("month")


def trend_highlights(sales: DataFrame) -> DataFrame:
    """Return the peak month (earliest on a tie) and the latest month with chart labels, as one row if they coincide."""
    highlights = _monthly_totals(sales).selectExpr(
        "max_by(struct(month, revenue), struct(revenue, -unix_date(month))) AS peak",
        "max(struct(month, revenue)) AS latest",
    )
    return highlights.select(
        "*", expr("inline(array_distinct(array_compact(array(peak, latest))))")
    ).select(
        month_label("month").alias("month"),
        date_format("month", "MMM yyyy").alias("month_label"),
        col("revenue").cast("double"),
        concat(
            format_dollars(expr("revenue * 0.000001"), commas=False), lit("M")
        ).alias("revenue_label"),
        expr("month = peak.month AS is_peak"),
        expr("month = latest.month AS is_latest"),
    )


def category_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return revenue for each category with sales, in descending order. Sales with no matching product are excluded."""
    return (
        sales.groupBy("product_id")
        .agg(total("total_price").alias("revenue"))
        .join(products, "product_id")
        .groupBy("category")
        .agg(total("revenue").alias("revenue"))
        .orderBy(desc("revenue"), "category")
    )


def segment_scatter(customers: DataFrame) -> DataFrame:
    """Return each customer's name, segment and chart coordinates. Coordinates are null for unscored customers."""
    missing_cols = {
        name: lit(None).cast(dtype)
        for name, dtype in CHART_COLUMNS.items()
        if name not in customers.columns
    }
    return customers.withColumns(missing_cols).select(
        "customer_id", "customer_name", "segment", *CHART_COLUMNS
    )


def scatter_density_grid(customers: DataFrame, cells_per_unit: int = 4) -> DataFrame:
    """Bin scatter points by segment and square cell into counts and mean coordinates, for plotting without sampling."""
    return (
        segment_scatter(customers)
        .filter(
            finite_or_null("pca_1").isNotNull() & finite_or_null("pca_2").isNotNull()
        )
        .groupBy(
            "segment",
            floor(col("pca_1") * cells_per_unit).alias("cell_x"),
            floor(col("pca_2") * cells_per_unit).alias("cell_y"),
        )
        .agg(
            count("*").alias("customers"),
            avg("pca_1").alias("mean_pca_1"),
            avg("pca_2").alias("mean_pca_2"),
        )
    )


def scatter_sample(
    customers: DataFrame, per_segment: int = 250, seed: int = 42
) -> DataFrame:
    """Sample scored customers, stratified by segment. ``weight`` is the number of customers each row represents.

    Each customer id is hashed to a value between 0 and 1 and the lowest values are selected, so the sample is
    deterministic regardless of input partitioning.
    """
    scored = segment_scatter(customers).filter(
        "pca_1 IS NOT NULL AND pca_2 IS NOT NULL"
    )
    segment_sizes = materialize(
        scored.groupBy("segment").agg(count("*").alias("candidates"))
    )
    # Pre-filter to low hashes to shrink the sort. The chance that this margin keeps too few rows is below 1 in 10**80.
    prefiltered = (
        attach(scored, segment_sizes, "segment")
        .withColumn("ticket", xxhash64("customer_id", lit(seed)) / 2.0**64 + 0.5)
        .filter(expr("ticket * candidates") <= 4 * per_segment + 200)
    )
    sampled = top_per_group(
        prefiltered, "segment", per_segment, "ticket", "customer_id"
    )
    return sampled.select(
        *scored.columns,
        greatest(col("candidates") / per_segment, lit(1.0)).alias("weight"),
    )


def slicer_cube(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Cube revenue, units, orders and exact distinct customers by segment, category and month (eight grouping sets).

    A plain cube with a distinct count would shuffle every sale eight times. Instead, sales are pre-aggregated by
    customer, category and month, and each customer is flagged once per group. The flag counts are additive, including
    across segments since each customer has only one, so all subtotals can be computed from a small table.
    """
    measures = [
        total("revenue").alias("revenue"),
        F.sum("units").alias("units"),
        F.sum("orders").alias("orders"),
    ]
    per_customer = (
        sales.join(products, "product_id", "left")
        .groupBy(
            "customer_id", "category", truncate_to_month("sale_date").alias("month")
        )
        .agg(
            total("total_price").alias("revenue"),
            F.sum("units_sold").alias("units"),
            count("*").alias("orders"),
        )
        .repartition("customer_id")
        .join(customers.select("customer_id", "segment"), "customer_id", "left")
    )
    customer_window = Window.partitionBy("customer_id", "segment")
    category_window = customer_window.orderBy("category", "month")
    month_window = customer_window.orderBy("month")
    first_row_flags = {
        "first_in_cell": _is_run_start(category_window, "category", "month"),
        "first_in_category": _is_run_start(category_window, "category"),
        "first_in_month": _is_run_start(month_window, "month"),
        "first_of_all": _is_run_start(category_window),
    }
    with small_tasks(sales):
        cells = materialize(
            per_customer.withColumns(first_row_flags)
            .groupBy("segment", "category", "month")
            .agg(*measures, *(count_if(name).alias(name) for name in first_row_flags))
        )
    customer_count = expr(
        "CASE WHEN all_categories AND all_months THEN first_of_all WHEN all_categories THEN first_in_month "
        "WHEN all_months THEN first_in_category ELSE first_in_cell END"
    )
    per_segment = _with_subtotal_rows(
        _with_subtotal_rows(cells, "category", "all_categories"), "month", "all_months"
    )
    return (
        _with_subtotal_rows(per_segment, "segment", "all_segments")
        .withColumn("sales_month", month_label("month"))
        .groupBy(
            "all_segments",
            "all_categories",
            "all_months",
            "segment",
            "category",
            "sales_month",
        )
        .agg(*measures, F.sum(customer_count).alias("customers"))
        .withColumn("avg_order_value", expr("revenue / orders"))
    )


def _is_run_start(window: WindowSpec, *columns: str) -> Column:
    """Flag rows that start a window partition or differ from the previous row in any of ``columns`` (null-safe)."""
    is_start = row_number().over(window) == 1
    for column in columns:
        is_start |= ~lag(column).over(window).eqNullSafe(col(column))
    return is_start


def _with_subtotal_rows(df: DataFrame, dimension_col: str, flag_col: str) -> DataFrame:
    """Add a subtotal copy of each row, with ``dimension_col`` set to null and ``flag_col`` set to true."""
    exploded = df.withColumn(flag_col, expr("explode(array(false, true))"))
    return exploded.withColumn(
        dimension_col, expr(f"IF({flag_col}, NULL, {dimension_col})")
    )
