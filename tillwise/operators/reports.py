"""Standard reports on the star schema.

Sales are aggregated by customer or product before being joined to a dimension. Both sides of the join then have one
row per key, which avoids skew from best sellers and large accounts.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    try_divide,
    when,
)

from tillwise.functions.dates import month_label, truncate_to_month
from tillwise.functions.money import (
    exact_total,
    rounded_mean,
    percentage,
    round_to_cents,
    total,
)
from tillwise.operators.ranking import top_per_group
from tillwise.operators.relational import attach
from tillwise.session import small_tasks
from tillwise.sources.scratch import materialize


def category_revenue_share(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return each category's revenue and its percentage of total revenue.

    The total includes products missing from the dimension. They are kept under a null category until the final
    filter, so the grand total comes from the same scan.
    """
    revenue_df = (
        sales.groupBy("product_id")
        .agg(exact_total("total_price").alias("revenue"))
        .join(products, "product_id", "left")
        .groupBy("category")
        .agg(F.sum("revenue").alias("revenue"), count("category").alias("listed"))
    )
    return (
        revenue_df.filter("listed > 0")
        .withColumn("all_revenue", revenue_df.agg(F.sum("revenue")).scalar())
        .withColumn("revenue_share_percentage", percentage("revenue", "all_revenue"))
        .selectExpr(
            "category", "DOUBLE(revenue) AS total_revenue", "revenue_share_percentage"
        )
        .orderBy(desc("total_revenue"), "category")
    )


def segment_spending(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each segment's customer count (including non-purchasers) and spend. Amounts are null if it has no sales."""
    spending_df = sales.groupBy("customer_id").agg(
        exact_total("total_price").alias("spend"), count("*").alias("orders")
    )
    return (
        customers.join(spending_df, "customer_id", "left")
        .groupBy("segment")
        .agg(
            count("*").alias("total_customers"),
            F.sum("spend").alias("spend"),
            F.sum("orders").alias("orders"),
        )
        .select(
            "segment",
            "total_customers",
            round_to_cents("spend").alias("total_spending"),
            rounded_mean("spend", "orders").alias("avg_sale_value"),
            rounded_mean("spend", "total_customers").alias(
                "average_spending_per_customer"
            ),
        )
        .orderBy(desc("total_spending"), "segment")
    )


def monthly_activity(sales: DataFrame) -> DataFrame:
    """Return the exact distinct customer count, revenue and units sold for each month with sales."""
    return (
        sales.groupBy(truncate_to_month("sale_date").alias("sales_month"))
        .agg(
            count_distinct("customer_id").alias("active_customers"),
            round_to_cents(exact_total("total_price")).alias("monthly_revenue"),
            F.sum("units_sold").cast("double").alias("monthly_units_sold"),
        )
        .withColumn("sales_month", month_label("sales_month"))
        .orderBy("sales_month")
    )


def top_customers(customers: DataFrame, sales: DataFrame, limit: int = 10) -> DataFrame:
    """Return the highest-spending customers in the customer dimension, breaking ties by lowest ID."""
    spending_df = sales.groupBy("customer_id").agg(
        count("*").alias("total_orders"),
        F.sum("units_sold").alias("total_units_purchased"),
        round_to_cents(total("total_price")).alias("total_spent"),
    )
    purchasers = customers.select(
        "customer_id", "customer_name", "email", "segment"
    ).join(spending_df, "customer_id")
    return purchasers.orderBy(desc("total_spent"), "customer_id").limit(limit)


def signup_cohorts(customers: DataFrame) -> DataFrame:
    """Count customers by signup month and current segment."""
    return (
        customers.groupBy(
            truncate_to_month("joined_date").alias("join_month"), "segment"
        )
        .agg(count("*").alias("cohort_size"))
        .withColumn("join_month", month_label("join_month"))
        .orderBy("join_month", desc("cohort_size"), "segment")
    )


def product_performance(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Return units sold and revenue per catalog product, by units descending. Both are null for unsold products."""
    product_totals_df = sales.groupBy("product_id").agg(
        F.sum("units_sold").alias("total_units_sold"),
        round_to_cents(total("total_price")).alias("total_revenue"),
    )
    catalog_df = products.select(
        "product_id", "product_name", "category", col("price").alias("unit_price")
    )
    # A global sort samples its input first, so materialize it to avoid reading the shuffled sales twice.
    return materialize(
        catalog_df.join(product_totals_df, "product_id", "left")
    ).orderBy(desc("total_units_sold"), "product_id")


def monthly_revenue_growth(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return monthly revenue per category, with month-over-month growth, year-over-year growth and a running total.

    Growth is null if the comparison month had no sales or non-positive revenue. Each window partition has only one row
    per month.
    """
    monthly_df = (
        sales.groupBy("product_id", truncate_to_month("sale_date").alias("month"))
        .agg(exact_total("total_price").alias("revenue"))
        .join(products, "product_id")
        .groupBy("category", "month")
        .agg(F.sum("revenue").alias("revenue"))
    )
    month_window = Window.partitionBy("category").orderBy(
        expr("12 * year(month) + month(month)")
    )

    def compute_growth_rate(lag_months: int) -> Column:
        prior_revenue = F.max(round_to_cents("revenue")).over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return when(
            prior_revenue > 0,
            try_divide(round_to_cents("revenue") - prior_revenue, prior_revenue),
        )

    return monthly_df.select(
        "category",
        month_label("month").alias("sales_month"),
        col("revenue").cast("double"),
        compute_growth_rate(1).alias("month_growth"),
        compute_growth_rate(12).alias("year_growth"),
        F.sum("revenue").over(month_window).cast("double").alias("running_revenue"),
    )


def top_products_per_segment(
    sales: DataFrame, customers: DataFrame, products: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top products by revenue for each segment.

    ``lift`` is a product's share of the segment's orders divided by its share of all orders. Only sales that match both
    dimensions are included. Tasks for the sales-to-customers join are kept small because each one sorts its input and
    holds a partial aggregate for every segment and product it processes.
    """
    with small_tasks(sales):
        segment_product_df = materialize(
            sales.join(customers, "customer_id")
            .groupBy("segment", "product_id")
            .agg(
                count("*").alias("orders"),
                round_to_cents(total("total_price")).alias("revenue"),
            )
            .join(products, "product_id", "left_semi")
        )
        top_products = materialize(
            top_per_group(
                segment_product_df, "segment", limit, desc("revenue"), "product_id"
            )
        )
    segment_orders_df = segment_product_df.groupBy("segment").agg(
        F.sum("orders").alias("segment_orders")
    )
    top_product_totals_df = segment_product_df.join(
        top_products, "product_id", "left_semi"
    )
    product_orders_df = top_product_totals_df.groupBy("product_id").agg(
        F.sum("orders").alias("product_orders")
    )
    lift = (
        expr("orders / segment_orders / product_orders")
        * segment_product_df.agg(F.sum("orders")).scalar()
    )
    return (
        attach(top_products, segment_orders_df, "segment")
        .join(product_orders_df, "product_id")
        .join(products, "product_id")
        .select(
            "segment",
            "position",
            "product_id",
            "product_name",
            "orders",
            "revenue",
            lift.alias("lift"),
        )
    )


def reprice_sales(
    sales: DataFrame, products: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Return sales whose stored total differs from units times the current price, or that have no matching product."""
    return (
        sales.join(products, "product_id", "left")
        .selectExpr(
            "sale_id",
            "product_id",
            "total_price AS stored_total",
            "units_sold * price AS repriced_total",
            "units_sold * price - total_price AS difference",
        )
        .filter(col("difference").isNull() | (F.abs("difference") > tolerance))
    )


def filter_sales_by_months(sales: DataFrame, months: Sequence[str]) -> DataFrame:
    """Filter sales to the given ``yyyy-MM`` months, using date ranges to allow predicate pushdown."""
    month_starts = [date.fromisoformat(f"{month}-01") for month in months]
    predicates = (
        f"sale_date BETWEEN DATE '{start}' AND last_day(DATE '{start}')"
        for start in month_starts
    )
    return sales.filter(" OR ".join(predicates))


def wide_sales(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Denormalize sales with their month and customer and product attributes. Attributes are null for unmatched keys."""
    return (
        sales.join(customers, "customer_id", "left")
        .join(products, "product_id", "left")
        .select(
            "sale_id",
            "sale_date",
            month_label("sale_date").alias("sales_month"),
            "customer_id",
            "segment",
            "joined_date",
            "product_id",
            "product_name",
            "category",
            "units_sold",
            "total_price",
        )
    )
