"""Customer purchase behaviour over time: purchase intervals, retention, lifecycle and repeat purchases.

Every operator first aggregates sales to one row per customer and day or month. Downstream windows and arrays are
therefore bounded by the date range, even under heavy skew such as one account with a third of all sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    greatest,
    lit,
    sort_array,
)

from tillwise.functions.dates import (
    month_label,
    truncate_to_month,
    calendar_months_between,
    recency,
)
from tillwise.functions.money import exact_total, total
from tillwise.operators.rfm import last_sale_day


def _fill_calendar(df: DataFrame, period_col: str, unit: str) -> DataFrame:
    """Zero-fill missing periods between the first and the last. The input must have one row per period."""
    span_end = expr(
        f"coalesce(lead({period_col}) OVER (ORDER BY {period_col}) - INTERVAL 1 {unit}, {period_col})"
    )
    spans = df.withColumn("_through", span_end)
    filled = spans.withColumn(
        "_each", expr(f"explode(sequence({period_col}, _through, INTERVAL 1 {unit}))")
    )
    measures = [
        f"IF(_each = {period_col}, {name}, 0) AS {name}"
        for name in df.columns
        if name != period_col
    ]
    return filled.selectExpr(f"_each AS {period_col}", *measures)


def _purchase_days(sales: DataFrame, date_col: Column | str = "sale_date") -> DataFrame:
    """Return one row per customer with their sorted, distinct purchase dates in ``days``."""
    return sales.groupBy("customer_id").agg(
        sort_array(collect_set(date_col)).alias("days")
    )


def _with_adjacent_purchase_days(
    sales: DataFrame, date_col: Column | str = "sale_date"
) -> DataFrame:
    """Return one row per customer and ``day``, with the previous (``before``) and next (``after``) purchase dates."""
    struct_expr = (
        "struct(day AS day, get(days, i - 1) AS before, get(days, i + 1) AS after)"
    )
    return _purchase_days(sales, date_col).selectExpr(
        f"inline(transform(days, (day, i) -> {struct_expr}))"
    )


def purchase_intervals(sales: DataFrame) -> DataFrame:
    """Summarize each purchaser's gaps between purchase days, flagging those whose recency exceeds their longest gap."""
    gaps = _purchase_days(sales).selectExpr(
        "customer_id",
        "element_at(days, -1) AS last_sale",
        "datediff(element_at(days, -1), days[0]) AS span",
        "size(days) - 1 AS n",
        "sort_array(transform(slice(days, 2, size(days)), (day, i) -> datediff(day, days[i]))) AS gaps",
    )
    return gaps.withColumn(
        "recency", recency("last_sale", last_sale_day(sales))
    ).selectExpr(
        "customer_id",
        "BIGINT(n + 1) AS purchase_days",
        "try_divide(span, n) AS mean_gap",
        "(get(gaps, INT((n - 1) DIV 2)) + get(gaps, INT(n DIV 2))) / 2 AS median_gap",
        "BIGINT(array_max(gaps)) AS longest_gap",
        "recency",
        "recency > array_max(gaps) AS overdue",
    )


def cohort_retention(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue by join month and months since joining.

    Sales dated before the customer's join date count in month 0. Sales with no matching customer are excluded.
    """
    cohorts = customers.select(
        "customer_id", truncate_to_month("joined_date").alias("cohort")
    )
    activity = (
        sales.groupBy("customer_id", truncate_to_month("sale_date").alias("month"))
        .agg(total("total_price").alias("revenue"))
        .join(cohorts, "customer_id")
        .groupBy(
            "cohort",
            greatest(calendar_months_between("month", "cohort"), lit(0)).alias(
                "months_since_join"
            ),
        )
        .agg(
            count_distinct("customer_id").alias("active_customers"),
            total("revenue").alias("revenue"),
        )
    )
    cohort_sizes = cohorts.groupBy("cohort").agg(count("*").alias("cohort_size"))
    return activity.join(cohort_sizes, "cohort").select(
        month_label("cohort").alias("join_month"),
        "months_since_join",
        "cohort_size",
        "active_customers",
        expr("active_customers / cohort_size AS retention"),
        "revenue",
    )


def lifecycle_by_month(sales: DataFrame) -> DataFrame:
    """Count first-time, retained, reactivated and lapsed buyers per month, including months with no sales."""
    customer_months = _with_adjacent_purchase_days(
        sales, truncate_to_month("sale_date")
    ).withColumnRenamed("day", "month")
    counts = customer_months.groupBy("month").agg(
        count("*").alias("active"),
        expr("count_if(before IS NULL) AS first_time"),
        expr("count_if(before = add_months(month, -1)) AS retained"),
    )
    return _fill_calendar(counts, "month", "MONTH").select(
        month_label("month").alias("sales_month"),
        "active",
        "first_time",
        "retained",
        expr("active - first_time - retained AS reactivated"),
        expr("lag(active, 1, 0) OVER (ORDER BY month) - retained AS lapsed"),
    )


def rolling_active_customers(sales: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute exact distinct buyers, orders and revenue over the trailing ``window_days`` days ending on each date.

    This avoids exploding each sale into every window that contains it. A customer enters the count on a purchase with
    none in the preceding ``window_days`` days, and exits after that many days without another. The distinct count is
    then the running sum of entries minus exits.
    """
    transitions = (
        _with_adjacent_purchase_days(sales)
        .groupBy(col("day").alias("as_of"))
        .agg(
            expr(
                f"count_if(before IS NULL OR datediff(day, before) > {window_days}) AS entries"
            ),
            expr(
                f"count_if(after IS NULL OR datediff(after, day) > {window_days}) AS last_visits"
            ),
        )
    )
    daily_totals = (
        sales.groupBy(col("sale_date").alias("as_of"))
        .agg(count("*").alias("orders"), exact_total("total_price").alias("revenue"))
        .join(transitions, "as_of")
    )
    date_window = Window.orderBy("as_of")
    rolling_window = date_window.rowsBetween(1 - window_days, 0)
    exits = coalesce(
        F.sum("last_visits").over(
            date_window.rowsBetween(Window.unboundedPreceding, -window_days)
        ),
        lit(0),
    )
    return _fill_calendar(daily_totals, "as_of", "DAY").select(
        "as_of",
        (F.sum("entries").over(date_window) - exits).alias("active_customers"),
        F.sum("orders").over(rolling_window).alias("orders"),
        F.sum("revenue").over(rolling_window).cast("double").alias("revenue"),
    )


def product_repeat_buyers(sales: DataFrame) -> DataFrame:
    """Compute each product's buyers, repeat buyers (on a later day) and median days to the second purchase.

    Buyers are pre-aggregated by repeat interval, so the median never collects all of a best seller's buyers in one task.
    """
    return (
        sales.filter("units_sold > 0")
        .groupBy("product_id", "customer_id")
        .agg(expr("sort_array(collect_set(sale_date)) AS days"))
        .groupBy("product_id", expr("datediff(get(days, 1), days[0]) AS wait"))
        .agg(count("*").alias("customers"))
        .groupBy("product_id")
        .agg(
            F.sum("customers").alias("buyers"),
            expr("sum(IF(wait IS NULL, 0, customers)) AS repeat_buyers"),
            expr("percentile(wait, 0.5, customers) AS median_days_to_repeat"),
        )
        .withColumn("repeat_rate", expr("repeat_buyers / buyers"))
        .select(
            "product_id",
            "buyers",
            "repeat_buyers",
            "repeat_rate",
            "median_days_to_repeat",
        )
    )
