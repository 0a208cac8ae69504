"""Approximate aggregations. Each task shuffles one fixed-size sketch per group instead of its customers or products."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
)

from tillwise.functions.dates import month_label, truncate_to_month
from tillwise.operators.rfm import FEATURES

# 2**14 registers give a standard error of 0.8% in 8 KB, so a 5% error is six standard deviations away.
BUYER_SKETCH_BITS = 14

PERCENTS = (1, 5, 20, 40, 50, 60, 80, 95, 99)


def buyer_sketches(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the exact order count and a HyperLogLog sketch of buyers per category and month."""
    return (
        sales.join(products, "product_id")
        .groupBy("category", truncate_to_month("sale_date").alias("month"))
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("customer_id", BUYER_SKETCH_BITS).alias("buyers"),
        )
    )


def active_customers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category for each month, each year and 'all' by merging the monthly sketches."""
    period = explode(
        array(month_label("month"), date_format("month", "yyyy"), lit("all"))
    )
    return (
        sketches.withColumn("period", period)
        .groupBy("category", "period")
        .agg(F.sum("orders").alias("orders"), hll_union_agg("buyers").alias("buyers"))
        .select(
            "category",
            "period",
            "orders",
            hll_sketch_estimate("buyers").alias("active_customers"),
        )
    )


def best_sellers(
    sales: DataFrame, min_share: float = 0.01, max_error: float = 0.002
) -> DataFrame:
    """Return products with at least ``min_share`` of a month's orders, counted to within ``max_error`` of that total.

    There are no false negatives, but a product up to ``2 * max_error`` below the threshold may be included. The
    frequent-items sketch has an error of at most 3.5 / (items tracked) of the row count.
    """
    cutoff_share = min_share - max_error
    top_k_expr = f"approx_top_k(product_id, {math.ceil(1 / cutoff_share) + 1}, {math.ceil(3.5 / max_error)}) AS leaders"
    return (
        sales.groupBy(truncate_to_month("sale_date").alias("month"))
        .agg(expr(top_k_expr), count("*").alias("month_orders"))
        .select(
            "month",
            "month_orders",
            inline("leaders").alias("product_id", "estimated_orders"),
        )
        .filter(col("estimated_orders") >= col("month_orders") * cutoff_share)
        .select(
            month_label("month").alias("sales_month"),
            "product_id",
            "estimated_orders",
            "month_orders",
        )
    )


def rfm_quantiles(
    rfm: DataFrame, percentiles: Sequence[int] = PERCENTS, accuracy: int = 2000
) -> DataFrame:
    """Estimate RFM feature quantiles. Each is an observed value with a relative rank error of at most ``1 / accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = [
        percentile_approx(col(name).cast("double"), fractions, accuracy).alias(name)
        for name in FEATURES
    ]
    return (
        rfm.agg(count("*").alias("purchasers"), *quantiles)
        .unpivot("purchasers", list(FEATURES), "feature", "cuts")
        .select("feature", "purchasers", posexplode("cuts").alias("index", "estimate"))
        .select(
            "feature",
            lit(list(percentiles))[col("index")].alias("percent"),
            "estimate",
            "purchasers",
        )
    )
