"""Change detection for upserting an extract into the stored tables.

Each ``*_changes`` function returns one row per id in the extract, with the stored table's columns plus a ``reason`` for
rejected rows or an ``outcome`` for accepted rows: 'inserted', 'updated' or 'unchanged'.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, count_if, expr, struct

from tillwise.functions.dates import month_label, truncate_to_month
from tillwise.functions.money import exact_total
from tillwise.functions.numbers import finite_or_null
from tillwise.operators.cleaning import latest_versions
from tillwise.operators.relational import attach, flag_matching_keys, union_by_name
from tillwise.operators.screening import (
    clean_customers,
    first_rejection_reason,
    reject_duplicate_emails,
)
from tillwise.sources.schemas import CUSTOMERS
from tillwise.sources.scratch import materialize


def _join_stored_rows(incoming: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Add an ``old`` struct containing the stored row with the same key, or null if there is no match."""
    return incoming.join(
        stored.select(key, struct(*stored.columns).alias("old")), key, "left"
    )


def _merge_outcome(compare_cols: Sequence[str]) -> Column:
    is_unchanged = " AND ".join(f"{column} <=> old.{column}" for column in compare_cols)
    return expr(
        "CASE WHEN reason IS NOT NULL THEN NULL WHEN old IS NULL THEN 'inserted' "
        f"WHEN {is_unchanged} THEN 'unchanged' ELSE 'updated' END"
    )


def customer_changes(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Compute customer upserts. Updates change only name, email and join date, so the persona is preserved.

    A row is rejected if its email is stored under another id, even if the same extract changes that customer's email.
    This avoids cascading dependencies between rows and keeps emails unique.
    """
    reason = first_rejection_reason(
        missing_value="customer_name IS NULL OR email IS NULL",
        bad_date="joined_date IS NULL",
    )
    validated = reject_duplicate_emails(
        clean_customers(raw).withColumn("reason", reason), stored
    )
    preserved_cols = {
        column: col(f"old.{column}")
        for column in stored.columns
        if column not in CUSTOMERS.columns
    }
    merged_cols = {
        "segment": expr("IF(old IS NULL, segment, old.segment)"),
        "outcome": _merge_outcome(["customer_name", "email", "joined_date"]),
    }
    return (
        _join_stored_rows(validated, stored, "customer_id")
        .withColumns(preserved_cols | merged_cols)
        .drop("old")
    )


def product_changes(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Compute product upserts. Missing values in the extract never overwrite stored values.

    For a new product without a price, the mean stored price of its category is imputed.
    """
    mean_prices = materialize(
        stored.groupBy("category").agg(avg("price").alias("category_price"))
    )
    products = _join_stored_rows(
        attach(latest_versions(raw, "product_id"), mean_prices, "category"),
        stored,
        "product_id",
    )
    merged_cols = {
        "product_name": coalesce("product_name", "old.product_name"),
        "category": coalesce("category", "old.category"),
        "price": coalesce(finite_or_null("price"), "old.price", "category_price"),
    }
    reason = first_rejection_reason(
        missing_value="product_name IS NULL OR category IS NULL",
        no_price="price IS NULL",
    )
    validated = products.withColumns(merged_cols).withColumn("reason", reason)
    return validated.withColumn("outcome", _merge_outcome(list(merged_cols))).drop(
        "old", "category_price"
    )


def compute_monthly_restatement(
    stored: DataFrame, incoming: DataFrame, replaced: DataFrame
) -> DataFrame:
    """Compute monthly orders and revenue before and after ``incoming`` supersedes the ``replaced`` stored sales.

    Post-merge totals are derived incrementally from the changed rows, so the history is scanned only once.
    """

    def aggregate_by_month(
        sales: DataFrame, prefix: str, *extra_aggs: Column
    ) -> DataFrame:
        agg_exprs = [
            count("*").alias(f"{prefix}_orders"),
            exact_total("total_price").alias(f"{prefix}_revenue"),
            *extra_aggs,
        ]
        return sales.groupBy(truncate_to_month("sale_date").alias("month")).agg(
            *agg_exprs
        )

    flagged = flag_matching_keys(incoming, replaced, "sale_id", "replaces")
    subtotals = union_by_name(
        [
            aggregate_by_month(stored, "stored"),
            aggregate_by_month(replaced, "gone"),
            aggregate_by_month(flagged, "come", count_if("replaces").alias("replaced")),
        ]
    )
    sums = [
        expr(f"coalesce(sum({column}), 0) AS {column}")
        for column in subtotals.columns
        if column != "month"
    ]
    return (
        subtotals.groupBy(month_label("month").alias("sales_month"))
        .agg(*sums)
        .selectExpr(
            "sales_month",
            "stored_orders AS orders_before",
            "DOUBLE(stored_revenue) AS revenue_before",
            "stored_orders - gone_orders + come_orders AS orders_after",
            "DOUBLE(stored_revenue - gone_revenue + come_revenue) AS revenue_after",
            "come_orders - replaced AS inserted",
            "replaced",
        )
    )
