"""Raw data cleaning: deduplication, imputation, pricing, and derivation of dates, names and keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    expr,
    lit,
    max_by,
    raise_error,
    when,
)

from tillwise.functions.dates import parse_iso_date
from tillwise.functions.numbers import finite_or_null
from tillwise.functions.text import default_email, qualified_name
from tillwise.operators.ranking import exact_median, add_row_numbers
from tillwise.operators.relational import attach, union_by_name
from tillwise.sources.schemas import ARRIVAL_SEQ


def latest_versions(raw: DataFrame, key: str, summed: Sequence[str] = ()) -> DataFrame:
    """Return the latest record for each non-null key, with its earliest arrival sequence number in ``first_arrival``.

    Uses an aggregate instead of a window so that rows are combined map-side, and a key with millions of versions
    shuffles one row per task. Rows with the same arrival sequence are duplicates, so columns can be selected
    independently, letting Spark use hash rather than sort aggregation. Columns in ``summed`` are summed over all versions.
    """
    value_cols = [
        name for name in raw.columns if name not in (key, ARRIVAL_SEQ, *summed)
    ]
    return (
        raw.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.max(ARRIVAL_SEQ).alias(ARRIVAL_SEQ),
            *(max_by(name, ARRIVAL_SEQ).alias(name) for name in value_cols),
            F.min(ARRIVAL_SEQ).alias("first_arrival"),
            *(F.sum(name).alias(name) for name in summed),
        )
    )


def impute_group_mean(df: DataFrame, value_col: str, group_col: str) -> DataFrame:
    """Impute null or non-finite values with the group mean, flagging affected rows in ``imputed``.

    The value stays null if the group key is null or the group has no finite values.
    """
    df = df.withColumn(value_col, finite_or_null(value_col))
    means = (
        df.filter(col(group_col).isNotNull())
        .groupBy(group_col)
        .agg(avg(value_col).alias("_mean"))
    )
    updates = {
        "imputed": expr(f"{value_col} IS NULL AND _mean IS NOT NULL"),
        value_col: coalesce(value_col, "_mean"),
    }
    return attach(df, means, group_col).withColumns(updates).drop("_mean")


def truncate_quantity(column: str, fallback: float | None) -> Column:
    """Truncate a quantity toward zero, using ``fallback`` if it is null or non-finite. Bigint overflow yields null."""
    return coalesce(finite_or_null(column), lit(fallback).cast("double")).try_cast(
        "long"
    )


def impute_median(df: DataFrame, value_col: str) -> DataFrame:
    """Impute null or non-finite quantities with the exact median, flag them in ``imputed``, and truncate all to integers.

    The input is scanned twice, so materialize it first if it is expensive to compute.
    """
    median = exact_median(
        df.select(finite_or_null(value_col).alias(value_col)), value_col
    )
    is_imputed = finite_or_null(value_col).isNull() & lit(median is not None)
    return df.withColumns(
        {"imputed": is_imputed, value_col: truncate_quantity(value_col, median)}
    )


def price_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Set ``total_price`` to units sold times unit price, unrounded, or null if there is no matching product."""
    priced = sales.join(products.select("product_id", "price"), "product_id", "left")
    return priced.withColumn("total_price", expr("units_sold * price")).drop("price")


def normalize_dates(df: DataFrame, *columns: str, strict: bool = False) -> DataFrame:
    """Parse string columns as dates. Malformed values become null, or fail the job if ``strict`` is set."""

    def parse_column(column: str) -> Column:
        if not strict:
            return parse_iso_date(column)
        parse_error = raise_error(
            concat(lit(f"{column} is not a yyyy-MM-dd day: "), column)
        )
        return coalesce(
            parse_iso_date(column), when(col(column).isNotNull(), parse_error)
        )

    return df.withColumns({column: parse_column(column) for column in columns})


def clamp_to_join_date(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Clamp sale dates to no earlier than the customer's join date, adding ``original_date`` and a ``moved`` flag."""
    is_before_join = expr("coalesce(sale_date < joined_date, false)")
    updates = {
        "original_date": col("sale_date"),
        "moved": is_before_join,
        "sale_date": when(is_before_join, col("joined_date")).otherwise(
            col("sale_date")
        ),
    }
    sales_with_join_date = sales.join(
        customers.select("customer_id", "joined_date"), "customer_id", "left"
    )
    return sales_with_join_date.withColumns(updates).drop("joined_date")


def derive_emails(customers: DataFrame, domain: str = "example.com") -> DataFrame:
    """Derive each customer's default email address and count the customers that would share it (``holders``)."""
    emails = customers.select(
        "customer_id", default_email("customer_name", domain).alias("derived_email")
    )
    email_counts = emails.groupBy("derived_email").agg(
        expr("nullif(count(derived_email), 0) AS holders")
    )
    return attach(emails, email_counts, "derived_email")


def qualify_product_names(products: DataFrame) -> DataFrame:
    """Build each product's display name from its category and item name, separated by a space."""
    return products.select(
        "product_id", qualified_name("category", "product_name").alias("qualified_name")
    )


def assign_keys(raw: DataFrame, key: str, *related_dfs: DataFrame) -> DataFrame:
    """Return the distinct null-key rows with surrogate keys assigned in arrival order, starting after the maximum key.

    The maximum is taken over ``raw`` and all ``related_dfs``, including orphaned foreign keys.
    """
    max_key = (
        union_by_name(df.select(key) for df in (raw, *related_dfs))
        .agg(coalesce(F.max(key), lit(0)))
        .scalar()
    )
    numbered, _ = add_row_numbers(raw.filter(col(key).isNull()).distinct(), ARRIVAL_SEQ)
    return numbered.withColumn(key, max_key + col("position")).drop("position")
