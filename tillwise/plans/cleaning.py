"""Individual cleaning steps, each run in isolation so that its output can be inspected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.numbers import finite_or_null
from tillwise.operators import cleaning
from tillwise.operators.relational import union_by_name
from tillwise.sources.schemas import ARRIVAL_SEQ, CUSTOMERS, PRODUCTS, SALES, StarTable
from tillwise.sources.scratch import materialize
from tillwise.sources.store import Store, read_table, read_tables


def impute_category_prices(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest version of each raw product, imputing missing prices with the category mean."""
    products = cleaning.latest_versions(
        read_table(spark, source, "raw_products"), "product_id"
    )
    return cleaning.impute_group_mean(products, "price", "category").select(
        *PRODUCTS.columns, "imputed"
    )


def _impute_sales_units(raw_sales: DataFrame, *extra_columns: str) -> DataFrame:
    latest = cleaning.latest_versions(raw_sales, "sale_id").select(
        "sale_id", *extra_columns, "units_sold"
    )
    return cleaning.impute_median(materialize(latest), "units_sold")


def impute_median_units(spark: SparkSession, source: str) -> DataFrame:
    """Return the integer quantity of each raw sale's latest version, imputing missing values with the overall median."""
    return _impute_sales_units(read_table(spark, source, "raw_sales"))


def price_sales(spark: SparkSession, source: str) -> DataFrame:
    """Recompute each raw sale's total after imputing quantity and price, alongside the point-of-sale total."""
    raw_sales = read_table(spark, source, "raw_sales").withColumn(
        "till_total", finite_or_null("total_price")
    )
    sales = _impute_sales_units(raw_sales, "product_id", "till_total")
    prices = materialize(
        impute_category_prices(spark, source).select("product_id", "price")
    )
    priced = cleaning.price_sales(sales, prices)
    return priced.select(
        "sale_id", "product_id", "units_sold", "till_total", "total_price"
    )


def normalize_dates(spark: SparkSession, source: str) -> DataFrame:
    """Return the date string and parsed date (null if unparseable) of each raw sale's latest version."""
    sales = cleaning.latest_versions(read_table(spark, source, "raw_sales"), "sale_id")
    raw_dates = sales.selectExpr("sale_id", "sale_date AS date_text", "sale_date")
    return cleaning.normalize_dates(raw_dates, "sale_date")


def clamp_sales_to_join_date(spark: SparkSession, source: str) -> DataFrame:
    """Return every stored sale, clamping its date to be no earlier than the customer's join date."""
    clamped = cleaning.clamp_to_join_date(
        *read_tables(spark, source, "fact_sales", "dim_customers")
    )
    return clamped.select(
        "sale_id", "customer_id", "original_date", "sale_date", "moved"
    )


def derive_customer_emails(
    spark: SparkSession, source: str, domain: str = "example.com"
) -> DataFrame:
    """Derive a default email address from each raw customer's latest name and count the customers that would share it."""
    customers = cleaning.latest_versions(
        read_table(spark, source, "raw_customers"), "customer_id"
    )
    return cleaning.derive_emails(customers, domain)


def qualify_product_names(spark: SparkSession, source: str) -> DataFrame:
    """Build a display name from each raw product's latest category and product name."""
    products = cleaning.latest_versions(
        read_table(spark, source, "raw_products"), "product_id"
    )
    return cleaning.qualify_product_names(products)


def assign_sale_keys(spark: SparkSession, source: str) -> DataFrame:
    """Assign consecutive surrogate keys to raw sales with a null id, starting above the highest id in use."""
    raw_sales, sales = read_tables(spark, source, "raw_sales", "fact_sales")
    columns = [ARRIVAL_SEQ, "sale_id", "customer_id", "product_id"]
    return cleaning.assign_keys(raw_sales.select(*columns), "sale_id", sales)


def assign_dimension_keys(spark: SparkSession, source: str) -> DataFrame:
    """Assign consecutive surrogate keys to raw customers and products with a null id, avoiding orphaned foreign keys."""
    store = Store(spark, source)

    def assign_table_keys(table: StarTable, name_column: str) -> DataFrame:
        raw = store.read(table.extract).select(ARRIVAL_SEQ, table.key, name_column)
        assigned = cleaning.assign_keys(
            raw, table.key, *map(store.read, (table.name, SALES.name, SALES.extract))
        )
        columns = [
            f"'{table.extract}' AS table_name",
            ARRIVAL_SEQ,
            f"{table.key} AS new_id",
            f"{name_column} AS name",
        ]
        return assigned.selectExpr(*columns)

    return union_by_name(
        [
            assign_table_keys(CUSTOMERS, "customer_name"),
            assign_table_keys(PRODUCTS, "product_name"),
        ]
    )
