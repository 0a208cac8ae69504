"""Marketing audiences: ranked contact lists and duplicate account detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, expr, struct, when

from tillwise.functions.money import round_to_cents, total
from tillwise.functions.text import normalize_email
from tillwise.operators.personas import PERSONAS
from tillwise.operators.ranking import add_row_numbers
from tillwise.operators.relational import attach
from tillwise.operators.rfm import (
    FEATURES,
    merge_totals_exprs,
    customer_totals,
    last_sale_day,
    with_recency,
)
from tillwise.sources.scratch import materialize


def persona_audiences(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each persona's purchasers with their top category and spend rank (``position``) within the persona."""
    category_totals = customer_totals(
        sales.join(products, "product_id", "left"), "category"
    )
    category_sort_key = when(
        col("category").isNotNull(), struct(-round_to_cents("monetary"), "category")
    )
    top_category = F.min(category_sort_key)["category"].alias("top_category")
    totals = category_totals.groupBy("customer_id").agg(
        *merge_totals_exprs(), top_category
    )
    members = (
        customers.filter(col("segment").isin(*PERSONAS))
        .select("customer_id", "email", "segment")
        .join(with_recency(totals, last_sale_day(sales)), "customer_id")
        .withColumn("cents", round_to_cents("monetary"))
    )
    # Personas can be heavily skewed, so rank all customers in one distributed sort, then rebase the ranks per persona.
    ranked, _ = add_row_numbers(members, "segment", desc("cents"), "customer_id")
    persona_offsets = ranked.groupBy("segment").agg(F.min("position").alias("first"))
    return ranked.join(broadcast(persona_offsets), "segment").selectExpr(
        "customer_id",
        "email",
        "segment",
        "position - first + 1 AS position",
        *FEATURES,
        "top_category",
    )


def duplicate_accounts(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Return accounts that share an email (ignoring case and surrounding spaces), with each group's purchase totals.

    The main account has the earliest join date, with ties broken by the lowest id.
    """
    accounts = customers.select(
        "customer_id", normalize_email("email").alias("email_key"), "joined_date"
    )
    groups = (
        accounts.groupBy("email_key")
        .agg(count("*").alias("accounts"))
        .filter("accounts > 1 AND email_key <> ''")
    )
    duplicates = materialize(attach(accounts, groups, "email_key", how="inner"))
    purchase_totals = customer_totals(
        attach(sales, duplicates, "customer_id", how="left_semi")
    )
    group_totals = (
        duplicates.join(purchase_totals, "customer_id", "left")
        .groupBy("email_key")
        .agg(
            expr(
                "min(struct(joined_date, customer_id)).customer_id AS main_customer_id"
            ),
            expr("coalesce(sum(frequency), 0) AS combined_frequency"),
            total("coalesce(monetary, 0)").alias("combined_monetary"),
        )
    )
    return attach(duplicates, group_totals, "email_key").select(
        "customer_id",
        "email_key",
        "main_customer_id",
        "accounts",
        "combined_frequency",
        "combined_monetary",
    )
