"""Merge incremental extracts into stored tables.

Each job atomically commits its table, its quarantined rows and a fingerprint of the extract files. An interrupted job
changes nothing, and reruns are idempotent: given the same files, a job returns the latest merge's results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, struct

from tillwise.operators import merging, rfm, screening
from tillwise.operators.ranking import exact_median
from tillwise.operators.relational import (
    matching,
    exclude_existing_keys,
    union_by_name,
    filter_to_key_range,
)
from tillwise.session import run_concurrently
from tillwise.sources.schemas import CUSTOMERS, PRODUCTS, QUARANTINE, SALES, StarTable
from tillwise.sources.scratch import COMPACT_CODEC, materialize, resolve_output_dir
from tillwise.sources.store import Transaction, Store, scan_parquet

RESTATEMENT = "sales_restatement"

# Incremental refresh state tables: per-customer totals, and the stored files and raw sales aggregated into them.
CUSTOMER_TOTALS = "customer_totals"
COUNTED_FILES = "counted_files"
NEW_SALES = "new_sales"
TOTALS_KEY = ["stored", CUSTOMERS.key]

# Metadata keys that incremental jobs persist with their state.
REFRESH_INPUTS_KEY = "refresh:inputs"
MEDIAN_UNITS = "median_units"

DIMENSION_CHANGES = {
    CUSTOMERS: merging.customer_changes,
    PRODUCTS: merging.product_changes,
}


def merge_dimension(
    extract_store: Store, target_store: Store, table: StarTable
) -> DataFrame:
    """Upsert a dimension's extract into the target store and return the dimension with each row's merge outcome."""
    outcomes_table = f"{table.name}_changes"
    idempotency_key = f"merge:{table.name}:{extract_store.fingerprint(table.extract)}"
    if idempotency_key not in target_store.marks:
        raw_df = extract_store.read(table.extract)
        validated_df = materialize(
            DIMENSION_CHANGES[table](raw_df, target_store.read(table.name)),
            COMPACT_CODEC,
        )
        changed_df = validated_df.filter("outcome <> 'unchanged'")
        replaced_df = target_store.read_with_files(table.name).join(
            changed_df, table.key, "left_semi"
        )
        quarantine_df = screening.quarantine_records(
            screening.get_rejected_rows(raw_df, validated_df, table), table
        )
        with target_store.change() as txn:
            run_concurrently(
                target_store.spark,
                lambda: txn.upsert(table.name, changed_df, table.key, replaced_df),
                lambda: txn.replace(
                    outcomes_table, changed_df.select(table.key, "outcome")
                ),
                lambda: txn.append(QUARANTINE, quarantine_df),
            )
            txn.marks[idempotency_key] = True
    return (
        target_store.read(table.name)
        .join(target_store.read(outcomes_table), table.key, "left")
        .fillna({"outcome": "unchanged"})
    )


def customer_dimension_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert raw customers into the customer dimension, preserving existing personas and email uniqueness."""
    extract_store = Store(spark, source)
    return merge_dimension(
        extract_store, extract_store.working_copy(target, CUSTOMERS.name), CUSTOMERS
    )


def product_catalog_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert raw products into the product dimension without overwriting existing values with missing ones."""
    extract_store = Store(spark, source)
    return merge_dimension(
        extract_store, extract_store.working_copy(target, PRODUCTS.name), PRODUCTS
    )


def merge_sales(
    extract_store: Store, target_store: Store, products_df: DataFrame
) -> DataFrame:
    """Upsert the sales extract, priced from ``products_df``, and return the monthly restatement."""
    idempotency_key = f"merge:{SALES.name}:{extract_store.fingerprint(SALES.extract)}"
    if idempotency_key not in target_store.marks:
        raw_df = extract_store.read(SALES.extract)
        stored_df = target_store.read(SALES.name)
        fallback_units = exact_median(stored_df, "units_sold")
        validated_df = screening.validate_raw_sales(raw_df, products_df, fallback_units)
        maybe_duplicate, maybe_invalid = run_concurrently(
            target_store.spark,
            lambda: screening.maybe_duplicate_sale(raw_df, products_df),
            lambda: screening.maybe_invalid_sale(raw_df, products_df, fallback_units),
        )
        incoming_df = materialize(
            screening.get_latest_valid_sales(validated_df, contested=maybe_duplicate),
            COMPACT_CODEC,
        )
        # IDs outside the stored key range cannot match. Dropping them often leaves few enough keys to broadcast.
        candidate_keys_df = materialize(
            filter_to_key_range(incoming_df, stored_df, SALES.key).select(SALES.key)
        )
        replaced_df = materialize(
            matching(
                target_store.read_with_files(SALES.name), candidate_keys_df, SALES.key
            )
        )
        with target_store.change() as txn:
            run_concurrently(
                target_store.spark,
                lambda: txn.upsert(SALES.name, incoming_df, SALES.key, replaced_df),
                lambda: txn.replace(
                    RESTATEMENT,
                    merging.compute_monthly_restatement(
                        stored_df, incoming_df, replaced_df
                    ),
                ),
                lambda: txn.append(
                    QUARANTINE,
                    screening.quarantine_records(
                        validated_df.filter(maybe_invalid), SALES
                    ),
                ),
            )
            txn.marks[idempotency_key] = True
    return target_store.read(RESTATEMENT)


def sales_corrections_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert new, late-arriving and corrected raw sales into the sales table and return the monthly restatement."""
    extract_store = Store(spark, source)
    return merge_sales(
        extract_store,
        extract_store.working_copy(target, SALES.name),
        extract_store.read(PRODUCTS.name),
    )


def get_or_compute_median_units(
    state_store: Store, sales_df: DataFrame
) -> float | None:
    """Return the median ``units_sold`` of the stored sales, used to impute missing quantities.

    The median is computed once and cached in the incremental job's state, so later runs impute consistently without
    rescanning the sales history.
    """
    if MEDIAN_UNITS not in state_store.marks:
        with state_store.change() as txn:
            txn.marks[MEDIAN_UNITS] = exact_median(sales_df, "units_sold")
    return state_store.marks[MEDIAN_UNITS]


def _stored_totals(sales_df: DataFrame) -> DataFrame:
    return rfm.customer_totals(sales_df).withColumn("stored", lit(True))


def _update_stored_sales_totals(state_store: Store, tables: Store) -> None:
    """Update the per-customer totals of stored sales to reflect the table's current data files.

    New files are aggregated incrementally. If a processed file was deleted or modified, e.g. by a correction, the
    totals are fully recomputed: its old contents are unknown and its customers' other sales span the whole table.
    """
    sales_df = tables.read(SALES.name)
    files_df = tables.files(SALES.name)
    is_incremental = (
        state_store.has(COUNTED_FILES)
        and state_store.read(COUNTED_FILES).subtract(files_df).isEmpty()
    )
    new_paths = (
        [
            file.path
            for file in files_df.subtract(state_store.read(COUNTED_FILES)).collect()
        ]
        if is_incremental
        else []
    )
    if is_incremental and not new_paths:
        return
    with state_store.change() as txn:
        if is_incremental:
            new_totals_df = materialize(
                _stored_totals(
                    scan_parquet(state_store.spark, SALES.columns, new_paths)
                )
            )
            previous_totals_df = state_store.read_with_files(CUSTOMER_TOTALS).join(
                new_totals_df, TOTALS_KEY, "left_semi"
            )
            merged_totals_df = (
                union_by_name([previous_totals_df, new_totals_df])
                .groupBy(*TOTALS_KEY)
                .agg(*rfm.merge_totals_exprs())
            )
            txn.upsert(
                CUSTOMER_TOTALS, merged_totals_df, TOTALS_KEY, previous_totals_df
            )
        else:
            txn.replace(CUSTOMER_TOTALS, _stored_totals(sales_df))
        txn.replace(COUNTED_FILES, files_df)
        txn.marks.update(
            {
                MEDIAN_UNITS: exact_median(sales_df, "units_sold"),
                REFRESH_INPUTS_KEY: None,
            }
        )


def _replace_new_sales_totals(txn: Transaction, tables: Store) -> None:
    """Recompute and replace the per-customer totals of all valid raw sales not yet in the sales table.

    These sales are persisted in raw form so they pick up later corrections and price changes, and are dropped once
    they appear in the sales table.
    """
    state_store = txn.store
    products_df = tables.read(PRODUCTS.name)
    raw_df = union_by_name(
        [
            tables.read(SALES.extract),
            *([state_store.read(NEW_SALES)] if state_store.has(NEW_SALES) else []),
        ]
    )
    validated_df = screening.validate_raw_sales(
        raw_df, products_df, state_store.marks[MEDIAN_UNITS]
    )
    validated_df = validated_df.withColumn("raw", struct(*raw_df.columns))
    maybe_duplicate = screening.maybe_duplicate_sale(raw_df, products_df)
    latest_df = materialize(
        screening.get_latest_valid_sales(validated_df, "raw", contested=maybe_duplicate)
    )
    new_sales_df = materialize(
        exclude_existing_keys(latest_df, tables.read(SALES.name), SALES.key)
    )
    totals_df = rfm.customer_totals(new_sales_df).withColumn("stored", lit(False))
    previous_totals_df = state_store.read_with_files(CUSTOMER_TOTALS).filter(
        "NOT stored"
    )
    run_concurrently(
        state_store.spark,
        lambda: txn.upsert(CUSTOMER_TOTALS, totals_df, TOTALS_KEY, previous_totals_df),
        lambda: txn.replace(NEW_SALES, new_sales_df.select("raw.*")),
    )


def rfm_incremental_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Add the raw extract's new sales to the per-customer totals at ``target`` and return each customer's RFM metrics.

    The result always equals a full recomputation from the current stored sales and all extracts processed so far.
    ``new_sales`` counts a customer's extract sales that are not yet stored. Totals for these and for stored sales are
    kept in separate rows, so either can be updated without rereading the other.
    """
    tables = Store(spark, source)
    state_store = Store(spark, resolve_output_dir(spark, target, "customer-totals"))
    input_fingerprint = tables.fingerprint(SALES.name, SALES.extract, PRODUCTS.name)
    if state_store.marks.get(REFRESH_INPUTS_KEY) != input_fingerprint:
        _update_stored_sales_totals(state_store, tables)
        with state_store.change() as txn:
            _replace_new_sales_totals(txn, tables)
            txn.marks[REFRESH_INPUTS_KEY] = input_fingerprint
    totals_df = state_store.read(CUSTOMER_TOTALS)
    new_sales_expr = expr("sum(IF(stored, 0, frequency)) AS new_sales")
    combined_df = totals_df.groupBy(CUSTOMERS.key).agg(
        *rfm.merge_totals_exprs(), new_sales_expr
    )
    return rfm.with_recency(combined_df, rfm.last_sale_day(totals_df, "last_sale"))
