"""Streaming jobs over the raw feeds, which contain invalid, duplicate, corrected and out-of-order rows.

Each micro-batch is deduplicated by ID before it is merged into a stored table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, datediff, lit, size

from tillwise.functions.dates import parse_iso_date
from tillwise.functions.money import exact_total
from tillwise.functions.numbers import finite_or_null
from tillwise.operators import screening
from tillwise.operators.cleaning import latest_versions
from tillwise.operators.relational import (
    sum_by_key,
    matching,
    prune_dimension,
    exclude_existing_keys,
    filter_to_key_range,
)
from tillwise.plans.merges import get_or_compute_median_units
from tillwise.session import run_concurrently
from tillwise.sources.schemas import (
    ARRIVAL_SEQ,
    CUSTOMERS,
    TABLE_SCHEMAS,
    PRODUCTS,
    QUARANTINE,
    SALES,
    StarTable,
)
from tillwise.sources.scratch import resolve_output_dir, create_local_table
from tillwise.sources.store import Store, read_tables
from tillwise.streaming.runner import (
    DEFAULT_TRIGGER,
    MicroBatch,
    StreamSource,
    Pace,
    run_stream_to_store,
)
from tillwise.streaming.upserts import KeyedTable

INGESTED_SALES = KeyedTable(
    name="ingested_sales",
    key=SALES.key,
    columns=SALES.columns | {ARRIVAL_SEQ: "bigint"},
    combine=partial(latest_versions, key=SALES.key),
)
CATEGORIZED_SALES = KeyedTable(
    name="categorized_sales",
    key=SALES.key,
    columns=INGESTED_SALES.columns | {"category": "string"},
    combine=INGESTED_SALES.combine,
)
CURRENT_CUSTOMERS = KeyedTable(
    name="current_customers",
    key=CUSTOMERS.key,
    columns=CUSTOMERS.columns | {ARRIVAL_SEQ: "bigint", "versions": "bigint"},
    combine=partial(latest_versions, key=CUSTOMERS.key, summed=["versions"]),
)
DAILY_REVENUE = "daily_category_revenue"
SEEN_VERSIONS = "seen_customer_versions"
FEED_BLOCKS = "feed_blocks"
FEED_QUALITY = "feed_quality"

# The landing log is tracked in blocks of this many sequence numbers, which bounds the set size in each state row.
LOG_BLOCK_SIZE = 2**16


def _quarantine_invalid_rows(
    batch: MicroBatch, validated_df: DataFrame, table: StarTable
) -> None:
    """Append the batch's invalid rows to the quarantine table, skipping those that are already quarantined."""
    quarantined_df = batch.change.store.read(QUARANTINE).filter(
        col("table_name") == table.extract
    )
    invalid_df = batch.keep(screening.quarantine_records(validated_df, table))
    batch.change.append(
        QUARANTINE, exclude_existing_keys(invalid_df, quarantined_df, ARRIVAL_SEQ)
    )


def _make_sales_validator(
    source: str, store: Store
) -> Callable[[DataFrame], DataFrame]:
    """Build a validator that checks raw sales against the catalog and imputes missing units with the stored median."""
    sales_df, products_df = read_tables(store.spark, source, SALES.name, PRODUCTS.name)
    median_units = get_or_compute_median_units(store, sales_df)
    return lambda df: screening.validate_raw_sales(
        df, prune_dimension(products_df, df, PRODUCTS.key), median_units
    )


def _find_sales_upserts(
    batch: MicroBatch, incoming_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the incoming sales that are new or arrived after the stored version, and the rows they supersede."""
    incoming_df = batch.keep(incoming_df)
    stored_df = batch.keep(
        matching(
            batch.change.store.read(CATEGORIZED_SALES.name), incoming_df, SALES.key
        )
    )

    def join_arrival_seq(df: DataFrame, other_df: DataFrame) -> DataFrame:
        return df.join(
            other_df.select(SALES.key, col(ARRIVAL_SEQ).alias("other")),
            SALES.key,
            "left",
        )

    upserts_df = (
        join_arrival_seq(incoming_df, stored_df)
        .filter(f"other IS NULL OR other < {ARRIVAL_SEQ}")
        .drop("other")
    )
    return upserts_df, join_arrival_seq(stored_df, incoming_df).filter(
        f"other > {ARRIVAL_SEQ}"
    ).drop("other")


def stream_sales_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Clean, price and upsert incoming raw sales, quarantine invalid rows, and return the resulting sales table."""
    store = Store(spark, resolve_output_dir(spark, target, "sales-stream"))
    validate = _make_sales_validator(source, store)
    store.create_missing(
        INGESTED_SALES.definition | {QUARANTINE: TABLE_SCHEMAS[QUARANTINE]}
    )

    def process_batch(batch: MicroBatch) -> None:
        validated_df = validate(batch.rows)
        run_concurrently(
            spark,
            lambda: INGESTED_SALES.upsert(
                batch, screening.get_latest_valid_sales(validated_df)
            ),
            lambda: _quarantine_invalid_rows(batch, validated_df, SALES),
        )

    run_stream_to_store(
        store,
        INGESTED_SALES.name,
        StreamSource(source, SALES.extract),
        process_batch,
        pace,
    )
    return store.read(INGESTED_SALES.name).drop(ARRIVAL_SEQ)


def stream_daily_category_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Incrementally aggregate orders, units and revenue per day and category from the raw feed.

    A correction retracts the superseded sale from its day and category. Revenue is stored as a decimal so that
    retractions leave no floating-point error.
    """
    store = Store(spark, resolve_output_dir(spark, target, "revenue-stream"))
    validate = _make_sales_validator(source, store)
    metric_columns = {
        "orders": "bigint",
        "units": "bigint",
        "revenue": "decimal(38,10)",
    }
    key_columns = {"sale_date": "date", "category": "string"}
    store.create_missing(
        CATEGORIZED_SALES.definition | {DAILY_REVENUE: key_columns | metric_columns}
    )

    def aggregate_daily(sales_df: DataFrame, sign: int) -> DataFrame:
        agg_exprs = (
            sign * count("*"),
            sign * F.sum("units_sold"),
            exact_total(f"{sign} * total_price"),
        )
        return (
            sales_df.groupBy(*key_columns)
            .agg(*agg_exprs)
            .toDF(*key_columns, *metric_columns)
        )

    def process_batch(batch: MicroBatch) -> None:
        incoming_df = screening.get_latest_valid_sales(validate(batch.rows), "category")
        upserts_df, superseded_df = _find_sales_upserts(batch, incoming_df)
        partial_dfs = [
            store.read(DAILY_REVENUE),
            aggregate_daily(upserts_df, 1),
            aggregate_daily(superseded_df, -1),
        ]
        totals_df = sum_by_key(partial_dfs, list(key_columns), metric_columns).filter(
            "orders > 0"
        )
        run_concurrently(
            spark,
            lambda: CATEGORIZED_SALES.upsert(batch, upserts_df),
            lambda: batch.change.replace(DAILY_REVENUE, totals_df),
        )

    run_stream_to_store(
        store, DAILY_REVENUE, StreamSource(source, SALES.extract), process_batch, pace
    )
    return store.read(DAILY_REVENUE).withColumn(
        "revenue", col("revenue").cast("double")
    )


def stream_customer_updates(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain each customer's latest valid record and ``versions`` count, and quarantine invalid rows."""
    store = Store(spark, resolve_output_dir(spark, target, "customer-stream"))
    store.create_missing(
        CURRENT_CUSTOMERS.definition
        | {
            SEEN_VERSIONS: {ARRIVAL_SEQ: "bigint"},
            QUARANTINE: TABLE_SCHEMAS[QUARANTINE],
        }
    )

    def process_batch(batch: MicroBatch) -> None:
        validated_df = screening.validate_customer_versions(batch.rows)
        accepted_df = batch.keep(
            screening.parse_customers(
                screening.filter_accepted(validated_df).drop("reason").distinct()
            )
        )
        new_versions_df = batch.keep(
            exclude_existing_keys(accepted_df, store.read(SEEN_VERSIONS), ARRIVAL_SEQ)
        )
        latest_df = CURRENT_CUSTOMERS.combine(
            new_versions_df.withColumn("versions", lit(1))
        )
        run_concurrently(
            spark,
            lambda: CURRENT_CUSTOMERS.upsert(batch, latest_df),
            lambda: batch.change.append(SEEN_VERSIONS, new_versions_df),
            lambda: _quarantine_invalid_rows(batch, validated_df, CUSTOMERS),
        )

    run_stream_to_store(
        store,
        CURRENT_CUSTOMERS.name,
        StreamSource(source, CUSTOMERS.extract),
        process_batch,
        pace,
    )
    return store.read(CURRENT_CUSTOMERS.name).drop(ARRIVAL_SEQ)


def stream_feed_quality(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Count raw sales by received date: duplicates, missing keys and units, invalid dates and rows over a day late.

    To count duplicates exactly, the state store holds the sequence numbers seen, as one set per day and log block.
    A batch updates only the affected blocks and applies their deltas to the daily metrics.
    """
    store = Store(spark, resolve_output_dir(spark, target, "feed-stream"))
    sale_date = parse_iso_date("sale_date")
    received_date = col("received_at").cast("date")
    metrics = {
        "rows_received": count("*"),
        "repeats": count("*") - size(collect_set(ARRIVAL_SEQ)),
        "missing_keys": F.expr(
            "count_if(sale_id IS NULL OR customer_id IS NULL OR product_id IS NULL)"
        ),
        "missing_units": count_if(finite_or_null("units_sold").isNull()),
        "bad_dates": count_if(sale_date.isNull()),
        "late_rows": count_if(datediff(received_date, sale_date) > 1),
    }

    def aggregate_by_block(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(
            received_date.alias("received_date"),
            F.expr(f"{ARRIVAL_SEQ} DIV {LOG_BLOCK_SIZE} AS block"),
        )
        return grouped.agg(*(expr.alias(name) for name, expr in metrics.items()))

    blocks_df = aggregate_by_block(
        create_local_table(spark, [], TABLE_SCHEMAS[SALES.extract])
    )
    store.create_missing(
        {
            FEED_BLOCKS: dict(blocks_df.dtypes),
            FEED_QUALITY: dict(blocks_df.drop("block").dtypes),
        }
    )

    def process_batch(batch: MicroBatch) -> None:
        key_columns = ["received_date", "block"]
        new_df = batch.keep(batch.rows)
        in_range_df = filter_to_key_range(
            store.read_with_files(FEED_BLOCKS), new_df, "block"
        )
        old_df = batch.keep(in_range_df.join(new_df, key_columns, "left_semi"))
        batch.change.upsert(FEED_BLOCKS, new_df, key_columns, old_df)
        partial_dfs = [
            store.read(FEED_QUALITY),
            new_df,
            old_df.withColumns({name: -col(name) for name in metrics}),
        ]
        batch.change.replace(
            FEED_QUALITY, sum_by_key(partial_dfs, ["received_date"], metrics)
        )

    run_stream_to_store(
        store,
        FEED_QUALITY,
        StreamSource(source, SALES.extract, aggregate_by_block),
        process_batch,
        pace,
        "update",
    )
    return store.read(FEED_QUALITY)
