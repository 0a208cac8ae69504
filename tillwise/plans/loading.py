"""Jobs that load raw extracts into the star schema."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tillwise.errors import DataQualityError
from tillwise.functions.money import total
from tillwise.operators import quality, screening
from tillwise.operators.relational import clustered, union_by_name
from tillwise.session import run_concurrently
from tillwise.sources.exports import publishing
from tillwise.sources.schemas import (
    ARRIVAL_SEQ,
    CUSTOMERS,
    DEFAULT_SEGMENT,
    PRODUCTS,
    QUARANTINE,
    SALES,
    STAR_TABLES,
    StarTable,
)
from tillwise.sources.scratch import resolve_output_dir, create_local_table
from tillwise.sources.store import Transaction, Store

log = logging.getLogger(__name__)

GATE_REPORT = "load_gate"
REJECTS = "quarantine_preview"

# Store metadata key that points to the latest load's commit marker, which holds that load's report.
LATEST_LOAD = "latest_load"

# Per-table counts of extract IDs by outcome: 'refused' (already stored), 'rejected' and 'appended'.
LoadReport = dict[str, dict[str, int]]

DataFramesByTable = Mapping[StarTable, DataFrame]


def create_star_schema(store: Store) -> None:
    """Create the fact table and both dimension tables if they do not exist."""
    store.create_missing({table.name: table.columns for table in STAR_TABLES})


def check_constraints(store: Store, new_rows: DataFramesByTable) -> None:
    """Raise ``DataQualityError`` if the new rows would violate a not-null, primary key or unique email constraint."""

    def collect_violations(table: StarTable) -> list[Row]:
        return quality.constraint_violations(
            new_rows[table], store.read(table.name), table
        ).collect()

    results = run_concurrently(
        store.spark, *(partial(collect_violations, table) for table in new_rows)
    )
    violations = [
        violation for table_violations in results for violation in table_violations
    ]
    if violations:
        raise DataQualityError(
            "; ".join(
                f"{table}: {check} in {count} rows"
                for table, check, count in violations
            )
        )


def append_table(store: Store, table: StarTable, rows: DataFrame) -> None:
    """Append already cleaned rows. Any constraint violation rejects the whole batch."""
    if table is CUSTOMERS and "segment" not in rows.columns:
        rows = rows.withColumn("segment", lit(DEFAULT_SEGMENT))
    check_constraints(store, {table: rows})
    with store.change() as txn:
        txn.append(table.name, rows)


def _read_extracts(extracts: Store) -> DataFramesByTable:
    return {table: extracts.read(table.extract) for table in STAR_TABLES}


def _validate_extracts(
    raw_dfs: DataFramesByTable, stored_dfs: DataFramesByTable
) -> DataFramesByTable:
    """Validate the three extracts against the stored tables. Sales run after products because they need the prices."""

    def validate_products_and_sales() -> tuple[DataFrame, DataFrame]:
        products = screening.validate_products(raw_dfs[PRODUCTS], stored_dfs[PRODUCTS])
        catalog = union_by_name(
            [stored_dfs[PRODUCTS], screening.filter_accepted(products)]
        )
        return products, screening.screen_sales(
            raw_dfs[SALES], stored_dfs[SALES], catalog
        )

    customers, (products, sales) = run_concurrently(
        raw_dfs[SALES].sparkSession,
        partial(screening.screen_customers, raw_dfs[CUSTOMERS], stored_dfs[CUSTOMERS]),
        validate_products_and_sales,
    )
    return {CUSTOMERS: customers, PRODUCTS: products, SALES: sales}


def _validate_extracts_standalone(raw_dfs: DataFramesByTable) -> DataFramesByTable:
    """Validate the extracts against empty target tables."""
    return _validate_extracts(
        raw_dfs,
        {
            table: create_local_table(df.sparkSession, [], table.columns)
            for table, df in raw_dfs.items()
        },
    )


def _build_quarantine_records(
    raw_dfs: DataFramesByTable, screened: DataFramesByTable
) -> DataFrame:
    return union_by_name(
        screening.quarantine_records(
            screening.get_rejected_rows(raw_dfs[table], screened[table], table), table
        )
        for table in STAR_TABLES
    )


def _count_outcomes(screened: DataFramesByTable) -> LoadReport:
    predicates = {
        "refused": f"reason = '{screening.ALREADY_STORED}'",
        "rejected": f"reason <> '{screening.ALREADY_STORED}'",
        "appended": "reason IS NULL",
    }
    count_exprs = [
        f"count_if({predicate}) AS {outcome}"
        for outcome, predicate in predicates.items()
    ]
    counts = union_by_name(
        df.selectExpr(f"'{table.name}' AS name", *count_exprs)
        for table, df in screened.items()
    ).collect()
    return {
        row.name: {outcome: row[outcome] for outcome in predicates} for row in counts
    }


def _stage_load(
    txn: Transaction, raw_dfs: DataFramesByTable, screened: DataFramesByTable
) -> LoadReport:
    new_rows = {table: screening.filter_accepted(df) for table, df in screened.items()}
    check_constraints(txn.store, new_rows)
    new_rows[SALES] = clustered(new_rows[SALES].select(*SALES.columns), SALES.key)
    report, *_ = run_concurrently(
        txn.store.spark,
        partial(_count_outcomes, screened),
        lambda: txn.append(QUARANTINE, _build_quarantine_records(raw_dfs, screened)),
        *(partial(txn.append, table.name, df) for table, df in new_rows.items()),
    )
    return report


def load_extracts(extracts: Store, store: Store) -> LoadReport:
    """Clean the three raw extracts, append new valid rows to the star schema and quarantine the rest.

    The load is atomic and idempotent: all tables are committed together with a fingerprint of the extract files. An
    interrupted load commits nothing, and rerunning a completed load returns its saved report.
    """
    marker_key = (
        f"load:{extracts.fingerprint(*(table.extract for table in STAR_TABLES))}"
    )
    create_star_schema(store)
    if marker_key not in store.marks:
        raw_dfs = _read_extracts(extracts)
        screened = _validate_extracts(
            raw_dfs, {table: store.read(table.name) for table in STAR_TABLES}
        )
        with store.change() as txn:
            txn.marks.update(
                {
                    marker_key: _stage_load(txn, raw_dfs, screened),
                    LATEST_LOAD: marker_key,
                }
            )
    log.info(
        "loaded %s into %s: %s",
        extracts.location,
        store.location,
        store.marks[marker_key],
    )
    return store.marks[marker_key]


def etl_star_schema_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the raw extracts into a new star schema, and return its sales table."""
    store = Store(spark, resolve_output_dir(spark, target, "store"))
    load_extracts(Store(spark, source), store)
    return store.read(SALES.name)


def warehouse_append_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append new rows from the raw extracts to a copy of the star schema, and return per-table load metrics."""
    extracts = Store(spark, source)
    store = extracts.working_copy(target, *(table.name for table in STAR_TABLES))
    report = load_extracts(extracts, store)
    amount_exprs = {
        CUSTOMERS: lit(None).cast("double"),
        PRODUCTS: total("price"),
        SALES: total("total_price"),
    }
    return union_by_name(
        store.read(table.name).agg(
            lit(table.name).alias("table_name"),
            *(
                expr(f"{count}L AS {outcome}")
                for outcome, count in report[table.name].items()
            ),
            F.count("*").alias("rows_after"),
            amount_expr.alias("amount_after"),
        )
        for table, amount_expr in amount_exprs.items()
    )


def strict_append_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append the cleaned extracts to a copy of the star schema, unless any key or email already exists.

    Conflicts are reported rather than raised, and leave the tables unchanged. All appends are committed together with a
    fingerprint of the extract files, so rerunning a successful load returns its saved report.
    """
    extracts = Store(spark, source)
    store = extracts.working_copy(target, *(table.name for table in STAR_TABLES))
    marker_key = (
        f"load:strict:{extracts.fingerprint(*(table.extract for table in STAR_TABLES))}"
    )
    report = store.marks.get(marker_key)
    if report is None:
        raw_dfs = _read_extracts(extracts)
        screened = _validate_extracts_standalone(raw_dfs)
        report = union_by_name(
            quality.count_key_conflicts(
                screening.filter_accepted(df), store.read(table.name), table
            )
            for table, df in screened.items()
        ).collect()
        if any(row.key_clashes or row.email_clashes for row in report):
            log.warning("the extracts at %s were not appended: %s", source, report)
        else:
            with store.change() as txn:
                _stage_load(txn, raw_dfs, screened)
                txn.marks.update({marker_key: report, LATEST_LOAD: marker_key})
    rows = [
        (*row, marker_key in store.marks, store.read(row[0]).count()) for row in report
    ]
    count_columns = dict.fromkeys(("offered", "key_clashes", "email_clashes"), "bigint")
    return create_local_table(
        spark,
        rows,
        {
            "table_name": "string",
            **count_columns,
            "loaded": "boolean",
            "rows_after": "bigint",
        },
    )


def strict_load_gate(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    report_folder: str | None = None,
) -> DataFrame:
    """Load the raw extracts only if no rows would be rejected, and return the pre-load check results.

    The results are written to ``load_gate`` under ``report_folder``. The store is modified only if all checks pass.
    """
    extracts = Store(spark, source)
    checks = quality.run_preload_checks(*_read_extracts(extracts).values())
    results = checks.collect()
    report = create_local_table(spark, results, dict(checks.dtypes))
    with publishing(
        spark, resolve_output_dir(spark, report_folder, "gate")
    ) as staging_dir:
        report.coalesce(1).write.parquet(f"{staging_dir}/{GATE_REPORT}")
    failed_checks = [
        f"{check.table_name}.{check.check_name}"
        for check in results
        if not check.passed
    ]
    if failed_checks:
        log.warning(
            "the extracts at %s were not loaded; failed checks: %s",
            source,
            ", ".join(failed_checks),
        )
    else:
        load_extracts(
            extracts, Store(spark, resolve_output_dir(spark, target, "store"))
        )
    return report


def etl_rejected_rows(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Dry-run a load into an empty store, and list the raw rows it would reject with their rejection reasons.

    The full records are written to ``quarantine_preview`` under ``target`` so they can be fixed upstream.
    """
    raw_dfs = _read_extracts(Store(spark, source))
    target = resolve_output_dir(spark, target, "rejects")
    records = _build_quarantine_records(raw_dfs, _validate_extracts_standalone(raw_dfs))
    with publishing(spark, target) as staging_dir:
        records.write.parquet(f"{staging_dir}/{REJECTS}")
    return (
        spark.read.schema(records.schema)
        .parquet(f"{target}/{REJECTS}")
        .select("table_name", ARRIVAL_SEQ, "reason")
    )
