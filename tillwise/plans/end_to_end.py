"""Nightly end-to-end pipelines, from raw extracts to dashboard exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.errors import DataQualityError
from tillwise.operators import quality, rfm
from tillwise.operators.relational import union_by_name
from tillwise.plans.exports import export_dashboard
from tillwise.plans.loading import LATEST_LOAD, load_extracts
from tillwise.plans.merges import merge_dimension, merge_sales
from tillwise.plans.scoring import load_model, stage_scores
from tillwise.plans.segmentation import stage_segmentation
from tillwise.sources.schemas import (
    CHART_COLUMNS,
    CUSTOMERS,
    MODEL_CENTROIDS,
    MODEL_FEATURES,
    PRODUCTS,
    SALES,
    STAR_TABLES,
)
from tillwise.sources.scratch import resolve_output_dir
from tillwise.sources.store import Store

# Keys in ``Store.marks`` that record the last load to be started, segmented or scored, and exported.
REFRESHING_LOAD_KEY = "refreshing_load"
SEGMENTED_LOAD_KEY = "segmented_load"
EXPORTED_LOAD_KEY = "exported_load"

CUSTOMERS_BEFORE_REFRESH = "customers_before_refresh"


def _require_checks_passed(checks: DataFrame) -> None:
    failures = [
        f"{check.check_name} = {check.observed}"
        for check in checks.filter("NOT passed").collect()
    ]
    if failures:
        raise DataQualityError(
            f"nothing was exported, because {' and '.join(failures)}"
        )


def _acceptance_checks(store: Store) -> DataFrame:
    return quality.acceptance_checks(
        store.read(CUSTOMERS.name), store.read(SALES.name), minimum_sales=0
    )


def raw_to_dashboard_run(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load, segment and export, then return each customer's exported segment with their RFM values.

    The three jobs share state only through the star schema at ``target/store``; exports go to ``target/export``. Each
    job records its last completed load in the store, so a restart resumes at the first incomplete job and a new extract
    reruns all three. Nothing is exported unless the purchasers in ``dim_customers`` cover exactly the four personas.
    """
    target = resolve_output_dir(spark, target, "run")
    store = Store(spark, f"{target}/store")
    load_extracts(Store(spark, source), store)
    load_id = store.marks[LATEST_LOAD]

    if store.marks.get(SEGMENTED_LOAD_KEY) != load_id:
        with store.change() as transaction:
            stage_segmentation(transaction)
            transaction.marks[SEGMENTED_LOAD_KEY] = load_id

    if store.marks.get(EXPORTED_LOAD_KEY) != load_id:
        _require_checks_passed(_acceptance_checks(store))
        with store.change() as transaction:
            export_dashboard(store, f"{target}/export")
            transaction.marks[EXPORTED_LOAD_KEY] = load_id

    exported = spark.read.schema("customer_id bigint, segment string").parquet(
        f"{target}/export/dashboard/scatter"
    )
    return exported.join(rfm.compute_rfm(store.read(SALES.name)), "customer_id", "left")


def store_refresh_run(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge new extracts, rescore with the saved model and export; return each customer's old and new segment.

    The stages share state only through the store copy at ``target/store`` and commit independently, so a restart resumes
    at the first incomplete stage. Sales are priced from the merged products. Exports are written to ``target/export``
    only if keys and emails are unique and every purchaser in ``dim_customers`` has a segment label.
    """
    extracts = Store(spark, source)
    target = resolve_output_dir(spark, target, "refresh")
    store = extracts.working_copy(
        f"{target}/store", *(table.name for table in STAR_TABLES)
    )
    load_id = f"refresh:{extracts.fingerprint(*(table.extract for table in STAR_TABLES), MODEL_FEATURES, MODEL_CENTROIDS)}"

    if store.marks.get(REFRESHING_LOAD_KEY) != load_id:
        with store.change() as transaction:
            transaction.replace(
                CUSTOMERS_BEFORE_REFRESH,
                store.read(CUSTOMERS.name).select(CUSTOMERS.key, "segment"),
            )
            transaction.marks[REFRESHING_LOAD_KEY] = load_id

    if store.marks.get(SEGMENTED_LOAD_KEY) != load_id:
        model = load_model(extracts)
        merge_dimension(extracts, store, CUSTOMERS)
        merge_dimension(extracts, store, PRODUCTS)
        merge_sales(extracts, store, store.read(PRODUCTS.name))
        with store.change() as transaction:
            stage_scores(
                transaction, model.score(rfm.compute_rfm(store.read(SALES.name)))
            )
            transaction.marks[SEGMENTED_LOAD_KEY] = load_id

    if store.marks.get(EXPORTED_LOAD_KEY) != load_id:
        label_check = _acceptance_checks(store).filter(
            "check_name = 'unlabeled_purchasers'"
        )
        _require_checks_passed(
            union_by_name(
                [
                    label_check,
                    *(
                        quality.uniqueness_checks(store.read(table.name), table)
                        for table in STAR_TABLES
                    ),
                ]
            )
        )
        with store.change() as transaction:
            export_dashboard(store, f"{target}/export")
            transaction.marks[EXPORTED_LOAD_KEY] = load_id

    return (
        store.read(CUSTOMERS.name)
        .join(
            store.read(CUSTOMERS_BEFORE_REFRESH).withColumnRenamed(
                "segment", "old_segment"
            ),
            CUSTOMERS.key,
            "left",
        )
        .select(CUSTOMERS.key, "email", "old_segment", "segment", *CHART_COLUMNS)
        .join(rfm.compute_rfm(store.read(SALES.name)), CUSTOMERS.key, "left")
    )
