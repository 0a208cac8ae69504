"""Jobs that fit a customer segmentation model on the stored sales."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, lit, struct, try_divide

from tillwise.errors import DataQualityError, ModelError
from tillwise.operators import diagnostics, personas, rfm
from tillwise.operators.kmeans import SEED, NUM_STARTS, fit_kmeans
from tillwise.operators.personas import PERSONAS, PersonaModel
from tillwise.plans.scoring import load_model, stage_scores
from tillwise.session import run_concurrently
from tillwise.sources.schemas import (
    CHART_COLUMNS,
    CUSTOMERS,
    MODEL_FEATURES,
    PRODUCTS,
    SALES,
)
from tillwise.sources.scratch import resolve_output_dir
from tillwise.sources.store import Transaction, Store, read_table, read_tables

log = logging.getLogger(__name__)

# Store metadata key (in ``marks``) for the latest segmentation report.
SEGMENTATION = "segmentation"


def stage_model(change: Transaction, model: PersonaModel) -> None:
    """Stage the model as the two tables that the scoring jobs read."""
    tables = model.to_tables(change.store.spark)
    run_concurrently(
        change.store.spark,
        *(partial(change.replace, name, df) for name, df in tables.items()),
    )


def stage_segmentation(change: Transaction, seed: int = SEED) -> None:
    """Fit the persona model on a store's sales, then stage the relabelled customers, the model and a fit report."""
    rfm_df = rfm.materialize_rfm(change.read(SALES.name))
    fit_result = personas.fit_personas(rfm_df, seed)
    # Building the report scores every purchaser, which fails if any of them is not assigned a persona.
    report = [
        row.asDict() for row in diagnostics.fit_report(fit_result, rfm_df).collect()
    ]
    if {row["persona"] for row in report} != set(PERSONAS):
        raise DataQualityError(
            f"purchasers must hold exactly the four personas, but the fit gave {report}"
        )
    run_concurrently(
        change.store.spark,
        partial(stage_scores, change, fit_result.model.score(rfm_df)),
        partial(stage_model, change, fit_result.model),
    )
    change.marks[SEGMENTATION] = report
    log.info("segmented %s: %s", change.store.location, report)


def customer_segmentation_run(
    spark: SparkSession, source: str, target: str | None = None, seed: int = SEED
) -> DataFrame:
    """Cluster the purchasers into four personas, and return the customer table with personas and chart coordinates.

    The customers, the model and the report are committed in one transaction to a copy of the store at ``target``.
    """
    source_store = Store(spark, source)
    target_store = Store(spark, resolve_output_dir(spark, target, "store"))
    with target_store.change() as txn:
        txn.share(source_store, SALES.name)
        txn.share(source_store, CUSTOMERS.name)
        if source_store.has(PRODUCTS.name):
            txn.share(source_store, PRODUCTS.name)
        stage_segmentation(txn, seed)
    return target_store.read(CUSTOMERS.name)


def fitted_persona_profiles(
    spark: SparkSession, source: str, seed: int = SEED
) -> DataFrame:
    """Fit a model without saving it, and return each persona's size and feature means with the explained variance."""
    rfm_df = rfm.materialize_rfm(read_table(spark, source, SALES.name))
    return diagnostics.fit_report(personas.fit_personas(rfm_df, seed), rfm_df).orderBy(
        desc("customers"), "persona"
    )


def model_save_and_reload(
    spark: SparkSession, source: str, target: str | None = None, seed: int = SEED
) -> DataFrame:
    """Fit, save and reload the model, verify that its scores are unchanged, and return it as one row per feature."""
    rfm_df = rfm.materialize_rfm(read_table(spark, source, SALES.name))
    fitted = personas.fit_personas(rfm_df, seed).model
    target = resolve_output_dir(spark, target, "model")
    with Store(spark, target).change() as txn:
        stage_model(txn, fitted)

    store = Store(spark, target)
    reloaded = load_model(store)
    scores = struct("persona", *CHART_COLUMNS)
    if (
        not reloaded.score(fitted.score(rfm_df).withColumn("before", scores))
        .filter(col("before") != scores)
        .isEmpty()
    ):
        raise ModelError(
            f"the model saved at {target} does not score as the fitted one did"
        )

    centroids = {cluster.persona: cluster.centroid for cluster in reloaded.clusters}
    feature_idx = array_position(lit(list(rfm.FEATURES)), col("feature")) - 1
    columns = zip(("vip", "loyal", "newcomer", "at_risk"), PERSONAS, strict=True)
    return store.read(MODEL_FEATURES).withColumns(
        {name: lit(list(centroids[p]))[feature_idx] for name, p in columns}
    )


def kmeans_fit(
    spark: SparkSession, source: str, k: int = len(PERSONAS), seed: int = SEED
) -> DataFrame:
    """Fit k-means and return each purchaser's cluster (numbered by ascending spend) and the explained variance."""
    space, fit_result = personas.fit_clusters(
        rfm.materialize_rfm(read_table(spark, source, SALES.name)), k, seed=seed
    )
    # Round to keep reruns deterministic: the last digits depend on task completion order.
    variance_ratio = F.round(1 - try_divide("cost", lit(space.total_ss)), 12)
    return fit_result.assign().select(
        "customer_id",
        *rfm.FEATURES,
        "cluster_id",
        variance_ratio.alias("variance_explained"),
    )


def pca_projection(spark: SparkSession, source: str) -> DataFrame:
    """Project each purchaser's z-scores onto the first two principal components and report the variance retained."""
    rfm_df = rfm.materialize_rfm(read_table(spark, source, SALES.name))
    space = rfm.FeatureSpace.fit(rfm_df)
    variance_ratio = lit(space.variance_kept).cast("double").alias("variance_kept")
    return space.projection.apply(space.scaling.apply(rfm_df)).select(
        "customer_id", *CHART_COLUMNS, variance_ratio
    )


def kmeans_k_sweep(
    spark: SparkSession, source: str, fewest: int = 2, most: int = 8, seed: int = SEED
) -> DataFrame:
    """Return centroids, cluster sizes and explained variance for a range of k, to validate the choice of k=4."""
    rfm_df = rfm.materialize_rfm(read_table(spark, source, SALES.name))
    return diagnostics.cluster_count_sweep(rfm_df, range(fewest, most + 1), seed)


def persona_stability(
    spark: SparkSession, source: str, refits: int = NUM_STARTS, seed: int = SEED
) -> DataFrame:
    """Measure the stability of each purchaser's persona across refits with different random initializations."""
    return diagnostics.persona_stability(
        rfm.materialize_rfm(read_table(spark, source, SALES.name)), refits, seed
    )


def category_segmentation(
    spark: SparkSession, source: str, k: int = len(PERSONAS), seed: int = SEED
) -> DataFrame:
    """Cluster each category's buyers separately on per-category RFM features, numbering clusters by ascending spend."""
    rfm_df = rfm.materialize_category_rfm(
        *read_tables(spark, source, "fact_sales", "dim_products")
    )
    fit_result = fit_kmeans(
        rfm.standardize_by_group(rfm_df, "category"), [k], group="category", seed=seed
    )
    return fit_result.assign().select(
        "category", "customer_id", *rfm.FEATURES, "cluster_id"
    )
