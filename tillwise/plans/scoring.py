"""Jobs that apply the saved model (``model_features`` and ``model_centroids``) without fitting a new one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import diagnostics, personas, rfm
from tillwise.operators.personas import PersonaModel
from tillwise.sources.schemas import (
    CHART_COLUMNS,
    CUSTOMERS,
    MODEL_CENTROIDS,
    MODEL_FEATURES,
    SALES,
)
from tillwise.sources.scratch import resolve_output_dir, create_local_table
from tillwise.sources.store import Transaction, Store

SEGMENT_HISTORY = "segment_history"


def load_model(store: Store) -> PersonaModel:
    """Load the saved persona model from a store."""
    return PersonaModel.from_tables(
        store.read(MODEL_FEATURES), store.read(MODEL_CENTROIDS)
    )


def stage_scores(change: Transaction, scored: DataFrame) -> None:
    """Stage the customer table with the purchasers' personas, adding the chart columns if they are missing."""
    change.add_columns(CUSTOMERS.name, CHART_COLUMNS)
    change.replace(
        CUSTOMERS.name, personas.write_back(change.read(CUSTOMERS.name), scored)
    )


def _load_model_and_sales(
    spark: SparkSession, source: str
) -> tuple[PersonaModel, DataFrame]:
    store = Store(spark, source)
    return load_model(store), store.read(SALES.name)


def segment_write_back(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh the personas and chart coordinates in a copy of the customer table, and return that table."""
    source_store = Store(spark, source)
    scored_df = load_model(source_store).score(
        rfm.compute_rfm(source_store.read(SALES.name))
    )
    target_store = Store(spark, resolve_output_dir(spark, target, "store"))
    with target_store.change() as txn:
        txn.share(source_store, CUSTOMERS.name)
        stage_scores(txn, scored_df)
    return target_store.read(CUSTOMERS.name)


def assign_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Return each purchaser's two nearest personas and the distance to each, to identify borderline customers."""
    model, sales_df = _load_model_and_sales(spark, source)
    return model.score_with_runner_up(rfm.compute_rfm(sales_df))


def cluster_persona_naming(spark: SparkSession, source: str) -> DataFrame:
    """Profile and relabel the saved clusters on current sales to check whether their personas still apply."""
    model, sales_df = _load_model_and_sales(spark, source)
    return diagnostics.rename_clusters(model, rfm.compute_rfm(sales_df))


def cluster_variance_explained(spark: SparkSession, source: str) -> DataFrame:
    """Compute the variance among current purchasers that is explained by the saved clusters."""
    model, sales_df = _load_model_and_sales(spark, source)
    return diagnostics.variance_explained(model.assign(rfm.compute_rfm(sales_df)))


def cluster_silhouette(spark: SparkSession, source: str) -> DataFrame:
    """Compute each saved cluster's mean silhouette score (-1 to 1) over all purchasers."""
    model, sales_df = _load_model_and_sales(spark, source)
    return diagnostics.silhouette(model, rfm.materialize_rfm(sales_df))


def rfm_feature_drift(spark: SparkSession, source: str) -> DataFrame:
    """Measure how far the current RFM features have drifted from the saved scaling, to decide when to refit."""
    store = Store(spark, source)
    scaling, _ = personas.read_features(store.read(MODEL_FEATURES))
    return diagnostics.feature_drift(rfm.compute_rfm(store.read(SALES.name)), scaling)


def segment_migration(spark: SparkSession, source: str) -> DataFrame:
    """Preview the purchasers and revenue that a persona refresh would move from each segment to each persona."""
    store = Store(spark, source)
    scored_df = load_model(store).score(rfm.compute_rfm(store.read(SALES.name)))
    return diagnostics.segment_migration(scored_df, store.read(CUSTOMERS.name))


def segment_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild each purchaser's persona history (SCD Type 2) as the ``segment_history`` table at ``target``."""
    history_df = personas.persona_history(*_load_model_and_sales(spark, source))
    store = Store(spark, resolve_output_dir(spark, target, "history"))
    with store.change() as txn:
        txn.replace(SEGMENT_HISTORY, history_df)
    return store.read(SEGMENT_HISTORY)


def kmeans_warm_start(spark: SparkSession, source: str) -> DataFrame:
    """Refit k-means on current sales, initializing from the saved centroids so that cluster IDs stay comparable."""
    saved_model, sales_df = _load_model_and_sales(spark, source)
    model, cluster_sizes, iterations = personas.warm_start(
        saved_model, rfm.materialize_rfm(sales_df)
    )
    rows = [
        (c.cluster_id, *c.centroid, cluster_sizes[c.cluster_id], iterations)
        for c in model.clusters
    ]
    columns = {
        "cluster_id": "bigint",
        **dict.fromkeys(rfm.SCALED, "double"),
        "customers": "bigint",
        "rounds": "int",
    }
    return create_local_table(spark, rows, columns)
