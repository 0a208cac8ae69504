"""Streaming jobs over clean sales that maintain dashboard metrics and customer personas."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillwise.functions.dates import month_label, truncate_to_month
from tillwise.functions.money import exact_total, total
from tillwise.operators import dashboard, rfm
from tillwise.operators.personas import PersonaModel, read_clusters
from tillwise.operators.relational import (
    sum_by_key,
    prune_dimension,
    filter_to_key_range,
)
from tillwise.plans.scoring import load_model
from tillwise.session import run_concurrently
from tillwise.sources.schemas import CUSTOMERS, TABLE_SCHEMAS, MODEL_CENTROIDS, SALES
from tillwise.sources.scratch import resolve_output_dir, create_local_table
from tillwise.sources.store import Store, read_table
from tillwise.streaming.runner import (
    DEFAULT_TRIGGER,
    MicroBatch,
    StreamSource,
    Pace,
    run_stream_to_store,
)
from tillwise.streaming.upserts import KeyedTable

KPIS = "kpis"
ACTIVE_MONTHS = "active_months"
SEGMENT_ACTIVITY = "monthly_segment_activity"
MOVING_CENTROIDS = "moving_centroids"
RUNNING_TOTALS = KeyedTable(
    name="running_totals",
    key=CUSTOMERS.key,
    columns={
        CUSTOMERS.key: "bigint",
        "last_sale": "date",
        "frequency": "bigint",
        "monetary": "double",
    },
    combine=rfm.latest_totals,
)
CENTROID_TOTALS = replace(RUNNING_TOTALS, name="centroid_totals")


def stream_kpi_summary(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Publish the dashboard KPIs after each batch of sales and return the latest values."""
    customer_count = lit(read_table(spark, source, CUSTOMERS.name).count())
    store = Store(spark, resolve_output_dir(spark, target, "kpi-stream"))

    def process_batch(batch: MicroBatch) -> None:
        batch.change.replace(
            KPIS, dashboard.headline_figures(batch.rows, customer_count)
        )

    run_stream_to_store(
        store,
        KPIS,
        StreamSource(source, SALES.name, dashboard.sales_totals),
        process_batch,
        pace,
        "complete",
    )
    if not store.has(KPIS):
        return dashboard.headline_figures(
            dashboard.sales_totals(create_local_table(spark, [], SALES.columns)),
            customer_count,
        )
    return store.read(KPIS)


def stream_monthly_segment_activity(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain exact active customer counts, revenue and units per month and stored segment, including late sales.

    An append-only table tracks the customer-month pairs already counted. Each batch is first aggregated by customer
    and month, then joined only against the range of months it covers.
    """
    segments_df = read_table(spark, source, CUSTOMERS.name).select(
        "customer_id", "segment"
    )
    store = Store(spark, resolve_output_dir(spark, target, "activity-stream"))
    key_columns = {"customer_id": "bigint", "month": "date"}
    metric_columns = {
        "active_customers": "bigint",
        "revenue": "decimal(38,10)",
        "units": "bigint",
    }
    store.create_missing(
        {
            ACTIVE_MONTHS: key_columns,
            SEGMENT_ACTIVITY: {"month": "date", "segment": "string", **metric_columns},
        }
    )

    def process_batch(batch: MicroBatch) -> None:
        monthly_df = batch.keep(
            batch.rows.groupBy(
                "customer_id", truncate_to_month("sale_date").alias("month")
            ).agg(
                total("total_price").alias("revenue"),
                F.sum("units_sold").alias("units"),
            )
        )
        counted_df = filter_to_key_range(
            store.read(ACTIVE_MONTHS), monthly_df, "month"
        ).join(monthly_df, list(key_columns), "left_semi")
        flagged_df = batch.keep(
            monthly_df.join(
                counted_df.withColumn("counted", lit(True)), list(key_columns), "left"
            )
        )
        increments_df = (
            flagged_df.join(
                prune_dimension(segments_df, monthly_df, "customer_id"),
                "customer_id",
                "left",
            )
            .groupBy("month", "segment")
            .agg(
                expr("count_if(counted IS NULL) AS active_customers"),
                exact_total("revenue").alias("revenue"),
                F.sum("units").alias("units"),
            )
        )
        activity_df = sum_by_key(
            [store.read(SEGMENT_ACTIVITY), increments_df],
            ["month", "segment"],
            metric_columns,
        )
        run_concurrently(
            spark,
            lambda: batch.change.append(
                ACTIVE_MONTHS,
                flagged_df.filter("counted IS NULL").sortWithinPartitions("month"),
            ),
            lambda: batch.change.replace(SEGMENT_ACTIVITY, activity_df),
        )

    run_stream_to_store(
        store, SEGMENT_ACTIVITY, StreamSource(source, SALES.name), process_batch, pace
    )
    return store.read(SEGMENT_ACTIVITY).select(
        month_label("month").alias("sales_month"),
        "segment",
        "active_customers",
        col("revenue").cast("double"),
        "units",
    )


def stream_persona_scoring(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain running totals per purchasing customer, and return their RFM values and persona from the saved model.

    Every customer's recency changes with each new day, so personas are derived from the totals on read, not stored.
    """
    model = load_model(Store(spark, source))
    store = Store(spark, resolve_output_dir(spark, target, "persona-stream"))
    feed = StreamSource(source, SALES.name, rfm.customer_totals)
    store.create_missing(RUNNING_TOTALS.definition)
    run_stream_to_store(
        store,
        RUNNING_TOTALS.name,
        feed,
        lambda batch: RUNNING_TOTALS.upsert(batch, batch.rows),
        pace,
        "update",
    )
    scored_df = model.score(
        rfm.compute_rfm_from_totals(store.read(RUNNING_TOTALS.name))
    )
    return scored_df.select("customer_id", *rfm.FEATURES, "persona")


def stream_centroid_updates(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Update the centroids between full refits, running one Lloyd iteration per batch starting from the saved model.

    Each iteration uses all purchasing customers so far, because those in the batch have all bought recently and would
    bias every centroid toward low recency. Cluster IDs, personas and scaling are unchanged. Returns each centroid with
    its ``customers`` count, ``drift`` (distance from the saved centroid) and number of ``updates``. Unlike the other
    streams, the results depend on batch boundaries.
    """
    saved_model = load_model(Store(spark, source))
    store = Store(spark, resolve_output_dir(spark, target, "centroid-stream"))
    feed = StreamSource(source, SALES.name, rfm.customer_totals)
    store.create_missing(CENTROID_TOTALS.definition)

    def build_centroids_df(
        model: PersonaModel, sizes: dict[int, int], updates: int
    ) -> DataFrame:
        rows = [
            (
                cluster.cluster_id,
                cluster.persona,
                *cluster.centroid,
                sizes.get(cluster.cluster_id, 0),
                drift,
                updates,
            )
            for cluster, drift in zip(
                model.clusters, model.moves_since(saved_model), strict=True
            )
        ]
        metric_columns = {"customers": "bigint", "drift": "double", "updates": "bigint"}
        return create_local_table(
            spark, rows, TABLE_SCHEMAS[MODEL_CENTROIDS] | metric_columns
        )

    def process_batch(batch: MicroBatch) -> None:
        CENTROID_TOTALS.upsert(batch, batch.rows)
        clusters = (
            read_clusters(store.read(MOVING_CENTROIDS))
            if store.has(MOVING_CENTROIDS)
            else saved_model.clusters
        )
        rfm_df = rfm.compute_rfm_from_totals(batch.change.read(CENTROID_TOTALS.name))
        updated_model, sizes = replace(saved_model, clusters=clusters).recentred(rfm_df)
        batch.change.replace(
            MOVING_CENTROIDS,
            build_centroids_df(updated_model, sizes, batch.number + 1).coalesce(1),
        )

    run_stream_to_store(store, MOVING_CENTROIDS, feed, process_batch, pace, "update")
    return (
        store.read(MOVING_CENTROIDS)
        if store.has(MOVING_CENTROIDS)
        else build_centroids_df(saved_model, {}, 0)
    )
