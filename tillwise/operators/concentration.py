"""Revenue concentration among top customers, based on an exact ranking by spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit, try_divide

from tillwise.functions.money import exact_total, round_to_cents, total
from tillwise.operators.ranking import add_row_numbers, get_row_at_position
from tillwise.sources.scratch import materialize


def _spend_by_customer(sales: DataFrame) -> DataFrame:
    return sales.groupBy("customer_id").agg(total("total_price").alias("spend"))


def pareto_share(
    sales: DataFrame, customers: DataFrame, top_percent: int = 20
) -> DataFrame:
    """Compute the top purchasers' revenue share, overall (scope 'all') and by stored segment (scope 'segment').

    Purchasers are ranked by spend in cents, then by lowest id. Those missing from ``customers`` get a null segment.
    """
    spend = _spend_by_customer(sales).join(
        customers.select("customer_id", "segment"), "customer_id", "left"
    )
    spend = materialize(spend.withColumn("behind", -round_to_cents("spend")))
    num_purchasers = spend.count()
    top_predicate = "false"
    if top_count := num_purchasers * top_percent // 100:
        cutoff_key, cutoff_id = get_row_at_position(
            spend, num_purchasers, top_count, "behind", "customer_id"
        )
        top_predicate = f"behind < {cutoff_key!r}D OR (behind = {cutoff_key!r}D AND customer_id <= {cutoff_id}L)"
    total_revenue = spend.agg(total("spend")).scalar()
    return (
        spend.groupBy("segment")
        .agg(
            count("*").alias("purchasers"),
            exact_total("spend").alias("revenue"),
            expr(f"count_if({top_predicate}) AS top_customers"),
            exact_total(f"IF({top_predicate}, spend, 0)").alias("top_revenue"),
        )
        .transform(_with_overall_row)
        .withColumn(
            "top_share_percentage", try_divide(col("top_revenue") * 100, total_revenue)
        )
    )


def _with_overall_row(segments: DataFrame) -> DataFrame:
    """Add a grand total row, using a union instead of a rollup so that it is present even with no purchasers."""
    measures = [column for column in segments.columns if column != "segment"]
    sum_exprs = (f"coalesce(sum({measure}), 0) AS {measure}" for measure in measures)
    overall = segments.selectExpr(
        "'all' AS scope", "STRING(NULL) AS segment", *sum_exprs
    )
    combined = overall.unionByName(segments.withColumn("scope", lit("segment")))
    return combined.withColumns(
        {name: col(name).cast("double") for name in ("revenue", "top_revenue")}
    )


def concentration_curve(sales: DataFrame) -> DataFrame:
    """Compute the count, revenue, minimum spend and revenue share of the top N% of purchasers, for N from 1 to 100.

    Purchasers are pre-aggregated into the first percentile bucket that includes them, so the window covers only 100 rows.
    """
    ranked, num_purchasers = add_row_numbers(
        _spend_by_customer(sales), desc("spend"), "customer_id"
    )
    buckets = ranked.groupBy(
        expr(
            f"INT((100 * position - 1) DIV {max(num_purchasers, 1)} + 1) AS top_percent"
        )
    ).agg(exact_total("spend").alias("added"), F.min("spend").alias("lowest"))
    cumulative_window = Window.orderBy("top_percent")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_revenue = coalesce(
        F.sum("added").over(cumulative_window).cast("double"), lit(0.0)
    )
    percentiles = sales.sparkSession.range(1, 101, numPartitions=1).selectExpr(
        "INT(id) AS top_percent"
    )
    return percentiles.join(buckets, "top_percent", "left").select(
        "top_percent",
        expr(f"top_percent * {num_purchasers}L DIV 100 AS customers"),
        cumulative_revenue.alias("revenue"),
        F.min("lowest").over(cumulative_window).alias("lowest_spend"),
        try_divide(
            cumulative_revenue, F.sum("added").over(full_window).cast("double")
        ).alias("revenue_share"),
    )
