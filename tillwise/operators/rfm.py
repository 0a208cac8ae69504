"""Recency, frequency and monetary value (RFM) features: computation, standardization and PCA.

For each purchaser, *recency* is the number of days from their last sale to the day after the latest sale overall,
*frequency* is their sale count, and *monetary* is their spend net of returns. None depends on the current date.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    expr,
    lit,
    max_by,
)

from tillwise.functions.dates import recency
from tillwise.functions.money import round_to_cents, total
from tillwise.functions.numbers import dot
from tillwise.operators.ranking import compute_cumulative_counts
from tillwise.operators.relational import attach
from tillwise.sources.schemas import CHART_COLUMNS
from tillwise.sources.scratch import materialize

FEATURES = ("recency", "frequency", "monetary")
SCALED = tuple(f"z_{feature}" for feature in FEATURES)

Vector = tuple[float, ...]


def customer_totals(sales: DataFrame, *by: Column | str) -> DataFrame:
    """Aggregate batch or streaming sales into ``last_sale``, ``frequency`` and ``monetary`` per customer and ``by``.

    Unlike recency, these aggregates are mergeable, so incremental jobs store them as state.
    """
    return sales.groupBy("customer_id", *by).agg(
        F.max("sale_date").alias("last_sale"),
        count("*").alias("frequency"),
        total("total_price").alias("monetary"),
    )


def merge_totals_exprs() -> list[Column]:
    """Return aggregate expressions that merge multiple :func:`customer_totals` rows into one."""
    return [
        F.max("last_sale").alias("last_sale"),
        F.sum("frequency").alias("frequency"),
        total("monetary").alias("monetary"),
    ]


def latest_totals(running: DataFrame) -> DataFrame:
    """Return each customer's latest running totals. ``frequency`` only increases, so it identifies the latest row."""
    return running.groupBy("customer_id").agg(
        F.max("last_sale").alias("last_sale"),
        F.max("frequency").alias("frequency"),
        max_by("monetary", "frequency").alias("monetary"),
    )


def last_sale_day(df: DataFrame, date_col: str = "sale_date") -> Column:
    """Return the latest date as a scalar subquery that reads one column and shuffles one row per task."""
    return df.agg(F.max(date_col)).scalar()


def with_recency(totals_df: DataFrame, as_of: Column) -> DataFrame:
    """Replace ``last_sale`` with ``recency`` as of the given date."""
    return totals_df.withColumn(
        "last_sale", recency("last_sale", as_of)
    ).withColumnRenamed("last_sale", "recency")


def compute_rfm(sales: DataFrame) -> DataFrame:
    """Compute the RFM features, returning one row per purchaser."""
    return with_recency(customer_totals(sales), last_sale_day(sales))


def compute_rfm_from_totals(totals_df: DataFrame) -> DataFrame:
    """Compute the RFM features from materialized :func:`customer_totals`, collecting the latest sale date once."""
    return with_recency(
        totals_df, lit(totals_df.agg(F.max("last_sale")).first()[0]).cast("date")
    )


def materialize_rfm(sales: DataFrame) -> DataFrame:
    """Like :func:`compute_rfm`, but materialize the totals so that multi-pass jobs read the sales only once."""
    return compute_rfm_from_totals(materialize(customer_totals(sales)))


def materialize_category_rfm(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Like :func:`materialize_rfm`, but per customer and category, with spend rounded to cents."""
    totals_df = customer_totals(sales.join(products, "product_id", "left"), "category")
    # Keep sales with no matching product until recency is computed, since they may contain the latest sale date.
    return compute_rfm_from_totals(
        materialize(totals_df.withColumn("monetary", round_to_cents("monetary")))
    ).filter("category IS NOT NULL")


@dataclass(frozen=True)
class Scaling:
    """Parameters for standardizing features to z-scores: ``(value - center) / spread``."""

    center: Vector
    spread: Vector

    def apply(self, rfm_df: DataFrame) -> DataFrame:
        feature_params = zip(SCALED, FEATURES, self.center, self.spread, strict=True)
        return rfm_df.withColumns(
            {
                z_col: (col(feature) - center) / spread
                for z_col, feature, center, spread in feature_params
            }
        )


@dataclass(frozen=True)
class Projection:
    """A 2D projection of the standardized features, used to plot customers."""

    axes: tuple[Vector, Vector]

    def apply(self, scaled_df: DataFrame) -> DataFrame:
        named_axes = zip(CHART_COLUMNS, self.axes, strict=True)
        return scaled_df.withColumns(
            {name: dot(SCALED, axis) for name, axis in named_axes}
        )


@dataclass(frozen=True)
class FeatureSpace:
    """Scaling parameters, PCA projection and explained variance ratio, fitted in one pass over the purchasers."""

    purchasers: int
    scaling: Scaling
    projection: Projection
    variance_kept: float | None
    total_ss: float

    @classmethod
    def fit(cls, rfm_df: DataFrame) -> FeatureSpace:
        """Fit the scaling and PCA. Spark aggregates the moments; the driver only decomposes a 3 x 3 matrix."""
        non_constant_flags = (
            coalesce(F.max(name) > F.min(name), lit(False)) for name in FEATURES
        )
        covariances = (
            coalesce(covar_pop(x, y), lit(0.0)) for x in FEATURES for y in FEATURES
        )
        moments = rfm_df.agg(
            count("*").alias("purchasers"),
            *_scaling_moments(),
            array(*non_constant_flags).alias("varies"),
            array(*covariances).alias("covariance"),
        ).first()
        scale_factors = np.array(moments.varies) / np.array(moments.spread)
        correlation = np.reshape(moments.covariance, (len(FEATURES), -1)) * np.outer(
            scale_factors, scale_factors
        )
        variances, axes = _principal_axes(correlation)
        return cls(
            purchasers=moments.purchasers,
            scaling=Scaling(tuple(moments.center), tuple(moments.spread)),
            projection=Projection((axes[0], axes[1])),
            variance_kept=(
                float(variances[:2].sum() / variances.sum())
                if any(moments.varies)
                else None
            ),
            total_ss=float(moments.purchasers * sum(moments.varies)),
        )


def _principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, list[Vector]]:
    """Return the explained variances and their principal axes, in descending order of variance.

    An eigenvector's sign is arbitrary. Making its largest loading positive keeps the chart from flipping between runs.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    axes = [
        axis * np.sign(axis[np.abs(axis).argmax()]) for axis in eigenvectors.T[::-1]
    ]
    return eigenvalues[::-1].clip(min=0), [tuple(axis.tolist()) for axis in axes]


def _scaling_moments() -> list[Column]:
    """Return aggregate expressions for the feature means and population standard deviations.

    A constant feature uses its value as the center and 1 as the spread, so it scales to 0.
    """
    center_exprs = (
        f"IF(max({name}) > min({name}), avg({name}), coalesce(min({name}), 0))"
        for name in FEATURES
    )
    spread_exprs = (
        f"IF(max({name}) > min({name}), stddev_pop({name}), 1)" for name in FEATURES
    )
    return [
        expr(f"array({', '.join(center_exprs)}) AS center"),
        expr(f"array({', '.join(spread_exprs)}) AS spread"),
    ]


def standardize_by_group(rfm_df: DataFrame, group_col: str) -> DataFrame:
    """Add z-scores computed within each group. The group statistics are materialized so Spark knows their size."""
    group_stats_df = materialize(rfm_df.groupBy(group_col).agg(*_scaling_moments()))
    z_score_exprs = {
        z_col: expr(f"({FEATURES[i]} - center[{i}]) / spread[{i}]")
        for i, z_col in enumerate(SCALED)
    }
    return (
        attach(rfm_df, group_stats_df, group_col)
        .withColumns(z_score_exprs)
        .drop("center", "spread")
    )


def quintile_scores(rfm_df: DataFrame) -> DataFrame:
    """Score each purchaser from 1 to 5 per feature, based on the exact fraction of purchasers who rank strictly worse.

    A purchaser outranks at least k others if and only if their value is better than the k-th worst. Twelve order
    statistics therefore determine every score without sorting the purchasers. ``rfm_df`` is read twice.
    """
    metrics_df = rfm_df.select(
        "customer_id",
        expr("DOUBLE(-recency) AS r_score"),
        expr("DOUBLE(frequency) AS f_score"),
        round_to_cents("monetary").alias("m_score"),
    )
    score_cols = sorted(metrics_df.columns[1:])
    cumulative_df, value_count = compute_cumulative_counts(
        metrics_df.unpivot([], score_cols, "score", "merit"), "score", "merit"
    )
    purchaser_count = value_count // len(score_cols)
    # The three features share one global ordering, so each feature's ranks are offset by the preceding features' rows.
    quintile_ranks = [(quintile * purchaser_count + 4) // 5 for quintile in range(1, 5)]
    cutoff_ranks = [
        feature_index * purchaser_count + rank
        for feature_index in range(len(score_cols))
        for rank in quintile_ranks
    ]
    matched_ranks = F.filter(
        lit(cutoff_ranks), lambda rank: (rank > col("below")) & (rank <= col("through"))
    )
    cutoffs = cumulative_df.select("score", "merit", explode(matched_ranks)).collect()

    def compute_score(score_col: str) -> Column:
        return sum(
            (
                (col(score_col) > cutoff.merit).cast("int")
                for cutoff in cutoffs
                if cutoff.score == score_col
            ),
            lit(1),
        )

    scored_df = metrics_df.withColumns(
        {score_col: compute_score(score_col) for score_col in score_cols}
    )
    return scored_df.withColumn(
        "rfm_code", expr("STRING(100 * r_score + 10 * f_score + m_score)")
    )
