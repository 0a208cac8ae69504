"""Churn and spend prediction, backtested on the most recent period.

With T as the latest sale date, a model is trained on customer features as of T minus two horizons and labels from the
following horizon. It then scores customer features as of T minus one horizon. The final horizon is held out, so the
actual outcome returned with each prediction can be used for evaluation without data leakage.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, greatest, lit, struct

from tillwise.errors import ModelError
from tillwise.functions.money import total
from tillwise.functions.numbers import dot
from tillwise.operators.rfm import FEATURES
from tillwise.sources.scratch import materialize

HORIZON_DAYS = 90

# Log transforms reduce skew. The interaction term lets inactivity carry more weight for frequent buyers.
LAPSE_TERMS = (
    "ln(recency)",
    "sqrt(recency)",
    "ln(frequency)",
    "ln(recency) * ln(frequency)",
    "sign(monetary) * log1p(abs(monetary))",
)
SPEND_TERMS = (
    "monetary",
    "frequency",
    "recent_spend",
    "recent_orders",
    "fading_spend",
    "fading_orders",
)


def _customer_features_at(cutoff: date, horizon: int) -> Column:
    """Build an aggregate expression for a customer's features as of the cutoff and labels over the next horizon."""
    age = f"datediff(DATE '{cutoff}', sale_date)"
    is_past = f"{age} >= 0"
    is_recent = f"{age} BETWEEN 0 AND {horizon - 1}"
    in_horizon = f"{age} BETWEEN {-horizon} AND -1"
    decay_weight = f"IF({is_past}, exp(-3 * {age} / {horizon}), 0)"
    return struct(
        expr(f"BIGINT(min(IF({is_past}, {age}, NULL)) + 1) AS recency"),
        expr(f"count_if({is_past}) AS frequency"),
        total(f"IF({is_past}, total_price, 0)").alias("monetary"),
        expr(f"sum(IF({is_recent}, total_price, 0)) AS recent_spend"),
        expr(f"count_if({is_recent}) AS recent_orders"),
        expr(f"sum({decay_weight} * total_price) AS fading_spend"),
        expr(f"sum({decay_weight}) AS fading_orders"),
        expr(f"count_if({in_horizon}) = 0 AS lapsed"),
        total(f"IF({in_horizon}, total_price, 0)").alias("actual_spend"),
    )


def build_train_test_sets(
    sales: DataFrame, horizon: int = HORIZON_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Build customer features and labels at the training and test cutoffs in a single aggregation over sales."""
    first_day, last_day = sales.agg(F.min("sale_date"), F.max("sale_date")).first()
    if first_day is None or (last_day - first_day).days < 2 * horizon:
        raise ModelError(
            f"there are no customers to learn from: nobody bought {2 * horizon} days before the last sale"
        )
    cutoffs = {
        "training": last_day - timedelta(2 * horizon),
        "test": last_day - timedelta(horizon),
    }
    agg_exprs = [
        _customer_features_at(cutoff, horizon).alias(name)
        for name, cutoff in cutoffs.items()
    ]
    snapshots = materialize(sales.groupBy("customer_id").agg(*agg_exprs))
    training, test = (
        snapshots.select("customer_id", f"{name}.*").filter("frequency > 0")
        for name in cutoffs
    )
    return training, test


def _build_labeled_features(
    customers: DataFrame, terms: Sequence[str], label_col: str
) -> DataFrame:
    features = array_to_vector(
        expr(f"array({', '.join(f'DOUBLE({term})' for term in terms)})")
    )
    return customers.select(
        features.alias("features"), col(label_col).cast("double").alias("label")
    )


def predict_churn(sales: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Return each customer's probability of no purchase in the horizon (logistic regression) and actual outcome."""
    training, test = build_train_test_sets(sales, horizon)
    estimator = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4)
    model = estimator.fit(_build_labeled_features(training, LAPSE_TERMS, "lapsed"))
    log_odds = (
        dot(
            [f"({term})" for term in LAPSE_TERMS], model.coefficients.toArray().tolist()
        )
        + model.intercept
    )
    return test.select(
        "customer_id",
        *FEATURES,
        "lapsed",
        (1 / (1 + exp(-log_odds))).alias("lapse_probability"),
    )


def predict_spend(sales: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Return each customer's predicted spend over the horizon (ridge regression, clipped at zero) and actual spend."""
    training, test = build_train_test_sets(sales, horizon)
    model = LinearRegression(solver="normal", regParam=1.0).fit(
        _build_labeled_features(training, SPEND_TERMS, "actual_spend")
    )
    prediction = greatest(
        dot(SPEND_TERMS, model.coefficients.toArray().tolist()) + model.intercept,
        lit(0.0),
    )
    past_spend = col("monetary").alias("past_spend")
    return test.select(
        "customer_id", past_spend, "actual_spend", prediction.alias("predicted_spend")
    )
