"""Tests comparing sketches and samples with exact results, and predictions with held-out sales."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest

from tests import brute_force, samples
from tests.support import assert_rows, run_sql, write_tables
from tillwise.errors import ModelError
from tillwise.operators import dashboard as datasets
from tillwise.operators import sketches
from tillwise.plans import dashboard, estimates
from tillwise.sources.store import read_table

ALL_DATASETS = pytest.mark.parametrize("data", ["medium", "awkward", "empty"])

OUTCOMES_SQL = """
    SELECT customer_id, min(age) FILTER (age >= 0) + 1 AS recency, count(*) FILTER (age >= 0) AS frequency,
           sum(total_price) FILTER (age >= 0) AS monetary, min(age) >= 0 AS lapsed,
           coalesce(sum(total_price) FILTER (age < 0), 0) AS actual_spend
    FROM (SELECT *, max(sale_date) OVER () - {days_back} - sale_date AS age FROM fact_sales)
    WHERE age >= -90 GROUP BY customer_id HAVING frequency > 0"""


@ALL_DATASETS
def test_approx_active_customers_within_tolerance(spark, request, data):
    input_dir = request.getfixturevalue(data)
    exact_sql = """
        SELECT category, period, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest([strftime(sale_date, '%Y-%m'), strftime(sale_date, '%Y'), 'all']) AS period
              FROM fact_sales JOIN dim_products USING (product_id))
        GROUP BY category, period"""
    approx_rows = sorted(estimates.approx_active_customers(spark, input_dir).collect())
    for row, (*exact_fields, num_buyers) in zip(
        approx_rows, sorted(run_sql(input_dir, exact_sql).fetchall()), strict=True
    ):
        assert list(row[:3]) == exact_fields
        assert row.active_customers >= 1 and abs(
            row.active_customers - num_buyers
        ) <= max(2, 0.05 * num_buyers)


def assert_best_sellers(result_df, exact_counts):
    rows_by_key = {
        (row.sales_month, row.product_id): row for row in result_df.collect()
    }
    for month, product_id, orders, month_orders in exact_counts:
        row = rows_by_key.pop((month, product_id), None)
        if row is None:
            assert orders < 0.01 * month_orders
        else:
            assert orders >= 0.005 * month_orders and row.month_orders == month_orders
            assert abs(row.estimated_orders - orders) <= 0.002 * month_orders
    assert not rows_by_key


@ALL_DATASETS
def test_finds_all_best_sellers(spark, request, data):
    input_dir = request.getfixturevalue(data)
    exact_sql = """
        SELECT strftime(sale_date, '%Y-%m') AS m, product_id, count(*), sum(count(*)) OVER (PARTITION BY m)
        FROM fact_sales GROUP BY m, product_id"""
    assert_best_sellers(
        estimates.approx_best_sellers(spark, input_dir),
        run_sql(input_dir, exact_sql).fetchall(),
    )


def test_finds_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 210 = 1 THEN -2 WHEN id % 7 = 3 THEN -3 ELSE id END"
    sales_df = spark.range(0, 400_000, 1, 16).selectExpr(
        f"{product_expr} AS product_id", "DATE '2025-05-05' AS sale_date"
    )
    heavy_hitters_df = sales_df.where("product_id < 0").groupBy("product_id").count()
    exact_counts = [("2025-05", *row, 400_000) for row in heavy_hitters_df.collect()]
    assert_best_sellers(sketches.best_sellers(sales_df), exact_counts)


@ALL_DATASETS
def test_approx_quantiles_within_rank_error(spark, request, data):
    input_dir = request.getfixturevalue(data)
    rfm_pdf = brute_force.load_rfm_features(input_dir)
    quantiles = estimates.approx_rfm_quantiles(spark, input_dir).collect()
    assert len(quantiles) == (27 if len(rfm_pdf) else 0)
    for feature, percentile, estimate, num_purchasers in quantiles:
        target_rank = percentile * num_purchasers / 100
        tolerance = 0.005 * num_purchasers + 1
        assert (
            num_purchasers == len(rfm_pdf)
            and np.isclose(rfm_pdf[feature], estimate).any()
        )
        assert (rfm_pdf[feature] < estimate - 1e-9).sum() <= target_rank + tolerance
        assert (rfm_pdf[feature] <= estimate + 1e-9).sum() >= target_rank - tolerance


def test_scatter_sample_is_stratified_and_deterministic(spark, medium):
    sample_df = dashboard.sample_scatter_points(spark, medium)
    customers_df = read_table(spark, medium, "dim_customers")
    sample_pdf = sample_df.fillna({"segment": "none"}).toPandas()
    scored_pdf = (
        customers_df.dropna(subset=["pca_1", "pca_2"])
        .fillna({"segment": "none"})
        .toPandas()
    )
    assert sample_pdf.customer_id.is_unique and len(
        sample_pdf.merge(scored_pdf)
    ) == len(sample_pdf)
    for segment, population in scored_pdf.groupby("segment"):
        sampled = sample_pdf[sample_pdf.segment == segment]
        assert len(sampled) == min(250, len(population)) and np.allclose(
            sampled.weight, len(population) / len(sampled)
        )
        for axis in ("pca_1", "pca_2"):
            assert (
                abs(sampled[axis].mean() - population[axis].mean())
                <= 0.35 * population[axis].std(ddof=0) + 1e-9
            )
    assert_rows(
        datasets.scatter_sample(customers_df.repartition(5)), sample_df.collect()
    )


def test_small_segments_are_not_downsampled(spark, awkward):
    expected_sql = "SELECT customer_id, segment, 1.0::DOUBLE FROM dim_customers WHERE pca_1 IS NOT NULL AND pca_2 IS NOT NULL"
    sample_df = dashboard.sample_scatter_points(spark, awkward).select(
        "customer_id", "segment", "weight"
    )
    assert_rows(sample_df, run_sql(awkward, expected_sql).fetchall())


def test_lapse_prediction_beats_base_rate(spark, medium):
    predictions_pdf = estimates.lapse_prediction(spark, medium).toPandas()
    training_pdf = run_sql(medium, OUTCOMES_SQL.format(days_back=180)).df()
    brier_score = (
        (predictions_pdf.lapse_probability - predictions_pdf.lapsed) ** 2
    ).mean()
    assert (
        brier_score
        <= 0.8 * ((training_pdf.lapsed.mean() - predictions_pdf.lapsed) ** 2).mean()
    )


def test_spend_prediction_beats_mean_baseline(spark, medium):
    predictions_pdf = estimates.future_spend_prediction(spark, medium).toPandas()
    training_pdf = run_sql(medium, OUTCOMES_SQL.format(days_back=180)).df()
    l2_error = np.linalg.norm(
        predictions_pdf.predicted_spend - predictions_pdf.actual_spend
    )
    assert l2_error <= 0.85 * np.linalg.norm(
        training_pdf.actual_spend.mean() - predictions_pdf.actual_spend
    )


@pytest.mark.parametrize("data", ["medium", "awkward"])
def test_prediction_features_and_labels_match_reference_sql(spark, request, data):
    input_dir = request.getfixturevalue(data)
    expected = run_sql(input_dir, OUTCOMES_SQL.format(days_back=90))
    lapse_rows = estimates.lapse_prediction(spark, input_dir).collect()
    spend_rows = estimates.future_spend_prediction(spark, input_dir).collect()
    assert_rows(
        [row[:-1] for row in lapse_rows],
        expected.select("* EXCLUDE (actual_spend)").fetchall(),
    )
    assert_rows(
        [row[:-1] for row in spend_rows],
        expected.select("customer_id, monetary, actual_spend").fetchall(),
    )
    assert all(0 <= row.lapse_probability <= 1 for row in lapse_rows)
    assert all(0 <= row.predicted_spend < np.inf for row in spend_rows)


@pytest.mark.parametrize(
    "job", [estimates.lapse_prediction, estimates.future_spend_prediction]
)
def test_held_out_sales_do_not_leak_into_predictions(spark, awkward, tmp_path, job):
    sales = samples.make_edge_case_tables()["fact_sales"]
    max_date = max(sale[-1] for sale in sales)
    modified_sales = [
        sale for sale in sales if sale[-1] <= max_date - timedelta(90)
    ] + [(1, 7, 1, 1, 1e6, max_date)]
    baseline_rows, modified_rows = (
        job(spark, input_dir).collect()
        for input_dir in (awkward, write_tables(tmp_path, fact_sales=modified_sales))
    )
    assert_rows(
        [(row[0], row[-1]) for row in baseline_rows],
        [(row[0], row[-1]) for row in modified_rows],
    )


@pytest.mark.parametrize(
    ("returns", "probability", "spend"), [(False, 1.0, 0.0), (True, 0.0, 8.0)]
)
def test_single_training_customer_gives_constant_prediction(
    spark, tmp_path, returns, probability, spend
):
    sale_dates = [date(2025, 1, 1), date(2025, 12, 31), *[date(2025, 8, 1)] * returns]
    input_dir = write_tables(
        tmp_path,
        fact_sales=[(n, 1, 1, 1, 8.0, day) for n, day in enumerate(sale_dates)],
    )
    assert (
        estimates.lapse_prediction(spark, input_dir).first().lapse_probability
        == probability
    )
    assert (
        estimates.future_spend_prediction(spark, input_dir).first().predicted_spend
        == spend
    )


@pytest.mark.parametrize(
    "job", [estimates.lapse_prediction, estimates.future_spend_prediction]
)
def test_extreme_purchases_and_refunds_give_finite_predictions(spark, tmp_path, job):
    sales = samples.make_sales_from_profiles(
        [(1, 1, 5), (200, 1, -1e12), (300, 2, 1e12), (100, 1, 0)]
    )
    assert np.isfinite(
        [
            row[-1]
            for row in job(spark, write_tables(tmp_path, fact_sales=sales)).collect()
        ]
    ).all()


@pytest.mark.parametrize(
    "job", [estimates.lapse_prediction, estimates.future_spend_prediction]
)
def test_prediction_raises_on_empty_training_set(spark, tmp_path, empty, job):
    for input_dir in (
        empty,
        write_tables(
            tmp_path,
            fact_sales=samples.make_sales_from_profiles([(1, 1, 5), (180, 1, 5)]),
        ),
    ):
        with pytest.raises(ModelError, match="no customers to learn from"):
            job(spark, input_dir)
