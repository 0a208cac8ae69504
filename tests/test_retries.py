"""Tests that results are unaffected when tasks fail midway and are retried, as happens on executor loss."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tests.support import assert_matches_sql, assert_rows
from tillwise.operators import concentration, personas, rfm
from tillwise.plans.reports_sql import CONCENTRATION_CURVE
from tillwise.sources.store import Store, read_table


@pytest.fixture
def flaky_sales(spark, medium) -> DataFrame:
    """Return a sales DataFrame whose tasks fail on their first attempt, after emitting their rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost by the test")

    sales_df = read_table(spark, medium, "fact_sales")
    return sales_df.repartition(3, "sale_id").mapInArrow(fail_once, sales_df.schema)


def test_task_retries_do_not_duplicate_written_rows(
    spark, medium, flaky_sales, tmp_path
):
    with Store(spark, str(tmp_path)).change() as txn:
        txn.replace("fact_sales", flaky_sales)
    assert_matches_sql(
        read_table(spark, str(tmp_path), "fact_sales"),
        medium,
        "SELECT * FROM fact_sales",
    )


def test_task_retries_do_not_change_ranks(medium, flaky_sales):
    assert_matches_sql(
        concentration.concentration_curve(flaky_sales), medium, CONCENTRATION_CURVE
    )


def test_task_retries_do_not_change_fitted_model(spark, medium, flaky_sales):
    def fit_centroids(sales_df: DataFrame) -> list[tuple]:
        model = personas.fit_personas(rfm.materialize_rfm(sales_df)).model
        return [(cluster.persona, *cluster.centroid) for cluster in model.clusters]

    assert_rows(
        fit_centroids(flaky_sales),
        fit_centroids(read_table(spark, medium, "fact_sales")),
    )
