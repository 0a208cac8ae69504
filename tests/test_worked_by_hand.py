"""Test reports against hand-computed results on small tables. All customers and sales are fictional."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from math import inf, nan, sqrt

import pytest

from tests.support import assert_rows, write_tables
from tillwise.operators.personas import AT_RISK, LOYAL, NEW, VIP
from tillwise.plans import cleaning, customers, dashboard, quality, reports, scoring

RECEIVED_AT = datetime(2025, 5, 1)

# Customers 1 and 2 tie on spend rounded to cents. Customer 3 purchased before signup, 4 has only a return and 5 has no
# sales. Customer 9 and product 8 are missing from the dimension tables. There are no sales in March.
SHOP_TABLES = {
    "dim_customers": [
        (1, "Ann", " Ann@example.com", VIP, date(2025, 1, 5), -0.1, 0.0),
        (2, "Bo", "ann@EXAMPLE.com ", "", date(2025, 1, 5), 0.25, 0.24),
        (3, "Cy", "cy@example.com", None, date(2025, 2, 28), None, 1.0),
        (4, "Di", "\tann@example.com", VIP, date(2025, 1, 31), -0.2, 0.2),
        (5, "Ed", "ann@example.com", "vip champions", date(2025, 2, 1), inf, 0.0),
    ],
    "dim_products": [
        (1, "Soap", "Bath", 10.0),
        (2, "Towel", "Bath ", 20.0),
        (3, "Tent", "Camping", 80.0),
    ],
    "fact_sales": [
        (11, 1, 1, 1, 10.0, date(2025, 1, 10)),
        (12, 1, 1, 1, 10.0, date(2025, 1, 10)),
        (13, 1, 1, 3, 30.0, date(2025, 2, 9)),
        (14, 2, 1, 2, 20.004, date(2025, 1, 20)),
        (15, 2, 1, 2, 30.0, date(2025, 4, 1)),
        (16, 3, 2, 1, 20.0, date(2025, 1, 31)),
        (17, 4, 2, -1, -20.0, date(2025, 2, 1)),
        (18, 9, 8, 1, 24.996, date(2025, 4, 10)),
    ],
    "model_features": [
        ("recency", 0, 23, 0, 0),
        ("frequency", 1, 1000, 0, 0),
        ("monetary", 20, 10, 0, 0),
    ],
    "model_centroids": [
        (1, VIP, 1.5, 0.0, 3.0),
        (2, LOYAL, 3.0, 0.0, 0.0),
        (3, NEW, 0, 0, 0),
        (4, AT_RISK, 3, 0, -4),
    ],
    "raw_customers": [
        (None, "Late", "x@example.com", None, "", 9),
        (None, None, "X@example.com", None, None, 4),
        (None, None, "X@example.com", None, None, 4),
        (6, "Flo", "x@example.com", "", "2025-01-01", 5),
    ],
    "raw_products": [
        (1, "Old", "Bath", 1.0, 1),
        (1, "Bath Soap ", "Bath", nan, 7),
        (2, None, "Bath", None, 2),
        (3, "Tent", "", 1.0, 3),
        (4, None, None, 1.0, 4),
        (None, "Mat", None, 1.0, 5),
    ],
    "raw_sales": [
        (None, None, 30, 1.0, None, "2025-01-01", RECEIVED_AT, 8),
        (None, 2, 1, nan, None, "unknown", RECEIVED_AT, 3),
        (None, 2, 1, nan, None, "unknown", RECEIVED_AT, 3),
        (7, 1, 1, None, None, None, RECEIVED_AT, 5),
    ],
}

EXPECTED = {
    cleaning.assign_sale_keys: [(3, 19, 2, 1), (8, 20, None, 30)],
    cleaning.assign_dimension_keys: [
        ("raw_customers", 4, 10, None),
        ("raw_customers", 9, 11, "Late"),
        ("raw_products", 5, 31, "Mat"),
    ],
    cleaning.qualify_product_names: [
        (1, "Bath Bath Soap "),
        (2, "Bath"),
        (3, " Tent"),
        (4, None),
    ],
    quality.duplicate_keys: [
        ("raw_customers", "email", "x@example.com", 2, 2),
        ("raw_customers", "email", "X@example.com", 2, 1),
        ("raw_products", "product_id", "1", 2, 2),
    ],
    quality.persona_coverage: [(VIP, 2, True), ("", 1, False), (None, 1, False)],
    quality.unlabeled_purchasers: [(4, 2)],
    dashboard.kpi_summary: [
        (125.0, 8, 10, 5, 15.625, date(2025, 1, 10), date(2025, 4, 10))
    ],
    dashboard.monthly_trend: [
        ("2025-01", 60.004, 5),
        ("2025-02", 10.0, 2),
        ("2025-04", 54.996, 3),
    ],
    dashboard.category_revenue: [("Bath", 100.004), ("Bath ", 0.0)],
    dashboard.scatter_density_grid: [
        (VIP, -1, 0, 2, -0.15, 0.1),
        ("", 1, 0, 1, 0.25, 0.24),
    ],
    reports.join_cohorts: [
        ("2025-01", VIP, 2),
        ("2025-01", "", 1),
        ("2025-02", None, 1),
        ("2025-02", "vip champions", 1),
    ],
    reports.pareto_share: [
        ("all", None, 5, 125.0, 1, 50.0, 40.0),
        ("segment", VIP, 2, 30.0, 1, 50.0, 40.0),
        ("segment", "", 1, 50.004, 0, 0.0, 0.0),
        ("segment", None, 2, 44.996, 0, 0.0, 0.0),
    ],
    reports.product_repeat_buyers: [
        (1, 2, 2, 1.0, 50.5),
        (2, 1, 0, 0.0, None),
        (8, 1, 0, 0.0, None),
    ],
    reports.reprice_stored_sales: [
        (15, 1, 30.0, 20.0, -10.0),
        (18, 8, 24.996, None, None),
    ],
    reports.top_products_per_segment: [
        (VIP, 1, 1, "Soap", 3, 50.0, 1.05),
        (VIP, 2, 2, "Towel", 1, -20.0, 0.875),
        ("", 1, 1, "Soap", 2, 50.0, 1.4),
        (None, 1, 2, "Towel", 1, 20.0, 3.5),
    ],
    customers.segment_summary: [
        (VIP, 2, 65.0, 2.0, 15.0),
        ("", 1, 10.0, 2.0, 50.004),
        (None, 1, 70.0, 1.0, 20.0),
    ],
    customers.rfm_quintile_scores: [
        (1, 3, 5, 4, "354"),
        (2, 4, 4, 4, "444"),
        (3, 1, 1, 2, "112"),
        (4, 2, 1, 1, "211"),
        (9, 5, 1, 3, "513"),
    ],
    customers.cohort_retention: [
        ("2025-01", 0, 3, 2, 2 / 3, 40.004),
        ("2025-01", 1, 3, 2, 2 / 3, 10.0),
        ("2025-01", 3, 3, 1, 1 / 3, 30.0),
        ("2025-02", 0, 2, 1, 0.5, 20.0),
    ],
    customers.customer_lifecycle_by_month: [
        ("2025-01", 3, 3, 0, 0, 0),
        ("2025-02", 2, 1, 1, 0, 2),
        ("2025-03", 0, 0, 0, 0, 2),
        ("2025-04", 2, 1, 0, 1, 0),
    ],
    customers.duplicate_accounts: [
        (account_id, "ann@example.com", 1, 3, 5, 100.004) for account_id in (1, 2, 5)
    ],
    # Recencies are 61, 10, 70, 69 and 1. A recency of 69 and a spend of 50 have z-scores of exactly 3.
    scoring.rfm_feature_drift: [
        ("recency", 42.2, sqrt(915.76), 42.2 / 23, sqrt(915.76) / 23, 1),
        ("frequency", 1.6, 0.8, 0.0006, 0.0008, 0),
        ("monetary", 25.0, sqrt(660.0400064), 0.5, sqrt(660.0400064) / 10, 2),
    ],
    scoring.segment_migration: [
        (VIP, VIP, 1, 50.0, 0.5),
        (VIP, AT_RISK, 1, -20.0, 0.5),
        ("", VIP, 1, 50.004, 1.0),
        (None, LOYAL, 1, 20.0, 1.0),
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("shop"), **SHOP_TABLES)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, shop, query):
    assert_rows(query(spark, shop), EXPECTED[query])


def test_null_audit_counts_nulls_and_nans_but_not_empty_strings(spark, shop):
    audit = {row[:2]: row[2:] for row in quality.null_audit(spark, shop).collect()}
    assert len(audit) == 19
    assert audit["raw_customers", "joined_date"] == (4, 2, 0, False)
    assert audit["raw_customers", "email"] == (4, 0, 0, True)
    assert audit["raw_products", "price"] == (6, 1, 1, False)
    assert audit["raw_sales", "units_sold"] == (4, 1, 2, False)


def test_concentration_curve_steps_per_purchaser_and_exceeds_total_before_returns(
    spark, shop
):
    steps = [
        (0.0, None),
        (50.004, 50.004),
        (100.004, 50.0),
        (125.0, 24.996),
        (145.0, 20.0),
        (125.0, -20.0),
    ]
    expected = [
        (percent, percent // 20, *steps[percent // 20]) for percent in range(1, 101)
    ]
    assert_rows(
        reports.revenue_concentration_curve(spark, shop),
        [(*row, row[2] / 125) for row in expected],
    )


def test_rolling_window_includes_sale_for_exactly_thirty_days(spark, shop):
    metrics_by_date = {
        row.as_of: row[1:]
        for row in customers.rolling_active_customers(spark, shop).collect()
    }
    assert sorted(metrics_by_date) == [
        date(2025, 1, 10) + timedelta(offset) for offset in range(91)
    ]
    actual = [
        metrics_by_date[date(2025, *month_day)]
        for month_day in ((1, 10), (2, 8), (2, 9), (3, 10), (3, 11), (4, 10))
    ]
    expected = [
        (1, 2, 20.0),
        (4, 5, 40.004),
        (4, 4, 50.004),
        (1, 1, 30.0),
        (0, 0, 0.0),
        (2, 2, 54.996),
    ]
    assert_rows(actual, expected, ordered=True)


def test_cube_distinguishes_totals_from_null_values(spark, shop):
    cube_df = dashboard.persona_slicer_cube(spark, shop)
    assert [
        row[-1] for row in cube_df.groupBy(cube_df.columns[:3]).sum("orders").collect()
    ] == [8] * 8
    assert_rows(
        cube_df.filter("all_months AND segment IS NULL AND category IS NULL").drop(
            *cube_df.columns[2:6]
        ),
        [
            (True, True, 125.0, 10, 8, 5, 15.625),
            (False, True, 44.996, 2, 2, 2, 22.498),
            (True, False, 24.996, 1, 1, 1, 24.996),
            (False, False, 24.996, 1, 1, 1, 24.996),
        ],
    )


@pytest.mark.parametrize(
    ("revenues", "shares"),
    [
        ((0.07, 2.17), (3.13, 96.88)),
        ((-0.07, 2.31), (-3.13, 103.13)),
        ((0.07, -2.31), (-3.13, 103.13)),
    ]
    + [((5.0, -5.0), (None, None))],
)
def test_revenue_shares_round_half_away_from_zero(spark, tmp_path, revenues, shares):
    sales = [
        (n, 1, n, 1, revenue, date(2025, 1, 1))
        for n, revenue in enumerate(revenues, start=1)
    ]
    data_dir = write_tables(
        tmp_path, fact_sales=sales, dim_products=SHOP_TABLES["dim_products"]
    )
    assert_rows(
        reports.category_revenue_share(spark, data_dir),
        zip(("Bath", "Bath "), revenues, shares, strict=True),
    )
