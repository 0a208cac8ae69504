"""Unit tests for operators and column functions: money, dates, ranks, medians and pair counts."""

from __future__ import annotations

import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql.functions import col, desc

from tests import samples
from tests.support import assert_rows
from tillwise.functions import money, text
from tillwise.operators import baskets, cleaning, ranking
from tillwise.session import session_settings
from tillwise.sources.scratch import create_local_table


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles use all partitions, as large ones would."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def column(spark, values, data_type="double"):
    return create_local_table(
        spark, [(value,) for value in values], {"value": data_type}
    )


def test_money_sums_are_exact_regardless_of_partitioning(spark):
    rng = random.Random(5)
    amounts = [
        round(rng.uniform(-500, 5000), rng.choice([2, 2, 3, 10])) for _ in range(5000)
    ]
    exact_sum = sum(Decimal(repr(amount)) for amount in amounts)
    agg_exprs = [money.exact_total("value"), money.total("value")]
    sums = {
        column(spark, amounts).repartition(num_partitions).agg(*agg_exprs).first()
        for num_partitions in (1, 3, 8)
    }
    assert [tuple(row) for row in sums] == [
        (exact_sum, pytest.approx(float(exact_sum), rel=1e-15))
    ]


@pytest.mark.parametrize(
    ("amounts", "cents"),
    [
        ([1.005], 1.01),
        ([-1.005], -1.01),
        ([0.1, 0.2, -0.295], 0.01),
        ([1e9, 0.004], 1e9),
    ],
)
def test_half_cents_round_away_from_zero(spark, amounts, cents):
    agg_exprs = [
        money.round_to_cents(sum_fn("value"))
        for sum_fn in (money.total, money.exact_total)
    ]
    assert tuple(column(spark, amounts).agg(*agg_exprs).first()) == (cents, cents)


def test_means_are_rounded_only_once(spark):
    cases = [
        ("0.03", 2, 0.02),
        ("-0.03", 2, -0.02),
        ("4999.9999999999", 10**6, 0.0),
        ("1", 0, None),
        (None, 3, None),
    ]
    rows = [(amount and Decimal(amount), count) for amount, count, _ in cases]
    sums_df = create_local_table(
        spark, rows, {"spend": "decimal(38,10)", "orders": "bigint"}
    )
    means_df = sums_df.select(money.rounded_mean("spend", "orders"))
    assert [mean for (mean,) in means_df.collect()] == [mean for *_, mean in cases]


def test_format_dollars_rounds_half_to_even(spark):
    amounts_df = column(
        spark,
        map(Decimal, ["0.125", "0.135", "1234567.5", "-1234.505"]),
        "decimal(28,10)",
    )
    result_df = amounts_df.select(
        *(money.format_dollars(col("value"), commas=commas) for commas in (True, False))
    )
    expected = [
        ("$0.12", "$0.12"),
        ("$0.14", "$0.14"),
        ("$1,234,567.50", "$1234567.50"),
        ("$-1,234.50", "$-1234.50"),
    ]
    assert_rows(result_df, expected, ordered=True)


def test_only_valid_iso_date_prefixes_are_parsed(spark):
    parseable = [
        "2024-02-29",
        "2024-02-29 23:59:59",
        "2024-02-29T23:59:59-11:00",
        "2024-02-299",
    ]
    raw_df = column(
        spark,
        [*parseable, "2023-02-29", "2024-13-01", "+2024-02-2", *samples.BAD_DATES],
        "string",
    )
    dates = [
        parsed for (parsed,) in cleaning.normalize_dates(raw_df, "value").collect()
    ]
    assert dates[:4] == [date(2024, 2, 29)] * 4 and set(dates[4:]) == {None}


def test_strict_date_parsing_rejects_invalid_strings_but_allows_null(spark):
    assert (
        cleaning.normalize_dates(
            column(spark, ["2024-02-29", None], "string"), "value", strict=True
        ).count()
        == 2
    )
    with pytest.raises(Exception, match="not a yyyy-MM-dd day: unknown"):
        cleaning.normalize_dates(
            column(spark, ["unknown"], "string"), "value", strict=True
        ).collect()


def test_emails_use_full_unicode_lower_case(spark):
    names = ["İPEK  IŞIK", "ΟΔΥΣΣΕΥΣ Α", "STRAẞE\u00a0X"]
    emails_df = column(spark, names, "string").select(
        text.default_email("value", "shop.example").alias("email")
    )
    assert emails_df.dtypes == [("email", "string")]
    assert_rows(
        emails_df,
        [(name.lower().replace(" ", ".") + "@shop.example",) for name in names],
    )


def test_date_clamping_is_idempotent_and_preserves_nulls(spark):
    rows = [(1, date(2025, 1, 1)), (1, None), (2, date(2025, 1, 1))]
    customers_df = create_local_table(
        spark, [(1, date(2025, 6, 1))], {"customer_id": "bigint", "joined_date": "date"}
    )
    sales_df = create_local_table(
        spark, rows, {"customer_id": "bigint", "sale_date": "date"}
    )
    clamped_df = cleaning.clamp_to_join_date(sales_df, customers_df)
    assert_rows(
        clamped_df.select("sale_date", "moved"),
        [(date(2025, 6, 1), True), (None, False), (date(2025, 1, 1), False)],
    )
    assert (
        cleaning.clamp_to_join_date(clamped_df, customers_df).filter("moved").isEmpty()
    )


@pytest.mark.usefixtures("many_partitions")
def test_row_numbers_are_exact_across_partitions_with_skewed_values(spark):
    df = spark.range(0, 5000, 1, 6).selectExpr(
        "id", "IF(id % 3 = 0, 7, hash(id) % 50) AS value"
    )
    numbered_df, count = ranking.add_row_numbers(df, desc("value"), "id")
    sorted_rows = sorted(df.collect(), key=lambda row: (-row.value, row.id))
    assert count == 5000 and len(numbered_df.inputFiles()) == 8
    assert_rows(
        numbered_df, [(*row, position) for position, row in enumerate(sorted_rows, 1)]
    )


@pytest.mark.usefixtures("many_partitions")
def test_cumulative_counts_are_exact_across_partitions(spark):
    values = [float(n % 97 if n % 3 else 5) for n in range(1000)]
    counts_df, count = ranking.compute_cumulative_counts(column(spark, values), "value")
    assert count == 1000
    values.sort()
    assert_rows(
        counts_df,
        [
            (value, bisect_left(values, value), bisect_right(values, value))
            for value in set(values)
        ],
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("few_values", [1, 1000])
@pytest.mark.parametrize(
    "values",
    [
        [1.0, 2.0],
        [3.0, -1.0, 2.5],
        [1.0, 1.0, 1.0, 9.0],
        [n * n / 7 for n in range(200)],
        [],
    ],
)
def test_median_is_exact_above_and_below_size_threshold(spark, values, few_values):
    expected = statistics.median(values) if values else None
    assert (
        ranking.exact_median(column(spark, [*values, None]), "value", few_values)
        == expected
    )


@pytest.mark.parametrize(
    ("position", "few"), [(1, 10), (900, 10), (2500, 10), (2500, 10_000), (6000, 10)]
)
def test_get_row_at_position_handles_many_tied_values(spark, position, few):
    df = spark.range(6000).selectExpr("IF(id % 3 = 0, 50, id % 101) AS score", "id")
    expected = sorted(df.collect())[position - 1]
    assert (
        ranking.get_row_at_position(df, 6000, position, "score", "id", few) == expected
    )


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_rows_per_group_for_small_and_large_limits(spark, limit):
    df = spark.range(6000).selectExpr("id", "nullif(id % 2, 0) AS odd")
    result_df = ranking.top_per_group(df, "odd", limit, desc("id"))
    assert_rows(
        result_df,
        [
            (n, n % 2 or None, (5999 - n) // 2 + 1)
            for n in range(6000 - 2 * limit, 6000)
        ],
    )


@pytest.mark.parametrize(
    ("ordinary_basket", "tile_side", "work_per_task"),
    [
        (1000, 1024, 10**9),
        (6, 1024, 10**9),
        (6, 7, 10**9),
        (0, 16, 10**9),
        (2, 1024, 5000),
    ],
)
def test_pair_counts_are_independent_of_basket_partitioning(
    spark, ordinary_basket, tile_side, work_per_task
):
    rng = random.Random(11)
    sizes = [rng.choice([1, 2, 3, 5]) for _ in range(400)] + [
        20,
        25,
        30,
        30,
        35,
        40,
        45,
        60,
    ]
    all_baskets = [
        sorted(rng.sample(range(-5, 55) if size > 5 else range(20), size))
        for size in sizes
    ]
    rows = [
        (basket_index % 50, date(2025, 1, 1 + basket_index // 50), product, units)
        for basket_index, basket in enumerate(all_baskets)
        for product in basket
        for units in (1, 2)
    ]
    rows += [(0, date(2025, 1, 1), product, -1) for product in range(20)]
    columns = {
        "customer_id": "bigint",
        "sale_date": "date",
        "product_id": "bigint",
        "units_sold": "bigint",
    }
    sales_df = create_local_table(spark, rows, columns)

    item_counts = Counter(product for basket in all_baskets for product in basket)
    pair_counts = Counter(
        pair for basket in all_baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, n, n * len(all_baskets) / item_counts[a] / item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= 5
    ]
    assert_rows(
        baskets.find_frequent_pairs(
            sales_df, 5, ordinary_basket, tile_side, work_per_task
        ),
        expected,
    )
