"""Data quality checks. Each returns a report; the calling job decides whether to fail on a violation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tillwise.functions.dates import parse_iso_date
from tillwise.functions.numbers import finite_or_null
from tillwise.operators.cleaning import impute_group_mean
from tillwise.operators.personas import PERSONAS
from tillwise.operators.relational import (
    flag_matching_keys,
    union_by_name,
    filter_to_key_range,
)
from tillwise.sources.schemas import ARRIVAL_SEQ, CUSTOMERS, PRODUCTS, SALES, StarTable

# A sales table with fewer rows than this is treated as an incomplete load.
MINIMUM_SALES = 100_000


def null_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and NaN counts for every column, scanning each table once."""

    def audit_table(table_name: str, df: DataFrame) -> DataFrame:
        column_stats = [
            struct(
                lit(column).alias("column_name"),
                expr("count(1) AS total_rows"),
                expr(f"count(1) - count(`{column}`) AS null_count"),
                expr(
                    f"count_if(isnan(`{column}`))"
                    if dtype in ("float", "double")
                    else "0L"
                ).alias("nan_count"),
            )
            for column, dtype in df.dtypes
        ]
        return df.agg(array(*column_stats).alias("counts")).select(
            lit(table_name).alias("table_name"), inline("counts")
        )

    audit_df = union_by_name(
        audit_table(table_name, df) for table_name, df in tables.items()
    )
    return audit_df.withColumn("complete", expr("null_count = 0 AND nan_count = 0"))


def find_duplicate_keys(raw_df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Return duplicated non-null ``key`` values with their row counts and distinct delivery counts."""
    return (
        raw_df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(
            count("*").alias("occurrences"),
            count_distinct(ARRIVAL_SEQ).alias("deliveries"),
        )
        .filter("occurrences > 1")
        .select(
            lit(table_name).alias("table_name"),
            lit(key).alias("key_column"),
            col(key).cast("string").alias("key_value"),
            "occurrences",
            "deliveries",
        )
    )


def orphan_sales(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return sales with no match in the customer or product dimension, flagging which is missing."""
    flagged_df = flag_matching_keys(sales, customers, "customer_id", "has_customer")
    flagged_df = flag_matching_keys(flagged_df, products, "product_id", "has_product")
    return flagged_df.filter("NOT (has_customer AND has_product)").selectExpr(
        "sale_id",
        "customer_id",
        "product_id",
        "total_price",
        "NOT has_customer AS missing_customer",
        "NOT has_product AS missing_product",
    )


def row_counts(
    tables: Mapping[str, DataFrame], min_row_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Check each table's row count against its minimum, which defaults to 1."""
    counts_df = union_by_name(
        df.agg(
            lit(table_name).alias("table_name"),
            count("*").alias("row_count"),
            lit((min_row_counts or {}).get(table_name, 1))
            .cast("long")
            .alias("minimum"),
        )
        for table_name, df in tables.items()
    )
    return counts_df.withColumn("passed", expr("row_count >= minimum"))


def _count_row_violations(
    df: DataFrame, weight_expr: str = "1", **conditions: Column
) -> DataFrame:
    """Return one report row per named condition with its count of matching rows, weighted by ``weight_expr``."""
    predicates = {"rows_checked": lit(True), **conditions}
    count_exprs = (
        coalesce(F.sum(when(predicate, expr(weight_expr))), lit(0)).alias(name)
        for name, predicate in predicates.items()
    )
    return df.agg(*count_exprs).unpivot(
        "rows_checked", list(conditions), "check_name", "violations"
    )


def _count_duplicates(df: DataFrame, column: str, check_name: str) -> DataFrame:
    """Return one report row counting duplicates in ``column``, excluding nulls and each value's first occurrence.

    Bigint values are packed into bitmaps, 64 consecutive values per word. The count is exact for any IDs, and
    sequential IDs are shuffled as a few words instead of one row each.
    """
    if dict(df.dtypes)[column] == "bigint":
        group_expr = f"shiftright({column}, 6)"
        distinct_count_expr = f"bit_count(bit_or(shiftleft(1L, INT({column} & 63))))"
    else:
        group_expr, distinct_count_expr = column, "1"
    return (
        df.groupBy(expr(f"{group_expr} AS held"))
        .agg(count("*").alias("holders"), expr(f"{distinct_count_expr} AS different"))
        .agg(
            lit(check_name).alias("check_name"),
            expr(
                "coalesce(sum(holders - different) FILTER (WHERE held IS NOT NULL), 0) AS violations"
            ),
            expr("coalesce(sum(holders), 0) AS rows_checked"),
        )
    )


def _any_null(*columns: str) -> Column:
    return expr(" OR ".join(f"{column} IS NULL" for column in columns))


def _is_unparseable_date(date_col: str) -> Column:
    return col(date_col).isNotNull() & parse_iso_date(date_col).isNull()


def run_preload_checks(
    raw_customers: DataFrame, raw_products: DataFrame, raw_sales: DataFrame
) -> DataFrame:
    """Run nine checks that determine whether the extracts can be loaded without dropping any rows."""
    imputed_products = impute_group_mean(
        raw_products.groupBy(*PRODUCTS.columns).count(), "price", "category"
    )
    priced_products = (
        imputed_products.filter("price IS NOT NULL")
        .selectExpr("product_id", "true AS priced")
        .distinct()
    )
    sales_counts_df = raw_sales.groupBy(
        "product_id",
        _is_unparseable_date("sale_date").alias("unreadable"),
        _any_null("sale_id", "customer_id", "sale_date").alias("incomplete"),
    ).count()
    checks_by_table = {
        CUSTOMERS.extract: [
            _count_duplicates(raw_customers, "customer_id", "repeated_key"),
            _count_duplicates(raw_customers, "email", "repeated_email"),
            _count_row_violations(
                raw_customers,
                bad_date=_is_unparseable_date("joined_date"),
                null_remains=_any_null(*CUSTOMERS.columns),
            ),
        ],
        PRODUCTS.extract: [
            _count_duplicates(raw_products, "product_id", "repeated_key"),
            _count_row_violations(
                imputed_products, "count", null_remains=_any_null(*PRODUCTS.columns)
            ),
        ],
        SALES.extract: [
            _count_duplicates(raw_sales, "sale_id", "repeated_key"),
            _count_row_violations(
                sales_counts_df.join(priced_products, "product_id", "left"),
                "count",
                bad_date=col("unreadable"),
                null_remains=expr("incomplete OR priced IS NULL"),
            ),
        ],
    }
    report_df = union_by_name(
        union_by_name(checks).withColumn("table_name", lit(name))
        for name, checks in checks_by_table.items()
    )
    return report_df.selectExpr(
        "table_name",
        "check_name",
        "violations",
        "rows_checked",
        "violations = 0 AS passed",
    )


def constraint_violations(
    incoming_df: DataFrame, existing_df: DataFrame, table: StarTable
) -> DataFrame:
    """Return the constraints that appending ``incoming_df`` to ``existing_df`` would violate, with violation counts.

    Parquet enforces neither NOT NULL nor unique constraints, so this runs before every write to the star schema.
    """
    required_exprs = [
        finite_or_null(name) if table.columns[name] == "double" else col(name)
        for name in table.required
    ]
    required_df = incoming_df.select(*required_exprs).toDF(*table.required)
    checks = [
        _count_row_violations(required_df, missing_value=_any_null(*table.required))
    ]
    for column in table.unique:
        candidates_df = (
            filter_to_key_range(existing_df, incoming_df, column)
            if column == table.key
            else existing_df
        )
        combined_df = union_by_name(
            [incoming_df.select(column), candidates_df.select(column)]
        )
        checks.append(_count_duplicates(combined_df, column, f"repeated_{column}"))
    violations_df = union_by_name(checks).filter("violations > 0")
    return violations_df.select(
        lit(table.name).alias("table_name"), "check_name", "violations"
    )


def uniqueness_checks(df: DataFrame, table: StarTable) -> DataFrame:
    """Check each unique column of a stored table, reporting the duplicate count as ``observed``."""
    checks_df = union_by_name(
        _count_duplicates(df, column, f"repeated_{column}") for column in table.unique
    )
    return checks_df.selectExpr(
        "check_name", "violations AS observed", "violations = 0 AS passed"
    )


def count_key_conflicts(
    incoming_df: DataFrame, existing_df: DataFrame, table: StarTable
) -> DataFrame:
    """Return one row counting all incoming rows and those whose key or email is already in ``existing_df``."""
    flagged_df = flag_matching_keys(
        incoming_df,
        filter_to_key_range(existing_df, incoming_df, table.key),
        table.key,
        "key_stored",
    )
    has_unique_email = "email" in table.unique
    return (
        flag_matching_keys(flagged_df, existing_df, "email", "email_stored")
        if has_unique_email
        else flagged_df
    ).agg(
        lit(table.name).alias("table_name"),
        count("*").alias("offered"),
        count_if("key_stored").alias("key_clashes"),
        count_if("email_stored" if has_unique_email else lit(False)).alias(
            "email_clashes"
        ),
    )


def persona_coverage(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Count the purchasers in the customer dimension by segment, flagging whether each segment is a known persona."""
    purchasers = customers.join(
        sales.select("customer_id").distinct(), "customer_id", "left_semi"
    )
    is_persona = coalesce(col("segment").isin(*PERSONAS), lit(False))
    return (
        purchasers.groupBy("segment")
        .agg(count("*").alias("purchasers"))
        .withColumn("is_persona", is_persona)
    )


_PURCHASER_COUNT_EXPR = "coalesce(sum(purchasers), 0) AS purchasers"
_UNLABELED_COUNT_EXPR = "coalesce(sum(purchasers) FILTER (WHERE coalesce(segment, '') = ''), 0) AS unlabeled_purchasers"


def count_unlabeled_purchasers(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Return one row counting all purchasers in the customer dimension and those with a null or empty segment."""
    return persona_coverage(customers, sales).selectExpr(
        _PURCHASER_COUNT_EXPR, _UNLABELED_COUNT_EXPR
    )


def acceptance_checks(
    customers: DataFrame, sales: DataFrame, minimum_sales: int = MINIMUM_SALES
) -> DataFrame:
    """Run five post-segmentation checks, reporting the observed count and pass/fail status of each."""
    pass_conditions = {
        "personas_present": f"observed = {len(PERSONAS)}",
        "other_segments": "observed = 0",
        "purchasers": "observed > 0",
        "unlabeled_purchasers": "observed = 0",
        "fact_rows": f"observed >= {int(minimum_sales)}",
    }
    metrics_df = persona_coverage(customers, sales).selectExpr(
        "count_if(is_persona) AS personas_present",
        "count_if(NOT is_persona) AS other_segments",
        _PURCHASER_COUNT_EXPR,
        _UNLABELED_COUNT_EXPR,
    )
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {condition}" for name, condition in pass_conditions.items()
    )
    return (
        metrics_df.withColumn("fact_rows", sales.agg(count("*")).scalar())
        .unpivot([], list(pass_conditions), "check_name", "observed")
        .withColumn("passed", expr(f"CASE check_name {when_clauses} END"))
    )
