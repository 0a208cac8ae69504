"""SQL equivalents of the data quality audits."""

from tillwise.plans.shared_sql import PERSONA_NAMES
from tillwise.sources.schemas import TABLE_SCHEMAS, STAR_TABLES

NULL_AUDIT = " UNION ALL ".join(
    f"""
SELECT '{table.extract}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
       count(*) FILTER ({column} IS NULL) AS null_count,
       count(*) FILTER ({f"isnan({column})" if dtype == "double" else "false"}) AS nan_count,
       null_count + nan_count = 0 AS complete
FROM {table.extract}"""
    for table in STAR_TABLES
    for column, dtype in TABLE_SCHEMAS[table.extract].items()
)

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""
SELECT '{table.extract}' AS table_name, '{key}' AS key_column, {key}::VARCHAR AS key_value, count(*) AS occurrences,
       count(DISTINCT arrival_seq) AS deliveries
FROM {table.extract} GROUP BY {key} HAVING count({key}) > 1"""
    for table in STAR_TABLES
    for key in table.unique
)

ORPHAN_SALES = """
SELECT * FROM (
    SELECT sale_id, customer_id, product_id, total_price,
           customer_id NOT IN (SELECT customer_id FROM dim_customers) AS missing_customer,
           product_id NOT IN (SELECT product_id FROM dim_products) AS missing_product
    FROM fact_sales)
WHERE missing_customer OR missing_product"""

ROW_COUNTS = " UNION ALL ".join(
    f"""
SELECT '{name}' AS table_name, count(*) AS row_count, {min_rows}::BIGINT AS minimum, count(*) >= {min_rows} AS passed
FROM {name}"""
    for name, min_rows in (
        ("dim_customers", 1),
        ("dim_products", 1),
        ("fact_sales", 100_000),
    )
)

_PURCHASERS = "(SELECT * FROM dim_customers SEMI JOIN fact_sales USING (customer_id))"

PERSONA_COVERAGE = f"""
SELECT segment, count(*) AS purchasers, coalesce(segment IN {PERSONA_NAMES}, false) AS is_persona
FROM {_PURCHASERS} GROUP BY segment"""

UNLABELED_PURCHASERS = f"""
SELECT count(*) AS purchasers, count(*) - count(nullif(segment, '')) AS unlabeled_purchasers FROM {_PURCHASERS}"""

ACCEPTANCE_CHECKS = f"""
WITH coverage AS ({PERSONA_COVERAGE}), counts AS ({UNLABELED_PURCHASERS})
SELECT 'personas_present' AS check_name, count(*) AS observed, count(*) = 4 AS passed FROM coverage WHERE is_persona
UNION ALL SELECT 'other_segments', count(*), count(*) = 0 FROM coverage WHERE NOT is_persona
UNION ALL SELECT 'purchasers', purchasers, purchasers > 0 FROM counts
UNION ALL SELECT 'unlabeled_purchasers', unlabeled_purchasers, unlabeled_purchasers = 0 FROM counts
UNION ALL SELECT 'fact_rows', count(*), count(*) >= 100000 FROM fact_sales"""
