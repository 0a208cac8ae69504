"""SQL equivalents of the load jobs."""

from tillwise.plans.shared_sql import parse_date, finite_or_null, latest_per_key


def _validation_ctes(stored_filter: str) -> str:
    """Build CTEs that tag the latest raw rows with a rejection reason, using stored rows matching ``stored_filter``."""
    return f"""
WITH old_customers AS (SELECT * FROM dim_customers WHERE {stored_filter}),
old_products AS (SELECT * FROM dim_products WHERE {stored_filter}),
old_sales AS (SELECT * FROM fact_sales WHERE {stored_filter}),
products AS (
    SELECT product_id, arrival_seq,
           coalesce({finite_or_null("price")}, avg({finite_or_null("price")}) OVER (PARTITION BY category)) AS amount,
           CASE WHEN product_id IN (SELECT product_id FROM old_products) THEN 'already_stored'
                WHEN product_name IS NULL OR category IS NULL THEN 'missing_value'
                WHEN amount IS NULL THEN 'no_price' END AS reason
    FROM {latest_per_key("raw_products", "product_id")}),
catalog AS (
    SELECT product_id, price FROM old_products UNION ALL SELECT product_id, amount FROM products WHERE reason IS NULL),
checked_customers AS (
    SELECT customer_id, arrival_seq, email,
           CASE WHEN customer_id IN (SELECT customer_id FROM old_customers) THEN 'already_stored'
                WHEN customer_name IS NULL OR email IS NULL THEN 'missing_value'
                WHEN {parse_date("joined_date")} IS NULL THEN 'bad_date'
                WHEN email IN (SELECT email FROM old_customers) THEN 'email_taken' END AS fault
    FROM {latest_per_key("raw_customers", "customer_id")}),
customers AS (
    SELECT customer_id, arrival_seq, email,
           coalesce(fault, CASE WHEN customer_id > min(customer_id) OVER (PARTITION BY email, fault)
                                THEN 'email_taken' END) AS reason
    FROM checked_customers),
sales AS (
    SELECT sale_id, arrival_seq, customer_id, product_id, {parse_date("sale_date")} AS sold_on,
           try_cast(trunc(coalesce({finite_or_null("units_sold")}, median({finite_or_null("units_sold")}) OVER ())) AS BIGINT) AS units,
           units * price AS amount,
           CASE WHEN sale_id IN (SELECT sale_id FROM old_sales) THEN 'already_stored'
                WHEN customer_id IS NULL OR product_id IS NULL THEN 'missing_value'
                WHEN sold_on IS NULL THEN 'bad_date'
                WHEN price IS NULL THEN 'no_price'
                WHEN units IS NULL THEN 'no_units' END AS reason
    FROM {latest_per_key("raw_sales", "sale_id")} LEFT JOIN catalog USING (product_id))
"""


LOADED_SALES = f"""{_validation_ctes("false")}
SELECT sale_id, customer_id, product_id, units AS units_sold, amount AS total_price, sold_on AS sale_date
FROM sales WHERE reason IS NULL"""

REJECTED_ROWS = _validation_ctes("false") + " UNION ALL ".join(
    f"""
SELECT * FROM (
    SELECT DISTINCT 'raw_{name}' AS table_name, r.arrival_seq,
           CASE WHEN r.{key} IS NULL THEN 'no_id' WHEN r.arrival_seq < s.arrival_seq THEN 'superseded'
                ELSE s.reason END AS reason
    FROM raw_{name} r LEFT JOIN {name} s ON r.{key} = s.{key})
WHERE reason IS NOT NULL"""
    for name, key in (
        ("customers", "customer_id"),
        ("products", "product_id"),
        ("sales", "sale_id"),
    )
)

APPEND_REPORT = _validation_ctes("true") + " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, count(*) FILTER (reason = 'already_stored') AS refused,
       count(*) FILTER (reason <> 'already_stored') AS rejected, count(*) FILTER (reason IS NULL) AS appended,
       count(*) FILTER (reason IS NULL) + (SELECT count(*) FROM {table}) AS rows_after, ({amount_expr}) AS amount_after
FROM {cte}"""
    for table, cte, amount_expr in (
        ("dim_customers", "customers", "NULL::DOUBLE"),
        ("dim_products", "products", "SELECT sum(price) FROM catalog"),
        (
            "fact_sales",
            "sales",
            "SELECT sum(total_price) FROM "
            "(SELECT total_price FROM fact_sales UNION ALL SELECT amount FROM sales WHERE reason IS NULL)",
        ),
    )
)

_KEY_CONFLICTS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, count(*) AS offered,
       count(*) FILTER ({key} IN (SELECT {key} FROM {table})) AS key_clashes,
       count(*) FILTER ({email_exists}) AS email_clashes, (SELECT count(*) FROM {table}) AS rows_before
FROM {cte} WHERE reason IS NULL"""
    for table, cte, key, email_exists in (
        (
            "dim_customers",
            "customers",
            "customer_id",
            "email IN (SELECT email FROM dim_customers)",
        ),
        ("dim_products", "products", "product_id", "false"),
        ("fact_sales", "sales", "sale_id", "false"),
    )
)

STRICT_APPEND_REPORT = f"""{_validation_ctes("false")}
SELECT * EXCLUDE (rows_before), sum(key_clashes + email_clashes) OVER () = 0 AS loaded,
       rows_before + IF(loaded, offered, 0) AS rows_after
FROM ({_KEY_CONFLICTS})"""

LOAD_GATE = f"""
WITH products AS (
    SELECT *, coalesce(isfinite(price), false)
              OR coalesce(category IN (SELECT category FROM raw_products WHERE isfinite(price)), false) AS priced
    FROM raw_products),
checks (table_name, check_name, violations, rows_checked) AS (
    SELECT 'raw_customers', 'repeated_key', count(customer_id) - count(DISTINCT customer_id), count(*)
    FROM raw_customers
    UNION ALL SELECT 'raw_customers', 'repeated_email', count(email) - count(DISTINCT email), count(*)
    FROM raw_customers
    UNION ALL SELECT 'raw_customers', 'bad_date', count(joined_date) - count({parse_date("joined_date")}), count(*)
    FROM raw_customers
    UNION ALL SELECT 'raw_customers', 'null_remains',
        count(*) - count(customer_id || customer_name || email || segment || joined_date), count(*)
    FROM raw_customers
    UNION ALL SELECT 'raw_products', 'repeated_key', count(product_id) - count(DISTINCT product_id), count(*)
    FROM products
    UNION ALL SELECT 'raw_products', 'null_remains',
        count(*) - count(product_id || product_name || category) FILTER (priced), count(*)
    FROM products
    UNION ALL SELECT 'raw_sales', 'repeated_key', count(sale_id) - count(DISTINCT sale_id), count(*) FROM raw_sales
    UNION ALL SELECT 'raw_sales', 'bad_date', count(sale_date) - count({parse_date("sale_date")}), count(*) FROM raw_sales
    UNION ALL SELECT 'raw_sales', 'null_remains',
        count(*) - count(sale_id || sale_date || customer_id)
                   FILTER (product_id IN (SELECT product_id FROM products WHERE priced)), count(*)
    FROM raw_sales)
SELECT *, violations = 0 AS passed FROM checks"""
