"""Reference SQL for the individual cleaning steps."""

from tillwise.plans.shared_sql import parse_date, finite_or_null, latest_per_key

IMPUTED_PRICES = f"""
SELECT product_id, product_name, category, coalesce(known, fill) AS price, known IS NULL AND fill IS NOT NULL AS imputed
FROM (SELECT *, {finite_or_null("price")} AS known,
             avg(known) FILTER (category IS NOT NULL) OVER (PARTITION BY category) AS fill
      FROM {latest_per_key("raw_products", "product_id")})"""

IMPUTED_UNITS = f"""
SELECT sale_id, trunc(coalesce(known, fill))::BIGINT AS units_sold, known IS NULL AND fill IS NOT NULL AS imputed
FROM (SELECT sale_id, {finite_or_null("units_sold")} AS known, median(known) OVER () AS fill
      FROM {latest_per_key("raw_sales", "sale_id")})"""

PRICED_SALES = f"""
SELECT sale_id, product_id, u.units_sold, {finite_or_null("r.total_price")} AS till_total, u.units_sold * price AS total_price
FROM {latest_per_key("raw_sales", "sale_id")} r
JOIN ({IMPUTED_UNITS}) u USING (sale_id) LEFT JOIN ({IMPUTED_PRICES}) USING (product_id)"""

NORMALIZED_DATES = f"""
SELECT sale_id, r.sale_date AS date_text, {parse_date("r.sale_date")} AS sale_date FROM {latest_per_key("raw_sales", "sale_id")} r"""

CLAMPED_SALES = """
SELECT sale_id, customer_id, s.sale_date AS original_date, greatest(s.sale_date, joined_date) AS sale_date,
       coalesce(joined_date > s.sale_date, false) AS moved
FROM fact_sales s LEFT JOIN dim_customers USING (customer_id)"""

DERIVED_EMAILS = f"""
SELECT customer_id, replace(lower(customer_name), ' ', '.') || '@example.com' AS derived_email,
       nullif(count(derived_email) OVER (PARTITION BY derived_email), 0) AS holders
FROM {latest_per_key("raw_customers", "customer_id")}"""

QUALIFIED_NAMES = f"""
SELECT product_id, coalesce(category || ' ' || product_name, category, product_name) AS qualified_name
FROM {latest_per_key("raw_products", "product_id")}"""

ASSIGNED_KEYS = """
SELECT arrival_seq,
       (SELECT coalesce(max(sale_id), 0) FROM (SELECT sale_id FROM fact_sales UNION ALL SELECT sale_id FROM raw_sales))
           + row_number() OVER (ORDER BY arrival_seq) AS sale_id,
       customer_id, product_id
FROM (SELECT DISTINCT arrival_seq, customer_id, product_id FROM raw_sales WHERE sale_id IS NULL)"""

ASSIGNED_DIMENSION_KEYS = " UNION ALL ".join(
    f"""
SELECT 'raw_{entity}s' AS table_name, arrival_seq,
       (SELECT coalesce(max({entity}_id), 0) FROM (
            SELECT {entity}_id FROM dim_{entity}s UNION ALL SELECT {entity}_id FROM raw_{entity}s
            UNION ALL SELECT {entity}_id FROM fact_sales UNION ALL SELECT {entity}_id FROM raw_sales))
           + row_number() OVER (ORDER BY arrival_seq) AS new_id,
       {entity}_name AS name
FROM (SELECT DISTINCT arrival_seq, {entity}_name FROM raw_{entity}s WHERE {entity}_id IS NULL)"""
    for entity in ("customer", "product")
)
