"""Reference SQL for the output of the raw feed streams after all input has been processed."""

from tillwise.plans.shared_sql import REVENUE, VALID_SALES, parse_date, finite_or_null

INGESTED_SALES = f"SELECT * EXCLUDE (category) FROM {VALID_SALES}"

DAILY_CATEGORY_REVENUE = f"""
SELECT sale_date, category, count(*) AS orders, sum(units_sold)::BIGINT AS units, {REVENUE}::DOUBLE AS revenue
FROM {VALID_SALES} GROUP BY ALL"""

CURRENT_CUSTOMERS = f"""
SELECT customer_id, customer_name, email, coalesce(segment, 'Unsegmented') AS segment,
       {parse_date("r.joined_date")} AS joined_date, count(DISTINCT arrival_seq) OVER own AS versions
FROM raw_customers r
WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND email IS NOT NULL
  AND {parse_date("r.joined_date")} IS NOT NULL
WINDOW own AS (PARTITION BY customer_id)
QUALIFY row_number() OVER (own ORDER BY arrival_seq DESC) = 1"""

FEED_QUALITY = f"""
SELECT received_at::DATE AS received_date, count(*) AS rows_received, count(*) - count(DISTINCT arrival_seq) AS repeats,
       count(*) FILTER (sale_id IS NULL OR customer_id IS NULL OR product_id IS NULL) AS missing_keys,
       count(*) - count({finite_or_null("units_sold")}) AS missing_units, count(*) - count({parse_date("sale_date")}) AS bad_dates,
       count(*) FILTER ({parse_date("sale_date")} < received_at::DATE - 1) AS late_rows
FROM raw_sales GROUP BY received_date"""
