"""SQL equivalents of the export jobs."""

from tillwise.plans.dashboard_sql import CATEGORY_REVENUE, KPI_SUMMARY, MONTHLY_TREND
from tillwise.plans.shared_sql import MONTH, PERSONA_NAMES, REVENUE, RFM

DASHBOARD_PANELS = f"""
SELECT 'kpi' AS panel, 'all' AS label, total_revenue AS revenue, total_units AS units, total_orders AS orders,
       total_customers AS customers, first_sale, last_sale
FROM ({KPI_SUMMARY})
UNION ALL BY NAME SELECT 'month' AS panel, month AS label, revenue, units FROM ({MONTHLY_TREND})
UNION ALL BY NAME SELECT 'category' AS panel, category AS label, revenue FROM ({CATEGORY_REVENUE})
UNION ALL BY NAME SELECT 'scatter' AS panel, segment AS label, count(pca_1 + pca_2) AS customers
FROM dim_customers GROUP BY segment"""

CUSTOMERS_READ_BACK = """
SELECT * REPLACE (
    nullif(customer_name, '') AS customer_name, nullif(email, '') AS email, nullif(segment, '') AS segment)
FROM dim_customers"""

WIDE_SALES = f"""
SELECT sale_id, sale_date, {MONTH} AS sales_month, customer_id, segment, joined_date, product_id, product_name,
       category, units_sold, total_price
FROM fact_sales LEFT JOIN dim_customers USING (customer_id) LEFT JOIN dim_products USING (product_id)"""

PERSONA_AUDIENCES = f"""
WITH favourites AS (
    SELECT customer_id, category AS top_category FROM fact_sales JOIN dim_products USING (product_id)
    GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY round({REVENUE}, 2) DESC, category) = 1)
SELECT customer_id, email, segment,
       row_number() OVER (PARTITION BY segment ORDER BY cents DESC, customer_id) AS position,
       recency, frequency, monetary, top_category
FROM {RFM} JOIN dim_customers USING (customer_id) LEFT JOIN favourites USING (customer_id)
WHERE segment IN {PERSONA_NAMES}"""
