"""SQL equivalents of the reports."""

from tillwise.plans.shared_sql import MONTH, REVENUE, RFM

CATEGORY_REVENUE_SHARE = f"""
WITH listed AS (SELECT category, {REVENUE} AS amount FROM fact_sales NATURAL JOIN dim_products GROUP BY ALL)
SELECT category, amount::DOUBLE AS total_revenue,
       round((100 * amount / (SELECT nullif({REVENUE}, 0) FROM fact_sales))::DECIMAL(28, 10), 2)::DOUBLE
           AS revenue_share_percentage
FROM listed ORDER BY amount DESC, category"""


def _rounded_mean(count_col: str) -> str:
    """Build SQL rounding ``spend / count_col`` to the cent, using integer math because decimals divide as doubles."""
    return f"sign(spend) * (((abs(spend) * 10000000000)::HUGEINT + {count_col} * 50000000) // ({count_col} * 100000000)) / 100"


SEGMENT_SPENDING = f"""
WITH heads AS (SELECT segment, count(*) AS heads FROM dim_customers GROUP BY ALL),
bought AS (
    SELECT segment, count(*) AS orders, {REVENUE} AS spend FROM fact_sales NATURAL JOIN dim_customers GROUP BY ALL)
SELECT heads.segment, heads AS total_customers, round(spend, 2)::DOUBLE AS total_spending,
       {_rounded_mean("orders")} AS avg_sale_value, {_rounded_mean("heads")} AS average_spending_per_customer
FROM heads LEFT JOIN bought ON heads.segment IS NOT DISTINCT FROM bought.segment
ORDER BY 3 DESC NULLS LAST, 1 NULLS FIRST"""

MONTHLY_ACTIVITY = f"""
SELECT {MONTH} AS sales_month, count(DISTINCT customer_id) AS active_customers,
       round({REVENUE}, 2)::DOUBLE AS monthly_revenue, sum(units_sold)::DOUBLE AS monthly_units_sold
FROM fact_sales GROUP BY ALL ORDER BY 1"""

TOP_CUSTOMERS = f"""
WITH bought AS (
    SELECT customer_id, count(*) AS total_orders, sum(units_sold)::BIGINT AS total_units_purchased,
           round({REVENUE}, 2)::DOUBLE AS total_spent
    FROM fact_sales GROUP BY ALL)
SELECT * EXCLUDE (joined_date, pca_1, pca_2) FROM dim_customers NATURAL JOIN bought
ORDER BY total_spent DESC, customer_id LIMIT 10"""

JOIN_COHORTS = """
SELECT strftime(joined_date, '%Y-%m') AS join_month, segment, count(*) AS cohort_size
FROM dim_customers GROUP BY ALL ORDER BY 1, 3 DESC, 2 NULLS FIRST"""

PRODUCT_PERFORMANCE = f"""
WITH sold AS (
    SELECT product_id, sum(units_sold)::BIGINT AS total_units_sold, round({REVENUE}, 2)::DOUBLE AS total_revenue
    FROM fact_sales GROUP BY ALL)
SELECT * RENAME (price AS unit_price) FROM dim_products LEFT JOIN sold USING (product_id)
ORDER BY total_units_sold DESC NULLS LAST, product_id"""

MONTHLY_REVENUE_GROWTH = f"""
WITH monthly AS (
    SELECT category, date_trunc('month', sale_date) AS starts, {REVENUE} AS amount, round({REVENUE}, 2) AS cents
    FROM fact_sales JOIN dim_products USING (product_id) GROUP BY ALL)
SELECT m.category, strftime(m.starts, '%Y-%m') AS sales_month, m.amount::DOUBLE AS revenue,
       (m.cents - p.cents) / p.cents AS month_growth, (m.cents - y.cents) / y.cents AS year_growth,
       (sum(m.amount) OVER (PARTITION BY m.category ORDER BY m.starts))::DOUBLE AS running_revenue
FROM monthly m
LEFT JOIN monthly p ON p.category = m.category AND p.starts = m.starts - INTERVAL 1 MONTH AND p.cents > 0
LEFT JOIN monthly y ON y.category = m.category AND y.starts = m.starts - INTERVAL 1 YEAR AND y.cents > 0"""

TOP_PRODUCTS_PER_SEGMENT = f"""
WITH bought AS (
    SELECT segment, product_id, product_name, count(*) AS orders, round({REVENUE}, 2)::DOUBLE AS revenue
    FROM fact_sales JOIN dim_customers USING (customer_id) JOIN dim_products USING (product_id) GROUP BY ALL)
SELECT segment, (row_number() OVER (PARTITION BY segment ORDER BY revenue DESC, product_id))::INT AS position,
       product_id, product_name, orders, revenue,
       (orders / sum(orders) OVER (PARTITION BY segment))
           / (sum(orders) OVER (PARTITION BY product_id) / sum(orders) OVER ()) AS lift
FROM bought QUALIFY position <= 10"""

REPRICED_SALES = """
SELECT sale_id, product_id, total_price AS stored_total, units_sold * price AS repriced_total,
       repriced_total - total_price AS difference
FROM fact_sales LEFT JOIN dim_products USING (product_id) WHERE price IS NULL OR abs(difference) > 0.005"""

PARETO_SHARE = f"""
WITH ranked AS (
    SELECT segment, monetary, row_number() OVER (ORDER BY cents DESC, customer_id) <= count(*) OVER () // 5 AS leads
    FROM {RFM} LEFT JOIN dim_customers USING (customer_id))
SELECT IF(grouping(segment) = 1, 'all', 'segment') AS scope, segment, count(*) AS purchasers,
       coalesce(sum(monetary), 0) AS revenue, count(*) FILTER (leads) AS top_customers,
       coalesce(sum(monetary) FILTER (leads), 0) AS top_revenue,
       100 * top_revenue / (SELECT nullif({REVENUE}, 0) FROM fact_sales) AS top_share_percentage
FROM ranked GROUP BY ROLLUP (segment)"""

CONCENTRATION_CURVE = f"""
WITH ranked AS (
    SELECT monetary, row_number() OVER best AS place, sum(monetary) OVER best AS running
    FROM {RFM} WINDOW best AS (ORDER BY monetary DESC, customer_id)),
percents AS (
    SELECT p::INT AS top_percent, p * (SELECT count(*) FROM ranked) // 100 AS customers FROM range(1, 101) t(p))
SELECT top_percent, customers, coalesce(running, 0) AS revenue, monetary AS lowest_spend,
       revenue / (SELECT nullif({REVENUE}, 0) FROM fact_sales) AS revenue_share
FROM percents LEFT JOIN ranked ON place = customers"""

REPEAT_BUYERS = """
WITH bought AS (
    SELECT product_id, customer_id, list(DISTINCT sale_date ORDER BY sale_date) AS days
    FROM fact_sales WHERE units_sold > 0 GROUP BY ALL)
SELECT product_id, count(*) AS buyers, count(days[2]) AS repeat_buyers, repeat_buyers / buyers AS repeat_rate,
       median(days[2] - days[1])::DOUBLE AS median_days_to_repeat
FROM bought GROUP BY product_id"""

BOUGHT_TOGETHER = """
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS held_by
    FROM (SELECT DISTINCT customer_id, sale_date, product_id FROM fact_sales WHERE units_sold > 0))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       count(*) * (SELECT count(DISTINCT (customer_id, sale_date)) FROM items) / (a.held_by * b.held_by) AS lift
FROM items a JOIN items b USING (customer_id, sale_date) WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.held_by, b.held_by HAVING count(*) >= 5"""
