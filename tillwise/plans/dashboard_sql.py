"""Reference SQL for the dashboard datasets."""

from tillwise.plans.shared_sql import MONTH, REVENUE


def _half_even(numerator: str, denominator: str) -> str:
    """Build SQL that divides a decimal by an integer, rounds half to even at two decimal places and returns a double."""
    dividend = f"(abs({numerator}) * 10000000000)::HUGEINT"
    divisor = f"({denominator}::HUGEINT * 100000000)"
    rounds_up = (
        f"2 * ({dividend} % {divisor}) + ({dividend} // {divisor}) % 2 > {divisor}"
    )
    return f"sign({numerator})::DOUBLE * ({dividend} // {divisor} + ({rounds_up})::INT) / 100"


KPI_SUMMARY = f"""
SELECT {REVENUE}::DOUBLE AS total_revenue, count(*) AS total_orders, sum(units_sold)::BIGINT AS total_units,
       (SELECT count(customer_id) FROM dim_customers) AS total_customers, avg(total_price) AS avg_order_value,
       min(sale_date) AS first_sale, max(sale_date) AS last_sale
FROM fact_sales"""

KPI_CARDS = f"""
WITH figures AS (
    SELECT {REVENUE} AS revenue, count(*) AS orders, (SELECT count(*) FROM dim_customers) AS customers,
           min(sale_date) || ' to ' || max(sale_date) AS period
    FROM fact_sales)
SELECT unnest([1, 2, 3, 4]) AS position,
       unnest(['Total Revenue', 'Total Customers', 'Total Transactions', 'Avg Order Value (AOV)']) AS label,
       unnest([format('${{:,.2f}}', {_half_even("revenue", "1")}),
               format('{{:,}}', customers),
               format('{{:,}}', orders),
               format('${{:.2f}}', {_half_even("revenue", "nullif(orders, 0)")})]) AS display,
       period
FROM figures"""

MONTHLY_TREND = f"""
SELECT {MONTH} AS month, {REVENUE}::DOUBLE AS revenue, sum(units_sold)::BIGINT AS units
FROM fact_sales GROUP BY ALL ORDER BY 1"""

TREND_HIGHLIGHTS = f"""
WITH monthly AS (
    SELECT {MONTH} AS month, strftime(sale_date, '%b %Y') AS month_label, {REVENUE} AS amount
    FROM fact_sales GROUP BY ALL)
SELECT month, month_label, amount::DOUBLE AS revenue,
       format('${{:.2f}}M', {_half_even("amount", "1000000")}) AS revenue_label,
       row_number() OVER (ORDER BY amount DESC, month) = 1 AS is_peak, month = max(month) OVER () AS is_latest
FROM monthly QUALIFY is_peak OR is_latest"""

CATEGORY_REVENUE = f"""
SELECT category, {REVENUE}::DOUBLE AS revenue
FROM fact_sales NATURAL JOIN dim_products GROUP BY ALL ORDER BY 2 DESC, 1"""

SEGMENT_SCATTER = "SELECT * EXCLUDE (email, joined_date) FROM dim_customers"

DENSITY_GRID = """
SELECT segment, floor(4 * pca_1)::BIGINT AS cell_x, floor(4 * pca_2)::BIGINT AS cell_y, count(*) AS customers,
       avg(pca_1) AS mean_pca_1, avg(pca_2) AS mean_pca_2
FROM dim_customers WHERE isfinite(pca_1) AND isfinite(pca_2) GROUP BY ALL"""

SLICER_CUBE = f"""
SELECT grouping(segment) = 1 AS all_segments, grouping(category) = 1 AS all_categories,
       grouping(sales_month) = 1 AS all_months, segment, category, sales_month, {REVENUE}::DOUBLE AS revenue,
       sum(units_sold)::BIGINT AS units, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       avg(total_price) AS avg_order_value
FROM (SELECT *, {MONTH} AS sales_month FROM fact_sales)
LEFT JOIN dim_customers USING (customer_id) LEFT JOIN dim_products USING (product_id)
GROUP BY CUBE (segment, category, sales_month) HAVING count(*) > 0"""
