"""Reference SQL for the output of the clean sales streams after all input has been processed."""

from tillwise.plans.dashboard_sql import KPI_SUMMARY
from tillwise.plans.shared_sql import MONTH, REVENUE, SCORED

CURRENT_KPIS = KPI_SUMMARY

MONTHLY_SEGMENT_ACTIVITY = f"""
SELECT {MONTH} AS sales_month, segment, count(DISTINCT customer_id) AS active_customers,
       {REVENUE}::DOUBLE AS revenue, sum(units_sold)::BIGINT AS units
FROM fact_sales LEFT JOIN dim_customers USING (customer_id) GROUP BY ALL"""

CURRENT_PERSONAS = (
    f"SELECT customer_id, recency, frequency, monetary, persona FROM {SCORED}"
)
