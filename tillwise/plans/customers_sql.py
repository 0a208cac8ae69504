"""Reference SQL for the customer analyses."""

from tillwise.plans.shared_sql import REVENUE, RFM


def _z_score(feature: str) -> str:
    has_variance = f"max({feature}) OVER () > min({feature}) OVER ()"
    return f"IF({has_variance}, ({feature} - avg({feature}) OVER ()) / stddev_pop({feature}) OVER (), 0) AS z_{feature}"


RFM_FEATURES = f"""
SELECT customer_id, recency, frequency, monetary, {_z_score("recency")}, {_z_score("frequency")}, {_z_score("monetary")} FROM {RFM}"""

QUINTILE_SCORES = f"""
SELECT *, concat(r_score, f_score, m_score) AS rfm_code FROM (
    SELECT customer_id,
           (1 + 5 * (rank() OVER (ORDER BY recency DESC) - 1) // count(*) OVER ())::INT AS r_score,
           (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
           (1 + 5 * (rank() OVER (ORDER BY cents) - 1) // count(*) OVER ())::INT AS m_score
    FROM {RFM})"""

SEGMENT_SUMMARY = f"""
SELECT segment, count(*) AS customers, avg(recency) AS mean_recency, avg(frequency) AS mean_frequency,
       avg(monetary) AS mean_monetary
FROM {RFM} JOIN dim_customers USING (customer_id) GROUP BY segment ORDER BY customers DESC, segment NULLS FIRST"""

PURCHASE_INTERVALS = """
WITH gaps AS (
    SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS gap,
           max(sale_date) OVER () AS final_day
    FROM (SELECT DISTINCT customer_id, sale_date FROM fact_sales))
SELECT customer_id, count(*) AS purchase_days, avg(gap) AS mean_gap, median(gap)::DOUBLE AS median_gap,
       max(gap) AS longest_gap, min(final_day - sale_date) + 1 AS recency, recency > longest_gap AS overdue
FROM gaps GROUP BY customer_id"""

COHORT_RETENTION = f"""
WITH members AS (
    SELECT customer_id, joined_date, strftime(joined_date, '%Y-%m') AS join_month,
           count(*) OVER (PARTITION BY join_month) AS cohort_size
    FROM dim_customers)
SELECT join_month, date_diff('month', joined_date, greatest(sale_date, joined_date))::INT AS months_since_join,
       cohort_size, count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       {REVENUE}::DOUBLE AS revenue
FROM fact_sales JOIN members USING (customer_id) GROUP BY 1, 2, 3"""

LIFECYCLE_BY_MONTH = """
WITH visits AS (
    SELECT *, min(starts) OVER (PARTITION BY customer_id) AS debut
    FROM (SELECT DISTINCT customer_id, date_trunc('month', sale_date)::DATE AS starts FROM fact_sales)),
calendar AS (SELECT unnest(generate_series(min(starts), max(starts), INTERVAL 1 MONTH))::DATE AS starts FROM visits),
carried AS (SELECT customer_id, (starts + INTERVAL 1 MONTH)::DATE AS starts, true AS was_active FROM visits)
SELECT strftime(starts, '%Y-%m') AS sales_month, count(debut) AS active, count(*) FILTER (debut = starts) AS first_time,
       count(debut) FILTER (was_active) AS retained,
       count(*) FILTER (debut < starts AND was_active IS NULL) AS reactivated,
       count(was_active) FILTER (debut IS NULL) AS lapsed
FROM calendar LEFT JOIN (SELECT * FROM visits FULL JOIN carried USING (customer_id, starts)) USING (starts)
GROUP BY starts"""

ROLLING_ACTIVE_CUSTOMERS = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS as_of FROM fact_sales)
SELECT as_of, count(DISTINCT customer_id) AS active_customers, count(sale_id) AS orders,
       coalesce({REVENUE}, 0)::DOUBLE AS revenue
FROM calendar LEFT JOIN fact_sales ON sale_date BETWEEN as_of - 29 AND as_of GROUP BY as_of"""

DUPLICATE_ACCOUNTS = f"""
SELECT customer_id, email_key,
       first(customer_id) OVER (PARTITION BY email_key ORDER BY joined_date, customer_id) AS main_customer_id,
       count(*) OVER same AS accounts, coalesce(sum(frequency) OVER same, 0)::BIGINT AS combined_frequency,
       coalesce(sum(monetary) OVER same, 0) AS combined_monetary
FROM (SELECT *, lower(trim(email, ' ')) AS email_key FROM dim_customers) LEFT JOIN {RFM} USING (customer_id)
WHERE email_key <> '' WINDOW same AS (PARTITION BY email_key) QUALIFY accounts > 1"""
