"""SQL equivalents of the merge jobs."""

from tillwise.plans.shared_sql import (
    MONTH,
    REVENUE,
    SCORED,
    VALID_SALES,
    parse_date,
    finite_or_null,
    latest_per_key,
)

MERGED_CUSTOMERS = f"""
WITH incoming AS (
    SELECT customer_id, customer_name, email, coalesce(segment, 'Unsegmented') AS segment,
           {parse_date("r.joined_date")} AS joined
    FROM {latest_per_key("raw_customers", "customer_id")} r
    WHERE customer_name IS NOT NULL AND email IS NOT NULL AND joined IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM dim_customers d WHERE d.email = r.email AND d.customer_id <> r.customer_id)
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY customer_id) = 1)
SELECT customer_id, coalesce(i.customer_name, d.customer_name) AS customer_name, coalesce(i.email, d.email) AS email,
       IF(d.email IS NULL, i.segment, d.segment) AS segment, coalesce(joined, d.joined_date) AS joined_date,
       pca_1, pca_2,
       CASE WHEN d.email IS NULL THEN 'inserted'
            WHEN i.customer_name <> d.customer_name OR i.email <> d.email OR joined <> d.joined_date THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM dim_customers d FULL JOIN incoming i USING (customer_id)"""

MERGED_PRODUCTS = f"""
WITH merged AS (
    SELECT product_id, coalesce(r.product_name, d.product_name) AS new_name,
           coalesce(r.category, d.category) AS new_category,
           coalesce({finite_or_null("r.price")}, d.price, m.price) AS new_price,
           CASE WHEN d.price IS NULL THEN 'inserted'
                WHEN (new_name, new_category, new_price) = (d.product_name, d.category, d.price) THEN 'unchanged'
                ELSE 'updated' END AS outcome
    FROM dim_products d FULL JOIN {latest_per_key("raw_products", "product_id")} r USING (product_id)
    LEFT JOIN (SELECT category, avg(price) AS price FROM dim_products GROUP BY category) m ON m.category = r.category)
SELECT product_id, new_name AS product_name, new_category AS category, new_price AS price, outcome
FROM merged WHERE new_name IS NOT NULL AND new_category IS NOT NULL AND new_price IS NOT NULL"""

RESTATED_MONTHS = f"""
WITH incoming AS (SELECT *, sale_id IN (SELECT sale_id FROM fact_sales) AS known FROM {VALID_SALES}),
roles AS (
    SELECT sale_date, total_price, true AS was, sale_id NOT IN (SELECT sale_id FROM incoming) AS stays, NULL AS known
    FROM fact_sales
    UNION ALL SELECT sale_date, total_price, false, true, known FROM incoming)
SELECT {MONTH} AS sales_month,
       count(*) FILTER (was) AS orders_before, coalesce({REVENUE} FILTER (was), 0)::DOUBLE AS revenue_before,
       count(*) FILTER (stays) AS orders_after, coalesce({REVENUE} FILTER (stays), 0)::DOUBLE AS revenue_after,
       count(*) FILTER (NOT known) AS inserted, count(*) FILTER (known) AS replaced
FROM roles GROUP BY sales_month"""

REFRESHED_RFM = f"""
WITH sales AS (
    SELECT customer_id, sale_date, total_price, false AS is_new FROM fact_sales
    UNION ALL SELECT customer_id, sale_date, total_price, true FROM {VALID_SALES} ANTI JOIN fact_sales USING (sale_id))
SELECT customer_id, (SELECT max(sale_date) FROM sales) - max(sale_date) + 1 AS recency, count(*) AS frequency,
       {REVENUE}::DOUBLE AS monetary, count(*) FILTER (is_new) AS new_sales
FROM sales GROUP BY customer_id"""

REFRESHED_CUSTOMERS = f"""
WITH catalog AS ({MERGED_PRODUCTS}),
arrived AS (SELECT * EXCLUDE (category) FROM {VALID_SALES.replace("dim_products", "catalog")}),
merged_sales AS (SELECT * FROM arrived UNION ALL SELECT * FROM fact_sales ANTI JOIN arrived USING (sale_id)),
axes AS (SELECT list(loading_1 ORDER BY feature) AS one, list(loading_2 ORDER BY feature) AS two FROM model_features)
SELECT customer_id, c.email, earlier.segment AS old_segment, coalesce(persona, c.segment) AS segment,
       coalesce(y * one[1] + z * one[2] + x * one[3], c.pca_1) AS pca_1,
       coalesce(y * two[1] + z * two[2] + x * two[3], c.pca_2) AS pca_2, recency, frequency, monetary
FROM ({MERGED_CUSTOMERS}) c LEFT JOIN dim_customers earlier USING (customer_id)
LEFT JOIN {SCORED.replace("fact_sales", "merged_sales")} USING (customer_id), axes"""
