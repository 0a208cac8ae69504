"""SQL equivalents of the jobs that apply the saved model."""

from tillwise.plans.shared_sql import REVENUE, RFM, SCORED, rank_centroids

RELABELLED_CUSTOMERS = f"""
WITH axes AS (
    SELECT map(list(feature), list(loading_1)) AS one, map(list(feature), list(loading_2)) AS two FROM model_features),
scores AS (
    SELECT customer_id, persona, x * one['recency'] + y * one['frequency'] + z * one['monetary'] AS along_one,
           x * two['recency'] + y * two['frequency'] + z * two['monetary'] AS along_two
    FROM {SCORED}, axes)
SELECT customer_id, customer_name, email, coalesce(persona, segment) AS segment, joined_date,
       coalesce(along_one, pca_1) AS pca_1, coalesce(along_two, pca_2) AS pca_2
FROM dim_customers LEFT JOIN scores USING (customer_id)"""

NEAREST_TWO_CLUSTERS = f"""
WITH ranked AS {rank_centroids(RFM, "customer_id")}
SELECT customer_id, a.cluster_id, a.persona, sqrt(a.squared) AS distance, b.persona AS next_persona,
       sqrt(b.squared) AS next_distance
FROM ranked a JOIN ranked b USING (customer_id) WHERE a.place = 1 AND b.place = 2"""

RENAMED_CLUSTERS = f"""
WITH profiles AS (
    SELECT cluster_id, count(*) AS customers, avg(recency) AS mean_recency, avg(frequency) AS mean_frequency,
           avg(monetary) AS mean_monetary, persona AS saved_persona,
           row_number() OVER (ORDER BY avg(recency) DESC, cluster_id DESC) = 1 AS dormant
    FROM {SCORED} GROUP BY cluster_id, persona)
SELECT * EXCLUDE (dormant),
       IF(dormant, 'At Risk / Hibernating', ['VIP Champions', 'Loyal Customers', 'New Customers'][
           row_number() OVER (PARTITION BY dormant ORDER BY mean_monetary DESC, cluster_id DESC)]) AS persona
FROM profiles"""

VARIANCE_EXPLAINED = f"""
WITH gaps AS (
    SELECT squared, (x - avg(x) OVER ()) ** 2 + (y - avg(y) OVER ()) ** 2 + (z - avg(z) OVER ()) ** 2 AS to_all,
           (x - avg(x) OVER own) ** 2 + (y - avg(y) OVER own) ** 2 + (z - avg(z) OVER own) ** 2 AS to_own
    FROM {SCORED} WINDOW own AS (PARTITION BY cluster_id))
SELECT count(*) AS customers, coalesce(sum(to_all), 0) AS total_ss, coalesce(sum(to_own), 0) AS within_ss,
       coalesce(sum(squared), 0) AS inertia, 1 - within_ss / nullif(total_ss, 0) AS variance_explained
FROM gaps"""

SILHOUETTE = f"""
WITH scored AS {SCORED},
sums AS (
    SELECT cluster_id AS other, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(z) AS sz,
           sum(x * x + y * y + z * z) AS sq
    FROM scored GROUP BY cluster_id),
spans AS (
    SELECT *, n * (x * x + y * y + z * z) - 2 * (x * sx + y * sy + z * sz) + sq AS summed FROM scored, sums),
members AS (
    SELECT cluster_id, persona, min(summed / nullif(n - 1, 0)) FILTER (other = cluster_id) AS a,
           min(summed / n) FILTER (other <> cluster_id) AS b
    FROM spans GROUP BY customer_id, cluster_id, persona)
SELECT cluster_id, persona, count(*) AS customers,
       avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS mean_silhouette
FROM members GROUP BY cluster_id, persona"""

FEATURE_DRIFT = f"""
WITH today AS (
    SELECT unnest(['recency', 'frequency', 'monetary']) AS feature, unnest([recency, frequency, monetary]) AS amount
    FROM {RFM})
SELECT feature, avg(amount) AS current_mean, stddev_pop(amount) AS current_spread,
       (current_mean - center) / spread AS mean_shift, current_spread / spread AS spread_ratio,
       count(*) FILTER (abs(amount - center) > 3 * spread) AS outliers
FROM model_features LEFT JOIN today USING (feature) GROUP BY feature, center, spread"""

SEGMENT_MIGRATION = f"""
SELECT segment AS old_segment, persona AS new_segment, count(*) AS customers, sum(monetary) AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY segment) AS share
FROM {SCORED} JOIN dim_customers USING (customer_id) GROUP BY segment, persona"""

PERSONA_HISTORY = f"""
WITH month_ends AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(sale_date)), max(sale_date), INTERVAL 1 MONTH)))
               AS ends
    FROM fact_sales),
snapshots AS (
    SELECT customer_id, ends, ends - max(sale_date) + 1 AS recency, count(*) AS frequency, {REVENUE}::DOUBLE AS monetary
    FROM fact_sales JOIN month_ends ON sale_date <= ends GROUP BY customer_id, ends),
stretches AS (
    SELECT customer_id, ends, persona,
           row_number() OVER (PARTITION BY customer_id ORDER BY ends)
               - row_number() OVER (PARTITION BY customer_id, persona ORDER BY ends) AS stretch
    FROM {rank_centroids("snapshots", "customer_id, ends")} WHERE place = 1)
SELECT customer_id, min(ends) AS valid_from,
       lead(min(ends)) OVER (PARTITION BY customer_id ORDER BY min(ends)) AS valid_to, persona, count(*) AS months
FROM stretches GROUP BY customer_id, persona, stretch"""
