"""SQL fragments shared by multiple queries."""


def exact_sum(expr: str) -> str:
    """Return SQL that sums an expression as a decimal to avoid floating-point error."""
    return f"sum(({expr})::DECIMAL(28, 10))"


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_date(expr: str) -> str:
    """Return SQL that parses a string's leading ``YYYY-MM-DD`` date, yielding null if it is missing or invalid."""
    well_formed = f"regexp_matches({expr}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} NOT LIKE '0000%'"
    return f"CASE WHEN {well_formed} THEN try_cast(left({expr}, 10) AS DATE) END"


def latest_per_key(relation: str, key: str) -> str:
    """Return a subquery that deduplicates by key, keeping the latest row by ``arrival_seq`` and dropping null keys."""
    row_number = f"row_number() OVER (PARTITION BY {key} ORDER BY arrival_seq DESC)"
    return (
        f"(SELECT * FROM {relation} WHERE {key} IS NOT NULL QUALIFY {row_number} = 1)"
    )


def rank_centroids(relation: str, key: str) -> str:
    """Return a subquery that scales RFM rows with the saved model and ranks its centroids (``place`` 1 is nearest)."""
    scaled_columns = ", ".join(
        f"(SELECT (r.{feature} - center) / spread FROM model_features WHERE feature = '{feature}') AS {alias}"
        for feature, alias in (("recency", "x"), ("frequency", "y"), ("monetary", "z"))
    )
    return f"""(
    SELECT s.*, cluster_id, persona, (x - z_recency) ** 2 + (y - z_frequency) ** 2 + (z - z_monetary) ** 2 AS squared,
           row_number() OVER (PARTITION BY {key} ORDER BY squared, cluster_id) AS place
    FROM (SELECT r.*, {scaled_columns} FROM {relation} r) s, model_centroids)"""


REVENUE = exact_sum("total_price")
MONTH = "strftime(sale_date, '%Y-%m')"
PERSONA_NAMES = (
    "('VIP Champions', 'Loyal Customers', 'New Customers', 'At Risk / Hibernating')"
)

RFM = f"""(
    SELECT customer_id, (SELECT max(sale_date) FROM fact_sales) - max(sale_date) + 1 AS recency,
           count(*) AS frequency, {REVENUE}::DOUBLE AS monetary, round({REVENUE}, 2) AS cents
    FROM fact_sales GROUP BY customer_id)"""

SCORED = f"(SELECT * FROM {rank_centroids(RFM, 'customer_id')} WHERE place = 1)"

_VALID_RAW_SALES = f"""(
    SELECT sale_id, customer_id, product_id,
           trunc(coalesce({finite_or_null("r.units_sold")}, (SELECT median(units_sold) FROM fact_sales)))::BIGINT AS units,
           {parse_date("sale_date")} AS sold_on, price, category, arrival_seq
    FROM raw_sales r JOIN dim_products USING (product_id)
    WHERE customer_id IS NOT NULL AND sold_on IS NOT NULL)"""

VALID_SALES = f"""(
    SELECT sale_id, customer_id, product_id, units AS units_sold, units * price AS total_price, sold_on AS sale_date,
           category
    FROM {latest_per_key(_VALID_RAW_SALES, "sale_id")})"""
