"""Row-level validation of raw extracts before they are loaded into the star schema.

``screen_customers``, ``validate_products`` and ``screen_sales`` return the cleaned latest version of every id with a
rejection ``reason``, which is null for an accepted row and otherwise the first of these that applies:

``already_stored``  the id already exists in the store; a load never updates existing rows
``missing_value``   a required name, email, category or foreign key is null
``bad_date``        the date string does not start with a valid date
``no_price``        neither the product nor its category has a price, or a sale's product is not in the catalog
``no_units``        the quantity is missing with no median to impute, or is too large to store
``email_taken``     the email address belongs to another customer

The quarantine also holds rows with ``no_id`` and those ``superseded`` by a later version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    lit,
    struct,
    to_json,
    when,
)

from tillwise.functions.dates import parse_iso_date
from tillwise.operators.cleaning import (
    impute_group_mean,
    impute_median,
    latest_versions,
    normalize_dates,
    truncate_quantity,
)
from tillwise.operators.relational import (
    attach,
    flag_matching_keys,
    build_bloom_filter,
    build_duplicate_key_filter,
    union_by_name,
    filter_to_key_range,
)
from tillwise.sources.schemas import (
    ARRIVAL_SEQ,
    TABLE_SCHEMAS,
    DEFAULT_SEGMENT,
    SALES,
    StarTable,
    to_ddl,
)
from tillwise.sources.scratch import COMPACT_CODEC, materialize

ALREADY_STORED = "already_stored"

RECORD_FORMAT = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def first_rejection_reason(**rules: Column | str) -> Column:
    """Return the name of the first matching rule (a Column or SQL predicate), or null if none matches."""
    conditions = {
        name: expr(rule) if isinstance(rule, str) else rule
        for name, rule in rules.items()
    }
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.filter("reason IS NULL")


def parse_customers(raw: DataFrame) -> DataFrame:
    """Parse ``joined_date`` and fill null segments with the default."""
    return normalize_dates(raw, "joined_date").fillna({"segment": DEFAULT_SEGMENT})


def clean_customers(raw: DataFrame) -> DataFrame:
    """Return the latest parsed version of each customer, materialized because the email check reads it twice."""
    return materialize(
        latest_versions(parse_customers(raw), "customer_id"), COMPACT_CODEC
    )


def reject_duplicate_emails(validated: DataFrame, stored: DataFrame) -> DataFrame:
    """Reject rows whose email belongs to another customer: the stored owner if any, otherwise the lowest accepted id.

    Ownership is resolved with an aggregation, and only conflicting emails are joined back. These are usually few enough
    to broadcast; otherwise a placeholder email shared by millions of rows is split like any other skewed key.
    """
    candidates = [
        stored.selectExpr("email", "customer_id AS holder"),
        filter_accepted(validated).selectExpr("email", "customer_id AS claimant"),
    ]
    owner = coalesce(F.min("holder"), F.min("claimant")).alias("_owner")
    owners = (
        union_by_name(candidates)
        .groupBy("email")
        .agg(owner, F.min("claimant").alias("low"), F.max("claimant").alias("high"))
    )
    conflicts = materialize(
        owners.filter("low <> _owner OR high <> _owner").select("email", "_owner")
    )
    reason = coalesce(
        "reason", first_rejection_reason(email_taken="customer_id <> _owner")
    )
    return (
        attach(validated, conflicts, "email")
        .withColumn("reason", reason)
        .drop("_owner")
    )


def screen_customers(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Validate a customer extract for appending to ``stored``."""
    customers = flag_matching_keys(
        clean_customers(raw), stored, "customer_id", "_id_stored"
    )
    reason = first_rejection_reason(
        already_stored="_id_stored",
        missing_value="customer_name IS NULL OR email IS NULL",
        bad_date="joined_date IS NULL",
    )
    return materialize(
        reject_duplicate_emails(
            customers.withColumn("reason", reason).drop("_id_stored"), stored
        )
    )


def validate_products(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Validate a product extract for appending to ``stored``, imputing missing prices with the extract's category means."""
    products = impute_group_mean(
        latest_versions(raw, "product_id"), "price", "category"
    )
    reason = first_rejection_reason(
        already_stored="_id_stored",
        missing_value="product_name IS NULL OR category IS NULL",
        no_price="price IS NULL",
    )
    validated = flag_matching_keys(
        products, stored, "product_id", "_id_stored"
    ).withColumn("reason", reason)
    return materialize(validated.drop("_id_stored", "imputed"))


def screen_sales(raw: DataFrame, stored: DataFrame, products: DataFrame) -> DataFrame:
    """Validate a sales extract for appending to ``stored``, imputing missing units and taking prices from ``products``.

    The shuffles run once, on as few and as narrow columns as possible; the median uses their materialized output.
    """
    versions = normalize_dates(raw.drop("total_price", "received_at"), "sale_date")
    sales = flag_matching_keys(
        latest_versions(versions, "sale_id"),
        filter_to_key_range(stored, raw, "sale_id"),
        "sale_id",
        "_id_stored",
    )
    sales = materialize(
        sales.join(products.select("product_id", "price"), "product_id", "left")
    )
    reason = first_rejection_reason(
        already_stored="_id_stored",
        missing_value="customer_id IS NULL OR product_id IS NULL",
        bad_date="sale_date IS NULL",
        no_price="price IS NULL",
        no_units="units_sold IS NULL",
    )
    derived_columns = {"total_price": expr("units_sold * price"), "reason": reason}
    return (
        impute_median(sales, "units_sold")
        .withColumns(derived_columns)
        .drop("_id_stored", "imputed", "price")
    )


def get_rejected_rows(
    raw: DataFrame, validated: DataFrame, table: StarTable
) -> DataFrame:
    """Return the rejected raw rows with all their original columns and a ``reason``.

    Few ids are rejected or have multiple versions, so a Bloom filter on those ids prunes nearly all other rows before
    the join. Rows with a null id bypass the join.
    """
    affected = validated.filter(f"reason IS NOT NULL OR first_arrival < {ARRIVAL_SEQ}")
    outcomes = affected.select(table.key, col(ARRIVAL_SEQ).alias("_latest"), "reason")
    candidates = raw.filter(
        col(table.key).isNotNull() & build_bloom_filter(outcomes, table.key)
    )
    reason = coalesce(
        first_rejection_reason(superseded=f"{ARRIVAL_SEQ} < _latest"), "reason"
    )
    matched = (
        attach(candidates, outcomes, table.key, how="inner")
        .withColumn("reason", reason)
        .drop("_latest")
    )
    null_key_rows = raw.filter(col(table.key).isNull()).withColumn(
        "reason", lit("no_id")
    )
    return matched.filter("reason IS NOT NULL").unionByName(null_key_rows)


def quarantine_records(validated: DataFrame, table: StarTable) -> DataFrame:
    """Convert rejected raw rows to deduplicated quarantine records, with the original row serialized as JSON."""
    columns = list(TABLE_SCHEMAS[table.extract])
    return (
        validated.filter("reason IS NOT NULL")
        .select(*columns, "reason")
        .distinct()
        .select(
            lit(table.extract).alias("table_name"),
            ARRIVAL_SEQ,
            "reason",
            to_json(struct(*columns), RECORD_FORMAT).alias("record"),
        )
    )


def restore_quarantined_records(quarantine: DataFrame, table: StarTable) -> DataFrame:
    """Deserialize one extract's quarantined rows to the raw schema plus ``reason``, so they can be fixed and reloaded."""
    schema = to_ddl(TABLE_SCHEMAS[table.extract])
    records = quarantine.filter(col("table_name") == table.extract)
    return records.select(
        from_json("record", schema, RECORD_FORMAT).alias("raw"), "reason"
    ).select("raw.*", "reason")


def _sale_rejection_reason(no_price: Column, units: Column) -> Column:
    return first_rejection_reason(
        no_id="sale_id IS NULL",
        missing_value="customer_id IS NULL OR product_id IS NULL",
        bad_date=parse_iso_date("sale_date").isNull(),
        no_price=no_price,
        no_units=units.isNull(),
    )


def validate_raw_sales(
    raw_sales: DataFrame, products: DataFrame, fallback_units: float | None
) -> DataFrame:
    """Add integer ``units``, the product's ``price`` and ``category``, and a ``reason`` if invalid, to every raw sale.

    Merges and streams validate each record independently, so an invalid correction never supersedes a valid sale.
    """
    reason = _sale_rejection_reason(col("price").isNull(), col("units"))
    priced = attach(
        raw_sales, products.select("product_id", "price", "category"), "product_id"
    )
    return priced.withColumn(
        "units", truncate_quantity("units_sold", fallback_units)
    ).withColumn("reason", reason)


def maybe_invalid_sale(
    raw_sales: DataFrame, products: DataFrame, fallback_units: float | None
) -> Column:
    """Return a predicate matching every record that :func:`validate_raw_sales` rejects, with few false positives.

    It references only raw columns, so Spark applies it before shuffling full raw rows for the product join.
    """
    prices = (
        raw_sales.select("product_id").distinct().join(products, "product_id", "left")
    )
    unpriced = materialize(prices.filter("price IS NULL").select("product_id"))
    units = truncate_quantity("units_sold", fallback_units)
    return _sale_rejection_reason(
        build_bloom_filter(unpriced, "product_id"), units
    ).isNotNull()


def maybe_duplicate_sale(raw_sales: DataFrame, products: DataFrame) -> Column:
    """Return a predicate matching every validated record with a duplicate sale id, with few false positives.

    Duplicates occur when a sale id is redelivered or when its product appears more than once in ``products``.
    """
    return build_duplicate_key_filter(
        raw_sales, "sale_id"
    ) | build_duplicate_key_filter(products, "product_id")


def get_latest_valid_sales(
    validated: DataFrame, *extra_columns: str, contested: Column | None = None
) -> DataFrame:
    """Return each sale's latest valid record, with the fact table columns, arrival sequence and ``extra_columns``.

    If ``contested`` is given (see :func:`maybe_duplicate_sale`), only matching rows are shuffled; the rest are unique.
    """
    cleaned_columns = {
        "units_sold": col("units"),
        "total_price": expr("units * price"),
        "sale_date": parse_iso_date("sale_date"),
    }
    valid_sales = (
        filter_accepted(validated)
        .withColumns(cleaned_columns)
        .select(*SALES.columns, ARRIVAL_SEQ, *extra_columns)
    )
    if contested is None:
        return latest_versions(valid_sales, "sale_id").drop("first_arrival")
    deduplicated = latest_versions(valid_sales.filter(contested), "sale_id").drop(
        "first_arrival"
    )
    return deduplicated.unionByName(valid_sales.filter(~contested))


def validate_customer_versions(raw_customers: DataFrame) -> DataFrame:
    """Validate each raw customer row independently, adding a ``reason`` if it is invalid."""
    reason = first_rejection_reason(
        no_id="customer_id IS NULL",
        missing_value="customer_name IS NULL OR email IS NULL",
        bad_date=parse_iso_date("joined_date").isNull(),
    )
    return raw_customers.withColumn("reason", reason)
