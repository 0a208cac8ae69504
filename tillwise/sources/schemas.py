"""Table definitions for the star schema, the raw extracts and the saved model."""

from __future__ import annotations

from dataclasses import dataclass

# Segment for customers who have not been assigned a persona.
DEFAULT_SEGMENT = "Unsegmented"

# Each raw row's sequence number in the landing log. Higher is later; rows with the same number are duplicates.
ARRIVAL_SEQ = "arrival_seq"

Columns = dict[str, str]


@dataclass(frozen=True, eq=False)
class StarTable:
    """A star schema table definition, with its constraints and the raw extract it is loaded from."""

    name: str
    extract: str
    key: str
    columns: Columns
    optional: tuple[str, ...] = ()
    also_unique: tuple[str, ...] = ()

    @property
    def required(self) -> list[str]:
        return [column for column in self.columns if column not in self.optional]

    @property
    def unique(self) -> list[str]:
        return [self.key, *self.also_unique]


CUSTOMERS = StarTable(
    name="dim_customers",
    extract="raw_customers",
    key="customer_id",
    columns={
        "customer_id": "bigint",
        "customer_name": "string",
        "email": "string",
        "segment": "string",
        "joined_date": "date",
    },
    optional=("segment",),
    also_unique=("email",),
)
PRODUCTS = StarTable(
    name="dim_products",
    extract="raw_products",
    key="product_id",
    columns={
        "product_id": "bigint",
        "product_name": "string",
        "category": "string",
        "price": "double",
    },
)
SALES = StarTable(
    name="fact_sales",
    extract="raw_sales",
    key="sale_id",
    columns={
        "sale_id": "bigint",
        "customer_id": "bigint",
        "product_id": "bigint",
        "units_sold": "bigint",
        "total_price": "double",
        "sale_date": "date",
    },
)
STAR_TABLES = (CUSTOMERS, PRODUCTS, SALES)

# PCA coordinates that segmentation adds to the customer table.
CHART_COLUMNS: Columns = {"pca_1": "double", "pca_2": "double"}

MODEL_FEATURES = "model_features"
MODEL_CENTROIDS = "model_centroids"
QUARANTINE = "quarantine"

TABLE_SCHEMAS: dict[str, Columns] = {
    CUSTOMERS.name: CUSTOMERS.columns | CHART_COLUMNS,
    PRODUCTS.name: PRODUCTS.columns,
    SALES.name: SALES.columns,
    CUSTOMERS.extract: CUSTOMERS.columns
    | {"joined_date": "string", ARRIVAL_SEQ: "bigint"},
    PRODUCTS.extract: PRODUCTS.columns | {ARRIVAL_SEQ: "bigint"},
    SALES.extract: SALES.columns
    | {
        "units_sold": "double",
        "sale_date": "string",
        "received_at": "timestamp_ntz",
        ARRIVAL_SEQ: "bigint",
    },
    MODEL_FEATURES: {
        "feature": "string",
        "center": "double",
        "spread": "double",
        "loading_1": "double",
        "loading_2": "double",
    },
    MODEL_CENTROIDS: {
        "cluster_id": "bigint",
        "persona": "string",
        "z_recency": "double",
        "z_frequency": "double",
        "z_monetary": "double",
    },
    QUARANTINE: {
        "table_name": "string",
        ARRIVAL_SEQ: "bigint",
        "reason": "string",
        "record": "string",
    },
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
