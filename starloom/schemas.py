"""Schema definitions for the raw table, the star schema and the marts.

Each table schema is an ordered mapping from column name to Spark SQL type.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starloom.errors import SchemaError

Columns = Mapping[str, str]

# The source columns of a sale, in file order. An integer denotes a string of that declared length.
_SOURCE_COLUMN_SPECS: dict[str, str | int] = {
    "id": "bigint",
    "customer_first_name": 100,
    "customer_last_name": 100,
    "customer_age": "int",
    "customer_email": 200,
    "customer_country": 100,
    "customer_postal_code": 20,
    "customer_pet_type": 50,
    "customer_pet_name": 100,
    "customer_pet_breed": 100,
    "seller_first_name": 100,
    "seller_last_name": 100,
    "seller_email": 200,
    "seller_country": 100,
    "seller_postal_code": 20,
    "product_name": 100,
    "product_category": 50,
    "product_price": "decimal(12,2)",
    "product_quantity": "int",
    "sale_date": 20,
    "sale_customer_id": "bigint",
    "sale_seller_id": "bigint",
    "sale_product_id": "bigint",
    "sale_quantity": "int",
    "sale_total_price": "decimal(14,2)",
    "store_name": 200,
    "store_location": 200,
    "store_city": 200,
    "store_state": 200,
    "store_country": 100,
    "store_phone": 50,
    "store_email": 200,
    "pet_category": 50,
    "product_weight": "decimal(12,2)",
    "product_color": 50,
    "product_size": 20,
    "product_brand": 100,
    "product_material": 100,
    "product_description": "string",
    "product_rating": "decimal(4,1)",
    "product_reviews": "int",
    "product_release_date": 20,
    "product_expiry_date": 20,
    "supplier_name": 200,
    "supplier_contact": 200,
    "supplier_email": 200,
    "supplier_phone": 50,
    "supplier_address": 200,
    "supplier_city": 200,
    "supplier_country": 100,
}

DECLARED_LENGTHS = {
    name: spec for name, spec in _SOURCE_COLUMN_SPECS.items() if isinstance(spec, int)
}
SOURCE_COLUMNS = {
    name: spec if isinstance(spec, str) else "string"
    for name, spec in _SOURCE_COLUMN_SPECS.items()
}
RAW_COLUMNS = {"file_id": "bigint", **SOURCE_COLUMNS}
LOADED_COLUMNS = {**RAW_COLUMNS, "loaded_at": "timestamp_ntz"}

# Maps each source date string column to the name of its parsed date column.
DATE_TEXT_COLUMNS = {
    "sale_date": "sale_date_parsed",
    "product_release_date": "release_date_parsed",
    "product_expiry_date": "expiry_date_parsed",
}

MAX_PLAUSIBLE_AGE = 120


@dataclass(frozen=True)
class Dimension:
    """A dimension with one member per distinct combination of attributes in the raw table.

    Key generation depends on the order of ``attributes``: changing it changes every id.
    """

    name: str
    attributes: tuple[str, ...]

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def key_table(self) -> str:
        """The name of the table that stores natural keys for incremental loads."""
        return f"{self.name}_keys"

    @property
    def id_column(self) -> str:
        return f"{self.name}_id"

    @property
    def key_column(self) -> str:
        return f"{self.name}_nk"

    @property
    def sources(self) -> dict[str, str]:
        """The mapping from each attribute to its source column in the raw table."""
        prefixed = {
            attribute: f"{self.name}_{attribute}" for attribute in self.attributes
        }
        return {
            name: raw_col if raw_col in SOURCE_COLUMNS else name
            for name, raw_col in prefixed.items()
        }

    @property
    def attribute_columns(self) -> dict[str, str]:
        return {
            name: "date" if raw_col in DATE_TEXT_COLUMNS else SOURCE_COLUMNS[raw_col]
            for name, raw_col in self.sources.items()
        }

    @property
    def columns(self) -> dict[str, str]:
        return {self.id_column: "bigint", **self.attribute_columns}


# The attributes of each dimension, in key order.
CUSTOMER = Dimension(
    "customer",
    (
        "first_name",
        "last_name",
        "age",
        "email",
        "country",
        "postal_code",
        "pet_type",
        "pet_name",
        "pet_breed",
        "pet_category",
    ),
)
SELLER = Dimension(
    "seller", ("first_name", "last_name", "email", "country", "postal_code")
)
PRODUCT = Dimension(
    "product",
    (
        "name",
        "category",
        "price",
        "quantity",
        "weight",
        "color",
        "size",
        "brand",
        "material",
        "description",
        "rating",
        "reviews",
        "release_date",
        "expiry_date",
    ),
)
STORE = Dimension(
    "store", ("name", "location", "city", "state", "country", "phone", "email")
)
SUPPLIER = Dimension(
    "supplier", ("name", "contact", "email", "phone", "address", "city", "country")
)
DIMENSIONS = (CUSTOMER, SELLER, PRODUCT, STORE, SUPPLIER)

RAW_TABLE = "raw_sales"
DATE_TABLE = "dim_date"
FACT_TABLE = "fact_sales"
REJECTED_TABLE = "rejected_sales"
LOADED_FILES_TABLE = "loaded_files"
QUARANTINED_FILES_TABLE = "held_files"
WITHDRAWN_FILES_TABLE = "withdrawn_files"
# Tracks the source file of each sale.
ORIGINS_TABLE = "sale_origins"

DATE_COLUMNS = {
    "date_id": "bigint",
    "full_date": "date",
    "day": "int",
    "month": "int",
    "year": "int",
    "quarter": "int",
    "day_of_week": "int",
    "month_name": "string",
}

FOREIGN_KEYS = {
    **{dimension.id_column: dimension.table for dimension in DIMENSIONS},
    "date_id": DATE_TABLE,
}
MEASURES = {"sale_quantity": "int", "sale_total_price": "decimal(14,2)"}
FACT_COLUMNS = {
    "sale_id": "bigint",
    **dict.fromkeys(FOREIGN_KEYS, "bigint"),
    **MEASURES,
}

# Dimensions come before the fact table, and the first column of each table is its primary key.
STAR_TABLES: dict[str, Columns] = {
    **{dimension.table: dimension.columns for dimension in DIMENSIONS},
    DATE_TABLE: DATE_COLUMNS,
    FACT_TABLE: FACT_COLUMNS,
}
PRIMARY_KEYS = {table: next(iter(columns)) for table, columns in STAR_TABLES.items()}


@dataclass(frozen=True, eq=False)
class Mart:
    """The name, schema and sort key of an aggregate table."""

    table: str
    columns: Columns
    sort_key: tuple[str, ...]


# The columns and the sort key of each mart.
PRODUCT_MART = Mart(
    "mart_sales_by_product",
    {
        "product_id": "bigint",
        "product_name": "string",
        "product_category": "string",
        "product_brand": "string",
        "total_quantity_sold": "bigint",
        "total_revenue": "double",
        "avg_price": "double",
        "avg_rating": "double",
        "avg_reviews": "double",
        "product_rank": "int",
    },
    sort_key=("product_category", "total_revenue", "product_id"),
)
CUSTOMER_MART = Mart(
    "mart_sales_by_customer",
    {
        "customer_id": "bigint",
        "customer_name": "string",
        "customer_email": "string",
        "customer_country": "string",
        "customer_age": "int",
        "total_purchases": "bigint",
        "total_spent": "double",
        "avg_check": "double",
        "customer_rank": "int",
    },
    sort_key=("customer_country", "total_spent", "customer_id"),
)
TIME_MART = Mart(
    "mart_sales_by_time",
    {
        "year": "int",
        "month": "int",
        "month_name": "string",
        "quarter": "int",
        "total_sales": "bigint",
        "total_revenue": "double",
        "avg_order_size": "double",
        "avg_order_value": "double",
    },
    sort_key=("year", "month"),
)
STORE_MART = Mart(
    "mart_sales_by_store",
    {
        "store_id": "bigint",
        "store_name": "string",
        "store_city": "string",
        "store_country": "string",
        "total_sales": "bigint",
        "total_revenue": "double",
        "avg_check": "double",
        "store_rank": "int",
    },
    sort_key=("store_country", "total_revenue", "store_id"),
)
SUPPLIER_MART = Mart(
    "mart_sales_by_supplier",
    {
        "supplier_id": "bigint",
        "supplier_name": "string",
        "supplier_country": "string",
        "total_products_sold": "bigint",
        "total_revenue": "double",
        "avg_product_price": "double",
        "supplier_rank": "int",
    },
    sort_key=("supplier_country", "total_revenue", "supplier_id"),
)
QUALITY_MART = Mart(
    "mart_product_quality",
    {
        "product_id": "bigint",
        "product_name": "string",
        "product_category": "string",
        "product_brand": "string",
        "avg_rating": "double",
        "total_reviews": "bigint",
        "total_sales_qty": "bigint",
        "total_revenue": "double",
        "rating_rank_best": "int",
        "rating_rank_worst": "int",
        "rating_sales_correlation": "double",
    },
    sort_key=("product_category", "avg_rating", "product_id"),
)
MARTS = (
    PRODUCT_MART,
    CUSTOMER_MART,
    TIME_MART,
    STORE_MART,
    SUPPLIER_MART,
    QUALITY_MART,
)

# Built on demand; a refresh writes only the marts in MARTS.
SELLER_MART = Mart(
    "mart_sales_by_seller",
    {
        "seller_id": "bigint",
        "seller_name": "string",
        "seller_country": "string",
        "total_sales": "bigint",
        "customer_count": "bigint",
        "total_revenue": "double",
        "avg_check": "double",
        "seller_rank": "int",
    },
    sort_key=("seller_country", "total_revenue", "seller_id"),
)


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select the columns in schema order and cast them to their declared types."""
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in columns.items())
    )


def require_columns(df: DataFrame, columns: Columns, table: str) -> None:
    """Validate the schema, raising a SchemaError listing any missing, extra or mistyped columns."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name}: expected {columns.get(name, 'no such column')}, found {actual_types.get(name, 'none')}"
        for name in {**columns, **actual_types}
        if columns.get(name) != actual_types.get(name)
    ]
    if mismatches:
        raise SchemaError(f"table {table} has another schema ({'; '.join(mismatches)})")
