"""Warehouse table definitions: names, schemas and partitioning."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The fields of a sales extract, in file order.
SOURCE_FIELDS = (
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "sales",
    "quantity",
    "discount",
    "profit",
)
DATE_FIELDS = ("order_date", "ship_date")
NUMBER_FIELDS = ("sales", "quantity", "discount", "profit")
CUSTOMER_FIELDS = ("customer_id", "customer_name", "segment")
PRODUCT_FIELDS = ("product_id", "product_name", "category", "sub_category")
LOCATION_FIELDS = ("country", "region", "state", "city", "postal_code")
MEASURES = ("quantity", "discount", "revenue", "profit", "cost")

AMOUNT_TYPE = DecimalType(18, 4)
TOTAL_TYPE = DecimalType(28, 4)


@dataclass(frozen=True)
class Table:
    """The definition of a warehouse table.

    A table with a ``schema`` can be created empty; otherwise its schema is inferred from the data
    written to it. ``partition_by`` is a column or SQL expression with integer or boolean values.
    Rows are partitioned by it, so a load can read and rewrite only the affected partitions.
    If it is a column, Spark also prunes partitions for filters and joins on it.
    """

    name: str
    schema: StructType | None = None
    partition_by: str | None = None


def columns(data_type: DataType, *names: str) -> list[StructField]:
    """Return a nullable schema field of type ``data_type`` for each name."""
    return [StructField(name, data_type) for name in names]


def _build_dimension_schema(
    surrogate_key: str, *string_cols: str, parent_key: str | None = None
) -> StructType:
    return StructType(
        columns(LongType(), surrogate_key)
        + columns(StringType(), *string_cols)
        + (columns(LongType(), parent_key) if parent_key else [])
        + columns(BooleanType(), "is_current")
        + columns(TimestampNTZType(), "effective_from", "effective_to")
    )


def _build_fact_schema(location_key: str) -> StructType:
    return StructType(
        columns(StringType(), "order_id")
        + columns(LongType(), "customer_key", "product_key", location_key)
        + columns(LongType(), "order_date_key", "ship_date_key", "ship_mode_key")
        + columns(AMOUNT_TYPE, *MEASURES)
    )


EXTRACT_SCHEMA = StructType(columns(StringType(), *SOURCE_FIELDS))

# Closed versions are immutable, and a correction stays in its sale's order date partition.
BY_CURRENT_FLAG = "is_current"
BY_ORDER_DAY = "order_date_key"
# For use with ``Warehouse.refile`` when daily partitions would produce small files.
BY_ORDER_MONTH = "order_date_key div 100"

SALES_FILES = Table(
    "sales_files",
    StructType(
        columns(StringType(), "file_name")
        + columns(TimestampNTZType(), "arrived_at")
        + columns(StringType(), "body")
    ),
)
LANDING_SALES = Table(
    "landing_sales",
    StructType(
        columns(LongType(), "line_id")
        + columns(TimestampNTZType(), "loaded_at")
        + EXTRACT_SCHEMA.fields
    ),
)

DIM_DATE = Table("dim_date")
DIM_NAMES = Table(
    "dim_names", _build_dimension_schema("member_key", "dimension", "member_name")
)
DIM_CITY = Table(
    "dim_city",
    _build_dimension_schema(
        "city_key", "city_name", "postal_code", parent_key="state_key"
    ),
    BY_CURRENT_FLAG,
)
DIM_SUBCATEGORY = Table(
    "dim_subcategory",
    _build_dimension_schema(
        "subcategory_key", "subcategory_name", parent_key="category_key"
    ),
    BY_CURRENT_FLAG,
)
DIM_PRODUCT = Table(
    "dim_product",
    _build_dimension_schema(
        "product_key", "product_id", "product_name", parent_key="subcategory_key"
    ),
    BY_CURRENT_FLAG,
)
DIM_CUSTOMER = Table(
    "dim_customer",
    _build_dimension_schema(
        "customer_key", "customer_id", "customer_name", parent_key="segment_key"
    ),
    BY_CURRENT_FLAG,
)
FACT_SALES = Table("fact_sales", _build_fact_schema("city_key"), BY_ORDER_DAY)

STAR_CUSTOMER = Table(
    "star_customer", _build_dimension_schema("customer_key", *CUSTOMER_FIELDS)
)
STAR_PRODUCT = Table(
    "star_product", _build_dimension_schema("product_key", *PRODUCT_FIELDS)
)
STAR_LOCATION = Table(
    "star_location", _build_dimension_schema("location_key", *LOCATION_FIELDS)
)
STAR_SALES = Table("star_sales", _build_fact_schema("location_key"), BY_ORDER_DAY)

# A standalone star schema that shares no tables with the normalized model.
D_CUSTOMER = Table("d_customer", STAR_CUSTOMER.schema)
D_PRODUCT = Table("d_product", STAR_PRODUCT.schema)
D_LOCATION = Table("d_location", STAR_LOCATION.schema)
D_SHIP_MODE = Table(
    "d_ship_mode", _build_dimension_schema("ship_mode_key", "ship_mode")
)
D_DATE = Table("d_date")
F_SALES = Table("f_sales", STAR_SALES.schema, BY_ORDER_DAY)

_TABLES_BY_NAME = {
    table.name: table
    for table_group in (
        (SALES_FILES, LANDING_SALES),
        (
            DIM_DATE,
            DIM_NAMES,
            DIM_CITY,
            DIM_SUBCATEGORY,
            DIM_PRODUCT,
            DIM_CUSTOMER,
            FACT_SALES,
        ),
        (STAR_CUSTOMER, STAR_PRODUCT, STAR_LOCATION, STAR_SALES),
        (D_CUSTOMER, D_PRODUCT, D_LOCATION, D_SHIP_MODE, D_DATE, F_SALES),
    )
    for table in table_group
}


def get_table(name: str) -> Table:
    """Return the declared table with this name, or a schemaless, unpartitioned default."""
    return _TABLES_BY_NAME.get(name, Table(name))
