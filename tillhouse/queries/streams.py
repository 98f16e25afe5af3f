"""Queries that run each streaming job until it has processed all available input."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import tables
from tillhouse.model import CUSTOMER, FLAT_PRODUCT, Dimension
from tillhouse.plans.dimensions import get_highest_key
from tillhouse.plans.ingest import UPLOAD_HISTORY
from tillhouse.queries.loads import FACT_DIMENSIONS
from tillhouse.queries.trial import sandbox, with_effective_to_as_string
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import dimensions, facts, landing
from tillhouse.streaming.runner import read_parquet_stream
from tillhouse.tables import LANDING_SALES, PRODUCT_FIELDS, SOURCE_FIELDS, Table


def stream_csv_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest uploads as they arrive and return the status of each file."""
    warehouse = sandbox(spark, root)
    landing.start_ingest_stream(
        warehouse, _read_table_stream(spark, root, tables.SALES_FILES)
    ).awaitTermination()
    return warehouse.read(UPLOAD_HISTORY, missing_ok=True).drop(
        "loaded_at", "arrived_at", "digest"
    )


def stream_distinct_lines(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicate the landing stream, dropping redelivered lines."""
    warehouse = sandbox(spark, root)
    landing.start_deduplication_stream(
        warehouse, _read_table_stream(spark, root)
    ).awaitTermination()
    return warehouse.read(landing.DISTINCT_LINES, missing_ok=True).select(
        *SOURCE_FIELDS
    )


def stream_customer_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Stream SCD2 changes into the customer dimension and return the new versions."""
    warehouse = sandbox(spark, root, tables.DIM_NAMES, CUSTOMER.table)
    is_existing = _is_existing_key(warehouse, CUSTOMER)
    dimensions.start_scd2_stream(
        warehouse, _read_table_stream(spark, root), CUSTOMER
    ).awaitTermination()
    return with_effective_to_as_string(
        warehouse.read(CUSTOMER.table).filter(~is_existing)
    )


def stream_star_product_merge(spark: SparkSession, root: str) -> DataFrame:
    """Stream SCD1 upserts into the star schema's product dimension and return its final state."""
    warehouse = sandbox(spark, root, FLAT_PRODUCT.table)
    prior_key = F.when(
        _is_existing_key(warehouse, FLAT_PRODUCT), F.col("product_key")
    ).alias("prior_key")
    dimensions.start_scd1_stream(
        warehouse, _read_table_stream(spark, root), FLAT_PRODUCT
    ).awaitTermination()
    products = dimensions.with_source_line_id(warehouse.read(FLAT_PRODUCT.table))
    return products.select(
        "product_key", prior_key, *PRODUCT_FIELDS, dimensions.SOURCE_LINE_COLUMN
    )


def stream_fact_merge(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the stream into a sales fact table, with later deliveries overriding earlier ones."""
    warehouse = sandbox(spark, root, *FACT_DIMENSIONS)
    facts.start_live_sales_stream(
        warehouse, _read_table_stream(spark, root)
    ).awaitTermination()
    return warehouse.read(facts.LIVE_SALES, missing_ok=True)


def stream_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate streamed revenue by order date and segment, counting very late lines separately."""
    warehouse = sandbox(spark, root, tables.STAR_CUSTOMER)
    facts.start_daily_revenue_stream(
        warehouse, _read_table_stream(spark, root)
    ).awaitTermination()
    return warehouse.read(facts.DAILY_REVENUE, missing_ok=True)


def _read_table_stream(
    spark: SparkSession, root: str, source: Table = LANDING_SALES
) -> DataFrame:
    """Read the files in a table's current snapshot as a stream."""
    folders = Warehouse(spark, root).snapshot(source, missing_ok=False).folders
    return reduce(
        DataFrame.union,
        [read_parquet_stream(spark, f.path, source.schema) for f in folders],
    )


def _is_existing_key(warehouse: Warehouse, dimension: Dimension) -> Column:
    """Return a predicate matching surrogate keys already assigned at the time of the call."""
    return F.col(dimension.key) <= get_highest_key(warehouse, dimension)
