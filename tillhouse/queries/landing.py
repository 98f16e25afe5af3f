"""Queries for warehouse setup, file ingestion and staging."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import MODELS, NORMALIZED, STANDALONE_STAR, DateDimension
from tillhouse.operators.stacking import union_with_label
from tillhouse.plans import catalog, staging
from tillhouse.plans.ingest import ingest_uploads
from tillhouse.queries.trial import TRIAL_SETTINGS, read, read_landing, sandbox
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    LANDING_SALES,
    LOCATION_FIELDS,
    MEASURES,
    SALES_FILES,
    SOURCE_FIELDS,
)


def create_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Create a new star schema over the landed lines and list its tables and views."""
    warehouse = sandbox(spark, root)
    warehouse.overwrite(LANDING_SALES, read_landing(spark, root).select(*SOURCE_FIELDS))
    views = staging.define_staging_views(
        warehouse.read(LANDING_SALES), staging.STAR_SOURCES
    )
    catalog.create_tables(warehouse, STANDALONE_STAR)
    return catalog.list_objects(warehouse, views)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count the rows in each landing, dimension and fact table listed in the warehouse."""
    warehouse = Warehouse(spark, root)
    pipeline_tables = {
        LANDING_SALES,
        *(step.table for model in MODELS.values() for step in model.steps),
    }
    return catalog.count_rows(
        warehouse, [table for table in warehouse.tables() if table in pipeline_tables]
    )


def browse_tables_by_sql(spark: SparkSession, root: str) -> DataFrame:
    """Count non-null values per column of the landing and model tables via the SQL interface."""
    run_sql = partial(catalog.run_sql, Warehouse(spark, root))
    steps = [step for model in MODELS.values() for step in model.steps]
    model_tables = {
        step.table.name for step in steps if not isinstance(step, DateDimension)
    }
    catalog_tables = {table.tableName for table in run_sql("SHOW TABLES").collect()}
    non_null_counts = {}
    for name in sorted(catalog_tables & {LANDING_SALES.name, *model_tables}):
        columns = [column.col_name for column in run_sql(f"DESCRIBE {name}").collect()]
        count_exprs = ", ".join(
            f"count(`{column}`) AS `{column}`" for column in columns
        )
        non_null_counts[name] = run_sql(f"SELECT {count_exprs} FROM {name}").unpivot(
            [], None, "column_name", "filled_rows"
        )
    return union_with_label("table_name", non_null_counts)


def ingest_csv_files(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the uploaded CSV files and return the landed records with their source file names."""
    warehouse = sandbox(spark, root)
    ingest_uploads(warehouse, *read(spark, root, SALES_FILES), TRIAL_SETTINGS.load_time)
    return warehouse.read(LANDING_SALES).select("file_name", *SOURCE_FIELDS)


def stage_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stage all landed lines for the fact loads: trim values, cast types and derive cost."""
    return staging.stage_lines(read_landing(spark, root)).select(
        "line_id", *staging.SALE_COLUMNS
    )


def stage_sales_preview(spark: SparkSession, root: str, lines: int = 10) -> DataFrame:
    """Preview the first staged lines before a load."""
    preview = staging.stage_lines(
        staging.get_first_lines(read_landing(spark, root), lines)
    )
    return preview.select("line_id", *staging.SALE_COLUMNS).drop(*LOCATION_FIELDS)


def stage_dimension_sources(spark: SparkSession, root: str) -> DataFrame:
    """Populate staging tables for the four star schema dimensions and return their members."""
    return _stage_members(spark, root, staging.STAR_SOURCES)


def stage_hierarchy_sources(spark: SparkSession, root: str) -> DataFrame:
    """Populate staging tables for the normalized model's parent levels and return their members."""
    return _stage_members(spark, root, staging.HIERARCHY_SOURCES)


def preaggregate_sales(spark: SparkSession, root: str) -> DataFrame:
    """Populate the fact staging table with lines aggregated per sale, before any key lookups."""
    warehouse = sandbox(spark, root)
    table = staging.write_sales_table(
        warehouse, read_landing(spark, root), NORMALIZED.fact
    )
    key_columns = ["order_id", "customer_id", "product_id", "city_name", "postal_code"]
    sales = warehouse.read(table).withColumnRenamed("city", "city_name")
    return sales.select(*key_columns, "order_date", "ship_date", "ship_mode", *MEASURES)


def _stage_members(
    spark: SparkSession, root: str, sources: staging.Sources
) -> DataFrame:
    warehouse = sandbox(spark, root)
    staging_tables = staging.write_member_tables(
        warehouse, read_landing(spark, root), sources
    )
    return union_with_label(
        "dimension",
        {name: warehouse.read(table) for name, table in staging_tables.items()},
    )
