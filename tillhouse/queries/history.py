"""Queries for history replay, backfill and repair, and point-in-time views of the warehouse."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.actions import ACTION, UPDATED, action_is
from tillhouse.functions.versions import VERSION_COLUMNS
from tillhouse.model import CITY, CUSTOMER, NORMALIZED, PRODUCT, SUBCATEGORY
from tillhouse.operators.stacking import union_with_label
from tillhouse.plans import backfill, maintenance, repairs
from tillhouse.plans.migration import migrate_star
from tillhouse.plans.replay import summarize_replay
from tillhouse.queries.loads import (
    FACT_DIMENSIONS,
    NORMALIZED_DIMENSIONS,
    read_sales_with_business_keys,
)
from tillhouse.queries.trial import (
    TRIAL_SETTINGS,
    read,
    read_landing,
    sandbox,
    run_trial_load,
    with_effective_to_as_string,
)
from tillhouse.reports import wide
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    DIM_CUSTOMER,
    DIM_NAMES,
    DIM_PRODUCT,
    DIM_SUBCATEGORY,
    FACT_SALES,
    MEASURES,
)

_REPLAY_SETTINGS = replace(TRIAL_SETTINGS, per_delivery=True)
_SALE_KEY_COLUMNS = ("order_id", "customer_id", "product_id", "city", "postal_code")
_NEW_YEARS_DAYS = tuple(date(year, 1, 1) for year in range(2023, 2027))


def replay_product_loads(spark: SparkSession, root: str) -> DataFrame:
    """Replay all deliveries into the product hierarchy and summarize the changes per delivery."""
    hierarchy_tables = (DIM_NAMES, DIM_SUBCATEGORY, DIM_PRODUCT)
    levels = ["category", "subcategory", "product"]
    warehouse = run_trial_load(
        spark,
        root,
        NORMALIZED,
        *hierarchy_tables,
        settings=_REPLAY_SETTINGS,
        only=levels,
    )
    return summarize_replay(
        warehouse, [SUBCATEGORY, PRODUCT], read_landing(spark, root)
    )


def replay_whole_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Replay all deliveries into the full normalized model and return all fact rows.

    Each fact has the measures from its last delivery and the dimension versions from its first.
    """
    tables = (*NORMALIZED_DIMENSIONS, FACT_SALES)
    sales = read_sales_with_business_keys(
        run_trial_load(spark, root, NORMALIZED, *tables, settings=_REPLAY_SETTINGS)
    )
    grain_columns = (*_SALE_KEY_COLUMNS, "order_date_key", "ship_date_key", "ship_mode")
    return sales.select(*grain_columns, *NORMALIZED.fact.member_keys, *MEASURES, ACTION)


def backfill_customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild customer history from all deliveries, with one version effective at a time."""
    warehouse = sandbox(spark, root)
    backfill.rebuild_customer_history(warehouse, read_landing(spark, root))
    return with_effective_to_as_string(warehouse.read(backfill.REBUILT_CUSTOMERS))


def backfill_facts(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild sales from all deliveries, with the latest measures and first-landed customer data."""
    warehouse = sandbox(spark, root)
    backfill.rebuild_sales(warehouse, read_landing(spark, root))
    return warehouse.read(backfill.REBUILT_SALES).select(
        *(*_SALE_KEY_COLUMNS, "order_date", "ship_date", "ship_mode"),
        *(
            "first_loaded_at",
            "last_loaded_at",
            "deliveries",
            "customer_name",
            "segment",
        ),
        *MEASURES,
    )


def compact_customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Merge customer versions with no attribute changes and return the remaining versions."""
    warehouse = sandbox(spark, root, DIM_CUSTOMER, FACT_SALES)
    return with_effective_to_as_string(
        maintenance.compact_history(warehouse, CUSTOMER, NORMALIZED.fact)
    )


def roll_back_customer_loads(
    spark: SparkSession, root: str, restore_point: datetime = datetime(2025, 7, 1)
) -> DataFrame:
    """Roll back customer loads after the restore point and return the action for each version."""
    warehouse = sandbox(spark, root, DIM_CUSTOMER, FACT_SALES)
    version_actions = maintenance.roll_back(
        warehouse, CUSTOMER, NORMALIZED.fact, restore_point
    )
    return with_effective_to_as_string(version_actions).select(
        "customer_key", "customer_id", ACTION, *VERSION_COLUMNS, "stranded_facts"
    )


def repair_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Repair gaps and overlaps in all four SCD Type 2 dimensions and flag the changed rows."""
    dimensions = (CITY, SUBCATEGORY, PRODUCT, CUSTOMER)
    warehouse = sandbox(spark, root, *[dimension.table for dimension in dimensions])
    repairs.repair_history(warehouse, dimensions)
    repaired_by_table = {
        dimension.table.name: warehouse.read_with_actions(dimension.table).select(
            F.col(dimension.key).alias("surrogate_key"),
            *VERSION_COLUMNS,
            action_is(UPDATED).alias("changed"),
        )
        for dimension in dimensions
    }
    return with_effective_to_as_string(
        union_with_label("table_name", repaired_by_table)
    )


def remove_doubled_facts(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicate the sales fact table and return the result."""
    warehouse = sandbox(spark, root, *FACT_DIMENSIONS, FACT_SALES)
    return repairs.deduplicate_facts(warehouse, NORMALIZED.fact)


def migrate_star_to_normalized(spark: SparkSession, root: str) -> DataFrame:
    """Migrate the star schema to a new normalized warehouse and return its flattened facts."""
    target = sandbox(spark, root)
    migrate_star(Warehouse(spark, root), target, TRIAL_SETTINGS.load_time)
    return wide.flatten_sales(target, NORMALIZED).select(
        *("order_id", "customer_key", "product_key", "city_key"),
        *("order_date_key", "ship_date_key", "ship_mode"),
        *("customer_id", "customer_name", "segment"),
        *("product_id", "product_name", "sub_category", "category"),
        *("city", "postal_code", "state"),
        *MEASURES,
    )


def facts_as_of_order_date(spark: SparkSession, root: str) -> DataFrame:
    """Compare each fact's stored customer and product versions with those as of its order date."""
    facts, customers, products = read(
        spark, root, FACT_SALES, DIM_CUSTOMER, DIM_PRODUCT
    )
    return wide.with_keys_as_of_order(
        facts, {CUSTOMER: customers, PRODUCT: products}
    ).select(
        *("order_id", "order_date_key", "customer_key", "product_key"),
        *("as_of_customer_key", "as_of_product_key", "moved", "revenue"),
    )


def product_hierarchy_as_of(
    spark: SparkSession, root: str, days: tuple[date, ...] = _NEW_YEARS_DAYS
) -> DataFrame:
    """Return the product catalog as of each date in ``days`` (year boundaries by default)."""
    return wide.product_catalog_as_of(
        *read(spark, root, DIM_PRODUCT, DIM_SUBCATEGORY, DIM_NAMES), days
    )
