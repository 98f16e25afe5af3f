"""Queries that load individual dimensions and return the resulting table or its changed rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillhouse import model, tables
from tillhouse.functions.actions import ACTION, KEPT, action_is
from tillhouse.model import NORMALIZED, STAR, Dimension, Model
from tillhouse.operators.keys import assign_new_member_keys
from tillhouse.operators.stacking import union_with_label
from tillhouse.plans.dimensions import get_highest_key
from tillhouse.plans.settings import LoadSettings
from tillhouse.plans.staging import trim_lines
from tillhouse.queries.trial import (
    TRIAL_SETTINGS,
    read_loaded_dimension,
    read_landing,
    sandbox,
    run_trial_load,
)
from tillhouse.reports.wide import with_product_hierarchy
from tillhouse.sources.scratch import ScratchDir
from tillhouse.tables import DIM_NAMES, DIM_PRODUCT, DIM_SUBCATEGORY
from tillhouse.threads import run_concurrently


def load_name_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Insert new countries, regions, states, categories, segments and ship modes."""
    names = [dimension.name for dimension in model.NAME_DIMENSIONS]
    warehouse = run_trial_load(spark, root, NORMALIZED, DIM_NAMES, only=names)
    return read_loaded_dimension(warehouse, model.NAMES).drop(ACTION)


def load_city_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Load only cities (SCD Type 2). A state change creates a new version."""
    return _load_single_dimension(spark, root, NORMALIZED, model.CITY).drop(ACTION)


def load_subcategory_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Load only sub-categories (SCD Type 2). A category change creates a new version."""
    return _load_single_dimension(spark, root, NORMALIZED, model.SUBCATEGORY).drop(
        ACTION
    )


def load_product_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Load only products (SCD Type 2). A name or sub-category change creates a new version."""
    return _load_single_dimension(spark, root, NORMALIZED, model.PRODUCT).drop(ACTION)


def load_customer_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Load only customers (SCD Type 2). A name or segment change creates a new version."""
    return _load_single_dimension(spark, root, NORMALIZED, model.CUSTOMER).drop(ACTION)


def merge_star_customer(spark: SparkSession, root: str) -> DataFrame:
    """Upsert star schema customers from the latest landed line per customer (SCD Type 1)."""
    return _load_single_dimension(spark, root, STAR, model.FLAT_CUSTOMER)


def merge_star_product(spark: SparkSession, root: str) -> DataFrame:
    """Upsert star schema products from the latest landed line per product (SCD Type 1)."""
    return _load_single_dimension(spark, root, STAR, model.FLAT_PRODUCT)


def merge_star_location(spark: SparkSession, root: str) -> DataFrame:
    """Upsert star schema locations from the latest landed line per postal code (SCD Type 1)."""
    return _load_single_dimension(spark, root, STAR, model.FLAT_LOCATION)


def generic_scd2_location(spark: SparkSession, root: str) -> DataFrame:
    """Load star schema locations as SCD Type 2, which only requires a configuration change."""
    location_dimension = Dimension(
        "location",
        tables.STAR_LOCATION,
        key="location_key",
        business_key=("postal_code",),
        tracked=("country", "region", "state", "city"),
    )
    return _load_single_dimension(spark, root, STAR, location_dimension).drop(ACTION)


def load_product_all_parent_versions(spark: SparkSession, root: str) -> DataFrame:
    """Return the changes from a product load whose lookup includes expired sub-categories.

    Each product gets one current row per version of its sub-category. Intended for comparison
    with a warehouse that was loaded that way.
    """
    product_dimension = replace(
        model.PRODUCT, parent=model.PRODUCT.parent.to_all_versions()
    )
    return _select_changed_rows(
        _load_single_dimension(spark, root, NORMALIZED, product_dimension),
        product_dimension,
    )


def load_customer_scd2_plain_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Return the changes from a customer load with null-safe comparisons disabled.

    Intended for comparison with a warehouse that was loaded using standard SQL null semantics.
    """
    loaded_df = _load_single_dimension(
        spark,
        root,
        NORMALIZED,
        model.CUSTOMER,
        replace(TRIAL_SETTINGS, null_safe=False),
    )
    return _select_changed_rows(loaded_df, model.CUSTOMER)


def product_reparent_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Load the product hierarchy in one run and return the expired and inserted product versions.

    A reparented sub-category gets a new key, which cascades to new versions of its landed products.
    """
    hierarchy_tables = (DIM_NAMES, DIM_SUBCATEGORY, DIM_PRODUCT)
    levels = ["category", "subcategory", "product"]
    warehouse = run_trial_load(spark, root, NORMALIZED, *hierarchy_tables, only=levels)
    changes = _select_changed_rows(
        read_loaded_dimension(warehouse, model.PRODUCT), model.PRODUCT
    )
    return with_product_hierarchy(
        changes, warehouse.read(DIM_SUBCATEGORY), warehouse.read(DIM_NAMES)
    ).select(
        ACTION,
        "prior_key",
        "product_id",
        "product_name",
        "subcategory_name",
        "category_name",
    )


def assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Assign gap-free surrogate keys to new star schema customers and products in arrival order."""
    warehouse = sandbox(spark, root, tables.STAR_CUSTOMER, tables.STAR_PRODUCT)
    lines = trim_lines(read_landing(spark, root))
    scratch = ScratchDir(spark)

    def assign_keys(dimension: Dimension) -> tuple[str, DataFrame]:
        dimension_df = warehouse.read(dimension.table)
        highest_key = get_highest_key(warehouse, dimension)
        new_members = assign_new_member_keys(
            lines, dimension_df, dimension, highest_key, scratch
        )
        return dimension.name, new_members.toDF(
            "business_key", "first_line_id", "surrogate_key"
        )

    dimensions = (model.FLAT_CUSTOMER, model.FLAT_PRODUCT)
    return union_with_label(
        "dimension", dict(run_concurrently(spark, assign_keys, dimensions))
    )


def _load_single_dimension(
    spark: SparkSession,
    root: str,
    base_model: Model,
    dimension: Dimension,
    settings: LoadSettings = TRIAL_SETTINGS,
) -> DataFrame:
    required_tables = [
        dimension.table,
        *(parent.table for parent in dimension.foreign_keys),
    ]
    configured_model = base_model.with_dimension(dimension)
    step_names = [dimension.name]
    warehouse = run_trial_load(
        spark,
        root,
        configured_model,
        *required_tables,
        settings=settings,
        only=step_names,
    )
    return read_loaded_dimension(warehouse, dimension)


def _select_changed_rows(loaded_df: DataFrame, dimension: Dimension) -> DataFrame:
    return loaded_df.filter(~action_is(KEPT)).select(
        ACTION, "prior_key", *dimension.columns
    )
