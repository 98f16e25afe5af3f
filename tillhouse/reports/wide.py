"""Denormalized and point-in-time views of the dimensional models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import DEFAULT_CALENDAR, Calendar
from tillhouse.model import CATEGORY, Dimension, ForeignKey, Model, source_field_name
from tillhouse.operators.asof import find_as_of_versions
from tillhouse.operators.lookup import lookup
from tillhouse.operators.members import select_member_keys
from tillhouse.sources.scratch import ScratchDir
from tillhouse.sources.warehouse import Warehouse
from tillhouse.threads import run_concurrently


def flatten_sales(
    warehouse: Warehouse, model: Model, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Denormalize the model to one row per fact, using source field names for attributes.

    Joins include parent dimensions and expired versions. Orphaned foreign keys produce nulls.
    The action column holds each fact's merge action from the latest load.
    """
    dimensions = {
        step.table: step for step in model.dimensions if isinstance(step, Dimension)
    }
    scratch = ScratchDir(warehouse.spark)

    def flatten_dimension(foreign_key: ForeignKey) -> DataFrame:
        """Read the referenced dimension and join it to its parents ahead of the fact join."""
        dimension_df = warehouse.read(foreign_key.table)
        dimension = dimensions.get(foreign_key.table)
        if dimension is None:
            return select_member_keys(dimension_df, foreign_key)
        column_names = [foreign_key.column, *map(source_field_name, dimension.columns)]
        members = dimension_df.select(dimension.key, *dimension.columns).toDF(
            *column_names
        )
        if parent := dimension.parent:
            return scratch.keep(
                lookup(members, flatten_dimension(parent), [parent.column], "left")
            )
        return members

    denormalized = facts = warehouse.read_with_actions(model.fact.table)
    foreign_keys = model.fact.foreign_keys
    for foreign_key, members in zip(
        foreign_keys,
        run_concurrently(warehouse.spark, flatten_dimension, foreign_keys),
        strict=True,
    ):
        denormalized = lookup(
            denormalized,
            members,
            [foreign_key.column],
            "left",
            skewed_like=facts,
            unsorted=True,
        )
    return calendar.with_date(
        calendar.with_date(denormalized, "order", "left"), "ship", "left"
    )


def with_product_hierarchy(
    df: DataFrame, subcategories: DataFrame, names: DataFrame
) -> DataFrame:
    """Add subcategory_name and category_name via subcategory_key, with nulls where unmatched."""
    subcategory_lookup = subcategories.select(
        "subcategory_key", "subcategory_name", "category_key"
    )
    categories = select_member_keys(names, CATEGORY.foreign_key()).toDF(
        "category_key", "category_name"
    )
    df = lookup(df, subcategory_lookup, ["subcategory_key"], "left")
    return lookup(df, categories, ["category_key"], "left")


def product_catalog_as_of(
    products: DataFrame,
    subcategories: DataFrame,
    names: DataFrame,
    as_of_dates: Sequence[date],
) -> DataFrame:
    """Return a snapshot of the product catalog as of the start of each given date.

    If versions overlap, the latest is used. The ``versions_in_force`` column counts how many
    were effective at that time.
    """
    as_of_timestamp = F.col("as_of").cast("timestamp_ntz")
    version = F.struct(
        "effective_from", "product_key", "product_name", "subcategory_key"
    )
    effective_versions = (
        products.dropna(subset="product_id")
        .withColumn("as_of", F.explode(F.lit(list(as_of_dates))))
        .filter(
            (F.col("effective_from") <= as_of_timestamp)
            & (F.col("effective_to") > as_of_timestamp)
        )
        .groupBy("as_of", "product_id")
        .agg(F.max(version).alias("version"), F.count("*").alias("versions_in_force"))
        .select("as_of", "product_id", "version.*", "versions_in_force")
    )
    return with_product_hierarchy(effective_versions, subcategories, names).select(
        "as_of",
        "product_id",
        "product_key",
        "product_name",
        "subcategory_name",
        "category_name",
        "versions_in_force",
    )


def with_keys_as_of_order(
    facts: DataFrame, dimensions: dict[Dimension, DataFrame]
) -> DataFrame:
    """Add ``as_of_<key>`` columns holding each dimension's surrogate key as of the order date.

    A late-arriving fact references the version current at load time; ``moved`` flags facts whose
    as-of keys differ. Corrections are rare, so they are computed separately and only those rows
    are joined to the facts.
    """
    spark = facts.sparkSession
    corrections = [
        find_as_of_versions(
            facts, dimension_df, dimension, "order_date_key", f"as_of_{dimension.key}"
        )
        for dimension, dimension_df in dimensions.items()
    ]
    corrections = run_concurrently(spark, ScratchDir(spark).keep, corrections)
    df, any_key_changed = facts, F.lit(False)
    for dimension, corrected_keys in zip(dimensions, corrections, strict=True):
        key = dimension.key
        as_of_key = f"as_of_{dimension.key}"
        df = lookup(
            df, corrected_keys, [key, "order_date_key"], "left", skewed_like=facts
        )
        df = df.withColumn(as_of_key, F.coalesce(as_of_key, key))
        any_key_changed |= F.col(as_of_key) != F.col(key)
    return df.withColumn("moved", any_key_changed)
