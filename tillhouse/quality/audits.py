"""Warehouse consistency audits: version history, referential integrity and reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import DEFAULT_CALENDAR, Calendar
from tillhouse.functions.measures import sum_or_zero
from tillhouse.model import Dimension
from tillhouse.operators.facts import DataFramesByForeignKey
from tillhouse.operators.lookup import lookup
from tillhouse.operators.members import has_null_business_key
from tillhouse.operators.ordering import sort_with_positions, with_previous_non_null
from tillhouse.operators.stacking import union_with_label
from tillhouse.sources.scratch import ScratchDir
from tillhouse.sources.values import create_local_dataframe


def audit_history(dimension_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return (surrogate_key, problem) for each violation in a dimension's SCD Type 2 history.

    Problems are null_key, gap, overlap, unchanged, several_current and no_current.
    """
    business_key = dimension.business_key
    key = dimension.key
    has_null_key = has_null_business_key(dimension)
    tracked_values = F.struct(*dimension.tracked)
    sort_columns = [*business_key, "effective_from", key]
    ordered = sort_with_positions(
        dimension_df.filter(~has_null_key),
        sort_columns,
        ScratchDir(dimension_df.sparkSession),
    )
    version_struct = F.struct("effective_to", tracked_values.alias("state"))
    with_previous = with_previous_non_null(
        ordered, business_key, version_struct, "previous"
    )
    member_stats = ordered.groupBy(*business_key).agg(
        F.count_if("is_current").alias("current_rows"),
        F.max(F.struct("effective_from", key))[key].alias("last_key"),
    )
    invalid_members = member_stats.filter("current_rows != 1")
    checks = {
        "gap": F.col("effective_from") > F.col("previous.effective_to"),
        "overlap": F.col("effective_from") < F.col("previous.effective_to"),
        "unchanged": tracked_values == F.col("previous.state"),
        "several_current": F.col("is_current") & (F.col("current_rows") > 1),
        "no_current": (F.col("current_rows") == 0) & (F.col(key) == F.col("last_key")),
    }
    return (
        lookup(
            with_previous, invalid_members, business_key, "left", skewed_like=ordered
        )
        .withColumns(checks)
        .unpivot(key, list(checks), "problem", "applies")
        .filter("applies")
        .select(F.col(key).alias("surrogate_key"), "problem")
        .union(dimension_df.filter(has_null_key).select(key, F.lit("null_key")))
    )


def audit_foreign_keys(
    facts: DataFrame,
    dimensions: DataFramesByForeignKey,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Count the fact rows that reference a missing key or an expired version, per foreign key.

    Facts are aggregated by key value in one scan; only the aggregates are joined to dimensions.
    """
    spark = facts.sparkSession
    date_keys = calendar.days(spark).select("date_key", F.lit(True))
    targets = {
        fk.column: dimensions[fk].select(fk.key, "is_current") for fk in dimensions
    }
    targets |= {"order_date_key": date_keys, "ship_date_key": date_keys}
    dimension_keys = union_with_label(
        "key_column", {c: df.toDF("key", "is_current") for c, df in targets.items()}
    )
    referenced_keys = (
        facts.unpivot("revenue", list(targets), "key_column", "key")
        .groupBy("key_column", "key")
        .agg(F.count("*").alias("facts"), F.sum("revenue").alias("revenue"))
    )
    all_key_columns = create_local_dataframe(
        spark, [(column,) for column in targets], "key_column string"
    )

    def count_facts_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("facts"))), F.lit(0))

    is_dangling = F.col("is_current").isNull()
    return (
        referenced_keys.join(dimension_keys, ["key_column", "key"], "left")
        .unionByName(all_key_columns, allowMissingColumns=True)
        .groupBy("key_column")
        .agg(
            count_facts_where(F.lit(True)).alias("fact_rows"),
            count_facts_where(is_dangling).alias("dangling_rows"),
            F.count(F.when(is_dangling, F.col("key"))).alias("dangling_keys"),
            count_facts_where(~F.col("is_current")).alias("closed_rows"),
            sum_or_zero(F.when(is_dangling, F.col("revenue"))).alias(
                "dangling_revenue"
            ),
        )
    )


def reconcile_models(
    normalized_facts: DataFrame,
    normalized_products: DataFrame,
    star_facts: DataFrame,
    star_products: DataFrame,
) -> DataFrame:
    """Return the (order, product) pairs whose row count or revenue differs between the models.

    Both models are aggregated in a single shuffle, which also makes key matching null-safe.
    """

    def select_sales(facts: DataFrame, products: DataFrame, in_star: bool) -> DataFrame:
        joined = lookup(
            facts, products.select("product_key", "product_id"), ["product_key"], "left"
        )
        return joined.select(
            "order_id", "product_id", "revenue", F.lit(in_star).alias("in_star")
        )

    is_star = F.col("in_star")
    revenue = F.col("revenue")
    status = (
        F.when(F.col("star_rows") == 0, "only_normalized")
        .when(F.col("normalized_rows") == 0, "only_star")
        .when(F.col("normalized_rows") != F.col("star_rows"), "row_count")
        .when(F.col("normalized_revenue") != F.col("star_revenue"), "revenue")
    )
    totals = (
        select_sales(normalized_facts, normalized_products, in_star=False)
        .union(select_sales(star_facts, star_products, in_star=True))
        .groupBy("order_id", "product_id")
        .agg(
            F.count_if(~is_star).alias("normalized_rows"),
            F.count_if(is_star).alias("star_rows"),
            sum_or_zero(F.when(~is_star, revenue)).alias("normalized_revenue"),
            sum_or_zero(F.when(is_star, revenue)).alias("star_revenue"),
        )
    )
    key_columns = totals.columns[:2]
    metric_columns = totals.columns[2:]
    return totals.select(*key_columns, status.alias("status"), *metric_columns).dropna(
        subset="status"
    )
