"""Dry-run impact analysis: how loading the landed lines would affect the warehouse."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import DEFAULT_CALENDAR, Calendar
from tillhouse.functions.measures import total, sum_or_zero
from tillhouse.functions.parsing import parse_amount, parse_date
from tillhouse.model import SEGMENT, Fact
from tillhouse.operators.facts import (
    DataFramesByForeignKey,
    get_fact_hot_keys,
    filter_facts_by_orders,
    aggregate_sales,
)
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.lookup import lookup
from tillhouse.operators.members import (
    get_candidate_members,
    select_member_keys,
    get_latest_member_keys,
)
from tillhouse.operators.stacking import union_with_label
from tillhouse.plans.staging import stage_lines, trim_lines
from tillhouse.tables import DATE_FIELDS, TOTAL_TYPE


def summarize_line_outcomes(
    landing: DataFrame,
    fact: Fact,
    dimensions: DataFramesByForeignKey,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Compute control totals (line count and revenue) per delivery and fact load outcome.

    The outcome is "loaded" or the first rejection reason: incomplete, outside_calendar, or a
    failed lookup such as unknown_customer. Each line is counted once, so the totals reconcile
    with the delivery.
    """
    lines = stage_lines(landing)
    is_incomplete = F.greatest(*map(F.isnull, fact.grain))
    in_calendar = F.least(*[calendar.covers(F.col(field)) for field in DATE_FIELDS])
    outcome = F.when(is_incomplete, "incomplete").when(~in_calendar, "outside_calendar")
    lines_with_keys = lines
    hot_keys = get_fact_hot_keys(lines, fact)
    for foreign_key, dimension_df in dimensions.items():
        members = get_latest_member_keys(dimension_df, foreign_key)
        lines_with_keys = lookup(
            lines_with_keys, members, foreign_key.fields, "left", skewed_like=hot_keys
        )
        outcome = outcome.when(
            F.isnull(foreign_key.column), f"unknown_{foreign_key.name}"
        )
    return lines_with_keys.groupBy(
        "loaded_at", outcome.otherwise("loaded").alias("outcome")
    ).agg(F.count("*").alias("line_count"), sum_or_zero("revenue").alias("revenue"))


def find_unmatched_lookups(
    landing: DataFrame,
    dimensions: DataFramesByForeignKey,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return lookup values with no dimension match, with the affected line count and revenue.

    missed_value holds the first lookup field; any additional fields keep their own names.
    """
    lines = trim_lines(landing)
    revenue = total(parse_amount(F.col("sales"))).alias("revenue")

    def find_unmatched(
        fields: Sequence[str], join_key: Column, known_keys: DataFrame
    ) -> DataFrame:
        return (
            lines.groupBy(*fields)
            .agg(F.count("*").alias("line_count"), revenue)
            .join(known_keys.toDF("known"), join_key == F.col("known"), "left_anti")
            .withColumnRenamed(fields[0], "missed_value")
        )

    unmatched = {}
    for foreign_key, dimension_df in dimensions.items():
        business_key = F.struct(*foreign_key.fields)
        members = (
            get_candidate_members(dimension_df, foreign_key)
            .select(business_key)
            .distinct()
        )
        unmatched[foreign_key.name] = find_unmatched(
            foreign_key.fields, business_key, members
        )
    calendar_dates = calendar.days(landing.sparkSession).select("full_date")
    for field in DATE_FIELDS:
        unmatched[field] = find_unmatched(
            [field], parse_date(F.col(field)), calendar_dates
        )
    return union_with_label("lookup", unmatched)


def measure_version_fan_out(
    landing: DataFrame,
    fact: Fact,
    dimensions: DataFramesByForeignKey,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Measure the fan-out from joining sales to all dimension versions, not just current ones.

    Multiplies per-key version counts instead of materializing the fanned-out rows.
    """
    lines = stage_lines(landing)
    sales = aggregate_sales(lines, fact, calendar)
    hot_keys = get_fact_hot_keys(lines, fact)
    for foreign_key, dimension_df in dimensions.items():
        version_counts = (
            get_candidate_members(dimension_df, foreign_key.to_all_versions())
            .groupBy(*foreign_key.fields)
            .agg(F.count("*").alias(foreign_key.column))
        )
        sales = lookup(
            sales, version_counts, foreign_key.fields, "left", skewed_like=hot_keys
        )
    fan_out = math.prod(F.coalesce(key, F.lit(0)) for key in fact.member_keys)
    return (
        sales.withColumn("fan_out", fan_out)
        .groupBy("fan_out")
        .agg(
            F.count("*").alias("source_groups"),
            F.sum("fan_out").alias("joined_rows"),
            sum_or_zero("revenue").alias("revenue"),
        )
        .withColumn(
            "joined_revenue", (F.col("revenue") * F.col("fan_out")).cast(TOTAL_TYPE)
        )
    )


def find_restated_orders(landing: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare the stored totals of each redelivered order with those in its latest delivery."""

    def build_aggregates(count_alias: str, prefix: str) -> list[Column]:
        sums = [sum_or_zero(m).alias(f"{prefix}_{m}") for m in ("quantity", "revenue")]
        return [F.count("*").alias(count_alias), *sums]

    landed_columns = ["landed_lines", "landed_quantity", "landed_revenue"]
    latest_aggregates = [
        F.max_by(column, "loaded_at").alias(column) for column in landed_columns
    ]
    latest_totals = (
        stage_lines(landing)
        .groupBy("order_id", "loaded_at")
        .agg(*build_aggregates("landed_lines", "landed"))
        .groupBy("order_id")
        .agg(F.max("loaded_at").alias("loaded_at"), *latest_aggregates)
    )
    matched_facts = filter_facts_by_orders(facts, trim_lines(landing))
    stored_totals = matched_facts.groupBy("order_id").agg(
        *build_aggregates("fact_rows", "fact")
    )
    revenue_change = F.col("landed_revenue") - F.col("fact_revenue")
    totals_match = (revenue_change == 0) & (
        F.col("landed_quantity") == F.col("fact_quantity")
    )
    status = F.when(totals_match, "equal").otherwise("restated")
    return latest_totals.join(stored_totals, "order_id").withColumns(
        {"revenue_change": revenue_change.cast(TOTAL_TYPE), "status": status}
    )


def detect_customer_changes(
    landing: DataFrame, customers: DataFrame, names: DataFrame
) -> DataFrame:
    """Return new, absent and changed customers by comparing latest landed lines to current rows."""
    lines = trim_lines(landing).dropna(subset="customer_id")
    landed = latest_per_key(lines, ["customer_id"], ["customer_name", "segment"])
    landed = landed.withColumnsRenamed(
        {"customer_name": "new_name", "segment": "new_segment"}
    )
    current = latest_per_key(
        customers.filter("is_current").dropna(subset="customer_id"),
        ["customer_id"],
        ["customer_name", "segment_key"],
        by="customer_key",
    )
    segments = select_member_keys(names, SEGMENT.foreign_key())
    stored = lookup(current, segments, ["segment_key"], "left", skewed_like=customers)
    stored = stored.withColumnsRenamed(
        {"customer_name": "old_name", "segment": "old_segment"}
    )

    name_changed = ~F.col("old_name").eqNullSafe(F.col("new_name"))
    segment_changed = ~F.col("old_segment").eqNullSafe(F.col("new_segment"))
    change_type = (
        F.when(F.col("customer_key").isNull(), "new")
        .when(F.col("line_id").isNull(), "absent")
        .when(name_changed & segment_changed, "both")
        .when(name_changed, "name")
        .when(segment_changed, "segment")
    )
    comparison_columns = [
        "customer_key",
        "old_name",
        "old_segment",
        "new_name",
        "new_segment",
    ]
    return (
        stored.join(landed, "customer_id", "full")
        .select("customer_id", change_type.alias("change"), *comparison_columns)
        .dropna(subset="change")
    )


def find_absent_products(
    landing: DataFrame, products: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return current products missing from the landed lines, with sales across all versions."""
    landed_ids = trim_lines(landing).select("product_id").distinct()
    absent_versions = lookup(
        products.dropna(subset="product_id"), landed_ids, ["product_id"], "left_anti"
    )
    sales = facts.groupBy("product_key").agg(
        F.count("*").alias("facts"),
        F.max("order_date_key").alias("day"),
        total("revenue").alias("revenue"),
    )
    current_version = F.max(
        F.when(F.col("is_current"), F.struct("product_key", "product_name"))
    )
    return (
        absent_versions.join(sales, "product_key", "left")
        .groupBy("product_id")
        .agg(
            current_version.alias("current"),
            F.coalesce(F.sum("facts"), F.lit(0)).alias("fact_rows"),
            F.max("day").alias("last_order_date_key"),
            sum_or_zero("revenue").alias("revenue"),
        )
        .dropna(subset="current")
        .select(
            "product_id", "current.*", "fact_rows", "last_order_date_key", "revenue"
        )
    )
