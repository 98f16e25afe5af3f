"""Customer retention, activity and segment migration reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import DEFAULT_CALENDAR, Calendar
from tillhouse.functions.measures import total, sum_or_zero
from tillhouse.model import SEGMENT
from tillhouse.operators.lookup import lookup
from tillhouse.operators.members import select_member_keys


def segment_migration(
    facts: DataFrame,
    customers: DataFrame,
    names: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Aggregate yearly sales by historical (as-was) and current (as-is) customer segment."""
    versions = customers.dropna(subset="customer_id")
    sales = (
        calendar.with_date(facts, "order")
        .groupBy("customer_key", F.year("order_date").alias("order_year"))
        .agg(F.count("*").alias("facts"), total("revenue").alias("revenue"))
        .join(
            versions.select("customer_key", "customer_id", "segment_key"),
            "customer_key",
        )
    )
    segments = select_member_keys(names, SEGMENT.foreign_key())

    def with_segment(df: DataFrame, output_column: str) -> DataFrame:
        segment_lookup = segments.withColumnRenamed("segment", output_column)
        joined = lookup(
            df, segment_lookup, ["segment_key"], "left", skewed_like=versions
        )
        return joined.drop("segment_key")

    current_segment_keys = (
        versions.filter("is_current")
        .groupBy("customer_id")
        .agg(F.max_by("segment_key", "customer_key").alias("segment_key"))
    )
    historical_sales = with_segment(sales, "segment_then")
    current_segments = with_segment(current_segment_keys, "segment_now")
    return (
        lookup(
            historical_sales,
            current_segments,
            ["customer_id"],
            "left",
            skewed_like=versions,
        )
        .groupBy("order_year", "segment_then", "segment_now")
        .agg(
            F.sum("facts").alias("fact_rows"),
            F.count_distinct("customer_id").alias("customers"),
            total("revenue").alias("revenue"),
        )
    )


def cohort_retention(
    facts: DataFrame, customers: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    # Aggregate to one row per customer and month first to keep window partitions small.
    monthly_activity = (
        _customer_sales(facts, customers, calendar)
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(total("revenue").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        monthly_activity.groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_customers"), total("revenue").alias("revenue"))
        .select(
            "cohort_month",
            "months_since",
            "active_customers",
            cohort_size.alias("cohort_size"),
            (F.col("active_customers") / cohort_size).alias("retention"),
            "revenue",
        )
    )


def customer_activity(
    facts: DataFrame, customers: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each customer's last order date, order count and revenue across all versions."""
    return (
        _customer_sales(facts, customers, calendar)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count_distinct("order_id").alias("orders"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )


def _customer_sales(
    facts: DataFrame, customers: DataFrame, calendar: Calendar
) -> DataFrame:
    customer_lookup = customers.select("customer_key", "customer_id").dropna()
    return lookup(
        calendar.with_date(facts, "order"),
        customer_lookup,
        ["customer_key"],
        skewed_like=facts,
    )
