"""Sales reports aggregated by time period and other dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import DEFAULT_CALENDAR, Calendar
from tillhouse.functions.measures import (
    coalesce_to_zero,
    safe_divide,
    total,
    sum_or_zero,
)
from tillhouse.model import SHIP_MODE
from tillhouse.operators.cube import cube_with_distinct
from tillhouse.operators.lookup import lookup
from tillhouse.operators.members import select_member_keys
from tillhouse.sources.scratch import ScratchDir, materialize_result
from tillhouse.tables import TOTAL_TYPE

# Limits the relative rank error of approximate quantiles to 1/1000.
_QUANTILE_ACCURACY = 1000


def sales_cube(
    facts: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    locations: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Build a cube of star schema sales totals over year, segment, category and region."""
    sales = calendar.with_date(facts, "order").withColumn(
        "order_year", F.year("order_date")
    )
    for dimension_lookup in (
        locations.select("location_key", "region"),
        products.select("product_key", "category"),
        customers.select("customer_key", "segment"),
    ):
        sales = lookup(
            sales, dimension_lookup, dimension_lookup.columns[:1], skewed_like=facts
        )
    group_columns = ["order_year", "segment", "category", "region"]
    measures = ["quantity", "revenue", "profit", "cost"]
    return cube_with_distinct(sales, group_columns, "order_id", measures).select(
        F.col("level").alias("rollup_level"),
        *group_columns,
        F.col("rows").alias("fact_rows"),
        F.col("distinct").alias("orders"),
        *[F.col(measure).cast(TOTAL_TYPE) for measure in measures],
    )


def monthly_category_revenue(
    facts: DataFrame, products: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Sum star schema revenue by category and order month, omitting months with no sales."""
    sales = lookup(
        calendar.with_date(facts, "order"),
        products.select("product_key", "category"),
        ["product_key"],
        skewed_like=facts,
    )
    month = F.trunc("order_date", "month").alias("order_month")
    return sales.groupBy("category", month).agg(sum_or_zero("revenue").alias("revenue"))


def revenue_growth(monthly_revenue: DataFrame) -> DataFrame:
    """Add year-to-date revenue and year-over-year growth to monthly category revenue."""
    month_index = F.year("order_month") * 12 + F.month("order_month")
    ytd_window = Window.partitionBy("category", F.year("order_month")).orderBy(
        "order_month"
    )
    prior_year_window = (
        Window.partitionBy("category").orderBy(month_index).rangeBetween(-12, -12)
    )
    prior_year_revenue = F.col("prior_year_revenue")
    return (
        monthly_revenue.withColumn(
            "prior_year_revenue", F.max("revenue").over(prior_year_window)
        )
        .withColumn("ytd_revenue", F.sum("revenue").over(ytd_window).cast(TOTAL_TYPE))
        .withColumn(
            "growth",
            safe_divide(F.col("revenue") - prior_year_revenue, prior_year_revenue),
        )
        .select(*monthly_revenue.columns, "ytd_revenue", "prior_year_revenue", "growth")
    )


def daily_backlog(facts: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Compute ordered, shipped and backlog revenue for every calendar day.

    A sale enters the backlog on its order date and leaves on its ship date. The backlog is a
    running sum of these daily deltas, which avoids a range join between sales and dates.
    """
    ships_later = F.col("ship_date") > F.col("order_date")
    interval_totals = (
        calendar.with_date(calendar.with_date(facts, "order"), "ship")
        .groupBy("order_date", "ship_date", ships_later.alias("waits"))
        .agg(F.count("*").alias("facts"), total("revenue").alias("revenue"))
    )
    date_columns = ["order_date", "ship_date"]
    is_order_event = F.col("role") == "order_date"
    revenue = F.col("revenue")
    backlog_sign = F.when(F.col("waits"), F.when(is_order_event, 1).otherwise(-1))
    date_spine = calendar.days(facts.sparkSession).select("full_date", "is_weekend")
    daily_totals = (
        interval_totals.unpivot(
            ["waits", "facts", "revenue"], date_columns, "role", "full_date"
        )
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("full_date")
        .agg(
            F.bool_or("is_weekend").alias("is_weekend"),
            sum_or_zero(F.when(is_order_event, revenue)).alias("ordered_revenue"),
            sum_or_zero(F.when(~is_order_event, revenue)).alias("shipped_revenue"),
            F.sum(backlog_sign * F.col("facts")).alias("rows_gained"),
            total(backlog_sign * revenue).alias("revenue_gained"),
        )
    )
    # Unpartitioned windows are safe here because there is only one row per calendar day.
    cumulative_window = Window.orderBy("full_date")
    trailing_7d_window = cumulative_window.rowsBetween(-6, 0)
    return daily_totals.select(
        "full_date",
        "is_weekend",
        "ordered_revenue",
        "shipped_revenue",
        coalesce_to_zero(F.sum("ordered_revenue").over(trailing_7d_window)).alias(
            "ordered_revenue_7d"
        ),
        F.coalesce(F.sum("rows_gained").over(cumulative_window), F.lit(0)).alias(
            "open_rows"
        ),
        coalesce_to_zero(F.sum("revenue_gained").over(cumulative_window)).alias(
            "open_revenue"
        ),
    )


def shipping_delays(
    facts: DataFrame, names: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Summarize days from order to shipment by ship mode and quarter.

    Negative delays are counted but excluded from the statistics. Percentiles are exact and are
    computed from a histogram of whole days, which avoids sorting the fact rows.
    """
    sales = calendar.with_date(calendar.with_date(facts, "order"), "ship")
    ship_modes = select_member_keys(names, SHIP_MODE.foreign_key())
    histogram = (
        lookup(sales, ship_modes, ["ship_mode_key"], skewed_like=facts)
        .groupBy(
            "ship_mode",
            F.year("order_date").alias("order_year"),
            F.quarter("order_date").alias("order_quarter"),
            F.datediff("ship_date", "order_date").alias("days"),
        )
        .agg(F.count("*").alias("facts"))
    )
    group_columns = ["ship_mode", "order_year", "order_quarter"]
    valid_delay = F.when(F.col("days") >= 0, F.col("days"))
    valid_count = F.when(valid_delay.isNotNull(), F.col("facts")).otherwise(0)
    group_window = Window.partitionBy(*group_columns)
    cumulative_count = F.sum(valid_count).over(group_window.orderBy("days"))
    cumulative_histogram = histogram.withColumns(
        {"reached": cumulative_count, "of": F.sum(valid_count).over(group_window)}
    )
    percentiles = [
        F.min(
            F.when(F.col("reached") * 100 >= F.col("of") * percent, valid_delay)
        ).alias(name)
        for name, percent in (("median_days", 50), ("p95_days", 95))
    ]
    return cumulative_histogram.groupBy(*group_columns).agg(
        F.sum("facts").alias("fact_rows"),
        F.sum(F.col("facts") - valid_count).alias("negative_rows"),
        safe_divide(F.sum(valid_delay * valid_count), F.sum(valid_count)).alias(
            "mean_days"
        ),
        *percentiles,
        F.max(valid_delay).alias("max_days"),
    )


def order_value_quantiles(
    facts: DataFrame, customers: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per year and segment.

    The quantile sketch uses doubles, so a second pass recovers each estimate's exact decimal value.
    """
    valid_facts = calendar.with_date(
        facts.dropna(subset=["order_id", "revenue"]), "order"
    )
    segments = customers.select("customer_key", "segment")
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    group_key = F.struct("order_year", "segment").alias("group")
    value_as_double = F.col("value").cast("double")
    estimates = F.percentile_approx(
        value_as_double, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    decimal_quantiles = [
        F.min(
            F.when(value_as_double == F.col("estimates")[index], F.col("value"))
        ).alias(name)
        for index, name in enumerate(quantiles)
    ]
    with ScratchDir(facts.sparkSession) as scratch:
        orders = scratch.keep(
            lookup(valid_facts, segments, ["customer_key"], skewed_like=facts)
            .groupBy("order_id", F.year("order_date").alias("order_year"), "segment")
            .agg(total("revenue").alias("value"))
            .select(group_key, "value")
        )
        group_estimates = scratch.keep(
            orders.groupBy("group").agg(estimates.alias("estimates"))
        )
        return materialize_result(
            lookup(orders, group_estimates, ["group"])
            .groupBy("group.order_year", "group.segment")
            .agg(F.count("*").alias("orders"), *decimal_quantiles)
        )
