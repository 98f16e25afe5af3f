"""Reporting and machine learning queries over the loaded warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.measures import coalesce_to_zero
from tillhouse.learning.forecast import forecast_revenue
from tillhouse.learning.segments import cluster_by_behaviour
from tillhouse.learning.subcategories import find_new_products, suggest_subcategories
from tillhouse.model import NORMALIZED
from tillhouse.plans.catalog import run_sql
from tillhouse.queries.trial import read, read_landing, sandbox
from tillhouse.reports import customers, products, sales, wide
from tillhouse.sources.scratch import ScratchDir
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    DIM_CITY,
    DIM_CUSTOMER,
    DIM_NAMES,
    DIM_PRODUCT,
    DIM_SUBCATEGORY,
    FACT_SALES,
    MEASURES,
    STAR_CUSTOMER,
    STAR_LOCATION,
    STAR_PRODUCT,
    STAR_SALES,
    Table,
)

WIDE_SALES = Table("wide_sales")

SEGMENT_SALES_BY_STATE = """
    SELECT country, state,
           count(DISTINCT order_id) AS orders, count(*) AS fact_rows,
           sum(revenue) AS revenue, sum(profit) AS profit
    FROM star_sales
    JOIN star_customer USING (customer_key)
    JOIN star_location USING (location_key)
    WHERE segment = :segment AND order_date_key BETWEEN :first_day AND :last_day
    GROUP BY country, state
"""


def parameterized_sales_query(
    spark: SparkSession,
    root: str,
    segment: str = "Small Business",
    first_day: int = 20250101,
    last_day: int = 20250630,
) -> DataFrame:
    """Query one segment's sales by state over a date range using parameterized SQL."""
    parameters = {"segment": segment, "first_day": first_day, "last_day": last_day}
    return run_sql(Warehouse(spark, root), SEGMENT_SALES_BY_STATE, parameters)


def flatten_normalized_sales(spark: SparkSession, root: str) -> DataFrame:
    """Write the normalized fact and its dimension hierarchies as one wide table and return it."""
    denormalized = wide.flatten_sales(Warehouse(spark, root), NORMALIZED).select(
        *("order_id", "order_date", "ship_date", "ship_mode"),
        *("customer_id", "customer_name", "segment"),
        *("product_id", "product_name", "sub_category", "category"),
        *("city", "postal_code", "state"),
        *MEASURES,
    )
    warehouse = sandbox(spark, root)
    warehouse.overwrite(WIDE_SALES, denormalized)
    return warehouse.read(WIDE_SALES)


def star_sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate sales by year, segment, category and region, with all subtotals."""
    tables = read(spark, root, STAR_SALES, STAR_CUSTOMER, STAR_PRODUCT, STAR_LOCATION)
    return sales.sales_cube(*tables)


def monthly_revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    """Return monthly revenue per category, with year-to-date totals and year-over-year growth."""
    monthly_revenue = sales.monthly_category_revenue(
        *read(spark, root, STAR_SALES, STAR_PRODUCT)
    )
    return sales.revenue_growth(monthly_revenue)


def daily_revenue_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Return ordered, shipped and backlog revenue for every calendar day."""
    return sales.daily_backlog(*read(spark, root, FACT_SALES))


def shipping_delay(spark: SparkSession, root: str) -> DataFrame:
    """Return the mean, median and 95th percentile of days to ship, per ship mode and quarter."""
    return sales.shipping_delays(*read(spark, root, STAR_SALES, DIM_NAMES))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per year and segment."""
    return sales.order_value_quantiles(*read(spark, root, STAR_SALES, STAR_CUSTOMER))


def normalized_sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Roll up sales by product, sub-category and category, with a grand total."""
    tables = read(spark, root, FACT_SALES, DIM_PRODUCT, DIM_SUBCATEGORY, DIM_NAMES)
    return products.hierarchy_rollup(*tables)


def top_products_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Return the top five products by revenue for each state and year."""
    return products.top_products(
        *read(spark, root, FACT_SALES, DIM_PRODUCT, DIM_CITY, DIM_NAMES)
    )


def discount_margin(spark: SparkSession, root: str) -> DataFrame:
    """Summarize margin and loss-making sales by sub-category and discount band."""
    return products.margin_by_discount(*read(spark, root, STAR_SALES, STAR_PRODUCT))


def product_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Find pairs of products frequently bought together, with the lift of each pair."""
    return products.bought_together(*read(spark, root, STAR_SALES, STAR_PRODUCT))


def segment_as_was_as_is(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate revenue by customer segment at load time (as-was) and current segment (as-is)."""
    return customers.segment_migration(
        *read(spark, root, FACT_SALES, DIM_CUSTOMER, DIM_NAMES)
    )


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Compute monthly customer retention for each first-order cohort."""
    return customers.cohort_retention(*read(spark, root, FACT_SALES, DIM_CUSTOMER))


def cluster_customers(spark: SparkSession, root: str) -> DataFrame:
    """Group customers into five clusters by recency, order count and revenue (RFM)."""
    activity = customers.customer_activity(*read(spark, root, FACT_SALES, DIM_CUSTOMER))
    return cluster_by_behaviour(activity)


def predict_product_subcategory(spark: SparkSession, root: str) -> DataFrame:
    """Predict a sub-category for each landed product that is not yet in the star schema."""
    (known_products,) = read(spark, root, STAR_PRODUCT)
    return suggest_subcategories(
        find_new_products(read_landing(spark, root), known_products), known_products
    )


def forecast_category_revenue(
    spark: SparkSession, root: str, year: int = 2025, horizon_months: int = 11
) -> DataFrame:
    """Forecast revenue for a year's first months from the prior three years, alongside actuals."""
    monthly_revenue = sales.monthly_category_revenue(
        *read(spark, root, STAR_SALES, STAR_PRODUCT)
    )
    monthly_revenue = ScratchDir(spark).keep(monthly_revenue)
    actual_revenue = coalesce_to_zero("revenue").alias("actual_revenue")
    return (
        forecast_revenue(monthly_revenue, range(year - 3, year), horizon_months)
        .join(monthly_revenue, ["category", "order_month"], "left")
        .select("category", "order_month", actual_revenue, "forecast_revenue")
    )
