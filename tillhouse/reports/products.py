"""Product reports: hierarchy rollups, top sellers, margins and market basket analysis."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import DEFAULT_CALENDAR, Calendar
from tillhouse.functions.measures import safe_divide, total, sum_or_zero
from tillhouse.model import CATEGORY, STATE
from tillhouse.operators.lookup import lookup
from tillhouse.operators.members import select_member_keys
from tillhouse.operators.overlap import find_overlapping_pairs
from tillhouse.sources.scratch import ScratchDir, materialize_result

# Discount bands and their inclusive upper bounds. Larger discounts are labelled "high".
DISCOUNT_BANDS = (
    ("none", Decimal(0)),
    ("low", Decimal("0.2")),
    ("medium", Decimal("0.4")),
)


def hierarchy_rollup(
    facts: DataFrame, products: DataFrame, subcategories: DataFrame, names: DataFrame
) -> DataFrame:
    """Roll up sales by product (depth 3), sub-category (2), category (1) and grand total (0).

    Each sale is attributed to its product's hierarchy as of the time the sale was loaded.
    """
    aggregations = [total("revenue").alias("revenue"), total("profit").alias("profit")]
    sales = (
        facts.groupBy("product_key")
        .agg(F.count("*").alias("facts"), *aggregations)
        .join(
            products.select("product_key", "product_id", "subcategory_key"),
            "product_key",
        )
    )
    subcategory_lookup = subcategories.select(
        "subcategory_key", "subcategory_name", "category_key"
    )
    categories = select_member_keys(names, CATEGORY.foreign_key()).toDF(
        "category_key", "category_name"
    )
    sales = lookup(sales, subcategory_lookup, ["subcategory_key"], skewed_like=products)
    sales = lookup(sales, categories, ["category_key"])

    hierarchy_columns = ["category_name", "subcategory_name", "product_id"]
    depth = (len(hierarchy_columns) - F.bit_count(F.grouping_id())).alias("depth")
    return (
        sales.rollup(*hierarchy_columns)
        .agg(depth, F.sum("facts").alias("fact_rows"), *aggregations)
        .select("depth", *hierarchy_columns, "fact_rows", "revenue", "profit")
        .withColumn("margin", safe_divide(F.col("profit"), F.col("revenue")))
    )


def top_products(
    facts: DataFrame,
    products: DataFrame,
    cities: DataFrame,
    names: DataFrame,
    top_n: int = 5,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return the ``top_n`` products by revenue per state and year, across all product versions."""
    states = select_member_keys(names, STATE.foreign_key()).dropna()
    sales = calendar.with_date(facts, "order")
    sales = lookup(
        sales, cities.select("city_key", "state_key"), ["city_key"], skewed_like=facts
    )
    sales = lookup(sales, states, ["state_key"])
    product_lookup = products.select("product_key", "product_id").dropna()
    group_columns = ["state", "order_year"]
    product_revenue = (
        lookup(sales, product_lookup, ["product_key"], skewed_like=facts)
        .groupBy("state", F.year("order_date").alias("order_year"), "product_id")
        .agg(sum_or_zero("revenue").alias("revenue"))
    )
    # Spark pushes the row_number limit into each task, so only its local top N rows are shuffled.
    rank_window = Window.partitionBy(*group_columns).orderBy(
        F.desc("revenue"), "product_id"
    )
    ranked = product_revenue.withColumn("position", F.row_number().over(rank_window))
    revenue_share = safe_divide(F.col("revenue"), F.col("market_revenue"))
    return (
        ranked.filter(F.col("position") <= top_n)
        .join(
            product_revenue.groupBy(*group_columns).agg(
                F.sum("revenue").alias("market_revenue")
            ),
            group_columns,
        )
        .select(
            *group_columns,
            "position",
            "product_id",
            "revenue",
            revenue_share.alias("revenue_share"),
        )
    )


def margin_by_discount(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Summarize star schema margin and loss-making sales by sub-category and discount band."""
    band = F.when(F.col("discount").isNull(), "unknown")
    for name, upper_bound in DISCOUNT_BANDS:
        band = band.when(F.col("discount") <= upper_bound, name)
    valid_facts = facts.dropna(subset=["revenue", "profit"])
    product_lookup = products.select("product_key", "sub_category")
    return (
        lookup(valid_facts, product_lookup, ["product_key"], skewed_like=facts)
        .groupBy("sub_category", band.otherwise("high").alias("discount_band"))
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_if(F.col("profit") < 0).alias("loss_rows"),
            total("revenue").alias("revenue"),
            total("profit").alias("profit"),
        )
        .withColumn("margin", safe_divide(F.col("profit"), F.col("revenue")))
    )


def bought_together(
    facts: DataFrame, products: DataFrame, min_orders: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    with ScratchDir(facts.sparkSession) as scratch:
        return materialize_result(
            _pairs_with_lift(facts, products, min_orders, scratch)
        )


def _pairs_with_lift(
    facts: DataFrame, products: DataFrame, min_orders: int, scratch: ScratchDir
) -> DataFrame:
    sales = lookup(facts, products.select("product_key", "product_id"), ["product_key"])
    basket_items = scratch.keep(
        sales.select("order_id", "product_id")
        .dropna()
        .distinct()
        .toDF("basket", "item")
    )
    total_orders = basket_items.select("basket").distinct().count()
    order_counts = basket_items.groupBy("item").count()

    pairs = find_overlapping_pairs(basket_items, min_orders, scratch)
    pairs = pairs.toDF("product_a", "product_b", "pair_orders")
    for product_column, count_column in (
        ("product_a", "orders_a"),
        ("product_b", "orders_b"),
    ):
        skew_reference = basket_items.select(F.col("item").alias(product_column))
        pairs = lookup(
            pairs,
            order_counts.toDF(product_column, count_column),
            [product_column],
            skewed_like=skew_reference,
        )
    lift_denominator = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = F.col("pair_orders") * float(total_orders) / lift_denominator
    return pairs.select(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        lift.alias("lift"),
    )
