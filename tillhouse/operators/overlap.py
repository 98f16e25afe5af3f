"""Item pairs that co-occur in enough baskets: an exact set-overlap join with a prefix filter.

Enumerating all pairs in a basket is quadratic, and one bulk order can hold much of the catalogue.
The prefix filter (Chaudhuri, Ganti and Kaushik, 2006) avoids that. Two items that share n
baskets still share one after each item's n - 1 largest baskets are excluded. So the largest
baskets generate no candidate pairs; they are only probed for candidates from smaller baskets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import ScratchDir

_PAIR_COLUMNS = ["item_a", "item_b"]


def find_overlapping_pairs(
    basket_items_df: DataFrame,
    min_support: int,
    scratch: ScratchDir,
    *,
    bulk_size: int = 256,
) -> DataFrame:
    """Return (item_a, item_b, shared) for pairs with at least ``min_support`` baskets in common.

    ``basket_items_df`` must hold distinct (basket, item) rows and is read several times.
    ``bulk_size``, the size above which a basket counts as large, affects only performance.
    """
    frequent_items_df = (
        basket_items_df.groupBy("item")
        .count()
        .filter(F.col("count") >= min_support)
        .select("item")
    )
    bulk_baskets_df = basket_items_df.groupBy("basket").agg(F.count("*").alias("size"))
    bulk_baskets_df = scratch.keep(bulk_baskets_df.filter(F.col("size") > bulk_size))
    eligible_df = lookup(basket_items_df, frequent_items_df, ["item"], "left_semi")
    if bulk_baskets_df.isEmpty():
        return _count_shared_baskets(eligible_df, F.lit(1)).filter(
            F.col("shared") >= min_support
        )

    with_size_df = scratch.keep(
        lookup(
            eligible_df,
            bulk_baskets_df,
            ["basket"],
            "left",
            skewed_like=basket_items_df,
        )
    )
    bulk_items_df = with_size_df.filter(F.col("size").isNotNull())
    size_window = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    deferred_df = (
        bulk_items_df.withColumn("rank", F.row_number().over(size_window))
        .filter(F.col("rank") < min_support)
        .select("basket", "item")
    )
    prefixes_df = with_size_df.join(deferred_df, ["basket", "item"], "left_anti")
    num_blocks = F.coalesce(F.ceil(F.col("size") / bulk_size), F.lit(1))
    candidates_df = scratch.keep(_count_shared_baskets(prefixes_df, num_blocks))
    return (
        candidates_df.unionByName(
            _count_deferred_baskets(candidates_df, deferred_df, bulk_items_df)
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
        .filter(F.col("shared") >= min_support)
    )


def _count_shared_baskets(basket_items_df: DataFrame, num_blocks: Column) -> DataFrame:
    """Count baskets per item pair with a blocked self-join, spreading block pairs across tasks."""
    block_id = F.pmod(F.xxhash64("item"), num_blocks)
    all_block_ids = F.explode(F.sequence(F.lit(0), num_blocks.cast("bigint") - 1))
    left_df = basket_items_df.select(
        "basket", block_id.alias("row"), all_block_ids.alias("column"), "item"
    )
    right_df = basket_items_df.select(
        "basket", all_block_ids.alias("row"), block_id.alias("column"), "item"
    )
    return (
        left_df.withColumnRenamed("item", "item_a")
        .join(right_df.withColumnRenamed("item", "item_b"), ["basket", "row", "column"])
        .filter("item_a < item_b")
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("shared"))
    )


def _count_deferred_baskets(
    pairs_df: DataFrame, deferred_df: DataFrame, bulk_items_df: DataFrame
) -> DataFrame:
    """Count each pair's shared baskets that the prefix filter excluded for either item."""
    both_directions = F.array(
        F.struct(F.col("item_a").alias("item"), F.col("item_b").alias("partner")),
        F.struct(F.col("item_b").alias("item"), F.col("item_a").alias("partner")),
    )
    probes_df = lookup(
        pairs_df.select(*_PAIR_COLUMNS, F.inline(both_directions)),
        deferred_df,
        ["item"],
    )
    partner_baskets_df = bulk_items_df.select("basket", F.col("item").alias("partner"))
    return (
        lookup(probes_df, partner_baskets_df, ["basket", "partner"], "left_semi")
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count_distinct("basket").alias("shared"))
    )
