"""Skew-aware operators return the same results as their standard counterparts."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, combinations
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support.rows import row_multiset, collect_dicts
from tillhouse.operators.components import component_roots
from tillhouse.operators.frequent import frequent_values
from tillhouse.operators.keys import assign_keys
from tillhouse.operators.lookup import HotKeys, fits_broadcast, lookup
from tillhouse.operators.ordering import (
    running_total,
    sort_with_positions,
    with_previous_non_null,
)
from tillhouse.operators.overlap import find_overlapping_pairs
from tillhouse.sources.values import create_local_dataframe

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_skewed_rows(spark):
    """Build a DataFrame where a third of the rows have key 0 and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(0, 3000, numPartitions=8).selectExpr(key_expr, "id")


def largest_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def simulate_shuffle_output_loss(spark):
    """Simulate executor loss by unregistering shuffle map outputs, forcing some tasks to rerun."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    shuffles = (
        spark_env.mapOutputTracker().shuffleStatuses().values().toList().iterator()
    )
    while shuffles.hasNext():
        shuffle = shuffles.next()
        if len(shuffle.mapStatuses()) > 1:
            shuffle.removeMapOutput(1, shuffle_server_id)


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "key", ["key", "struct(key)"], ids=["plain", "null_matches_null"]
)
def test_salted_lookup_matches_plain_join(spark, how, key):
    labels = [
        (0, "hot"),
        (0, "hot again"),
        (None, "no key"),
        (1, "cold"),
        (2, "unused"),
    ]
    lookup_df = create_local_dataframe(
        spark, labels, "key bigint, label string"
    ).withColumn("key", F.expr(key))
    df = make_skewed_rows(spark).withColumn("key", F.expr(key))
    assert row_multiset(lookup(df, lookup_df, ["key"], how)) == row_multiset(
        df.join(lookup_df, "key", how)
    )


def test_hot_values_for_multiple_keys_are_detected_in_one_pass(spark):
    hot_keys = HotKeys(make_skewed_rows(spark), ["key"], ["id"])
    with patch(
        "tillhouse.operators.lookup.frequent_values", wraps=frequent_values
    ) as spy:
        assert [len(hot_keys.hashes([key], 0.2)) for key in ("id", "key")] == [0, 2]
    assert spy.call_count == 1


@pytest.mark.usefixtures("without_broadcast")
def test_lookup_distributes_identical_rows_across_partitions(spark):
    df = spark.range(0, 3000, numPartitions=8).selectExpr("id div 3000 AS key")
    lookup_df = spark.range(10).toDF("key")
    assert largest_partition_share(df.join(lookup_df, "key")) == 1
    assert largest_partition_share(lookup(df, lookup_df, ["key"])) <= 0.5


def test_fits_broadcast_respects_size_threshold(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**10))


def test_lookup_rejects_join_types_unsafe_for_salting(spark):
    with pytest.raises(ValueError, match="full"):
        lookup(spark.range(1), spark.range(1), ["id"], "full")


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    df = make_skewed_rows(spark)
    keyed_df = assign_keys(df, "new_key", 500, ["key", "id"])
    keys = [row["new_key"] for row in collect_dicts(keyed_df)]
    assert len(set(keys)) == 3000 and min(keys) > 500
    assert row_multiset(
        assign_keys(df.repartition(3), "new_key", 500, ["key", "id"])
    ) == row_multiset(keyed_df)


@pytest.mark.usefixtures("without_broadcast")
def test_salts_and_keys_are_deterministic_after_shuffle_output_loss(spark):
    def build_keyed_df():
        joined_df = lookup(
            make_skewed_rows(spark), spark.range(3000).toDF("key"), ["key"], "left"
        )
        return assign_keys(joined_df, "new_key", 0, ["id"])

    row_iterator = build_keyed_df().toLocalIterator()
    row_before_loss = next(row_iterator)
    simulate_shuffle_output_loss(spark)
    assert Counter(map(tuple, [row_before_loss, *row_iterator])) == row_multiset(
        build_keyed_df()
    )


def test_running_total_accumulates_across_slices(spark, scratch):
    amounts = [(i * 7) % 5 for i in range(500)]
    df = create_local_dataframe(
        spark, list(enumerate(amounts))[::-1], "position int, amount int"
    )
    totals_df = running_total(df, ["position"], F.col("amount"), "total", scratch)
    assert row_multiset(totals_df, "position", "total") == Counter(
        enumerate(accumulate(amounts))
    )


def test_identical_rows_are_numbered_across_multiple_slices(spark, scratch):
    df = spark.range(0, 3000, numPartitions=8).selectExpr("id div 3000 AS key")
    slice_sizes = row_multiset(sort_with_positions(df, ["key"], scratch), "_slice")
    assert max(slice_sizes.values()) <= 1500
    numbered_df = running_total(df, ["key"], F.lit(1), "number", scratch)
    assert row_multiset(numbered_df) == Counter(
        (0, number) for number in range(1, 3001)
    )


def test_previous_non_null_crosses_slices_but_not_groups(spark, scratch):
    groups = [None] * 20 + ["a"] * 30 + ["hot"] * 300 + ["z"] * 50
    values = {3: "x", 25: "y", 60: "early in a long group", 349: "last of it", 398: "w"}
    rows = [
        (group, position, values.get(position)) for position, group in enumerate(groups)
    ]
    expected, last_by_group = Counter(), {}
    for group, position, value in rows:
        expected[position, last_by_group.get(group)] += 1
        last_by_group[group] = value or last_by_group.get(group)

    input_df = create_local_dataframe(
        spark, rows, "owner string, position int, value string"
    )
    sorted_df = sort_with_positions(input_df, ["owner", "position"], scratch)
    result_df = with_previous_non_null(sorted_df, ["owner"], F.col("value"), "earlier")
    assert sorted_df.filter("owner = 'hot'").select("_slice").distinct().count() > 2
    assert row_multiset(result_df, "position", "earlier") == expected


def test_connected_components_handle_long_chains_and_large_stars(spark, scratch):
    chain = random.Random(3).sample(range(1000, 1064), 64)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((300, leaf) for leaf in range(200)),
    ]
    edges += [(500, 501), (501, 500), (600, 600)]
    roots = component_roots(
        create_local_dataframe(spark, edges, "one int, other int"), scratch
    )
    expected = dict.fromkeys(range(1001, 1064), 1000) | dict.fromkeys(
        [*range(1, 200), 300], 0
    )
    assert row_multiset(roots) == Counter((expected | {501: 500}).items())


@pytest.mark.parametrize("bulk_baskets", [0, 2, 5])
def test_overlapping_pairs_are_exact_for_any_number_of_bulk_baskets(
    spark, scratch, bulk_baskets
):
    rng = random.Random(bulk_baskets)
    sizes = [rng.randint(1, 5) for _ in range(80)] + [25] * bulk_baskets
    baskets = [sorted(rng.sample(range(30), size)) for size in sizes]
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))

    basket_items = [
        (basket, item) for basket, items in enumerate(baskets) for item in items
    ]
    input_df = create_local_dataframe(spark, basket_items, "basket int, item int")
    pairs = find_overlapping_pairs(input_df, 3, scratch, bulk_size=6)
    assert row_multiset(pairs) == Counter(
        (*pair, count) for pair, count in pair_counts.items() if count >= 3
    )
