"""Tests that the external shuffle produces a seeded, uniform permutation in evenly sized shards."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import column, make_documents, make_edge_case_documents
from tests.support.rows import row_multiset
from tillhouse.llm.sharding import (
    ShuffleConfig,
    _fisher_yates,
    shuffle_into_shards,
    write_shards,
)


def test_slots_are_contiguous_and_duplicate_texts_are_shuffled(spark):
    docs = make_documents(spark, ["the same"] * 2003)
    sharded = (
        shuffle_into_shards(docs, ShuffleConfig(7, bucket_bytes=200))
        .toArrow()
        .sort_by("doc_id")
    )
    shards = sharded["shard"].to_numpy()
    slots = sharded["slot"].to_numpy()
    assert sorted(np.bincount(shards)) == [286] * 6 + [287]
    assert all(
        sorted(slots[shards == s]) == list(range(sum(shards == s))) for s in range(7)
    )
    assert all(
        abs(np.corrcoef(np.arange(2003), indices)[0, 1]) < 0.08
        for indices in (shards, slots)
    )


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs = make_documents(spark, map(str, range(600)))
    baseline, repartitioned, reseeded = (
        column(shuffle_into_shards(df, ShuffleConfig(1, seed)), "slot")
        for df, seed in [
            (docs, 1),
            (docs.orderBy(F.desc("text")).repartition(5), 1),
            (docs, 2),
        ]
    )
    assert baseline == repartitioned != reseeded


def test_bucket_permutations_are_uniformly_distributed():
    rng = np.random.default_rng(1)
    permutation_counts = Counter(tuple(_fisher_yates(3, rng)) for _ in range(6000))
    assert len(permutation_counts) == 6 and all(
        900 < count < 1100 for count in permutation_counts.values()
    )


def test_edge_case_rows_are_written_unchanged_in_slot_order(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    written_df = write_shards(
        docs.withColumn("slot", F.lit("old")), f"{tmp_path}/out", ShuffleConfig(2)
    )
    assert written_df.columns == [*docs.columns, "shard", "slot"]
    assert row_multiset(written_df, *docs.columns) == row_multiset(docs)
    slots_per_file = [
        pq.read_table(file)["slot"].to_pylist()
        for file in tmp_path.glob("*/*/*.parquet")
    ]
    assert slots_per_file and all(slots == sorted(slots) for slots in slots_per_file)


def test_fewer_rows_than_shards_leaves_shards_empty(spark, tmp_path):
    assert column(
        shuffle_into_shards(make_documents(spark, "ab"), ShuffleConfig(40)), "slot"
    ) == [0, 0]
    assert write_shards(
        make_documents(spark, []), f"{tmp_path}/out", ShuffleConfig(40)
    ).isEmpty()


def test_write_fails_if_output_directory_exists(spark, tmp_path):
    with pytest.raises(Exception, match="already exists"):
        write_shards(make_documents(spark, "a"), str(tmp_path), ShuffleConfig(1))
