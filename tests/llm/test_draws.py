"""Tests that duplicate rows do not skew the groups that a task holds in memory."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import generate_text
from tests.support.rows import row_multiset
from tillhouse.llm.blockwise import assign_blocks
from tillhouse.llm.draws import salt_skewed_hashes
from tillhouse.llm.main_text import (
    TemplateConfig,
    _assign_host_partitions,
    extract_main_text,
)
from tillhouse.llm.sharding import ShuffleConfig, shuffle_into_shards
from tillhouse.sources.values import create_local_dataframe


def make_skewed_documents(spark, num_partitions=5):
    """Create rows where a third duplicate one document, a third are all null and the rest differ."""
    doc_id_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS doc_id"
    doc_ids = spark.range(0, 3000, numPartitions=num_partitions).selectExpr(doc_id_expr)
    return doc_ids.withColumn("text", F.concat(F.lit("text "), "doc_id"))


@pytest.mark.usefixtures("without_broadcast")
def test_salted_hashes_are_unique_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        salt_skewed_hashes(df.withColumn("draw", F.xxhash64("text")), F.lit(10), 1000)
        for df in (make_skewed_documents(spark, 1), make_skewed_documents(spark, 7))
    )
    assert (single_partition.count, single_partition.size) == (3000, 30_000)
    assert len(row_multiset(single_partition.rows, "draw")) == 3000
    assert row_multiset(single_partition.rows) == row_multiset(multi_partition.rows)
    assert row_multiset(single_partition.rows, "doc_id", "text") == row_multiset(
        make_skewed_documents(spark)
    )


def test_hashes_with_few_duplicates_are_not_salted(spark):
    df = spark.range(100).selectExpr("id div 2 AS draw")
    assert row_multiset(salt_skewed_hashes(df, F.lit(10), 1000).rows) == row_multiset(
        df
    )


def test_duplicate_rows_are_balanced_across_shards(spark):
    sharded_rows = shuffle_into_shards(
        make_skewed_documents(spark), ShuffleConfig(5, bucket_bytes=1000)
    ).collect()
    positions = sorted((row.shard, row.slot) for row in sharded_rows)
    assert positions == [divmod(i, 600) for i in range(3000)]
    for hot_key in (0, None):
        shard_counts = Counter(
            row.shard for row in sharded_rows if row.doc_id == hot_key
        )
        assert len(shard_counts) == 5 and all(
            150 < count < 250 for count in shard_counts.values()
        )


def test_duplicate_rows_are_balanced_across_blocks(spark):
    sizes = row_multiset(
        assign_blocks(make_skewed_documents(spark), block_bytes=3000), "block"
    ).values()
    assert sum(sizes) == 3000 and max(sizes) < 1.5 * 3000 / len(sizes)


def test_duplicate_pages_are_balanced_across_host_partitions(spark):
    pages = (
        make_skewed_documents(spark)
        .toDF("page", "html")
        .withColumn("host", F.lit("a.test"))
    )
    sizes = row_multiset(_assign_host_partitions(pages, 10_000), "part").values()
    assert sum(sizes) == 3000 and max(sizes) < 1.5 * 3000 / len(sizes)


def test_removes_template_when_host_pages_are_mostly_duplicates(spark):
    keys = [*range(60), *[0] * 200]
    rows = [
        (key, "https://a.test/", f"<p>{generate_text(900, 12)}<p>{generate_text(key)}")
        for key in keys
    ]
    pages = create_local_dataframe(spark, rows, "page_id long, url string, html string")
    extracted = extract_main_text(pages, TemplateConfig(part_bytes=30_000))
    assert row_multiset(extracted, "page_id", "text") == Counter(
        (key, generate_text(key)) for key in keys
    )
