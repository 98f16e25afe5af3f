"""Salted row hashes for partitioning rows into groups that fit in memory.

A row hash is stable across retries, but all duplicates of a row share it, which can cause skew.
When duplicates would take up too much of a group, they are numbered and rehashed with the row
number as the salt.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup
from tillhouse.operators.ordering import running_total
from tillhouse.sources.scratch import ScratchDir, materialize_result

# A row's duplicates are salted only if they exceed this fraction of the group size.
_HOT_KEY_SHARE = 1 / 16


@dataclass(frozen=True)
class SaltedRows:
    """A DataFrame with the hash column ``draw``, plus its row count and total size in bytes."""

    rows: DataFrame
    count: int
    size: int


def salt_skewed_hashes(
    df: DataFrame, row_bytes: Column, group_bytes: int
) -> SaltedRows:
    """Salt the hashes in ``draw`` that are shared by too many rows for a group of ``group_bytes``.

    The set of hashes given to a row's duplicates is independent of row order and partitioning,
    though which duplicate gets which is not. Only hashes and sizes are shuffled to find hot keys.
    """
    with ScratchDir(df.sparkSession) as scratch:
        hash_stats_df = df.groupBy("draw").agg(
            F.count("*").alias("rows"), F.sum(row_bytes).alias("size")
        )
        hash_stats_df = scratch.keep(hash_stats_df)
        is_hot_key = (F.col("rows") > 1) & (
            F.col("size") > _HOT_KEY_SHARE * group_bytes
        )
        row_count, total_bytes, hot_key_count = hash_stats_df.agg(
            F.sum("rows"), F.sum("size"), F.count_if(is_hot_key)
        ).first()
        if hot_key_count:
            hot_keys_df = materialize_result(
                hash_stats_df.filter(is_hot_key).select("draw")
            )
            salted_df = _rehash_with_row_number(
                lookup(df, hot_keys_df, ["draw"], "left_semi"), scratch
            )
            df = lookup(df, hot_keys_df, ["draw"], "left_anti").unionByName(salted_df)
    return SaltedRows(df, row_count or 0, total_bytes or 0)


def _rehash_with_row_number(df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Number the rows in hash order and salt each hash with its row number.

    Rows are sorted and materialized within their partitions. Only per-partition counts for each
    hash are shuffled.
    """
    position_cols = {
        "_task": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = materialize_result(
        df.sortWithinPartitions("draw").withColumns(position_cols)
    )
    group_keys = ["draw", "_task"]
    counts_df = sorted_df.groupBy(group_keys).agg(
        F.count("*").alias("rows"), F.max("_serial").alias("last")
    )
    cumulative_df = running_total(counts_df, group_keys, F.col("rows"), "end", scratch)
    offsets_df = materialize_result(
        cumulative_df.select(
            *group_keys, (F.col("end") - F.col("last")).alias("_offset")
        )
    )
    salted_hash = F.xxhash64("draw", F.col("_serial") + F.col("_offset"))
    return (
        lookup(sorted_df, offsets_df, group_keys)
        .withColumn("draw", salted_hash)
        .select(df.columns)
    )
