"""Seeded out-of-core shuffling of rows into equally sized shards.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second shuffles
each bucket with Fisher-Yates. Concatenating the buckets gives a uniformly random permutation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.draws import salt_skewed_hashes
from tillhouse.operators.ordering import running_total
from tillhouse.sources.scratch import ScratchDir

_RECORD_OVERHEAD = 16

# Use at least this many buckets so that small inputs still run on all cores.
_MIN_BUCKETS = 128


@dataclass(frozen=True)
class ShuffleConfig:
    """Shard count, random seed and target size in bytes of the bucket a task shuffles in memory."""

    shards: int
    seed: int = 0
    bucket_bytes: int = 32 << 20

    def __post_init__(self) -> None:
        if self.shards < 1 or self.bucket_bytes < 1 or self.seed < 0:
            raise ValueError(
                "shards and bucket_bytes must be positive, and seed not negative"
            )


def record_size(text: Column | str) -> Column:
    """Return the text's size in UTF-8 bytes (0 for null) plus 16 bytes of record overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + _RECORD_OVERHEAD


def shuffle_into_shards(
    docs: DataFrame, config: ShuffleConfig, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` (consecutive position within the shard) columns.

    Shard row counts differ by at most one. The order depends only on the keys, texts and
    ``config``, so it is deterministic across clusters and retries. Rows with null or duplicate
    keys or texts are preserved, and empty input gives empty output. Duplicate texts are spread
    out. Rows with the same key and text may swap positions, and share a bucket only if they make
    up a small fraction of it. ``docs`` is scanned three times, twice just to size the buckets.
    """
    row_hash = F.xxhash64(
        F.lit(config.seed), F.col(key).cast("string"), F.col(text).cast("string")
    )
    payload = docs.drop("shard", "slot")
    records = docs.select(
        row_hash.alias("draw"),
        record_size(text).alias("size"),
        F.struct(payload["*"]).alias("record"),
    )
    salted = salt_skewed_hashes(records, F.col("size"), config.bucket_bytes)
    num_buckets = max(math.ceil(salted.size / config.bucket_bytes), _MIN_BUCKETS)
    bucketed = salted.rows.select(
        F.pmod("draw", num_buckets).alias("bucket"), "draw", "record"
    )
    bucket_counts = bucketed.groupBy(F.col("bucket").alias("counted")).count()
    bucket_ends = running_total(
        bucket_counts, ["counted"], F.col("count"), "end", ScratchDir(docs.sparkSession)
    )
    shard_starts = [
        -(-shard * salted.count // config.shards) for shard in range(config.shards)
    ]

    def shuffle_bucket(bucket: pa.Table, bucket_stats: pa.Table) -> pa.Table:
        if bucket_stats["count"].to_pylist() != [len(bucket)]:
            raise ValueError("The input changed between the passes; store it first")
        rng = np.random.default_rng([config.seed, bucket_stats["counted"][0].as_py()])
        order = pc.sort_indices(bucket["draw"]).to_numpy()[
            _fisher_yates(len(bucket), rng)
        ]
        positions = np.arange(-len(bucket), 0) + bucket_stats["end"][0].as_py()
        shards = np.searchsorted(shard_starts, positions, "right").astype(np.int32) - 1
        slots = positions - np.take(shard_starts, shards)
        return pa.table(
            {"record": bucket["record"].take(order), "shard": shards, "slot": slots}
        )

    output_schema = (
        StructType([bucketed.schema["record"]])
        .add("shard", "integer")
        .add("slot", "long")
    )
    return (
        bucketed.groupBy("bucket")
        .cogroup(bucket_ends.groupBy("counted"))
        .applyInArrow(shuffle_bucket, output_schema)
        .select("record.*", "shard", "slot")
    )


def write_shards(
    docs: DataFrame,
    path: str,
    config: ShuffleConfig,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Write the shuffled rows as Parquet to the new directory ``path`` and read them back.

    Each shard is a ``shard=N`` partition directory, with each file sorted by slot.
    """
    sharded = shuffle_into_shards(docs, config, key=key, text=text)
    sorted_rows = sharded.sortWithinPartitions("shard", "slot")
    sorted_rows.write.partitionBy("shard").parquet(path, compression="zstd")
    return (
        docs.sparkSession.read.schema(sharded.schema)
        .parquet(path)
        .to(sharded.schema.toNullable())
    )


def _fisher_yates(count: int, rng: np.random.Generator) -> list[int]:
    order = list(range(count))
    swap_indices = rng.integers(0, np.arange(1, count + 1)).tolist()
    for i in reversed(range(count)):
        order[i], order[swap_indices[i]] = order[swap_indices[i]], order[i]
    return order
