"""Build training batches that minimize padding for a fixed number of batch shapes.

Every sequence is padded to the upper boundary of its length bucket. Dynamic programming over the
length histogram finds the boundaries that minimize padding, and each bucket is then split into
batches that fill a token budget.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordering import running_total
from tillhouse.sources.scratch import ScratchDir
from tillhouse.sources.values import create_local_dataframe


@dataclass(frozen=True)
class BatchConfig:
    """Maximum sequence length, bucket count, padded token budget per batch, and random seed."""

    max_length: int = 4096
    buckets: int = 16
    token_budget: int = 65_536
    seed: int = 0

    def __post_init__(self) -> None:
        if self.buckets < 1 or not 1 <= self.max_length <= self.token_budget:
            raise ValueError(
                "buckets must be positive, and max_length within the token budget"
            )


def pack_by_length(
    docs: DataFrame,
    config: BatchConfig = BatchConfig(),
    *,
    key: str = "doc_id",
    length: str = "n_tokens",
) -> DataFrame:
    """Return one row per training sequence, with its batch assignment.

    The output columns are ``key``, piece, token_start, n_tokens, bucket, padded_length, batch_id
    and slot; other input columns are not read. Documents longer than ``max_length`` are split
    rather than truncated. A null, zero or negative length produces one empty sequence. Batch IDs
    and slots are contiguous from 0, and only the last batch of a bucket can be partially filled.

    Sequences within a bucket are in seeded random order, reproducible on any cluster. Null keys and
    duplicate rows are processed normally, and empty input produces no batches.
    """
    spark = docs.sparkSession
    with ScratchDir(spark) as scratch:
        sequences = scratch.keep(
            _split_into_sequences(docs, key, length, config.max_length)
        )
        length_counts = sequences.groupBy(F.greatest("n_tokens", F.lit(1))).count()
        histogram = dict(length_counts.collect())
        boundaries = find_optimal_boundaries(histogram, config.buckets)
        exceeds_boundary = [
            (F.col("n_tokens") > boundary).cast("int") for boundary in boundaries
        ]
        bucketed = sequences.withColumns(
            {
                "bucket": sum(exceeds_boundary, F.lit(0)),
                "draw": F.xxhash64(F.lit(config.seed), "key", "piece"),
            }
        )
        sort_columns = ["bucket", "draw", "key", "piece", "n_tokens"]
        ranked = running_total(
            bucketed, sort_columns, F.lit(1), "rank", ScratchDir(spark)
        )

    bucket_layout = create_local_dataframe(
        spark,
        _compute_bucket_layout(histogram, boundaries, config.token_budget),
        "bucket int, padded_length int, batch_size long, first_rank long, first_batch long",
    )
    return ranked.join(F.broadcast(bucket_layout), "bucket").select(
        F.col("key").alias(key),
        "piece",
        "token_start",
        "n_tokens",
        "bucket",
        "padded_length",
        F.expr("first_batch + (rank - first_rank) DIV batch_size").alias("batch_id"),
        F.expr("(rank - first_rank) % batch_size").cast("int").alias("slot"),
    )


def find_optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` upper boundaries, in ascending order, that minimize padding.

    ``histogram`` maps each length to its sequence count. Ties favor lower boundaries.
    """
    lengths = sorted(histogram)
    buckets = min(buckets, len(lengths))
    prefix_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    # min_cost[b, i] is the minimum padded token count for the i shortest lengths in b buckets.
    # split_points[b, i] is the index at which the last of those buckets starts.
    min_cost = np.full((buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    split_points = np.zeros_like(min_cost)
    min_cost[0, 0] = 0
    for end, length in enumerate(lengths, 1):
        costs = min_cost[:-1, :end] + length * (
            prefix_counts[end] - prefix_counts[:end]
        )
        split_points[1:, end], min_cost[1:, end] = costs.argmin(axis=1), costs.min(
            axis=1
        )

    boundaries, end = [], len(lengths)
    for bucket in range(buckets, 0, -1):
        boundaries.insert(0, lengths[end - 1])
        end = split_points[bucket, end]
    return boundaries


def _split_into_sequences(
    docs: DataFrame, key: str, length: str, max_length: int
) -> DataFrame:
    total_tokens = F.col("total")
    starts = F.sequence(
        F.lit(0).cast("long"), F.greatest(total_tokens - 1, F.lit(0)), F.lit(max_length)
    )
    sequence_length = F.least(
        total_tokens - F.col("token_start"), F.lit(max_length)
    ).cast("int")
    return (
        docs.select(
            F.col(key).alias("key"),
            F.greatest(F.col(length).cast("long"), F.lit(0)).alias("total"),
        )
        .select("key", "total", F.posexplode(starts).alias("piece", "token_start"))
        .select("key", "piece", "token_start", sequence_length.alias("n_tokens"))
    )


def _compute_bucket_layout(
    histogram: Mapping[int, int], boundaries: list[int], token_budget: int
) -> list[tuple[int, ...]]:
    """Return each bucket's index, upper boundary, batch size, first sequence rank and first batch ID."""
    layout, rank, batch_id = [], 1, 0
    for bucket, (low, high) in enumerate(zip([0, *boundaries], boundaries)):
        batch_size = token_budget // high
        layout.append((bucket, high, batch_size, rank, batch_id))
        num_sequences = sum(
            count for length, count in histogram.items() if low < length <= high
        )
        rank = rank + num_sequences
        batch_id = batch_id - (-num_sequences // batch_size)
    return layout
