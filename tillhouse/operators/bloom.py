"""A Bloom filter that finds candidate rows for a join without shuffling them.

The filter is a table of 64-bit words, and each member's key sets a few bits in one word. There
are no false negatives, and a subsequent exact join removes the false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Caps the filter's row count, so it is always safe to broadcast. Beyond a few million members
# the false positive rate grows, which costs time but does not affect results.
_WORDS = 1 << 19
_BITS_PER_KEY = 4


def flag_candidates(
    df: DataFrame, members: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``: true for all null-safe key matches in ``members``, and rarely otherwise."""
    member_hash = F.xxhash64(
        *[F.col(column).try_cast(df.schema[column].dataType) for column in on]
    )
    bloom_filter = members.groupBy(_word_index(member_hash).alias("_word")).agg(
        F.bit_or(_bit_mask(member_hash)).alias("_set")
    )
    row_hash = F.col("_hash")
    return (
        df.withColumn("_hash", F.xxhash64(*on))
        .join(
            F.broadcast(bloom_filter), _word_index(row_hash) == F.col("_word"), "left"
        )
        .withColumn(
            flag_col,
            F.col("_set")
            .bitwiseAND(_bit_mask(row_hash))
            .eqNullSafe(_bit_mask(row_hash)),
        )
        .drop("_hash", "_word", "_set")
    )


def split_candidates(
    df: DataFrame, members: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``on`` key may match a member and rows that cannot match."""
    flagged = flag_candidates(df, members, on, "_candidate")
    return (
        flagged.filter("_candidate").drop("_candidate"),
        flagged.filter("NOT _candidate").drop("_candidate"),
    )


def _word_index(key_hash: Column) -> Column:
    return key_hash.bitwiseAND(_WORDS - 1)


def _bit_mask(key_hash: Column) -> Column:
    positions = [
        F.shiftright(key_hash, 32 + 6 * n).bitwiseAND(63) for n in range(_BITS_PER_KEY)
    ]
    one = F.lit(1).cast("bigint")
    bits = [
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    ]
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
