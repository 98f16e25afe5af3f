"""Bloom filter prefiltering for selective joins, to avoid shuffling rows that cannot match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The bitmap stores 64 bits per row, so it has at most 2^20 rows regardless of the number of keys.
_BLOOM_FILTER_BITS = 1 << 26


def apply_bloom_filter(df: DataFrame, keys: DataFrame, join_key: str) -> DataFrame:
    """Return the rows whose ``join_key`` is null or appears in ``keys``, plus false positives.

    Builds a fixed-size Bloom filter with one hash function and broadcasts it. The false positive
    rate grows with the number of keys, but there are no false negatives.
    """
    bit_index = F.pmod(F.xxhash64(join_key), _BLOOM_FILTER_BITS)
    word_index = F.shiftright(bit_index, 6)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap = keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    return (
        df.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
        .filter(F.isnull(join_key) | (F.col("_bits").bitwiseAND(mask) != 0))
        .drop("_word", "_bits")
    )
