"""A pretrained byte-level language model using prediction by partial matching (PPM).

Implements Cleary and Witten, "Data Compression Using Adaptive Coding and Partial String Matching"
(1984), with Moffat's escape method C. A byte is predicted from the longest context in which it was
observed. Each longer known context contributes an escape probability, with its number of distinct
symbols as the escape count, and those symbols are excluded from the next shorter context. Below
order 0, the model falls back to a uniform distribution over the remaining bytes.

Texts are normalized by lowercasing ASCII letters, joining words with single spaces and appending
an end-of-text marker. The trie is a DataFrame that is never pruned, collected or broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.blockwise import KeyExtractor, count_keys, sum_key_scores
from tillhouse.llm.texts import group_by_text, sliding_windows, split_words
from tillhouse.sources.scratch import ScratchDir, materialize_result

_ALPHABET_SIZE = 256

# This byte never occurs in UTF-8, so it serves as both left padding and the end-of-text marker.
_BOUNDARY_BYTE = b"\xff"

# A context and its symbol are packed into one 64-bit integer, with the symbol in the lowest byte.
_MAX_ORDER = 6

# Nearly all escapes reach the 257 contexts of at most one byte, so salt these keys to avoid skew.
_MAX_SALTED_ORDER = 1
_SALT_BUCKETS = 32


@dataclass(frozen=True)
class PpmModel:
    """A context trie with one row per (context, symbol), for contexts of up to ``order`` bytes.

    Each row holds ``order`` (context length), ``gram`` (packed context and symbol) and ``count``.
    It also carries per-context aggregates: ``total`` (sum of counts), ``escapes`` (number of
    distinct symbols) and ``excluded`` (sum of those symbols' counts in the next shorter context).
    """

    trie: DataFrame
    order: int

    def score(self, blocks: DataFrame) -> DataFrame:
        """Score each row of the output of ``assign_blocks``.

        Returns the row's key, block, n_symbols, log10_probability and bits. Null and empty texts
        consist of the end-of-text marker only. Duplicate rows are each scored, and no text has
        zero probability.
        """
        scored = sum_key_scores(blocks, _make_ngram_extractor(self.order), self._price)
        return scored.withColumn("bits", -F.col("log10_probability") / math.log10(2))

    def _price(self, lookups: DataFrame) -> DataFrame:
        max_order_ngrams = self.trie.filter(
            F.col("order") == self.order
        ).withColumnRenamed("gram", "key")
        # Both branches below reuse this shuffle, unless Spark adds the null filter to only one.
        lookups = (
            lookups.filter("key IS NOT NULL")
            .repartition("key")
            .join(max_order_ngrams, "key", "left")
        )
        probability = F.col("count") / (F.col("total") + F.col("escapes"))
        seen = lookups.filter("count IS NOT NULL").select(
            "asker", "key", F.log10(probability)
        )
        unseen = self._escape(lookups.filter("count IS NULL").select("asker", "key"))
        scored = seen.union(unseen).toDF("asker", "key", "log10_probability")
        return scored.select(
            "asker", "key", F.lit(1.0).alias("n_symbols"), "log10_probability"
        )

    def _escape(self, lookups: DataFrame) -> DataFrame:
        """Score symbols unseen in their longest context by backing off one order at a time.

        Every symbol of a context also occurs in its shorter contexts, so the exclusions at each
        order depend only on the next higher order.
        """
        steps = lookups.withColumn("order", _explode_orders(self.order))
        steps = steps.withColumn("gram", _ngram_suffix("key", F.col("order")))
        context = F.shiftright("gram", 8).alias("context")
        contexts = self.trie.select(
            "order", context, "total", "escapes", "excluded"
        ).distinct()
        steps = _join_trie(steps.select("*", context), contexts, "context")
        steps = _join_trie(steps, self.trie.select("order", "gram", "count"), "gram")

        backoff_window = Window.partitionBy("asker", "key").orderBy(F.desc("order"))
        excluded = F.coalesce(F.lag("excluded").over(backoff_window), F.lit(0))
        probability = F.coalesce("count", "escapes") / (
            F.col("total") - excluded + F.col("escapes")
        )
        is_unresolved = F.lag("count").over(backoff_window).isNull()
        is_unseen_byte = (F.col("order") == 0) & F.isnull("count")
        remaining_bytes = F.when(
            is_unseen_byte, _ALPHABET_SIZE - F.coalesce("escapes", F.lit(0))
        ).otherwise(1)
        factor = (
            F.coalesce(F.when(is_unresolved, probability), F.lit(1.0)) / remaining_bytes
        )
        scored_steps = steps.withColumn("paid", F.log10(factor))
        return scored_steps.groupBy("asker", "key").agg(F.sum("paid"))


def fit_ppm(docs: DataFrame, order: int = 4, *, text: str = "text") -> PpmModel:
    """Fit a PPM model by counting each byte in all its contexts of up to ``order`` bytes.

    Null texts are treated as empty, duplicate rows are each counted, and only the text column is
    read. A model fitted on an empty DataFrame gives every byte probability 1/256.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be between 0 and {_MAX_ORDER}")
    with ScratchDir(docs.sparkSession) as scratch:
        counts = scratch.keep(
            count_keys(docs, _make_ngram_extractor(order), text)
            .withColumn("order", _explode_orders(order))
            .groupBy("order", _ngram_suffix("key", F.col("order")).alias("gram"))
            .agg(F.sum("count").alias("count"))
        )
        suffix_counts = counts.select(F.col("order") + 1, "gram", "count").toDF(
            "order", "tail", "below"
        )
        # No hot keys: a context has at most 256 symbols, and a suffix at most 256 longer n-grams.
        context_window = Window.partitionBy("order", F.shiftright("gram", 8))
        trie = (
            counts.withColumn("tail", _ngram_suffix("gram", F.col("order") - 1))
            .join(suffix_counts, ["order", "tail"], "left")
            .select(
                "order",
                "gram",
                "count",
                F.sum("count").over(context_window).alias("total"),
                F.count("*").over(context_window).alias("escapes"),
                F.sum("below").over(context_window).alias("excluded"),
            )
        )
        return PpmModel(materialize_result(trie), order)


def _explode_orders(max_order: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(max_order)))


def _ngram_suffix(ngram_col: str, order: Column) -> Column:
    """Truncate a packed n-gram to its symbol and the last ``order`` bytes of its context."""
    return F.col(ngram_col) % F.call_function(
        "shiftleft", F.lit(1).cast("long"), 8 * (order + 1)
    )


def _join_trie(steps: DataFrame, trie: DataFrame, join_key: str) -> DataFrame:
    num_salts = F.when(F.col("order") <= _MAX_SALTED_ORDER, _SALT_BUCKETS).otherwise(1)
    steps = steps.withColumn("lane", F.pmod(F.hash("asker", "key"), num_salts))
    trie = trie.withColumn("lane", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return steps.join(trie, ["order", join_key, "lane"], "left")


def _make_ngram_extractor(order: int) -> KeyExtractor:
    return KeyExtractor(partial(_extract_ngrams, order), "long", piece_bytes=1 << 20)


def _extract_ngrams(order: int, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return each symbol packed with its full context, and the index of its source text."""
    words, text_indices = split_words(pc.ascii_lower(texts))
    normalized = pc.binary_join(
        group_by_text(words, text_indices, len(texts)), " "
    ).cast(pa.binary())
    stream = b"".join(
        _BOUNDARY_BYTE * order + text + _BOUNDARY_BYTE
        for text in normalized.to_pylist()
    )
    ngrams = np.zeros(len(stream) - order, np.int64)
    for column in sliding_windows(np.frombuffer(stream, np.uint8), order + 1):
        ngrams <<= 8
        ngrams |= column
    symbol_counts = pc.binary_length(normalized).to_numpy() + 1
    padding_indices = np.cumsum(symbol_counts + order)[:-1, None] - np.arange(
        1, order + 1
    )
    return pa.array(np.delete(ngrams, padding_indices.ravel())), np.repeat(
        np.arange(len(texts)), symbol_counts
    )
