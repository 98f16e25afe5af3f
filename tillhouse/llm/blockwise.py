"""Score texts with a model that is too large to broadcast.

A text's score is a sum over its keys, such as its words. Joining every key occurrence to the model
would shuffle many times the corpus size, with heavy skew on a few frequent keys. Instead, texts
are hash-partitioned into blocks, and each block looks up each of its distinct keys once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.draws import salt_skewed_hashes
from tillhouse.llm.texts import chunk_slices, sanitize_utf8

# Minimum block size when splitting a small input across the available cores.
_MIN_BLOCK_BYTES = 1 << 21


@dataclass(frozen=True)
class KeyExtractor:
    """Extracts keys from texts in chunks of about ``piece_bytes``.

    ``of`` returns the keys, of SQL type ``kind``, and the index of each key's source text.
    """

    of: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
    kind: str
    piece_bytes: int = 1 << 21


def count_keys(docs_df: DataFrame, extractor: KeyExtractor, text: str) -> DataFrame:
    """Return (key, count) across all texts, pre-aggregating each batch before the shuffle."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            chunk_counts = [
                pc.value_counts(keys)
                for _, keys, _ in _extract_keys_in_chunks(batch["text"], extractor)
            ]
            keys, counts = pa.concat_arrays(chunk_counts).flatten()
            keys = pc.dictionary_encode(keys)
            totals = np.bincount(keys.indices.to_numpy(), counts.to_numpy()).astype(
                np.int64
            )
            yield pa.record_batch({"key": keys.dictionary, "count": totals})

    return (
        docs_df.select(sanitize_utf8(text).alias("text"))
        .mapInArrow(count_batches, f"key {extractor.kind}, count long")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )


def assign_blocks(
    docs_df: DataFrame,
    block_bytes: int = 24 << 20,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Assign rows to blocks of about ``block_bytes`` of text and return (block, ``key``, text).

    Salting keeps blocks near that size even with heavily duplicated rows. Models that score the
    same blocks in one query reuse a single shuffle of the texts.
    """
    row_hash = F.xxhash64(key, F.col(text).cast("string"))
    df = docs_df.select(row_hash, key, sanitize_utf8(text)).toDF("draw", "key", "text")
    salted = salt_skewed_hashes(df, F.octet_length("text") + 16, block_bytes)
    total_bytes = max(salted.size, 1)
    num_cores = docs_df.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(total_bytes / block_bytes),
        min(num_cores, math.ceil(total_bytes / _MIN_BLOCK_BYTES)),
    )
    num_partitions = int(docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = salted.rows.select(F.pmod("draw", num_blocks), "key", "text").toDF(
        "block", key, "text"
    )
    return df.repartition(num_partitions, "block")


def sum_key_scores(
    blocks_df: DataFrame,
    extractor: KeyExtractor,
    score_keys: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the row key, summed key scores and block for each row from ``assign_blocks``.

    ``score_keys`` takes (asker, key) rows, where asker is the block ID, and returns each row with
    one or more score columns of type double.
    """
    row_key_field = blocks_df.schema[1]

    def get_distinct_keys(block: pa.Table) -> pa.Table:
        texts = block["text"].combine_chunks()
        chunk_keys = [
            pc.unique(keys) for _, keys, _ in _extract_keys_in_chunks(texts, extractor)
        ]
        distinct_keys = pc.unique(pa.chunked_array(chunk_keys))
        return pa.table(
            {
                "asker": pa.repeat(block["block"][0], len(distinct_keys)),
                "key": distinct_keys,
            }
        )

    scores_df = score_keys(
        blocks_df.groupBy("block").applyInArrow(
            get_distinct_keys, f"asker long, key {extractor.kind}"
        )
    )
    score_schema = scores_df.drop("asker", "key").schema

    def sum_block_scores(block: pa.Table, scores: pa.Table) -> pa.Table:
        texts = block["text"].combine_chunks()
        scored_keys = scores["key"].combine_chunks()
        sums = {name: np.zeros(len(block)) for name in score_schema.names}
        for chunk, keys, text_indices in _extract_keys_in_chunks(texts, extractor):
            score_indices = pc.index_in(keys, scored_keys).to_numpy()
            for name, column in sums.items():
                key_scores = scores[name].to_numpy()[score_indices]
                column[chunk] = np.bincount(
                    text_indices, key_scores, chunk.stop - chunk.start
                )
        return pa.table(
            {
                row_key_field.name: block[row_key_field.name],
                **sums,
                "block": block["block"],
            }
        )

    cogrouped = blocks_df.groupBy("block").cogroup(scores_df.groupBy("asker"))
    return cogrouped.applyInArrow(
        sum_block_scores,
        StructType([row_key_field, *score_schema, blocks_df.schema["block"]]),
    )


def _extract_keys_in_chunks(
    texts: pa.Array, extractor: KeyExtractor
) -> Iterator[tuple[slice, pa.Array, np.ndarray]]:
    for chunk in chunk_slices(texts, extractor.piece_bytes):
        yield chunk, *extractor.of(texts[chunk])
        # Arrow's pool would otherwise retain freed hash table memory, even while the worker is idle.
        pa.default_memory_pool().release_unused()
