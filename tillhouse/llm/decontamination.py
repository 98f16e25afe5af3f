"""Detect benchmark contamination in training documents using winnowing.

Follows Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting" (2003). Only
the minimum k-gram hash in each sliding window is kept. Two texts that share a full window select
the same k-gram from it, so joining on these fingerprints has no false negatives. Each candidate
match is then expanded to the benchmark windows around that fingerprint, and these are joined on
their exact words, which also eliminates hash collisions. Both joins are many-to-one, so a phrase
shared by many benchmark items does not cause join fan-out.

Only built-in Spark functions are used. The documents are scanned once, and only the few words
around each candidate match are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.sieve import apply_bloom_filter
from tillhouse.llm.texts import ascii_lower
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import ScratchDir, materialize_result

# Digits, a-z and all non-ASCII characters.
_WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"

# Each k-gram is packed into a long, with its hash in the high bits and its position in these low
# bits. A window's minimum is then its smallest hash, with ties broken by leftmost position.
_POSITION_MASK = (1 << 30) - 1


@dataclass(frozen=True)
class WinnowingConfig:
    """Settings to detect every overlap of ``span`` consecutive words using ``gram``-word fingerprints.

    ``gram`` never affects results. Shorter k-grams give fewer fingerprints but more false positives.
    """

    span: int = 10
    gram: int = 5

    def __post_init__(self) -> None:
        if not 1 <= self.gram <= self.span:
            raise ValueError("gram must be between 1 and span")


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's word overlap with ``benchmark_df``, which has item_id and text.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A word is a hit
    if it is part of a passage matching ``span`` consecutive words of an item, or all of a shorter
    item. The output columns are ``key``, n_words, n_hit, spans (each maximal run of hits,
    zero-based and end-exclusive) and items (sorted distinct item IDs). Other columns are not read.

    Null texts have no words. Null keys and duplicate rows are processed like any other row. An
    item with a null ID produces hits but is not listed, and an empty benchmark produces no hits.
    """
    word_counts_df, hits_df = _find_matches(docs_df, benchmark_df, config, key, text)
    hit_positions = F.coalesce("hit", F.array())

    def find_span_boundaries(step: int) -> Column:
        return F.filter(
            hit_positions,
            lambda pos, index: ~F.get(hit_positions, index + step).eqNullSafe(
                pos + step
            ),
        )

    spans = F.zip_with(
        find_span_boundaries(-1),
        find_span_boundaries(1),
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
    return lookup(word_counts_df, hits_df, ["owner"], "left").select(
        F.col("owner.key").alias(key),
        "n_words",
        F.size(hit_positions).cast("long").alias("n_hit"),
        spans.alias("spans"),
        F.coalesce("items", F.array()).alias("items"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds any hit, preserving all columns."""
    _, hits_df = _find_matches(docs_df, benchmark_df, config, key, text)
    contaminated_df = materialize_result(hits_df.select("owner"))
    keyed_df = docs_df.select(
        _row_fingerprint(key, text).alias("owner"), F.struct("*").alias("row")
    )
    return lookup(keyed_df, contaminated_df, ["owner"], "left_anti").select("row.*")


def _row_fingerprint(key: str, text: str) -> Column:
    """Identify a row by key and text hash, so null or duplicate keys are distinguished by text."""
    return F.struct(
        F.col(key).alias("key"), F.xxhash64(F.col(text).cast("string")).alias("text")
    )


def _find_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: WinnowingConfig,
    key: str,
    text: str,
) -> tuple[DataFrame, DataFrame]:
    """Return (owner, n_words) per row and (owner, hit, items) per distinct row with hits."""
    scratch = ScratchDir(docs_df.sparkSession)
    items_df = scratch.keep(_words(benchmark_df, F.col("item_id"), "text"))
    tiers = _build_winnowing_tiers(items_df, config)
    windows_df = scratch.keep(
        _explode_item_windows(_winnow_fingerprints(items_df, tiers), config)
    )
    extents = F.collect_set(F.struct("back", "length")).alias("extents")
    item_fingerprints_df = scratch.keep(windows_df.groupBy("fingerprint").agg(extents))
    item_ids = F.sort_array(F.collect_set("owner")).alias("items")
    passages_df = scratch.keep(windows_df.groupBy("passage").agg(item_ids))

    doc_fingerprints_df = _winnow_fingerprints(
        _words(docs_df, _row_fingerprint(key, text), text), tiers
    )
    candidates_df = scratch.keep(
        _trim_to_context(
            apply_bloom_filter(
                doc_fingerprints_df, item_fingerprints_df, "fingerprint"
            ),
            config,
        )
    )
    matched_df = lookup(
        candidates_df.filter("fingerprint IS NOT NULL"),
        item_fingerprints_df,
        ["fingerprint"],
    )
    expanded_df = _with_passage(matched_df.select("*", F.inline("extents")))
    hit_positions = F.sequence("start", F.col("start") + F.size("passage") - 1)
    hits_df = (
        lookup(
            expanded_df.select("owner", "start", "passage"), passages_df, ["passage"]
        )
        .groupBy("owner")
        .agg(
            _array_union_agg(hit_positions).alias("hit"),
            _array_union_agg(F.col("items")).alias("items"),
        )
    )
    return candidates_df.filter("fingerprint IS NULL").select(
        "owner", "n_words"
    ), scratch.keep(hits_df)


def _words(df: DataFrame, row_id: Column, text: str) -> DataFrame:
    words = F.regexp_extract_all(
        ascii_lower(F.coalesce(text, F.lit(""))), F.lit(_WORD_PATTERN), 0
    )
    return df.select(row_id.alias("owner"), words.alias("words"))


def _build_winnowing_tiers(
    items_df: DataFrame, config: WinnowingConfig
) -> list[WinnowingConfig]:
    """Build winnowing configs with windows small enough to fit in the shortest item.

    Items shorter than a k-gram get a second tier, so the other items can still use long k-grams.
    """
    word_count = F.size("words")
    min_regular_length, min_short_length = items_df.agg(
        F.min(F.when(word_count >= config.gram, word_count)),
        F.min(F.when(word_count.between(1, config.gram - 1), word_count)),
    ).first()
    tiers = [
        WinnowingConfig(
            min(min_regular_length or config.span, config.span), config.gram
        )
    ]
    return (
        [*tiers, WinnowingConfig(min_short_length, min_short_length)]
        if min_short_length
        else tiers
    )


def _winnow_fingerprints(
    tokenized_df: DataFrame, tiers: list[WinnowingConfig]
) -> DataFrame:
    """Return a fingerprint and position per selected k-gram, plus a null sentinel row per text.

    The sliding window uses a row generator, which Spark compiles into a single loop over the
    shared arrays. Higher-order array functions would be interpreted instead.
    """
    start = F.col("start")
    hashed_df = tokenized_df.withColumn(
        "hashes", F.transform("words", lambda word: F.xxhash64(word))
    )
    windows_df = hashed_df.withColumn(
        "start", F.explode(F.sequence(F.lit(-1), F.size("words") - 1))
    )
    # word_0 is the word just before this window, i.e. the first word of the previous window.
    word_offsets = range(max(tier.span for tier in tiers) + 1)
    windows_df = windows_df.withColumns(
        {
            f"word_{n}": F.coalesce(F.get("hashes", start + (n - 1)), F.lit(0))
            for n in word_offsets
        }
    )
    min_columns = [f"minimum_{index}" for index in range(len(tiers))]
    for tier, output_col in zip(tiers, min_columns):
        windows_df = _with_new_minimum(windows_df, tier, output_col)
    sentinel = F.array(F.lit(None).cast("long"))
    selected_grams = F.when(start < 0, sentinel).otherwise(
        reduce(F.concat, map(F.col, min_columns))
    )
    return windows_df.select(
        "owner", "words", F.explode(selected_grams).alias("gram")
    ).select(
        "owner",
        "words",
        F.col("gram").bitwiseAND(~_POSITION_MASK).alias("fingerprint"),
        F.col("gram").bitwiseAND(_POSITION_MASK).cast("int").alias("position"),
    )


def _with_new_minimum(
    windows_df: DataFrame, tier: WinnowingConfig, output_col: str
) -> DataFrame:
    """Add an array with the window's minimum k-gram, empty if unchanged from the previous window."""
    start, min_gram = F.col("start"), F.col("least")

    def encode_gram(offset: int) -> Column:
        shifted_hashes = [
            F.shiftleft(f"word_{offset + n}", n) for n in range(tier.gram)
        ]
        digest = reduce(lambda acc, x: acc.bitwiseXOR(x), shifted_hashes)
        return digest.bitwiseAND(~_POSITION_MASK).bitwiseOR(start + (offset - 1))

    evicted_gram, *window_grams = map(encode_gram, range(tier.span - tier.gram + 2))
    windows_df = windows_df.withColumn(
        "least", F.least(*window_grams) if window_grams[1:] else window_grams[0]
    )
    is_new_min = (
        (start == 0) | (evicted_gram < min_gram) | (window_grams[-1] == min_gram)
    )
    is_full_window = start + tier.span <= F.size("words")
    return windows_df.withColumn(
        output_col,
        F.when(is_full_window & is_new_min, F.array(min_gram)).otherwise(F.array()),
    )


def _trim_to_context(fingerprints_df: DataFrame, config: WinnowingConfig) -> DataFrame:
    """Keep only the context words that a span containing the k-gram could cover.

    ``around`` holds these words, and ``reach`` is how many of them precede the k-gram.
    """
    position = F.col("position")
    lookback = F.least(position, F.lit(config.span - config.gram))
    return fingerprints_df.select(
        "owner",
        F.size("words").cast("long").alias("n_words"),
        "fingerprint",
        "position",
        lookback.alias("reach"),
        F.slice("words", position - lookback + 1, lookback + config.span).alias(
            "around"
        ),
    )


def _explode_item_windows(
    fingerprints_df: DataFrame, config: WinnowingConfig
) -> DataFrame:
    """Explode each benchmark item fingerprint into one row per window that contains it."""
    extents_df = (
        _trim_to_context(fingerprints_df.filter("fingerprint IS NOT NULL"), config)
        .withColumn("length", F.least("n_words", F.lit(config.span)).cast("int"))
        .withColumn("back", F.explode(F.sequence(F.lit(0), "reach")))
    )
    return _with_passage(extents_df).filter(F.size("passage") == F.col("length"))


def _with_passage(extents_df: DataFrame) -> DataFrame:
    """Add a ``passage`` of ``length`` words and its ``start``, ``back`` words before the k-gram."""
    gram_offset = F.col("back")
    lookback = F.col("reach")
    passage = F.when(
        gram_offset <= lookback,
        F.slice("around", lookback - gram_offset + 1, F.col("length")),
    )
    passages_df = extents_df.withColumns(
        {"start": F.col("position") - gram_offset, "passage": passage}
    )
    return passages_df.filter(gram_offset <= lookback).drop("around")


def _array_union_agg(arrays: Column) -> Column:
    """Aggregate a group's arrays into one sorted array of distinct elements."""
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))
