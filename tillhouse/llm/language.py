"""Language identification using rank-order profiles of character n-grams.

Implements Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile lists the most
frequent n-grams of one to three characters in descending order of frequency. A text is assigned
the language whose profile has the smallest out-of-place distance to the text's top n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.texts import (
    code_points,
    normalize_letters,
    apply_text_udf,
    chunk_slices,
    sanitize_utf8,
    run_starts,
)

UNDETERMINED = "und"

# Each n-gram is packed into a single integer, using this many bits per code point.
_CODE_POINT_BITS = 21

# Profiles are collected to the driver and sent to every task, so their number is capped.
_MAX_LANGUAGES = 256


@dataclass(frozen=True)
class LanguageProfiles:
    """The ``size`` most frequent n-grams of each language, in rank order."""

    grams: dict[str, np.ndarray]
    size: int

    def identify(self, text: Column | str, top_k: int = 400) -> Column:
        """Return a struct of the best ``language`` and its ``score``, using the full text's top n-grams.

        An n-gram's out-of-place distance is the difference between its text and profile ranks, or
        ``size`` if it is missing from the profile. Scores range from 0 (all missing) to 1 (all ranks
        match). Ties are broken by language name. Returns "und" with score 0 if the text is null or
        has no letters, or if there are no profiles.
        """
        return apply_text_udf(
            partial(self._nearest, top_k), "language string, score double", text
        )

    def _nearest(self, top_k: int, texts: pa.Array) -> pa.Array:
        ranked_ngrams = [
            _top_ngrams(text, min(top_k, self.size))
            for text in normalize_letters(texts)
        ]
        lengths = np.array([len(ngrams) for ngrams in ranked_ngrams])
        starts = np.cumsum(lengths) - lengths
        text_ranks = np.arange(lengths.sum()) - np.repeat(starts, lengths)
        ngrams = pa.array(np.concatenate(ranked_ngrams))

        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        languages = np.full(len(texts), UNDETERMINED, object)
        best_scores = np.full(len(texts), -1.0)
        for language, profile in sorted(self.grams.items()):
            profile_ranks = (
                pc.index_in(ngrams, pa.array(profile)).fill_null(-1).to_numpy()
            )
            distances = np.where(
                profile_ranks < 0, self.size, np.abs(profile_ranks - text_ranks)
            )
            scores = 1 - np.add.reduceat(distances, starts) / (lengths * self.size)
            is_better = has_letter & (scores > best_scores)
            languages[is_better], best_scores[is_better] = language, scores[is_better]
        columns = [pa.array(languages, pa.string()), pa.array(best_scores.clip(0))]
        return pa.StructArray.from_arrays(columns, ["language", "score"])


def fit_profiles(
    docs: DataFrame, size: int = 3000, *, text: str = "text", language: str = "lang"
) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams for each language.

    Rows with a null language or no letters are skipped, duplicate rows are all counted, and other
    columns are not read. Frequency ties are broken by shortest n-gram, then by code points.
    Empty input produces no profiles. Raises ValueError if there are more than 256 languages.
    """
    frequency_window = Window.partitionBy("language").orderBy(F.desc("count"), "gram")
    profiles = (
        docs.select(
            F.col(language).cast("string").alias("language"),
            sanitize_utf8(text).alias("text"),
        )
        .filter("language IS NOT NULL")
        .mapInArrow(_count_ngrams_by_language, "language string, gram long, count long")
        .groupBy("language", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") <= size)
        .groupBy("language")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"].alias(
                "grams"
            )
        )
        .orderBy("language")
        .take(_MAX_LANGUAGES + 1)
    )
    if len(profiles) > _MAX_LANGUAGES:
        raise ValueError(f"{language} has more than {_MAX_LANGUAGES} values")
    return LanguageProfiles({name: np.array(ngrams) for name, ngrams in profiles}, size)


def drop_unidentified(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.25,
    *,
    text: str = "text",
) -> DataFrame:
    """Keep rows whose text has letters and scores at least ``min_score``, preserving all columns.

    If there are no profiles to score against, every row whose text has letters is kept.
    """
    if not profiles.grams:
        return docs.filter(sanitize_utf8(text).rlike(r"\p{L}"))
    prediction = profiles.identify(text)
    return docs.filter(
        (prediction["language"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _count_text_ngrams(normalized_text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams of the space-padded text, and their counts.

    Sorting trigrams also groups them by prefix, so one sort is enough for all three lengths.
    """
    codepoints = code_points(f" {normalized_text}  ").astype(np.int64)
    ngrams = np.sort(
        (codepoints[:-2] << _CODE_POINT_BITS | codepoints[1:-1]) << _CODE_POINT_BITS
        | codepoints[2:]
    )
    counts = np.ones(len(ngrams), np.int64)
    all_ngrams, all_counts = [], []
    for _ in range(3):
        starts = run_starts(ngrams)
        counts = np.add.reduceat(counts, starts)
        all_ngrams.insert(0, ngrams[starts])
        all_counts.insert(0, counts)
        ngrams = all_ngrams[0] >> _CODE_POINT_BITS
    return np.concatenate(all_ngrams), np.concatenate(all_counts)


def _top_ngrams(normalized_text: str, top_k: int) -> np.ndarray:
    ngrams, counts = _count_text_ngrams(normalized_text)
    return ngrams[np.argsort(-counts, kind="stable")[:top_k]]


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield n-gram counts per language. N-grams never span texts, so batching does not affect totals."""
    for batch in batches:
        for language in pc.unique(batch["language"]):
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for chunk in chunk_slices(texts):
                counts_per_text = [
                    _count_text_ngrams(text)
                    for text in normalize_letters(texts[chunk])
                    if text
                ]
                if counts_per_text:
                    ngrams, counts = map(np.concatenate, zip(*counts_per_text))
                    ngrams = pc.dictionary_encode(pa.array(ngrams))
                    counts = np.bincount(ngrams.indices.to_numpy(), counts).astype(
                        np.int64
                    )
                    columns = [
                        pa.repeat(language, len(counts)),
                        ngrams.dictionary,
                        counts,
                    ]
                    yield pa.record_batch(columns, ["language", "gram", "count"])
