"""Tests for rank-order language profiles against a pure-Python n-gram reference."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    column,
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.rows import row_multiset
from tillhouse.llm.language import drop_unidentified, fit_profiles
from tillhouse.sources.values import create_local_dataframe

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po",
    "bb": "zü qué ßch vro yx",
    "cc": "да не ко 山 𐐨",
}
TRAINING_ROWS = [
    (generate_text(n, 80, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for n in range(4)
]
SIZE, TOP = 120, 50


def fit_test_profiles(spark, rows, profile_size=SIZE):
    return fit_profiles(
        with_conflicting_columns(
            create_local_dataframe(spark, rows, "text string, lang string")
        ),
        profile_size,
    )


def predict_languages(spark, profiles, *texts):
    predictions = make_documents(spark, texts).withColumn(
        "found", profiles.identify("text", TOP)
    )
    return [tuple(prediction.values()) for prediction in column(predictions, "found")]


def reference_top_ngrams(texts, top_k):
    counts = Counter()
    for text in texts:
        padded = " " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + "  "
        counts.update(
            padded[i : i + n] for i in range(len(padded) - 2) for n in (1, 2, 3)
        )
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:top_k]


def reference_profile_score(text, profile):
    ngrams = reference_top_ngrams([text], TOP)
    distances = [
        abs(profile.index(g) - rank) if g in profile else SIZE
        for rank, g in enumerate(ngrams)
    ]
    return 1 - sum(distances) / (len(ngrams) * SIZE)


def test_predicts_language_with_smallest_out_of_place_distance(spark):
    profiles = fit_test_profiles(
        spark, [*TRAINING_ROWS, (None, "aa"), ("123", "dd"), (generate_text(1), None)]
    )
    reference_profiles = {
        lang: reference_top_ngrams(
            [t for t, label in TRAINING_ROWS if label == lang], SIZE
        )
        for lang in SYLLABLES
    }
    held_out = [
        (generate_text(9, n, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for n in (1, 5, 900)
    ]
    held_out.append(("KALO, 42  MINE!", "aa"))
    assert predict_languages(spark, profiles, *dict(held_out)) == [
        (lang, pytest.approx(reference_profile_score(text, reference_profiles[lang])))
        for text, lang in held_out
    ]


def test_texts_without_letters_are_undetermined_and_ties_break_alphabetically(spark):
    profiles = fit_test_profiles(spark, [("same", "zz"), ("same", "yy")])
    predictions = predict_languages(spark, profiles, None, "", "12 ½ 😀 \u0301", "Same")
    assert predictions == [("und", 0)] * 3 + [("yy", 1)]


def test_filter_keeps_known_languages_and_preserves_columns(spark):
    docs = make_edge_case_documents(spark)
    profiles = fit_test_profiles(spark, TRAINING_ROWS, 3000)
    assert row_multiset(drop_unidentified(docs, profiles, 0.5)) == row_multiset(
        docs.filter("text LIKE '%.'")
    )
    assert drop_unidentified(docs.limit(0), profiles).isEmpty()


def test_empty_profiles_identify_nothing_and_keep_texts_with_letters(spark):
    profiles = fit_test_profiles(spark, [])
    assert predict_languages(spark, profiles, "word") == [("und", 0)]
    docs = make_documents(spark, ["word", "1", None])
    assert column(drop_unidentified(docs, profiles), "text") == ["word"]


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 256"):
        fit_test_profiles(spark, [("a", str(i)) for i in range(300)])
