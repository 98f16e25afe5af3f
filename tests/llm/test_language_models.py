"""Tests for prediction by partial matching (PPM) against a byte-level trie reference."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import cache

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    column,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support.rows import row_multiset
from tillhouse.llm.blockwise import assign_blocks
from tillhouse.llm.ppm import fit_ppm
from tillhouse.llm.unigram import fit_unigrams


def context_symbol_pairs(text, order):
    padded = (
        b"\xff" * order + b" ".join((text or "").encode().lower().split()) + b"\xff"
    )
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def fit_reference_ppm(texts, order):
    trie = defaultdict(Counter)
    for (context, symbol), count in Counter(
        pair for t in texts for pair in context_symbol_pairs(t, order)
    ).items():
        for start in range(order + 1):
            trie[context[start:]][symbol] += count

    @cache
    def probability(context, symbol):
        escape_prob, excluded = 1.0, set()
        for counts in filter(
            None, (trie[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                n for candidate, n in counts.items() if candidate not in excluded
            ) + len(counts)
            if symbol in counts:
                return escape_prob * counts[symbol] / total
            escape_prob *= len(counts) / total
            excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    return probability


def reference_log10_probability(probability, text, order):
    return sum(
        math.log10(probability(*pair)) for pair in context_symbol_pairs(text, order)
    )


def test_reference_probabilities_sum_to_one_per_context():
    probability = fit_reference_ppm([generate_text(1), "abracadabra"], 3)
    for context in (b"abr", b"xbr", b"zzz", b"\xff\xff\xff"):
        assert sum(
            probability(context, symbol) for symbol in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [0, 4, 6])
def test_ppm_matches_reference_with_escapes_and_exclusion(
    spark, without_broadcast, order
):
    training_texts = [
        generate_text(1),
        generate_text(2),
        "abracadabra Zoë",
        "",
        generate_text(1),
    ]
    texts = [*training_texts, generate_text(3), "ABRA\n cadabrax", "Ωmega zoé", None]
    model = fit_ppm(make_documents(spark, training_texts), order)
    scored = model.score(assign_blocks(make_documents(spark, texts), block_bytes=500))
    expected = [
        reference_log10_probability(
            fit_reference_ppm(training_texts, order), text, order
        )
        for text in texts
    ]
    assert column(scored, "log10_probability") == pytest.approx(expected)


def test_ppm_fits_and_scores_each_edge_case_row(spark):
    docs = make_edge_case_documents(spark)
    probability = fit_reference_ppm([text for _, text in EDGE_CASE_ROWS], 2)
    expected = [
        {"key": key, "score": reference_log10_probability(probability, text, 2)}
        for key, text in EDGE_CASE_ROWS
    ]
    scored = (
        fit_ppm(docs, 2)
        .score(assign_blocks(docs))
        .select("doc_id", "log10_probability")
    )
    assert {
        (key, round(score, 2)): n for (key, score), n in row_multiset(scored).items()
    } == {
        (key, round(score, 2)): n for (key, score), n in row_multiset(expected).items()
    }


def test_empty_model_uses_eight_bits_per_symbol(spark):
    empty_docs = make_documents(spark, [])
    docs = make_documents(spark, ["é a", None])
    model = fit_ppm(empty_docs)
    assert column(model.score(assign_blocks(docs)), "bits") == pytest.approx([40, 8])
    assert model.score(assign_blocks(empty_docs)).isEmpty()
    assert column(fit_unigrams(empty_docs).score(assign_blocks(docs)), "n_known") == [
        0,
        0,
    ]


def test_unigram_model_applies_laplace_smoothing(spark):
    model = fit_unigrams(make_documents(spark, ["a A É", None]))
    scored = model.score(assign_blocks(make_documents(spark, ["A é"])))
    assert (model.tokens, model.vocabulary) == (5, 3)
    assert tuple(scored.first()) == (
        0,
        3,
        2,
        pytest.approx(math.log10(3 * 1 * 3 / 9**3)),
        0,
    )
