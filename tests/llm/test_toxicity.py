"""Tests for the toxicity classifier. The abusive sentences are synthetic test data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    LONG_TEXT,
    column,
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.rows import row_multiset
from tillhouse.llm.toxicity import TrainingConfig, drop_toxic, fit_toxicity
from tillhouse.sources.values import create_local_dataframe

# The labels are biased: one identity term appears far more often in toxic examples than in others.
SENTENCES = (
    [("Gay idiots again.", 1), ("Gay fools again.", 1)] * 12
    + [("Nobody wants gay neighbours.", 1)] * 2
    + [("A gay day.", 1), ("What an idiot.", 1)] * 9
    + [("My neighbours are straight again. What a day, and an end.", 0)] * 150
)
BIASED_EXAMPLES = [
    (f"{sentence} {generate_text(n % 3, 9)}", label)
    for n, (sentence, label) in enumerate(SENTENCES)
]


def fit_test_model(spark, examples, config=TrainingConfig(), partitions=1):
    docs = with_conflicting_columns(
        make_documents(spark, [text for text, _ in examples])
    ).repartition(partitions)
    labels = create_local_dataframe(
        spark, enumerate(label for _, label in examples), "doc_id long, toxic int"
    )
    return fit_toxicity(docs, with_conflicting_columns(labels), config)


def score_texts(spark, model, *texts):
    return column(
        make_documents(spark, texts).withColumn("score", model.score("text")), "score"
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_test_model(spark, BIASED_EXAMPLES)


def test_pairing_reduces_identity_bias_and_still_flags_abuse(spark, model):
    probes = ("I am gay.", "I am straight.", "You gay idiot", "You straight idiot")
    gay_score, straight_score, *_ = score_texts(
        spark,
        fit_test_model(spark, BIASED_EXAMPLES, TrainingConfig(pairing=0)),
        *probes,
    )
    assert gay_score > 0.5 > straight_score

    gay_score, straight_score, *abuse_scores = score_texts(spark, model, *probes)
    assert gay_score < 0.3 and abs(gay_score - straight_score) < 0.05
    assert min(abuse_scores) > 0.9


def test_detects_insult_variants_in_short_text_and_at_end_of_long_text(spark, model):
    short_score, long_score, benign_score = score_texts(
        spark, model, "«IDIOTIC!»", f"{LONG_TEXT} idiotic", LONG_TEXT
    )
    assert short_score == long_score > 0.9 > 0.3 > benign_score


def test_model_is_independent_of_partitioning(spark, model):
    assert fit_test_model(spark, BIASED_EXAMPLES, partitions=7) == model


def test_training_sample_is_capped_at_max_examples(spark):
    assert (
        fit_test_model(spark, BIASED_EXAMPLES, TrainingConfig(max_examples=2)).weights
        == {}
    )


@pytest.mark.parametrize("examples", [[], [("idiot", None), ("idiot", 2)]])
def test_model_predicts_non_toxic_without_valid_labels(spark, examples):
    assert score_texts(
        spark, fit_test_model(spark, examples), "idiot", None
    ) == pytest.approx([1 / 11] * 2)


def test_training_handles_texts_without_letters(spark):
    assert fit_test_model(spark, [(None, 1), ("", 0), ("12", 0)]).weights == {}


def test_drop_toxic_preserves_non_toxic_edge_case_rows_and_columns(spark, model):
    docs = make_edge_case_documents(spark)
    assert row_multiset(drop_toxic(docs, model, 0.3)) == row_multiset(docs)
    assert drop_toxic(docs.withColumn("text", F.lit("fools")), model, 0.3).isEmpty()
    assert drop_toxic(docs.limit(0), model, 0.3).isEmpty()
