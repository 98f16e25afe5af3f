"""Tests for line filtering rules and text statistics. The low-quality lines are synthetic."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.llm.corpus import (
    LONG_TEXT,
    column,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support.rows import row_multiset, collect_dicts
from tillhouse.llm.quality import LineRules, clean_lines, text_statistics

RULE_COLUMNS = ("navigation_lines", "boilerplate_lines", "punctuation_lines")


def test_rules_remove_matching_lines_and_keep_prose(spark):
    good_lines = [
        generate_text(1),
        "",
        f"{generate_text(2)} See 42",
        "Why?",
        f"{generate_text(3)} It is licensed under a | b.",
    ]
    bad_lines = [
        "Home | News | About us",
        "© 2026. All Rights Reserved.",
        generate_text(1),
        "WIN!! $$$",
        "More",
    ]
    text = "\n".join(line for pair in zip(good_lines, bad_lines) for line in pair)
    (row,) = collect_dicts(clean_lines(make_documents(spark, [text])))
    assert row["clean_text"] == "\n".join(good_lines)
    assert [row[rule] for rule in RULE_COLUMNS] == [1, 2, 2]
    assert row["lost_share"] == len("".join(bad_lines)) / len(
        "".join(good_lines + bad_lines)
    )
    assert row["kept"]


def test_max_loss_threshold_is_inclusive(spark):
    docs = make_documents(spark, ["Fine.\nmenus", "Fine.\nmenus+"])
    assert column(clean_lines(docs), "kept") == [True, False]
    assert column(clean_lines(docs, LineRules(max_loss=0.6, phrases=())), "kept") == [
        True,
        True,
    ]


def test_statistics_count_code_points_lines_and_repeated_trigrams(spark):
    texts = [None, " \n \n", "a b c x a b c", "é😀 <b>\n\né😀 <b>\n \n "]
    texts += ["a a a a", "b c", "a\xa0b\vc"]
    result = make_documents(spark, texts).withColumn("counts", text_statistics("text"))
    assert [tuple(counts.values()) for counts in column(result, "counts")] == [
        (0, 0, 0, 0, 0),
        (0, 0, 0, 0, 0),
        (7, 7, 0, 0, 6),
        (4, 10, 4, 1, 0),
        (4, 4, 0, 0, 4),
        (2, 2, 0, 0, 0),
        (2, 4, 0, 0, 0),
    ]


def test_handles_edge_case_rows_and_overwrites_only_output_columns(spark):
    docs = make_edge_case_documents(spark)
    cleaned = clean_lines(docs.withColumn("kept", F.lit("old")))
    assert row_multiset(cleaned, *docs.columns) == row_multiset(docs)
    for row in collect_dicts(cleaned):
        is_prose = (row["text"] or "").endswith(".")
        assert (row["kept"], row["lost_share"]) == (is_prose, 1 - is_prose)
    assert cleaned.filter("doc_id = 5").first().clean_text == LONG_TEXT
    assert clean_lines(docs.limit(0)).isEmpty()


def test_invalid_bytes_become_replacement_characters(spark):
    docs = spark.range(1).select(F.unhex(F.lit("41FF2E")).cast("string").alias("text"))
    assert clean_lines(docs).select("clean_text").first()[0] == "A\ufffd."
