"""Tests for the pipeline on a corpus seeded with bad documents. The insults are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    column,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support.rows import row_multiset
from tillhouse.sources.values import create_local_dataframe

CLEAN_TEXTS = [generate_text(seed, 100) for seed in range(30)]
REJECTED_TEXTS = [
    *(f"{generate_text(100 + i)} Idiot!" for i in range(6)),
    "12 34 56",
    None,
    CLEAN_TEXTS[3],
    f"{CLEAN_TEXTS[4]} Indeed.",
    f"{generate_text(200)} {generate_text(300, 12).upper()} {generate_text(201)}",
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id >= len(CLEAN_TEXTS)))
        for doc_id in range(len(CLEAN_TEXTS) + 5)
    ]
    tables = {
        "documents": make_documents(spark, CLEAN_TEXTS + REJECTED_TEXTS).withColumn(
            "lang", F.lit("aa")
        ),
        "labels": create_local_dataframe(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_local_dataframe(
            spark, [(0, generate_text(300, 30))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_packs_only_clean_documents(spark, root):
    assert column(corpus_pipeline.run(spark, root), "doc_id") == list(
        range(len(CLEAN_TEXTS))
    )


@pytest.mark.parametrize(
    ("stage", "rows"),
    [
        ("toxicity", 11),
        ("language_id", 7),
        ("near_duplicates", 10),
        ("decontamination", 11),
    ],
)
def test_filters_leave_retained_rows_unchanged_and_handle_empty_input(
    spark, root, stage, rows
):
    docs = make_edge_case_documents(spark).withColumn(
        "lang", F.lit(None).cast("string")
    )
    stage_fn = dict(corpus_pipeline.STAGES)[stage]
    filtered = stage_fn(spark, docs, root)
    assert filtered.dtypes == docs.dtypes
    assert (actual := row_multiset(filtered)) <= row_multiset(
        docs
    ) and actual.total() == rows
    assert stage_fn(spark, docs.limit(0), root).isEmpty()


def test_packs_all_edge_case_rows(spark, root):
    docs = make_edge_case_documents(spark)
    packed = corpus_pipeline.pack_batches(spark, docs, root)
    assert row_multiset(packed.filter("piece = 0"), "doc_id") == row_multiset(
        docs, "doc_id"
    )
