"""Tests for the built-in queries on sample tables, using reference SQL or held-out rows."""

from __future__ import annotations

import html
import re
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import column, uses_python_worker
from tests.support.duck import run_duckdb
from tests.support.rows import row_multiset, collect_dicts
from tillhouse.llm import expected, queries
from tillhouse.llm.queries import read_table
from tillhouse.sources.scratch import ScratchDir


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_verdicts, expected.URL_VERDICTS_SQL),
        (queries.benchmark_overlap, expected.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["url_verdicts", "benchmark_overlap"],
)
def test_built_in_queries_match_reference_sql(
    spark, sample_root, monkeypatch, query, statement
):
    checkpointed, original_keep = [], ScratchDir.keep
    monkeypatch.setattr(
        ScratchDir,
        "keep",
        lambda self, df: checkpointed.append(df) or original_keep(self, df),
    )
    columns, expected_rows = run_duckdb(sample_root, statement)
    result = query(spark, sample_root)
    assert (result.columns, row_multiset(result)) == (
        columns,
        row_multiset(expected_rows),
    )
    assert not any(map(uses_python_worker, [*checkpointed, result]))


def test_line_quality_matches_reference_sql_and_labels(spark, sample_root):
    columns, expected_rows = run_duckdb(sample_root, expected.TEXT_STATISTICS_SQL)
    result = queries.line_quality(spark, sample_root)
    assert row_multiset(result, *columns) == row_multiset(expected_rows)
    labelled = result.join(read_table(spark, sample_root, "labels"), "doc_id")
    assert labelled.filter("kept != (quality = 1 AND NOT base_failed)").isEmpty()


def test_unigram_scores_match_reference_sql(spark, sample_root, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(Path(sample_root, "documents.parquet"))
    doc_ids = pq.read_table(tmp_path / "documents.parquet")["doc_id"].to_pylist()
    held_out = [zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in doc_ids]
    pq.write_table(
        pa.table({"doc_id": doc_ids, "held_out": held_out}), tmp_path / "folds.parquet"
    )
    columns, expected_rows = run_duckdb(
        tmp_path, expected.UNIGRAM_SCORES_SQL + "ORDER BY doc_id"
    )
    result = collect_dicts(
        queries.language_model_scores(spark, sample_root).orderBy("doc_id")
    )
    for actual_row, expected_row in zip(result, expected_rows, strict=True):
        assert {name: actual_row[name] for name in columns} == pytest.approx(
            expected_row
        )
        assert actual_row["score"] < 0 < actual_row["bits_per_byte"]


def test_toxicity_f1_score_on_held_out_documents(spark, large_root):
    scored = queries.toxicity_scores(spark, large_root).filter("held_out")
    labels = read_table(spark, large_root, "labels")
    confusion = row_multiset(scored.join(labels, "doc_id"), "toxic", "predicted")
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.9
    )


def test_language_id_accuracy_on_held_out_documents(spark, sample_root):
    predictions = queries.document_languages(spark, sample_root).filter("held_out")
    rows = collect_dicts(
        predictions.join(read_table(spark, sample_root, "documents"), "doc_id")
    )
    assert sum(row["lang_pred"] == row["lang"] for row in rows) > 0.98 * len(rows)


def test_page_texts_match_article_content(spark, sample_root):
    pages = column(read_table(spark, sample_root, "pages"), "html", "page_id")
    articles = [
        re.sub(r"(?s)^.*<article>|</article>.*|<[^>]*>", " ", page) for page in pages
    ]
    texts = [" ".join(html.unescape(article).split()) for article in articles]
    assert column(queries.page_texts(spark, sample_root), "text", "page_id") == texts


def test_shards_contain_every_document(spark, sample_root):
    texts = [
        text.encode()
        for text in column(read_table(spark, sample_root, "documents"), "text")
    ]
    manifest = queries.shuffled_shards(spark, sample_root)
    assert column(manifest, "text_crc32") == list(map(zlib.crc32, texts))
    assert column(manifest, "size") == [len(text) + 16 for text in texts]
    assert row_multiset(manifest, "shard") == {
        (shard,): len(texts) / 40 for shard in range(40)
    }
