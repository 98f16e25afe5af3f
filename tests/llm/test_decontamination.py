"""Tests that winnowing finds the same matches as a brute-force n-gram comparison."""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.rows import row_multiset, collect_dicts
from tillhouse.llm.decontamination import (
    WinnowingConfig,
    drop_contaminated,
    find_contamination,
)
from tillhouse.llm.sieve import apply_bloom_filter
from tillhouse.sources.values import create_local_dataframe


def make_benchmark(spark, items):
    return with_conflicting_columns(
        create_local_dataframe(spark, items, "item_id long, text string")
    )


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def by_hand(text, items):
    doc_tokens = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_tokens in enumerate(map(tokenize, items)):
        width = min(len(item_tokens), 10)
        windows = [
            item_tokens[i : i + width]
            for i in range(len(item_tokens) - width + 1)
            if width
        ]
        for i in range(len(doc_tokens)):
            if doc_tokens[i : i + width] in windows:
                hit_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    return (
        len(doc_tokens),
        len(hit_positions),
        sorted(hit_positions),
        sorted(matched_ids),
    )


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize(
    ("gram", "lengths"),
    [(5, [10, 11, 40, 25]), (5, [30, 9, 6, 4, 3, 0]), (2, [12, 30, 1])],
)
def test_winnowing_matches_brute_force(spark, gram, lengths):
    rng = random.Random(gram)

    def sample_words(count):
        return rng.choices(["a", "A,", "b", "é", "É", "7_"], k=count)

    items = [sample_words(length) for length in lengths] + [["a"] * 14]
    texts = ["a " * 40]
    for _ in range(120):
        excerpt = rng.choice(items)[rng.randrange(3) :][: rng.randint(8, 14)]
        texts.append(
            " ".join(
                sample_words(rng.randrange(9))
                + excerpt
                + sample_words(rng.randrange(9))
            )
        )
    items = [" ".join(item) for item in items]

    result = find_contamination(
        make_documents(spark, texts),
        make_benchmark(spark, enumerate(items)),
        WinnowingConfig(10, gram),
    )
    for text, row in zip(texts, collect_dicts(result.orderBy("doc_id")), strict=True):
        hit_positions = [
            i for span in row["spans"] for i in range(span["start"], span["end"])
        ]
        assert (row["n_words"], row["n_hit"], hit_positions, row["items"]) == by_hand(
            text, items
        )
        assert all(span["end"] not in hit_positions for span in row["spans"])


def test_edge_case_rows_are_checked_independently(spark):
    docs = make_edge_case_documents(spark)
    suffix = " ".join(LONG_TEXT.split()[-12:])
    items = make_benchmark(
        spark,
        [(1, generate_text(1))] * 2
        + [(None, generate_text(3)), (2, suffix), (3, None)],
    )
    result = find_contamination(docs, items)
    assert row_multiset(result, "doc_id") == row_multiset(docs, "doc_id")
    hits = collect_dicts(result.filter("n_hit > 0").orderBy("doc_id"))
    assert [(row["doc_id"], row["n_hit"], row["items"]) for row in hits] == [
        (None, 60, []),
        (1, 60, [1]),
        (1, 60, [1]),
        (5, 12, [2]),
    ]
    is_contaminated = docs.text.isin(
        generate_text(1), generate_text(3)
    ) | docs.doc_id.eqNullSafe(5)
    assert row_multiset(drop_contaminated(docs, items)) == row_multiset(
        docs.filter(docs.text.isNull() | ~is_contaminated)
    )


def test_common_phrase_requires_full_window_match(spark):
    phrase = "which one of the following statements is the most"
    items = make_benchmark(
        spark, [(n, f"{phrase} case{n} {generate_text(n, 5)}") for n in range(3000)]
    )
    texts = [
        f"{generate_text(n, 3)} {phrase} case{2 * n} {generate_text(-n, 1, 'zu')}"
        for n in range(3000)
    ]
    result = collect_dicts(
        find_contamination(make_documents(spark, texts), items).orderBy("doc_id")
    )
    expected = [(10, [2 * n]) if 2 * n < 3000 else (0, []) for n in range(3000)]
    assert [(row["n_hit"], row["items"]) for row in result] == expected


def test_handles_empty_documents_or_benchmark(spark):
    docs = make_documents(spark, [generate_text(1)])
    items = make_benchmark(spark, [(1, generate_text(1))])
    assert row_multiset(
        find_contamination(docs, items.limit(0)), "n_words", "n_hit"
    ) == {(60, 0): 1}
    assert find_contamination(docs.limit(0), items).isEmpty()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    matched_ids = {
        row.id
        for row in apply_bloom_filter(
            spark.range(20_000), spark.range(0, 900, 3), "id"
        ).collect()
    }
    assert matched_ids >= set(range(0, 900, 3)) and len(matched_ids) < 310
