"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.rows import row_multiset
from tillhouse.llm.lsh_forest import DEPTH, LshForestConfig, find_candidate_nodes
from tillhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tillhouse.llm.shingles import jaccard_matrix
from tillhouse.sources.values import create_local_dataframe


def make_near_duplicate_groups(sizes):
    """Generate chains of near duplicates, each differing from its parent by at most one word."""
    rng, texts = random.Random(2), []
    for group_id, size in enumerate(sizes):
        members = [generate_text(group_id, 100).split()]
        while len(members) < size:
            variant = list(rng.choice(members[-6:]))
            if rng.random() < 0.8:
                variant[rng.randrange(100)] = f"typo{len(members)}"
            members.append(variant)
        texts += map(" ".join, members)
    return rng.sample(texts, len(texts))


def reference_jaccard_matrix(texts):
    tokenized = [text.lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    return np.array(
        [[len(a & b) / len(a | b) for a in shingle_sets] for b in shingle_sets]
    )


def test_jaccard_matrix_is_exact_for_rare_and_common_shingles():
    texts = [
        *make_near_duplicate_groups([30, 3, 1]),
        "a b",
        "A\tB",
        "a b c",
        "a a a a a a a",
        LONG_TEXT,
    ]
    assert (jaccard_matrix(pa.array(texts), 5) == reference_jaccard_matrix(texts)).all()


@pytest.mark.usefixtures("without_broadcast", "many_partitions")
def test_clusters_and_edge_counts_are_exact_when_group_spans_many_tiles(spark):
    at_threshold = ["a b c d e f g h", "a b c d e f g h i", "a b c d e f g h i j k"]
    texts = [
        *make_near_duplicate_groups([90, 12, 2, 2, 1, 1]),
        *at_threshold,
        "Two words",
        "two  WORDS",
    ]
    adjacency = reference_jaccard_matrix(texts) >= 0.8
    reachability = np.linalg.matrix_power(adjacency, len(texts))
    expected = zip(
        range(len(texts)),
        reachability.argmax(1),
        reachability.sum(1),
        adjacency.sum(1) - 1,
    )
    clusters = cluster_near_duplicates(
        make_documents(spark, texts), SimilarityConfig(pack_texts=10)
    )
    assert (reachability != adjacency).any()
    assert row_multiset(clusters) == Counter(expected)


def test_measured_recall_matches_theoretical_recall_at_threshold():
    config = LshForestConfig(trees=8, recall=0.9)
    num_pairs = 2000
    hashes = np.random.default_rng(0).integers(
        1 << 64, size=(num_pairs, 50), dtype=np.uint64
    )
    offsets = np.arange(num_pairs) * 45
    left, right = (
        config.labels(subset.ravel(), offsets)
        for subset in (hashes[:, 5:], hashes[:, :-5])
    )
    for depth in range(1, DEPTH + 1):
        measured_recall = (
            ((left ^ right) >> 8 * (DEPTH - depth) == 0).any(axis=1).mean()
        )
        assert measured_recall == pytest.approx(config.recall_at(depth, 0.8), abs=0.03)
    assert [config.depth_for(threshold) for threshold in (0.5, 0.8, 0.95)] == [1, 6, 8]
    with pytest.raises(ValueError, match="cannot reach"):
        config.depth_for(0.1)


def test_prefixes_shorten_below_target_depth_only_where_trie_is_sparse(spark, scratch):
    sparse = [b"AAAAAAAA", b"AAAAAxyz"]
    dense = [b"BBBBBBBB", b"BBBBBBBx", *(b"BBBBB%dBB" % i for i in range(4))]
    labels = [(n, [int.from_bytes(label)]) for n, label in enumerate(sparse + dense)]
    signatures = create_local_dataframe(
        spark, labels, "member long, labels array<long>"
    )
    candidates = find_candidate_nodes(signatures, LshForestConfig(), 0.8, scratch)
    assert row_multiset(candidates, "member", "leader") == Counter(
        [(0, 0), (1, 0), (2, 2), (3, 2)]
    )


def test_edge_case_rows_are_singletons_except_exact_duplicates(spark):
    singletons = [(key, key, 1, 0) for key in (1, None, None, 2, 3, 4, 5, 6, 7)]
    assert row_multiset(
        cluster_near_duplicates(make_edge_case_documents(spark))
    ) == Counter([(1, 1, 2, 1)] * 2 + singletons)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = make_edge_case_documents(spark)
    rows = [
        (None, generate_text(1).upper()),
        (9, f"{LONG_TEXT} more"),
        (8, generate_text(2)),
    ]
    duplicates = with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, text string")
    )
    assert row_multiset(drop_near_duplicates(duplicates.union(docs))) == row_multiset(
        docs.distinct()
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_input_without_words_has_no_duplicate_pairs(spark, texts):
    expected = Counter((key, key, 1, 0) for key in range(len(texts)))
    assert (
        row_multiset(cluster_near_duplicates(make_documents(spark, texts))) == expected
    )
