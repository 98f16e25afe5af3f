"""Tests that bucket boundaries are optimal and all tokens are packed within the batch budget."""

from __future__ import annotations

import base64
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import tiktoken

from tests.llm.corpus import LONG_TEXT, column, make_documents, with_conflicting_columns
from tests.support.rows import row_multiset, collect_dicts
from tillhouse.llm.packing import BatchConfig, find_optimal_boundaries, pack_by_length
from tillhouse.llm.tokens import SPLIT_PATTERN, load_encoding, token_count
from tillhouse.sources.values import create_local_dataframe

SMALL_BATCH_CONFIG = BatchConfig(max_length=50, buckets=4, token_budget=200)


def run_packing(spark, rows, partitions=1):
    lengths = with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, n_tokens long")
    )
    return collect_dicts(
        pack_by_length(lengths.repartition(partitions), SMALL_BATCH_CONFIG)
    )


def count_padded_tokens(histogram, boundaries):
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


@pytest.mark.parametrize("seed", range(20))
def test_boundaries_minimize_padding(seed):
    rng = random.Random(seed)
    histogram = {
        rng.randint(1, 60): rng.randint(1, 99) for _ in range(rng.randint(1, 12))
    }
    num_buckets = min(rng.randint(1, 5), len(histogram))
    *shorter_lengths, max_length = sorted(histogram)
    candidates = [
        (*lower, max_length) for lower in combinations(shorter_lengths, num_buckets - 1)
    ]
    optimal = tuple(find_optimal_boundaries(histogram, num_buckets))
    assert optimal in candidates
    assert count_padded_tokens(histogram, optimal) == min(
        count_padded_tokens(histogram, c) for c in candidates
    )


def test_batches_are_full_and_contain_each_token_once(spark, many_partitions):
    rng = random.Random(3)
    rows = list(enumerate(rng.choice([7, rng.randint(1, 130)]) for _ in range(400)))
    sequences = run_packing(spark, rows)
    assert row_multiset(sequences) == row_multiset(
        run_packing(spark, rows[::-1], partitions=3)
    )
    assert row_multiset(sequences, "doc_id", "token_start", "n_tokens") == Counter(
        (doc_id, start, min(n - start, 50))
        for doc_id, n in rows
        for start in range(0, n, 50)
    )

    boundaries = find_optimal_boundaries(
        Counter(row["n_tokens"] for row in sequences), 4
    )
    batches = defaultdict(list)
    for row in sequences:
        assert row["padded_length"] == min(
            b for b in boundaries if b >= row["n_tokens"]
        )
        batches[row["batch_id"], row["padded_length"]].append(row["slot"])
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, length), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * length <= 200
        assert len(slots) == 200 // length or (batch_id + 1, length) not in batches


def test_packing_handles_edge_case_rows_and_empty_input(spark):
    sequences = run_packing(
        spark, [(None, 5), (1, None), (2, 0), (3, -4), (4, 5), (4, 5)]
    )
    assert row_multiset(sequences, "doc_id", "n_tokens") == Counter(
        [(None, 5), (1, 0), (2, 0), (3, 0), (4, 5), (4, 5)]
    )
    assert len(row_multiset(sequences, "batch_id", "slot")) == 6
    assert run_packing(spark, []) == []


def test_chunking_long_texts_preserves_token_count(spark, tmp_path):
    tokens = [bytes([byte]) for byte in range(256)] + [b"ka", b" ka", b"  ", b"lo"]
    vocab_path = tmp_path / "tiny.tiktoken"
    lines = [
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    ]
    vocab_path.write_bytes(b"\n".join(lines))
    texts = [
        None,
        "",
        "kalo  ka <|endoftext|>",
        LONG_TEXT.replace(".", ".\n  "),
        "x" * 100_000,
    ]
    result = make_documents(spark, texts).withColumn(
        "n", token_count("text", str(vocab_path))
    )
    encoding = load_encoding(str(vocab_path))
    expected = [len(encoding.encode_ordinary(text or "")) + 1 for text in texts[:-1]]
    assert column(result, "n") == [*expected, 100_001]


def test_chunking_texts_without_spaces_preserves_token_count(spark, tmp_path):
    merged_tokens = [
        b"ka",
        b"lo",
        b"kalo",
        b"\n\n",
        b"!\x1c",
        b"\xe4\xb8",
        *map(str.encode, ("中", "中中")),
    ]
    ranks = {
        token: n
        for n, token in enumerate(
            [bytes([byte]) for byte in range(256)] + merged_tokens
        )
    }
    vocab_path = tmp_path / "tiny.tiktoken"
    lines = [
        b"%s %d" % (base64.b64encode(token), rank) for token, rank in ranks.items()
    ]
    vocab_path.write_bytes(b"\n".join(lines))
    # Synthetic inputs covering lists, prose, one long word and control characters.
    patterns = ["kalo\n", "kalo\t", "kalo\n\n\n", "中中中中。", "kalo", "\n", "!\x1c"]
    texts = ["x" + pattern * 20_000 + "x" for pattern in patterns]
    reference_encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = [len(reference_encoding.encode_ordinary(text)) + 1 for text in texts]
    docs = make_documents(spark, [*texts, "\n" * 2_000_001 + "x"])
    result = docs.withColumn("n", token_count("text", str(vocab_path)))
    assert column(result, "n") == [*expected, 1_000_003]
