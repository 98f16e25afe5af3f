"""Suffix array search for substrings repeated across the pages of a token stream."""

from __future__ import annotations

import numpy as np

from tillhouse.llm.texts import run_starts


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and its ranks, using prefix doubling (Manber and Myers, 1993).

    Doubling stops at ``depth`` tokens. Suffixes with a common prefix of that length share a rank
    and stay in stream order; a longer repeat appears as a chain of such common prefixes.
    """
    order, ranks = _sort_and_rank(tokens)
    prefix_length = 1
    while prefix_length < depth:
        step = min(prefix_length, depth - prefix_length)
        next_ranks = np.zeros_like(ranks)
        next_ranks[:-step] = ranks[step:]
        order, ranks = _sort_and_rank(ranks * (len(ranks) + 1) + next_ranks)
        prefix_length += step
    return order, ranks[order]


def find_shared_runs(
    tokens: np.ndarray, pages: np.ndarray, length: int, min_pages: int = 2
) -> tuple[np.ndarray, np.ndarray]:
    """Return a start offset and page count for each n-gram found on at least ``min_pages`` pages.

    N-grams are ``length`` tokens long and never cross a page boundary. ``pages`` holds the page
    number of each token and must be sorted ascending.
    """
    starts, ranks = build_suffix_array(tokens, length)
    end_pages = np.append(pages, np.full(length, -1))[starts + length - 1]
    within_page = pages[starts] == end_pages
    starts = starts[within_page]
    ranks = ranks[within_page]
    first_per_page = run_starts(ranks << 32 | pages[starts])
    starts = starts[first_per_page]
    ranks = ranks[first_per_page]
    group_starts = run_starts(ranks)
    page_counts = np.diff(group_starts, append=len(ranks))
    return (
        starts[group_starts[page_counts >= min_pages]],
        page_counts[page_counts >= min_pages],
    )


def _sort_and_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order of the keys and each key's 1-based dense rank."""
    order = np.argsort(keys, kind="stable")
    rank_increments = np.zeros(len(keys), np.int64)
    rank_increments[run_starts(keys[order])] = 1
    ranks = np.empty_like(rank_increments)
    ranks[order] = np.cumsum(rank_increments)
    return order, ranks
