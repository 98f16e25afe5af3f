"""Word shingling and exact pairwise Jaccard similarity for batches of texts.

Words are split on ASCII whitespace and lowercased. A text with at least one word but fewer than
the shingle width produces a single shingle.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.texts import (
    hash_strings,
    hash_rows,
    factorize_strings,
    factorize_rows,
    run_starts,
    split_words,
)

# For shingles in at most this many texts, enumerate the text pairs directly. Count intersections
# on the remaining shingles by matrix multiplication, one chunk of columns at a time.
_RARE_SHINGLE_THRESHOLD = 8
_COLUMNS_PER_CHUNK = 2048


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's hash and source text index, in ascending order of text index."""
    columns, text_indices = _build_shingles(texts, width, hash_strings)
    return hash_rows(columns), text_indices


def jaccard_matrix(texts: pa.Array, width: int) -> np.ndarray:
    """Compute pairwise Jaccard similarities without hashing. Every text must contain a word."""
    columns, text_indices = _build_shingles(
        texts, width, lambda words: factorize_strings(words) + 1
    )
    shingles = np.unique(factorize_rows(columns), return_inverse=True)[1]
    postings = np.sort(shingles << 32 | text_indices)
    shingles, text_indices = np.divmod(postings[run_starts(postings)], 1 << 32)
    sizes = np.bincount(text_indices)
    intersections = np.zeros((len(texts), len(texts)))
    is_rare = np.bincount(shingles)[shingles] <= _RARE_SHINGLE_THRESHOLD
    _add_sparse_intersections(intersections, shingles[is_rare], text_indices[is_rare])
    _add_dense_intersections(intersections, shingles[~is_rare], text_indices[~is_rare])
    np.fill_diagonal(intersections, sizes)
    return np.divide(
        intersections, np.add.outer(sizes, sizes) - intersections, out=intersections
    )


def _build_shingles(
    texts: pa.Array, width: int, encode: Callable[[pa.Array], np.ndarray]
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return a row of encoded words and a text index per shingle, zero-padding short texts."""
    words, text_indices = split_words(pc.utf8_lower(texts))
    word_counts = np.bincount(text_indices, minlength=len(texts))
    positions = np.arange(len(text_indices)) + width * text_indices
    padded = np.zeros(
        len(text_indices) + width * len(texts), (codes := encode(words)).dtype
    )
    padded[positions] = codes
    remaining_words = np.cumsum(word_counts)[text_indices] - np.arange(
        len(text_indices)
    )
    is_start = remaining_words >= np.minimum(word_counts, width)[text_indices]
    starts = positions[is_start]
    return [padded[starts + shift] for shift in range(width)], text_indices[is_start]


def _add_sparse_intersections(
    intersections: np.ndarray, shingles: np.ndarray, text_indices: np.ndarray
) -> None:
    for offset in range(1, min(_RARE_SHINGLE_THRESHOLD, len(intersections))):
        same_shingle = shingles[offset:] == shingles[:-offset]
        left = text_indices[offset:][same_shingle]
        right = text_indices[:-offset][same_shingle]
        np.add.at(
            intersections.reshape(-1),
            [left * len(intersections) + right, right * len(intersections) + left],
            1.0,
        )


def _add_dense_intersections(
    intersections: np.ndarray, shingles: np.ndarray, text_indices: np.ndarray
) -> None:
    starts = run_starts(shingles)[::_COLUMNS_PER_CHUNK]
    for start, end in zip(starts, [*starts[1:], len(shingles)]):
        columns = np.unique(shingles[start:end], return_inverse=True)[1]
        incidence = np.zeros((len(intersections), columns[-1] + 1), np.float32)
        incidence[text_indices[start:end], columns] = 1
        intersections += incidence @ incidence.T
