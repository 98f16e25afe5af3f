"""Line-level quality filtering: remove non-prose lines, then flag texts that lost too much.

Document-level filtering would either drop a good article because of its menu or keep both.
Each text is processed independently, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tillhouse.llm.texts import (
    coverage_mask,
    factorize_strings,
    factorize_rows,
    apply_text_udf,
    group_by_text,
    sliding_windows,
    split_words,
)

# Lowercase phrases found in legal, consent and account notices.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "skip to content",
    "spdx-license-identifier",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "uses cookies",
)

_MENU_SEPARATOR_PATTERN = r"[|›•·]| [>»/] "
_NOISE_PATTERN = r"[#*$%&|<>{}\[\]=~^_!?]"
_TRAILING_FRAGMENT_PATTERN = r"(?P<rest>[^.!?:;…。！？؟।]*)$"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_NGRAM_SIZE = 3

_CLEANED_COLUMN_TYPES = {
    "clean_text": "string",
    "navigation_lines": "long",
    "boilerplate_lines": "long",
    "punctuation_lines": "long",
    "lost_share": "double",
    "kept": "boolean",
}
STATISTIC_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds for removing lines and rejecting texts.

    Attributes:
        menu_entry_chars: A line is navigation if it has at least two separators and at most this
            many characters per separator.
        phrases: A line is boilerplate if it contains one of these and has at most
            ``notice_chars`` characters, or if it duplicates an earlier line of the same text.
        max_noise: A line fails the punctuation check if symbols, "!" and "?" exceed this fraction
            of it, or if the fraction after its last sentence terminator exceeds ``max_unfinished``.
        max_loss: A text is rejected if more than this fraction of its characters is removed.
    """

    menu_entry_chars: int = 30
    phrases: Sequence[str] = BOILERPLATE_PHRASES
    notice_chars: int = 200
    max_noise: float = 0.15
    max_unfinished: float = 0.5
    max_loss: float = 0.5


def clean_lines(
    docs: DataFrame, rules: LineRules = LineRules(), *, text: str = "text"
) -> DataFrame:
    """Add the text with failing lines removed, and a flag for whether enough of it remains.

    Adds or replaces clean_text, the number of lines removed per rule (navigation_lines,
    boilerplate_lines, punctuation_lines; only the first matching rule counts), lost_share (the
    fraction of characters removed) and kept. Blank lines are preserved but not counted. Null texts
    are treated as empty, and a text with no words is rejected with a lost_share of 1. Each input
    row produces one output row, including long texts and duplicates.
    """
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _CLEANED_COLUMN_TYPES.items()
    )
    cleaned = apply_text_udf(partial(_clean_texts, rules), schema, text)
    return docs.withColumns({name: cleaned[name] for name in _CLEANED_COLUMN_TYPES})


def text_statistics(text: Column | str) -> Column:
    """Return a struct of per-text counts, all 0 for null. Words are split on ASCII whitespace.

    The fields are n_words, word_chars (characters in words), n_symbols (any of ``#*$%&|<>``),
    n_dup_lines (non-blank duplicates of an earlier line) and n_repeat_words (words covered by a
    repeated word trigram).
    """
    return apply_text_udf(
        _compute_statistics,
        ", ".join(f"{name} long" for name in STATISTIC_FIELDS),
        text,
    )


class _Lines:
    """The flattened lines of a batch of texts, with the index of each line's source text."""

    def __init__(self, texts: pa.Array) -> None:
        line_lists = pc.split_pattern(texts, "\n")
        self.texts = len(texts)
        self.values = line_lists.flatten()
        self.owners = pc.list_parent_indices(line_lists).to_numpy()
        self.filled = self.have(r"[^\x20\x09-\x0D]")
        self.repeated = self.filled.copy()
        line_keys = factorize_rows([self.owners, factorize_strings(self.values)])
        self.repeated[np.unique(line_keys, return_index=True)[1]] = False

    def have(self, pattern: str) -> np.ndarray:
        return pc.match_substring_regex(self.values, pattern).to_numpy(
            zero_copy_only=False
        )

    def count(self, pattern: str) -> np.ndarray:
        return (
            pc.count_substring_regex(self.values, pattern).to_numpy().astype(np.int64)
        )

    def total(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, weights, self.texts).astype(np.int64)


def _clean_texts(rules: LineRules, texts: pa.Array) -> pa.Array:
    lines = _Lines(texts)
    line_lengths = pc.utf8_length(lines.values).to_numpy() * lines.filled
    removed = np.zeros(len(line_lengths), bool)
    counts_by_rule = []
    for rule in (_is_navigation, _is_boilerplate, _is_badly_punctuated):
        failed = rule(lines, line_lengths, rules) & lines.filled & ~removed
        counts_by_rule.append(lines.total(failed))
        removed |= failed

    remaining_lines = group_by_text(
        lines.values.filter(~removed), lines.owners[~removed], len(texts)
    )
    total_chars = lines.total(line_lengths)
    removed_fraction = np.where(
        total_chars > 0, lines.total(line_lengths * removed) / total_chars.clip(1), 1.0
    )
    passes_filter = (total_chars > 0) & (removed_fraction <= rules.max_loss)
    columns = [
        pc.binary_join(remaining_lines, "\n"),
        *counts_by_rule,
        removed_fraction,
        passes_filter,
    ]
    return pa.StructArray.from_arrays(columns, list(_CLEANED_COLUMN_TYPES))


def _is_navigation(
    lines: _Lines, line_lengths: np.ndarray, rules: LineRules
) -> np.ndarray:
    separator_counts = lines.count(_MENU_SEPARATOR_PATTERN)
    return (separator_counts >= 2) & (
        separator_counts * rules.menu_entry_chars >= line_lengths
    )


def _is_boilerplate(
    lines: _Lines, line_lengths: np.ndarray, rules: LineRules
) -> np.ndarray:
    if not rules.phrases:
        return lines.repeated
    has_phrase = lines.have("(?i)" + "|".join(map(re.escape, rules.phrases)))
    return lines.repeated | has_phrase & (line_lengths <= rules.notice_chars)


def _is_badly_punctuated(
    lines: _Lines, line_lengths: np.ndarray, rules: LineRules
) -> np.ndarray:
    trailing_fragments = pc.extract_regex(
        lines.values, _TRAILING_FRAGMENT_PATTERN
    ).field("rest")
    is_noisy = lines.count(_NOISE_PATTERN) > np.maximum(
        rules.max_noise * line_lengths, 1
    )
    return is_noisy | (
        pc.utf8_length(trailing_fragments).to_numpy()
        > rules.max_unfinished * line_lengths
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    lines = _Lines(texts)
    words, text_indices = split_words(texts)
    start_text_indices, *_, end_text_indices = sliding_windows(
        text_indices, _REPEAT_NGRAM_SIZE
    )
    starts = np.flatnonzero(start_text_indices == end_text_indices)
    ngrams = factorize_rows(
        [
            start_text_indices,
            *sliding_windows(factorize_strings(words), _REPEAT_NGRAM_SIZE),
        ]
    )[starts]
    _, inverse, ngram_counts = np.unique(
        ngrams, return_inverse=True, return_counts=True
    )
    repeat_mask = coverage_mask(
        starts[ngram_counts[inverse] > 1], _REPEAT_NGRAM_SIZE, len(text_indices)
    )
    counts = [
        np.bincount(text_indices, minlength=len(texts)),
        np.bincount(text_indices, pc.utf8_length(words).to_numpy(), len(texts)),
        lines.total(lines.count(_SYMBOL_PATTERN)),
        lines.total(lines.repeated),
        np.bincount(text_indices[repeat_mask], minlength=len(texts)),
    ]
    return pa.StructArray.from_arrays(
        [count.astype(np.int64) for count in counts], STATISTIC_FIELDS
    )
