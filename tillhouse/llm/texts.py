"""Vectorized word splitting, hashing and windowing for the Arrow batches of a Spark task."""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays are tens of times larger than the input text, so process batches in chunks.
_CHUNK_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def sanitize_utf8(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF. It takes non-null texts and returns one value per text."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunk_slices(texts)])

    return apply_in_chunks(sanitize_utf8(text))


def chunk_slices(texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices of about ``chunk_bytes`` bytes each, without splitting a text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // chunk_bytes, prepend=-1)
    )
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)])]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the words in order with their source text indices."""
    word_lists = pc.ascii_split_whitespace(texts)
    non_empty = pc.not_equal(word_lists.flatten(), "")
    return (
        word_lists.flatten().filter(non_empty),
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
    )


def group_by_text(
    values: pa.Array | np.ndarray, text_indices: np.ndarray, num_texts: int
) -> pa.ListArray:
    """Group values into one list per text. ``text_indices`` must be sorted ascending."""
    offsets = np.searchsorted(text_indices, np.arange(num_texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def normalize_letters(texts: pa.Array) -> list[str]:
    """Lowercase texts and collapse runs of anything but Unicode letters and marks to one space."""
    lowered = pc.utf8_lower(texts)
    char_codes = code_points("".join(lowered.to_pylist()))
    translation_table = np.full(int(char_codes.max(initial=0)) + 1, ord(" "), np.uint32)
    for code in np.flatnonzero(np.bincount(char_codes)):
        if unicodedata.category(chr(code))[0] in "LM":
            translation_table[code] = code
    char_codes = translation_table[char_codes]
    is_space = char_codes == ord(" ")
    extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1]) + 1
    joined = np.delete(char_codes, extra_spaces).tobytes().decode("utf-32-le")
    ends = np.cumsum(pc.utf8_length(lowered).to_numpy())
    ends -= np.searchsorted(extra_spaces, ends)
    return [joined[start:end].strip() for start, end in pairwise([0, *ends.tolist()])]


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def factorize_strings(strings: pa.Array) -> np.ndarray:
    """Dictionary-encode strings as integer codes, which are only comparable within one call."""
    return pc.dictionary_encode(strings).indices.to_numpy().astype(np.int64)


def factorize_rows(columns: list[np.ndarray]) -> np.ndarray:
    """Encode rows of small-integer columns as integers, with a unique code per distinct row."""
    codes = np.zeros(len(columns[0]), np.int64)
    bound = 1
    for column in columns:
        base = int(column.max(initial=0)) + 1
        if bound * base >= 1 << 63:
            codes, bound = np.unique(codes, return_inverse=True)[1], len(codes)
        codes, bound = codes * base + column, bound * base
    return codes


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash per string, deterministic across tasks. Strings must be non-empty."""
    if not len(strings):
        return np.zeros(0, np.uint64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32)[strings.offset :][: len(strings) + 1]
    octets = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    starts = offsets[:-1] - offsets[0]
    positions = np.arange(len(octets)) - np.repeat(starts, np.diff(offsets))
    return np.add.reduceat(_mix64((positions << 8 | octets).view(np.uint64)), starts)


def hash_rows(columns: list[np.ndarray]) -> np.ndarray:
    """Combine columns of hashes into one 64-bit hash per row, deterministic across tasks."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = hashes * _GOLDEN_GAMMA + column
    return _mix64(hashes)


def sliding_windows(values: np.ndarray, width: int) -> list[np.ndarray]:
    """Return all windows of ``width`` consecutive values, as one column per window position."""
    num_windows = max(len(values) - width + 1, 0)
    return [values[shift : shift + num_windows] for shift in range(width)]


def coverage_mask(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Mark which of ``length`` positions are covered by windows of ``width`` at ``starts``."""
    mask = np.zeros(length, bool)
    for shift in range(width):
        mask[starts + shift] = True
    return mask


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def _mix64(values: np.ndarray) -> np.ndarray:
    values = values + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _SPLITMIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ values >> np.uint64(31)
