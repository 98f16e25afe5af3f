"""Token counting with a published byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column

from tillhouse.llm.texts import apply_text_udf

_DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# The vocabulary's pre-tokenization pattern, applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# SPLIT_PATTERN also treats trailing whitespace as one pre-token. Matching it without backtracking
# prevents a stack overflow in the tokenizer's regex engine on inputs such as a million spaces.
_TRAILING_WHITESPACE_PATTERN = r"\s++\z"

# A pre-token always starts at the last whitespace character before a word, so long texts are
# chunked only at those boundaries. A long whitespace run therefore ends its chunk. Unlike Python,
# the tokenizer does not treat the separators U+001C to U+001F as whitespace.
_CHUNK_PATTERN = re.compile(r".{8192,}?(?=[^\S\x1c-\x1f][\S\x1c-\x1f])|.+", re.DOTALL)


def load_encoding(vocab_path: str | None = None) -> tiktoken.Encoding:
    """Load a file of base64 tokens and their ranks, by default the one in ``$TOKENIZER_DIR``."""
    path = Path(vocab_path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCABULARY))
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    pattern = f"{_TRAILING_WHITESPACE_PATTERN}|{SPLIT_PATTERN}"
    return tiktoken.Encoding(
        path.stem, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def token_count(text: Column | str, vocab_path: str | None = None) -> Column:
    """Count a text's tokens plus one end-of-text token. Null and empty texts have a count of 1."""
    encoding = load_encoding(vocab_path)

    def count_tokens(text: str) -> int:
        return 1 + sum(
            len(encoding.encode_ordinary(chunk))
            for chunk in _CHUNK_PATTERN.findall(text)
        )

    return apply_text_udf(
        lambda texts: pa.array(map(count_tokens, texts.to_pylist()), pa.int64()),
        "long",
        text,
    )
