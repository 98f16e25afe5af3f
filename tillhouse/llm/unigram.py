"""A unigram model with add-one smoothing, used as a baseline for other language models.

Texts are tokenized by lower-casing A to Z, splitting on ASCII whitespace and appending an
end-of-text token.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.blockwise import KeyExtractor, count_keys, sum_key_scores
from tillhouse.llm.texts import split_words
from tillhouse.sources.scratch import materialize_result

# Words are never empty, so the end-of-text token cannot collide with one.
_END_TOKEN = ""


@dataclass(frozen=True)
class UnigramModel:
    """A fitted unigram model: (key, count) per token, the total count and the vocabulary size."""

    counts: DataFrame
    tokens: int
    vocabulary: int

    def score(self, blocks: DataFrame) -> DataFrame:
        """Return key, block, n_tokens, n_known and log10_probability per ``assign_blocks`` row.

        Null and empty texts contain only the end token. Duplicate rows are scored separately.
        """
        denominator = float(self.tokens + self.vocabulary + 1)

        def score_tokens(requested_keys: DataFrame) -> DataFrame:
            return requested_keys.join(self.counts, "key", "left").select(
                "asker",
                "key",
                F.lit(1.0).alias("n_tokens"),
                F.isnotnull("count").cast("double").alias("n_known"),
                F.log10((F.coalesce("count", F.lit(0)) + 1) / denominator).alias(
                    "log10_probability"
                ),
            )

        count_casts = {
            name: F.col(name).cast("long") for name in ("n_tokens", "n_known")
        }
        return sum_key_scores(
            blocks, KeyExtractor(_tokenize, "string"), score_tokens
        ).withColumns(count_casts)


def fit_unigrams(docs: DataFrame, *, text: str = "text") -> UnigramModel:
    """Fit a model by counting tokens. If ``docs`` is empty, all tokens are out of vocabulary."""
    counts = materialize_result(
        count_keys(docs, KeyExtractor(_tokenize, "string"), text)
    )
    total_tokens, vocabulary_size = counts.agg(F.sum("count"), F.count("*")).first()
    return UnigramModel(counts, total_tokens or 0, vocabulary_size)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words, text_indices = split_words(pc.ascii_lower(texts))
    tokens = pa.concat_arrays([words, pa.repeat(_END_TOKEN, len(texts))])
    return tokens, np.concatenate([text_indices, np.arange(len(texts))])
