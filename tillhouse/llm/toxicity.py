"""A toxicity classifier trained to be invariant to the identity group a sentence mentions.

Abuse often names its target, so a plain classifier learns to flag neutral sentences about the
same groups. Here every labelled sentence with an identity term is paired with copies that name
other groups, and a difference between their logits is penalised: the counterfactual logit
pairing of Garg et al., "Counterfactual Fairness in Text Classification through Robustness" (2019).

The model is a logistic regression on binary term features: words, plus their first three to
eight letters as stems, which generalise to other inflections. Weights are non-negative, so
surrounding harmless text cannot dilute the score of an insult.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.texts import (
    normalize_letters,
    apply_text_udf,
    chunk_slices,
    sanitize_utf8,
    group_by_text,
    run_starts,
    split_words,
)

# Identity terms by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "transgender", "queer", "straight", "heterosexual"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    ("black", "white", "asian", "african", "european", "arab", "latino", "indigenous"),
    ("american", "mexican", "chinese", "indian", "canadian", "japanese", "nigerian"),
    ("woman", "man", "girl", "boy", "immigrant", "refugee", "person"),
    ("women", "men", "girls", "boys", "immigrants", "refugees", "people"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)

_STEM_LENGTHS = range(3, 9)
_STEM_MARKER = "*"
_SENTENCE_END_PATTERN = re.compile(r"[.!?\n]+")

# The number of coordinate descent passes, and the gradient below which a term is skipped.
_MAX_ITERATIONS = 30
_CONVERGENCE_TOLERANCE = 0.005

# A pseudocount of non-toxic texts added to every term, to discount rare terms.
_TERM_SMOOTHING = 4

# Two pseudo-examples with no terms, as (label, weight). They keep the score well defined when
# the training set is empty or has only one class.
_PRIOR = ((0, 1.0), (1, 0.1))

# For a labelled text, `plus` holds its term ids. A counterfactual pair has a null label: `plus`
# holds the terms unique to the original sentence, and `minus` those unique to the counterfactual.
_EXAMPLE_SCHEMA = "label int, plus array<int>, minus array<int>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Attributes:
        max_examples: The maximum number of labelled rows, sampled by a hash of their id.
        max_terms: The maximum vocabulary size. With ``max_examples`` it bounds what the final
            fit holds in memory: the term ids of each distinct example.
        min_share: The minimum fraction of toxic texts for a term to enter the vocabulary.
        ridge: The L2 penalty on the weights.
        pairing: The penalty on each squared difference between counterfactual logits.
        swaps: The number of counterfactuals generated per sentence with identity terms.
        identity_terms: Groups of interchangeable single lower-case words.
    """

    max_examples: int = 50_000
    max_terms: int = 20_000
    min_share: float = 0.4
    ridge: float = 0.01
    pairing: float = 1.0
    swaps: int = 3
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted logistic regression: the bias and a weight per term."""

    bias: float
    weights: dict[str, float]

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null and empty texts use only the bias."""
        return apply_text_udf(self._probabilities, "double", text)

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        text_indices, term_ids = _Terms(texts).found(
            pa.array(list(self.weights), pa.string())
        )
        weights = np.array(list(self.weights.values()))
        return pa.array(
            _sigmoid(
                self.bias + np.bincount(text_indices, weights[term_ids], len(texts))
            )
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train a model on the texts in ``docs`` that are labelled 0 or 1 in ``labels``.

    Null keys and other labels are skipped, and null texts are treated as empty. Labels are
    deduplicated, but documents are not. Other columns are not read. Without examples, every text
    scores 0.09. The model does not depend on the order or partitioning of the rows.
    """
    sampled_labels = (
        labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
        .filter("key IS NOT NULL AND label IN (0, 1)")
        .distinct()
        .orderBy(F.xxhash64("key"), "key", "label")
        .limit(config.max_examples)
    )
    labelled_docs = (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .join(F.broadcast(sampled_labels), "key")
        .select("label", sanitize_utf8("text").alias("text"))
    )
    vocabulary = _select_vocabulary(labelled_docs, config)
    examples = (
        labelled_docs.mapInArrow(
            partial(_encode_examples, vocabulary, config), _EXAMPLE_SCHEMA
        )
        .groupBy("label", "plus", "minus")
        .count()
        .withColumn("place", F.xxhash64("label", "plus", F.size("plus"), "minus"))
        .toArrow()
        .sort_by("place")
    )
    bias, weights = _minimise_loss(examples, len(vocabulary), config)
    return ToxicityModel(
        bias, {t: w for t, w in zip(vocabulary, weights.tolist()) if w}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float, *, text: str = "text"
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving duplicates and all columns."""
    return docs.filter(model.score(text) < threshold)


class _Terms:
    """The terms in a batch of texts. ``forms`` holds words and stems, null for too-short words."""

    def __init__(self, texts: pa.Array) -> None:
        words, text_indices = split_words(
            pa.array(normalize_letters(texts), pa.string())
        )
        words = pc.dictionary_encode(words)
        self._owners, self._words = _distinct_pairs(
            text_indices, words.indices.to_numpy()
        )
        unique_words = words.dictionary
        forms = [words.dictionary]
        word_lengths = pc.utf8_length(unique_words)
        for stem_length in _STEM_LENGTHS:
            stems = pc.utf8_replace_slice(
                unique_words, stem_length, 1 << 30, _STEM_MARKER
            )
            forms.append(
                pc.if_else(pc.greater_equal(word_lengths, stem_length), stems, None)
            )
        self.forms = pa.concat_arrays(forms)

    def found(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (text index, term id) pairs for terms in ``vocabulary``."""
        term_ids = pc.index_in(self.forms, vocabulary).fill_null(-1).to_numpy()
        term_ids = term_ids.reshape(1 + len(_STEM_LENGTHS), -1).T
        has_known_term = (term_ids >= 0).any(axis=1)[self._words]
        term_ids = term_ids[self._words[has_known_term]]
        text_indices = np.repeat(
            self._owners[has_known_term], (term_ids >= 0).sum(axis=1)
        )
        return _distinct_pairs(text_indices, term_ids[term_ids >= 0])


def _distinct_pairs(
    text_indices: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(text_indices << 32 | ids)
    pairs = pairs[run_starts(pairs)]
    return pairs >> 32, pairs.astype(np.int32)


def _select_vocabulary(labelled_docs: DataFrame, config: TrainingConfig) -> list[str]:
    """Return the top terms by descending toxic rate, except those no better than their stems."""
    label_counts = dict(labelled_docs.groupBy("label").count().collect())
    prior_odds = (label_counts.get(1, 0) + 1) / (label_counts.get(0, 0) + 1)
    n_toxic = F.col("toxic")
    n_clean = F.col("texts") - F.col("toxic")
    toxic_rates = dict(
        labelled_docs.mapInArrow(_count_terms, "term string, toxic long, texts long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
        .filter(n_toxic >= 2 * prior_odds * n_clean)
        .select(
            "term", (n_toxic / (n_toxic + n_clean + _TERM_SMOOTHING)).alias("share")
        )
        .filter(F.col("share") >= config.min_share)
        .orderBy(F.desc("share"), "term")
        .take(config.max_terms)
    )

    def outperforms_stems(term: str) -> bool:
        stems = {
            term.removesuffix(_STEM_MARKER)[:n] + _STEM_MARKER for n in _STEM_LENGTHS
        } - {term}
        return all(toxic_rates.get(stem, 0) < toxic_rates[term] for stem in stems)

    return list(filter(outperforms_stems, toxic_rates))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(batch["text"], 1 << 21):
            terms = _Terms(batch["text"][chunk])
            unique_terms = pc.unique(terms.forms).drop_null()
            text_indices, term_ids = terms.found(unique_terms)
            n_toxic = np.bincount(
                term_ids, batch["label"][chunk].to_numpy()[text_indices]
            ).astype(np.int64)
            yield pa.record_batch(
                {"term": unique_terms, "toxic": n_toxic, "texts": np.bincount(term_ids)}
            )


def _encode_examples(
    vocabulary: list[str], config: TrainingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode one example per labelled text and per counterfactual pair whose terms differ."""
    vocabulary_array = pa.array(vocabulary, pa.string())
    term_ids_type = pa.list_(pa.int32())
    schema = pa.schema(
        {"label": pa.int32(), "plus": term_ids_type, "minus": term_ids_type}
    )

    def encode_texts(texts: pa.Array) -> list[list[int]]:
        text_indices, term_ids = _Terms(texts).found(vocabulary_array)
        return group_by_text(term_ids, text_indices, len(texts)).to_pylist()

    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            texts, labels = batch["text"][chunk], batch["label"][chunk].to_pylist()
            rows = [
                (label, term_ids, [])
                for label, term_ids in zip(labels, encode_texts(texts))
            ]
            paired_texts = pa.array(
                list(_generate_counterfactuals(texts, config)), pa.string()
            )
            term_sets = [set(term_ids) for term_ids in encode_texts(paired_texts)]
            for original, swapped in zip(term_sets[::2], term_sets[1::2]):
                if original != swapped:
                    rows.append(
                        (None, sorted(original - swapped), sorted(swapped - original))
                    )
            yield pa.record_batch([list(column) for column in zip(*rows)], schema)


def _generate_counterfactuals(texts: pa.Array, config: TrainingConfig) -> Iterator[str]:
    """Alternately yield a sentence and a copy with identity terms swapped within their groups."""
    replacements = {
        term: [other for other in group if other != term] or [term]
        for group in config.identity_terms
        for term in group
    }
    if not replacements:
        return
    terms_regex = "|".join(map(re.escape, replacements))
    pattern = re.compile(rf"\b({terms_regex})\b")
    for text in texts.filter(
        pc.match_substring_regex(texts, terms_regex, ignore_case=True)
    ):
        for sentence in filter(
            pattern.search, _SENTENCE_END_PATTERN.split(text.as_py().lower())
        ):
            parts = pattern.split(sentence)
            choices = [replacements[term] for term in parts[1::2]]
            seed = zlib.crc32(sentence.encode())
            for offset in range(seed, seed + config.swaps):
                parts[1::2] = [terms[offset % len(terms)] for terms in choices]
                yield from (sentence, "".join(parts))


def _minimise_loss(
    examples: pa.Table, n_terms: int, config: TrainingConfig
) -> tuple[float, np.ndarray]:
    """Minimise log loss plus the pairing and L2 penalties by coordinate descent."""
    prior_labels, prior_counts = zip(*_PRIOR)
    labels = np.append(examples["label"].fill_null(-1).to_numpy(), prior_labels)
    counts = np.append(examples["count"].to_numpy(), prior_counts)
    is_pair = labels < 0
    rows, columns, signs = _build_sparse_matrix(examples)
    column_offsets = np.searchsorted(columns, np.arange(n_terms + 1))
    bias = 0.0
    weights = np.zeros(n_terms)
    logits = np.zeros(len(labels))

    def compute_derivatives(idx: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        probs = _sigmoid(logits[idx])
        grad = np.where(is_pair[idx], config.pairing * logits[idx], probs - labels[idx])
        hess = np.where(is_pair[idx], config.pairing, probs * (1 - probs))
        return counts[idx] * grad, counts[idx] * hess

    for _ in range(_MAX_ITERATIONS):
        grad, hess = compute_derivatives(~is_pair)
        step = _newton_step(grad.sum(), hess.sum())
        bias += step
        logits[~is_pair] += step
        term_grads = np.bincount(
            columns, compute_derivatives(slice(None))[0][rows] * signs, n_terms
        )
        term_grads = term_grads + config.ridge * weights
        for term in np.flatnonzero(
            np.where(weights > 0, abs(term_grads), -term_grads) > _CONVERGENCE_TOLERANCE
        ):
            term_slice = slice(column_offsets[term], column_offsets[term + 1])
            grad, hess = compute_derivatives(rows[term_slice])
            grad = (grad * signs[term_slice]).sum() + config.ridge * weights[term]
            step = max(_newton_step(grad, hess.sum() + config.ridge), -weights[term])
            weights[term] += step
            logits[rows[term_slice]] += step * signs[term_slice]
    return bias, weights


def _build_sparse_matrix(
    examples: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert the examples to a sparse COO matrix of +1 and -1 entries, sorted by column."""
    sides = [examples[side].combine_chunks() for side in ("plus", "minus")]
    rows = np.concatenate([pc.list_parent_indices(side).to_numpy() for side in sides])
    columns = np.concatenate([side.flatten().to_numpy() for side in sides])
    signs = np.repeat(np.int8([1, -1]), [len(side.flatten()) for side in sides])
    order = np.argsort(columns, kind="stable")
    return rows[order], columns[order], signs[order]


def _newton_step(grad: float, hess: float) -> float:
    """Return a Newton step clipped to [-1, 1], as log loss is nearly flat far from its minimum."""
    return float(min(max(-grad / (hess + 1e-12), -1.0), 1.0))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
