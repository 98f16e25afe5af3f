"""Five-stage pipeline that turns raw documents into training batches.

The stages run in order: toxicity filtering, language filtering, near-duplicate removal, benchmark
decontamination and batch packing. Each stage's output is written as Parquet to the cluster's
checkpoint directory and read back by the next, so losing an executor requires recomputing at most
part of one stage.

``sf_dir`` contains the documents, labels and benchmark tables. Every stage treats null text as an
empty string and other nulls as ordinary values, and returns empty output for empty input. All
stages except packing return the retained rows unchanged, including any extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.language import drop_unidentified, fit_profiles
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.packing import pack_by_length
from tillhouse.llm.queries import TOXICITY_THRESHOLD, read_table
from tillhouse.llm.tokens import token_count
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity
from tillhouse.sources.scratch import ScratchDir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on the labels. Duplicate rows get the same result."""
    training_tables = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, fit_toxicity(*training_tables), TOXICITY_THRESHOLD)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match none of the languages labelled in ``docs``."""
    return drop_unidentified(docs, fit_profiles(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest doc_id per cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens of every row into batches. Empty text counts as one end-of-text token."""
    return pack_by_length(docs.select("doc_id", token_count("text").alias("n_tokens")))


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", keep_known_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed batches."""
    scratch = ScratchDir(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
