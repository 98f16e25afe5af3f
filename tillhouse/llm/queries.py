"""Queries that run each operator with production settings on the Parquet tables under ``root``.

The tables are documents (doc_id, text, lang), labels (doc_id, toxic), benchmark (item_id, text)
and pages (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.blockwise import assign_blocks
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.language import fit_profiles
from tillhouse.llm.main_text import extract_main_text
from tillhouse.llm.near_duplicates import cluster_near_duplicates
from tillhouse.llm.packing import pack_by_length
from tillhouse.llm.ppm import fit_ppm
from tillhouse.llm.quality import STATISTIC_FIELDS, clean_lines, text_statistics
from tillhouse.llm.sharding import ShuffleConfig, record_size, write_shards
from tillhouse.llm.tokens import token_count
from tillhouse.llm.toxicity import fit_toxicity
from tillhouse.llm.unigram import fit_unigrams
from tillhouse.llm.url_rules import ALLOW, BLOCK, apply_url_rules
from tillhouse.sources.scratch import ScratchDir
from tillhouse.sources.values import create_local_dataframe

TOXICITY_THRESHOLD = 0.3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
NUM_SHARDS = 40
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``root``."""
    return spark.read.parquet(f"{str(root).rstrip('/')}/{name}.parquet")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the documents from training."""
    docs = read_table(spark, root, "documents")
    held_out = _in_fold(2, of=4)
    model = fit_toxicity(docs, read_table(spark, root, "labels").filter(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's cluster and links at Jaccard similarity 0.8 on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, root, "documents"))


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Check each document's length, repetition and fraction of text removed by line cleaning."""
    stats = text_statistics("text")
    is_repetitive = (
        100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]
    )
    base_failed = (stats["n_words"] < MIN_WORDS) | is_repetitive
    return clean_lines(read_table(spark, root, "documents")).select(
        "doc_id",
        *[stats[name].alias(name) for name in STATISTIC_FIELDS],
        base_failed.alias("base_failed"),
        (F.col("kept") & ~base_failed).alias("kept"),
        "navigation_lines",
        "boilerplate_lines",
        "punctuation_lines",
        "lost_share",
        F.length("clean_text").cast("long").alias("clean_chars"),
    )


def shuffled_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents to 40 shuffled shards of equal row counts and return a manifest."""
    path = f"{ScratchDir(spark).path}/shards"
    return write_shards(
        read_table(spark, root, "documents"), path, ShuffleConfig(NUM_SHARDS)
    ).select(
        "doc_id",
        record_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def length_batches(spark: SparkSession, root: str) -> DataFrame:
    """Batch the documents' token sequences by length to minimize padding."""
    docs = read_table(spark, root, "documents")
    return pack_by_length(docs.select("doc_id", token_count("text").alias("n_tokens")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Identify each document's language, holding out a fifth of the documents from training."""
    docs = read_table(spark, root, "documents")
    held_out = _in_fold(0, of=5)
    prediction = fit_profiles(docs.filter(~held_out)).identify("text")
    return docs.select(
        "doc_id",
        held_out.alias("held_out"),
        prediction["language"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's log10 probability under a PPM model and a unigram baseline.

    A seventh of the documents are held out from training both models.
    """
    docs = read_table(spark, root, "documents")
    held_out = _in_fold(2, of=7)
    unigrams = fit_unigrams(docs.filter(~held_out))
    ppm = fit_ppm(docs.filter(~held_out))
    doc_key = F.struct("doc_id", F.xxhash64("text").alias("digest"))
    blocks = assign_blocks(
        docs.select(doc_key.alias("identity"), "text"), key="identity"
    )
    unigram_scores = unigrams.score(blocks).withColumnRenamed(
        "log10_probability", "base_score"
    )
    join_keys = ["block", "identity"]
    return unigram_scores.join(
        ppm.score(blocks).dropDuplicates(join_keys), join_keys
    ).select(
        F.col("identity.doc_id").alias("doc_id"),
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(unigrams.tokens).cast("long").alias("train_tokens"),
        "base_score",
        F.col("log10_probability").alias("score"),
        (F.col("bits") / F.col("n_symbols")).alias("bits_per_byte"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, root, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule."""
    rules = create_local_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(read_table(spark, root, "pages"), rules)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the matching items."""
    docs, benchmark = (
        read_table(spark, root, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _in_fold(fold: int, *, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
