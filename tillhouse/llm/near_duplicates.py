"""Near-duplicate detection using a self-join on the Jaccard similarity of word shingles.

1. Exact duplicates are counted and collapsed into a single text.
2. An LSH forest groups candidate matches into trie nodes.
3. Texts with the same leader form comparison blocks (``pack``) of bounded size. Each block is
   paired with itself and with every block that it shares a node with.
4. A task computes exact similarities for the texts in a block pair. It emits one row per text,
   with its link count and the smallest member ID that it is connected to.
5. Connected components merge these partial results into clusters.

Each text pair belongs to one block pair, however many trees match it, and text pairs are never
written out. A large group of near-duplicates is spread across many block pairs, but counting its
links exactly is still quadratic in its number of distinct texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.lsh_forest import LshForestConfig, find_candidate_nodes
from tillhouse.llm.shingles import jaccard_matrix, shingle_hashes
from tillhouse.llm.sieve import apply_bloom_filter
from tillhouse.llm.texts import apply_text_udf, sanitize_utf8, group_by_text, run_starts
from tillhouse.operators.components import component_roots
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import ScratchDir, materialize_result


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching and partitioning settings for near-duplicate detection.

    Attributes:
        threshold: Minimum Jaccard similarity for two texts to be linked.
        width: Number of words per shingle.
        forest: Settings for the LSH index that generates candidates.
        pack_texts: Approximate maximum number of texts per comparison block.
        pack_bytes: Approximate maximum size of a comparison block, in bytes.
    """

    threshold: float = 0.8
    width: int = 5
    forest: LshForestConfig = LshForestConfig()
    pack_texts: int = 768
    pack_bytes: int = 2 << 20


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``key``, class_id, class_size and n_links for each row. Other columns are not read.

    n_links counts the other rows that meet the threshold, including exact duplicates. A cluster is
    a connected component of linked rows, and class_id is its smallest key. Links are verified
    exactly. The forest misses a pair at the threshold with probability below 1 - recall, and more
    similar pairs far less often.

    Null texts and texts without words have no links. Repeated rows count as exact duplicates. Rows
    with a null key are compared normally, but class_id is only null if the cluster has no other
    key. Empty input produces no rows.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        clustered = _assign_clusters(docs, config, key, text, scratch).select(
            F.col("identity.key").alias(key),
            F.col("first.key").alias("class_id"),
            "class_size",
            "n_links",
        )
        return materialize_result(clustered)


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key in each cluster found by ``cluster_near_duplicates``.

    All columns are preserved. Ties on the key are broken by text digest, then arbitrarily.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        representatives = _assign_clusters(docs, config, key, text, scratch).filter(
            "identity = first"
        )
        representatives = materialize_result(representatives.select("identity"))
    return (
        docs.select(_row_identity(key, text), F.struct("*").alias("row"))
        .withColumn(
            "copy",
            F.row_number().over(Window.partitionBy("identity").orderBy("identity")),
        )
        .filter("copy = 1")
        .join(representatives, "identity", "left_semi")
        .select("row.*")
    )


def _row_identity(key: str, text: str) -> Column:
    digest = F.substring(F.unhex(F.sha2(sanitize_utf8(text), 256)), 1, 16)
    return F.struct(F.col(key).alias("key"), digest.alias("digest")).alias("identity")


def _min_identity(identity_col: str) -> Column:
    """Return the identity with the smallest key in a group, ordering nulls last."""
    return F.min(F.struct(F.isnull(f"{identity_col}.key"), identity_col))[identity_col]


def _assign_clusters(
    docs: DataFrame, config: SimilarityConfig, key: str, text: str, scratch: ScratchDir
) -> DataFrame:
    """Return each row's identity, cluster representative (``first``), class_size and n_links."""
    labels = apply_text_udf(
        partial(_compute_lsh_labels, config), "array<long>", text
    ).alias("labels")
    sketches = docs.select(
        _row_identity(key, text), F.octet_length(text).alias("size"), labels
    )
    sketches = scratch.keep(sketches).withColumn("digest", F.col("identity.digest"))
    distinct_texts = scratch.keep(
        sketches.filter(F.size("labels") > 0)
        .groupBy("digest")
        .agg(
            _min_identity("identity").alias("identity"),
            F.count("*").alias("copies"),
            F.first("size").alias("size"),
            F.first("labels").alias("labels"),
        )
        .withColumn("member", F.monotonically_increasing_id())
    )
    assignments = scratch.keep(
        _assign_comparison_blocks(distinct_texts, config, scratch)
    )
    doc_texts = docs.select(_row_identity(key, text), sanitize_utf8(text).alias("text"))
    matches = _verify_candidates(doc_texts, assignments, config)
    matches = scratch.keep(matches.filter("links > 0 OR root != member"))

    roots = component_roots(matches.select("member", "root"), scratch).toDF(
        "member", "root"
    )
    link_counts = matches.groupBy("member").agg(F.sum("links").alias("links"))
    linked_texts = scratch.keep(
        distinct_texts.join(link_counts, "member", "left")
        .filter("links IS NOT NULL OR copies > 1")
        .join(roots, "member", "left")
        .select(
            "identity",
            "copies",
            F.coalesce("root", "member").alias("root"),
            F.expr("coalesce(links, 0) + copies - 1").alias("n_links"),
        )
    )
    clusters = linked_texts.groupBy("root").agg(
        _min_identity("identity").alias("first"), F.sum("copies").alias("class_size")
    )
    clusters_by_digest = lookup(linked_texts, clusters, ["root"]).select(
        "identity.digest", "first", "class_size", "n_links"
    )
    return lookup(
        sketches.select("identity", "digest"), clusters_by_digest, ["digest"], "left"
    ).select(
        "identity",
        F.coalesce("first", "identity").alias("first"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _compute_lsh_labels(config: SimilarityConfig, texts: pa.Array) -> pa.Array:
    """Compute one label per tree for each text. Texts without words get no labels."""
    hashes, text_indices = shingle_hashes(texts, config.width)
    starts = run_starts(text_indices)
    labels = config.forest.labels(hashes, starts)
    return group_by_text(
        labels.ravel(), np.repeat(text_indices[starts], config.forest.trees), len(texts)
    )


def _assign_comparison_blocks(
    texts: DataFrame, config: SimilarityConfig, scratch: ScratchDir
) -> DataFrame:
    """Return each candidate text's block and the blocks to compare it with, including its own."""
    block_fraction = F.greatest(
        F.col("size") / config.pack_bytes, F.lit(1 / config.pack_texts)
    )
    candidates = scratch.keep(
        find_candidate_nodes(texts, config.forest, config.threshold, scratch)
        .groupBy("member")
        .agg(F.min("leader").alias("leader"), F.collect_list("node").alias("nodes"))
        .join(
            texts.select("member", "identity", "copies", block_fraction.alias("room")),
            "member",
        )
    )
    block_counts = candidates.groupBy("leader").agg(
        F.ceil(F.sum("room")).alias("packs")
    )
    block_id = F.xxhash64("leader", F.pmod(F.xxhash64("identity"), F.col("packs")))
    assignments = scratch.keep(
        lookup(candidates, block_counts, ["leader"]).select(
            "member", "identity", "copies", "nodes", block_id.alias("pack")
        )
    )
    member_nodes = assignments.select(
        "member", "pack", F.explode("nodes").alias("node")
    )
    blocks_by_node = member_nodes.groupBy("node").agg(
        F.sort_array(F.collect_set("pack")).alias("packs")
    )
    candidate_blocks = (
        lookup(member_nodes, blocks_by_node.filter(F.size("packs") > 1), ["node"])
        .groupBy("member")
        .agg(F.array_distinct(F.flatten(F.collect_set("packs"))).alias("met"))
    )
    return assignments.join(candidate_blocks, "member", "left").select(
        "identity",
        "member",
        "copies",
        "pack",
        F.coalesce("met", F.array("pack")).alias("met"),
    )


def _verify_candidates(
    doc_texts: DataFrame, assignments: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute exact similarities and return (member, links, root) per text and block pair."""

    def verify_block_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by("member")
        members, block_ids, copies = (
            table[name].to_numpy() for name in ("member", "pack", "copies")
        )
        adjacency = jaccard_matrix(table["text"].combine_chunks(), config.width)
        adjacency = adjacency >= config.threshold
        group_ids = members if block_ids.min() == block_ids.max() else block_ids
        link_counts = (adjacency & np.not_equal.outer(group_ids, group_ids)) @ copies
        return pa.table(
            {
                "member": members,
                "links": link_counts,
                "root": members[_label_components(adjacency)],
            }
        )

    return (
        apply_bloom_filter(doc_texts, assignments, "identity")
        .dropDuplicates(["identity"])
        .join(assignments, "identity")
        .select("member", "copies", "pack", "text", F.explode("met").alias("other"))
        .withColumns(
            {"low": F.least("pack", "other"), "high": F.greatest("pack", "other")}
        )
        .groupBy("low", "high")
        .applyInArrow(verify_block_pair, "member long, links long, root long")
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each vertex with the smallest index in its component. Every vertex has a self-loop."""
    roots = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if (min_roots == roots).all():
            return roots
        roots = min_roots[min_roots]
