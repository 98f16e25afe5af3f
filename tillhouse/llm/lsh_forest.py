"""An LSH forest over MinHash signatures, based on Bawa et al., "LSH Forest" (2005).

In each tree, a set's label is a string of MinHash digits. Two sets with Jaccard similarity s share
the first d digits with probability s^d. The sorted labels form the leaves of a trie, in which each
node is a contiguous label range. Labels are independent of the threshold: the prefix length used
for a set is determined by the threshold, the target recall and the number of sets in its branch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import ScratchDir

# A label packs eight digits into a 64-bit integer, starting at the most significant byte.
DEPTH = 8
_DIGIT_BITS = 8

# Maximum number of digits to drop from a prefix that already meets the target recall.
_SPARE_LEVELS = 2


@dataclass(frozen=True)
class LshForestConfig:
    """Size and recall settings for an LSH forest.

    Attributes:
        trees: Number of trees. More trees allow longer prefixes, and so fewer false positives.
        recall: Minimum probability of matching a pair that is exactly at the threshold.
        sparse: A prefix is shortened further while at most this many sets share it. These matches
            are cheap to verify and raise recall well above the target.
        seed: Random seed for the hash functions.
    """

    trees: int = 32
    recall: float = 0.999
    sparse: int = 4
    seed: int = 0

    def labels(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute one row of labels per set. ``starts`` holds each set's offset into ``hashes``."""
        rng = np.random.default_rng(self.seed)
        multipliers = (
            rng.integers(1 << 32, size=self.trees * DEPTH, dtype=np.uint32) | 1
        )
        hashes32 = (hashes >> np.uint64(32)).astype(np.uint32) | 1
        minhashes = np.stack(
            [
                np.minimum.reduceat(hashes32 * multiplier, starts)
                for multiplier in multipliers
            ],
            1,
        )
        # Minimums are biased toward small values, so remix the bits before taking the top byte.
        digits = (minhashes * multipliers[::-1] >> 32 - _DIGIT_BITS).astype(np.uint8)
        return digits.view(">i8").astype(np.int64)

    def recall_at(self, depth: int, similarity: float) -> float:
        """Return the probability that a pair shares a ``depth``-digit prefix in at least one tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    def depth_for(self, threshold: float) -> int:
        """Return the maximum prefix length that meets the target recall."""
        for depth in range(DEPTH, 0, -1):
            if self.recall_at(depth, threshold) >= self.recall:
                return depth
        raise ValueError(
            f"{self.trees} trees cannot reach recall {self.recall} at {threshold}"
        )


def find_candidate_nodes(
    signatures: DataFrame,
    config: LshForestConfig,
    threshold: float,
    scratch: ScratchDir,
) -> DataFrame:
    """Return (member, node, leader) for each tree in which a set's node contains other sets.

    ``signatures`` has a numeric ``member`` ID and its ``labels``. The leader is the node's smallest
    member ID. Identical labels are aggregated before sorting, so even a large leaf is a single row.
    """
    max_depth = config.depth_for(threshold)
    min_depth = max(max_depth - _SPARE_LEVELS, 1)
    entries = signatures.select("member", F.posexplode("labels").alias("tree", "label"))
    branch_window = Window.partitionBy("tree", "branch")
    leaves = (
        entries.groupBy("tree", "label")
        .agg(F.count("*").alias("size"), F.min("member").alias("leader"))
        .withColumn("branch", _label_prefix(min_depth))
        .withColumn("on_branch", F.sum("size").over(branch_window))
        .filter("on_branch > 1")
    )

    def get_ancestor(depth: int) -> Column:
        subtree_window = branch_window.orderBy(_label_prefix(depth)).rangeBetween(
            Window.currentRow, Window.currentRow
        )
        return F.struct(
            F.xxhash64("tree", F.lit(depth), _label_prefix(depth)).alias("node"),
            F.sum("size").over(subtree_window).alias("size"),
            F.min("leader").over(subtree_window).alias("leader"),
        )

    leaves = leaves.withColumn("reached", get_ancestor(max_depth))
    parent_if_sparse = F.when(F.col("parent.size") <= config.sparse, F.col("parent"))
    for depth in range(max_depth - 1, min_depth - 1, -1):
        leaves = leaves.withColumn("parent", get_ancestor(depth))
        leaves = leaves.withColumn(
            "reached", parent_if_sparse.otherwise(F.col("reached"))
        )
    shared_nodes = (
        leaves.filter("reached.size > 1")
        .select("tree", "label", "reached.*")
        .drop("size")
    )
    return lookup(entries, scratch.keep(shared_nodes), ["tree", "label"]).drop(
        "tree", "label"
    )


def _label_prefix(depth: int) -> Column:
    return F.shiftright("label", _DIGIT_BITS * (DEPTH - depth))
