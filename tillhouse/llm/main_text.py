"""Extract the main text of web pages by removing each site's template boilerplate.

The token streams of a host's pages are concatenated, and a suffix array finds long token runs that
recur across distinct pages. Blocks covered by these runs are boilerplate; unique blocks are kept.

Repetition alone would keep reader comments, which are unique, and drop a passage quoted by two
articles. Markup is therefore used too: blocks marked as menus, ads or comments are always dropped,
and a run inside an article is only boilerplate if it appears on nearly all of the host's pages.

Large hosts are split into partitions of bounded size. The per-partition suffix arrays only generate
candidate runs, with no false negatives. Each candidate is then counted across all of the host's
distinct pages, so the output does not depend on the partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.draws import salt_skewed_hashes
from tillhouse.llm.html_blocks import (
    FURNITURE,
    HEADLINE,
    LINKS,
    UNMARKED,
    ROOT_CONTAINER,
    Block,
    parse_blocks,
)
from tillhouse.llm.suffix_array import find_shared_runs
from tillhouse.llm.texts import (
    coverage_mask,
    hash_strings,
    hash_rows,
    factorize_strings,
    apply_text_udf,
    group_by_text,
    sliding_windows,
    split_words,
)
from tillhouse.llm.url_rules import url_host
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize_result

_BLOCKS_SCHEMA = (
    "array<struct<text: string, role: tinyint, container: int, kind: tinyint, "
    "in_section: boolean, parent: int, last_sibling: int>>"
)
_DIGESTS_SCHEMA = "site string, parts int, site_part int, digest binary"
_RUNS_SCHEMA = "site string, parts int, site_pages long, run long, pages long"

# A partition emits runs that reach this fraction of the support threshold, even on a single page.
# The total unreported support is then also below this fraction, so a template run's reported counts
# sum to at least the rest of the threshold. For fractions up to 0.5, they also reach two pages.
_CANDIDATE_SUPPORT_FRACTION = 0.25

# Weight of repeated text relative to unique text when locating an unmarked article. The article
# includes the top-scoring container's siblings and any container with this share of its score.
_REPEATED_WEIGHT = 0.1
_BODY_SHARE = 0.4

# Text with fewer characters that shares no element with the article is a label rather than prose.
_SHORT_BLOCK_LENGTH = 25


@dataclass(frozen=True)
class TemplateConfig:
    """Settings for detecting a site's template.

    Attributes:
        run: Minimum length of a repeated run, in tokens (words and end-of-block markers).
        share: Fraction of a host's distinct pages, at least two, that a boilerplate run must be on.
        article_share: Fraction required inside an article, with a minimum of ``article_pages`` pages.
        cover: A block is dropped if boilerplate covers at least this fraction of its tokens.
        part_bytes: Approximate bytes of HTML per partition, and so per suffix array.
    """

    run: int = 6
    share: float = 0.1
    article_share: float = 0.8
    article_pages: int = 4
    cover: float = 0.8
    part_bytes: int = 4 << 20


def extract_main_text(
    pages: DataFrame,
    config: TemplateConfig = TemplateConfig(),
    *,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return ``key``, ``url`` and text for each row, with content blocks space-joined in page order.

    Null or empty HTML and all-boilerplate pages produce an empty string. Pages with a null URL are
    treated as one host. Duplicate pages are counted once per host, and a marked article is kept if
    all of it is repeated. Null keys and duplicate rows are processed normally, empty input produces
    no rows, and other columns are not read.
    """
    input_df = pages.select(F.struct(key, url).alias("page"), url_host(url), html)
    parsed = _assign_host_partitions(
        input_df.toDF("page", "host", "html"), config.part_bytes
    ).select(
        "host",
        "part",
        "parts",
        "page",
        apply_text_udf(_parse_pages, _BLOCKS_SCHEMA, "html").alias("blocks"),
    )
    parsed = parsed.withColumn(
        "digest", F.unhex(F.sha2(F.array_join("blocks.text", "\n"), 256))
    )
    schema = StructType([parsed.schema["page"]]).add("text", "string")
    texts = _apply_per_partition(
        parsed,
        _find_boilerplate_runs(parsed, config),
        _extract_partition_texts,
        config,
        schema,
    )
    return texts.select("page.*", "text")


def _find_boilerplate_runs(parsed: DataFrame, config: TemplateConfig) -> DataFrame:
    """Find each host's boilerplate runs, replicated to its partitions. All passes reuse one shuffle."""
    distinct_pages = (
        parsed.groupBy("host", "part")
        .applyInArrow(_distinct_page_digests, _DIGESTS_SCHEMA)
        .groupBy("site", "parts", "digest")
        .agg(F.min("site_part").alias("site_part"))
    )

    def aggregate_run_counts(
        count_func: Callable[..., pa.Table], side_input: DataFrame
    ) -> DataFrame:
        side_input = distinct_pages.unionByName(
            _replicate_to_partitions(side_input), allowMissingColumns=True
        )
        runs = _apply_per_partition(
            parsed, side_input, count_func, config, _RUNS_SCHEMA
        )
        grouped = runs.groupBy("site", "parts", "site_pages", "run")
        return grouped.agg(F.sum("pages").alias("pages")).filter("pages > 1")

    page_counts = distinct_pages.groupBy("site", "parts").agg(
        F.count("site_part").alias("site_pages")
    )
    min_reported_pages = F.floor(
        F.col("site_pages") * (1 - _CANDIDATE_SUPPORT_FRACTION) * config.share
    )
    candidates = aggregate_run_counts(_find_candidate_runs, page_counts).filter(
        F.col("pages") >= min_reported_pages
    )
    support = F.col("pages") / F.col("site_pages")
    is_sitewide = (support >= config.article_share) & (
        F.col("pages") >= config.article_pages
    )
    runs = aggregate_run_counts(_count_candidate_runs, candidates.drop("pages")).filter(
        support >= config.share
    )
    return _replicate_to_partitions(
        runs.select("site", "parts", "run", is_sitewide.alias("is_everywhere"))
    )


def _replicate_to_partitions(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "site_part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )


def _apply_per_partition(
    parsed: DataFrame,
    side_input: DataFrame,
    func: Callable[..., pa.Table],
    config: TemplateConfig,
    schema: StructType | str,
) -> DataFrame:
    """Call ``func`` on each host partition with the config, its pages and its ``side_input`` rows."""
    return (
        parsed.groupBy("host", "part")
        .cogroup(side_input.groupBy("site", "site_part"))
        .applyInArrow(lambda part, side_rows: func(config, part, side_rows), schema)
    )


def _assign_host_partitions(pages: DataFrame, partition_bytes: int) -> DataFrame:
    """Add the host's partition count (``parts``) and the page's partition index (``part``)."""
    page_bytes = F.coalesce(F.octet_length("html"), F.lit(0)) + 64
    required_partitions = F.ceil(F.sum(page_bytes) / partition_bytes).cast("int")
    large_hosts = materialize_result(
        pages.groupBy("host")
        .agg(required_partitions.alias("parts"))
        .filter("parts > 1")
    )
    salted = salt_skewed_hashes(
        pages.withColumn("draw", F.xxhash64("page", "html")),
        page_bytes,
        partition_bytes,
    )
    num_partitions = F.coalesce("parts", F.lit(1))
    return lookup(
        salted.rows, large_hosts, ["host"], "left", skewed_like=pages
    ).withColumns(
        {"part": F.pmod("draw", num_partitions).cast("int"), "parts": num_partitions}
    )


def _parse_pages(pages: pa.Array) -> pa.Array:
    field_types = (
        pa.string(),
        pa.int8(),
        pa.int32(),
        pa.int8(),
        pa.bool_(),
        pa.int32(),
        pa.int32(),
    )
    block_type = pa.struct(zip(Block._fields, field_types))
    return pa.array(
        [parse_blocks(page) for page in pages.to_pylist()], pa.list_(block_type)
    )


class _TokenStream:
    """Concatenated page tokens: the words of each block followed by an end-of-block marker."""

    def __init__(self, pages: pa.ListArray, run: int) -> None:
        self.blocks = pages.flatten()
        self.page_of_block = pc.list_parent_indices(pages).to_numpy()
        terminated_texts = pc.binary_join_element_wise(
            self.blocks.field("text"), "¶", " "
        )
        self.tokens, self.block_of_token = split_words(terminated_texts)
        self.runs = hash_rows(sliding_windows(hash_strings(self.tokens), run)).view(
            np.int64
        )
        self.page_of_token = self.page_of_block[self.block_of_token]
        self._within_page = (
            self.page_of_token[: len(self.runs)] == self.page_of_token[run - 1 :]
        )

    def starts(self, runs: pa.ChunkedArray) -> np.ndarray:
        """Return the start offsets of ``runs``, excluding matches that cross a page boundary."""
        offsets = pc.indices_nonzero(pc.is_in(pa.array(self.runs), runs)).to_numpy()
        return offsets[self._within_page[offsets]]

    def joined(self, keep_mask: np.ndarray, pages: int) -> pa.Array:
        """Concatenate the text of the selected blocks for each page."""
        texts = self.blocks.field("text").filter(keep_mask)
        return pc.binary_join(
            group_by_text(texts, self.page_of_block[keep_mask], pages), " "
        )

    def blocks_covered(
        self, runs: pa.ChunkedArray, config: TemplateConfig
    ) -> np.ndarray:
        """Return a mask of blocks whose token coverage by ``runs`` is at least ``config.cover``."""
        is_covered = coverage_mask(self.starts(runs), config.run, len(self.tokens))
        token_counts = np.bincount(self.block_of_token)
        return (
            np.bincount(self.block_of_token, is_covered) >= config.cover * token_counts
        )


def _distinct_page_digests(part: pa.Table) -> pa.Table:
    distinct = part.group_by(
        ["host", "parts", "part", "digest"], use_threads=False
    ).aggregate([])
    return distinct.rename_columns(["site", "parts", "site_part", "digest"])


def _deduplicate_pages(part: pa.Table, side_input: pa.Table) -> pa.ListArray:
    """Return one copy of each page assigned to this partition for counting."""
    first_indices = pc.index_in(side_input["digest"].drop_null(), part["digest"])
    return part["blocks"].take(first_indices).combine_chunks()


def _find_candidate_runs(
    config: TemplateConfig, part: pa.Table, side_input: pa.Table
) -> pa.Table:
    """Find candidate boilerplate runs in one partition, with their local page counts."""
    if not pc.count(side_input["digest"]).as_py():
        return _build_run_table(side_input, [], [])
    pages = _deduplicate_pages(part, side_input)
    site_pages = pc.max(side_input["site_pages"]).as_py()
    # Below this count, a run misses the threshold even if it is on every page of the other partitions.
    lower_bound = max(2, int(config.share * site_pages)) - (site_pages - len(pages))
    min_pages = max(
        lower_bound, math.ceil(_CANDIDATE_SUPPORT_FRACTION * config.share * len(pages))
    )
    stream = _TokenStream(pages, config.run)
    starts, counts = find_shared_runs(
        factorize_strings(stream.tokens), stream.page_of_token, config.run, min_pages
    )
    return _build_run_table(side_input, stream.runs[starts], counts)


def _count_candidate_runs(
    config: TemplateConfig, part: pa.Table, side_input: pa.Table
) -> pa.Table:
    """Count the pages in one partition that contain each of the host's candidate runs."""
    candidates = side_input["run"].drop_null()
    if not len(candidates) or not pc.count(side_input["digest"]).as_py():
        return _build_run_table(side_input, [], [])
    stream = _TokenStream(_deduplicate_pages(part, side_input), config.run)
    starts = stream.starts(candidates)
    runs, run_indices = np.unique(stream.runs[starts], return_inverse=True)
    run_page_pairs = np.unique(run_indices << 32 | stream.page_of_token[starts])
    return _build_run_table(side_input, runs, np.bincount(run_page_pairs >> 32))


def _build_run_table(
    side_input: pa.Table, runs: np.ndarray | list, pages: np.ndarray | list
) -> pa.Table:
    site_columns = {
        c: pa.repeat(pc.max(side_input[c]), len(runs))
        for c in ("site", "parts", "site_pages")
    }
    run_columns = {
        "run": pa.array(runs, pa.int64()),
        "pages": pa.array(pages, pa.int64()),
    }
    return pa.table(site_columns | run_columns)


def _extract_partition_texts(
    config: TemplateConfig, part: pa.Table, boilerplate: pa.Table
) -> pa.Table:
    stream = _TokenStream(part["blocks"].combine_chunks(), config.run)
    runs = boilerplate["run"]
    is_repeated = stream.blocks_covered(runs, config)
    is_sitewide = stream.blocks_covered(
        runs.filter(boilerplate["is_everywhere"]), config
    )
    texts, *metadata = stream.blocks.flatten()
    roles, *layout_fields = (field.to_numpy(zero_copy_only=False) for field in metadata)
    columns = (
        roles,
        *layout_fields,
        pc.utf8_length(texts).to_numpy(),
        is_repeated,
        is_sitewide,
    )

    keep_mask = roles != FURNITURE
    for start, end in pairwise(
        np.searchsorted(stream.page_of_block, np.arange(len(part) + 1))
    ):
        block_indices = start + np.flatnonzero(keep_mask[start:end])
        if len(block_indices):
            keep_mask[block_indices] = _select_content_blocks(
                *(column[block_indices] for column in columns)
            )
    return pa.table({"page": part["page"], "text": stream.joined(keep_mask, len(part))})


def _select_content_blocks(
    roles: np.ndarray,
    containers: np.ndarray,
    kinds: np.ndarray,
    in_section: np.ndarray,
    parents: np.ndarray,
    last_siblings: np.ndarray,
    lengths: np.ndarray,
    is_repeated: np.ndarray,
    is_sitewide: np.ndarray,
) -> np.ndarray:
    """Return a mask of the main content blocks of one page.

    If no block is marked, the article is the top-scoring container plus its siblings' unique prose.
    When their only common parent is the root, root-level blocks and short fragments do not extend it.
    """
    if roles.max() != UNMARKED:
        is_article = roles == roles.max()
        is_unique = is_article & ~is_sitewide
        return is_unique if is_unique.any() else is_article
    is_prose = (kinds != LINKS) & ~is_sitewide
    scores = np.bincount(
        containers, lengths * is_prose * np.where(is_repeated, _REPEATED_WEIGHT, 1)
    )
    is_article = (containers == scores.argmax()) & (containers != ROOT_CONTAINER)
    keep_mask = is_prose & (is_article | ~is_repeated)
    anchor_index = np.argmax(containers == scores.argmax())
    is_sibling = (containers >= parents[anchor_index]) & (
        containers <= last_siblings[anchor_index]
    )
    if parents[anchor_index] == ROOT_CONTAINER:
        is_short = (
            np.bincount(containers, lengths * keep_mask)[containers]
            < _SHORT_BLOCK_LENGTH
        )
        is_sibling = in_section | ((containers != ROOT_CONTAINER) & ~is_short)
    has_high_score = scores[containers] >= _BODY_SHARE * scores.max()
    is_body = keep_mask & (is_sibling | has_high_score | (kinds == HEADLINE))
    return (
        keep_mask
        & np.logical_or.accumulate(is_body)
        & np.logical_or.accumulate(is_body[::-1])[::-1]
    )
