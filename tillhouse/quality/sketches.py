"""Approximate statistics for sizing a load, each using one scan and fixed-size mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frequent import frequent_values, sketch_merge_group
from tillhouse.plans.staging import trim_lines

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14


def estimate_distinct(landing: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Estimate each field's distinct count, per delivery and cumulatively."""
    # Hash values first because the sketch ignores empty strings.
    sketches = [
        F.hll_sketch_agg(
            F.when(F.isnotnull(field), F.xxhash64(field)), _REGISTER_BITS
        ).alias(field)
        for field in fields
    ]
    cumulative_window = Window.partitionBy("column_name").orderBy("loaded_at")
    return (
        trim_lines(landing)
        .groupBy("loaded_at", sketch_merge_group())
        .agg(F.count("*").alias("line_count"), *sketches)
        .unpivot(["loaded_at", "line_count"], list(fields), "column_name", "sketch")
        .groupBy("loaded_at", "column_name")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
        .select(
            "loaded_at",
            "column_name",
            "line_count",
            F.hll_sketch_estimate("sketch").alias("distinct_in_delivery"),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(cumulative_window)
            ).alias("distinct_so_far"),
        )
    )


def estimate_hot_keys(
    landing: DataFrame, fields: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Estimate each field's hot keys.

    Returns every value found on at least ``min_share`` of the lines, and none below half that.
    """
    return (
        frequent_values(trim_lines(landing).select(*fields), min_share)
        .toDF("column_name", "key_value", "estimated_lines", "total_lines")
        .dropna(subset="key_value")
    )
