"""Approximate frequent values (heavy hitters), found in one scan with fixed-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SKETCHES_PER_MERGE = 1000


def sketch_merge_group() -> Column:
    """Return a grouping key for a two-stage sketch merge, so no task receives every sketch."""
    return F.expr(f"spark_partition_id() div {_SKETCHES_PER_MERGE}")


def frequent_values(rows: DataFrame, share: float) -> DataFrame:
    """Return (column_name, value, estimated_rows, total_rows) for each column's frequent values.

    All columns must have the same type. Every value with a frequency of at least ``share`` is
    returned, including null, and none with less than half of that. The sketches overestimate by
    less than a quarter of ``share``, and the cutoff is midway between the two frequencies.
    """
    top_k = F.lit(math.ceil(2 / share))
    max_items_tracked = F.lit(math.ceil(12 / share))
    sketches = [
        F.call_function(
            "approx_top_k_accumulate", F.col(column), max_items_tracked
        ).alias(column)
        for column in rows.columns
    ]
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    return (
        rows.groupBy(sketch_merge_group())
        .agg(F.count("*").alias("total_rows"), *sketches)
        .unpivot("total_rows", rows.columns, "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.call_function("approx_top_k_estimate", merged_sketch, top_k).alias("top"),
            F.sum("total_rows").alias("total_rows"),
        )
        .select(
            "column_name",
            F.inline("top").alias("value", "estimated_rows"),
            "total_rows",
        )
        .filter(F.col("estimated_rows") >= 0.75 * share * F.col("total_rows"))
    )
