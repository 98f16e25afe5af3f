"""Surrogate key generation for new dimension rows, without a global counter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.model import Dimension
from tillhouse.operators.members import has_null_business_key
from tillhouse.operators.ordering import running_total
from tillhouse.sources.scratch import ScratchDir

# Maximum number of tasks that can assign keys in parallel.
NUM_KEY_BUCKETS = 4096


def assign_keys(
    df: DataFrame, key_col: str, highest_key: int, hash_cols: Sequence[str]
) -> DataFrame:
    """Assign each row a unique ``key_col`` greater than ``highest_key``, in one shuffle.

    Rows are hashed into n buckets by ``hash_cols``, and bucket i uses the offsets i, i + n,
    i + 2 * n and so on. Keys depend only on row values, so task retries are deterministic.
    Keys have gaps; ``assign_new_member_keys`` produces consecutive keys at the cost of a sort.
    """
    bucket_window = Window.partitionBy("_lane").orderBy(*hash_cols)
    row_index = F.row_number().over(bucket_window).cast("bigint") - 1
    return (
        df.withColumn("_lane", F.pmod(F.xxhash64(*hash_cols), NUM_KEY_BUCKETS))
        .withColumn(
            key_col, row_index * NUM_KEY_BUCKETS + F.col("_lane") + (highest_key + 1)
        )
        .drop("_lane")
    )


def assign_new_member_keys(
    lines_df: DataFrame,
    dim_df: DataFrame,
    dimension: Dimension,
    highest_key: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return business keys missing from ``dim_df``, with their first_line_id and a surrogate key.

    Surrogate keys are consecutive after ``highest_key``, in order of first appearance.
    """
    business_key = list(dimension.business_key)
    key_col = dimension.key
    new_df = (
        lines_df.filter(~has_null_business_key(dimension))
        .groupBy(*business_key)
        .agg(F.min("line_id").alias("first_line_id"))
        .join(dim_df.select(*business_key).distinct(), business_key, "left_anti")
    )
    numbered_df = running_total(new_df, ["first_line_id"], F.lit(1), key_col, scratch)
    return numbered_df.withColumn(key_col, F.col(key_col) + highest_key)
