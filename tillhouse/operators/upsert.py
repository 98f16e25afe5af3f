"""MERGE for plain DataFrames, and the SCD type 1 load built on it."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.actions import ACTION, INSERTED, KEPT, UPDATED, with_action
from tillhouse.model import Dimension
from tillhouse.operators.history import open_versions
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.lookup import lookup
from tillhouse.operators.members import has_null_business_key


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    on: Sequence[str],
    update: Sequence[str],
    complete: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Merge ``source_df`` into ``target_df``, tagging each row as kept, updated or inserted.

    Target rows that match a source row on ``on`` take its ``update`` columns; null keys never
    match. Unmatched source rows are inserted, after ``complete`` has added any keys or defaults.
    Evaluating the result fails if several source rows match the same target row.
    """
    unmatched_df = lookup(source_df, target_df.select(*on).distinct(), on, "left_anti")
    inserted_df = with_action(
        complete(unmatched_df) if complete else unmatched_df, INSERTED
    )
    updated_df = update_matching(target_df, source_df, on, update)
    return updated_df.unionByName(inserted_df, allowMissingColumns=True)


def update_matching(
    target_df: DataFrame, source_df: DataFrame, on: Sequence[str], update: Sequence[str]
) -> DataFrame:
    """Apply the update step of ``upsert``, tagging each target row as kept or updated."""
    changes_df = source_df.groupBy(*on).agg(
        F.count("*").alias("_matches"),
        F.struct(*[F.max(c).alias(c) for c in update]).alias("_new"),
    )
    error_message = F.concat(
        F.lit("Several source rows match "), F.to_json(F.struct(*on))
    )
    is_matched = F.when(F.col("_matches") > 1, F.raise_error(error_message)).otherwise(
        F.col("_matches").isNotNull()
    )
    assignments = {
        c: F.when(is_matched, F.col("_new")[c]).otherwise(F.col(c)) for c in update
    }
    return (
        lookup(target_df, changes_df, on, "left")
        .withColumns(
            {**assignments, ACTION: F.when(is_matched, UPDATED).otherwise(KEPT)}
        )
        .select(*target_df.columns, ACTION)
    )


def get_latest_members(lines_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return each member's attributes from its line with the highest line_id.

    Lines with a null in the business key match no member, so all of their distinct attribute
    combinations are returned.
    """
    # Pre-aggregate first: finding the latest row requires a sort, but a numeric max does not.
    deduplicated_df = lines_df.groupBy(*dimension.columns).agg(
        F.max("line_id").alias("line_id")
    )
    null_key_group = F.when(
        has_null_business_key(dimension), F.struct(*dimension.tracked)
    )
    latest_df = latest_per_key(
        deduplicated_df.withColumn("_apart", null_key_group),
        [*dimension.business_key, "_apart"],
        dimension.tracked,
    )
    return latest_df.drop("_apart")


def apply_scd1(
    dim_df: DataFrame,
    members: DataFrame,
    dimension: Dimension,
    load_time: datetime,
    highest_key: int,
) -> DataFrame:
    """Apply SCD type 1: update all rows with a matching business key and insert new members."""
    return upsert(
        dim_df,
        members.select(*dimension.columns),
        on=dimension.business_key,
        update=dimension.tracked,
        complete=lambda new_df: open_versions(
            new_df, dimension, load_time, highest_key
        ),
    )
