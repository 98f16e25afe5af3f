"""Streaming jobs that maintain dimension tables. Each must be its dimension's only writer.

A stream partitions its dimension into hash buckets of the business key, which takes a one-time
rewrite. After that, each batch reads its members' buckets and rewrites only those that change.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.actions import ACTION
from tillhouse.model import Dimension
from tillhouse.operators.history import close_versions, build_versions_from_states
from tillhouse.operators.keys import assign_keys
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.lookup import lookup, materialize_subset
from tillhouse.operators.members import has_null_business_key, get_latest_member_keys
from tillhouse.operators.upsert import apply_scd1
from tillhouse.plans.dimensions import (
    rename_to_dimension_columns,
    get_highest_key,
    build_key_metadata,
    read_members,
)
from tillhouse.plans.settings import utc_now
from tillhouse.plans.staging import trim_lines
from tillhouse.sources.scratch import ScratchDir
from tillhouse.sources.warehouse import TableChange, Warehouse
from tillhouse.streaming.runner import MicroBatch, start_stream
from tillhouse.tables import Table

SOURCE_LINE_COLUMN = "source_line_id"

# Should be much larger than the number of distinct business keys in a batch.
NUM_BUCKETS = 64


def start_scd1_stream(
    warehouse: Warehouse,
    landing: DataFrame,
    dimension: Dimension,
    interval: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> StreamingQuery:
    """Start an SCD Type 1 stream that upserts each member from its line with the max line_id."""
    lines = landing.select("line_id", *dimension.fields)
    job = partial(upsert_scd1_batch, dimension=dimension, buckets=buckets)
    return start_stream(warehouse, dimension.table, lines, job, interval)


def start_scd2_stream(
    warehouse: Warehouse,
    landing: DataFrame,
    dimension: Dimension,
    interval: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> StreamingQuery:
    """Start an SCD Type 2 stream that versions changes in a member's final state per delivery."""
    lines = landing.select("line_id", "loaded_at", *dimension.fields)
    job = partial(merge_scd2_batch, dimension=dimension, buckets=buckets)
    return start_stream(warehouse, dimension.table, lines, job, interval)


def upsert_scd1_batch(
    warehouse: Warehouse,
    batch: MicroBatch,
    dimension: Dimension,
    buckets: int = NUM_BUCKETS,
) -> None:
    """Upsert a micro-batch into an SCD Type 1 dimension.

    Each row records its source line in source_line_id, so late or duplicate lines have no effect.
    """
    business_key = list(dimension.business_key)
    table = replace(dimension.table, partition_by=_bucket_expr(dimension, buckets))
    lines = rename_to_dimension_columns(trim_lines(batch.rows), dimension).filter(
        ~has_null_business_key(dimension)
    )
    dim_with_line_id = replace(
        dimension, tracked=(*dimension.tracked, SOURCE_LINE_COLUMN)
    )

    def read_existing(partitions: list[str]) -> DataFrame:
        return with_source_line_id(warehouse.read(table, partitions, missing_ok=True))

    with ScratchDir(warehouse.spark) as scratch:
        latest = scratch.keep(latest_per_key(lines, business_key, dimension.tracked))
        existing = read_existing(warehouse.partitions_of(table, latest)).groupBy(
            *business_key
        )
        upserts = scratch.keep(
            latest.join(
                existing.agg(F.max(SOURCE_LINE_COLUMN).alias("applied")),
                business_key,
                "left",
            )
            .filter("applied IS NULL OR line_id > applied")
            .withColumnRenamed("line_id", SOURCE_LINE_COLUMN)
        )
        if upserts.isEmpty():
            return
        max_key = get_highest_key(warehouse, dimension)
        affected_partitions = warehouse.partitions_of(table, upserts)
        rows = apply_scd1(
            read_existing(affected_partitions),
            upserts,
            dim_with_line_id,
            utc_now(),
            max_key,
        )
        warehouse.apply(
            TableChange(
                table,
                rows,
                affected_partitions,
                notes=build_key_metadata(dimension, max_key),
            )
        )


def with_source_line_id(df: DataFrame) -> DataFrame:
    """Add source_line_id if it is missing. It stays null until a streamed line updates the row."""
    if SOURCE_LINE_COLUMN in df.columns:
        return df
    return df.withColumn(SOURCE_LINE_COLUMN, F.lit(None).cast("bigint"))


def merge_scd2_batch(
    warehouse: Warehouse,
    batch: MicroBatch,
    dimension: Dimension,
    buckets: int = NUM_BUCKETS,
) -> None:
    """Merge a micro-batch into an SCD Type 2 dimension.

    A delivery may span several batches, so a later batch can revise or retract a version. The job
    therefore stores each member's state per delivery and rebuilds the history of the batch's
    members from those states. Retained versions keep their surrogate keys, and closed history is
    rewritten only if a closed version is revised.
    """
    surrogate_key = dimension.key
    business_key = list(dimension.business_key)
    bucket_expr = _bucket_expr(dimension, buckets)
    table = replace(
        dimension.table, partition_by=f"2 * {bucket_expr} + int(is_current)"
    )
    state_table = Table(f"{table.name}_states", partition_by=bucket_expr)

    with ScratchDir(warehouse.spark) as scratch:
        latest = scratch.keep(_get_latest_states(warehouse, batch, dimension))
        bucket_ids = [
            bucket for (bucket,) in latest.selectExpr(bucket_expr).distinct().collect()
        ]
        if not bucket_ids:
            return
        max_key = get_highest_key(warehouse, dimension)
        baseline_table = _baseline(warehouse, table)
        warehouse.apply(
            TableChange(state_table, latest, appends=True, batch=batch.name)
        )

        batch_keys = latest.select(*business_key).distinct()
        dim_partitions = [
            str(2 * bucket + is_current)
            for bucket in bucket_ids
            for is_current in (0, 1)
        ]
        baseline, states, existing = (
            materialize_subset(
                lookup(
                    warehouse.read(*read_args), batch_keys, business_key, "left_semi"
                ),
                scratch,
            )
            for read_args in [
                (baseline_table, dim_partitions),
                (state_table, list(map(str, bucket_ids))),
                (table, dim_partitions),
            ]
        )
        versions = scratch.keep(_build_versions(baseline, states, existing, dimension))
        first_change = versions.groupBy(*business_key).agg(
            F.min("effective_from").alias("_end")
        )
        closed = close_versions(
            lookup(baseline, first_change, business_key, "left"), "_end"
        ).drop(ACTION)
        stale, upserts = _diff_rows(existing, closed.unionByName(versions), scratch)
        if stale.union(upserts).isEmpty():
            return

        stale_partitions = warehouse.partitions_of(table, stale)
        inserts = assign_keys(
            upserts.filter(F.isnull(surrogate_key)),
            surrogate_key,
            max_key,
            [*business_key, "effective_from"],
        )
        rows = (
            warehouse.read(table, stale_partitions, missing_ok=True)
            .join(stale, surrogate_key, "left_anti")
            .unionByName(upserts.dropna(subset=surrogate_key))
            .unionByName(inserts)
        )
        warehouse.apply(
            TableChange(
                table,
                rows,
                stale_partitions,
                notes=build_key_metadata(dimension, max_key),
            )
        )


def _bucket_expr(dimension: Dimension, buckets: int) -> str:
    return f"pmod(xxhash64({', '.join(dimension.business_key)}), {buckets})"


def _baseline(warehouse: Warehouse, table: Table) -> Table:
    """Return the dimension's pre-stream snapshot. The first call buckets and clones the table."""
    baseline_table = replace(table, name=f"{table.name}_baseline")
    if not warehouse.has(baseline_table):
        bucketed = warehouse.overwrite(table, warehouse.read(table, missing_ok=True))
        warehouse.clone(bucketed, baseline_table)
    return baseline_table


def _get_latest_states(
    warehouse: Warehouse, batch: MicroBatch, dimension: Dimension
) -> DataFrame:
    """Return the batch's latest line per non-null business key and delivery."""
    lines = trim_lines(batch.rows)
    parent = dimension.parent
    if parent:
        parent_keys = get_latest_member_keys(read_members(warehouse, parent), parent)
        lines = lookup(lines, parent_keys, parent.fields)
    lines = rename_to_dimension_columns(lines, dimension).filter(
        ~has_null_business_key(dimension)
    )
    return latest_per_key(
        lines, [*dimension.business_key, "loaded_at"], dimension.tracked
    )


def _build_versions(
    baseline: DataFrame, states: DataFrame, existing: DataFrame, dimension: Dimension
) -> DataFrame:
    """Build versions from the states, each with its existing surrogate key, or null if new."""
    business_key = list(dimension.business_key)
    tracked = dimension.tracked
    surrogate_key = dimension.key
    # The baseline state has no loaded_at, so it sorts first.
    initial = latest_per_key(
        baseline.filter("is_current"), business_key, tracked, by=surrogate_key
    ).drop(surrogate_key)
    delivery_states = latest_per_key(
        states, [*business_key, "loaded_at"], tracked
    ).drop("line_id")
    timeline = delivery_states.unionByName(initial, allowMissingColumns=True)
    assigned_keys = existing.join(
        baseline.select(surrogate_key), surrogate_key, "left_anti"
    ).select(*business_key, "effective_from", surrogate_key)
    return (
        build_versions_from_states(timeline, business_key, tracked)
        .drop("version_no")
        .dropna(subset="effective_from")
        .join(assigned_keys, [*business_key, "effective_from"], "left")
    )


def _diff_rows(
    existing: DataFrame, desired: DataFrame, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Return the existing-only and desired-only rows. Neither input may contain duplicates."""
    diff = scratch.keep(
        existing.withColumn("balance", F.lit(-1))
        .unionByName(desired.withColumn("balance", F.lit(1)))
        .groupBy(*existing.columns)
        .agg(F.sum("balance").alias("balance"))
        .filter("balance != 0")
    )
    stale, upserts = (
        diff.filter(F.col("balance") == sign).drop("balance") for sign in (-1, 1)
    )
    return stale, upserts
