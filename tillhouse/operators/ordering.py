"""Distributed running totals and lags over more rows than one task can sort.

A window function sorts each group in a single task. Here the rows are first range-partitioned
on the sort order, so a large group spans many partitions. Each is processed independently, and
only one summary row per partition is exchanged. The partition count is the number of shuffle
partitions, regardless of data size, so the summaries are safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.sources.scratch import ScratchDir

SORT_PARTITION_COL = "_slice"
SORT_POSITION_COL = "_place"


def sort_with_positions(
    df: DataFrame, sort_cols: Sequence[Column | str], scratch: ScratchDir
) -> DataFrame:
    """Sort the rows globally, adding each row's partition ID and sort position.

    Ties are broken by input partition ID, so even identical rows span many partitions.

    The result is materialized because Spark resamples the range boundaries on every evaluation,
    and all downstream readers must see the same boundaries.
    """
    sorted_df = (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*sort_cols, "_origin")
        .sortWithinPartitions(*sort_cols, "_origin")
        .drop("_origin")
    )
    position_cols = {
        SORT_PARTITION_COL: F.spark_partition_id(),
        SORT_POSITION_COL: F.monotonically_increasing_id(),
    }
    return scratch.keep(sorted_df.withColumns(position_cols))


def running_total(
    df: DataFrame,
    sort_cols: Sequence[str],
    amount: Column,
    output_col: str,
    scratch: ScratchDir,
) -> DataFrame:
    """Add the inclusive running sum of ``amount`` as ``output_col``. Sum 1 to get row numbers."""
    sorted_df = sort_with_positions(df, sort_cols, scratch)
    partition_offset = F.sum("_total").over(Window.orderBy(SORT_PARTITION_COL)) - F.col(
        "_total"
    )
    local_running_sum = F.sum(amount).over(
        Window.partitionBy(SORT_PARTITION_COL).orderBy(SORT_POSITION_COL)
    )
    offsets_df = (
        sorted_df.groupBy(SORT_PARTITION_COL)
        .agg(F.sum(amount).alias("_total"))
        .select(SORT_PARTITION_COL, partition_offset.alias(output_col))
    )
    return (
        sorted_df.join(F.broadcast(offsets_df), SORT_PARTITION_COL)
        .withColumn(output_col, F.col(output_col) + local_running_sum)
        .drop(SORT_PARTITION_COL, SORT_POSITION_COL)
    )


def with_previous_non_null(
    sorted_df: DataFrame, group_cols: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the last non-null ``value`` from the preceding rows in each group as ``output_col``.

    ``sorted_df`` must come from ``sort_with_positions``, sorted by ``group_cols`` first. This is
    equivalent to ``lag`` when ``value`` is never null.
    """
    group_key = F.struct(*group_cols)
    entry = F.when(
        value.isNotNull(), F.struct(group_key.alias("owner"), value.alias("value"))
    )
    entries_df = sorted_df.withColumn("_entry", entry)
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_partitions = Window.orderBy(SORT_PARTITION_COL).rowsBetween(
        *preceding_frame
    )
    preceding_rows = (
        Window.partitionBy(SORT_PARTITION_COL, *group_cols)
        .orderBy(SORT_POSITION_COL)
        .rowsBetween(*preceding_frame)
    )
    last_entry = F.last("_entry", ignorenulls=True)

    carryover_df = (
        entries_df.groupBy(SORT_PARTITION_COL)
        .agg(
            F.max_by(
                "_entry", F.when(F.isnotnull("_entry"), F.col(SORT_POSITION_COL))
            ).alias("_entry")
        )
        .select(
            SORT_PARTITION_COL, last_entry.over(preceding_partitions).alias("_carried")
        )
    )
    carryover_value = F.when(
        F.col("_carried.owner") == group_key, F.col("_carried.value")
    )
    return (
        entries_df.join(F.broadcast(carryover_df), SORT_PARTITION_COL)
        .withColumn(
            output_col,
            F.coalesce(last_entry.over(preceding_rows)["value"], carryover_value),
        )
        .drop("_entry", "_carried")
    )
