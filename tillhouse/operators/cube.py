"""A cube with an exact distinct count that avoids replicating every row per grouping set."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import sha256_digest


def cube_with_distinct(
    df: DataFrame, group_cols: Sequence[str], distinct_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Compute a cube with the columns level, ``group_cols``, distinct, rows and ``sum_cols``.

    level is the grouping id; distinct is the number of distinct non-null ``distinct_col`` values.

    A plain cube shuffles each value once per grouping set. But values with the same footprint (the
    set of cells they occur in) contribute equally to every distinct count, and there are far fewer
    footprints than values. So values are counted per footprint, and only footprints are expanded.
    A footprint has at most as many entries as the finest level of the result has rows.
    """
    measure_cols = ["rows", *sum_cols]
    sums = [F.sum(column).alias(column) for column in measure_cols]
    per_value = (
        df.withColumn("rows", F.lit(1))
        .groupBy(distinct_col, *group_cols)
        .agg(*sums)
        .groupBy(distinct_col)
        .agg(
            F.collect_list(
                F.struct(F.struct(*group_cols).alias("cell"), *measure_cols)
            ).alias("cells")
        )
    )
    footprint = F.when(
        F.isnotnull(distinct_col), sha256_digest(F.sort_array("cells.cell"))
    )
    per_footprint = (
        per_value.withColumn("footprint", footprint)
        .select("footprint", F.inline("cells"))
        .select("footprint", "cell.*", *measure_cols)
        .groupBy("footprint", *group_cols)
        .agg(F.count("footprint").alias("distinct"), *sums)
    )
    grouping_sets = [
        ["footprint", *subset]
        for size in range(len(group_cols) + 1)
        for subset in combinations(group_cols, size)
    ]
    return (
        per_footprint.groupingSets(grouping_sets, "footprint", *group_cols)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.max("distinct").alias("distinct"),
            *sums,
        )
        .groupBy("level", *group_cols)
        .agg(F.sum("distinct").alias("distinct"), *sums)
    )
