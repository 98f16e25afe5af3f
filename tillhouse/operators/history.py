"""Slowly changing dimensions (SCD type 2): a change expires the current row and adds a new one."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.actions import ACTION, EXPIRED, INSERTED, KEPT, with_action
from tillhouse.functions.versions import (
    expiry_columns,
    timestamp_literal,
    validity_columns,
)
from tillhouse.model import Dimension
from tillhouse.operators.keys import assign_keys
from tillhouse.operators.lookup import lookup


def apply_scd2(
    dim_df: DataFrame,
    source_df: DataFrame,
    dimension: Dimension,
    load_time: datetime,
    highest_key: int,
    *,
    null_safe: bool = True,
) -> DataFrame:
    """Merge the deduplicated ``source_df`` into ``dim_df``, tagging each row with its action.

    A current row expires if a source row has the same business key but different tracked values.
    A source row is then inserted unless an identical row is still current, so conflicting source
    rows all become current. Members absent from the source are unchanged.

    With ``null_safe=False``, comparisons follow SQL null semantics: a change to null is not
    detected, and source rows containing a null are inserted on every load.
    """
    existing_df = expire_versions(
        dim_df, source_df, dimension, load_time, null_safe=null_safe
    )
    new_df = find_missing_members(
        existing_df, source_df, dimension, null_safe=null_safe
    )
    inserted_df = open_versions(new_df, dimension, load_time, highest_key)
    return existing_df.unionByName(inserted_df, allowMissingColumns=True)


def expire_versions(
    dim_df: DataFrame,
    source_df: DataFrame,
    dimension: Dimension,
    load_time: datetime,
    *,
    null_safe: bool = True,
) -> DataFrame:
    """Return ``dim_df`` with current rows that differ from the source expired at ``load_time``.

    A value differs from some source row if and only if it differs from the source min or max.
    Comparing only those keeps the work linear when a business key has many rows on both sides.
    """
    if not dimension.tracked:
        return with_action(dim_df, KEPT)
    if null_safe:
        # Structs compare equal when their fields are null on both sides.
        values = [F.struct(*dimension.tracked)]
    else:
        values = list(map(F.col, dimension.tracked))
        source_df = source_df.dropna(subset=list(dimension.business_key))
    bounds, change_conditions = [], []
    for i, (value, agg_func) in enumerate(product(values, (F.min, F.max))):
        bounds.append(agg_func(value).alias(f"_bound_{i}"))
        change_conditions.append(value != F.col(f"_bound_{i}"))

    business_key = F.struct(*dimension.business_key).alias("_member")
    bounds_df = source_df.groupBy(business_key).agg(*bounds)
    with_expiry_df = (
        lookup(dim_df.select("*", business_key), bounds_df, ["_member"], "left")
        .withColumn(
            "_end", F.when(reduce(or_, change_conditions), timestamp_literal(load_time))
        )
        .select(*dim_df.columns, "_end")
    )
    return close_versions(with_expiry_df, "_end")


def close_versions(dim_df: DataFrame, expiry_col: str) -> DataFrame:
    """Expire the current rows that have a timestamp in ``expiry_col``, then drop that column."""
    expiry_time = F.when(F.col("is_current"), F.col(expiry_col))
    action = F.when(expiry_time.isNull(), KEPT).otherwise(EXPIRED)
    return dim_df.withColumns({**expiry_columns(expiry_time), ACTION: action}).drop(
        expiry_col
    )


def find_missing_members(
    dim_df: DataFrame,
    source_df: DataFrame,
    dimension: Dimension,
    *,
    null_safe: bool = True,
) -> DataFrame:
    """Return the rows of the deduplicated ``source_df`` that have no identical current row."""
    current_df = dim_df.filter("is_current")
    attributes = F.struct(*dimension.columns)
    if not null_safe:
        current_df = current_df.dropna(subset=list(dimension.columns))
    existing_df = current_df.select(attributes.alias("_held")).distinct()
    return source_df.join(existing_df, attributes == F.col("_held"), "left_anti")


def open_versions(
    members: DataFrame, dimension: Dimension, load_time: datetime, highest_key: int
) -> DataFrame:
    """Return ``members`` as inserted rows with surrogate keys, effective from ``load_time``."""
    keyed_df = assign_keys(members, dimension.key, highest_key, dimension.columns)
    return with_action(
        keyed_df.withColumns(validity_columns(timestamp_literal(load_time))), INSERTED
    )


def build_versions_from_states(
    states_df: DataFrame, business_key: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Build contiguous, non-overlapping versions from one state per member and ``loaded_at``.

    A member's first state and each later change start a new version, numbered by version_no.
    The window holds one row per delivery, regardless of how many lines the member has.
    """
    member_window = Window.partitionBy(*business_key).orderBy("loaded_at")
    state = F.struct(*tracked_cols)
    validity_cols = validity_columns(
        F.col("loaded_at"), F.lead("loaded_at").over(member_window)
    )
    return (
        states_df.withColumn(
            "_changed", ~state.eqNullSafe(F.lag(state).over(member_window))
        )
        .filter("_changed")
        .withColumns(
            {"version_no": F.row_number().over(member_window), **validity_cols}
        )
        .select(*business_key, "version_no", *tracked_cols, *validity_cols)
    )
