"""Replay of many successive SCD type 2 loads in a single computation.

Running ``apply_scd2`` for each delivery rewrites the dimension every time. The same result can be
computed in a fixed number of passes, because after a load a business key's current values are
exactly those in that load. So a load is a no-op for a key only if it contains a single value
that the key already had, and a row stays current until the first load with any other value::

    stored     load 1     load 2     load 3     load 4
    red        red        red, blue  blue       green       stored or incoming values
    red ------------------|                                 resulting versions
                          red -------|
                          blue -----------------|
                                                green ---
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.actions import INSERTED, KEPT, action_is, with_action
from tillhouse.functions.versions import (
    END_OF_TIME,
    timestamp_literal,
    validity_columns,
)
from tillhouse.model import Dimension, ForeignKey
from tillhouse.operators.bloom import split_candidates
from tillhouse.operators.history import close_versions, find_missing_members
from tillhouse.operators.keys import assign_keys
from tillhouse.operators.lookup import fits_broadcast, lookup
from tillhouse.operators.members import get_candidate_members
from tillhouse.sources.scratch import ScratchDir


def replay_changes(
    dim_df: DataFrame,
    source_df: DataFrame,
    dimension: Dimension,
    highest_key: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Apply one SCD type 2 load to ``dim_df`` per ``loaded_at`` in the deduplicated ``source_df``.

    Each load uses its ``loaded_at`` as the load time. Rows are tagged as kept, expired or
    inserted; an inserted row that a later load expires stays tagged as inserted.
    """
    struct_cols = {
        "_member": F.struct(*dimension.business_key),
        "_value": F.struct(*dimension.tracked),
    }
    dim_df = dim_df.withColumns(struct_cols)
    source_df = source_df.withColumns(struct_cols)
    loads_df = scratch.keep(_summarize_member_loads(source_df))
    if not fits_broadcast(source_df):
        source_df = scratch.keep(_get_load_values(loads_df, source_df)).select(
            "*", "_member.*", "_value.*"
        )

    first_loads_df = loads_df.filter(F.isnull("_previous_at")).select(
        "_member", "_load"
    )
    with_expiry_df = lookup(dim_df, first_loads_df, ["_member"], "left").withColumn(
        "_end", _expiry_time("_load")
    )
    existing_df = close_versions(with_expiry_df.drop(*struct_cols, "_load"), "_end")

    inserting_loads_df = _filter_inserting_loads(loads_df, dim_df, source_df).select(
        "_member", "loaded_at", "_next_load"
    )
    new_df = (
        lookup(source_df, inserting_loads_df, ["_member", "loaded_at"])
        .withColumns(validity_columns(F.col("loaded_at"), _expiry_time("_next_load")))
        .drop(*struct_cols, "_next_load", "loaded_at")
    )
    inserted_df = assign_keys(
        new_df, dimension.key, highest_key, [*dimension.columns, "effective_from"]
    )
    return existing_df.unionByName(
        with_action(inserted_df, INSERTED), allowMissingColumns=True
    )


def replay_inserts(
    dim_df: DataFrame, source_df: DataFrame, dimension: Dimension, highest_key: int
) -> DataFrame:
    """Return new rows for a dimension without tracked columns, effective from first delivery."""
    first_seen_df = source_df.groupBy(*dimension.columns).agg(
        F.min("loaded_at").alias("loaded_at")
    )
    new_df = find_missing_members(dim_df, first_seen_df, dimension)
    inserted_df = new_df.withColumns(validity_columns(F.col("loaded_at"))).drop(
        "loaded_at"
    )
    return with_action(
        assign_keys(inserted_df, dimension.key, highest_key, dimension.columns),
        INSERTED,
    )


def get_member_keys_by_delivery(
    lines_df: DataFrame,
    replayed_df: DataFrame,
    foreign_key: ForeignKey,
    *,
    newest_only: bool,
) -> DataFrame:
    """Return the surrogate keys current after each delivery, per business key in ``lines_df``.

    ``replayed_df`` is a dimension tagged with the actions of a replay. With ``newest_only``, only
    the highest surrogate key is returned for each business key and delivery.
    """
    join_cols = foreign_key.fields
    key_col = foreign_key.column
    versions_df = replayed_df.filter(
        F.col("is_current") | ~action_is(KEPT)
    ).withColumns(
        {
            "_since": F.when(action_is(INSERTED), F.col("effective_from")),
            "_until": F.when(~F.col("is_current"), F.col("effective_to")),
        }
    )
    intervals_df = get_candidate_members(
        versions_df, foreign_key.to_all_versions(), "_since", "_until"
    )
    if newest_only:
        intervals_df = intervals_df.groupBy(*join_cols, "_since", "_until").agg(
            F.max(key_col).alias(key_col)
        )
    matched_df = _join_deliveries_to_intervals(
        lines_df.select(*join_cols, "loaded_at").distinct(), intervals_df, foreign_key
    )
    if newest_only:
        return matched_df.groupBy(*join_cols, "loaded_at").agg(
            F.max(key_col).alias(key_col)
        )
    return matched_df.select(*join_cols, "loaded_at", key_col)


def _join_deliveries_to_intervals(
    deliveries_df: DataFrame, intervals_df: DataFrame, foreign_key: ForeignKey
) -> DataFrame:
    """Join each member's deliveries to the validity intervals that contain them.

    Deliveries are numbered along a per-member timeline, and each interval is expanded to a range
    of those numbers. The resulting equi-join avoids comparisons with non-matching intervals.
    """
    join_cols = foreign_key.fields
    key_col = foreign_key.column
    endpoints = F.posexplode(
        F.array("_since", F.coalesce("_until", timestamp_literal(END_OF_TIME)))
    )
    is_delivery = F.isnull("_end")
    timeline_window = Window.partitionBy(*join_cols).orderBy("loaded_at", is_delivery)
    timeline_df = (
        intervals_df.select(*join_cols, key_col, endpoints.alias("_end", "loaded_at"))
        .unionByName(deliveries_df.dropna(), allowMissingColumns=True)
        .withColumn("_number", F.count_if(is_delivery).over(timeline_window))
    )
    count_at_start, count_at_end = (
        F.max(F.when(F.col("_end") == pos, F.col("_number"))) for pos in (0, 1)
    )
    covered_deliveries_df = (
        timeline_df.filter(~is_delivery)
        .groupBy(*join_cols, key_col)
        .agg((count_at_start + 1).alias("_first"), count_at_end.alias("_last"))
        .filter("_first <= _last")
        .select(
            *join_cols,
            key_col,
            F.explode(F.sequence("_first", "_last")).alias("_number"),
        )
    )
    return (
        timeline_df.filter(is_delivery)
        .drop(key_col)
        .join(covered_deliveries_df, [*join_cols, "_number"])
    )


def _summarize_member_loads(source_df: DataFrame) -> DataFrame:
    """Return one row per member and delivery, summarizing that load and the member's next one.

    A summary holds the load time, the load's ``only`` value (null if it has several) and the time
    of the next load with any other value. A load that just repeats the previous load's single
    value is a no-op and is omitted.
    """
    member_window = Window.partitionBy("_member").orderBy("loaded_at")
    min_value = F.min("_value")
    max_value = F.max("_value")
    return (
        source_df.groupBy("_member", "loaded_at")
        .agg(F.when(min_value == max_value, min_value).alias("only"))
        .withColumn("repeats", F.col("only") == F.lag("only").over(member_window))
        .filter("repeats IS NOT TRUE")
        .withColumn("next_change_at", F.lead("loaded_at").over(member_window))
        .withColumn("_load", F.struct("loaded_at", "only", "next_change_at"))
        .select(
            "_member",
            "loaded_at",
            "_load",
            F.lag("loaded_at").over(member_window).alias("_previous_at"),
            F.lead("_load").over(member_window).alias("_next_load"),
        )
    )


def _get_load_values(loads_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return each load's tracked values. Only multi-value loads are looked up in ``source_df``."""
    join_cols = ["_member", "loaded_at"]
    values_df = loads_df.select(*join_cols, F.col("_load.only").alias("_value"))
    multi_value_df = values_df.filter(F.isnull("_value")).select(*join_cols)
    candidates_df, _ = split_candidates(
        source_df.select(*join_cols, "_value"), multi_value_df, join_cols
    )
    return values_df.filter(F.isnotnull("_value")).union(
        lookup(candidates_df, multi_value_df, join_cols, "left_semi")
    )


def _filter_inserting_loads(
    loads_df: DataFrame, dim_df: DataFrame, source_df: DataFrame
) -> DataFrame:
    """Drop loads whose single value is already current, from ``dim_df`` or the previous load."""
    initial_values_df = dim_df.filter("is_current").select("_member", "_value")
    previous_values_df = (
        source_df.select("_member", "_value", F.col("loaded_at").alias("_previous_at"))
        .unionByName(initial_values_df, allowMissingColumns=True)
        .select(F.struct("_member", "_value", "_previous_at").alias("_held"))
        .distinct()
    )
    incoming_value = F.struct(
        "_member", F.col("_load.only").alias("_value"), "_previous_at"
    )
    return loads_df.join(
        previous_values_df, incoming_value == F.col("_held"), "left_anti"
    )


def _expiry_time(load_col: str) -> Column:
    """Return when a row that is current just before the given load expires, or null if never."""
    is_unchanged = F.col(f"{load_col}.only") == F.col("_value")
    return F.when(is_unchanged, F.col(f"{load_col}.next_change_at")).otherwise(
        F.col(f"{load_col}.loaded_at")
    )
