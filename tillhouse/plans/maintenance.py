"""Maintenance jobs for a dimension's history and the facts that reference it.

Two tables cannot be updated atomically. Both jobs therefore commit the fact table first, in a
state that is also valid against the old dimension, so they can be rerun after a partial failure.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.actions import ACTION, KEPT, UPDATED, action_is, with_action
from tillhouse.functions.versions import END_OF_TIME, timestamp_literal
from tillhouse.model import Dimension, Fact
from tillhouse.operators.lookup import lookup
from tillhouse.operators.members import has_null_business_key
from tillhouse.operators.ordering import sort_with_positions, with_previous_non_null
from tillhouse.plans.dimensions import get_highest_key, build_key_metadata
from tillhouse.sources.scratch import ScratchDir, materialize_result
from tillhouse.sources.warehouse import TableChange, Warehouse
from tillhouse.tables import Table

REMOVED = "removed"
REOPENED = "reopened"


def orphaned_facts_table(fact: Fact) -> Table:
    """Return the quarantine table for facts whose dimension version ``roll_back`` removed."""
    return Table(f"{fact.table.name}_stranded", fact.table.schema)


def compact_history(
    warehouse: Warehouse, dimension: Dimension, fact: Fact
) -> DataFrame:
    """Merge consecutive identical versions into the earliest one and repoint their facts to it.

    Returns the surviving versions with merged_versions, fact_rows and moved_facts.
    """
    with ScratchDir(warehouse.spark) as scratch:
        return _compact(warehouse, dimension, fact, scratch)


def _compact(
    warehouse: Warehouse, dimension: Dimension, fact: Fact, scratch: ScratchDir
) -> DataFrame:
    key = dimension.key
    dimension_df = warehouse.read(dimension.table)
    facts = warehouse.read(fact.table)
    versions = scratch.keep(
        _with_survivor_key(dimension_df, dimension, scratch)
        .join(facts.groupBy(key).agg(F.count("*").alias("facts")), key, "left")
        .fillna({"facts": 0})
    )
    is_redundant = F.col(key) != F.col("survivor")
    compacted = versions.groupBy(F.col("survivor").alias(key), *dimension.columns).agg(
        F.bool_or("is_current").alias("is_current"),
        F.min("effective_from").alias("effective_from"),
        F.max("effective_to").alias("effective_to"),
        F.count("*").alias("merged_versions"),
        F.sum("facts").alias("fact_rows"),
        F.sum(F.when(is_redundant, F.col("facts")).otherwise(0)).alias("moved_facts"),
    )
    compacted = materialize_result(compacted)

    key_mapping = versions.filter(is_redundant & (F.col("facts") > 0)).select(
        key, "survivor"
    )
    affected_partitions = warehouse.partitions_of(
        fact.table, lookup(facts, key_mapping, [key], "left_semi")
    )
    action = F.when(F.col("survivor").isNull(), KEPT).otherwise(UPDATED)
    remapped_facts = (
        lookup(
            warehouse.read(fact.table, affected_partitions), key_mapping, [key], "left"
        )
        .withColumns({key: F.coalesce("survivor", key), ACTION: action})
        .drop("survivor")
    )
    metadata = build_key_metadata(dimension, get_highest_key(warehouse, dimension))
    warehouse.apply_all(
        [
            TableChange(fact.table, remapped_facts, affected_partitions),
            TableChange(
                dimension.table, compacted.select(*dimension_df.columns), notes=metadata
            ),
        ]
    )
    return compacted


def roll_back(
    warehouse: Warehouse, dimension: Dimension, fact: Fact, restore_point: datetime
) -> DataFrame:
    """Undo the dimension's loads after ``restore_point``.

    Later versions are removed and the ones they expired are reopened. Removed keys are never
    reused, and their facts move to ``orphaned_facts_table`` until their orders are reloaded.
    Returns every pre-rollback row with its action and its stranded_facts count.
    """
    key = dimension.key
    marked_versions = _mark_rollback_actions(
        warehouse.read(dimension.table), restore_point
    )
    removed_keys = marked_versions.filter(action_is(REMOVED)).select(key)
    orphaned_facts = lookup(
        warehouse.read(fact.table), removed_keys, [key], "left_semi"
    )
    affected_partitions = warehouse.partitions_of(fact.table, orphaned_facts)
    remaining_facts = lookup(
        warehouse.read(fact.table, affected_partitions),
        removed_keys,
        [key],
        "left_anti",
    )

    batch = f"from-version-{warehouse.snapshot(fact.table).version}"
    metadata = build_key_metadata(dimension, get_highest_key(warehouse, dimension))
    warehouse.apply_all(
        [
            TableChange(
                orphaned_facts_table(fact),
                with_action(orphaned_facts, REMOVED),
                appends=True,
                batch=batch,
            ),
            TableChange(fact.table, remaining_facts, affected_partitions),
            TableChange(
                dimension.table,
                marked_versions.filter(~action_is(REMOVED)),
                notes=metadata,
            ),
        ]
    )
    quarantined_facts = warehouse.read_with_actions(orphaned_facts_table(fact)).filter(
        action_is(REMOVED)
    )
    counts = quarantined_facts.groupBy(key).agg(F.count("*").alias("stranded_facts"))
    return marked_versions.join(counts, key, "left").fillna({"stranded_facts": 0})


def _with_survivor_key(
    dimension_df: DataFrame, dimension: Dimension, scratch: ScratchDir
) -> DataFrame:
    """Add ``survivor``: the key of the first in each group of consecutive identical versions."""
    business_key = dimension.business_key
    tracked_values = F.struct(*dimension.tracked)
    ordered = sort_with_positions(
        dimension_df, [*business_key, "effective_from", dimension.key], scratch
    )
    with_previous = with_previous_non_null(
        ordered, business_key, tracked_values, "previous"
    )
    is_group_start = has_null_business_key(dimension) | ~tracked_values.eqNullSafe(
        F.col("previous")
    )
    with_group_starts = scratch.keep(
        with_previous.withColumn(
            "start", F.when(is_group_start, F.col(dimension.key))
        ).drop("previous")
    )
    forward_filled = with_previous_non_null(
        with_group_starts, business_key, F.col("start"), "earlier_start"
    )
    return forward_filled.select(
        *dimension_df.columns, F.coalesce("start", "earlier_start").alias("survivor")
    )


def _mark_rollback_actions(
    dimension_df: DataFrame, restore_point: datetime
) -> DataFrame:
    """Mark versions that start after the restore point as removed; reopen those expired since."""
    restore_ts = timestamp_literal(restore_point)
    action = (
        F.when(F.col("effective_from") > restore_ts, REMOVED)
        .when(~F.col("is_current") & (F.col("effective_to") > restore_ts), REOPENED)
        .otherwise(KEPT)
    )
    is_reopened = action_is(REOPENED)
    return dimension_df.withColumn(ACTION, action).withColumns(
        {
            "is_current": F.col("is_current") | is_reopened,
            "effective_to": F.when(
                is_reopened, timestamp_literal(END_OF_TIME)
            ).otherwise(F.col("effective_to")),
        }
    )
