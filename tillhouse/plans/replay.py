"""Backfill missed runs by replaying deliveries. Used by loads with ``per_delivery`` enabled.

The result is equivalent to one load per delivery, oldest first, each at the delivery's
``loaded_at``. Each table is read and written only once, however many runs were missed.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.actions import INSERTED, KEPT, action_is, with_action
from tillhouse.functions.measures import latest_measures
from tillhouse.model import NAMES, Dimension, Fact, ForeignKey, NameDimension, Step
from tillhouse.operators.bloom import split_candidates
from tillhouse.operators.facts import (
    filter_complete_lines,
    get_fact_hot_keys,
    aggregate_keyed_sales,
    with_business_keys,
)
from tillhouse.operators.replay import (
    get_member_keys_by_delivery,
    replay_inserts,
    replay_changes,
)
from tillhouse.operators.stacking import union_with_label
from tillhouse.plans.dimensions import (
    get_current_partitions,
    get_highest_key,
    build_key_metadata,
    extract_distinct_names,
    read_members,
    build_source_rows,
)
from tillhouse.plans.facts import (
    read_all_versions,
    resolve_calendar,
    plan_sales_merge,
    report_malformed,
)
from tillhouse.plans.settings import Load
from tillhouse.plans.staging import stage_lines, trim_lines
from tillhouse.sources.warehouse import TableChange, Warehouse
from tillhouse.tables import MEASURES, Table
from tillhouse.threads import run_concurrently


def plan_replay(
    load: Load, steps: Sequence[Step], replayed_tables: Collection[Table]
) -> TableChange:
    """Plan a single change to the steps' table that is equivalent to one load per delivery.

    ``replayed_tables`` are the tables backfilled in the same run; all others are used as is.
    """
    step, lines = steps[0], trim_lines(load.landing)
    match step:
        case NameDimension():
            return _replay_dimension(
                load, NAMES, extract_distinct_names(lines, steps, per=["loaded_at"])
            )
        case Dimension(keeps_history=True, parent=parent):
            parent_members = parent and _members(
                load, parent, replayed_tables, newest_only=False
            )
            return _replay_dimension(
                load, step, build_source_rows(load, step, parent_members, ["loaded_at"])
            )
        case Fact() if all(fk.current_only for fk in step.foreign_keys):
            return _replay_fact(load, step, replayed_tables)
    raise ValueError(
        f"{step.table.name} cannot be replayed: its model keeps no history"
    )


def summarize_replay(
    warehouse: Warehouse, dimensions: Sequence[Dimension], landing: DataFrame
) -> DataFrame:
    """Count the last replay's inserted, expired, current and total rows by delivery and table."""
    events = {
        dimension.name: _get_version_events(warehouse, dimension)
        for dimension in dimensions
    }
    delivery_spine = (
        landing.select("loaded_at")
        .distinct()
        .withColumn(
            "table_name", F.explode(F.lit([dimension.name for dimension in dimensions]))
        )
    )
    cumulative_window = Window.partitionBy("table_name").orderBy("loaded_at")
    return (
        union_with_label("table_name", events)
        .unionByName(delivery_spine, allowMissingColumns=True)
        .groupBy("loaded_at", "table_name")
        .agg(
            F.count_if("opens").alias("inserted"),
            F.count_if(~F.col("opens")).alias("expired"),
        )
        .withColumn(
            "current_rows",
            F.sum(F.col("inserted") - F.col("expired")).over(cumulative_window),
        )
        .withColumn("total_rows", F.sum("inserted").over(cumulative_window))
        .filter(F.col("loaded_at").isNotNull())
    )


def _get_version_events(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Return each version's insert and expiry events. loaded_at is null for pre-replay events."""
    versions = warehouse.read_with_actions(dimension.table)
    insert_events = versions.select(
        F.when(action_is(INSERTED), F.col("effective_from")), F.lit(True)
    )
    expiry_events = versions.filter(~F.col("is_current")).select(
        F.when(~action_is(KEPT), F.col("effective_to")), F.lit(False)
    )
    return insert_events.union(expiry_events).toDF("loaded_at", "opens")


def _replay_dimension(
    load: Load, dimension: Dimension, source: DataFrame
) -> TableChange:
    table = dimension.table
    max_key = get_highest_key(load.warehouse, dimension)
    current_partitions = get_current_partitions(table)
    metadata = build_key_metadata(dimension, max_key)
    dimension_df = load.warehouse.read(table, current_partitions, missing_ok=True)
    if not dimension.tracked:
        rows = replay_inserts(dimension_df, source, dimension, max_key)
        return TableChange(table, rows, appends=True, notes=metadata)
    rows = replay_changes(
        dimension_df, load.scratch.keep(source), dimension, max_key, load.scratch
    )
    return TableChange(table, rows, current_partitions, notes=metadata)


def _members(
    load: Load, fk: ForeignKey, replayed_tables: Collection[Table], *, newest_only: bool
) -> DataFrame:
    if fk.table in replayed_tables:
        dimension_df = load.warehouse.read_with_actions(fk.table)
    else:
        dimension_df = with_action(read_members(load.warehouse, fk), KEPT)
    lines = trim_lines(load.landing)
    return load.scratch.keep(
        get_member_keys_by_delivery(lines, dimension_df, fk, newest_only=newest_only)
    )


def _replay_fact(
    load: Load, fact: Fact, replayed_tables: Collection[Table]
) -> TableChange:
    """Upsert each sale once, with keys from its first delivery and measures from its latest."""
    report_malformed(load, fact)
    members = run_concurrently(
        load.warehouse.spark,
        lambda fk: (fk, _members(load, fk, replayed_tables, newest_only=True)),
        fact.foreign_keys,
    )
    lines = stage_lines(load.landing)
    complete_lines = filter_complete_lines(lines, fact, resolve_calendar(load, fact))
    hot_keys = load.hot_keys or get_fact_hot_keys(lines, fact)
    sales = load.scratch.keep(
        aggregate_keyed_sales(complete_lines, fact, dict(members), hot_keys)
    )
    return plan_sales_merge(load, fact, _deduplicate_sales(load, fact, sales))


def _deduplicate_sales(load: Load, fact: Fact, sales: DataFrame) -> DataFrame:
    """Deduplicate sales across deliveries. Orders in only one delivery pass through unchanged."""
    redelivered_orders = (
        sales.groupBy("order_id")
        .agg((F.min("loaded_at") < F.max("loaded_at")).alias("is_repeated"))
        .filter("is_repeated")
    )
    candidates, unique_sales = split_candidates(
        sales, load.scratch.keep(redelivered_orders), ["order_id"]
    )
    first_keys = [F.min_by(key, "loaded_at").alias(key) for key in fact.member_keys]
    deduplicated = (
        with_business_keys(candidates, read_all_versions(load.warehouse, fact))
        .groupBy(*fact.identity)
        .agg(*first_keys, *latest_measures())
        .select(*fact.keys, *MEASURES)
    )
    return unique_sales.drop("loaded_at").unionByName(load.scratch.keep(deduplicated))
