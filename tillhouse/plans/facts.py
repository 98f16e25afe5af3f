"""Sales fact loads. New sales are appended; only partitions with updates are rewritten."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.actions import (
    ACTION,
    INSERTED,
    KEPT,
    UPDATED,
    action_is,
    with_action,
)
from tillhouse.functions.calendar import Calendar
from tillhouse.functions.versions import timestamp_literal
from tillhouse.model import Fact
from tillhouse.operators.bloom import split_candidates
from tillhouse.operators.facts import (
    DataFramesByForeignKey,
    to_fact_changes,
    filter_complete_lines,
    get_fact_hot_keys,
    with_null_stored_keys,
    match_existing_facts,
    filter_facts_by_orders,
    preaggregate,
    aggregate_keyed_sales,
    aggregate_latest_delivery,
    with_business_keys,
)
from tillhouse.operators.lookup import fits_broadcast, lookup, materialize_subset
from tillhouse.operators.members import get_latest_member_keys
from tillhouse.operators.upsert import update_matching
from tillhouse.plans.calendar import read_calendar
from tillhouse.plans.dimensions import read_members
from tillhouse.plans.settings import Load
from tillhouse.plans.staging import find_malformed_lines, stage_lines
from tillhouse.sources.scratch import ScratchDir
from tillhouse.sources.warehouse import TableChange, Warehouse
from tillhouse.tables import MEASURES, Table

AMBIGUOUS = "ambiguous"

_log = logging.getLogger(__name__)


class MalformedLinesError(ValueError):
    """Raised when a strict load encounters dates or numbers that cannot be parsed."""


def malformed_table(fact: Fact) -> Table:
    """Return the table where fact loads record malformed lines, by load_time."""
    return Table(f"{fact.table.name}_malformed")


def ambiguous_table(fact: Fact) -> Table:
    """Return the table where ``merge_by_order`` quarantines ambiguous sales."""
    return Table(f"{fact.table.name}_ambiguous")


def plan_fact(load: Load, fact: Fact) -> TableChange:
    """Plan a merge of the landed lines into the fact table, using the published dimensions.

    Existing sales have their measures updated and keep their keys.
    """
    report_malformed(load, fact)
    sales = _build_keyed_sales(load, fact)
    if load.warehouse.snapshot(fact.table).folders:
        sales = load.scratch.keep(sales)
    return plan_sales_merge(load, fact, sales)


def plan_sales_merge(load: Load, fact: Fact, sales: DataFrame) -> TableChange:
    """Plan a merge of aggregated sales with resolved keys, reading only their partitions.

    Only sales for existing orders are compared with fact rows. ``sales`` is evaluated several
    times unless the fact table is empty.
    """
    warehouse, scratch = load.warehouse, load.scratch
    sales = sales.select(*fact.keys, *MEASURES)
    if not warehouse.snapshot(fact.table).folders:
        return TableChange(
            fact.table,
            to_fact_changes(with_null_stored_keys(sales, fact), fact),
            appends=True,
        )
    existing = warehouse.read(fact.table, warehouse.partitions_of(fact.table, sales))
    resent_facts = _get_resent_order_facts(existing.select(*fact.keys), sales, scratch)
    candidates, new_sales = split_candidates(sales, resent_facts, ["order_id"])
    changes = _classify_sales_changes(load, fact, candidates, resent_facts).unionByName(
        with_action(new_sales, INSERTED)
    )
    return plan_merge(warehouse, fact.table, changes, fact.keys, scratch)


def resolve_calendar(load: Load, fact: Fact) -> Calendar:
    """Return the calendar of valid sales dates, taken from the date dimension if it exists."""
    return read_calendar(load.warehouse, fact.dates, load.settings.calendar)


def report_malformed(load: Load, fact: Fact) -> None:
    """Write malformed lines to the fact's ``malformed_table``. Raise on any in strict mode."""
    table = malformed_table(fact)
    load_time = load.settings.load_time
    malformed = find_malformed_lines(load.landing).withColumn(
        "load_time", timestamp_literal(load_time)
    )
    change = TableChange(table, malformed, appends=True, batch=load_time.isoformat())
    malformed_count = load.warehouse.apply(
        change.noting({"lines": F.count("*")})
    ).notes["lines"]
    message = (
        f"{malformed_count} lines have malformed dates or numbers; see {table.name}"
    )
    if malformed_count and load.settings.strict:
        raise MalformedLinesError(message)
    if malformed_count:
        _log.warning(message)


def plan_merge(
    warehouse: Warehouse,
    table: Table,
    changes: DataFrame,
    merge_keys: Sequence[str],
    scratch: ScratchDir,
) -> TableChange:
    """Plan an upsert of rows marked as inserted or updated, matching updates on ``merge_keys``.

    ``merge_keys`` must determine a row's partition. ``changes`` is evaluated twice.
    """
    updates = scratch.keep(changes.filter(action_is(UPDATED)))
    affected_partitions = warehouse.partitions_of(table, updates)
    return _build_merge_change(
        warehouse,
        table,
        affected_partitions,
        changes.filter(action_is(INSERTED)),
        updates,
        merge_keys,
    )


def merge_by_order(load: Load, fact: Fact) -> DataFrame:
    """Merge the landed lines on order_id alone, for sources with one line per order.

    An existing order that matches several source rows is ambiguous: its fact rows are unchanged
    and its sales are written to the ``ambiguous_table``. Returns (order_id, outcome, source_rows)
    for every order with a sale.
    """
    warehouse = load.warehouse
    table = fact.table
    sales = load.scratch.keep(
        _build_keyed_sales(load, fact).select(*fact.keys, *MEASURES)
    )
    existing = warehouse.read(table, missing_ok=True).select(
        "order_id", "order_date_key"
    )
    existing = materialize_subset(filter_facts_by_orders(existing, sales), load.scratch)
    outcomes = load.scratch.keep(_classify_orders(sales, existing))

    actions = outcomes.select("order_id", F.col("outcome").alias(ACTION))
    changes = lookup(sales, actions, ["order_id"])
    warehouse.overwrite(
        ambiguous_table(fact), changes.filter(action_is(AMBIGUOUS)).drop(ACTION)
    )

    facts_to_update = lookup(
        existing, actions.filter(action_is(UPDATED)), ["order_id"], "left_semi"
    )
    affected_partitions = warehouse.partitions_of(table, facts_to_update)
    inserts = changes.filter(action_is(INSERTED))
    updates = changes.filter(action_is(UPDATED)).select("order_id", *MEASURES)
    warehouse.apply(
        _build_merge_change(
            warehouse, table, affected_partitions, inserts, updates, ["order_id"]
        )
    )
    return outcomes


def read_current_members(warehouse: Warehouse, fact: Fact) -> DataFramesByForeignKey:
    """Return the current business key to surrogate key mapping for each fact foreign key."""
    return {
        fk: get_latest_member_keys(read_members(warehouse, fk), fk)
        for fk in fact.foreign_keys
    }


def read_all_versions(warehouse: Warehouse, fact: Fact) -> DataFramesByForeignKey:
    """Read the full dimension table referenced by each of the fact's foreign keys."""
    return {fk: warehouse.read(fk.table, missing_ok=True) for fk in fact.foreign_keys}


def _build_keyed_sales(load: Load, fact: Fact) -> DataFrame:
    lines = stage_lines(load.landing)
    return aggregate_keyed_sales(
        filter_complete_lines(lines, fact, resolve_calendar(load, fact)),
        fact,
        read_current_members(load.warehouse, fact),
        load.hot_keys or get_fact_hot_keys(lines, fact),
        aggregate_latest_delivery if load.settings.latest_wins else preaggregate,
    )


def _get_resent_order_facts(
    existing: DataFrame, sales: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return existing rows for the orders in ``sales``. Only the IDs of other orders are shuffled."""
    if fits_broadcast(existing):
        return filter_facts_by_orders(existing, sales)
    existing_orders, source_orders = (
        df.select("order_id").distinct() for df in (existing, sales)
    )
    resent_orders = scratch.keep(
        existing_orders.join(source_orders, "order_id", "left_semi")
    )
    candidates, _ = split_candidates(existing, resent_orders, ["order_id"])
    return scratch.keep(lookup(candidates, resent_orders, ["order_id"], "left_semi"))


def _classify_sales_changes(
    load: Load, fact: Fact, sales: DataFrame, existing: DataFrame
) -> DataFrame:
    """Mark sales as updates if they match ``existing`` on business keys, otherwise as inserts."""
    combined = with_action(sales, INSERTED).unionByName(
        with_action(existing, KEPT), allowMissingColumns=True
    )
    enriched = with_business_keys(combined, read_all_versions(load.warehouse, fact))
    enriched = load.scratch.keep(enriched.distinct())
    matched = match_existing_facts(
        enriched.filter(action_is(INSERTED)), enriched.filter(action_is(KEPT)), fact
    )
    return to_fact_changes(matched, fact)


def _classify_orders(sales: DataFrame, existing: DataFrame) -> DataFrame:
    existing_orders = (
        existing.select("order_id").distinct().withColumn("known", F.lit(True))
    )
    outcome = (
        F.when(F.col("known").isNull(), INSERTED)
        .when(F.col("source_rows") == 1, UPDATED)
        .otherwise(AMBIGUOUS)
    )
    return (
        sales.groupBy("order_id")
        .agg(F.count("*").alias("source_rows"))
        .join(existing_orders, "order_id", "left")
        .select("order_id", outcome.alias("outcome"), "source_rows")
    )


def _build_merge_change(
    warehouse: Warehouse,
    table: Table,
    affected_partitions: Collection[str],
    inserts: DataFrame,
    updates: DataFrame,
    merge_keys: Sequence[str],
) -> TableChange:
    existing = warehouse.read(table, affected_partitions, missing_ok=True)
    if not fits_broadcast(existing):
        existing, unmatched = split_candidates(existing, updates, merge_keys)
        inserts = with_action(unmatched, KEPT).unionByName(inserts)
    rewritten = update_matching(
        existing, updates, merge_keys, updates.drop(*merge_keys, ACTION).columns
    )
    return TableChange(table, rewritten.unionByName(inserts), affected_partitions)
