"""Migrate a star schema to the normalized model without the original source files."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import model
from tillhouse.model import NAMES, NORMALIZED, SHIP_MODE, STAR, Dimension
from tillhouse.operators.history import open_versions
from tillhouse.operators.lookup import HotKeys, lookup
from tillhouse.operators.members import belongs_to_step, get_candidate_members
from tillhouse.plans.calendar import plan_calendar, read_calendar
from tillhouse.plans.dimensions import (
    rename_to_dimension_columns,
    build_key_metadata,
    extract_distinct_names,
)
from tillhouse.sources.scratch import ScratchDir
from tillhouse.sources.warehouse import TableChange, Warehouse
from tillhouse.tables import Table

# Each flat dimension with the name dimensions and hierarchy levels it splits into, parents first.
_DIMENSION_SPLITS = (
    (model.FLAT_CUSTOMER, [model.SEGMENT], [model.CUSTOMER]),
    (model.FLAT_PRODUCT, [model.CATEGORY], [model.SUBCATEGORY, model.PRODUCT]),
    (model.FLAT_LOCATION, [model.COUNTRY, model.REGION, model.STATE], [model.CITY]),
)


def unmigrated_table(table: Table) -> Table:
    """Return the quarantine table for rows of a star schema table that cannot be migrated."""
    return Table(f"{table.name}_unmigrated")


def migrate_star(star: Warehouse, target: Warehouse, load_time: datetime) -> None:
    """Build the normalized model in the empty warehouse ``target``. ``star`` is not modified.

    Each distinct attribute combination becomes a current row, and ship modes keep their keys.
    Members without a parent are quarantined with a reason, as are facts that reference them or
    have a dangling foreign key.
    """
    if target.tables():
        raise FileExistsError(f"{target.root} has tables already")
    with ScratchDir(star.spark) as scratch:
        names = scratch.keep(_build_name_rows(star, load_time))
        changes = [
            _build_initial_change(NAMES, names),
            plan_calendar(
                target, NORMALIZED.fact.dates, read_calendar(star, STAR.fact.dates)
            ),
        ]
        key_mappings = {}
        for flat_dim, _, levels in _DIMENSION_SPLITS:
            parent_fks = [level.parent for level in levels]
            reject_reasons = [
                F.when(F.isnull(*fk.fields), f"no_{fk.name}") for fk in parent_fks
            ]
            rows = star.read(flat_dim.table).withColumn(
                "reason", F.coalesce(*reject_reasons)
            )
            changes.append(
                TableChange(
                    unmigrated_table(flat_dim.table), rows.dropna(subset="reason")
                )
            )

            rows = rows.filter("reason IS NULL").withColumnRenamed(
                flat_dim.key, "star_key"
            )
            rows = lookup(
                rows, get_candidate_members(names, parent_fks[0]), parent_fks[0].fields
            )
            for level in levels:
                rows, attributes = rename_to_dimension_columns(rows, level), F.struct(
                    *level.columns
                )
                members = rows.select(*level.columns).distinct()
                members = scratch.keep(open_versions(members, level, load_time, 0))
                changes.append(_build_initial_change(level, members))
                keys = members.select(attributes.alias("member"), level.key)
                rows = lookup(rows.withColumn("member", attributes), keys, ["member"])
            key_mappings[flat_dim.key] = scratch.keep(
                rows.select("star_key", levels[-1].key)
            )
        ship_modes = names.filter(belongs_to_step(SHIP_MODE))
        key_mappings[SHIP_MODE.foreign_key().column] = ship_modes.select(
            NAMES.key, NAMES.key
        )
        target.apply_all(
            changes
            + _plan_fact_migration(star.read(STAR.fact.table), key_mappings, scratch)
        )


def _build_name_rows(star: Warehouse, load_time: datetime) -> DataFrame:
    ship_modes = star.read(NAMES.table).filter(belongs_to_step(SHIP_MODE))
    max_key = ship_modes.agg(F.max(NAMES.key)).first()[0] or 0
    name_dfs = [
        extract_distinct_names(star.read(flat_dim.table), names)
        for flat_dim, names, _ in _DIMENSION_SPLITS
    ]
    new_versions = open_versions(
        reduce(DataFrame.union, name_dfs).dropna(), NAMES, load_time, max_key
    )
    return ship_modes.unionByName(new_versions, allowMissingColumns=True)


def _build_initial_change(dimension: Dimension, rows: DataFrame) -> TableChange:
    return TableChange(dimension.table, rows, notes=build_key_metadata(dimension, 0))


def _plan_fact_migration(
    facts: DataFrame, key_mappings: dict[str, DataFrame], scratch: ScratchDir
) -> list[TableChange]:
    """Remap the fact's foreign keys. ``key_mappings`` holds (old, new) key pairs per column."""
    fk_pairs = list(
        zip(STAR.fact.foreign_keys, NORMALIZED.fact.foreign_keys, strict=True)
    )
    keyed_facts = facts
    hot_keys = HotKeys(facts, *[[column] for column in key_mappings])
    for old_fk, _ in fk_pairs:
        key_mapping = key_mappings[old_fk.column].toDF(
            old_fk.column, f"new_{old_fk.column}"
        )
        keyed_facts = lookup(
            keyed_facts, key_mapping, [old_fk.column], "left", skewed_like=hot_keys
        )
    reject_reasons = [
        F.when(F.isnull(f"new_{old_fk.column}"), f"no_{old_fk.name}")
        for old_fk, _ in fk_pairs
    ]
    keyed_facts = scratch.keep(
        keyed_facts.withColumn("reason", F.coalesce(*reject_reasons))
    )

    rejected_facts = keyed_facts.dropna(subset="reason").select(
        *facts.columns, "reason"
    )
    remapped_keys = {
        new_fk.column: F.col(f"new_{old_fk.column}") for old_fk, new_fk in fk_pairs
    }
    migrated_facts = keyed_facts.filter("reason IS NULL").withColumns(remapped_keys)
    return [
        TableChange(unmigrated_table(STAR.fact.table), rejected_facts),
        TableChange(
            NORMALIZED.fact.table,
            migrated_facts.select(*NORMALIZED.fact.table.schema.names),
        ),
    ]
