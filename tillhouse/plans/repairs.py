"""Idempotent repairs for duplicate facts and inconsistent history left by faulty loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.actions import ACTION, KEPT, UPDATED
from tillhouse.functions.versions import END_OF_TIME, timestamp_literal
from tillhouse.model import Dimension, Fact
from tillhouse.operators.facts import with_business_keys
from tillhouse.operators.lookup import lookup
from tillhouse.operators.members import has_null_business_key
from tillhouse.operators.ordering import sort_with_positions, with_previous_non_null
from tillhouse.plans.facts import read_all_versions
from tillhouse.sources.scratch import ScratchDir, materialize_result
from tillhouse.sources.warehouse import TableChange, Warehouse
from tillhouse.tables import MEASURES, Table
from tillhouse.threads import run_concurrently


def duplicate_facts_table(fact: Fact) -> Table:
    """Return the table where ``deduplicate_facts`` stores each removed row and its copy count."""
    return Table(f"{fact.table.name}_doubled")


def deduplicate_facts(warehouse: Warehouse, fact: Fact) -> DataFrame:
    """Deduplicate the fact table, keeping the row with the lowest surrogate keys for each sale.

    Duplicates match on order, dates, measures and dimension members, regardless of version. Rows
    with a null order_id or a dangling key are never duplicates. Only partitions with duplicates
    are rewritten. Returns the deduplicated facts with a removed_copies count per row.
    """
    table = fact.table
    facts = warehouse.read(fact.table)
    row_struct = F.struct(*table.schema.names).alias("row")
    with ScratchDir(warehouse.spark) as scratch:
        duplicates = scratch.keep(
            _find_duplicate_facts(warehouse, fact, facts, scratch)
        )
        survivors = duplicates.filter("survives")
        removed_copies = (F.col("copies") - F.col("survives").cast("int")).alias(
            "copies"
        )
        removed_rows = duplicates.select(*facts.columns, removed_copies).filter(
            "copies > 0"
        )

        affected_partitions = warehouse.partitions_of(table, duplicates)
        existing_rows = warehouse.read(table, affected_partitions).select(row_struct)
        unique_rows = lookup(
            existing_rows, duplicates.select(row_struct), ["row"], "left_anti"
        )
        batch = f"from-version-{warehouse.snapshot(table).version}"
        warehouse.apply_all(
            [
                TableChange(
                    duplicate_facts_table(fact), removed_rows, appends=True, batch=batch
                ),
                TableChange(
                    table,
                    unique_rows.union(survivors.select(row_struct)).select("row.*"),
                    affected_partitions,
                ),
            ]
        )
        counts = materialize_result(
            survivors.select(row_struct, (F.col("entered") - 1).alias("removed_copies"))
        )
    deduplicated = lookup(
        warehouse.read(table).select(row_struct), counts, ["row"], "left"
    )
    return deduplicated.select("row.*", "removed_copies").fillna({"removed_copies": 0})


def repair_history(warehouse: Warehouse, dimensions: Sequence[Dimension]) -> None:
    """End each version at the start of its member's next version, marking changed rows as updated.

    A member's latest version becomes current if any of its versions was, and is otherwise
    unchanged. Keys, effective_from and rows with a null business key never change. If one table
    fails, no table is modified.
    """
    with ScratchDir(warehouse.spark) as scratch:

        def plan_repair(dimension: Dimension) -> TableChange:
            dimension_df = warehouse.read(dimension.table)
            return TableChange(
                dimension.table,
                _repair_effective_dates(dimension_df, dimension, scratch),
            )

        warehouse.apply_all(
            list(run_concurrently(warehouse.spark, plan_repair, dimensions))
        )


def _find_duplicate_facts(
    warehouse: Warehouse, fact: Fact, facts: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return distinct rows of duplicated sales with counts per row and sale and a survivor flag."""
    # Few rows match on everything but their member keys, and only those need the dimension joins.
    row_hash = F.xxhash64(*facts.drop(*fact.member_keys).columns)
    facts = facts.dropna(subset="order_id").withColumn("likeness", row_hash)
    duplicate_hashes = scratch.keep(
        facts.groupBy("likeness").count().filter("count > 1")
    )
    candidates = scratch.keep(
        lookup(facts, duplicate_hashes, ["likeness"], "left_semi")
        .groupBy(*fact.table.schema.names)
        .agg(F.count("*").alias("copies"))
    )
    sale_window = Window.partitionBy(*fact.identity, *MEASURES)
    return (
        with_business_keys(candidates, read_all_versions(warehouse, fact))
        .dropna(subset=list(fact.identity))
        .withColumn("entered", F.sum("copies").over(sale_window))
        .withColumn(
            "survives", F.row_number().over(sale_window.orderBy(*fact.member_keys)) == 1
        )
        .filter("entered > 1")
    )


def _repair_effective_dates(
    dimension_df: DataFrame, dimension: Dimension, scratch: ScratchDir
) -> DataFrame:
    business_key = list(dimension.business_key)
    newest_first = [*business_key, F.desc("effective_from"), F.desc(dimension.key)]
    ordered = sort_with_positions(dimension_df, newest_first, scratch)
    versions = with_previous_non_null(
        ordered, business_key, F.col("effective_from"), "next_start"
    )
    active_members = (
        dimension_df.filter("is_current")
        .groupBy(*business_key)
        .agg(F.lit(True).alias("is_living"))
    )

    def build_validity(is_current: bool, effective_to: Column) -> Column:
        return F.struct(
            F.lit(is_current).alias("is_current"), effective_to.alias("effective_to")
        )

    old_validity = F.struct("is_current", "effective_to")
    new_validity = (
        F.when(has_null_business_key(dimension), old_validity)
        .when(F.isnotnull("next_start"), build_validity(False, F.col("next_start")))
        .when(F.col("is_living"), build_validity(True, timestamp_literal(END_OF_TIME)))
        .otherwise(old_validity)
    )
    repaired_columns = {
        name: new_validity[name] for name in ("is_current", "effective_to")
    }
    return (
        lookup(versions, active_members, business_key, "left", skewed_like=ordered)
        .withColumns(
            {
                **repaired_columns,
                ACTION: F.when(new_validity == old_validity, KEPT).otherwise(UPDATED),
            }
        )
        .select(*dimension_df.columns, ACTION)
    )
