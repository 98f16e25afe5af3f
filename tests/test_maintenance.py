"""Tests for the warehouse state after repair and validation jobs."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest

from tests.support.rows import (
    JANUARY,
    row_multiset,
    collect_dicts,
    make_landing_df,
    make_line,
)
from tillhouse import NORMALIZED, STAR, Warehouse, landed_lines, run_load
from tillhouse.model import CUSTOMER
from tillhouse.plans.maintenance import compact_history, roll_back, orphaned_facts_table
from tillhouse.plans.migration import migrate_star, unmigrated_table
from tillhouse.plans.repairs import (
    duplicate_facts_table,
    deduplicate_facts,
    repair_history,
)
from tillhouse.quality.landing import CLEAN_LINES, QUARANTINED_LINES, quarantine_lines
from tillhouse.tables import DIM_CUSTOMER, DIM_NAMES, FACT_SALES, STAR_CUSTOMER


@pytest.fixture
def origin(spark, messy_root):
    return Warehouse(spark, messy_root)


@pytest.fixture
def partitioned(origin):
    """Return a warehouse with the messy customers and facts partitioned as they are after a load."""
    warehouse = origin.sandbox(DIM_NAMES)
    for table in (DIM_CUSTOMER, FACT_SALES):
        warehouse.overwrite(table, origin.read(table))
    return warehouse


def facts_with_customers(warehouse):
    customers = warehouse.read(DIM_CUSTOMER).select(CUSTOMER.key, *CUSTOMER.columns)
    return row_multiset(
        warehouse.read(FACT_SALES)
        .join(customers, CUSTOMER.key, "left")
        .drop(CUSTOMER.key)
    )


def test_compaction_drops_versions_and_preserves_fact_customer_attributes(
    origin, partitioned
):
    compacted_df = compact_history(partitioned, CUSTOMER, NORMALIZED.fact)
    assert row_multiset(partitioned.read(DIM_CUSTOMER)) == row_multiset(
        compacted_df, *DIM_CUSTOMER.schema.names
    )
    assert partitioned.read(DIM_CUSTOMER).count() < origin.read(DIM_CUSTOMER).count()
    assert facts_with_customers(partitioned) == facts_with_customers(origin)


def test_rollback_quarantines_orphaned_facts_and_does_not_reuse_keys(
    spark, origin, partitioned
):
    rollback_rows = collect_dicts(
        roll_back(partitioned, CUSTOMER, NORMALIZED.fact, datetime(2024, 1, 1))
    )
    removed_keys = {
        row["customer_key"] for row in rollback_rows if row["action"] == "removed"
    }
    retained_rows = [row for row in rollback_rows if row["action"] != "removed"]
    facts = collect_dicts(origin.read(FACT_SALES))
    orphaned_facts = row_multiset(
        [fact for fact in facts if fact["customer_key"] in removed_keys]
    )

    assert row_multiset(partitioned.read(DIM_CUSTOMER)) == row_multiset(
        retained_rows, *DIM_CUSTOMER.schema.names
    )
    assert (
        orphaned_facts
        and row_multiset(partitioned.read(orphaned_facts_table(NORMALIZED.fact)))
        == orphaned_facts
    )
    assert (
        row_multiset(partitioned.read(FACT_SALES))
        == row_multiset(facts) - orphaned_facts
    )

    landing = make_landing_df(spark, make_line(customer_id="newcomer"))
    run_load(partitioned, NORMALIZED, landing, only=["segment", "customer"])
    new_customer = (
        partitioned.read(DIM_CUSTOMER).filter("customer_id = 'newcomer'").first()
    )
    assert new_customer.customer_key > max(removed_keys)


def test_validation_routes_each_line_unchanged_to_exactly_one_table(origin, warehouse):
    landing = landed_lines(origin)
    quarantine_lines(warehouse, landing)
    clean, quarantined = (
        collect_dicts(warehouse.read(t)) for t in (CLEAN_LINES, QUARANTINED_LINES)
    )
    assert clean and all(row["problems"] for row in quarantined)
    assert row_multiset(clean + quarantined, *landing.columns) == row_multiset(landing)


def test_deduplicate_facts_quarantines_duplicates_and_is_idempotent(origin):
    warehouse = origin.sandbox(*origin.tables())
    facts = origin.read(FACT_SALES)
    warehouse.overwrite(FACT_SALES, facts.union(facts))
    deduplicate_facts(warehouse, NORMALIZED.fact)
    assert (
        deduplicate_facts(warehouse, NORMALIZED.fact)
        .filter("removed_copies > 0")
        .isEmpty()
    )

    duplicates = row_multiset(warehouse.read(duplicate_facts_table(NORMALIZED.fact)))
    removed = Counter({row[:-1]: row[-1] for row in duplicates})
    assert removed and row_multiset(
        warehouse.read(FACT_SALES)
    ) + removed == row_multiset(facts.union(facts))


def test_repair_history_preserves_members_and_is_idempotent(origin):
    warehouse = origin.sandbox(DIM_CUSTOMER)
    update_counts = []
    for _ in range(2):
        repair_history(warehouse, [CUSTOMER])
        update_counts.append(
            row_multiset(warehouse.read_with_actions(DIM_CUSTOMER), "action")[
                "updated",
            ]
        )
    assert update_counts[0] > 0 == update_counts[1]
    preserved_columns = (CUSTOMER.key, *CUSTOMER.columns, "effective_from")
    assert row_multiset(
        warehouse.read(DIM_CUSTOMER), *preserved_columns
    ) == row_multiset(origin.read(DIM_CUSTOMER), *preserved_columns)


def test_migration_accounts_for_every_row_and_requires_new_warehouse(origin, warehouse):
    migrate_star(origin, warehouse, JANUARY)
    unmigrated_df = warehouse.read(unmigrated_table(STAR.fact.table))
    migrated_count = warehouse.read(FACT_SALES).count()
    assert (
        0
        < migrated_count
        == origin.read(STAR.fact.table).count() - unmigrated_df.count()
    )
    orphans = (
        origin.read(STAR_CUSTOMER)
        .filter("segment IS NULL")
        .selectExpr("*", "'no_segment'")
    )
    assert row_multiset(
        warehouse.read(unmigrated_table(STAR_CUSTOMER))
    ) == row_multiset(orphans)
    customers = collect_dicts(warehouse.read(DIM_CUSTOMER))
    for unique_columns in ([CUSTOMER.key], CUSTOMER.columns):
        assert len(row_multiset(customers, *unique_columns)) == len(customers)
    with pytest.raises(FileExistsError):
        migrate_star(origin, warehouse, JANUARY)
