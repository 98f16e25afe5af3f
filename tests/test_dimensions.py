"""Tests for SCD Type 1 and Type 2 loads, using explicit cases and a row-by-row reference."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest

from tests.support.by_hand import load_product_hierarchy, trim_lines
from tests.support.messy import read_table
from tests.support.rows import (
    EXPIRED_VERSION,
    CURRENT_VERSION,
    row_multiset,
    collect_dicts,
    overwrite_table,
)
from tillhouse import Dimension
from tillhouse.functions.versions import END_OF_TIME, VERSION_COLUMNS
from tillhouse.model import FLAT_CUSTOMER
from tillhouse.operators.history import apply_scd2
from tillhouse.operators.upsert import upsert
from tillhouse.plans.dimensions import append_members
from tillhouse.queries.dimensions import product_reparent_cascade
from tillhouse.queries.history import replay_product_loads
from tillhouse.sources.values import create_local_dataframe
from tillhouse.tables import STAR_CUSTOMER, Table

NOW = datetime(2027, 1, 1)
COLOUR_DIMENSION = Dimension("colour", Table("colours"), "key", ("id",), ("colour",))
HIERARCHY_TABLES = ("dim_names", "dim_subcategory", "dim_product")

# Maps each business key to (colours in its current target rows, colours in the source).
CASES = {
    "unchanged": (["red"], ["red"]),
    "changed": (["red"], ["blue"]),
    "new": ([], ["red"]),
    "absent": (["red"], []),
    "conflicting": (["red"], ["red", "blue"]),
    "settled": (["red", "blue"], ["red"]),
    "turns null": (["red"], [None]),
    "stays null": ([None], [None]),
    None: (["red"], ["blue"]),
}
CHANGES_WITHOUT_NULLS = [
    ("changed", "red", "expired"),
    ("changed", "blue", "inserted"),
    ("new", "red", "inserted"),
    ("conflicting", "red", "expired"),
    ("conflicting", "red", "inserted"),
    ("conflicting", "blue", "inserted"),
    ("settled", "blue", "expired"),
]


def tracked(spark, **options):
    current_rows = [
        (business_key, colour)
        for business_key, (colours, _) in CASES.items()
        for colour in colours
    ]
    target_rows = [(0, "new", "red", *EXPIRED_VERSION)] + [
        (n, *row, *CURRENT_VERSION) for n, row in enumerate(current_rows, 1)
    ]
    target_df = create_local_dataframe(
        spark,
        target_rows,
        "key bigint, id string, colour string, "
        "is_current boolean, effective_from timestamp_ntz, effective_to timestamp_ntz",
    )
    source_rows = [
        (business_key, colour)
        for business_key, (_, colours) in CASES.items()
        for colour in colours
    ]
    source_df = create_local_dataframe(spark, source_rows, "id string, colour string")
    return collect_dicts(
        apply_scd2(target_df, source_df, COLOUR_DIMENSION, NOW, 100, **options)
    )


def count_changes(rows):
    return row_multiset(
        [row for row in rows if row["action"] != "kept"], "id", "colour", "action"
    )


def test_scd2_uses_null_safe_equality_by_default(spark):
    null_changes = [
        ("turns null", "red", "expired"),
        ("turns null", None, "inserted"),
        (None, "red", "expired"),
        (None, "blue", "inserted"),
    ]
    assert count_changes(tracked(spark)) == Counter(
        CHANGES_WITHOUT_NULLS + null_changes
    )


def test_scd2_without_null_safe_equality_inserts_but_never_expires_on_nulls(spark):
    null_changes = [
        ("turns null", None, "inserted"),
        ("stays null", None, "inserted"),
        (None, "blue", "inserted"),
    ]
    assert count_changes(tracked(spark, null_safe=False)) == Counter(
        CHANGES_WITHOUT_NULLS + null_changes
    )


def test_new_version_starts_when_previous_version_expires(spark):
    assert set(row_multiset(tracked(spark), "action", *VERSION_COLUMNS)) == {
        ("kept", *CURRENT_VERSION),
        ("kept", *EXPIRED_VERSION),
        ("expired", False, CURRENT_VERSION[1], NOW),
        ("inserted", True, NOW, END_OF_TIME),
    }


def run_upsert(spark, target, source):
    dfs = (
        create_local_dataframe(spark, rows, "id int, a string, b string")
        for rows in (target, source)
    )
    return row_multiset(upsert(*dfs, on=["id"], update=["a"]))


def test_upsert_updates_only_specified_columns_of_all_matching_rows(spark):
    target = [
        (1, "old", "old"),
        (1, "older", "older"),
        (2, "old", "old"),
        (None, "old", "old"),
    ]
    source = [
        (1, None, "new"),
        (3, "new", "new"),
        (3, "newer", "newer"),
        (None, "new", "new"),
    ]
    assert run_upsert(spark, target, source) == Counter(
        [(1, None, "old", "updated"), (1, None, "older", "updated")]
        + [(*row, "kept") for row in target[2:]]
        + [(*row, "inserted") for row in source[1:]]
    )


def test_upsert_fails_if_several_source_rows_match_one_target_row(spark):
    with pytest.raises(Exception, match='Several source rows match {"id":1}'):
        run_upsert(
            spark, [(1, "old", "old")], [(1, "new", "new"), (1, "newer", "newer")]
        )


def test_append_members_treats_values_as_literals_and_applies_defaults(warehouse):
    # Synthetic SQL injection payload.
    name = "x'); DROP TABLE star_customer; --"
    overwrite_table(
        warehouse, STAR_CUSTOMER, (7, "C1", "Ada", "Household", *CURRENT_VERSION)
    )
    new_rows = [(name, "C1"), (name, "C1")]
    append_members(
        warehouse, FLAT_CUSTOMER, ["customer_name", "customer_id"], new_rows, NOW
    )
    appended_df = warehouse.read(STAR_CUSTOMER).filter("customer_key > 7")
    assert row_multiset(appended_df.drop("customer_key")) == {
        ("C1", name, None, True, NOW, END_OF_TIME): 2
    }
    assert len(row_multiset(warehouse.read(STAR_CUSTOMER), "customer_key")) == 3


@pytest.mark.parametrize("data", ["sample", "messy"])
def test_reparenting_subcategory_creates_new_product_versions(spark, request, data):
    root = request.getfixturevalue(f"{data}_root")
    tables = {name: read_table(root, name) for name in HIERARCHY_TABLES}
    load_product_hierarchy(tables, trim_lines(read_table(root, "landing_sales")))
    names_by_key = {
        row["member_key"]: row["member_name"] for row in tables["dim_names"]
    }
    hierarchy_paths = {
        row["subcategory_key"]: (
            row["subcategory_name"],
            names_by_key.get(row["category_key"]),
        )
        for row in tables["dim_subcategory"]
    }
    assert row_multiset(product_reparent_cascade(spark, root)) == Counter(
        (
            row["action"],
            row["product_key"] if row["action"] == "expired" else None,
            row["product_id"],
            row["product_name"],
            *hierarchy_paths.get(row["subcategory_key"], (None, None)),
        )
        for row in tables["dim_product"]
        if "action" in row
    )


@pytest.mark.parametrize("data", ["sample", "messy"])
def test_replay_matches_sequential_batch_loads(spark, request, data):
    root = request.getfixturevalue(f"{data}_root")
    expected = Counter()
    tables = {name: read_table(root, name) for name in HIERARCHY_TABLES}
    lines = trim_lines(read_table(root, "landing_sales"))
    for loaded_at in sorted({line["loaded_at"] for line in lines}):
        batch = [line for line in lines if line["loaded_at"] == loaded_at]
        for name, action_counts in load_product_hierarchy(tables, batch).items():
            rows = tables[f"dim_{name}"]
            row_counts = sum(row["is_current"] for row in rows), len(rows)
            expected[
                loaded_at,
                name,
                action_counts["inserted"],
                action_counts["expired"],
                *row_counts,
            ] += 1
    assert row_multiset(replay_product_loads(spark, root)) == expected
