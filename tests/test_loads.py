"""Tests for the load job across multiple runs: reloads, failures, restarts and backfills."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support.rows import (
    FEBRUARY,
    JANUARY,
    MARCH,
    CURRENT_VERSION,
    row_multiset,
    collect_dicts,
    make_landing_df,
    make_line,
    overwrite_table,
)
from tillhouse import (
    NORMALIZED,
    STANDALONE_STAR,
    STAR,
    Calendar,
    LoadSettings,
    Scope,
    Warehouse,
    create_tables,
    load_in_turn,
    run_load,
    run_sql,
)
from tillhouse.plans.facts import ambiguous_table, malformed_table, merge_by_order
from tillhouse.plans.runs import LOAD_LOG, LoadFailedError
from tillhouse.plans.settings import Load
from tillhouse.reports.wide import flatten_sales
from tillhouse.tables import (
    BY_ORDER_MONTH,
    DIM_CUSTOMER,
    DIM_NAMES,
    DIM_SUBCATEGORY,
    FACT_SALES,
)

TABLES = list({step.table: None for step in NORMALIZED.steps})
INITIAL_LINES = (
    make_line(),
    make_line(order_id="O0", order_date="3/1/2024", ship_date="3/2/2024"),
)


@pytest.fixture(scope="module")
def first_load(spark, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("loaded"))
    landing = make_landing_df(spark, *INITIAL_LINES)
    run_load(warehouse, NORMALIZED, landing, LoadSettings(JANUARY)).raise_on_failure()
    return warehouse


@pytest.fixture
def loaded(first_load):
    """Return an isolated warehouse with one sale from 2024 and one from 2026."""
    return first_load.sandbox(*TABLES)


def get_load_statuses(report):
    return {result.table_name: result.status for result in report.results}


def get_table_versions(warehouse):
    return {table.name: warehouse.snapshot(table).version for table in TABLES}


def test_reload_is_idempotent(spark, first_load, loaded):
    run_load(
        loaded, NORMALIZED, make_landing_df(spark, *INITIAL_LINES)
    ).raise_on_failure()
    for table in TABLES:
        assert row_multiset(loaded.read(table)) == row_multiset(first_load.read(table))


def test_updated_fact_keeps_original_dimension_version(spark, loaded):
    lines = [
        make_line(customer_name="Ada B", sales="99"),
        make_line(customer_name="Ada B", order_id="O2"),
    ]
    report = run_load(
        loaded, NORMALIZED, make_landing_df(spark, *lines), only=["customer", "sales"]
    )

    assert [(r.inserted, r.updated, r.expired) for r in report.results] == [
        (1, 0, 1),
        (1, 1, 0),
    ]
    sales = flatten_sales(loaded, NORMALIZED)
    assert row_multiset(sales, "order_id", "customer_name", "revenue") == Counter(
        [
            ("O0", "Ada", Decimal("10.5")),
            ("O1", "Ada", 99),
            ("O2", "Ada B", Decimal("10.5")),
        ]
    )


@pytest.mark.parametrize(
    ("period", "neighbour", "partition"),
    [
        (BY_ORDER_MONTH, "2/1/2026", "partition=202601"),
        (None, "1/6/2026", "order_date_key=20260105"),
    ],
)
def test_update_rewrites_only_affected_partition(
    spark, loaded, period, neighbour, partition
):
    if period:
        loaded.refile(FACT_SALES, period)
    files = []
    for line in (make_line(order_id="O2", order_date=neighbour), make_line(sales="99")):
        run_load(loaded, NORMALIZED, make_landing_df(spark, line), scope=Scope.FACTS)
        files.append(set(loaded.read(FACT_SALES).inputFiles()))
    assert len(files[0]) == 3
    assert [file.split("/")[-2] for file in files[0] ^ files[1]] == [partition] * 2


def test_fact_date_range_filter_prunes_partitions(loaded, capsys):
    statement = "SELECT order_id FROM fact_sales WHERE order_date_key BETWEEN ? AND ?"
    sales = run_sql(loaded, statement, [20260101, 20260131])
    sales.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*order_date_key\S+ >= 20260101", capsys.readouterr().out
    )
    assert row_multiset(sales) == {("O1",): 1}


@pytest.mark.parametrize(
    ("options", "untouched"),
    [
        ({"scope": Scope.DIMENSIONS}, {"fact_sales"}),
        ({"scope": Scope.FACTS}, {table.name for table in TABLES} - {"fact_sales"}),
        (
            {"skip": ["city", "product", "sales"]},
            {"dim_city", "dim_product", "fact_sales"},
        ),
    ],
    ids=["dimensions", "facts", "skips"],
)
def test_tables_excluded_from_load_are_unchanged(spark, loaded, options, untouched):
    before = {table: loaded.snapshot(table) for table in TABLES}
    new_line = make_line(
        order_id="O2", customer_id="C2", product_id="P2", city="Brill", segment="Trade"
    )
    run_load(
        loaded, NORMALIZED, make_landing_df(spark, new_line), **options
    ).raise_on_failure()
    assert {t.name for t in TABLES if loaded.snapshot(t) == before[t]} == untouched


def test_expired_version_files_are_not_rewritten(spark, loaded):
    expired_files = []
    for name in ("Ada B", "Ada C"):
        run_load(
            loaded,
            NORMALIZED,
            make_landing_df(spark, make_line(customer_name=name)),
            only=["customer"],
        )
        expired_files.append(set(loaded.read(DIM_CUSTOMER, ["false"]).inputFiles()))
    assert expired_files[0] < expired_files[1]
    assert row_multiset(
        loaded.read(DIM_CUSTOMER), "customer_name", "is_current"
    ) == Counter([("Ada", False), ("Ada B", False), ("Ada C", True)])


def test_load_stops_on_failure_and_resumes_on_restart(spark, loaded, scratch):
    changed_line = make_line(
        order_id="O2", customer_name="Ada B", sub_category="Knives"
    )
    landing = scratch.keep(make_landing_df(spark, changed_line))
    failing_df = landing.withColumn(
        "product_name", F.raise_error(F.lit("bad disk")).cast("string")
    )
    before = get_table_versions(loaded)
    failed_report = run_load(
        loaded, NORMALIZED, failing_df, LoadSettings(FEBRUARY), run_id="nightly"
    )

    assert list(get_load_statuses(failed_report).values()) == ["success"] * 9 + [
        "failed",
        "pending",
        "pending",
    ]
    unchanged = {
        name
        for name, version in get_table_versions(loaded).items()
        if version == before[name]
    }
    assert unchanged == {"dim_product", "dim_customer", "fact_sales"}
    with pytest.raises(LoadFailedError, match="bad disk"):
        failed_report.raise_on_failure()

    subcategory_snapshot = loaded.snapshot(DIM_SUBCATEGORY)
    reopened = Warehouse(spark, loaded.root)
    retry_report = run_load(
        reopened, NORMALIZED, landing, LoadSettings(MARCH), run_id="nightly"
    )

    assert (
        list(get_load_statuses(retry_report).values())
        == ["finished_earlier"] * 9 + ["success"] * 3
    )
    assert loaded.snapshot(DIM_SUBCATEGORY) == subcategory_snapshot
    assert row_multiset(loaded.read(DIM_CUSTOMER), "effective_from") == Counter(
        [(JANUARY,), (FEBRUARY,)]
    )
    assert ("O2", "Knives") in row_multiset(
        flatten_sales(loaded, NORMALIZED), "order_id", "sub_category"
    )
    product_log = loaded.read(LOAD_LOG).filter("table_name = 'product'")
    assert row_multiset(product_log, "attempt", "status", "inserted") == Counter(
        [(1, "failed", None), (2, "success", 1)]
    )


@pytest.mark.parametrize("option", ["only", "skip"])
def test_unknown_table_fails_before_loading(spark, loaded, option):
    before = get_table_versions(loaded)
    report = run_load(
        loaded, NORMALIZED, make_landing_df(spark), **{option: ["city", "invoice"]}
    )
    assert get_load_statuses(report) == {"invoice": "failed"}
    assert "invoice: The normalized model has no such table" in report.summary()
    assert get_table_versions(loaded) == before


@pytest.mark.parametrize(
    ("strict", "status", "facts"), [(True, "failed", 2), (False, "success", 3)]
)
def test_malformed_lines_are_recorded_and_fail_strict_load(
    spark, loaded, strict, status, facts
):
    landing = make_landing_df(
        spark, make_line(order_id="O2"), make_line(order_id="O2", sales="$12")
    )
    report = run_load(
        loaded, NORMALIZED, landing, LoadSettings(strict=strict), scope=Scope.FACTS
    )
    assert get_load_statuses(report) == {"sales": status}
    assert loaded.read(FACT_SALES).count() == facts
    assert row_multiset(
        loaded.read(malformed_table(NORMALIZED.fact)), "line_id", "sales"
    ) == {(2, "$12"): 1}


def test_dangling_foreign_key_is_not_assigned_to_new_member(spark, warehouse):
    overwrite_table(
        warehouse, DIM_CUSTOMER, (1, "C1", "Ada", 1_000_000, *CURRENT_VERSION)
    )
    run_load(
        warehouse, NORMALIZED, make_landing_df(spark, make_line()), only=["segment"]
    )
    assert warehouse.read(DIM_NAMES).first().member_key > 1_000_000


def test_merge_by_order_quarantines_ambiguous_orders(spark, loaded, scratch):
    redated_order = {"order_id": "O0", "order_date": "1/1/2025", "sales": "7"}
    landing = make_landing_df(
        spark,
        make_line(**redated_order),
        make_line(sales="1"),
        make_line(ship_date="1/9/2026"),
    )
    outcomes = merge_by_order(
        Load(loaded, landing, LoadSettings(), scratch), NORMALIZED.fact
    )

    assert row_multiset(outcomes) == Counter(
        [("O0", "updated", 1), ("O1", "ambiguous", 2)]
    )
    assert row_multiset(
        loaded.read(FACT_SALES), "order_id", "order_date_key", "revenue"
    ) == Counter([("O0", 20240301, 7), ("O1", 20260105, Decimal("10.5"))])
    assert row_multiset(loaded.read(ambiguous_table(NORMALIZED.fact)), "order_id") == {
        ("O1",): 2
    }


def test_new_star_schema_loads_with_custom_calendar(spark, warehouse):
    settings = LoadSettings(calendar=Calendar(date(2026, 1, 1), date(2026, 1, 31)))
    create_tables(warehouse, STANDALONE_STAR, settings.calendar)
    run_load(
        warehouse, STANDALONE_STAR, make_landing_df(spark, *INITIAL_LINES), settings
    )
    statement = """
        SELECT order_id, day_name FROM f_sales
        JOIN d_ship_mode USING (ship_mode_key) JOIN d_date ON date_key = order_date_key
        WHERE ship_mode = :mode
    """
    assert row_multiset(run_sql(warehouse, statement, {"mode": "Ground"})) == {
        ("O1", "Mon"): 1
    }
    # Synthetic SQL injection attempt.
    assert run_sql(warehouse, statement, {"mode": "' OR '' = '"}).isEmpty()

    create_tables(warehouse, STANDALONE_STAR)
    assert warehouse.read(STANDALONE_STAR.fact.table).isEmpty()


def test_per_delivery_load_fails_for_model_without_history(spark, warehouse):
    settings = LoadSettings(per_delivery=True)
    report = run_load(
        warehouse,
        STAR,
        make_landing_df(spark, make_line()),
        settings,
        only=["customer"],
    )
    assert "keeps no history" in report.failure.error


def test_backfill_matches_sequential_delivery_loads(spark, messy_root):
    source = Warehouse(spark, messy_root)
    existing_tables = [table for table in TABLES if source.has(table)]
    backfilled = source.sandbox(*existing_tables)
    sequential = source.sandbox(*existing_tables)
    landing = spark.read.parquet(f"{messy_root}/landing_sales.parquet")
    run_load(
        backfilled, NORMALIZED, landing, LoadSettings(per_delivery=True)
    ).raise_on_failure()
    load_in_turn(sequential, NORMALIZED, landing, LoadSettings())
    assert dereference_surrogate_keys(backfilled) == dereference_surrogate_keys(
        sequential
    )


def dereference_surrogate_keys(warehouse):
    """Return each table's rows with surrogate keys replaced by the rows they reference.

    New keys are assigned in arbitrary order. If one load inserts conflicting versions, a fact
    may reference any of them, so fact references keep only the business key and `effective_from`.
    """
    rows_by_table = {
        DIM_NAMES: {
            row.pop("member_key"): row
            for row in collect_dicts(warehouse.read(DIM_NAMES))
        }
    }
    for dimension in (step for step in NORMALIZED.dimensions if step.foreign_keys):
        parent, dimension_rows = dimension.parent, collect_dicts(
            warehouse.read(dimension.table)
        )
        for row in dimension_rows:
            row[parent.column] = str(
                rows_by_table[parent.table].get(row[parent.column])
            )
        rows_by_table[dimension.table] = {
            row.pop(dimension.key): row for row in dimension_rows
        }
    facts = collect_dicts(warehouse.read(FACT_SALES))
    for fact in facts:
        for foreign_key in NORMALIZED.fact.foreign_keys:
            version = rows_by_table[foreign_key.table].get(fact[foreign_key.column], {})
            compared_columns = (*foreign_key.stored_as, "effective_from")
            fact[foreign_key.column] = tuple(map(version.get, compared_columns))
    return [
        row_multiset(facts),
        *(row_multiset(list(by_key.values())) for by_key in rows_by_table.values()),
    ]
