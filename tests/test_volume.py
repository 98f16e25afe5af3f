"""Loads avoid unnecessary shuffles, even with broadcast joins disabled."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date

import pytest

from tests.support.rows import JANUARY, row_multiset
from tests.support.volume import LINE_COUNT, measure_shuffles, generate_lines
from tillhouse import (
    NORMALIZED,
    STAR,
    Calendar,
    LoadSettings,
    Scope,
    Warehouse,
    run_load,
)
from tillhouse.model import FLAT_CUSTOMER
from tillhouse.operators.facts import (
    filter_complete_lines,
    get_fact_hot_keys,
    aggregate_keyed_sales,
)
from tillhouse.operators.upsert import get_latest_members
from tillhouse.plans.calendar import plan_calendar
from tillhouse.plans.facts import read_current_members
from tillhouse.plans.staging import stage_lines
from tillhouse.queries import routine
from tillhouse.queries.loads import read_sales_with_business_keys
from tillhouse.reports.wide import flatten_sales
from tillhouse.tables import DIM_CUSTOMER, DIM_DATE, FACT_SALES, LANDING_SALES

pytestmark = pytest.mark.usefixtures("without_broadcast")


@pytest.fixture(scope="module")
def first_load(spark, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("volume"))
    for model in (NORMALIZED, STAR):
        run_load(
            warehouse, model, generate_lines(spark), LoadSettings(JANUARY)
        ).raise_on_failure()
    return warehouse


@pytest.fixture
def loaded(first_load):
    return first_load.sandbox(*first_load.tables())


def test_replay_avoids_shuffling_deliveries_with_unchanged_members(spark, loaded):
    loaded_at_expr = "timestampadd(DAY, id div 50, timestamp_ntz '2026-02-01')"
    name_expr = "if(id div 50 BETWEEN 100 AND 149, 'Ada B', 'Ada')"
    customer_exprs = {"customer_id": "concat('C', id % 50)", "customer_name": name_expr}
    landing_df = generate_lines(spark, loaded_at=loaded_at_expr, **customer_exprs)
    with measure_shuffles(spark) as shuffle_metrics:
        run_load(
            loaded,
            NORMALIZED,
            landing_df,
            LoadSettings(per_delivery=True),
            only=["customer"],
        )
    versions = row_multiset(loaded.read(DIM_CUSTOMER), "customer_name", "is_current")
    assert versions == {("Ada", False): 50, ("Ada B", False): 50, ("Ada", True): 50}
    assert 0 < shuffle_metrics.rows < 5 * LINE_COUNT


def test_facts_from_last_run_skip_run_lookup_join(spark, loaded):
    loaded_at_expr = (
        "timestampadd(MONTH, if(id < 10, 0, 6), timestamp_ntz '2026-02-01')"
    )
    loaded.overwrite(
        LANDING_SALES,
        generate_lines(spark, loaded_at=loaded_at_expr).filter("line_id >= 3"),
    )
    facts = routine.load_new_lines(spark, loaded.root)
    with measure_shuffles(spark) as shuffle_metrics:
        counts_by_run = Counter(row[-1] for row in row_multiset(facts).elements())
    assert counts_by_run == {None: 3, 1: 7, 2: LINE_COUNT - 10}
    assert 0 < shuffle_metrics.rows < 4.5 * LINE_COUNT


def test_business_key_lookup_avoids_sort_merge_join(loaded, capsys):
    read_sales_with_business_keys(loaded).explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_flatten_sales_avoids_sort_merge_join(loaded, capsys):
    flatten_sales(loaded, STAR).explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_get_latest_members_aggregates_before_sorting(spark, capsys):
    get_latest_members(generate_lines(spark), FLAT_CUSTOMER).explain()
    assert "HashAggregate" in capsys.readouterr().out.rpartition("Sort ")[2]


def test_matching_few_corrections_does_not_shuffle_all_facts(spark, loaded):
    landing_df = generate_lines(
        spark, order_id="concat(if(id < 10, 'O', 'N'), id)", sales="7"
    )
    with measure_shuffles(spark) as shuffle_metrics:
        run_load(loaded, NORMALIZED, landing_df, scope=Scope.FACTS).raise_on_failure()
    facts = row_multiset(loaded.read_with_actions(FACT_SALES), "action", "revenue")
    assert facts == {
        ("updated", 7): 10,
        ("inserted", 7): LINE_COUNT - 10,
        ("kept", 10.5): LINE_COUNT - 10,
    }
    # The budget covers four lookups per line, plus comparing and partitioning old and new orders.
    assert 0 < shuffle_metrics.rows < 8.5 * LINE_COUNT


def test_sales_on_extended_calendar_dates_aggregate_without_extra_shuffle(
    spark, loaded
):
    loaded.apply(
        plan_calendar(loaded, DIM_DATE, Calendar(date(2022, 1, 1), date(2030, 12, 31)))
    )
    landing_df = generate_lines(spark, order_date="'1/4/2027'", ship_date="'1/5/2027'")
    with measure_shuffles(spark) as shuffle_metrics:
        run_load(loaded, NORMALIZED, landing_df, scope=Scope.FACTS).raise_on_failure()
    counts_by_date = row_multiset(loaded.read(FACT_SALES), "order_date_key")
    assert counts_by_date == {(20260105,): LINE_COUNT, (20270104,): LINE_COUNT}
    assert 0 < shuffle_metrics.rows < 6.5 * LINE_COUNT


def test_cost_column_is_not_shuffled_during_lookups(spark, loaded, scratch, capsys):
    fact = NORMALIZED.fact
    key_exprs = {"order_id": "'O1'", "customer_id": "'C1'", "product_id": "'P1'"}
    landing_df = scratch.keep(
        generate_lines(spark, profit="if(id < 2, '3', NULL)", **key_exprs)
    )
    lines = filter_complete_lines(stage_lines(landing_df), fact, Calendar())
    sales = aggregate_keyed_sales(
        lines, fact, read_current_members(loaded, fact), get_fact_hot_keys(lines, fact)
    )
    sales.explain("formatted")
    exchange_inputs = " ".join(
        re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    )
    assert "revenue#" in exchange_inputs and "cost#" not in exchange_inputs
    assert row_multiset(sales, "revenue", "profit", "cost") == {
        (10.5 * LINE_COUNT, 6, 15): 1
    }
