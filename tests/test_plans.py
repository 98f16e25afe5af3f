"""Tests that physical plans read only the data they need and execute entirely in the JVM."""

from __future__ import annotations

import re

import pytest

from tillhouse import NORMALIZED, LoadSettings, Warehouse, landed_lines
from tillhouse.plans.facts import plan_fact
from tillhouse.plans.settings import Load
from tillhouse.queries import landing, quality, reports
from tillhouse.queries.loads import FACT_DIMENSIONS


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_staging_does_not_shuffle(spark, sample_root, plan_of):
    assert "Exchange" not in operators(
        plan_of(landing.stage_sales_lines(spark, sample_root))
    )


def test_quality_check_prunes_unused_columns(spark, sample_root, plan_of):
    (schema,) = re.findall(
        "ReadSchema: (.*)", plan_of(quality.late_arrivals(spark, sample_root))
    )
    assert re.findall(r"(\w+):", schema) == [
        "loaded_at",
        "order_id",
        "order_date",
        "sales",
    ]


def test_parameterized_filters_are_pushed_down(spark, sample_root, plan_of):
    plan = plan_of(reports.parameterized_sales_query(spark, sample_root))
    assert "GreaterThanOrEqual(order_date_key,20250101)" in plan
    assert "EqualTo(segment,Small Business)" in plan


def test_top_n_applies_window_group_limit_before_shuffle(spark, sample_root, plan_of):
    plan = plan_of(reports.top_products_by_state(spark, sample_root))
    assert operators(plan).count("WindowGroupLimit") == 2


def test_fact_load_shuffles_and_parses_once(spark, sample_root, scratch, plan_of):
    source = Warehouse(spark, sample_root)
    load = Load(
        source.sandbox(*FACT_DIMENSIONS), landed_lines(source), LoadSettings(), scratch
    )
    plan = plan_of(plan_fact(load, NORMALIZED.fact).rows)
    assert plan.count("hashpartitioning(order_id") == 1
    assert plan.count("[0-9]{4}") == 2


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize(
    "query",
    [
        quality.unmatched_fact_lookups,
        quality.audit_fact_references,
        reports.star_sales_cube,
        reports.daily_revenue_calendar,
        reports.product_pairs,
    ],
)
def test_large_tables_use_equi_joins_without_python_udfs(
    spark, sample_root, plan_of, query
):
    operator_names = " ".join(operators(plan_of(query(spark, sample_root))))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", operator_names)
