"""Tests that the Bloom filter has no false negatives and its false positives don't affect results."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.support.rows import row_multiset
from tests.support.volume import LINE_COUNT, measure_shuffles, generate_lines
from tillhouse import STAR, Scope, run_load
from tillhouse.operators.bloom import split_candidates
from tillhouse.plans.dropped import dropped_lines_table, quarantine_dropped_lines


def test_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(LINE_COUNT).selectExpr("nullif(id, 0) AS key")
    members_df = spark.range(100).selectExpr("CAST(nullif(id, 0) AS int) AS key")
    candidates, non_candidates = map(
        row_multiset, split_candidates(df, members_df, ["key"])
    )
    assert candidates + non_candidates == row_multiset(df)
    assert candidates >= row_multiset(members_df) and len(candidates) < 110


@pytest.mark.usefixtures("without_broadcast")
def test_quarantining_few_lines_avoids_full_shuffle(spark, warehouse, scratch):
    run_load(
        warehouse, STAR, generate_lines(spark), scope=Scope.DIMENSIONS
    ).raise_on_failure()
    landing_df = scratch.keep(
        generate_lines(spark, product_id="if(id < 5, 'new', 'P1')")
    )
    with measure_shuffles(spark) as shuffle_metrics:
        assert quarantine_dropped_lines(warehouse, STAR.fact, landing_df) == 5
    assert 0 < shuffle_metrics.rows < LINE_COUNT / 2
    assert row_multiset(warehouse.read(dropped_lines_table(STAR.fact))) == row_multiset(
        landing_df.filter("line_id < 5").selectExpr("*", "'product' AS reason")
    )


def test_saturated_filter_quarantines_same_lines(spark, warehouse, monkeypatch):
    monkeypatch.setattr("tillhouse.operators.bloom._WORDS", 1)
    run_load(
        warehouse, STAR, generate_lines(spark), scope=Scope.DIMENSIONS
    ).raise_on_failure()
    quarantine_dropped_lines(
        warehouse, STAR.fact, generate_lines(spark, product_id="concat('P', id)")
    )
    quarantined = row_multiset(
        warehouse.read(dropped_lines_table(STAR.fact)), "line_id", "reason"
    )
    assert quarantined == Counter(
        (line_id, "product") for line_id in range(47, LINE_COUNT)
    )


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize(
    ("words", "resent", "most"), [(1 << 19, 30, 1.5), (1, 210, 3.5)]
)
def test_resent_orders_are_matched_by_order_id(
    spark, warehouse, monkeypatch, words, resent, most
):
    monkeypatch.setattr("tillhouse.operators.bloom._WORDS", words)
    order_id_expr = "concat('O', id div 20)"
    run_load(
        warehouse, STAR, generate_lines(spark, order_id=order_id_expr)
    ).raise_on_failure()
    corrections_df = generate_lines(spark, order_id=order_id_expr, sales="7").filter(
        f"line_id < {resent}"
    )
    with measure_shuffles(spark) as shuffle_metrics:
        run_load(warehouse, STAR, corrections_df, scope=Scope.FACTS).raise_on_failure()
    facts = row_multiset(
        warehouse.read_with_actions(STAR.fact.table), "action", "revenue"
    )
    assert facts == {("updated", 7): resent, ("kept", 10.5): LINE_COUNT - resent}
    # Rewriting the day's facts shuffles them once; only a saturated filter adds more shuffling.
    assert 0 < shuffle_metrics.rows < most * LINE_COUNT
