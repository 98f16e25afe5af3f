"""Tests each landing data quality check on five lines against hand-computed results."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from tests.support.rows import (
    FEBRUARY,
    JANUARY,
    row_multiset,
    make_landing_df,
    make_line,
)
from tillhouse.quality import landing as checks


@pytest.fixture(scope="module")
def landed(spark):
    """Return a sale, its space-padded duplicate, a renamed customer and two intentionally invalid lines."""
    return make_landing_df(
        spark,
        make_line(),
        make_line(loaded_at=FEBRUARY, customer_name=" Ada "),
        make_line(
            loaded_at=FEBRUARY,
            order_id="O2",
            customer_name="Adele",
            ship_date="1/4/2026",
        ),
        make_line(
            order_id="O3", customer_id=None, customer_name=None, order_date="02/30/2026"
        ),
        make_line(
            order_id="O4",
            customer_id="C2",
            customer_name=" ",
            ship_date="1/1/2027",
            sales="$5",
        ),
    )


def test_quarantine_reports_all_violations_and_keeps_valid_lines(landed, warehouse):
    checks.quarantine_lines(warehouse, landed)
    violations = warehouse.read(checks.QUARANTINED_LINES).selectExpr(
        "line_id", "inline(problems)"
    )
    assert row_multiset(violations) == Counter(
        [
            (3, "ship_date", "ships_before_order", "1/4/2026"),
            (4, "customer_id", "missing", None),
            (4, "order_date", "bad_date", "02/30/2026"),
            (5, "ship_date", "outside_calendar", "1/1/2027"),
            (5, "sales", "bad_number", "$5"),
        ]
    )
    assert row_multiset(warehouse.read(checks.CLEAN_LINES), "line_id") == Counter(
        [(1,), (2,)]
    )


def test_profile_distinguishes_null_blank_and_padded_values(landed):
    assert row_multiset(checks.profile_columns(landed, ["customer_name"])) == Counter(
        [
            (JANUARY, "customer_name", 3, 1, 1, 1, 2, 3),
            (FEBRUARY, "customer_name", 2, 0, 0, 1, 2, 5),
        ]
    )


def test_duplicate_detection_ignores_padding(landed):
    assert row_multiset(checks.find_duplicate_lines(landed)) == Counter(
        [(1, 2, "O1", "P1", 2, 2)]
    )


def test_only_renamed_customer_has_key_conflict(landed):
    assert row_multiset(checks.find_key_conflicts(landed)) == Counter(
        [("customer", "C1", 2, 3, 2, 3)]
    )


def test_january_orders_in_february_delivery_are_late_arrivals(landed):
    month = date(2026, 1, 1)
    assert row_multiset(checks.summarize_arrival_lags(landed)) == Counter(
        [(JANUARY, month, 2, 0, 2, 23, 0), (FEBRUARY, month, 2, 2, 2, 54, 21)]
    )


def test_counts_ordered_and_shipped_lines_per_day(landed):
    active_days = checks.count_lines_per_day(landed).filter(
        "ordered_lines + shipped_lines > 0"
    )
    assert row_multiset(
        active_days, "date_key", "ordered_lines", "shipped_lines"
    ) == Counter([(20260104, 0, 1), (20260105, 4, 0), (20260107, 0, 3)])
