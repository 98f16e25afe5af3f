"""Daily jobs never lose or duplicate rows, regardless of when they run."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from tests.support.rows import FEBRUARY, JANUARY, MARCH, row_multiset, make_line
from tillhouse import (
    NORMALIZED,
    STAR,
    Calendar,
    LoadSettings,
    append_rows,
    load_new_lines,
    reload_dropped_lines,
)
from tillhouse.plans.calendar import CalendarInUseError, plan_calendar, read_calendar
from tillhouse.plans.dropped import dropped_lines_table
from tillhouse.tables import DIM_DATE, STAR_SALES

NEXT_YEAR = {"order_date": "1/4/2027", "ship_date": "1/5/2027"}
WIDE_CALENDAR = Calendar(date(2022, 1, 1), date(2030, 12, 31))


def append_delivery(warehouse, loaded_at, *lines):
    append_rows(warehouse, "landing_sales", lines, loaded_at)


def get_dropped_orders(warehouse):
    return row_multiset(
        warehouse.read(dropped_lines_table(STAR.fact)), "order_id", "reason"
    )


@pytest.mark.parametrize("load_between", [False, True])
@pytest.mark.parametrize("model", [NORMALIZED, STAR], ids=lambda model: model.name)
def test_correction_replaces_original_sale(warehouse, model, load_between):
    append_delivery(warehouse, JANUARY, make_line(sales="100"))
    if load_between:
        load_new_lines(warehouse, model).raise_on_failure()
    append_delivery(
        warehouse, FEBRUARY, *[make_line(sales="45", customer_name="Ada B")] * 2
    )
    load_new_lines(warehouse, model).raise_on_failure()

    assert row_multiset(warehouse.read(model.fact.table), "revenue") == {(90,): 1}
    customers = warehouse.read(model.fact.foreign_keys[0].table).filter("is_current")
    assert row_multiset(customers, "customer_name") == {("Ada B",): 1}


def test_catch_up_load_keeps_sale_with_late_arriving_customer(warehouse):
    append_delivery(warehouse, JANUARY, make_line(segment=None))
    append_delivery(warehouse, FEBRUARY, make_line(order_id="O2"))
    load_new_lines(
        warehouse, NORMALIZED, LoadSettings(per_delivery=True)
    ).raise_on_failure()
    assert row_multiset(warehouse.read(NORMALIZED.fact.table), "order_id") == {
        ("O1",): 1,
        ("O2",): 1,
    }


def test_extended_calendar_persists_across_loads_and_cannot_orphan_facts(warehouse):
    warehouse.apply(plan_calendar(warehouse, DIM_DATE, WIDE_CALENDAR))
    append_delivery(warehouse, JANUARY, make_line(**NEXT_YEAR))
    load_new_lines(warehouse, STAR).raise_on_failure()
    assert row_multiset(warehouse.read(STAR_SALES), "order_date_key") == {
        (20270104,): 1
    }

    with pytest.raises(CalendarInUseError, match="star_sales has sales on 2027-01-05"):
        plan_calendar(warehouse, DIM_DATE, Calendar(date(2022, 1, 1), date(2027, 1, 4)))
    assert read_calendar(warehouse, DIM_DATE) == WIDE_CALENDAR
    minimal_calendar = Calendar(date(2027, 1, 4), date(2027, 1, 5))
    assert plan_calendar(warehouse, DIM_DATE, minimal_calendar).rows.count() == 2


def test_dropped_lines_are_retained_until_valid_and_never_overwrite_corrections(
    warehouse,
):
    out_of_range_lines = [
        make_line(order_id=order_id, sales="100", **NEXT_YEAR)
        for order_id in ("O1", "O2")
    ]
    append_delivery(
        warehouse,
        JANUARY,
        *out_of_range_lines,
        make_line(order_id=None),
        make_line(order_id="O3", product_id=None),
    )
    load_new_lines(warehouse, STAR).raise_on_failure()
    unrecoverable = Counter([(None, "order_id"), ("O3", "product")])
    assert get_dropped_orders(warehouse) == unrecoverable + Counter(
        [("O1", "date"), ("O2", "date")]
    )

    append_delivery(
        warehouse, FEBRUARY, make_line(order_id="O2", sales="90", **NEXT_YEAR)
    )
    load_new_lines(
        warehouse, STAR, LoadSettings(calendar=WIDE_CALENDAR)
    ).raise_on_failure()
    reload_dropped_lines(warehouse, STAR).raise_on_failure()
    assert row_multiset(warehouse.read(STAR_SALES), "order_id", "revenue") == {
        ("O1", 100): 1,
        ("O2", 90): 1,
    }
    assert get_dropped_orders(warehouse) == unrecoverable

    append_delivery(warehouse, MARCH, make_line(sales="lots"))
    assert load_new_lines(warehouse, STAR, LoadSettings(strict=True)).failure
    with pytest.raises(RuntimeError, match="Finish the load"):
        reload_dropped_lines(warehouse, STAR)
