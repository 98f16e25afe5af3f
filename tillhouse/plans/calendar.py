"""The date dimension, which determines the date range for which sales are loaded."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillhouse.functions.actions import INSERTED, with_action
from tillhouse.functions.calendar import DEFAULT_CALENDAR, Calendar
from tillhouse.model import MODELS
from tillhouse.sources.warehouse import TableChange, Warehouse
from tillhouse.tables import Table


class CalendarInUseError(ValueError):
    """Raised when a calendar change would remove dates that fact rows reference."""


def read_calendar(
    warehouse: Warehouse, table: Table, default: Calendar | None = None
) -> Calendar:
    """Return a date dimension's range, or ``default`` (else 2022 to 2026) if it has no rows."""
    if warehouse.has(table):
        first_day, last_day = (
            warehouse.read(table).agg(F.min("full_date"), F.max("full_date")).first()
        )
        if first_day:
            return Calendar(first_day, last_day)
    return default or DEFAULT_CALENDAR


def plan_calendar(
    warehouse: Warehouse, table: Table, calendar: Calendar | None = None
) -> TableChange:
    """Plan a date dimension load for ``calendar``, defaulting to the existing date range.

    Raises ``CalendarInUseError`` if the change would orphan any fact rows.
    """
    current_calendar = read_calendar(warehouse, table, calendar)
    target_calendar = calendar or current_calendar
    if (
        target_calendar.first_day > current_calendar.first_day
        or target_calendar.last_day < current_calendar.last_day
    ):
        removed_dates_df = current_calendar.days(warehouse.spark).filter(
            ~target_calendar.covers(F.col("full_date"))
        )
        for fact in (
            model.fact for model in MODELS.values() if model.fact.dates == table
        ):
            date_keys = F.explode(F.array("order_date_key", "ship_date_key")).alias(
                "date_key"
            )
            referenced_keys_df = warehouse.read(fact.table, missing_ok=True).select(
                date_keys
            )
            if conflict := referenced_keys_df.join(
                F.broadcast(removed_dates_df), "date_key"
            ).first():
                raise CalendarInUseError(
                    f"{fact.table.name} has sales on {conflict.full_date}"
                )
    return TableChange(
        table, with_action(target_calendar.days(warehouse.spark), INSERTED)
    )
