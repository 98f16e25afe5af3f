"""Load settings and planning context."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tillhouse.functions.calendar import Calendar
from tillhouse.operators.lookup import HotKeys
from tillhouse.sources.scratch import ScratchDir
from tillhouse.sources.warehouse import Warehouse


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the warehouse's timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class LoadSettings:
    """Settings for one load.

    Attributes:
        load_time: when expired versions end and new ones begin. Using one timestamp for the
            whole load avoids gaps between versions.
        calendar: the date range of the date dimension; defaults to its existing range. Order and
            ship dates must fall within the stored calendar.
        strict: fail the fact load on a malformed date or number instead of reading it as null.
        null_safe: whether null equals null when versions are compared.
        latest_wins: use only the latest delivery for a sale or member that appears in several.
            Otherwise all lines of a sale are summed, and every distinct attribute combination
            becomes a current version.
        per_delivery: backfill missed runs. The result is equivalent to one load per delivery,
            oldest first, each at the delivery's ``loaded_at``. The deliveries must therefore be
            later than the last load.
    """

    load_time: datetime = field(default_factory=utc_now)
    calendar: Calendar | None = None
    strict: bool = False
    null_safe: bool = True
    per_delivery: bool = False
    latest_wins: bool = False

    def __post_init__(self) -> None:
        if self.per_delivery and not self.null_safe:
            raise ValueError(
                "A load per delivery always compares null as equal to null"
            )


@dataclass(frozen=True)
class Load:
    """Context for planning a table change. ``hot_keys`` holds the landed lines' skewed keys."""

    warehouse: Warehouse
    landing: DataFrame
    settings: LoadSettings
    scratch: ScratchDir
    hot_keys: HotKeys | None = None
