"""SCD Type 2 version columns for dimension rows: is_current, effective_from and effective_to."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

VERSION_COLUMNS = ("is_current", "effective_from", "effective_to")

# Sentinel effective_to value for the current version.
END_OF_TIME = datetime(9999, 12, 31, 23, 59, 59, 999000)


def timestamp_literal(time: datetime) -> Column:
    """Return a timestamp literal that is independent of the session and system time zones."""
    return F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


def validity_columns(start: Column, end: Column | None = None) -> dict[str, Column]:
    """Build version columns for a row effective from ``start``, current if ``end`` is null."""
    end = F.lit(None) if end is None else end
    return {
        "is_current": end.isNull(),
        "effective_from": start,
        "effective_to": F.coalesce(end, timestamp_literal(END_OF_TIME)),
    }


def expiry_columns(end: Column) -> dict[str, Column]:
    """Build version columns that expire an existing row at ``end``; a null ``end`` is a no-op."""
    return {
        "is_current": F.col("is_current") & end.isNull(),
        "effective_to": F.coalesce(end, "effective_to"),
    }


def format_timestamp_millis(column: str) -> Column:
    """Format a timestamp as a string with milliseconds, for clients that cannot handle year 9999.

    ``date_format`` would apply the session time zone and shift times during a DST transition.
    """
    text = F.col(column).cast("string")
    return F.concat(text.substr(1, 19), F.lit("."), F.rpad(text.substr(21, 3), 3, "0"))
