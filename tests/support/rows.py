"""Helpers for building small test inputs and collecting results."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.versions import END_OF_TIME
from tillhouse.sources.values import create_local_dataframe
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import LANDING_SALES, SOURCE_FIELDS, Table

JANUARY, FEBRUARY, MARCH, APRIL = (
    datetime(2026, month, 28, 2) for month in range(1, 5)
)

CURRENT_VERSION = (True, datetime(2022, 1, 1), END_OF_TIME)
EXPIRED_VERSION = (False, datetime(2021, 1, 1), datetime(2022, 1, 1))

# A valid order line. The customer and address are fictitious.
VALID_LINE = {
    "row_id": "1",
    "order_id": "O1",
    "order_date": "1/5/2026",
    "ship_date": "01/07/2026",
    "ship_mode": "Ground",
    "customer_id": "C1",
    "customer_name": "Ada",
    "segment": "Household",
    "country": "Veldrania",
    "city": "Ashby",
    "state": "North Fen",
    "postal_code": "01001",
    "region": "North",
    "product_id": "P1",
    "category": "Kitchen",
    "sub_category": "Cutlery",
    "product_name": "Fork",
    "sales": "10.5",
    "quantity": "2",
    "discount": "0.1",
    "profit": "3",
}


def make_line(**changed: object) -> dict:
    """Return a copy of ``VALID_LINE`` with the given fields overridden."""
    return VALID_LINE | changed


def make_landing_df(spark: SparkSession, *lines: dict) -> DataFrame:
    """Build a landing DataFrame, defaulting to sequential line IDs and a January load timestamp."""
    records = [
        {"line_id": n, "loaded_at": JANUARY} | line
        for n, line in enumerate(lines, start=1)
    ]
    columns = LANDING_SALES.schema.names
    return create_local_dataframe(
        spark,
        [[record[c] for c in columns] for record in records],
        LANDING_SALES.schema,
    )


def make_csv(*lines: dict, record_end: str = "\n") -> str:
    """Serialize the lines as CSV with a header, quoting fields only where needed."""

    def format_field(text: str | None) -> str:
        if text and any(char in text for char in ',"\r\n'):
            return '"' + text.replace('"', '""') + '"'
        return text or ""

    records = [
        SOURCE_FIELDS,
        *([format_field(line[name]) for name in SOURCE_FIELDS] for line in lines),
    ]
    return "".join(",".join(record) + record_end for record in records)


def overwrite_table(warehouse: Warehouse, table: Table, *rows: tuple) -> None:
    """Overwrite the table with the given rows."""
    warehouse.overwrite(
        table, create_local_dataframe(warehouse.spark, rows, table.schema)
    )


def collect_dicts(rows: DataFrame) -> list[dict]:
    """Collect the rows of a DataFrame as dictionaries."""
    return rows.toArrow().to_pylist()


def row_multiset(rows: DataFrame | list[dict], *columns: str) -> Counter:
    """Count occurrences of each row as a tuple of the given columns (all columns by default)."""
    rows = collect_dicts(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(_round_if_float(row[name]) for name in columns or row) for row in rows
    )


def _round_if_float(value: object) -> object:
    if isinstance(value, dict):
        return tuple(value.items())
    return float(f"{value:.10g}") if isinstance(value, float) else value
