"""Append manually entered rows to any table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from tillhouse.model import MODELS, NAMES, Dimension
from tillhouse.plans.dimensions import append_members
from tillhouse.plans.ingest import land_lines
from tillhouse.plans.settings import utc_now
from tillhouse.sources.values import create_local_dataframe
from tillhouse.sources.warehouse import TableChange, Warehouse
from tillhouse.tables import LANDING_SALES, get_table

_DIMENSIONS_BY_TABLE = {
    step.table: step
    for model in MODELS.values()
    for step in (NAMES, *model.dimensions)
    if isinstance(step, Dimension)
}


def append_rows(
    warehouse: Warehouse,
    table_name: str,
    rows: Sequence[Mapping[str, object]],
    load_time: datetime | None = None,
) -> None:
    """Append rows exactly as given. The values are bound as data, and omitted columns are null.

    Landing table rows get new line_ids and form one delivery, which the next load processes.
    Dimension rows get new surrogate keys and are effective from ``load_time``.
    """
    table, load_time = get_table(table_name), load_time or utc_now()
    schema = table.schema or warehouse.snapshot(table, missing_ok=False).schema
    if unknown_cols := sorted(
        {name for row in rows for name in row} - set(schema.names)
    ):
        raise ValueError(f"{table_name} has no column {', '.join(unknown_cols)}")
    if table == LANDING_SALES:
        rows = [
            {**row, "line_id": i, "loaded_at": load_time} for i, row in enumerate(rows)
        ]
    values = [[row.get(name) for name in schema.names] for row in rows]

    if table in _DIMENSIONS_BY_TABLE:
        append_members(
            warehouse, _DIMENSIONS_BY_TABLE[table], schema.names, values, load_time
        )
    elif table == LANDING_SALES:
        land_lines(warehouse, create_local_dataframe(warehouse.spark, values, schema))
    else:
        warehouse.apply(
            TableChange(
                table,
                create_local_dataframe(warehouse.spark, values, schema),
                appends=True,
            )
        )
