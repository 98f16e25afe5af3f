"""Helpers for cross-checking results by querying a warehouse's Parquet files with DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb


def run_duckdb(root: str, statement: str) -> tuple[list[str], list[dict]]:
    """Run a SQL statement on the tables in ``root`` and return the column names and rows."""
    column_types, rows = run_duckdb_with_types(root, statement)
    return list(column_types), rows


def run_duckdb_with_types(
    root: str, statement: str
) -> tuple[dict[str, str], list[dict]]:
    """Run a SQL statement on the tables in ``root`` and return each column's SQL type and the rows."""
    with duckdb.connect() as connection:
        for file in Path(root).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {file.stem} AS FROM read_parquet('{file}')"
            )
        result = connection.execute(statement)
        column_types = {
            name: str(sql_type) for name, sql_type, *_ in result.description
        }
        return column_types, [
            dict(zip(column_types, row, strict=True)) for row in result.fetchall()
        ]
