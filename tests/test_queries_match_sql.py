"""Tests every query expressible in SQL against its reference SQL on three warehouses."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest

from tests.support.duck import run_duckdb_with_types
from tests.support.rows import row_multiset
from tillhouse import Warehouse
from tillhouse.queries import (
    dimensions,
    history,
    landing,
    loads,
    quality,
    reports,
    routine,
    streams,
)
from tillhouse.queries.expected import (
    QUERIES_WITH_SQL,
    COLUMNS_NOT_IN_SQL,
    expected_sql,
)
from tillhouse.tables import BY_ORDER_DAY, BY_ORDER_MONTH

BATCH_QUERIES = {
    name: getattr(module, name)
    for module in (landing, dimensions, loads, routine, history, quality, reports)
    for name in QUERIES_WITH_SQL
    if hasattr(module, name)
}
STREAM_QUERIES = {
    name: getattr(streams, name) for name in QUERIES_WITH_SQL if hasattr(streams, name)
}
SQL_TYPES = {
    "string": "VARCHAR",
    "bool": "BOOLEAN",
    "int32": "INTEGER",
    "int64": "BIGINT",
    "double": "DOUBLE",
    "date32[day]": "DATE",
    "timestamp[us]": "TIMESTAMP",
    "decimal128(18, 4)": "DECIMAL(18,4)",
    "decimal128(28, 4)": "DECIMAL(28,4)",
}


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def setting(request, spark):
    """Yield a session and a warehouse root. The messy case disables auto-broadcast to mimic a cluster.

    Messy facts are partitioned by day and sample facts by month, to suit their row counts.
    """
    session = spark.newSession()
    if request.param == "messy":
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with pytest.MonkeyPatch.context() as monkeypatch:
        if request.param == "sample":
            monkeypatch.setattr(
                Warehouse, "snapshot", partition_by_month(Warehouse.snapshot)
            )
        yield session, request.getfixturevalue(f"{request.param}_root")


def partition_by_month(snapshot):
    def snapshot_with_monthly_partitions(warehouse, table, **options):
        if table.partition_by == BY_ORDER_DAY:
            table = replace(table, partition_by=BY_ORDER_MONTH)
        return snapshot(warehouse, table, **options)

    return snapshot_with_monthly_partitions


@pytest.fixture(scope="module")
def batch_results(request, setting):
    """Yield a future per selected query. Planning dominates runtime, so several run concurrently."""
    selected_queries = {
        item.callspec.params["query"]: None
        for item in request.session.items
        if item.function is test_batch_query
    }
    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(
                lambda name: BATCH_QUERIES[name](*setting).toArrow(), query
            )
            for query in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", BATCH_QUERIES)
def test_batch_query(query, setting, batch_results):
    assert_matches_sql(query, batch_results[query].result(), root=setting[1])


@pytest.mark.parametrize("query", STREAM_QUERIES)
def test_stream_query(query, setting):
    assert_matches_sql(
        query, STREAM_QUERIES[query](*setting).toArrow(), root=setting[1]
    )


def test_every_reference_sql_statement_has_matching_query():
    assert sorted(BATCH_QUERIES | STREAM_QUERIES) == QUERIES_WITH_SQL


def assert_matches_sql(query, result, root):
    columns, expected = run_duckdb_with_types(root, expected_sql(query))
    rows = result.to_pylist()
    excluded_columns = COLUMNS_NOT_IN_SQL.get(query, ())
    assert row_multiset(rows, *columns) == row_multiset(expected)
    actual_schema = [
        (c.name, SQL_TYPES[str(c.type)])
        for c in result.schema
        if c.name not in excluded_columns
    ]
    assert actual_schema == list(columns.items())
    if result.column_names[0] in excluded_columns:
        assert_valid_surrogate_keys(rows, result.column_names[0])


def assert_valid_surrogate_keys(rows, key_column):
    """Assert that keys are unique, existing keys are unchanged and new keys exceed all existing ones."""
    existing_rows = [row for row in rows if row.get("prior_key") is not None]
    new_rows = [row for row in rows if row.get("prior_key") is None]
    max_existing_key = max((row[key_column] for row in existing_rows), default=0)
    assert len({row[key_column] for row in rows}) == len(rows)
    assert all(row[key_column] == row["prior_key"] for row in existing_rows)
    assert all(row[key_column] > max_existing_key for row in new_rows)
