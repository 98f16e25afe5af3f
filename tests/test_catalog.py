"""Tests that ad-hoc SQL is read-only and manual inserts go through ``append_rows``."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.support.rows import (
    JANUARY,
    CURRENT_VERSION,
    row_multiset,
    make_landing_df,
    make_line,
    overwrite_table,
)
from tillhouse import append_rows, run_sql
from tillhouse.plans.catalog import ReadOnlyError
from tillhouse.tables import LANDING_SALES, STAR_CUSTOMER, Table


@pytest.mark.parametrize(
    "statement",
    [
        "INSERT OVERWRITE star_customer SELECT * FROM star_customer WHERE false",
        "WITH c AS (SELECT * FROM star_customer) INSERT INTO star_customer SELECT * FROM c",
        "FROM star_customer INSERT INTO star_customer SELECT *",
        "/* show */ TRUNCATE TABLE star_customer",
        "EXECUTE IMMEDIATE 'INSERT INTO star_customer TABLE star_customer'",
        "EXPLAIN EXECUTE IMMEDIATE 'INSERT INTO star_customer TABLE star_customer'",
    ],
)
def test_rejects_write_statements(warehouse, tmp_path, statement):
    overwrite_table(
        warehouse, STAR_CUSTOMER, (1, "C1", "Ada", "Household", *CURRENT_VERSION)
    )
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(ReadOnlyError):
        run_sql(warehouse.sandbox(STAR_CUSTOMER), statement)
    assert set(tmp_path.rglob("*")) == paths_before


def test_lists_and_queries_tables_without_leaking_views(spark, warehouse):
    warehouse.create(STAR_CUSTOMER)
    assert ("star_customer",) in row_multiset(
        run_sql(warehouse, "SHOW TABLES"), "tableName"
    )
    assert row_multiset(run_sql(warehouse, "SELECT count(*) FROM star_customer;")) == {
        (0,): 1
    }
    assert run_sql(warehouse, "EXPLAIN FORMATTED TABLE star_customer").count() == 1
    assert not spark.catalog.tableExists("star_customer")


def test_appends_lines_as_batch_with_higher_line_ids(spark, warehouse):
    landing_df = make_landing_df(spark, make_line(line_id=7)).selectExpr(
        "*", "'a.csv' AS file_name"
    )
    warehouse.overwrite(LANDING_SALES, landing_df)
    append_rows(warehouse, "landing_sales", [{"sales": " N/A'; --"}] * 2, JANUARY)
    assert row_multiset(
        warehouse.read(LANDING_SALES), "line_id", "sales", "file_name"
    ) == Counter([(7, "10.5", "a.csv"), (8, " N/A'; --", None), (9, " N/A'; --", None)])


def test_appends_rows_to_dimensions_and_plain_tables(spark, warehouse):
    append_rows(warehouse, "star_customer", [{"customer_id": "C1"}], JANUARY)
    customer = warehouse.read(STAR_CUSTOMER).drop("effective_to").first()
    assert customer.customer_key > 0 and customer[1:] == (
        "C1",
        None,
        None,
        True,
        JANUARY,
    )

    warehouse.overwrite(Table("plain"), spark.range(1))
    append_rows(warehouse, "plain", [{"id": 5}])
    assert row_multiset(warehouse.read(Table("plain"))) == {(0,): 1, (5,): 1}
    with pytest.raises(ValueError, match="plain has no column key"):
        append_rows(warehouse, "plain", [{"key": 5}])
