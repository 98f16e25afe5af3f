"""Tests that approximate results stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import pytest

from tests.support.by_hand import trim_lines
from tests.support.duck import run_duckdb
from tests.support.messy import read_table
from tests.support.rows import collect_dicts
from tillhouse.queries.quality import approx_distinct_keys, approx_hot_keys
from tillhouse.queries.reports import approx_order_value_quantiles
from tillhouse.reports.sales import order_value_quantiles

ORDER_VALUES_SQL = """
    SELECT order_year, segment, list(value ORDER BY value) AS values FROM (
        SELECT year(day) AS order_year, segment, sum(revenue) AS value
        FROM star_sales
        JOIN star_customer USING (customer_key)
        JOIN generate_series(DATE '2022-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS days(day)
            ON strftime(day, '%Y%m%d')::BIGINT = order_date_key
        WHERE order_id IS NOT NULL AND revenue IS NOT NULL
        GROUP BY order_id, order_year, segment
    ) GROUP BY ALL
"""


@pytest.fixture(scope="module", params=["large", "messy", "empty"])
def root(request):
    return request.getfixturevalue(f"{request.param}_root")


@pytest.fixture(scope="module")
def lines(root):
    return trim_lines(read_table(root, "landing_sales"))


def test_approx_distinct_counts_are_within_five_percent(spark, root, lines):
    estimates = collect_dicts(approx_distinct_keys(spark, root))
    assert len(estimates) == 3 * len({line["loaded_at"] for line in lines})
    for row in estimates:
        column, loaded_at = row["column_name"], row["loaded_at"]
        delivery_values = [
            line[column] for line in lines if line["loaded_at"] == loaded_at
        ]
        cumulative_values = [
            line[column] for line in lines if line["loaded_at"] <= loaded_at
        ]
        assert row["line_count"] == len(delivery_values)
        for metric, values in (
            ("distinct_in_delivery", delivery_values),
            ("distinct_so_far", cumulative_values),
        ):
            assert row[metric] == pytest.approx(len(set(values) - {None}), rel=0.05)


def test_approx_hot_keys_includes_all_frequent_keys_and_no_rare_keys(
    spark, root, lines
):
    estimates = collect_dicts(approx_hot_keys(spark, root))
    assert all(row["total_lines"] == len(lines) for row in estimates)
    for column in ("customer_id", "product_id", "postal_code", "order_id"):
        counts = Counter(line[column] for line in lines if line[column] is not None)
        column_estimates = [row for row in estimates if row["column_name"] == column]
        hot_keys = {
            value for value, count in counts.items() if count >= len(lines) / 100
        }
        assert hot_keys <= {row["key_value"] for row in column_estimates}
        for row in column_estimates:
            assert counts[row["key_value"]] >= len(lines) / 200
            assert (
                abs(row["estimated_lines"] - counts[row["key_value"]])
                <= len(lines) / 200
            )


def test_order_value_quantiles_are_observed_values_within_rank_tolerance(spark, root):
    _, groups = run_duckdb(root, ORDER_VALUES_SQL)
    values_by_group = {
        (group["order_year"], group["segment"]): group["values"] for group in groups
    }
    estimates = collect_dicts(approx_order_value_quantiles(spark, root))
    assert len(estimates) == len(values_by_group)
    for row in estimates:
        values = values_by_group[row["order_year"], row["segment"]]
        assert row["orders"] == len(values)
        tolerance = len(values) / 200 + 1
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )


def test_quantiles_preserve_eighteen_digit_precision(spark):
    value = Decimal("12345678901234.5678")
    key_columns_sql = (
        "'O1' AS order_id, 1L AS customer_key, 20250101L AS order_date_key"
    )
    facts = spark.sql(f"SELECT {key_columns_sql}, {value} AS revenue")
    customers = spark.sql("SELECT 1L AS customer_key, 'Household' AS segment")
    assert order_value_quantiles(facts, customers).first()[-3:] == (value,) * 3
