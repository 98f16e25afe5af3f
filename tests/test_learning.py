"""Tests that evaluate the ML models on held-out data and check that they are deterministic."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from tests.support.duck import run_duckdb
from tests.support.messy import read_table
from tests.support.rows import row_multiset, collect_dicts
from tillhouse.learning.forecast import forecast_revenue
from tillhouse.learning.segments import cluster_by_behaviour
from tillhouse.learning.subcategories import suggest_subcategories
from tillhouse.queries.expected import expected_sql
from tillhouse.queries.reports import (
    cluster_customers,
    forecast_category_revenue,
    predict_product_subcategory,
)
from tillhouse.sources.values import create_local_dataframe

CUSTOMER_RFM_SQL = f"""
    SELECT customer_id, max(max(order_date)) OVER () - max(order_date) AS recency_days,
           count(DISTINCT order_id) AS orders, coalesce(sum(revenue), 0) AS revenue
    FROM ({expected_sql("flatten_normalized_sales")})
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id
"""
NEW_PRODUCTS_SQL = f"""
    SELECT product_id, product_name, sub_category AS landed_sub_category
    FROM ({expected_sql("stream_star_product_merge")}) WHERE prior_key IS NULL
"""


@pytest.mark.parametrize(
    ("data", "accuracy"), [("large", 0.7), ("sample", 0.3), ("messy", 0)]
)
def test_new_product_subcategory_predictions_meet_accuracy_threshold(
    spark, request, data, accuracy
):
    root = request.getfixturevalue(f"{data}_root")
    training_rows = [
        row
        for row in read_table(root, "star_product")
        if row["product_name"] is not None
    ]
    known_labels = {row["sub_category"] for row in training_rows} - {None}
    predictions = collect_dicts(predict_product_subcategory(spark, root))

    columns, new_products = run_duckdb(root, NEW_PRODUCTS_SQL)
    assert row_multiset(predictions, *columns) == row_multiset(new_products)
    assert all(row["predicted_sub_category"] in known_labels for row in predictions)
    assert all(0 <= row["confidence"] <= 1 for row in predictions)
    eval_rows = [
        row for row in predictions if row["landed_sub_category"] in known_labels
    ]
    correct_count = sum(
        row["predicted_sub_category"] == row["landed_sub_category"] for row in eval_rows
    )
    assert correct_count >= accuracy * len(eval_rows)
    assert row_multiset(predict_product_subcategory(spark, root)) == row_multiset(
        predictions
    )


@pytest.mark.parametrize(
    ("filed", "expected"),
    [
        ([("Fork", None), (None, "Pens")], (None, None)),
        ([("Fork", "Cutlery")], ("Cutlery", 1.0)),
        ([("", "")], ("", 1.0)),
    ],
)
def test_suggest_subcategories_with_minimal_or_no_training_data(spark, filed, expected):
    unlabeled_df = create_local_dataframe(
        spark, [("Spoon",), ("",), (None,)], "product_name string"
    )
    training_df = create_local_dataframe(
        spark, filed, "product_name string, sub_category string"
    )
    assert row_multiset(
        suggest_subcategories(unlabeled_df, training_df).drop("product_name")
    ) == {expected: 3}


def test_forecast_outperforms_prior_year_monthly_average(spark, large_root):
    _, monthly_rows = run_duckdb(large_root, expected_sql("monthly_revenue_growth"))
    actual = {
        (row["category"], row["order_month"]): row["revenue"] for row in monthly_rows
    }
    prior_year_revenue = Counter()
    for (category, month), revenue in actual.items():
        prior_year_revenue[category] += revenue * (month.year == 2024)
    training_categories = {
        category for category, month in actual if month.year < 2025
    } - {None}

    rows = collect_dicts(forecast_category_revenue(spark, large_root))
    assert row_multiset(rows, "category", "order_month", "actual_revenue") == Counter(
        (category, month, actual.get((category, month), 0))
        for category in training_categories
        for month in (date(2025, number, 1) for number in range(1, 12))
    )
    forecast_error = sum(
        abs(row["forecast_revenue"] - float(row["actual_revenue"])) for row in rows
    )
    baseline_error = sum(
        abs(prior_year_revenue[row["category"]] / 12 - row["actual_revenue"])
        for row in rows
    )
    assert forecast_error < baseline_error


def test_forecast_extrapolates_trend_and_seasonality_without_leakage(spark):
    history = [
        ("Garden", date(year, month, 1), Decimal((year - 2020) * month))
        for year in (2022, 2023, 2024)
        for month in range(1, 13)
    ]
    excluded = [
        ("Garden", date(2025, 1, 1), Decimal(10**6)),
        (None, date(2024, 1, 1), Decimal(50)),
    ]
    schema = "category string, order_month date, revenue decimal(28, 4)"
    rows = collect_dicts(
        forecast_revenue(
            create_local_dataframe(spark, history + excluded, schema), range(2022, 2025)
        )
    )
    forecast = {row["order_month"].month: row["forecast_revenue"] for row in rows}
    assert forecast == pytest.approx({month: 5 * month for month in range(1, 13)})


def test_forecast_is_zero_when_history_has_only_returns(spark):
    returns = [("Garden", date(2024, 1, 1), Decimal(-5))]
    monthly_df = create_local_dataframe(
        spark, returns, "category string, order_month date, revenue decimal"
    )
    assert row_multiset(
        forecast_revenue(monthly_df, range(2022, 2025)), "forecast_revenue"
    ) == {(0.0,): 12}


@pytest.mark.parametrize("data", ["large", "messy"])
def test_clusters_explain_most_of_the_variance(spark, request, data):
    root = request.getfixturevalue(f"{data}_root")
    rows = collect_dicts(cluster_customers(spark, root))
    columns, expected_rfm = run_duckdb(root, CUSTOMER_RFM_SQL)
    assert row_multiset(rows, *columns) == row_multiset(expected_rfm)

    features = np.log1p(
        [[max(float(row[name]), 0) for name in columns[1:]] for row in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    clusters = np.array([row["cluster"] for row in rows])
    cluster_points = [features[clusters == cluster] for cluster in set(clusters)]
    within_cluster_sse = sum(
        ((points - points.mean(axis=0)) ** 2).sum() for points in cluster_points
    )
    assert set(clusters) <= set(range(5))
    assert within_cluster_sse <= 0.4 * (features**2).sum()


def test_clusters_are_independent_of_partitioning(spark):
    activity = spark.range(300).selectExpr(
        "string(id) AS customer_id",
        "date_add(DATE '2025-01-01', int(id * 37 % 200)) AS last_order_date",
        "1 AS orders",
        "id * 11 % 97 - 20 AS revenue",
    )
    assert row_multiset(cluster_by_behaviour(activity)) == row_multiset(
        cluster_by_behaviour(activity.repartition(7))
    )


@pytest.mark.parametrize(
    "query", [cluster_customers, forecast_category_revenue, predict_product_subcategory]
)
def test_empty_warehouse_returns_no_rows(spark, empty_root, query):
    assert query(spark, empty_root).isEmpty()
