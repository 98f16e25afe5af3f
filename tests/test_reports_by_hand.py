"""Tests each report and audit on a warehouse of seven sales against hand-computed results."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support.messy import write_tables
from tests.support.rows import (
    EXPIRED_VERSION,
    JANUARY,
    CURRENT_VERSION,
    row_multiset,
    make_line,
)
from tillhouse.queries import history, quality, reports
from tillhouse.tables import get_table

# Order ID, product key, order date key, ship date key, discount, revenue and profit.
SALES = [
    ("O1", 1, 20240105, 20240107, "0", 10, 2),
    ("O1", 2, 20240105, 20240107, "0", 30, 6),
    ("O2", 1, 20250110, 20250111, "0.3", 20, -4),
    ("O2", 2, 20250110, 20250111, "0.3", 40, 10),
    ("O3", 1, 20250201, 20250207, "0", 5, 1),
    ("O3", 2, 20250201, 20250207, "0", 15, 3),
    ("O4", 9, 20250201, 20250201, "0", 7, 7),
]
FACTS = [
    (
        order_id,
        1,
        product_key,
        1,
        *date_keys,
        5,
        *map(Decimal, (1, discount, revenue, profit, revenue - profit)),
    )
    for order_id, product_key, *date_keys, discount, revenue, profit in SALES
]
# The last sale has a dangling product key and is missing from the star schema.
# The customer's version history has a gap.
TABLES = {
    "dim_names": [
        (1, "segment", "Household", *CURRENT_VERSION),
        (2, "segment", "Small Business", *CURRENT_VERSION),
        (3, "state", "Fen", *CURRENT_VERSION),
        (4, "category", "Kitchen", *CURRENT_VERSION),
        (5, "ship_mode", "Ground", *CURRENT_VERSION),
    ],
    "dim_city": [(1, "Ashby", "01001", 3, *CURRENT_VERSION)],
    "dim_subcategory": [(1, "Cutlery", 4, *CURRENT_VERSION)],
    "dim_product": [
        (1, "P1", "Fork", 1, *CURRENT_VERSION),
        (2, "P2", "Knife", 1, *CURRENT_VERSION),
    ],
    "dim_customer": [
        (1, "C1", "Ada", 1, *EXPIRED_VERSION),
        (2, "C1", "Ada", 2, True, datetime(2025, 1, 1), CURRENT_VERSION[2]),
    ],
    "fact_sales": FACTS,
    "star_customer": [(1, "C1", "Ada", "Small Business", *CURRENT_VERSION)],
    "star_product": [
        (key, f"P{key}", "Piece", "Kitchen", "Cutlery", *CURRENT_VERSION)
        for key in (1, 2)
    ],
    "star_location": [
        (1, "Veldrania", "North", "Fen", "Ashby", "01001", *CURRENT_VERSION)
    ],
    "star_sales": FACTS[:-1],
}

# Maps each query to a filter predicate followed by the expected rows.
EXPECTED = {
    reports.star_sales_cube: (
        "rollup_level IN (7, 15)",
        (7, 2024, None, None, None, 2, 1, 2, 40, 8, 32),
        (7, 2025, None, None, None, 4, 2, 4, 80, 10, 70),
        (15, None, None, None, None, 6, 3, 6, 120, 18, 102),
    ),
    reports.normalized_sales_rollup: (
        "depth < 3",
        (2, "Kitchen", "Cutlery", None, 6, 120, 18, 0.15),
        (1, "Kitchen", None, None, 6, 120, 18, 0.15),
        (0, None, None, None, 6, 120, 18, 0.15),
    ),
    reports.monthly_revenue_growth: (
        "true",
        ("Kitchen", date(2024, 1, 1), 40, 40, None, None),
        ("Kitchen", date(2025, 1, 1), 60, 60, 40, 0.5),
        ("Kitchen", date(2025, 2, 1), 20, 80, None, None),
    ),
    reports.daily_revenue_calendar: (
        "full_date BETWEEN '2024-01-05' AND '2024-01-07'",
        (date(2024, 1, 5), False, 40, 0, 40, 2, 40),
        (date(2024, 1, 6), True, 0, 0, 40, 2, 40),
        (date(2024, 1, 7), True, 0, 40, 40, 0, 0),
    ),
    reports.top_products_by_state: (
        "order_year = 2025",
        ("Fen", 2025, 1, "P2", 55, 0.6875),
        ("Fen", 2025, 2, "P1", 25, 0.3125),
    ),
    reports.shipping_delay: (
        "true",
        ("Ground", 2024, 1, 2, 0, 2.0, 2, 2, 2),
        ("Ground", 2025, 1, 4, 0, 3.5, 1, 6, 6),
    ),
    reports.discount_margin: (
        "true",
        ("Cutlery", "none", 4, 0, 60, 12, 0.2),
        ("Cutlery", "medium", 2, 1, 60, 6, 0.1),
    ),
    reports.segment_as_was_as_is: (
        "true",
        (2024, "Household", "Small Business", 2, 1, 40),
        (2025, "Household", "Small Business", 5, 1, 87),
    ),
    reports.customer_cohorts: (
        "true",
        (date(2024, 1, 1), 0, 1, 1, 1.0, 40),
        (date(2024, 1, 1), 12, 1, 1, 1.0, 60),
        (date(2024, 1, 1), 13, 1, 1, 1.0, 27),
    ),
    reports.product_pairs: ("true", ("P1", "P2", 3, 3, 3, 1.0)),
    reports.parameterized_sales_query: ("true", ("Veldrania", "Fen", 2, 4, 80, 10)),
    reports.flatten_normalized_sales: (
        "order_id = 'O4'",
        ("O4", date(2025, 2, 1), date(2025, 2, 1), "Ground", "C1", "Ada", "Household")
        + (None, None, None, None, "Ashby", "01001", "Fen", 1, 0, 7, 7, 0),
    ),
    history.facts_as_of_order_date: (
        "product_key = 1",
        ("O1", 20240105, 1, 1, 1, 1, False, 10),
        ("O2", 20250110, 1, 1, 2, 1, True, 20),
        ("O3", 20250201, 1, 1, 2, 1, True, 5),
    ),
    quality.audit_version_history: ("true", ("dim_customer", 2, "gap")),
    quality.audit_fact_references: (
        "dangling_rows + closed_rows > 0",
        ("fact_sales", "customer_key", 7, 0, 0, 7, 0),
        ("fact_sales", "product_key", 7, 1, 1, 0, 7),
    ),
    quality.reconcile_star_to_normalized: (
        "true",
        ("O4", None, "only_normalized", 1, 0, 7, 0),
    ),
    quality.reconcile_landing_to_facts: (
        "true",
        ("O1", JANUARY, 1, 2, 10.5, 2, 2, 40, -29.5, "restated"),
    ),
    quality.absent_products: ("true", ("P2", 2, "Knife", 3, 20250201, 85)),
}


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    tables = {
        name: [
            dict(zip(get_table(name).schema.names, row, strict=True)) for row in rows
        ]
        for name, rows in TABLES.items()
    }
    tables["landing_sales"] = [make_line(line_id=1, loaded_at=JANUARY)]
    return write_tables(tables, tmp_path_factory.mktemp("by_hand"))


@pytest.mark.parametrize("query", EXPECTED)
def test_report_matches_expected_rows(spark, root, query):
    predicate, *expected_rows = EXPECTED[query]
    assert row_multiset(query(spark, root).filter(predicate)) == Counter(expected_rows)
