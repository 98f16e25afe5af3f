"""Independent DuckDB reference SQL for the queries, written against views named after the tables."""

from __future__ import annotations

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_SHARED_SQL_NAME = "shared_steps"

# New surrogate keys may be assigned in any order, so the reference SQL omits these columns.
COLUMNS_NOT_IN_SQL = {
    "backfill_customer_history": ("customer_key",),
    "generic_scd2_location": ("location_key",),
    "load_city_scd2": ("city_key",),
    "load_customer_scd2": ("customer_key",),
    "load_name_dimensions": ("member_key",),
    "load_product_scd2": ("product_key",),
    "load_subcategory_scd2": ("subcategory_key",),
    "merge_star_customer": ("customer_key",),
    "merge_star_location": ("location_key",),
    "merge_star_product": ("product_key",),
    "migrate_star_to_normalized": ("customer_key", "product_key", "city_key"),
    "replay_whole_warehouse": (
        "customer_key",
        "product_key",
        "city_key",
        "ship_mode_key",
    ),
    "stream_customer_scd2": ("customer_key",),
    "stream_star_product_merge": ("product_key",),
}

QUERIES_WITH_SQL = sorted(
    {file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir()} - {_SHARED_SQL_NAME}
)
QUERIES_WITH_FULL_SQL = [
    query for query in QUERIES_WITH_SQL if query not in COLUMNS_NOT_IN_SQL
]


def expected_sql(query_name: str) -> str:
    """Return the reference SQL for the named query, prefixed with the shared SQL steps."""
    shared_sql, query_sql = (
        (_SQL_DIR / f"{name}.sql").read_text("utf-8")
        for name in (_SHARED_SQL_NAME, query_name)
    )
    return f"{shared_sql}\nSELECT * FROM (\n{query_sql}\n)"
