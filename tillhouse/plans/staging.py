"""Staging: trimmed and typed views of the landed lines, and the work tables built from them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import with_cost
from tillhouse.functions.parsing import is_valid_amount, parse_amount, parse_date
from tillhouse.model import Fact
from tillhouse.operators.facts import preaggregate
from tillhouse.sources.warehouse import TableChange, Warehouse
from tillhouse.tables import (
    CUSTOMER_FIELDS,
    DATE_FIELDS,
    LANDING_SALES,
    LOCATION_FIELDS,
    MEASURES,
    NUMBER_FIELDS,
    PRODUCT_FIELDS,
    SOURCE_FIELDS,
    Table,
)

# Source columns for each dimension and for the sales fact.
STAR_SOURCES = {
    "customer": CUSTOMER_FIELDS,
    "product": PRODUCT_FIELDS,
    "location": LOCATION_FIELDS,
    "ship_mode": ("ship_mode",),
}
HIERARCHY_SOURCES = {
    "country": ("country",),
    "city": ("city", "postal_code", "state"),
    "category": ("category",),
    "subcategory": ("sub_category", "category"),
    "segment": ("segment",),
}
SALE_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    *LOCATION_FIELDS,
    *DATE_FIELDS,
    "ship_mode",
    *MEASURES,
)

Sources = Mapping[str, Sequence[str]]


def landed_lines(warehouse: Warehouse) -> DataFrame:
    """Read the landing table. line_id and loaded_at are null if they were not recorded."""
    return warehouse.read(LANDING_SALES).to(LANDING_SALES.schema)


def get_first_lines(landing: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` lines with the lowest line_id. Only that column is scanned in full."""
    first_ids = landing.select("line_id").orderBy("line_id").limit(count)
    return landing.filter(F.col("line_id") <= first_ids.agg(F.max("line_id")).scalar())


def trim_lines(landing: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from source fields. Tabs and other whitespace are kept."""
    return landing.selectExpr(
        *[
            f"trim({c}) AS {c}" if c in SOURCE_FIELDS else f"`{c}`"
            for c in landing.columns
        ]
    )


def stage_lines(landing: DataFrame) -> DataFrame:
    """Trim the lines and parse their dates and measures; malformed values become null.

    sales is renamed to revenue, and cost is revenue minus profit. Other fields are optional.
    """
    parsers = dict.fromkeys(DATE_FIELDS, parse_date) | dict.fromkeys(
        NUMBER_FIELDS, parse_amount
    )
    return with_cost(
        trim_lines(landing)
        .withColumns({c: parsers[c](F.col(c)) for c in landing.columns if c in parsers})
        .withColumnRenamed("sales", "revenue")
    )


def is_malformed() -> Column:
    """Return a predicate for trimmed lines with a non-null date or number that cannot be parsed."""
    invalid_dates = [
        F.isnotnull(field) & F.isnull(parse_date(F.col(field))) for field in DATE_FIELDS
    ]
    invalid_numbers = [~is_valid_amount(F.col(field)) for field in NUMBER_FIELDS]
    return reduce(or_, invalid_dates + invalid_numbers)


def find_malformed_lines(landing: DataFrame) -> DataFrame:
    """Return the lines with a value that staging cannot parse, with dates and numbers as text."""
    malformed = trim_lines(landing).filter(is_malformed())
    return malformed.select("line_id", "order_id", *DATE_FIELDS, *NUMBER_FIELDS)


def define_staging_views(
    landing: DataFrame, sources: Sources = STAR_SOURCES | HIERARCHY_SOURCES
) -> list[str]:
    """Create or replace the session's temporary staging views and return their names.

    There is one view per source and one for sales. Each has one row per landed line.
    """
    lines = stage_lines(landing)
    views = {f"stg_d_{name}": fields for name, fields in sources.items()}
    views["stg_f_sales"] = SALE_COLUMNS
    for name, fields in views.items():
        lines.select(*fields).createOrReplaceTempView(name)
    return list(views)


def write_member_tables(
    warehouse: Warehouse, landing: DataFrame, sources: Sources
) -> dict[str, Table]:
    """Overwrite one work table per source with the distinct members in the landed lines."""
    lines = trim_lines(landing)
    work_tables = {name: Table(f"tmp_d_{name}") for name in sources}
    warehouse.apply_all(
        [
            TableChange(work_tables[name], lines.select(*sources[name]).distinct())
            for name in sources
        ]
    )
    return work_tables


def write_sales_table(warehouse: Warehouse, landing: DataFrame, fact: Fact) -> Table:
    """Overwrite the fact's work table with the landed lines, aggregated to the fact's grain."""
    table = Table(f"tmp_{fact.table.name}")
    warehouse.overwrite(table, preaggregate(stage_lines(landing), fact.grain))
    return table
