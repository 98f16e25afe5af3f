"""Backfill tables from landing data alone, processing all deliveries in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import DEFAULT_CALENDAR, Calendar
from tillhouse.functions.measures import latest_measures
from tillhouse.model import NORMALIZED
from tillhouse.operators.facts import filter_complete_lines, preaggregate
from tillhouse.operators.history import build_versions_from_states
from tillhouse.operators.keys import assign_keys
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.lookup import lookup
from tillhouse.plans.staging import stage_lines, trim_lines
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import Table

REBUILT_CUSTOMERS = Table("rebuilt_customer_history")
REBUILT_SALES = Table("rebuilt_sales")

_CUSTOMER_TRACKED_COLUMNS = ("customer_name", "segment")


def rebuild_customer_history(warehouse: Warehouse, landing_df: DataFrame) -> None:
    """Rebuild the customer history with exactly one version per customer effective at a time.

    A regular load keeps all conflicting versions, whereas this uses only a customer's latest line
    in each delivery. Lines with a null customer_id or segment are ignored.
    """
    lines_df = trim_lines(landing_df).dropna(subset=["customer_id", "segment"])
    versions_df = build_versions_from_states(
        _get_customer_states(lines_df), ["customer_id"], _CUSTOMER_TRACKED_COLUMNS
    )
    keyed_df = assign_keys(
        versions_df, "customer_key", 0, ["customer_id", "version_no"]
    )
    warehouse.overwrite(
        REBUILT_CUSTOMERS, keyed_df.select("customer_key", *versions_df.columns)
    )


def rebuild_sales(
    warehouse: Warehouse, landing_df: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> None:
    """Rebuild the sales table as if each delivery had been merged in order.

    A sale takes its measures from its latest delivery and its customer attributes from its first.
    """
    lines_df = stage_lines(landing_df)
    fact = NORMALIZED.fact
    sales_df = (
        preaggregate(
            filter_complete_lines(lines_df, fact, calendar), [*fact.grain, "loaded_at"]
        )
        .groupBy(*fact.grain)
        .agg(
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.count("*").alias("deliveries"),
            *latest_measures(),
        )
    )
    column_renames = {"loaded_at": "first_loaded_at"}
    enriched_df = lookup(
        sales_df,
        _get_customer_states(lines_df).withColumnsRenamed(column_renames),
        ["customer_id", "first_loaded_at"],
        skewed_like=lines_df.withColumnsRenamed(column_renames),
    )
    warehouse.overwrite(REBUILT_SALES, enriched_df)


def _get_customer_states(lines_df: DataFrame) -> DataFrame:
    return latest_per_key(
        lines_df, ["customer_id", "loaded_at"], _CUSTOMER_TRACKED_COLUMNS
    )
