"""Queries that run full and partial loads of the normalized and star schema models."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import tables
from tillhouse.functions.actions import ACTION
from tillhouse.functions.measures import total
from tillhouse.model import (
    FLAT_CUSTOMER,
    FLAT_PRODUCT,
    NORMALIZED,
    SHIP_MODE,
    STAR,
    Step,
)
from tillhouse.operators.facts import filter_facts_by_orders, with_business_keys
from tillhouse.plans.catalog import count_model_rows
from tillhouse.plans.deliveries import summarize_deliveries, load_in_turn
from tillhouse.plans.facts import read_all_versions, merge_by_order
from tillhouse.plans.ingest import ingest_uploads
from tillhouse.plans.loads import Scope, run_load
from tillhouse.plans.runs import LOAD_LOG, Status
from tillhouse.plans.settings import Load
from tillhouse.plans.staging import landed_lines
from tillhouse.queries.trial import (
    TRIAL_SETTINGS,
    read,
    read_landing,
    sandbox,
    run_trial_load,
)
from tillhouse.reports.wide import flatten_sales
from tillhouse.sources.scratch import ScratchDir, materialize_result
from tillhouse.sources.snapshots import Snapshot
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    DIM_CUSTOMER,
    DIM_NAMES,
    DIM_PRODUCT,
    FACT_SALES,
    MEASURES,
    STAR_SALES,
)

FACT_DIMENSIONS = (DIM_NAMES, tables.DIM_CITY, DIM_PRODUCT, DIM_CUSTOMER)
NORMALIZED_DIMENSIONS = (*FACT_DIMENSIONS, tables.DIM_SUBCATEGORY)
STAR_DIMENSIONS = (
    DIM_NAMES,
    tables.STAR_CUSTOMER,
    tables.STAR_PRODUCT,
    tables.STAR_LOCATION,
)

_ID_COLUMNS = ("order_id", "customer_id", "product_id")
_DATE_COLUMNS = ("order_date", "ship_date")
_DATE_KEY_COLUMNS = ("order_date_key", "ship_date_key")


def load_normalized_full(spark: SparkSession, root: str) -> DataFrame:
    """Run the main job: load all normalized dimensions, then the fact, and return all fact rows."""
    sales = read_sales_with_business_keys(
        run_trial_load(spark, root, NORMALIZED, *NORMALIZED_DIMENSIONS, FACT_SALES)
    )
    return sales.select(
        *_ID_COLUMNS,
        "city",
        "postal_code",
        *_DATE_KEY_COLUMNS,
        "ship_mode",
        *MEASURES,
        ACTION,
    )


def load_normalized_initial(spark: SparkSession, root: str) -> DataFrame:
    """Load an empty normalized warehouse and return the facts with their business keys."""
    sales = read_sales_with_business_keys(run_trial_load(spark, root, NORMALIZED))
    sales_with_dates = TRIAL_SETTINGS.calendar.with_date(
        TRIAL_SETTINGS.calendar.with_date(sales, "order"), "ship"
    )
    return sales_with_dates.select(
        *_ID_COLUMNS, "city", "postal_code", *_DATE_COLUMNS, "ship_mode", *MEASURES
    )


def load_star_full(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the star schema dimensions (SCD Type 1), merge the fact, and return all fact rows."""
    sales = flatten_sales(
        run_trial_load(spark, root, STAR, *STAR_DIMENSIONS, STAR_SALES), STAR
    )
    attributes = ("ship_mode", "segment", "category", "state")
    return sales.select(
        *_ID_COLUMNS, "postal_code", *_DATE_KEY_COLUMNS, *attributes, *MEASURES, ACTION
    )


def load_star_initial(spark: SparkSession, root: str) -> DataFrame:
    """Load an empty star schema and return it as one denormalized table."""
    return flatten_sales(run_trial_load(spark, root, STAR), STAR).select(
        *(*_ID_COLUMNS, "postal_code", *_DATE_COLUMNS, "ship_mode"),
        *("customer_name", "segment"),
        *("product_name", "category", "sub_category"),
        *("country", "region", "state", "city"),
        *MEASURES,
    )


def audit_star_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the full star schema and return the logged insert and update counts per table."""
    warehouse = run_trial_load(spark, root, STAR, *STAR_DIMENSIONS, STAR_SALES)
    log = _read_log_with_totals(warehouse, STAR.steps)
    return log.select(
        "position", "table_name", "status", "inserted", "updated", "total_rows"
    )


def load_dimensions_only(spark: SparkSession, root: str) -> DataFrame:
    """Load only the normalized dimensions and return inserted and expired row counts for each."""
    warehouse = run_trial_load(
        spark, root, NORMALIZED, *NORMALIZED_DIMENSIONS, scope=Scope.DIMENSIONS
    )
    log = _read_log_with_totals(warehouse, NORMALIZED.dimensions)
    return log.select("table_name", "inserted", "expired", "total_rows")


def load_facts_only(spark: SparkSession, root: str) -> DataFrame:
    """Merge the normalized fact table using the existing dimensions and return all fact rows."""
    warehouse = run_trial_load(
        spark, root, NORMALIZED, *FACT_DIMENSIONS, FACT_SALES, scope=Scope.FACTS
    )
    return warehouse.read_with_actions(FACT_SALES)


def merge_star_sales(spark: SparkSession, root: str) -> DataFrame:
    """Merge the star schema fact table using the existing dimensions and return all fact rows."""
    warehouse = run_trial_load(
        spark, root, STAR, *STAR_DIMENSIONS, STAR_SALES, scope=Scope.FACTS
    )
    return warehouse.read_with_actions(STAR_SALES)


def merge_facts_by_order_id(spark: SparkSession, root: str) -> DataFrame:
    """Merge the normalized fact table on order_id only and return each landed order's outcome."""
    warehouse = sandbox(spark, root, *FACT_DIMENSIONS, FACT_SALES)
    with ScratchDir(spark) as scratch:
        load = Load(warehouse, read_landing(spark, root), TRIAL_SETTINGS, scratch)
        outcomes = materialize_result(merge_by_order(load, NORMALIZED.fact))
    order_totals = (
        filter_facts_by_orders(warehouse.read(FACT_SALES), outcomes)
        .groupBy("order_id")
        .agg(F.count("*").alias("fact_rows"), total("revenue").alias("revenue"))
    )
    return outcomes.join(order_totals, "order_id")


def load_with_skips(spark: SparkSession, root: str) -> DataFrame:
    """Run the normalized load, skipping city, subcategory, product and sales, and return its log."""
    skipped_steps = ["city", "subcategory", "product", "sales"]
    log = run_trial_load(
        spark, root, NORMALIZED, DIM_NAMES, DIM_CUSTOMER, skip=skipped_steps
    ).read(LOAD_LOG)
    return log.select("position", "table_name", "status", "inserted", "expired")


def load_one_by_name(
    spark: SparkSession,
    root: str,
    step_names: tuple[str, ...] = ("customer", "segment", "invoice", "customer"),
) -> DataFrame:
    """Load each named table in order and return the log. An unknown name fails only its own run."""
    warehouse = sandbox(spark, root, DIM_NAMES, DIM_CUSTOMER)
    landing = read_landing(spark, root)
    for run_number, name in enumerate(step_names, start=1):
        run_load(
            warehouse,
            NORMALIZED,
            landing,
            TRIAL_SETTINGS,
            only=[name],
            run_id=str(run_number),
        )
    request_no = F.col("run_id").cast("int").alias("request_no")
    log = warehouse.read(LOAD_LOG)
    return log.select(request_no, "table_name", "status", "inserted", "expired")


def load_strict_stop(spark: SparkSession, root: str) -> DataFrame:
    """Load deliveries into an empty star schema in order, stopping at the first with malformed data."""
    warehouse = sandbox(spark, root)
    landing = read_landing(spark, root)
    reports = load_in_turn(
        warehouse, STAR, landing, replace(TRIAL_SETTINGS, strict=True)
    )
    dimensions_to_count = {"customers": FLAT_CUSTOMER, "products": FLAT_PRODUCT}
    return summarize_deliveries(warehouse, landing, reports, dimensions_to_count)


def load_restart_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Fail an initial load at the product step, restart it, and return each attempt's completed steps.

    The restart reopens the warehouse, so it relies only on persisted state.
    """
    sandbox_root = sandbox(spark, root).root
    landing = read_landing(spark, root)
    run_load(
        _FailBeforeProductPublish(spark, sandbox_root),
        NORMALIZED,
        landing,
        TRIAL_SETTINGS,
        run_id="drill",
    )

    warehouse = Warehouse(spark, sandbox_root)
    run_load(
        warehouse, NORMALIZED, landing, TRIAL_SETTINGS, run_id="drill"
    ).raise_on_failure()
    log = _read_log_with_totals(warehouse, NORMALIZED.steps)
    completed_steps = log.filter(F.col("status") == Status.SUCCESS.value)
    return completed_steps.select(
        "table_name", "attempt", F.col("total_rows").alias("row_count")
    )


def csv_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load uploads into a new normalized warehouse and return totals by order date and ship mode."""
    warehouse = sandbox(spark, root)
    ingest_uploads(
        warehouse, *read(spark, root, tables.SALES_FILES), TRIAL_SETTINGS.load_time
    )
    run_load(
        warehouse, NORMALIZED, landed_lines(warehouse), TRIAL_SETTINGS
    ).raise_on_failure()
    ship_mode_lookup = {SHIP_MODE.foreign_key(): warehouse.read(DIM_NAMES)}
    return (
        TRIAL_SETTINGS.calendar.with_date(
            with_business_keys(warehouse.read(FACT_SALES), ship_mode_lookup), "order"
        )
        .groupBy("order_date", "ship_mode")
        .agg(
            F.count("*").alias("facts"),
            *[total(m).alias(m) for m in ("revenue", "profit")],
        )
    )


def read_sales_with_business_keys(warehouse: Warehouse) -> DataFrame:
    """Read the normalized facts with their business keys and the action the load applied to each."""
    facts = warehouse.read_with_actions(FACT_SALES)
    return with_business_keys(facts, read_all_versions(warehouse, NORMALIZED.fact))


def _read_log_with_totals(warehouse: Warehouse, steps: tuple[Step, ...]) -> DataFrame:
    row_counts = count_model_rows(warehouse, steps).withColumnRenamed(
        "row_count", "total_rows"
    )
    return warehouse.read(LOAD_LOG).join(row_counts, "table_name")


class _FailBeforeProductPublish(Warehouse):
    """Injects a failure after the product files are written but before they are published."""

    def publish(self, snapshot: Snapshot) -> Snapshot:
        if snapshot.table == DIM_PRODUCT:
            raise InterruptedError("Stopped for the restart drill")
        return super().publish(snapshot)
