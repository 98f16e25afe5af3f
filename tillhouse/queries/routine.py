"""Routine operations: incremental loads, quarantine reprocessing and calendar resizing."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.actions import KEPT, action_is
from tillhouse.functions.calendar import DEFAULT_CALENDAR, Calendar
from tillhouse.functions.measures import total
from tillhouse.functions.versions import timestamp_literal
from tillhouse.model import NORMALIZED
from tillhouse.operators.facts import filter_complete_lines, with_business_keys
from tillhouse.operators.lookup import lookup
from tillhouse.plans import deliveries
from tillhouse.plans.calendar import CalendarInUseError, plan_calendar, read_calendar
from tillhouse.plans.dropped import dropped_lines_table, quarantine_dropped_lines
from tillhouse.plans.facts import read_all_versions
from tillhouse.plans.ingest import land_lines
from tillhouse.plans.loads import Scope, run_load
from tillhouse.plans.settings import LoadSettings
from tillhouse.plans.staging import stage_lines
from tillhouse.queries.loads import (
    FACT_DIMENSIONS,
    NORMALIZED_DIMENSIONS,
    read_sales_with_business_keys,
)
from tillhouse.queries.trial import TRIAL_SETTINGS, read_landing, sandbox
from tillhouse.tables import DIM_DATE, FACT_SALES, MEASURES

_FACT = NORMALIZED.fact
_WIDE_CALENDAR = Calendar(date(2021, 1, 1), date(2030, 12, 31))

_log = logging.getLogger(__name__)


def load_new_lines(
    spark: SparkSession, root: str, first_load_time: datetime = datetime(2026, 7, 1)
) -> DataFrame:
    """Land deliveries in two batches, run an incremental load after each, and return all facts.

    ``last_run`` is the latest of the two runs to match or insert the row. A third run checks
    that nothing is left to load.
    """
    warehouse = sandbox(spark, root, *NORMALIZED_DIMENSIONS, FACT_SALES)
    in_first_batch = F.col("loaded_at") < timestamp_literal(first_load_time)
    facts_by_run = {}
    for run, (in_batch, load_time) in enumerate(
        [
            (in_first_batch, first_load_time),
            (~in_first_batch, TRIAL_SETTINGS.load_time),
        ],
        1,
    ):
        land_lines(warehouse, read_landing(spark, root).filter(in_batch))
        if report := deliveries.load_new_lines(
            warehouse, NORMALIZED, LoadSettings(load_time)
        ):
            report.raise_on_failure()
            facts_by_run[run] = warehouse.read_with_actions(FACT_SALES)
    if deliveries.load_new_lines(warehouse, NORMALIZED):
        raise RuntimeError("A third run has found lines to load")

    dimensions = read_all_versions(warehouse, _FACT)
    return with_business_keys(
        _combine_run_results(facts_by_run), dimensions, facts_by_run[max(facts_by_run)]
    ).select(
        *("order_id", "customer_id", "product_id", "city", "postal_code"),
        *("order_date_key", "ship_date_key", "ship_mode", *MEASURES, "last_run"),
    )


def reload_dropped_lines(spark: SparkSession, root: str) -> DataFrame:
    """Load the fact table before its dimensions, then reprocess the quarantined lines.

    Return each quarantined line with its original drop reason and either its remaining drop
    reason or, if it was recovered, the revenue of its fact row.
    """
    warehouse = sandbox(spark, root, *NORMALIZED_DIMENSIONS, FACT_SALES)
    landing = read_landing(spark, root)
    settings = replace(TRIAL_SETTINGS, latest_wins=True)
    run_load(
        warehouse, NORMALIZED, landing, settings, scope=Scope.FACTS
    ).raise_on_failure()
    quarantine_dropped_lines(warehouse, _FACT, landing)
    initially_dropped = warehouse.read(dropped_lines_table(_FACT)).withColumnRenamed(
        "reason", "first_reason"
    )

    run_load(
        warehouse, NORMALIZED, landing, settings, scope=Scope.DIMENSIONS
    ).raise_on_failure()
    deliveries.reload_dropped_lines(warehouse, NORMALIZED).raise_on_failure()
    still_dropped = warehouse.read(dropped_lines_table(_FACT)).selectExpr(
        "line_id", "reason AS final_reason"
    )

    upserted = (
        read_sales_with_business_keys(warehouse)
        .filter(~action_is(KEPT))
        .groupBy(*_FACT.identity)
    )
    fact_revenue = upserted.agg(F.max("revenue").alias("fact_revenue"))
    complete_lines = filter_complete_lines(
        stage_lines(initially_dropped), _FACT, TRIAL_SETTINGS.calendar
    )
    recovered = lookup(complete_lines, fact_revenue, _FACT.identity).select(
        "line_id", "fact_revenue"
    )
    reasons = initially_dropped.select("line_id", "first_reason").join(
        still_dropped, "line_id", "left"
    )
    return reasons.join(recovered, "line_id", "left")


def resize_calendar(
    spark: SparkSession, root: str, extended_calendar: Calendar = _WIDE_CALENDAR
) -> DataFrame:
    """Extend the calendar, load the fact table, then try to restore the default calendar.

    The restore is rejected if any fact references the added dates. Return fact counts and
    revenue by order date and ship date.
    """
    warehouse = sandbox(spark, root, *FACT_DIMENSIONS, FACT_SALES)
    for calendar in (DEFAULT_CALENDAR, extended_calendar):
        warehouse.apply(plan_calendar(warehouse, DIM_DATE, calendar))
    landing = read_landing(spark, root)
    settings = LoadSettings(TRIAL_SETTINGS.load_time)
    run_load(
        warehouse, NORMALIZED, landing, settings, scope=Scope.FACTS
    ).raise_on_failure()
    try:
        warehouse.apply(plan_calendar(warehouse, DIM_DATE, DEFAULT_CALENDAR))
    except CalendarInUseError as error:
        _log.warning("The calendar stays wide: %s", error)

    calendar = read_calendar(warehouse, DIM_DATE)
    facts = warehouse.read(FACT_SALES)
    return (
        calendar.with_date(calendar.with_date(facts, "order", "left"), "ship", "left")
        .groupBy("order_date", "ship_date")
        .agg(F.count("*").alias("fact_rows"), total("revenue").alias("revenue"))
        .withColumn("calendar_days", F.lit(calendar.length).cast("bigint"))
    )


def _combine_run_results(facts_by_run: dict[int, DataFrame]) -> DataFrame:
    """Return the final facts with ``last_run``, given the facts and merge actions after each run.

    Only rows that the latest run left untouched are looked up in the changes of earlier runs.
    """
    *earlier_changes, latest_changes = (
        facts.filter(~action_is(KEPT)).withColumn("last_run", F.lit(run))
        for run, facts in sorted(facts_by_run.items())
    )
    change_history = reduce(DataFrame.union, earlier_changes, latest_changes.limit(0))
    last_run_by_key = change_history.groupBy(*_FACT.keys).agg(
        F.max("last_run").alias("last_run")
    )
    untouched = facts_by_run[max(facts_by_run)].filter(action_is(KEPT))
    return lookup(
        untouched, last_run_by_key, _FACT.keys, "left", unsorted=True
    ).unionByName(latest_changes)
