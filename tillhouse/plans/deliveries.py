"""Incremental loads from the landing table, either by watermark or one delivery at a time."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.versions import timestamp_literal
from tillhouse.model import Dimension, Model
from tillhouse.plans.dropped import dropped_lines_table, quarantine_dropped_lines
from tillhouse.plans.ingest import get_highest_line_id
from tillhouse.plans.loads import Scope, run_load
from tillhouse.plans.runs import LOAD_LOG, LoadReport, Status
from tillhouse.plans.settings import LoadSettings, utc_now
from tillhouse.plans.staging import is_malformed, landed_lines, trim_lines
from tillhouse.sources.values import create_local_dataframe
from tillhouse.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


def load_new_lines(
    warehouse: Warehouse, model: Model, settings: LoadSettings | None = None
) -> LoadReport | None:
    """Load the lines landed since the last successful run. Return None if there are none.

    Later deliveries supersede earlier ones, whether or not they are loaded in the same run. Lines
    dropped by the fact load are quarantined in its ``dropped_lines_table`` before the watermark
    advances past them.

    The run's upper bound is checkpointed before it starts. After a failure, the next call
    resumes the same run, and lines landed in the meantime are deferred to the following call.
    """
    started_key, finished_key = _watermark_keys(model)
    metadata = warehouse.snapshot(LOAD_LOG).notes
    low_watermark = metadata.get(finished_key)
    high_watermark = (
        get_highest_line_id(warehouse)
        if metadata.get(started_key) == low_watermark
        else metadata[started_key]
    )
    if high_watermark == low_watermark:
        return None
    lines = landed_lines(warehouse).filter(F.col("line_id") <= high_watermark)
    if low_watermark is not None:
        lines = lines.filter(F.col("line_id") > low_watermark)

    warehouse.note(LOAD_LOG, {started_key: high_watermark})
    settings = replace(settings or LoadSettings(), latest_wins=True)
    report = run_load(
        warehouse,
        model,
        lines,
        settings,
        run_id=f"{model.name}-to-line-{high_watermark}",
    )
    if settings.per_delivery and not report.failure:
        # Replay drops sales that arrived before their dimension members, which are now loaded.
        batch_settings = replace(settings, per_delivery=False)
        run_load(
            warehouse, model, lines, batch_settings, scope=Scope.FACTS
        ).raise_on_failure()
    if not report.failure:
        if dropped_count := quarantine_dropped_lines(warehouse, model.fact, lines):
            _log.warning(
                "%d lines are not loaded; see %s",
                dropped_count,
                dropped_lines_table(model.fact).name,
            )
        warehouse.note(LOAD_LOG, {finished_key: high_watermark})
    return report


def reload_dropped_lines(
    warehouse: Warehouse, model: Model, load_time: datetime | None = None
) -> LoadReport:
    """Merge quarantined lines that now resolve against new members or an extended calendar.

    The rest stay quarantined with an updated reason. Raises if an incremental load is unfinished.
    """
    started_watermark, finished_watermark = map(
        warehouse.snapshot(LOAD_LOG).notes.get, _watermark_keys(model)
    )
    if started_watermark != finished_watermark:
        raise RuntimeError(
            f"Finish the load up to line {started_watermark} first; it may correct held lines"
        )
    quarantined = warehouse.read(dropped_lines_table(model.fact), missing_ok=True).drop(
        "reason"
    )
    settings = LoadSettings(load_time or utc_now(), latest_wins=True)
    report = run_load(warehouse, model, quarantined, settings, scope=Scope.FACTS)
    if not report.failure:
        quarantine_dropped_lines(warehouse, model.fact, quarantined)
    return report


def load_in_turn(
    warehouse: Warehouse, model: Model, landing: DataFrame, settings: LoadSettings
) -> dict[datetime, LoadReport]:
    """Run one load per delivery, oldest first, stopping at the first failure.

    Each load uses the delivery's ``loaded_at`` as its load time. In strict mode, a malformed date
    or number fails the fact step: the delivery's dimensions stay loaded and the fact table is
    unchanged. Returns the report of each attempted load.
    """
    deliveries = landing.groupBy("loaded_at").agg(F.min("line_id"), F.max("line_id"))
    reports = {}
    for loaded_at, first_line, last_line in sorted(deliveries.collect()):
        # Filter on line_id so Parquet can prune row groups, which it cannot do on timestamp_ntz.
        lines = landing.filter(F.col("line_id").between(first_line, last_line))
        lines = lines.filter(F.col("loaded_at") == timestamp_literal(loaded_at))
        report = run_load(
            warehouse, model, lines, replace(settings, load_time=loaded_at)
        )
        reports[loaded_at] = report
        if report.failure:
            break
    return reports


def summarize_deliveries(
    warehouse: Warehouse,
    landing: DataFrame,
    reports: Mapping[datetime, LoadReport],
    dimensions_by_column: Mapping[str, Dimension],
) -> DataFrame:
    """Return each delivery's status, line count and malformed line count after ``load_in_turn``.

    Each entry in ``dimensions_by_column`` adds a column with the dimension's cumulative member
    count. Deliveries that were not attempted are pending and have null counts.
    """
    outcomes = [
        (loaded_at, Status.FAILED if r.failure else Status.SUCCESS)
        for loaded_at, r in reports.items()
    ]
    statuses = create_local_dataframe(
        warehouse.spark, outcomes, "loaded_at timestamp_ntz, status string"
    )
    attempted_lines = landing.filter(
        F.col("loaded_at") <= timestamp_literal(max(reports, default=datetime.min))
    )
    member_counts = [
        _count_new_members(warehouse, dimension, name)
        for name, dimension in dimensions_by_column.items()
    ]
    timeline = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        member_counts,
        statuses,
    )
    # The timeline has only a few rows per load, so an unpartitioned window is safe.
    cumulative_window = Window.orderBy("loaded_at")
    load_stats = (
        timeline.fillna(0, list(dimensions_by_column))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in dimensions_by_column}
        )
        .dropna(subset="status")
    )
    return (
        landing.select("loaded_at")
        .distinct()
        .join(load_stats, "loaded_at", "left")
        .join(_count_lines_by_delivery(attempted_lines), "loaded_at", "left")
        .fillna({"status": Status.PENDING.value})
        .select(
            "loaded_at",
            "status",
            "line_count",
            "bad_lines",
            "first_bad_line",
            *dimensions_by_column,
        )
    )


def _watermark_keys(model: Model) -> tuple[str, str]:
    """Return the load log metadata keys for the last started and last finished run's watermark."""
    return f"begun_to_line:{model.name}", f"finished_to_line:{model.name}"


def _count_lines_by_delivery(landing: DataFrame) -> DataFrame:
    return (
        trim_lines(landing)
        .withColumn("bad_line", F.when(is_malformed(), F.col("line_id")))
        .groupBy("loaded_at")
        .agg(
            F.count("*").alias("line_count"),
            F.count("bad_line").alias("bad_lines"),
            F.min("bad_line").alias("first_bad_line"),
        )
    )


def _count_new_members(
    warehouse: Warehouse, dimension: Dimension, count_column: str
) -> DataFrame:
    return (
        warehouse.read(dimension.table, missing_ok=True)
        .dropna(subset=list(dimension.business_key))
        .groupBy(*dimension.business_key)
        .agg(F.min("effective_from").alias("loaded_at"))
        .groupBy("loaded_at")
        .agg(F.count("*").alias(count_column))
    )
