"""Load a model's tables from the landed lines in dependency order, parents first and fact last."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from enum import StrEnum
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame

from tillhouse.model import DateDimension, Dimension, Fact, Model, NameDimension, Step
from tillhouse.operators.lookup import HotKeys
from tillhouse.plans.calendar import plan_calendar
from tillhouse.plans.dimensions import plan_scd2, plan_name_dimensions, plan_scd1
from tillhouse.plans.facts import plan_fact
from tillhouse.plans.replay import plan_replay
from tillhouse.plans.runs import LoadReport, Run, Status
from tillhouse.plans.settings import Load, LoadSettings
from tillhouse.plans.staging import trim_lines
from tillhouse.sources.scratch import ScratchDir
from tillhouse.sources.snapshots import Snapshot
from tillhouse.sources.warehouse import TableChange, Warehouse
from tillhouse.tables import Table
from tillhouse.threads import run_concurrently

# The steps that write one table: several name dimensions, or a single step of another kind.
_TableSteps = Sequence[Step]

_log = logging.getLogger(__name__)


class Scope(StrEnum):
    """Which of a model's tables a load covers."""

    ALL = "all"
    DIMENSIONS = "dimensions"
    FACTS = "facts"


def run_load(
    warehouse: Warehouse,
    model: Model,
    landing: DataFrame,
    settings: LoadSettings | None = None,
    *,
    scope: Scope = Scope.ALL,
    only: Collection[str] | None = None,
    skip: Collection[str] = (),
    run_id: str | None = None,
) -> LoadReport:
    """Load the landed lines into a model and append each table's outcome to the load log.

    Independent tables are computed concurrently, but all are published in model order. The load
    stops at the first failure, leaving the failed table and all later tables unchanged.

    Args:
        scope: whether to load all tables, only the dimensions or only the fact.
        only: names of the tables to load. Their dependencies are not included.
        skip: names of the tables to skip. An unknown name, here or in ``only``,
            fails the run before anything is loaded.
        run_id: identifier for the run. Reusing an ID resumes that run and skips the tables
            it has already completed.
    """
    settings = settings or LoadSettings()
    run = Run(warehouse, model, run_id, settings.load_time)
    unknown_names = sorted({*(only or ()), *skip} - {step.name for step in model.steps})
    if unknown_names:
        for name in unknown_names:
            run.set_status(
                name, Status.FAILED, f"The {model.name} model has no such table"
            )
        return _log_report(run.close(unknown_names))

    steps = [
        step
        for step in _get_steps_in_scope(model, scope)
        if only is None or step.name in only
    ]
    unfinished_steps = [step for step in steps if not run.finished_earlier(step)]
    for step in unfinished_steps:
        run.set_status(
            step.name, Status.SKIPPED if step.name in skip else Status.PENDING
        )
    pending_steps = [step for step in unfinished_steps if step.name not in skip]
    delivery_columns = ["loaded_at"] if settings.per_delivery else []
    join_keys = [
        [*fk.fields, *delivery_columns]
        for step in pending_steps
        for fk in step.foreign_keys
    ]
    settings = replace(settings, load_time=run.load_time)
    with ScratchDir(warehouse.spark, warehouse.compression) as scratch:
        load = Load(
            warehouse,
            landing,
            settings,
            scratch,
            HotKeys(trim_lines(landing), *join_keys),
        )
        plan = partial(
            _plan_table, load, {step.table for step in steps if step.name not in skip}
        )
        for stage in _group_into_stages(pending_steps):
            if not _load_stage(warehouse, run, plan, stage):
                break
    return _log_report(run.close([step.name for step in steps]))


def _get_steps_in_scope(model: Model, scope: Scope) -> Sequence[Step]:
    steps_by_scope = {
        Scope.ALL: model.steps,
        Scope.DIMENSIONS: model.dimensions,
        Scope.FACTS: [model.fact],
    }
    return steps_by_scope[scope]


def _group_into_stages(steps: Sequence[Step]) -> list[list[_TableSteps]]:
    """Group steps in order, starting a new stage when a table depends on the current stage."""
    stages: list[list[_TableSteps]] = [[]]
    for _, group in groupby(steps, key=lambda step: step.table):
        table_steps = list(group)
        dependencies = {fk.table for fk in table_steps[0].foreign_keys}
        dependencies |= {step.dates for step in table_steps if isinstance(step, Fact)}
        if any(other_steps[0].table in dependencies for other_steps in stages[-1]):
            stages.append([])
        stages[-1].append(table_steps)
    return stages


def _load_stage(
    warehouse: Warehouse,
    run: Run,
    plan: Callable[[_TableSteps], TableChange],
    stage: list[_TableSteps],
) -> bool:
    """Write independent tables concurrently and publish them in order. Return False on failure."""

    def prepare_table(steps: _TableSteps) -> tuple[Snapshot, float]:
        _log.info("Loading %s", ", ".join(step.name for step in steps))
        start_time = time.monotonic()
        snapshot = warehouse.prepare(plan(steps).noting(run.notes(steps)))
        return snapshot, time.monotonic() - start_time

    results = run_concurrently(warehouse.spark, prepare_table, stage)
    for steps in stage:
        try:
            snapshot, elapsed_seconds = next(results)
            warehouse.publish(snapshot)
        except Exception as error:
            _log.info("The load of %s has failed", steps[0].table.name, exc_info=True)
            for step in steps:
                run.set_status(
                    step.name, Status.FAILED, f"{type(error).__name__}: {error}"
                )
            return False
        for step in steps:
            run.set_finished(step.name, snapshot.notes, elapsed_seconds)
    return True


def _plan_table(
    load: Load, loaded: Collection[Table], steps: _TableSteps
) -> TableChange:
    step = steps[0]
    match step:
        case DateDimension():
            return plan_calendar(load.warehouse, step.table, load.settings.calendar)
        case _ if load.settings.per_delivery:
            return plan_replay(load, steps, loaded)
        case NameDimension():
            return plan_name_dimensions(load, steps)
        case Dimension(keeps_history=True):
            return plan_scd2(load, step)
        case Dimension():
            return plan_scd1(load, step)
        case _:
            return plan_fact(load, step)


def _log_report(report: LoadReport) -> LoadReport:
    _log.log(logging.ERROR if report.failure else logging.INFO, report.summary())
    return report
