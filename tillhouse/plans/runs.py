"""Load run tracking: per-table results and the state needed to resume a failed run."""

from __future__ import annotations

import time
import uuid
from collections import Counter
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import datetime
from enum import StrEnum

from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tillhouse.functions.actions import EXPIRED, INSERTED, UPDATED, action_is
from tillhouse.model import Model, Step
from tillhouse.operators.members import belongs_to_step
from tillhouse.sources.snapshots import TableMetadata
from tillhouse.sources.values import create_local_dataframe
from tillhouse.sources.warehouse import TableChange, Warehouse
from tillhouse.tables import Table, columns

LOAD_LOG = Table(
    "load_log",
    StructType(
        columns(StringType(), "run_id", "model")
        + columns(TimestampNTZType(), "load_time")
        + columns(IntegerType(), "position")
        + columns(StringType(), "table_name", "status")
        + columns(IntegerType(), "attempt")
        + columns(LongType(), INSERTED, UPDATED, EXPIRED)
        + columns(DoubleType(), "seconds")
        + columns(StringType(), "error")
    ),
)

_COUNTED_ACTIONS = (INSERTED, UPDATED, EXPIRED)


class Status(StrEnum):
    """A table's load status. A pending table is unchanged because an earlier table failed."""

    SUCCESS = "success"
    FAILED = "failed"
    SKIPPED = "skipped"
    PENDING = "pending"
    FINISHED_EARLIER = "finished_earlier"


class LoadFailedError(RuntimeError):
    """Raised when a table fails to load."""


@dataclass(frozen=True)
class TableResult:
    """One table's load result. ``attempt`` is the run attempt that produced it."""

    position: int | None
    table_name: str
    status: Status
    attempt: int
    inserted: int | None = None
    updated: int | None = None
    expired: int | None = None
    seconds: float | None = None
    error: str | None = None


@dataclass(frozen=True)
class LoadReport:
    """The per-table results of a load."""

    run_id: str
    results: tuple[TableResult, ...]
    seconds: float

    @property
    def failure(self) -> TableResult | None:
        """The result of the table that failed the load, or None if no table failed."""
        return next(
            (result for result in self.results if result.status == Status.FAILED), None
        )

    def summary(self) -> str:
        """Return a one-line summary of the load."""
        statuses = Counter({Status.SUCCESS: 0, Status.FAILED: 0, Status.SKIPPED: 0})
        statuses.update(result.status for result in self.results)
        counts = ", ".join(f"{count} {status}" for status, count in statuses.items())
        cause = (
            f"; {self.failure.table_name}: {self.failure.error}" if self.failure else ""
        )
        return f"Load {self.run_id} took {self.seconds:.1f} s: {counts}{cause}"

    def raise_on_failure(self) -> LoadReport:
        """Raise ``LoadFailedError`` if the load failed; otherwise return this report."""
        if self.failure:
            raise LoadFailedError(self.summary())
        return self


class Run:
    """One attempt at the run ``run_id``, or at a new run if ``run_id`` is None.

    Each table is committed with metadata that identifies the run. A retry uses this metadata to
    find the completed tables, and resumes with the first attempt's load time.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        model: Model,
        run_id: str | None,
        load_time: datetime,
    ) -> None:
        self.id = run_id or uuid.uuid4().hex
        self.attempt = 1
        self.load_time = load_time
        self._warehouse, self._model = warehouse, model
        self._positions = {
            step.name: position for position, step in enumerate(model.steps, start=1)
        }
        self._results: dict[str, TableResult] = {}
        self._started = time.monotonic()
        if run_id:
            self._recall_earlier_attempts()

    def finished_earlier(self, step: Step) -> bool:
        """Return whether an earlier attempt committed the step's table."""
        result = self._results.get(step.name)
        return result is not None and result.status == Status.FINISHED_EARLIER

    def notes(self, steps: Sequence[Step]) -> TableMetadata:
        """Build the metadata that marks these steps as finished and counts their rows by action."""
        metadata = {}
        for step in steps:
            counts = [
                F.count_if(belongs_to_step(step) & action_is(action))
                for action in _COUNTED_ACTIONS
            ]
            metadata |= {
                f"run:{step.name}": self._mark(),
                f"rows:{step.name}": F.array(*counts),
            }
        return metadata

    def set_status(
        self, table_name: str, status: Status, error: str | None = None
    ) -> None:
        """Record the status of a table that this attempt has not changed so far."""
        position = self._positions.get(table_name)
        self._results[table_name] = TableResult(
            position, table_name, status, self.attempt, error=error
        )

    def set_finished(
        self, table_name: str, metadata: TableMetadata, seconds: float | None = None
    ) -> None:
        """Record that the table was committed with the given metadata."""
        attempt = metadata[f"run:{table_name}"]["attempt"]
        status = Status.SUCCESS if attempt == self.attempt else Status.FINISHED_EARLIER
        position = self._positions[table_name]
        counts = metadata[f"rows:{table_name}"]
        self._results[table_name] = TableResult(
            position, table_name, status, attempt, *counts, seconds
        )

    def close(self, table_names: Sequence[str]) -> LoadReport:
        """Append the given tables' results to the load log and return them as a report."""
        results = tuple(self._results[name] for name in table_names)
        entries = [
            (self.id, self._model.name, self.load_time, *astuple(r)) for r in results
        ]
        log_df = create_local_dataframe(
            self._warehouse.spark, entries, LOAD_LOG.schema
        ).coalesce(1)
        metadata = {f"run:{self._model.name}": self._mark()}
        self._warehouse.apply(
            TableChange(LOAD_LOG, log_df, appends=True, notes=metadata)
        )
        return LoadReport(self.id, results, time.monotonic() - self._started)

    def _mark(self) -> TableMetadata:
        return {
            "id": self.id,
            "attempt": self.attempt,
            "load_time": self.load_time.isoformat(),
        }

    def _recall_earlier_attempts(self) -> None:
        tables = {step.name: step.table for step in self._model.steps}
        for name, table in (tables | {self._model.name: LOAD_LOG}).items():
            metadata = self._warehouse.snapshot(table).notes
            run_marker = metadata.get(f"run:{name}")
            if run_marker and run_marker["id"] == self.id:
                self.attempt = max(self.attempt, run_marker["attempt"] + 1)
                self.load_time = datetime.fromisoformat(run_marker["load_time"])
                if name in tables:
                    self.set_finished(name, metadata)
