"""Helpers for generating sales data in bulk and measuring Spark shuffle writes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.rows import JANUARY, VALID_LINE
from tillhouse.functions.versions import timestamp_literal
from tillhouse.tables import LANDING_SALES

LINE_COUNT = 10_000


@dataclass
class ShuffleMetrics:
    """Total shuffle records and bytes written by a group of jobs."""

    rows: int = 0
    size: int = 0


def generate_lines(spark: SparkSession, **changed: str) -> DataFrame:
    """Generate valid lines, one per order. Field overrides are SQL expressions over the row index ``id``."""
    default_exprs = {
        "line_id": "id",
        "order_id": "concat('O', id)",
        "customer_id": "concat('C', if(id % 3 = 0, 0, id % 50))",
        "product_id": "concat('P', id % 47)",
    }
    columns = {name: F.lit(value) for name, value in VALID_LINE.items()}
    columns |= {"loaded_at": timestamp_literal(JANUARY)} | {
        c: F.expr(e) for c, e in (default_exprs | changed).items()
    }
    return (
        spark.range(0, LINE_COUNT, numPartitions=2)
        .withColumns(columns)
        .to(LANDING_SALES.schema)
    )


@contextmanager
def measure_shuffles(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Measure shuffle writes for jobs run in the ``with`` block. Metrics are populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = ShuffleMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        stage_data = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.rows += stage_data.shuffleWriteRecords()
        metrics.size += stage_data.shuffleWriteBytes()
