"""Streaming jobs that ingest files and deduplicate sales lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructType
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.calendar import Calendar, date_key
from tillhouse.functions.parsing import sha256_digest, parse_date
from tillhouse.plans.ingest import ingest_folder, ingest_uploads
from tillhouse.plans.settings import utc_now
from tillhouse.plans.staging import trim_lines
from tillhouse.sources.scratch import ScratchDir
from tillhouse.sources.uploads import read_upload_folder
from tillhouse.sources.warehouse import TableChange, Warehouse
from tillhouse.streaming.runner import MicroBatch, start_stream
from tillhouse.tables import BY_ORDER_DAY, LANDING_SALES, SOURCE_FIELDS, Table, columns

DISTINCT_LINES = Table(
    "distinct_lines",
    StructType(
        columns(StringType(), *SOURCE_FIELDS)
        + columns(BinaryType(), "line_digest")
        + columns(LongType(), "order_date_key")
    ),
    BY_ORDER_DAY,
)

# Lines whose order date is missing or outside this range share a default partition.
_PARTITION_CALENDAR = Calendar(date(2022, 1, 1), date(2071, 12, 31))


def start_ingest_stream(
    warehouse: Warehouse, uploads: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Ingest each batch of uploads as one delivery. The upload history prevents duplicate loads."""
    return start_stream(
        warehouse, LANDING_SALES, uploads, _ingest_upload_batch, interval
    )


def start_folder_ingest_stream(
    warehouse: Warehouse,
    folder: str,
    interval: str | None = None,
    encoding: str = "utf-8",
) -> StreamingQuery:
    """Run ``ingest_folder`` whenever files arrive, so that zero-byte files are also handled."""

    def ingest_batch(batch_warehouse: Warehouse, _batch: MicroBatch) -> None:
        ingest_folder(batch_warehouse, folder, utc_now(), encoding=encoding)

    uploads = read_upload_folder(warehouse.spark, folder, stream=True)
    return start_stream(warehouse, LANDING_SALES, uploads, ingest_batch, interval)


def start_deduplication_stream(
    warehouse: Warehouse, landing: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate trimmed lines into ``DISTINCT_LINES``, however late duplicates arrive."""
    lines = landing.select(*SOURCE_FIELDS)
    return start_stream(
        warehouse, DISTINCT_LINES, lines, append_distinct_lines, interval
    )


def append_distinct_lines(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Append the batch's distinct lines that are not already in ``DISTINCT_LINES``.

    The output table also serves as the deduplication state. Duplicates share an order date, so a
    batch is compared only with the digests in its own partitions.
    """
    order_day = F.col("order_day")
    partition_key = F.when(
        _PARTITION_CALENDAR.covers(order_day), date_key(order_day)
    ).otherwise(0)
    lines = (
        trim_lines(batch.rows)
        .select(*SOURCE_FIELDS)
        .distinct()
        .withColumn("order_day", parse_date(F.col("order_date")))
        .withColumns(
            {
                "line_digest": sha256_digest(*SOURCE_FIELDS),
                "order_date_key": partition_key,
            }
        )
        .drop("order_day")
    )
    with ScratchDir(warehouse.spark) as scratch:
        if warehouse.has(DISTINCT_LINES):
            lines = scratch.keep(lines)
            existing = warehouse.read(
                DISTINCT_LINES, warehouse.partitions_of(DISTINCT_LINES, lines)
            )
            # Use two joins so that each has a side Spark can broadcast when the batch is small.
            duplicates = existing.select("line_digest").join(
                lines, "line_digest", "left_semi"
            )
            lines = lines.join(scratch.keep(duplicates), "line_digest", "left_anti")
            if lines.isEmpty():
                return
        warehouse.apply(TableChange(DISTINCT_LINES, lines, appends=True))


def _ingest_upload_batch(warehouse: Warehouse, batch: MicroBatch) -> None:
    ingest_uploads(warehouse, batch.rows, utc_now())
