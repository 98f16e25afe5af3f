"""Helpers for reading a stream and running a job on each micro-batch."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.snapshots import TableMetadata
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import Table


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. After a restart, the same ``stream`` and ``number`` replay the same rows.

    ``stream`` is the query ID that Spark stores in the checkpoint. A stream with a new checkpoint
    numbers its batches from 0 again, but under a new query ID.
    """

    stream: str
    number: int
    rows: DataFrame

    @property
    def name(self) -> str:
        """The idempotency key for appends, so that a retry replaces the previous attempt."""
        return f"{self.stream}-{self.number}"

    @property
    def notes(self) -> TableMetadata:
        """Table metadata that marks the batch as applied, committed atomically with its data."""
        return {f"stream:{self.stream}": self.number}

    def is_in(self, warehouse: Warehouse, table: Table) -> bool:
        """Return whether the table's metadata shows that this batch is already committed."""
        return (
            warehouse.snapshot(table).notes.get(f"stream:{self.stream}", -1)
            >= self.number
        )


BatchJob = Callable[[Warehouse, MicroBatch], None]


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Read existing and newly arriving Parquet files at ``path`` as a stream."""
    parent_dir, _, name = str(path).rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source rejects a single-file path, but accepts it as a glob pattern.
    return reader.parquet(f"{parent_dir or '.'}/{{{name}}}")


def start_stream(
    warehouse: Warehouse,
    target: Table,
    df: DataFrame,
    job: BatchJob,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume the stream that writes to ``target``, checkpointing in the table's directory.

    ``interval`` is the trigger interval, such as "5 minutes". Without it, the stream processes all
    available data and stops. Spark cannot prune columns from inside ``foreachBatch``, so ``df``
    should contain only the required columns.
    """
    checkpoint = f"{warehouse.root}/{target.name}/stream"

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata = HadoopFileSystem(batch_df.sparkSession, checkpoint).read_text(
            f"{checkpoint}/metadata"
        )
        batch = MicroBatch(json.loads(metadata)["id"], batch_id, batch_df)
        job(Warehouse(batch_df.sparkSession, warehouse.root), batch)

    writer = df.writeStream.foreachBatch(run_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint).start()
