"""Ingest CSV uploads, writing valid records to the landing table and quarantining the rest."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from tillhouse.functions.versions import timestamp_literal
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ordering import running_total
from tillhouse.plans.staging import landed_lines
from tillhouse.sources.scratch import ScratchDir
from tillhouse.sources.uploads import (
    WRONG_FIELD_COUNT,
    list_uploads,
    read_trusted_csv,
    read_folder_records,
    read_records,
)
from tillhouse.sources.warehouse import TableChange, Warehouse
from tillhouse.tables import LANDING_SALES, SOURCE_FIELDS, Table, columns

UPLOAD_HISTORY = Table(
    "upload_history",
    StructType(
        columns(StringType(), "file_name", "status")
        + columns(LongType(), "landed_records", "rejected_records", "orders")
        + columns(TimestampNTZType(), "loaded_at", "arrived_at")
        + columns(StringType(), "digest")
    ),
)
UPLOAD_QUARANTINE = Table("upload_quarantine")

_HIGHEST_LINE = "highest_line_id"


def ingest_uploads(
    warehouse: Warehouse, uploads: DataFrame, loaded_at: datetime
) -> int:
    """Ingest new uploads as a single delivery and return the number of lines landed.

    ``uploads`` has columns (file_name, arrived_at, body), and file names must be unique. A file
    is skipped if one with the same name and records was already ingested. Landed lines are never
    replaced and are numbered in arrival order, so a higher line_id always means more recent data.
    """
    with ScratchDir(warehouse.spark) as scratch:
        records = scratch.keep(
            read_records(_filter_new_files(warehouse, uploads, "arrived_at"), scratch)
        )
        return _land_records(warehouse, records, loaded_at, scratch)


def ingest_folder(
    warehouse: Warehouse,
    folder: str,
    loaded_at: datetime,
    *,
    bulk: bool = False,
    encoding: str = "utf-8",
) -> int:
    """Ingest the files under a folder like ``ingest_uploads``, without opening unchanged files.

    With ``bulk``, the files are treated as trusted exports and ingested all-or-nothing.
    """
    spark = warehouse.spark
    with ScratchDir(spark) as scratch:
        new_files = scratch.keep(
            _filter_new_files(warehouse, list_uploads(spark, folder), "arrived_at")
        )
        # Safe to collect: Spark's own file listing already holds at least this many paths.
        new_uris = [row.uri for row in new_files.select("uri").collect()]
        if not new_uris:
            return 0
        if bulk:
            rows = read_trusted_csv(spark, folder, encoding=encoding, only=new_uris)
        else:
            rows = read_folder_records(
                spark, folder, scratch, encoding=encoding, only=new_uris
            )
        records = scratch.keep(rows)
        empty_files = new_files.join(
            records.select("file_name").distinct(), "file_name", "left_anti"
        )
        records = records.unionByName(empty_files.drop("uri"), allowMissingColumns=True)
        return _land_records(warehouse, records, loaded_at, scratch)


def ingest_export(warehouse: Warehouse, path: str, loaded_at: datetime) -> int:
    """Ingest a trusted bulk export (a file or folder) unless it was already ingested."""
    return ingest_folder(warehouse, path, loaded_at, bulk=True)


def land_lines(warehouse: Warehouse, lines: DataFrame) -> int:
    """Append rows in the landing schema, offsetting their line_ids above all existing ones."""
    highest_line_id = get_highest_line_id(warehouse)
    lowest_source_id = lines.agg(F.min("line_id")).first()[0] or 0
    renumbered = lines.withColumn(
        "line_id", F.col("line_id") - lowest_source_id + (highest_line_id + 1)
    )
    return warehouse.apply(
        _build_landing_change(renumbered, None, highest_line_id)
    ).notes["lines"]


def get_highest_line_id(warehouse: Warehouse) -> int:
    """Return the highest line_id landed so far, or 0 if there is none."""
    snapshot = warehouse.snapshot(LANDING_SALES)
    if _HIGHEST_LINE in snapshot.notes or not snapshot.folders:
        return snapshot.notes.get(_HIGHEST_LINE, 0)
    return landed_lines(warehouse).agg(F.max("line_id")).first()[0] or 0


def _filter_new_files(
    warehouse: Warehouse, files: DataFrame, version_column: str
) -> DataFrame:
    """Return the files with no upload history row matching their name and ``version_column``."""
    if not warehouse.has(UPLOAD_HISTORY):
        return files
    history = warehouse.read(UPLOAD_HISTORY).to(UPLOAD_HISTORY.schema)
    if version_column == "arrived_at":
        # Retry rejected files, since they may be readable with a different encoding.
        history = history.filter("status != 'rejected'")
    # History rows written without a digest match on file name alone.
    ingested = history.select("file_name", version_column, F.isnull("digest")).toDF(
        "name", "mark", "any"
    )
    is_same_version = F.col(version_column).eqNullSafe(F.col("mark")) | F.col("any")
    return files.join(
        ingested, (F.col("file_name") == F.col("name")) & is_same_version, "left_anti"
    )


def _land_records(
    warehouse: Warehouse, records: DataFrame, loaded_at: datetime, scratch: ScratchDir
) -> int:
    """Write records from new files to the landing table or the quarantine table.

    The upload history is published last and acts as the commit marker. A run that fails before
    then is retried under the same batch name, which overwrites its partial output.
    """
    files = _with_record_offsets(
        _filter_new_files(warehouse, _summarize_files(records), "digest"), scratch
    )
    files = scratch.keep(files)
    history = warehouse.snapshot(UPLOAD_HISTORY)
    if history.folders and files.isEmpty():
        return 0
    batch = f"ingest-{history.version + 1}"
    highest_line_id = get_highest_line_id(warehouse)
    loaded_at_column = timestamp_literal(loaded_at).alias("loaded_at")
    offset = F.col("records_before") - F.col("first_record") + (highest_line_id + 1)
    records = lookup(
        records, files.select("file_name", offset.alias("offset")), ["file_name"]
    )
    lines = records.filter("record_no IS NOT NULL AND problem IS NULL").select(
        F.expr("offset + record_no").alias("line_id"),
        loaded_at_column,
        *SOURCE_FIELDS,
        "file_name",
    )
    rejected = records.filter("problem IS NOT NULL").select(
        "file_name",
        loaded_at_column,
        F.col("record_no").cast("int"),
        "record",
        "problem",
    )
    history_rows = files.select("*", loaded_at_column).select(
        *UPLOAD_HISTORY.schema.names
    )
    landing_snapshot, *_ = warehouse.apply_all(
        [
            _build_landing_change(lines, batch, highest_line_id),
            TableChange(UPLOAD_QUARANTINE, rejected, appends=True, batch=batch),
            TableChange(UPLOAD_HISTORY, history_rows, appends=True),
        ]
    )
    return landing_snapshot.notes["lines"]


def _build_landing_change(
    lines: DataFrame, batch: str | None, highest_line_id: int
) -> TableChange:
    metadata = {
        _HIGHEST_LINE: F.greatest(F.max("line_id"), F.lit(highest_line_id)),
        "lines": F.count("*"),
    }
    return TableChange(LANDING_SALES, lines, appends=True, batch=batch, notes=metadata)


def _summarize_files(records: DataFrame) -> DataFrame:
    """Return one row per file with its status, content digest, and record and order counts."""
    rejected_count = F.count_if(F.col("problem") == WRONG_FIELD_COUNT)
    has_duplicate_name = F.count_if(F.coalesce("record_no", F.lit(1)) == 1) > 1
    digest_columns = [
        F.coalesce(name, F.lit("")) for name in ("problem", "record", *SOURCE_FIELDS)
    ]
    status = (
        F.when(
            has_duplicate_name,
            F.raise_error(F.concat(F.lit("Two uploads are named "), "file_name")),
        )
        .when(F.bool_or(F.col("problem") != WRONG_FIELD_COUNT), "rejected")
        .when(F.count("record_no") == 0, "empty")
        .otherwise("landed")
    )
    return records.groupBy("file_name").agg(
        status.alias("status"),
        F.max("arrived_at").alias("arrived_at"),
        F.sum(F.xxhash64(*digest_columns).cast("decimal(20, 0)"))
        .cast("string")
        .alias("digest"),
        F.min("record_no").alias("first_record"),
        (F.count("record_no") - rejected_count).alias("landed_records"),
        rejected_count.alias("rejected_records"),
        F.count_distinct(F.trim("order_id")).alias("orders"),
    )


def _with_record_offsets(files: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Add the number of records that arrived before each file, sorting files but not records."""
    record_count = F.col("landed_records") + F.col("rejected_records")
    totals = running_total(
        files, ["arrived_at", "file_name"], record_count, "records_before", scratch
    )
    return totals.withColumn("records_before", F.col("records_before") - record_count)
