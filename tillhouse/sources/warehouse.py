"""A warehouse of Parquet tables with atomic, snapshot-based commits.

Plain Parquet cannot be updated in place, and overwriting a folder loses data if the job fails.
Each change is therefore written to a new folder, then committed by publishing a snapshot that
lists the table's folders::

    <root>/<table>/snapshot-0000000002.json    the latest snapshot defines the table
    <root>/<table>/rows-<id>/...               Parquet files, never modified or deleted
    <root>/<table>.parquet                     an external table, used until the first write

Each table supports one writer at a time.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.functions.actions import ACTION, KEPT, with_action
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.scratch import ScratchDir
from tillhouse.sources.snapshots import (
    PARTITION_BY_KEY,
    DataFolder,
    TableMetadata,
    Snapshot,
)
from tillhouse.sources.values import create_local_dataframe
from tillhouse.tables import BY_CURRENT_FLAG, Table, get_table
from tillhouse.threads import run_concurrently

# By default, Spark launches one listing task per folder, even for thousands of folders.
_LISTING_PARALLELISM_CONF = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
    "32",
)

# Inputs up to this size cannot produce a partition that is too large for one task.
_SMALL_INPUT_BYTES = 256 << 20


class MissingTableError(LookupError):
    """Raised when a table does not exist in the warehouse."""


@dataclass(frozen=True)
class TableChange:
    """A pending table write: the new rows and the existing data they replace.

    Attributes:
        partitions: the partitions to overwrite, as returned by ``Warehouse.read``. The new rows
            may belong to any partition. By default the whole table is overwritten.
        appends: whether to append, replacing only an earlier append of the same ``batch``.
        notes: metadata committed atomically with the rows. Each entry is a JSON value, or an
            aggregate Column that is observed during the write.
    """

    table: Table
    rows: DataFrame
    partitions: Collection[str] | None = None
    appends: bool = False
    batch: str | None = None
    notes: TableMetadata = field(default_factory=dict)

    def noting(self, metadata: TableMetadata) -> TableChange:
        """Return a copy of this change with the given metadata merged in."""
        return replace(self, notes={**self.notes, **metadata})

    def replaces(self, folder: DataFolder) -> bool:
        """Return whether this change replaces an existing data folder."""
        if self.appends:
            return self.batch is not None and folder.batch == self.batch
        return folder.may_hold(self.table, self.partitions)


class Warehouse:
    """Reads and writes the tables under ``root``, on any file system that Spark can access.

    Files are compressed with Zstandard, unless the session configures a Parquet codec.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._files = HadoopFileSystem(spark, str(root))
        self.root = self._files.absolute(str(root))
        self.compression = spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        if spark.conf.get(_LISTING_PARALLELISM_CONF[0], None) is None:
            spark.conf.set(*_LISTING_PARALLELISM_CONF)

    def tables(self) -> list[Table]:
        """List the existing tables, sorted by name."""
        snapshot_paths = self._files.matching(self._snapshot_path("*", 1))
        external_paths = self._files.matching(f"{self.root}/*.parquet")
        names = {path.split("/")[-2] for path in snapshot_paths}
        names |= {
            path.split("/")[-1].removesuffix(".parquet") for path in external_paths
        }
        return [get_table(name) for name in sorted(names)]

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return self._find(table) is not None

    def snapshot(self, table: Table, *, missing_ok: bool = True) -> Snapshot:
        """Return the current snapshot. With ``missing_ok``, a missing table gets an empty one."""
        snapshot = self._find(table)
        if snapshot is None and not missing_ok:
            raise MissingTableError(f"There is no table {table.name} in {self.root}")
        return snapshot or Snapshot(table, table.schema)

    def read(
        self,
        table: Table,
        partitions: Collection[str] | None = None,
        *,
        missing_ok: bool = False,
    ) -> DataFrame:
        """Read the table's current snapshot; later writes don't affect the returned DataFrame.

        ``partitions`` prunes data folders but does not filter the rows within them.
        With ``missing_ok``, a declared table that does not exist yet reads as empty.
        """
        snapshot = self.snapshot(
            table, missing_ok=missing_ok and table.schema is not None
        )
        folders = [
            f for f in snapshot.folders if f.may_hold(snapshot.table, partitions)
        ]
        return self._scan(folders, snapshot.schema)

    def read_with_actions(self, table: Table) -> DataFrame:
        """Read the table with a column holding the action the latest write recorded per row."""
        snapshot = self.snapshot(table, missing_ok=False)
        latest_folders = [
            folder for folder in snapshot.folders if folder.version == snapshot.version
        ]
        older_folders = [
            folder for folder in snapshot.folders if folder.version != snapshot.version
        ]
        schema = StructType([*snapshot.schema, StructField(ACTION, StringType())])
        latest_df = self._scan(latest_folders, schema).fillna({ACTION: KEPT})
        if not older_folders:
            return latest_df
        return latest_df.unionByName(
            with_action(self._scan(older_folders, snapshot.schema), KEPT)
        )

    def partitions_of(self, table: Table, df: DataFrame) -> list[str]:
        """Return the table's existing partitions that rows of ``df`` would be written to."""
        snapshot = self.snapshot(table)
        existing_partitions = {folder.partition for folder in snapshot.folders} - {None}
        if not existing_partitions or not snapshot.table.partition_by:
            return []
        values_df = df.select(
            F.expr(snapshot.table.partition_by).cast("string")
        ).distinct()
        return sorted(
            existing_partitions.intersection(value for (value,) in values_df.collect())
        )

    def prepare(self, change: TableChange) -> Snapshot:
        """Stage the change's rows. Readers cannot see them until the snapshot is published."""
        base_snapshot = self.snapshot(change.table)
        change = replace(change, table=base_snapshot.table)
        table, df = change.table, change.rows
        if table.schema:
            input_cols = df.columns
            declared_cols = [name for name in table.schema.names if name in input_cols]
            df = df.select(
                *declared_cols,
                *[name for name in input_cols if name not in declared_cols],
            )
        schema = StructType([column for column in df.schema if column.name != ACTION])
        retained_folders = [
            folder for folder in base_snapshot.folders if not change.replaces(folder)
        ]
        if retained_folders and change.appends:
            missing_fields = [
                column
                for column in base_snapshot.schema
                if column.name not in schema.names
            ]
            schema = StructType([*schema, *missing_fields])

        df = _repartition_for_write(table, df)
        metrics = [
            value.alias(name)
            for name, value in change.notes.items()
            if isinstance(value, Column)
        ]
        observation = Observation()
        folders = self._write(
            table, df.observe(observation, *metrics) if metrics else df
        )

        version = base_snapshot.version + 1
        return Snapshot(
            table,
            schema,
            retained_folders
            + [
                folder._replace(version=version, batch=change.batch)
                for folder in folders
            ],
            {
                **base_snapshot.notes,
                **change.notes,
                **(observation.get if metrics else {}),
            },
            version,
        )

    def publish(self, snapshot: Snapshot) -> Snapshot:
        """Commit a prepared snapshot. Fails if another writer already committed that version."""
        path = self._snapshot_path(snapshot.table.name, snapshot.version)
        self._files.publish_text(path, snapshot.to_json(self.root))
        return snapshot

    def apply(self, change: TableChange) -> Snapshot:
        """Stage and commit a change."""
        return self.publish(self.prepare(change))

    def apply_all(self, changes: Collection[TableChange]) -> list[Snapshot]:
        """Stage changes to different tables concurrently and, if all succeed, commit in order."""
        snapshots = list(run_concurrently(self.spark, self.prepare, changes))
        return [self.publish(snapshot) for snapshot in snapshots]

    def overwrite(self, table: Table, df: DataFrame) -> Snapshot:
        """Overwrite the whole table with ``df``."""
        return self.apply(TableChange(table, df))

    def refile(self, table: Table, partition_by: str) -> Snapshot:
        """Rewrite a table with a new partitioning scheme, which all later jobs will use."""
        self.note(table, {PARTITION_BY_KEY: partition_by})
        return self.overwrite(table, self.read(table))

    def create(self, table: Table) -> Snapshot:
        """Create or replace the table with its declared schema, no rows and no metadata."""
        return self.publish(
            Snapshot(table, table.schema, version=self.snapshot(table).version + 1)
        )

    def note(self, table: Table, metadata: TableMetadata) -> Snapshot:
        """Update table metadata without changing rows. A declared table is created if missing."""
        base_snapshot = self.snapshot(table, missing_ok=table.schema is not None)
        new_snapshot = replace(
            base_snapshot,
            notes={**base_snapshot.notes, **metadata},
            version=base_snapshot.version + 1,
        )
        return self.publish(new_snapshot)

    def clone(self, source: Snapshot, table: Table) -> Snapshot:
        """Shallow-clone any snapshot into a table, without copying data."""
        folders = [folder._replace(version=0, batch=None) for folder in source.folders]
        version = self.snapshot(table).version + 1
        return self.publish(
            Snapshot(table, source.schema, folders, source.notes, version)
        )

    def sandbox(self, *tables: Table) -> Warehouse:
        """Create a temporary warehouse with shallow clones of the given tables, for a dry run."""
        sandbox = Warehouse(self.spark, ScratchDir(self.spark).path)
        for table in tables:
            sandbox.clone(self.snapshot(table, missing_ok=False), table)
        return sandbox

    def unused_folders(self) -> list[str]:
        """List the data folders that no current snapshot references, for a retention job to delete.

        The result includes the folders of writes that are still in progress.
        """
        referenced_paths = {
            folder.path
            for table in self.tables()
            for folder in self.snapshot(table).folders
        }
        partition_paths = set(self._files.matching(f"{self.root}/*/rows-*/*=*"))
        write_paths = set(self._files.matching(f"{self.root}/*/rows-*"))
        unpartitioned_paths = write_paths - {
            path.rpartition("/")[0] for path in partition_paths
        }
        return sorted((partition_paths | unpartitioned_paths) - referenced_paths)

    def _write(self, table: Table, df: DataFrame) -> list[DataFolder]:
        path = f"{self.root}/{table.name}/rows-{uuid.uuid4().hex}"
        writer = df.write.option("compression", self.compression)
        if not table.partition_by:
            writer.parquet(path)
            return [DataFolder(path)]
        writer.partitionBy(_partition_column(table)).parquet(path)
        return [
            DataFolder(
                partition_path,
                partition_by=table.partition_by,
                partition=partition_path.rpartition("=")[2],
            )
            for partition_path in self._files.matching(f"{path}/*=*")
        ]

    def _scan(self, folders: list[DataFolder], schema: StructType) -> DataFrame:
        if not folders:
            return create_local_dataframe(self.spark, [], schema)
        paths_by_base = defaultdict(list)
        for folder in folders:
            paths_by_base[folder.base_path].append(folder.path)
        scans = []
        for base_path, paths in paths_by_base.items():
            reader = self.spark.read.schema(schema)
            if base_path:
                reader = reader.options(
                    basePath=base_path, ignoreInvalidPartitionPaths=True
                )
            scans.append(
                reader.parquet(*paths).select(*[f"`{name}`" for name in schema.names])
            )
        return reduce(DataFrame.union, scans)

    def _newest_version(self, table: Table) -> int:
        """Find the latest version by exponential search, as versions are contiguous from 1."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._snapshot_path(table.name, version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _find(self, table: Table) -> Snapshot | None:
        if version := self._newest_version(table):
            text = self._files.read_text(self._snapshot_path(table.name, version))
            return Snapshot.from_json(table, text, self.root)
        external_path = f"{self.root}/{table.name}.parquet"
        if not self._files.exists(external_path):
            return None
        schema = table.schema or self.spark.read.parquet(external_path).schema
        return Snapshot(table, schema, [DataFolder(external_path)])

    def _snapshot_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/snapshot-{version:010d}.json"


def _partition_column(table: Table) -> str:
    return table.partition_by if table.partition_by.isidentifier() else "partition"


def _repartition_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Add the partition column and shuffle by it, to avoid one file per task per partition."""
    if not table.partition_by or table.partition_by == BY_CURRENT_FLAG:
        return df
    partition_col = _partition_column(table)
    df = df.withColumn(partition_col, F.expr(table.partition_by))
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    if input_bytes > _SMALL_INPUT_BYTES:
        return df.hint("rebalance", partition_col)
    # Writes the same files. Rebalancing is size-based and would coalesce small input into one task.
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, partition_col
    )
