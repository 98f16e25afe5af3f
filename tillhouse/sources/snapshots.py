"""Table snapshots: small JSON manifests that list a table's Parquet folders."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql.types import StructType

from tillhouse.tables import Table

TableMetadata = Mapping[str, Any]

# Metadata key that overrides a table's declared partitioning.
PARTITION_BY_KEY = "partition_by"


class DataFolder(NamedTuple):
    """The Parquet files produced by a single write to a single partition."""

    path: str
    version: int = 0
    partition_by: str | None = None
    partition: str | None = None
    batch: str | None = None

    @property
    def base_path(self) -> str | None:
        """The base path for partition discovery, if the folder name encodes a table column."""
        base, _, name = self.path.rsplit("/", 2)
        return base if name == f"{self.partition_by}={self.partition}" else None

    def may_hold(self, table: Table, partitions: Collection[str] | None) -> bool:
        """Return whether the folder may contain rows from the given partitions.

        A folder partitioned differently from the table can never be pruned.
        """
        same_partitioning = (
            table.partition_by and self.partition_by == table.partition_by
        )
        return (
            partitions is None or not same_partitioning or self.partition in partitions
        )


@dataclass(frozen=True)
class Snapshot:
    """One version of a table: its schema, data folders and writer-supplied metadata."""

    table: Table
    schema: StructType | None
    folders: list[DataFolder] = field(default_factory=list)
    notes: TableMetadata = field(default_factory=dict)
    version: int = 0

    def to_json(self, root: str) -> str:
        """Serialize to JSON. Paths under ``root`` are relative, so the warehouse can be moved."""
        folders = [
            f._replace(path=f.path.removeprefix(f"{root}/")) for f in self.folders
        ]
        return json.dumps(
            {
                "version": self.version,
                "schema": self.schema.toNullable().jsonValue(),
                "folders": [folder._asdict() for folder in folders],
                "notes": self.notes,
            }
        )

    @classmethod
    def from_json(cls, table: Table, text: str, root: str) -> Snapshot:
        """Deserialize a snapshot produced by ``to_json``."""
        manifest = json.loads(text)
        folders = [DataFolder(**folder) for folder in manifest["folders"]]
        folders = [
            f if ":/" in f.path else f._replace(path=f"{root}/{f.path}")
            for f in folders
        ]
        schema = StructType.fromJson(manifest["schema"])
        table = replace(
            table,
            partition_by=manifest["notes"].get(PARTITION_BY_KEY, table.partition_by),
        )
        return cls(table, schema, folders, manifest["notes"], manifest["version"])
