"""Dimension loads. Each load is planned as a single atomic table change."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.model import (
    NAMES,
    Dimension,
    ForeignKey,
    NameDimension,
    get_referencing_columns,
    source_field_name,
)
from tillhouse.operators.history import find_missing_members, open_versions, apply_scd2
from tillhouse.operators.lookup import lookup
from tillhouse.operators.members import get_candidate_members
from tillhouse.operators.upsert import get_latest_members, apply_scd1
from tillhouse.plans.settings import Load
from tillhouse.plans.staging import trim_lines
from tillhouse.sources.snapshots import TableMetadata
from tillhouse.sources.values import create_local_dataframe
from tillhouse.sources.warehouse import TableChange, Warehouse
from tillhouse.tables import BY_CURRENT_FLAG, Table

_HIGHEST_KEY = "highest_key"


def plan_name_dimensions(
    load: Load, dimensions: Sequence[NameDimension]
) -> TableChange:
    """Plan inserts for landed names with no current row, in one scan for all given dimensions."""
    highest_key = get_highest_key(load.warehouse, NAMES)
    existing = load.warehouse.read(NAMES.table, missing_ok=True)
    names = extract_distinct_names(trim_lines(load.landing), dimensions)
    new_members = find_missing_members(
        existing, names, NAMES, null_safe=load.settings.null_safe
    )
    rows = open_versions(new_members, NAMES, load.settings.load_time, highest_key)
    return TableChange(
        NAMES.table, rows, appends=True, notes=build_key_metadata(NAMES, highest_key)
    )


def plan_scd2(load: Load, dimension: Dimension) -> TableChange:
    """Plan an SCD Type 2 load using the published parent dimension.

    Expired versions are neither read nor rewritten.
    """
    warehouse = load.warehouse
    settings = load.settings
    parent = dimension.parent
    parents = parent and get_candidate_members(read_members(warehouse, parent), parent)
    source = load.scratch.keep(build_source_rows(load, dimension, parents))
    highest_key = get_highest_key(warehouse, dimension)
    current_partitions = get_current_partitions(dimension.table)
    existing = warehouse.read(dimension.table, current_partitions, missing_ok=True)
    rows = apply_scd2(
        existing,
        source,
        dimension,
        settings.load_time,
        highest_key,
        null_safe=settings.null_safe,
    )
    return TableChange(
        dimension.table,
        rows,
        current_partitions,
        notes=build_key_metadata(dimension, highest_key),
    )


def plan_scd1(load: Load, dimension: Dimension) -> TableChange:
    """Plan an SCD Type 1 load that upserts the latest line for each member."""
    lines = rename_to_dimension_columns(trim_lines(load.landing), dimension)
    members = load.scratch.keep(get_latest_members(lines, dimension))
    highest_key = get_highest_key(load.warehouse, dimension)
    existing = load.warehouse.read(dimension.table, missing_ok=True)
    rows = apply_scd1(
        existing, members, dimension, load.settings.load_time, highest_key
    )
    return TableChange(
        dimension.table, rows, notes=build_key_metadata(dimension, highest_key)
    )


def append_members(
    warehouse: Warehouse,
    dimension: Dimension,
    columns: Sequence[str],
    rows: Iterable[Sequence[object]],
    load_time: datetime,
) -> None:
    """Append manually entered rows as given, without matching them against existing rows.

    Each row gets a new surrogate key and is marked as current. Other omitted columns are null.
    """
    table = dimension.table
    highest_key = get_highest_key(warehouse, dimension)
    source = create_local_dataframe(
        warehouse.spark, rows, StructType([table.schema[c] for c in columns])
    )
    new_versions = open_versions(
        source.to(table.schema), dimension, load_time, highest_key
    )
    warehouse.apply(
        TableChange(
            table,
            new_versions,
            appends=True,
            notes=build_key_metadata(dimension, highest_key),
        )
    )


def build_source_rows(
    load: Load, dimension: Dimension, parents: DataFrame | None, per: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct members in the landed lines, using the dimension's column names.

    Members are inner-joined to ``parents`` by name, giving one row per match and dropping members
    with none. The ``per`` columns are added to both the deduplication key and the join key.
    """
    lines = trim_lines(load.landing)
    latest_wins = load.settings.latest_wins and not per
    if latest_wins:
        members = lines.groupBy(*dimension.fields).agg(
            F.max("loaded_at").alias("loaded_at")
        )
    else:
        members = lines.select(*dimension.fields, *per).distinct()
    if dimension.parent:
        join_keys = [*dimension.parent.fields, *per]
        members = lookup(
            members, parents, join_keys, skewed_like=load.hot_keys or lines
        )
    members = rename_to_dimension_columns(members, dimension)
    if latest_wins:
        members = load.scratch.keep(
            members.withColumn("member", F.struct(*dimension.business_key))
        )
        latest = members.groupBy("member").agg(F.max("loaded_at").alias("loaded_at"))
        members = lookup(members, latest, ["member", "loaded_at"], "left_semi")
    return members.select(*dimension.columns, *per)


def extract_distinct_names(
    lines: DataFrame, dimensions: Sequence[NameDimension], per: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct (dimension, member_name) pairs in trimmed lines, by ``per`` group."""
    nullable_dimensions = [
        dimension.name for dimension in dimensions if dimension.allows_null
    ]
    return (
        lines.unpivot(
            list(per), [dimension.name for dimension in dimensions], *NAMES.columns
        )
        .distinct()
        .filter(
            F.col("member_name").isNotNull()
            | F.col("dimension").isin(nullable_dimensions)
        )
    )


def rename_to_dimension_columns(lines: DataFrame, dimension: Dimension) -> DataFrame:
    """Rename source fields to the dimension columns they map to."""
    return lines.withColumnsRenamed(
        {source_field_name(column): column for column in dimension.columns}
    )


def read_members(warehouse: Warehouse, foreign_key: ForeignKey) -> DataFrame:
    """Read a dimension for lookups, pruning expired versions unless the foreign key needs them."""
    partitions = (
        get_current_partitions(foreign_key.table) if foreign_key.current_only else None
    )
    return warehouse.read(foreign_key.table, partitions, missing_ok=True)


def get_current_partitions(table: Table) -> list[str] | None:
    """Return the partitions containing a dimension's current rows, or None for all partitions."""
    return ["true"] if table.partition_by == BY_CURRENT_FLAG else None


def get_highest_key(warehouse: Warehouse, dimension: Dimension) -> int:
    """Return the high-water mark of the dimension's surrogate keys.

    Loads record it in the table metadata. For an externally created table it is computed once,
    including from referencing tables: reusing an orphaned foreign key value would link old rows
    to a new member.
    """
    recorded_key = warehouse.snapshot(dimension.table).notes.get(_HIGHEST_KEY)
    if recorded_key is not None:
        return recorded_key
    key_columns = [
        (dimension.table, dimension.key),
        *get_referencing_columns(dimension.table),
    ]
    key_dfs = [
        warehouse.read(table).select(key)
        for table, key in key_columns
        if warehouse.has(table)
    ]
    max_row = (
        key_dfs
        and reduce(DataFrame.union, key_dfs).toDF("key").orderBy(F.desc("key")).first()
    )
    return max_row.key if max_row else 0


def build_key_metadata(dimension: Dimension, highest_key: int) -> TableMetadata:
    """Build the table metadata that keeps ``get_highest_key`` up to date on each write."""
    return {_HIGHEST_KEY: F.greatest(F.max(dimension.key), F.lit(highest_key))}
