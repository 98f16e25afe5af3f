"""Table writes are atomic, and scratch directories are created in the shared checkpoint directory."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tillhouse import Warehouse
from tillhouse.sources.scratch import ScratchDir, get_checkpoint_dir
from tillhouse.sources.values import create_local_dataframe
from tillhouse.sources.warehouse import TableChange, MissingTableError
from tillhouse.tables import DIM_CITY, Table

NUMBERS_TABLE = Table("numbers", partition_by="id div 10")


def make_numbers_df(spark, *values):
    return create_local_dataframe(spark, [(value,) for value in values], "id bigint")


def collect_sorted_ids(df):
    return sorted(row.id for row in df.collect())


def make_failing_df(spark):
    failing_expr = F.when(
        F.col("id") == 7, F.raise_error(F.lit("disk full"))
    ).otherwise(F.col("id"))
    return spark.range(0, 8, numPartitions=4).select(failing_expr.alias("id"))


def test_reading_missing_table_raises_unless_missing_ok(warehouse):
    with pytest.raises(MissingTableError):
        warehouse.read(DIM_CITY)
    assert warehouse.read(DIM_CITY, missing_ok=True).columns == DIM_CITY.schema.names
    assert warehouse.tables() == []


def test_table_can_be_overwritten_from_itself(spark, warehouse):
    warehouse.overwrite(NUMBERS_TABLE, make_numbers_df(spark, 1, 2))
    original_df = warehouse.read(NUMBERS_TABLE)
    warehouse.overwrite(NUMBERS_TABLE, original_df.withColumn("id", F.col("id") + 10))
    assert (
        collect_sorted_ids(original_df),
        collect_sorted_ids(warehouse.read(NUMBERS_TABLE)),
    ) == ([1, 2], [11, 12])


def test_failed_multi_table_write_leaves_all_tables_unchanged(spark, warehouse):
    warehouse.overwrite(NUMBERS_TABLE, make_numbers_df(spark, 1))
    changes = [
        TableChange(Table("other"), make_numbers_df(spark, 2)),
        TableChange(NUMBERS_TABLE, make_failing_df(spark)),
    ]
    with pytest.raises(Exception, match="disk full"):
        warehouse.apply_all(changes)
    assert collect_sorted_ids(warehouse.read(NUMBERS_TABLE)) == [1]
    assert [table.name for table in warehouse.tables()] == ["numbers"]


def test_partition_overwrite_preserves_files_in_other_partitions(spark, warehouse):
    warehouse.overwrite(NUMBERS_TABLE, make_numbers_df(spark, 1, 11, 21))
    untouched_files = set(warehouse.read(NUMBERS_TABLE, ["0", "2"]).inputFiles())
    new_df = make_numbers_df(spark, 12, 35)
    partitions = warehouse.partitions_of(NUMBERS_TABLE, new_df)
    warehouse.apply(TableChange(NUMBERS_TABLE, new_df, partitions))
    assert partitions == ["1"]
    assert collect_sorted_ids(warehouse.read(NUMBERS_TABLE)) == [1, 12, 21, 35]
    assert untouched_files < set(warehouse.read(NUMBERS_TABLE).inputFiles())


def test_first_write_after_partition_spec_change_repartitions_table(spark, warehouse):
    warehouse.overwrite(NUMBERS_TABLE, make_numbers_df(spark, 1, 6, 11))
    repartitioned_table = Table(NUMBERS_TABLE.name, partition_by="id div 5")
    partitions = warehouse.partitions_of(repartitioned_table, make_numbers_df(spark, 6))
    warehouse.apply(
        TableChange(
            repartitioned_table,
            warehouse.read(repartitioned_table, partitions),
            partitions,
        )
    )
    assert [
        collect_sorted_ids(warehouse.read(repartitioned_table, [partition]))
        for partition in "012"
    ] == [[1], [6], [11]]


def test_partition_pruning_works_across_writes_and_clones(spark, warehouse, capsys):
    daily_table = Table("daily", partition_by="day")
    df = spark.range(60, numPartitions=12).selectExpr("id % 3 AS day", "id")
    warehouse.overwrite(daily_table, df)
    sandbox = warehouse.sandbox(daily_table)
    sandbox.apply(TableChange(daily_table, df, appends=True))

    assert len(warehouse.read(daily_table).inputFiles()) == 3
    assert sorted(sandbox.read(daily_table).collect()) == sorted(df.collect() * 2)
    sandbox.read(daily_table).filter("day BETWEEN 1 AND 2").explain("formatted")
    assert capsys.readouterr().out.count("PartitionFilters: [isnotnull(day") == 2


def test_large_write_creates_no_more_files_than_small_write(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tillhouse.sources.warehouse._SMALL_INPUT_BYTES", 0)
    df = spark.range(30).repartition(12)
    snapshot = warehouse.apply(
        TableChange(NUMBERS_TABLE, df, notes={"rows": F.count("*")})
    )
    assert (
        len(warehouse.read(NUMBERS_TABLE).inputFiles()),
        snapshot.notes["rows"],
    ) == (3, 30)


def test_latest_snapshot_is_found_for_any_version_count(warehouse):
    for version in range(1, 20):
        warehouse.note(DIM_CITY, {"turn": version})
        assert warehouse.snapshot(DIM_CITY).notes == {"turn": version}


def test_only_replaced_folders_are_unused(spark, warehouse):
    unpartitioned_table = Table("plain")
    old_snapshots = [
        warehouse.overwrite(table, make_numbers_df(spark, 1, 11))
        for table in (NUMBERS_TABLE, unpartitioned_table)
    ]
    warehouse.apply(TableChange(NUMBERS_TABLE, make_numbers_df(spark, 2), ["0"]))
    warehouse.overwrite(unpartitioned_table, make_numbers_df(spark, 2))
    assert warehouse.unused_folders() == [
        snapshot.folders[0].path for snapshot in old_snapshots
    ]


def test_retried_batch_append_replaces_previous_attempt(spark, warehouse):
    for value, batch in [
        (1, None),
        (2, "monday"),
        (3, "tuesday"),
        (4, "monday"),
        (5, None),
    ]:
        warehouse.apply(
            TableChange(
                NUMBERS_TABLE, make_numbers_df(spark, value), appends=True, batch=batch
            )
        )
    assert collect_sorted_ids(warehouse.read(NUMBERS_TABLE)) == [1, 3, 4, 5]


def test_snapshot_notes_are_computed_on_write_and_persist_across_writes(
    spark, warehouse
):
    warehouse.apply(
        TableChange(
            NUMBERS_TABLE,
            make_numbers_df(spark, 4, 9),
            notes={"top": F.max("id"), "by": "me"},
        )
    )
    warehouse.overwrite(NUMBERS_TABLE, make_numbers_df(spark))
    assert warehouse.snapshot(NUMBERS_TABLE).notes == {"top": 9, "by": "me"}
    assert collect_sorted_ids(warehouse.read(NUMBERS_TABLE)) == []


def test_second_concurrent_writer_fails(spark, warehouse):
    first, second = (
        warehouse.prepare(TableChange(NUMBERS_TABLE, make_numbers_df(spark, n)))
        for n in (1, 2)
    )
    warehouse.publish(first)
    with pytest.raises(FileExistsError):
        warehouse.publish(second)
    assert collect_sorted_ids(warehouse.read(NUMBERS_TABLE)) == [1]


def test_plain_parquet_is_read_as_table_and_never_modified(spark, warehouse):
    path = f"{warehouse.root}/numbers.parquet"
    make_numbers_df(spark, 1, 11).write.parquet(path)
    assert collect_sorted_ids(warehouse.read(NUMBERS_TABLE, ["0"])) == [1, 11]
    warehouse.apply(TableChange(NUMBERS_TABLE, make_numbers_df(spark, 2, 11), ["0"]))
    assert (
        collect_sorted_ids(warehouse.read(NUMBERS_TABLE)),
        collect_sorted_ids(spark.read.parquet(path)),
    ) == ([2, 11], [1, 11])


def test_sandbox_isolates_writes_and_batch_names_from_source(spark, warehouse):
    warehouse.apply(
        TableChange(
            NUMBERS_TABLE, make_numbers_df(spark, 1), appends=True, batch="first"
        )
    )
    sandbox = warehouse.sandbox(NUMBERS_TABLE)
    sandbox.apply(
        TableChange(
            NUMBERS_TABLE, make_numbers_df(spark, 2), appends=True, batch="first"
        )
    )
    assert (
        collect_sorted_ids(sandbox.read(NUMBERS_TABLE)),
        collect_sorted_ids(warehouse.read(NUMBERS_TABLE)),
    ) == ([1, 2], [1])


def test_copied_warehouse_is_self_contained(spark, warehouse, tmp_path):
    warehouse.overwrite(NUMBERS_TABLE, make_numbers_df(spark, 1))
    backup = Warehouse(
        spark, shutil.copytree(tmp_path / "warehouse", tmp_path / "backup")
    )
    assert all("/backup/" in file for file in backup.read(NUMBERS_TABLE).inputFiles())
    assert collect_sorted_ids(backup.read(NUMBERS_TABLE)) == [1]


def test_scratch_dir_is_under_checkpoint_dir_and_removes_only_itself(spark):
    with ScratchDir(spark) as other_scratch:
        with ScratchDir(spark) as scratch:
            assert collect_sorted_ids(scratch.keep(make_numbers_df(spark, 1))) == [1]
            assert scratch.path.startswith(get_checkpoint_dir(spark))
        assert not Path(scratch.path.removeprefix("file:")).exists()
        assert Path(other_scratch.path.removeprefix("file:")).exists()


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
