"""Streaming results are unaffected by micro-batch boundaries, restarts and replayed batches."""

from __future__ import annotations

import random
import shutil
from collections import Counter
from functools import partial
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.duck import run_duckdb
from tests.support.messy import read_table, write_tables
from tests.support.rows import (
    EXPIRED_VERSION,
    FEBRUARY,
    JANUARY,
    CURRENT_VERSION,
    row_multiset,
    make_csv,
    collect_dicts,
    make_landing_df,
    make_line,
    overwrite_table,
)
from tillhouse import Warehouse, read_upload_folder
from tillhouse.functions.versions import END_OF_TIME, VERSION_COLUMNS
from tillhouse.model import CUSTOMER, FLAT_PRODUCT
from tillhouse.plans.ingest import UPLOAD_HISTORY
from tillhouse.queries.expected import expected_sql
from tillhouse.queries.streams import stream_distinct_lines
from tillhouse.queries.trial import with_effective_to_as_string
from tillhouse.sources.warehouse import TableChange
from tillhouse.streaming import dimensions, facts, landing, runner
from tillhouse.streaming.runner import MicroBatch, read_parquet_stream
from tillhouse.tables import (
    DIM_CUSTOMER,
    DIM_NAMES,
    LANDING_SALES,
    STAR_CUSTOMER,
    STAR_PRODUCT,
)

# Query name -> (stream starter, result reader), for queries whose SQL defines the final result.
STREAMS = {
    "stream_distinct_lines": (
        landing.start_deduplication_stream,
        lambda warehouse: warehouse.read(landing.DISTINCT_LINES),
    ),
    "stream_fact_merge": (
        facts.start_live_sales_stream,
        lambda warehouse: warehouse.read(facts.LIVE_SALES),
    ),
    "stream_daily_revenue": (
        facts.start_daily_revenue_stream,
        lambda warehouse: warehouse.read(facts.DAILY_REVENUE),
    ),
    "stream_star_product_merge": (
        partial(dimensions.start_scd1_stream, dimension=FLAT_PRODUCT),
        lambda warehouse: warehouse.read(STAR_PRODUCT),
    ),
    "stream_customer_scd2": (
        partial(dimensions.start_scd2_stream, dimension=CUSTOMER),
        lambda w: with_effective_to_as_string(
            w.read(DIM_CUSTOMER).filter("year(effective_from) = 2026")
        ),
    ),
}


@pytest.fixture
def crash_after_second_batch(monkeypatch):
    """Fail the stream once, after batch 1 is processed but before Spark commits it."""
    pending_errors = [ConnectionError("power cut")]

    def start_stream(warehouse, target, rows, job, every):
        def failing_job(batch_warehouse, batch):
            job(batch_warehouse, batch)
            if batch.number == 1 and pending_errors:
                raise pending_errors.pop()

        return runner.start_stream(warehouse, target, rows, failing_job, every)

    for module in (dimensions, facts, landing):
        monkeypatch.setattr(module, "start_stream", start_stream)


@pytest.mark.usefixtures("crash_after_second_batch")
@pytest.mark.parametrize("query", STREAMS)
def test_result_is_unaffected_by_out_of_order_input_and_crash(
    spark, messy_root, tmp_path, query
):
    lines = read_table(messy_root, "landing_sales")
    random.Random(5).shuffle(lines)
    for i in range(3):
        write_tables({"landing_sales": lines[i::3]}, tmp_path)
        (tmp_path / "landing_sales.parquet").rename(tmp_path / f"{i}.parquet")
    source_warehouse = Warehouse(spark, messy_root)
    warehouse = source_warehouse.sandbox(*source_warehouse.tables())
    stream_df = read_parquet_stream(
        spark, tmp_path, LANDING_SALES.schema, files_per_batch=1
    )

    start_query, read_result = STREAMS[query]
    with pytest.raises(StreamingQueryException, match="power cut"):
        start_query(warehouse, stream_df).awaitTermination()
    start_query(warehouse, stream_df).awaitTermination()

    columns, expected = run_duckdb(messy_root, expected_sql(query))
    stored_columns = [column for column in columns if column != "prior_key"]
    assert row_multiset(read_result(warehouse), *stored_columns) == row_multiset(
        expected, *stored_columns
    )


@pytest.mark.usefixtures("crash_after_second_batch")
def test_files_are_ingested_exactly_once_despite_crash(spark, warehouse, tmp_path):
    folder = tmp_path / "uploads"
    folder.mkdir()

    def upload_and_ingest(name):
        (folder / name).write_text(make_csv(make_line(row_id=name)))
        uploads = read_upload_folder(spark, str(folder), stream=True)
        landing.start_ingest_stream(warehouse, uploads).awaitTermination()

    upload_and_ingest("a.csv")
    with pytest.raises(StreamingQueryException, match="power cut"):
        upload_and_ingest("b.csv")
    upload_and_ingest("c.csv")
    expected_files = Counter([("a.csv",), ("b.csv",), ("c.csv",)])
    assert row_multiset(warehouse.read(LANDING_SALES), "row_id") == expected_files
    assert row_multiset(warehouse.read(UPLOAD_HISTORY), "file_name") == expected_files


def test_stream_query_reads_only_published_lines(spark, warehouse):
    for row_id in ("first", "second", "second", "never published"):
        change = TableChange(
            LANDING_SALES,
            make_landing_df(spark, make_line(row_id=row_id)),
            appends=True,
        )
        prepared = warehouse.prepare(change)
        if row_id != "never published":
            warehouse.publish(prepared)
    deduplicated_df = stream_distinct_lines(spark, warehouse.root)
    assert row_multiset(deduplicated_df, "row_id") == Counter([("first",), ("second",)])


def test_split_delivery_can_retract_scd2_version_and_preserves_other_keys(
    spark, warehouse
):
    overwrite_table(warehouse, DIM_NAMES, (1, "segment", "Household", *CURRENT_VERSION))
    overwrite_table(warehouse, DIM_CUSTOMER, (1, "C1", "Ada", 1, *CURRENT_VERSION))
    renamed = make_line(customer_name="Ada B")
    batches = [
        [renamed, make_line(customer_name="Typo", loaded_at=FEBRUARY)],
        [renamed | {"loaded_at": FEBRUARY, "line_id": 3}],
    ]
    keys_by_batch = []
    for batch_id, lines in enumerate(batches):
        batch = MicroBatch("customers", batch_id, make_landing_df(spark, *lines))
        dimensions.merge_scd2_batch(warehouse, batch, CUSTOMER)
        rows = collect_dicts(warehouse.read(DIM_CUSTOMER))
        keys_by_batch.append(
            {row["customer_name"]: row["customer_key"] for row in rows}
        )

    assert keys_by_batch[1].items() < keys_by_batch[0].items()
    assert row_multiset(rows, "customer_name", *VERSION_COLUMNS) == Counter(
        [
            ("Ada", False, CURRENT_VERSION[1], JANUARY),
            ("Ada B", True, JANUARY, END_OF_TIME),
        ]
    )


def get_table_files(warehouse, table):
    return set(warehouse.read(table).inputFiles())


def test_in_order_deliveries_rewrite_one_bucket_and_skip_expired_versions(
    spark, warehouse
):
    overwrite_table(warehouse, DIM_NAMES, (1, "segment", "Household", *CURRENT_VERSION))
    other_customers = [
        (key, f"C{key}", "Bo", 1, *CURRENT_VERSION) for key in range(3, 9)
    ]
    versions = [
        (1, "C1", "A", 1, *EXPIRED_VERSION),
        (2, "C1", "Ada B", 1, *CURRENT_VERSION),
    ]
    overwrite_table(warehouse, DIM_CUSTOMER, *versions, *other_customers)

    def merge_batch(batch_id, **overrides):
        batch = MicroBatch(
            "customers", batch_id, make_landing_df(spark, make_line(**overrides))
        )
        dimensions.merge_scd2_batch(warehouse, batch, CUSTOMER)
        return warehouse.snapshot(DIM_CUSTOMER)

    assert merge_batch(0, customer_name="Ada B") == merge_batch(
        1, customer_name="Ada B"
    )
    files_before = get_table_files(warehouse, DIM_CUSTOMER)
    merge_batch(2, loaded_at=FEBRUARY)
    (replaced_file,) = files_before - get_table_files(warehouse, DIM_CUSTOMER)
    assert row_multiset(spark.read.parquet(replaced_file), "customer_key") == {(2,): 1}
    assert row_multiset(
        warehouse.read(DIM_CUSTOMER), "customer_name", "is_current"
    ) == Counter([("A", False), ("Ada B", False), ("Ada", True)] + [("Bo", True)] * 6)


def test_single_product_upsert_touches_one_bucket_and_ignores_stale_lines(
    spark, warehouse
):
    def upsert_batch(*lines):
        batch = MicroBatch("products", 0, make_landing_df(spark, *lines))
        dimensions.upsert_scd1_batch(warehouse, batch, FLAT_PRODUCT)
        return warehouse.snapshot(STAR_PRODUCT)

    first_snapshot = upsert_batch(*[make_line(product_id=f"P{i}") for i in range(1, 7)])
    assert upsert_batch(make_line(product_name="Outdated", line_id=0)) == first_snapshot

    # Corrupt the files in all other buckets so that reading any of them fails the test.
    for file_url in map(urlsplit, get_table_files(warehouse, STAR_PRODUCT)):
        if pq.ParquetFile(file_url.path).read()["product_id"].to_pylist() != ["P1"]:
            Path(file_url.path).write_bytes(b"unreadable")
    second_snapshot = upsert_batch(make_line(product_name="Spoon", line_id=9))
    assert (
        len(set(first_snapshot.folders) - set(second_snapshot.folders))
        == 1
        < len(second_snapshot.folders)
    )


def test_stream_applies_batches_after_checkpoint_reset(spark, warehouse, tmp_path):
    overwrite_table(warehouse, STAR_CUSTOMER)
    for line_count in (1, 2):
        source_path = f"{tmp_path}/source-{line_count}"
        make_landing_df(spark, *[make_line()] * line_count).write.parquet(source_path)
        stream_df = read_parquet_stream(spark, source_path, LANDING_SALES.schema)
        facts.start_daily_revenue_stream(warehouse, stream_df).awaitTermination()
        shutil.rmtree(tmp_path / "warehouse" / facts.DAILY_REVENUE.name / "stream")
    assert row_multiset(warehouse.read(facts.DAILY_REVENUE), "line_count") == {(3,): 1}


def test_folder_stream_records_zero_byte_file_as_empty(warehouse, tmp_path):
    (tmp_path / "uploads").mkdir()
    (tmp_path / "uploads" / "zero.csv").touch()
    landing.start_folder_ingest_stream(
        warehouse, str(tmp_path / "uploads")
    ).awaitTermination()
    assert row_multiset(warehouse.read(UPLOAD_HISTORY), "file_name", "status") == {
        ("zero.csv", "empty"): 1
    }
