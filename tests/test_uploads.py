"""Reading and landing CSV uploads, compared with a parser that reads one character at a time."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support.by_hand import read_upload, trim_lines
from tests.support.duck import run_duckdb
from tests.support.messy import read_table, write_tables
from tests.support.rows import (
    FEBRUARY,
    JANUARY,
    MARCH,
    row_multiset,
    make_csv,
    collect_dicts,
    make_line,
)
from tillhouse import (
    Warehouse,
    ingest_export,
    ingest_folder,
    ingest_uploads,
    read_upload_folder,
)
from tillhouse.plans.ingest import UPLOAD_HISTORY, UPLOAD_QUARANTINE
from tillhouse.queries.expected import expected_sql
from tillhouse.queries.landing import ingest_csv_files
from tillhouse.queries.loads import csv_to_warehouse
from tillhouse.queries.streams import stream_csv_ingest
from tillhouse.sources.uploads import (
    BAD_ENCODING,
    BAD_QUOTING,
    WRONG_FIELD_COUNT,
    read_folder_records,
    read_records,
)
from tillhouse.sources.values import create_local_dataframe
from tillhouse.tables import LANDING_SALES, SALES_FILES, SOURCE_FIELDS

# Deliberately awkward text, made up for these tests.
SPECIAL_CHARACTERS = [
    "a",
    " ",
    ",",
    '"',
    "\n",
    "\r",
    "\r\n",
    "\\",
    "#",
    "\t",
    "é",
    "😀",
    "\0",
    "\uffff",
]
SPECIAL_CHARACTERS += ["%", "%41", "+"]


def make_uploads_df(spark, **bodies):
    rows = [(name, JANUARY, body) for name, body in bodies.items()]
    return create_local_dataframe(spark, rows, SALES_FILES.schema)


def read_expected_uploads(root):
    return {
        row["file_name"]: read_upload(row["body"])
        for row in read_table(root, "sales_files")
    }


@pytest.fixture(scope="module")
def awkward_root(tmp_path_factory):
    """Files full of quotes and line breaks, every third of them damaged in one place."""
    chance, files = random.Random(7), []

    def text():
        return "".join(chance.choices(SPECIAL_CHARACTERS, k=chance.randrange(4)))

    for number in range(300):
        lines = [
            {name: text() for name in SOURCE_FIELDS} for _ in range(chance.randrange(4))
        ]
        body = make_csv(*lines, record_end=chance.choice(["\n", "\r\n", "\n\r\n"]))
        if number % 3 == 0:
            at = chance.randrange(len(body))
            body = body[:at] + chance.choice([*SPECIAL_CHARACTERS, ""]) + body[at + 1 :]
        files.append(
            {"file_name": f"{number}.csv", "arrived_at": JANUARY, "body": body}
        )
    return write_tables({"sales_files": files}, tmp_path_factory.mktemp("awkward"))


@pytest.mark.parametrize("files", ["sample", "messy", "awkward", "empty"])
def test_sound_records_land_unchanged(spark, request, files):
    root = request.getfixturevalue(f"{files}_root")
    expected = [
        {"file_name": name, **record}
        for name, upload in read_expected_uploads(root).items()
        for record in upload.landed
    ]
    assert row_multiset(ingest_csv_files(spark, root)) == row_multiset(expected)


@pytest.mark.parametrize("files", ["sample", "messy", "awkward", "empty"])
def test_every_streamed_file_is_accounted_for(spark, request, files):
    root = request.getfixturevalue(f"{files}_root")
    expected = Counter()
    for name, upload in read_expected_uploads(root).items():
        orders = {record["order_id"] for record in trim_lines(upload.landed)} - {None}
        expected[
            name, upload.status, len(upload.landed), upload.rejected, len(orders)
        ] += 1
    assert row_multiset(stream_csv_ingest(spark, root)) == expected


@pytest.mark.parametrize("files", ["sample", "messy"])
def test_uploads_end_as_the_facts_of_a_first_load(spark, request, tmp_path, files):
    root = request.getfixturevalue(f"{files}_root")
    landed = [
        record
        for upload in read_expected_uploads(root).values()
        for record in upload.landed
    ]
    _, expected = run_duckdb(
        write_tables({"landing_sales": landed}, tmp_path),
        "SELECT order_date, ship_mode, count(*), sum(revenue), sum(profit) "
        f"FROM ({expected_sql('load_normalized_initial')}) GROUP BY ALL",
    )
    assert row_multiset(csv_to_warehouse(spark, root)) == row_multiset(expected)


def test_a_long_file_with_a_long_field_is_read_whole(spark, warehouse):
    name = 'a "long", name\n' * 20_000
    body = make_csv(make_line(product_name=name), *[make_line()] * 20_000)
    assert (
        ingest_uploads(warehouse, make_uploads_df(spark, long=body), JANUARY) == 20_001
    )
    assert (
        warehouse.read(LANDING_SALES).filter("line_id = 1").first().product_name == name
    )


def test_the_records_of_one_large_file_are_parsed_in_several_tasks(
    spark, many_partitions
):
    records = read_records(
        make_uploads_df(spark, large=make_csv(*[make_line()] * 10_000))
    )
    assert records.select(F.spark_partition_id()).distinct().count() > 1


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.usefixtures("small_splits")
@pytest.mark.parametrize("encoding", ["utf-8", "windows-1252"])
def test_blocks_give_the_records_of_whole_files(
    spark, scratch, awkward_root, tmp_path, monkeypatch, encoding
):
    bodies = [row["body"] for row in read_table(awkward_root, "sales_files")][:90]
    bodies.append(
        make_csv(*(make_line(row_id=str(n), city='a\n\n"b"\r\n') for n in range(500)))
    )
    # Odd beginnings and ends, and a corrupted byte, all made up for this test.
    ends = [
        "",
        "\n",
        "h",
        '"h"\na\r',
        '"h"\na\r\n',
        'h\n"a"\r',
        'h\n"a"\r\n',
        '\n"h\n\n"\n\na',
    ]
    bodies += ["\ufeff" * marks + end for marks in range(3) for end in ends]
    for number, body in enumerate([*map(str.encode, bodies), b"h\na\nb\n\xff\nc"]):
        (tmp_path / f"{number}.csv").write_bytes(body)
    uploads = read_upload_folder(spark, str(tmp_path), encoding=encoding).filter(
        "body != ''"
    )
    uploads = scratch.keep(uploads)
    whole = row_multiset(read_records(uploads))

    for name, value in [
        ("_LARGE_BYTES", 1),
        ("_LINES_PER_BLOCK", 2),
        ("_CHARACTERS_PER_BLOCK", 3),
    ]:
        monkeypatch.setattr(f"tillhouse.sources.uploads.{name}", value)
    assert row_multiset(read_records(uploads, scratch)) == whole
    assert (
        row_multiset(
            read_folder_records(spark, str(tmp_path), scratch, encoding=encoding)
        )
        == whole
    )


def test_large_files_are_checked_without_being_read_whole(
    warehouse, tmp_path, monkeypatch
):
    def decoded_if_small(octets, _encoding):
        too_large = F.raise_error("A task holds a whole file")
        return F.when(F.length(octets) > 1 << 20, too_large).otherwise(
            octets.cast("string")
        )

    monkeypatch.setattr("tillhouse.sources.uploads._decoded", decoded_if_small)
    folder = tmp_path / "uploads"
    body = make_csv(*[make_line(product_name="a\n" + "b" * 900)] * 5000)
    folder.mkdir()
    (folder / "short.csv").write_text(body + "Total,3\n")
    (folder / "cut.csv").write_text(body + '1,"O')
    assert ingest_folder(warehouse, str(folder), JANUARY) == 5000
    assert row_multiset(warehouse.read(UPLOAD_QUARANTINE).drop("loaded_at")) == Counter(
        [
            ("short.csv", 5001, "Total,3", WRONG_FIELD_COUNT),
            ("cut.csv", None, None, BAD_QUOTING),
        ]
    )


def test_two_large_uploads_of_one_name_are_an_error(spark, warehouse):
    upload = make_uploads_df(
        spark, twice=make_csv(*[make_line(product_name="b" * 900)] * 5000)
    )
    with pytest.raises(Exception, match="Two uploads are named twice"):
        ingest_uploads(warehouse, upload.union(upload), JANUARY)


def test_rejects_are_quarantined_with_their_reason(spark, warehouse):
    uploads = make_uploads_df(
        spark,
        short=make_csv(make_line()) + "Total,3\n",
        cut=make_csv(make_line()) + '1,"O',
    )
    assert ingest_uploads(warehouse, uploads, JANUARY) == 1
    assert row_multiset(warehouse.read(UPLOAD_QUARANTINE).drop("loaded_at")) == Counter(
        [("short", 2, "Total,3", WRONG_FIELD_COUNT), ("cut", None, None, BAD_QUOTING)]
    )


def test_lines_are_numbered_in_order_of_arrival(spark, warehouse, many_partitions):
    files = [
        ("a", MARCH, make_csv(make_line(row_id="4"))),
        ("b", JANUARY, make_csv(make_line(row_id="1"), make_line(row_id="2"))),
        ("c", FEBRUARY, make_csv(make_line(row_id="3"))),
    ]
    ingest_uploads(
        warehouse, create_local_dataframe(spark, files, SALES_FILES.schema), MARCH
    )
    ingest_uploads(
        warehouse, make_uploads_df(spark, later=make_csv(make_line(row_id="5"))), MARCH
    )
    numbered = {
        row["line_id"]: row["row_id"]
        for row in collect_dicts(warehouse.read(LANDING_SALES))
    }
    assert numbered == {number: str(number) for number in range(1, 6)}


def test_the_files_of_a_folder_land_once_each(spark, warehouse, tmp_path):
    folder = tmp_path / "uploads"
    folder.mkdir()
    landed = []
    for name in ("first.csv", "first.csv", "copy.csv"):
        (folder / name).write_bytes(
            ("\ufeff" + make_csv(make_line(city="Zoë\r\nton"))).encode()
        )
        landed.append(
            ingest_uploads(warehouse, read_upload_folder(spark, str(folder)), JANUARY)
        )
    assert landed == [1, 0, 1]
    assert row_multiset(warehouse.read(LANDING_SALES), "city") == {("Zoë\r\nton",): 2}


def test_a_bulk_export_lands_once_and_whole_or_not_at_all(warehouse, tmp_path):
    export = tmp_path / "export.csv"
    lines = [
        make_line(product_name='Fork 4", "Deluxe"\nC:\\'),
        make_line(city=" Ashby ", profit=None),
    ]
    export.write_text(make_csv(*lines))
    assert [ingest_export(warehouse, str(export), JANUARY) for _ in range(2)] == [2, 0]

    export.write_text(make_csv(make_line()) + "Total,3\n")
    with pytest.raises(Exception, match="FAILFAST"):
        ingest_export(warehouse, str(export), JANUARY)
    assert (
        collect_dicts(
            warehouse.read(LANDING_SALES).orderBy("line_id").select(*SOURCE_FIELDS)
        )
        == lines
    )


@pytest.mark.parametrize("bulk", [False, True])
def test_a_folder_lands_exactly_what_is_new(warehouse, tmp_path, bulk):
    folder = tmp_path / "up loads"
    bodies = {
        f"{shop}/sales.csv": make_csv(make_line(row_id=shop))
        for shop in ("a", "é [1] 5%+")
    }
    for name, body in (bodies | {"zero.csv": "", "header.csv": make_csv()}).items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(body.encode())
    assert ingest_folder(warehouse, str(folder), JANUARY, bulk=bulk) == 2

    # One path is reused. The other file is damaged but looks unchanged, and so must stay unread.
    reused, unchanged = (folder / name for name in bodies)
    reused.write_text(make_csv(make_line(row_id="later")))
    times = unchanged.stat()
    unchanged.write_text('header\n"')
    os.utime(unchanged, ns=(times.st_atime_ns, times.st_mtime_ns))
    assert ingest_folder(warehouse, f"{folder}/*", FEBRUARY, bulk=bulk) == 1

    landed = warehouse.read(LANDING_SALES)
    assert row_multiset(landed, "line_id") == Counter([(1,), (2,), (3,)])
    assert row_multiset(landed, "row_id") == Counter(
        [("a",), ("é [1] 5%+",), ("later",)]
    )
    assert row_multiset(
        warehouse.read(UPLOAD_HISTORY), "file_name", "status"
    ) == Counter(
        [(name, "landed") for name in (*bodies, "a/sales.csv")]
        + [("zero.csv", "empty"), ("header.csv", "empty")]
    )


def test_another_encoding_is_refused_unless_it_is_named(spark, warehouse, tmp_path):
    folder = tmp_path / "uploads"
    folder.mkdir()
    (folder / "old.csv").write_bytes(
        make_csv(make_line(city="Zoë €")).encode("windows-1252")
    )
    (folder / "zero.csv").touch()
    assert (
        ingest_uploads(warehouse, read_upload_folder(spark, str(folder)), JANUARY) == 0
    )
    assert row_multiset(warehouse.read(UPLOAD_QUARANTINE), "problem") == {
        (BAD_ENCODING,): 1
    }
    assert row_multiset(warehouse.read(UPLOAD_HISTORY), "status") == {
        ("rejected",): 1,
        ("empty",): 1,
    }

    other = warehouse.sandbox()
    with pytest.raises(Exception, match="INVALID_UTF8_STRING"):
        ingest_export(other, str(folder), JANUARY)
    for target, bulk in [(warehouse, False), (other, True)]:
        ingest_folder(target, str(folder), JANUARY, bulk=bulk, encoding="windows-1252")
        assert row_multiset(target.read(LANDING_SALES), "city") == {("Zoë €",): 1}


def test_two_uploads_of_one_name_are_an_error(spark, warehouse):
    upload = make_uploads_df(spark, twice=make_csv(make_line()))
    with pytest.raises(Exception, match="Two uploads are named twice"):
        ingest_uploads(warehouse, upload.union(upload), JANUARY)
    assert warehouse.tables() == []


def test_a_run_that_breaks_off_lands_nothing_twice(spark, warehouse):
    class Breaking(Warehouse):
        def publish(self, snapshot):
            if snapshot.table == UPLOAD_HISTORY:
                raise ConnectionError
            return super().publish(snapshot)

    uploads = make_uploads_df(spark, only=make_csv(make_line()) + "Total,3\n")
    with pytest.raises(ConnectionError):
        ingest_uploads(Breaking(spark, warehouse.root), uploads, JANUARY)
    ingest_uploads(warehouse, uploads, FEBRUARY)
    tables = (LANDING_SALES, UPLOAD_QUARANTINE, UPLOAD_HISTORY)
    assert [warehouse.read(table).count() for table in tables] == [1, 1, 1]
