"""Read CSV uploads with strict validation.

Spark's CSV reader silently repairs stray quotes, pads short records and lets an unclosed quote
consume the rest of a file. A corrupt upload would load as plausible but incorrect rows, so each
file's encoding and quoting and each record's field count are validated before parsing.

Large uploads are split into blocks at line boundaries. A running quote count identifies the blocks
that start inside a quoted field, so any task can validate and split a block independently.

Files are identified by their path relative to the input folder, so identical names in different
subfolders do not collide.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Sequence
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup
from tillhouse.operators.ordering import running_total
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.scratch import ScratchDir
from tillhouse.sources.values import create_local_dataframe
from tillhouse.tables import EXTRACT_SCHEMA

BAD_ENCODING = "invalid_utf8"
BAD_QUOTING = "stray_or_unclosed_quote"
WRONG_FIELD_COUNT = "wrong_field_count"

# RFC 4180 with LF or CRLF record terminators. All quantifiers are possessive, so matching takes
# linear time and constant stack space regardless of file size.
_QUOTED_PATTERN = r'"[^"]*+"'
_FIELD_PATTERN = rf'(?:(?:{_QUOTED_PATTERN})++|[^",\n]*+)'
_WELL_QUOTED_FILE_PATTERN = rf"\A{_FIELD_PATTERN}(?:(?:,|\r?\n){_FIELD_PATTERN})*+\z"
_RECORD_PATTERN = rf'(?:{_QUOTED_PATTERN}|[^"\r\n]++|\r(?!\n))++'
_BOM_PATTERN = r"\A\x{FEFF}"

# Larger uploads are split into blocks. Blocks are small because Spark reads thousands at once.
_LARGE_BYTES = 4 << 20
_LINES_PER_BLOCK = 50
_CHARACTERS_PER_BLOCK = 8192
_BLOCK_KEY = ["file_name", "place"]
_COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"

# Records from the remaining uploads are parsed in chunks of this size to balance the tasks.
_RECORDS_PER_CHUNK = 1000
_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"'}
# from_csv treats NUL and U+FFFF as sentinels, which also corrupts subsequent records. They are
# percent-encoded before parsing, along with "%" and "+", which decoding would otherwise alter.
_ENCODED_CHARACTERS = "%+\0\uffff"

_URI_SCHEME_PATTERN = r"^[^:/]+:(//[^/]*)?"
_WILDCARD_PATTERN = r"[*?\[\]{}\\]"


def list_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """List (file_name, uri, arrived_at) for all files under a folder, without opening them.

    Spark's readers return no row for zero-byte files, so these have a null arrived_at.
    """
    files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    uris_df = create_local_dataframe(spark, zip(files_df.inputFiles()), "uri string")
    listing_df = uris_df.withColumn(
        "file_name", _relative_file_name(spark, folder, "uri")
    )
    return listing_df.join(
        files_df.select(*_file_metadata_columns(spark, folder)), "file_name", "left"
    )


def read_upload_folder(
    spark: SparkSession,
    folder: str,
    *,
    stream: bool = False,
    encoding: str = "utf-8",
    only: Sequence[str] = (),
) -> DataFrame:
    """Read each file under a folder as one (file_name, arrived_at, body) row.

    Each body is a single value and must fit in task memory; ``read_folder_records`` has no such
    limit. ``encoding`` must be UTF-8 or a single-byte encoding such as "windows-1252". ``only``
    selects files by URI. Zero-byte files are omitted when ``only`` or ``stream`` is set.
    """
    reader = spark.readStream if stream else spark.read
    files_df = reader.text(
        _uris_to_escaped_paths(only) or folder, wholetext=True, recursiveFileLookup=True
    )
    uploads_df = _files_to_uploads(files_df, folder, encoding)
    if stream or only:
        return uploads_df
    empty_files_df = list_uploads(spark, folder).filter("arrived_at IS NULL")
    return uploads_df.union(empty_files_df.select("file_name", "arrived_at", F.lit("")))


def read_trusted_csv(
    spark: SparkSession, path: str, *, encoding: str = "utf-8", only: Sequence[str] = ()
) -> DataFrame:
    """Read trusted CSV files with Spark's built-in reader, using the ``read_records`` schema.

    Files are read incrementally, so there is no size limit. An invalid field count or encoding
    fails the job, but quoting is not validated. record_no may start at any number.
    """
    # This charset preserves every byte unchanged.
    raw_encoding = "ISO-8859-1"
    reader = spark.read.options(
        header=True, multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
    )
    paths = _uris_to_escaped_paths(only) or path
    records_df = reader.csv(
        paths, EXTRACT_SCHEMA, encoding=raw_encoding, recursiveFileLookup=True
    )
    return records_df.select(
        *_file_metadata_columns(spark, path),
        (F.monotonically_increasing_id() + 1).alias("record_no"),
        *[F.lit(None).cast("string").alias(name) for name in ("problem", "record")],
        *[
            F.validate_utf8(_decoded(F.encode(c, raw_encoding), encoding)).alias(c)
            for c in records_df.columns
        ],
    )


def read_records(uploads_df: DataFrame, scratch: ScratchDir | None = None) -> DataFrame:
    """Parse uploads into one row per non-header record, with file_name, arrived_at and record_no.

    Valid records have the 21 source fields as untrimmed strings, with empty fields as null.
    Malformed records have a ``problem`` and their raw text in ``record``. A file with invalid
    encoding or quoting, or no records, yields a single row with a null record_no, so that every
    upload is accounted for. Blocks of large uploads are materialized in ``scratch``, by default
    until the application ends.
    """
    is_large = F.coalesce(F.octet_length("body"), F.lit(0)) > _LARGE_BYTES
    records_df = _split_into_records(uploads_df.filter(~is_large))
    large_df = uploads_df.filter(is_large)
    if not large_df.isEmpty():
        scratch = scratch or ScratchDir(uploads_df.sparkSession)
        records_df = records_df.unionByName(
            _blocks_to_records(_split_bodies_into_blocks(large_df, scratch), scratch)
        )
    return _parse_records(records_df)


def read_folder_records(
    spark: SparkSession,
    folder: str,
    scratch: ScratchDir,
    *,
    encoding: str = "utf-8",
    only: Sequence[str] = (),
) -> DataFrame:
    """Parse the files under a folder like ``read_records``, skipping zero-byte files.

    Large files are read in parallel and never loaded whole by one task, unless they are compressed.
    """
    paths = _uris_to_escaped_paths(only) or folder
    is_uncompressed = ~F.col("_metadata.file_name").rlike(_COMPRESSED_SUFFIX_PATTERN)
    # Exclude the BOM from the size, since the line reader returns no row for a BOM-only file.
    is_large = is_uncompressed & (
        F.col("_metadata.file_size") - len(codecs.BOM_UTF8) > _LARGE_BYTES
    )
    whole_files_df = spark.read.text(
        paths, wholetext=True, recursiveFileLookup=True
    ).filter(~is_large)
    lines_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).filter(
        is_large
    )
    records_df = _split_into_records(
        _files_to_uploads(whole_files_df, folder, encoding)
    )
    if not lines_df.isEmpty():
        blocks_df = _group_lines_into_blocks(lines_df, folder, encoding, scratch)
        records_df = records_df.unionByName(_blocks_to_records(blocks_df, scratch))
    return _parse_records(records_df)


def _parse_records(records_df: DataFrame) -> DataFrame:
    unquoted = F.regexp_replace("record", _QUOTED_PATTERN, "")
    comma_count = F.octet_length("unquoted") - F.octet_length(
        F.replace("unquoted", F.lit(","))
    )
    error_code = F.coalesce(
        "flaw", F.when(comma_count != len(EXTRACT_SCHEMA) - 1, WRONG_FIELD_COUNT)
    )
    is_valid = F.isnull("problem")
    fields = F.from_csv(_encoded(F.col("record")), EXTRACT_SCHEMA.toDDL(), _CSV_OPTIONS)
    decode_exprs = [
        f"url_decode(fields.{name}) AS {name}" for name in EXTRACT_SCHEMA.names
    ]
    return (
        records_df.withColumn("unquoted", unquoted)
        .withColumn("problem", error_code)
        .withColumns(
            {
                "fields": F.when(is_valid, fields),
                "record": F.when(~is_valid, F.col("record")),
            }
        )
        .selectExpr(
            "file_name", "arrived_at", "record_no", "problem", "record", *decode_exprs
        )
    )


def _files_to_uploads(files_df: DataFrame, folder: str, encoding: str) -> DataFrame:
    body = _decoded(F.col("value").cast("binary"), encoding).alias("body")
    return files_df.select(*_file_metadata_columns(files_df.sparkSession, folder), body)


def _uris_to_escaped_paths(uris: Sequence[str]) -> list[str]:
    return [re.sub(_WILDCARD_PATTERN, r"\\\g<0>", unquote(uri)) for uri in uris]


def _file_metadata_columns(spark: SparkSession, folder: str) -> list[Column]:
    return [
        _relative_file_name(spark, folder, "_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("arrived_at"),
    ]


def _relative_file_name(spark: SparkSession, folder: str, uri_col: str) -> Column:
    """Return a file's path relative to a folder or a glob's fixed prefix, or else its base name."""
    root = re.sub(
        _URI_SCHEME_PATTERN, "", HadoopFileSystem(spark, folder).absolute(folder)
    )
    root = re.sub(rf"/[^/]*{_WILDCARD_PATTERN}.*", "", root).rstrip("/") + "/"
    path = F.regexp_replace(
        F.url_decode(F.replace(uri_col, F.lit("+"), F.lit("%2B"))),
        _URI_SCHEME_PATTERN,
        "",
    )
    relative_path = F.when(path.startswith(root), F.substr(path, F.lit(len(root) + 1)))
    return relative_path.otherwise(F.substring_index(path, "/", -1))


def _decoded(raw_bytes: Column, encoding: str) -> Column:
    """Decode a binary column to a string, preserving invalid UTF-8 for later validation."""
    if codecs.lookup(encoding).name == "utf-8":
        return raw_bytes.cast("string")
    high_bytes = bytes(range(128, 256))
    characters = high_bytes.decode(encoding, "replace")
    if len(characters) != len(high_bytes):
        raise ValueError(
            f"{encoding} is neither UTF-8 nor an encoding of one byte per character"
        )
    return F.translate(
        F.decode(raw_bytes, "ISO-8859-1"), high_bytes.decode("latin-1"), characters
    )


def _encoded(text: Column) -> Column:
    for character in _ENCODED_CHARACTERS:
        text = F.replace(text, F.lit(character), F.lit(quote(character)))
    return text


def _split_into_records(uploads_df: DataFrame) -> DataFrame:
    text = F.regexp_replace(F.coalesce("body", F.lit("")), _BOM_PATTERN, "")
    is_well_quoted = F.col("text").rlike(_WELL_QUOTED_FILE_PATTERN)
    file_error = F.when(~F.is_valid_utf8("body"), BAD_ENCODING).when(
        ~is_well_quoted, BAD_QUOTING
    )
    records_with_header = F.regexp_extract_all("text", F.lit(_RECORD_PATTERN), 0)
    records = F.when(
        F.isnull("flaw"), F.filter(records_with_header, lambda _, index: index > 0)
    )
    exploded_records = F.posexplode_outer(records).alias("record_no", "record")
    return (
        uploads_df.withColumn("text", text)
        .withColumn("flaw", file_error)
        .select("file_name", "arrived_at", "flaw", exploded_records)
        .withColumn("record_no", F.col("record_no") + 1)
        .repartition("file_name", F.expr(f"record_no div {_RECORDS_PER_CHUNK}"))
    )


def _split_bodies_into_blocks(uploads_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Split bodies at line boundaries into (file_name, arrived_at, is_valid, place, text) rows."""
    text = F.regexp_replace("body", _BOM_PATTERN, "")
    block_pattern = rf"(?s).{{0,{_CHARACTERS_PER_BLOCK}}}+[^\n]*+\n?"
    exploded_blocks = F.posexplode(
        F.regexp_extract_all(text, F.lit(block_pattern), 0)
    ).alias("place", "text")
    validated_df = uploads_df.withColumn("is_valid", F.is_valid_utf8("body"))
    blocks_df = validated_df.select(
        "file_name", "arrived_at", "is_valid", exploded_blocks
    )
    return scratch.keep(blocks_df.repartition(*_BLOCK_KEY))


def _group_lines_into_blocks(
    lines_df: DataFrame, folder: str, encoding: str, scratch: ScratchDir
) -> DataFrame:
    """Group Spark's line reader output into blocks like those of ``_split_bodies_into_blocks``."""
    block_position = F.struct(
        "_metadata.file_block_start", F.expr(f"serial div {_LINES_PER_BLOCK} AS n")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("serial", "value")))["value"]
    metadata_cols = [
        *_file_metadata_columns(lines_df.sparkSession, folder),
        "_metadata.file_size",
    ]
    blocks_df = scratch.keep(
        lines_df.withColumn("serial", F.monotonically_increasing_id())
        .select(*metadata_cols, block_position.alias("place"), "serial", "value")
        .groupBy(*_BLOCK_KEY, "arrived_at", "file_size")
        .agg(F.array_join(sorted_lines, "\n").alias("text"))
    )
    # The reader strips any BOM and trailing newline. Infer which from the missing byte count.
    missing_bytes = F.max("file_size") - F.sum(F.octet_length("text") + 1) + 1
    file_stats_df = blocks_df.groupBy("file_name").agg(
        F.min("place").alias("first"),
        F.max("place").alias("last"),
        missing_bytes.alias("missing"),
    )
    bom = F.when(F.expr("place = first AND missing >= 3"), "\ufeff")
    newline = F.when(F.expr("place != last OR missing % 3 = 1"), "\n")
    restored_text = _decoded(
        F.concat_ws("", bom, "text", newline).cast("binary"), encoding
    )
    without_bom = F.when(
        F.expr("place = first"), F.regexp_replace("text", _BOM_PATTERN, "")
    )
    return (
        lookup(blocks_df, scratch.keep(file_stats_df), ["file_name"])
        .withColumn("text", restored_text)
        .withColumns(
            {
                "is_valid": F.is_valid_utf8("text"),
                "text": F.coalesce(without_bom, "text"),
            }
        )
        .select("file_name", "arrived_at", "is_valid", "place", "text")
    )


def _blocks_to_records(blocks_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Assemble records from line-aligned blocks, matching the output of ``_split_into_records``."""
    fragments_df = scratch.keep(_split_blocks_into_fragments(blocks_df, scratch))
    records_started = F.size("pieces") - F.col("begins_quoted")
    has_duplicate_blocks = F.count("place") > F.count_distinct("place")
    has_unclosed_quote = F.sum("ends_quoted") > F.sum("begins_quoted")
    file_error = (
        F.when(
            has_duplicate_blocks,
            F.raise_error(F.concat(F.lit("Two uploads are named "), "file_name")),
        )
        .when(~F.bool_and("is_valid"), BAD_ENCODING)
        .when(~F.bool_and("is_well_quoted") | has_unclosed_quote, BAD_QUOTING)
    )
    file_stats_df = scratch.keep(
        fragments_df.groupBy("file_name").agg(
            F.max("arrived_at").alias("arrived_at"),
            file_error.alias("flaw"),
            F.sum(records_started).alias("begun"),
        )
    )
    has_records = F.isnull("flaw") & (F.col("begun") > 1)

    # Drop corrupt files first, or an unclosed quote would merge the rest of a file into one record.
    valid_df = lookup(
        fragments_df,
        file_stats_df.filter(has_records).select("file_name"),
        ["file_name"],
        "left_semi",
    )
    record_no = F.expr("CAST(before + position - begins_quoted AS int)").alias(
        "record_no"
    )
    left_padding = F.expr("IF(position = 0, begins_quoted, 0)")
    right_padding = F.expr("IF(position = last, ends_quoted, 0)")
    fragment = F.substr(
        "piece", left_padding + 1, F.length("piece") - left_padding - right_padding
    )
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("place", fragment.alias("piece")))
    )["piece"]
    return (
        lookup(
            valid_df,
            _sum_preceding_blocks(fragments_df, records_started, scratch),
            _BLOCK_KEY,
        )
        .withColumn("last", F.size("pieces") - 1)
        .select("*", F.posexplode("pieces").alias("position", "piece"))
        .groupBy("file_name", "arrived_at", record_no)
        .agg(F.array_join(sorted_fragments, "").alias("record"))
        .filter("record_no > 0")
        .unionByName(
            file_stats_df.filter(~has_records).drop("begun"), allowMissingColumns=True
        )
    )


def _split_blocks_into_fragments(
    blocks_df: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Validate each block's quoting and split it into record fragments.

    A block boundary inside a quoted field is padded with a quote, so the block parses like a file.
    """
    quote_count = F.octet_length("text") - F.octet_length(F.replace("text", F.lit('"')))
    boundary_counts = {
        "begins_quoted": F.col("before"),
        "ends_quoted": F.col("before") + F.col("amount"),
    }
    opening_quote, closing_quote = (
        F.repeat(F.lit('"'), F.col(name)) for name in boundary_counts
    )
    return (
        lookup(
            blocks_df,
            _sum_preceding_blocks(blocks_df, quote_count, scratch),
            _BLOCK_KEY,
        )
        .withColumns(
            {name: (count % 2).cast("int") for name, count in boundary_counts.items()}
        )
        .withColumn("text", F.concat(opening_quote, "text", closing_quote))
        .withColumn("is_well_quoted", F.col("text").rlike(_WELL_QUOTED_FILE_PATTERN))
        .withColumn("pieces", F.regexp_extract_all("text", F.lit(_RECORD_PATTERN), 0))
        .drop("text", "before", "amount")
    )


def _sum_preceding_blocks(
    blocks_df: DataFrame, amount: Column, scratch: ScratchDir
) -> DataFrame:
    """Return each block's key, ``amount`` and exclusive prefix sum within its file (``before``)."""
    amounts_df = scratch.keep(blocks_df.select(*_BLOCK_KEY, amount.alias("amount")))
    totals_df = running_total(amounts_df, _BLOCK_KEY, F.col("amount"), "total", scratch)
    file_offsets_df = scratch.keep(
        totals_df.groupBy("file_name").agg(F.expr("min(total - amount) AS base"))
    )
    joined_df = lookup(
        totals_df, file_offsets_df, ["file_name"], skewed_like=amounts_df
    )
    return scratch.keep(
        joined_df.selectExpr(*_BLOCK_KEY, "amount", "total - amount - base AS before")
    )
