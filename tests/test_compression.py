"""Tests that a load compresses its output tables and intermediate results."""

from __future__ import annotations

from unittest.mock import patch
from urllib.parse import urlparse

from pyarrow import parquet

from tests.support.rows import row_multiset, make_landing_df, make_line
from tillhouse import NORMALIZED, Warehouse, run_load
from tillhouse.sources.scratch import ScratchDir
from tillhouse.tables import DIM_NAMES, FACT_SALES, Table

_CODEC_CONFIG_KEY = "spark.sql.parquet.compression.codec"


def get_compression_codecs(df):
    file_metadata = [
        parquet.read_metadata(urlparse(path).path) for path in df.inputFiles()
    ]
    return {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    }


def test_load_compresses_all_output_with_zstd(spark, warehouse):
    original_keep = ScratchDir.keep
    scratch_codecs = set()

    def keep_and_record_codecs(scratch, rows):
        materialized_df = original_keep(scratch, rows)
        scratch_codecs.update(get_compression_codecs(materialized_df))
        return materialized_df

    with patch.object(ScratchDir, "keep", keep_and_record_codecs):
        run_load(
            warehouse, NORMALIZED, make_landing_df(spark, make_line())
        ).raise_on_failure()
    facts_df = warehouse.read(FACT_SALES)
    assert row_multiset(facts_df, "order_id", "revenue") == {("O1", 10.5): 1}
    assert (
        scratch_codecs
        == get_compression_codecs(facts_df)
        == get_compression_codecs(warehouse.read(DIM_NAMES))
        == {"ZSTD"}
    )


def test_session_codec_overrides_default(spark, tmp_path):
    spark.conf.set(_CODEC_CONFIG_KEY, "gzip")
    try:
        warehouse = Warehouse(spark, tmp_path)
        warehouse.overwrite(Table("numbers"), spark.range(10))
    finally:
        spark.conf.unset(_CODEC_CONFIG_KEY)
    assert get_compression_codecs(warehouse.read(Table("numbers"))) == {"GZIP"}
