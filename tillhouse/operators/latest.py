"""Deduplication to the latest row per key, using an aggregate to reduce hot keys map-side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    by: str = "line_id",
) -> DataFrame:
    """Return the highest ``by`` for each key, with that row's ``value_cols``, including nulls."""
    latest = F.max(F.struct(by, *value_cols)).alias("_newest")
    return df.groupBy(*key_cols).agg(latest).select(*key_cols, "_newest.*")
