"""An as-of join that finds the dimension version in effect on a given date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import date_key
from tillhouse.model import Dimension
from tillhouse.operators.lookup import lookup


def find_as_of_versions(
    facts: DataFrame,
    dimension_df: DataFrame,
    dimension: Dimension,
    date_col: str,
    output_col: str,
) -> DataFrame:
    """Return the facts' (key, date) pairs whose as-of key differs, with that key in ``output_col``.

    The as-of version is the member's latest version effective on or before ``date_col`` (yyyymmdd),
    falling back to its first. Versions and lookup dates are merged into a timeline with one row
    per member and date, which avoids joining each fact to every version of its member.
    """
    business_key = list(dimension.business_key)
    key = dimension.key
    versions = dimension_df.dropna(subset=business_key).select(
        *business_key, key, "effective_from"
    )
    version = F.struct("effective_from", key)
    changed_members = (
        versions.groupBy(*business_key)
        .agg(F.min(version)[key].alias("_first"), F.count("*").alias("_versions"))
        .filter("_versions > 1")
    )
    key_mapping = lookup(versions, changed_members, business_key).select(
        key, *business_key, "_first"
    )
    probes = facts.select(key, date_col).distinct().join(key_mapping, key)

    start_date = date_key("effective_from").alias(date_col)
    version_starts = versions.select(*business_key, start_date, version.alias("_start"))
    window = Window.partitionBy(*business_key).orderBy(date_col)
    timeline = (
        version_starts.unionByName(
            probes.select(*business_key, date_col), allowMissingColumns=True
        )
        .groupBy(*business_key, date_col)
        .agg(F.max("_start")[key].alias("_begun"))
        .select(
            *business_key,
            date_col,
            F.last("_begun", ignorenulls=True).over(window).alias("_latest"),
        )
    )
    return (
        lookup(probes, timeline, [*business_key, date_col])
        .select(key, date_col, F.coalesce("_latest", "_first").alias(output_col))
        .filter(F.col(output_col) != F.col(key))
    )
