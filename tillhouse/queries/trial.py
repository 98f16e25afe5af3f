"""Shared query helpers for reading tables, running sandboxed trial loads and reading results."""

from __future__ import annotations

from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.actions import INSERTED, action_is
from tillhouse.functions.calendar import DEFAULT_CALENDAR
from tillhouse.functions.versions import format_timestamp_millis
from tillhouse.model import Dimension, Model
from tillhouse.plans.loads import run_load
from tillhouse.plans.settings import LoadSettings
from tillhouse.plans.staging import landed_lines
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import Table

# Use a fixed load time so that results are comparable across trial runs.
TRIAL_SETTINGS = LoadSettings(datetime(2027, 1, 1), DEFAULT_CALENDAR)


def read(spark: SparkSession, root: str, *tables: Table) -> list[DataFrame]:
    """Read the given tables from the warehouse at ``root``."""
    return list(map(Warehouse(spark, root).read, tables))


def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """Read the landed lines from the warehouse at ``root``."""
    return landed_lines(Warehouse(spark, root))


def sandbox(spark: SparkSession, root: str, *tables: Table) -> Warehouse:
    """Create a temporary warehouse containing clones of only the given tables."""
    return Warehouse(spark, root).sandbox(*tables)


def run_trial_load(
    spark: SparkSession,
    root: str,
    model: Model,
    *tables: Table,
    settings: LoadSettings = TRIAL_SETTINGS,
    **options: Any,
) -> Warehouse:
    """Call ``run_load`` on a sandbox of these tables and return the sandbox. Raise on failure."""
    warehouse = sandbox(spark, root, *tables)
    run_load(
        warehouse, model, read_landing(spark, root), settings, **options
    ).raise_on_failure()
    return warehouse


def read_loaded_dimension(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Read a loaded dimension with each row's merge action and ``prior_key`` (null for inserts)."""
    df = with_effective_to_as_string(warehouse.read_with_actions(dimension.table))
    prior_key = F.when(~action_is(INSERTED), F.col(dimension.key)).alias("prior_key")
    return df.select(dimension.key, prior_key, *df.drop(dimension.key).columns)


def with_effective_to_as_string(df: DataFrame) -> DataFrame:
    """Format ``effective_to`` as a string, since the year 9999 overflows pandas timestamps."""
    return df.withColumn("effective_to", format_timestamp_millis("effective_to"))
