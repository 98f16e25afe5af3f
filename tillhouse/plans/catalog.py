"""Create warehouse tables, list warehouse objects and run read-only SQL queries."""

from __future__ import annotations

import re
import threading
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from functools import reduce
from itertools import groupby
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import DEFAULT_CALENDAR, Calendar
from tillhouse.model import DateDimension, Model, Step
from tillhouse.operators.members import belongs_to_step
from tillhouse.operators.stacking import union_with_label
from tillhouse.plans.staging import define_staging_views
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import LANDING_SALES, Table

Parameters = Mapping[str, Any] | Sequence[Any]

_METADATA_STATEMENT_PATTERN = re.compile(r"\s*(show|describe|desc)\s", re.IGNORECASE)
_EXPLAIN_PATTERN = re.compile(
    r"\A\s*explain(\s+(codegen|cost|extended|formatted))?\s", re.IGNORECASE
)

# All threads of a session share its temporary views.
_TEMP_VIEWS_LOCK = threading.Lock()


class ReadOnlyError(PermissionError):
    """Raised when a statement is not read-only. Use loads or ``append_rows`` to modify tables."""


def create_tables(
    warehouse: Warehouse, model: Model, calendar: Calendar = DEFAULT_CALENDAR
) -> None:
    """Create empty model tables and populate the date dimension, replacing existing tables."""
    for table, step in {step.table: step for step in model.steps}.items():
        if isinstance(step, DateDimension):
            warehouse.overwrite(table, calendar.days(warehouse.spark))
        else:
            warehouse.create(table)


def list_objects(warehouse: Warehouse, staging_views: Sequence[str]) -> DataFrame:
    """List the warehouse tables and the given staging views with their column and row counts."""

    def describe_object(layer: str, name: str, kind: str, df: DataFrame) -> DataFrame:
        return df.select(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("object_name"),
            F.lit(kind).alias("kind"),
            F.lit(len(df.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
        )

    objects = [
        describe_object("stage", v, "view", warehouse.spark.table(v))
        for v in staging_views
    ]
    for table in warehouse.tables():
        layer = "landing" if table == LANDING_SALES else "target"
        objects.append(
            describe_object(layer, table.name, "table", warehouse.read(table))
        )
    return reduce(DataFrame.union, objects)


def count_rows(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Return each table's row count and, for dimensions, the number of current rows."""
    counts_by_table = {}
    for table in tables:
        df = warehouse.read(table)
        current_count = (
            F.count_if("is_current") if "is_current" in df.columns else F.lit(None)
        )
        counts = df.select(F.count("*"), current_count.cast("bigint"))
        counts_by_table[table.name] = counts.toDF("row_count", "current_rows")
    return union_with_label("table_name", counts_by_table)


def count_model_rows(warehouse: Warehouse, steps: Sequence[Step]) -> DataFrame:
    """Return (table_name, row_count) for a model's dimensions or fact, labeled by step name."""
    count_dfs = []
    for table, table_steps in groupby(steps, key=lambda step: step.table):
        count_exprs = [
            F.count_if(belongs_to_step(step)).alias(step.name) for step in table_steps
        ]
        totals = warehouse.read(table).agg(*count_exprs)
        count_dfs.append(totals.unpivot([], None, "table_name", "row_count"))
    return reduce(DataFrame.union, count_dfs)


def run_sql(
    warehouse: Warehouse, statement: str, parameters: Parameters | None = None
) -> DataFrame:
    """Run a query, SHOW, DESCRIBE or EXPLAIN against the warehouse tables and staging views.

    Other statements are rejected before execution, since writing to a view would modify published
    files. ``parameters`` are bound to ``:name`` or ``?`` markers, never interpolated into the SQL.
    Tables are registered as session temporary views for the duration of the call.
    """
    spark = warehouse.spark
    lowercase_sql = statement.lower()
    if not _METADATA_STATEMENT_PATTERN.match(statement) and not _is_query(
        spark, _EXPLAIN_PATTERN.sub("", statement)
    ):
        raise ReadOnlyError(
            "Only queries, SHOW, DESCRIBE and EXPLAIN can be run on a warehouse"
        )
    # Reading a table triggers a file listing, so skip tables the statement cannot reference.
    needs_all_tables = (
        lowercase_sql.lstrip().startswith("show") or "identifier" in lowercase_sql
    )
    with _TEMP_VIEWS_LOCK, ExitStack() as view_cleanup:
        for table in warehouse.tables():
            if needs_all_tables or table.name.lower() in lowercase_sql:
                warehouse.read(table).createOrReplaceTempView(f"`{table.name}`")
                view_cleanup.callback(spark.catalog.dropTempView, table.name)
        if "stg_" in lowercase_sql:
            define_staging_views(warehouse.read(LANDING_SALES, missing_ok=True))
        return spark.sql(statement, parameters)


def _is_query(spark: SparkSession, statement: str) -> bool:
    """Return whether the statement parses as a subquery, which rules out any write."""
    parser = spark._jsparkSession.sessionState().sqlParser()
    parser.parsePlan(statement)
    try:
        parser.parsePlan(f"SELECT * FROM (\n{statement.strip().rstrip(';')}\n)")
    except ParseException:
        return False
    return True
