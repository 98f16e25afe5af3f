"""Streaming jobs that maintain sales facts and their aggregates."""

from __future__ import annotations

from functools import lru_cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.actions import ACTION, INSERTED, UPDATED
from tillhouse.functions.calendar import Calendar
from tillhouse.functions.measures import sum_or_zero
from tillhouse.model import NORMALIZED
from tillhouse.operators.facts import (
    DataFramesByForeignKey,
    get_fact_hot_keys,
    aggregate_latest_sales,
    filter_facts_by_orders,
    with_surrogate_keys,
)
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.lookup import lookup
from tillhouse.plans.calendar import read_calendar
from tillhouse.plans.facts import read_current_members, plan_merge
from tillhouse.plans.staging import stage_lines
from tillhouse.sources.scratch import ScratchDir, materialize_result
from tillhouse.sources.warehouse import TableChange, Warehouse
from tillhouse.streaming.runner import MicroBatch, start_stream
from tillhouse.tables import (
    AMOUNT_TYPE,
    BY_ORDER_DAY,
    MEASURES,
    NUMBER_FIELDS,
    STAR_CUSTOMER,
    TOTAL_TYPE,
    Table,
    columns,
)
from tillhouse.threads import run_concurrently

_FACT = NORMALIZED.fact

LIVE_SALES = Table(
    "live_sales",
    StructType(
        [_FACT.table.schema[key] for key in _FACT.keys]
        + columns(TimestampNTZType(), "loaded_at")
        + columns(AMOUNT_TYPE, *MEASURES)
    ),
    BY_ORDER_DAY,
)
DAILY_REVENUE = Table(
    "daily_revenue",
    StructType(
        columns(DateType(), "order_date")
        + columns(StringType(), "segment")
        + columns(LongType(), "line_count", "late_lines")
        + columns(TOTAL_TYPE, "revenue", "profit")
    ),
)


def start_live_sales_stream(
    warehouse: Warehouse,
    landing: DataFrame,
    interval: str | None = None,
    calendar: Calendar | None = None,
) -> StreamingQuery:
    """Start a stream that upserts each sale's latest delivery (by loaded_at) into ``LIVE_SALES``.

    Sales are identified by their keys, so the dimensions must not change while the stream runs.
    They are read once at startup, as is the stored calendar unless ``calendar`` is provided.
    """
    lines = landing.select("loaded_at", *_FACT.grain, *NUMBER_FIELDS)
    members = read_current_members(warehouse, _FACT)
    members = dict(
        zip(
            members,
            run_concurrently(warehouse.spark, materialize_result, members.values()),
        )
    )
    calendar = calendar or read_calendar(warehouse, _FACT.dates)
    job = partial(merge_live_sales, calendar=calendar, members=members)
    return start_stream(warehouse, LIVE_SALES, lines, job, interval)


def start_daily_revenue_stream(
    warehouse: Warehouse,
    landing: DataFrame,
    interval: str | None = None,
    calendar: Calendar | None = None,
    late_after_days: int = 60,
) -> StreamingQuery:
    """Start a stream that aggregates ``DAILY_REVENUE`` by order date and customer segment.

    Lines loaded more than ``late_after_days`` after their order date are counted but excluded from
    the amounts, so reported totals stay stable. The segment lookup comes from ``STAR_CUSTOMER``
    and is refreshed only when that table changes.
    """
    lines = landing.select("loaded_at", "order_date", "customer_id", "sales", "profit")
    calendar = calendar or read_calendar(warehouse, _FACT.dates)

    @lru_cache(maxsize=1)
    def load_segments(_version: int) -> DataFrame:
        customers = warehouse.read(STAR_CUSTOMER)
        return materialize_result(
            latest_per_key(customers, ["customer_id"], ["segment"], by="customer_key")
        )

    def process_batch(batch_warehouse: Warehouse, batch: MicroBatch) -> None:
        segments = load_segments(warehouse.snapshot(STAR_CUSTOMER).version)
        add_daily_revenue(batch_warehouse, batch, segments, calendar, late_after_days)

    return start_stream(warehouse, DAILY_REVENUE, lines, process_batch, interval)


def merge_live_sales(
    warehouse: Warehouse,
    batch: MicroBatch,
    calendar: Calendar,
    members: DataFramesByForeignKey,
) -> None:
    """Merge a micro-batch into ``LIVE_SALES``.

    A newer delivery overwrites a sale's measures, further lines from the same delivery are added
    to them, and an older delivery is ignored.
    """
    if batch.is_in(warehouse, LIVE_SALES):
        return
    lines = stage_lines(batch.rows)
    sales = aggregate_latest_sales(lines, _FACT, calendar)
    sales = with_surrogate_keys(sales, members, get_fact_hot_keys(lines, _FACT))
    sales = sales.select(*LIVE_SALES.schema.names)
    if not warehouse.has(LIVE_SALES):
        warehouse.apply(TableChange(LIVE_SALES, sales, notes=batch.notes))
        return
    with ScratchDir(warehouse.spark) as scratch:
        upserts = scratch.keep(_compute_sales_upserts(warehouse, scratch.keep(sales)))
        if not upserts.isEmpty():
            change = plan_merge(warehouse, LIVE_SALES, upserts, _FACT.keys, scratch)
            warehouse.apply(change.noting(batch.notes))


def add_daily_revenue(
    warehouse: Warehouse,
    batch: MicroBatch,
    segments: DataFrame,
    calendar: Calendar,
    late_after_days: int,
) -> None:
    """Add a micro-batch to the daily totals."""
    if batch.is_in(warehouse, DAILY_REVENUE) or batch.rows.isEmpty():
        return
    lines = stage_lines(batch.rows)
    dated_lines = calendar.with_key(lines, "order")
    is_late = (
        F.datediff(F.col("loaded_at").cast("date"), "order_date") > late_after_days
    )
    line_metrics = lookup(
        dated_lines, segments, ["customer_id"], "left", skewed_like=lines
    ).select(
        "order_date",
        "segment",
        (~is_late).cast("bigint").alias("line_count"),
        is_late.cast("bigint").alias("late_lines"),
        *[
            F.when(~is_late, F.col(measure)).alias(measure)
            for measure in ("revenue", "profit")
        ],
    )
    totals = (
        line_metrics.unionByName(warehouse.read(DAILY_REVENUE, missing_ok=True))
        .groupBy("order_date", "segment")
        .agg(
            *[
                F.sum(count_col).alias(count_col)
                for count_col in ("line_count", "late_lines")
            ],
            *[sum_or_zero(measure).alias(measure) for measure in ("revenue", "profit")],
        )
    )
    warehouse.apply(TableChange(DAILY_REVENUE, totals, notes=batch.notes))


def _compute_sales_upserts(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Return the sales to insert or update with their merged measures, excluding stale ones."""
    existing = warehouse.read(LIVE_SALES, warehouse.partitions_of(LIVE_SALES, sales))
    state = F.struct("loaded_at", *MEASURES).alias("held")
    matched = filter_facts_by_orders(existing, sales).select(*_FACT.keys, state)
    previous, merged_measures = F.col("held"), {}
    for measure in MEASURES:
        subtotal = F.when(
            previous["loaded_at"] == F.col("loaded_at"), previous[measure]
        )
        merged_measures[measure] = F.coalesce(
            F.col(measure) + subtotal, measure, subtotal
        ).cast(AMOUNT_TYPE)
    return (
        sales.join(matched, list(_FACT.keys), "left")
        .filter(previous.isNull() | (previous["loaded_at"] <= F.col("loaded_at")))
        .withColumns(
            {
                **merged_measures,
                ACTION: F.when(previous.isNull(), INSERTED).otherwise(UPDATED),
            }
        )
        .drop("held")
    )
