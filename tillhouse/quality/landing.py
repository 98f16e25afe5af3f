"""Data quality checks and profiling for landed lines."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import DEFAULT_CALENDAR, Calendar
from tillhouse.functions.measures import sum_or_zero
from tillhouse.functions.parsing import sha256_digest, is_valid_amount, parse_date
from tillhouse.model import NORMALIZED
from tillhouse.operators.stacking import union_with_label
from tillhouse.plans.staging import stage_lines, trim_lines
from tillhouse.sources.warehouse import TableChange, Warehouse
from tillhouse.tables import DATE_FIELDS, NUMBER_FIELDS, SOURCE_FIELDS, Table

CLEAN_LINES = Table("landing_clean")
QUARANTINED_LINES = Table("landing_quarantine")

# The attributes each business key should uniquely determine, as (key, attributes).
FUNCTIONAL_DEPENDENCIES = {
    "customer": ("customer_id", ("customer_name", "segment")),
    "product": ("product_id", ("product_name", "category", "sub_category")),
    "location": ("postal_code", ("country", "region", "state", "city")),
    "subcategory": ("sub_category", ("category",)),
    "order": ("order_id", ("customer_id", "ship_mode", "postal_code")),
}


def quarantine_lines(
    warehouse: Warehouse, landing: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> None:
    """Validate the raw landed lines and split them into the clean and quarantine tables.

    Quarantined lines get a ``problems`` array of (column_name, problem, raw_value). A problem is
    anything that would fail a strict load or cause a non-strict load to drop the line.
    """
    rules = list(_validation_rules(calendar))
    violations = [
        F.when(condition, _problem_struct(field, problem))
        for field, problem, condition in rules
    ]
    problems = F.array_compact(F.array(*violations)).alias("problems")
    is_invalid = F.coalesce(
        reduce(or_, [condition for *_, condition in rules]), F.lit(False)
    )
    # Use a generator (inline) so each date is parsed once, not once per rule that references it.
    parsed_dates = F.struct(
        *[parse_date(F.trim(field)).alias(f"_{field}") for field in DATE_FIELDS]
    )
    parsed_lines = landing.select("*", F.inline(F.array(parsed_dates)))
    warehouse.apply_all(
        [
            TableChange(
                QUARANTINED_LINES,
                parsed_lines.filter(is_invalid).select(*landing.columns, problems),
            ),
            TableChange(
                CLEAN_LINES, parsed_lines.filter(~is_invalid).select(*landing.columns)
            ),
        ]
    )


def _validation_rules(calendar: Calendar) -> Iterator[tuple[str, str, Column]]:
    for field in NORMALIZED.fact.grain:
        yield field, "missing", F.isnull(field) | (F.trim(field) == "")
    for field in DATE_FIELDS:
        parsed_date = F.col(f"_{field}")
        yield field, "bad_date", (F.trim(field) != "") & parsed_date.isNull()
        yield field, "outside_calendar", ~calendar.covers(parsed_date)
    yield "ship_date", "ships_before_order", F.col("_ship_date") < F.col("_order_date")
    for field in NUMBER_FIELDS:
        yield field, "bad_number", ~is_valid_amount(F.trim(field))


def _problem_struct(field: str, problem: str) -> Column:
    labels = F.lit(field).alias("column_name"), F.lit(problem).alias("problem")
    return F.struct(*labels, F.col(field).alias("raw_value"))


def profile_columns(
    landing: DataFrame, fields: Sequence[str] = SOURCE_FIELDS
) -> DataFrame:
    """Compute null, blank, padded and distinct counts and max length per delivery and field."""
    value = F.col("value")

    def count_lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("lines")).otherwise(0))

    return (
        landing.unpivot("loaded_at", list(fields), "column_name", "raw")
        .withColumn("value", F.trim("raw"))
        .groupBy("loaded_at", "column_name", "value")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.col("raw") != value).alias("padded"),
        )
        .groupBy("loaded_at", "column_name")
        .agg(
            F.sum("lines").alias("line_count"),
            count_lines_where(value.isNull()).alias("null_count"),
            count_lines_where(value == "").alias("blank_count"),
            F.sum("padded").alias("padded_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def find_duplicate_lines(landing: DataFrame) -> DataFrame:
    """Return one row per group of duplicate lines, which a load would double-count.

    Lines are compared on a hash of all 21 trimmed source fields to reduce shuffle size.
    """
    group_columns = ["line_digest", "order_id", "product_id"]
    return (
        trim_lines(landing)
        .withColumn("line_digest", sha256_digest(*SOURCE_FIELDS))
        .groupBy(*group_columns)
        .agg(
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
            F.count("*").alias("copies"),
            F.count_distinct("loaded_at").alias("deliveries"),
        )
        .filter("copies > 1")
        .select(
            "first_line_id",
            "last_line_id",
            "order_id",
            "product_id",
            "copies",
            "deliveries",
        )
    )


def find_key_conflicts(
    landing: DataFrame,
    dependencies: Mapping[str, tuple[str, Sequence[str]]] | None = None,
) -> DataFrame:
    """Return business keys that have conflicting attribute values across lines."""
    lines = trim_lines(landing)
    variants = {
        dimension: lines.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("business_key"), *attributes)
        .agg(F.count("*").alias("lines"), F.max("line_id").alias("line_id"))
        .drop(*attributes)
        for dimension, (key, attributes) in (
            dependencies or FUNCTIONAL_DEPENDENCIES
        ).items()
    }
    return (
        union_with_label("dimension", variants)
        .groupBy("dimension", "business_key")
        .agg(
            F.count("*").alias("variants"),
            F.sum("lines").alias("line_count"),
            F.max("lines").alias("top_variant_lines"),
            F.max("line_id").alias("last_line_id"),
        )
        .filter("variants > 1")
    )


def summarize_arrival_lags(
    landing: DataFrame, late_after_days: int = 28, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Summarize line counts and late-arriving data per delivery and order month."""
    lag_days = F.datediff(F.col("loaded_at").cast("date"), "order_date")
    is_late = lag_days > late_after_days
    return (
        calendar.with_key(stage_lines(landing), "order")
        .groupBy("loaded_at", F.trunc("order_date", "month").alias("order_month"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_late).alias("late_lines"),
            F.count_distinct("order_id").alias("orders"),
            F.max(lag_days).alias("max_lag_days"),
            sum_or_zero(F.when(is_late, F.col("revenue"))).alias("late_revenue"),
        )
    )


def count_lines_per_day(
    landing: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the date dimension with ordered_lines and shipped_lines counts.

    A day with no lines may indicate a missing file.
    """
    date_roles = {"ordered_lines": "order_date", "shipped_lines": "ship_date"}
    counts = [
        F.count_if(F.col("role") == field).alias(name)
        for name, field in date_roles.items()
    ]
    daily_counts = (
        trim_lines(landing)
        .unpivot([], list(DATE_FIELDS), "role", "spelling")
        .groupBy("spelling")
        .agg(*counts)
        .groupBy(parse_date(F.col("spelling")).alias("landed_date"))
        .agg(*[F.sum(name).alias(name) for name in date_roles])
    )
    counts_by_key = calendar.with_key(daily_counts, "landed").select(
        "landed_date_key", *date_roles
    )
    dim_date = calendar.days(landing.sparkSession)
    return dim_date.join(
        counts_by_key.toDF("date_key", *date_roles), "date_key", "left"
    ).fillna(0, list(date_roles))
