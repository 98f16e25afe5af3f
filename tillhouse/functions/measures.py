"""Exact sums and safe division for monetary columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.tables import AMOUNT_TYPE, MEASURES, TOTAL_TYPE


def with_cost(lines_df: DataFrame) -> DataFrame:
    """Add ``cost`` as revenue minus profit, or null if either is null."""
    return lines_df.withColumn(
        "cost", (F.col("revenue") - F.col("profit")).cast(AMOUNT_TYPE)
    )


def sum_measures() -> list[Column]:
    """Sum each of the five measures and cast it to the fact tables' amount type."""
    # Integers scaled by 10,000 are as exact as wide decimals and much cheaper to sum and shuffle.
    return [
        F.expr(f"sum(CAST({measure} * 10000 AS BIGINT)) * 0.0001")
        .cast(AMOUNT_TYPE)
        .alias(measure)
        for measure in MEASURES
    ]


def latest_measures() -> list[Column]:
    """Select the latest delivery's five measures from rows already aggregated per delivery."""
    return [F.max_by(measure, "loaded_at").alias(measure) for measure in MEASURES]


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def coalesce_to_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0 and cast to the type used for report totals."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce_to_zero(F.sum(amount))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
