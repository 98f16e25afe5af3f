"""The role-playing date dimension, used for order date and ship date."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return (
        F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)
    ).cast("bigint")


@dataclass(frozen=True)
class Calendar:
    """The warehouse's inclusive date range. Sales outside this range are excluded."""

    first_day: date = date(2022, 1, 1)
    last_day: date = date(2026, 12, 31)

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"The calendar ends on {self.last_day}, before {self.first_day}"
            )

    @property
    def length(self) -> int:
        """The number of days in the calendar."""
        return (self.last_day - self.first_day).days + 1

    def covers(self, date_col: Column) -> Column:
        """Return whether the date is within the calendar range, or null for a null date."""
        return date_col.between(self.first_day, self.last_day)

    def days(self, spark: SparkSession) -> DataFrame:
        """Build the date dimension, with ISO weeks and day_of_week from 0 (Sunday) to 6."""
        full_date = F.col("full_date")
        return self._dates(spark).select(
            date_key(full_date).alias("date_key"),
            full_date,
            F.year(full_date).alias("year"),
            F.quarter(full_date).alias("quarter"),
            F.month(full_date).alias("month"),
            F.monthname(full_date).alias("month_name"),
            F.weekofyear(full_date).alias("week"),
            F.dayofmonth(full_date).alias("day"),
            (F.dayofweek(full_date) - 1).alias("day_of_week"),
            F.dayname(full_date).alias("day_name"),
            (F.weekday(full_date) >= 5).alias("is_weekend"),
        )

    def with_key(self, df: DataFrame, role: str) -> DataFrame:
        """Add ``<role>_date_key``, dropping rows whose ``<role>_date`` is not in the calendar."""
        dates_df = self._playing(df.sparkSession, role).withColumnRenamed(
            f"{role}_date", "_day"
        )
        # Use a null-safe join: with plain equality, Spark adds a null check that reparses each date.
        return df.join(dates_df, F.expr(f"{role}_date <=> _day")).drop("_day")

    def with_date(self, df: DataFrame, role: str, how: str = "inner") -> DataFrame:
        """Add ``<role>_date`` by joining to the calendar on ``<role>_date_key``.

        Unmatched rows are dropped, or get a null date if ``how`` is "left".
        """
        return df.join(self._playing(df.sparkSession, role), f"{role}_date_key", how)

    def _dates(self, spark: SparkSession) -> DataFrame:
        offsets_df = spark.range(0, self.length, numPartitions=1)
        full_date = F.date_add(F.lit(self.first_day), F.col("id").cast("int"))
        return offsets_df.select(full_date.alias("full_date"))

    def _playing(self, spark: SparkSession, role: str) -> DataFrame:
        # Always safe to broadcast: 12 bytes per day, regardless of data volume.
        return F.broadcast(
            self._dates(spark).select(
                F.col("full_date").alias(f"{role}_date"),
                date_key("full_date").alias(f"{role}_date_key"),
            )
        )


DEFAULT_CALENDAR = Calendar()
