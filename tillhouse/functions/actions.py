"""Helpers for the ``action`` column, which records the change a load applied to each row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTION = "action"

KEPT = "kept"
INSERTED = "inserted"
UPDATED = "updated"
EXPIRED = "expired"


def with_action(df: DataFrame, action: str) -> DataFrame:
    """Set the ``action`` column to the given value on every row."""
    return df.withColumn(ACTION, F.lit(action))


def action_is(action: str) -> Column:
    """Return a predicate that matches rows with the given action."""
    return F.col(ACTION) == action
