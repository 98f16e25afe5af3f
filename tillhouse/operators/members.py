"""Views of a dimension table for mapping between business keys and surrogate keys."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.model import Dimension, ForeignKey, NameDimension, Step


def select_member_keys(
    dim_df: DataFrame, foreign_key: ForeignKey, *extra_cols: str
) -> DataFrame:
    """Select the surrogate key and lookup columns, aliased to the foreign key's column names."""
    column_mapping = zip(foreign_key.stored_as, foreign_key.fields, strict=True)
    return dim_df.select(
        F.col(foreign_key.key).alias(foreign_key.column),
        *[F.col(column).alias(field) for column, field in column_mapping],
        *extra_cols,
    )


def get_candidate_members(
    dim_df: DataFrame, foreign_key: ForeignKey, *extra_cols: str
) -> DataFrame:
    """Return the dimension rows a landed line can match, possibly several per business key."""
    if foreign_key.within:
        dim_df = dim_df.filter(F.col("dimension") == foreign_key.within)
    if foreign_key.current_only:
        dim_df = dim_df.filter("is_current")
    return select_member_keys(dim_df, foreign_key, *extra_cols).dropna(
        subset=list(foreign_key.fields)
    )


def get_latest_member_keys(dim_df: DataFrame, foreign_key: ForeignKey) -> DataFrame:
    """Return the candidate with the highest surrogate key for each business key."""
    return (
        get_candidate_members(dim_df, foreign_key)
        .groupBy(*foreign_key.fields)
        .agg(F.max(foreign_key.column).alias(foreign_key.column))
    )


def has_null_business_key(dimension: Dimension) -> Column:
    """Return a predicate for rows with a null business key column, which match no member."""
    return reduce(or_, map(F.isnull, dimension.business_key))


def belongs_to_step(step: Step) -> Column:
    """Return a predicate for the step's rows in its table. Only name dimensions share a table."""
    return (
        F.col("dimension") == step.name
        if isinstance(step, NameDimension)
        else F.lit(True)
    )
