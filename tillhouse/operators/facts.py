"""Transform staged lines into fact rows: aggregate, match existing facts and look up keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.actions import ACTION, INSERTED, UPDATED
from tillhouse.functions.calendar import Calendar
from tillhouse.functions.measures import latest_measures, sum_measures, with_cost
from tillhouse.model import Fact, ForeignKey
from tillhouse.operators.lookup import (
    HotKeys,
    estimate_size_bytes,
    fits_broadcast,
    lookup,
    split_lookup,
)
from tillhouse.operators.members import select_member_keys
from tillhouse.tables import MEASURES

DataFramesByForeignKey = Mapping[ForeignKey, DataFrame]

_STORED_KEYS = "_stored_keys"


def preaggregate(lines: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Sum the measures of staged lines by ``grain``. Null keys are grouped together."""
    return lines.groupBy(*grain).agg(*sum_measures())


def aggregate_latest_delivery(lines: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Return the summed measures and loaded_at of the latest delivery for each ``grain`` key."""
    return (
        preaggregate(lines, [*grain, "loaded_at"])
        .groupBy(*grain)
        .agg(F.max("loaded_at").alias("loaded_at"), *latest_measures())
    )


def filter_complete_lines(
    lines: DataFrame, fact: Fact, calendar: Calendar
) -> DataFrame:
    """Keep lines with an order id, all member fields and two calendar dates, and add date keys."""
    non_null_lines = lines.dropna(subset=["order_id", *fact.member_fields])
    return calendar.with_key(calendar.with_key(non_null_lines, "order"), "ship")


def aggregate_sales(lines: DataFrame, fact: Fact, calendar: Calendar) -> DataFrame:
    """Aggregate the complete lines to one row per sale."""
    return preaggregate(filter_complete_lines(lines, fact, calendar), fact.identity)


def aggregate_latest_sales(
    lines: DataFrame, fact: Fact, calendar: Calendar
) -> DataFrame:
    """Return one row per sale with the summed measures and loaded_at of its latest delivery."""
    return aggregate_latest_delivery(
        filter_complete_lines(lines, fact, calendar), fact.identity
    )


def aggregate_keyed_sales(
    lines: DataFrame,
    fact: Fact,
    members: DataFramesByForeignKey,
    hot_keys: HotKeys,
    aggregate_fn: Callable[[DataFrame, Sequence[str]], DataFrame] = preaggregate,
) -> DataFrame:
    """Aggregate complete lines with ``aggregate_fn``, replacing business keys with surrogate keys.

    Lines with an unmatched member are dropped. If members are given per delivery, each delivery is
    aggregated separately. The smallest dimensions are joined first, so that keys replace strings
    before a shuffle. The aggregation reuses the shuffle of the largest join. Cost is computed
    after the shuffles rather than carried through them.
    """
    *smaller_fks, largest_fk = sorted(
        members, key=lambda fk: estimate_size_bytes(members[fk])
    )
    lines = with_surrogate_keys(
        lines, {fk: members[fk] for fk in smaller_fks}, hot_keys
    )
    join_keys = members[largest_fk].drop(largest_fk.column).columns
    parts = split_lookup(lines, members[largest_fk], join_keys, hot_keys)
    sales = [aggregate_fn(with_cost(part), [*fact.keys, *join_keys]) for part in parts]
    return reduce(DataFrame.union, sales).drop(*largest_fk.fields)


def with_surrogate_keys(
    sales: DataFrame, members: DataFramesByForeignKey, hot_keys: HotKeys
) -> DataFrame:
    """Add the surrogate keys of each sale's members. Sales with an unmatched member are dropped.

    ``members`` maps each foreign key to a DataFrame of its surrogate key and join keys.
    """
    for fk, lookup_df in members.items():
        join_keys = [column for column in lookup_df.columns if column != fk.column]
        sales = lookup(sales, lookup_df, join_keys, skewed_like=hot_keys, unsorted=True)
    return sales


def get_fact_hot_keys(lines: DataFrame, fact: Fact) -> HotKeys:
    """Return the hot keys of the trimmed lines, for reuse across the fact's lookups."""
    return HotKeys(lines, *[fk.fields for fk in fact.foreign_keys])


def with_business_keys(
    facts: DataFrame,
    dimensions: DataFramesByForeignKey,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Add the business keys of the referenced dimension versions, null for orphaned foreign keys.

    Hot keys are detected in ``skewed_like`` if given, as in ``lookup``.
    """
    members = {fk.column: select_member_keys(df, fk) for fk, df in dimensions.items()}
    shuffle_keys = [
        [key] for key, lookup_df in members.items() if not fits_broadcast(lookup_df)
    ]
    hot_keys = HotKeys(facts if skewed_like is None else skewed_like, *shuffle_keys)
    for key, lookup_df in members.items():
        facts = lookup(
            facts, lookup_df, [key], "left", skewed_like=hot_keys, unsorted=True
        )
    return facts


def filter_facts_by_orders(facts: DataFrame, sales: DataFrame) -> DataFrame:
    """Keep the facts whose order id is in ``sales``. In a routine load this is a small fraction."""
    return lookup(facts, sales.select("order_id").distinct(), ["order_id"], "left_semi")


def match_existing_facts(
    sales: DataFrame, existing_facts: DataFrame, fact: Fact
) -> DataFrame:
    """Left join each sale to the surrogate keys of its existing facts, for ``to_fact_changes``.

    An existing fact keeps the dimension versions of its first load. Matching on surrogate keys
    would miss it once its customer has a new version, and count the sale twice. So the join is on
    business keys, which ``existing_facts`` must hold alongside the distinct fact keys.
    """
    stored_keys = existing_facts.select(
        *fact.identity, F.struct(*fact.member_keys).alias(_STORED_KEYS)
    )
    return sales.join(stored_keys, list(fact.identity), "left")


def with_null_stored_keys(sales: DataFrame, fact: Fact) -> DataFrame:
    """Add null stored keys, as ``match_existing_facts`` would for an empty fact table."""
    keys_schema = StructType([fact.table.schema[key] for key in fact.member_keys])
    return sales.withColumn(_STORED_KEYS, F.lit(None).cast(keys_schema))


def to_fact_changes(sales: DataFrame, fact: Fact) -> DataFrame:
    """Convert keyed sales to fact upserts: updates under stored keys if matched, else inserts."""
    stored_keys = F.col(_STORED_KEYS)
    resolved_keys = {key: F.coalesce(stored_keys[key], key) for key in fact.member_keys}
    action = F.when(stored_keys.isNull(), INSERTED).otherwise(UPDATED)
    return sales.withColumns({**resolved_keys, ACTION: action}).select(
        *fact.keys, *MEASURES, ACTION
    )
