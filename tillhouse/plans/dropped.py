"""Quarantine lines dropped by a fact load, with the reason, until they can be loaded."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillhouse.model import Fact, ForeignKey
from tillhouse.operators.bloom import flag_candidates, split_candidates
from tillhouse.operators.facts import get_fact_hot_keys
from tillhouse.operators.lookup import lookup
from tillhouse.plans.calendar import read_calendar
from tillhouse.plans.facts import read_current_members
from tillhouse.plans.staging import stage_lines
from tillhouse.sources.scratch import ScratchDir
from tillhouse.sources.warehouse import TableChange, Warehouse
from tillhouse.tables import LANDING_SALES, Table, columns
from tillhouse.threads import run_concurrently


def dropped_lines_table(fact: Fact) -> Table:
    """Return the fact's quarantine table, which stores raw dropped lines and their reasons."""
    schema = StructType([*LANDING_SALES.schema, *columns(StringType(), "reason")])
    return Table(f"{fact.table.name}_dropped", schema)


def quarantine_dropped_lines(
    warehouse: Warehouse, fact: Fact, landing: DataFrame
) -> int:
    """Quarantine the lines dropped by the preceding fact merge and return their count.

    The reason is the first failed check: "order_id" if it is null, "date" if the order or ship
    date is not in the calendar, or the name of a dimension with no matching member. Previously
    quarantined lines are removed once they are loaded, or once a later delivery of the same sale
    is, since retrying them would undo a correction. This function is idempotent.
    """
    table = dropped_lines_table(fact)
    with ScratchDir(warehouse.spark) as scratch:
        dropped = _find_dropped_lines(warehouse, fact, landing, scratch)
        if not warehouse.has(table):
            warehouse.apply(TableChange(table, dropped, appends=True))
            return warehouse.read(table).count()
        dropped, quarantined = scratch.keep(dropped), warehouse.read(table)
        retained_ids = scratch.keep(
            quarantined.select("line_id").join(landing, "line_id", "left_anti")
        )
        if not retained_ids.isEmpty():
            superseded_ids = _find_superseded_lines(
                quarantined.join(retained_ids, "line_id", "left_semi"),
                landing,
                dropped,
                fact,
            )
            retained_ids = scratch.keep(
                retained_ids.join(superseded_ids, "line_id", "left_anti")
            )
        if retained_ids.count() == quarantined.count():
            warehouse.apply(TableChange(table, dropped, appends=True))
        else:
            warehouse.overwrite(
                table,
                quarantined.join(retained_ids, "line_id", "left_semi").unionByName(
                    dropped
                ),
            )
        return dropped.count()


def _find_dropped_lines(
    warehouse: Warehouse, fact: Fact, landing: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return the raw lines that have a line_id but cannot be loaded, each with its reason.

    Full lines are expensive to shuffle, so only their distinct business keys are joined to the
    dimensions. A Bloom filter of the unmatched keys flags candidate lines, and an exact lookup
    then removes the few false positives.
    """
    raw_line = F.struct(*LANDING_SALES.schema.names).alias("landed")
    lines = stage_lines(landing.dropna(subset="line_id").select("*", raw_line))
    members = read_current_members(warehouse, fact)
    hot_keys = get_fact_hot_keys(lines, fact)

    def check_foreign_key(fk: ForeignKey) -> tuple[ForeignKey, DataFrame, DataFrame]:
        joined_keys = (
            lines.select(*fk.fields)
            .distinct()
            .join(members[fk], list(fk.fields), "left")
        )
        unmatched_keys = scratch.keep(joined_keys.filter(F.isnull(fk.column)))
        false_positives, _ = split_candidates(members[fk], unmatched_keys, fk.fields)
        return fk, unmatched_keys, scratch.keep(false_positives)

    checks = list(
        run_concurrently(warehouse.spark, check_foreign_key, fact.foreign_keys)
    )
    calendar = read_calendar(warehouse, fact.dates)
    has_valid_dates = calendar.covers(F.col("order_date")) & calendar.covers(
        F.col("ship_date")
    )
    reason = F.when(F.isnull("order_id"), "order_id").when(
        ~has_valid_dates.eqNullSafe(True), "date"
    )
    flag_columns = {fk: f"doubts_{fk.name}" for fk in fact.foreign_keys}
    candidates = lines
    for fk, unmatched_keys, _ in checks:
        candidates = flag_candidates(
            candidates, unmatched_keys, fk.fields, flag_columns[fk]
        )
    candidates = candidates.filter(
        reduce(or_, map(F.col, flag_columns.values())) | reason.isNotNull()
    )
    for fk, _, false_positives in checks:
        candidates = lookup(
            candidates, false_positives, fk.fields, "left", skewed_like=hot_keys
        )
        reason = reason.when(F.col(flag_columns[fk]) & F.isnull(fk.column), fk.name)
    return candidates.select("landed.*", reason.alias("reason")).dropna(subset="reason")


def _find_superseded_lines(
    quarantined: DataFrame, landing: DataFrame, dropped: DataFrame, fact: Fact
) -> DataFrame:
    """Return the line_id of each quarantined line whose sale was loaded from a later delivery."""
    quarantined = stage_lines(quarantined).dropna(subset=list(fact.grain))
    candidates, _ = split_candidates(stage_lines(landing), quarantined, ["order_id"])
    corrections = candidates.join(dropped, "line_id", "left_anti").groupBy(*fact.grain)
    matched = lookup(
        quarantined, corrections.agg(F.max("loaded_at").alias("latest")), fact.grain
    )
    return matched.filter("loaded_at < latest").select("line_id")
