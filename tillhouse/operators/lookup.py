"""Many-to-one joins that handle skewed join keys.

A marketplace account, a best seller or the null key can make up a third of a table. A plain
shuffle join would send all of those rows to one task.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frequent import frequent_values
from tillhouse.sources.scratch import ScratchDir

# A key is hot if it alone would fill half an average shuffle partition. This minimum share of
# the rows caps the collected list of hot keys at 2,000, regardless of data size.
_MIN_HOT_KEY_SHARE = 0.001

# A hash table cannot spill, and takes about ten times the size that Spark estimates from Parquet.
_MAX_HASH_JOIN_BYTES_PER_TASK = 8 << 20

_LEFT_DRIVEN_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


class HotKeys:
    """Lazily detects and caches the hot values of several join keys in one DataFrame scan."""

    def __init__(self, rows: DataFrame, *join_keys: Sequence[str]) -> None:
        self._rows = rows
        self._expected = set(map(tuple, join_keys))
        self._found: dict[tuple[str, ...], list[int]] = {}
        self._lock = threading.Lock()

    def hashes(self, join_key: Sequence[str], share: float) -> list[int]:
        """Return the hashes of a key's hot values. These affect partitioning, never results."""
        with self._lock:
            if tuple(join_key) not in self._found:
                pending_keys = sorted(
                    {*self._expected, tuple(join_key)} - set(self._found)
                )
                hash_cols = [
                    F.xxhash64(*key).alias(f"key_{i}")
                    for i, key in enumerate(pending_keys)
                ]
                hot_values = frequent_values(
                    self._rows.select(*hash_cols), share
                ).collect()
                for i, key in enumerate(pending_keys):
                    self._found[key] = [
                        row.value for row in hot_values if row.column_name == f"key_{i}"
                    ]
            return self._found[tuple(join_key)]


def lookup(
    rows: DataFrame,
    members: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    skewed_like: DataFrame | HotKeys | None = None,
    unsorted: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``members``, a lookup table with one or a few rows per join key.

    ``members`` is broadcast if it fits within the session's broadcast threshold. Otherwise, the
    hot keys of ``rows`` are detected in one scan and salted. If given, ``skewed_like`` is scanned
    instead: a DataFrame with the same hot keys that is cheaper to compute, such as the source
    table of ``rows``. Lookups given the same ``HotKeys`` instance share the scan.

    With ``unsorted``, a shuffle hash join is used if each task's part of ``members`` is small
    enough. This avoids sorting, and possibly spilling, ``rows``.
    """
    if how not in _LEFT_DRIVEN_JOIN_TYPES:
        raise ValueError(f"how must be one of {_LEFT_DRIVEN_JOIN_TYPES}, not {how!r}")
    if fits_broadcast(members):
        return rows.join(F.broadcast(members), list(on), how)
    skew_source = rows if skewed_like is None else skewed_like
    hot_hashes = _get_hot_key_hashes(
        rows,
        skew_source if isinstance(skew_source, HotKeys) else HotKeys(skew_source),
        on,
    )
    if unsorted:
        members = _with_shuffle_hash_hint(members)
    if not hot_hashes:
        return rows.join(members, list(on), how)
    return _salted_join(
        rows, members, on, how, hot_hashes, _get_shuffle_partitions(rows)
    )


def split_lookup(
    rows: DataFrame, members: DataFrame, on: Sequence[str], hot_keys: HotKeys
) -> list[DataFrame]:
    """Inner join to ``members`` (one row per key), returning parts with disjoint join keys.

    If each part is then grouped by ``on`` and further columns, the join and the aggregation need
    only one shuffle per row. Non-skewed keys reuse the join's partitioning, and the few members
    with hot keys are broadcast.
    """
    if fits_broadcast(members):
        return [rows.join(F.broadcast(members), list(on))]
    hot_hashes = _get_hot_key_hashes(rows, hot_keys, on)
    if not hot_hashes:
        return [rows.join(_with_shuffle_hash_hint(members), list(on))]
    is_hot = F.xxhash64(*on).isin(hot_hashes)
    return [
        rows.filter(~is_hot).join(_with_shuffle_hash_hint(members), list(on)),
        rows.filter(is_hot).join(F.broadcast(members.filter(is_hot)), list(on)),
    ]


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame, in bytes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def materialize_subset(rows: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Materialize a subset of a large table for downstream joins, unless it can be broadcast.

    Without this, Spark estimates it at the full table's size and rescans the table on every use.
    """
    return rows if fits_broadcast(rows) else scratch.keep(rows)


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_hot_key_hashes(
    rows: DataFrame, hot_keys: HotKeys, on: Sequence[str]
) -> list[int]:
    return hot_keys.hashes(
        on, max(0.5 / _get_shuffle_partitions(rows), _MIN_HOT_KEY_SHARE)
    )


def _with_shuffle_hash_hint(members: DataFrame) -> DataFrame:
    fits_in_memory = (
        estimate_size_bytes(members)
        <= _get_shuffle_partitions(members) * _MAX_HASH_JOIN_BYTES_PER_TASK
    )
    return members.hint("shuffle_hash") if fits_in_memory else members


def _salted_join(
    rows: DataFrame,
    members: DataFrame,
    on: Sequence[str],
    how: str,
    hot_hashes: list[int],
    num_salts: int,
) -> DataFrame:
    """Join with hot keys salted in ``rows`` and replicated for every salt in ``members``.

    The salt is derived from a row's input partition ID. This spreads even identical rows, and is
    deterministic across task retries.
    """
    is_hot = F.xxhash64(*on).isin(hot_hashes)
    salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    return (
        rows.withColumn("_lane", salt)
        .join(members.withColumn("_lane", all_salts), [*on, "_lane"], how)
        .drop("_lane")
    )
