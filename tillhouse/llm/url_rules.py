"""Allow and block rules for URLs, matched by a sort-merge range join.

With its labels reversed, a host is a prefix of all its subdomains, and all keys with one prefix
form an interval of the sort order. Such intervals are either nested or disjoint. URLs and interval
endpoints are sorted together, and a sweep tracks the stack of open intervals. The first sweep finds
the rule hosts that match each URL, and the second the matching rule paths for each of those hosts.

Only built-in Spark functions are used. Neither rules nor URLs are broadcast, and the sorted rows
are range-partitioned evenly, so even a host with a third of all pages does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.texts import ascii_lower
from tillhouse.operators.ordering import (
    SORT_POSITION_COL,
    SORT_PARTITION_COL,
    running_total,
    sort_with_positions,
)
from tillhouse.sources.scratch import ScratchDir

ALLOW = "allow"
BLOCK = "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# This byte never occurs in UTF-8, so it sorts after every continuation of a prefix.
_UPPER_BOUND_BYTE = b"\xff"

# Sweep event types, in processing order for equal keys.
_OPEN, _PROBE, _CLOSE = range(3)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lower-cased host, from the first "://" to "/", "?" or "#"; else empty."""
    return ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, up to "?" or "#". It is empty if the URL is null or has no "://"."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    *,
    key: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Return each row's ``key``, host, path, best matching rule (null if none) and verdict.

    ``rules`` has the columns host, path and verdict. A rule matches its host and all subdomains if
    its path is a prefix of the URL's. Precedence goes to the longest host plus path, then the
    longer host, then "block". If no rule matches, the verdict is ``default``. Hosts are compared
    case-insensitively with no other normalization, so a port is part of the host.

    A rule with a null path matches every path. Rules with a null or empty host, or a verdict other
    than "allow" or "block", are ignored. A null URL has an empty host and matches no rule. Null
    keys and duplicate rows are evaluated like any others, either table may be empty, and other
    columns are not read.
    """
    spark = pages.sparkSession
    host = url_host(url)
    page = F.struct(
        F.col(key).alias("key"), host.alias("host"), url_path(url).alias("path")
    )
    host_probes = pages.select(_host_key(host).alias("at"), page.alias("probe"))
    with ScratchDir(spark) as scratch:
        rules = scratch.keep(_canonicalize_rules(rules))
        host_prefixes = rules.select(
            F.col("host_key").alias("at"), F.col("host_key").alias("value")
        )
        host_matches = _match_prefixes(
            host_probes, host_prefixes.distinct(), scratch, scratch
        )
        path_probes = host_matches.select(
            "*", F.explode_outer("stack").alias("host_key")
        ).select(
            F.coalesce(F.concat("host_key", F.lit("/"), "probe.path"), F.lit("")).alias(
                "at"
            ),
            F.struct("probe.*", F.col(SORT_POSITION_COL).alias("row")).alias("probe"),
        )
        path_prefixes = rules.select(
            F.concat("host_key", F.lit("/"), "path").alias("at"), "value"
        )
        path_matches = _match_prefixes(
            path_probes, path_prefixes, scratch, ScratchDir(spark)
        )
    return (
        path_matches.groupBy("probe")
        .agg(F.max(F.array_max("stack")).alias("best"))
        .select(
            F.col("probe.key").alias(key),
            "probe.host",
            "probe.path",
            "best.rule",
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )


def _host_key(host: Column) -> Column:
    """Reverse the labels and add a trailing dot: "www.example.org" gives "org.example.www."."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _canonicalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules by host_key and path. A greater ``value`` takes precedence."""
    rule = F.concat("host", "path")
    priority = F.struct(
        F.length(rule), F.length("host"), rule.alias("rule"), F.col("verdict")
    )
    return (
        rules.filter((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            ascii_lower("host").alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
        .select(
            _host_key(F.col("host")).alias("host_key"), "path", priority.alias("value")
        )
    )


def _match_prefixes(
    probes: DataFrame, prefixes: DataFrame, work_dir: ScratchDir, result_dir: ScratchDir
) -> DataFrame:
    """For each (at, probe), collect the values of all matching (at, value) prefixes in ``stack``.

    Each stack level is a column that holds the last push or pop at that level. Each sort
    partition starts from the final stack state of the preceding partitions.
    """
    endpoints = _interval_endpoints(prefixes, work_dir)
    max_depth = endpoints.agg(F.max("level")).first()[0] or 1
    level_cols = [f"level_{level}" for level in range(1, max_depth + 1)]
    probes = probes.select(
        F.col("at").cast("binary"),
        F.lit(_PROBE).alias("kind"),
        F.xxhash64("probe").alias("draw"),
        "probe",
    )
    events = probes.unionByName(endpoints, allowMissingColumns=True)
    push_or_pop = F.struct(
        F.when(F.col("kind") == _OPEN, F.col("value")).alias("value")
    )
    events = sort_with_positions(
        events, ["at", "kind", "draw"], result_dir
    ).withColumns(
        {
            name: F.when(F.col("level") == n, push_or_pop)
            for n, name in enumerate(level_cols, 1)
        }
    )

    preceding = (Window.unboundedPreceding, -1)
    partition_window = Window.orderBy(SORT_PARTITION_COL).rowsBetween(*preceding)
    event_window = (
        Window.partitionBy(SORT_PARTITION_COL)
        .orderBy(SORT_POSITION_COL)
        .rowsBetween(*preceding)
    )
    final_state = [
        F.max_by(name, F.when(F.isnotnull(name), F.col(SORT_POSITION_COL)))
        for name in level_cols
    ]
    inherited = F.array(
        *[F.last(name, ignorenulls=True).over(partition_window) for name in level_cols]
    )
    initial_stacks = (
        events.groupBy(SORT_PARTITION_COL)
        .agg(*[expr.alias(name) for expr, name in zip(final_state, level_cols)])
        .select(SORT_PARTITION_COL, inherited.alias("inherited"))
    )
    stack = [
        F.coalesce(
            F.last(name, ignorenulls=True).over(event_window), F.col("inherited")[index]
        )
        for index, name in enumerate(level_cols)
    ]
    return (
        events.join(F.broadcast(initial_stacks), SORT_PARTITION_COL)
        .withColumn(
            "stack", F.array_compact(F.array(*[entry["value"] for entry in stack]))
        )
        .filter(F.col("kind") == _PROBE)
        .select("probe", SORT_POSITION_COL, "stack")
    )


def _interval_endpoints(prefixes: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return both endpoints of each prefix's interval, with its nesting level (1 is outermost)."""
    start = F.col("at").cast("binary")
    is_close = F.col("kind") == _CLOSE
    endpoints = prefixes.withColumn(
        "kind", F.explode(F.lit([_OPEN, _CLOSE]))
    ).withColumn(
        "at",
        F.when(is_close, F.concat(start, F.lit(_UPPER_BOUND_BYTE))).otherwise(start),
    )
    with_depth = running_total(
        endpoints, ["at"], F.when(is_close, -1).otherwise(1), "open", scratch
    )
    return with_depth.select(
        "at", "kind", "value", (F.col("open") + is_close.cast("int")).alias("level")
    )
