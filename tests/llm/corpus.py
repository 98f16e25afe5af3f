"""Small test corpora. All texts, insults and addresses in them are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.values import create_local_dataframe

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "label",
        "count",
        "score",
        "row",
        "owner",
        "identity",
        "words",
        "block",
        "draw",
    ),
    *(
        "bucket",
        "record",
        "language",
        "host",
        "part",
        "page",
        "copy",
        "size",
        "_lane",
        "_slice",
    ),
)


def generate_text(
    seed: int, words: int = 60, syllables: str = "ka lo mi ne su ta ri po"
) -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(seed)
    tokens = ["".join(rng.choices(syllables.split(), k=4)) for _ in range(words)]
    return " ".join(
        w + "." * (n % 10 == 0 or n == words) for n, w in enumerate(tokens, 1)
    )


LONG_TEXT = generate_text(0, 120_000)

# Covers null keys, null, empty, blank and very long texts, a duplicate row and a duplicate key.
EDGE_CASE_ROWS = [
    (1, generate_text(1)),
    (1, generate_text(1)),
    (1, generate_text(2)),
    (None, generate_text(3)),
    (None, None),
    (2, None),
    (3, ""),
    (4, " \t\n"),
    (5, LONG_TEXT),
    (6, "x" * 100_000),
    (7, "Zoë \0 😀"),
]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential doc_ids starting at 0."""
    return create_local_dataframe(spark, enumerate(texts), "doc_id long, text string")


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame from ``EDGE_CASE_ROWS`` with the conflicting columns added."""
    return with_conflicting_columns(
        create_local_dataframe(spark, EDGE_CASE_ROWS, "doc_id long, text string")
    )


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMNS``."""
    return rows.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def column(rows: DataFrame, name: str, sort_key: str = "doc_id") -> list:
    """Collect one column as a list, ordered by ``sort_key``."""
    return rows.toArrow().sort_by(sort_key)[name].to_pylist()


def uses_python_worker(rows: DataFrame) -> bool:
    """Return whether the physical plan has an operator that runs in a Python worker."""
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
