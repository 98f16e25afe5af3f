"""Strict parsers for the dates and numbers in a sales extract.

Spark's casts accept exponents, plus signs, tabs and extra decimal places. That coercion silently
alters the source value, so the format is validated before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.tables import AMOUNT_TYPE

# Month/day/year with optional leading zeros, and a plain decimal number.
# Unlike $, \z rejects a trailing newline.
_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
_NUMBER_PATTERN = r"\A-?[0-9]{1,9}(?:\.[0-9]{1,4})?\z"


def parse_date(text: Column) -> Column:
    """Parse already trimmed ``text`` as month/day/year, returning null if it is invalid."""
    # Casting year-month-day is faster than parsing with a pattern and ignores session settings.
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    year_month_day = F.concat_ws("-", F.substring_index(text, "/", -1), month_and_day)
    return F.when(text.rlike(_DATE_PATTERN), year_month_day.try_cast("date"))


def is_valid_amount(text: Column) -> Column:
    """Return whether already trimmed ``text`` is a plain decimal, or null for null input."""
    return text.rlike(_NUMBER_PATTERN)


def parse_amount(text: Column) -> Column:
    """Parse already trimmed ``text`` as an exact amount, or null if it is not a plain decimal."""
    return F.when(is_valid_amount(text), text.try_cast(AMOUNT_TYPE))


def sha256_digest(*columns: Column | str) -> Column:
    """Hash columns of the same type with SHA-256. Nulls and empty strings hash differently."""
    return F.unhex(F.sha2(F.to_json(F.array(*columns)), 256))
