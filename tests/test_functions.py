"""Tests for shared column expressions: parsing, the calendar and version timestamps."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support.rows import collect_dicts, make_landing_df, make_line
from tillhouse import Calendar
from tillhouse.functions.parsing import sha256_digest, parse_amount, parse_date
from tillhouse.functions.versions import (
    END_OF_TIME,
    format_timestamp_millis,
    timestamp_literal,
)
from tillhouse.plans.staging import find_malformed_lines, stage_lines
from tillhouse.sources.values import create_local_dataframe


def apply_to_texts(spark, function, texts):
    df = create_local_dataframe(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", function(F.col("text"))).collect())


def test_parse_date_accepts_only_valid_month_day_year_dates(spark):
    valid = {
        "1/5/2026": date(2026, 1, 5),
        "01/05/2026": date(2026, 1, 5),
        "2/29/2024": date(2024, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        "1/1/0001": date(1, 1, 1),
        "12/31/9999": date(9999, 12, 31),
    }
    # Synthetic, intentionally malformed inputs.
    invalid = [
        "2/29/2026",
        "13/1/2026",
        "0/1/2026",
        "1/5/26",
        "1/1/0000",
        "001/5/2026",
        "",
        None,
    ]
    invalid += [
        "2026-01-05",
        "1/5/2026\n",
        "\t1/5/2026",
        "1/5/2026 10:00",
        "\u0661/5/2026",
    ]
    assert apply_to_texts(
        spark, parse_date, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parse_amount_accepts_only_plain_decimals(spark):
    valid = {
        text: Decimal(text)
        for text in ("0", "-7", "012.5", "999999999.9999", "-0.0001")
    }
    # Synthetic, intentionally malformed inputs.
    invalid = [
        "+1",
        "1.",
        ".5",
        "1e3",
        "1.23456",
        "1234567890",
        "$12",
        "1,000",
        "1\n",
        "",
        None,
    ]
    assert apply_to_texts(
        spark, parse_amount, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_digest_distinguishes_nulls_empty_strings_and_field_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "null"),
        ('a","b', "c"),
        ("a", 'b","c'),
    ]
    df = create_local_dataframe(spark, pairs * 2, "x string, y string")
    assert df.select(sha256_digest("x", "y")).distinct().count() == len(pairs)


def test_staging_trims_spaces_only_and_derives_cost(spark):
    padded = make_line(
        customer_id="  C 1 ", city="\tAshby\u00a0", state="   ", sales=" 10.5 "
    )
    first, second = collect_dicts(
        stage_lines(make_landing_df(spark, padded, make_line(profit=None)))
    )
    assert (first["customer_id"], first["city"], first["state"]) == (
        "C 1",
        "\tAshby\u00a0",
        "",
    )
    assert (first["revenue"], first["cost"]) == (Decimal("10.5"), Decimal("7.5"))
    assert second["cost"] is None


def test_unparseable_values_are_malformed_but_nulls_are_not(spark):
    lines = [
        make_line(),
        make_line(sales=None, ship_date=None),
        make_line(sales=""),
        make_line(ship_date="2/30/2026"),
    ]
    assert [
        row["line_id"]
        for row in collect_dicts(find_malformed_lines(make_landing_df(spark, *lines)))
    ] == [3, 4]


def test_calendar_matches_standard_library(spark):
    days = [date(2022, 1, 1) + timedelta(days=offset) for offset in range(1826)]
    assert collect_dicts(Calendar().days(spark)) == [
        {
            "date_key": int(f"{day:%Y%m%d}"),
            "full_date": day,
            "year": day.year,
            "quarter": (day.month + 2) // 3,
            "month": day.month,
            "month_name": f"{day:%b}",
            "week": day.isocalendar().week,
            "day": day.day,
            "day_of_week": int(f"{day:%w}"),
            "day_name": f"{day:%a}",
            "is_weekend": day.weekday() >= 5,
        }
        for day in days
    ]


def test_calendar_filters_to_inclusive_date_range(spark):
    calendar = Calendar(date(2030, 1, 2), date(2030, 1, 3))
    days = [(date(2030, 1, day),) for day in range(1, 5)] + [(None,)]
    keyed_df = calendar.with_key(
        create_local_dataframe(spark, days, "ship_date date"), "ship"
    )
    assert sorted(row["ship_date_key"] for row in collect_dicts(keyed_df)) == [
        20300102,
        20300103,
    ]


def test_calendar_rejects_end_date_before_start_date():
    with pytest.raises(ValueError, match="before"):
        Calendar(date(2030, 1, 2), date(2030, 1, 1))


def test_timestamps_are_unaffected_by_session_dst_transition(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 1, 1, 0, 0, 0, 500000),
        END_OF_TIME,
    ]
    df = spark.range(1).select(
        F.explode(F.array(*map(timestamp_literal, timestamps))).alias("time")
    )
    formatted = [
        text for (text,) in df.select(format_timestamp_millis("time")).collect()
    ]
    assert formatted == [
        timestamp.isoformat(" ", "milliseconds") for timestamp in timestamps
    ]
