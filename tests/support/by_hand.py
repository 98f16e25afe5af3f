"""Pure Python reference implementations of the jobs, written for clarity rather than speed."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from itertools import count

from tillhouse.tables import SOURCE_FIELDS

_SURROGATE_KEY_SEQUENCE = count(10**15)


def trim_lines(lines: list[dict]) -> list[dict]:
    """Return the lines with leading and trailing spaces stripped from string values."""
    return [
        {
            name: value.strip(" ") if isinstance(value, str) else value
            for name, value in row.items()
        }
        for row in lines
    ]


@dataclass
class ParsedUpload:
    """The result of parsing a CSV upload, excluding its header."""

    status: str
    landed: list[dict] = field(default_factory=list)
    rejected: int = 0


def read_upload(body: str | None) -> ParsedUpload:
    """Parse a CSV upload, keeping valid records and counting those with the wrong field count."""
    try:
        records = _parse_csv_records((body or "").removeprefix("\ufeff"))[1:]
    except ValueError:
        return ParsedUpload("rejected")
    valid_records = [record for record in records if len(record) == len(SOURCE_FIELDS)]
    landed = [dict(zip(SOURCE_FIELDS, record, strict=True)) for record in valid_records]
    return ParsedUpload(
        "landed" if records else "empty", landed, len(records) - len(valid_records)
    )


def _parse_csv_records(text: str) -> list[list[str | None]]:
    """Parse RFC 4180 CSV text with a character-level state machine."""
    records = []
    record = []
    value = ""
    state = "start"
    for offset, character in enumerate([*text, None]):
        if state == "quoted":
            if character is None:
                raise ValueError("unclosed quote")
            state, value = (
                ("closed", value) if character == '"' else (state, value + character)
            )
        elif text.startswith("\r\n", offset):
            continue
        elif character in (",", "\n", None):
            if character == "," or record or state != "start":
                record.append(value or None)
            if character != "," and record:
                records, record = [*records, record], []
            value, state = "", "start"
        elif character == '"' and state != "plain":
            value = value + '"' * (state == "closed")
            state = "quoted"
        elif character == '"' or state == "closed":
            raise ValueError("stray quote")
        else:
            value, state = value + character, "plain"
    return records


def load_scd2(
    rows: list[dict], source: set[tuple], surrogate_key: str, *columns: str
) -> Counter:
    """Apply an SCD Type 2 load in place and return action counts. The first column is the business key."""
    action_counts = Counter()
    for row in rows:
        business_key, *values = (row[column] for column in columns)
        if row["is_current"] and any(
            k == business_key and v != values for k, *v in source
        ):
            row |= {"is_current": False, "action": "expired"}
            action_counts["expired"] += 1
    current_versions = {
        tuple(row[column] for column in columns) for row in rows if row["is_current"]
    }
    for new_version in source - current_versions:
        attributes = dict(zip(columns, new_version, strict=True))
        rows.append(
            {
                surrogate_key: next(_SURROGATE_KEY_SEQUENCE),
                **attributes,
                "is_current": True,
                "action": "inserted",
            }
        )
        action_counts["inserted"] += 1
    return action_counts


def load_product_hierarchy(
    tables: dict[str, list[dict]], lines: list[dict]
) -> dict[str, Counter]:
    """Load categories, sub-categories and products in place, from trimmed lines."""
    names = tables["dim_names"]
    subcategories = tables["dim_subcategory"]

    def get_category_keys(name: str | None) -> list[int]:
        current_rows = [
            row for row in names if row["is_current"] and row["dimension"] == "category"
        ]
        return [row["member_key"] for row in current_rows if row["member_name"] == name]

    for name in {line["category"] for line in lines}:
        if not get_category_keys(name):
            new_row = {
                "member_key": next(_SURROGATE_KEY_SEQUENCE),
                "dimension": "category",
                "member_name": name,
            }
            names.append(new_row | {"is_current": True})

    category_pairs = {(line["sub_category"], line["category"]) for line in lines}
    source = {
        (subcategory, key)
        for subcategory, name in category_pairs
        if name is not None
        for key in get_category_keys(name)
    }
    columns = ("subcategory_key", "subcategory_name", "category_key")
    action_counts = {"subcategory": load_scd2(subcategories, source, *columns)}

    source = {
        (line["product_id"], line["product_name"], parent["subcategory_key"])
        for parent in subcategories
        if parent["is_current"] and parent["subcategory_name"] is not None
        for line in lines
        if line["sub_category"] == parent["subcategory_name"]
    }
    columns = ("product_key", "product_id", "product_name", "subcategory_key")
    return action_counts | {
        "product": load_scd2(tables["dim_product"], source, *columns)
    }
