"""Generate a small synthetic warehouse with a wide range of data quality issues.

Values have low cardinality, so duplicate, conflicting and orphaned keys are common. The data is
skewed, with a third of the lines belonging to one customer, and line IDs don't follow batch order.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support.rows import APRIL, FEBRUARY, JANUARY, MARCH, make_csv
from tillhouse.functions.versions import END_OF_TIME
from tillhouse.tables import (
    CUSTOMER_FIELDS,
    DATE_FIELDS,
    LOCATION_FIELDS,
    MEASURES,
    NUMBER_FIELDS,
    PRODUCT_FIELDS,
    get_table,
)

Tables = dict[str, list[dict]]

# Deliberately malformed dates and numbers, and dates outside the calendar range.
_BAD_DATES = ("2026-03-09", "02/30/2026", "1/5/26", "13/1/2026", "1/5/2026\n", "")
_BAD_NUMBERS = ("$12.5", "20%", "1e3", "+1", "1.23456", "1234567890", ".5", "")
_OUT_OF_RANGE_DATES = ("12/31/2021", "1/1/2027", "02/29/1904")
# Some versions start exactly on a year boundary, at the restore point or during a DST transition.
_VERSION_STARTS = (
    datetime(2022, 1, 2, 2),
    datetime(2023, 1, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2025, 7, 1),
    datetime(2025, 9, 1, 2, 0, 0, 500000),
)


def generate_messy_tables(seed: int) -> Tables:
    """Generate all twelve tables as lists of rows."""
    return _MessyDataGenerator(seed).tables()


def write_tables(tables: Tables, output_dir: Path) -> str:
    """Write each table as a Parquet file and return the warehouse root."""
    for name, rows in tables.items():
        schema = to_arrow_schema(get_table(name).schema)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_table(root: str, name: str) -> list[dict]:
    """Read the rows of a table stored as a single Parquet file."""
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


class _MessyDataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.sales = [
            sale for order_number in range(120) for sale in self._order(order_number)
        ]
        self.earlier_sales = self.sales[: len(self.sales) * 2 // 3]

    def tables(self) -> Tables:
        name_fields = ("country", "region", "state", "category", "segment", "ship_mode")
        name_members = [
            {"dimension": field, **member}
            for field in name_fields
            for member in self._members(member_name=field)
        ]
        names = self._versions("member_key", name_members)
        subcategories = self._versions(
            "subcategory_key",
            self._members("category", subcategory_name="sub_category"),
        )
        tables = {
            "dim_names": names,
            "dim_subcategory": subcategories,
            "dim_city": self._versions(
                "city_key", self._members("postal_code", "state", city_name="city")
            ),
            "dim_product": self._versions(
                "product_key", self._members(*PRODUCT_FIELDS)
            ),
            "dim_customer": self._versions(
                "customer_key", self._members(*CUSTOMER_FIELDS)
            ),
            "star_customer": self._versions(
                "customer_key", self._members(*CUSTOMER_FIELDS)
            ),
            "star_product": self._versions(
                "product_key", self._members(*PRODUCT_FIELDS)
            ),
            "star_location": self._versions(
                "location_key", self._members(*LOCATION_FIELDS)
            ),
        }
        parents = {
            "dim_city": "state",
            "dim_subcategory": "category",
            "dim_customer": "segment",
        }
        for table, parent in parents.items():
            for row in tables[table]:
                row[f"{parent}_key"] = self._key_in(names, member_name=row[parent])
        for row in tables["dim_product"]:
            subcategory = row["sub_category"]
            row["subcategory_key"] = self._key_in(
                subcategories, subcategory_name=subcategory
            )
        lines = self._landed_lines()
        return tables | {
            "landing_sales": lines,
            "sales_files": self._files(lines),
            "fact_sales": self._facts(tables, "dim", "city"),
            "star_sales": self._facts(tables, "star", "location"),
        }

    def _order(self, order_number: int) -> list[dict]:
        randrange = self.random.randrange
        customer = 0 if order_number % 3 == 0 else randrange(14)
        location = (customer + randrange(2)) % 6
        order_date = date(
            2022 + randrange(5), self.random.choice([1, 2, 3, 12]), 1 + randrange(12)
        )
        ship_date = order_date + timedelta(days=randrange(-1, 6))
        available_products = range(order_number // 15, order_number // 15 + 6)
        return [
            {
                "row_id": str(randrange(3)),
                "order_id": f"O{order_number}",
                "order_date": order_date,
                "ship_date": ship_date,
                "ship_mode": f"Mode {order_number % 4}",
                "customer_id": f"C{customer}",
                "customer_name": f"Zoë {customer % 5}",
                "segment": ("Small Business", "Household", "Education")[customer % 3],
                "country": "Veldrania",
                "city": f"Town {location % 4}",
                "state": f"State {location % 3}",
                "postal_code": f"0100{location}",
                "region": f"Region {location % 2}",
                "product_id": f"P{product}",
                "category": f"Category {product % 2}",
                "sub_category": f"Shelf {product % 4}",
                "product_name": f'Thing {product}", large',
                "sales": f"{randrange(-20, 200)}.{randrange(100)}",
                "quantity": str(randrange(1, 4)),
                "discount": self.random.choice(["0", "0.2", "0.4", "0.45"]),
                "profit": str(randrange(-10, 30)),
            }
            for product in self.random.choices(available_products, k=randrange(1, 5))
        ]

    def _spoiled(self, text: str, corruption_rate: float) -> str | None:
        if self.random.random() > corruption_rate:
            return text
        return self.random.choice(
            [None, None, "", "  ", f" {text}  ", f"{text}\t", text.upper()]
        )

    def _landed_lines(self) -> list[dict]:
        lines = []
        for sale in self.random.choices(self.sales[len(self.sales) // 3 :], k=400):
            loaded_at = self.random.choice([JANUARY, FEBRUARY, MARCH, APRIL])
            raw_values = {
                field: self._as_landed(field, sale[field], loaded_at) for field in sale
            }
            lines += [{"loaded_at": loaded_at, **raw_values}] * self.random.choice(
                [1, 1, 1, 2]
            )
        lines += [line | {"loaded_at": APRIL} for line in lines[:20]]
        line_ids = self.random.sample(range(-50, 5000), len(lines))
        return [
            line | {"line_id": line_id}
            for line, line_id in zip(lines, line_ids, strict=True)
        ]

    def _as_landed(
        self, field: str, value: str | date, loaded_at: datetime
    ) -> str | None:
        is_malformed = loaded_at != JANUARY and self.random.random() < 0.04
        if field in DATE_FIELDS:
            date_strings = [
                f"{value:%m/%d/%Y}",
                f" {value.month}/{value.day}/{value.year}",
            ] * 30
            return self.random.choice(
                _BAD_DATES
                if is_malformed
                else [*date_strings, *_OUT_OF_RANGE_DATES, None]
            )
        if field in NUMBER_FIELDS:
            return self.random.choice(
                _BAD_NUMBERS if is_malformed else [value] * 9 + [None]
            )
        return self._spoiled(value, 0.05)

    def _members(self, *fields: str, **aliases: str) -> list[dict]:
        """Sample about 90% of the distinct dimension members in the earlier sales."""
        column_mapping = dict(zip(fields, fields, strict=True)) | aliases
        members = {
            tuple(sale[field] for field in column_mapping.values())
            for sale in self.earlier_sales
        }
        sampled_members = [
            member for member in sorted(members) if self.random.random() < 0.9
        ]
        return [
            dict(zip(column_mapping, member, strict=True)) for member in sampled_members
        ]

    def _versions(self, surrogate_key: str, members: list[dict]) -> list[dict]:
        rows = []
        for member in members:
            starts = sorted(
                self.random.choices(_VERSION_STARTS, k=self.random.randint(1, 4))
            )
            for start, next_start in zip(starts, [*starts[1:], None], strict=True):
                is_current = (next_start is None) == (self.random.random() < 0.9)
                jitter = timedelta(seconds=self.random.choice([0, 0, -2, 2]))
                values = {
                    name: value if name == "dimension" else self._spoiled(value, 0.06)
                    for name, value in member.items()
                }
                end = next_start + jitter if next_start else END_OF_TIME
                validity = {
                    "is_current": is_current,
                    "effective_from": start,
                    "effective_to": end,
                }
                rows.append(values | validity)
        self.random.shuffle(rows)
        return [
            {surrogate_key: row_number, **row}
            for row_number, row in enumerate(rows, start=1)
        ]

    def _key_in(self, rows: list[dict], **filters: str | None) -> int:
        """Return a random matching version's key, or sometimes an orphan (-1 or just above those in use)."""
        matching_keys = [
            next(iter(row.values())) for row in rows if filters.items() <= row.items()
        ]
        if matching_keys and self.random.random() < 0.97:
            return self.random.choice(matching_keys)
        return self.random.choice([-1, len(rows) + self.random.randint(1, 4000)])

    def _facts(
        self, tables: Tables, table_prefix: str, location_dimension: str
    ) -> list[dict]:
        facts = []
        for sale in self.random.choices(self.earlier_sales, k=300):
            fact = {"order_id": self._spoiled(sale["order_id"], 0.05)}
            lookup_fields = {
                "customer": "customer_id",
                "product": "product_id",
                location_dimension: "postal_code",
            }
            for name, field in lookup_fields.items():
                members = tables[f"{table_prefix}_{name}"]
                fact[f"{name}_key"] = self._key_in(members, **{field: sale[field]})
            fact["ship_mode_key"] = self._key_in(
                tables["dim_names"], member_name=sale["ship_mode"]
            )
            for field in DATE_FIELDS:
                date_keys = [int(f"{sale[field]:%Y%m%d}")] * 60 + [
                    20230230,
                    20211231,
                    -1,
                ]
                fact[f"{field}_key"] = self.random.choice(date_keys)
            for measure in MEASURES:
                amount = Decimal(sale.get(measure, sale["sales"]))
                fact[measure] = self.random.choice([amount] * 8 + [Decimal(0), None])
            facts += [fact] * self.random.choice([1, 1, 1, 2])
        return facts

    def _files(self, lines: list[dict]) -> list[dict]:
        bodies = [
            make_csv(*lines[:150]),
            "\ufeff" + make_csv(*lines[150:250], record_end="\r\n\r\n").rstrip(),
            make_csv(*lines[250:300]) + "Total,,12.5\n",
            make_csv(*lines[300:320]) + '7,"cut off',
            make_csv(*lines[:150]),
            make_csv(),
            "",
            None,
        ]
        return [
            {"file_name": f"upload-{index}.csv", "arrived_at": APRIL, "body": body}
            for index, body in enumerate(bodies)
        ]
