"""Declarative definitions of the dimensional models.

The load jobs contain no table-specific logic. They read business keys, tracked columns, parent
dimensions and load order from these definitions.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from tillhouse import tables
from tillhouse.tables import LOCATION_FIELDS, MEASURES, Table

# Dimension columns that have a different name in the landing data.
_LANDING_COLUMN_NAMES = {"city_name": "city", "subcategory_name": "sub_category"}


def source_field_name(column: str) -> str:
    """Return the name of the source field for a dimension column."""
    return _LANDING_COLUMN_NAMES.get(column, column)


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key: ``column`` references ``key`` of ``table``.

    Source rows are joined to the table by matching ``fields`` to its ``stored_as`` columns.
    The lookup is restricted to the name dimension ``within`` if one is given, and to current
    rows unless ``current_only`` is false.
    """

    column: str
    table: Table
    key: str
    fields: tuple[str, ...]
    stored_as: tuple[str, ...]
    within: str | None = None
    current_only: bool = True

    @property
    def name(self) -> str:
        """The name of the referenced dimension, such as "customer"."""
        return self.column.removesuffix("_key")

    def to_all_versions(self) -> ForeignKey:
        """Return a copy of this foreign key that also matches expired versions."""
        return replace(self, current_only=False)


@dataclass(frozen=True)
class NameDimension:
    """A dimension whose only attribute is the source field ``name``. All share one table."""

    name: str
    allows_null: bool = True
    table = tables.DIM_NAMES
    foreign_keys = ()

    def foreign_key(self) -> ForeignKey:
        """Build a foreign key that references this dimension."""
        return ForeignKey(
            f"{self.name}_key",
            self.table,
            "member_key",
            (self.name,),
            ("member_name",),
            self.name,
        )


@dataclass(frozen=True)
class Dimension:
    """A dimension with the surrogate ``key``, whose members are identified by ``business_key``.

    A change in a ``tracked`` column creates a new version if ``keeps_history`` is true
    (SCD type 2), and otherwise overwrites the row (SCD type 1). If ``parent`` is set, its
    foreign key column is a tracked column populated from the parent dimension.
    """

    name: str
    table: Table
    key: str
    business_key: tuple[str, ...]
    tracked: tuple[str, ...] = ()
    parent: ForeignKey | None = None
    keeps_history: bool = True

    @property
    def columns(self) -> tuple[str, ...]:
        """The business key and tracked columns."""
        return self.business_key + self.tracked

    @property
    def foreign_keys(self) -> tuple[ForeignKey, ...]:
        """The foreign key to the parent dimension, if any."""
        return (self.parent,) if self.parent else ()

    @property
    def fields(self) -> tuple[str, ...]:
        """The source fields needed to build a member."""
        if self.parent is None:
            return tuple(map(source_field_name, self.columns))
        own_fields = (
            source_field_name(column)
            for column in self.columns
            if column != self.parent.column
        )
        return (*own_fields, *self.parent.fields)

    def foreign_key(self, by: tuple[str, ...] | None = None) -> ForeignKey:
        """Build a foreign key to this dimension, joined on ``by`` (default: the business key)."""
        columns = by or self.business_key
        fields = tuple(map(source_field_name, columns))
        return ForeignKey(
            self.key,
            self.table,
            self.key,
            fields,
            columns,
            current_only=self.keeps_history,
        )


@dataclass(frozen=True)
class DateDimension:
    """The date dimension, which is generated rather than loaded from source data."""

    table: Table
    name: str = "date"
    foreign_keys = ()


@dataclass(frozen=True)
class Fact:
    """A sales fact: an order id, four member ``foreign_keys``, two ``dates`` and the measures."""

    table: Table
    foreign_keys: tuple[ForeignKey, ...]
    dates: Table = tables.DIM_DATE
    name: str = "sales"

    @property
    def member_keys(self) -> tuple[str, ...]:
        """The foreign key columns that reference dimension members."""
        return tuple(fk.column for fk in self.foreign_keys)

    @property
    def member_fields(self) -> tuple[str, ...]:
        """The source fields used to look up dimension members."""
        return tuple(field for fk in self.foreign_keys for field in fk.fields)

    @property
    def grain(self) -> tuple[str, ...]:
        """The staged columns that identify one sale."""
        return ("order_id", *self.member_fields, "order_date", "ship_date")

    @property
    def identity(self) -> tuple[str, ...]:
        """The grain, with the two dates replaced by date keys."""
        return ("order_id", *self.member_fields, "order_date_key", "ship_date_key")

    @property
    def keys(self) -> tuple[str, ...]:
        """The fact table's columns, excluding the measures."""
        return tuple(name for name in self.table.schema.names if name not in MEASURES)


Step = NameDimension | Dimension | DateDimension | Fact


@dataclass(frozen=True)
class Model:
    """A fact and its ``dimensions``, which are ordered with parents before children."""

    name: str
    dimensions: tuple[NameDimension | Dimension | DateDimension, ...]
    fact: Fact

    @property
    def steps(self) -> tuple[Step, ...]:
        """The steps of a full load, in load order."""
        return (*self.dimensions, self.fact)

    def with_dimension(self, dimension: Dimension) -> Model:
        """Return a copy of the model with ``dimension`` replacing the one of the same name."""
        updated = (
            dimension if dim.name == dimension.name else dim for dim in self.dimensions
        )
        return replace(self, dimensions=tuple(updated))


COUNTRY = NameDimension("country")
REGION = NameDimension("region", allows_null=False)
STATE = NameDimension("state", allows_null=False)
CATEGORY = NameDimension("category")
SEGMENT = NameDimension("segment")
SHIP_MODE = NameDimension("ship_mode")
NAME_DIMENSIONS = (COUNTRY, REGION, STATE, CATEGORY, SEGMENT, SHIP_MODE)

# The table shared by the name dimensions, modelled as a single dimension.
NAMES = Dimension("names", tables.DIM_NAMES, "member_key", ("dimension", "member_name"))
DATE = DateDimension(tables.DIM_DATE)

CITY = Dimension(
    "city",
    tables.DIM_CITY,
    key="city_key",
    business_key=("city_name", "postal_code"),
    tracked=("state_key",),
    parent=STATE.foreign_key(),
)
SUBCATEGORY = Dimension(
    "subcategory",
    tables.DIM_SUBCATEGORY,
    key="subcategory_key",
    business_key=("subcategory_name",),
    tracked=("category_key",),
    parent=CATEGORY.foreign_key(),
)
PRODUCT = Dimension(
    "product",
    tables.DIM_PRODUCT,
    key="product_key",
    business_key=("product_id",),
    tracked=("product_name", "subcategory_key"),
    parent=SUBCATEGORY.foreign_key(),
)
CUSTOMER = Dimension(
    "customer",
    tables.DIM_CUSTOMER,
    key="customer_key",
    business_key=("customer_id",),
    tracked=("customer_name", "segment_key"),
    parent=SEGMENT.foreign_key(),
)
NORMALIZED = Model(
    "normalized",
    (*NAME_DIMENSIONS, DATE, CITY, SUBCATEGORY, PRODUCT, CUSTOMER),
    Fact(
        tables.FACT_SALES,
        tuple(
            dimension.foreign_key()
            for dimension in (CUSTOMER, PRODUCT, CITY, SHIP_MODE)
        ),
    ),
)

FLAT_CUSTOMER = Dimension(
    "customer",
    tables.STAR_CUSTOMER,
    key="customer_key",
    business_key=("customer_id",),
    tracked=("customer_name", "segment"),
    keeps_history=False,
)
FLAT_PRODUCT = Dimension(
    "product",
    tables.STAR_PRODUCT,
    key="product_key",
    business_key=("product_id",),
    tracked=("product_name", "category", "sub_category"),
    keeps_history=False,
)
FLAT_LOCATION = Dimension(
    "location",
    tables.STAR_LOCATION,
    key="location_key",
    business_key=("postal_code",),
    tracked=("country", "region", "state", "city"),
    keeps_history=False,
)


def _build_star_model(
    name: str,
    customer: Dimension,
    product: Dimension,
    location: Dimension,
    ship_mode: Dimension | NameDimension,
    date: DateDimension,
    sales_table: Table,
) -> Model:
    # Locations merge on the postal code alone, but a sale must match the full address.
    foreign_keys = (
        customer.foreign_key(),
        product.foreign_key(),
        location.foreign_key(by=LOCATION_FIELDS),
        ship_mode.foreign_key(),
    )
    fact = Fact(sales_table, foreign_keys, date.table)
    return Model(name, (customer, product, location, ship_mode, date), fact)


STAR = _build_star_model(
    "star",
    FLAT_CUSTOMER,
    FLAT_PRODUCT,
    FLAT_LOCATION,
    SHIP_MODE,
    DATE,
    tables.STAR_SALES,
)
STANDALONE_STAR = _build_star_model(
    "standalone_star",
    replace(FLAT_CUSTOMER, table=tables.D_CUSTOMER),
    replace(FLAT_PRODUCT, table=tables.D_PRODUCT),
    replace(FLAT_LOCATION, table=tables.D_LOCATION),
    Dimension("ship_mode", tables.D_SHIP_MODE, "ship_mode_key", ("ship_mode",)),
    DateDimension(tables.D_DATE),
    tables.F_SALES,
)

MODELS = {model.name: model for model in (NORMALIZED, STAR, STANDALONE_STAR)}


def get_referencing_columns(table: Table) -> list[tuple[Table, str]]:
    """Return every (table, column) in any model that holds surrogate keys of ``table``."""
    return [
        (step.table, fk.column)
        for model in MODELS.values()
        for step in model.steps
        for fk in step.foreign_keys
        if fk.table == table
    ]
