"""Table specifications of the rental service and the immutable state bundle.

Every rule the service's database declares (types, NOT NULL, primary and unique
keys, text length limits, money range, foreign keys, defaults) is described here
once as data.  Validation, insert, update and audit jobs are driven by these specs
instead of repeating the rules per job.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from typing import Optional

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Table names in load order: parents before children.
TABLE_ORDER = ("users", "listings", "bookings", "reviews")


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: T.DataType
    nullable: bool = True
    max_length: Optional[int] = None  # VARCHAR(n) limit in characters
    default: Optional[str] = None  # "now" for the insert timestamp, or a SQL literal


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_key: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: str
    columns: tuple[ColumnSpec, ...]
    unique: tuple[str, ...] = ()  # further single-column unique keys
    foreign_keys: tuple[ForeignKey, ...] = ()
    range_checks: tuple[tuple[str, int, int], ...] = ()  # (column, low, high), NULL passes

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    @property
    def length_limits(self) -> dict[str, int]:
        return {c.name: c.max_length for c in self.columns if c.max_length}

    @property
    def decimal_columns(self) -> list[str]:
        return [c.name for c in self.columns if isinstance(c.dtype, T.DecimalType)]


MONEY = T.DecimalType(10, 2)

USERS = TableSpec(
    name="users",
    key="user_id",
    columns=(
        ColumnSpec("user_id", T.LongType(), nullable=False),
        ColumnSpec("name", T.StringType(), nullable=False, max_length=100),
        ColumnSpec("email", T.StringType(), nullable=False, max_length=150),
        ColumnSpec("phone", T.StringType(), max_length=20),
        ColumnSpec("created_at", T.TimestampNTZType(), default="now"),
    ),
    unique=("email",),
)

LISTINGS = TableSpec(
    name="listings",
    key="property_id",
    columns=(
        ColumnSpec("property_id", T.LongType(), nullable=False),
        ColumnSpec("host_id", T.LongType(), nullable=False),
        ColumnSpec("title", T.StringType(), nullable=False, max_length=200),
        ColumnSpec("description", T.StringType()),
        ColumnSpec("city", T.StringType(), max_length=100),
        ColumnSpec("address", T.StringType(), max_length=200),
        ColumnSpec("price_per_night", MONEY, nullable=False),
        ColumnSpec("max_guests", T.IntegerType()),
        ColumnSpec("booking_count", T.IntegerType(), default="0"),
    ),
    foreign_keys=(ForeignKey("host_id", "users", "user_id"),),
)

BOOKINGS = TableSpec(
    name="bookings",
    key="booking_id",
    columns=(
        ColumnSpec("booking_id", T.LongType(), nullable=False),
        ColumnSpec("property_id", T.LongType(), nullable=False),
        ColumnSpec("guest_id", T.LongType(), nullable=False),
        ColumnSpec("check_in", T.DateType(), nullable=False),
        ColumnSpec("check_out", T.DateType(), nullable=False),
        ColumnSpec("total_price", MONEY),
        ColumnSpec("status", T.StringType(), max_length=50),
    ),
    foreign_keys=(
        ForeignKey("property_id", "listings", "property_id"),
        ForeignKey("guest_id", "users", "user_id"),
    ),
)

REVIEWS = TableSpec(
    name="reviews",
    key="review_id",
    columns=(
        ColumnSpec("review_id", T.LongType(), nullable=False),
        ColumnSpec("booking_id", T.LongType()),
        ColumnSpec("rating", T.IntegerType()),
        ColumnSpec("comment", T.StringType()),
        ColumnSpec("created_at", T.TimestampNTZType(), default="now"),
    ),
    unique=("booking_id",),
    foreign_keys=(ForeignKey("booking_id", "bookings", "booking_id"),),
    range_checks=(("rating", 1, 5),),
)

SPECS: dict[str, TableSpec] = {s.name: s for s in (USERS, LISTINGS, BOOKINGS, REVIEWS)}


def children_of(table: str) -> list[tuple[str, ForeignKey]]:
    """Tables (and their foreign keys) that refer directly to ``table``."""
    return [(s.name, fk) for s in SPECS.values() for fk in s.foreign_keys if fk.parent == table]


def referring_closure(tables: list[str]) -> list[str]:
    """``tables`` plus every table that refers to them directly or transitively, in load order."""
    found = set(tables)
    changed = True
    while changed:
        changed = False
        for name in list(found):
            for child, _ in children_of(name):
                if child not in found:
                    found.add(child)
                    changed = True
    return [t for t in TABLE_ORDER if t in found]


# Request batches, as delivered: raw rows with an arrival order ``ord``.
USER_REQUESTS = T.StructType([
    T.StructField("ord", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])
BOOKING_REQUESTS = T.StructType([
    T.StructField("ord", T.LongType()),
    T.StructField("guest_id", T.LongType()),
    T.StructField("property_id", T.LongType()),
    T.StructField("check_in", T.DateType()),
    T.StructField("check_out", T.DateType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])
REVIEW_REQUESTS = T.StructType([
    T.StructField("ord", T.LongType()),
    T.StructField("booking_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("comment", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])
LISTING_UPDATES = T.StructType([
    T.StructField("ord", T.LongType()),
    T.StructField("property_id", T.LongType()),
    T.StructField("price_per_night", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])
REVIEW_CHANGES = T.StructType([
    T.StructField("ord", T.LongType()),
    T.StructField("review_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])
REMOVALS = T.StructType([
    T.StructField("ord", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("property_id", T.LongType()),
    T.StructField("during_ord", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

REQUEST_SCHEMAS: dict[str, T.StructType] = {
    "user_requests": USER_REQUESTS,
    "booking_requests": BOOKING_REQUESTS,
    "review_requests": REVIEW_REQUESTS,
    "listing_updates": LISTING_UPDATES,
    "review_changes": REVIEW_CHANGES,
    "removals": REMOVALS,
}


@dataclass(frozen=True)
class Db:
    """The four tables of the service plus each table's last issued id.

    A ``Db`` is never changed in place: every write returns a new bundle.  A last id
    of ``None`` means "not known yet"; it is then the table's largest id.  ``sources``
    remembers where unchanged tables are stored, so that saving a new version does not
    copy them; ``appended`` holds rows inserted on top of stored folders, so that saving
    writes only those.
    """

    users: DataFrame
    listings: DataFrame
    bookings: DataFrame
    reviews: DataFrame
    last_ids: dict = field(default_factory=dict)
    sources: dict = field(default_factory=dict)  # table name -> stored folders, while unchanged
    appended: dict = field(default_factory=dict)  # table name -> rows added on top of its stored folders

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **tables: DataFrame) -> "Db":
        """A new bundle with ``tables`` replaced; replaced tables no longer have a stored location."""
        sources = {k: v for k, v in self.sources.items() if k not in tables}
        appended = {k: v for k, v in self.appended.items() if k not in tables}
        return replace(self, sources=sources, appended=appended, **tables)

    def with_appended(self, name: str, rows: DataFrame) -> "Db":
        """A new bundle where ``rows`` are added to table ``name``.

        When the table is stored, the stored folders are kept and only the new rows need
        writing on save.
        """
        table = self.table(name).unionByName(rows)
        if not self.sources.get(name):
            return self.with_tables(**{name: table})
        earlier = self.appended.get(name)
        added = rows if earlier is None else earlier.unionByName(rows)
        return replace(self, appended={**self.appended, name: added}, **{name: table})

    def with_last_ids(self, **ids: Optional[int]) -> "Db":
        merged = dict(self.last_ids)
        merged.update(ids)
        return replace(self, last_ids=merged)

    def last_id(self, name: str) -> int:
        """Last issued id of ``name``; its largest stored id when none was recorded (0 if empty)."""
        known = self.last_ids.get(name)
        if known is not None:
            return int(known)
        from pyspark.sql import functions as F

        key = SPECS[name].key
        value = self.table(name).agg(F.max(key)).first()[0]
        return int(value) if value is not None else 0


@dataclass(frozen=True)
class Result:
    """Outcome of a write: the new state, the accepted rows and the refused rows.

    ``outcomes`` holds one row per request ``ord`` with the generated id (null when
    refused) and ``error_code`` (null when accepted).
    """

    db: Db
    accepted: DataFrame
    rejected: DataFrame
    outcomes: DataFrame
