"""The service's procedures and triggers, applied to whole batches of requests.

* ``add_booking``: three guards, first failure wins (start before end, user exists,
  property exists), then the insert with NULL price and status, then the booking
  counter rule.
* Review inserts run under the rating rule, before the table's own constraints.
* Sign-ups are plain inserts into ``users``.

Each function takes a ``Db`` and a request batch with ``ord`` and returns a
:class:`~rentwise.schema.Result`; nothing is looked up one row at a time.
"""

from __future__ import annotations

import datetime as _dt
from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.functions.errors import first_error, message_of
from rentwise.operators.constraints import lookup_keys, with_match_flag
from rentwise.operators.mutations import (
    BOOKING_COUNTER,
    DEFAULT_RULES,
    RATING_RULE,
    dedupe_requests,
    insert,
)
from rentwise.schema import Db, Result

BOOKING_REQUEST_COLUMNS = ["ord", "guest_id", "property_id", "check_in", "check_out"]


def _present(rows: DataFrame, columns: list[str]) -> list[str]:
    """The listed columns that ``rows`` has; omitted ones take their default on insert."""
    return [c for c in columns if c in rows.columns]


def booking_guards(rows: DataFrame, db: Db) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """The add_booking procedure's guards as (code, condition) pairs, in their order.

    A NULL date does not trip the date guard; it fails NOT NULL later.  A NULL or unknown
    user or property counts as not found.
    """
    users = lookup_keys(db.users, "user_id", rows, "guest_id")
    rows = with_match_flag(rows, "guest_id", users, "user_id", "_has_guest_id")
    listings = lookup_keys(db.listings, "property_id", rows, "property_id")
    rows = with_match_flag(rows, "property_id", listings, "property_id", "_has_property_id")
    checks = [
        ("invalid_dates", F.coalesce(F.col("check_in") >= F.col("check_out"), F.lit(False))),
        ("user_not_found", ~F.col("_has_guest_id")),
        ("property_not_found", ~F.col("_has_property_id")),
    ]
    return rows, checks


def booking_outcomes(db: Db, requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per distinct request ``ord`` with the outcome add_booking gives it.

    ``outcome`` is ``accepted`` or the first failing code; no id is generated here.  ``keep``
    names further columns of the requests to return.
    """
    columns = [*BOOKING_REQUEST_COLUMNS, *keep]
    rows = dedupe_requests(requests.select(*columns))
    rows, checks = booking_guards(rows, db)
    checks = checks + [("not_null_violation", F.col("check_in").isNull() | F.col("check_out").isNull())]
    code = first_error(checks)
    return rows.select(*columns, F.coalesce(code, F.lit("accepted")).alias("outcome"))


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Requests per outcome, with the outcome's English message."""
    return (
        outcomes.groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("requests"))
        .withColumn("message", message_of("outcome"))
    )


def add_bookings(
    db: Db,
    requests: DataFrame,
    *,
    rules=DEFAULT_RULES,
    on_error: str = "quarantine",
    now: Optional[_dt.datetime] = None,
) -> Result:
    """CALL add_booking(guest, property, start, end) for every request of the batch.

    Accepted requests become bookings with generated ids in ``ord`` order and NULL
    ``total_price`` and ``status``; with the counter rule on, each raises its listing's
    ``booking_count``.  Both tables change together in the returned ``Db``.
    """
    rows = requests.select(*BOOKING_REQUEST_COLUMNS)
    return insert(db, "bookings", rows, guards=booking_guards, rules=rules, on_error=on_error, now=now)


def insert_bookings(
    db: Db,
    requests: DataFrame,
    *,
    rules=DEFAULT_RULES,
    on_error: str = "quarantine",
    now: Optional[_dt.datetime] = None,
) -> Result:
    """Plain INSERT INTO bookings, bypassing the procedure: table constraints only.

    Equal or reversed dates are accepted; the counter rule still fires per inserted row.
    """
    rows = requests.select(*BOOKING_REQUEST_COLUMNS)
    return insert(db, "bookings", rows, rules=rules, on_error=on_error, now=now)


def submit_reviews(
    db: Db,
    requests: DataFrame,
    *,
    rules=DEFAULT_RULES,
    on_error: str = "quarantine",
    now: Optional[_dt.datetime] = None,
) -> Result:
    """INSERT INTO reviews for every request: rating rule (if on), then the table's constraints."""
    rows = requests.select(*_present(requests, ["ord", "booking_id", "rating", "comment"]))
    return insert(db, "reviews", rows, rules=rules, on_error=on_error, now=now)


def register_users(
    db: Db,
    requests: DataFrame,
    *,
    on_error: str = "quarantine",
    now: Optional[_dt.datetime] = None,
) -> Result:
    """INSERT INTO users (name, email, phone) for every sign-up request.

    Ids continue from the last issued user id in ``ord`` order; all accepted rows share
    one ``created_at``, the job's start time.
    """
    rows = requests.select(*_present(requests, ["ord", "name", "email", "phone"]))
    return insert(db, "users", rows, rules=(), on_error=on_error, now=now)


def missing_references(db: Db, requests: DataFrame) -> DataFrame:
    """Booking requests whose guest or listing does not exist (NULL counts as missing).

    One row per distinct ``ord`` with ``missing_user`` and ``missing_property``.
    """
    rows = dedupe_requests(requests.select("ord", "guest_id", "property_id"))
    rows = with_match_flag(rows, "guest_id", lookup_keys(db.users, "user_id", rows, "guest_id"), "user_id", "_has_user")
    listings = lookup_keys(db.listings, "property_id", rows, "property_id")
    rows = with_match_flag(rows, "property_id", listings, "property_id", "_has_property")
    return rows.select(
        "ord", (~F.col("_has_user")).alias("missing_user"), (~F.col("_has_property")).alias("missing_property")
    ).where(F.col("missing_user") | F.col("missing_property"))


__all__ = [
    "BOOKING_COUNTER",
    "RATING_RULE",
    "add_bookings",
    "booking_guards",
    "booking_outcomes",
    "insert_bookings",
    "missing_references",
    "outcome_counts",
    "register_users",
    "submit_reviews",
]
