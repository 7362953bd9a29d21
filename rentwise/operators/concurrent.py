"""Booking requests that are open at the same time, while accounts and listings are being removed.

Each request first checks the booking guards and inserts its booking some time later, so a
guest or listing it has seen may be gone by then, and the id it draws may still be taken
when the id counter lags behind the stored bookings.  Instead of replaying the requests one
at a time, every request gets the moments of its check and its insert, every user and
listing the moment it goes, and joins compare them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.functions.errors import first_error, message_of
from rentwise.operators.admission import BOOKING_REQUEST_COLUMNS, booking_guards
from rentwise.operators.ids import assign_ids
from rentwise.operators.mutations import apply_booking_counts, dedupe_requests, fill_defaults
from rentwise.schema import BOOKINGS, Db, Result

CHECK_TO_INSERT = 19.5  # a request inserts this long after its check, so that twenty are open at once
REMOVAL_OFFSET = 0.2  # a removal takes place this long after the check of the request it arrives with


def removal_moments(db: Db, requests: DataFrame, removals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """When each removed user (``user_id``, ``gone_at``) and listing (``property_id``, ``gone_at``) goes.

    A removal that arrives with no known request never happens.  A listing also goes with
    its host.  ``requests`` holds each request's ``ord`` and ``moment``.
    """
    during = requests.select(F.col("ord").alias("during_ord"), (F.col("moment") + REMOVAL_OFFSET).alias("gone_at"))
    timed = removals.select("user_id", "property_id", "during_ord").join(during, "during_ord")
    users = timed.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("gone_at").alias("gone_at"))
    hosts = users.withColumnRenamed("user_id", "host_id")
    with_host = db.listings.select("property_id", "host_id").join(hosts, "host_id").select("property_id", "gone_at")
    named = timed.where(F.col("property_id").isNotNull()).select("property_id", "gone_at")
    return users, named.unionByName(with_host).groupBy("property_id").agg(F.min("gone_at").alias("gone_at"))


def with_gone_moments(rows: DataFrame, users: DataFrame, listings: DataFrame) -> DataFrame:
    """``rows`` with ``guest_gone`` and ``listing_gone``, NULL for guests and listings that stay."""
    guests = users.select(F.col("user_id").alias("guest_id"), F.col("gone_at").alias("guest_gone"))
    places = listings.select("property_id", F.col("gone_at").alias("listing_gone"))
    return rows.join(guests, "guest_id", "left").join(places, "property_id", "left")


def _before(moment: Column | str, other: Column | str) -> Column:
    return F.coalesce(F.col(moment) < other, F.lit(False))


def admit_concurrently(db: Db, requests: DataFrame, removals: DataFrame, next_id: int) -> Result:
    """Admits ``requests`` as concurrent one-row transactions; ``removals`` happen between them.

    The n-th request by ``ord`` checks the guards at moment n and inserts at n + 19.5.  Every
    insert, also a failing one, draws the next booking id, from ``next_id`` on.  An insert
    fails on a missing date, then on an id that a stored booking holds at that moment, then
    on a guest or listing that is gone.  The new state is that after the last insert: removed
    users and listings are gone with all rows referring to them, and each accepted booking
    has raised its listing's counter, even if it was removed later.
    """
    rows = dedupe_requests(requests.select(*BOOKING_REQUEST_COLUMNS))
    rows = assign_ids(rows, "ord", "moment", 0)
    users, listings = (t.checkpoint() for t in removal_moments(db, rows, removals))

    checked, guards = booking_guards(with_gone_moments(rows, users, listings), db)
    gone_at_check = {"user_not_found": "guest_gone", "property_not_found": "listing_gone"}
    guards = [
        (code, failed | _before(gone_at_check[code], F.col("moment")) if code in gone_at_check else failed)
        for code, failed in guards
    ]
    checked = checked.withColumn("error_code", first_error(guards)).select(
        *BOOKING_REQUEST_COLUMNS, "moment", "guest_gone", "listing_gone", "error_code"
    ).checkpoint()

    inserts = assign_ids(checked.where(F.col("error_code").isNull()), "ord", "booking_id", next_id - 1)
    drawn = inserts.agg(F.count(F.lit(1))).first()[0]
    inserted_at = F.col("moment") + CHECK_TO_INSERT
    # Only stored bookings from ``next_id`` on can hold a drawn id; the filter reaches the scan.
    held = with_gone_moments(
        db.bookings.where(F.col("booking_id") >= next_id).select("booking_id", "guest_id", "property_id"), users, listings
    ).select("booking_id", F.least("guest_gone", "listing_gone").alias("id_free"), F.lit(True).alias("id_held"))
    inserts = inserts.join(held, "booking_id", "left")
    failures = [
        ("not_null_violation", F.col("check_in").isNull() | F.col("check_out").isNull()),
        ("unique_violation", F.coalesce(F.col("id_held"), F.lit(False)) & ~_before("id_free", inserted_at)),
        ("foreign_key_violation", _before("guest_gone", inserted_at) | _before("listing_gone", inserted_at)),
    ]
    inserts = inserts.withColumn("error_code", first_error(failures)).checkpoint()

    accepted = inserts.where(F.col("error_code").isNull())
    refused = checked.where(F.col("error_code").isNotNull()).select(*BOOKING_REQUEST_COLUMNS, "error_code").unionByName(
        inserts.where(F.col("error_code").isNotNull()).select(*BOOKING_REQUEST_COLUMNS, "error_code")
    )
    outcomes = accepted.select("ord", "booking_id", "error_code").unionByName(
        refused.select("ord", F.lit(None).cast("bigint").alias("booking_id"), "error_code")
    )
    return Result(
        db=_after_removals(db, accepted, users, listings).with_last_ids(
            users=db.last_id("users"), listings=db.last_id("listings"), reviews=db.last_id("reviews"),
            bookings=max(db.last_id("bookings"), next_id - 1 + drawn),
        ),
        accepted=accepted.select(*BOOKING_REQUEST_COLUMNS, "booking_id"),
        rejected=refused.withColumn("message", message_of("error_code")),
        outcomes=outcomes,
    )


def _after_removals(db: Db, accepted: DataFrame, users: DataFrame, listings: DataFrame) -> Db:
    """The tables with ``accepted`` bookings added, and removed users and listings gone with all that refers to them."""
    guests = users.select(F.col("user_id").alias("guest_id"))
    new = fill_defaults(accepted.select("booking_id", *BOOKING_REQUEST_COLUMNS[1:]), BOOKINGS, now=None)
    stored_gone = with_gone_moments(db.bookings.select("booking_id", "guest_id", "property_id"), users, listings).where(
        F.col("guest_gone").isNotNull() | F.col("listing_gone").isNotNull()
    )
    bookings = db.bookings.unionByName(new.select(db.bookings.columns))
    return db.with_tables(
        users=db.users.join(users, "user_id", "left_anti"),
        listings=apply_booking_counts(db.listings.join(listings, "property_id", "left_anti"), accepted),
        bookings=bookings.join(guests, "guest_id", "left_anti").join(listings, "property_id", "left_anti").select(db.bookings.columns),
        # A freed id may belong to a new booking, so reviews go by the stored bookings alone.
        reviews=db.reviews.join(stored_gone, "booking_id", "left_anti"),
    )
