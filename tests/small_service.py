"""A small rental service made up for the tests, with one instance of each case to be told apart.

Two listings share a title; one has no city and no booking.  One booking is cancelled, one
has no price, one is the host's own and has no review.  One user neither books nor hosts.
"""

import datetime as dt
from decimal import Decimal

from rentwise.operators.mutations import insert, truncate
from rentwise.sources.tables import empty_db, from_rows

NOW = dt.datetime(2026, 3, 9, 8, 30, 0)


def user(name, phone=None):
    return {"name": name, "email": f"{name.lower()}@example.com", "phone": phone}


def listing(host, title, city, price, guests):
    return {"host_id": host, "title": title, "city": city, "price_per_night": Decimal(price), "max_guests": guests}


def stay(listing_id, guest, start, nights, price, status):
    total = Decimal(price) if price else None
    return {"property_id": listing_id, "guest_id": guest, "check_in": start, "check_out": start + dt.timedelta(nights),
            "total_price": total, "status": status}


ROWS = {
    "users": [user("Noor"), user("Ines", "+351 20"), user("Teo", "+39 11"), user("Wim")],
    "listings": [
        listing(3, "Attic", "Lisbon", "42.50", 2), listing(3, "Mill", "Lisbon", "57.50", 5),
        listing(1, "Attic", "Turin", "99.99", 3), listing(1, "Hut", None, "12.00", 1),
    ],
    "bookings": [
        stay(1, 2, dt.date(2026, 4, 2), 3, "127.50", "completed"), stay(3, 2, dt.date(2026, 5, 9), 2, "199.98", "cancelled"),
        stay(1, 1, dt.date(2026, 4, 20), 1, None, "pending"), stay(2, 3, dt.date(2026, 8, 30), 1, "57.50", "confirmed"),
    ],
    "reviews": [{"booking_id": b, "rating": r, "comment": None} for b, r in ((1, 2), (2, 5), (3, 3))],
}


def small_service(spark, rules=()):
    """The rows inserted parents first; ids start at 1."""
    db = truncate(empty_db(spark), ["users"], restart_identity=True, cascade=True)
    for table, rows in ROWS.items():
        db = insert(db, table, from_rows(spark, table, rows, with_ord=True), rules=rules, on_error="raise", now=NOW).db
    return db
