"""Upkeep jobs, price histories and host statements against hand-worked results on made-up rows."""

import datetime as dt
import random
from decimal import Decimal

import pyarrow as pa
import pytest

from rentwise.functions.errors import RejectedBatch
from rentwise.plans.reports import host_income_statements
from rentwise.plans.upkeep import (
    _settled,
    displaced_bookings,
    erase_closed_accounts,
    listing_price_history,
    merge_city_spellings,
    resolve_double_bookings,
)
from rentwise.schema import REQUEST_SCHEMAS, SPECS
from rentwise.sources.store import last_commit, workspace
from rentwise.sources.tables import empty_db
from small_service import NOW, small_service


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=str)


def requests(spark, name, *values):
    return spark.createDataFrame(list(values), REQUEST_SCHEMAS[name])


def test_cities_take_their_commonest_spelling(spark):
    cities = ["Oslo", "Oslo ", "OSLO", "OSLO", " oslo", "Bø", "BØ", "Straße", "STRASSE", None, None]
    listings = spark.createDataFrame([(i, 1, "t", None, c, None, Decimal(1), None, 0) for i, c in enumerate(cities)], SPECS["listings"].struct)
    db, changed = merge_city_spellings(spark, small_service(spark).with_tables(listings=listings), workspace(spark, "test"))
    # "Oslo" and "OSLO" have two uses each; capitals come first by code points.
    assert rows(changed) == sorted([("Oslo", "OSLO", 1), ("Oslo ", "OSLO", 1), (" oslo", "OSLO", 1), ("Bø", "BØ", 1)], key=str)
    new = ["OSLO"] * 5 + ["BØ"] * 2 + ["Straße", "STRASSE", None, None]
    assert [r.city for r in db.listings.orderBy("property_id").collect()] == new
    assert merge_city_spellings(spark, db, workspace(spark, "test"))[1].count() == 0


def test_double_bookings_match_a_replay(spark):
    pick, day, data = random.Random(5), dt.date(2026, 1, 1), []
    for booking in range(1, 400):
        start = day + dt.timedelta(pick.randint(0, 90))
        status = pick.choice([None, "confirmed", "pending", " Cancelled"])
        data.append((booking, pick.choice([1, 1, 1, 2, 3]), 1, start, start + dt.timedelta(pick.randint(-1, 5)), None, status))
    kept, lost = [], []
    for b in data:
        if b[4] > b[3] and b[6] != " Cancelled":
            clash = [k[0] for k in kept if k[1] == b[1] and k[3] < b[4] and b[3] < k[4]]
            lost.append((b[0], b[1], clash)) if clash else kept.append(b)
    db = empty_db(spark).with_tables(bookings=spark.createDataFrame(data, SPECS["bookings"].struct))
    after, displaced = resolve_double_bookings(spark, db, workspace(spark, "test"))
    found = {r.booking_id: r for r in displaced.collect()}
    assert set(found) == {b for b, _, _ in lost} and len(lost) > 100
    for booking, listing, clash in lost:
        assert found[booking].property_id == listing and found[booking].kept_booking_id == min(clash)
    status = {r.booking_id: r.status for r in after.bookings.collect()}
    assert status == {b[0]: "cancelled" if b[0] in found else b[6] for b in data}
    assert displaced_bookings(after.bookings).count() == 0


def test_closed_accounts_lose_their_personal_data(spark):
    db, root = small_service(spark), workspace(spark, "test")
    comments = db.reviews.withColumn("comment", db.reviews.review_id.cast("string"))
    signups = requests(spark, "user_requests", (1, "x", "ines@example.com", None, NOW), (2, "y", "INES@example.com", None, NOW), (3, "z", None, None, NOW))
    reviews = requests(spark, "review_requests", (1, 1, 4, "nice", NOW), (1, 1, 4, "nice", NOW), (2, 4, 4, "calm", NOW), (3, None, 1, "lost", NOW))
    removals = requests(spark, "removals", (1, 2, None, 1, NOW), (2, 2, 1, 1, NOW), (3, None, None, 1, NOW), (4, 99, None, 1, NOW), (5, 4, None, 1, NOW))
    given = db.with_tables(reviews=comments)
    after, report = erase_closed_accounts(spark, given, signups, reviews, removals, root)
    # User 2 made bookings 1 and 2, each with a stored review; two copies of a request name booking 1.
    assert rows(report) == [(2, 4, 1), (4, 0, 0)]
    assert rows(after.users, "user_id", "name", "email", "phone") == [
        (1, "Noor", "noor@example.com", None), (2, "deleted user", "deleted-2", None),
        (3, "Teo", "teo@example.com", "+39 11"), (4, "deleted user", "deleted-4", None)]
    assert rows(after.reviews, "review_id", "rating", "comment") == [(1, 2, None), (2, 5, None), (3, 3, "3")]
    written = f"{root}/{last_commit(spark, root)['version']}/_outputs"
    assert rows(spark.read.parquet(f"{written}/user_requests"), "ord") == [(2,), (3,)]
    assert rows(spark.read.parquet(f"{written}/review_requests"), "ord", "comment") == [(1, None), (1, None), (2, "calm"), (3, "lost")]

    taken = given.with_tables(users=given.users.replace("noor@example.com", "deleted-2", "email"))
    with pytest.raises(RejectedBatch):
        erase_closed_accounts(spark, taken, signups, reviews, removals, workspace(spark, "test"))


def test_price_periods_follow_request_times(spark):
    at = lambda day, hour=0: dt.datetime(2026, 5, day, hour)
    updates = requests(
        spark, "listing_updates",
        (1, 1, "50", at(3)), (2, 1, "42.50", at(1)), (3, 1, "60", at(3)), (4, 1, "60.00", at(3, 5)), (5, 1, "n/a", at(4)),
        (6, 1, "-7", at(9)), (7, 1, "55", at(3, 9)), (8, 99, "1", at(1)), (9, None, "1", at(1)), (10, 2, "57.5", at(2)),
    )
    found = [(r.property_id, r.version, str(r.price_per_night), r.valid_from, r.valid_to)
             for r in listing_price_history(small_service(spark), updates).orderBy("property_id", "version").collect()]
    assert found == [
        (1, 1, "42.50", None, at(3)), (1, 2, "60.00", at(3), at(3, 9)), (1, 3, "55.00", at(3, 9), at(9)), (1, 4, "-7.00", at(9), None),
        (2, 1, "57.50", None, None), (3, 1, "99.99", None, None), (4, 1, "12.00", None, None)]


def test_income_is_spread_over_the_nights(spark):
    def stay(booking, listing, start, end, total):
        return booking, listing, 1, dt.date(*start), dt.date(*end), total and Decimal(total), None

    bookings = spark.createDataFrame([
        stay(1, 1, (2026, 1, 31), (2026, 2, 3), "100.00"), stay(2, 2, (2026, 2, 28), (2026, 3, 1), "10.00"),
        stay(3, 3, (2026, 5, 9), (2026, 5, 2), "7.77"), stay(4, 3, (2026, 5, 9), (2026, 5, 10), None),
        stay(5, 4, (2026, 6, 30), (2026, 7, 2), "-0.01"), stay(6, 4, (2026, 6, 30), (2026, 7, 2), "0.00"),
    ], SPECS["bookings"].struct)
    found = host_income_statements(small_service(spark).with_tables(bookings=bookings))
    assert [(h, m.isoformat()[:7], n, str(i)) for h, m, n, i in rows(found)] == [
        (1, "2026-05", 1, "7.77"), (1, "2026-06", 2, "-0.01"), (1, "2026-07", 2, "0.00"),
        (3, "2026-01", 1, "33.33"), (3, "2026-02", 2, "76.67")]


def test_double_bookings_of_many_listings_are_settled_together():
    day = dt.date(2025, 5, 1)
    rows = [(listing, listing * 10 + i, day + dt.timedelta(i), day + dt.timedelta(i + 2)) for listing in (1, 2, 3, 7) for i in range(5)]
    stays = pa.Table.from_pylist([dict(zip(("property_id", "booking_id", "check_in", "check_out"), row)) for row in rows])
    for size in (1, 3, 5, 20):
        found = pa.Table.from_batches(_settled(iter(stays.to_batches(max_chunksize=size))))
        assert found["property_id"].to_pylist() == [row[0] for row in rows]
        # The first, third and fifth stay of each listing are kept.
        assert found["kept_booking_id"].to_pylist() == [listing * 10 + i for listing in (1, 2, 3, 7) for i in (0, 0, 2, 2, 4)]
