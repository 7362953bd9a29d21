"""Jobs over request batches on small made-up services, against hand-worked results and plain replays."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from rentwise.functions.errors import RejectedBatch
from rentwise.operators.concurrent import admit_concurrently
from rentwise.plans.batches import IdOf, apply_request_batches, insert_linked_rows, merge_duplicate_accounts, quote_booking_requests
from rentwise.plans.reports import listings_booked_together
from rentwise.schema import REQUEST_SCHEMAS, SPECS, TABLE_ORDER
from rentwise.sources.store import last_commit, workspace
from rentwise.sources.tables import empty_db
from small_service import NOW, small_service


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def requests(spark, name, *values):
    return spark.createDataFrame(list(values), REQUEST_SCHEMAS[name])


def random_service(spark, pick):
    """Forty users, thirty listings and sixty bookings, each reviewed."""
    day = dt.date(2026, 1, 5)
    data = {
        "users": [(i, f"u{i}", f"u{i}@example.com", None, None) for i in range(1, 41)],
        "listings": [(i, pick.randint(1, 40), f"t{i}", None, None, None, Decimal("10.00"), None, 0) for i in range(1, 31)],
        "bookings": [(i, pick.randint(1, 30), pick.randint(1, 40), day, day, None, None) for i in range(1, 61)],
        "reviews": [(i, i, 4, None, None) for i in range(1, 61)],
    }
    db = empty_db(spark).with_tables(**{t: spark.createDataFrame(r, SPECS[t].struct) for t, r in data.items()})
    return db.with_last_ids(**{t: None for t in TABLE_ORDER}), data


def replay(data, asked, removals, next_id):
    """The same run one event at a time, in the order of their moments."""
    users = {u[0] for u in data["users"]}
    listings = {p[0]: p[1] for p in data["listings"]}
    counters = dict.fromkeys(listings, 0)
    bookings = {b[0]: (b[1], b[2]) for b in data["bookings"]}
    reviews = {r[0]: r[1] for r in data["reviews"]}
    events, outcome = [], {}
    for n, row in enumerate(sorted(asked), 1):
        events += [(n, "check", row), (n + 19.5, "insert", row)]
        events += [(n + 0.2, "remove", m) for m in removals if m[3] == row[0]]
    for _, kind, row in sorted(events, key=lambda e: e[0]):
        if kind == "remove":
            users.discard(row[1])
            listings = {p: h for p, h in listings.items() if p != row[2] and h in users}
            reviews = {r: b for r, b in reviews.items() if bookings[b][0] in listings and bookings[b][1] in users}
            bookings = {b: (p, g) for b, (p, g) in bookings.items() if p in listings and g in users}
        elif kind == "check":
            ord_, guest, listing, start, end, _ = row
            outcome[ord_] = (None, "invalid_dates" if start and end and start >= end else "user_not_found" if guest not in users
                             else "property_not_found" if listing not in listings else None)
        elif outcome[row[0]][1] is None:
            new, next_id = next_id, next_id + 1
            error = ("not_null_violation" if not (row[3] and row[4]) else "unique_violation" if new in bookings
                     else "foreign_key_violation" if row[1] not in users or row[2] not in listings else None)
            outcome[row[0]] = (None, error) if error else (new, None)
            if not error:
                bookings[new] = (row[2], row[1])
                counters[row[2]] += 1
    return outcome, users, {p: counters[p] for p in listings}, bookings, reviews


@pytest.mark.parametrize("seed", [3, 4])
def test_concurrent_admission_matches_a_replay(spark, seed):
    pick = random.Random(seed)
    db, data = random_service(spark, pick)
    start, at = dt.date(2026, 5, 1), NOW
    asked = []
    for i in range(1, 91):
        nights = pick.choice([2, 2, 2, 2, 3, 0, None])
        end = start + dt.timedelta(nights) if nights is not None else None
        asked.append((i * 10, pick.choice([None, *range(1, 44)]), pick.choice([1, 1, 1, *range(1, 33)]), start, end, at))
    removals = [(i, pick.choice([None, pick.randint(1, 40)]), pick.choice([None, pick.randint(1, 30)]), pick.randint(1, 95) * 10, at) for i in range(1, 26)]
    result = admit_concurrently(db, requests(spark, "booking_requests", *asked, *asked[:5]), requests(spark, "removals", *removals), 50)
    outcome, users, counters, bookings, reviews = replay(data, asked, removals, 50)
    assert {r.ord: (r.booking_id, r.error_code) for r in result.outcomes.collect()} == outcome
    codes = {code for _, code in outcome.values()}
    assert codes >= {None, "unique_violation", "foreign_key_violation", "not_null_violation", "user_not_found"}
    assert rows(result.db.users, "user_id") == sorted(((u,) for u in users), key=str)
    assert rows(result.db.listings, "property_id", "booking_count") == sorted(counters.items(), key=str)
    assert rows(result.db.bookings, "booking_id", "property_id", "guest_id") == sorted(((b, *x) for b, x in bookings.items()), key=str)
    assert rows(result.db.reviews, "review_id", "booking_id") == sorted(reviews.items(), key=str)
    messages = {r.error_code: r.message for r in result.rejected.collect()}
    assert messages["foreign_key_violation"] == "Foreign key error" and messages["unique_violation"] == "Duplicate record"


def test_shared_guests_are_counted_once_and_split_guests_lose_none(spark, monkeypatch):
    stays = [(1, 10), (1, 10), (1, 20), (2, 10), (2, 20), (2, 30), (3, 30), (4, 40)]
    stays += [(9, listing) for listing in range(100, 130)]
    day = dt.date(2026, 1, 1)
    bookings = spark.createDataFrame([(i, p, g, day, day, None, None) for i, (g, p) in enumerate(stays)], SPECS["bookings"].struct)
    monkeypatch.setattr("rentwise.plans.reports.GUEST_SLICE", 4)
    found = rows(listings_booked_together(empty_db(spark).with_tables(bookings=bookings)), "property_id", "rank", "other_property_id", "shared_guests")
    small = [(10, 1, 20, 2), (10, 2, 30, 1), (20, 1, 10, 2), (20, 2, 30, 1), (30, 1, 10, 1), (30, 2, 20, 1)]
    crowd = [(p, k + 1, [q for q in range(100, 130) if q != p][k], 1) for p in range(100, 130) for k in range(10)]
    assert found == sorted(small + crowd, key=str)


def test_pairs_of_listings_are_counted_in_blocks_and_never_shuffled(spark, monkeypatch):
    stays = [(guest, listing) for guest in range(1, 40) for listing in range(1, 30) if (guest * listing) % 7 < 3]
    day = dt.date(2026, 1, 1)
    bookings = spark.createDataFrame([(i, p, g, day, day, None, None) for i, (g, p) in enumerate(stays)], SPECS["bookings"].struct)
    monkeypatch.setattr("rentwise.operators.together.VALUES_AT_ONCE", 5)
    found = listings_booked_together(empty_db(spark).with_tables(bookings=bookings), top=3)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Window" not in plan
    guests = {p: {g for g, q in stays if q == p} for _, p in stays}
    expected = []
    for p in guests:
        others = sorted((-len(guests[p] & guests[q]), q) for q in guests if q != p and guests[p] & guests[q])
        expected += [(p, k, q, -n) for k, (n, q) in enumerate(others[:3], 1)]
    assert rows(found, "property_id", "rank", "other_property_id", "shared_guests") == sorted(expected, key=str)


def test_quotes_take_the_price_in_force_at_the_request(spark):
    day, night = dt.datetime(2026, 3, 1, 10), dt.date(2026, 6, 1)
    updates = requests(
        spark, "listing_updates",
        (1, 1, "50", day), (2, 1, "60", day), (3, 1, "n/a", day + dt.timedelta(minutes=5)),
        (4, 1, "-5", day + dt.timedelta(days=9)), (5, 2, "70", day + dt.timedelta(days=1)), (6, None, "1", day),
    )
    at = {1: -1, 2: 0, 3: 10, 4: 60 * 24 * 3, 5: 60 * 24 * 10}
    asked = [(i, 2, 1, night, night + dt.timedelta(i), day + dt.timedelta(minutes=m)) for i, m in at.items()]
    asked += [(6, 2, 2, night, night + dt.timedelta(2), day), (7, 2, 99, night, night + dt.timedelta(1), day), asked[0]]
    found = quote_booking_requests(small_service(spark), requests(spark, "booking_requests", *asked), updates)
    assert [tuple(map(str, r)) for r in sorted(found.collect())] == [
        ("1", "42.50", "42.50"), ("2", "60.00", "120.00"), ("3", "60.00", "180.00"), ("4", "60.00", "240.00"),
        ("5", "-5.00", "-25.00"), ("6", "57.50", "115.00"),
    ]


def test_batches_see_each_other_and_a_repeated_delivery_changes_nothing(spark):
    day, night = NOW, dt.date(2026, 9, 1)
    stay = (night, night + dt.timedelta(2), day)
    batches = {
        "user_requests": requests(spark, "user_requests", (1, "Ada", "ada@example.com", None, day), (2, None, "x@example.com", None, day)),
        "listing_updates": requests(spark, "listing_updates", (1, 2, "61.5", day), (2, 99, "bad", day)),
        "booking_requests": requests(spark, "booking_requests", (1, 5, 2, *stay), (1, 5, 2, *stay), (2, 6, 2, *stay)),
        "review_requests": requests(spark, "review_requests", (1, 5, 4, "ok", day), (2, 1, 4, "again", day)),
        "review_changes": requests(spark, "review_changes", (1, 4, "update", 2, day), (2, 4, "update", 9, day), (3, 1, "delete", None, day)),
    }
    root = workspace(spark, "batches-test")
    db, found = apply_request_batches(spark, small_service(spark), batches, root)
    wanted = [
        ("booking_requests", 1, 5, None), ("booking_requests", 2, None, "user_not_found"),
        ("listing_updates", 1, None, None), ("listing_updates", 2, None, "invalid_value"),
        ("review_changes", 1, None, None), ("review_changes", 2, None, "rating_out_of_range"), ("review_changes", 3, None, None),
        ("review_requests", 1, 4, None), ("review_requests", 2, None, "unique_violation"),
        ("user_requests", 1, 5, None), ("user_requests", 2, None, "not_null_violation"),
    ]
    columns = ["batch", "ord", "new_id", "error_code"]
    assert rows(found, *columns) == wanted
    assert rows(db.reviews, "review_id", "booking_id", "rating") == [(2, 2, 5), (3, 3, 3), (4, 5, 2)]
    assert db.listings.where("property_id = 2").first().asDict()["price_per_night"] == Decimal("61.50")
    version = last_commit(spark, root)["version"]
    again, repeated = apply_request_batches(spark, db, batches, root)
    assert rows(repeated, *columns) == wanted and last_commit(spark, root)["version"] == version
    batches["user_requests"] = batches["user_requests"].union(requests(spark, "user_requests", (3, "Bo", "bo@example.com", None, day)))
    more, found = apply_request_batches(spark, again, batches, root)
    assert rows(found, *columns) == sorted([*wanted, ("user_requests", 3, 6, None)], key=str)
    assert more.users.count() == 6 and more.bookings.count() == 5 and more.reviews.count() == 3


def test_merged_accounts_pass_on_listings_and_bookings(spark):
    db = small_service(spark)
    emails = {1: " TEO@example.com", 2: "ınes@example.com", 3: "teo@example.com ", 4: "Ines@example.com"}
    users = [(u.user_id, u.name, emails[u.user_id], u.phone, u.created_at) for u in db.users.collect()]
    db = db.with_tables(users=spark.createDataFrame(users, SPECS["users"].struct))
    merged = merge_duplicate_accounts(db)
    assert rows(merged.outcomes, "user_id", "kept_user_id", "listings_moved", "bookings_moved") == [(3, 1, 2, 1)]
    assert rows(merged.db.users, "user_id") == [(1,), (2,), (4,)]
    assert rows(merged.db.listings, "property_id", "host_id") == [(1, 1), (2, 1), (3, 1), (4, 1)]
    assert rows(merged.db.bookings, "booking_id", "guest_id") == [(1, 2), (2, 2), (3, 1), (4, 1)]
    assert merge_duplicate_accounts(merged.db).outcomes.count() == 0


def test_linked_rows_take_generated_ids_and_one_bad_row_refuses_all(spark):
    root = workspace(spark, "linked-test")
    given = [
        ("host", "users", {"name": "Ivo", "email": "ivo@example.com"}),
        ("barn", "listings", {"host_id": IdOf("host"), "title": "Barn", "price_per_night": "80.505"}),
        ("stay", "bookings", {"property_id": IdOf("barn"), "guest_id": 1, "check_in": "2026-02-01", "check_out": "2026-02-03"}),
    ]
    db, ids = insert_linked_rows(spark, small_service(spark), given, root, now=NOW)
    assert ids == {"host": 5, "barn": 5, "stay": 5}
    barn = db.listings.where("property_id = 5").first()
    assert (barn.host_id, barn.price_per_night, barn.booking_count) == (5, Decimal("80.51"), 1)
    assert db.users.where("user_id = 5").first().created_at == NOW
    version = last_commit(spark, root)["version"]
    with pytest.raises(RejectedBatch):
        insert_linked_rows(spark, db, [("fine", "users", {"name": "Al", "email": "al@example.com"}), ("bad", "reviews", {"rating": 9})], root)
    assert last_commit(spark, root)["version"] == version
