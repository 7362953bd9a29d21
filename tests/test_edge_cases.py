"""Edge cases of the service's rules, each starting from the seed with both rules on.

Request rows below are made up for the test.
"""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rentwise.functions.columns import mean_to_cents, parse_money_text
from rentwise.functions.errors import RejectedBatch
from rentwise.operators import admission
from rentwise.operators.mutations import (
    BOOKING_COUNTER,
    DEFAULT_RULES,
    add_column,
    delete,
    insert,
    truncate,
    update,
)
from rentwise.plans import jobs, reports
from rentwise.sources import store
from rentwise.sources.tables import from_rows

from small_service import NOW, small_service

BOOKING_REQUEST = "ord bigint, guest_id bigint, property_id bigint, check_in date, check_out date"
REVIEW_REQUEST = "ord bigint, booking_id bigint, rating int"
D = dt.date


@pytest.fixture(scope="module")
def s0(spark):
    return small_service(spark)


def codes(result):
    return sorted((r["ord"], r["error_code"]) for r in result.outcomes.collect())


def test_namesakes_merge_in_views_but_not_by_id(s0):
    db = update(s0, "listings", {"title": F.lit("Attic")}, F.col("property_id") == 2).db
    assert [tuple(r) for r in reports.property_revenue(db).collect()] == [("Attic", Decimal("384.98"))]
    assert reports.property_ratings(db).first()["avg_rating"] == Decimal("3.333333")
    by_id = {r["property_id"]: r["avg_rating"] for r in reports.get_avg_rating(db).collect()}
    assert by_id[1] == Decimal("2.50") and by_id[3] == Decimal("5.00")


def test_null_city_is_one_group(spark, s0):
    rows = [{"host_id": 1, "title": "N1", "price_per_night": Decimal("1.00")},
            {"host_id": 2, "title": "N2", "price_per_night": Decimal("2.00")}]
    db = insert(s0, "listings", from_rows(spark, "listings", rows, with_ord=True), now=NOW).db
    groups = {r["city"]: r["property_count"] for r in reports.properties_per_city(db).collect()}
    assert groups[None] == 3
    assert None in {r["city"] for r in reports.multi_property_cities(db).collect()}


def test_no_bookings(s0):
    empty = s0.with_tables(bookings=s0.bookings.limit(0))
    assert [tuple(r) for r in reports.total_revenue(empty).collect()] == [(None,)]
    assert reports.property_revenue(empty).count() == 0


def test_cancelled_status_still_counts(s0):
    db = update(s0, "bookings", {"status": F.lit("cancelled")}, F.col("booking_id") == 1).db
    assert reports.total_revenue(db).first()[0] == Decimal("384.98")


def test_booking_guard_order(spark, s0):
    requests = spark.createDataFrame(
        [
            (1, 99, 1, D(2025, 6, 1), D(2025, 6, 1)),  # equal dates and unknown user
            (2, None, 99, D(2025, 6, 1), D(2025, 6, 3)),  # NULL user and unknown listing
            (3, 1, 99, D(2025, 6, 1), D(2025, 6, 3)),  # unknown listing only
            (4, 1, 1, None, D(2025, 6, 3)),  # NULL date only
            (5, 1, 1, D(2025, 6, 3), D(2025, 6, 1)),  # reversed dates
        ],
        BOOKING_REQUEST,
    )
    result = admission.add_bookings(s0, requests, now=NOW)
    assert codes(result) == [
        (1, "invalid_dates"), (2, "user_not_found"), (3, "property_not_found"),
        (4, "not_null_violation"), (5, "invalid_dates"),
    ]


def test_repeated_valid_request_counts_twice_and_copies_once(spark, s0):
    row = (1, 2, D(2025, 6, 1), D(2025, 6, 3))
    requests = spark.createDataFrame([(10,) + row, (11,) + row, (11,) + row], BOOKING_REQUEST)
    result = admission.add_bookings(s0, requests, now=NOW)
    assert sorted((r["ord"], r["booking_id"]) for r in result.outcomes.collect()) == [(10, 5), (11, 6)]
    counts = {r["property_id"]: r["booking_count"] for r in result.db.listings.collect()}
    assert counts == {1: 0, 2: 2, 3: 0, 4: 0}


def test_plain_insert_accepts_reversed_dates_and_counts(spark, s0):
    requests = spark.createDataFrame([(1, 1, 3, D(2025, 6, 5), D(2025, 6, 1))], BOOKING_REQUEST)
    result = admission.insert_bookings(s0, requests, now=NOW)
    assert codes(result) == [(1, None)]
    assert result.db.listings.where("property_id = 3").first()["booking_count"] == 1
    # Deleting the booking leaves the counter raised.
    after = delete(result.db, "bookings", F.col("booking_id") == 5).db
    assert after.bookings.count() == 4
    assert after.listings.where("property_id = 3").first()["booking_count"] == 1


def test_rating_rule_and_check(spark, s0):
    requests = spark.createDataFrame([(1, 3, 0), (2, None, 6)], REVIEW_REQUEST)
    assert codes(admission.submit_reviews(s0, requests)) == [(1, "rating_out_of_range"), (2, "rating_out_of_range")]
    assert codes(admission.submit_reviews(s0, requests, rules=())) == [(1, "check_violation"), (2, "check_violation")]
    for rules, code in ((DEFAULT_RULES, "rating_out_of_range"), ((), "check_violation")):
        res = update(s0, "reviews", {"rating": F.lit(6)}, F.col("review_id") == 1, rules=rules)
        assert [tuple(r) for r in res.outcomes.select("review_id", "error_code").collect()] == [(1, code)]
        assert res.db.reviews.where("review_id = 1").first()["rating"] == 2


def test_null_booking_and_rating_pass(spark, s0):
    requests = spark.createDataFrame([(1, None, None), (2, None, None)], REVIEW_REQUEST)
    assert codes(admission.submit_reviews(s0, requests)) == [(1, None), (2, None)]


def test_review_uniqueness_and_foreign_key(spark, s0):
    assert codes(admission.submit_reviews(s0, spark.createDataFrame([(1, 1, 3)], REVIEW_REQUEST))) == [
        (1, "unique_violation")]
    batch = spark.createDataFrame([(1, 4, 9), (2, 4, 4), (3, 4, 5), (4, 99, 4)], REVIEW_REQUEST)
    assert codes(admission.submit_reviews(s0, batch)) == [
        (1, "rating_out_of_range"), (2, None), (3, "unique_violation"), (4, "foreign_key_violation")]


def test_delete_restrict(s0):
    result = delete(s0, "users", F.col("user_id") == 1)
    assert [tuple(r) for r in result.outcomes.collect()] == [(1, "foreign_key_violation")]
    assert result.db.users.count() == 4
    with pytest.raises(RejectedBatch):
        delete(s0, "users", F.col("user_id") == 1, on_error="raise")


def test_deleted_ids_are_not_reused(spark, s0):
    db = delete(s0, "reviews", F.col("review_id") == 3).db
    result = admission.submit_reviews(db, spark.createDataFrame([(1, 4, 4)], REVIEW_REQUEST))
    assert [r["review_id"] for r in result.outcomes.collect()] == [4]


def test_user_text_rules(spark, s0):
    rows = [
        {"name": "Upper", "email": "NOOR@EXAMPLE.COM"},  # differs from a stored email only by case
        {"name": "Long phone", "email": "p@example.com", "phone": "5" * 21},
        {"name": "Trailing", "email": "t@example.com", "phone": "5" * 20 + "   "},
        {"name": None, "email": "n@example.com"},
        {"name": "Dup", "email": "ines@example.com"},
    ]
    result = admission.register_users(s0, from_rows(spark, "users", rows, with_ord=True), now=NOW)
    assert codes(result) == [(1, None), (2, "value_too_long"), (3, None), (4, "not_null_violation"), (5, "unique_violation")]
    stored = result.db.users.where("email = 't@example.com'").first()
    assert stored["phone"] == "5" * 20
    assert sorted(r["user_id"] for r in result.accepted.collect()) == [5, 6]


def test_money_text_and_range(spark, s0):
    df = spark.createDataFrame([("1.005",), ("100000000",), (" 1e3 ",), ("12,50",)], "t string")
    assert [r[0] for r in df.select(parse_money_text("t")).collect()] == [Decimal("1.01"), None, Decimal("1000.00"), None]
    res = update(s0, "listings", {"price_per_night": F.lit(Decimal("100000000"))}, F.col("property_id") == 1)
    assert [tuple(r) for r in res.outcomes.select("property_id", "error_code").collect()] == [(1, "invalid_value")]


@pytest.mark.parametrize("total,n,expected", [(805, 201, "4.00"), (201, 200, "1.01"), (33, 8, "4.13")])
def test_mean_is_rounded_once(spark, total, n, expected):
    # n ratings whose sum is ``total``: ratings of 4 and 5 (or 1 and 2) spread to match.
    base = total // n
    values = [base + 1] * (total - base * n) + [base] * (n - (total - base * n))
    df = spark.createDataFrame([(v,) for v in values], "rating int")
    assert df.agg(mean_to_cents("rating")).first()[0] == Decimal(expected)


def test_reload_with_rules_restarts_ids_and_counts(spark):
    db = small_service(spark, rules=(BOOKING_COUNTER,))
    assert sorted(r["booking_id"] for r in db.bookings.collect()) == [1, 2, 3, 4]
    assert {r["property_id"]: r["booking_count"] for r in db.listings.collect()} == {1: 2, 2: 1, 3: 1, 4: 0}


def test_truncate_needs_cascade(s0):
    with pytest.raises(ValueError):
        truncate(s0, ["users"], cascade=False)
    emptied = truncate(s0, ["listings"])
    assert [emptied.table(t).count() for t in ("users", "listings", "bookings", "reviews")] == [4, 0, 0, 0]
    assert emptied.last_id("listings") == 0 and emptied.last_id("users") == 4


def test_add_column_only_when_absent(s0):
    before = s0.listings.drop("booking_count")
    twice = add_column(add_column(before, "booking_count", "int", 0), "booking_count", "int", 5)
    assert {r["booking_count"] for r in twice.collect()} == {0}


def test_failed_save_keeps_previous_state(spark, s0, tmp_path):
    root = str(tmp_path / "state")
    store.save(s0, root)
    broken = s0.with_tables(users=s0.users.withColumn("name", F.raise_error(F.lit("disk gone"))))
    with pytest.raises(Exception):
        store.save(broken, root)
    back = store.restore(spark, root)
    assert back.users.count() == 4 and back.last_ids["users"] == 4


def test_strict_admission_changes_nothing(spark, s0, tmp_path):
    root = str(tmp_path / "strict")
    current = store.save(s0, root)
    requests = spark.createDataFrame(
        [(1, 1, 1, D(2025, 6, 1), D(2025, 6, 3)), (2, 99, 1, D(2025, 6, 1), D(2025, 6, 3))], BOOKING_REQUEST
    )
    with pytest.raises(RejectedBatch) as err:
        jobs.add_bookings_job(spark, current, requests, root, on_error="raise")
    assert err.value.error_code == "user_not_found"
    after = store.restore(spark, root)
    assert after.bookings.count() == 4
    assert {r["booking_count"] for r in after.listings.collect()} == {0}


def test_load_twice_gives_same_summary(spark, s0, tmp_path):
    root = str(tmp_path / "load")
    first = sorted(tuple(r) for r in jobs.load_snapshot(spark, s0, root)[1].collect())
    second = sorted(tuple(r) for r in jobs.load_snapshot(spark, s0, root)[1].collect())
    assert first == second == [("bookings", 4, 0, 4), ("listings", 4, 0, 4), ("reviews", 3, 0, 3), ("users", 4, 0, 4)]
    assert os.path.isdir(os.path.join(root, "_commits"))


def test_values_are_cast_on_assignment(spark, s0):
    # Listings given as text, as a client might send them; made up for the test.
    rows = spark.createDataFrame(
        [(1, "1", "Cheap", "1.005"), (2, "2", "Dear", "100000000"), (3, "x", "Bad host", "5"), (4, " 3 ", "Ok", " 1e2 ")],
        "ord bigint, host_id string, title string, price_per_night string",
    )
    result = insert(s0, "listings", rows, now=NOW)
    assert codes(result) == [(1, None), (2, "invalid_value"), (3, "invalid_value"), (4, None)]
    prices = {r["title"]: r["price_per_night"] for r in result.accepted.collect()}
    assert prices == {"Cheap": Decimal("1.01"), "Ok": Decimal("100.00")}
    dates = spark.createDataFrame(
        [(1, 1, 2, "2025-06-01", "2025-06-03"), (2, 1, 2, "June 1", "2025-06-03")],
        "ord bigint, guest_id bigint, property_id bigint, check_in string, check_out string",
    )
    assert codes(admission.add_bookings(s0, dates, now=NOW)) == [(1, None), (2, "invalid_value")]


def test_updates_recheck_keys(spark, s0):
    res = update(s0, "listings", {"host_id": F.lit(99)}, F.col("property_id") == 1)
    assert [tuple(r) for r in res.outcomes.select("property_id", "error_code").collect()] == [(1, "foreign_key_violation")]
    assert res.db.listings.where("property_id = 1").first()["host_id"] == 3
    taken = update(s0, "users", {"email": F.lit("ines@example.com")}, F.col("user_id") == 1)
    assert [tuple(r) for r in taken.outcomes.select("user_id", "error_code").collect()] == [(1, "unique_violation")]
    both = update(s0, "users", {"email": F.lit("same@example.com")}, F.col("user_id").isin(1, 2))
    assert sorted(tuple(r) for r in both.outcomes.select("user_id", "error_code").collect()) == [
        (1, "unique_violation"), (2, "unique_violation")]
    swap = update(s0, "users", {"email": F.concat(F.lit("x"), F.col("email"))}, F.lit(True))
    assert {r["error_code"] for r in swap.outcomes.collect()} == {None}
    rekey = update(s0, "users", {"user_id": F.lit(10)}, F.col("user_id") == 1)
    assert [tuple(r) for r in rekey.outcomes.select("user_id", "error_code").collect()] == [(1, "foreign_key_violation")]
    lone = insert(s0, "users", from_rows(spark, "users", [{"name": "U4", "email": "u4@example.com"}], with_ord=True), now=NOW).db
    moved = update(lone, "users", {"user_id": F.lit(10)}, F.col("user_id") == 4)
    assert [tuple(r) for r in moved.outcomes.select("user_id", "error_code").collect()] == [(10, None)]
