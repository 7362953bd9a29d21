"""Refused rows stay as they arrived, and the ids of deleted rows are never given again."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rentwise.functions.columns import mean_to_cents
from rentwise.operators import admission
from rentwise.plans import jobs
from rentwise.sources import store
from rentwise.sources.tables import from_rows

from small_service import NOW, small_service


@pytest.fixture(scope="module")
def db(spark):
    return small_service(spark)


def test_long_name_is_quarantined_whole(spark, db):
    # Made up for the test.
    requests = spark.createDataFrame([(1, "n" * 270, "long@example.com"), (2, "Ok", "ok@example.com")], "ord bigint, name string, email string")
    result = admission.register_users(db, requests, now=NOW)
    assert [(r["name"], r["error_code"]) for r in result.rejected.collect()] == [("n" * 270, "value_too_long")]


def test_price_text_is_quarantined_whole(spark, db):
    rows = spark.createDataFrame([(1, 1, "Barn", "12,50")], "ord bigint, host_id bigint, title string, price_per_night string")
    from rentwise.operators.mutations import insert

    assert [r["price_per_night"] for r in insert(db, "listings", rows, now=NOW).rejected.collect()] == ["12,50"]
    updates = spark.createDataFrame([(1, 1, "12,50")], "ord bigint, property_id bigint, price_per_night string")
    assert [r["given_price"] for r in jobs.reprice(db, updates).rejected.collect()] == ["12,50"]


def test_full_load_reports_and_keeps_each_violation(spark, db, tmp_path):
    # One row for each constraint that a listing or review can break; made up for the test.
    listings = db.listings.unionByName(from_rows(spark, "listings", [
        {"property_id": 11, "host_id": 99, "title": "No such host", "price_per_night": Decimal("1.00")},
        {"property_id": 12, "host_id": 1, "title": None, "price_per_night": Decimal("1.00")},
        {"property_id": 13, "host_id": 1, "title": "t" * 201, "price_per_night": Decimal("1.00")},
    ]), allowMissingColumns=True)
    reviews = db.reviews.unionByName(from_rows(spark, "reviews", [
        {"review_id": 21, "booking_id": 4, "rating": 6}, {"review_id": 22, "booking_id": 99, "rating": 1},
    ]), allowMissingColumns=True)
    root = str(tmp_path / "load")
    loaded, summary = jobs.load_snapshot(spark, db.with_tables(listings=listings, reviews=reviews), root)
    assert {r["table_name"]: (r["row_count"], r["rejected_count"]) for r in summary.collect()} == {
        "users": (4, 0), "listings": (4, 3), "bookings": (4, 0), "reviews": (3, 2)}
    assert loaded.last_ids == {"users": 4, "listings": 4, "bookings": 4, "reviews": 3}
    version = store.last_commit(spark, root)["version"]
    read = lambda name: spark.read.parquet(f"{root}/{version}/_outputs/{name}_refused")
    assert {r["property_id"]: (r["error_code"], len(r["title"] or "")) for r in read("listings").collect()} == {
        11: ("foreign_key_violation", 12), 12: ("not_null_violation", 0), 13: ("value_too_long", 201)}
    assert {r["review_id"]: r["error_code"] for r in read("reviews").collect()} == {21: "check_violation", 22: "foreign_key_violation"}


def test_id_of_a_review_deleted_by_a_change_is_not_given_again(spark, db, tmp_path):
    root = str(tmp_path / "changes")
    store.save(db, root)
    change = spark.createDataFrame([(1, 3, "delete", None)], "ord bigint, review_id bigint, action string, rating int")
    result = jobs.apply_review_changes(store.restore(spark, root), change)
    store.save(result.db, root)
    review = spark.createDataFrame([(1, 4, 4)], "ord bigint, booking_id bigint, rating int")
    assert [r["review_id"] for r in admission.submit_reviews(store.restore(spark, root), review).outcomes.collect()] == [4]


def test_mean_of_many_ratings_is_rounded_once(spark):
    # 3,000,001 ratings with a mean just under 4.005.
    ratings = spark.range(3_000_001).select(F.when(F.col("id") < 15_000, 5).otherwise(4).alias("rating"))
    assert ratings.agg(mean_to_cents("rating")).first()[0] == Decimal("4.00")
