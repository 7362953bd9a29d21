"""Reports over the small service, with results worked out by hand."""

from decimal import Decimal

import pytest

from rentwise.plans import reports

from small_service import NOW, small_service


@pytest.fixture(scope="module")
def db(spark):
    return small_service(spark)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_ids_follow_input_order(db):
    assert rows(db.users, "user_id", "name") == [(1, "Noor"), (2, "Ines"), (3, "Teo"), (4, "Wim")]
    assert {r["created_at"] for r in db.users.collect()} == {NOW}


def test_city_reports(db):
    assert rows(reports.properties_per_city(db), "city", "property_count") == [("Lisbon", 2), ("Turin", 1), (None, 1)]
    assert rows(reports.avg_price_per_city(db), "city", "avg_price") == [
        ("Lisbon", Decimal("50.000000")), ("Turin", Decimal("99.990000")), (None, Decimal("12.000000"))]
    assert rows(reports.multi_property_cities(db), "city", "count") == [("Lisbon", 2)]


def test_income_and_ratings(db):
    assert reports.total_revenue(db).first()[0] == Decimal("384.98")
    assert rows(reports.property_revenue(db), "title", "total_income") == [("Attic", Decimal("327.48")), ("Mill", Decimal("57.50"))]
    assert rows(reports.property_ratings(db), "title", "avg_rating") == [("Attic", Decimal("3.333333"))]
    assert rows(reports.get_avg_rating(db), "property_id", "avg_rating") == [
        (1, Decimal("2.50")), (2, None), (3, Decimal("5.00")), (4, None)]


def test_people_and_bookings(db):
    assert rows(reports.guest_bookings(db), "name", "booking_id") == [("Ines", 1), ("Ines", 2), ("Noor", 3), ("Teo", 4)]
    assert rows(reports.property_owners(db), "title", "host") == [("Attic", "Noor"), ("Attic", "Teo"), ("Hut", "Noor"), ("Mill", "Teo")]
    assert rows(reports.booking_reviews(db), "booking_id", "rating") == [(1, 2), (2, 5), (3, 3), (4, None)]
    assert rows(reports.is_user_active(db), "user_id", "is_active") == [(1, True), (2, True), (3, True), (4, False)]
    assert rows(reports.inactive_users(db), "user_id") == [(4,)]
    assert rows(reports.unbooked_listings(db), "property_id") == [(4,)]
    assert reports.latest_booking(db).first()["booking_id"] == 4
