"""The audit and the key check on stored rows, made up for the tests, that break each declared rule once."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rentwise.operators.constraints import audit, dealt_by, primary_key_violations
from rentwise.operators.mutations import BOOKING_COUNTER, update, validate
from rentwise.plans.jobs import load_snapshot
from rentwise.schema import SPECS
from rentwise.sources.store import workspace
from rentwise.sources.tables import empty_db
from small_service import small_service

DAY = dt.date(2026, 2, 2)
MISSING = {"users": (None, None, None, None, None), "listings": (None,) * 9, "bookings": (None,) * 7, "reviews": (None,) * 5}
ROWS = {
    "users": [
        (1, "Ann", "ann@example.com", None, None), (2, "Bea", "ann@example.com", None, None), (3, "Cy", "Ann@example.com", None, None),
        (4, "Di", "di@example.com", None, None), (4, "Ed", "ed@example.com", None, None), (5, "n" * 101, "e" * 151, "1" * 21, None),
    ],
    "listings": [
        (1, 1, "Barn", None, None, None, Decimal(1), None, 0), (2, 99, "t" * 201, "any length" * 99, "c" * 101, "a" * 201, Decimal(1), None, 0),
        (3, 1, "Hut" + " " * 300, None, None, None, Decimal(1), None, 0),
    ],
    "bookings": [(1, 1, 1, DAY, DAY, None, None), (2, 98, 97, DAY, DAY, None, "s" * 51)],
    "reviews": [(1, 1, 5, None, None), (2, 1, 0, None, None), (3, 96, 6, None, None), (4, None, None, None, None), (5, None, 1, None, None)],
}
BROKEN = {
    ("users", 1, "email", "unique_violation"), ("users", 2, "email", "unique_violation"), ("users", 4, "user_id", "unique_violation"),
    *(("users", 5, c, "value_too_long") for c in ("name", "email", "phone")),
    ("listings", 2, "host_id", "foreign_key_violation"), *(("listings", 2, c, "value_too_long") for c in ("title", "city", "address")),
    ("bookings", 2, "property_id", "foreign_key_violation"), ("bookings", 2, "guest_id", "foreign_key_violation"), ("bookings", 2, "status", "value_too_long"),
    ("reviews", 1, "booking_id", "unique_violation"), ("reviews", 2, "booking_id", "unique_violation"), ("reviews", 2, "rating", "check_violation"),
    ("reviews", 3, "booking_id", "foreign_key_violation"), ("reviews", 3, "rating", "check_violation"),
}
REQUIRED = {
    "users": ["user_id", "name", "email"], "listings": ["property_id", "host_id", "title", "price_per_night"],
    "bookings": ["booking_id", "property_id", "guest_id", "check_in", "check_out"], "reviews": ["review_id"],
}


def test_every_declared_rule_is_audited(spark):
    tables = {t: spark.createDataFrame([*rows, MISSING[t]], SPECS[t].struct) for t, rows in ROWS.items()}
    found = [tuple(r) for r in audit(empty_db(spark).with_tables(**tables)).collect()]
    missing = {(t, None, c, "not_null_violation") for t, columns in REQUIRED.items() for c in columns}
    assert set(found) == BROKEN | missing
    assert len(found) == len(set(found)) + 1  # both holders of the repeated user id are listed
    keys = [tuple(r) for r in primary_key_violations(tables["users"], "user_id").select("user_id", "error_code").collect()]
    assert sorted(keys, key=str) == [(4, "unique_violation"), (4, "unique_violation"), (None, "not_null_violation")]


def test_a_refused_update_keeps_the_value_it_refused(spark):
    result = update(small_service(spark), "reviews", {"rating": F.col("rating") * 2}, F.lit(True))
    assert [(r.review_id, r.rating, r.refused_rating, r.error_code) for r in sorted(result.rejected.collect())] == [
        (2, 5, 10, "rating_out_of_range"), (3, 3, 6, "rating_out_of_range"),
    ]


def test_tasks_of_an_audit_hold_few_keys_of_a_large_table(spark, monkeypatch):
    monkeypatch.setattr("rentwise.operators.constraints.TASK_ROWS", 2)
    assert dealt_by(spark.range(100), "id", 100).rdd.getNumPartitions() == 50
    tables = {t: spark.createDataFrame(rows, SPECS[t].struct) for t, rows in ROWS.items()}
    assert {tuple(r) for r in audit(empty_db(spark).with_tables(**tables)).collect()} == BROKEN


def test_tasks_of_a_load_hold_few_keys_of_a_large_table(spark, monkeypatch):
    monkeypatch.setattr("rentwise.operators.constraints.TASK_ROWS", 2)
    tables = {t: spark.createDataFrame(rows, SPECS[t].struct) for t, rows in ROWS.items()}
    loaded, summary = load_snapshot(spark, empty_db(spark).with_tables(**tables), workspace(spark, "test"))
    assert {r.table_name: (r.row_count, r.rejected_count) for r in summary.collect()} == {
        "users": (1, 5), "listings": (0, 3), "bookings": (0, 2), "reviews": (2, 3),
    }


def test_a_reload_counts_bookings_of_a_large_table(spark, monkeypatch):
    monkeypatch.setattr("rentwise.operators.constraints.TASK_ROWS", 2)
    rows = {
        "users": [(i, "Guest", f"guest{i}@example.com", None, None) for i in range(1, 6)],
        "listings": [(i, 1, "Barn", None, None, None, Decimal(1), None, 7) for i in (1, 2, 3)],
        "bookings": [(i, 1 + i % 3 // 2, 2, DAY, DAY, None, None) for i in range(9)],
        "reviews": [(i, i, 5, None, None) for i in range(5)],
    }
    tables = {t: spark.createDataFrame(values, SPECS[t].struct) for t, values in rows.items()}
    source = empty_db(spark).with_tables(**tables)
    loaded, _ = load_snapshot(spark, source, workspace(spark, "test"), rules=(BOOKING_COUNTER,), reset_booking_counts=True)
    assert {r.property_id: r.booking_count for r in loaded.listings.collect()} == {1: 6, 2: 3, 3: 0}
    assert loaded.reviews.count() == 5


def test_rows_of_a_large_load_are_neither_shuffled_nor_sorted(spark, monkeypatch):
    monkeypatch.setattr("rentwise.operators.constraints.TASK_ROWS", 2)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tables = {t: spark.createDataFrame(rows, SPECS[t].struct) for t, rows in ROWS.items()}
        for table, rows in tables.items():
            stored = empty_db(spark).with_tables(**tables | {table: rows.limit(0)})
            plan = validate(stored, table, rows)._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_a_large_load_with_many_broken_keys_refuses_the_same_rows(spark, monkeypatch):
    monkeypatch.setattr("rentwise.operators.constraints.TASK_ROWS", 2)
    monkeypatch.setattr("rentwise.operators.constraints.BROADCAST_ROWS", 0)
    tables = {t: spark.createDataFrame(rows, SPECS[t].struct) for t, rows in ROWS.items()}
    _, summary = load_snapshot(spark, empty_db(spark).with_tables(**tables), workspace(spark, "test"))
    assert {r.table_name: (r.row_count, r.rejected_count) for r in summary.collect()} == {
        "users": (1, 5), "listings": (0, 3), "bookings": (0, 2), "reviews": (2, 3),
    }
