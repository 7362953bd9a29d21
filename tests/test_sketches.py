"""Approximate aggregates against exact brute-force answers."""

import math
import os

import pytest
from pyspark.sql import functions as F

from table_folders import data_root
from rentwise.operators import sketches
from rentwise.sources.tables import empty_db, load


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def db(spark, request):
    return load(spark, os.path.join(data_root(), request.param))


def test_distinct_guests_within_bounds(db):
    est = {r["property_id"]: r["est_guests"] for r in sketches.approx_distinct_guests_per_listing(db).collect()}
    exact = {
        r["property_id"]: r["n"]
        for r in db.bookings.groupBy("property_id").agg(F.countDistinct("guest_id").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    errors = [abs(est[k] - exact[k]) / exact[k] for k in exact if exact[k] > 0]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_sketches_of_few_guests_stay_small(spark):
    bookings = spark.range(2000).selectExpr("id as booking_id", "id % 1000 as property_id", "id as guest_id")
    db = empty_db(spark).with_tables(bookings=bookings)
    plan = sketches.approx_distinct_guests_per_listing(db)._jdf.queryExecution().executedPlan().toString()
    # Aggregates with a buffer of fixed size take it whole for every listing.
    assert "ObjectHashAggregate" in plan and " HashAggregate" not in plan
    assert {r.est_guests for r in sketches.approx_distinct_guests_per_listing(db).collect()} == {2.0}


def test_median_rank_within_one_percent(db):
    got = {r["city"]: (r["listings"], r["median_price"]) for r in sketches.approx_median_price_per_city(db).collect()}
    prices = {}
    for r in db.listings.select("city", "price_per_night").collect():
        prices.setdefault(r["city"], []).append(float(r["price_per_night"]))
    assert got.keys() == prices.keys()
    for city, values in prices.items():
        values.sort()
        n, median = got[city]
        assert n == len(values)
        target = math.ceil(n / 2)
        slack = max(1, math.ceil(0.01 * n))
        ranks = [i + 1 for i, v in enumerate(values) if v == median]
        assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_heavy_hitters(db):
    n = db.bookings.count()
    exact = {r["property_id"]: r["count"] for r in db.bookings.groupBy("property_id").count().collect()}
    got = {r["property_id"]: r["est_bookings"] for r in sketches.heavy_hitter_listings(db).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= got.keys()
    assert all(exact[k] >= 0.005 * n and abs(got[k] - exact[k]) <= 0.001 * n for k in got)
