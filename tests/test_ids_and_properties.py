"""Properties of the write path: id numbering, outcome accounting and partition independence."""

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from table_folders import data_root
from rentwise.operators import admission
from rentwise.operators.constraints import audit
from rentwise.operators.ids import assign_ids
from rentwise.sources.tables import load, read_requests

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(
    ords=st.sets(st.integers(min_value=-10**12, max_value=10**12), min_size=0, max_size=60),
    parts=st.integers(min_value=1, max_value=7),
    last=st.integers(min_value=0, max_value=10**6),
)
def test_assign_ids_equals_global_numbering(spark, ords, parts, last):
    df = spark.createDataFrame([(o,) for o in ords], "ord bigint").repartition(3)
    got = {r["ord"]: r["id"] for r in assign_ids(df, "ord", "id", last, partitions=parts).collect()}
    assert got == {o: last + i + 1 for i, o in enumerate(sorted(ords))}


def test_outcomes_account_for_every_request(spark):
    tables = os.path.join(data_root(), "sf0.01")
    db = load(spark, tables)
    requests = read_requests(spark, tables, "booking_requests")
    result = admission.add_bookings(db, requests)
    distinct = requests.select("ord").distinct().count()
    assert result.outcomes.count() == distinct
    assert result.accepted.count() + result.rejected.count() == distinct
    assert result.outcomes.select("ord").distinct().count() == distinct


def test_result_does_not_depend_on_partitioning(spark):
    tables = os.path.join(data_root(), "odd")
    db = load(spark, tables)
    requests = read_requests(spark, tables, "review_requests")
    now = dt.datetime(2026, 1, 1)
    one = admission.submit_reviews(db, requests.coalesce(1), now=now).outcomes
    many = admission.submit_reviews(db, requests.repartition(11, "rating"), now=now).outcomes
    assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, many.collect()), key=str)


def test_accepted_writes_pass_a_full_audit(spark):
    tables = os.path.join(data_root(), "sf0.01")
    db = load(spark, tables)
    db = admission.register_users(db, read_requests(spark, tables, "user_requests")).db
    db = admission.add_bookings(db, read_requests(spark, tables, "booking_requests")).db
    db = admission.submit_reviews(db, read_requests(spark, tables, "review_requests")).db
    assert audit(db).count() == 0


def test_quarantine_equals_rows_one_by_one(spark):
    tables = os.path.join(data_root(), "sf0.001")
    db = load(spark, tables)
    requests = read_requests(spark, tables, "review_requests").dropDuplicates(["ord"]).orderBy("ord").limit(8)
    whole = {r["ord"]: r["error_code"] for r in admission.submit_reviews(db, requests).outcomes.collect()}
    one_by_one = {}
    state = db
    for row in requests.collect():
        single = spark.createDataFrame([row], requests.schema)
        result = admission.submit_reviews(state, single)
        one_by_one[row["ord"]] = result.outcomes.first()["error_code"]
        state = result.db
    assert whole == one_by_one
