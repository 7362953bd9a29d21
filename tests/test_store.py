"""The versioned state store: appends write only new rows, commits make tables current together."""

import datetime as dt
import os

from pyspark.sql import functions as F

from table_folders import data_root
from rentwise.plans import jobs
from rentwise.sources import store
from rentwise.sources.tables import load, read_requests


def test_inserts_append_folders_and_keep_untouched_tables(spark, tmp_path):
    tables = os.path.join(data_root(), "sf0.001")
    root = str(tmp_path / "state")
    start = jobs.begin_state(spark, tables, root)
    assert start.sources["bookings"] == [os.path.join(tables, "bookings.parquet")]
    requests = read_requests(spark, tables, "booking_requests")
    first, _ = jobs.add_bookings_job(spark, start, requests.where("ord % 2 = 0"), root, now=dt.datetime(2026, 1, 1))
    second, _ = jobs.add_bookings_job(spark, first, requests.where("ord % 2 = 1"), root, now=dt.datetime(2026, 1, 1))
    # Bookings: the stored file plus one folder per admitted batch; users and reviews untouched.
    assert len(second.sources["bookings"]) == 3 and second.sources["bookings"][0] == start.sources["bookings"][0]
    assert second.sources["users"] == start.sources["users"]
    assert second.sources["reviews"] == start.sources["reviews"]
    # Listings (counters changed) were rewritten as one folder.
    assert len(second.sources["listings"]) == 1
    ids = [r[0] for r in second.bookings.select("booking_id").collect()]
    assert len(ids) == len(set(ids))
    assert second.last_id("bookings") == max(ids)
    whole, _ = jobs.add_bookings_job(spark, start, requests, str(tmp_path / "whole"), now=dt.datetime(2026, 1, 1))
    assert second.bookings.count() == whole.bookings.count()
    assert sorted(r[0] for r in second.listings.select(F.sum("booking_count")).collect()) == sorted(
        r[0] for r in whole.listings.select(F.sum("booking_count")).collect()
    )


def test_restore_reads_the_newest_commit(spark, tmp_path):
    tables = os.path.join(data_root(), "sf0.001")
    root = str(tmp_path / "state")
    db = load(spark, tables)
    saved = store.save(db, root)
    assert store.last_commit(spark, root)["seq"] == 1
    again = store.save(saved.with_tables(reviews=saved.reviews.where("rating >= 3")), root)
    assert store.last_commit(spark, root)["seq"] == 2
    back = store.restore(spark, root)
    assert back.reviews.count() == again.reviews.count() < db.reviews.count()
    assert back.last_ids["reviews"] == db.last_id("reviews")
