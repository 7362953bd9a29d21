"""Streams over several micro-batches, a stop and a restart, compared with the batch result.

The request batch is split into files that arrive one per micro-batch; half of them are
streamed, the query stops, the rest arrive together with redelivered copies of earlier
rows, and the query restarts from its checkpoint.
"""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from table_folders import data_root
from rentwise.operators import admission
from rentwise.operators.constraints import only_named
from rentwise.plans import jobs
from rentwise.sources.store import restore
from rentwise.sources.tables import load, read_requests
from rentwise.streaming import jobs as S
from rentwise.streaming.sinks import KeyedSnapshotSink


def split(tables_dir, name, target, parts=4, reverse=False):
    """Writes ``name`` as ``parts`` files by ord range, plus a file of redelivered copies."""
    table = pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).sort_by("ord")
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    chunks = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    if reverse:
        chunks = chunks[::-1]
    files = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(target, f"{name}-{i:03d}.parquet")
        files.append((path, chunk))
    copies = (os.path.join(target, f"{name}-{parts:03d}.parquet"), chunks[0].slice(0, max(1, chunks[0].num_rows // 10)))
    return files, copies


def stream_in_two_runs(tmp_path, name, start, reverse=False):
    """Streams half the files, stops, adds the rest and repeats, then returns the checkpoint root."""
    source = tmp_path / "incoming"
    source.mkdir()
    files, copies = split(os.path.join(data_root(), "sf0.01"), name, str(source), reverse=reverse)
    for path, chunk in files[:2]:
        pq.write_table(chunk, path)
    start(str(source)).awaitTermination()
    for path, chunk in files[2:] + [copies]:
        pq.write_table(chunk, path)
    start(str(source)).awaitTermination()


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.01")


@pytest.mark.parametrize("sink_of,result_of", [
    (S.booking_count_sink, S.accepted_booking_counts), (S.booking_outcome_sink, S.booking_outcome_counts),
])
def test_booking_counts_survive_restart(spark, tables, tmp_path, sink_of, result_of):
    db = load(spark, tables)
    sink = sink_of(db, str(tmp_path / "sink"))

    def start(source):
        requests = S.request_stream(spark, source, "booking_requests", 1).dropDuplicates(["ord"])
        return S.start_batch_stream(requests, sink, str(tmp_path / "checkpoint"))

    stream_in_two_runs(tmp_path, "booking_requests", start)
    assert as_set(S.summed(sink.read(spark))) == as_set(result_of(db, read_requests(spark, tables, "booking_requests")))
    assert len(os.listdir(str(tmp_path / "sink"))) >= 3  # several micro-batches


def test_review_ratings_do_not_depend_on_arrival_order(spark, tables, tmp_path):
    db = load(spark, tables)
    sink = S.review_winner_sink(db, str(tmp_path / "sink"))

    def start(source):
        return S.start_batch_stream(S.request_stream(spark, source, "review_requests", 1), sink, str(tmp_path / "checkpoint"))

    stream_in_two_runs(tmp_path, "review_requests", start, reverse=True)
    accepted = admission.submit_reviews(db, read_requests(spark, tables, "review_requests")).accepted
    expected = S.ratings_from_winners(
        accepted.where(F.col("booking_id").isNotNull())
        .join(db.bookings.select("booking_id", "property_id"), "booking_id")
    )
    assert as_set(S.ratings_from_winners(S.first_winners(sink.read(spark)))) == as_set(expected)


def test_streamed_prices_are_stored_and_older_updates_do_not_return(spark, tables, tmp_path):
    db, root = load(spark, tables), str(tmp_path / "state")
    after_each_run = []

    def start(source):
        if os.path.exists(root):
            after_each_run.append(as_set(restore(spark, root).listings.select("property_id", "price_per_night")))
        return S.start_state_stream(db, S.PriceWriter(root), S.request_stream(spark, source, "listing_updates", 1))

    stream_in_two_runs(tmp_path, "listing_updates", start, reverse=True)  # the newest updates arrive first
    stored = restore(spark, root)
    assert as_set(stored.listings.drop("price_per_night")) == as_set(db.listings.drop("price_per_night"))
    updates = read_requests(spark, tables, "listing_updates")
    wanted = as_set(jobs.reprice(db, updates).db.listings.select("property_id", "price_per_night"))
    assert as_set(stored.listings.select("property_id", "price_per_night")) == wanted
    # The first run already stored its half, and the older half did not undo it.
    newer = updates.where(F.col("ord") > updates.count() // 2)
    assert after_each_run == [as_set(jobs.reprice(db, newer).db.listings.select("property_id", "price_per_night"))]


def test_a_micro_batch_shuffles_no_stored_table(spark, tables):
    """Going up from each scan of a stored table, the lookup of the batch's keys comes before any shuffle."""
    db = load(spark, tables)
    bookings, reviews = (read_requests(spark, tables, f"{kind}_requests") for kind in ("booking", "review"))
    plans = {
        "guest_id": admission.booking_outcomes(only_named(db, bookings, S.BOOKING_PARENTS), bookings),
        "booking_id": S.review_winners(only_named(db, reviews, {"reviews": "booking_id", "bookings": "booking_id"}), reviews),
    }
    for df in plans.values():
        lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
        scans = [i for i, line in enumerate(lines) if "FileScan" in line and "_requests" not in line]
        assert len(scans) == 2
        for i in scans:
            depth, above = len(lines[i]) - len(lines[i].lstrip(" :+-")), []
            for line in reversed(lines[:i]):
                indent = len(line) - len(line.lstrip(" :+-"))
                if indent < depth:
                    depth = indent
                    above.append(line)
            first = next(line for line in above if "Exchange" in line or "Join" in line)
            assert "BroadcastHashJoin" in first and "LeftSemi" in first


def test_daily_counts_keep_late_rows(spark, tables, tmp_path):
    sink = KeyedSnapshotSink(str(tmp_path / "sink"), ["day"], S.DAILY_SCHEMA)
    checkpoint = str(tmp_path / "checkpoint")

    def start(source):
        daily = S.daily_requests(S.request_stream(spark, source, "booking_requests", 1))
        return S.start_update_stream(daily, sink, checkpoint)

    stream_in_two_runs(tmp_path, "booking_requests", start)
    requests = read_requests(spark, tables, "booking_requests").dropDuplicates(["ord"])
    expected = requests.groupBy(F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.when(F.col("property_id") == 1, 1).otherwise(0)).cast("bigint").alias("hot_listing_requests"),
    )
    assert as_set(sink.read(spark)) == as_set(expected)


def test_streamed_registration_equals_batch(spark, tables, tmp_path):
    root = str(tmp_path / "state")

    def start(source):
        query, _ = S.start_registration_stream(
            spark, tables, root, S.request_stream(spark, source, "user_requests", 1)
        )
        return query

    source = tmp_path / "incoming"
    source.mkdir()
    files, _ = split(tables, "user_requests", str(source))
    for path, chunk in files[:2]:
        pq.write_table(chunk, path)
    start(str(source)).awaitTermination()
    for path, chunk in files[2:]:
        pq.write_table(chunk, path)
    start(str(source)).awaitTermination()
    streamed = S.RegistrationWriter(root).outcomes(spark)
    batch = admission.register_users(load(spark, tables), read_requests(spark, tables, "user_requests")).outcomes
    assert as_set(streamed) == as_set(batch)


def test_replayed_micro_batch_counts_once(spark, tmp_path):
    sink = KeyedSnapshotSink(str(tmp_path / "sink"), ["property_id"], S.BOOKING_COUNTS_SCHEMA)
    schema = "property_id bigint, accepted_count bigint"
    sink(spark.createDataFrame([(1, 5), (2, 3)], schema), 0)
    sink(spark.createDataFrame([(1, 7)], schema), 1)
    sink(spark.createDataFrame([(1, 7)], schema), 1)  # the same micro-batch again after a restart
    assert as_set(sink.read(spark)) == [(1, 7), (2, 3)]


def test_registration_skips_a_committed_micro_batch(spark, tables, tmp_path):
    root = str(tmp_path / "state")
    requests = read_requests(spark, tables, "user_requests").where("ord <= 20")
    from rentwise.sources.store import Transaction

    Transaction(spark, root).commit(load(spark, tables))
    writer = S.RegistrationWriter(root)
    writer(requests, 0)
    first = as_set(writer.outcomes(spark))
    writer(requests, 0)  # replayed after its commit: skipped
    assert as_set(writer.outcomes(spark)) == first
    assert len(first) == requests.select("ord").distinct().count()


def test_a_replayed_micro_batch_is_read_once(spark, tables, tmp_path):
    sink = S.booking_outcome_sink(load(spark, tables), str(tmp_path / "sink"))
    first, second = (read_requests(spark, tables, "booking_requests").where(x) for x in ("ord <= 50", "ord between 51 and 90"))
    for batch, number in ((first, 0), (second, 1), (second, 1)):
        sink(batch.dropDuplicates(["ord"]), number)
    assert sum(r.requests for r in sink.read(spark).collect()) == first.union(second).select("ord").distinct().count()
