"""Structured Streaming versions of the service's running counts and admissions.

Request batches arrive as files.  Streams that check requests against stored tables look up
only the keys that each micro-batch names, and store a result for each micro-batch
(:class:`~rentwise.streaming.sinks.MicroBatchSink`) or commit it to the stored tables
(:class:`StateWriter`).  Plain aggregates keep their state in Spark's state store and write
absolute values (:class:`~rentwise.streaming.sinks.KeyedSnapshotSink`).  A restarted query
resumes from its checkpoint, and a replayed micro-batch counts once.

Redelivered copies of a request share its ``ord`` and count once: streams whose result
depends on it drop repeated ords with state that is kept for the life of the stream, since
the service sets no bound on how late a copy may come.  For large streams use the RocksDB
state store provider.
"""

from __future__ import annotations

import datetime as _dt
import os
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rentwise.functions.columns import exact_ratio, money_text_error, parse_money_text
from rentwise.operators import admission
from rentwise.operators.constraints import key_set, only_named
from rentwise.schema import REQUEST_SCHEMAS, Db
from rentwise.sources.store import Transaction, last_commit, read_record, restore, workspace
from rentwise.sources.tables import job_time, load
from rentwise.plans.jobs import _BOOKING_GUARD_CASE, REGISTER_USERS_SQL, REPRICE_LISTINGS_SQL, SUBMIT_REVIEWS_SQL
from rentwise.plans.sql_means import mean_int_6
from rentwise.streaming.sinks import KeyedSnapshotSink, MicroBatchSink


def request_stream(
    spark: SparkSession, source_dir: str, name: str, files_per_trigger: Optional[int] = None
) -> DataFrame:
    """A request batch read as a stream from ``source_dir``: files or folders named ``<name>*.parquet``.

    A table stored as a folder of part files is read like one stored as a single file.
    """
    reader = spark.readStream.schema(REQUEST_SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(os.path.join(source_dir, f"{name}*.parquet"))


def start_update_stream(
    aggregate: DataFrame, sink: KeyedSnapshotSink, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Starts an update-mode query from ``aggregate`` into ``sink``, checkpointed at ``checkpoint``."""
    writer = (
        aggregate.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_batch_stream(requests: DataFrame, target, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Starts a query that hands each micro-batch of ``requests`` to ``target``, checkpointed at ``checkpoint``."""
    writer = requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(target)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ---------------------------------------------------------------------------
# Booking admission counts


BOOKING_COUNTS_SCHEMA = T.StructType([
    T.StructField("property_id", T.LongType()), T.StructField("accepted_count", T.LongType())
])
OUTCOME_COUNTS_SCHEMA = T.StructType([T.StructField("outcome", T.StringType()), T.StructField("requests", T.LongType())])


def accepted_booking_counts(db: Db, requests: DataFrame) -> DataFrame:
    """Per listing, the number of distinct request ords that add_booking would accept."""
    outcomes = admission.booking_outcomes(db, requests)
    return (
        outcomes.where(F.col("outcome") == "accepted")
        .groupBy("property_id")
        .agg(F.count(F.lit(1)).alias("accepted_count"))
    )


def booking_outcome_counts(db: Db, requests: DataFrame) -> DataFrame:
    """Distinct request ords per admission outcome."""
    return admission.booking_outcomes(db, requests).groupBy("outcome").agg(F.count(F.lit(1)).alias("requests"))


BOOKING_PARENTS = {"users": "guest_id", "listings": "property_id"}


def booking_count_sink(db: Db, root: str) -> MicroBatchSink:
    """Keeps accepted counts per listing of each micro-batch; its input must not repeat an ord."""
    return MicroBatchSink(
        root, lambda batch: accepted_booking_counts(only_named(db, batch, BOOKING_PARENTS), batch), BOOKING_COUNTS_SCHEMA
    )


def booking_outcome_sink(db: Db, root: str) -> MicroBatchSink:
    """Keeps requests per outcome of each micro-batch; its input must not repeat an ord."""
    return MicroBatchSink(
        root, lambda batch: booking_outcome_counts(only_named(db, batch, BOOKING_PARENTS), batch), OUTCOME_COUNTS_SCHEMA
    )


def summed(rows: DataFrame) -> DataFrame:
    """Counts of all micro-batches added up by their first column."""
    key, count = rows.columns
    return rows.groupBy(key).agg(F.sum(count).alias(count))


def run_booking_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the booking requests of ``tables_dir`` to completion; accepted counts per listing."""
    root = workspace(spark, "booking-count-stream")
    sink = booking_count_sink(load(spark, tables_dir), os.path.join(root, "counts"))
    requests = request_stream(spark, tables_dir, "booking_requests").dropDuplicates(["ord"])
    start_batch_stream(requests, sink, os.path.join(root, "checkpoint")).awaitTermination()
    return summed(sink.read(spark))


def run_booking_outcome_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the booking requests of ``tables_dir`` to completion; requests per outcome."""
    root = workspace(spark, "booking-outcome-stream")
    sink = booking_outcome_sink(load(spark, tables_dir), os.path.join(root, "outcomes"))
    requests = request_stream(spark, tables_dir, "booking_requests").dropDuplicates(["ord"])
    start_batch_stream(requests, sink, os.path.join(root, "checkpoint")).awaitTermination()
    return summed(sink.read(spark))


# ---------------------------------------------------------------------------
# Review ratings


REVIEW_WINNERS_SCHEMA = T.StructType([
    T.StructField("booking_id", T.LongType()),
    T.StructField("ord", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("property_id", T.LongType()),
])


def review_winners(db: Db, requests: DataFrame) -> DataFrame:
    """Per booking, the accepted review request: the lowest ord passing every other rule.

    A request passes when its rating is NULL or 1 to 5, its booking exists and has no
    stored review.  Keeping the minimum per booking makes the result independent of the
    order and grouping in which requests arrive (requests without a booking belong to no
    listing and are left out).
    """
    rows = requests.where(F.col("booking_id").isNotNull()).select("ord", "booking_id", "rating")
    rows = rows.where(F.col("rating").isNull() | F.col("rating").between(1, 5))
    reviewed = key_set(db.reviews, "booking_id")
    rows = rows.join(reviewed, "booking_id", "left_anti")
    bookings = db.bookings.select("booking_id", "property_id").dropDuplicates(["booking_id"])
    rows = rows.join(bookings, "booking_id")
    return rows.groupBy("booking_id").agg(F.min(F.struct("ord", "rating", "property_id")).alias("_w")).select(
        "booking_id", "_w.ord", "_w.rating", "_w.property_id"
    )


def ratings_from_winners(winners: DataFrame) -> DataFrame:
    """Per listing: accepted reviews and their mean rating (6 places, NULL if all ratings are NULL)."""
    return winners.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("accepted_reviews"),
        exact_ratio(F.sum(F.col("rating").cast("bigint")), F.count("rating"), "decimal(14,6)").alias("avg_rating"),
    )


def review_winner_sink(db: Db, root: str) -> MicroBatchSink:
    """Keeps the accepted review request per booking of each micro-batch."""
    parents = {"reviews": "booking_id", "bookings": "booking_id"}
    return MicroBatchSink(root, lambda batch: review_winners(only_named(db, batch, parents), batch), REVIEW_WINNERS_SCHEMA)


def first_winners(rows: DataFrame) -> DataFrame:
    """Per booking, the winner with the lowest ord among those of all micro-batches."""
    first = rows.groupBy("booking_id").agg(F.min(F.struct("ord", "rating", "property_id")).alias("_w"))
    return first.select("booking_id", "_w.*")


def run_review_rating_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the review requests of ``tables_dir``; accepted reviews and mean rating per listing."""
    root = workspace(spark, "review-rating-stream")
    sink = review_winner_sink(load(spark, tables_dir), os.path.join(root, "winners"))
    start_batch_stream(request_stream(spark, tables_dir, "review_requests"), sink, os.path.join(root, "checkpoint")).awaitTermination()
    return ratings_from_winners(first_winners(sink.read(spark)))


# ---------------------------------------------------------------------------
# Streams into the stored tables


class StateWriter:
    """``foreachBatch`` target committing each micro-batch to the state under ``root``.

    Each commit is tagged with its batch id, so a micro-batch replayed after its commit is
    recognised and skipped.  Subclasses define ``apply``.
    """

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.last_batch(spark) < batch_id:
            tx = Transaction(spark, self.root)
            tx.commit(self.apply(tx, restore(spark, self.root), batch, batch_id), tag=str(batch_id))

    def apply(self, tx: Transaction, db: Db, batch: DataFrame, batch_id: int) -> Db:
        """The state after ``batch``, with changed tables written through ``tx``."""
        raise NotImplementedError

    def last_batch(self, spark: SparkSession) -> int:
        """Id of the last committed micro-batch, -1 before the first."""
        current = last_commit(spark, self.root)
        return int(current["tag"]) if current and current["tag"] is not None else -1


def start_state_stream(db: Db, writer: StateWriter, requests: DataFrame, available_now: bool = True) -> StreamingQuery:
    """Starts streaming ``requests`` into the state of ``writer``, which begins as ``db``."""
    spark = requests.sparkSession
    if last_commit(spark, writer.root) is None:
        Transaction(spark, writer.root).commit(db)
    return start_batch_stream(requests, writer, os.path.join(writer.root, "checkpoint"), available_now)


class PriceWriter(StateWriter):
    """Merges streamed price updates into the stored listings.

    A listing takes the valid update with the highest ``ord``, in whatever order they arrive:
    the last ``ord`` applied to each listing is recorded in the commit that changes its price.
    Refused updates are written beside the tables as they arrived, with their error code.
    """

    APPLIED = "property_id bigint, ord bigint"

    def apply(self, tx: Transaction, db: Db, batch: DataFrame, batch_id: int) -> Db:
        winners = price_winners(only_named(db, batch, {"listings": "property_id"}), batch).checkpoint()
        applied = read_record(tx.spark, self.root, "applied_prices", self.APPLIED).join(winners, "property_id", "left_semi")
        applied = applied.groupBy("property_id").agg(F.max("ord").alias("_applied"))
        newer = winners.join(applied, "property_id", "left").where("_applied IS NULL OR ord > _applied").drop("_applied").checkpoint()
        refused = batch.withColumn("error_code", money_text_error("price_per_night")).where(F.col("error_code").isNotNull())
        tx.write_output("listing_updates_refused", refused)
        if newer.isEmpty():
            return db
        tx.add_record("applied_prices", newer.select("property_id", "ord"))
        tx.write("listings", listings_with_prices(db, newer))
        return db.with_tables(listings=tx.read("listings"))


def price_winners(db: Db, updates: DataFrame) -> DataFrame:
    """Per stored listing, the valid update with the highest ord, whatever the arrival order."""
    parsed = updates.select("ord", "property_id", parse_money_text("price_per_night").alias("price"))
    valid = parsed.where(F.col("price").isNotNull()).join(db.listings.select("property_id"), "property_id", "left_semi")
    return valid.groupBy("property_id").agg(F.max(F.struct("ord", "price")).alias("_w")).select("property_id", "_w.*")


def listings_with_prices(db: Db, winners: DataFrame) -> DataFrame:
    """The listings table with each listing's winning price merged in."""
    return (
        db.listings.join(winners.select("property_id", F.col("price").alias("_new")), "property_id", "left")
        .withColumn("price_per_night", F.coalesce(F.col("_new"), F.col("price_per_night")))
        .select(db.listings.columns)
    )


def run_listing_price_upsert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the price updates of ``tables_dir`` into the stored listings; their prices afterwards."""
    writer = PriceWriter(workspace(spark, "price-stream"))
    start_state_stream(load(spark, tables_dir), writer, request_stream(spark, tables_dir, "listing_updates")).awaitTermination()
    return restore(spark, writer.root).listings.select("property_id", "price_per_night")


# ---------------------------------------------------------------------------
# Daily request counts with late rows


DAILY_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("requests", T.LongType()),
    T.StructField("hot_listing_requests", T.LongType()),
])


def daily_requests(requests: DataFrame, hot_listing: int = 1) -> DataFrame:
    """Distinct request ords per calendar day of ``requested_at``, and those for ``hot_listing``.

    However late a row arrives, it is counted: no watermark drops it.  State therefore
    holds every ord seen, and one count a day.
    """
    rows = requests.select("ord", "property_id", "requested_at").dropDuplicates(["ord"])
    hot = F.sum(F.when(F.col("property_id") == hot_listing, 1).otherwise(0)).cast("bigint")
    return rows.groupBy(F.to_date("requested_at").alias("day")).agg(F.count(F.lit(1)).alias("requests"), hot.alias("hot_listing_requests"))


def run_daily_booking_request_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the booking requests of ``tables_dir``; requests per day of request time."""
    root = workspace(spark, "daily-stream")
    sink = KeyedSnapshotSink(os.path.join(root, "days"), ["day"], DAILY_SCHEMA)
    daily = daily_requests(request_stream(spark, tables_dir, "booking_requests"))
    start_update_stream(daily, sink, os.path.join(root, "checkpoint")).awaitTermination()
    return sink.read(spark)


# ---------------------------------------------------------------------------
# Streamed sign-ups


class RegistrationWriter(StateWriter):
    """Registers each micro-batch of sign-ups against the current users.

    Ids continue from the last issued user id; requests are expected in ``ord`` order across
    micro-batches (a late lower ord is still registered, with the next free id).
    """

    def __init__(self, root: str, now: Optional[_dt.datetime] = None):
        super().__init__(root)
        self.now = now or job_time()

    def apply(self, tx: Transaction, db: Db, batch: DataFrame, batch_id: int) -> Db:
        result = admission.register_users(db, batch, now=self.now)
        users = tx.save_table(result.db, "users")
        # A batch replayed before its commit writes the same outcomes again; they are read once.
        result.outcomes.write.mode("append").parquet(os.path.join(self.root, "outcomes", f"batch_id={batch_id}"))
        tx.write_output("users_refused", result.rejected)
        return result.db.with_tables(users=users)

    def outcomes(self, spark: SparkSession) -> DataFrame:
        """Outcomes of the committed micro-batches, one row per request ord."""
        schema = "ord bigint, user_id bigint, error_code string, batch_id bigint"
        folder = os.path.join(self.root, "outcomes")
        committed = self.last_batch(spark)
        rows = spark.read.schema(schema).parquet(folder).where(F.col("batch_id") <= committed)
        return rows.dropDuplicates(["ord", "batch_id"]).drop("batch_id")


def start_registration_stream(
    spark: SparkSession, tables_dir: str, root: str, requests: DataFrame, available_now: bool = True
) -> tuple[StreamingQuery, RegistrationWriter]:
    """Starts registering streamed sign-ups; the stored users of ``tables_dir`` are the initial state."""
    writer = RegistrationWriter(root)
    return start_state_stream(load(spark, tables_dir), writer, requests, available_now), writer


def run_register_users_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the sign-up requests of ``tables_dir`` into users; one outcome per ord."""
    root = workspace(spark, "users-stream")
    query, writer = start_registration_stream(spark, tables_dir, root, request_stream(spark, tables_dir, "user_requests"))
    query.awaitTermination()
    return writer.outcomes(spark)


# ---------------------------------------------------------------------------
# Reference queries: each stream's final result equals a batch query over the whole batch.

BOOKING_COUNT_STREAM_SQL = f"""
WITH r AS (SELECT DISTINCT ord, guest_id, property_id, check_in, check_out FROM booking_requests)
SELECT property_id, count(*) AS accepted_count FROM r WHERE ({_BOOKING_GUARD_CASE}) IS NULL GROUP BY property_id
"""

BOOKING_OUTCOME_STREAM_SQL = f"""
WITH r AS (SELECT DISTINCT ord, guest_id, property_id, check_in, check_out FROM booking_requests)
SELECT coalesce(({_BOOKING_GUARD_CASE}), 'accepted') AS outcome, count(*) AS requests FROM r GROUP BY 1
"""

REVIEW_RATING_STREAM_SQL = f"""
WITH o AS ({SUBMIT_REVIEWS_SQL}),
     a AS (SELECT DISTINCT r.ord, r.booking_id, r.rating FROM review_requests r JOIN o ON o.ord = r.ord
           WHERE o.error_code IS NULL AND r.booking_id IS NOT NULL)
SELECT b.property_id, count(*) AS accepted_reviews, {mean_int_6('a.rating')} AS avg_rating
FROM a JOIN bookings b ON b.booking_id = a.booking_id GROUP BY b.property_id
"""

LISTING_PRICE_UPSERT_STREAM_SQL = REPRICE_LISTINGS_SQL

REGISTER_USERS_STREAM_SQL = REGISTER_USERS_SQL

DAILY_BOOKING_REQUEST_STREAM_SQL = """
SELECT CAST(requested_at AS DATE) AS day, count(DISTINCT ord) AS requests,
       count(DISTINCT CASE WHEN property_id = 1 THEN ord END) AS hot_listing_requests
FROM booking_requests GROUP BY 1
"""
