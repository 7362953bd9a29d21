"""Jobs that keep the stored tables in order, and histories derived from them.

* one spelling for each city,
* double bookings settled in favour of the stay booked first,
* the personal data of closed accounts erased,
* each listing's prices as periods of validity.

Each job commits the tables it changed together (see :mod:`rentwise.sources.store`).
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwise.functions.columns import parse_money_text
from rentwise.functions.errors import RejectedBatch
from rentwise.operators.constraints import duplicate_holders
from rentwise.plans.jobs import _PRICE_PARSE_CTE
from rentwise.schema import Db
from rentwise.sources.store import Transaction, workspace
from rentwise.sources.tables import load, read_requests

# ---------------------------------------------------------------------------
# Spellings of cities


def city_spellings(listings: DataFrame) -> DataFrame:
    """``old_city``, ``new_city`` and ``listings`` for every city value that has to change.

    Values that are equal without surrounding spaces and in lower case name one city.  It
    takes the spelling that most listings use, of equals the first by code points.
    """
    values = listings.where("city is not null").groupBy("city").agg(F.count(F.lit(1)).alias("listings"))
    values = values.withColumn("_spelling", F.trim("city")).withColumn("_name", F.lower("_spelling"))
    spellings = values.groupBy("_name", "_spelling").agg(F.sum("listings").alias("_uses"))
    best = F.min(F.struct((-F.col("_uses")).alias("uses"), F.col("_spelling").alias("spelling")))["spelling"]
    chosen = spellings.groupBy("_name").agg(best.alias("new_city"))
    return values.join(chosen, "_name").where("city <> new_city").select(F.col("city").alias("old_city"), "new_city", "listings")


def merge_city_spellings(spark: SparkSession, db: Db, root: str) -> tuple[Db, DataFrame]:
    """Gives every city one spelling in ``listings``; returns the committed state and the changed values."""
    tx = Transaction(spark, root)
    changed = tx.write_output("city_spellings", city_spellings(db.listings))
    renamed = changed.select(F.col("old_city").alias("city"), "new_city")
    listings = db.listings.join(renamed, "city", "left").withColumn("city", F.coalesce("new_city", "city"))
    return tx.commit(db.with_tables(listings=listings.select(db.listings.columns))), changed


def run_merge_city_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_city_spellings(spark, load(spark, tables_dir), workspace(spark, "cities"))[1]


MERGE_CITY_SPELLINGS_SQL = """
WITH v AS (SELECT city, trim(city, ' ') AS s, lower(trim(city, ' ')) AS k, count(*) AS n FROM listings WHERE city IS NOT NULL GROUP BY city),
     c AS (SELECT k, s AS new_city FROM v GROUP BY k, s
           QUALIFY row_number() OVER (PARTITION BY k ORDER BY sum(n) DESC, encode(s)) = 1)
SELECT city AS old_city, new_city, n AS listings FROM v JOIN c USING (k) WHERE city <> new_city
"""


# ---------------------------------------------------------------------------
# Double bookings


def _first_holders(starts: list[int], ends: list[int], bookings: list[int]) -> list[int]:
    """For each of one listing's stays, in order of booking, the first kept booking that shares a night with it."""
    kept_starts, kept_ends, kept = [], [], []  # in order of time
    for booking, start, end in zip(bookings, starts, ends):
        at = bisect_right(kept_ends, start)
        if at == len(kept) or kept_starts[at] >= end:
            kept_starts.insert(at, start), kept_ends.insert(at, end), kept.insert(at, booking)
    return [min(kept[bisect_right(kept_ends, start) : bisect_left(kept_starts, end)]) for start, end in zip(starts, ends)]


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stays sorted by listing and booking, with the ``kept_booking_id`` of each; a listing's stays may span batches."""
    rest = None
    for batch in chain(batches, [None]):
        parts = [x for x in (rest, batch) if x is not None and x.num_rows]
        if not parts:
            continue
        stays = pa.Table.from_batches(parts)
        listings = np.asarray(stays["property_id"])
        edges = np.flatnonzero(np.diff(listings)) + 1
        whole = len(listings) if batch is None else int(edges[-1]) if len(edges) else 0
        done, rest = stays.slice(0, whole), stays.slice(whole).combine_chunks().to_batches()[0] if whole < len(listings) else None
        columns = [done[c].cast(pa.int32()).to_pylist() for c in ("check_in", "check_out")] + [done["booking_id"].to_pylist()]
        found = []
        for i, j in pairwise([0, *edges[edges < whole].tolist(), whole]):
            found += _first_holders(*(c[i:j] for c in columns))
        yield from done.drop_columns("booking_id").append_column("kept_booking_id", pa.array(found, pa.int64())).combine_chunks().to_batches()


def displaced_bookings(bookings: DataFrame) -> DataFrame:
    """Bookings that lose their nights to one booked earlier: ``booking_id``, ``property_id``, ``kept_booking_id``.

    Bookings are taken in the order of their ids; one is kept if no kept one of its listing
    has any of its nights.  Cancelled bookings and those without a night take no part.

    Of the bookings of a listing with the same dates only the first can be kept, so a
    listing's order is settled on one row for each pair of dates.  That number is bounded by
    the calendar, however often a listing is booked.  A task settles its listings one after
    another from sorted rows, since most have too few stays for a call of their own.
    """
    cancelled = F.coalesce(F.lower(F.trim("status")) == "cancelled", F.lit(False))
    taking = bookings.where((F.col("check_out") > F.col("check_in")) & ~cancelled).dropna(subset=["booking_id", "property_id"]).select("booking_id", "property_id", "check_in", "check_out")
    dates = ["property_id", "check_in", "check_out"]
    firsts = taking.groupBy(*dates).agg(F.min("booking_id").alias("booking_id"))
    firsts = firsts.repartition("property_id").sortWithinPartitions("property_id", "booking_id")
    settled = firsts.mapInArrow(_settled, "property_id bigint, check_in date, check_out date, kept_booking_id bigint")
    return taking.join(settled, dates).where("booking_id <> kept_booking_id").select("booking_id", "property_id", "kept_booking_id")


def resolve_double_bookings(spark: SparkSession, db: Db, root: str) -> tuple[Db, DataFrame]:
    """Cancels displaced bookings; returns the committed state and one row per cancelled booking."""
    tx = Transaction(spark, root)
    displaced = tx.write_output("displaced_bookings", displaced_bookings(db.bookings))
    marked = db.bookings.join(displaced.select("booking_id", F.lit(True).alias("_displaced")), "booking_id", "left")
    bookings = marked.withColumn("status", F.when(F.col("_displaced"), F.lit("cancelled")).otherwise(F.col("status")))
    return tx.commit(db.with_tables(bookings=bookings.select(db.bookings.columns))), displaced


def run_resolve_double_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolve_double_bookings(spark, load(spark, tables_dir), workspace(spark, "double"))[1]


RESOLVE_DOUBLE_BOOKINGS_SQL = """
WITH RECURSIVE t AS (
  SELECT booking_id AS id, property_id, check_in AS a, check_out AS b, row_number() OVER (PARTITION BY property_id ORDER BY booking_id) AS n
  FROM bookings WHERE check_out > check_in AND coalesce(lower(trim(status, ' ')), '') <> 'cancelled'
), g AS (
  SELECT property_id, CAST(0 AS BIGINT) AS n, CAST([] AS STRUCT(id BIGINT, a DATE, b DATE)[]) AS kept FROM t GROUP BY property_id
  UNION ALL
  SELECT t.property_id, t.n, CASE WHEN len(list_filter(kept, lambda k: k.a < t.b AND t.a < k.b)) = 0
                                  THEN list_append(kept, {'id': t.id, 'a': t.a, 'b': t.b}) ELSE kept END
  FROM g JOIN t ON t.property_id = g.property_id AND t.n = g.n + 1
), k AS (SELECT property_id, unnest(max_by(kept, n), recursive := true) FROM g GROUP BY property_id)
SELECT t.id AS booking_id, t.property_id, min(k.id) AS kept_booking_id
FROM t JOIN k ON k.property_id = t.property_id AND k.a < t.b AND t.a < k.b
GROUP BY t.id, t.property_id HAVING min(k.id) <> t.id
"""


# ---------------------------------------------------------------------------
# Closed accounts


def erase_closed_accounts(
    spark: SparkSession, db: Db, user_requests: DataFrame, review_requests: DataFrame, removals: DataFrame, root: str
) -> tuple[Db, DataFrame]:
    """Erases names, emails, phones, comments and sign-up requests of the accounts named in ``removals``.

    The accounts' rows, bookings and ratings stay.  The two request batches are written
    without the erased data as outputs ``user_requests`` and ``review_requests`` of the same
    version as the tables, so that all four change with one commit.  Returns the committed
    state and, per closed account, the comments and sign-up requests erased.  If an open
    account holds an email that an erased one would get, the whole job fails.
    """
    tx = Transaction(spark, root)
    closed = db.users.join(removals.select("user_id").distinct(), "user_id", "left_semi").select("user_id", "email")
    closed = tx.write_output("closed_accounts", closed)
    users = db.users.join(closed.select("user_id", F.lit(True).alias("_closed")), "user_id", "left")
    erased = {"name": F.lit("deleted user"), "email": F.concat(F.lit("deleted-"), F.col("user_id").cast("string")), "phone": F.lit(None)}
    users = users.withColumns({c: F.when(F.col("_closed"), v).otherwise(F.col(c)) for c, v in erased.items()}).select(db.users.columns)
    if not duplicate_holders(users.where(F.startswith("email", F.lit("deleted-"))), "email").isEmpty():
        raise RejectedBatch("users", "unique_violation")

    own = F.col("guest_id") == F.col("user_id")
    stays = db.bookings.join(closed.select("user_id"), own).select("booking_id", "user_id")
    counts, cleaned = [], {}
    for name, rows in (("reviews", db.reviews), ("review_requests", review_requests)):
        joined = rows.join(stays, "booking_id", "left")
        cleaned[name] = joined.withColumn("comment", F.when(F.col("user_id").isNull(), F.col("comment"))).select(rows.columns)
        counts.append(joined.where("user_id is not null and comment is not null").select("user_id", F.lit(1).alias("comments"), F.lit(0).alias("requests")))
    cleaned["user_requests"] = user_requests.join(closed, "email", "left_anti").select(user_requests.columns)
    counts.append(user_requests.join(closed, "email").select("user_id", F.lit(0).alias("comments"), F.lit(1).alias("requests")))
    none = closed.select("user_id", F.lit(0).alias("comments"), F.lit(0).alias("requests"))
    report = none.union(counts[0]).union(counts[1]).union(counts[2]).groupBy("user_id").agg(
        F.sum("comments").alias("comments_erased"), F.sum("requests").alias("requests_erased")
    )
    report = tx.write_output("erased", report)
    for name in ("user_requests", "review_requests"):
        tx.write_output(name, cleaned[name])
    return tx.commit(db.with_tables(users=users, reviews=cleaned["reviews"])), report


def run_erase_closed_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    given = [read_requests(spark, tables_dir, name) for name in ("user_requests", "review_requests", "removals")]
    return erase_closed_accounts(spark, load(spark, tables_dir), *given, workspace(spark, "erase"))[1]


ERASE_CLOSED_ACCOUNTS_SQL = """
WITH texts AS (SELECT booking_id, comment FROM reviews UNION ALL SELECT booking_id, comment FROM review_requests)
SELECT user_id,
       (SELECT count(comment) FROM texts JOIN bookings USING (booking_id) WHERE guest_id = user_id) AS comments_erased,
       (SELECT count(*) FROM user_requests r WHERE r.email = users.email) AS requests_erased
FROM users WHERE user_id IN (SELECT user_id FROM removals)
"""


# ---------------------------------------------------------------------------
# Price history


def listing_price_history(db: Db, updates: DataFrame, span: str = "day") -> DataFrame:
    """Each listing's prices as periods: ``version`` from 1, ``price_per_night``, ``valid_from``, ``valid_to``.

    The stored price holds until the first valid update.  An update holds from the time of
    its request, whenever it arrived; of several at one time the last to arrive counts.
    Updates without a storable price and those to the price in force start no period.

    A listing's time line is cut into days, so that one with very many updates is spread
    over tasks; what a day needs from the days around it comes from one row per listing and day.
    """
    valid = updates.select("property_id", "requested_at", "ord", parse_money_text("price_per_night").alias("price")).where("price is not null")
    priced = valid.groupBy("property_id", "requested_at").agg(F.max_by("price", "ord").alias("price"))
    stored = db.listings.select("property_id", F.col("price_per_night").alias("_stored"))
    priced = priced.withColumn("_span", F.date_trunc(span, "requested_at")).join(stored, "property_id")

    keys = ["property_id", "_span"]
    inside, days = Window.partitionBy(*keys).orderBy("requested_at"), Window.partitionBy("property_id").orderBy("_span")
    last = priced.groupBy(*keys).agg(F.max_by("price", "requested_at").alias("_last"))
    carried = last.select(*keys, F.lag("_last").over(days).alias("_carried"))
    before = F.coalesce(F.lag("price").over(inside), "_carried", "_stored")
    changes = priced.join(carried, keys).withColumn("_before", before).where("price <> _before")

    per_day = changes.groupBy(*keys).agg(F.count(F.lit(1)).alias("_changes"), F.min("requested_at").alias("_first"))
    around = per_day.select(
        *keys,
        F.coalesce(F.sum("_changes").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_earlier"),
        F.lead("_first").over(days).alias("_next"),
    )
    later = changes.join(around, keys).select(
        "property_id",
        (F.col("_earlier") + F.row_number().over(inside) + 1).cast("int").alias("version"),
        F.col("price").alias("price_per_night"),
        F.col("requested_at").alias("valid_from"),
        F.coalesce(F.lead("requested_at").over(inside), "_next").alias("valid_to"),
    )
    ends = per_day.groupBy("property_id").agg(F.min("_first").alias("valid_to"))
    first = db.listings.join(ends, "property_id", "left").select(
        "property_id", F.lit(1).alias("version"), "price_per_night", F.lit(None).cast("timestamp_ntz").alias("valid_from"), "valid_to"
    )
    return first.unionByName(later)


def run_listing_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the price history as a table of its own and reads it back."""
    folder = workspace(spark, "price-history")
    listing_price_history(load(spark, tables_dir), read_requests(spark, tables_dir, "listing_updates")).write.parquet(folder)
    return spark.read.parquet(folder)


LISTING_PRICE_HISTORY_SQL = f"""
WITH {_PRICE_PARSE_CTE},
     h AS (SELECT property_id, price_per_night AS price, NULL AS since FROM listings
           UNION ALL
           SELECT u.property_id, max_by(price, u.ord), u.requested_at FROM parsed JOIN listing_updates u ON u.ord = parsed.ord
           WHERE price IS NOT NULL AND u.property_id IN (SELECT property_id FROM listings) GROUP BY u.property_id, u.requested_at),
     c AS (SELECT * FROM h QUALIFY since IS NULL OR price <> lag(price) OVER (PARTITION BY property_id ORDER BY since NULLS FIRST))
SELECT property_id, CAST(row_number() OVER w AS INTEGER) AS version, CAST(price AS DECIMAL(10,2)) AS price_per_night,
       since AS valid_from, lead(since) OVER w AS valid_to
FROM c WINDOW w AS (PARTITION BY property_id ORDER BY since NULLS FIRST)
"""
