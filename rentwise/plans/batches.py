"""Jobs over whole request batches that touch several tables at once.

* requests admitted while accounts and listings are being removed,
* quotes for booking requests at the price in force when they were made,
* all five request batches of the service in one run, safe to deliver again,
* merging accounts that share an email,
* inserting linked literal rows, as a seed script does.

Each job commits the tables it changed together (see :mod:`rentwise.sources.store`).
"""

from __future__ import annotations

import datetime as _dt
import string
from collections.abc import Iterable
from typing import NamedTuple, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.functions.columns import parse_money_text
from rentwise.operators import admission
from rentwise.operators.asof import value_in_force
from rentwise.operators.concurrent import admit_concurrently
from rentwise.operators.mutations import dedupe_requests, insert
from rentwise.plans.checks import PRICE_TEXT_PARSING_SQL
from rentwise.plans.jobs import (
    _BOOKING_GUARD_CASE,
    _PRICE_PARSE_CTE,
    ADD_BOOKINGS_SQL,
    REGISTER_USERS_SQL,
    SUBMIT_REVIEWS_SQL,
    _commit_result,
    _union_all,
    apply_review_changes,
    reprice,
)
from rentwise.schema import SPECS, TABLE_ORDER, Db, Result
from rentwise.sources.store import Transaction, read_record, workspace
from rentwise.sources.tables import from_rows, job_time, load, read_requests

# ---------------------------------------------------------------------------
# Concurrent admission

LAGGING_IDS = 24  # how far the first id drawn lies below the largest stored booking id


def run_concurrent_booking_admission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admits the booking requests while the removals happen, with an id counter that lags behind."""
    db = load(spark, tables_dir)
    requests, removals = (read_requests(spark, tables_dir, name) for name in ("booking_requests", "removals"))
    result = admit_concurrently(db, requests, removals, next_id=db.last_id("bookings") - LAGGING_IDS)
    _, outcomes = _commit_result(spark, workspace(spark, "concurrent"), result, list(TABLE_ORDER), "bookings")
    return outcomes.select("ord", "booking_id", "error_code")


CONCURRENT_BOOKING_ADMISSION_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (ORDER BY ord) AS n
  FROM (SELECT DISTINCT ord, guest_id, property_id, check_in, check_out FROM booking_requests)
), m AS (
  SELECT removals.user_id, removals.property_id, r.n + 0.2 AS t FROM removals JOIN r ON r.ord = removals.during_ord
), gu AS (
  SELECT user_id, min(t) AS t FROM m WHERE user_id IS NOT NULL GROUP BY user_id
), gl AS (
  SELECT property_id, min(t) AS t FROM (
    SELECT property_id, t FROM m WHERE property_id IS NOT NULL
    UNION ALL SELECT l.property_id, gu.t FROM listings l JOIN gu ON gu.user_id = l.host_id
  ) GROUP BY property_id
), c AS (
  SELECT r.*, gu.t AS ut, gl.t AS lt,
         CASE WHEN check_in >= check_out THEN 'invalid_dates'
              WHEN guest_id IS NULL OR guest_id NOT IN (SELECT user_id FROM users) OR gu.t < n THEN 'user_not_found'
              WHEN r.property_id IS NULL OR r.property_id NOT IN (SELECT property_id FROM listings) OR gl.t < n
                   THEN 'property_not_found' END AS guard
  FROM r LEFT JOIN gu ON gu.user_id = r.guest_id LEFT JOIN gl ON gl.property_id = r.property_id
), i AS (
  SELECT *, (SELECT max(booking_id) FROM bookings) - 25 + row_number() OVER (ORDER BY n) AS new_id FROM c WHERE guard IS NULL
), held AS (
  SELECT b.booking_id, least(gu.t, gl.t) AS free
  FROM bookings b LEFT JOIN gu ON gu.user_id = b.guest_id LEFT JOIN gl ON gl.property_id = b.property_id
), o AS (
  SELECT ord, new_id,
         CASE WHEN check_in IS NULL OR check_out IS NULL THEN 'not_null_violation'
              WHEN held.booking_id IS NOT NULL AND (free IS NULL OR free > n + 19.5) THEN 'unique_violation'
              WHEN ut < n + 19.5 OR lt < n + 19.5 THEN 'foreign_key_violation' END AS error_code
  FROM i LEFT JOIN held ON held.booking_id = i.new_id
)
SELECT ord, CASE WHEN error_code IS NULL THEN new_id END AS booking_id, error_code FROM o
UNION ALL SELECT ord, NULL, guard FROM c WHERE guard IS NOT NULL
"""


# ---------------------------------------------------------------------------
# Quotes


def quote_booking_requests(db: Db, requests: DataFrame, updates: DataFrame) -> DataFrame:
    """Each acceptable booking request with the nightly price in force when it was made, and its total.

    The price is that of the listing's last valid update up to then, by request time and not
    by arrival; before the first one it is the stored price.  Updates whose text is no
    storable price change nothing.
    """
    outcomes = admission.booking_outcomes(db, requests, keep=["requested_at"])
    accepted = outcomes.where(F.col("outcome") == "accepted").drop("outcome", "guest_id")
    history = updates.select("property_id", "requested_at", "ord", parse_money_text("price_per_night").alias("updated_price"))
    history = history.where(F.col("property_id").isNotNull() & F.col("updated_price").isNotNull())
    priced = value_in_force(accepted, history, "property_id", "requested_at", "updated_price", "ord")
    stored = db.listings.select("property_id", "price_per_night")
    nightly = F.coalesce("updated_price", "price_per_night")
    return priced.join(stored, "property_id").select(
        "ord",
        nightly.alias("nightly_price"),
        (nightly * F.datediff("check_out", "check_in")).cast("decimal(20,2)").alias("quoted_total"),
    )


def run_quote_booking_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests, updates = (read_requests(spark, tables_dir, name) for name in ("booking_requests", "listing_updates"))
    return quote_booking_requests(load(spark, tables_dir), requests, updates)


QUOTE_BOOKING_REQUESTS_SQL = f"""
WITH {_PRICE_PARSE_CTE},
     r AS (SELECT DISTINCT * FROM booking_requests),
     a AS (SELECT * FROM r WHERE ({_BOOKING_GUARD_CASE}) IS NULL),
     h AS (SELECT parsed.property_id, u.requested_at, max_by(price, (u.requested_at, u.ord)) AS price
           FROM parsed JOIN listing_updates u ON u.ord = parsed.ord WHERE price IS NOT NULL AND parsed.property_id IS NOT NULL
           GROUP BY 1, 2),
     q AS (SELECT a.ord, CAST(coalesce(h.price, l.price_per_night) AS DECIMAL(10,2)) AS nightly_price, check_out - check_in AS nights
           FROM a ASOF LEFT JOIN h ON h.property_id = a.property_id AND h.requested_at <= a.requested_at
           JOIN listings l ON l.property_id = a.property_id)
SELECT ord, nightly_price, CAST(nightly_price * nights AS DECIMAL(20,2)) AS quoted_total FROM q
"""


# ---------------------------------------------------------------------------
# All request batches in one run


class Batch(NamedTuple):
    """How one kind of request is applied, the id its rows get, and the tables it changes."""

    name: str
    apply: object
    new_id: Optional[str]
    changes: tuple[str, ...]


# In the order of application: later batches see what earlier ones changed.
BATCHES = (
    Batch("user_requests", admission.register_users, "user_id", ("users",)),
    Batch("listing_updates", reprice, None, ("listings",)),
    Batch("booking_requests", admission.add_bookings, "booking_id", ("bookings", "listings")),
    Batch("review_requests", admission.submit_reviews, "review_id", ("reviews",)),
    Batch("review_changes", apply_review_changes, None, ("reviews",)),
)
DELIVERIES_SCHEMA = "batch string, ord bigint, new_id bigint, error_code string"


def apply_request_batches(spark: SparkSession, db: Db, requests: dict[str, DataFrame], root: str) -> tuple[Db, DataFrame]:
    """Applies the given request batches to ``db`` in one commit under ``root``.

    Returns the committed state and one row per batch and distinct ``ord``: the new row's id
    and the error code of a refused request.  Every outcome is recorded with the commit, and
    a request already recorded under its batch and ``ord`` is not applied again but keeps its
    first outcome.  A delivery without new requests commits nothing.  Refused requests are
    written beside the tables as they arrived.
    """
    tx = Transaction(spark, root)
    known = read_record(spark, root, "deliveries", DELIVERIES_SCHEMA)
    given = []
    for batch in (b for b in BATCHES if b.name in requests):
        rows = dedupe_requests(requests[batch.name])
        given.append(rows.select(F.lit(batch.name).alias("batch"), "ord"))
        new = rows.join(known.where(F.col("batch") == batch.name).select("ord"), "ord", "left_anti")
        if new.isEmpty():
            continue
        result = batch.apply(db, new)
        db = result.db
        for table in batch.changes:
            db = db.with_tables(**{table: tx.save_table(db, table)})
        new_id = F.col(batch.new_id) if batch.new_id else F.lit(None)
        outcomes = tx.add_record("deliveries", result.outcomes.select(
            F.lit(batch.name).alias("batch"), "ord", new_id.cast("bigint").alias("new_id"), "error_code"
        ))
        refused = outcomes.where((F.col("batch") == batch.name) & F.col("error_code").isNotNull())
        tx.write_output(f"{batch.name}_refused", new.join(refused.select("ord", "error_code"), "ord"))
    if tx.records:
        db = tx.commit(db)
        known = read_record(spark, root, "deliveries", DELIVERIES_SCHEMA)
    return db, known.join(_union_all(given), ["batch", "ord"], "left_semi").select("batch", "ord", "new_id", "error_code")


def run_apply_request_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = {batch.name: read_requests(spark, tables_dir, batch.name) for batch in BATCHES}
    return apply_request_batches(spark, load(spark, tables_dir), requests, workspace(spark, "batches"))[1]


# Each later part sees the rows that the earlier ones added, under the table's own name.
APPLY_REQUEST_BATCHES_SQL = f"""
WITH u AS ({REGISTER_USERS_SQL}),
     users AS (SELECT user_id FROM main.users UNION ALL SELECT user_id FROM u WHERE error_code IS NULL),
     p AS ({PRICE_TEXT_PARSING_SQL}),
     b AS ({ADD_BOOKINGS_SQL}),
     bookings AS (SELECT booking_id FROM main.bookings UNION ALL SELECT booking_id FROM b WHERE error_code IS NULL),
     v AS ({SUBMIT_REVIEWS_SQL}),
     reviews AS (SELECT review_id FROM main.reviews UNION ALL SELECT review_id FROM v WHERE error_code IS NULL),
     d AS (SELECT review_id, min(ord) AS gone FROM review_changes WHERE action = 'delete' GROUP BY review_id)
SELECT 'user_requests' AS batch, ord, user_id AS new_id, error_code FROM u
UNION ALL SELECT 'listing_updates', ord, NULL, error_code FROM p
UNION ALL SELECT 'booking_requests', ord, booking_id, error_code FROM b
UNION ALL SELECT 'review_requests', ord, review_id, error_code FROM v
UNION ALL
SELECT 'review_changes', c.ord, NULL,
       CASE WHEN action = 'update' AND c.review_id IN (SELECT review_id FROM reviews) AND (d.gone IS NULL OR c.ord < d.gone)
                 AND rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range' END
FROM review_changes c LEFT JOIN d ON d.review_id = c.review_id
"""


# ---------------------------------------------------------------------------
# Accounts with the same email


def merge_duplicate_accounts(db: Db) -> Result:
    """Merges accounts whose emails differ only in surrounding spaces and the case of A to Z.

    The account with the smallest id stays; the listings and bookings of the others pass to
    it.  ``outcomes`` has one row per removed account, with the numbers of both.
    """
    email = F.translate(F.trim("email"), string.ascii_uppercase, string.ascii_lowercase)
    accounts = db.users.select("user_id", email.alias("_email"))
    kept = accounts.groupBy("_email").agg(F.min("user_id").alias("kept_user_id"), F.count(F.lit(1)).alias("_holders"))
    removed = (
        accounts.join(kept.where("_holders > 1"), "_email")
        .where("user_id <> kept_user_id")
        .select("user_id", "kept_user_id")
        .checkpoint()
    )

    def passed_on(table: DataFrame, column: str) -> DataFrame:
        moved = table.join(removed.withColumnRenamed("user_id", column), column, "left")
        return moved.withColumn(column, F.coalesce("kept_user_id", column)).select(table.columns)

    outcomes = removed
    for table, column, count in (("listings", "host_id", "listings_moved"), ("bookings", "guest_id", "bookings_moved")):
        counts = db.table(table).groupBy(F.col(column).alias("user_id")).agg(F.count(F.lit(1)).alias(count))
        outcomes = outcomes.join(counts, "user_id", "left").fillna(0, [count])
    gone = db.users.join(removed, "user_id", "left_semi")
    return Result(
        db=db.with_tables(
            users=db.users.join(removed, "user_id", "left_anti"),
            listings=passed_on(db.listings, "host_id"),
            bookings=passed_on(db.bookings, "guest_id"),
        ).with_last_ids(users=db.last_id("users")),
        accepted=gone,
        rejected=gone.limit(0),
        outcomes=outcomes,
    )


def run_merge_duplicate_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = merge_duplicate_accounts(load(spark, tables_dir))
    _, outcomes = _commit_result(spark, workspace(spark, "merge"), result, ["users", "listings", "bookings"], "users")
    return outcomes


MERGE_DUPLICATE_ACCOUNTS_SQL = """
WITH k AS (
  SELECT user_id, min(user_id) OVER (
    PARTITION BY translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS kept_user_id
  FROM users
)
SELECT user_id, kept_user_id,
       (SELECT count(*) FROM listings WHERE host_id = user_id) AS listings_moved,
       (SELECT count(*) FROM bookings WHERE guest_id = user_id) AS bookings_moved
FROM k WHERE user_id <> kept_user_id
"""


# ---------------------------------------------------------------------------
# Linked literal rows


class IdOf(NamedTuple):
    """Stands for the generated id of an earlier literal row, by that row's name."""

    row: str


def insert_linked_rows(spark: SparkSession, db: Db, rows: Iterable[tuple[str, str, dict]], root: str, now: Optional[_dt.datetime] = None) -> tuple[Db, dict[str, int]]:
    """Inserts literal rows in the given order, under all rules of the tables, in one commit.

    Each row is a name, a table and its values; values are literals, cast on insert as in a
    script, or ``IdOf`` an earlier row.  Columns not named take their default.  One refused
    row fails them all.  Returns the committed state and each row's id by name.
    """
    tx, ids, now = Transaction(spark, root), {}, now or job_time()
    for name, table, values in rows:
        literals = {c: str(ids[v.row] if isinstance(v, IdOf) else v) if v is not None else None for c, v in values.items()}
        result = insert(db, table, from_rows(spark, table, [literals], with_ord=True, as_text=True), on_error="raise", now=now)
        ids[name] = result.outcomes.first()[SPECS[table].key]
        db = result.db
    return tx.commit(db), ids


def linked_rows_report(db: Db, inserted: dict[str, list[int]]) -> DataFrame:
    """The rows of ``db`` with the given ids per table: the id of the row each refers to, and its amount."""
    parents = {"users": None, "listings": "host_id", "bookings": "property_id", "reviews": "booking_id"}
    amounts = {"listings": "price_per_night", "bookings": "total_price"}
    parts = []
    for table, ids in inserted.items():
        parent, amount = (F.col(x[table]) if x.get(table) else F.lit(None) for x in (parents, amounts))
        key = SPECS[table].key
        parts.append(db.table(table).where(F.col(key).isin(ids)).select(
            F.lit(table).alias("table_name"), F.col(key).alias("row_id"),
            parent.cast("bigint").alias("parent_id"), amount.cast("decimal(10,2)").alias("amount"),
        ))
    return _union_all(parts)
