"""Write jobs of the rental service: loads, admissions, updates, deletes and truncates.

Every job reads the current state, computes the new tables as DataFrames, writes the
tables it changed into a new version under a state root, and commits that version in one
step (see :mod:`rentwise.sources.store`).  Refused requests are written beside the tables
with their ``error_code``.  The DataFrame a job returns is read back from what it wrote.

The ``run_<job>(spark, tables_dir)`` functions take the stored tables and request batches
in ``tables_dir`` as the current state and write under a new folder in the session's
checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.functions.columns import money_text_error, parse_money_text
from rentwise.functions.errors import RejectedBatch
from rentwise.functions.sql import LISTING_FUNCTION_CALLS_QUERY, PROPERTY_HOSTS_VIEW, register_functions, register_views
from rentwise.operators import admission
from rentwise.operators.constraints import lookup_keys, primary_key_violations, with_match_flag
from rentwise.operators.mutations import (
    BOOKING_COUNTER,
    DEFAULT_RULES,
    add_column,
    delete,
    insert,
    truncate,
    update,
)
from rentwise.plans import reports
from rentwise.plans.sql_means import mean_int_6
from rentwise.schema import SPECS, TABLE_ORDER, Db, Result
from rentwise.sources.store import Transaction, restore, save, workspace
from rentwise.sources.tables import create_tables, job_time, load, read_requests, register_tables


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _commit_result(spark: SparkSession, root: str, result: Result, changed: list[str], outcome_name: str):
    """Writes ``changed`` tables of ``result.db``, the refused rows and the outcomes; commits.

    Returns the committed state and the outcomes read back from disk.
    """
    tx = Transaction(spark, root)
    db = result.db
    for name in changed:
        db = db.with_tables(**{name: tx.save_table(db, name)})
    tx.write_output(f"{outcome_name}_refused", result.rejected)
    outcomes = tx.write_output(f"{outcome_name}_outcomes", result.outcomes)
    return tx.commit(db), outcomes


def begin_state(spark: SparkSession, tables_dir: str, root: str) -> Db:
    """Makes the stored tables in ``tables_dir`` the current state under ``root`` (nothing is copied)."""
    tx = Transaction(spark, root)
    return tx.commit(load(spark, tables_dir))


# ---------------------------------------------------------------------------
# Full loads


def load_snapshot(
    spark: SparkSession,
    source: Db,
    root: str,
    *,
    rules=(),
    reset_booking_counts: bool = False,
    now: Optional[_dt.datetime] = None,
) -> tuple[Db, DataFrame]:
    """Repeatable full load: empty all four tables, then insert ``source``'s rows parents first.

    Every declared constraint is checked.  Each table is written and read back before its
    children are checked against it, so foreign keys see exactly the parents just loaded.
    Refused rows are written beside the tables as they arrived, each with its error code.
    Afterwards each table's last id is its largest stored id.  Returns the committed state
    and one row per table: row_count, rejected_count and last_id.

    With ``reset_booking_counts`` listings are loaded without their stored counter, so it
    takes its default 0; with the booking counter rule in ``rules`` each loaded booking
    then raises its listing's counter.
    """
    now = now or job_time()
    tx = Transaction(spark, root)
    db = truncate(source, list(TABLE_ORDER), restart_identity=True, cascade=True)
    given = {}
    for name in TABLE_ORDER:
        rows = source.table(name)
        if name == "listings" and reset_booking_counts:
            rows = rows.drop("booking_count")
        result = insert(db, name, rows, rules=rules, now=now)
        db = result.db
        changed = [name, "listings"] if (name == "bookings" and BOOKING_COUNTER in rules) else [name]
        for table in changed:
            db = db.with_tables(**{table: tx.save_table(db, table)})
        given[name] = rows.count()
        if given[name] != db.table(name).count():
            tx.write_output(f"{name}_refused", result.rejected)
    db = db.with_last_ids(**{name: None for name in TABLE_ORDER})
    committed = tx.commit(db, resolve_ids=True)
    parts = []
    for name in TABLE_ORDER:
        stats = committed.table(name).agg(
            F.count(F.lit(1)).alias("row_count"), F.max(SPECS[name].key).cast("bigint").alias("last_id")
        )
        parts.append(
            stats.select(
                F.lit(name).alias("table_name"),
                "row_count",
                (F.lit(given[name]) - F.col("row_count")).alias("rejected_count"),
                "last_id",
            )
        )
    return committed, _union_all(parts)


def run_load_rental_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the stored tables into a fresh state with every constraint checked."""
    _, summary = load_snapshot(spark, load(spark, tables_dir), workspace(spark, "load"))
    return summary


def run_reload_with_booking_counter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reloads the tables with the booking counter rule on; counters start from 0."""
    committed, _ = load_snapshot(
        spark, load(spark, tables_dir), workspace(spark, "reload"), rules=(BOOKING_COUNTER,), reset_booking_counts=True
    )
    return committed.listings.select("property_id", "booking_count")


# ---------------------------------------------------------------------------
# Admissions


def register_users_job(spark: SparkSession, db: Db, requests: DataFrame, root: str, now=None):
    """Registers sign-up requests; returns the committed state and one outcome per ord."""
    result = admission.register_users(db, requests, now=now or job_time())
    return _commit_result(spark, root, result, ["users"], "users")


def run_register_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, outcomes = register_users_job(
        spark, load(spark, tables_dir), read_requests(spark, tables_dir, "user_requests"), workspace(spark, "users")
    )
    return outcomes.select("ord", "user_id", "error_code")


def add_bookings_job(
    spark: SparkSession, db: Db, requests: DataFrame, root: str, *, on_error: str = "quarantine", now=None
):
    """Admits booking requests; bookings and listings (counters) commit together."""
    result = admission.add_bookings(db, requests, on_error=on_error, now=now or job_time())
    return _commit_result(spark, root, result, ["bookings", "listings"], "bookings")


def run_add_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, outcomes = add_bookings_job(
        spark, load(spark, tables_dir), read_requests(spark, tables_dir, "booking_requests"), workspace(spark, "book")
    )
    return outcomes.select("ord", "booking_id", "error_code")


def run_listing_booking_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings' counters after admitting the booking requests."""
    committed, _ = add_bookings_job(
        spark, load(spark, tables_dir), read_requests(spark, tables_dir, "booking_requests"), workspace(spark, "book")
    )
    return committed.listings.select("property_id", "booking_count")


def table_summary(db: Db) -> DataFrame:
    """Rows of bookings and listings, and the sum of the listings' counters (NULLs skipped)."""
    bookings = db.bookings.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("bookings").alias("table_name"), "row_count", F.lit(None).cast("bigint").alias("counter_total")
    )
    listings = db.listings.agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("booking_count").cast("bigint").alias("counter_total")
    ).select(F.lit("listings").alias("table_name"), "row_count", "counter_total")
    return bookings.unionByName(listings)


def run_add_bookings_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-or-nothing admission: one refused request fails the batch and nothing changes.

    Returns the committed bookings and listings summary after the attempt.
    """
    root = workspace(spark, "strict")
    db = begin_state(spark, tables_dir, root)
    try:
        add_bookings_job(spark, db, read_requests(spark, tables_dir, "booking_requests"), root, on_error="raise")
    except RejectedBatch:
        pass
    return table_summary(restore(spark, root))


def run_insert_bookings_direct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain inserts of the booking requests: table constraints only, counter still raised."""
    db = load(spark, tables_dir)
    result = admission.insert_bookings(db, read_requests(spark, tables_dir, "booking_requests"), now=job_time())
    _, outcomes = _commit_result(spark, workspace(spark, "direct"), result, ["bookings", "listings"], "bookings")
    return outcomes.select("ord", "booking_id", "error_code")


def submit_reviews_job(spark: SparkSession, db: Db, requests: DataFrame, root: str, *, rules=DEFAULT_RULES, now=None):
    """Inserts review requests; returns the committed state and one outcome per ord."""
    result = admission.submit_reviews(db, requests, rules=rules, now=now or job_time())
    return _commit_result(spark, root, result, ["reviews"], "reviews")


def run_submit_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, outcomes = submit_reviews_job(
        spark, load(spark, tables_dir), read_requests(spark, tables_dir, "review_requests"), workspace(spark, "reviews")
    )
    return outcomes.select("ord", "review_id", "error_code")


def run_submit_reviews_rule_off(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review inserts as before the rating rule existed: the range check reports bad ratings."""
    _, outcomes = submit_reviews_job(
        spark,
        load(spark, tables_dir),
        read_requests(spark, tables_dir, "review_requests"),
        workspace(spark, "reviews"),
        rules=(),
    )
    return outcomes.select("ord", "review_id", "error_code")


# ---------------------------------------------------------------------------
# Updates and deletes


def reprice(db: Db, updates: DataFrame) -> Result:
    """Applies raw-text price updates in ``ord`` order: per listing the valid update with
    the highest ``ord`` wins.

    Text that is missing or not a storable decimal(10,2) is refused with its code; an
    update for a NULL or unknown listing changes nothing.
    """
    parsed = updates.select(
        "ord",
        "property_id",
        F.col("price_per_night").alias("given_price"),
        parse_money_text("price_per_night").alias("price"),
        money_text_error("price_per_night").alias("error_code"),
    )
    known = lookup_keys(db.listings, "property_id", parsed, "property_id")
    parsed = with_match_flag(parsed, "property_id", known, "property_id", "_known")
    parsed = parsed.withColumn("applied", F.col("error_code").isNull() & F.col("_known")).drop("_known")
    winners = (
        parsed.where("applied")
        .groupBy("property_id")
        .agg(F.max_by("price", "ord").alias("_new_price"))
    )
    listings = (
        db.listings.join(winners, "property_id", "left")
        .withColumn("price_per_night", F.coalesce(F.col("_new_price"), F.col("price_per_night")))
        .select(db.listings.columns)
    )
    return Result(
        db=db.with_tables(listings=listings),
        accepted=parsed.where("applied"),
        rejected=parsed.where(F.col("error_code").isNotNull()),
        outcomes=parsed,
    )


def run_reprice_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = load(spark, tables_dir)
    result = reprice(db, read_requests(spark, tables_dir, "listing_updates"))
    committed, _ = _commit_result(spark, workspace(spark, "reprice"), result, ["listings"], "listing_updates")
    return committed.listings.select("property_id", "price_per_night")


def apply_review_changes(db: Db, changes: DataFrame) -> Result:
    """Applies rating updates and deletions to stored reviews as if one at a time in ``ord`` order.

    A review is gone from its first delete on; later changes to it do nothing.  Before
    that, an update with a rating outside 1 to 5 is refused (``rating_out_of_range``) and
    the review keeps its rating; otherwise the update with the highest ``ord`` decides
    the final rating (a NULL rating is stored as NULL).  Changes naming no stored review
    do nothing.  Everything is computed per review id with aggregates, not row by row.
    """
    rows = changes.select("ord", "review_id", "action", "rating")
    rows = with_match_flag(rows, "review_id", lookup_keys(db.reviews, "review_id", rows, "review_id"), "review_id", "_known")
    first_delete = (
        rows.where((F.col("action") == "delete") & F.col("_known"))
        .groupBy("review_id")
        .agg(F.min("ord").alias("_delete_ord"))
    )
    rows = rows.join(first_delete, "review_id", "left")
    live = F.col("_known") & (F.col("_delete_ord").isNull() | (F.col("ord") <= F.col("_delete_ord")))
    is_update = F.col("action") == "update"
    out_of_range = F.col("rating").isNotNull() & ~F.col("rating").between(1, 5)
    rows = rows.withColumns({
        "error_code": F.when(is_update & live & out_of_range, F.lit("rating_out_of_range")),
        "applied": live & (~is_update | ~out_of_range),
    })
    last_update = (
        rows.where(is_update & F.col("applied"))
        .groupBy("review_id")
        .agg(F.max_by("rating", "ord").alias("_new_rating"), F.lit(True).alias("_updated"))
    )
    deleted = first_delete.select("review_id")
    reviews = (
        db.reviews.join(deleted, "review_id", "left_anti")
        .join(last_update, "review_id", "left")
        .withColumn("rating", F.when(F.col("_updated"), F.col("_new_rating")).otherwise(F.col("rating")))
        .select(db.reviews.columns)
    )
    outcomes = rows.select("ord", "review_id", "action", "rating", "applied", "error_code")
    return Result(
        # A deleted review's id is never issued again, even if it was the last one.
        db=db.with_tables(reviews=reviews).with_last_ids(reviews=db.last_id("reviews")),
        accepted=outcomes.where("applied"),
        rejected=outcomes.where(F.col("error_code").isNotNull()),
        outcomes=outcomes,
    )


def run_apply_review_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = load(spark, tables_dir)
    result = apply_review_changes(db, read_requests(spark, tables_dir, "review_changes"))
    committed, _ = _commit_result(spark, workspace(spark, "changes"), result, ["reviews"], "review_changes")
    return committed.reviews.select("review_id", "booking_id", "rating")


def run_bump_all_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored rating raised by one under the rating rule for updates."""
    db = load(spark, tables_dir)
    result = update(db, "reviews", {"rating": F.col("rating") + 1}, F.lit(True))
    _, outcomes = _commit_result(spark, workspace(spark, "bump"), result, ["reviews"], "reviews")
    return outcomes.select("review_id", "rating", "error_code")


def run_delete_low_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deletes reviews rated below 3; a NULL rating keeps its review."""
    db = load(spark, tables_dir)
    result = delete(db, "reviews", F.col("rating") < 3)
    committed, _ = _commit_result(spark, workspace(spark, "delete"), result, ["reviews"], "reviews")
    return committed.reviews.select("review_id", "booking_id", "rating")


def truncate_job(spark: SparkSession, db: Db, tables: list[str], root: str) -> Db:
    """TRUNCATE .. RESTART IDENTITY CASCADE, written and committed."""
    emptied = truncate(db, tables, restart_identity=True, cascade=True)
    tx = Transaction(spark, root)
    changed = [name for name in TABLE_ORDER if name not in emptied.sources]
    for name in changed:
        tx.write(name, emptied.table(name))
    return tx.commit(emptied)


def next_ids(db: Db) -> DataFrame:
    """Rows per table and the next id each table would issue."""
    parts = [
        db.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(db.last_id(name) + 1).cast("bigint").alias("next_id")
        )
        for name in TABLE_ORDER
    ]
    return _union_all(parts)


def run_truncate_listings_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    committed = truncate_job(spark, load(spark, tables_dir), ["listings"], workspace(spark, "truncate"))
    return next_ids(committed)


def run_add_booking_count_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adds ``booking_count`` to listings stored without it, twice: the second call changes nothing."""
    db = load(spark, tables_dir)
    before = db.listings.drop("booking_count")
    once = add_column(before, "booking_count", "int", 0)
    twice = add_column(once, "booking_count", "int", 5)
    tx = Transaction(spark, workspace(spark, "alter"))
    tx.write("listings", twice)
    committed = tx.commit(db.with_tables(listings=tx.read("listings")))
    return committed.listings.select("property_id", "booking_count")


# ---------------------------------------------------------------------------
# State


def save_and_check(db: Db, root: str) -> DataFrame:
    """Saves ``db`` as a new version, reads it back and compares it with the input.

    One row per table: row_count, last_id and content_equal (same types and the same
    rows as multisets, by two ``exceptAll`` passes).
    """
    restored = save(db, root)
    parts = []
    for name in TABLE_ORDER:
        original, back = db.table(name), restored.table(name)
        same_types = original.schema == back.schema
        difference = original.exceptAll(back).unionByName(back.exceptAll(original))
        differing = difference.agg(F.count(F.lit(1))).scalar()
        parts.append(
            back.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(restored.last_id(name)).cast("bigint").alias("last_id"),
                (F.lit(same_types) & (differing == 0)).alias("content_equal"),
            )
        )
    return _union_all(parts)


def run_save_and_reload_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return save_and_check(load(spark, tables_dir), workspace(spark, "state"))


def load_into_catalog(spark: SparkSession, source: Db, database: str, location: str) -> DataFrame:
    """Creates ``database`` with the four typed tables at ``location``, inserts ``source``'s rows
    through the catalog (``INSERT INTO``), and reads each table back by name.

    One row per table: its column list and the row count read by name.
    """
    create_tables(spark, database, location)
    for name in TABLE_ORDER:
        spec = SPECS[name]
        rows = source.table(name).select([F.col(c.name).cast(c.dtype) for c in spec.columns])
        rows.write.insertInto(f"`{database}`.`{name}`")
        spark.catalog.refreshTable(f"`{database}`.`{name}`")
    parts = [
        spark.table(f"`{database}`.`{name}`").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.lit(",".join(spark.table(f"`{database}`.`{name}`").columns)).alias("columns"),
            "row_count",
        )
        for name in TABLE_ORDER
    ]
    return _union_all(parts)


def run_create_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creates a catalog database of the four tables in a new folder and loads the stored rows."""
    folder = workspace(spark, "catalog")
    database = "rentals_" + folder.rsplit("-", 1)[-1][:12]
    return load_into_catalog(spark, load(spark, tables_dir), database, folder)


def run_check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the four tables whose id is NULL or shared with another row."""
    db = load(spark, tables_dir)
    parts = [
        primary_key_violations(db.table(name), SPECS[name].key).select(
            F.lit(name).alias("table_name"), F.col(SPECS[name].key).alias("row_id"), "error_code"
        )
        for name in TABLE_ORDER
    ]
    return _union_all(parts)


# ---------------------------------------------------------------------------
# Views and SQL functions


def run_listing_function_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls is_user_active(host_id) and get_avg_rating(property_id) from SQL for every listing."""
    register_tables(load(spark, tables_dir))
    register_functions(spark)
    return spark.sql(LISTING_FUNCTION_CALLS_QUERY)


def run_live_property_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defines property_hosts by name, applies price updates, and reads the view again."""
    db = load(spark, tables_dir)
    register_tables(db)
    spark.sql(PROPERTY_HOSTS_VIEW)
    result = reprice(db, read_requests(spark, tables_dir, "listing_updates"))
    committed, _ = _commit_result(spark, workspace(spark, "live"), result, ["listings"], "listing_updates")
    register_tables(committed)
    return spark.table("property_hosts")


def run_live_service_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defines the views once, admits bookings and changes reviews, and reads both views by name.

    They show the new state: booked titles with their income, rated titles with their mean.
    """
    db = load(spark, tables_dir)
    register_tables(db)
    register_views(spark)
    root = workspace(spark, "views")
    booked, _ = add_bookings_job(spark, db, read_requests(spark, tables_dir, "booking_requests"), root)
    changed = apply_review_changes(booked, read_requests(spark, tables_dir, "review_changes"))
    committed, _ = _commit_result(spark, root, changed, ["reviews"], "review_changes")
    register_tables(committed)
    revenue = spark.table("property_revenue").withColumn("view_name", F.lit("property_revenue"))
    ratings = spark.table("property_ratings").withColumn("view_name", F.lit("property_ratings"))
    both = revenue.unionByName(ratings, allowMissingColumns=True)
    return both.select("view_name", "title", "total_income", "avg_rating")


# ---------------------------------------------------------------------------
# The service's demonstration session


def lab_demo_session(spark: SparkSession, db: Db, root: str) -> DataFrame:
    """Replays the five demonstration statements in order, each seeing the previous ones.

    1. is_user_active for the smallest user id; 2. add_booking for that user and the
    smallest listing id, 2025-06-01 to 2025-06-10; 3. the booking with the highest id;
    4. get_avg_rating of that listing; 5. a review of the smallest booking id rated 10,
    refused by the rating rule.  The added booking and raised counter are committed.
    """
    user_id = db.users.agg(F.min("user_id")).first()[0]
    property_id = db.listings.agg(F.min("property_id")).first()[0]
    active = reports.is_user_active(db, spark.createDataFrame([(user_id,)], "user_id bigint")).first()["is_active"]

    request = spark.createDataFrame(
        [(1, user_id, property_id, _dt.date(2025, 6, 1), _dt.date(2025, 6, 10))],
        "ord bigint, guest_id bigint, property_id bigint, check_in date, check_out date",
    )
    committed, outcomes = add_bookings_job(spark, db, request, root)
    new_booking = outcomes.first()["booking_id"]
    latest = reports.latest_booking(committed).first()["booking_id"]
    rating = reports.get_avg_rating(committed, spark.createDataFrame([(property_id,)], "property_id bigint")).first()[
        "avg_rating"
    ]
    first_booking = committed.bookings.agg(F.min("booking_id")).first()[0]
    review = spark.createDataFrame([(1, first_booking, 10, None)], "ord bigint, booking_id bigint, rating int, comment string")
    refused = admission.submit_reviews(committed, review).outcomes.first()["error_code"]
    steps = [
        (1, "true" if active else "false"),
        (2, str(new_booking)),
        (3, str(latest)),
        (4, "null" if rating is None else f"{rating:.2f}"),
        (5, str(refused)),
    ]
    return spark.createDataFrame(steps, "step int, result string")


def run_lab_demo_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lab_demo_session(spark, load(spark, tables_dir), workspace(spark, "demo"))


# ---------------------------------------------------------------------------
# Reference queries for the jobs' results, over the stored tables and request batches.

# Outcome of a booking request under the add_booking guards, first failing rule wins.
_BOOKING_GUARD_CASE = """
CASE WHEN check_in IS NOT NULL AND check_out IS NOT NULL AND check_in >= check_out THEN 'invalid_dates'
     WHEN guest_id IS NULL OR guest_id NOT IN (SELECT user_id FROM users) THEN 'user_not_found'
     WHEN property_id IS NULL OR property_id NOT IN (SELECT property_id FROM listings) THEN 'property_not_found'
     WHEN check_in IS NULL OR check_out IS NULL THEN 'not_null_violation'
END
"""

REGISTER_USERS_SQL = """
WITH c AS (
  SELECT ord, CASE WHEN length(email) > 150 THEN substr(email, 1, 150) ELSE email END AS e, name, email, phone
  FROM user_requests
), p AS (
  SELECT ord, e,
         CASE WHEN length(rtrim(name, ' ')) > 100 OR length(rtrim(email, ' ')) > 150
                   OR length(rtrim(phone, ' ')) > 20 THEN 'value_too_long'
              WHEN name IS NULL OR email IS NULL THEN 'not_null_violation'
              WHEN e IN (SELECT email FROM users) THEN 'unique_violation' END AS pre
  FROM c
), f AS (
  SELECT *, min(CASE WHEN pre IS NULL THEN ord END) OVER (PARTITION BY e) AS first_ord FROM p
), o AS (
  SELECT ord, CASE WHEN pre IS NOT NULL THEN pre WHEN ord > first_ord THEN 'unique_violation' END AS error_code FROM f
)
SELECT ord,
       CASE WHEN error_code IS NULL
            THEN (SELECT max(user_id) FROM users) + row_number() OVER (PARTITION BY error_code IS NULL ORDER BY ord)
       END AS user_id,
       error_code
FROM o
"""

ADD_BOOKINGS_SQL = f"""
WITH r AS (SELECT DISTINCT ord, guest_id, property_id, check_in, check_out FROM booking_requests),
     o AS (SELECT ord, {_BOOKING_GUARD_CASE} AS error_code FROM r)
SELECT ord,
       CASE WHEN error_code IS NULL
            THEN (SELECT max(booking_id) FROM bookings) + row_number() OVER (PARTITION BY error_code IS NULL ORDER BY ord)
       END AS booking_id,
       error_code
FROM o
"""

LISTING_BOOKING_COUNTERS_SQL = f"""
WITH r AS (SELECT DISTINCT ord, guest_id, property_id, check_in, check_out FROM booking_requests),
     o AS (SELECT property_id, {_BOOKING_GUARD_CASE} AS error_code FROM r),
     a AS (SELECT property_id, count(*) AS n FROM o WHERE error_code IS NULL GROUP BY property_id)
SELECT p.property_id, CAST(p.booking_count + coalesce(a.n, 0) AS INTEGER) AS booking_count
FROM listings p LEFT JOIN a ON a.property_id = p.property_id
"""

INSERT_BOOKINGS_DIRECT_SQL = """
WITH r AS (SELECT DISTINCT ord, guest_id, property_id, check_in, check_out FROM booking_requests),
     o AS (SELECT ord,
                  CASE WHEN guest_id IS NULL OR property_id IS NULL OR check_in IS NULL OR check_out IS NULL
                            THEN 'not_null_violation'
                       WHEN guest_id NOT IN (SELECT user_id FROM users)
                            OR property_id NOT IN (SELECT property_id FROM listings) THEN 'foreign_key_violation'
                  END AS error_code
           FROM r)
SELECT ord,
       CASE WHEN error_code IS NULL
            THEN (SELECT max(booking_id) FROM bookings) + row_number() OVER (PARTITION BY error_code IS NULL ORDER BY ord)
       END AS booking_id,
       error_code
FROM o
"""

ADD_BOOKINGS_STRICT_SQL = """
SELECT 'bookings' AS table_name, count(*) AS row_count, CAST(NULL AS BIGINT) AS counter_total FROM bookings
UNION ALL
SELECT 'listings', count(*), CAST(sum(booking_count) AS BIGINT) FROM listings
"""


def _submit_reviews_sql(range_code: str) -> str:
    return f"""
WITH r AS (SELECT DISTINCT ord, booking_id, rating FROM review_requests),
p AS (
  SELECT ord, booking_id,
         CASE WHEN rating IS NOT NULL AND (rating < 1 OR rating > 5) THEN '{range_code}' END AS early,
         booking_id IS NOT NULL AND booking_id IN (SELECT booking_id FROM reviews WHERE booking_id IS NOT NULL) AS stored_dup,
         booking_id IS NOT NULL AND booking_id NOT IN (SELECT booking_id FROM bookings) AS orphan
  FROM r
), f AS (
  SELECT *, min(CASE WHEN early IS NULL AND NOT stored_dup AND NOT orphan THEN ord END)
            OVER (PARTITION BY booking_id) AS first_ord
  FROM p
), o AS (
  SELECT ord,
         CASE WHEN early IS NOT NULL THEN early
              WHEN stored_dup OR (booking_id IS NOT NULL AND ord > first_ord) THEN 'unique_violation'
              WHEN orphan THEN 'foreign_key_violation' END AS error_code
  FROM f
)
SELECT ord,
       CASE WHEN error_code IS NULL
            THEN (SELECT max(review_id) FROM reviews) + row_number() OVER (PARTITION BY error_code IS NULL ORDER BY ord)
       END AS review_id,
       error_code
FROM o
"""


SUBMIT_REVIEWS_SQL = _submit_reviews_sql("rating_out_of_range")
SUBMIT_REVIEWS_RULE_OFF_SQL = _submit_reviews_sql("check_violation")

_PRICE_PARSE_CTE = r"""
t AS (
  SELECT ord, property_id, price_per_night AS raw,
         regexp_replace(price_per_night, '^\s+|\s+$', '', 'g') AS txt FROM listing_updates
), v AS (
  SELECT ord, property_id, raw,
         CASE WHEN regexp_full_match(txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(txt AS DECIMAL(38,10)) END AS x
  FROM t
), parsed AS (
  SELECT ord, property_id, CASE WHEN abs(round(x, 2)) < 100000000 THEN CAST(round(x, 2) AS DECIMAL(10,2)) END AS price
  FROM v
), winners AS (
  SELECT property_id, price FROM (
    SELECT property_id, price, row_number() OVER (PARTITION BY property_id ORDER BY ord DESC) AS rn
    FROM parsed WHERE price IS NOT NULL AND property_id IS NOT NULL
  ) WHERE rn = 1
)
"""

REPRICE_LISTINGS_SQL = f"""
WITH {_PRICE_PARSE_CTE}
SELECT l.property_id, coalesce(w.price, l.price_per_night) AS price_per_night
FROM listings l LEFT JOIN winners w ON w.property_id = l.property_id
"""

LIVE_PROPERTY_HOSTS_SQL = f"""
WITH {_PRICE_PARSE_CTE}
SELECT l.property_id, l.title, l.city, coalesce(w.price, l.price_per_night) AS price_per_night, u.name AS host_name
FROM listings l LEFT JOIN winners w ON w.property_id = l.property_id JOIN users u ON u.user_id = l.host_id
"""

APPLY_REVIEW_CHANGES_SQL = """
WITH c AS (SELECT * FROM review_changes WHERE review_id IN (SELECT review_id FROM reviews)),
     d AS (SELECT review_id, min(ord) AS dord FROM c WHERE action = 'delete' GROUP BY review_id),
     u AS (
       SELECT review_id, rating FROM (
         SELECT c.review_id, c.rating, row_number() OVER (PARTITION BY c.review_id ORDER BY c.ord DESC) AS rn
         FROM c LEFT JOIN d ON d.review_id = c.review_id
         WHERE c.action = 'update' AND (d.dord IS NULL OR c.ord < d.dord)
           AND (c.rating IS NULL OR c.rating BETWEEN 1 AND 5)
       ) WHERE rn = 1
     )
SELECT r.review_id, r.booking_id, CASE WHEN u.review_id IS NOT NULL THEN u.rating ELSE r.rating END AS rating
FROM reviews r LEFT JOIN u ON u.review_id = r.review_id
WHERE r.review_id NOT IN (SELECT review_id FROM d)
"""

LIVE_SERVICE_VIEWS_SQL = f"""
WITH o AS ({ADD_BOOKINGS_SQL}),
     b AS (SELECT booking_id, property_id, total_price FROM bookings
           UNION ALL
           SELECT o.booking_id, r.property_id, NULL
           FROM o JOIN (SELECT DISTINCT ord, property_id FROM booking_requests) r ON r.ord = o.ord WHERE o.error_code IS NULL),
     v AS ({APPLY_REVIEW_CHANGES_SQL})
SELECT 'property_revenue' AS view_name, p.title, CAST(sum(b.total_price) AS DECIMAL(20,2)) AS total_income,
       CAST(NULL AS DECIMAL(14,6)) AS avg_rating
FROM b JOIN listings p ON p.property_id = b.property_id GROUP BY p.title
UNION ALL
SELECT 'property_ratings', p.title, NULL, {mean_int_6("v.rating")}
FROM v JOIN b ON b.booking_id = v.booking_id JOIN listings p ON p.property_id = b.property_id GROUP BY p.title
"""

BUMP_ALL_RATINGS_SQL = """
SELECT review_id,
       CASE WHEN rating + 1 NOT BETWEEN 1 AND 5 THEN rating ELSE rating + 1 END AS rating,
       CASE WHEN rating + 1 NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range' END AS error_code
FROM reviews
"""

DELETE_LOW_REVIEWS_SQL = """
SELECT review_id, booking_id, rating FROM reviews WHERE NOT coalesce(rating < 3, false)
"""

TRUNCATE_LISTINGS_CASCADE_SQL = """
SELECT 'users' AS table_name, count(*) AS row_count, coalesce(max(user_id), 0) + 1 AS next_id FROM users
UNION ALL SELECT 'listings', CAST(0 AS BIGINT), CAST(1 AS BIGINT)
UNION ALL SELECT 'bookings', CAST(0 AS BIGINT), CAST(1 AS BIGINT)
UNION ALL SELECT 'reviews', CAST(0 AS BIGINT), CAST(1 AS BIGINT)
"""

ADD_BOOKING_COUNT_COLUMN_SQL = """
SELECT property_id, CAST(0 AS INTEGER) AS booking_count FROM listings
"""

# For tables whose rows all satisfy the declared constraints.
LOAD_RENTAL_SNAPSHOT_SQL = """
SELECT 'users' AS table_name, count(*) AS row_count, CAST(0 AS BIGINT) AS rejected_count, max(user_id) AS last_id FROM users
UNION ALL SELECT 'listings', count(*), 0, max(property_id) FROM listings
UNION ALL SELECT 'bookings', count(*), 0, max(booking_id) FROM bookings
UNION ALL SELECT 'reviews', count(*), 0, max(review_id) FROM reviews
"""

RELOAD_WITH_BOOKING_COUNTER_SQL = """
SELECT p.property_id, CAST(count(b.booking_id) AS INTEGER) AS booking_count
FROM listings p LEFT JOIN bookings b ON b.property_id = p.property_id GROUP BY p.property_id
"""

SAVE_AND_RELOAD_STATE_SQL = """
SELECT 'users' AS table_name, count(*) AS row_count, max(user_id) AS last_id, true AS content_equal FROM users
UNION ALL SELECT 'listings', count(*), max(property_id), true FROM listings
UNION ALL SELECT 'bookings', count(*), max(booking_id), true FROM bookings
UNION ALL SELECT 'reviews', count(*), max(review_id), true FROM reviews
"""

LISTING_FUNCTION_CALLS_SQL = """
WITH s AS (
  SELECT b.property_id, sum(r.rating) AS total, count(r.rating) AS n
  FROM reviews r JOIN bookings b ON r.booking_id = b.booking_id GROUP BY b.property_id
)
SELECT p.property_id,
       EXISTS (SELECT 1 FROM bookings b WHERE b.guest_id = p.host_id) AS host_active,
       CASE WHEN s.n > 0 THEN CAST(CAST((200 * CAST(s.total AS HUGEINT) + s.n) // (2 * s.n) AS DECIMAL(38,0))
                                   * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(3,2)) END AS avg_rating
FROM listings p LEFT JOIN s ON s.property_id = p.property_id
"""

LAB_DEMO_SESSION_SQL = """
WITH u AS (SELECT min(user_id) AS uid FROM users),
     l AS (SELECT min(property_id) AS pid FROM listings),
     s AS (
       SELECT sum(r.rating) AS total, count(r.rating) AS n
       FROM reviews r JOIN bookings b ON r.booking_id = b.booking_id WHERE b.property_id = (SELECT pid FROM l)
     )
SELECT 1 AS step,
       CASE WHEN EXISTS (SELECT 1 FROM bookings WHERE guest_id = (SELECT uid FROM u)) THEN 'true' ELSE 'false' END AS result
UNION ALL SELECT 2, CAST((SELECT max(booking_id) FROM bookings) + 1 AS VARCHAR)
UNION ALL SELECT 3, CAST((SELECT max(booking_id) FROM bookings) + 1 AS VARCHAR)
UNION ALL SELECT 4, CASE WHEN n > 0 THEN CAST(CAST(CAST((200 * CAST(total AS HUGEINT) + n) // (2 * n) AS DECIMAL(38,0))
                                   * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(3,2)) AS VARCHAR) ELSE 'null' END FROM s
UNION ALL SELECT 5, 'rating_out_of_range'
"""

CREATE_TABLES_SQL = """
SELECT 'users' AS table_name, 'user_id,name,email,phone,created_at' AS columns, count(*) AS row_count FROM users
UNION ALL SELECT 'listings', 'property_id,host_id,title,description,city,address,price_per_night,max_guests,booking_count',
       count(*) FROM listings
UNION ALL SELECT 'bookings', 'booking_id,property_id,guest_id,check_in,check_out,total_price,status', count(*) FROM bookings
UNION ALL SELECT 'reviews', 'review_id,booking_id,rating,comment,created_at', count(*) FROM reviews
"""

CHECK_PRIMARY_KEY_SQL = """
SELECT 'users' AS table_name, user_id AS row_id, CASE WHEN user_id IS NULL THEN 'not_null_violation' ELSE 'unique_violation' END AS error_code
FROM users WHERE user_id IS NULL OR user_id IN (SELECT user_id FROM users GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'listings', property_id, CASE WHEN property_id IS NULL THEN 'not_null_violation' ELSE 'unique_violation' END
FROM listings WHERE property_id IS NULL OR property_id IN (SELECT property_id FROM listings GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'bookings', booking_id, CASE WHEN booking_id IS NULL THEN 'not_null_violation' ELSE 'unique_violation' END
FROM bookings WHERE booking_id IS NULL OR booking_id IN (SELECT booking_id FROM bookings GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'reviews', review_id, CASE WHEN review_id IS NULL THEN 'not_null_violation' ELSE 'unique_violation' END
FROM reviews WHERE review_id IS NULL OR review_id IN (SELECT review_id FROM reviews GROUP BY 1 HAVING count(*) > 1)
"""
