"""Reports and views of the rental service, as lazy DataFrames.

Each report takes a :class:`~rentwise.schema.Db` and returns a DataFrame that Spark plans
as a whole; nothing is collected.  Reports over bookings and reviews aggregate per
listing first (map-side partial aggregation folds a hot listing into one row per task)
and only then join the much smaller per-listing result to listings.  Joins are left to
adaptive execution: it broadcasts a side it measures small and splits skewed partitions
otherwise.

Each report also has ``run_<report>(spark, tables_dir)``, which reads the stored tables
from ``tables_dir`` and runs it, and most have a reference query ``<REPORT>_SQL`` in
portable SQL over tables registered under their own names, used to test them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwise.functions.columns import exact_ratio, mean_six_places, mean_to_cents, sum_money
from rentwise.operators import sketches as _sketches
from rentwise.operators.together import most_shared
from rentwise.plans.sql_means import mean_int_2, mean_int_6, mean_money_6, ratio_2, ratio_6
from rentwise.schema import Db
from rentwise.sources.tables import load


# ---------------------------------------------------------------------------
# Per-listing building blocks


def bookings_per_listing(db: Db) -> DataFrame:
    """property_id, bookings (any status) and booked income (NULL if no priced booking)."""
    return db.bookings.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("bookings"), sum_money("total_price").alias("total_income")
    )


def reviews_with_listing(db: Db) -> DataFrame:
    """Reviews joined to their booking's listing id (reviews with NULL or unknown booking drop out)."""
    reviews = db.reviews.where(F.col("booking_id").isNotNull()).select("booking_id", "rating")
    return reviews.join(db.bookings.select("booking_id", "property_id"), "booking_id")


def ratings_per_listing(db: Db) -> DataFrame:
    """property_id, joined reviews, rating sum and count of non-null ratings."""
    return reviews_with_listing(db).groupBy("property_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum(F.col("rating").cast("bigint")).alias("rating_sum"),
        F.count("rating").alias("rating_count"),
    )


# ---------------------------------------------------------------------------
# Aggregates over listings


def properties_per_city(db: Db) -> DataFrame:
    """Listings per exact city value (NULL city is one group), largest count first."""
    return (
        db.listings.groupBy("city")
        .agg(F.count(F.lit(1)).alias("property_count"))
        .orderBy(F.desc("property_count"), F.asc_nulls_last("city"))
    )


PROPERTIES_PER_CITY_SQL = """
SELECT city, count(*) AS property_count FROM listings GROUP BY city ORDER BY property_count DESC
"""


def avg_price_per_city(db: Db) -> DataFrame:
    """Mean nightly price per exact city value, rounded half away from zero to 6 places."""
    return db.listings.groupBy("city").agg(mean_six_places("price_per_night").alias("avg_price"))


AVG_PRICE_PER_CITY_SQL = f"""
SELECT city, {mean_money_6('price_per_night')} AS avg_price FROM listings GROUP BY city
"""


def multi_property_cities(db: Db, more_than: int = 1) -> DataFrame:
    """Cities held by more than ``more_than`` listings (HAVING count(*) > n), column ``count``."""
    return db.listings.groupBy("city").count().where(F.col("count") > more_than)


MULTI_PROPERTY_CITIES_SQL = """
SELECT city, count(*) AS "count" FROM listings GROUP BY city HAVING count(*) > 1
"""


def top_cities_by_listings(db: Db, n: int = 5) -> DataFrame:
    """The ``n`` cities with most listings, ranked 1..n; ties by city in code-point order, NULL last."""
    top = (
        db.listings.groupBy("city")
        .agg(F.count(F.lit(1)).alias("property_count"))
        .orderBy(F.desc("property_count"), F.asc_nulls_last("city"))
        .limit(n)
    )
    # The ranking window runs over at most ``n`` rows.
    order = Window.orderBy(F.desc("property_count"), F.asc_nulls_last("city"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "city", "property_count")


TOP_CITIES_BY_LISTINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY property_count DESC, city ASC NULLS LAST) AS INTEGER) AS rank,
       city, property_count
FROM (SELECT city, count(*) AS property_count FROM listings GROUP BY city)
ORDER BY rank LIMIT 5
"""


def nonpositive_listing_values(db: Db) -> DataFrame:
    """Listings with a zero or negative price, or a non-null zero or negative guest capacity."""
    cond = (F.col("price_per_night") <= 0) | F.coalesce(F.col("max_guests") <= 0, F.lit(False))
    return db.listings.where(cond).select("property_id", "price_per_night", "max_guests")


NONPOSITIVE_LISTING_VALUES_SQL = """
SELECT property_id, price_per_night, max_guests FROM listings
WHERE price_per_night <= 0 OR (max_guests IS NOT NULL AND max_guests <= 0)
"""


# ---------------------------------------------------------------------------
# Revenue


def total_revenue(db: Db) -> DataFrame:
    """Sum of all booking prices, any status; always one row, NULL if nothing is priced."""
    return db.bookings.agg(sum_money("total_price").alias("total_revenue"))


TOTAL_REVENUE_SQL = """
SELECT CAST(sum(total_price) AS DECIMAL(20,2)) AS total_revenue FROM bookings
"""


def property_revenue(db: Db) -> DataFrame:
    """Booked income per title (view property_revenue): namesake listings merge into one row.

    Titles of listings without bookings are absent.
    """
    per_listing = bookings_per_listing(db)
    joined = db.listings.select("property_id", "title").join(per_listing, "property_id")
    return joined.groupBy("title").agg(F.sum("total_income").cast("decimal(20,2)").alias("total_income"))


PROPERTY_REVENUE_SQL = """
SELECT p.title, CAST(sum(b.total_price) AS DECIMAL(20,2)) AS total_income
FROM listings p JOIN bookings b ON p.property_id = b.property_id
GROUP BY p.title
"""


def listing_revenue_by_id(db: Db) -> DataFrame:
    """Bookings and booked income per listing id, so namesake listings stay apart."""
    per_listing = bookings_per_listing(db)
    return db.listings.select("property_id", "title").join(per_listing, "property_id", "left").select(
        "property_id",
        "title",
        F.coalesce(F.col("bookings"), F.lit(0)).cast("bigint").alias("bookings"),
        F.col("total_income").cast("decimal(20,2)").alias("total_income"),
    )


LISTING_REVENUE_BY_ID_SQL = """
SELECT p.property_id, p.title, count(b.booking_id) AS bookings,
       CAST(sum(b.total_price) AS DECIMAL(20,2)) AS total_income
FROM listings p LEFT JOIN bookings b ON p.property_id = b.property_id
GROUP BY p.property_id, p.title
"""


def revenue_by_status(db: Db) -> DataFrame:
    """Bookings and booked income per exact status text (NULL status is one row)."""
    return db.bookings.groupBy("status").agg(
        F.count(F.lit(1)).alias("bookings"), sum_money("total_price").alias("total_income")
    )


REVENUE_BY_STATUS_SQL = """
SELECT status, count(*) AS bookings, CAST(sum(total_price) AS DECIMAL(20,2)) AS total_income
FROM bookings GROUP BY status
"""


def monthly_checkin_revenue(db: Db) -> DataFrame:
    """Bookings and booked income per calendar month of check-in (first day of the month)."""
    return (
        db.bookings.groupBy(F.trunc("check_in", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("bookings"), sum_money("total_price").alias("total_income"))
    )


MONTHLY_CHECKIN_REVENUE_SQL = """
SELECT CAST(date_trunc('month', check_in) AS DATE) AS month, count(*) AS bookings,
       CAST(sum(total_price) AS DECIMAL(20,2)) AS total_income
FROM bookings GROUP BY 1
"""


# ---------------------------------------------------------------------------
# Ratings


def property_ratings(db: Db) -> DataFrame:
    """Mean review rating per title (view property_ratings), namesake listings merged.

    Titles with at least one joined review appear; the mean is NULL if all ratings are NULL.
    """
    per_listing = ratings_per_listing(db)
    joined = db.listings.select("property_id", "title").join(per_listing, "property_id")
    return joined.groupBy("title").agg(
        exact_ratio(F.sum("rating_sum"), F.sum("rating_count"), "decimal(14,6)").alias("avg_rating")
    )


PROPERTY_RATINGS_SQL = f"""
SELECT p.title, {mean_int_6('r.rating')} AS avg_rating
FROM listings p JOIN bookings b ON p.property_id = b.property_id
JOIN reviews r ON b.booking_id = r.booking_id
GROUP BY p.title
"""


def get_avg_rating(db: Db, ids: DataFrame | None = None) -> DataFrame:
    """Mean rating of each listing by id, rounded once to 2 places; NULL when unrated or unknown.

    ``ids`` (a ``property_id`` column) defaults to every stored listing.
    """
    per_listing = reviews_with_listing(db).groupBy("property_id").agg(mean_to_cents("rating").alias("avg_rating"))
    keys = ids if ids is not None else db.listings.select("property_id")
    return keys.join(per_listing, "property_id", "left").select("property_id", "avg_rating")


GET_AVG_RATING_SQL = f"""
SELECT p.property_id, s.avg_rating
FROM listings p LEFT JOIN (
  SELECT b.property_id, {mean_int_2('r.rating')} AS avg_rating
  FROM reviews r JOIN bookings b ON r.booking_id = b.booking_id
  GROUP BY b.property_id
) s ON p.property_id = s.property_id
"""


def namesake_title_ratings(db: Db) -> DataFrame:
    """Titles shared by two or more rated listings: merged mean against the per-listing means."""
    per_listing = db.listings.select("property_id", "title").join(ratings_per_listing(db), "property_id")
    per_listing = per_listing.withColumn(
        "listing_avg", exact_ratio("rating_sum", "rating_count", "decimal(3,2)")
    )
    return (
        per_listing.groupBy("title")
        .agg(
            F.count("listing_avg").alias("rated_listings"),
            exact_ratio(F.sum("rating_sum"), F.sum("rating_count"), "decimal(14,6)").alias("title_avg"),
            F.min("listing_avg").alias("min_listing_avg"),
            F.max("listing_avg").alias("max_listing_avg"),
        )
        .where(F.col("rated_listings") >= 2)
    )


NAMESAKE_TITLE_RATINGS_SQL = f"""
WITH per_listing AS (
  SELECT p.property_id, p.title, sum(r.rating) AS s, count(r.rating) AS n
  FROM listings p JOIN bookings b ON p.property_id = b.property_id
  JOIN reviews r ON b.booking_id = r.booking_id
  GROUP BY p.property_id, p.title
), rated AS (
  SELECT title, {ratio_2('s', 'n')} AS listing_avg, s, n FROM per_listing
)
SELECT title, count(listing_avg) AS rated_listings,
       {ratio_6('sum(s)', 'sum(n)')} AS title_avg,
       min(listing_avg) AS min_listing_avg, max(listing_avg) AS max_listing_avg
FROM rated GROUP BY title HAVING count(listing_avg) >= 2
"""


# ---------------------------------------------------------------------------
# Joins


def property_hosts(db: Db) -> DataFrame:
    """Listing details with the host's name (view property_hosts)."""
    hosts = db.users.select(F.col("user_id").alias("host_id"), F.col("name").alias("host_name"))
    return db.listings.join(hosts, "host_id").select("property_id", "title", "city", "price_per_night", "host_name")


PROPERTY_HOSTS_SQL = """
SELECT p.property_id, p.title, p.city, p.price_per_night, u.name AS host_name
FROM listings p JOIN users u ON p.host_id = u.user_id
"""


def guest_bookings(db: Db) -> DataFrame:
    """Each booking with its guest's name."""
    guests = db.users.select(F.col("user_id").alias("guest_id"), "name")
    return db.bookings.join(guests, "guest_id").select("name", "booking_id", "check_in", "check_out")


GUEST_BOOKINGS_SQL = """
SELECT u.name, b.booking_id, b.check_in, b.check_out FROM bookings b JOIN users u ON b.guest_id = u.user_id
"""


def property_owners(db: Db) -> DataFrame:
    """Each listing's title with its owner's name; repeated pairs stay repeated."""
    hosts = db.users.select(F.col("user_id").alias("host_id"), F.col("name").alias("host"))
    return db.listings.join(hosts, "host_id").select("title", "host")


PROPERTY_OWNERS_SQL = """
SELECT p.title, u.name AS host FROM listings p JOIN users u ON p.host_id = u.user_id
"""


def booking_reviews(db: Db) -> DataFrame:
    """Every booking with its review's rating and comment, or NULLs when it has none."""
    reviews = db.reviews.where(F.col("booking_id").isNotNull()).select("booking_id", "rating", "comment")
    return db.bookings.select("booking_id").join(reviews, "booking_id", "left")


BOOKING_REVIEWS_SQL = """
SELECT b.booking_id, r.rating, r.comment FROM bookings b LEFT JOIN reviews r ON b.booking_id = r.booking_id
"""


def property_review_join(db: Db) -> DataFrame:
    """Every review tied to its booking's listing: listing id, title, booking and rating."""
    return (
        reviews_with_listing(db)
        .join(db.listings.select("property_id", "title"), "property_id")
        .select("property_id", "title", "booking_id", "rating")
    )


PROPERTY_REVIEW_JOIN_SQL = """
SELECT p.property_id, p.title, r.booking_id, r.rating
FROM listings p JOIN bookings b ON p.property_id = b.property_id
JOIN reviews r ON b.booking_id = r.booking_id
"""


def unreviewed_bookings(db: Db) -> DataFrame:
    """Bookings that no review refers to (a review with a NULL rating still counts)."""
    reviewed = db.reviews.where(F.col("booking_id").isNotNull()).select("booking_id")
    return db.bookings.join(reviewed, "booking_id", "left_anti").select(
        "booking_id", "property_id", "guest_id", "check_out"
    )


UNREVIEWED_BOOKINGS_SQL = """
SELECT booking_id, property_id, guest_id, check_out FROM bookings b
WHERE NOT EXISTS (SELECT 1 FROM reviews r WHERE r.booking_id = b.booking_id)
"""


def unbooked_listings(db: Db) -> DataFrame:
    """Listings never booked, whatever a stale counter says."""
    return db.listings.join(db.bookings.select("property_id").distinct(), "property_id", "left_anti").select(
        "property_id", "title", "city", "price_per_night"
    )


UNBOOKED_LISTINGS_SQL = """
SELECT property_id, title, city, price_per_night FROM listings p
WHERE NOT EXISTS (SELECT 1 FROM bookings b WHERE b.property_id = p.property_id)
"""


def cancellation_rate_by_city(db: Db) -> DataFrame:
    """Share of each city's bookings whose status means cancelled, in any case and with any spaces around it."""
    cancelled = F.lower(F.trim("status")) == "cancelled"
    per_listing = db.bookings.groupBy("property_id").agg(F.count("*").alias("n"), F.count_if(cancelled).alias("c"))
    per_city = db.listings.select("property_id", "city").join(per_listing, "property_id").groupBy("city")
    totals = per_city.agg(F.sum("n").alias("bookings"), F.sum("c").alias("cancelled"))
    return totals.withColumn("cancellation_rate", exact_ratio("cancelled", "bookings", "decimal(7,6)"))


CANCELLATION_RATE_BY_CITY_SQL = f"""
SELECT city, count(*) AS bookings, CAST(sum(c) AS BIGINT) AS cancelled, CAST({mean_int_6('c')} AS DECIMAL(7,6)) AS cancellation_rate
FROM (SELECT p.city, CASE WHEN lower(trim(b.status)) = 'cancelled' THEN 1 ELSE 0 END AS c
      FROM listings p JOIN bookings b ON p.property_id = b.property_id)
GROUP BY city
"""


def review_delay(db: Db) -> DataFrame:
    """Mean days from check-out to the day of the review, per listing, over reviews not written before check-out."""
    stays = db.bookings.select("booking_id", "property_id", "check_out")
    days = F.date_diff(F.to_date("created_at"), "check_out")
    delays = db.reviews.select("booking_id", "created_at").join(stays, "booking_id").select("property_id", days.alias("days"))
    per_listing = delays.where("days >= 0").groupBy("property_id").agg(F.count("*").alias("reviews"), F.sum("days").alias("days"))
    return per_listing.select("property_id", "reviews", exact_ratio("days", "reviews", "decimal(14,6)").alias("avg_delay_days"))


REVIEW_DELAY_SQL = f"""
SELECT property_id, count(*) AS reviews, {mean_int_6('days')} AS avg_delay_days
FROM (SELECT b.property_id, CAST(r.created_at AS DATE) - b.check_out AS days FROM reviews r JOIN bookings b ON r.booking_id = b.booking_id)
WHERE days >= 0 GROUP BY property_id
"""


def host_self_bookings(db: Db) -> DataFrame:
    """Bookings whose guest is the host of the booked listing."""
    hosts = db.listings.select("property_id", "host_id")
    return (
        db.bookings.select("booking_id", "property_id", "guest_id")
        .join(hosts, "property_id")
        .where(F.col("guest_id") == F.col("host_id"))
        .select("booking_id", "property_id", "guest_id")
    )


HOST_SELF_BOOKINGS_SQL = """
SELECT b.booking_id, b.property_id, b.guest_id FROM bookings b JOIN listings p ON b.property_id = p.property_id
WHERE b.guest_id = p.host_id
"""


def reversed_stay_bookings(db: Db) -> DataFrame:
    """Bookings whose check-out is not after check-in, with the (zero or negative) nights."""
    return db.bookings.where(F.col("check_out") <= F.col("check_in")).select(
        "booking_id", "check_in", "check_out", F.datediff("check_out", "check_in").cast("int").alias("nights")
    )


REVERSED_STAY_BOOKINGS_SQL = """
SELECT booking_id, check_in, check_out, CAST(check_out - check_in AS INTEGER) AS nights
FROM bookings WHERE check_out <= check_in
"""


def overlapping_stays(db: Db) -> DataFrame:
    """Bookings whose stay overlaps another booking of the same listing (double bookings).

    Stays are half-open day ranges [check_in, check_out); reversed and zero-night stays
    are empty and overlap nothing.  ``overlaps`` counts the other bookings a stay overlaps.
    For a stay a, the others overlapping it are those starting before a ends minus those
    ending by the time a starts (minus a itself), so two running counts per listing and
    day give the answer without pairing bookings: the running window holds one row per
    listing and calendar day, however many bookings a hot listing has.
    """
    stays = db.bookings.where(F.col("check_in") < F.col("check_out")).select(
        "booking_id", "property_id", "check_in", "check_out"
    )
    ins = stays.groupBy("property_id", F.col("check_in").alias("day")).agg(F.count(F.lit(1)).alias("_ins"))
    outs = stays.groupBy("property_id", F.col("check_out").alias("day")).agg(F.count(F.lit(1)).alias("_outs"))
    days = ins.join(outs, ["property_id", "day"], "full").fillna(0, ["_ins", "_outs"])
    by_day = Window.partitionBy("property_id").orderBy("day")
    running = days.select(
        "property_id",
        "day",
        (F.sum("_ins").over(by_day.rowsBetween(Window.unboundedPreceding, -1))).alias("_ins_before"),
        F.sum("_outs").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("_outs_upto"),
    )
    started_before_end = running.select(
        "property_id", F.col("day").alias("check_out"), F.coalesce("_ins_before", F.lit(0)).alias("_started")
    )
    ended_by_start = running.select("property_id", F.col("day").alias("check_in"), F.col("_outs_upto").alias("_ended"))
    counted = stays.join(started_before_end, ["property_id", "check_out"]).join(
        ended_by_start, ["property_id", "check_in"]
    )
    return counted.select(
        "booking_id", "property_id", "check_in", "check_out",
        (F.col("_started") - F.col("_ended") - F.lit(1)).cast("bigint").alias("overlaps"),
    ).where(F.col("overlaps") > 0)


OVERLAPPING_STAYS_SQL = """
WITH s AS (SELECT booking_id, property_id, check_in, check_out FROM bookings WHERE check_in < check_out)
SELECT a.booking_id, a.property_id, a.check_in, a.check_out, count(*) AS overlaps
FROM s a JOIN s b ON a.property_id = b.property_id AND a.booking_id <> b.booking_id
 AND b.check_in < a.check_out AND a.check_in < b.check_out
GROUP BY a.booking_id, a.property_id, a.check_in, a.check_out
"""


def booking_price_mismatch(db: Db) -> DataFrame:
    """Priced bookings whose total differs from nights times the listing's current nightly price.

    No rule ties the two (the booking procedure stores no price, and prices change later),
    so this only reports.  ``expected_price`` is nights times price_per_night; stays of zero
    or negative nights expect zero or less.
    """
    listings = db.listings.select("property_id", "price_per_night")
    nights = F.datediff("check_out", "check_in")
    return (
        db.bookings.where(F.col("total_price").isNotNull())
        .select("booking_id", "property_id", "total_price", nights.alias("nights"))
        .join(listings, "property_id")
        .withColumn("expected_price", (F.col("nights") * F.col("price_per_night")).cast("decimal(20,2)"))
        .where(F.col("total_price") != F.col("expected_price"))
        .select("booking_id", "property_id", F.col("nights").cast("int").alias("nights"), "total_price", "expected_price")
    )


BOOKING_PRICE_MISMATCH_SQL = """
SELECT b.booking_id, b.property_id, CAST(b.check_out - b.check_in AS INTEGER) AS nights, b.total_price,
       CAST((b.check_out - b.check_in) * p.price_per_night AS DECIMAL(20,2)) AS expected_price
FROM bookings b JOIN listings p ON p.property_id = b.property_id
WHERE b.total_price IS NOT NULL AND b.total_price <> CAST((b.check_out - b.check_in) * p.price_per_night AS DECIMAL(20,2))
"""


def listing_occupancy_by_month(db: Db) -> DataFrame:
    """Nights booked per listing and calendar month, each stay's nights counted in their own month.

    A stay's nights are the days from check_in up to the day before check_out; a stay is
    split into the months it touches (a short list per stay), so no night-by-night rows are
    made.  Reversed and zero-night stays add nothing.  ``stays`` counts bookings with at
    least one night in the month.
    """
    stays = db.bookings.where(F.col("check_in") < F.col("check_out")).select("property_id", "check_in", "check_out")
    months = F.sequence(
        F.trunc("check_in", "month"), F.trunc(F.date_sub("check_out", 1), "month"), F.expr("INTERVAL 1 MONTH")
    )
    per_month = stays.select("property_id", "check_in", "check_out", F.explode(months).alias("month"))
    start = F.greatest(F.col("check_in"), F.col("month"))
    end = F.least(F.col("check_out"), F.add_months("month", 1))
    return per_month.groupBy("property_id", "month").agg(
        F.sum(F.datediff(end, start)).cast("bigint").alias("nights"),
        F.count(F.lit(1)).alias("stays"),
    )


LISTING_OCCUPANCY_BY_MONTH_SQL = """
WITH s AS (SELECT property_id, check_in, check_out FROM bookings WHERE check_in < check_out),
     m AS (SELECT property_id, check_in, check_out,
                  unnest(generate_series(CAST(date_trunc('month', check_in) AS DATE),
                                         CAST(date_trunc('month', check_out - 1) AS DATE), INTERVAL 1 MONTH)) AS month
           FROM s)
SELECT property_id, CAST(month AS DATE) AS month,
       CAST(sum(least(check_out, CAST(month + INTERVAL 1 MONTH AS DATE)) - greatest(check_in, CAST(month AS DATE))) AS BIGINT) AS nights,
       count(*) AS stays
FROM m GROUP BY property_id, month
"""


def guest_repeat_stays(db: Db) -> DataFrame:
    """Guests who booked the same listing more than once, with their number of stays there."""
    return (
        db.bookings.groupBy("guest_id", "property_id")
        .agg(F.count(F.lit(1)).alias("stays"))
        .where(F.col("stays") > 1)
    )


GUEST_REPEAT_STAYS_SQL = """
SELECT guest_id, property_id, count(*) AS stays FROM bookings GROUP BY guest_id, property_id HAVING count(*) > 1
"""


# ---------------------------------------------------------------------------
# Users


def guest_booking_count(db: Db, ids: DataFrame | None = None) -> DataFrame:
    """Bookings each user made as a guest; 0 when none.  ``ids`` defaults to every user."""
    counts = db.bookings.groupBy(F.col("guest_id").alias("user_id")).agg(F.count(F.lit(1)).alias("booking_count"))
    keys = ids if ids is not None else db.users.select("user_id")
    return keys.join(counts, "user_id", "left").select(
        "user_id", F.coalesce(F.col("booking_count"), F.lit(0)).cast("bigint").alias("booking_count")
    )


GUEST_BOOKING_COUNT_SQL = """
SELECT u.user_id, count(b.booking_id) AS booking_count
FROM users u LEFT JOIN bookings b ON b.guest_id = u.user_id GROUP BY u.user_id
"""


def is_user_active(db: Db, ids: DataFrame | None = None) -> DataFrame:
    """True when the user has any booking as a guest; false (never NULL) otherwise."""
    guests = db.bookings.select(F.col("guest_id").alias("user_id")).distinct().withColumn("_active", F.lit(True))
    keys = ids if ids is not None else db.users.select("user_id")
    return keys.join(guests, "user_id", "left").select(
        "user_id", F.coalesce(F.col("_active"), F.lit(False)).alias("is_active")
    )


IS_USER_ACTIVE_SQL = """
SELECT u.user_id, EXISTS (SELECT 1 FROM bookings b WHERE b.guest_id = u.user_id) AS is_active FROM users u
"""


def guest_activity_summary(db: Db) -> DataFrame:
    """Per user: bookings made, nights booked, amount spent, first and last check-in."""
    per_guest = db.bookings.groupBy(F.col("guest_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum(F.datediff("check_out", "check_in").cast("bigint")).alias("nights"),
        sum_money("total_price").alias("spent"),
        F.min("check_in").alias("first_check_in"),
        F.max("check_in").alias("last_check_in"),
    )
    return db.users.select("user_id").join(per_guest, "user_id", "left").select(
        "user_id",
        F.coalesce(F.col("bookings"), F.lit(0)).cast("bigint").alias("bookings"),
        F.coalesce(F.col("nights"), F.lit(0)).cast("bigint").alias("nights"),
        "spent",
        "first_check_in",
        "last_check_in",
        (F.coalesce(F.col("bookings"), F.lit(0)) > 0).alias("is_active"),
    )


GUEST_ACTIVITY_SUMMARY_SQL = """
SELECT u.user_id, count(b.booking_id) AS bookings,
       CAST(coalesce(sum(b.check_out - b.check_in), 0) AS BIGINT) AS nights,
       CAST(sum(b.total_price) AS DECIMAL(20,2)) AS spent,
       min(b.check_in) AS first_check_in, max(b.check_in) AS last_check_in,
       count(b.booking_id) > 0 AS is_active
FROM users u LEFT JOIN bookings b ON b.guest_id = u.user_id GROUP BY u.user_id
"""


def inactive_users(db: Db) -> DataFrame:
    """Users who neither booked as a guest nor listed a property."""
    guests = db.bookings.select(F.col("guest_id").alias("user_id")).distinct()
    hosts = db.listings.select(F.col("host_id").alias("user_id")).distinct()
    return (
        db.users.join(guests, "user_id", "left_anti")
        .join(hosts, "user_id", "left_anti")
        .select("user_id", "email", "created_at")
    )


INACTIVE_USERS_SQL = """
SELECT user_id, email, created_at FROM users u
WHERE NOT EXISTS (SELECT 1 FROM bookings b WHERE b.guest_id = u.user_id)
  AND NOT EXISTS (SELECT 1 FROM listings p WHERE p.host_id = u.user_id)
"""


def undeletable_users(db: Db) -> DataFrame:
    """Users still referred to by a listing (as host) or a booking (as guest)."""
    listing_refs = db.listings.groupBy(F.col("host_id").alias("user_id")).agg(F.count(F.lit(1)).alias("listing_refs"))
    booking_refs = db.bookings.groupBy(F.col("guest_id").alias("user_id")).agg(F.count(F.lit(1)).alias("booking_refs"))
    out = (
        db.users.select("user_id")
        .join(listing_refs, "user_id", "left")
        .join(booking_refs, "user_id", "left")
        .select(
            "user_id",
            F.coalesce(F.col("listing_refs"), F.lit(0)).cast("bigint").alias("listing_refs"),
            F.coalesce(F.col("booking_refs"), F.lit(0)).cast("bigint").alias("booking_refs"),
        )
    )
    return out.where((F.col("listing_refs") > 0) | (F.col("booking_refs") > 0)).select(
        "user_id",
        (F.col("listing_refs") > 0).alias("as_host"),
        (F.col("booking_refs") > 0).alias("as_guest"),
        "listing_refs",
        "booking_refs",
    )


UNDELETABLE_USERS_SQL = """
WITH l AS (SELECT host_id AS user_id, count(*) AS n FROM listings GROUP BY host_id),
     b AS (SELECT guest_id AS user_id, count(*) AS n FROM bookings GROUP BY guest_id)
SELECT u.user_id, coalesce(l.n, 0) > 0 AS as_host, coalesce(b.n, 0) > 0 AS as_guest,
       coalesce(l.n, 0) AS listing_refs, coalesce(b.n, 0) AS booking_refs
FROM users u LEFT JOIN l ON l.user_id = u.user_id LEFT JOIN b ON b.user_id = u.user_id
WHERE coalesce(l.n, 0) > 0 OR coalesce(b.n, 0) > 0
"""


# ---------------------------------------------------------------------------
# Portfolios and markets


def _listing_facts(db: Db) -> DataFrame:
    """One row per listing: its attributes with booking and rating partial aggregates."""
    return (
        db.listings.select("property_id", "host_id", "city", "price_per_night")
        .join(bookings_per_listing(db), "property_id", "left")
        .join(ratings_per_listing(db), "property_id", "left")
    )


def city_market_summary(db: Db) -> DataFrame:
    """Per exact city: listings, mean price, bookings, booked income and mean rating."""
    return _listing_facts(db).groupBy("city").agg(
        F.count(F.lit(1)).alias("listings"),
        mean_six_places("price_per_night").alias("avg_price"),
        F.coalesce(F.sum("bookings"), F.lit(0)).cast("bigint").alias("bookings"),
        F.sum("total_income").cast("decimal(20,2)").alias("total_income"),
        exact_ratio(F.sum("rating_sum"), F.sum("rating_count"), "decimal(14,6)").alias("avg_rating"),
    )


CITY_MARKET_SUMMARY_SQL = f"""
WITH l AS (SELECT city, count(*) AS listings, {mean_money_6('price_per_night')} AS avg_price
           FROM listings GROUP BY city),
     b AS (SELECT p.city, count(*) AS bookings, CAST(sum(b.total_price) AS DECIMAL(20,2)) AS total_income
           FROM listings p JOIN bookings b ON p.property_id = b.property_id GROUP BY p.city),
     r AS (SELECT p.city, {mean_int_6('r.rating')} AS avg_rating
           FROM listings p JOIN bookings b ON p.property_id = b.property_id
           JOIN reviews r ON r.booking_id = b.booking_id GROUP BY p.city)
SELECT l.city, l.listings, l.avg_price, coalesce(b.bookings, 0) AS bookings, b.total_income, r.avg_rating
FROM l LEFT JOIN b ON l.city IS NOT DISTINCT FROM b.city LEFT JOIN r ON l.city IS NOT DISTINCT FROM r.city
"""


def host_portfolio(db: Db) -> DataFrame:
    """Per host: listings owned, bookings received, booked income and mean rating."""
    per_host = _listing_facts(db).groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.coalesce(F.sum("bookings"), F.lit(0)).cast("bigint").alias("bookings"),
        F.sum("total_income").cast("decimal(20,2)").alias("total_income"),
        exact_ratio(F.sum("rating_sum"), F.sum("rating_count"), "decimal(14,6)").alias("avg_rating"),
    )
    names = db.users.select(F.col("user_id").alias("host_id"), F.col("name").alias("host_name"))
    return per_host.join(names, "host_id").select(
        "host_id", "host_name", "listings", "bookings", "total_income", "avg_rating"
    )


HOST_PORTFOLIO_SQL = f"""
WITH l AS (SELECT host_id, count(*) AS listings FROM listings GROUP BY host_id),
     b AS (SELECT p.host_id, count(*) AS bookings, CAST(sum(b.total_price) AS DECIMAL(20,2)) AS total_income
           FROM listings p JOIN bookings b ON p.property_id = b.property_id GROUP BY p.host_id),
     r AS (SELECT p.host_id, {mean_int_6('r.rating')} AS avg_rating
           FROM listings p JOIN bookings b ON p.property_id = b.property_id
           JOIN reviews r ON r.booking_id = b.booking_id GROUP BY p.host_id)
SELECT l.host_id, u.name AS host_name, l.listings, coalesce(b.bookings, 0) AS bookings, b.total_income, r.avg_rating
FROM l JOIN users u ON u.user_id = l.host_id
LEFT JOIN b ON b.host_id = l.host_id LEFT JOIN r ON r.host_id = l.host_id
"""


def stale_booking_counts(db: Db) -> DataFrame:
    """Listings whose stored counter is NULL or differs from their number of bookings."""
    actual = db.bookings.groupBy("property_id").agg(F.count(F.lit(1)).alias("actual_count"))
    joined = db.listings.select("property_id", "booking_count").join(actual, "property_id", "left")
    joined = joined.withColumn("actual_count", F.coalesce(F.col("actual_count"), F.lit(0)).cast("bigint"))
    return joined.where(
        F.col("booking_count").isNull() | (F.col("booking_count") != F.col("actual_count"))
    ).select("property_id", F.col("booking_count").alias("stored_count"), "actual_count")


STALE_BOOKING_COUNTS_SQL = """
SELECT p.property_id, p.booking_count AS stored_count, count(b.booking_id) AS actual_count
FROM listings p LEFT JOIN bookings b ON b.property_id = p.property_id
GROUP BY p.property_id, p.booking_count
HAVING p.booking_count IS NULL OR p.booking_count <> count(b.booking_id)
"""


def guest_retention_cohorts(db: Db) -> DataFrame:
    """Guests by the month of their first stay, and how many of them stay again in each later month.

    A guest's months are gathered in one aggregate, at most one entry a calendar month, so
    guests with very many bookings stay small.
    """
    months = db.bookings.groupBy("guest_id").agg(F.collect_set(F.trunc("check_in", "month")).alias("months"))
    stays = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    counts = stays.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("guests"))
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    # All guests of a cohort stay in its first month.  The window holds a row per month.
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("guests"))).over(Window.partitionBy("cohort_month"))
    sized = counts.withColumn("cohort_size", size)
    return sized.select(
        "cohort_month", later.cast("int").alias("months_later"), "cohort_size", "guests",
        exact_ratio("guests", "cohort_size", "decimal(7,6)").alias("retention"),
    )


GUEST_RETENTION_COHORTS_SQL = """
WITH firsts AS (SELECT guest_id, date_trunc('month', min(check_in))::DATE AS cohort_month FROM bookings GROUP BY guest_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month),
counts AS (
    SELECT cohort_month, date_diff('month', cohort_month, date_trunc('month', check_in)::DATE) AS months_later,
           count(DISTINCT guest_id) AS guests
    FROM bookings JOIN firsts USING (guest_id) GROUP BY ALL)
SELECT cohort_month, CAST(months_later AS INTEGER) AS months_later, cohort_size, guests,
       CAST(CAST((2000000 * guests + cohort_size) // (2 * cohort_size) AS DECIMAL(20,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(7,6)) AS retention
FROM counts JOIN sizes USING (cohort_month)
"""


def listing_free_periods(db: Db) -> DataFrame:
    """The free periods between the stays of each listing; overlapping stays count as one.

    Cancelled bookings and those without a night take nothing.  Stays are first reduced to
    the latest check-out for each day of check-in, so the window holds at most one row a
    calendar day, however often a listing is booked.
    """
    cancelled = F.coalesce(F.lower(F.trim("status")) == "cancelled", F.lit(False))
    taken = db.bookings.where((F.col("check_out") > F.col("check_in")) & ~cancelled)
    days = taken.groupBy("property_id", "check_in").agg(F.max("check_out").alias("check_out"))
    earlier = Window.partitionBy("property_id").orderBy("check_in").rowsBetween(Window.unboundedPreceding, -1)
    gaps = days.withColumn("free_from", F.max("check_out").over(earlier)).where("check_in > free_from")
    return gaps.select("property_id", "free_from", F.col("check_in").alias("free_until"), F.datediff("check_in", "free_from").alias("nights"))


LISTING_FREE_PERIODS_SQL = """
WITH taken AS (
    SELECT DISTINCT property_id, CAST(unnest(range(check_in::TIMESTAMP, check_out::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS night
    FROM bookings WHERE check_out > check_in AND coalesce(lower(trim(status)), '') <> 'cancelled'),
followed AS (SELECT *, lead(night) OVER (PARTITION BY property_id ORDER BY night) AS later FROM taken)
SELECT property_id, night + 1 AS free_from, later AS free_until, CAST(later - night - 1 AS INTEGER) AS nights
FROM followed WHERE later - night > 1
"""


def review_word_ratings(db: Db) -> DataFrame:
    """Each word of the review comments, with the number and mean rating of the reviews that use it."""
    rated = db.reviews.where("comment is not null and rating is not null")
    found = F.transform(F.regexp_extract_all("comment", F.lit(r"\p{L}+"), F.lit(0)), F.lower)
    uses = rated.select("rating", F.explode(F.array_distinct(found)).alias("word"))
    return uses.groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), mean_six_places("rating").alias("avg_rating"))


REVIEW_WORD_RATINGS_SQL = f"""
WITH found AS (
    SELECT rating, unnest(list_distinct(list_transform(regexp_extract_all(comment, '\\p{{L}}+'), lambda w: lower(w)))) AS word
    FROM reviews WHERE comment IS NOT NULL AND rating IS NOT NULL)
SELECT word, count(*) AS reviews, {mean_int_6("rating")} AS avg_rating FROM found GROUP BY word
"""


def latest_booking(db: Db, n: int = 1) -> DataFrame:
    """The whole booking row(s) with the highest booking id (a top-k, not a full sort)."""
    return db.bookings.orderBy(F.desc("booking_id")).limit(n)


LATEST_BOOKING_SQL = """
SELECT * FROM bookings ORDER BY booking_id DESC LIMIT 1
"""


# ---------------------------------------------------------------------------
# Suggestions

GUEST_SLICE = 1000  # listings of one guest that are handed on in one row
LISTING_BLOCKS, BLOCK_BOOKINGS = 64, 1_000_000  # blocks of listings at least; bookings for each block beyond that


def listings_booked_together(db: Db, top: int = 10) -> DataFrame:
    """For each listing, the ``top`` other listings that share the most guests with it.

    Two listings share a guest who has at least one booking of each.  Ties go to the smaller
    id.  Pairs of listings are far more than bookings, so they are never shuffled: listings
    are dealt into blocks, each guest's listings go once to every block that holds one of
    them, and a block counts the pairs of one listing after the other.
    """
    blocks = max(LISTING_BLOCKS, -(-db.bookings.count() // BLOCK_BOOKINGS))
    stays = db.bookings.where("guest_id is not null and property_id is not null")
    guests = stays.groupBy("guest_id").agg(F.array_sort(F.collect_set(F.col("property_id").cast("bigint"))).alias("booked")).where(F.size("booked") > 1)

    def block(listing: Column) -> Column:
        return F.pmod(F.xxhash64(listing), F.lit(blocks))

    met = guests.select("booked", F.explode(F.array_distinct(F.transform("booked", block))).alias("block"))
    met = met.withColumn("held", F.filter("booked", lambda listing: block(listing) == F.col("block")))
    starts = F.sequence(F.lit(1), F.size("booked"), F.lit(GUEST_SLICE))
    met = met.select("block", "held", "booked", F.explode(starts).alias("start"))
    met = met.select("block", "held", F.slice("booked", F.col("start"), GUEST_SLICE).alias("others"))
    kind = db.bookings.schema["property_id"].dataType.simpleString()
    found = met.groupBy("block").applyInArrow(
        lambda table: most_shared(table, top), "property_id bigint, rank int, other_property_id bigint, shared_guests bigint"
    )
    return found.withColumns({c: F.col(c).cast(kind) for c in ("property_id", "other_property_id")})


LISTINGS_BOOKED_TOGETHER_SQL = """
WITH s AS (SELECT DISTINCT guest_id, property_id FROM bookings),
     p AS (SELECT x.property_id, y.property_id AS other_property_id, count(*) AS shared_guests
           FROM s x JOIN s y ON x.guest_id = y.guest_id AND x.property_id <> y.property_id GROUP BY 1, 2)
SELECT property_id, CAST(rank AS INTEGER) AS rank, other_property_id, shared_guests
FROM (SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY shared_guests DESC, other_property_id) AS rank FROM p)
WHERE rank <= 10
"""


# ---------------------------------------------------------------------------
# Statements


def host_income_statements(db: Db) -> DataFrame:
    """Per host and calendar month: bookings with a part in it, and their income.

    A booking's total is earned evenly over its nights, rounded to cents after each, so
    that its parts in several months add up to the total.  A booking without a night counts
    in the month of its check-in.  Parts are summed per listing before listings meet hosts.
    """
    nights = F.greatest(F.datediff("check_out", "check_in"), F.lit(1)).cast("bigint")
    last_night = F.greatest(F.date_sub("check_out", 1), F.col("check_in"))
    months = F.sequence(F.trunc("check_in", "month"), F.trunc(last_night, "month"), F.expr("interval 1 month"))
    priced = db.bookings.where("total_price is not null").select(
        "property_id", "check_in", nights.alias("nights"), (F.col("total_price") * 100).cast("bigint").alias("cents"), F.explode(months).alias("month")
    )

    def earned(until):
        """Cents earned with the nights before ``until``, rounded half away from zero."""
        spent = F.greatest(F.lit(0), F.least(F.datediff(until, "check_in"), F.col("nights")))
        rounded = F.call_function("div", F.abs("cents") * spent * 2 + F.col("nights"), F.col("nights") * 2)
        return F.when(F.col("cents") < 0, -rounded).otherwise(rounded)

    part = earned(F.add_months("month", 1)) - earned(F.col("month"))
    per_listing = priced.groupBy("property_id", "month").agg(F.count(F.lit(1)).alias("bookings"), F.sum(part).alias("cents"))
    per_host = per_listing.join(db.listings.select("property_id", "host_id"), "property_id").groupBy("host_id", "month")
    income = (F.sum("cents").cast("decimal(20,0)") / 100).cast("decimal(20,2)")
    return per_host.agg(F.sum("bookings").alias("bookings"), income.alias("income"))


HOST_INCOME_STATEMENTS_SQL = """
WITH b AS (
  SELECT booking_id, host_id, check_in, greatest(check_out - check_in, 1) AS n, CAST(total_price * 100 AS HUGEINT) AS cents
  FROM bookings JOIN listings USING (property_id) WHERE total_price IS NOT NULL
), nights AS (
  SELECT *, unnest(range(1, n + 1)) AS k FROM b
), earned AS (
  SELECT *, sign(cents) * ((2 * abs(cents) * k + n) // (2 * n)) - sign(cents) * ((2 * abs(cents) * (k - 1) + n) // (2 * n)) AS part FROM nights
)
SELECT host_id, CAST(date_trunc('month', check_in + CAST(k - 1 AS INTEGER)) AS DATE) AS month,
       count(DISTINCT booking_id) AS bookings, CAST(CAST(sum(part) AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(20,2)) AS income
FROM earned GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------
# Runners: read the stored tables from a folder and run one report.


def _runner(report):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return report(load(spark, tables_dir))

    run.__name__ = f"run_{report.__name__}"
    run.__doc__ = f"Reads the stored tables from ``tables_dir`` and runs :func:`{report.__name__}`."
    return run


run_properties_per_city = _runner(properties_per_city)
run_avg_price_per_city = _runner(avg_price_per_city)
run_multi_property_cities = _runner(multi_property_cities)
run_top_cities_by_listings = _runner(top_cities_by_listings)
run_nonpositive_listing_values = _runner(nonpositive_listing_values)
run_total_revenue = _runner(total_revenue)
run_property_revenue = _runner(property_revenue)
run_listing_revenue_by_id = _runner(listing_revenue_by_id)
run_revenue_by_status = _runner(revenue_by_status)
run_monthly_checkin_revenue = _runner(monthly_checkin_revenue)
run_property_ratings = _runner(property_ratings)
run_get_avg_rating = _runner(get_avg_rating)
run_namesake_title_ratings = _runner(namesake_title_ratings)
run_property_hosts = _runner(property_hosts)
run_guest_bookings = _runner(guest_bookings)
run_property_owners = _runner(property_owners)
run_booking_reviews = _runner(booking_reviews)
run_property_review_join = _runner(property_review_join)
run_unreviewed_bookings = _runner(unreviewed_bookings)
run_unbooked_listings = _runner(unbooked_listings)
run_host_self_bookings = _runner(host_self_bookings)
run_cancellation_rate_by_city = _runner(cancellation_rate_by_city)
run_review_delay = _runner(review_delay)
run_reversed_stay_bookings = _runner(reversed_stay_bookings)
run_overlapping_stays = _runner(overlapping_stays)
run_booking_price_mismatch = _runner(booking_price_mismatch)
run_listing_occupancy_by_month = _runner(listing_occupancy_by_month)
run_guest_repeat_stays = _runner(guest_repeat_stays)
run_guest_booking_count = _runner(guest_booking_count)
run_is_user_active = _runner(is_user_active)
run_guest_activity_summary = _runner(guest_activity_summary)
run_inactive_users = _runner(inactive_users)
run_undeletable_users = _runner(undeletable_users)
run_city_market_summary = _runner(city_market_summary)
run_host_portfolio = _runner(host_portfolio)
run_stale_booking_counts = _runner(stale_booking_counts)
run_guest_retention_cohorts = _runner(guest_retention_cohorts)
run_listing_free_periods = _runner(listing_free_periods)
run_review_word_ratings = _runner(review_word_ratings)
run_latest_booking = _runner(latest_booking)
run_listings_booked_together = _runner(listings_booked_together)
run_host_income_statements = _runner(host_income_statements)


# ---------------------------------------------------------------------------
# Approximate aggregates (the sketches are in rentwise.operators.sketches).

run_approx_distinct_guests_per_listing = _runner(_sketches.approx_distinct_guests_per_listing)
run_approx_median_price_per_city = _runner(_sketches.approx_median_price_per_city)
run_heavy_hitter_listings = _runner(_sketches.heavy_hitter_listings)

HEAVY_HITTER_LISTINGS_SQL = """
SELECT property_id, CAST(count(*) AS DOUBLE) AS est_bookings FROM bookings GROUP BY property_id
HAVING count(*) * 100 >= (SELECT count(*) FROM bookings)
"""
