"""The service's views and scalar functions, defined in Spark SQL by name.

They are defined over the table names ``users``, ``listings``, ``bookings`` and
``reviews`` (see :func:`rentwise.sources.tables.register_tables`).  Because they are SQL
text, each read resolves the tables registered at that moment, so they follow writes
without being redefined.  Spark inlines the functions and turns their subqueries into
joins (an existence join for ``is_user_active``, an aggregate joined by key for
``get_avg_rating``), so calling them for every row of a table is one set-based plan.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# True when the user has at least one booking as a guest; false for unknown or NULL ids.
IS_USER_ACTIVE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION is_user_active(u_id BIGINT) RETURNS BOOLEAN
RETURN EXISTS (SELECT 1 FROM (SELECT DISTINCT guest_id FROM bookings) b WHERE b.guest_id = u_id)
"""

# Mean rating of the listing's reviews, rounded once to two places; NULL when unrated.
GET_AVG_RATING_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION get_avg_rating(p_id BIGINT) RETURNS DECIMAL(3,2)
RETURN (
  SELECT CAST(CAST(sum(CAST(r.rating AS BIGINT)) AS DECIMAL(20,0)) / CAST(count(r.rating) AS DECIMAL(20,0)) AS DECIMAL(3,2))
  FROM reviews r JOIN bookings b ON r.booking_id = b.booking_id
  WHERE b.property_id = p_id
)
"""

PROPERTY_HOSTS_VIEW = """
CREATE OR REPLACE TEMPORARY VIEW property_hosts AS
SELECT p.property_id, p.title, p.city, p.price_per_night, u.name AS host_name
FROM listings p JOIN users u ON p.host_id = u.user_id
"""

# Income and ratings are summed per listing before titles merge namesakes, so a listing with
# very many bookings reaches the join as one row.
PROPERTY_REVENUE_VIEW = """
CREATE OR REPLACE TEMPORARY VIEW property_revenue AS
WITH income AS (SELECT property_id, sum(total_price) AS booked FROM bookings GROUP BY property_id)
SELECT title, CAST(sum(booked) AS DECIMAL(20,2)) AS total_income
FROM income JOIN listings USING (property_id)
GROUP BY title
"""

PROPERTY_RATINGS_VIEW = """
CREATE OR REPLACE TEMPORARY VIEW property_ratings AS
WITH rated AS (
  SELECT property_id, sum(CAST(rating AS BIGINT)) AS points, count(rating) AS ratings
  FROM bookings JOIN reviews USING (booking_id)
  GROUP BY property_id
)
SELECT title,
       CAST(CAST(sum(points) AS DECIMAL(20,0)) / CAST(nullif(sum(ratings), 0) AS DECIMAL(20,0)) AS DECIMAL(14,6)) AS avg_rating
FROM rated JOIN listings USING (property_id)
GROUP BY title
"""

# Both functions called for every stored listing.
LISTING_FUNCTION_CALLS_QUERY = """
SELECT property_id, is_user_active(host_id) AS host_active, get_avg_rating(property_id) AS avg_rating
FROM listings
"""


def register_functions(spark: SparkSession) -> None:
    """Defines (or replaces) ``is_user_active`` and ``get_avg_rating`` for SQL use."""
    spark.sql(IS_USER_ACTIVE_FUNCTION)
    spark.sql(GET_AVG_RATING_FUNCTION)


def register_views(spark: SparkSession) -> None:
    """Defines (or replaces) the three stored views by name."""
    for statement in (PROPERTY_HOSTS_VIEW, PROPERTY_REVENUE_VIEW, PROPERTY_RATINGS_VIEW):
        spark.sql(statement)
