"""Approximate aggregates over bookings and listings.

Each is a mergeable sketch that Spark builds partially on every task and merges after
the shuffle, so a hot listing or city costs one small sketch per task, never a group
gathered in one place:

* distinct guests per listing: HyperLogLog sketches that start small and grow with the number
  of guests (``hll_sketch_agg``), so that very many listings with few guests need little memory;
* median price per city: Greenwald-Khanna quantile summaries (``percentile_approx``);
* heavy-hitter listings: counts per listing with map-side combining, compared with the
  total through a scalar subquery (the counts are exact, so the error bound holds trivially).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.schema import Db

# Relative standard deviation of the distinct-count sketch: 1% (2^14 registers), so
# about 95% of estimates are within 2% and small groups are counted almost exactly.
DISTINCT_RSD = 0.01

# Quantile summary accuracy: rank error at most n / 10000 positions.
QUANTILE_ACCURACY = 10000


def approx_distinct_guests_per_listing(db: Db, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct guests per booked listing."""
    registers = min(max(math.ceil(2 * math.log2(1.106 / rsd)), 4), 21)  # as a power of two
    return db.bookings.groupBy("property_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("guest_id", registers)).cast("double").alias("est_guests")
    )


def approx_median_price_per_city(db: Db, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per exact city: number of listings and an approximate median nightly price (lower median)."""
    return db.listings.groupBy("city").agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile_approx("price_per_night", 0.5, accuracy).cast("double").alias("median_price"),
    )


def heavy_hitter_listings(db: Db, share: float = 0.01) -> DataFrame:
    """Listings holding at least ``share`` of all bookings, with their booking counts."""
    total = db.bookings.agg(F.count(F.lit(1))).scalar()
    counts = db.bookings.groupBy("property_id").agg(F.count(F.lit(1)).alias("_n"))
    # Compare in integers: n >= share * N  <=>  n * 10^6 >= share * 10^6 * N.
    scaled_share = int(round(share * 1_000_000))
    return counts.where(F.col("_n") * F.lit(1_000_000) >= total * F.lit(scaled_share)).select(
        "property_id", F.col("_n").cast("double").alias("est_bookings")
    )
