"""Streams over tables that are stored as folders of part files."""

import datetime as dt
import decimal
import os

import pytest

from rentwise.schema import REQUEST_SCHEMAS, SPECS
from rentwise.streaming import jobs as S

DAY, TIME = dt.date(2025, 5, 1), dt.datetime(2025, 4, 1, 12)
NEXT = DAY + dt.timedelta(days=1)
# Made up for these tests.
ROWS = {
    "users": [(1, "Ann", "ann@example.org", None, TIME), (2, "Bo", "bo@example.org", None, TIME)],
    "listings": [(1, 1, "Loft", None, "Oslo", None, decimal.Decimal("80.00"), 2, 0)],
    "bookings": [(1, 1, 2, DAY, NEXT, None, None), (2, 1, 2, DAY, NEXT, None, None)],
    "reviews": [(1, 1, 5, None, TIME)],
    "booking_requests": [(1, 2, 1, DAY, NEXT, TIME), (2, 1, 1, DAY, NEXT, TIME), (3, 9, 1, DAY, NEXT, TIME)],
    "user_requests": [(1, "Cy", "cy@example.org", None, TIME), (2, "Di", "bo@example.org", None, TIME)],
    "review_requests": [(1, 2, 4, None, TIME), (2, 1, 3, None, TIME)],
    "listing_updates": [(1, 1, "95.50", TIME), (2, 1, "cheap", TIME)],
}
EXPECTED = {
    S.run_booking_count_stream: [(1, 2)],
    S.run_booking_outcome_stream: [("accepted", 2), ("user_not_found", 1)],
    S.run_register_users_stream: [(1, 3, None), (2, None, "unique_violation")],
    S.run_review_rating_stream: [(1, 1, decimal.Decimal("4.000000"))],
    S.run_daily_booking_request_stream: [(TIME.date(), 3, 3)],
    S.run_listing_price_upsert_stream: [(1, decimal.Decimal("95.50"))],
}


@pytest.mark.parametrize("run", EXPECTED, ids=lambda run: run.__name__)
def test_streams_read_tables_stored_as_folders(spark, tmp_path, run):
    for name, rows in ROWS.items():
        schema = SPECS[name].struct if name in SPECS else REQUEST_SCHEMAS[name]
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    assert sorted(tuple(row) for row in run(spark, str(tmp_path)).collect()) == EXPECTED[run]
