"""Plan shapes: reports stay in the JVM, never pair rows blindly, and read only what they need."""

import os

import pytest

from table_folders import data_root
from rentwise.plans import reports

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_revenue_reads_two_booking_columns(spark, capsys):
    plan = plan_of(reports.run_property_revenue(spark, os.path.join(data_root(), "sf0.01")), capsys)
    assert "ReadSchema: struct<property_id:bigint,total_price:decimal(10,2)>" in plan
    assert "ReadSchema: struct<property_id:bigint,title:string>" in plan


def test_filters_reach_the_scan(spark, capsys):
    plan = plan_of(reports.run_reversed_stay_bookings(spark, os.path.join(data_root(), "sf0.01")), capsys)
    assert "PushedFilters: [IsNotNull(check_out), IsNotNull(check_in)]" in plan or "PushedFilters: [IsNotNull(check_in), IsNotNull(check_out)]" in plan


def test_per_listing_aggregation_happens_before_the_join(spark, capsys):
    plan = plan_of(reports.run_property_revenue(spark, os.path.join(data_root(), "sf0.01")), capsys)
    # Bookings are summed per listing (map-side partial sums) before meeting listings.
    assert "partial_sum(total_price" in plan
    assert plan.index("partial_sum(total_price") > plan.index("Join")


def test_write_path_stays_in_the_jvm(spark, capsys):
    from rentwise.operators import admission
    from rentwise.operators.mutations import validate
    from rentwise.sources.tables import load, read_requests

    tables = os.path.join(data_root(), "sf0.01")
    db = load(spark, tables)
    bookings = validate(
        db, "bookings", read_requests(spark, tables, "booking_requests").select(*admission.BOOKING_REQUEST_COLUMNS),
        guards=admission.booking_guards,
    )
    plan = plan_of(bookings, capsys)
    for word in FORBIDDEN:
        assert word not in plan
    # Parent keys are narrowed to the batch's keys before they are de-duplicated.
    assert "LeftSemi" in plan
