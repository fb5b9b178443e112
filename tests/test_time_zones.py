"""Times without a zone are compared and printed alike in every session time zone."""

import datetime as dt

import pytest

from tabletree.operators.cases import latest_per_id
from tabletree.operators.ingest import invalid_reason
from tabletree.operators.runlog import format_line
from pyspark.sql import functions as F


@pytest.fixture(params=["UTC", "America/New_York", "Asia/Tokyo"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_month_bounds(spark, zone):
    times = [dt.datetime(2026, 2, 28, 23, 59), dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 31, 23, 59), dt.datetime(2026, 4, 1)]
    trips = spark.createDataFrame([(t, t) for t in times], "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
    assert [r[0] is None for r in trips.select(invalid_reason("2026-03")).collect()] == [False, True, True, False]


def test_the_latest_case_wins_in_a_skipped_hour(spark, zone):
    # 02:30 doesn't exist in New York on this day.
    rows = [(1, *"abcde", "early", dt.datetime(2026, 3, 8, 2, 30)), (1, *"abcde", "late", dt.datetime(2026, 3, 8, 3, 10))]
    cases = spark.createDataFrame(rows, "id long, A1 string, A2 string, A3 string, A4 string, A5 string, class string, recorded_at timestamp_ntz")
    assert latest_per_id(cases).collect()[0]["class"] == "late"


def test_log_lines_keep_the_time(spark, zone):
    run = spark.createDataFrame([(dt.datetime(2026, 3, 8, 2, 30), 0.5)], "t timestamp_ntz, a double")
    line = run.select(format_line(F.col("t"), F.col("a"), F.lit(5), F.lit("gini"), F.lit(1), F.lit("none"))).collect()[0][0]
    assert line.startswith("2026-03-08 02:30:00 | ")
