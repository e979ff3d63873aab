"""UTC calendar fields from epoch arithmetic against Python's datetime."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.calendar import (DAY_NAMES, floor_to_seconds, in_year_range, utc_date, utc_day_name,
                                        utc_hour, utc_weekday, utc_year)

UTC = dt.timezone.utc


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(-2_000_000_000, 4_000_000_000), min_size=1, max_size=200))
def test_fields_match_datetime(spark, seconds):
    df = spark.createDataFrame([(s,) for s in seconds], "s long").select(
        "s", F.timestamp_seconds("s").alias("ts"))
    out = df.select("s", utc_date("ts").alias("d"), utc_year("ts").alias("y"), utc_hour("ts").alias("h"),
                    utc_weekday("ts").alias("w"), utc_day_name("ts").alias("n"),
                    F.unix_seconds(floor_to_seconds("ts", 900)).alias("q")).collect()
    for s, d, y, h, w, n, q in out:
        t = dt.datetime.fromtimestamp(s, UTC)
        assert (d, y, h, w, n) == (t.date(), t.year, t.hour, t.weekday(), DAY_NAMES[t.weekday()]), s
        assert q == s - s % 900


def test_fields_ignore_session_time_zone(spark):
    ts = dt.datetime(2025, 5, 4, 23, 30, tzinfo=UTC)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = df.select(utc_date("ts").alias("d"), utc_hour("ts").alias("h"), utc_weekday("ts").alias("w")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (row.d, row.h, row.w) == (dt.date(2025, 5, 4), 23, 6)


def test_year_range_is_inclusive(spark):
    days = [dt.date(2000, 12, 31), dt.date(2001, 1, 1), dt.date(2010, 12, 31), dt.date(2011, 1, 1), None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    kept = [r.d for r in df.where(in_year_range("d", 2001, 2010)).collect()]
    assert kept == [dt.date(2001, 1, 1), dt.date(2010, 12, 31)]
