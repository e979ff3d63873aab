"""The load forecast beats last week, knows nothing of later readings, and never fails to answer."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.plans import energy, load_forecast as LF
from tessera.sources.tables import read_table

from .conftest import data_dir


def error_ratio(rows) -> float:
    rows = [r for r in rows if r["last_week_w"] is not None]
    return (sum(abs(r["forecast_w"] - r["actual_w"]) for r in rows)
            / sum(abs(r["last_week_w"] - r["actual_w"]) for r in rows))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_beats_repeating_last_week(spark, scale):
    rows = LF.day_ahead_load_forecast_job(spark, data_dir(scale)).collect()
    hours = LF.hourly_consumption(energy.minutes(read_table(spark, data_dir(scale), "site_readings"))).collect()
    actual = {(r["site"], r["hour_start"]): r["actual_w"] for r in hours}
    start, week = dt.datetime(2025, 10, 1), dt.timedelta(days=7)
    assert {(r["site"], r["hour_start"]) for r in rows} == {k for k in actual if k[1] >= start}
    assert all(r["last_week_w"] == actual.get((r["site"], r["hour_start"] - week)) for r in rows)
    assert all(r["forecast_w"] is not None for r in rows)
    assert error_ratio(rows) < 0.9


def test_later_readings_change_nothing(spark):
    mins = energy.minutes(read_table(spark, data_dir("sf0.001"), "site_readings"))
    midnight = dt.datetime(2025, 10, 9, tzinfo=dt.timezone.utc)
    later = F.col("timestamp") >= midnight
    changed = mins.withColumn("power_ventilation", F.when(later, F.col("power_ventilation") * 7 + 1000).otherwise(
        F.col("power_ventilation")))
    forecasts = [{(r["site"], r["hour_start"]): r["forecast_w"] for r in LF.day_ahead_load_forecast(m).collect()
                  if r["hour_start"] < dt.datetime(2025, 10, 10)} for m in (mins, changed)]
    assert forecasts[0].keys() == forecasts[1].keys() and len(forecasts[0]) > 500
    assert all(abs(v - forecasts[1][k]) <= 1e-6 * abs(v) for k, v in forecasts[0].items())


def test_buildings_without_history(spark):
    # Made-up readings: a building that opens in the test period, and one that was silent for months.
    rows = [("new", dt.datetime(2025, 10, d, h), float(100 * d)) for d in (3, 4) for h in (8, 9)]
    rows += [("silent", dt.datetime(2025, 5, 2, 8), 50.0), ("silent", dt.datetime(2025, 10, 20, 8), 70.0)]
    meters = [F.lit(0.0).alias(c) for c in energy.CONSUMPTION_METERS[1:]]
    mins = spark.createDataFrame(rows, f"site string, timestamp timestamp, {energy.CONSUMPTION_METERS[0]} double").select(
        "*", *meters)
    found = {(r["site"], r["hour_start"].day, r["hour_start"].hour): (r["actual_w"], r["last_week_w"], r["forecast_w"])
             for r in LF.day_ahead_load_forecast(mins).collect()}
    assert found == {("new", 3, 8): (300, None, 0), ("new", 3, 9): (300, None, 0), ("new", 4, 8): (400, None, 300),
                     ("new", 4, 9): (400, None, 300), ("silent", 20, 8): (70, None, 50)}
    assert LF.day_ahead_load_forecast(mins.limit(0)).collect() == []
