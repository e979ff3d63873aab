"""Energy jobs against their SQL statements, bounds and hand-written cases."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.plans import energy as E

from .compare import assert_same_rows, duck_rows, spark_rows
from .conftest import data_dir, duck


def _on_minutes(fn):
    def job(spark, d):
        return fn(E.minutes(E.load_readings(spark, d)))
    job.__name__ = fn.__name__
    return job


ORACLES = [
    (E.readings_load_job, E.READINGS_LOAD_SQL),
    (E.weekend_features_job, E.WEEKEND_FEATURES_SQL),
    (E.readings_train_test_split_job, E.READINGS_TRAIN_TEST_SPLIT_SQL),
    (E.weekday_weekend_means_job, E.WEEKDAY_WEEKEND_MEANS_SQL),
    (E.daily_energy_by_meter_job, E.DAILY_ENERGY_BY_METER_SQL),
    (E.hourly_weekday_profile_job, E.HOURLY_WEEKDAY_PROFILE_SQL),
    (E.daily_peak_demand_job, E.DAILY_PEAK_DEMAND_SQL),
    (E.rolling_hour_power_job, E.ROLLING_HOUR_POWER_SQL),
    (E.missing_minute_gaps_job, E.MISSING_MINUTE_GAPS_SQL),
    (E.ev_charging_sessions_job, E.EV_CHARGING_SESSIONS_SQL),
    (E.temperature_power_correlation_job, E.TEMPERATURE_POWER_CORRELATION_SQL),
    (_on_minutes(E.quarter_hour_power), E.QUARTER_HOUR_POWER_SQL),
    (E.monthly_solar_balance_job, E.MONTHLY_SOLAR_BALANCE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_sql(spark, scale, job, sql):
    d = data_dir(scale)
    assert_same_rows(spark_rows(job(spark, d)), duck_rows(duck(d), sql), rel=1e-7)


SCHEMA = ("timestamp timestamp, temperature double, humidity double, power_water_cooling_01 double, "
          "power_water_cooling_02 double, power_ventilation double, power_elevator_01 double, "
          "power_elevator_02 double, power_ev_charging double, power_solar_plant double, site string")


# Made-up minute readings for the tests.
def _row(minute, ev=0.0, site="S", vent=1.0, base=dt.datetime(2025, 5, 4, 23, 0)):
    ts = base + dt.timedelta(minutes=minute)
    return (ts, 10.0, 50.0, 1.0, 1.0, vent, 1.0, 1.0, ev, 0.0, site)


def test_minute_reduction_and_conflicts(spark):
    rows = [_row(0), _row(0), _row(1, vent=2.0), _row(1, vent=4.0), _row(1, vent=float("nan")),
            _row(2, vent=None)]
    got = {r.timestamp.minute: (r.power_ventilation, r.copies, r.conflict)
           for r in E.minutes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {0: (1.0, 2, False), 1: (3.0, 3, True), 2: (None, 1, False)}


def test_a_single_complete_day_is_its_own_shape(spark):
    rows = [_row(60 + 60 * h, vent=1.0 + h) for h in range(24)]
    days = E.daily_load_profile_clusters(E.minutes(spark.createDataFrame(rows, SCHEMA))).collect()
    assert [(d.cluster, round(d.distance, 9)) for d in days] == [(0, 0.0)]


def test_charging_sessions_cross_midnight_and_gaps(spark):
    # Minutes 58..62 charge across midnight; minute 64 after a missing minute 63.
    rows = [_row(m, ev=1200.0) for m in (58, 59, 60, 61, 62, 64)] + [_row(65, ev=0.0), _row(57)]
    mins = E.minutes(spark.createDataFrame(rows, SCHEMA))
    got = sorted((r.start_time.minute, r.end_time.minute, r.minutes) for r in E.ev_charging_sessions(mins).collect())
    assert got == [(4, 4, 1), (58, 2, 5)]
    gaps = [(r.gap_start.minute, r.gap_end.minute, r.missing_minutes) for r in E.missing_minute_gaps(mins).collect()]
    assert gaps == [(3, 3, 1)]


def test_rolling_window_spans_midnight(spark):
    rows = [_row(m) for m in range(0, 120)]
    mins = E.minutes(spark.createDataFrame(rows, SCHEMA))
    got = {r.timestamp: r.window_minutes for r in E.rolling_hour_power(mins).collect()}
    assert max(got.values()) == 60 and min(got.values()) == 1
    assert got[dt.datetime(2025, 5, 5, 0, 30)] == 60


def test_split_is_stable_per_day(spark):
    d = data_dir("sf0.01")
    split = E.readings_train_test_split_job(spark, d)
    per_day = split.selectExpr("site", "to_date(timestamp) d", "split").distinct().groupBy("site", "d").count()
    assert per_day.where("count > 1").count() == 0
    again = E.readings_train_test_split(E.load_readings(spark, d).repartition(7))
    assert sorted(spark_rows(split)) == sorted(spark_rows(again))


def test_power_quantiles_rank_bound(spark):
    d = data_dir("odd")
    con = duck(d)
    vals = {}
    for site, wd, v in con.execute(
            f"SELECT site, {E._SQL_WEEKDAY}, power_ventilation FROM {E._SQL_MINUTES} m "
            "WHERE power_ventilation IS NOT NULL").fetchall():
        vals.setdefault((site, wd), []).append(v)
    got = spark_rows(E.power_quantiles_by_weekday_job(spark, d))
    assert len(got) == len(vals)
    for site, wd, n, p50, p95 in got:
        xs = sorted(vals[(site, wd)])
        assert n == len(xs)
        for q, v in ((0.5, p50), (0.95, p95)):
            ranks = [i + 1 for i, x in enumerate(xs) if abs(x - v) < 1e-9]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(1, 0.01 * n) + 1


def test_readings_load_writes_minutes_and_review(spark):
    import tempfile

    rows = [_row(0), _row(0), _row(1, vent=2.0), _row(1, vent=4.0)]
    root = tempfile.mkdtemp(prefix="readings-", dir="/tmp")
    table = E.readings_load(spark, spark.createDataFrame(rows, SCHEMA), root)
    assert table.count() == 2
    review = spark.read.parquet(f"{root}/review").collect()
    assert [(r.timestamp.minute, r.copies) for r in review] == [(1, 2)]
