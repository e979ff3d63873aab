"""Energy jobs over the minute readings of each site.

Two views of the readings are used:

* **Minutes** (:func:`minutes`): one row per (site, timestamp).  Each of the
  nine measurements is the mean of the distinct non-NULL, non-NaN values the
  minute's rows hold; ``copies`` counts the rows and ``conflict`` tells
  whether they differ.  Distinct aggregates are planned by Spark as a
  map-side de-duplication, so a minute sent many times is reduced before the
  shuffle.
* **Complete rows** (:func:`complete_rows`): stored rows, repeats included,
  with none of timestamp and the nine measurements NULL or NaN.

Calendar fields are UTC.  Ordered computations (rolling means, gaps,
charging sessions) run in windows partitioned by site and UTC day, whose
size is bounded by the 1,440 minutes of a day, and stitch day boundaries
with small per-day summaries instead of one window over a whole site.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.calendar import (SECONDS_PER_DAY, day_name, floor_to_seconds, utc_date,
                                        utc_hour, utc_weekday)
from tessera.operators.ranking import best_per_group
from tessera.session import fresh_path, reliable_checkpoint
from tessera.sources.tables import read_table

MEASUREMENTS = ["temperature", "humidity", "power_water_cooling_01", "power_water_cooling_02",
                "power_ventilation", "power_elevator_01", "power_elevator_02", "power_ev_charging",
                "power_solar_plant"]
CONSUMPTION_METERS = ["power_water_cooling_01", "power_water_cooling_02", "power_ventilation",
                      "power_elevator_01", "power_elevator_02", "power_ev_charging"]
FEATURES = ["power_water_cooling", "power_ventilation", "power_elevator", "power_ev_charging",
            "power_solar_plant"]
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def _finite(c: str) -> Column:
    return F.when(~F.isnan(c), F.col(c))


# ---------------------------------------------------------------------------
# Minutes


def minutes(readings: DataFrame) -> DataFrame:
    """One row per (site, timestamp) with mean distinct values, copies and conflict.

    Exact repeats are removed first.  Where one or two different rows are left,
    the mean of a value's smallest and largest is the mean of its distinct
    values; only the rare minutes with more go through distinct aggregates.
    """
    rows = readings.groupBy("site", "timestamp", *MEASUREMENTS).agg(F.count(F.lit(1)).alias("copies"))
    values = {c: _finite(c) for c in MEASUREMENTS}
    all_minutes = rows.groupBy("site", "timestamp").agg(
        *[((F.min(v) + F.max(v)) / 2).alias(c) for c, v in values.items()],
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("kinds"))
    keys = all_minutes.where(F.col("kinds") > 2).select("site", "timestamp")
    resent = rows.join(keys, ["site", "timestamp"], "left_semi").groupBy("site", "timestamp").agg(
        *[(F.sum_distinct(v) / F.count_distinct(v)).alias(c) for c, v in values.items()],
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("kinds"))
    return (all_minutes.where(F.col("kinds") <= 2).unionByName(resent)
            .withColumn("conflict", F.col("kinds") > 1).drop("kinds"))


def readings_load(spark: SparkSession, readings: DataFrame, out_root: str | None = None) -> DataFrame:
    """Write the one-row-per-minute table and the review table of conflicting minutes."""
    root = out_root or fresh_path(spark, "readings_load")
    minutes(readings).write.mode("overwrite").parquet(f"{root}/minutes")
    table = spark.read.parquet(f"{root}/minutes")
    table.where("conflict").write.mode("overwrite").parquet(f"{root}/review")
    return table


def readings_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings_load(spark, load_readings(spark, data_dir))


READINGS_LOAD_SQL = f"""
SELECT site, timestamp,
       {', '.join(f"avg(DISTINCT CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS {c}" for c in MEASUREMENTS)},
       count(*) AS copies,
       count(DISTINCT ({', '.join(f"coalesce(CAST({c} AS VARCHAR), 'null')" for c in MEASUREMENTS)})) > 1
         AS conflict
FROM readings GROUP BY site, timestamp
"""

_SQL_MINUTES = f"""(SELECT site, timestamp,
  {', '.join(f"avg(DISTINCT CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS {c}" for c in MEASUREMENTS)}
  FROM readings GROUP BY site, timestamp)"""
_SQL_CONSUMPTION = " + ".join(CONSUMPTION_METERS)
_SQL_WEEKDAY = "CAST(isodow(timestamp) - 1 AS INTEGER)"


def _sql_pct(num: str, den: str) -> str:
    return (f"CASE WHEN ({den}) <> 0 THEN sign(({num}) * ({den})) * "
            f"((abs({num}) * 20000 + abs({den})) // (abs({den}) * 2)) / 100.0 END")


def consumption() -> Column:
    """Sum of the six consumption meters; NULL when any of them is NULL."""
    total = F.col(CONSUMPTION_METERS[0])
    for c in CONSUMPTION_METERS[1:]:
        total = total + F.col(c)
    return total


# ---------------------------------------------------------------------------
# Complete rows and weekend features


def complete_rows(readings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Stored rows with timestamp and all nine measurements present and not NaN.

    ``columns`` narrows the check to the measurements a job needs.
    """
    ok = F.col("timestamp").isNotNull()
    for c in (MEASUREMENTS if columns is None else columns):
        ok = ok & F.col(c).isNotNull() & ~F.isnan(c)
    return readings.where(ok)


def weekend_features(readings: DataFrame) -> DataFrame:
    """Five power features, weekday and weekend label of each complete row."""
    rows = complete_rows(readings)
    wd = utc_weekday("timestamp")
    return rows.select(
        "site", "timestamp",
        (F.col("power_water_cooling_01") + F.col("power_water_cooling_02")).alias("power_water_cooling"),
        "power_ventilation",
        (F.col("power_elevator_01") + F.col("power_elevator_02")).alias("power_elevator"),
        "power_ev_charging", "power_solar_plant",
        wd.alias("weekday_int"), day_name(wd).alias("weekday"),
        F.when(wd >= 5, "weekend").otherwise("weekday").alias("label"))


def weekend_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekend_features(load_readings(spark, data_dir))


_SQL_COMPLETE = " AND ".join(["timestamp IS NOT NULL"] + [f"{c} IS NOT NULL AND NOT isnan({c})"
                                                           for c in MEASUREMENTS])

WEEKEND_FEATURES_SQL = f"""
SELECT site, timestamp, power_water_cooling_01 + power_water_cooling_02 AS power_water_cooling,
       power_ventilation, power_elevator_01 + power_elevator_02 AS power_elevator,
       power_ev_charging, power_solar_plant, {_SQL_WEEKDAY} AS weekday_int,
       dayname(timestamp) AS weekday,
       CASE WHEN isodow(timestamp) >= 6 THEN 'weekend' ELSE 'weekday' END AS label
FROM readings WHERE {_SQL_COMPLETE}
"""


def split_of(site: Column | str = "site", ts: Column | str = "timestamp", seed: int = 123,
             train_pct: int = 80) -> Column:
    """'train' or 'test' from a hash of the seed, the site and the UTC date.

    The first eight hex digits of MD5('<seed>:<site>|<yyyy-MM-dd>') read as an
    integer, modulo 100, below ``train_pct`` means training.  All rows of a
    site and day land on the same side under any partitioning.
    """
    s = F.col(site) if isinstance(site, str) else site
    key = F.concat(F.lit(f"{seed}:"), s, F.lit("|"), F.date_format(utc_date(ts), "yyyy-MM-dd"))
    bucket = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long") % 100
    return F.when(bucket < train_pct, "train").otherwise("test")


def readings_train_test_split(readings: DataFrame) -> DataFrame:
    """(site, timestamp, split) of every complete row."""
    return complete_rows(readings).select("site", "timestamp", split_of().alias("split"))


def readings_train_test_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings_train_test_split(load_readings(spark, data_dir))


_SQL_SPLIT = ("CASE WHEN ('0x' || substr(md5('123:' || site || '|' || strftime(timestamp, '%Y-%m-%d')), 1, 8))"
              "::BIGINT % 100 < 80 THEN 'train' ELSE 'test' END")

READINGS_TRAIN_TEST_SPLIT_SQL = f"""
SELECT site, timestamp, {_SQL_SPLIT} AS split FROM readings WHERE {_SQL_COMPLETE}
"""


def weekday_weekend_means(readings: DataFrame) -> DataFrame:
    """Mean of each feature per site on weekdays and on weekends."""
    f = weekend_features(readings)
    return f.groupBy("site", "label").agg(F.count(F.lit(1)).alias("rows"),
                                         *[F.avg(c).alias(c) for c in FEATURES])


def weekday_weekend_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_weekend_means(load_readings(spark, data_dir))


WEEKDAY_WEEKEND_MEANS_SQL = f"""
SELECT site, label, count(*) AS rows, {', '.join(f'avg({c}) AS {c}' for c in FEATURES)}
FROM ({WEEKEND_FEATURES_SQL}) f GROUP BY site, label
"""


# ---------------------------------------------------------------------------
# Daily and hourly figures from the minutes


def _kwh(c: Column) -> Column:
    """Energy in kWh of minute average powers in W: each minute is 1/60 h."""
    return F.coalesce(F.sum(c), F.lit(0.0)) / 60.0 / 1000.0


def daily_energy_by_meter(mins: DataFrame) -> DataFrame:
    """Energy per site, UTC day and meter group, in kWh."""
    return mins.groupBy("site", utc_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("minutes"),
        (_kwh(F.col("power_water_cooling_01")) + _kwh(F.col("power_water_cooling_02"))).alias("cooling_kwh"),
        _kwh(F.col("power_ventilation")).alias("ventilation_kwh"),
        (_kwh(F.col("power_elevator_01")) + _kwh(F.col("power_elevator_02"))).alias("elevator_kwh"),
        _kwh(F.col("power_ev_charging")).alias("ev_kwh"),
        _kwh(F.col("power_solar_plant")).alias("solar_kwh"))


def daily_energy_by_meter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_energy_by_meter(minutes(load_readings(spark, data_dir)))


def _sql_kwh(c: str) -> str:
    return f"coalesce(sum({c}), 0) / 60.0 / 1000.0"


DAILY_ENERGY_BY_METER_SQL = f"""
SELECT site, CAST(timestamp AS DATE) AS date, count(*) AS minutes,
       {_sql_kwh('power_water_cooling_01')} + {_sql_kwh('power_water_cooling_02')} AS cooling_kwh,
       {_sql_kwh('power_ventilation')} AS ventilation_kwh,
       {_sql_kwh('power_elevator_01')} + {_sql_kwh('power_elevator_02')} AS elevator_kwh,
       {_sql_kwh('power_ev_charging')} AS ev_kwh, {_sql_kwh('power_solar_plant')} AS solar_kwh
FROM {_SQL_MINUTES} m GROUP BY ALL
"""


def hourly_weekday_profile(mins: DataFrame) -> DataFrame:
    """Mean consumption and solar power per site, weekday and UTC hour."""
    return mins.groupBy("site", utc_weekday("timestamp").alias("weekday_int"),
                        utc_hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("minutes"), F.avg(consumption()).alias("mean_consumption"),
        F.avg("power_solar_plant").alias("mean_solar"))


def hourly_weekday_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_weekday_profile(minutes(load_readings(spark, data_dir)))


HOURLY_WEEKDAY_PROFILE_SQL = f"""
SELECT site, {_SQL_WEEKDAY} AS weekday_int, CAST(hour(timestamp) AS INTEGER) AS hour, count(*) AS minutes,
       avg({_SQL_CONSUMPTION}) AS mean_consumption, avg(power_solar_plant) AS mean_solar
FROM {_SQL_MINUTES} m GROUP BY ALL
"""


def daily_peak_demand(mins: DataFrame) -> DataFrame:
    """The minute of highest consumption per site and UTC day (earliest on ties)."""
    rows = mins.select("site", "timestamp", consumption().alias("c")).where(F.col("c").isNotNull())
    rows = rows.withColumn("date", utc_date("timestamp"))
    best = best_per_group(rows, ["site", "date"], [("c", True, True), ("timestamp", False, True)],
                          ["timestamp", "c"])
    return best.select("site", "date", F.col("timestamp").alias("peak_time"), F.col("c").alias("peak_w"))


def daily_peak_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_peak_demand(minutes(load_readings(spark, data_dir)))


DAILY_PEAK_DEMAND_SQL = f"""
WITH c AS (SELECT site, timestamp, {_SQL_CONSUMPTION} AS c FROM {_SQL_MINUTES} m),
r AS (SELECT *, row_number() OVER (PARTITION BY site, CAST(timestamp AS DATE) ORDER BY c DESC, timestamp) AS rn
      FROM c WHERE c IS NOT NULL)
SELECT site, CAST(timestamp AS DATE) AS date, timestamp AS peak_time, c AS peak_w FROM r WHERE rn = 1
"""


def rolling_hour_power(mins: DataFrame) -> DataFrame:
    """Trailing one-hour mean consumption at every minute with a consumption.

    Windows are partitioned by site and UTC day.  The last hour of each day
    is copied into the next day's partition as context rows, so the window
    (t - 60 min, t] is whole at midnight; context rows are dropped after.
    """
    rows = mins.select("site", "timestamp", consumption().alias("consumption")).where(
        F.col("consumption").isNotNull())
    micros = F.unix_micros("timestamp")
    rows = rows.withColumns({"us": micros, "day": F.floor(micros / MICROS_PER_DAY)})
    late = F.pmod(F.col("us"), F.lit(MICROS_PER_DAY)) >= MICROS_PER_DAY - 60 * MICROS_PER_MINUTE
    own, next_day = F.struct("day", F.lit(False).alias("ctx")), F.struct((F.col("day") + 1).alias("day"),
                                                                         F.lit(True).alias("ctx"))
    rows = rows.select("site", "timestamp", "consumption", "us",
                       F.inline(F.when(late, F.array(own, next_day)).otherwise(F.array(own))))
    w = (Window.partitionBy("site", "day").orderBy("us")
         .rangeBetween(-(60 * MICROS_PER_MINUTE - 1), 0))
    out = rows.select(
        "site", "timestamp", "consumption", "ctx",
        F.count("consumption").over(w).cast("int").alias("window_minutes"),
        F.avg("consumption").over(w).alias("rolling_mean"))
    return out.where(~F.col("ctx")).drop("ctx")


def rolling_hour_power_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_hour_power(minutes(load_readings(spark, data_dir)))


ROLLING_HOUR_POWER_SQL = f"""
WITH c AS (SELECT site, timestamp, {_SQL_CONSUMPTION} AS consumption FROM {_SQL_MINUTES} m
           WHERE {_SQL_CONSUMPTION} IS NOT NULL)
SELECT site, timestamp, consumption,
       CAST(count(*) OVER w AS INTEGER) AS window_minutes, avg(consumption) OVER w AS rolling_mean
FROM c WINDOW w AS (PARTITION BY site ORDER BY timestamp
                    RANGE BETWEEN INTERVAL 3599999999 MICROSECONDS PRECEDING AND CURRENT ROW)
"""


def missing_minute_gaps(readings: DataFrame) -> DataFrame:
    """Runs of missing minutes between consecutive minutes of each site.

    Gaps inside a (site, day) come from a window over that day.  One summary
    row per site and day carries them on, at most 720, and adds the gap since
    the site's latest earlier day.
    """
    us = F.unix_micros("timestamp")
    rows = readings.select("site", "timestamp").distinct().select(
        "site", us.alias("us"), F.floor(us / MICROS_PER_DAY).alias("day"))
    rows = rows.withColumn("prev_us", F.lag("us").over(Window.partitionBy("site", "day").orderBy("us")))
    far = F.col("us") - F.col("prev_us") > MICROS_PER_MINUTE
    days = rows.groupBy("site", "day").agg(
        F.min("us").alias("first_us"), F.max("us").alias("last_us"),
        F.collect_list(F.when(far, F.struct("prev_us", "us"))).alias("inside"))
    before = F.lag("last_us").over(Window.partitionBy("site").orderBy("day"))
    edge = F.array(F.struct(before.alias("prev_us"), F.col("first_us").alias("us")))
    gaps = days.select("site", F.concat("inside", edge).alias("gaps")).select("site", F.inline("gaps")).where(far)
    return gaps.select(
        "site", F.timestamp_micros(F.col("prev_us") + MICROS_PER_MINUTE).alias("gap_start"),
        F.timestamp_micros(F.col("us") - MICROS_PER_MINUTE).alias("gap_end"),
        (F.floor((F.col("us") - F.col("prev_us")) / MICROS_PER_MINUTE) - 1).cast("long").alias("missing_minutes"))


def missing_minute_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_minute_gaps(load_readings(spark, data_dir))


MISSING_MINUTE_GAPS_SQL = """
WITH m AS (SELECT DISTINCT site, timestamp FROM readings),
p AS (SELECT site, timestamp, lag(timestamp) OVER (PARTITION BY site ORDER BY timestamp) AS prev FROM m)
SELECT site, prev + INTERVAL 1 MINUTE AS gap_start, timestamp - INTERVAL 1 MINUTE AS gap_end,
       CAST(floor(epoch_us(timestamp) - epoch_us(prev)) // 60000000 - 1 AS BIGINT) AS missing_minutes
FROM p WHERE epoch_us(timestamp) - epoch_us(prev) > 60000000
"""


def _run_start(start: str, window) -> Column:
    """Start of the run a row belongs to; a row one minute after ``_before`` continues the run."""
    follows = F.col("_before") + MICROS_PER_MINUTE == F.col(start)
    return F.max(F.when(follows, None).otherwise(F.col(start))).over(window)


def ev_charging_sessions(mins: DataFrame) -> DataFrame:
    """Charging sessions: runs of consecutive minutes with charging power above 0.

    Runs are found inside each (site, day) and reduced to one row; runs that
    meet at midnight are then joined, which takes one short row per run.
    """
    us = F.unix_micros("timestamp")
    rows = mins.where(F.col("power_ev_charging") > 0).select(
        "site", F.col("power_ev_charging").alias("p"), us.alias("us"), F.floor(us / MICROS_PER_DAY).alias("day"))
    in_day = Window.partitionBy("site", "day").orderBy("us")
    runs = (rows.withColumn("_before", F.lag("us").over(in_day))
            .withColumn("start_us", _run_start("us", in_day))
            .groupBy("site", "day", "start_us")
            .agg(F.max("us").alias("end_us"), F.count(F.lit(1)).alias("n"), F.sum("p").alias("p"),
                 F.max("p").alias("peak_w")))
    in_site = Window.partitionBy("site").orderBy("start_us")
    out = (runs.withColumn("_before", F.lag("end_us").over(in_site))
           .withColumn("session", _run_start("start_us", in_site))
           .groupBy("site", "session")
           .agg(F.max("end_us").alias("end_us"), F.sum("n").alias("minutes"),
                (F.sum("p") / 60.0 / 1000.0).alias("energy_kwh"), F.max("peak_w").alias("peak_w")))
    return out.select("site", F.timestamp_micros("session").alias("start_time"),
                      F.timestamp_micros("end_us").alias("end_time"), "minutes", "energy_kwh", "peak_w")


def ev_charging_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev_charging_sessions(minutes(load_readings(spark, data_dir)))


EV_CHARGING_SESSIONS_SQL = f"""
WITH c AS (SELECT site, timestamp, power_ev_charging AS p FROM {_SQL_MINUTES} m WHERE power_ev_charging > 0),
s AS (SELECT *, CASE WHEN lag(timestamp) OVER (PARTITION BY site ORDER BY timestamp)
                          = timestamp - INTERVAL 1 MINUTE THEN 0 ELSE 1 END AS st FROM c),
g AS (SELECT *, sum(st) OVER (PARTITION BY site ORDER BY timestamp) AS sid FROM s)
SELECT site, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS minutes,
       sum(p) / 60.0 / 1000.0 AS energy_kwh, max(p) AS peak_w
FROM g GROUP BY site, sid
"""


def power_quantiles_by_weekday(mins: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of ventilation power per site and weekday."""
    rows = mins.where(F.col("power_ventilation").isNotNull())
    q = F.percentile_approx("power_ventilation", [0.5, 0.95], accuracy)
    out = rows.groupBy("site", utc_weekday("timestamp").alias("weekday_int")).agg(
        F.count(F.lit(1)).alias("minutes"), q.alias("q"))
    return out.select("site", "weekday_int", "minutes", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def power_quantiles_by_weekday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return power_quantiles_by_weekday(minutes(load_readings(spark, data_dir)))


def temperature_power_correlation(mins: DataFrame) -> DataFrame:
    """Pearson correlation of temperature and total cooling power per site."""
    rows = mins.where(F.col("temperature").isNotNull() & F.col("power_water_cooling_01").isNotNull()
                      & F.col("power_water_cooling_02").isNotNull())
    cool = F.col("power_water_cooling_01") + F.col("power_water_cooling_02")
    out = rows.groupBy("site").agg(
        F.count(F.lit(1)).alias("minutes"), F.corr("temperature", cool).alias("r"),
        F.var_pop("temperature").alias("vt"), F.var_pop(cool).alias("vc"))
    ok = (F.col("minutes") >= 2) & (F.col("vt") > 0) & (F.col("vc") > 0)
    corr = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("r")))
    return out.select("site", "minutes", F.when(ok, corr).alias("correlation"))


def temperature_power_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return temperature_power_correlation(minutes(load_readings(spark, data_dir)))


TEMPERATURE_POWER_CORRELATION_SQL = f"""
SELECT site, count(*) AS minutes,
       CASE WHEN count(*) >= 2 AND var_pop(temperature) > 0
             AND var_pop(power_water_cooling_01 + power_water_cooling_02) > 0
            THEN greatest(-1.0, least(1.0, corr(temperature, power_water_cooling_01 + power_water_cooling_02)))
       END AS correlation
FROM {_SQL_MINUTES} m
WHERE temperature IS NOT NULL AND power_water_cooling_01 IS NOT NULL AND power_water_cooling_02 IS NOT NULL
GROUP BY site
"""


def quarter_hour_power(mins: DataFrame) -> DataFrame:
    """Mean consumption per site and 15-minute window starting at :00, :15, :30, :45."""
    rows = mins.select("site", floor_to_seconds("timestamp", 900).alias("window_start"),
                       consumption().alias("c")).where(F.col("c").isNotNull())
    return rows.groupBy("site", "window_start").agg(F.count(F.lit(1)).alias("minutes"),
                                                    F.avg("c").alias("mean_consumption"))


QUARTER_HOUR_POWER_SQL = f"""
SELECT site, to_timestamp((CAST(floor(epoch(timestamp)) AS BIGINT) // 900) * 900) AS window_start, count(*) AS minutes,
       avg({_SQL_CONSUMPTION}) AS mean_consumption
FROM {_SQL_MINUTES} m WHERE {_SQL_CONSUMPTION} IS NOT NULL GROUP BY ALL
"""


def monthly_solar_balance(mins: DataFrame) -> DataFrame:
    """Per site and UTC month: energy consumed, produced, self-used, exported and bought, in kWh.

    Minutes with a NULL meter are left out; negative readings count as 0.
    """
    used = F.greatest(consumption(), F.lit(0.0))
    made = F.greatest(F.col("power_solar_plant"), F.lit(0.0))
    rows = mins.select("site", F.trunc(utc_date("timestamp"), "month").alias("month"), used.alias("used"),
                       made.alias("made")).where(consumption().isNotNull() & F.col("power_solar_plant").isNotNull())
    total = rows.groupBy("site", "month").agg(
        F.count(F.lit(1)).alias("minutes"), (F.sum("used") / 60000).alias("used"), (F.sum("made") / 60000).alias("made"),
        (F.sum(F.least("used", "made")) / 60000).alias("own"))
    kwh = lambda c: F.round(c, 3)
    return total.select(
        "site", "month", "minutes", kwh(F.col("used")).alias("consumed_kwh"), kwh(F.col("made")).alias("produced_kwh"),
        kwh(F.col("own")).alias("self_used_kwh"), kwh(F.col("made") - F.col("own")).alias("exported_kwh"),
        kwh(F.col("used") - F.col("own")).alias("bought_kwh"),
        F.when(F.col("used") > 0, 100 * F.col("own") / F.col("used")).alias("self_sufficiency_pct"))


def monthly_solar_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_solar_balance(minutes(load_readings(spark, data_dir)))


MONTHLY_SOLAR_BALANCE_SQL = f"""
WITH m AS (SELECT site, CAST(date_trunc('month', timestamp) AS DATE) AS month,
                  greatest({_SQL_CONSUMPTION}, 0) AS u, greatest(power_solar_plant, 0) AS p
           FROM {_SQL_MINUTES} m WHERE {_SQL_CONSUMPTION} IS NOT NULL AND power_solar_plant IS NOT NULL),
t AS (SELECT site, month, count(*) AS minutes, sum(u) / 60000 AS u, sum(p) / 60000 AS p, sum(least(u, p)) / 60000 AS o
      FROM m GROUP BY ALL)
SELECT site, month, minutes, round(u, 3) AS consumed_kwh, round(p, 3) AS produced_kwh, round(o, 3) AS self_used_kwh,
       round(p - o, 3) AS exported_kwh, round(u - o, 3) AS bought_kwh,
       CASE WHEN u > 0 THEN 100 * o / u END AS self_sufficiency_pct
FROM t
"""


# ---------------------------------------------------------------------------
# Daily load shapes


def daily_load_shapes(mins: DataFrame) -> DataFrame:
    """Days with a consumption mean in all 24 UTC hours, as a 24-value shape.

    The shape is each hourly mean divided by the day's mean of hourly means,
    so days of different sites and levels compare by form only.  A day's
    hours are gathered with a bounded ``collect_list`` (24 entries).
    """
    rows = mins.select("site", "timestamp", consumption().alias("c")).where(F.col("c").isNotNull())
    hourly = rows.groupBy("site", utc_date("timestamp").alias("date"), utc_hour("timestamp").alias("hour")).agg(
        F.avg("c").alias("c"))
    days = hourly.groupBy("site", "date").agg(
        F.array_sort(F.collect_list(F.struct("hour", "c"))).alias("hours"), F.avg("c").alias("daily_mean_w"))
    days = days.where((F.size("hours") == 24) & (F.col("daily_mean_w") > 0))
    shape = F.transform("hours", lambda h: h["c"] / F.col("daily_mean_w"))
    return days.select("site", "date", "daily_mean_w", shape.alias("shape"))


def fit_load_profiles(shapes: DataFrame, k: int = 4, seed: int = 123):
    """K-means over the day shapes (one model for all sites), and the stored shapes.

    There is nothing to cluster, and no model, where all days have one shape.
    """
    # k-means passes over the days many times; build the shapes once.
    data = reliable_checkpoint(shapes.withColumn("features", array_to_vector("shape")))
    if data.select("shape").distinct().limit(2).count() < 2:
        return None, data
    return KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(data), data


def daily_load_profile_clusters(mins: DataFrame, k: int = 4, seed: int = 123) -> DataFrame:
    """Each complete day of each site with the typical load shape (cluster) it follows.

    One k-means model serves all sites; fewer than k different shapes give
    fewer clusters, equal shapes one with distance 0.  Output: site, date,
    cluster, daily_mean_w and distance, the Euclidean distance of the day's
    shape to its cluster centre.
    """
    from pyspark.ml.functions import vector_to_array

    model, data = fit_load_profiles(daily_load_shapes(mins), k, seed)
    if model is None:
        return data.select("site", "date", F.lit(0).alias("cluster"), "daily_mean_w", F.lit(0.0).alias("distance"))
    centers = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in model.clusterCenters()])
    scored = model.transform(data)
    center = F.element_at(centers, F.col("cluster") + 1)
    diffs = F.zip_with(vector_to_array("features"), center, lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, v: acc + v))
    return scored.select("site", "date", F.col("cluster").cast("int").alias("cluster"), "daily_mean_w",
                         distance.alias("distance"))


def daily_load_profile_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_load_profile_clusters(minutes(load_readings(spark, data_dir)))
