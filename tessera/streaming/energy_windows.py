"""Quarter-hour power and daily energy kept current while readings arrive as a stream.

A minute's value for each measurement is the mean of the distinct values
seen for it, however many times and however late the minute is sent.  Each
micro-batch turns its rows into distinct (site, timestamp, measurement,
value) rows, combined map-side so a minute sent many times is reduced
before any shuffle, plus one presence row per minute so minutes whose
values are all missing still count.  Values already logged are dropped and
the new ones added to the log, which is partitioned by UTC day.  The days a
batch touches are then computed anew from their logged values and replace
their partitions of the result table, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.calendar import floor_to_seconds, utc_date
from tessera.plans.energy import (DAILY_ENERGY_BY_METER_SQL, MEASUREMENTS, QUARTER_HOUR_POWER_SQL, consumption,
                                  daily_energy_by_meter)
from tessera.session import fresh_path, path_exists
from tessera.sources.tables import table_path
from tessera.streaming.logs import BatchLog
from tessera.streaming.runner import read_stream, run_to_end

PRESENT = "_present"

VALUES_SCHEMA = T.StructType([
    T.StructField("site", T.StringType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("m", T.StringType()), T.StructField("v", T.DoubleType()), T.StructField("day", T.DateType()),
])

WINDOW_SCHEMA = T.StructType([
    T.StructField("site", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("minutes", T.LongType()), T.StructField("mean_consumption", T.DoubleType()),
])

DAY_SCHEMA = T.StructType([
    T.StructField("site", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("minutes", T.LongType()), T.StructField("cooling_kwh", T.DoubleType()),
    T.StructField("ventilation_kwh", T.DoubleType()), T.StructField("elevator_kwh", T.DoubleType()),
    T.StructField("ev_kwh", T.DoubleType()), T.StructField("solar_kwh", T.DoubleType()),
])


def measurement_values(rows: DataFrame) -> DataFrame:
    """Distinct (site, timestamp, measurement, value) rows of a batch of readings."""
    items = [F.struct(F.lit(c).alias("m"), F.col(c).alias("v")) for c in MEASUREMENTS]
    items.append(F.struct(F.lit(PRESENT).alias("m"), F.lit(0.0).alias("v")))
    out = rows.select("site", "timestamp", F.explode(F.array(*items)).alias("x")).select(
        "site", "timestamp", "x.m", "x.v")
    return out.where(F.col("v").isNotNull() & ~F.isnan("v")).distinct()


def minute_table(values: DataFrame) -> DataFrame:
    """Per-minute means of the distinct values of each measurement."""
    aggs = [F.avg(F.when(F.col("m") == c, F.col("v"))).alias(c) for c in MEASUREMENTS]
    return values.groupBy("site", "timestamp").agg(*aggs)


def _run(spark: SparkSession, source: str, state_root: str, start: str, compute, schema: T.StructType,
         max_files_per_trigger: int | None) -> DataFrame:
    values = BatchLog(spark, f"{state_root}/values", VALUES_SCHEMA, partition_by="day")
    result = f"{state_root}/result"

    def merge(batch: DataFrame, batch_id: int) -> None:
        mine = measurement_values(batch).withColumn("day", utc_date("timestamp")).persist()
        touched = F.col("day").isin([r["day"] for r in mine.select("day").distinct().collect()])
        seen = values.read(below=batch_id).where(touched)
        values.write(mine.join(seen, ["day", "site", "timestamp", "m", "v"], "left_anti"), batch_id)
        stored = values.read(below=batch_id + 1).where(touched)
        fresh = compute(minute_table(stored)).withColumn("day", F.col("date") if start == "date" else utc_date(start))
        (fresh.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(result))
        mine.unpersist()

    run_to_end(read_stream(spark, source, max_files_per_trigger), merge, f"{state_root}/checkpoint")
    if not path_exists(spark, result):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(result).select(*schema.fieldNames())


def quarter_hours(mins: DataFrame) -> DataFrame:
    rows = mins.select("site", floor_to_seconds("timestamp", 900).alias("window_start"),
                       consumption().alias("c")).where(F.col("c").isNotNull())
    return rows.groupBy("site", "window_start").agg(F.count(F.lit(1)).alias("minutes"),
                                                    F.avg("c").alias("mean_consumption"))


def streaming_quarter_hour_power(spark: SparkSession, source: str, state_root: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream and return the quarter-hour consumption table."""
    return _run(spark, source, state_root, "window_start", quarter_hours, WINDOW_SCHEMA, max_files_per_trigger)


def streaming_quarter_hour_power_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming_quarter_hour_power(spark, table_path(data_dir, "readings"), fresh_path(spark, "quarter_hours"))


def streaming_daily_site_energy(spark: SparkSession, source: str, state_root: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream and return the daily energy table (upserted by site and day)."""
    return _run(spark, source, state_root, "date", daily_energy_by_meter, DAY_SCHEMA,
                max_files_per_trigger)


def streaming_daily_site_energy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming_daily_site_energy(spark, table_path(data_dir, "readings"), fresh_path(spark, "daily_energy"))


# The streams end where the batch jobs over the whole table are.
STREAMING_QUARTER_HOUR_POWER_SQL = QUARTER_HOUR_POWER_SQL
STREAMING_DAILY_SITE_ENERGY_SQL = DAILY_ENERGY_BY_METER_SQL
