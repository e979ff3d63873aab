"""Day-ahead load forecast: each building's hourly consumption, foretold from the days before.

Every hour is described by what the building used at that hour on earlier days
(a week ago, the last days of the same kind, yesterday) and by how its daily
level has moved.  All of these are divided by the building's level, so that one linear
regression serves all buildings; it is fitted on the hours before the test period.
A forecast for a day uses no reading of that day or later ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.calendar import floor_to_seconds, utc_hour, utc_weekday
from tessera.plans.energy import MICROS_PER_DAY, consumption, minutes
from tessera.session import reliable_checkpoint
from tessera.sources.tables import read_table

TEST_FROM = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)
#: Days that make up a building's level, and that a row needs behind it to teach the regression.
LEVEL_DAYS = 28


def hourly_consumption(mins: DataFrame) -> DataFrame:
    """Mean consumption of each site's hours: site, hour_start and actual_w."""
    rows = mins.select("site", floor_to_seconds("timestamp", 3600).alias("hour_start"), consumption().alias("w"))
    return rows.where(F.col("w").isNotNull()).groupBy("site", "hour_start").agg(F.avg("w").alias("actual_w"))


def with_history(hours: DataFrame) -> DataFrame:
    """Add to each hour last_week_w, level and the features, all from days before its own.

    Windows hold one site's values of one hour of the day, or one site's daily means: a row a day.
    """
    rows = reliable_checkpoint(hours.withColumns({
        "day": F.floor(F.unix_micros("hour_start") / MICROS_PER_DAY), "hour": utc_hour("hour_start"),
        "weekday": utc_weekday("hour_start")}).withColumn("weekend", F.col("weekday") >= 5))

    def mean(column: str, first: int, last: int, *same: str) -> Column:
        """Mean from ``first`` to ``last`` days ago, of the rows that agree in ``same``."""
        return F.avg(column).over(Window.partitionBy("site", *same).orderBy("day").rangeBetween(-first, -last))

    days = rows.groupBy("site", "day").agg(F.avg("actual_w").alias("mean_w"))
    days = days.select("site", "day", mean("mean_w", LEVEL_DAYS, 1).alias("level"), F.avg("mean_w").over(
        Window.partitionBy("site").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)).alias("ever"),
        mean("mean_w", 1, 1).alias("day_1"), mean("mean_w", 8, 8).alias("day_8"),
        mean("mean_w", 3, 1).alias("days_3"), mean("mean_w", 10, 8).alias("days_10"))
    past = {f"ago_{n}": mean("actual_w", n, n, "hour") for n in (1, 7, 8)}
    past |= {f"kind_{n}": mean("actual_w", n, 1, "hour", "weekend") for n in (7, 14, 28)}
    past["weeks"] = mean("actual_w", LEVEL_DAYS, 1, "hour", "weekday")
    rows = rows.withColumns(past).join(days, ["site", "day"])
    usual = F.coalesce("weeks", "kind_28", "level")
    features = [F.coalesce(c, usual) for c in past]
    features += [F.coalesce(F.col(a) - F.col(b), F.lit(0.0)) for a, b in (("day_1", "day_8"), ("days_3", "days_10"))]
    return rows.select("site", "hour_start", "day", "actual_w", F.col("ago_7").alias("last_week_w"), "level",
                       F.coalesce(usual, "ever", F.lit(0.0)).alias("usual"),
                       F.when(F.col("level") > 0, F.transform(F.array(*features), lambda x: x / F.col("level"))).alias("features"))


def day_ahead_load_forecast(mins: DataFrame, test_from: dt.datetime = TEST_FROM) -> DataFrame:
    """A forecast for every hour from ``test_from`` on that has a consumption, beside that of a week before.

    Returns site, hour_start, actual_w, last_week_w (NULL if missing) and forecast_w.  Buildings without a reading in
    the last four weeks get the mean of their earlier days, and 0 on their first day.  Without
    any building that has four weeks of readings before ``test_from``, the forecast is the usual value at that hour.
    """
    rows = reliable_checkpoint(with_history(hourly_consumption(mins)))
    first = rows.groupBy("site").agg(F.min("day").alias("first_day"))
    known = rows.where((F.col("hour_start") < test_from) & F.col("features").isNotNull()).join(first, "site").where(
        F.col("day") >= F.col("first_day") + LEVEL_DAYS)
    taught = known.select(array_to_vector("features").alias("features"), (F.col("actual_w") / F.col("level")).alias("label"))
    asked = rows.where(F.col("hour_start") >= test_from)
    forecast = F.col("usual")
    if not taught.isEmpty():
        model = LinearRegression(solver="normal", regParam=1e-4).fit(taught)
        parts = F.zip_with("features", F.array(*[F.lit(float(w)) for w in model.coefficients]), lambda x, w: x * w)
        forecast = F.coalesce(F.col("level") * F.aggregate(parts, F.lit(float(model.intercept)), lambda a, b: a + b), forecast)
    return asked.select("site", "hour_start", "actual_w", "last_week_w", forecast.alias("forecast_w"))


def day_ahead_load_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return day_ahead_load_forecast(minutes(read_table(spark, data_dir, "site_readings")))
