"""Minutes in which a building consumes far more or less than it usually does at that time.

A minute is compared with its peers: those of the same building, hour of day and
kind of day (weekend or not), in UTC.  Medians describe what is usual, so the odd minutes
themselves hardly move it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.calendar import utc_hour, utc_weekday
from tessera.operators.medians import exact_medians
from tessera.plans.energy import CONSUMPTION_METERS, consumption, load_readings, minutes
from tessera.session import reliable_checkpoint

PEERS = ["site", "hour", "weekend"]


def consumption_anomalies(mins: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Minutes whose consumption is more than ``threshold`` spreads from the usual.

    ``usual_w`` is the median of the peers' consumption and ``spread_w`` the median of their
    distances from it.  Minutes with a missing meter are left out, and so are peers that mostly agree exactly.
    """
    rows = reliable_checkpoint(mins.select(
        "site", "timestamp", consumption().alias("consumption_w"), utc_hour("timestamp").alias("hour"),
        (utc_weekday("timestamp") >= 5).alias("weekend")).where(F.col("consumption_w").isNotNull()))
    usual = exact_medians(rows, PEERS, "consumption_w").withColumnRenamed("median", "usual_w")
    rows = reliable_checkpoint(rows.join(usual, PEERS).withColumn("off", F.abs(F.col("consumption_w") - F.col("usual_w"))))
    spread = exact_medians(rows, PEERS, "off").withColumnRenamed("median", "spread_w")
    return rows.join(spread, PEERS).where((F.col("spread_w") > 0) & (F.col("off") > threshold * F.col("spread_w"))).select(
        "site", "timestamp", "consumption_w", "usual_w", "spread_w")


def consumption_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return consumption_anomalies(minutes(load_readings(spark, data_dir)))


CONSUMPTION_ANOMALIES_SQL = f"""
WITH m AS (SELECT site, timestamp,
    {', '.join(f"avg(DISTINCT CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS {c}" for c in CONSUMPTION_METERS)}
    FROM readings GROUP BY ALL),
c AS (SELECT site, timestamp, {' + '.join(CONSUMPTION_METERS)} AS consumption_w, hour(timestamp) AS h,
      isodow(timestamp) >= 6 AS we FROM m WHERE {' + '.join(CONSUMPTION_METERS)} IS NOT NULL),
u AS (SELECT *, median(consumption_w) OVER (PARTITION BY site, h, we) AS usual_w FROM c),
s AS (SELECT *, median(abs(consumption_w - usual_w)) OVER (PARTITION BY site, h, we) AS spread_w FROM u)
SELECT site, timestamp, consumption_w, usual_w, spread_w FROM s
WHERE spread_w > 0 AND abs(consumption_w - usual_w) > 10 * spread_w
"""
