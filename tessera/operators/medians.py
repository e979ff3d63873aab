"""Exact medians of many groups, without bringing any group together.

The span of values that holds a group's middle is divided into bins; counts tell
which bin the middle lies in, and its span is divided next.  Each pass sends one
row per group, bin and task, so a group may hold any share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import reliable_checkpoint

BINS = 1024


def exact_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(keys, median) of every group's values; the mean of the two middle ones where their number is even.

    Rows with a NULL key or a NULL or NaN value are left out.
    """
    rows = reliable_checkpoint(rows.select(*keys, F.col(value).cast("double").alias("v")).dropna())
    spans = reliable_checkpoint(rows.groupBy(*keys).agg(
        F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"), F.lit(0).cast("long").alias("below")))
    done = spans.where("low = high").select(*keys, F.col("low").alias("median"))
    while not (spans := spans.where("low < high")).isEmpty():
        step = F.least(F.floor((F.col("v") - F.col("low")) / (F.col("high") - F.col("low")) * BINS), F.lit(BINS - 1))
        bins = (rows.join(spans, keys).where("v between low and high").groupBy(*keys, "n", "below", step.alias("bin"))
                .agg(F.count("*").alias("rows"), F.min("v").alias("least"), F.max("v").alias("most")))
        end = F.col("below") + F.sum("rows").over(Window.partitionBy(*keys).orderBy("bin"))
        holds = lambda rank: (F.col("end") - F.col("rows") <= rank) & (rank < F.col("end"))
        first, second = F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2)
        spans = reliable_checkpoint(
            bins.withColumn("end", end).where(holds(first) | holds(second)).groupBy(*keys, "n")
            .agg(F.count("*").alias("parts"), F.min("least").alias("low"), F.max("most").alias("high"),
                 F.min("most").alias("left"), F.max("least").alias("right"), F.min(F.col("end") - F.col("rows")).alias("below")))
        # Middle values in two bins are the last of one and the first of the other.
        apart = F.when(F.col("parts") == 2, (F.col("left") + F.col("right")) / 2).when(F.col("low") == F.col("high"), F.col("low"))
        done = done.unionByName(spans.select(*keys, apart.alias("median")).where("median is not null"))
        spans = spans.where("parts = 1").select(*keys, "n", "low", "high", "below")
    return done
