"""Exact medians and the anomalies built on them."""

from __future__ import annotations

import random
import statistics

import pytest

from tessera.operators.medians import exact_medians
from tessera.plans import consumption_anomalies as CA, energy

from .compare import assert_same_rows, duck_rows, spark_rows
from .conftest import data_dir, duck


def test_equals_a_plain_median(spark):
    draw = random.Random(4)
    groups = {"one": [3.5], "two": [1.0, 2.0], "equal": [7.0] * 50, "far": [0.0] * 3 + [1e300] * 3,
              "odd": [draw.gauss(0, 1) for _ in range(999)], "even": [draw.gauss(0, 1) for _ in range(1000)],
              "long": [10 ** draw.uniform(-12, 12) * draw.choice([-1, 1]) for _ in range(4000)],
              "hot": [float(draw.randrange(5000)) for _ in range(20_000)], "pairs": [1.0, 1.0, 9.0, 9.0]}
    rows = [(k, v) for k, values in groups.items() for v in values] + [("one", None), ("one", float("nan")), (None, 4.0)]
    found = exact_medians(spark.createDataFrame(rows, "k string, x double").repartition(5), ["k"], "x").collect()
    assert {r["k"]: r["median"] for r in found} == {k: statistics.median(v) for k, v in groups.items()}
    assert len(found) == len(groups)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_anomalies_match_sql(spark, scale):
    got = spark_rows(CA.consumption_anomalies_job(spark, data_dir(scale)))
    assert got
    assert_same_rows(got, duck_rows(duck(data_dir(scale)), CA.CONSUMPTION_ANOMALIES_SQL))


def test_other_units_report_the_same_minutes(spark):
    mins = energy.minutes(energy.load_readings(spark, data_dir("sf0.001")))
    scaled = mins.withColumns({c: mins[c] * 1024 for c in energy.CONSUMPTION_METERS})
    keys = [{(r["site"], r["timestamp"]) for r in CA.consumption_anomalies(m).collect()} for m in (mins, scaled)]
    assert keys[0] == keys[1]
