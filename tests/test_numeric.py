"""Exact money and half-up percentages against Python's Decimal."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.numeric import cents, from_cents, ratio_pct


def _half_up(num: int, den: int) -> float:
    return float((Decimal(100 * num) / Decimal(den)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**9, 10**9)), min_size=1, max_size=200))
def test_ratio_pct_is_exact_half_up(spark, pairs):
    df = spark.createDataFrame(pairs + [(7, 0), (1, 8), (1, 400), (-1, 400), (5, 2000)], "n long, d long")
    for n, d, got in df.select("n", "d", ratio_pct(F.col("n"), F.col("d")).alias("p")).collect():
        assert got == (None if d == 0 else _half_up(n, d)), (n, d, got)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(-10**9, 10**9), min_size=1, max_size=200))
def test_two_decimal_figures_round_trip_through_cents(spark, values):
    figures = [v / 100 for v in values]
    df = spark.createDataFrame([(x,) for x in figures] + [(None,), (float("nan"),)], "x double")
    rows = df.select("x", cents("x").alias("c"), from_cents(cents("x")).alias("back")).collect()
    for x, c, back in rows[:-2]:
        assert c == round(Decimal(repr(x)) * 100) and back == x
    assert [r.c for r in rows[-2:]] == [0, 0]
