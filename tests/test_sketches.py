"""The heavy-hitter summaries keep their error bound under any split into tasks."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.operators.sketches import heavy_hitters


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(0, 60).map(lambda i: f"w{i * i % 97}"), min_size=1, max_size=400),
       st.integers(1, 6), st.integers(2, 12))
def test_estimates_within_bound(spark, words, parts, capacity):
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(parts)
    got = {r.value: r.estimate for r in heavy_hitters(df, "word", capacity).collect()}
    exact = Counter(words)
    bound = len(words) / (capacity + 1)
    for w, n in exact.items():
        est = got.get(w, 0)
        assert est <= n and n - est <= bound, (w, n, est, bound)
