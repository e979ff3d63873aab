"""Top-k operators against Python sorting, with ties and NULL keys."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.operators.ranking import best_per_group, top_k, top_k_per_group

ROWS = st.lists(st.tuples(st.sampled_from(["g1", "g2", "g3"]), st.one_of(st.none(), st.sampled_from("abcde")),
                          st.integers(0, 4)), min_size=0, max_size=60)
ORDER = [("v", True, True), ("k", False, True)]


def _key(row):
    _, k, v = row
    return (-v, k is None, k or "")


@settings(max_examples=5, deadline=None)
@given(ROWS)
def test_per_group_matches_sorting(spark, rows):
    df = spark.createDataFrame(rows, "g string, k string, v long")
    got = sorted((r.g, r.rank, r.k, r.v) for r in top_k_per_group(df, ["g"], ORDER, 3).collect())
    want = []
    for g in sorted({r[0] for r in rows}):
        ranked = sorted((r for r in rows if r[0] == g), key=_key)[:3]
        want += [(g, i + 1, k, v) for i, (_, k, v) in enumerate(ranked)]
    # Rows equal in (v, k) are interchangeable, so compare the ordered keys.
    assert [(g, r, k, v) for g, r, k, v in got] == sorted(want)
    best = {r.g: (r.k, r.v) for r in best_per_group(df, ["g"], ORDER, ["k", "v"]).collect()}
    assert best == {g: (k, v) for g, r, k, v in want if r == 1}


@settings(max_examples=5, deadline=None)
@given(ROWS)
def test_global_top_k_matches_sorting(spark, rows):
    df = spark.createDataFrame(rows, "g string, k string, v long")
    got = [(r.k, r.v) for r in top_k(df, ORDER, 4).collect()]
    assert got == [(k, v) for _, k, v in sorted(rows, key=_key)[:4]]
