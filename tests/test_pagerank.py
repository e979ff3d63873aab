"""PageRank: the distributed iteration agrees with a direct power iteration."""

from __future__ import annotations

import numpy as np

from tessera.operators.pagerank import pagerank
from tessera.plans import football as FB

from .conftest import data_dir


def _power_iteration(edges, damping=0.85, rounds=3000):
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for s, _, w in edges:
        out[idx[s]] += w
    r = np.full(n, 1.0 / n)
    for _ in range(rounds):
        new = np.full(n, (1 - damping) / n)
        new += damping * sum(r[i] for i in range(n) if out[i] == 0) / n
        for s, d, w in edges:
            new[idx[d]] += damping * r[idx[s]] * w / out[idx[s]]
        r = new
    return dict(zip(nodes, r))


def _graphs():
    # Graph a has a dangling node (4) and a parallel edge; graph b links all pairs.
    rows = [("a", 1, 2, 3.0), ("a", 2, 3, 1.0), ("a", 3, 1, 2.0), ("a", 1, 3, 1.0), ("a", 3, 4, 1.0),
            ("a", 1, 2, 1.0), ("a", 4, 1, 0.0)]
    rows = [r for r in rows if r[3] > 0]
    rows += [("b", s, d, float(1 + (s * d) % 3)) for s in range(5, 10) for d in range(5, 10) if s != d]
    return rows


def test_ranks_match_power_iteration(spark):
    rows = _graphs()
    edges = spark.createDataFrame(rows, "g string, src long, dst long, w double")
    ranks = {(r.g, r.node): r.pagerank for r in pagerank(edges).collect()}
    for g in ("a", "b"):
        want = _power_iteration([(s, d, w) for gg, s, d, w in rows if gg == g])
        for node, value in want.items():
            assert abs(ranks[(g, node)] - value) < 1e-9


def test_team_ranks_sum_to_one(spark):
    ranks = FB.player_pass_pagerank_job(spark, data_dir("sf0.01"))
    sums = ranks.groupBy("competition", "team").sum("pagerank").collect()
    assert sums and all(abs(r[2] - 1.0) < 1e-9 for r in sums)
    edges = FB.pass_network_edges_job(spark, data_dir("sf0.01"))
    players = edges.selectExpr("competition", "team", "passer as p").union(
        edges.selectExpr("competition", "team", "receiver as p")).distinct().count()
    assert ranks.count() == players
