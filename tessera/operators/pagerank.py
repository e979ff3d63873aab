"""PageRank of many weighted graphs at once.

Ranks solve, for every graph g with N nodes,

    rank(v) = (1 - d) / N + d * (sum over edges u->v of rank(u) * w(u, v) / out(u)
                                 + sum over nodes u without out-edges of rank(u) / N)

What nodes without out-edges hand on is spread like the constant term, so it
only scales the solution: the ranks are the solution without that sum, divided
by its total.  All graphs are iterated together in DataFrames, from even ranks.  Each
step shrinks what is left of the error by the damping factor at least, so the change
made by a step bounds the error after it, and iteration stops once that is small enough.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import reliable_checkpoint

#: Steps planned as one query; their result is stored, which keeps plans short.
STEPS_PER_CHECKPOINT = 8


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9, nodes: DataFrame | None = None) -> DataFrame:
    """Ranks of every node of every graph, each graph's within ``tolerance`` in total.

    ``edges`` has columns g (graph key, string), src, dst (long) and w
    (positive weight, parallel edges allowed).  ``nodes`` (g, node) names all
    nodes where some may have no edge.  Returns (g, node, pagerank).
    """
    edges = edges.select(F.col("g").cast("string"), "src", "dst", F.col("w").cast("double"))
    edges = reliable_checkpoint(edges.groupBy("g", "src", "dst").agg(F.sum("w").alias("w")))
    out = edges.groupBy("g", "src").agg(F.sum("w").alias("out"))
    links = reliable_checkpoint(edges.join(out, ["g", "src"]).select(
        "g", "src", "dst", (damping * F.col("w") / F.col("out")).alias("share")))
    if nodes is None:
        nodes = edges.select("g", F.col("src").alias("node")).union(edges.select("g", F.col("dst").alias("node")))
    nodes = nodes.select(F.col("g").cast("string"), "node").distinct()
    sizes = nodes.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    even = reliable_checkpoint(nodes.join(sizes, "g").select("g", "node", (1 / F.col("n")).alias("r")))
    base = even.withColumn("r", (1 - damping) * F.col("r"))

    # A graph's ranks without the nodes' hand-on sum to 1 - damping at least, so errors grow by no more than that.
    most_steps = math.ceil(math.log(tolerance * (1 - damping) / 2) / math.log(damping))
    ranks = even
    for step in range(1, most_steps + 1):
        flow = links.join(ranks.withColumnRenamed("node", "src"), ["g", "src"]).select(
            "g", F.col("dst").alias("node"), (F.col("r") * F.col("share")).alias("r"))
        if step % STEPS_PER_CHECKPOINT and step < most_steps:
            ranks = base.unionByName(flow).groupBy("g", "node").agg(F.sum("r").alias("r"))
            continue
        before = ranks.select("g", "node", F.lit(0.0).alias("r"), F.col("r").alias("old"))
        ranks = reliable_checkpoint(base.unionByName(flow).withColumn("old", F.lit(0.0)).unionByName(before)
                                    .groupBy("g", "node").agg(F.sum("r").alias("r"), F.sum("old").alias("old")))
        gained = F.sum(F.col("r") - F.col("old"))
        graphs = reliable_checkpoint(ranks.groupBy("g").agg(
            (F.sum(F.abs(F.col("r") - F.col("old"))) / F.sum("r")).alias("change"),
            (gained / (1 - damping - gained)).alias("missing")))
        if 2 * damping / (1 - damping) * (graphs.agg(F.max("change")).first()[0] or 0) <= tolerance:
            break
        # Totals settle slowly where few nodes hand nothing on; what they still gain tells how much is missing.
        ranks = ranks.join(graphs, "g").select("g", "node", (F.col("r") * (1 + F.col("missing"))).alias("r"))
    totals = ranks.groupBy("g").agg(F.sum("r").alias("total"))
    return ranks.join(totals, "g").select("g", "node", (F.col("r") / F.col("total")).alias("pagerank"))
