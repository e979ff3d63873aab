"""Connected components of a link table, by randomised contraction.

Each round maps every linked node to the neighbour (or itself) that comes first
in that round's random order and rewrites the links between those
representatives.  A constant share of the nodes goes in every round, whatever
the graph's shape, and each step is a join or an aggregate with map-side
combining, so neither long chains nor stars with a hot centre pile up in a task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import reliable_checkpoint


def spanning_links(n: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most n - 1 links that connect what the links a-b between n nodes connect.

    Each node of a component is linked with the component's smallest node.
    """
    first = np.arange(n)
    while len(a):
        low = np.minimum(first[a], first[b])
        old = first.copy()
        np.minimum.at(first, a, low)
        np.minimum.at(first, b, low)
        np.minimum.at(first, old, first)
        first = first[first]
        if np.array_equal(old, first):
            break
    nodes = np.flatnonzero(first != np.arange(n))
    return nodes, first[nodes]


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (two long columns, a and b) with one node of their component.

    Returns (node, component), one row per node that has a link to another
    node.  Repeated links, links of a node with itself, and links in either or
    both directions are fine; rows with a NULL are ignored.  An empty table
    gives an empty result.
    """
    links = links.toDF("a", "b").where("a <> b").distinct()
    links = reliable_checkpoint(links)
    rounds = []
    while not links.isEmpty():
        number = len(rounds)
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda c: F.struct(F.xxhash64(F.lit(number), c).alias("h"), F.col(c).alias("node"))
        nearest = both.groupBy("a").agg(F.min(order("b")).alias("b"))
        step = reliable_checkpoint(nearest.select(
            F.col("a").alias("node"), F.least(order("a"), F.col("b"))["node"].alias("to")))
        rounds.append(step)
        links = reliable_checkpoint(
            links.join(step.toDF("a", "a_to"), "a").join(step.toDF("b", "b_to"), "b")
            .where("a_to <> b_to")
            .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct())
    if not rounds:
        return links.toDF("node", "component")
    found = rounds.pop().toDF("node", "component")
    while rounds:
        found = (rounds.pop().join(found.withColumnRenamed("node", "to"), "to", "left")
                 .select("node", F.coalesce("component", "to").alias("component")))
    return found
