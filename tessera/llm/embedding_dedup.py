"""Near-duplicate embeddings by cosine, compared in tiles along principal components.

Vectors are rotated so that the first dimensions carry most of the variance.  A
tile compares two blocks of vectors: it adds up products over the leading
dimensions and bounds what the others can still add by the norms of the
remaining parts.  Pairs that cannot reach the threshold drop out; the rest are
measured on the original vectors in double precision.

Every block meets every other, so time grows with the square of the number of
different vectors.  Disk does not: blocks are stored once and read by the tasks
that compare them, and a task gives out one row for each linked vector, with
its number of links and one link that keeps its group connected.  Equal vectors
are compared once and counted by their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components, spanning_links
from tessera.llm.vector_blocks import (as_matrix, block_count, finite, in_few_partitions, pack_where_they_lie,
                                       paired_with_itself)
from tessera.session import reliable_checkpoint
from tessera.sources.tables import read_table

#: Share of the variance that the leading dimensions hold.
LEADING = 0.95
#: Share of a tile's pairs above which all are measured at once instead of one by one.
FEW = 0.01


def unit_vectors(block, width: int) -> np.ndarray:
    """The vectors of a packed block, scaled to length 1."""
    _, data = as_matrix(block, width)
    return data / np.linalg.norm(data, axis=1, keepdims=True)


def principal_axes(blocks: DataFrame) -> np.ndarray:
    """Leading orthogonal axes by falling variance; one sum for each pair of dimensions reaches the driver."""
    width = blocks.agg(F.max("width")).first()[0] or 1

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            for _, block in batch.iterrows():
                data = unit_vectors(block, width)
                total += data.T @ data
        yield pd.DataFrame({"cell": np.arange(width * width), "total": total.ravel()})

    total = np.zeros(width * width)
    for row in (blocks.select("n", "width", "bits", "ids", "data").mapInPandas(moments, "cell int, total double")
                .groupBy("cell").agg(F.sum("total").alias("total")).collect()):
        total[row["cell"]] = row["total"]
    values, axes = np.linalg.eigh(total.reshape(width, width))
    held = np.cumsum(values[::-1])
    return axes[:, ::-1][:, :1 + np.searchsorted(held, LEADING * held[-1])]


def leading_part(unit: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Unit vectors along ``axes`` and, as a last column, the norm of what these leave out.

    The product of two such rows is at least the vectors' cosine.
    """
    part = unit @ axes
    rest = np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", part, part)))
    return np.column_stack([part, rest]).astype(np.float32)


def similar_pairs(a: np.ndarray, b: np.ndarray, a_leading: np.ndarray, b_leading: np.ndarray,
                  threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of unit vectors in ``a`` and ``b`` with a cosine of at least ``threshold``."""
    open_pairs = np.flatnonzero(a_leading @ b_leading.T >= threshold - 1e-4)
    if len(open_pairs) > FEW * len(a) * len(b):
        return np.nonzero(a @ b.T >= threshold)
    i, j = np.divmod(open_pairs, len(b))
    near = np.concatenate([np.einsum("ij,ij->i", a[i[at:at + 32768]], b[j[at:at + 32768]]) >= threshold
                           for at in range(0, len(i), 32768)] or [np.zeros(0, dtype=bool)])
    return i[near], j[near]


def summed_links(parts: list[pd.DataFrame]) -> pd.DataFrame:
    """One row per node of (node, links, to) rows: its links in all, and one that keeps its group connected."""
    rows = pd.concat(parts)
    nodes, at = np.unique(np.concatenate([rows["node"], rows["to"]]), return_inverse=True)
    a, b = at[:len(rows)], at[len(rows):]
    to = nodes.copy()
    x, y = spanning_links(len(nodes), a, b)
    to[x] = nodes[y]
    links = np.zeros(len(nodes), dtype=np.int64)
    np.add.at(links, a, rows["links"].to_numpy())
    return pd.DataFrame({"node": nodes, "links": links, "to": to})


def near_duplicate_vectors(rows: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Link vectors whose cosine reaches ``threshold`` and group what the links connect.

    ``rows`` has vec_id and embedding.  Returns (vec_id, n_links, component_id,
    kept): how many other vectors a vector is linked with, the smallest vec_id of its
    group, and whether it is that one.  Vectors that are NULL, zero or hold a
    NULL or non-finite component link with nothing.  A shorter vector counts as
    padded with zeros.  A NULL vec_id is never a group's smallest, unless the group
    has no other; then all its rows are kept.  Other columns are ignored; an empty table gives an
    empty result.
    """
    rows = rows.select(F.col("vec_id").cast("long"), "embedding")
    usable = finite(rows, "embedding").where(F.exists("embedding", lambda x: x != 0))
    # Two hashes with different seeds, 128 bits, stand for a vector where rows find their group.
    marks = [F.xxhash64("embedding").alias("mark"), F.xxhash64(F.lit(1), "embedding").alias("mark2")]
    # Vectors are linked under a number of their own, as vec_id may be NULL.
    kinds = (usable.groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
             .coalesce(block_count(rows)).withColumn("node", F.monotonically_increasing_id()))
    packed = pack_where_they_lie(kinds.withColumn("kind", F.struct("node", "first", "copies", *marks)),
                                 "node", "embedding", "kind")
    blocks = in_few_partitions(packed).select("block", "n", "width", "bits", "ids", "data",
                                              F.col("members.copies").alias("copies"))
    axes = principal_axes(blocks)

    def opened(pair: dict, side: str) -> tuple[np.ndarray, ...]:
        block = {c[2:]: value for c, value in pair.items() if c.startswith(side)}
        unit = unit_vectors(block, len(axes))
        return np.frombuffer(block["ids"], dtype=np.int64), unit, leading_part(unit, axes), block["copies"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = pd.DataFrame({"node": [], "links": [], "to": []}, dtype="int64")
        last = None
        for batch in batches:
            tiles = [found]
            for pair in batch.to_dict("records"):
                if last != pair["a_block"]:  # a block's pairs mostly follow each other
                    last, (ids, a, a_leading, copies) = pair["a_block"], opened(pair, "a_")
                if last == pair["b_block"]:
                    i, j = similar_pairs(a, a, a_leading, a_leading, threshold)
                    i, j = i[i != j], j[i != j]
                    nodes, links = ids, np.bincount(i, copies[j], len(ids))
                else:
                    other_ids, b, b_leading, other_copies = opened(pair, "b_")
                    i, j = similar_pairs(a, b, a_leading, b_leading, threshold)
                    nodes = np.concatenate([ids, other_ids])
                    links = np.concatenate([np.bincount(i, other_copies[j], len(ids)),
                                            np.bincount(j, copies[i], len(other_ids))])
                    j = j + len(ids)
                to = nodes.copy()
                x, y = spanning_links(len(nodes), i, j)
                to[x] = nodes[y]
                tiles.append(pd.DataFrame({"node": nodes, "links": links.astype(np.int64), "to": to})[links > 0])
            found = summed_links(tiles)
        yield found

    found = reliable_checkpoint(paired_with_itself(blocks).mapInPandas(compare, "node long, links long, to long"))
    groups = connected_components(found.select("node", "to"))
    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    kinds = packed.select(F.inline("members"))
    firsts = groups.join(kinds.select("node", "first"), "node").groupBy("component").agg(F.min("first").alias("component_id"))
    groups = groups.join(firsts, "component").select("node", "component_id")
    labelled = (kinds.join(counted, "node", "left").join(groups, "node", "left").select(
        "mark", "mark2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "first").alias("component_id")))
    linked = usable.select("vec_id", *marks).join(labelled, ["mark", "mark2"]).select("vec_id", "n_links", "component_id")
    good = F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    alone = rows.where(~good).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                     F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings with their links and near-duplicate group at a cosine of 0.9."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
