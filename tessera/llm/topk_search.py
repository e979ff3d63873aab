"""Exact inner-product search, score at a time, over an impact-ordered index.

Like vectors share a block of the index.  A block holds posting segments, one for
each quantised impact (a component's size) and dimension, highest impact first.
A query adds up segments in this order.  After each impact the part still missing
from a score is bounded by the norm of the vector's remaining components; vectors
that can't reach the k-th best score drop out, and the scan stops when few are
left.  Those are scored again exactly, so the result never depends on where it
stopped.  A block is bounded by its centre and radius, and left out for all queries
whose k-th best score from other blocks it can't reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.vector_blocks import BLOCK_ROWS, as_matrix, block_count, finite, pack_blocks
from tessera.session import reliable_checkpoint
from tessera.sources.tables import read_table

IMPACTS = 8
#: The scan of a block stops when this share of its scores is still open.
OPEN_SHARE = 0.02
#: What 32-bit sums of products of unit vectors may be off by.
ROUNDING = 1e-5
#: Vectors around which others are gathered into blocks, at most.
CENTRES = 1024
#: Blocks of the index that one task searches after each other.
SHARD_BLOCKS = 8
QUERY_ROWS = 512
INDEX = "shard int, ids binary, width int, postings binary, impacts binary, segments binary, centre binary, radius double"


class IndexBlock(NamedTuple):
    """Posting segments by falling impact, then dimension; ``segments`` holds their lengths."""

    ids: np.ndarray
    postings: np.ndarray
    impacts: np.ndarray
    segments: np.ndarray
    centre: np.ndarray
    radius: float

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> IndexBlock:
        size = np.abs(vectors)
        level = np.minimum(size * (IMPACTS / (size.max(initial=0) or 1.0)), IMPACTS - 1).astype(np.int64)
        rows, dims = np.nonzero(vectors)
        segment = (IMPACTS - 1 - level[rows, dims]) * vectors.shape[1] + dims
        order = np.argsort(segment, kind="stable")
        centre = vectors.mean(axis=0)
        return cls(ids, rows[order].astype(np.int32), vectors[rows, dims][order],
                   np.bincount(segment, minlength=IMPACTS * vectors.shape[1]).reshape(IMPACTS, -1), centre,
                   float(np.linalg.norm(vectors - centre, axis=1).max()))

    def vectors(self) -> np.ndarray:
        width = self.segments.shape[1]
        out = np.zeros((len(self.ids), width))
        out[self.postings, np.repeat(np.tile(np.arange(width), IMPACTS), self.segments.ravel())] = self.impacts
        return out

    def bound(self, queries: np.ndarray) -> np.ndarray:
        """The highest score that any vector of the block can have with each query."""
        reach = np.linalg.norm(queries, axis=1)
        return queries @ self.centre + reach * (self.radius + 1e-9 * (self.radius + np.linalg.norm(self.centre)))


def possible_members(block: IndexBlock, queries: np.ndarray, query_ids: np.ndarray, kth: np.ndarray,
                     k: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, row) positions that may be among the k best, given each query's k-th best score so far."""
    level_of = np.repeat(np.arange(IMPACTS), block.segments.sum(axis=1))
    squares = np.zeros((IMPACTS + 1, len(block.ids)))
    scale = float(np.abs(block.impacts).max(initial=0)) * np.sqrt(queries.shape[1]) or 1.0
    impacts = block.impacts / scale
    np.add.at(squares, (level_of, block.postings), impacts ** 2)
    missing = np.sqrt(squares[::-1].cumsum(axis=0)[::-1])[1:] + ROUNDING
    reach = np.linalg.norm(queries, axis=1)
    reach[reach == 0] = 1.0
    unit, impacts = (queries / reach[:, None]).T.astype(np.float32), impacts.astype(np.float32)[:, None]
    least = kth / reach / scale
    partial = np.zeros((len(block.ids), len(queries)), dtype=np.float32)
    partial[block.ids[:, None] == query_ids] = -np.inf
    start = 0
    for level in range(IMPACTS):
        for dim in np.flatnonzero(block.segments[level]):
            end = start + block.segments[level, dim]
            partial[block.postings[start:end]] += impacts[start:end] * unit[dim]
            start = end
        rest = missing[level][:, None]
        if np.isneginf(kth).any() and len(block.ids) >= k:
            least = np.maximum(least, np.partition(partial - rest, -k, axis=0)[-k])
        possible = (partial + rest >= least) & (partial > -np.inf)
        if possible.mean() <= OPEN_SHARE:
            break
    return np.nonzero(possible.T)


def search_shard(queries: np.ndarray, query_ids: np.ndarray, blocks: list[IndexBlock],
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best (query position, vector id, score) in some blocks for each query, whole-numbered and exact.

    A query's own row is no candidate; ties go to the smaller id.
    """
    asked, ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    kth = np.full(len(queries), -np.inf)
    bounds = [block.bound(queries) for block in blocks]
    for n in sorted(range(len(blocks)), key=lambda n: -bounds[n].mean()):
        some = np.flatnonzero(bounds[n] >= kth)
        if not len(some):
            continue
        q, v = possible_members(blocks[n], queries[some], query_ids[some], kth[some], k)
        q, vectors = some[q], blocks[n].vectors()
        exact = [np.einsum("ij,ij->i", queries[q[at:at + 65536]], vectors[v[at:at + 65536]])
                 for at in range(0, len(q), 65536)]
        asked, ids = np.concatenate([asked, q]), np.concatenate([ids, blocks[n].ids[v]])
        scores = np.concatenate([scores, *exact])
        order = np.lexsort((ids, -scores, asked))
        asked, ids, scores = asked[order], ids[order], scores[order]
        rank = np.arange(len(asked)) - np.searchsorted(asked, asked)
        kth[asked[rank == k - 1]] = scores[rank == k - 1]
        asked, ids, scores = asked[rank < k], ids[rank < k], scores[rank < k]
    return asked, ids, scores.astype(np.int64)


def near_blocks(vectors: DataFrame) -> tuple[DataFrame, int]:
    """``vectors`` with a block number, like vectors together, and the number of blocks.

    Each vector goes to the nearest of at most ``CENTRES`` vectors picked by the hash of their
    ids; what gathers around one is split into blocks by hash.
    """
    picked = [np.array(r["vector"]) for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").select("vector")
              .limit(min(CENTRES, block_count(vectors))).collect()]
    width = max(map(len, picked), default=0)
    centres = np.zeros((len(picked), width))
    for i, values in enumerate(picked):
        centres[i, :len(values)] = values / (np.linalg.norm(values) or 1.0)

    @F.pandas_udf("int")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            data = np.zeros((len(batch), width))
            for i, values in enumerate(batch):
                data[i, :len(values)] = values[:width]
            yield pd.Series((data @ centres.T).argmax(axis=1))

    placed = vectors.withColumn("centre", nearest("vector") if picked else F.lit(0))
    sizes = {r["centre"]: r["count"] for r in placed.groupBy("centre").count().collect()}
    parts = [-(-sizes.get(c, 0) // BLOCK_ROWS) for c in range(len(picked))]
    first = [sum(parts[:c]) for c in range(len(picked))]
    look_up = lambda numbers: F.get(F.lit(numbers or [0]), F.col("centre"))
    block = look_up(first) + F.pmod(F.xxhash64("vec_id"), look_up(parts))
    return placed.select("vec_id", "vector", block.cast("int").alias("block")), sum(parts)


def impact_index(vectors: DataFrame) -> tuple[DataFrame, int]:
    """The index of (vec_id, vector) rows, one row for each block, and its number of shards."""
    placed, blocks = near_blocks(vectors)
    shards = max(1, -(-blocks // SHARD_BLOCKS))

    def build(part: pd.DataFrame) -> pd.DataFrame:
        width = int(part["vector"].map(len).max())
        data = np.zeros((len(part), width))
        for i, values in enumerate(part["vector"]):
            data[i, :len(values)] = values
        block = IndexBlock.of(part["vec_id"].to_numpy("int64"), data)
        return pd.DataFrame([[part["block"].iloc[0] % shards, block.ids.tobytes(), width, block.postings.tobytes(),
                              block.impacts.tobytes(), block.segments.tobytes(), block.centre.tobytes(), block.radius]],
                            columns=[c.split()[0] for c in INDEX.split(", ")])

    return reliable_checkpoint(placed.groupBy("block").applyInPandas(build, INDEX)), shards


def stored_block(row, width: int) -> IndexBlock:
    """A block as the index stores it, with empty segments up to ``width`` dimensions."""
    more = width - row.width
    return IndexBlock(np.frombuffer(row.ids, np.int64), np.frombuffer(row.postings, np.int32),
                      np.frombuffer(row.impacts), np.pad(np.frombuffer(row.segments, np.int64).reshape(IMPACTS, -1),
                                                         ((0, 0), (0, more))),
                      np.pad(np.frombuffer(row.centre), (0, more)), row.radius)


def top_k_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k vectors with the highest inner product for every query, exactly.

    Both tables hold (vec_id, vector), with whole-numbered components.  Returns
    (query_id, rank, vec_id, score), fewer than k rows where there are fewer
    candidates.  A candidate with the query's id is left out.  Rows without an id
    and vectors that are NULL or hold a NULL or non-finite component take no part; a
    shorter vector counts as padded with zeros.  Scores are exact up to 2**53.
    """
    vectors, queries = (finite(rows, "vector").where("vec_id IS NOT NULL").select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")) for rows in (vectors, queries))
    index, shards = impact_index(vectors)
    query_blocks = block_count(queries, QUERY_ROWS)
    asked = pack_blocks(queries, "vec_id", "vector", query_blocks)

    def search(asked: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros(0, np.int64)] * 3
        if len(asked) and len(index):
            width = int(max(asked["width"].max(), index["width"].max()))
            ids, data = as_matrix(asked.iloc[0], width)
            q, *found = search_shard(data, ids, [stored_block(row, width) for row in index.itertuples()], k)
            found = [ids[q], *found]
        return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], found)))

    to_each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    found = (asked.withColumn("shard", to_each(shards)).groupBy("block", "shard")
             .cogroup(index.withColumn("block", to_each(query_blocks)).groupBy("block", "shard"))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 best matches of every hundredth embedding among all others, on components scaled to 1/1024."""
    rows = finite(read_table(spark, data_dir, "embeddings"), "embedding").select(  # floor() turns NaN into 0
        "vec_id", F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")).cast("double")).alias("vector"))
    return top_k_neighbours(rows, rows.where("vec_id % 100 = 0"))
