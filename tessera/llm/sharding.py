"""Shards of near-equal bytes for groups of documents that must stay together.

Karmarkar-Karp differencing: every item starts as a partition that holds it in
one shard and nothing in the others; the two partitions with the largest spread
are combined, the fullest shards of one with the emptiest of the other, until
one is left.

Documents with equal texts form a group and share a shard.  Items are the
groups that hold over a thousandth of all bytes (so there are fewer than 1,024)
and bundles of the other groups, dealt by hash into 4,096 bundles.  The
number of items is therefore bounded however large the corpus is, and only their
sizes reach the driver.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import reliable_checkpoint
from tessera.sources.tables import read_table

LARGE_GROUPS = 1024
BUNDLES = 4096


def differencing(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item, by Karmarkar-Karp differencing over ``shards`` shards."""
    heap = [(-size, i, [0] * (shards - 1) + [size], [[] for _ in range(shards - 1)] + [[i]])
            for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    number = len(sizes)
    while len(heap) > 1:
        _, _, sums, items = heapq.heappop(heap)
        _, _, more, others = heapq.heappop(heap)
        joined = []
        for total, kept, extra, added in zip(sums, items, reversed(more), reversed(others)):
            if len(kept) < len(added):
                kept, added = added, kept
            kept.extend(added)
            joined.append((total + extra, kept))
        joined.sort(key=lambda x: x[0])
        sums = [total for total, _ in joined]
        heapq.heappush(heap, (sums[0] - sums[-1], number, sums, [kept for _, kept in joined]))
        number += 1
    out = [0] * len(sizes)
    for shard, items in enumerate(heap[0][3] if heap else []):
        for i in items:
            out[i] = shard
    return out


def number_within(df: DataFrame, group: str, order: list[str], rows: int, name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, no group passing through one task.

    Rows of a group are dealt by hash of the order columns into pieces, numbered
    there, and shifted by the row counts of the group's earlier pieces.
    """
    pieces = 64 + rows // 1_000_000
    df = df.withColumn("_piece", F.pmod(F.xxhash64(*order), F.lit(pieces)))
    before = Window.partitionBy(group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy(group, "_piece").agg(F.count("*").alias("_n"))
    counts = counts.select(group, "_piece", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(group, "_piece").orderBy(*order)
    return (df.withColumn("_row", F.row_number().over(inside) - 1)
            .join(counts, [group, "_piece"])
            .withColumn(name, (F.col("_row") + F.col("_before")).cast("long"))
            .drop("_piece", "_row", "_before"))


def shard_by_bytes(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Deal documents into shards of near-equal bytes; equal texts share a shard.

    Returns (doc_id, size, text_crc32, shard, slot): size is the text's UTF-8
    bytes plus 1 for the separator, slot numbers a shard's documents from 0.
    A NULL text counts as empty and goes with the empty texts.  Every row is
    dealt, repeated rows too; other columns of ``docs`` are ignored.  An empty
    table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = reliable_checkpoint(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("text_key")))
    bundle = F.pmod(F.xxhash64("text_key"), F.lit(BUNDLES)).cast("int")
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("size"))
    large = F.col("size") * LARGE_GROUPS > total
    items = (groups.groupBy(F.when(large, F.col("text_key")).alias("text_key"),
                            F.when(~large, bundle).alias("bundle"))
             .agg(F.sum("size").alias("size")).collect())
    items.sort(key=lambda r: (-r["size"], r["bundle"] if r["bundle"] is not None else -1, r["text_key"] or b""))
    placed = list(zip(items, differencing([r["size"] for r in items], shards)))
    spark = docs.sparkSession
    of_group = spark.createDataFrame([(r["text_key"], s) for r, s in placed if r["bundle"] is None],
                                     "text_key binary, group_shard int")
    of_bundle = spark.createDataFrame([(r["bundle"], s) for r, s in placed if r["bundle"] is not None],
                                      "bundle int, bundle_shard int")
    dealt = (rows.withColumn("bundle", bundle)
             .join(F.broadcast(of_group), "text_key", "left").join(F.broadcast(of_bundle), "bundle", "left")
             .select("doc_id", "size", "text_crc32", F.coalesce("group_shard", "bundle_shard").alias("shard")))
    return (number_within(dealt, "shard", ["doc_id", "text_crc32"], count, "slot")
            .select("doc_id", "size", "text_crc32", "shard", "slot"))


def document_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, with the law they follow."""
    dealt = shard_by_bytes(read_table(spark, data_dir, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
