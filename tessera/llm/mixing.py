"""Mixing sources to target weights with nested hash thresholds.

Every document has a fixed hash.  A source's share is the documents whose hash
lies below a threshold.  To find it, words are summed by source and hash
bucket, and only the bucket in which the budget runs out is divided further.
The last bucket, of at most 128 documents, is filled as closely as
its documents allow.  Documents are never sorted, and reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import reliable_checkpoint
from tessera.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
HASH_BITS, LEVEL_BITS = 60, 5
LAST_BUCKET = 128


def source_targets(sizes: list[int], weights: list[float], max_repeats: int) -> list[float]:
    """Words wanted of each source: shares by weight, none above ``max_repeats`` times its size.

    What a capped source cannot give is shared again among the others.
    """
    targets, left = [0.0] * len(sizes), float(sum(sizes))
    free = [i for i, size in enumerate(sizes) if size]
    while free:
        weight = sum(weights[i] for i in free)
        full = [i for i in free if left * weights[i] / weight > max_repeats * sizes[i]]
        if not full:
            for i in free:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = float(max_repeats * sizes[i])
            left -= targets[i]
        free = [i for i in free if i not in full]
    return targets


def fill_bucket(rows):
    """Choose documents of one bucket whose words come nearest to the budget, largest first."""
    rows = rows.sort_values(["size", "h"], ascending=[False, True])
    left, keep = float(rows["budget"].iloc[0]), []
    for size in rows["size"]:
        keep.append(size <= left)
        left -= size if size <= left else 0
    if not all(keep):  # one more, if that comes nearer
        last = len(keep) - 1 - keep[::-1].index(False)
        keep[last] = rows["size"].iloc[last] < 2 * left
    return rows.loc[keep, ["source_no", "h"]]


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """How often a mix takes each document, so that sources come near their target words.

    Sources in code point order (NULL last) weigh ``weights``, repeating; they
    share the words of all documents.  Returns (doc_id, size, source_size,
    target, copies), with size in words.  A NULL text has no words.  Documents
    without words, which no budget counts, are taken as often as their source's
    documents are at least.  Rows that repeat a doc_id are taken or left
    together.  Other columns of ``docs`` are ignored; an empty table gives an
    empty result.  One row for each source reaches the driver
    and goes to all tasks.
    """
    spark = docs.sparkSession
    rows = reliable_checkpoint(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - HASH_BITS).alias("h")))
    sources = sorted(rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect(),
                     key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in sources]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sources))], max_repeats)
    plan = []
    for number, (source, target) in enumerate(zip(sources, targets)):
        whole = min(int(target // source["size"]), max_repeats) if source["size"] else 0
        budget = target - whole * source["size"] if whole < max_repeats else 0.0
        plan.append((number, source["source"], source["size"], target, whole, budget))
    table = spark.createDataFrame(plan, "source_no int, source string, source_size long, target double, whole int, "
                                        "budget double")
    named = rows.join(F.broadcast(table), rows["source"].eqNullSafe(table["source"]))
    named = named.select("doc_id", "size", "h", "source_no", "source_size", "target", "whole", "budget")

    # For each source the hash range in which its budget runs out, what is left of the budget there, and its documents.
    edges = {p[0]: (0, 1 << HASH_BITS, p[5], sources[p[0]]["n"]) for p in plan if p[5] > 0}
    schema = "source_no int, low long, high long, left double, n long"

    def within(found: dict) -> DataFrame:
        ranges = spark.createDataFrame([(k, *v) for k, v in found.items()], schema)
        return (named.select("source_no", "h", "size").join(F.broadcast(ranges), "source_no")
                .where((F.col("h") >= F.col("low")) & (F.col("h") < F.col("high"))))

    running = Window.partitionBy("source_no").orderBy("bucket")
    for shift in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        wide = {k: v for k, v in edges.items() if v[3] > LAST_BUCKET}
        if not wide:
            break
        found = (within(wide).groupBy("source_no", "left", F.shiftright("h", shift).alias("bucket"))
                 .agg(F.sum("size").alias("size"), F.count("*").alias("n"))
                 .withColumn("upto", F.sum("size").over(running)).where(F.col("upto") > F.col("left"))
                 .groupBy("source_no", "left").agg(F.min(F.struct("bucket", "upto", "size", "n")).alias("edge")))
        edges |= {r["source_no"]: (r["edge"]["bucket"] << shift, (r["edge"]["bucket"] + 1) << shift,
                                   r["left"] - (r["edge"]["upto"] - r["edge"]["size"]), r["edge"]["n"])
                  for r in found.collect()}
    chosen = (within(edges).groupBy("source_no", "h").agg(F.sum("size").alias("size"), F.first("left").alias("budget"))
              .groupBy("source_no").applyInPandas(fill_bucket, "source_no int, h long")
              .withColumn("extra", F.lit(1)))
    starts = spark.createDataFrame([(p[0], edges[p[0]][0] if p[0] in edges else 0) for p in plan],
                                   "source_no int, below long")
    return (named.join(F.broadcast(starts), "source_no").join(chosen, ["source_no", "h"], "left")
            .select("doc_id", "size", "source_size", "target",
                    (F.col("whole") + F.when(F.col("h") < F.col("below"), 1).otherwise(F.coalesce("extra", F.lit(0))))
                    .cast("int").alias("copies")))


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the words that a mix of their sources takes of them."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))
