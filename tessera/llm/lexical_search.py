"""Ranked lexical search over an inverted index, by Block-Max MaxScore.

The index is a DataFrame with a row for each shard of documents and term.  A
term's postings lie in blocks: one for each range of 256 documents in which it
occurs, a byte for a document's place there.  Every block comes with its highest
term frequency and its shortest document, which bound what it can add to a score.

A query joins its terms' postings and each shard keeps the best documents seen so
far.  Terms whose bounds together cannot lift a document among them are not
essential: only documents with an essential term are looked at, and a block of
the other terms is read only if its maximum can still matter.  The shards' best
documents are then merged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.byte_words import ALPHANUMERIC, numbered_words, sliced
from tessera.session import reliable_checkpoint
from tessera.sources.tables import read_table

#: Documents a block spans, bytes of text a shard holds at most, and queries answered together.
BLOCK_DOCS, SHARD_BYTES, QUERY_BLOCK = 256, 32_000_000, 1000
#: Length counts for three quarters of a document's weight; all figures are whole numbers.
LENGTH_PART, BILLION = 75, 1_000_000_000
BLOCK = np.dtype([("range", "<u4"), ("postings", "<u4"), ("most", "<u4"), ("shortest", "<u4")])
INDEX_SCHEMA = "shard string, term binary, df long, words long, docs binary, counts binary, blocks binary"


def _binary(data: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """An Arrow binary column whose values are the stretches of ``data`` between ``cuts``."""
    offsets = (cuts * data.itemsize).astype("<i4")
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1,
                                 [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes())])


def index_documents(docs: DataFrame) -> DataFrame:
    """Index the texts of ``docs`` (doc_id, text); rows with a NULL doc_id are left out.

    Each shard also has a row for the empty term, with the ids and lengths of all its
    documents; there ``df`` counts those with words, and ``words`` adds them up.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(sliced(batches, 1, SHARD_BYTES)):
            shard = f"{TaskContext.get().partitionId()}-{number}"
            codes, lengths, terms = numbered_words(batch.column(1), ALPHANUMERIC)
            n = max(batch.num_rows, 1)
            places, counts = np.unique(codes * n + np.repeat(np.arange(batch.num_rows), lengths), return_counts=True)
            term, doc = places // n, places % n

            def rows(names, df, words, docs, counts, blocks) -> pa.RecordBatch:
                columns = [pa.array([shard] * len(df)), names, pa.array(df, pa.int64()), pa.array(words, pa.int64()),
                           docs, counts, blocks]
                return pa.RecordBatch.from_arrays(columns, names=["shard", "term", "df", "words", "docs", "counts", "blocks"])

            ids, all_docs = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8"), np.array([0, batch.num_rows])
            yield rows(pa.array([b""], pa.binary()), [int((lengths > 0).sum())], [int(lengths.sum())],
                       _binary(ids, all_docs), _binary(lengths.astype("<u4"), all_docs), pa.array([b""], pa.binary()))
            if not len(term):
                continue
            highest = np.maximum.reduceat(counts, np.flatnonzero(np.diff(term, prepend=-1)))
            for kind, own in (("<u1", highest < 256), ("<u4", highest >= 256)):  # counts take a byte where they fit
                keep = own[term]
                t, d, c = term[keep], doc[keep], counts[keep]
                if not len(t):
                    continue
                first = np.flatnonzero(np.diff(t * n + d // BLOCK_DOCS, prepend=-1))
                blocks = np.empty(len(first), dtype=BLOCK)
                blocks["range"], blocks["postings"] = d[first] // BLOCK_DOCS, np.diff(first, append=len(t))
                blocks["most"], blocks["shortest"] = np.maximum.reduceat(c, first), np.minimum.reduceat(lengths[d], first)
                cuts = np.append(np.flatnonzero(np.diff(t, prepend=-1)), len(t))
                df = np.diff(cuts)
                yield rows(terms.take(pa.array(t[cuts[:-1]])), df, np.add.reduceat(c, cuts[:-1]),
                           _binary((d % BLOCK_DOCS).astype("u1"), cuts), _binary(c.astype(kind), cuts),
                           _binary(blocks, np.searchsorted(first, cuts)))

    named = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    return named.mapInArrow(build, INDEX_SCHEMA)


def query_terms(queries: DataFrame) -> DataFrame:
    """(block, term, uses): which queries use a term and how often, in blocks of about ``QUERY_BLOCK`` queries.

    Each block also has the empty term, which brings the shards' documents along.
    """
    queries = reliable_checkpoint(queries.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
                                  .where("item_id is not null and text is not null").distinct())
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(query, item, term, times) for query, item, text in zip(batch["query"], batch["item_id"], batch["text"])
                    for term, times in Counter(text.encode().translate(ALPHANUMERIC).split()).items()]
            yield pd.DataFrame(rows, columns=["query", "item_id", "term", "times"])

    found = queries.withColumn("query", F.xxhash64("item_id", "text")).mapInPandas(
        cut, "query long, item_id long, term binary, times long")
    own = found.groupBy(F.pmod("query", F.lit(blocks)).alias("block"), "term").agg(
        F.collect_list(F.struct("query", "item_id", "times")).alias("uses"))
    return own.unionByName(own.select("block").distinct().select(
        "block", F.lit(b"").alias("term"), F.array().cast(own.schema["uses"].dataType).alias("uses")))


class Postings:
    """One term's postings in a shard; its blocks are decoded when first needed."""

    def __init__(self, row, weight: int, norms: np.ndarray, norm_of_length, ranges: int):
        blocks = np.frombuffer(row.blocks, dtype=BLOCK)
        most = blocks["most"].astype(np.int64)
        self.places = np.frombuffer(row.docs, dtype="u1")
        self.counts = np.frombuffer(row.counts, dtype="<u1" if len(row.counts) == len(row.docs) else "<u4")
        self.ends = np.cumsum(blocks["postings"], dtype=np.int64)
        self.number = {r: i for i, r in enumerate(blocks["range"].tolist())}
        self.weight, self.norms = weight, norms
        self.bounds = np.zeros(ranges, dtype=np.int64)  # the most that a document of each range can gain
        self.bounds[blocks["range"]] = weight * (BILLION * most // (1000 * most + 8 * norm_of_length(blocks["shortest"])))
        self.decoded: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def read(self, part: int) -> tuple[np.ndarray, np.ndarray]:
        """Places within a range, and what the term adds to the documents there."""
        if part not in self.decoded:
            i = self.number[part]
            cut = slice(self.ends[i - 1] if i else 0, self.ends[i])
            places, counts = self.places[cut].astype(np.int64), self.counts[cut].astype(np.int64)
            norm = self.norms[part * BLOCK_DOCS + places]
            self.decoded[part] = places, self.weight * (BILLION * counts // (1000 * counts + 8 * norm))
        return self.decoded[part]


def best_documents(lists: list[tuple[Postings, int]], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best documents of a shard for (postings, times in the query) pairs."""
    lists = sorted(lists, key=lambda x: int(x[0].bounds.max()) * x[1])
    bounds = np.stack([p.bounds * times for p, times in lists])
    reach = np.cumsum(bounds.max(axis=1))  # what the terms up to each can add together, anywhere
    most = bounds.sum(axis=0)
    best_ids, best, least = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), 1
    for part in np.argsort(-most, kind="stable").tolist():
        if most[part] < least:
            break
        essential = int(np.searchsorted(reach, least))
        scores = np.zeros(BLOCK_DOCS, dtype=np.int64)
        for i in range(essential, len(lists)):
            if bounds[i, part]:
                places, gains = lists[i][0].read(part)
                scores[places] += gains * lists[i][1]
        seen, rest = scores > 0, int(bounds[:essential, part].sum())
        for i in range(essential - 1, -1, -1):
            if not (seen & (scores + rest >= least)).any():
                break
            if bounds[i, part]:
                places, gains = lists[i][0].read(part)
                scores[places] += gains * lists[i][1]
                rest -= int(bounds[i, part])
        else:
            new = np.flatnonzero(seen & (scores >= least))
            best_ids, best = np.append(best_ids, ids[part * BLOCK_DOCS + new]), np.append(best, scores[new])
            order = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[order], best[order]
            least = int(best[-1]) if len(best) == k else 1
    return best_ids, best


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for each query, as (item_id, rank, doc_id, score).

    ``queries`` has item_id and text; every different pair is a query of its own,
    and rows with a NULL in either give nothing.  A query's terms count as often as it repeats them.
    Equal scores are ranked by doc_id; documents without any term of the query are left out.
    ``index`` comes from :func:`index_documents`, stored or not.
    """
    found = reliable_checkpoint(index.join(query_terms(queries), "term"))
    whole = found.where(F.col("term") == b"").dropDuplicates(["shard"]).agg(F.sum("df"), F.sum("words")).first()
    n_docs, n_words = whole[0] or 0, max(whole[1] or 0, 1)
    df = found.select("shard", "term", "df").distinct().groupBy("term").agg(F.sum("df").alias("all_df"))
    weight = F.floor(1000 * F.log((2 * n_docs + 2) / (2 * F.col("all_df") + 1))).cast("long")
    norm_of_length = lambda n: 100 - LENGTH_PART + LENGTH_PART * n.astype(np.int64) * n_docs // n_words

    def answer(part: pd.DataFrame) -> pd.DataFrame:
        shard = part[part["term"] == b""].iloc[0]
        ids, norms = np.frombuffer(shard["docs"], dtype="<i8"), norm_of_length(np.frombuffer(shard["counts"], dtype="<u4"))
        asked: dict[tuple[int, int], list[tuple[Postings, int]]] = {}
        for row in part.itertuples():
            if row.term and row.weight > 0:
                postings = Postings(row, row.weight, norms, norm_of_length, -(-len(ids) // BLOCK_DOCS))
                for use in row.uses:
                    asked.setdefault((use["query"], use["item_id"]), []).append((postings, use["times"]))
        out = [pd.DataFrame({"query": np.int64(0), "item_id": np.int64(0), "doc_id": ids[:0], "score": ids[:0]})]
        for (query, item), lists in asked.items():
            doc_ids, scores = best_documents(lists, ids, k)
            out.append(pd.DataFrame({"query": query, "item_id": item, "doc_id": doc_ids, "score": scores}))
        return pd.concat(out)

    best = found.join(df.select("term", weight.alias("weight")), "term").groupBy("shard", "block").applyInPandas(
        answer, "query long, item_id long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten stored documents closest in wording to each benchmark item."""
    return search(index_documents(read_table(spark, data_dir, "documents")), read_table(spark, data_dir, "benchmark"))
