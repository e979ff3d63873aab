"""Source divergence audit: how far the word use of each source is from that of the others in its language.

Every language has a vocabulary of its own: the terms that enough of its
documents hold, found by ``CountVectorizer`` without a limit on their number.
One fit serves all languages, because each term is counted under its
language's name.  The documents' sparse count vectors are summed by language
and source; sources are then compared term by term, in blocks of terms that hold
one column for each source, so no pair of documents or terms is ever formed.

Shares are whole billionths, computed in exact decimals, so that sums do not
depend on the order in which Spark adds them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.byte_words import sliced
from tessera.session import reliable_checkpoint
from tessera.sources.tables import read_table

#: Shares are counted in billionths; each kept term is seen this often more than counted.
BILLION, PRIOR = 1_000_000_000, 5
MAX_INT = 2**31 - 1
#: Bytes of text that a task handles at once.
BATCH_BYTES = 4_000_000


def with_named_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, terms): a text's terms in order, each as its language in hexadecimal digits, a colon and the term.

    Terms are runs of letters and non-ASCII characters, with A-Z in lower case.
    Texts are cut as bytes, where one table turns letters to lower case and all else in ASCII to spaces.
    """
    table = bytes(c if c >= 128 or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 2, BATCH_BYTES):
            out = []
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(2).cast(pa.binary()).to_pylist()):
                prefix = lang.encode().hex().encode() + b":"
                terms = text.translate(table).split()
                out.append(prefix + (b" " + prefix).join(terms) if terms else b"")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(out, pa.binary()).cast(pa.string())],
                names=["lang", "source", "terms"])

    return (docs.select("lang", "source", "text").mapInArrow(name, "lang string, source string, terms string")
            .withColumn("terms", F.split("terms", " ")))


def group_term_counts(docs: DataFrame, min_docs: int) -> DataFrame:
    """(lang, source, term, count) of every kept term that a source uses; ``docs`` holds no NULLs.

    The vocabulary lies on the driver, as ``CountVectorizer`` has it: terms in at least ``min_docs`` documents.
    """
    named = with_named_terms(docs)
    # Texts without terms, so that the vocabulary always has an entry.
    seed = docs.sparkSession.range(min_docs).select(F.array(F.lit("")).alias("terms"))
    model = CountVectorizer(inputCol="terms", outputCol="vector", minDF=min_docs, vocabSize=MAX_INT).fit(
        named.select("terms").unionByName(seed))
    vector = F.unwrap_udt("vector")
    sums = (model.transform(named).select("lang", "source", F.explode(F.arrays_zip(
        vector["indices"].alias("index"), vector["values"].alias("n"))).alias("x"))
        .groupBy("lang", "source", "x.index").agg(F.sum(F.col("x.n").cast("long")).alias("count")))
    terms = pd.Series(model.vocabulary, dtype=str).str.split(":").str[-1]
    vocabulary = docs.sparkSession.createDataFrame(
        pd.DataFrame({"index": np.arange(len(terms), dtype="int32"), "term": terms}), "index int, term string")
    return reliable_checkpoint(sums.join(vocabulary.where("term <> ''"), "index").drop("index"))


def share(count: Column | str, total: str = "total", kept: str = "kept") -> Column:
    """1 + floor(a billion times a term's smoothed share), as a long; NULL where a language keeps no term."""
    count = F.col(count) if isinstance(count, str) else count
    top = F.lit(BILLION).cast("decimal(10,0)") * (count + PRIOR).cast("decimal(20,0)")
    return 1 + F.call_function("div", top, (F.col(total) + PRIOR * F.col(kept)).cast("decimal(20,0)"))


def distances(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum of share differences over all kept terms, (lang, a, b, value), for each two groups a < b of a language.

    ``groups`` numbers a language's groups from 0 as ``g``.
    """
    rare = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("g", "unseen")))["unseen"].alias("unseen"))
    rows = (counts.join(groups.select("lang", "source", "g", "total", "kept"), ["lang", "source"])
            .groupBy("lang", "term").agg(F.collect_list("g").alias("g"), F.collect_list(share("count")).alias("p"))
            .join(rare, "lang").select("lang", "g", "p", "unseen"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros((1, 1), dtype=np.int64))
        for batch in batches:
            for lang, part in batch.groupby("lang"):
                shares = np.tile(np.array(part["unseen"].iloc[0], dtype=np.int64), (len(part), 1))
                shares[np.repeat(np.arange(len(part)), part["g"].map(len)), np.concatenate(part["g"].to_list())] = \
                    np.concatenate(part["p"].to_list())
                sums[lang] = sums[lang] + np.stack([np.abs(shares - shares[:, [k]]).sum(axis=0)
                                                    for k in range(shares.shape[1])])
        for lang, values in sums.items():
            a, b = np.triu_indices(len(values), 1)
            yield pd.DataFrame({"lang": lang, "a": a, "b": b, "value": values[a, b]})

    return (rows.mapInPandas(compare, "lang string, a int, b int, value long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))


def audit_sources(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Compare the sources of each language, and name the terms that each uses more than its language does.

    ``docs`` needs text, lang and source; NULLs count as empty strings, and
    repeated rows as documents of their own.  A language keeps the terms that at least
    ``min_docs`` of its documents hold.  Returns (lang, source, part, item, value, rank):

    * part ``pair``: for each other source (``item``) of the language, the sum of the
      differences between the two sources' shares of all kept terms, widest first;
    * part ``term``: the ``top_terms`` terms whose share in the source most exceeds that in the language.

    Sources without any kept term take part in the pairs; where a language keeps no
    term all differences are 0.  An empty table gives an empty result.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = group_term_counts(docs, min_docs)
    in_lang = counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"))
    langs = in_lang.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_count").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
              .join(langs, "lang", "left").fillna(0, ["total", "kept", "lang_total"])
              .withColumn("g", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1))
    groups = reliable_checkpoint(groups.withColumn("unseen", F.when(F.col("kept") > 0, share(F.lit(0)))))

    found = distances(counts, groups.where("kept > 0"))
    both_ways = found.unionByName(found.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    own, other = groups.select("lang", "source", F.col("g").alias("a")), groups.select(
        "lang", F.col("source").alias("item"), F.col("g").alias("b"))
    pairs = (own.join(other, "lang").where("a <> b").join(both_ways, ["lang", "a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    q = share("lang_count", "lang_total")
    more = (counts.join(groups, ["lang", "source"]).join(in_lang, ["lang", "term"])
            .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                    (share("count") - q).alias("value")).where("value > 0"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = lambda df: df.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).unionByName(ranked(more).where(F.col("rank") <= top_terms))


def source_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all stored documents."""
    return audit_sources(read_table(spark, data_dir, "documents"))
