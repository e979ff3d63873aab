"""Word totals kept current while article exports arrive as a stream.

Each micro-batch keeps, per page id, only its latest revision and compares
it with the revision kept so far: only a strictly later revision (by
timestamp, then revision id) replaces it.  The batch logs the winning
revisions and their word counts, and works out word deltas: the new revision's counts
added and the replaced revision's counts subtracted.  The batch then stores
the new totals, those of the batch before it plus the deltas, so each kept
revision counts once; the newest folder below ``totals`` is the result table.
The page and word logs are partitioned by a hash bucket of the page id, so a
batch reads only the buckets of the pages it holds; each batch writes only its
own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import qualifies, raw_tokens
from tessera.plans.articles import WORD_DOCUMENT_FREQUENCY_SQL, latest_revisions
from tessera.session import fresh_path
from tessera.sources.tables import table_path
from tessera.streaming.logs import BatchLog, bucket_of
from tessera.streaming.runner import read_stream, run_to_end

PAGES_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("ts", T.TimestampType()),
                             T.StructField("rid", T.LongType()), T.StructField("bucket", T.IntegerType())])
PAGE_WORDS_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("rid", T.LongType()),
                                  T.StructField("word", T.StringType()), T.StructField("count", T.LongType()),
                                  T.StructField("bucket", T.IntegerType())])
TOTALS_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("total_count", T.LongType())])


def _later(a_ts, a_rid, b_ts, b_rid):
    """Whether revision (a_ts, a_rid) is later than (b_ts, b_rid); NULL sorts first."""
    return F.struct(a_ts.alias("t"), a_rid.alias("r")) > F.struct(b_ts.alias("t"), b_rid.alias("r"))


def word_totals(deltas: DataFrame) -> DataFrame:
    """The deltas summed per word, words with a positive total."""
    return (deltas.groupBy("word").agg(F.sum("total_count").alias("total_count"))
            .where(F.col("total_count") > 0))


def streaming_word_counts(spark: SparkSession, source: str, state_root: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over ``source`` and return the current word totals."""
    pages = BatchLog(spark, f"{state_root}/pages", PAGES_SCHEMA, partition_by="bucket")
    page_words = BatchLog(spark, f"{state_root}/page_words", PAGE_WORDS_SCHEMA, partition_by="bucket")
    totals = BatchLog(spark, f"{state_root}/totals", TOTALS_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = latest_revisions(batch).select(
            "id", F.col("revision.timestamp").alias("ts"), F.col("revision.id").alias("rid"),
            F.col("revision.text").alias("text")).withColumn("bucket", bucket_of(F.col("id"))).persist()
        buckets = [r["bucket"] for r in latest.select("bucket").distinct().collect()]
        logged = pages.read(below=batch_id).where(F.col("bucket").isin(buckets))
        kept = logged.groupBy("id").agg(F.max_by(F.struct("ts", "rid"), F.struct("ts", "rid")).alias("k")).select(
            "id", F.col("k.ts").alias("k_ts"), F.col("k.rid").alias("k_rid"), F.lit(True).alias("known"))
        winners = latest.join(kept, "id", "left").where(
            F.col("known").isNull() | _later(F.col("ts"), F.col("rid"), F.col("k_ts"), F.col("k_rid"))).persist()
        new_words = (winners.select("id", "rid", "bucket", F.explode(raw_tokens("text")).alias("word"))
                     .where(qualifies(F.col("word")))
                     .groupBy("id", "rid", "bucket", "word").agg(F.count(F.lit(1)).alias("count")))
        replaced_keys = winners.where(F.col("known")).select("id", F.col("k_rid").alias("rid"))
        replaced = (page_words.read(below=batch_id).where(F.col("bucket").isin(buckets))
                    .join(replaced_keys, ["id", "rid"], "left_semi"))
        delta = new_words.select("word", F.col("count").alias("total_count")).unionByName(
            replaced.select("word", (-F.col("count")).alias("total_count")))
        pages.write(winners, batch_id)
        page_words.write(new_words, batch_id)
        totals.write(word_totals(totals.latest(below=batch_id).unionByName(delta)), batch_id)
        winners.unpersist()
        latest.unpersist()

    run_to_end(read_stream(spark, source, max_files_per_trigger), merge, f"{state_root}/checkpoint")
    return totals.latest()


def streaming_word_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming_word_counts(spark, table_path(data_dir, "articles"), fresh_path(spark, "word_counts"))


STREAMING_WORD_COUNTS_SQL = f"""
SELECT word, occurrences AS total_count FROM ({WORD_DOCUMENT_FREQUENCY_SQL}) f
"""
