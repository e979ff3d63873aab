"""Article jobs: XML loading, the current-pages merge and word statistics.

Shared rules:

* Each page id counts once, with its latest revision: the largest
  ``revision.timestamp``, ties broken by the largest ``revision.id``.  The
  latest revision is found with a ``max_by`` aggregate, so a page exported
  many times is reduced map-side before any shuffle.
* Words of a text follow :mod:`tessera.functions.text`.  Counting jobs
  explode the raw tokens first and filter them afterwards, which keeps the
  filter inside generated code; only the word-list job builds arrays.
* Dates and years are UTC.

``*_job(spark, data_dir)`` wrappers read the stored ``articles`` table; the
``*_SQL`` constants state the results over a table named ``articles``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.calendar import utc_date, utc_year
from tessera.functions.text import STOP_WORDS, normalized_text, qualifies, raw_tokens, word_list
from tessera.operators.ranking import top_k, top_k_per_group
from tessera.operators.sketches import heavy_hitters
from tessera.session import fresh_path, reliable_checkpoint
from tessera.sources.articles_xml import read_articles_xml
from tessera.sources.tables import read_table
from tessera.streaming.logs import BatchLog


def load_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "articles")


def revision_order():
    """Sort key of revisions: later timestamp first wins, then larger id."""
    return F.struct(F.col("revision.timestamp"), F.col("revision.id"))


def latest_revisions(articles: DataFrame) -> DataFrame:
    """One row per page id with its latest revision (id, title, revision)."""
    best = F.max_by(F.struct("title", "revision"), revision_order()).alias("best")
    return articles.groupBy("id").agg(best).select("id", "best.title", "best.revision")


def latest_texts(articles: DataFrame) -> DataFrame:
    """(id, title, ts, text) of each page's latest revision.

    Only the revision fields needed are carried through the aggregate, so
    the scan reads revision.id, revision.timestamp and revision.text and not
    the rest of the struct.
    """
    value = F.struct(F.col("title"), F.col("revision.timestamp").alias("ts"), F.col("revision.text").alias("text"))
    best = F.max_by(value, revision_order()).alias("best")
    return articles.groupBy("id").agg(best).select("id", "best.title", "best.ts", "best.text")


def page_words(articles: DataFrame, match: str = "substring", keep=("id",)) -> DataFrame:
    """One row per qualifying word occurrence of the latest revisions."""
    texts = latest_texts(articles)
    tokens = texts.select(*keep, F.explode(raw_tokens("text")).alias("word"))
    return tokens.where(qualifies(F.col("word"), match))


# SQL fragments for the statements that restate the jobs.
_LATEST = """(SELECT id, title, revision.timestamp AS ts, revision.text AS text FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY revision.timestamp DESC NULLS LAST,
                                 revision.id DESC NULLS LAST) AS rn FROM articles) WHERE rn = 1)"""
_SQL_NORMALIZED = ("regexp_replace(regexp_replace(lower(text), '[.,;:!?()\\[\\]{}]', '', 'g'), "
                   "'[ \\n]+', ' ', 'g')")
_SQL_STOP = "|".join(STOP_WORDS)


def _sql_words(match: str = "substring") -> str:
    stop = (f"NOT regexp_matches(w, '{_SQL_STOP}')" if match == "substring"
            else f"w NOT IN ({', '.join(repr(s) for s in STOP_WORDS)})")
    return (f"list_filter(string_split({_SQL_NORMALIZED}, ' '), "
            f"lambda w: regexp_full_match(w, '[a-z]{{5,}}') AND {stop})")


def _sql_word_rows(match: str = "substring") -> str:
    return (f"(SELECT id, ts, unnest({_sql_words(match)}) AS word FROM {_LATEST} l)")


# ---------------------------------------------------------------------------
# Loading and the current-pages table


def articles_xml_load(spark: SparkSession, xml_path: str, parquet_path: str | None = None) -> DataFrame:
    """Read the XML export into (id, title, date, text) and store it as Parquet."""
    pages = read_articles_xml(spark, xml_path)
    flat = pages.select("id", "title", utc_date("revision.timestamp").alias("date"),
                        F.col("revision.text").alias("text"))
    out = parquet_path or fresh_path(spark, "articles_flat")
    flat.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


CURRENT_PAGES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("title", T.StringType()),
    T.StructField("revision_id", T.LongType()), T.StructField("revision_time", T.TimestampType()),
    T.StructField("text", T.StringType()), T.StructField("revisions", T.LongType())])
SEEN_REVISIONS_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("revision_id", T.LongType())])


def latest_article_revisions(spark: SparkSession, articles: DataFrame, table_root: str | None = None) -> DataFrame:
    """Upsert a batch of page elements into the current-pages table below ``table_root``.

    The table has one row per page id: its latest revision by timestamp, then
    revision id, and the number of different revisions met.  Older revisions
    change nothing, so merging batches in any order gives the same table.  Each
    merge stores the table anew in a folder of its own, the newest folder below
    ``pages`` being the current one, so readers and failed merges don't disturb
    each other.  Returns the table after the merge.
    """
    root = table_root or fresh_path(spark, "current_pages")
    pages = BatchLog(spark, f"{root}/pages", CURRENT_PAGES_SCHEMA)
    seen = BatchLog(spark, f"{root}/seen", SEEN_REVISIONS_SCHEMA)
    merge_id = max(pages.batches(), default=-1) + 1
    incoming = articles.select("id", "title", F.col("revision.id").alias("revision_id"),
                               F.col("revision.timestamp").alias("revision_time"), F.col("revision.text").alias("text"))
    seen.write(seen.latest(below=merge_id).unionByName(incoming.select("id", "revision_id")).distinct(), merge_id)
    revisions = seen.latest().groupBy("id").agg(F.count("revision_id").alias("revisions"))
    kept = F.max_by(F.struct("title", "revision_id", "revision_time", "text"), F.struct("revision_time", "revision_id"))
    current = (pages.latest(below=merge_id).drop("revisions").unionByName(incoming)
               .groupBy("id").agg(kept.alias("kept")).select("id", "kept.*"))
    pages.write(current.join(revisions, "id", "left").fillna(0, ["revisions"]), merge_id)
    return pages.latest()


def latest_article_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_article_revisions(spark, load_articles(spark, data_dir))


LATEST_ARTICLE_REVISIONS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY revision.timestamp DESC NULLS LAST,
                                        revision.id DESC NULLS LAST) AS rn FROM articles),
c AS (SELECT id, count(DISTINCT revision.id) AS revisions FROM articles GROUP BY id)
SELECT r.id, r.title, r.revision.id AS revision_id, r.revision.timestamp AS revision_time,
       r.revision.text AS text, c.revisions
FROM r JOIN c ON r.id = c.id WHERE rn = 1
"""


# ---------------------------------------------------------------------------
# Word lists and counts


def article_word_lists(articles: DataFrame, match: str = "substring") -> DataFrame:
    """Each page's latest revision as (id, title, date, words)."""
    texts = latest_texts(articles)
    return texts.select("id", "title", utc_date("ts").alias("date"), word_list("text", match).alias("words"))


def article_word_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return article_word_lists(load_articles(spark, data_dir))


ARTICLE_WORD_LISTS_SQL = f"""
SELECT id, title, CAST(ts AS DATE) AS date, {_sql_words()} AS words FROM {_LATEST} l
"""


def word_totals(articles: DataFrame, match: str = "substring") -> DataFrame:
    """(word, total_count): occurrences of every qualifying word."""
    return page_words(articles, match).groupBy("word").agg(F.count(F.lit(1)).alias("total_count"))


def top_article_words(articles: DataFrame, k: int = 10, match: str = "substring") -> DataFrame:
    """The ``k`` most frequent qualifying words, ties by word."""
    return top_k(word_totals(articles, match), [("total_count", True, True), ("word", False, True)], k)


def top_article_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_article_words(load_articles(spark, data_dir))


def top_article_words_xml_job(spark: SparkSession, xml_path: str) -> DataFrame:
    """The top words read straight from the XML export."""
    return top_article_words(read_articles_xml(spark, xml_path))


def top_article_words_exact_stopwords(articles: DataFrame, k: int = 10) -> DataFrame:
    """Top words when only exact month and season names are dropped."""
    return top_article_words(articles, k, match="exact")


def top_article_words_exact_stopwords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_article_words_exact_stopwords(load_articles(spark, data_dir))


TOP_ARTICLE_WORDS_SQL = f"""
SELECT word, count(*) AS total_count FROM {_sql_word_rows()} w GROUP BY word
ORDER BY total_count DESC, word LIMIT 10
"""

TOP_ARTICLE_WORDS_EXACT_STOPWORDS_SQL = f"""
SELECT word, count(*) AS total_count FROM {_sql_word_rows('exact')} w GROUP BY word
ORDER BY total_count DESC, word LIMIT 10
"""


def word_page_counts(articles: DataFrame) -> DataFrame:
    """(id, word, count): occurrences of each word in each page."""
    return page_words(articles).groupBy("id", "word").agg(F.count(F.lit(1)).alias("count"))


def word_document_frequency(articles: DataFrame) -> DataFrame:
    """For every word: pages containing it and its total occurrences."""
    return word_page_counts(articles).groupBy("word").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("count").alias("occurrences"))


def word_document_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_document_frequency(load_articles(spark, data_dir))


WORD_DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, count(DISTINCT id) AS pages, count(*) AS occurrences FROM {_sql_word_rows()} w GROUP BY word
"""


def top_words_per_article(articles: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent words of each page."""
    ranked = top_k_per_group(word_page_counts(articles), ["id"],
                             [("count", True, True), ("word", False, True)], k)
    return ranked.select("id", "rank", "word", "count")


def top_words_per_article_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_words_per_article(load_articles(spark, data_dir))


TOP_WORDS_PER_ARTICLE_SQL = f"""
WITH c AS (SELECT id, word, count(*) AS count FROM {_sql_word_rows()} w GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY id ORDER BY count DESC, word) AS INTEGER) AS rank FROM c)
SELECT id, rank, word, count FROM r WHERE rank <= 3
"""


def article_tfidf_top_terms(articles: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` words of each page with the highest tf-idf.

    tf is the word's share of the page's words, idf is ln(N / df) with N the
    number of pages that have words.  N is one number, computed by a count.
    """
    # The counts feed three aggregates and a count; a reliable checkpoint
    # computes them once and cuts the lineage back to the texts.
    counts = reliable_checkpoint(word_page_counts(articles))
    page_len = counts.groupBy("id").agg(F.sum("count").alias("n_words"))
    doc_freq = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    n_pages = page_len.count()
    scored = (counts.join(page_len, "id").join(doc_freq, "word")
              .withColumn("tfidf", F.col("count") / F.col("n_words")
                          * F.log(F.lit(float(n_pages)) / F.col("df"))))
    ranked = top_k_per_group(scored, ["id"], [("tfidf", True, True), ("word", False, True)], k)
    return ranked.select("id", "rank", "word", "tfidf")


def article_tfidf_top_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return article_tfidf_top_terms(load_articles(spark, data_dir))


ARTICLE_TFIDF_TOP_TERMS_SQL = f"""
WITH c AS (SELECT id, word, count(*) AS count FROM {_sql_word_rows()} w GROUP BY ALL),
l AS (SELECT id, sum(count) AS n FROM c GROUP BY id),
d AS (SELECT word, count(*) AS df FROM c GROUP BY word),
s AS (SELECT c.id, c.word, c.count / l.n * ln((SELECT count(*) FROM l) / d.df) AS tfidf
      FROM c JOIN l ON c.id = l.id JOIN d ON c.word = d.word),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY id ORDER BY tfidf DESC, word) AS INTEGER) AS rank FROM s)
SELECT id, rank, word, tfidf FROM r WHERE rank <= 5
"""


def yearly_top_words(articles: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words among pages last revised in each year."""
    words = page_words(articles, keep=("id", "ts")).select(utc_year("ts").alias("year"), "word")
    counts = words.groupBy("year", "word").agg(F.count(F.lit(1)).alias("total_count"))
    ranked = top_k_per_group(counts, ["year"], [("total_count", True, True), ("word", False, True)], k)
    return ranked.select("year", "rank", "word", "total_count")


def yearly_top_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_top_words(load_articles(spark, data_dir))


YEARLY_TOP_WORDS_SQL = f"""
WITH c AS (SELECT CAST(year(ts) AS INTEGER) AS year, word, count(*) AS total_count
           FROM {_sql_word_rows()} w GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY total_count DESC, word) AS INTEGER) AS rank
      FROM c)
SELECT year, rank, word, total_count FROM r WHERE rank <= 10
"""


def top_word_bigrams(articles: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent pairs of adjacent qualifying words."""
    words = word_list("text")
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))),
                       lambda a, b: F.struct(a.alias("first"), b.alias("second")))
    rows = latest_texts(articles).select(F.explode(pairs).alias("p")).where(F.col("p.second").isNotNull())
    counts = rows.groupBy("p.first", "p.second").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, [("count", True, True), ("first", False, True), ("second", False, True)], k)


def top_word_bigrams_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_word_bigrams(load_articles(spark, data_dir))


TOP_WORD_BIGRAMS_SQL = f"""
WITH l AS (SELECT {_sql_words()} AS w FROM {_LATEST} x),
p AS (SELECT unnest(list_zip(w[1:len(w) - 1], w[2:])) AS pr FROM l WHERE len(w) >= 2)
SELECT pr[1] AS first, pr[2] AS second, count(*) AS count FROM p GROUP BY ALL
ORDER BY count DESC, first, second LIMIT 20
"""


def article_length_stats(articles: DataFrame) -> DataFrame:
    """Characters, lines, raw tokens and qualifying words of each latest text."""
    texts = latest_texts(articles)
    text = F.col("text")
    newlines = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    lines = F.when(F.length(text) == 0, 0).otherwise(newlines + 1)
    present = text.isNotNull()
    figures = {
        "chars": F.length(text),
        "lines": lines,
        "tokens": F.size(F.split(normalized_text(text), " ", -1)),
        "words": F.size(word_list(text)),
    }
    return texts.select("id", *[F.when(present, c).cast("long").alias(n) for n, c in figures.items()])


def article_length_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return article_length_stats(load_articles(spark, data_dir))


ARTICLE_LENGTH_STATS_SQL = f"""
SELECT id, CAST(length(text) AS BIGINT) AS chars,
       CAST(CASE WHEN text = '' THEN 0 ELSE length(text) - length(replace(text, chr(10), '')) + 1 END AS BIGINT)
         AS lines,
       CAST(len(string_split({_SQL_NORMALIZED}, ' ')) AS BIGINT) AS tokens,
       CAST(len({_sql_words()}) AS BIGINT) AS words
FROM {_LATEST} l
"""


def approx_top_words(articles: DataFrame, k: int = 10, capacity: int = 2000) -> DataFrame:
    """The ``k`` most frequent words from bounded-memory summaries.

    Every task keeps at most ``capacity`` counters; estimates are below the
    exact counts by at most (occurrences) / (capacity + 1).  Words outside the
    merged summaries occur at most that often; the first ``k`` of them take part
    at an estimate of 0, so that there are always min(k, distinct words) rows.
    """
    words = page_words(articles)
    hitters = reliable_checkpoint(heavy_hitters(words, "word", capacity))
    others = (words.select(F.col("word").alias("value")).distinct()
              .join(hitters.select("value"), "value", "left_anti")
              .orderBy("value").limit(k).withColumn("estimate", F.lit(0).cast("long")))
    hitters = hitters.unionByName(others)
    best = top_k(hitters, [("estimate", True, True), ("value", False, True)], k)
    return best.select(F.col("value").alias("word"), F.col("estimate").alias("estimated_count"))


def approx_top_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_words(load_articles(spark, data_dir))


def approx_distinct_words(articles: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++) and exact occurrences."""
    return page_words(articles).agg(F.approx_count_distinct("word", rsd).alias("words_estimate"),
                                    F.count(F.lit(1)).alias("occurrences"))


def approx_distinct_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_words(load_articles(spark, data_dir))

