"""Topics of the articles: groups of words that occur together, and the share of each in every article."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.articles import article_word_lists, load_articles
from tessera.session import reliable_checkpoint


def article_topic_model(articles: DataFrame, topics: int = 8, top_words: int = 10, min_pages: int = 2,
                        max_page_share: float = 0.6, iterations: int = 20, seed: int = 123) -> DataFrame:
    """One row per page and topic: id, title, topic, share and the topic's ``top_words`` strongest words.

    Topics are learned by online variational LDA from the qualifying words of the latest revisions.  Words
    in fewer than ``min_pages`` pages or in more than ``max_page_share`` of them tell no topics apart
    and are left out.  Shares of a page sum to 1; pages left without words have none, and get no rows.
    """
    pages = reliable_checkpoint(article_word_lists(articles).where(F.size("words") > 0).select("id", "title", "words"))
    n = pages.count()
    per_word = pages.select("id", F.explode("words").alias("word")).distinct().groupBy("word").count()
    if per_word.where((F.col("count") >= min_pages) & (F.col("count") <= max(min_pages, max_page_share * n))).isEmpty():
        return pages.select("id", "title", F.lit(0).alias("topic"), F.lit(1.0).alias("share"),
                            F.array().cast("array<string>").alias("top_words")).limit(0)
    counter = CountVectorizer(inputCol="words", outputCol="features", minDF=min_pages,
                              maxDF=max(min_pages, int(max_page_share * n))).fit(pages)
    rows = reliable_checkpoint(counter.transform(pages).drop("words").where(F.size(F.unwrap_udt("features")["indices"]) > 0))
    # A batch of about a hundred pages, so that small collections learn from several batches too.
    model = LDA(k=topics, maxIter=iterations, seed=seed, optimizer="online", subsamplingRate=min(1.0, max(0.05, 100 / n))).fit(rows)
    described = [(r["topic"], [counter.vocabulary[i] for i in r["termIndices"]])
                 for r in model.describeTopics(top_words).collect()]
    names = articles.sparkSession.createDataFrame(described, "topic int, top_words array<string>")
    shares = model.transform(rows).select("id", "title", F.posexplode(vector_to_array("topicDistribution")).alias("topic", "share"))
    return shares.join(names, "topic").select("id", "title", "topic", "share", "top_words")


def article_topic_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return article_topic_model(load_articles(spark, data_dir))
