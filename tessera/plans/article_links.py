"""The encyclopedia's link graph, and its articles ranked by PageRank.

A link is ``[[target]]``, ``[[target|label]]`` or ``[[target#section]]``.  Page
rules are those of :mod:`tessera.plans.articles`: a page id counts once, with its latest revision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.pagerank import pagerank
from tessera.plans.articles import latest_texts, load_articles
from tessera.session import reliable_checkpoint

LINK = r"\[\[([^\[\]]+)\]\]"


def page_links(pages: DataFrame) -> DataFrame:
    """Different links between different pages, as (src, dst) ids, of pages (id, title, text).

    A target leads to the page with exactly its title, the smallest id if several have it, once
    its first letter is in upper case; targets without a page are dropped.
    """
    found = pages.select(F.col("id").alias("src"), F.explode(F.regexp_extract_all("text", F.lit(LINK), F.lit(1))).alias("link"))
    names = found.select("src", F.trim(F.regexp_extract("link", r"\A[^|#]*", 0)).alias("name")).distinct()
    title = F.concat(F.upper(F.substring("name", 1, 1)), F.expr("substring(name, 2)"))
    targets = names.select("src", title.alias("title"))
    titles = pages.where("title is not null").groupBy("title").agg(F.min("id").alias("dst"))
    return targets.join(titles, "title").where("src <> dst").select("src", "dst").distinct()


def article_link_ranking(articles: DataFrame, damping: float = 0.85) -> DataFrame:
    """Every page with the number of pages that link to it and that it links to, and its PageRank; ranks sum to 1."""
    pages = latest_texts(articles)
    titles = reliable_checkpoint(pages.select("id", "title"))
    links = reliable_checkpoint(page_links(pages))
    ranks = pagerank(links.select(F.lit("").alias("g"), "src", "dst", F.lit(1.0).alias("w")), damping,
                     nodes=titles.select(F.lit("").alias("g"), F.col("id").alias("node")))
    count = lambda own, name: links.groupBy(F.col(own).alias("id")).agg(F.count("*").alias(name))
    return (titles.join(count("dst", "links_in"), "id", "left").join(count("src", "links_out"), "id", "left")
            .join(ranks.select(F.col("node").alias("id"), "pagerank"), "id").fillna(0, ["links_in", "links_out"])
            .select("id", "title", "links_in", "links_out", "pagerank"))


def article_link_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return article_link_ranking(load_articles(spark, data_dir))
