"""Article jobs against SQL statements, hand-written texts and error bounds."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.plans import articles as A
from tessera.sources.articles_xml import ARTICLE_SCHEMA, read_articles_xml, write_articles_xml

from .compare import assert_same_rows, duck_rows, spark_rows
from .conftest import data_dir, duck

ORACLES = [
    (A.latest_article_revisions_job, A.LATEST_ARTICLE_REVISIONS_SQL),
    (A.article_word_lists_job, A.ARTICLE_WORD_LISTS_SQL),
    (A.top_article_words_job, A.TOP_ARTICLE_WORDS_SQL),
    (A.top_article_words_exact_stopwords_job, A.TOP_ARTICLE_WORDS_EXACT_STOPWORDS_SQL),
    (A.word_document_frequency_job, A.WORD_DOCUMENT_FREQUENCY_SQL),
    (A.top_words_per_article_job, A.TOP_WORDS_PER_ARTICLE_SQL),
    (A.article_tfidf_top_terms_job, A.ARTICLE_TFIDF_TOP_TERMS_SQL),
    (A.yearly_top_words_job, A.YEARLY_TOP_WORDS_SQL),
    (A.top_word_bigrams_job, A.TOP_WORD_BIGRAMS_SQL),
    (A.article_length_stats_job, A.ARTICLE_LENGTH_STATS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_sql(spark, scale, job, sql):
    d = data_dir(scale)
    assert_same_rows(spark_rows(job(spark, d)), duck_rows(duck(d), sql))


def _pages(spark, texts):
    """Made-up pages for the test, one per text."""
    ts = dt.datetime(2024, 1, 1, 12, 0)
    rows = [(i + 1, 0, f"t{i}", (100 + i, None, ts, (None, None, "10.0.0.1"), None, None, None, t))
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ARTICLE_SCHEMA)


WORD_CASES = [
    ("(These country,", ["these", "country"], ["these", "country"]),
    ("Mayor offspring March winter", [], ["mayor", "offspring"]),
    ("alpha,bravo", ["alphabravo"], ["alphabravo"]),
    ("well-known naïve four abc12", [], []),
    ("first\nsecond\tthird", ["first"], ["first"]),
    ("carriage\r\nreturn", ["return"], ["return"]),
    ("", [], []),
]


@pytest.mark.parametrize("match,idx", [("substring", 1), ("exact", 2)])
def test_word_rules(spark, match, idx):
    pages = _pages(spark, [c[0] for c in WORD_CASES])
    got = {r.id: list(r.words) for r in A.article_word_lists(pages, match).collect()}
    for i, case in enumerate(WORD_CASES):
        assert got[i + 1] == case[idx], case


def test_null_text_gives_null_words_and_stats(spark):
    pages = _pages(spark, [None, ""])
    words = {r.id: r.words for r in A.article_word_lists(pages).collect()}
    assert words == {1: None, 2: []}
    stats = {r.id: tuple(r)[1:] for r in A.article_length_stats(pages).collect()}
    assert stats == {1: (None, None, None, None), 2: (0, 0, 1, 0)}


def test_latest_revision_wins_and_merge_order_free(spark):
    old = dt.datetime(2024, 1, 1)
    new = dt.datetime(2024, 2, 1)
    rows = [(1, 0, "a", (5, None, old, None, None, None, None, "older words here")),
            (1, 0, "a", (6, None, new, None, None, None, None, "newer texts")),
            (1, 0, "a", (6, None, new, None, None, None, None, "newer texts")),
            (2, 0, "b", (7, None, old, None, None, None, None, "tie lower")),
            (2, 0, "b", (8, None, old, None, None, None, None, "tie upper"))]
    df = spark.createDataFrame(rows, ARTICLE_SCHEMA)
    root = tempfile.mkdtemp(prefix="pages-", dir="/tmp")
    # Merge the newer half first, then the older half: the result must not change.
    A.latest_article_revisions(spark, df.where("revision.id in (6, 8)"), root)
    assert spark.read.parquet(f"{root}/pages/batch=0").count() == 2
    got = A.latest_article_revisions(spark, df.where("revision.id in (5, 7)"), root)
    assert_same_rows(spark_rows(got.select("id", "revision_id", "text", "revisions")),
                     [(1, 6, "newer texts", 2), (2, 8, "tie upper", 2)])
    # The stored table has one row per page, and merging nothing leaves it as it is.
    assert_same_rows(spark_rows(spark.read.parquet(f"{root}/pages/batch=1")), spark_rows(got))
    assert_same_rows(spark_rows(A.latest_article_revisions(spark, df.limit(0), root)), spark_rows(got))


def test_xml_round_trip(spark):
    d = data_dir("odd")
    src = spark.read.parquet(f"{d}/articles.parquet")
    path = tempfile.mkdtemp(prefix="xml-", dir="/tmp") + "/pages"
    write_articles_xml(src, path)
    back = read_articles_xml(spark, path)
    cols = ["id", "title", F.col("revision.timestamp"), F.col("revision.text")]
    assert_same_rows(spark_rows(back.select(*cols)), spark_rows(src.select(*cols)))
    inferred = read_articles_xml(spark, path, schema=None)
    assert "revision" in inferred.columns and inferred.count() == src.count()
    flat = A.articles_xml_load(spark, path)
    assert flat.columns == ["id", "title", "date", "text"]
    assert flat.count() == src.count()


def test_approx_top_words_bounds(spark):
    d = data_dir("sf0.01")
    exact = dict(duck_rows(duck(d), f"SELECT word, count(*) FROM {A._sql_word_rows()} w GROUP BY word"))
    m = sum(exact.values())
    got = spark_rows(A.approx_top_words_job(spark, d))
    ranked = sorted(exact.values(), reverse=True)
    c = ranked[min(10, len(ranked)) - 1]
    assert len(got) == min(10, len(exact))
    for word, est in got:
        assert exact[word] >= c - 0.001 * m
        assert abs(est - exact[word]) <= 0.001 * m
    returned = {w for w, _ in got}
    assert all(w in returned for w, n in exact.items() if n > c + 0.001 * m)


def test_approx_distinct_words_bound(spark):
    d = data_dir("odd")
    n, occ = duck_rows(duck(d), f"SELECT count(DISTINCT word), count(*) FROM {A._sql_word_rows()} w")[0]
    est, got_occ = spark_rows(A.approx_distinct_words_job(spark, d))[0]
    assert got_occ == occ
    assert abs(est - n) <= 0.02 * n


def test_approx_top_words_fills_up_flat_distributions(spark):
    # Made-up words, each once: no summary keeps a counter, yet k rows come back.
    words = [f"{a}{b}{c}xyzq" for a in "abcdefgh" for b in "ijklmnop" for c in "qrstuvwx"]
    pages = _pages(spark, [" ".join(words[i:i + 64]) for i in range(0, len(words), 64)])
    got = A.approx_top_words(pages, k=10, capacity=4).collect()
    assert len(got) == 10 and all(r.estimated_count <= 1 for r in got)
    assert len(A.approx_top_words(_pages(spark, ["alpha bravo"]), k=10).collect()) == 2
