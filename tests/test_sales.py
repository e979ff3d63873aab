"""Sales jobs against their SQL statements and hand-written cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from tessera.plans import sales as S
from tessera.sources.sales_csv import SALES_SCHEMA

from .compare import assert_same_rows, duck_rows, spark_rows
from .conftest import data_dir, duck

ORACLES = [
    (S.game_sales_validation_job, S.GAME_SALES_VALIDATION_SQL),
    (S.duplicate_sales_rows_job, S.DUPLICATE_SALES_ROWS_SQL),
    (S.top_japan_publisher_job, S.TOP_JAPAN_PUBLISHER_SQL),
    (S.top_publisher_yearly_sales_job, S.TOP_PUBLISHER_YEARLY_SALES_SQL),
    (S.publisher_region_totals_job, S.PUBLISHER_REGION_TOTALS_SQL),
    (S.top_publisher_per_region_job, S.TOP_PUBLISHER_PER_REGION_SQL),
    (S.top_publishers_per_year_job, S.TOP_PUBLISHERS_PER_YEAR_SQL),
    (S.console_yearly_sales_job, S.CONSOLE_YEARLY_SALES_SQL),
    (S.genre_region_share_job, S.GENRE_REGION_SHARE_SQL),
    (S.sales_rollup_publisher_console_year_job, S.SALES_ROLLUP_PUBLISHER_CONSOLE_YEAR_SQL),
    (S.multi_platform_titles_job, S.MULTI_PLATFORM_TITLES_SQL),
    (S.publisher_cumulative_sales_job, S.PUBLISHER_CUMULATIVE_SALES_SQL),
    (S.publisher_sales_yoy_change_job, S.PUBLISHER_SALES_YOY_CHANGE_SQL),
    (S.publisher_name_merge_job, S.PUBLISHER_NAME_MERGE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_sql(spark, scale, job, sql):
    d = data_dir(scale)
    assert_same_rows(spark_rows(job(spark, d)), duck_rows(duck(d), sql))


def _hand_sales(spark):
    # Made-up releases for the test.
    rows = [
        ("g1", "PS2", "Action", "Acme", "d", 1.0, 2.0, None, 0.5, dt.date(2001, 1, 1)),
        ("g2", "DS", "Action", "Acme", "d", None, 1.0, 1.0, None, dt.date(2001, 6, 1)),
        ("g3", "DS", "Puzzle", "Acme", "d", 0.25, 0.5, None, None, dt.date(2010, 12, 31)),
        ("g4", "PS2", "Puzzle", "Bolt", "d", 9.0, 3.0, 9.0, 9.0, dt.date(2005, 5, 5)),
        ("g5", "PS2", "Puzzle", "Bolt", "d", 0.0, 50.0, 0.0, 0.0, dt.date(2011, 1, 1)),
        ("g6", "PS2", None, "Bolt", "d", 0.0, 50.0, 0.0, 0.0, None),
    ]
    return spark.createDataFrame(rows, SALES_SCHEMA)


def test_top_publisher_hand_case(spark):
    sales = _hand_sales(spark)
    assert_same_rows(S.top_japan_publisher(sales).collect(), [("Acme", 3.5)])
    got = S.top_publisher_yearly_sales(sales).collect()
    assert_same_rows(got, [(2001, 3.0, 5.5, 3.5), (2010, 0.5, 0.75, None)], ordered=True)


def test_null_winner_gives_empty_report(spark):
    rows = [("g", "PS2", "x", None, "d", 1.0, 5.0, 1.0, 1.0, dt.date(2002, 1, 1)),
            ("h", "PS2", "x", "Acme", "d", 1.0, 1.0, 1.0, 1.0, dt.date(2002, 1, 1))]
    sales = spark.createDataFrame(rows, SALES_SCHEMA)
    assert S.top_japan_publisher(sales).collect()[0][0] is None
    assert S.top_publisher_yearly_sales(sales).count() == 0


def test_ties_go_to_smallest_publisher(spark):
    rows = [("g", "PS2", "x", "b", "d", 0.0, 1.0, 0.0, 0.0, dt.date(2002, 1, 1)),
            ("h", "PS2", "x", "a", "d", 0.0, 1.0, 0.0, 0.0, dt.date(2003, 1, 1)),
            ("i", "PS2", "x", None, "d", 0.0, 1.0, 0.0, 0.0, dt.date(2003, 1, 1))]
    sales = spark.createDataFrame(rows, SALES_SCHEMA)
    assert S.top_japan_publisher(sales).collect()[0][0] == "a"
    per_region = {r.region: r.publisher for r in S.top_publisher_per_region(sales).collect()}
    assert per_region["jp"] == "a"


def test_empty_range_gives_no_rows(spark):
    sales = _hand_sales(spark).where("release_date < date'1990-01-01'")
    assert S.top_japan_publisher(sales).count() == 0
    assert S.top_publisher_per_region(sales).count() == 0


def test_year_filter_reaches_scan(spark):
    plan = S.top_japan_publisher_job(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "release_date" in plan
    assert "TakeOrderedAndProject" in plan


def test_approx_distinct_titles_within_bound(spark):
    d = data_dir("sf0.01")
    got = dict(spark_rows(S.approx_distinct_titles_per_publisher_job(spark, d)))
    exact = dict(duck_rows(duck(d), "SELECT publisher, count(DISTINCT title) FROM game_sales GROUP BY 1"))
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= round(0.1 * n), (k, got[k], n)
        assert n == 0 or got[k] >= 1


def test_quantiles_by_genre_rank_bound(spark):
    d = data_dir("odd")
    got = spark_rows(S.sales_quantiles_by_genre_job(spark, d))
    con = duck(d)
    values = {}
    for genre, g in con.execute(
            f"SELECT genre, ({S._GLOBAL}) / 100.0 FROM game_sales WHERE NOT (na_sales IS NULL AND "
            "jp_sales IS NULL AND pal_sales IS NULL AND other_sales IS NULL)").fetchall():
        values.setdefault(genre, []).append(g)
    assert len(got) == len(values)
    for genre, releases, p50, p90 in got:
        vals = sorted(values[genre])
        assert releases == len(vals)
        tol = max(1, 0.01 * releases)
        for q, v in ((0.5, p50), (0.9, p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-9]
            assert ranks, (genre, v)
            assert min(abs(r - q * releases) for r in ranks) <= tol + 1


def test_rollup_levels_add_up(spark):
    out = S.sales_rollup_publisher_console_year_job(spark, data_dir("odd"))
    sums = {r.level: r.t for r in out.groupBy("level").agg({"global_total": "sum"})
            .withColumnRenamed("sum(global_total)", "t").collect()}
    assert set(sums) == {0, 1, 2, 3}
    for level in (0, 1, 2):
        assert abs(sums[level] - sums[3]) < 1e-6


def test_validation_flags(spark):
    # Made-up rows, one per rule.
    rows = [("a", "PS2", "x", "p", "d", -1.0, None, None, None, None),
            ("b", "PS2", "x", "p", "d", float("nan"), 1.0, None, None, dt.date(2001, 1, 1)),
            ("c", "PS2", "x", "p", "d", None, None, None, None, None),
            ("d", "PS2", "x", "p", "d", 1.0, None, None, None, None),
            ("e", "PS2", "x", "p", "d", 1.0, None, None, None, dt.date(2001, 1, 1))]
    sales = spark.createDataFrame(rows, SALES_SCHEMA)
    got = {r.title: r.problem for r in S.sales_problems(sales).collect()}
    assert got == {"a": "negative_sales", "b": "negative_sales", "c": "no_sales",
                   "d": "no_release_date", "e": None}


def test_publisher_names_merge_by_hand(spark, tmp_path):
    rows = [("t", "c", "g", name, "d", 1.0, None, None, 0.25, None)
            for name in ["Acme", " acme", "ACME ", "ACME", "Bolt", "bolt", None]]
    path = str(tmp_path / "names")
    merged = S.publisher_name_merge(spark.createDataFrame(rows, SALES_SCHEMA), path)
    assert_same_rows(spark_rows(merged), [("ACME", [" acme", "ACME", "ACME ", "Acme"], 4, 5.0),
                                          ("Bolt", ["Bolt", "bolt"], 2, 2.5)])
    assert spark.read.parquet(path).count() == 6


def test_validation_accepts_a_table_without_rows(spark, tmp_path):
    spark.createDataFrame([], SALES_SCHEMA).write.parquet(str(tmp_path / "game_sales.parquet"))
    assert S.game_sales_validation_job(spark, str(tmp_path)).collect() == []


def test_yearly_change_needs_the_year_before(spark):
    # Made-up totals: an eighth of a percent rounds up, a missing year and a zero year give no change.
    totals = {2001: 8.0, 2002: 8.01, 2004: 0.0, 2005: 1.0}
    rows = [("g", "DS", "Puzzle", "Acme", "d", total, None, None, None, dt.date(year, 1, 1)) for year, total in totals.items()]
    got = S.publisher_sales_yoy_change(spark.createDataFrame(rows, SALES_SCHEMA)).collect()
    assert_same_rows(got, [("Acme", 2001, 8.0, None, None), ("Acme", 2002, 8.01, 8.0, 0.13),
                           ("Acme", 2004, 0.0, None, None), ("Acme", 2005, 1.0, 0.0, None)])
