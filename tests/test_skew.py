"""Hot keys: one publisher and one copied event holding over a third of the rows."""

from __future__ import annotations

import tempfile

import duckdb
from pyspark.sql import functions as F

from tessera.plans import football as FB
from tessera.plans import sales as S

from .compare import assert_same_rows, duck_rows, spark_rows
from .conftest import data_dir


def _as_view(spark, df, name):
    path = tempfile.mkdtemp(prefix=f"{name}-", dir="/tmp") + "/t"
    df.write.parquet(path)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return spark.read.parquet(path), con


def test_hot_publisher(spark):
    sales = spark.read.parquet(f"{data_dir('sf0.01')}/game_sales.parquet")
    n = sales.count()
    hot = sales.where(F.col("publisher").isNotNull()).limit(50).withColumn("publisher", F.lit("Unknown"))
    copies = hot.withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(n // 50 + 1)))).drop("_k")
    skewed, con = _as_view(spark, sales.unionByName(copies), "game_sales")
    share = skewed.where("publisher = 'Unknown'").count() / skewed.count()
    assert share > 1 / 3
    for fn, sql in [(S.publisher_region_totals, S.PUBLISHER_REGION_TOTALS_SQL),
                    (S.top_publishers_per_year, S.TOP_PUBLISHERS_PER_YEAR_SQL),
                    (S.top_publisher_yearly_sales, S.TOP_PUBLISHER_YEARLY_SALES_SQL),
                    (S.sales_rollup_publisher_console_year, S.SALES_ROLLUP_PUBLISHER_CONSOLE_YEAR_SQL)]:
        assert_same_rows(spark_rows(fn(skewed)), duck_rows(con, sql))


def test_hot_copied_event(spark):
    events = spark.read.parquet(f"{data_dir('sf0.01')}/match_events.parquet")
    goal = events.where(F.array_contains("tags", "Goal") & F.array_contains("tags", "Accurate")).limit(1)
    copies = goal.withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(events.count() // 2)))).drop("_k")
    skewed, con = _as_view(spark, events.unionByName(copies), "match_events")
    players = spark.read.parquet(f"{data_dir('sf0.01')}/players.parquet")
    con.execute(f"CREATE VIEW players AS SELECT * FROM read_parquet('{data_dir('sf0.01')}/players.parquet')")
    assert_same_rows(spark_rows(FB.player_goal_counts(skewed, players)), duck_rows(con, FB.PLAYER_GOAL_COUNTS_SQL))
    assert_same_rows(spark_rows(FB.match_scores(skewed)), duck_rows(con, FB.MATCH_SCORES_SQL))
    assert_same_rows(spark_rows(FB.possession_sequences(skewed)), duck_rows(con, FB.POSSESSION_SEQUENCES_SQL))
