"""Streams must end where the batch jobs are, in any split into batches and across restarts."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tessera.plans import articles as A
from tessera.plans import energy as E
from tessera.plans import football as FB
from tessera.streaming import energy_windows, goal_tally, word_counts
from tessera.streaming.logs import BatchLog

from .compare import assert_same_rows, duck_rows, spark_rows
from .conftest import data_dir, duck


def _scratch(prefix):
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


def _split_files(df, folder, parts, seed=7):
    """Write ``df`` as ``parts`` files, rows shuffled so late and repeated rows spread out."""
    df.withColumn("_r", F.rand(seed)).orderBy("_r").drop("_r").repartition(parts).write.mode(
        "append").parquet(folder)


def _tally_from_scores(scores):
    home = scores.select("matchId", F.col("homeTeam").alias("team"), F.col("home_goals").alias("goals"))
    away = scores.select("matchId", F.col("awayTeam").alias("team"), F.col("away_goals").alias("goals"))
    return home.unionByName(away).groupBy("matchId", "team").agg(F.sum("goals").alias("goals"))


def test_goal_tally_in_batches_and_after_restart(spark):
    events = spark.read.parquet(f"{data_dir('odd')}/match_events.parquet")
    want = spark_rows(_tally_from_scores(FB.match_scores(events)))
    src, state = _scratch("events-src-"), _scratch("tally-")
    first, second = events.randomSplit([0.5, 0.5], seed=3)
    _split_files(first, src, 3)
    goal_tally.streaming_match_goal_tally(spark, src, state, max_files_per_trigger=1)
    # Resume with the second half added: nothing may be counted twice.
    _split_files(second, src, 2)
    got = goal_tally.streaming_match_goal_tally(spark, src, state, max_files_per_trigger=1)
    assert_same_rows(spark_rows(got), want)
    newest = max(Path(state, "tally").iterdir(), key=lambda p: int(p.name.split("=")[1]))
    assert_same_rows(spark_rows(spark.read.parquet(str(newest))), want)


def test_goal_tally_job_reads_stored_table(spark):
    d = data_dir("sf0.001")
    got = goal_tally.streaming_match_goal_tally_job(spark, d)
    want = _tally_from_scores(FB.match_scores_job(spark, d))
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_word_counts_in_batches_and_after_restart(spark):
    pages = spark.read.parquet(f"{data_dir('odd')}/articles.parquet")
    want = spark_rows(A.word_document_frequency(pages).select("word", F.col("occurrences").alias("total_count")))
    src, state = _scratch("pages-src-"), _scratch("words-")
    # Newer revisions first, older ones later: the older ones must change nothing.
    newest = A.latest_revisions(pages).select("id", F.col("revision.id").alias("rid"))
    is_newest = pages.join(newest, (pages.id == newest.id) & (pages.revision.id == newest.rid), "left_semi")
    older = pages.subtract(is_newest)
    _split_files(older.limit(3), src, 1)
    word_counts.streaming_word_counts(spark, src, state, max_files_per_trigger=1)
    _split_files(is_newest, src, 2)
    _split_files(older, src, 2)
    got = word_counts.streaming_word_counts(spark, src, state, max_files_per_trigger=1)
    assert_same_rows(spark_rows(got), want)
    newest = max(Path(state, "totals").iterdir(), key=lambda p: int(p.name.split("=")[1]))
    assert_same_rows(spark_rows(spark.read.parquet(str(newest))), want)


@pytest.mark.parametrize("kind", ["quarter_hour", "daily"])
def test_energy_streams_in_batches_and_after_restart(spark, kind):
    readings = spark.read.parquet(f"{data_dir('odd')}/readings.parquet")
    mins = E.minutes(readings)
    if kind == "quarter_hour":
        want, run = E.quarter_hour_power(mins), energy_windows.streaming_quarter_hour_power
    else:
        want, run = E.daily_energy_by_meter(mins), energy_windows.streaming_daily_site_energy
    src, state = _scratch("readings-src-"), _scratch("energy-")
    first, second = readings.randomSplit([0.6, 0.4], seed=5)
    _split_files(first, src, 2)
    run(spark, src, state, max_files_per_trigger=1)
    _split_files(second, src, 2)
    got = run(spark, src, state, max_files_per_trigger=1)
    assert_same_rows(spark_rows(got), spark_rows(want), rel=1e-7)
    stored = spark.read.parquet(f"{state}/result").select(*want.columns)
    assert_same_rows(spark_rows(stored), spark_rows(want), rel=1e-7)


@pytest.mark.parametrize("job,sql", [
    (goal_tally.streaming_match_goal_tally_job, goal_tally.STREAMING_MATCH_GOAL_TALLY_SQL),
    (word_counts.streaming_word_counts_job, word_counts.STREAMING_WORD_COUNTS_SQL),
    (energy_windows.streaming_quarter_hour_power_job, energy_windows.STREAMING_QUARTER_HOUR_POWER_SQL),
    (energy_windows.streaming_daily_site_energy_job, energy_windows.STREAMING_DAILY_SITE_ENERGY_SQL),
], ids=["goals", "words", "quarter_hours", "days"])
def test_stream_jobs_match_sql(spark, job, sql):
    d = data_dir("sf0.01")
    assert_same_rows(spark_rows(job(spark, d)), duck_rows(duck(d), sql), rel=1e-7)


def test_a_hot_partition_value_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(400_000).selectExpr("id", "uuid() AS word", "0 AS bucket")
    log = BatchLog(spark, str(tmp_path / "log"), rows.schema, partition_by="bucket")
    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2m")
    try:
        log.write(rows, 0)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)
    assert len(list((tmp_path / "log" / "batch=0" / "bucket=0").glob("*.parquet"))) > 1
    assert log.read().count() == 400_000
