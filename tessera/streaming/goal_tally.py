"""Running goal tally per match and team, from the event table read as a stream.

Every micro-batch reduces its own rows first: goal events to one row per
``eventId`` and all events to one row per match, both combined map-side, so
a hot match or an event copied many times costs no more than others.  Goal
ids already counted by earlier batches are dropped (an anti-join with the
log of counted ids, which holds goals only, a small share of all events).
The batch then stores the new tally: the one of the batch before it, plus its
new goals and a 0 for both teams of every match it saw.  Each batch writes only
its own folders, so a replayed batch replaces its own rows and nothing counts
twice; the newest folder below ``tally`` is the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.tags import is_goal
from tessera.plans.football import MATCH_SCORES_SQL, credited_team
from tessera.session import fresh_path
from tessera.sources.tables import table_path
from tessera.streaming.logs import BatchLog
from tessera.streaming.runner import read_stream, run_to_end

TALLY_SCHEMA = T.StructType([T.StructField("matchId", T.LongType()), T.StructField("team", T.StringType()),
                             T.StructField("goals", T.LongType())])
COUNTED_SCHEMA = T.StructType([T.StructField("eventId", T.LongType())])


def goal_rows(events: DataFrame) -> DataFrame:
    """Each goal event as two (matchId, team, goal) rows, one per team of the match."""
    team = credited_team()
    one = F.lit(1).cast("long")
    zero = F.lit(0).cast("long")
    sides = F.array(
        F.struct(F.col("homeTeam").alias("team"),
                 F.when(team == F.col("homeTeam"), one).otherwise(zero).alias("goals")),
        F.struct(F.col("awayTeam").alias("team"),
                 F.when(team == F.col("awayTeam"), one).otherwise(zero).alias("goals")))
    return events.select("matchId", F.explode(sides).alias("s")).select("matchId", "s.team", "s.goals")


def match_rows(events: DataFrame) -> DataFrame:
    """Both teams of every match in the rows, with 0 goals."""
    matches = events.groupBy("matchId").agg(F.min("homeTeam").alias("h"), F.min("awayTeam").alias("a"))
    zero = F.lit(0).cast("long")
    return matches.select("matchId", F.explode(F.array("h", "a")).alias("team"), zero.alias("goals"))


def current_tally(increments: DataFrame) -> DataFrame:
    """The goals summed per (matchId, team)."""
    return increments.groupBy("matchId", "team").agg(F.sum("goals").alias("goals"))


def streaming_match_goal_tally(spark: SparkSession, source: str, state_root: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over ``source`` and return the current tally."""
    counted = BatchLog(spark, f"{state_root}/counted_goals", COUNTED_SCHEMA)
    tally = BatchLog(spark, f"{state_root}/tally", TALLY_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        goals = (batch.where(is_goal("tags"))
                 .dropDuplicates(["eventId"]))
        seen = counted.read(below=batch_id).select("eventId")
        new_goals = goals.join(seen, "eventId", "left_anti").persist()
        counted.write(new_goals.select("eventId"), batch_id)
        tally.write(current_tally(tally.latest(below=batch_id).unionByName(goal_rows(new_goals))
                                  .unionByName(match_rows(batch))), batch_id)
        new_goals.unpersist()
        batch.unpersist()

    events = read_stream(spark, source, max_files_per_trigger).select(
        "eventId", "matchId", "homeTeam", "awayTeam", "eventTeam", "tags")
    run_to_end(events, merge, f"{state_root}/checkpoint")
    return tally.latest()


def streaming_match_goal_tally_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming_match_goal_tally(spark, table_path(data_dir, "match_events"),
                                      fresh_path(spark, "goal_tally"))


STREAMING_MATCH_GOAL_TALLY_SQL = f"""
WITH s AS ({MATCH_SCORES_SQL})
SELECT matchId, team, CAST(sum(goals) AS BIGINT) AS goals FROM (
  SELECT matchId, homeTeam AS team, home_goals AS goals FROM s
  UNION ALL SELECT matchId, awayTeam, away_goals FROM s) t GROUP BY matchId, team
"""
