"""Football jobs over the match event log and the player table.

Shared rules:

* Rows repeating an ``eventId`` are copies of one event and count once.
  Copies are identical, so every job filters first and de-duplicates the
  remaining rows by ``eventId``; only the rows a job needs are shuffled.
* Tags compare exactly; a NULL or empty tag list matches nothing.  A goal
  event carries both 'Goal' and 'Accurate' (the scorer's event; the
  goalkeeper's event of the same goal is 'Goal' and 'Not accurate').
* ``eventPlayerId`` 0 means no single player.
* Player names come from an inner join on ``playerId``; the join is left to
  Spark, which broadcasts the player table only when its measured size is
  below the broadcast threshold and otherwise sort-merge joins.

Each job has a DataFrame-level function and a ``*_job(spark, data_dir)``
wrapper that reads the tables from a data folder.  ``*_SQL`` constants give
the same results as SQL over tables named ``match_events``, ``players`` and
``tag_names``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import ratio_pct
from tessera.functions.tags import GOAL_TAGS, has_all_tags, has_tag, is_goal, is_shot
from tessera.operators.pagerank import pagerank
from tessera.operators.ranking import top_k_per_group
from tessera.session import fresh_path
from tessera.sources.tables import read_table


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_events")


def load_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "players")


def load_tag_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tag_names")


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per ``eventId`` (copies of an event are identical)."""
    return events.dropDuplicates(["eventId"])


def full_name(first: str = "firstName", last: str = "lastName") -> Column:
    """First name, a space and last name; NULL if either part is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


# SQL fragments for the statements that restate the jobs.
_DEDUP = "(SELECT DISTINCT ON (eventId) * FROM match_events)"


def _sql_tag(tag: str, col: str = "tags") -> str:
    return f"coalesce(list_contains({col}, '{tag}'), false)"


_SQL_GOAL = f"({_sql_tag('Goal')} AND {_sql_tag('Accurate')})"
_SQL_SHOT = "subEvent IN ('Shot', 'Free kick shot', 'Penalty')"


def _sql_pct(num: str, den: str) -> str:
    return (f"CASE WHEN ({den}) <> 0 THEN sign(({num}) * ({den})) * "
            f"((abs({num}) * 20000 + abs({den})) // (abs({den}) * 2)) / 100.0 END")


# ---------------------------------------------------------------------------
# Loading with range checks


def event_problems(events: DataFrame, tag_names: DataFrame) -> DataFrame:
    """One row per eventId with all event columns, its number of copies and its first problem.

    Problems, first match wins: 'bad_period' (not exactly '1H' or '2H'),
    'bad_time' (below 0 or NaN), 'bad_position' (a coordinate outside
    0-100), 'unknown_tag' (a tag that is no dictionary label).
    """
    cols = [c for c in events.columns if c != "eventId"]
    per_event = events.groupBy("eventId").agg(
        F.count(F.lit(1)).alias("copies"), *[F.any_value(c).alias(c) for c in cols])
    # The tag dictionary does not grow with the data: one row holds it.
    labels = tag_names.agg(F.collect_set("label").alias("labels"))

    def out_of_range(pos: str) -> Column:
        bad = [F.coalesce((F.col(f"{pos}.{a}") < 0) | (F.col(f"{pos}.{a}") > 100), F.lit(False))
               for a in ("x", "y")]
        return bad[0] | bad[1]

    problem = (F.when(~F.coalesce(F.col("eventPeriod").isin("1H", "2H"), F.lit(False)), "bad_period")
               .when(F.coalesce((F.col("eventTime") < 0) | F.isnan("eventTime"), F.lit(False)), "bad_time")
               .when(out_of_range("startPosition") | out_of_range("enPosition"), "bad_position")
               .when(F.size(F.array_except(F.array_compact(F.coalesce("tags", F.array().cast("array<string>"))),
                                           F.col("labels"))) > 0, "unknown_tag"))
    return per_event.crossJoin(F.broadcast(labels)).select("eventId", *cols, "copies", problem.alias("problem"))


def match_events_load(spark: SparkSession, events: DataFrame, tag_names: DataFrame,
                      out_root: str | None = None) -> DataFrame:
    """Check every distinct event and write the clean events and the quarantine, with all their columns.

    One pass writes both tables, partitioned by status
    (``<root>/status=clean`` and ``<root>/status=quarantine``, a folder existing
    when its table has rows); eventId, copies and problem are returned from them.
    """
    root = out_root or fresh_path(spark, "match_events_load")
    checked = event_problems(events, tag_names)
    status = F.when(F.col("problem").isNull(), "clean").otherwise("quarantine")
    checked.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(root)
    return spark.read.schema(checked.schema).parquet(root).select("eventId", "copies", "problem")


def match_events_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_events_load(spark, load_events(spark, data_dir), load_tag_names(spark, data_dir))


MATCH_EVENTS_LOAD_SQL = f"""
WITH e AS (SELECT eventId, count(*) AS copies, any_value(eventPeriod) AS eventPeriod,
                  any_value(eventTime) AS eventTime, any_value(startPosition) AS sp,
                  any_value(enPosition) AS ep, any_value(tags) AS tags
           FROM match_events GROUP BY eventId),
u AS (SELECT DISTINCT eventId FROM (SELECT eventId, unnest(tags) AS tag FROM e) t
      WHERE tag IS NOT NULL AND tag NOT IN (SELECT label FROM tag_names))
SELECT e.eventId, copies,
  CASE WHEN eventPeriod IS NULL OR eventPeriod NOT IN ('1H', '2H') THEN 'bad_period'
       WHEN eventTime < 0 OR isnan(eventTime) THEN 'bad_time'
       WHEN coalesce(sp.x < 0 OR sp.x > 100, false) OR coalesce(sp.y < 0 OR sp.y > 100, false)
         OR coalesce(ep.x < 0 OR ep.x > 100, false) OR coalesce(ep.y < 0 OR ep.y > 100, false)
         THEN 'bad_position'
       WHEN u.eventId IS NOT NULL THEN 'unknown_tag' END AS problem
FROM e LEFT JOIN u ON e.eventId = u.eventId
"""


# ---------------------------------------------------------------------------
# Goals and scorers


def goal_events(events: DataFrame, tags=GOAL_TAGS) -> DataFrame:
    """Distinct scoring events: those holding every one of ``tags``."""
    return distinct_events(events.where(has_all_tags("tags", tags)))


def player_goal_counts(events: DataFrame, players: DataFrame, season: str | None = None,
                       tags=GOAL_TAGS) -> DataFrame:
    """Goals per (player, team, competition), joined to the player names.

    Goals are counted before the join, so only one row per scorer and team
    meets the player table.  Groups without a matching player are dropped.
    All seasons count unless ``season`` names one.
    """
    if season is not None:
        events = events.where(F.col("season") == season)
    goals = (goal_events(events, tags).groupBy("eventPlayerId", "eventTeam", "competition")
             .agg(F.count(F.lit(1)).alias("goals")))
    named = goals.join(players.select("playerId", "firstName", "lastName"),
                       goals.eventPlayerId == players.playerId, "inner")
    return named.select("playerId", "firstName", "lastName", F.col("eventTeam").alias("club"),
                        "competition", "goals")


def player_goal_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_goal_counts(load_events(spark, data_dir), load_players(spark, data_dir))


PLAYER_GOAL_COUNTS_SQL = f"""
WITH g AS (SELECT eventPlayerId, eventTeam, competition, count(*) AS goals
           FROM {_DEDUP} d WHERE {_SQL_GOAL} GROUP BY ALL)
SELECT p.playerId, p.firstName, p.lastName, g.eventTeam AS club, g.competition, g.goals
FROM g JOIN players p ON p.playerId = g.eventPlayerId
"""


def top_scorers_per_league(events: DataFrame, players: DataFrame, k: int = 7,
                           competitions: list[str] | None = None, season: str | None = None,
                           tags=GOAL_TAGS) -> DataFrame:
    """The ``k`` top scorers of every competition (or of the given ones), in one pass."""
    if competitions is not None:
        events = events.where(F.col("competition").isin(*competitions))
    counts = player_goal_counts(events, players, season, tags)
    ranked = top_k_per_group(counts, ["competition"],
                             [("goals", True, True), ("playerId", False, True), ("club", False, True)], k)
    return ranked.select("competition", "rank", "playerId", full_name().alias("player"), "club", "goals")


def top_scorers_per_league_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_scorers_per_league(load_events(spark, data_dir), load_players(spark, data_dir))


TOP_SCORERS_PER_LEAGUE_SQL = f"""
WITH c AS ({PLAYER_GOAL_COUNTS_SQL}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY competition ORDER BY goals DESC, playerId, club)
                AS INTEGER) AS rank FROM c)
SELECT competition, rank, playerId, firstName || ' ' || lastName AS player, club, goals
FROM r WHERE rank <= 7
"""


def top_scorers_per_season(events: DataFrame, players: DataFrame, k: int = 7) -> DataFrame:
    """The ``k`` top scorers of every competition and season.

    Goals are counted per (player, team, competition, season) and ranked
    within each competition and season like :func:`top_scorers_per_league`.
    """
    goals = (goal_events(events).groupBy("eventPlayerId", "eventTeam", "competition", "season")
             .agg(F.count(F.lit(1)).alias("goals")))
    named = goals.join(players.select("playerId", "firstName", "lastName"),
                       goals.eventPlayerId == players.playerId, "inner").withColumnRenamed("eventTeam", "club")
    ranked = top_k_per_group(named, ["competition", "season"],
                             [("goals", True, True), ("playerId", False, True), ("club", False, True)], k)
    return ranked.select("competition", "season", "rank", "playerId", full_name().alias("player"), "club", "goals")


def top_scorers_per_season_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_scorers_per_season(load_events(spark, data_dir), load_players(spark, data_dir))


TOP_SCORERS_PER_SEASON_SQL = f"""
WITH g AS (SELECT eventPlayerId, eventTeam, competition, season, count(*) AS goals
           FROM {_DEDUP} d WHERE {_SQL_GOAL} GROUP BY ALL),
n AS (SELECT g.*, p.playerId, p.firstName, p.lastName FROM g JOIN players p ON p.playerId = g.eventPlayerId),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY competition, season ORDER BY goals DESC, playerId, eventTeam)
                AS INTEGER) AS rank FROM n)
SELECT competition, season, rank, playerId, firstName || ' ' || lastName AS player, eventTeam AS club, goals
FROM r WHERE rank <= 7
"""


def credited_team() -> Column:
    """The team a goal counts for: the opponent's for an own goal."""
    own = has_tag("tags", "Own goal")
    other = F.when(F.col("eventTeam") == F.col("awayTeam"), F.col("homeTeam")).otherwise(F.col("awayTeam"))
    return F.when(own, other).otherwise(F.col("eventTeam"))


def match_scores(events: DataFrame) -> DataFrame:
    """Final score of every match present, own goals counting for the opponent.

    A first aggregate keeps one row per goal and one for all other events of a
    match, so copies of a goal count once and little is shuffled.
    """
    goal = is_goal("tags")
    team = credited_team()
    side = F.when(goal & (team == F.col("homeTeam")), "home").when(goal & (team == F.col("awayTeam")), "away")
    names = ["competition", "season", "homeTeam", "awayTeam"]
    goals = (events.withColumn("side", side)
             .groupBy("matchId", "side", F.when(F.col("side").isNotNull(), F.col("eventId")).alias("goal"))
             .agg(*[F.min(c).alias(c) for c in names]))
    return goals.groupBy("matchId").agg(
        *[F.min(c).alias(c) for c in names],
        *[F.count(F.when(F.col("side") == s, F.col("goal"))).alias(f"{s}_goals") for s in ("home", "away")])


def match_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_scores(load_events(spark, data_dir))


_SQL_CREDIT = ("CASE WHEN " + _sql_tag("Own goal") +
               " THEN (CASE WHEN eventTeam = awayTeam THEN homeTeam ELSE awayTeam END) ELSE eventTeam END")

MATCH_SCORES_SQL = f"""
SELECT matchId, min(competition) AS competition, min(season) AS season, min(homeTeam) AS homeTeam,
       min(awayTeam) AS awayTeam,
       count(DISTINCT CASE WHEN {_SQL_GOAL} AND {_SQL_CREDIT} = homeTeam THEN eventId END) AS home_goals,
       count(DISTINCT CASE WHEN {_SQL_GOAL} AND {_SQL_CREDIT} = awayTeam THEN eventId END) AS away_goals
FROM match_events GROUP BY matchId
"""


def league_standings(events: DataFrame) -> DataFrame:
    """League table per competition and season: results, goals, points, position."""
    scores = match_scores(events)
    home = scores.select("competition", "season", F.col("homeTeam").alias("team"),
                         F.col("home_goals").alias("gf"), F.col("away_goals").alias("ga"))
    away = scores.select("competition", "season", F.col("awayTeam").alias("team"),
                         F.col("away_goals").alias("gf"), F.col("home_goals").alias("ga"))
    sides = home.unionByName(away)
    one = F.lit(1).cast("long")
    table = sides.groupBy("competition", "season", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.sum(F.when(F.col("gf") > F.col("ga"), one).otherwise(0)).alias("won"),
        F.sum(F.when(F.col("gf") == F.col("ga"), one).otherwise(0)).alias("drawn"),
        F.sum(F.when(F.col("gf") < F.col("ga"), one).otherwise(0)).alias("lost"),
        F.sum("gf").alias("goals_for"), F.sum("ga").alias("goals_against"))
    table = table.withColumns({
        "goal_diff": F.col("goals_for") - F.col("goals_against"),
        "points": F.col("won") * 3 + F.col("drawn"),
    })
    w = Window.partitionBy("competition", "season").orderBy(
        F.desc("points"), F.desc("goal_diff"), F.desc("goals_for"), F.asc("team"))
    return table.withColumn("position", F.row_number().over(w)).select(
        "competition", "season", "team", "played", "won", "drawn", "lost", "goals_for",
        "goals_against", "goal_diff", "points", "position")


def league_standings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return league_standings(load_events(spark, data_dir))


LEAGUE_STANDINGS_SQL = f"""
WITH s AS ({MATCH_SCORES_SQL}),
x AS (SELECT competition, season, homeTeam AS team, home_goals AS gf, away_goals AS ga FROM s
      UNION ALL SELECT competition, season, awayTeam, away_goals, home_goals FROM s),
t AS (SELECT competition, season, team, count(*) AS played,
             CAST(sum(CASE WHEN gf > ga THEN 1 ELSE 0 END) AS BIGINT) AS won,
             CAST(sum(CASE WHEN gf = ga THEN 1 ELSE 0 END) AS BIGINT) AS drawn,
             CAST(sum(CASE WHEN gf < ga THEN 1 ELSE 0 END) AS BIGINT) AS lost,
             CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against
      FROM x GROUP BY ALL)
SELECT competition, season, team, played, won, drawn, lost, goals_for, goals_against,
       goals_for - goals_against AS goal_diff, won * 3 + drawn AS points,
       CAST(row_number() OVER (PARTITION BY competition, season
            ORDER BY won * 3 + drawn DESC, goals_for - goals_against DESC, goals_for DESC, team)
            AS INTEGER) AS position
FROM t
"""


def goalkeeper_goals_faced(events: DataFrame) -> DataFrame:
    """Save attempts, goals conceded and saves per goalkeeper, team and competition."""
    saves = distinct_events(events.where((F.col("event") == "Save attempt") & (F.col("eventPlayerId") != 0)))
    goal = has_tag("tags", "Goal")
    one = F.lit(1).cast("long")
    return saves.groupBy(F.col("eventPlayerId").alias("playerId"), F.col("eventTeam").alias("team"),
                         "competition").agg(
        F.count(F.lit(1)).alias("save_attempts"),
        F.sum(F.when(goal, one).otherwise(0)).alias("goals_conceded"),
        F.sum(F.when(has_tag("tags", "Accurate") & ~goal, one).otherwise(0)).alias("saves"))


def goalkeeper_goals_faced_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return goalkeeper_goals_faced(load_events(spark, data_dir))


GOALKEEPER_GOALS_FACED_SQL = f"""
SELECT eventPlayerId AS playerId, eventTeam AS team, competition, count(*) AS save_attempts,
       CAST(sum(CASE WHEN {_sql_tag('Goal')} THEN 1 ELSE 0 END) AS BIGINT) AS goals_conceded,
       CAST(sum(CASE WHEN {_sql_tag('Accurate')} AND NOT {_sql_tag('Goal')} THEN 1 ELSE 0 END) AS BIGINT) AS saves
FROM {_DEDUP} d WHERE event = 'Save attempt' AND eventPlayerId <> 0 GROUP BY ALL
"""


def player_pass_accuracy(events: DataFrame, min_passes: int = 100) -> DataFrame:
    """Share of accurate passes per player and competition, from ``min_passes`` passes."""
    passes = distinct_events(events.where((F.col("event") == "Pass") & (F.col("eventPlayerId") != 0)))
    one = F.lit(1).cast("long")
    out = passes.groupBy(F.col("eventPlayerId").alias("playerId"), "competition").agg(
        F.count(F.lit(1)).alias("passes"),
        F.sum(F.when(has_tag("tags", "Accurate"), one).otherwise(0)).alias("accurate"))
    return (out.where(F.col("passes") >= min_passes)
            .withColumn("accuracy_pct", ratio_pct(F.col("accurate"), F.col("passes"))))


def player_pass_accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_pass_accuracy(load_events(spark, data_dir))


PLAYER_PASS_ACCURACY_SQL = f"""
WITH p AS (SELECT eventPlayerId AS playerId, competition, count(*) AS passes,
                  CAST(sum(CASE WHEN {_sql_tag('Accurate')} THEN 1 ELSE 0 END) AS BIGINT) AS accurate
           FROM {_DEDUP} d WHERE event = 'Pass' AND eventPlayerId <> 0 GROUP BY ALL)
SELECT playerId, competition, passes, accurate, {_sql_pct('accurate', 'passes')} AS accuracy_pct
FROM p WHERE passes >= 100
"""


def top_assist_providers(events: DataFrame, players: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` players with most assists in each competition."""
    assists = distinct_events(events.where(has_tag("tags", "Assist") & (F.col("eventPlayerId") != 0)))
    counts = assists.groupBy("eventPlayerId", "competition").agg(F.count(F.lit(1)).alias("assists"))
    named = counts.join(players.select("playerId", "firstName", "lastName"),
                        counts.eventPlayerId == players.playerId, "inner")
    ranked = top_k_per_group(named, ["competition"], [("assists", True, True), ("playerId", False, True)], k)
    return ranked.select("competition", "rank", "playerId", full_name().alias("player"), "assists")


def top_assist_providers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_assist_providers(load_events(spark, data_dir), load_players(spark, data_dir))


TOP_ASSIST_PROVIDERS_SQL = f"""
WITH a AS (SELECT eventPlayerId, competition, count(*) AS assists FROM {_DEDUP} d
           WHERE {_sql_tag('Assist')} AND eventPlayerId <> 0 GROUP BY ALL),
n AS (SELECT a.*, p.playerId, p.firstName, p.lastName FROM a JOIN players p ON p.playerId = a.eventPlayerId),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY competition ORDER BY assists DESC, playerId)
                AS INTEGER) AS rank FROM n)
SELECT competition, rank, playerId, firstName || ' ' || lastName AS player, assists FROM r WHERE rank <= 5
"""


def _grid_cell(c: Column) -> Column:
    """Cell index 0-9 of a 0-100 coordinate; 100 belongs to the last cell."""
    return F.least(F.floor(c / 10), F.lit(9)).cast("int")


def shot_location_grid(events: DataFrame) -> DataFrame:
    """Shots, goals and conversion per 10x10 cell of the shot start position."""
    x, y = F.col("startPosition.x"), F.col("startPosition.y")
    inside = x.between(0, 100) & y.between(0, 100)
    shots = distinct_events(events.where(is_shot() & F.coalesce(inside, F.lit(False))))
    one = F.lit(1).cast("long")
    out = shots.groupBy("competition", _grid_cell(x).alias("cell_x"), _grid_cell(y).alias("cell_y")).agg(
        F.count(F.lit(1)).alias("shots"), F.sum(F.when(is_goal(), one).otherwise(0)).alias("goals"))
    return out.withColumn("conversion_pct", ratio_pct(F.col("goals"), F.col("shots")))


def shot_location_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shot_location_grid(load_events(spark, data_dir))


SHOT_LOCATION_GRID_SQL = f"""
WITH s AS (SELECT competition, CAST(least(floor(startPosition.x / 10), 9) AS INTEGER) AS cell_x,
                  CAST(least(floor(startPosition.y / 10), 9) AS INTEGER) AS cell_y,
                  CASE WHEN {_SQL_GOAL} THEN 1 ELSE 0 END AS g
           FROM {_DEDUP} d
           WHERE {_SQL_SHOT} AND startPosition.x BETWEEN 0 AND 100 AND startPosition.y BETWEEN 0 AND 100),
c AS (SELECT competition, cell_x, cell_y, count(*) AS shots, CAST(sum(g) AS BIGINT) AS goals FROM s GROUP BY ALL)
SELECT *, {_sql_pct('goals', 'shots')} AS conversion_pct FROM c
"""


def goal_time_buckets(events: DataFrame) -> DataFrame:
    """Goals per competition, half and quarter-hour of the half (3 holds added time)."""
    goals = goal_events(events.where(F.col("eventPeriod").isNotNull()))
    bucket = F.least(F.floor(F.col("eventTime") / 900), F.lit(3)).cast("int")
    return goals.groupBy("competition", "eventPeriod", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("goals"))


def goal_time_buckets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return goal_time_buckets(load_events(spark, data_dir))


GOAL_TIME_BUCKETS_SQL = f"""
SELECT competition, eventPeriod, CAST(least(floor(eventTime / 900), 3) AS INTEGER) AS bucket, count(*) AS goals
FROM {_DEDUP} d WHERE {_SQL_GOAL} AND eventPeriod IS NOT NULL GROUP BY ALL
"""


def player_team_spells(events: DataFrame) -> DataFrame:
    """Players who acted for two or more teams in one competition and season."""
    acts = distinct_events(events.where(F.col("eventPlayerId") != 0))
    out = acts.groupBy(F.col("eventPlayerId").alias("playerId"), "competition", "season").agg(
        F.array_sort(F.collect_set("eventTeam")).alias("teams"), F.count(F.lit(1)).alias("events"))
    return (out.select("playerId", "competition", "season", F.size("teams").cast("int").alias("n_teams"),
                       "teams", "events")
            .where(F.col("n_teams") >= 2))


def player_team_spells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_team_spells(load_events(spark, data_dir))


PLAYER_TEAM_SPELLS_SQL = f"""
SELECT eventPlayerId AS playerId, competition, season, CAST(count(DISTINCT eventTeam) AS INTEGER) AS n_teams,
       list_sort(list(DISTINCT eventTeam)) AS teams, count(*) AS events
FROM {_DEDUP} d WHERE eventPlayerId <> 0 GROUP BY ALL HAVING count(DISTINCT eventTeam) >= 2
"""


def unmatched_event_players(events: DataFrame, players: DataFrame) -> DataFrame:
    """Acting player ids with no row in the player table, with their activity.

    Activity is aggregated per player id first, so the anti-join with the
    player table sees one row per id instead of every event.
    """
    acts = distinct_events(events.where(F.col("eventPlayerId") != 0).select(
        "eventId", "eventPlayerId", "matchId", "competition"))
    per_player = acts.groupBy("eventPlayerId").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("matchId").alias("matches"),
        F.count_distinct("competition").alias("competitions"))
    return per_player.join(players.select(F.col("playerId").alias("eventPlayerId")), "eventPlayerId", "left_anti")


def unmatched_event_players_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_event_players(load_events(spark, data_dir), load_players(spark, data_dir))


UNMATCHED_EVENT_PLAYERS_SQL = f"""
SELECT eventPlayerId, count(*) AS events, count(DISTINCT matchId) AS matches,
       count(DISTINCT competition) AS competitions
FROM {_DEDUP} d WHERE eventPlayerId <> 0 AND eventPlayerId NOT IN (SELECT playerId FROM players)
GROUP BY eventPlayerId
"""


def tag_frequencies(events: DataFrame, tag_names: DataFrame) -> DataFrame:
    """Distinct events carrying each tag, and whether the tag is a dictionary label."""
    pairs = events.select("eventId", F.explode(F.array_distinct("tags")).alias("tag")).where(
        F.col("tag").isNotNull())
    counts = pairs.groupBy("tag").agg(F.count_distinct("eventId").alias("events"))
    labels = tag_names.select(F.col("label").alias("tag"), F.lit(True).alias("known")).distinct()
    return counts.join(labels, "tag", "left").select(
        "tag", "events", F.coalesce(F.col("known"), F.lit(False)).alias("known"))


def tag_frequencies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_frequencies(load_events(spark, data_dir), load_tag_names(spark, data_dir))


TAG_FREQUENCIES_SQL = """
WITH p AS (SELECT DISTINCT eventId, unnest(tags) AS tag FROM match_events)
SELECT tag, count(DISTINCT eventId) AS events, tag IN (SELECT label FROM tag_names) AS known
FROM p WHERE tag IS NOT NULL GROUP BY tag
"""


def tag_pair_counts(events: DataFrame) -> DataFrame:
    """Events holding each unordered pair of two different tags.

    The pairs of one event come from its own sorted tag set (at most the
    size of the tag dictionary), built with array functions inside the row.
    """
    tags = F.array_sort(F.array_distinct(F.filter("tags", lambda t: t.isNotNull())))
    pairs = F.flatten(F.transform(
        tags, lambda a, i: F.transform(F.slice(tags, i + 2, F.greatest(F.size(tags), F.lit(1))),
                                       lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))
    exploded = events.where(F.size("tags") >= 2).select("eventId", F.explode(pairs).alias("p"))
    return exploded.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b")).agg(
        F.count_distinct("eventId").alias("events"))


def tag_pair_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_pair_counts(load_events(spark, data_dir))


TAG_PAIR_COUNTS_SQL = """
WITH t AS (SELECT DISTINCT eventId, unnest(tags) AS tag FROM match_events),
u AS (SELECT * FROM t WHERE tag IS NOT NULL)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(DISTINCT a.eventId) AS events
FROM u a JOIN u b ON a.eventId = b.eventId AND a.tag < b.tag GROUP BY ALL
"""


def approx_players_per_competition(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct acting players per competition and team (HyperLogLog++)."""
    return events.where(F.col("eventPlayerId") != 0).groupBy(
        "competition", F.col("eventTeam").alias("team")).agg(
        F.approx_count_distinct("eventPlayerId", rsd).alias("players_estimate"))


def approx_players_per_competition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_players_per_competition(load_events(spark, data_dir))


def shot_time_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the shot time within the half, per competition."""
    shots = distinct_events(events.where(is_shot() & F.col("eventTime").isNotNull()
                                         & ~F.isnan("eventTime")))
    q = F.percentile_approx("eventTime", [0.25, 0.5, 0.75], accuracy)
    out = shots.groupBy("competition").agg(F.count(F.lit(1)).alias("shots"), q.alias("q"))
    return out.select("competition", "shots", *[F.col("q")[i].alias(n) for i, n in
                                                enumerate(["p25", "p50", "p75"])])


def shot_time_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shot_time_quantiles(load_events(spark, data_dir))


def match_team_stats(events: DataFrame) -> DataFrame:
    """Events, passes, accurate passes, shots and pass share per match and team."""
    ev = distinct_events(events.select("eventId", "matchId", "eventTeam", "event", "subEvent", "tags"))
    one = F.lit(1).cast("long")
    is_pass = F.coalesce(F.col("event") == "Pass", F.lit(False))
    out = ev.groupBy("matchId", F.col("eventTeam").alias("team")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.when(is_pass, one).otherwise(0)).alias("passes"),
        F.sum(F.when(is_pass & has_tag("tags", "Accurate"), one).otherwise(0)).alias("accurate_passes"),
        F.sum(F.when(is_shot(), one).otherwise(0)).alias("shots"))
    match_passes = F.sum("passes").over(Window.partitionBy("matchId"))
    return out.withColumn("pass_share_pct", ratio_pct(F.col("passes"), match_passes))


def match_team_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_team_stats(load_events(spark, data_dir))


MATCH_TEAM_STATS_SQL = f"""
WITH t AS (SELECT matchId, eventTeam AS team, count(*) AS events,
                  CAST(sum(CASE WHEN event = 'Pass' THEN 1 ELSE 0 END) AS BIGINT) AS passes,
                  CAST(sum(CASE WHEN event = 'Pass' AND {_sql_tag('Accurate')} THEN 1 ELSE 0 END) AS BIGINT)
                    AS accurate_passes,
                  CAST(sum(CASE WHEN {_SQL_SHOT} THEN 1 ELSE 0 END) AS BIGINT) AS shots
           FROM {_DEDUP} d GROUP BY ALL),
m AS (SELECT *, sum(passes) OVER (PARTITION BY matchId) AS mp FROM t)
SELECT matchId, team, events, passes, accurate_passes, shots, {_sql_pct('passes', 'mp')} AS pass_share_pct FROM m
"""


def _named_goals(events: DataFrame, players: DataFrame, cols: list[str]) -> DataFrame:
    goals = goal_events(events).select("eventId", "eventPlayerId", "competition")
    return goals.join(players.select("playerId", *cols), goals.eventPlayerId == players.playerId, "inner")


def goals_by_role(events: DataFrame, players: DataFrame) -> DataFrame:
    """Goals and distinct scorers per player role."""
    return _named_goals(events, players, ["role"]).groupBy("role").agg(
        F.count(F.lit(1)).alias("goals"), F.count_distinct("playerId").alias("scorers"))


def goals_by_role_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return goals_by_role(load_events(spark, data_dir), load_players(spark, data_dir))


GOALS_BY_ROLE_SQL = f"""
SELECT p.role, count(*) AS goals, count(DISTINCT p.playerId) AS scorers
FROM {_DEDUP} d JOIN players p ON p.playerId = d.eventPlayerId WHERE {_SQL_GOAL} GROUP BY p.role
"""


def goals_by_birth_area(events: DataFrame, players: DataFrame) -> DataFrame:
    """Goals and distinct scorers per competition and player birth area."""
    return _named_goals(events, players, ["birthArea"]).groupBy("competition", "birthArea").agg(
        F.count(F.lit(1)).alias("goals"), F.count_distinct("playerId").alias("scorers"))


def goals_by_birth_area_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return goals_by_birth_area(load_events(spark, data_dir), load_players(spark, data_dir))


GOALS_BY_BIRTH_AREA_SQL = f"""
SELECT d.competition, p.birthArea, count(*) AS goals, count(DISTINCT p.playerId) AS scorers
FROM {_DEDUP} d JOIN players p ON p.playerId = d.eventPlayerId WHERE {_SQL_GOAL} GROUP BY ALL
"""


# ---------------------------------------------------------------------------
# Event order within a match: possession and passing


def ordered_events(events: DataFrame) -> DataFrame:
    """Distinct events with a known period, the input of the sequence jobs."""
    return distinct_events(events.where(F.col("eventPeriod").isNotNull()).select(
        "eventId", "matchId", "competition", "eventPeriod", "eventTime", "eventTeam", "eventPlayerId",
        "event", "subEvent", "tags"))


def possession_sequences(events: DataFrame) -> DataFrame:
    """Maximal runs of consecutive events of one team within a half.

    Windows are partitioned by match and half, whose size is bounded by the
    length of a match; numbering across both halves uses per-half sequence
    counts rather than one window over the whole match.
    """
    ev = ordered_events(events)
    half = Window.partitionBy("matchId", "eventPeriod").orderBy("eventTime", "eventId")
    prev_team = F.lag("eventTeam").over(half)
    starts = ev.withColumn("new_seq", F.when(prev_team.isNull() | (prev_team != F.col("eventTeam")), 1)
                           .otherwise(0))
    starts = starts.withColumn("seq_in_half", F.sum("new_seq").over(
        half.rowsBetween(Window.unboundedPreceding, 0)))
    runs = starts.groupBy("matchId", "eventPeriod", "seq_in_half").agg(
        F.first("eventTeam").alias("team"),
        F.min_by("eventId", F.struct("eventTime", "eventId")).alias("first_event_id"),
        F.max_by("eventId", F.struct("eventTime", "eventId")).alias("last_event_id"),
        F.count(F.lit(1)).alias("events"),
        F.min_by("eventTime", F.struct("eventTime", "eventId")).alias("start_time"),
        F.max_by("eventTime", F.struct("eventTime", "eventId")).alias("end_time"),
        F.max_by(is_shot(), F.struct("eventTime", "eventId")).alias("ended_with_shot"))
    # Offset of each half: the number of sequences in the earlier halves of the match.
    halves = runs.groupBy("matchId", "eventPeriod").agg(F.max("seq_in_half").alias("n"))
    offset = F.coalesce(F.sum("n").over(Window.partitionBy("matchId").orderBy("eventPeriod")
                                        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    halves = halves.withColumn("offset", offset).drop("n")
    return runs.join(halves, ["matchId", "eventPeriod"]).select(
        "matchId", (F.col("seq_in_half") + F.col("offset")).cast("int").alias("seq_no"), "eventPeriod",
        "team", "first_event_id", "last_event_id", "events", "start_time", "end_time", "ended_with_shot")


def possession_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return possession_sequences(load_events(spark, data_dir))


POSSESSION_SEQUENCES_SQL = f"""
WITH e AS (SELECT * FROM {_DEDUP} d WHERE eventPeriod IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(eventTeam) OVER w IS NULL OR lag(eventTeam) OVER w <> eventTeam THEN 1 ELSE 0 END AS s
      FROM e WINDOW w AS (PARTITION BY matchId, eventPeriod ORDER BY eventTime, eventId)),
g AS (SELECT *, sum(s) OVER (PARTITION BY matchId ORDER BY eventPeriod, eventTime, eventId
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq FROM f)
SELECT matchId, CAST(seq AS INTEGER) AS seq_no, any_value(eventPeriod) AS eventPeriod, any_value(eventTeam) AS team,
       arg_min(eventId, (eventTime, eventId)) AS first_event_id,
       arg_max(eventId, (eventTime, eventId)) AS last_event_id, count(*) AS events,
       arg_min(eventTime, (eventTime, eventId)) AS start_time, arg_max(eventTime, (eventTime, eventId)) AS end_time,
       arg_max(coalesce({_SQL_SHOT}, false), (eventTime, eventId)) AS ended_with_shot
FROM g GROUP BY matchId, seq
"""


def pass_network_edges(events: DataFrame) -> DataFrame:
    """Completed passes from a player to the teammate acting next, per team."""
    ev = ordered_events(events)
    half = Window.partitionBy("matchId", "eventPeriod").orderBy("eventTime", "eventId")
    ev = ev.withColumns({"next_team": F.lead("eventTeam").over(half),
                         "next_player": F.lead("eventPlayerId").over(half)})
    passes = ev.where((F.col("event") == "Pass") & has_tag("tags", "Accurate") & (F.col("eventPlayerId") != 0)
                      & (F.col("next_team") == F.col("eventTeam")) & (F.col("next_player") != 0)
                      & (F.col("next_player") != F.col("eventPlayerId")))
    return passes.groupBy("competition", F.col("eventTeam").alias("team"),
                          F.col("eventPlayerId").alias("passer"), F.col("next_player").alias("receiver")).agg(
        F.count(F.lit(1)).alias("passes"))


def pass_network_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pass_network_edges(load_events(spark, data_dir))


PASS_NETWORK_EDGES_SQL = f"""
WITH e AS (SELECT *, lead(eventTeam) OVER w AS nt, lead(eventPlayerId) OVER w AS np
           FROM {_DEDUP} d WHERE eventPeriod IS NOT NULL
           WINDOW w AS (PARTITION BY matchId, eventPeriod ORDER BY eventTime, eventId))
SELECT competition, eventTeam AS team, eventPlayerId AS passer, np AS receiver, count(*) AS passes
FROM e WHERE event = 'Pass' AND {_sql_tag('Accurate')} AND eventPlayerId <> 0 AND nt = eventTeam
  AND np <> 0 AND np <> eventPlayerId GROUP BY ALL
"""



def player_pass_pagerank(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of each team's players over the team's completed-pass network.

    One graph per (competition, team), weighted by completed passes; ranks
    of a graph sum to 1.
    """
    key_type = "struct<competition: string, team: string>"
    edges = pass_network_edges(events).select(
        F.to_json(F.struct("competition", "team")).alias("g"), F.col("passer").alias("src"),
        F.col("receiver").alias("dst"), F.col("passes").alias("w"))
    ranks = pagerank(edges, damping=damping)
    key = F.from_json("g", key_type)
    return ranks.select(key.competition.alias("competition"), key.team.alias("team"),
                        F.col("node").alias("playerId"), "pagerank")


def player_pass_pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_pass_pagerank(load_events(spark, data_dir))
