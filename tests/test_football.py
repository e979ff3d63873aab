"""Football jobs against their SQL statements, bounds and hand-written cases."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from tessera.plans import football as FB

from .compare import assert_same_rows, duck_rows, spark_rows
from .conftest import data_dir, duck

ORACLES = [
    (FB.match_events_load_job, FB.MATCH_EVENTS_LOAD_SQL),
    (FB.player_goal_counts_job, FB.PLAYER_GOAL_COUNTS_SQL),
    (FB.top_scorers_per_league_job, FB.TOP_SCORERS_PER_LEAGUE_SQL),
    (FB.top_scorers_per_season_job, FB.TOP_SCORERS_PER_SEASON_SQL),
    (FB.match_scores_job, FB.MATCH_SCORES_SQL),
    (FB.league_standings_job, FB.LEAGUE_STANDINGS_SQL),
    (FB.goalkeeper_goals_faced_job, FB.GOALKEEPER_GOALS_FACED_SQL),
    (FB.player_pass_accuracy_job, FB.PLAYER_PASS_ACCURACY_SQL),
    (FB.top_assist_providers_job, FB.TOP_ASSIST_PROVIDERS_SQL),
    (FB.shot_location_grid_job, FB.SHOT_LOCATION_GRID_SQL),
    (FB.goal_time_buckets_job, FB.GOAL_TIME_BUCKETS_SQL),
    (FB.player_team_spells_job, FB.PLAYER_TEAM_SPELLS_SQL),
    (FB.unmatched_event_players_job, FB.UNMATCHED_EVENT_PLAYERS_SQL),
    (FB.tag_frequencies_job, FB.TAG_FREQUENCIES_SQL),
    (FB.tag_pair_counts_job, FB.TAG_PAIR_COUNTS_SQL),
    (FB.match_team_stats_job, FB.MATCH_TEAM_STATS_SQL),
    (FB.goals_by_role_job, FB.GOALS_BY_ROLE_SQL),
    (FB.goals_by_birth_area_job, FB.GOALS_BY_BIRTH_AREA_SQL),
    (FB.possession_sequences_job, FB.POSSESSION_SEQUENCES_SQL),
    (FB.pass_network_edges_job, FB.PASS_NETWORK_EDGES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_sql(spark, scale, job, sql):
    d = data_dir(scale)
    assert_same_rows(spark_rows(job(spark, d)), duck_rows(duck(d), sql))


EVENT_SCHEMA = T.StructType([
    T.StructField("competition", T.StringType()), T.StructField("season", T.StringType()),
    T.StructField("matchId", T.LongType()), T.StructField("eventId", T.LongType()),
    T.StructField("homeTeam", T.StringType()), T.StructField("awayTeam", T.StringType()),
    T.StructField("event", T.StringType()), T.StructField("subEvent", T.StringType()),
    T.StructField("eventTeam", T.StringType()), T.StructField("eventPlayerId", T.LongType()),
    T.StructField("eventPeriod", T.StringType()), T.StructField("eventTime", T.DoubleType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
])
PLAYER_SCHEMA = "playerId long, firstName string, lastName string, birthArea string, role string, foot string"


def _event(eid, player, team, tags, match=1, period="1H", t=0.0, event="Shot", sub="Shot"):
    return ("L", "2024-2025", match, eid, "Reds", "Blues", event, sub, team, player, period, t, tags)


def test_goal_counting_hand_case(spark):
    # Made-up events and players for the test.
    rows, eid = [], 0
    for player, team, tags, copies in [
            (1, "Reds", ["Goal", "Accurate"], 3), (1, "Blues", ["Goal", "Accurate"], 1),
            (2, "Blues", ["Goal", "Not accurate"], 5), (2, "Blues", None, 1),
            (3, "Blues", ["Accurate", "Goal"], 2), (0, "Reds", ["Goal", "Accurate"], 9)]:
        for _ in range(copies):
            eid += 1
            rows.append(_event(eid, player, team, tags))
    # A repeated row of one event must count once.
    rows.append(_event(1, 1, "Reds", ["Goal", "Accurate"]))
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    players = spark.createDataFrame([(1, "Ada", "North", "X", "Forward", "left"),
                                     (2, "Bo", "South", "Y", "Defender", None),
                                     (3, None, "West", "Z", "Forward", "right")], PLAYER_SCHEMA)
    got = FB.top_scorers_per_league(events, players).select("player", "club", "goals").collect()
    assert_same_rows(got, [("Ada North", "Reds", 3), (None, "Blues", 2), ("Ada North", "Blues", 1)],
                     ordered=True)


def test_own_goal_counts_for_opponent(spark):
    rows = [_event(1, 5, "Reds", ["Goal", "Accurate"]),
            _event(2, 6, "Reds", ["Goal", "Accurate", "Own goal"]),
            _event(3, 7, "Blues", ["Goal", "Not accurate"]),
            _event(4, 8, "Blues", ["Pass"], match=2)]
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    got = {r.matchId: (r.home_goals, r.away_goals) for r in FB.match_scores(events).collect()}
    assert got == {1: (1, 1), 2: (0, 0)}


def test_possession_runs_and_numbering(spark):
    rows = [_event(1, 1, "Reds", None, t=1.0, sub="Pass"), _event(2, 2, "Reds", None, t=2.0, sub="Pass"),
            _event(3, 3, "Blues", None, t=3.0, sub="Shot"),
            _event(4, 3, "Blues", None, period="2H", t=0.5, sub="Pass"),
            _event(5, 1, "Reds", None, period="2H", t=1.0, sub="Pass"),
            _event(6, 1, "Reds", None, period=None, t=1.0, sub="Pass")]
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    got = FB.possession_sequences(events).orderBy("seq_no").select(
        "seq_no", "eventPeriod", "team", "first_event_id", "last_event_id", "events", "ended_with_shot").collect()
    assert_same_rows(got, [(1, "1H", "Reds", 1, 2, 2, False), (2, "1H", "Blues", 3, 3, 1, True),
                           (3, "2H", "Blues", 4, 4, 1, False), (4, "2H", "Reds", 5, 5, 1, False)], ordered=True)


def test_approx_players_within_bound(spark):
    d = data_dir("sf0.01")
    got = {(c, t): n for c, t, n in spark_rows(FB.approx_players_per_competition_job(spark, d))}
    exact = {(c, t): n for c, t, n in duck_rows(duck(d), (
        "SELECT competition, eventTeam, count(DISTINCT eventPlayerId) FROM match_events "
        "WHERE eventPlayerId <> 0 GROUP BY ALL"))}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= round(0.05 * n), (k, got[k], n)


def test_shot_time_quantiles_rank_bound(spark):
    d = data_dir("odd")
    con = duck(d)
    times = {}
    for comp, t in con.execute(
            "SELECT competition, eventTime FROM (SELECT DISTINCT ON (eventId) * FROM match_events) "
            "WHERE subEvent IN ('Shot', 'Free kick shot', 'Penalty') AND NOT isnan(eventTime)").fetchall():
        times.setdefault(comp, []).append(t)
    got = spark_rows(FB.shot_time_quantiles_job(spark, d))
    assert len(got) == len(times)
    for comp, shots, *qs in got:
        vals = sorted(times[comp])
        assert shots == len(vals)
        for q, v in zip((0.25, 0.5, 0.75), qs):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - q * shots) for r in ranks) <= max(1, 0.01 * shots) + 1


def test_top_k_uses_group_limit(spark):
    df = FB.top_scorers_per_league_job(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_equal_teams_rank_by_name(spark):
    goal = ["Goal", "Accurate"]
    rows = [_event(1, 1, "Reds", goal, match=1), _event(2, 2, "Blues", goal, match=2), _event(2, 2, "Blues", goal, match=2)]
    got = FB.league_standings(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()
    assert_same_rows(got, [("L", "2024-2025", "Blues", 2, 1, 0, 1, 1, 1, 0, 3, 1),
                           ("L", "2024-2025", "Reds", 2, 1, 0, 1, 1, 1, 0, 3, 2)])


def test_tag_pairs_count_once_per_event(spark):
    rows = [_event(1, 1, "Reds", ["b", "a", "a", None]), _event(1, 1, "Reds", ["b", "a", "a", None]),
            _event(2, 1, "Reds", ["a", "b", "B"]), _event(3, 1, "Reds", ["a"]), _event(4, 1, "Reds", None)]
    got = FB.tag_pair_counts(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()
    assert_same_rows(got, [("B", "a", 1), ("B", "b", 1), ("a", "b", 2)])


def test_passes_go_to_the_next_acting_teammate(spark):
    # Made-up passes: (id, player, team, match, half, time).
    passes = [(1, 1, "Reds", 1, "1H", 1.0), (2, 2, "Reds", 1, "1H", 2.0), (3, 3, "Blues", 1, "1H", 3.0),
              (4, 4, "Blues", 1, "2H", 0.5), (5, 4, "Blues", 1, "2H", 1.0), (6, 0, "Blues", 1, "2H", 2.0),
              (8, 2, "Reds", 2, "1H", 5.0), (7, 1, "Reds", 2, "1H", 5.0)]
    rows = [_event(i, p, team, ["Accurate"], match=m, period=half, t=t, event="Pass") for i, p, team, m, half, t in passes]
    got = FB.pass_network_edges(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()
    assert_same_rows(got, [("L", "Reds", 1, 2, 2)])
