"""Cell values and passing threat on hand-worked plays and against plain repetition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tessera.plans import pass_threat as PT

from .conftest import data_dir, duck

EVENTS = ("eventId long, event string, subEvent string, eventPlayerId long, tags array<string>, "
          "startPosition struct<x: int, y: int>, enPosition struct<x: int, y: int>")
PLAYERS = "playerId long, firstName string, lastName string"


def test_solves_circles_and_dead_ends():
    moves = np.zeros((6, 6))
    moves[0, 1] = 2  # half of the play from 0 reaches 1, where one action in four scores and one returns
    moves[1, 0] = 1
    moves[2, 3] = moves[3, 2] = 5  # 2 and 3 pass to each other for ever
    moves[4, 2], moves[4, 0] = 1, 1
    values = PT.solve_values(np.array([4., 4, 5, 5, 2, 0]), np.array([0., 1, 0, 0, 0, 0]), moves)
    # v0 = v1 / 2 and v1 = 1/4 + v0 / 4, so v1 = 2/7
    assert np.allclose(values, [1 / 7, 2 / 7, 0, 0, 1 / 14, 0])


def test_hand_worked_match(spark, tmp_path):
    # Made-up plays for the test.
    ok, goal, lost = ["Accurate"], ["Goal", "Accurate"], ["Not accurate"]
    rows = [
        (1, "Pass", "Simple pass", 7, ok, (15, 15), (95, 50)), (1, "Pass", "Simple pass", 7, ok, (15, 15), (95, 50)),
        (2, "Pass", "Cross", 7, lost, (15, 15), (95, 50)),
        (3, "Shot", "Shot", 8, goal, (100, 59), None), (4, "Shot", "Shot", 8, lost, (99, 50), (0, 0)),
        (5, "Pass", "Simple pass", 8, ok, (95, 50), (15, 15)), (6, "Pass", "Simple pass", 8, ok, (101, 50), (15, 15)),
        (7, "Pass", "Simple pass", 8, ok, (95, 50), None), (8, "Pass", "Simple pass", 0, ok, (15, 15), (95, 55)),
        (9, "pass", "Simple pass", 9, ok, (15, 15), (95, 55)), (10, "Shot", "Shot", 9, goal, (None, 50), None),
        (11, "Pass", None, 5, ok, (15, 15), (15, 19)), (12, "Pass", "Simple pass", 6, None, (15, 15), (15, 19))]
    players = [(7, "Ada", "North"), (8, None, "South")]
    found = PT.pass_threat_by_player(spark.createDataFrame(rows, EVENTS), spark.createDataFrame(players, PLAYERS),
                                     str(tmp_path))
    # From the near cell: 5 actions, 2 reach the far cell and 1 stays; from the far cell: 1 goal, 1 miss, 1 return.
    near, far = 1 / 5, 2 / 5  # 5n = 2f + n and 3f = 1 + n
    assert {tuple(r) for r in found.collect()} == {
        (7, "Ada North", 1, round(far - near, 9)), (8, None, 1, round(near - far, 9)), (5, None, 1, 0.0)}
    cells = {(r["x"], r["y"]): r for r in spark.read.parquet(f"{tmp_path}/cells").collect()}
    assert len(cells) == 100 and math.isclose(cells[1, 1]["value"], near) and math.isclose(cells[9, 5]["value"], far)
    assert (cells[1, 1]["actions"], cells[9, 5]["actions"], cells[9, 5]["goals"], cells[0, 0]["value"]) == (5, 3, 1, 0.0)


#: Shots and passes of the stored events with their cells, for repetition by hand.
ACTIONS_SQL = """
WITH e AS (SELECT DISTINCT ON (eventId) * FROM match_events),
a AS (SELECT eventPlayerId AS p, coalesce(subEvent IN ('Shot', 'Free kick shot', 'Penalty'), false) AS shot, event,
        CASE WHEN startPosition.x BETWEEN 0 AND 100 AND startPosition.y BETWEEN 0 AND 100
             THEN least(startPosition.x // 10, 9) * 10 + least(startPosition.y // 10, 9) END AS c,
        CASE WHEN enPosition.x BETWEEN 0 AND 100 AND enPosition.y BETWEEN 0 AND 100
             THEN least(enPosition.x // 10, 9) * 10 + least(enPosition.y // 10, 9) END AS d,
        coalesce(list_contains(tags, 'Accurate'), false) AS ok, coalesce(list_contains(tags, 'Goal'), false) AS goal FROM e)
SELECT p, shot, c, d, ok, goal FROM a WHERE c IS NOT NULL AND (shot OR (event = 'Pass' AND d IS NOT NULL))
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_plain_repetition(spark, scale):
    rows = duck(data_dir(scale)).execute(ACTIONS_SQL).fetchall()
    acts, goals, moves = np.zeros(100), np.zeros(100), np.zeros((100, 100))
    for _, shot, c, d, ok, goal in rows:
        acts[c] += 1
        goals[c] += shot and ok and goal
        if not shot and ok:
            moves[c, d] += 1
    values = np.zeros(100)
    for _ in range(5000):  # from 0 upwards: the limit is the smallest solution
        values = (goals + moves @ values) / np.maximum(acts, 1)
    want = {}
    for p, shot, c, d, ok, _ in rows:
        if p and not shot and ok:
            n, total = want.get(p, (0, 0.0))
            want[p] = n + 1, total + values[d] - values[c]
    got = {r["playerId"]: (r["passes"], r["threat_added"]) for r in PT.pass_threat_by_player_job(spark, data_dir(scale)).collect()}
    assert got.keys() == want.keys() and len(got) > 10
    assert all(got[p][0] == n and abs(got[p][1] - total) < 2e-9 for p, (n, total) in want.items())
