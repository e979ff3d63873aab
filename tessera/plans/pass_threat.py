"""Passing threat: how much nearer to a goal each player's passes bring the team.

The pitch is cut into 10 by 10 cells.  A cell's value is the chance that play from
it ends in a goal: each action there is a shot, which scores or not, or a pass,
which is lost or goes on from the cell where it arrives.  A completed pass adds the
value of the cell it reaches less that of the cell it leaves.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.tags import has_tag, is_goal, is_shot
from tessera.plans.football import distinct_events, full_name, load_events, load_players
from tessera.session import fresh_path

#: Cells along each side of the pitch; positions run from 0 to 100.
SIDE = 10


def cell_of(position: str) -> Column:
    """The cell number (0-99) of a position; NULL without a valid x and y. The far edge belongs to the last cells."""
    part = lambda axis: F.when(F.col(f"{position}.{axis}").between(0, 100), F.least(
        F.floor(F.col(f"{position}.{axis}") / SIDE), F.lit(SIDE - 1)))
    return (part("x") * SIDE + part("y")).cast("int")


def actions(events: DataFrame) -> DataFrame:
    """Shots and passes with valid positions: playerId, cell, to_cell (of completed passes, else NULL) and goal."""
    shot, start, end = is_shot(), cell_of("startPosition"), cell_of("enPosition")
    passed = ~shot & (F.col("event") == "Pass") & end.isNotNull()
    kept = distinct_events(events.where(start.isNotNull() & (shot | passed)))
    return kept.select(F.col("eventPlayerId").alias("playerId"), start.alias("cell"),
                       F.when(~shot & has_tag("tags", "Accurate"), end).alias("to_cell"),
                       (shot & is_goal()).alias("goal"))


def solve_values(acts: np.ndarray, goals: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The smallest non-negative values v with acts * v = goals + moves @ v; 0 where nothing was done.

    Cells from which no chain of passes leads to a goal are worth 0, however
    often play circles among them.  From the others some play always
    leaves the circle, so their equations have one solution.
    """
    live = goals > 0
    while True:
        more = live | (moves[:, live].sum(axis=1) > 0)
        if (more == live).all():
            break
        live = more
    values = np.zeros(len(acts))
    values[live] = np.linalg.solve(np.diag(acts[live]) - moves[np.ix_(live, live)], goals[live])
    return values


def cell_values(acts: DataFrame) -> list[tuple[int, int, int, float]]:
    """(cell, actions, goals, value) of all 100 cells; at most 10,100 counts reach the driver."""
    totals, goals, moves = np.zeros(SIDE**2), np.zeros(SIDE**2), np.zeros((SIDE**2, SIDE**2))
    for r in acts.groupBy("cell", "to_cell").agg(F.count("*").alias("n"), F.sum(F.col("goal").cast("int")).alias("goals")).collect():
        totals[r["cell"]] += r["n"]
        goals[r["cell"]] += r["goals"]
        if r["to_cell"] is not None:
            moves[r["cell"], r["to_cell"]] = r["n"]
    return [(i, int(n), int(g), float(v)) for i, (n, g, v) in enumerate(zip(totals, goals, solve_values(totals, goals, moves)))]


def pass_threat_by_player(events: DataFrame, players: DataFrame, out_root: str | None = None) -> DataFrame:
    """Per player with a completed pass: their number and the value they add in all.

    Values come from the events of all competitions.  The table of cells (x, y, actions, goals, value)
    is written to ``<out_root>/cells``.  Rows repeating an eventId count once, and events
    without a single player shape the values but belong to nobody.
    """
    spark, root = events.sparkSession, out_root or fresh_path(events.sparkSession, "pass_threat")
    acts = actions(events)
    spark.createDataFrame(cell_values(acts), "cell int, actions long, goals long, value double").select(
        (F.col("cell") / SIDE).cast("int").alias("x"), (F.col("cell") % SIDE).alias("y"), "actions", "goals", "value",
    ).coalesce(1).write.mode("overwrite").parquet(f"{root}/cells")
    cells = spark.read.parquet(f"{root}/cells").select((F.col("x") * SIDE + F.col("y")).alias("cell"), "value")

    passes = acts.where("to_cell is not null and playerId <> 0").groupBy("playerId", "cell", "to_cell").agg(
        F.count("*").alias("n"))
    added = F.col("n") * (F.col("end_value") - F.col("value"))
    totals = (passes.join(cells, "cell").join(cells.toDF("to_cell", "end_value"), "to_cell").groupBy("playerId")
              .agg(F.sum("n").alias("passes"), F.round(F.sum(added), 9).alias("threat_added")))
    return totals.join(players.select("playerId", full_name().alias("player")), "playerId", "left").select(
        "playerId", "player", "passes", "threat_added")


def pass_threat_by_player_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pass_threat_by_player(load_events(spark, data_dir), load_players(spark, data_dir))
