"""Expected goals: the chance that a shot becomes a goal.

Every distinct shot (subEvent 'Shot', 'Free kick shot' or 'Penalty') gets
features from its start position (coordinates on the 0-100 grid, distance
to the centre of the goal at (100, 50) and the angle the goal mouth opens
from there), its body part (tags 'Left foot', 'Right foot', 'Head/body') and
its kind.  A shot is a goal when its tags hold 'Goal' and 'Accurate'.

An MLlib logistic regression is trained on the shots of training matches
(a hash of the match id, so a match stays on one side) and every shot is
scored with its probability ``xg``.  Shots without a position get the
penalty spot and a missing-position flag.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.tags import SHOT_SUBEVENTS, has_tag, is_goal, is_shot
from tessera.plans.football import distinct_events, load_events
from tessera.session import reliable_checkpoint

BODY_PARTS = ["Left foot", "Right foot", "Head/body"]
GOAL_X, GOAL_Y = 100.0, 50.0
# Goal mouth width in grid units: about 7.32 m of a 68 m wide pitch.
GOAL_HALF_WIDTH = 100.0 * 7.32 / 68.0 / 2.0
PENALTY_SPOT = (88.0, 50.0)
FEATURE_COLUMNS = ["x", "y", "distance", "angle", "missing_position", "left_foot", "right_foot", "head_body",
                   "kind_shot", "kind_free_kick", "kind_penalty"]


def split_of_match(match_id: Column | str = "matchId", seed: int = 123, train_pct: int = 80) -> Column:
    """'train' or 'test' from the MD5 of '<seed>:<matchId>'."""
    m = F.col(match_id) if isinstance(match_id, str) else match_id
    bucket = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), m.cast("string"))), 1, 8), 16, 10).cast("long") % 100
    return F.when(bucket < train_pct, "train").otherwise("test")


def shot_features(events: DataFrame) -> DataFrame:
    """One row per distinct shot with its features, goal flag and split."""
    shots = distinct_events(events.where(is_shot()))
    px, py = F.col("startPosition.x").cast("double"), F.col("startPosition.y").cast("double")
    missing = px.isNull() | py.isNull()
    x = F.when(missing, F.lit(PENALTY_SPOT[0])).otherwise(px)
    y = F.when(missing, F.lit(PENALTY_SPOT[1])).otherwise(py)
    dx, dy = F.lit(GOAL_X) - F.col("x"), F.col("y") - F.lit(GOAL_Y)
    opening = F.atan2(F.lit(GOAL_HALF_WIDTH) - dy, dx) - F.atan2(-F.lit(GOAL_HALF_WIDTH) - dy, dx)
    out = shots.select(
        "eventId", "matchId", "competition", F.col("eventPlayerId").alias("playerId"),
        F.col("eventTeam").alias("team"), F.col("subEvent").alias("kind"),
        F.coalesce(*[F.when(has_tag("tags", b), F.lit(b)) for b in BODY_PARTS]).alias("body_part"),
        x.alias("x"), y.alias("y"), missing.cast("double").alias("missing_position"),
        *[has_tag("tags", b).cast("double").alias(n) for b, n in zip(BODY_PARTS, ["left_foot", "right_foot",
                                                                                 "head_body"])],
        *[(F.col("subEvent") == k).cast("double").alias(n) for k, n in zip(SHOT_SUBEVENTS, [
            "kind_shot", "kind_free_kick", "kind_penalty"])],
        is_goal("tags").alias("is_goal"), split_of_match().alias("split"))
    out = out.withColumn("distance", F.sqrt(dx * dx + dy * dy))
    return out.withColumn("angle", F.abs(opening) % F.lit(2 * math.pi))


def fit_shot_model(train: DataFrame, reg_param: float = 0.0) -> PipelineModel:
    stages = [VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=100)]
    return Pipeline(stages=stages).fit(train.withColumn("label", F.col("is_goal").cast("double")))


def expected_goals_model(events: DataFrame, reg_param: float = 0.0) -> DataFrame:
    """Every distinct shot with its features, goal flag, split and ``xg``."""
    # The optimiser passes over the training shots many times; build them once.
    shots = reliable_checkpoint(shot_features(events))
    model = fit_shot_model(shots.where(F.col("split") == "train"), reg_param)
    scored = model.transform(shots.withColumn("label", F.col("is_goal").cast("double")))
    return scored.select("eventId", "matchId", "competition", "playerId", "team", "kind", "body_part", "x", "y",
                         "distance", "angle", "is_goal", "split",
                         vector_to_array("probability")[1].alias("xg"))


def expected_goals_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return expected_goals_model(load_events(spark, data_dir))
