"""Tag tests on the event tag arrays, with exact text comparison."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

GOAL_TAGS = ("Goal", "Accurate")
SHOT_SUBEVENTS = ("Shot", "Free kick shot", "Penalty")


def has_tag(tags: Column | str, tag: str) -> Column:
    """True when the array holds ``tag``; false for NULL or empty arrays."""
    col = F.col(tags) if isinstance(tags, str) else tags
    return F.coalesce(F.array_contains(col, tag), F.lit(False))


def has_all_tags(tags: Column | str, wanted=GOAL_TAGS) -> Column:
    """True when the array holds every one of ``wanted``."""
    return reduce(lambda a, b: a & b, [has_tag(tags, t) for t in wanted])


def is_goal(tags: Column | str = "tags") -> Column:
    """A scoring event: tags hold both 'Goal' and 'Accurate'."""
    return has_all_tags(tags, GOAL_TAGS)


def is_shot(sub_event: Column | str = "subEvent") -> Column:
    """A shot: subEvent is exactly one of the three shot kinds."""
    col = F.col(sub_event) if isinstance(sub_event, str) else sub_event
    return F.coalesce(col.isin(*SHOT_SUBEVENTS), F.lit(False))
