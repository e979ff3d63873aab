"""Bounded-memory frequency summaries.

``heavy_hitters`` keeps a Misra-Gries summary of at most ``capacity``
counters in every task, over Arrow batches.  Each counter underestimates
its value's count in that task by at most (task size) / (capacity + 1), so
after the per-task summaries are added up by value, every estimate is below
the exact count by at most (total size) / (capacity + 1).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _prune(counts: pd.Series, capacity: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (capacity+1)-th largest count, keep positives."""
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def _summarise(column: str, capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[column].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            summary = _prune(summary, capacity)
        yield pd.DataFrame({"value": summary.index.astype(object), "estimate": summary.values.astype("int64")})
    return run


def heavy_hitters(df: DataFrame, column: str, capacity: int = 2000) -> DataFrame:
    """Estimated counts (value, estimate) of the frequent values of a string column.

    Any value whose count exceeds (rows) / (capacity + 1) is present in the
    output; estimates never exceed the exact count.
    """
    values = df.select(F.col(column).alias("value")).where(F.col("value").isNotNull())
    partial = values.mapInPandas(_summarise("value", capacity), "value string, estimate long")
    return partial.groupBy("value").agg(F.sum("estimate").alias("estimate"))
