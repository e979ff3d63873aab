"""Top-k reports: global, per group, and the single best row of each group.

Orderings are given as a list of ``(column, descending, nulls_last)``
triples.  Ties are always broken by the full ordering, so results do not
depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[tuple[str, bool, bool]]


def sort_columns(order: Order) -> list[Column]:
    """Column sort expressions for an ordering."""
    out = []
    for name, descending, nulls_last in order:
        c = F.col(name)
        if descending:
            out.append(c.desc_nulls_last() if nulls_last else c.desc_nulls_first())
        else:
            out.append(c.asc_nulls_last() if nulls_last else c.asc_nulls_first())
    return out


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """The first ``k`` rows in the ordering.

    Planned as TakeOrderedAndProject: every task keeps its own best ``k``
    rows and only those reach the final merge.
    """
    return df.orderBy(*sort_columns(order)).limit(k)


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Order, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group, numbered 1..k without ties.

    A row-number filter over a window; Spark plans it with a partial
    WindowGroupLimit before the shuffle, so a large group sends at most ``k``
    rows per task across the network.
    """
    w = Window.partitionBy(*groups).orderBy(*sort_columns(order))
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k))


def _key_part(name: str, descending: bool, nulls_last: bool) -> list[Column]:
    c = F.col(name)
    # A leading flag puts NULLs where the ordering wants them.
    null_flag = c.isNull() if nulls_last else c.isNotNull()
    value = -c if descending else c
    return [null_flag, value]


def best_per_group(df: DataFrame, groups: Sequence[str], order: Order,
                   columns: Sequence[str]) -> DataFrame:
    """The first row of each group in the ordering, as one aggregation.

    ``min_by`` over a struct key is an ordinary aggregate with map-side
    partial aggregation, so a hot group costs no more than a cold one.
    Descending keys must be numeric.
    """
    key_parts = []
    for name, descending, nulls_last in order:
        key_parts.extend(_key_part(name, descending, nulls_last))
    key = F.struct(*key_parts)
    best = F.min_by(F.struct(*[F.col(c) for c in columns]), key).alias("_best")
    grouped = df.groupBy(*groups) if groups else df.groupBy()
    out = grouped.agg(best).where(F.col("_best").isNotNull())
    return out.select(*[F.col(g) for g in groups], *[F.col(f"_best.{c}").alias(c) for c in columns])
