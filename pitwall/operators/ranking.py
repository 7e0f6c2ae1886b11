"""Competition ranking: ties share a rank and leave a gap (1, 1, 3).

Rankings are computed over aggregated rows (one per entity and period), never over fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _columns(measures: Sequence[str | Column]) -> list[Column]:
    return [F.col(m) if isinstance(m, str) else m for m in measures]


def rank_by(
    df: DataFrame,
    measures: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Add ``name`` = 1 + rows (of the same partition) strictly better on ``measures``.

    Measures are descending: more points, then more wins, rank higher. Rows are counted per distinct
    value first, so only values and their counts are sorted in one place, and the ranks are joined back.
    A measure must come out the same whenever it is computed: round sums of fractions.
    """
    keys = {f"_key{i}": c for i, c in enumerate(_columns([*partition_by, *measures]))}
    within, values = list(keys)[: len(partition_by)], list(keys)[len(partition_by) :]
    better = Window.partitionBy(*within).orderBy(*(F.desc(v) for v in values)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        df.select(*(c.alias(k) for k, c in keys.items()))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(*keys, (F.coalesce(F.sum("_rows").over(better), F.lit(0)) + 1).cast("int").alias(name))
    )
    same = reduce(Column.__and__, (c.eqNullSafe(ranks[k]) for k, c in keys.items()))
    return df.join(ranks, same).drop(*keys)


def top_ranked(df: DataFrame, measures: Sequence[str | Column], k: int, name: str = "rank") -> DataFrame:
    """The rows ranked ``k`` or better, with their rank as ``name``.

    Ties at the edge are all kept, so more than k may return. Every task drops the rows that are not
    among its own best before any are gathered.
    """
    order = Window.orderBy(*(m.desc() for m in _columns(measures)))
    return df.withColumn(name, F.rank().over(order)).where(F.col(name) <= k)
