"""Versioned deliveries: keep the current version of every row.

Raw fact tables arrive as a sequence of deliveries (``file_date``). A row can
be delivered twice (an exact copy) or corrected by a later delivery under the
same id, and whole races can be re-delivered. These operators reduce the
deliveries to the current state; all of them are order-independent, so
applying the deliveries in any order, or one twice, gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, keys: Sequence[str], version: str = "file_date") -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    Rows equal in key and version are copies, so any of them may be kept.
    Runs as one shuffle on the key; the ``row_number() == 1`` filter lets
    Spark drop older versions inside each task before the sort.
    """
    order = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return df.withColumn("_version_rank", F.row_number().over(order)).where("_version_rank = 1").drop(
        "_version_rank"
    )


def first_versions(df: DataFrame, keys: Sequence[str], version: str = "file_date") -> DataFrame:
    """One row per key: the row with the smallest ``version``, as first delivered."""
    order = Window.partitionBy(*keys).orderBy(F.col(version).asc_nulls_last())
    return df.withColumn("_version_rank", F.row_number().over(order)).where("_version_rank = 1").drop("_version_rank")


def latest_delivery_per_group(
    df: DataFrame, group: Sequence[str], row_key: Sequence[str], version: str = "file_date"
) -> DataFrame:
    """Rows of each group's newest delivery only, one per ``row_key``.

    A group (a race) is replaced whole by its newest delivery: rows of older
    deliveries vanish even when the newest one no longer carries them. Rows
    with a NULL group form a group of their own. The rows are shuffled once, by
    group, and sorted once, by group and row key: that order serves the newest
    version of a group as well as the copies of a row. One task takes all
    delivered rows of a group.
    """
    within = [c for c in row_key if c not in group]
    whole = Window.partitionBy(*group).orderBy(*within).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    kept = df.withColumn("_newest", F.max(version).over(whole)).where(F.col(version) == F.col("_newest"))
    return kept.select(*df.columns).dropDuplicates(list(row_key))


def distinct_rows(df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """Exact repeats counted once.

    When the tables promise that rows equal in ``key`` are identical, the
    shuffle runs on that narrower key instead of every column.
    """
    return df.dropDuplicates(list(key)) if key else df.dropDuplicates()
