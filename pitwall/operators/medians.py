"""Exact medians of groups that grow with the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def grouped_lower_medians(df: DataFrame, keys: Sequence[str], value: str, width: int = 1000) -> DataFrame:
    """``keys``, ``n`` and ``median``: rows per group, and the whole number at position ceil(n/2) in ascending order.

    Equal values are counted before they move. The counts are then added up over ranges of ``width`` values, so a
    group's rows are never sorted in one task: only its ranges are, and the values of the range that the median is
    in. NULL values don't count; neither do groups without any value, or rows with a NULL key.
    """
    keys = list(keys)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("long").alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    counts = counts.withColumn("_range", F.floor(F.col("_value") / width))
    up_to = Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    ranges = (
        counts.groupBy(*keys, "_range")
        .agg(F.sum("_rows").alias("_in_range"))
        .withColumn("_so_far", F.sum("_in_range").over(up_to.orderBy("_range")))
        .withColumn("n", F.sum("_in_range").over(whole))
        # The middle row is the first one up to which there are half of all.
        .where("2 * _so_far >= n AND 2 * (_so_far - _in_range) < n")
        .select(*keys, "_range", "n", (F.col("_so_far") - F.col("_in_range")).alias("_before"))
    )
    inside = counts.join(ranges, [*keys, "_range"]).withColumn("_so_far", F.col("_before") + F.sum("_rows").over(up_to.orderBy("_value")))
    return inside.where("2 * _so_far >= n").groupBy(*keys).agg(F.first("n").alias("n"), F.min("_value").alias("median"))
