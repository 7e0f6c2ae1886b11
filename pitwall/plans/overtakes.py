"""Overtakes over the whole field, from the order of the cars at the end of every lap.

Two cars swap when their order differs between two laps, so the swaps of a lap are the inversions between both
orders. They are counted from the sorted orders, without pairing the cars.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from pitwall.plans.common import distinct_pit_stops
from pitwall.plans.laps import laps_by_race
from pitwall.sources import read_raw


def inversions(orders: pa.Array) -> np.ndarray:
    """For each list of whole numbers from 0, how many pairs stand in it the larger one first.

    Two numbers of a pair differ first in some bit. Sorted by the bits above it, the pairs of each bit are the
    ones that stand before a zero: one running count a bit does all lists at once.
    """
    orders = orders.combine_chunks() if isinstance(orders, pa.ChunkedArray) else orders
    sizes = np.diff(orders.offsets.to_numpy())
    values = orders.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    group = np.repeat(np.arange(len(sizes)), sizes)
    total = np.zeros(len(sizes), dtype=np.int64)
    for bit in range(int(values.max(initial=0)).bit_length()):
        above = values >> (bit + 1)
        order = np.lexsort((above, group))  # keeps the given order within equal keys
        one, own = values[order] >> bit & 1, group[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (own[1:] != own[:-1]) | (above[order][1:] != above[order][:-1])
        ones = np.cumsum(one)
        before = ones - (ones - one)[np.flatnonzero(new)][np.cumsum(new) - 1]
        np.add.at(total, own[one == 0], before[one == 0])
    return total


@arrow_udf(LongType())
def _inversions(orders: pa.Array) -> pa.Array:
    return pa.array(inversions(orders), type=pa.int64())


def overtakes_per_race(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Per race: swaps between cars timed on two successive laps, and overtakes: those without a stop on either lap.

    ``overtakes`` is NULL for races without any pit stop on record, as passes and stops can't be told apart there.
    A swap needs both cars to be free of stops, so overtakes are the swaps among the cars that didn't stop.
    """
    stopped = stops.where(F.col("raceId").isNotNull()).select("raceId", "driverId", "lap", F.lit(True).alias("stopped")).distinct()
    car = Window.partitionBy("raceId", "driverId").orderBy("lap")
    follows = F.lag("lap").over(car) == F.col("lap") - 1
    both = (
        laps.select("raceId", "driverId", "lap", "position")
        .join(stopped, ["raceId", "driverId", "lap"], "left")
        .withColumn("stopped", F.coalesce("stopped", F.lit(False)))
        .select(
            "raceId",
            "lap",
            F.when(follows, F.struct(F.lag("position").over(car).alias("previous"), "position")).alias("places"),
            (F.col("stopped") | F.lag("stopped").over(car)).alias("stopped"),
        )
    )
    per_lap = both.groupBy("raceId", "lap").agg(
        F.collect_list("places").alias("all"), F.collect_list(F.when(~F.col("stopped"), F.col("places"))).alias("free")
    )
    order = {name: F.transform(F.sort_array(name), lambda car: car["position"]) for name in ("all", "free")}
    per_race = per_lap.select("raceId", _inversions(order["all"]).alias("swaps"), _inversions(order["free"]).alias("overtakes"))
    per_race = per_race.groupBy("raceId").agg(F.sum("swaps").alias("swaps"), F.sum("overtakes").alias("overtakes"))
    known = stopped.select("raceId").distinct().withColumn("has_stops", F.lit(True))
    return per_race.join(known, "raceId", "left").select(
        F.col("raceId").alias("race_id"), "swaps", F.when(F.col("has_stops"), F.col("overtakes")).alias("overtakes")
    )


def run_overtakes_per_race(spark: SparkSession, raw_root: str) -> DataFrame:
    """Swaps and overtakes of every race with lap times."""
    return overtakes_per_race(laps_by_race(read_raw(spark, raw_root, "lap_times")), distinct_pit_stops(spark, raw_root))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests: all pairs of cars.
OVERTAKES_PER_RACE_SQL = """
WITH l AS (SELECT DISTINCT raceId, driverId, lap, position FROM lap_times WHERE raceId IS NOT NULL),
s AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops),
c AS (
  SELECT b.raceId, b.lap, b.driverId, a.position AS previous, b.position,
         EXISTS (SELECT 1 FROM s WHERE s.raceId = b.raceId AND s.driverId = b.driverId AND s.lap IN (b.lap - 1, b.lap)) AS stopped
  FROM l a JOIN l b ON a.raceId = b.raceId AND a.driverId = b.driverId AND a.lap = b.lap - 1
),
p AS (
  SELECT x.raceId, count(*) AS swaps, count(*) FILTER (WHERE NOT x.stopped AND NOT y.stopped) AS overtakes
  FROM c x JOIN c y ON x.raceId = y.raceId AND x.lap = y.lap AND x.previous > y.previous AND x.position < y.position
  GROUP BY x.raceId
)
SELECT r.raceId AS race_id, coalesce(p.swaps, 0) AS swaps,
       CASE WHEN r.raceId IN (SELECT raceId FROM s WHERE raceId IS NOT NULL) THEN coalesce(p.overtakes, 0) END AS overtakes
FROM (SELECT DISTINCT raceId FROM l) r LEFT JOIN p ON r.raceId = p.raceId
"""
