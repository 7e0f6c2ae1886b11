"""Qualifying analyses: parsed session times, best times and gaps to pole.

Session times are text (``M:SS.mmm``); anything else - the ``\\N`` marker,
NULL, empty or malformed text - does not count as a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions import lap_time_ms
from pitwall.plans.common import CURRENT_QUALIFYING_SQL, current_qualifying

SESSIONS = ("q1", "q2", "q3")


def qualifying_best_times(qualifying: DataFrame) -> DataFrame:
    """Per qualifying entry: number of readable session times and the best of them (ms)."""
    times = [lap_time_ms(s) for s in SESSIONS]
    sessions = sum((t.isNotNull().cast("int") for t in times), F.lit(0))
    return qualifying.select(
        F.col("qualifyId").alias("qualify_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        sessions.cast("int").alias("sessions"),
        F.least(*times).cast("int").alias("best_ms"),
    )


def qualifying_gap_to_pole(best: DataFrame) -> DataFrame:
    """Each qualifier's gap to the race's fastest qualifying time, in ms and percent."""
    timed = best.where(F.col("best_ms").isNotNull() & F.col("race_id").isNotNull())
    pole = F.min("best_ms").over(Window.partitionBy("race_id"))
    return (
        timed.withColumn("pole_ms", pole)
        .withColumn("gap_ms", F.col("best_ms") - F.col("pole_ms"))
        .withColumn("gap_pct", F.try_divide(F.col("gap_ms") * 100.0, F.col("pole_ms")))
        .select("qualify_id", "race_id", "driver_id", "best_ms", "pole_ms", "gap_ms", "gap_pct")
    )


def run_qualifying_best_times(spark: SparkSession, raw_root: str) -> DataFrame:
    """Best parsed qualifying time of every current qualifying entry."""
    return qualifying_best_times(current_qualifying(spark, raw_root))


def run_qualifying_gap_to_pole(spark: SparkSession, raw_root: str) -> DataFrame:
    """Gap of every qualifier to pole."""
    return qualifying_gap_to_pole(qualifying_best_times(current_qualifying(spark, raw_root)))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
def _session_ms_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]+:[0-5][0-9]\\.[0-9]{{3}}') THEN "
        f"CAST(split_part({col}, ':', 1) AS BIGINT) * 60000 "
        f"+ CAST(split_part(split_part({col}, ':', 2), '.', 1) AS BIGINT) * 1000 "
        f"+ CAST(split_part({col}, '.', 2) AS BIGINT) END"
    )


QUALIFYING_BEST_TIMES_SQL = f"""
WITH p AS (
  SELECT qualifyId, raceId, driverId, {_session_ms_sql("q1")} AS a, {_session_ms_sql("q2")} AS b,
         {_session_ms_sql("q3")} AS c
  FROM ({CURRENT_QUALIFYING_SQL})
)
SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id,
       CAST((a IS NOT NULL)::INT + (b IS NOT NULL)::INT + (c IS NOT NULL)::INT AS INTEGER) AS sessions,
       CAST(least(a, b, c) AS INTEGER) AS best_ms
FROM p
"""

QUALIFYING_GAP_TO_POLE_SQL = f"""
WITH b AS ({QUALIFYING_BEST_TIMES_SQL}),
t AS (SELECT *, min(best_ms) OVER (PARTITION BY race_id) AS pole_ms FROM b
      WHERE best_ms IS NOT NULL AND race_id IS NOT NULL)
SELECT qualify_id, race_id, driver_id, best_ms, pole_ms, best_ms - pole_ms AS gap_ms,
       100.0 * (best_ms - pole_ms) / pole_ms AS gap_pct
FROM t
"""
