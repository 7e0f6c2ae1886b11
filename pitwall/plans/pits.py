"""Pit-stop analyses: per-race summaries, team stop times, stints and duration checks.

Pit stops are de-duplicated on their (race, driver, stop) key, which the
deliveries promise identifies copies. Team attribution goes through the
car's current race result, so a stop counts for the team the car raced for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions import duration_ms, lower_median
from pitwall.operators import grouped_lower_medians
from pitwall.plans.common import (
    CURRENT_RESULTS_SQL,
    current_results,
    distinct_lap_times,
    distinct_pit_stops,
    race_calendar,
)
from pitwall.plans.laps import laps_by_race
from pitwall.sources import read_raw


def pit_stop_summary(stops: DataFrame) -> DataFrame:
    """Per race: stops, cars that stopped, and shortest, longest and mean stop time."""
    return stops.where(F.col("raceId").isNotNull()).groupBy(F.col("raceId").alias("race_id")).agg(
        F.count(F.lit(1)).alias("stops"),
        F.countDistinct("driverId").alias("cars"),
        F.min("milliseconds").alias("min_ms"),
        F.max("milliseconds").alias("max_ms"),
        F.avg("milliseconds").alias("mean_ms"),
    )


def car_teams(current: DataFrame) -> DataFrame:
    """The team of each car (race, driver) from its current results; cars with two teams are dropped."""
    return (
        current.groupBy("raceId", "driverId")
        .agg(F.countDistinct("constructorId").alias("_teams"), F.min("constructorId").alias("constructorId"))
        .where(F.col("_teams") == 1)
        .drop("_teams")
    )


def pit_stops_by_team(stops: DataFrame, current: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and team: stops, fastest stop and lower-median stop time."""
    attributed = stops.join(car_teams(current), ["raceId", "driverId"]).join(races.select("raceId", "race_year"), "raceId")
    return attributed.groupBy("race_year", F.col("constructorId").alias("constructor_id")).agg(
        F.count(F.lit(1)).alias("stops"),
        F.min("milliseconds").alias("fastest_ms"),
        lower_median("milliseconds").cast("int").alias("median_ms"),
    )


def stint_lengths(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Split each car's race into stints between its pit-stop laps.

    Stint ends are the car's distinct stop laps below its last lap, plus the
    last lap itself; each stint starts the lap after the previous end.
    """
    last = (
        laps.where(F.col("raceId").isNotNull())
        .groupBy("raceId", "driverId")
        .agg(F.max("lap").alias("last_lap"))
        .where(F.col("last_lap") >= 1)
    )
    stop_ends = (
        stops.select("raceId", "driverId", F.col("lap").alias("end_lap"))
        .join(last, ["raceId", "driverId"])
        .where((F.col("end_lap") >= 1) & (F.col("end_lap") < F.col("last_lap")))
        .select("raceId", "driverId", "end_lap")
    )
    ends = stop_ends.unionByName(last.select("raceId", "driverId", F.col("last_lap").alias("end_lap"))).distinct()
    car = Window.partitionBy("raceId", "driverId").orderBy("end_lap")
    return ends.select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.row_number().over(car).cast("int").alias("stint"),
        (F.coalesce(F.lag("end_lap").over(car), F.lit(0)) + 1).cast("int").alias("start_lap"),
        F.col("end_lap").cast("int"),
    ).withColumn("laps", (F.col("end_lap") - F.col("start_lap") + 1).cast("int"))


def pit_duration_check(stops: DataFrame) -> DataFrame:
    """Stops whose duration text is unreadable or disagrees with their milliseconds."""
    parsed = stops.withColumn("parsed_ms", duration_ms("duration"))
    bad = F.col("parsed_ms").isNull() | ~F.col("parsed_ms").eqNullSafe(F.col("milliseconds"))
    return parsed.where(bad).select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "stop",
        "duration",
        "milliseconds",
        "parsed_ms",
    )


def pit_stop_position_changes(stops: DataFrame, laps: DataFrame) -> DataFrame:
    """Places lost or gained across each pit stop: position on the lap before the stop against the lap after.

    Stops on the first lap, or without both neighbouring laps recorded, do
    not appear. ``change`` is positive when the car lost places. Each stop
    probes its two neighbouring laps in a single equi-join on (race, driver,
    lap), so lap times are shuffled once (by the same key their
    de-duplication already uses) and only the matched rows move again.
    """
    probes = stops.where(F.col("raceId").isNotNull()).select(
        "raceId",
        "driverId",
        "stop",
        F.col("lap").alias("stop_lap"),
        F.explode(
            F.array(
                F.struct((F.col("lap") - 1).alias("lap"), F.lit(True).alias("before")),
                F.struct((F.col("lap") + 1).alias("lap"), F.lit(False).alias("before")),
            )
        ).alias("probe"),
    ).select("raceId", "driverId", "stop", "stop_lap", "probe.lap", "probe.before")
    found = probes.join(laps.select("raceId", "driverId", "lap", "position"), ["raceId", "driverId", "lap"])
    sides = found.groupBy("raceId", "driverId", "stop", "stop_lap").agg(
        F.max(F.when(F.col("before"), F.col("position"))).alias("position_before"),
        F.max(F.when(~F.col("before"), F.col("position"))).alias("position_after"),
    )
    return sides.where(F.col("position_before").isNotNull() & F.col("position_after").isNotNull()).select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "stop",
        F.col("stop_lap").alias("lap"),
        "position_before",
        "position_after",
        (F.col("position_after") - F.col("position_before")).alias("change"),
    )


def pit_time_loss(stops: DataFrame, laps: DataFrame, races: DataFrame) -> DataFrame:
    """Per circuit: stops that can be timed, and the lower median of the race time that they cost.

    A stop costs the car's time on its lap and the next one, less two of the car's median laps. It is left out if
    one of both laps has no time, or if the car has another stop on either or on the lap before.
    """
    car = ["raceId", "driverId"]
    near = Window.partitionBy(*car).orderBy("lap").rangeBetween(-1, 1)
    single = stops.select(*car, "lap").withColumn("near", F.count(F.lit(1)).over(near)).where("near = 1").drop("near")
    after = Window.partitionBy(*car).orderBy("lap")
    timed = laps.select(*car, "lap", F.col("milliseconds").cast("long").alias("ms"))
    both = timed.withColumn("both", F.when(F.lead("lap").over(after) == F.col("lap") + 1, F.col("ms") + F.lead("ms").over(after)))
    usual = timed.groupBy(*car).agg(lower_median("ms").cast("long").alias("usual"))
    losses = (
        both.join(single, [*car, "lap"])
        .join(usual, car)
        .join(races.select("raceId", "circuitId"), "raceId")
        .select(F.col("circuitId").alias("circuit_id"), (F.col("both") - 2 * F.col("usual")).alias("loss"))
    )
    medians = grouped_lower_medians(losses, ["circuit_id"], "loss")
    return medians.select("circuit_id", F.col("n").alias("stops"), F.col("median").alias("median_loss_ms"))


def run_pit_time_loss(spark: SparkSession, raw_root: str) -> DataFrame:
    """Race time that a pit stop costs at each circuit."""
    laps = laps_by_race(read_raw(spark, raw_root, "lap_times"))
    return pit_time_loss(distinct_pit_stops(spark, raw_root), laps, race_calendar(spark, raw_root))


def run_pit_stop_position_changes(spark: SparkSession, raw_root: str) -> DataFrame:
    """Places lost or gained across every pit stop."""
    return pit_stop_position_changes(distinct_pit_stops(spark, raw_root), distinct_lap_times(spark, raw_root))


def run_pit_stop_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per-race pit-stop summary."""
    return pit_stop_summary(distinct_pit_stops(spark, raw_root))


def run_pit_stops_by_team(spark: SparkSession, raw_root: str) -> DataFrame:
    """Pit-stop counts and times per season and team."""
    return pit_stops_by_team(
        distinct_pit_stops(spark, raw_root), current_results(spark, raw_root), race_calendar(spark, raw_root)
    )


def run_stint_lengths(spark: SparkSession, raw_root: str) -> DataFrame:
    """Stints of every car between pit stops.

    Repeated rows cannot change a car's last lap or its set of stop laps, so
    the raw tables are read without a de-duplication shuffle.
    """
    return stint_lengths(read_raw(spark, raw_root, "lap_times"), read_raw(spark, raw_root, "pit_stops"))


def run_pit_duration_check(spark: SparkSession, raw_root: str) -> DataFrame:
    """Pit stops whose duration text contradicts their milliseconds."""
    return pit_duration_check(distinct_pit_stops(spark, raw_root))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
DISTINCT_STOPS_SQL = "SELECT DISTINCT * FROM pit_stops"

PIT_STOP_SUMMARY_SQL = f"""
SELECT raceId AS race_id, count(*) AS stops, count(DISTINCT driverId) AS cars, min(milliseconds) AS min_ms,
       max(milliseconds) AS max_ms, avg(milliseconds) AS mean_ms
FROM ({DISTINCT_STOPS_SQL}) WHERE raceId IS NOT NULL GROUP BY raceId
"""

PIT_STOPS_BY_TEAM_SQL = f"""
WITH cur AS ({CURRENT_RESULTS_SQL}),
t AS (SELECT raceId, driverId, min(constructorId) AS constructorId FROM cur GROUP BY 1, 2
      HAVING count(DISTINCT constructorId) = 1)
SELECT ra.year AS race_year, t.constructorId AS constructor_id, count(*) AS stops,
       min(s.milliseconds) AS fastest_ms, CAST(quantile_disc(s.milliseconds, 0.5) AS INTEGER) AS median_ms
FROM ({DISTINCT_STOPS_SQL}) s JOIN t ON s.raceId = t.raceId AND s.driverId = t.driverId
JOIN races ra ON s.raceId = ra.raceId
GROUP BY 1, 2
"""

STINT_LENGTHS_SQL = f"""
WITH last AS (SELECT raceId, driverId, max(lap) AS last_lap FROM lap_times WHERE raceId IS NOT NULL GROUP BY 1, 2
              HAVING max(lap) >= 1),
ends AS (
  SELECT DISTINCT s.raceId, s.driverId, s.lap AS end_lap FROM pit_stops s
  JOIN last l ON s.raceId = l.raceId AND s.driverId = l.driverId WHERE s.lap >= 1 AND s.lap < l.last_lap
  UNION SELECT raceId, driverId, last_lap FROM last
)
SELECT raceId AS race_id, driverId AS driver_id,
       CAST(row_number() OVER w AS INTEGER) AS stint,
       CAST(coalesce(lag(end_lap) OVER w, 0) + 1 AS INTEGER) AS start_lap,
       CAST(end_lap AS INTEGER) AS end_lap,
       CAST(end_lap - coalesce(lag(end_lap) OVER w, 0) AS INTEGER) AS laps
FROM ends WINDOW w AS (PARTITION BY raceId, driverId ORDER BY end_lap)
"""

PIT_STOP_POSITION_CHANGES_SQL = f"""
WITH l AS (SELECT DISTINCT raceId, driverId, lap, position FROM lap_times)
SELECT s.raceId AS race_id, s.driverId AS driver_id, s.stop, s.lap, b.position AS position_before,
       a.position AS position_after, a.position - b.position AS change
FROM ({DISTINCT_STOPS_SQL}) s
JOIN l b ON b.raceId = s.raceId AND b.driverId = s.driverId AND b.lap = s.lap - 1
JOIN l a ON a.raceId = s.raceId AND a.driverId = s.driverId AND a.lap = s.lap + 1
WHERE s.raceId IS NOT NULL
"""

PIT_DURATION_CHECK_SQL = f"""
WITH p AS (
  SELECT *, CASE
    WHEN regexp_full_match(duration, '[0-9]+\\.[0-9]{{3}}')
      THEN CAST(split_part(duration, '.', 1) AS BIGINT) * 1000 + CAST(split_part(duration, '.', 2) AS BIGINT)
    WHEN regexp_full_match(duration, '[0-9]+:[0-5][0-9]\\.[0-9]{{3}}')
      THEN CAST(split_part(duration, ':', 1) AS BIGINT) * 60000
           + CAST(split_part(split_part(duration, ':', 2), '.', 1) AS BIGINT) * 1000
           + CAST(split_part(duration, '.', 2) AS BIGINT)
  END AS parsed_ms
  FROM ({DISTINCT_STOPS_SQL})
)
SELECT raceId AS race_id, driverId AS driver_id, stop, duration, milliseconds, parsed_ms
FROM p WHERE parsed_ms IS NULL OR parsed_ms IS DISTINCT FROM milliseconds
"""

PIT_TIME_LOSS_SQL = """
WITH l AS (SELECT DISTINCT raceId, driverId, lap, milliseconds AS ms FROM lap_times),
s AS (SELECT DISTINCT raceId, driverId, stop, lap FROM pit_stops),
m AS (SELECT raceId, driverId, quantile_disc(ms, 0.5) AS usual FROM l GROUP BY raceId, driverId),
x AS (
  SELECT ra.circuitId AS circuit_id, CAST(a.ms AS BIGINT) + b.ms - 2 * m.usual AS loss
  FROM s JOIN l a ON a.raceId = s.raceId AND a.driverId = s.driverId AND a.lap = s.lap
  JOIN l b ON b.raceId = s.raceId AND b.driverId = s.driverId AND b.lap = s.lap + 1
  JOIN m ON m.raceId = s.raceId AND m.driverId = s.driverId JOIN races ra ON ra.raceId = s.raceId
  WHERE (SELECT count(*) FROM s o WHERE o.raceId = s.raceId AND o.driverId = s.driverId AND o.lap BETWEEN s.lap - 1 AND s.lap + 1) = 1
)
SELECT circuit_id, count(loss) AS stops, CAST(quantile_disc(loss, 0.5) AS BIGINT) AS median_loss_ms
FROM x WHERE loss IS NOT NULL AND circuit_id IS NOT NULL GROUP BY circuit_id
"""
