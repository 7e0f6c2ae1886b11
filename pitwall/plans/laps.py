"""Lap-by-lap analyses over lap times, the largest table.

Exact repeats are first removed on the (race, driver, lap) key with a
partial-then-final de-duplication, so a row delivered any number of times
is collapsed inside each task before it moves; the distinct laps are then
shuffled once by race and every per-race or per-car window afterwards
reuses that partitioning.
Races are small and evenly sized groups (a few hundred laps), unlike drivers
or circuits, which are skewed; per-circuit questions are answered from
per-race summaries instead of raw laps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions import count_where
from pitwall.plans.common import CURRENT_RESULTS_SQL, current_qualifying, current_results, race_calendar
from pitwall.plans.qualifying import QUALIFYING_GAP_TO_POLE_SQL, qualifying_best_times, qualifying_gap_to_pole
from pitwall.sources import read_raw

LAP_KEY = ["raceId", "driverId", "lap"]


def laps_by_race(lap_times: DataFrame) -> DataFrame:
    """Lap times with exact repeats once, hash-partitioned by race (NULL races dropped)."""
    return lap_times.where(F.col("raceId").isNotNull()).dropDuplicates(LAP_KEY).repartition("raceId")


def _disc_median(column: str, *partition: str) -> Column:
    keys = ", ".join(f"`{p}`" for p in partition)
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{column}`) OVER (PARTITION BY {keys})")


def fastest_lap_per_race(laps: DataFrame) -> DataFrame:
    """The fastest timed lap of every race; every driver and lap holding it when several tie."""
    timed = laps.where(F.col("milliseconds").isNotNull())
    best = F.min("milliseconds").over(Window.partitionBy("raceId"))
    return (
        timed.withColumn("_best", best)
        .where(F.col("milliseconds") == F.col("_best"))
        .select(
            F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap", "milliseconds"
        )
    )


def laps_led(lap_times: DataFrame) -> DataFrame:
    """Career laps led (distinct race laps in first place) and races led, per driver.

    Only position-1 rows are read (the filter reaches the Parquet scan) and
    de-duplicated; the per-driver count is partial-then-final, so the driver
    who leads most laps is reduced inside each task.
    """
    led = (
        lap_times.where((F.col("position") == 1) & F.col("raceId").isNotNull())
        .select(*LAP_KEY)
        .dropDuplicates(LAP_KEY)
    )
    return led.groupBy(F.col("driverId").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("laps_led"), F.countDistinct("raceId").alias("races_led")
    )


def lead_changes(laps: DataFrame) -> DataFrame:
    """Per race: laps with a single leader, distinct leaders and the number of lead changes."""
    leaders = (
        laps.where(F.col("position") == 1)
        .groupBy("raceId", "lap")
        .agg(F.count(F.lit(1)).alias("n"), F.min("driverId").alias("leader"))
        .where(F.col("n") == 1)
    )
    previous = F.lag("leader").over(Window.partitionBy("raceId").orderBy("lap"))
    return (
        leaders.withColumn("_prev", previous)
        .groupBy(F.col("raceId").alias("race_id"))
        .agg(
            F.count(F.lit(1)).alias("laps_with_leader"),
            F.countDistinct("leader").alias("distinct_leaders"),
            count_where(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("leader"))).alias("lead_changes"),
        )
    )


def gap_to_leader(laps: DataFrame) -> DataFrame:
    """Cumulative race time of every car at every lap and its gap to the fastest car at that lap.

    The cumulative time at lap L is NULL unless laps 1..L are all present
    with a time; laps numbered below 1 have no cumulative time.
    """
    car = Window.partitionBy("raceId", "driverId").orderBy("lap").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counted = (F.col("lap") >= 1) & F.col("milliseconds").isNotNull()
    running = (
        laps.withColumn("_sum", F.sum(F.when(counted, F.col("milliseconds").cast("long"))).over(car))
        .withColumn("_timed", F.sum(counted.cast("int")).over(car))
        .withColumn(
            "cumulative_ms",
            F.when((F.col("lap") >= 1) & (F.col("_timed") == F.col("lap")), F.col("_sum")).cast("long"),
        )
    )
    leader = F.min("cumulative_ms").over(Window.partitionBy("raceId", "lap"))
    return running.select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "lap",
        "cumulative_ms",
        (F.col("cumulative_ms") - leader).alias("gap_ms"),
    )


def first_lap_gains(current: DataFrame, laps: DataFrame) -> DataFrame:
    """Places gained on the opening lap: grid slot against position after lap 1 (pit-lane starts excluded)."""
    lap1 = laps.where(F.col("lap") == 1).select("raceId", "driverId", F.col("position").alias("lap1_position"))
    starters = current.where(F.col("grid") > 0).select("resultId", "raceId", "driverId", "grid")
    return starters.join(lap1, ["raceId", "driverId"]).select(
        F.col("resultId").alias("result_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "grid",
        "lap1_position",
        (F.col("grid") - F.col("lap1_position")).alias("gain"),
    )


def slow_lap_flags(laps: DataFrame, factor: float = 1.5) -> DataFrame:
    """Laps slower than ``factor`` times the car's lower-median lap in that race."""
    timed = laps.where(F.col("milliseconds").isNotNull())
    with_median = timed.withColumn("median_ms", _disc_median("milliseconds", "raceId", "driverId").cast("int"))
    return with_median.where(F.col("milliseconds") > F.col("median_ms") * factor).select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "lap",
        "milliseconds",
        "median_ms",
        F.try_divide(F.col("milliseconds"), F.col("median_ms")).alias("ratio"),
    )


def neutralised_laps(laps: DataFrame, factor: float = 1.2, min_cars: int = 3) -> DataFrame:
    """Laps (other than lap 1) on which the whole field ran slowly, as behind a safety car."""
    timed = laps.where(F.col("milliseconds").isNotNull() & (F.col("lap") != 1))
    race_median = (
        timed.groupBy("raceId")
        .agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY milliseconds)").cast("int").alias("race_median_ms"))
    )
    per_lap = timed.groupBy("raceId", "lap").agg(
        F.count(F.lit(1)).alias("cars"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY milliseconds)").cast("int").alias("lap_median_ms"),
    )
    return (
        per_lap.join(race_median, "raceId")
        .where((F.col("cars") >= min_cars) & (F.col("lap_median_ms") > F.col("race_median_ms") * factor))
        .select(F.col("raceId").alias("race_id"), "lap", "cars", "lap_median_ms", "race_median_ms")
    )


def lap_time_consistency(laps: DataFrame, min_laps: int = 5) -> DataFrame:
    """Per race and car: mean, sample standard deviation and coefficient of variation of racing laps."""
    racing = laps.where(F.col("milliseconds").isNotNull() & (F.col("lap") != 1))
    return (
        racing.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"))
        .agg(
            F.count(F.lit(1)).alias("laps"),
            F.avg("milliseconds").alias("mean_ms"),
            F.stddev_samp("milliseconds").alias("stddev_ms"),
        )
        .where(F.col("laps") >= min_laps)
        .withColumn("cv", F.try_divide(F.col("stddev_ms"), F.col("mean_ms")))
    )


def circuit_lap_records(laps: DataFrame, races: DataFrame) -> DataFrame:
    """The fastest lap ever at each circuit, with race, season, driver and lap (ties kept).

    Circuits are heavily skewed, so the record is taken over each race's
    fastest laps (a handful of rows per race), never over a circuit's laps.
    """
    per_race = fastest_lap_per_race(laps).join(
        races.select(F.col("raceId").alias("race_id"), F.col("circuitId").alias("circuit_id"), "race_year"),
        "race_id",
    )
    record = F.min("milliseconds").over(Window.partitionBy("circuit_id"))
    return (
        per_race.withColumn("_record", record)
        .where(F.col("milliseconds") == F.col("_record"))
        .select("circuit_id", "race_id", "race_year", "driver_id", "lap", "milliseconds")
    )


def _sole_driver(cond: Column) -> Column:
    """Aggregate: the driver of the only row meeting ``cond``; NULL when none or several do."""
    return F.when(count_where(cond) == 1, F.max(F.when(cond, F.col("driverId"))))


def race_summary(races: DataFrame, current: DataFrame, lap_times: DataFrame) -> DataFrame:
    """One row per race: entries, finishers, sole winner, sole pole sitter and fastest lap."""
    per_race = current.groupBy("raceId").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count("position").alias("finishers"),
        _sole_driver(F.col("position") == 1).alias("winner_driver_id"),
        _sole_driver(F.col("grid") == 1).alias("pole_driver_id"),
    )
    fastest = lap_times.groupBy("raceId").agg(F.min("milliseconds").alias("fastest_lap_ms"))
    zero = F.lit(0).cast("long")
    return (
        races.join(per_race, "raceId", "left")
        .join(fastest, "raceId", "left")
        .select(
            F.col("raceId").alias("race_id"),
            "race_year",
            "round",
            F.col("circuitId").alias("circuit_id"),
            F.coalesce("entries", zero).alias("entries"),
            F.coalesce("finishers", zero).alias("finishers"),
            "winner_driver_id",
            "pole_driver_id",
            "fastest_lap_ms",
        )
    )


def qualifying_vs_race_pace(gaps_to_pole: DataFrame, laps: DataFrame) -> DataFrame:
    """Per race and driver: qualifying gap to pole against race-pace gap, both in percent.

    Race pace is the lower median of the car's racing laps (lap 1 excluded);
    its gap is measured to the best such median of the race. Drivers need a
    qualifying time and racing laps in the same race.
    """
    racing = laps.where(F.col("milliseconds").isNotNull() & (F.col("lap") != 1))
    medians = racing.groupBy("raceId", "driverId").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY milliseconds)").alias("pace_ms")
    )
    best = F.min("pace_ms").over(Window.partitionBy("raceId"))
    pace = medians.withColumn("race_pace_gap_pct", F.try_divide((F.col("pace_ms") - best) * 100.0, best))
    quali = gaps_to_pole.groupBy(F.col("race_id").alias("raceId"), F.col("driver_id").alias("driverId")).agg(
        F.min("gap_pct").alias("quali_gap_pct")
    )
    return quali.join(pace, ["raceId", "driverId"]).select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "quali_gap_pct", "race_pace_gap_pct"
    )


def _laps(spark: SparkSession, raw_root: str) -> DataFrame:
    return laps_by_race(read_raw(spark, raw_root, "lap_times"))


def run_fastest_lap_per_race(spark: SparkSession, raw_root: str) -> DataFrame:
    """Fastest lap of every race."""
    return fastest_lap_per_race(_laps(spark, raw_root))


def run_laps_led(spark: SparkSession, raw_root: str) -> DataFrame:
    """Career laps led per driver."""
    return laps_led(read_raw(spark, raw_root, "lap_times"))


def run_lead_changes(spark: SparkSession, raw_root: str) -> DataFrame:
    """Lead changes per race."""
    leading = read_raw(spark, raw_root, "lap_times").where("position = 1")
    return lead_changes(laps_by_race(leading))


def run_gap_to_leader(spark: SparkSession, raw_root: str) -> DataFrame:
    """Lap-by-lap gap of every car to the fastest cumulative time."""
    return gap_to_leader(_laps(spark, raw_root))


def run_first_lap_gains(spark: SparkSession, raw_root: str) -> DataFrame:
    """Places gained or lost on the opening lap."""
    return first_lap_gains(current_results(spark, raw_root), _laps(spark, raw_root))


def run_slow_lap_flags(spark: SparkSession, raw_root: str) -> DataFrame:
    """Laps far slower than the car's typical lap in that race."""
    return slow_lap_flags(_laps(spark, raw_root))


def run_neutralised_laps(spark: SparkSession, raw_root: str) -> DataFrame:
    """Laps when the whole field ran slowly."""
    return neutralised_laps(_laps(spark, raw_root))


def run_lap_time_consistency(spark: SparkSession, raw_root: str) -> DataFrame:
    """Consistency of every car's racing laps."""
    return lap_time_consistency(_laps(spark, raw_root))


def run_circuit_lap_records(spark: SparkSession, raw_root: str) -> DataFrame:
    """All-time lap record of every circuit."""
    return circuit_lap_records(_laps(spark, raw_root), race_calendar(spark, raw_root))


def run_qualifying_vs_race_pace(spark: SparkSession, raw_root: str) -> DataFrame:
    """Qualifying gap to pole against race-pace gap per race and driver."""
    gaps = qualifying_gap_to_pole(qualifying_best_times(current_qualifying(spark, raw_root)))
    return qualifying_vs_race_pace(gaps, _laps(spark, raw_root))


def run_race_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """One summary row per race."""
    return race_summary(
        race_calendar(spark, raw_root), current_results(spark, raw_root), read_raw(spark, raw_root, "lap_times")
    )


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
DISTINCT_LAPS_SQL = "SELECT DISTINCT * FROM lap_times WHERE raceId IS NOT NULL"

FASTEST_LAP_PER_RACE_SQL = f"""
WITH l AS ({DISTINCT_LAPS_SQL}), t AS (SELECT * FROM l WHERE milliseconds IS NOT NULL)
SELECT raceId AS race_id, driverId AS driver_id, lap, milliseconds FROM t
WHERE milliseconds = (SELECT min(milliseconds) FROM t t2 WHERE t2.raceId = t.raceId)
"""

LAPS_LED_SQL = f"""
SELECT driverId AS driver_id, count(DISTINCT (raceId, lap)) AS laps_led, count(DISTINCT raceId) AS races_led
FROM ({DISTINCT_LAPS_SQL}) WHERE position = 1 GROUP BY driverId
"""

LEAD_CHANGES_SQL = f"""
WITH l AS (
  SELECT raceId, lap, min(driverId) AS leader FROM ({DISTINCT_LAPS_SQL}) WHERE position = 1
  GROUP BY raceId, lap HAVING count(DISTINCT driverId) = 1
), p AS (SELECT *, lag(leader) OVER (PARTITION BY raceId ORDER BY lap) AS prev FROM l)
SELECT raceId AS race_id, count(*) AS laps_with_leader, count(DISTINCT leader) AS distinct_leaders,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> leader) AS lead_changes
FROM p GROUP BY raceId
"""

GAP_TO_LEADER_SQL = f"""
WITH l AS ({DISTINCT_LAPS_SQL}),
c AS (
  SELECT a.raceId, a.driverId, a.lap,
         CASE WHEN count(b.milliseconds) = a.lap THEN CAST(sum(b.milliseconds) AS BIGINT) END AS cumulative_ms
  FROM l a LEFT JOIN l b ON a.raceId = b.raceId AND a.driverId = b.driverId AND b.lap BETWEEN 1 AND a.lap
  GROUP BY a.raceId, a.driverId, a.lap
)
SELECT raceId AS race_id, driverId AS driver_id, lap, cumulative_ms,
       cumulative_ms - min(cumulative_ms) OVER (PARTITION BY raceId, lap) AS gap_ms
FROM c
"""

FIRST_LAP_GAINS_SQL = f"""
WITH cur AS ({CURRENT_RESULTS_SQL}), l1 AS (SELECT DISTINCT raceId, driverId, position FROM lap_times WHERE lap = 1)
SELECT cur.resultId AS result_id, cur.raceId AS race_id, cur.driverId AS driver_id, cur.grid,
       l1.position AS lap1_position, cur.grid - l1.position AS gain
FROM cur JOIN l1 ON cur.raceId = l1.raceId AND cur.driverId = l1.driverId
WHERE cur.grid > 0
"""

SLOW_LAP_FLAGS_SQL = f"""
WITH t AS (SELECT * FROM ({DISTINCT_LAPS_SQL}) WHERE milliseconds IS NOT NULL),
m AS (SELECT raceId, driverId, CAST(quantile_disc(milliseconds, 0.5) AS INTEGER) AS median_ms FROM t GROUP BY 1, 2)
SELECT t.raceId AS race_id, t.driverId AS driver_id, t.lap, t.milliseconds, m.median_ms,
       t.milliseconds / m.median_ms AS ratio
FROM t JOIN m ON t.raceId = m.raceId AND t.driverId = m.driverId
WHERE t.milliseconds > 1.5 * m.median_ms
"""

NEUTRALISED_LAPS_SQL = f"""
WITH t AS (SELECT * FROM ({DISTINCT_LAPS_SQL}) WHERE milliseconds IS NOT NULL AND lap <> 1),
r AS (SELECT raceId, CAST(quantile_disc(milliseconds, 0.5) AS INTEGER) AS race_median_ms FROM t GROUP BY 1),
p AS (SELECT raceId, lap, count(*) AS cars, CAST(quantile_disc(milliseconds, 0.5) AS INTEGER) AS lap_median_ms
      FROM t GROUP BY 1, 2)
SELECT p.raceId AS race_id, p.lap, p.cars, p.lap_median_ms, r.race_median_ms
FROM p JOIN r ON p.raceId = r.raceId
WHERE p.cars >= 3 AND p.lap_median_ms > 1.2 * r.race_median_ms
"""

LAP_TIME_CONSISTENCY_SQL = f"""
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS laps, avg(milliseconds) AS mean_ms,
       stddev_samp(milliseconds) AS stddev_ms, stddev_samp(milliseconds) / avg(milliseconds) AS cv
FROM ({DISTINCT_LAPS_SQL}) WHERE milliseconds IS NOT NULL AND lap <> 1
GROUP BY 1, 2 HAVING count(*) >= 5
"""

CIRCUIT_LAP_RECORDS_SQL = f"""
WITH t AS (
  SELECT ra.circuitId AS circuit_id, l.raceId AS race_id, ra.year AS race_year, l.driverId AS driver_id,
         l.lap, l.milliseconds
  FROM ({DISTINCT_LAPS_SQL}) l JOIN races ra ON l.raceId = ra.raceId WHERE l.milliseconds IS NOT NULL
)
SELECT * FROM t WHERE milliseconds = (SELECT min(milliseconds) FROM t t2 WHERE t2.circuit_id = t.circuit_id)
"""

RACE_SUMMARY_SQL = f"""
WITH cur AS ({CURRENT_RESULTS_SQL}),
a AS (
  SELECT raceId, count(*) AS entries, count(position) AS finishers,
         CASE WHEN count(*) FILTER (WHERE position = 1) = 1 THEN max(driverId) FILTER (WHERE position = 1) END AS w,
         CASE WHEN count(*) FILTER (WHERE grid = 1) = 1 THEN max(driverId) FILTER (WHERE grid = 1) END AS p
  FROM cur GROUP BY raceId
),
f AS (SELECT raceId, min(milliseconds) AS fastest_lap_ms FROM lap_times GROUP BY raceId)
SELECT ra.raceId AS race_id, ra.year AS race_year, ra.round, ra.circuitId AS circuit_id,
       coalesce(a.entries, 0) AS entries, coalesce(a.finishers, 0) AS finishers,
       a.w AS winner_driver_id, a.p AS pole_driver_id, f.fastest_lap_ms
FROM races ra LEFT JOIN a ON ra.raceId = a.raceId LEFT JOIN f ON ra.raceId = f.raceId
"""

QUALIFYING_VS_RACE_PACE_SQL = f"""
WITH q AS (SELECT race_id, driver_id, min(gap_pct) AS quali_gap_pct FROM ({QUALIFYING_GAP_TO_POLE_SQL}) GROUP BY 1, 2),
m AS (
  SELECT raceId, driverId, quantile_disc(milliseconds, 0.5) AS pace_ms
  FROM ({DISTINCT_LAPS_SQL}) WHERE milliseconds IS NOT NULL AND lap <> 1 GROUP BY 1, 2
),
p AS (SELECT *, 100.0 * (pace_ms - min(pace_ms) OVER (PARTITION BY raceId)) / min(pace_ms) OVER (PARTITION BY raceId)
          AS race_pace_gap_pct FROM m)
SELECT q.race_id, q.driver_id, q.quali_gap_pct, p.race_pace_gap_pct
FROM q JOIN p ON q.race_id = p.raceId AND q.driver_id = p.driverId
"""
