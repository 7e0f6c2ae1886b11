"""Driver and team histories over current results.

All of these read current results (latest version per ``resultId``) joined
to the race calendar. Aggregations group by ids, never names. Every
aggregation is partial-then-final, so the driver and the two teams that hold
a large share of all rows are reduced inside each task before the shuffle.
Per-driver sequences (win streaks) are computed as prefix sums split by
season, so no task ever holds one driver's whole career.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions import count_where
from pitwall.plans.common import KNOWN_RESULTS_SQL, results_in_known_races
from pitwall.sources import read_raw


def _win() -> Column:
    return F.col("position") == 1


def _podium() -> Column:
    return F.col("position").between(1, 3)


def driver_career_summary(known: DataFrame) -> DataFrame:
    """One line per driver: first/last season, starts, wins, podiums, poles, classified, points."""
    return known.groupBy(F.col("driverId").alias("driver_id")).agg(
        F.min("race_year").alias("first_season"),
        F.max("race_year").alias("last_season"),
        F.count(F.lit(1)).alias("starts"),
        count_where(_win()).alias("wins"),
        count_where(_podium()).alias("podiums"),
        count_where(F.col("grid") == 1).alias("poles"),
        F.count("position").alias("classified"),
        F.sum("points").cast("double").alias("points"),
    )


def constructor_career_summary(known: DataFrame) -> DataFrame:
    """One line per constructor: seasons, entries, wins, podiums, points and distinct drivers."""
    return known.groupBy(F.col("constructorId").alias("constructor_id")).agg(
        F.min("race_year").alias("first_season"),
        F.max("race_year").alias("last_season"),
        F.count(F.lit(1)).alias("entries"),
        count_where(_win()).alias("wins"),
        count_where(_podium()).alias("podiums"),
        F.sum("points").cast("double").alias("points"),
        F.countDistinct("driverId").alias("drivers"),
    )


def nationality_by_decade(known: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per decade and driver nationality: drivers who started, starts and wins."""
    rows = known.join(drivers.select("driverId", "nationality"), "driverId")
    return rows.groupBy(
        (F.floor(F.col("race_year") / 10) * 10).cast("int").alias("decade"), "nationality"
    ).agg(
        F.countDistinct("driverId").alias("drivers"),
        F.count(F.lit(1)).alias("starts"),
        count_where(_win()).alias("wins"),
    )


def starter_age_by_season(known: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per season: youngest, oldest and mean age (days) of starters at their first start that season."""
    first_start = (
        known.join(drivers.where(F.col("dob").isNotNull()).select("driverId", "dob"), "driverId")
        .groupBy("race_year", "driverId")
        .agg(F.min("date").alias("first_date"), F.first("dob").alias("dob"))
        .withColumn("age_days", F.datediff("first_date", "dob"))
    )
    return first_start.groupBy("race_year").agg(
        F.count(F.lit(1)).alias("starters"),
        F.min("age_days").alias("min_age_days"),
        F.max("age_days").alias("max_age_days"),
        F.avg("age_days").alias("mean_age_days"),
    )


def youngest_winners(known: DataFrame, drivers: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` youngest winners by age in days at their first win (ties at the edge kept)."""
    first_win = (
        known.where(_win())
        .groupBy("driverId")
        .agg(F.min(F.struct("date", "raceId")).alias("first"))
        .join(drivers.where(F.col("dob").isNotNull()).select("driverId", "dob"), "driverId")
        .select(
            F.col("driverId").alias("driver_id"),
            F.col("first.raceId").alias("race_id"),
            F.datediff("first.date", "dob").alias("age_days"),
        )
    )
    ranked = first_win.withColumn("rank", F.rank().over(Window.orderBy("age_days")))
    return ranked.where(F.col("rank") <= top)


def win_streaks(known: DataFrame) -> DataFrame:
    """Each winner's longest run of consecutive wins over the races they entered.

    A streak is identified by the number of non-wins the driver had before it.
    That running count is a prefix sum, computed in two levels: within each
    (driver, season) in calendar order, plus the driver's non-wins of earlier
    seasons. No window ever spans a whole career.
    """
    entered = known.groupBy("driverId", "race_year", "raceId", "date").agg(
        F.max(F.coalesce(_win(), F.lit(False)).cast("int")).alias("win")
    )
    in_season = Window.partitionBy("driverId", "race_year").orderBy("date", "raceId").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    entered = entered.withColumn("losses_in_season", F.sum(1 - F.col("win")).over(in_season))
    earlier = Window.partitionBy("driverId").orderBy("race_year").rowsBetween(Window.unboundedPreceding, -1)
    season_offsets = (
        entered.groupBy("driverId", "race_year")
        .agg(F.sum(1 - F.col("win")).alias("season_losses"))
        .withColumn("losses_before_season", F.coalesce(F.sum("season_losses").over(earlier), F.lit(0)))
        .drop("season_losses")
    )
    streaks = (
        entered.where(F.col("win") == 1)
        .join(season_offsets, ["driverId", "race_year"])
        .withColumn("streak", F.col("losses_before_season") + F.col("losses_in_season"))
        .groupBy("driverId", "streak")
        .agg(F.count(F.lit(1)).alias("length"), F.min(F.struct("date", "raceId")).alias("start"))
    )
    best = streaks.groupBy("driverId").agg(
        F.min(F.struct((-F.col("length")).alias("neg_length"), F.col("start"))).alias("best"),
        F.sum("length").alias("wins"),
    )
    return best.select(
        F.col("driverId").alias("driver_id"),
        (-F.col("best.neg_length")).alias("longest_streak"),
        F.col("best.start.raceId").alias("first_race_id"),
        "wins",
    )


def circuit_winners(known: DataFrame) -> DataFrame:
    """Per circuit, the driver(s) with the most wins there (ties give several rows)."""
    per_driver = known.where(_win()).groupBy(F.col("circuitId").alias("circuit_id"), F.col("driverId").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("wins")
    )
    at_circuit = Window.partitionBy("circuit_id")
    return (
        per_driver.withColumn("_most", F.max("wins").over(at_circuit))
        .withColumn("circuit_wins", F.sum("wins").over(at_circuit))
        .where(F.col("wins") == F.col("_most"))
        .drop("_most")
    )


def positions_gained(known: DataFrame) -> DataFrame:
    """Per season and driver: places gained from grid to classified finish, total and per race."""
    counted = known.where((F.col("grid") > 0) & F.col("position").isNotNull())
    return (
        counted.groupBy("race_year", F.col("driverId").alias("driver_id"))
        .agg(F.count(F.lit(1)).alias("races"), F.sum(F.col("grid") - F.col("position")).cast("long").alias("total_gain"))
        .withColumn("avg_gain", F.col("total_gain") / F.col("races"))
    )


def _classified(known: DataFrame, prefix: str) -> DataFrame:
    return known.where(F.col("position").isNotNull()).select(
        "raceId",
        "race_year",
        "constructorId",
        F.col("driverId").alias(f"{prefix}_driver"),
        F.col("position").alias(f"{prefix}_position"),
    )


def driver_head_to_head(known: DataFrame, driver_a: int, driver_b: int) -> DataFrame:
    """Season-by-season record of two drivers over races where both were classified."""
    if driver_a == driver_b:
        raise ValueError("driver_a and driver_b must differ")
    a = _classified(known, "a").where(F.col("a_driver") == driver_a).drop("constructorId")
    b = _classified(known, "b").where(F.col("b_driver") == driver_b).select("raceId", "b_position")
    return (
        a.join(b, "raceId")
        .groupBy("race_year")
        .agg(
            F.count(F.lit(1)).alias("meetings"),
            count_where(F.col("a_position") < F.col("b_position")).alias("a_ahead"),
            count_where(F.col("b_position") < F.col("a_position")).alias("b_ahead"),
        )
    )


def teammate_head_to_head(known: DataFrame) -> DataFrame:
    """Per season, team and pair of team-mates: meetings and who finished ahead.

    Team-mates are the cars of one team in one race - a handful per key - so
    the self-join on (race, team) stays proportional to the input.
    """
    a = _classified(known, "a")
    b = _classified(known, "b").drop("race_year")
    pairs = a.join(b, ["raceId", "constructorId"]).where(F.col("a_driver") < F.col("b_driver"))
    return pairs.groupBy(
        "race_year",
        F.col("constructorId").alias("constructor_id"),
        F.col("a_driver").alias("driver_a"),
        F.col("b_driver").alias("driver_b"),
    ).agg(
        F.count(F.lit(1)).alias("meetings"),
        count_where(F.col("a_position") < F.col("b_position")).alias("a_ahead"),
        count_where(F.col("b_position") < F.col("a_position")).alias("b_ahead"),
    )


def constructor_head_to_head(known: DataFrame, team_a: int, team_b: int) -> DataFrame:
    """Season-by-season record of two teams over races where both classified a car.

    Each team's result in a race is its best classified position; a race is a
    meeting when both teams have one.
    """
    if team_a == team_b:
        raise ValueError("team_a and team_b must differ")
    best = (
        known.where(F.col("position").isNotNull() & F.col("constructorId").isin(team_a, team_b))
        .groupBy("race_year", "raceId", "constructorId")
        .agg(F.min("position").alias("best"))
    )
    a = best.where(F.col("constructorId") == team_a).select("race_year", "raceId", F.col("best").alias("a_best"))
    b = best.where(F.col("constructorId") == team_b).select("raceId", F.col("best").alias("b_best"))
    return (
        a.join(b, "raceId")
        .groupBy("race_year")
        .agg(
            F.count(F.lit(1)).alias("meetings"),
            count_where(F.col("a_best") < F.col("b_best")).alias("a_ahead"),
            count_where(F.col("b_best") < F.col("a_best")).alias("b_ahead"),
        )
    )


def run_constructor_head_to_head(spark: SparkSession, raw_root: str, team_a: int = 1, team_b: int = 2) -> DataFrame:
    """Head-to-head record of two chosen teams, season by season (default: constructors 1 and 2)."""
    return constructor_head_to_head(results_in_known_races(spark, raw_root), team_a, team_b)


def _drivers(spark: SparkSession, raw_root: str) -> DataFrame:
    return read_raw(spark, raw_root, "drivers")


def run_driver_career_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """Career line per driver over current results."""
    return driver_career_summary(results_in_known_races(spark, raw_root))


def run_constructor_career_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """History line per constructor over current results."""
    return constructor_career_summary(results_in_known_races(spark, raw_root))


def run_nationality_by_decade(spark: SparkSession, raw_root: str) -> DataFrame:
    """Starters, starts and wins per decade and driver nationality."""
    return nationality_by_decade(results_in_known_races(spark, raw_root), _drivers(spark, raw_root))


def run_starter_age_by_season(spark: SparkSession, raw_root: str) -> DataFrame:
    """Age of the season's starters at their first start that season."""
    return starter_age_by_season(results_in_known_races(spark, raw_root), _drivers(spark, raw_root))


def run_youngest_winners(spark: SparkSession, raw_root: str, top: int = 20) -> DataFrame:
    """The twenty youngest race winners by age at their first win."""
    return youngest_winners(results_in_known_races(spark, raw_root), _drivers(spark, raw_root), top)


def run_win_streaks(spark: SparkSession, raw_root: str) -> DataFrame:
    """Longest run of consecutive wins of every winner."""
    return win_streaks(results_in_known_races(spark, raw_root))


def run_circuit_winners(spark: SparkSession, raw_root: str) -> DataFrame:
    """Most successful driver(s) at each circuit."""
    return circuit_winners(results_in_known_races(spark, raw_root))


def run_positions_gained(spark: SparkSession, raw_root: str) -> DataFrame:
    """Places gained from grid to finish per season and driver."""
    return positions_gained(results_in_known_races(spark, raw_root))


def run_driver_head_to_head(spark: SparkSession, raw_root: str, driver_a: int = 1, driver_b: int = 10) -> DataFrame:
    """Head-to-head record of two chosen drivers, season by season."""
    return driver_head_to_head(results_in_known_races(spark, raw_root), driver_a, driver_b)


def run_teammate_head_to_head(spark: SparkSession, raw_root: str) -> DataFrame:
    """Team-mate head-to-head per season, team and pair."""
    return teammate_head_to_head(results_in_known_races(spark, raw_root))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
DRIVER_CAREER_SUMMARY_SQL = f"""
SELECT driverId AS driver_id, min(race_year) AS first_season, max(race_year) AS last_season,
       count(*) AS starts, count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
       count(*) FILTER (WHERE grid = 1) AS poles, count(position) AS classified,
       CAST(sum(points) AS DOUBLE) AS points
FROM ({KNOWN_RESULTS_SQL}) GROUP BY driverId
"""

CONSTRUCTOR_CAREER_SUMMARY_SQL = f"""
SELECT constructorId AS constructor_id, min(race_year) AS first_season, max(race_year) AS last_season,
       count(*) AS entries, count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
       CAST(sum(points) AS DOUBLE) AS points, count(DISTINCT driverId) AS drivers
FROM ({KNOWN_RESULTS_SQL}) GROUP BY constructorId
"""

NATIONALITY_BY_DECADE_SQL = f"""
SELECT CAST(floor(k.race_year / 10) * 10 AS INTEGER) AS decade, d.nationality,
       count(DISTINCT k.driverId) AS drivers, count(*) AS starts,
       count(*) FILTER (WHERE k.position = 1) AS wins
FROM ({KNOWN_RESULTS_SQL}) k JOIN drivers d ON k.driverId = d.driverId
GROUP BY 1, 2
"""

STARTER_AGE_BY_SEASON_SQL = f"""
WITH f AS (
  SELECT k.race_year, k.driverId, CAST(min(k.race_date) - any_value(d.dob) AS INTEGER) AS age_days
  FROM ({KNOWN_RESULTS_SQL}) k JOIN drivers d ON k.driverId = d.driverId
  WHERE d.dob IS NOT NULL GROUP BY k.race_year, k.driverId
)
SELECT race_year, count(*) AS starters, min(age_days) AS min_age_days, max(age_days) AS max_age_days,
       avg(age_days) AS mean_age_days
FROM f GROUP BY race_year
"""

YOUNGEST_WINNERS_SQL = f"""
WITH w AS (
  SELECT k.driverId, k.raceId, k.race_date, d.dob,
         row_number() OVER (PARTITION BY k.driverId ORDER BY k.race_date, k.raceId) AS n
  FROM ({KNOWN_RESULTS_SQL}) k JOIN drivers d ON k.driverId = d.driverId
  WHERE k.position = 1 AND d.dob IS NOT NULL
), f AS (
  SELECT driverId AS driver_id, raceId AS race_id, CAST(race_date - dob AS INTEGER) AS age_days FROM w WHERE n = 1
)
SELECT * FROM (SELECT *, CAST(rank() OVER (ORDER BY age_days) AS INTEGER) AS rank FROM f) WHERE rank <= 20
"""

WIN_STREAKS_SQL = f"""
WITH e AS (
  SELECT driverId, raceId, race_date, max(CASE WHEN position = 1 THEN 1 ELSE 0 END) AS win
  FROM ({KNOWN_RESULTS_SQL}) GROUP BY driverId, raceId, race_date
), s AS (
  SELECT *, sum(1 - win) OVER (PARTITION BY driverId ORDER BY race_date, raceId
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM e
), runs AS (
  SELECT driverId, grp, count(*) AS len, arg_min(raceId, (race_date, raceId)) AS first_race
  FROM s WHERE win = 1 GROUP BY driverId, grp
)
SELECT driverId AS driver_id, CAST(max(len) AS BIGINT) AS longest_streak,
       arg_min(first_race, (-len, grp)) AS first_race_id, CAST(sum(len) AS BIGINT) AS wins
FROM runs GROUP BY driverId
"""

CIRCUIT_WINNERS_SQL = f"""
WITH w AS (
  SELECT race_circuit AS circuit_id, driverId AS driver_id, count(*) AS wins
  FROM ({KNOWN_RESULTS_SQL}) WHERE position = 1 GROUP BY 1, 2
)
SELECT circuit_id, driver_id, wins, circuit_wins FROM (
  SELECT *, max(wins) OVER (PARTITION BY circuit_id) AS m,
         CAST(sum(wins) OVER (PARTITION BY circuit_id) AS BIGINT) AS circuit_wins FROM w
) WHERE wins = m
"""

POSITIONS_GAINED_SQL = f"""
SELECT race_year, driverId AS driver_id, count(*) AS races, CAST(sum(grid - position) AS BIGINT) AS total_gain,
       sum(grid - position) / count(*) AS avg_gain
FROM ({KNOWN_RESULTS_SQL}) WHERE grid > 0 AND position IS NOT NULL GROUP BY 1, 2
"""

DRIVER_HEAD_TO_HEAD_SQL = f"""
WITH k AS ({KNOWN_RESULTS_SQL})
SELECT a.race_year, count(*) AS meetings,
       count(*) FILTER (WHERE a.position < b.position) AS a_ahead,
       count(*) FILTER (WHERE b.position < a.position) AS b_ahead
FROM k a JOIN k b ON a.raceId = b.raceId
WHERE a.driverId = 1 AND b.driverId = 10 AND a.position IS NOT NULL AND b.position IS NOT NULL
GROUP BY a.race_year
"""

CONSTRUCTOR_HEAD_TO_HEAD_SQL = f"""
WITH b AS (
  SELECT race_year, raceId, constructorId, min(position) AS best FROM ({KNOWN_RESULTS_SQL})
  WHERE position IS NOT NULL AND constructorId IN (1, 2) GROUP BY 1, 2, 3
)
SELECT a.race_year, count(*) AS meetings, count(*) FILTER (WHERE a.best < o.best) AS a_ahead,
       count(*) FILTER (WHERE o.best < a.best) AS b_ahead
FROM b a JOIN b o ON a.raceId = o.raceId AND a.constructorId = 1 AND o.constructorId = 2
GROUP BY a.race_year
"""

TEAMMATE_HEAD_TO_HEAD_SQL = f"""
WITH k AS ({KNOWN_RESULTS_SQL})
SELECT a.race_year, a.constructorId AS constructor_id, a.driverId AS driver_a, b.driverId AS driver_b,
       count(*) AS meetings,
       count(*) FILTER (WHERE a.position < b.position) AS a_ahead,
       count(*) FILTER (WHERE b.position < a.position) AS b_ahead
FROM k a JOIN k b ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId
WHERE a.position IS NOT NULL AND b.position IS NOT NULL
GROUP BY 1, 2, 3, 4
"""
