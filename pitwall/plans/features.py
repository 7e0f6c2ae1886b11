"""Pre-race features: the form of driver and team as known before each race.

Races on the same date never count for each other, so everything is summed per day first. A driver's or team's
days are at most those of the calendar, however many races they enter, and only these sums are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions import count_where
from pitwall.plans.common import KNOWN_RESULTS_SQL, results_in_known_races

#: Days before a race that count as recent.
RECENT_DAYS = 365


def uniform_score(position: str = "position") -> Column:
    """10 for a win down to 1 for tenth place; 0 for all others, also when the position is NULL."""
    return F.when(F.col(position).between(1, 10), 11 - F.col(position)).otherwise(0)


def prerace_features(known: DataFrame, recent_days: int = RECENT_DAYS) -> DataFrame:
    """One row per result of ``known`` (results with their race's ``date`` and ``circuitId``), from earlier days only.

    Counts are 0, and other values NULL, where nothing qualifies.
    """
    day = F.unix_date("date")

    def earlier(*keys: str):
        return Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)

    def recent(key: str):
        return Window.partitionBy(key).orderBy(day).rangeBetween(-recent_days, -1)

    one = F.lit(1)
    drivers = known.groupBy("driverId", "date").agg(
        F.count(one).alias("n"),
        count_where(F.col("position") == 1).alias("won"),
        count_where(F.col("position").between(1, 3)).alias("podium"),
        F.sum(uniform_score()).alias("score"),
    )
    drivers = drivers.select(
        "driverId",
        "date",
        *(F.coalesce(F.sum(c).over(earlier("driverId")), F.lit(0)).alias(name) for c, name in (("n", "starts"), ("won", "wins"), ("podium", "podiums"))),
        F.date_diff("date", F.lag("date").over(Window.partitionBy("driverId").orderBy(day))).alias("days_since_race"),
        F.try_divide(F.sum("score").over(recent("driverId")), F.sum("n").over(recent("driverId"))).alias("recent_score"),
    )
    circuits = known.where(F.col("circuitId").isNotNull()).groupBy("driverId", "circuitId", "date").agg(F.count(one).alias("n"), F.min("position").alias("best"))
    here = earlier("driverId", "circuitId")
    circuits = circuits.select("driverId", "circuitId", "date", F.sum("n").over(here).alias("circuit_starts"), F.min("best").over(here).alias("circuit_best"))
    teams = known.groupBy("constructorId", "date").agg(F.count(one).alias("n"), F.count("position").alias("finished"))
    share = F.try_divide(F.sum("finished").over(recent("constructorId")), F.sum("n").over(recent("constructorId")))
    teams = teams.select("constructorId", "date", share.alias("team_finish_rate"))
    return (
        known.select("resultId", "raceId", "driverId", "constructorId", "circuitId", "date")
        .join(drivers, ["driverId", "date"], "left")
        .join(circuits, ["driverId", "circuitId", "date"], "left")
        .join(teams, ["constructorId", "date"], "left")
        .select(
            F.col("resultId").alias("result_id"),
            F.col("raceId").alias("race_id"),
            F.col("driverId").alias("driver_id"),
            "starts",
            "wins",
            "podiums",
            "days_since_race",
            F.coalesce("circuit_starts", F.lit(0)).alias("circuit_starts"),
            "circuit_best",
            "recent_score",
            "team_finish_rate",
        )
    )


def run_prerace_features(spark: SparkSession, raw_root: str) -> DataFrame:
    """Form of driver and team before every race entry, with nothing from that day or later."""
    return prerace_features(results_in_known_races(spark, raw_root))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests: every pair of results of a driver or team.
PRERACE_FEATURES_SQL = f"""
WITH k AS ({KNOWN_RESULTS_SQL}),
d AS (
  SELECT x.resultId, count(*) AS starts, count(*) FILTER (WHERE y.position = 1) AS wins,
         count(*) FILTER (WHERE y.position BETWEEN 1 AND 3) AS podiums, min(x.race_date - y.race_date) AS days_since_race,
         count(*) FILTER (WHERE x.race_circuit = y.race_circuit) AS circuit_starts,
         min(y.position) FILTER (WHERE x.race_circuit = y.race_circuit) AS circuit_best,
         avg(CASE WHEN y.position BETWEEN 1 AND 10 THEN 11 - y.position ELSE 0 END)
           FILTER (WHERE x.race_date - y.race_date <= 365) AS recent_score
  FROM k x JOIN k y ON x.driverId = y.driverId AND y.race_date < x.race_date GROUP BY x.resultId
),
t AS (
  SELECT x.resultId, count(y.position) / count(*) AS team_finish_rate
  FROM k x JOIN k y ON x.constructorId = y.constructorId AND y.race_date < x.race_date AND x.race_date - y.race_date <= 365
  GROUP BY x.resultId
)
SELECT k.resultId AS result_id, k.raceId AS race_id, k.driverId AS driver_id, coalesce(starts, 0) AS starts,
       coalesce(wins, 0) AS wins, coalesce(podiums, 0) AS podiums, CAST(days_since_race AS INTEGER) AS days_since_race,
       coalesce(circuit_starts, 0) AS circuit_starts, circuit_best, recent_score, team_finish_rate
FROM k LEFT JOIN d ON k.resultId = d.resultId LEFT JOIN t ON k.resultId = t.resultId
"""
