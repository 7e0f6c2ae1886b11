"""Season-level analyses over current results.

Standings by id, points progression, rescoring under one points scale,
season summaries, reliability, points shares, winning concentration and the
title fight (margin and clinch). Windows run over aggregated rows keyed by
season (and driver or team), never over a whole career or the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions import count_where
from pitwall.operators import first_versions, rank_by
from pitwall.plans.common import (
    CURRENT_RESULTS_SQL,
    KNOWN_RESULTS_SQL,
    current_results,
    race_calendar,
    results_in_known_races,
)
from pitwall.sources import read_raw


def _win() -> Column:
    return F.col("position") == 1

# Points for finishing positions 1 to 10 under the modern scale; other places score 0.
MODERN_POINTS = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)


def standings_by_id(known: DataFrame, entity: str, out_name: str) -> DataFrame:
    """Season standings by id: points as double, wins, and in-season rank (points, then wins)."""
    totals = known.groupBy("race_year", F.col(entity).alias(out_name)).agg(
        F.sum("points").cast("double").alias("total_points"),
        count_where(_win()).alias("wins"),
    )
    return rank_by(totals, [F.round("total_points", 6), "wins"], partition_by=["race_year"])


def points_progression(known: DataFrame) -> DataFrame:
    """Running points of each driver through each season, race by race in calendar order."""
    per_race = known.groupBy("raceId", "driverId", "race_year", "date").agg(
        F.sum("points").cast("double").alias("race_points")
    )
    so_far = Window.partitionBy("driverId", "race_year").orderBy("date", "raceId").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_race.select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "race_year",
        "race_points",
        F.sum("race_points").over(so_far).alias("cumulative_points"),
        F.count(F.lit(1)).over(so_far).alias("races_so_far"),
    )


def modern_score(position: str = "position") -> Column:
    """Points of a finishing position under :data:`MODERN_POINTS`; 0 outside the top ten or NULL."""
    scale = F.array(*[F.lit(p) for p in MODERN_POINTS])
    pos = F.col(position)
    return F.when(pos.between(1, len(MODERN_POINTS)), F.try_element_at(scale, pos)).otherwise(F.lit(0))


def rescored_standings(known: DataFrame) -> DataFrame:
    """Driver standings per season under the modern points scale; delivered points ignored."""
    totals = known.groupBy("race_year", F.col("driverId").alias("driver_id")).agg(
        F.sum(modern_score()).cast("long").alias("points"),
        count_where(_win()).alias("wins"),
    )
    return rank_by(totals, [F.round("points", 6), "wins"], partition_by=["race_year"])


def season_summary(races: DataFrame, known: DataFrame) -> DataFrame:
    """Per season: races, entries, distinct drivers/teams/winners and the champion id(s)."""
    per_season = races.groupBy("race_year").agg(F.count(F.lit(1)).alias("races"))
    activity = known.groupBy("race_year").agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("driverId").alias("drivers"),
        F.countDistinct("constructorId").alias("constructors"),
        F.countDistinct(F.when(_win(), F.col("driverId"))).alias("winners"),
    )
    champions = (
        standings_by_id(known, "driverId", "driver_id")
        .where(F.col("rank") == 1)
        .groupBy("race_year")
        .agg(F.array_sort(F.collect_list("driver_id")).alias("champion_ids"))
    )
    zero = F.lit(0).cast("long")
    return (
        per_season.join(activity, "race_year", "left")
        .join(champions, "race_year", "left")
        .select(
            "race_year",
            "races",
            F.coalesce("entries", zero).alias("entries"),
            F.coalesce("drivers", zero).alias("drivers"),
            F.coalesce("constructors", zero).alias("constructors"),
            F.coalesce("winners", zero).alias("winners"),
            F.coalesce("champion_ids", F.array().cast("array<bigint>")).alias("champion_ids"),
        )
    )


def reliability_by_team(known: DataFrame) -> DataFrame:
    """Per season and constructor: entries, classified finishes, retirements and finish rate."""
    return (
        known.groupBy("race_year", F.col("constructorId").alias("constructor_id"))
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count("position").alias("classified"),
            count_where(F.col("positionText") == "R").alias("retired"),
        )
        .withColumn("finish_rate", F.col("classified") / F.col("entries"))
    )


def points_share_in_team(known: DataFrame) -> DataFrame:
    """Per season and team, each driver's share of the team's points (NULL when the team scored 0)."""
    per_driver = known.groupBy(
        "race_year", F.col("constructorId").alias("constructor_id"), F.col("driverId").alias("driver_id")
    ).agg(F.sum("points").cast("double").alias("driver_points"))
    team = F.sum("driver_points").over(Window.partitionBy("race_year", "constructor_id"))
    return per_driver.withColumn("team_points", team).withColumn(
        "share", F.when(F.col("team_points") != 0, F.try_divide(F.col("driver_points"), F.col("team_points")))
    )


def winner_concentration(known: DataFrame) -> DataFrame:
    """Per season: races with a winner, distinct winners, and the top winner's share."""
    wins = known.where(_win())
    per_driver = wins.groupBy("race_year", "driverId").agg(F.count(F.lit(1)).alias("n"))
    top = per_driver.groupBy("race_year").agg(F.max("n").alias("top_wins"))
    per_season = wins.groupBy("race_year").agg(
        F.countDistinct("raceId").alias("races_won"), F.countDistinct("driverId").alias("distinct_winners")
    )
    return per_season.join(top, "race_year").withColumn("top_share", F.col("top_wins") / F.col("races_won"))


def championship_margin(known: DataFrame) -> DataFrame:
    """Per season with two or more drivers: leader and runner-up points, margin, drivers on top."""
    totals = known.groupBy("race_year", "driverId").agg(F.sum("points").cast("double").alias("pts"))
    order = Window.partitionBy("race_year").orderBy(F.col("pts").desc())
    ranked = totals.withColumn("n", F.row_number().over(order)).withColumn(
        "top", F.max("pts").over(Window.partitionBy("race_year"))
    )
    per_season = ranked.groupBy("race_year").agg(
        F.max("pts").alias("leader_points"),
        F.max(F.when(F.col("n") == 2, F.col("pts"))).alias("runner_up_points"),
        count_where(F.col("pts") == F.col("top")).alias("leaders"),
        F.count(F.lit(1)).alias("drivers"),
    )
    return per_season.where(F.col("drivers") >= 2).select(
        "race_year",
        "leader_points",
        "runner_up_points",
        (F.col("leader_points") - F.col("runner_up_points")).alias("margin"),
        "leaders",
    )


def championship_clinch(known: DataFrame) -> DataFrame:
    """Per season, the race after which the eventual champion could no longer be caught.

    The champion is the driver with most points, then most wins (smallest id
    on a full tie). After race k the title is safe when the champion's lead
    over every rival exceeds what a rival could still score: the races left
    in the season's calendar (races with results) times the most points any
    driver took from one race that season. Once true it stays true, so the
    clinch is the first such race; NULL when the title went to the last race
    undecided by that test.
    """
    per_race = known.groupBy("race_year", "raceId", "date", "driverId").agg(
        F.sum("points").cast("double").alias("race_points")
    )
    champ = (
        standings_by_id(known, "driverId", "champion_id")
        .where(F.col("rank") == 1)
        .groupBy("race_year")
        .agg(F.min("champion_id").alias("champion_id"))
    )
    so_far = Window.partitionBy("driverId", "race_year").orderBy("date", "raceId").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cum = per_race.withColumn("cum", F.sum("race_points").over(so_far)).join(champ, "race_year")
    is_champ = F.col("driverId") == F.col("champion_id")
    by_race = cum.groupBy("race_year", "raceId", "date", "champion_id").agg(
        F.max(F.when(is_champ, F.col("cum"))).alias("champ_cum"),
        F.max(F.when(~is_champ, F.col("cum"))).alias("rival_cum"),
        F.max("race_points").alias("best_race_points"),
    )
    calendar = Window.partitionBy("race_year").orderBy("date", "raceId")
    running = calendar.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    season = Window.partitionBy("race_year")
    state = (
        by_race.withColumn("race_no", F.row_number().over(calendar))
        .withColumn("races", F.count(F.lit(1)).over(season))
        .withColumn("max_race_points", F.max("best_race_points").over(season))
        .withColumn("champ_so_far", F.coalesce(F.max("champ_cum").over(running), F.lit(0.0)))
        .withColumn("rival_so_far", F.coalesce(F.max("rival_cum").over(running), F.lit(0.0)))
        .withColumn("races_left", F.col("races") - F.col("race_no"))
        .withColumn(
            "safe",
            (F.col("champ_so_far") - F.col("rival_so_far")) > F.col("races_left") * F.col("max_race_points"),
        )
    )
    first_safe = state.where("safe").groupBy("race_year").agg(
        F.min(F.struct("race_no", "raceId", "races_left")).alias("c")
    )
    seasons = state.groupBy("race_year", "champion_id").agg(F.max("races").alias("races"))
    return seasons.join(first_safe, "race_year", "left").select(
        "race_year",
        "champion_id",
        F.col("c.raceId").alias("clinch_race_id"),
        F.col("c.race_no").cast("int").alias("clinch_race_number"),
        F.col("races").cast("int").alias("season_races"),
        F.col("c.races_left").cast("int").alias("races_to_spare"),
    )


def grid_slot_outcomes(current: DataFrame) -> DataFrame:
    """Per starting grid slot over all seasons: starts, wins, podiums and win rate."""
    return (
        current.where(F.col("raceId").isNotNull())
        .groupBy("grid")
        .agg(
            F.count(F.lit(1)).alias("starts"),
            count_where(_win()).alias("wins"),
            count_where(F.col("position").between(1, 3)).alias("podiums"),
        )
        .withColumn("win_rate", F.col("wins") / F.col("starts"))
    )


def pole_to_win(known: DataFrame) -> DataFrame:
    """Per season: starts from pole, wins from pole, and the conversion rate."""
    return (
        known.groupBy("race_year")
        .agg(
            count_where(F.col("grid") == 1).alias("poles"),
            count_where((F.col("grid") == 1) & _win()).alias("pole_wins"),
        )
        .withColumn("rate", F.try_divide(F.col("pole_wins"), F.col("poles")))
    )


def standings_restatement(first: DataFrame, current: DataFrame) -> DataFrame:
    """Season and driver rows whose points, wins or rank differ between two versions of the results.

    Both are results with their season. The values of a side that lacks the driver are NULL.
    """
    measures = ("points", "wins", "rank")

    def side(known: DataFrame, name: str) -> DataFrame:
        table = standings_by_id(known, "driverId", "driver_id").withColumnRenamed("total_points", "points")
        return table.select("race_year", "driver_id", *(F.col(m).alias(f"{name}_{m}") for m in measures))

    both = side(first, "first").join(side(current, "current"), ["race_year", "driver_id"], "full_outer")
    same = [F.col(f"first_{m}").eqNullSafe(F.col(f"current_{m}")) for m in measures]
    return both.where(~(same[0] & same[1] & same[2]))


def run_standings_restatement(spark: SparkSession, raw_root: str) -> DataFrame:
    """How corrections changed each season's driver standings since the results were first delivered."""
    first = first_versions(read_raw(spark, raw_root, "results"), ["resultId"])
    return standings_restatement(
        first.join(race_calendar(spark, raw_root), "raceId"), results_in_known_races(spark, raw_root)
    )


def run_points_progression(spark: SparkSession, raw_root: str) -> DataFrame:
    """Running championship points race by race."""
    return points_progression(results_in_known_races(spark, raw_root))


def run_rescored_standings(spark: SparkSession, raw_root: str) -> DataFrame:
    """Standings of every season under one modern points scale."""
    return rescored_standings(results_in_known_races(spark, raw_root))


def run_season_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """One line per season with its champion(s)."""
    return season_summary(race_calendar(spark, raw_root), results_in_known_races(spark, raw_root))


def run_reliability_by_team(spark: SparkSession, raw_root: str) -> DataFrame:
    """Finish rate per season and constructor."""
    return reliability_by_team(results_in_known_races(spark, raw_root))


def run_points_share_in_team(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each driver's share of the team's points per season."""
    return points_share_in_team(results_in_known_races(spark, raw_root))


def run_winner_concentration(spark: SparkSession, raw_root: str) -> DataFrame:
    """How concentrated winning was in each season."""
    return winner_concentration(results_in_known_races(spark, raw_root))


def run_championship_margin(spark: SparkSession, raw_root: str) -> DataFrame:
    """Points between champion and runner-up per season."""
    return championship_margin(results_in_known_races(spark, raw_root))


def run_championship_clinch(spark: SparkSession, raw_root: str) -> DataFrame:
    """The race that decided each season's title."""
    return championship_clinch(results_in_known_races(spark, raw_root))


def run_grid_slot_outcomes(spark: SparkSession, raw_root: str) -> DataFrame:
    """Outcomes by starting grid slot over all seasons."""
    return grid_slot_outcomes(current_results(spark, raw_root))


def run_pole_to_win(spark: SparkSession, raw_root: str) -> DataFrame:
    """How often the pole sitter won, per season."""
    return pole_to_win(results_in_known_races(spark, raw_root))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
def _standings_by_id_sql(entity: str, out_name: str) -> str:
    return f"""
WITH g AS (
  SELECT race_year, {entity} AS {out_name}, CAST(sum(points) AS DOUBLE) AS total_points,
         count(*) FILTER (WHERE position = 1) AS wins
  FROM ({KNOWN_RESULTS_SQL}) GROUP BY 1, 2
)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS INTEGER) AS rank FROM g
"""


DRIVER_STANDINGS_CURRENT_SQL = _standings_by_id_sql("driverId", "driver_id")
CONSTRUCTOR_STANDINGS_CURRENT_SQL = _standings_by_id_sql("constructorId", "constructor_id")

POINTS_PROGRESSION_SQL = f"""
WITH p AS (
  SELECT raceId, driverId, race_year, race_date, CAST(sum(points) AS DOUBLE) AS race_points
  FROM ({KNOWN_RESULTS_SQL}) GROUP BY 1, 2, 3, 4
)
SELECT raceId AS race_id, driverId AS driver_id, race_year, race_points,
       sum(race_points) OVER w AS cumulative_points, count(*) OVER w AS races_so_far
FROM p
WINDOW w AS (PARTITION BY driverId, race_year ORDER BY race_date, raceId
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RESCORED_STANDINGS_SQL = f"""
WITH g AS (
  SELECT race_year, driverId AS driver_id,
         CAST(sum(CASE WHEN position BETWEEN 1 AND 10
                       THEN [25, 18, 15, 12, 10, 8, 6, 4, 2, 1][position] ELSE 0 END) AS BIGINT) AS points,
         count(*) FILTER (WHERE position = 1) AS wins
  FROM ({KNOWN_RESULTS_SQL}) GROUP BY 1, 2
)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY points DESC, wins DESC) AS INTEGER) AS rank FROM g
"""

SEASON_SUMMARY_SQL = f"""
WITH k AS ({KNOWN_RESULTS_SQL}),
r AS (SELECT year AS race_year, count(*) AS races FROM races GROUP BY 1),
a AS (
  SELECT race_year, count(*) AS entries, count(DISTINCT driverId) AS drivers,
         count(DISTINCT constructorId) AS constructors,
         count(DISTINCT CASE WHEN position = 1 THEN driverId END) AS winners
  FROM k GROUP BY 1
),
t AS (
  SELECT race_year, driverId, sum(points) AS pts, count(*) FILTER (WHERE position = 1) AS wins FROM k GROUP BY 1, 2
),
c AS (
  SELECT race_year, list_sort(list(driverId)) AS champion_ids FROM (
    SELECT *, rank() OVER (PARTITION BY race_year ORDER BY pts DESC, wins DESC) AS rk FROM t
  ) WHERE rk = 1 GROUP BY 1
)
SELECT r.race_year, r.races, coalesce(a.entries, 0) AS entries, coalesce(a.drivers, 0) AS drivers,
       coalesce(a.constructors, 0) AS constructors, coalesce(a.winners, 0) AS winners,
       coalesce(c.champion_ids, CAST([] AS BIGINT[])) AS champion_ids
FROM r LEFT JOIN a ON r.race_year = a.race_year LEFT JOIN c ON r.race_year = c.race_year
"""

RELIABILITY_BY_TEAM_SQL = f"""
SELECT race_year, constructorId AS constructor_id, count(*) AS entries, count(position) AS classified,
       count(*) FILTER (WHERE positionText = 'R') AS retired, count(position) / count(*) AS finish_rate
FROM ({KNOWN_RESULTS_SQL}) GROUP BY 1, 2
"""

POINTS_SHARE_IN_TEAM_SQL = f"""
WITH d AS (
  SELECT race_year, constructorId AS constructor_id, driverId AS driver_id, CAST(sum(points) AS DOUBLE) AS driver_points
  FROM ({KNOWN_RESULTS_SQL}) GROUP BY 1, 2, 3
)
SELECT *, sum(driver_points) OVER (PARTITION BY race_year, constructor_id) AS team_points,
       CASE WHEN sum(driver_points) OVER (PARTITION BY race_year, constructor_id) <> 0
            THEN driver_points / sum(driver_points) OVER (PARTITION BY race_year, constructor_id) END AS share
FROM d
"""

WINNER_CONCENTRATION_SQL = f"""
WITH w AS (SELECT * FROM ({KNOWN_RESULTS_SQL}) WHERE position = 1),
t AS (SELECT race_year, max(n) AS top_wins FROM (SELECT race_year, driverId, count(*) AS n FROM w GROUP BY 1, 2) GROUP BY 1)
SELECT w.race_year, count(DISTINCT raceId) AS races_won, count(DISTINCT driverId) AS distinct_winners,
       any_value(t.top_wins) AS top_wins, any_value(t.top_wins) / count(DISTINCT raceId) AS top_share
FROM w JOIN t ON w.race_year = t.race_year GROUP BY w.race_year
"""

CHAMPIONSHIP_MARGIN_SQL = f"""
WITH t AS (
  SELECT race_year, driverId, CAST(sum(points) AS DOUBLE) AS pts FROM ({KNOWN_RESULTS_SQL}) GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY race_year ORDER BY pts DESC) AS n,
         max(pts) OVER (PARTITION BY race_year) AS top FROM t
)
SELECT race_year, max(pts) AS leader_points, max(CASE WHEN n = 2 THEN pts END) AS runner_up_points,
       max(pts) - max(CASE WHEN n = 2 THEN pts END) AS margin, count(*) FILTER (WHERE pts = top) AS leaders
FROM r GROUP BY race_year HAVING count(*) >= 2
"""

GRID_SLOT_OUTCOMES_SQL = f"""
SELECT grid, count(*) AS starts, count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
       count(*) FILTER (WHERE position = 1) / count(*) AS win_rate
FROM ({CURRENT_RESULTS_SQL}) WHERE raceId IS NOT NULL GROUP BY grid
"""

POLE_TO_WIN_SQL = f"""
SELECT race_year, count(*) FILTER (WHERE grid = 1) AS poles,
       count(*) FILTER (WHERE grid = 1 AND position = 1) AS pole_wins,
       CASE WHEN count(*) FILTER (WHERE grid = 1) > 0
            THEN count(*) FILTER (WHERE grid = 1 AND position = 1) / count(*) FILTER (WHERE grid = 1) END AS rate
FROM ({KNOWN_RESULTS_SQL}) GROUP BY race_year
"""


def _restated_side_sql(order: str) -> str:
    return f"""
SELECT ra.year AS race_year, r.driverId AS driver_id, CAST(sum(points) AS DOUBLE) AS points,
       count(*) FILTER (WHERE position = 1) AS wins,
       CAST(rank() OVER (PARTITION BY ra.year ORDER BY sum(points) DESC, count(*) FILTER (WHERE position = 1) DESC) AS INTEGER) AS rank
FROM (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date {order}) = 1) r
JOIN races ra ON r.raceId = ra.raceId GROUP BY ra.year, r.driverId
"""


STANDINGS_RESTATEMENT_SQL = f"""
SELECT coalesce(f.race_year, c.race_year) AS race_year, coalesce(f.driver_id, c.driver_id) AS driver_id,
       f.points AS first_points, f.wins AS first_wins, f.rank AS first_rank,
       c.points AS current_points, c.wins AS current_wins, c.rank AS current_rank
FROM ({_restated_side_sql("ASC")}) f
FULL JOIN ({_restated_side_sql("DESC")}) c ON f.race_year = c.race_year AND f.driver_id = c.driver_id
WHERE (f.points, f.wins, f.rank) IS DISTINCT FROM (c.points, c.wins, c.rank)
"""
