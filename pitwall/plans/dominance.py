"""Who dominated: all-time rankings and season-by-season trends by uniform score.

The input is the scored-finishes mart (``calculated_race_results``). Entities
are grouped by their display name as exact text, so namesakes with different
ids merge and a NULL name forms a group of its own. ``total_races`` counts
top-ten finishes (every car), ``total_points`` sums the uniform score and
``avg_points`` is their quotient.

Thresholds apply to all seasons together and before ranking; ranks are
competition ranks (ties share a rank and leave a gap), so a "top 5" can hold
more than five entities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import rank_by, top_ranked
from pitwall.plans.marts import CALCULATED_RACE_RESULTS_SQL, calculated_race_results_from_raw


def _measures(df: DataFrame, keys: list[str], score: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum(score).alias("total_points"),
        F.try_divide(F.sum(score), F.count(score)).alias("avg_points"),
    )


def _regulars(scored: DataFrame, entity: str, more_than: int, score: str) -> DataFrame:
    return _measures(scored, [entity], score).where(F.col("total_races") > more_than)


def dominance_ranking(
    scored: DataFrame, entity: str, more_than: int, rank_name: str, score: str = "calculated_points"
) -> DataFrame:
    """Entities with more than ``more_than`` scored rows, ranked by mean score."""
    return rank_by(_regulars(scored, entity, more_than, score), ["avg_points"], name=rank_name)


def dominance_trend(
    scored: DataFrame,
    entity: str,
    more_than: int,
    top_n: int,
    period: str = "race_year",
    score: str = "calculated_points",
) -> DataFrame:
    """Per-period measures of the entities ranked ``top_n`` or better overall.

    Leaders are matched by plain equality, so a NULL name that holds a rank
    takes a place but matches no row. The leader list is tiny; adaptive
    execution broadcasts it after measuring it.
    """
    leaders = top_ranked(_regulars(scored, entity, more_than, score), ["avg_points"], top_n)
    leaders = leaders.where(F.col(entity).isNotNull()).select(entity)
    per_period = _measures(scored.join(leaders, entity, "left_semi"), [period, entity], score)
    return per_period.orderBy(F.col(period).asc(), F.col("avg_points").desc())


def dominant_teams_ranking(scored: DataFrame, more_than: int = 100) -> DataFrame:
    return dominance_ranking(scored, "team_name", more_than, "team_rank")


def dominant_drivers_ranking(scored: DataFrame, more_than: int = 50) -> DataFrame:
    return dominance_ranking(scored, "driver_name", more_than, "driver_rank")


def dominant_teams_trend(scored: DataFrame, more_than: int = 100, top_n: int = 5) -> DataFrame:
    return dominance_trend(scored, "team_name", more_than, top_n)


def dominant_drivers_trend(scored: DataFrame, more_than: int = 50, top_n: int = 10) -> DataFrame:
    return dominance_trend(scored, "driver_name", more_than, top_n)


def newest_first(scored: DataFrame) -> DataFrame:
    """The scored finishes, newest season first."""
    return scored.orderBy(F.col("race_year").desc())


def run_dominant_teams_ranking(spark: SparkSession, raw_root: str, more_than: int = 100) -> DataFrame:
    """Teams with more than ``more_than`` top-ten finishes, ranked by mean uniform score."""
    return dominant_teams_ranking(calculated_race_results_from_raw(spark, raw_root), more_than)


def run_dominant_teams_trend(spark: SparkSession, raw_root: str, more_than: int = 100, top_n: int = 5) -> DataFrame:
    """Season-by-season measures of the leading teams (the dominant-teams chart)."""
    return dominant_teams_trend(calculated_race_results_from_raw(spark, raw_root), more_than, top_n)


def run_dominant_drivers_ranking(spark: SparkSession, raw_root: str, more_than: int = 50) -> DataFrame:
    """Drivers with more than ``more_than`` top-ten finishes, ranked by mean uniform score."""
    return dominant_drivers_ranking(calculated_race_results_from_raw(spark, raw_root), more_than)


def run_dominant_drivers_trend(
    spark: SparkSession, raw_root: str, more_than: int = 50, top_n: int = 10
) -> DataFrame:
    """Season-by-season measures of the leading drivers (the dominant-drivers chart)."""
    return dominant_drivers_trend(calculated_race_results_from_raw(spark, raw_root), more_than, top_n)


def run_calculated_results_newest_first(spark: SparkSession, raw_root: str) -> DataFrame:
    """The scored-finishes mart listed newest season first."""
    return newest_first(calculated_race_results_from_raw(spark, raw_root))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
def _ranking_sql(entity: str, more_than: int, rank_name: str) -> str:
    return f"""
WITH m AS ({CALCULATED_RACE_RESULTS_SQL}),
g AS (
  SELECT {entity}, count(*) AS total_races, sum(calculated_points) AS total_points,
         avg(calculated_points) AS avg_points
  FROM m GROUP BY {entity} HAVING count(*) > {more_than}
)
SELECT {entity}, CAST(total_races AS BIGINT) AS total_races, CAST(total_points AS BIGINT) AS total_points,
       avg_points, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS {rank_name}
FROM g
"""


def _trend_sql(entity: str, more_than: int, top_n: int) -> str:
    return f"""
WITH m AS ({CALCULATED_RACE_RESULTS_SQL}),
ranked AS ({_ranking_sql(entity, more_than, "r")})
SELECT race_year, {entity}, CAST(count(*) AS BIGINT) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS avg_points
FROM m
WHERE {entity} IN (SELECT {entity} FROM ranked WHERE r <= {top_n})
GROUP BY race_year, {entity}
ORDER BY race_year ASC, avg_points DESC
"""


DOMINANT_TEAMS_RANKING_SQL = _ranking_sql("team_name", 100, "team_rank")
DOMINANT_DRIVERS_RANKING_SQL = _ranking_sql("driver_name", 50, "driver_rank")
DOMINANT_TEAMS_TREND_SQL = _trend_sql("team_name", 100, 5)
DOMINANT_DRIVERS_TREND_SQL = _trend_sql("driver_name", 50, 10)


def _newest_first_sql() -> str:
    return f"SELECT * FROM ({CALCULATED_RACE_RESULTS_SQL}) ORDER BY race_year DESC"


CALCULATED_RESULTS_NEWEST_FIRST_SQL = _newest_first_sql()
