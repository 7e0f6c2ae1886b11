"""Season standings from the race-entry mart.

Points are the awarded points summed as double; wins count entries with
position 1 (0 when none). Within a season, rank = 1 + entries with more
points, or equal points and more wins; full ties share a rank and leave a gap.
Groups are display values as exact text, so a driver who changed team gets
one row per team and namesake teams merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import count_where
from pitwall.operators import rank_by
from pitwall.plans.marts import RACE_RESULTS_SQL, race_results_from_raw

DRIVER_KEYS = ("race_year", "driver_name", "driver_nationality", "team")
TEAM_KEYS = ("race_year", "team")


def season_year(year: int | str | None) -> int | None:
    """Validate a season parameter: an integer (or integer text), or None for all seasons."""
    if year is None:
        return None
    if isinstance(year, bool):
        raise ValueError(f"season must be an integer, got {year!r}")
    if isinstance(year, int):
        return year
    text = str(year).strip()
    if text.lstrip("-").isdigit() and text.isascii():
        return int(text)
    raise ValueError(f"season must be an integer, got {year!r}")


def standings(
    entries: DataFrame,
    keys: Sequence[str],
    year: int | str | None = None,
    period: str = "race_year",
    points: str = "points",
) -> DataFrame:
    """Points, wins and in-season rank per group of ``keys`` (the first key period-like)."""
    season = season_year(year)
    if season is not None:
        entries = entries.where(F.col(period) == F.lit(season))
    totals = entries.groupBy(*keys).agg(
        F.sum(points).cast("double").alias("total_points"),
        count_where(F.col("position") == 1).alias("wins"),
    )
    return rank_by(totals, [F.round("total_points", 6), "wins"], partition_by=[period])


def driver_standings(race_results: DataFrame, year: int | str | None = None) -> DataFrame:
    return standings(race_results, DRIVER_KEYS, year)


def constructor_standings(race_results: DataFrame, year: int | str | None = None) -> DataFrame:
    return standings(race_results, TEAM_KEYS, year)


def run_driver_standings(spark: SparkSession, raw_root: str, year: int | str | None = None) -> DataFrame:
    """Driver standings per season, driver, nationality and team; optionally one season."""
    return driver_standings(race_results_from_raw(spark, raw_root), year)


def run_constructor_standings(spark: SparkSession, raw_root: str, year: int | str | None = None) -> DataFrame:
    """Team standings per season and team name; optionally one season."""
    return constructor_standings(race_results_from_raw(spark, raw_root), year)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
def _standings_sql(keys: Sequence[str]) -> str:
    cols = ", ".join(keys)
    return f"""
WITH rr AS ({RACE_RESULTS_SQL}),
g AS (
  SELECT {cols}, CAST(sum(points) AS DOUBLE) AS total_points,
         CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
  FROM rr GROUP BY {cols}
)
SELECT {cols}, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS INTEGER) AS rank
FROM g
"""


DRIVER_STANDINGS_SQL = _standings_sql(DRIVER_KEYS)
CONSTRUCTOR_STANDINGS_SQL = _standings_sql(TEAM_KEYS)
