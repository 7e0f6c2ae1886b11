"""All dashboards from the two stored marts, without the raw or curated tables.

The marts are a snapshot: until they are stored again, nothing that happens to the raw tables changes a
dashboard. Each dashboard keeps its own measures; columns that it doesn't have are NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans import dominance, marts, standings
from pitwall.plans.pipeline import MART_TABLES
from pitwall.sources import Layer, fresh_folder, fresh_name

#: Columns of all dashboards, and their types.
COLUMNS = {
    "dashboard": "string",
    "race_year": "int",
    "driver_name": "string",
    "driver_nationality": "string",
    "team": "string",
    "total_races": "bigint",
    "total_points": "double",
    "avg_points": "double",
    "wins": "bigint",
    "rank": "int",
}


def dashboards(scored: DataFrame, entries: DataFrame) -> DataFrame:
    """The rows of the four dashboards, from the scored-finishes mart and the race-entry mart."""
    parts = {
        "dominant_teams": dominance.dominant_teams_trend(scored).withColumnRenamed("team_name", "team"),
        "dominant_drivers": dominance.dominant_drivers_trend(scored),
        "driver_standings": standings.driver_standings(entries),
        "constructor_standings": standings.constructor_standings(entries),
    }

    def shaped(rows: DataFrame, name: str) -> DataFrame:
        have = {c: F.col(c) for c in rows.columns} | {"dashboard": F.lit(name)}
        return rows.select(*(have.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in COLUMNS.items()))

    return reduce(DataFrame.unionByName, [shaped(rows, name) for name, rows in parts.items()])


def stored_marts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Both marts as a refresh left them under ``root``; no catalog needs to know them."""
    layer = Layer("", root)
    return tuple(spark.read.parquet(layer.path(name)) for name in MART_TABLES)


def run_dashboards_from_marts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Store both marts, then compute all four dashboards from the stored marts only."""
    layer = Layer(fresh_name("presentation"), fresh_folder(spark, "presentation")).create(spark)
    layer.write(marts.calculated_race_results_from_raw(spark, raw_root), "calculated_race_results")
    layer.write(marts.race_results_from_raw(spark, raw_root), "race_results")
    return dashboards(*stored_marts(spark, layer.root))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
DASHBOARDS_SQL = f"""
SELECT 'dominant_teams' AS dashboard, race_year, NULL AS driver_name, NULL AS driver_nationality, team_name AS team,
       total_races, CAST(total_points AS DOUBLE) AS total_points, avg_points, NULL AS wins, NULL AS rank
FROM ({dominance.DOMINANT_TEAMS_TREND_SQL})
UNION ALL
SELECT 'dominant_drivers', race_year, driver_name, NULL, NULL, total_races, total_points, avg_points, NULL, NULL
FROM ({dominance.DOMINANT_DRIVERS_TREND_SQL})
UNION ALL
SELECT 'driver_standings', race_year, driver_name, driver_nationality, team, NULL, total_points, NULL, wins, rank
FROM ({standings.DRIVER_STANDINGS_SQL})
UNION ALL
SELECT 'constructor_standings', race_year, NULL, NULL, team, NULL, total_points, NULL, wins, rank
FROM ({standings.CONSTRUCTOR_STANDINGS_SQL})
"""
