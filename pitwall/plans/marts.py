"""Presentation marts: the curated tables joined into analysis-ready rows.

* ``calculated_race_results`` - every top-ten finish with season, team and
  driver names and a uniform 10-to-1 score, so eras with different points
  systems compare.
* ``race_results`` - every race entry as one 13-column row with race, circuit,
  driver and team attributes, the input of the season standings.

All joins are inner: rows pointing at unknown races, drivers, teams (and, for
``race_results``, circuits) drop out. The fact table is the probe side; the
dimensions are projected to the columns needed before joining, so Spark can
broadcast them when their measured size allows and falls back to a shuffle
join otherwise. Skewed keys (one driver, two teams hold a large share of the
rows) are split by adaptive execution's skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import position_points
from pitwall.plans.ingest import curated_frames
from pitwall.sources import Layer, fresh_folder, fresh_name


def calculated_race_results(
    results: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    races: DataFrame,
    places: int = 10,
) -> DataFrame:
    """Top-``places`` finishes with names, season and a ``places``-to-1 score.

    NULL positions fail the ``position <= places`` test and drop out, so the
    rows are scored finishes, not starts. Nothing is de-duplicated.
    """
    fact = results.where(F.col("position") <= places).select("race_id", "driver_id", "constructor_id", "position", "points")
    return (
        fact.join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id")
        .join(constructors.select("constructor_id", F.col("name").alias("team_name")), "constructor_id")
        .join(races.select("race_id", "race_year"), "race_id")
        .select(
            "race_year",
            "team_name",
            "driver_name",
            "position",
            "points",
            position_points("position", places).alias("calculated_points"),
        )
    )


def race_results(
    results: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
) -> DataFrame:
    """Every race entry with race, circuit, driver and team attributes (13 columns)."""
    race_info = races.select(
        "race_id", "race_year", F.col("name").alias("race_name"), F.col("race_timestamp").alias("race_date"), "circuit_id"
    ).join(circuits.select("circuit_id", F.col("location").alias("circuit_location")), "circuit_id")
    fact = results.select(
        "race_id", "driver_id", "constructor_id", "grid", "fastest_lap", F.col("time").alias("race_time"), "points", "position"
    )
    return (
        fact.join(race_info, "race_id")
        .join(
            drivers.select(
                "driver_id",
                F.col("name").alias("driver_name"),
                F.col("number").alias("driver_number"),
                F.col("nationality").alias("driver_nationality"),
            ),
            "driver_id",
        )
        .join(constructors.select("constructor_id", F.col("name").alias("team")), "constructor_id")
        .select(
            "race_year",
            "race_name",
            "race_date",
            "circuit_location",
            "driver_name",
            "driver_number",
            "driver_nationality",
            "team",
            "grid",
            "fastest_lap",
            "race_time",
            "points",
            "position",
        )
    )


def calculated_race_results_from_raw(spark: SparkSession, raw_root: str, places: int = 10) -> DataFrame:
    """The scored-finishes mart built lazily from the raw layer (nothing stored)."""
    t = curated_frames(spark, raw_root)
    return calculated_race_results(t["results"], t["drivers"], t["constructors"], t["races"], places)


def race_results_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    """The race-entry mart built lazily from the raw layer (nothing stored)."""
    t = curated_frames(spark, raw_root)
    return race_results(t["results"], t["drivers"], t["constructors"], t["races"], t["circuits"])


def _presentation(spark: SparkSession) -> Layer:
    return Layer(fresh_name("presentation"), fresh_folder(spark, "presentation")).create(spark)


def run_calculated_race_results(spark: SparkSession, raw_root: str) -> DataFrame:
    """Build and store the scored-finishes mart in a presentation database; return the stored table."""
    layer = _presentation(spark)
    layer.write(calculated_race_results_from_raw(spark, raw_root), "calculated_race_results")
    return layer.read(spark, "calculated_race_results")


def run_race_results(spark: SparkSession, raw_root: str) -> DataFrame:
    """Build and store the race-entry mart in a presentation database; return the stored table."""
    layer = _presentation(spark)
    layer.write(race_results_from_raw(spark, raw_root), "race_results")
    return layer.read(spark, "race_results")


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests to check the marts.
# Spark's date-plus-clock-time parse is restated with an explicit clock-time pattern.
RACE_START_SQL = (
    "CASE WHEN regexp_full_match(ra.time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
    "THEN strptime(CAST(ra.date AS VARCHAR) || ' ' || ra.time, '%Y-%m-%d %H:%M:%S') END"
)

CALCULATED_RACE_RESULTS_SQL = """
SELECT ra.year AS race_year,
       c.name AS team_name,
       d.forename || ' ' || d.surname AS driver_name,
       r.position,
       r.points,
       CAST(11 - r.position AS INTEGER) AS calculated_points
FROM results r
JOIN drivers d ON r.driverId = d.driverId
JOIN constructors c ON r.constructorId = c.constructorId
JOIN races ra ON r.raceId = ra.raceId
WHERE r.position <= 10
"""

RACE_RESULTS_SQL = f"""
SELECT ra.year AS race_year,
       ra.name AS race_name,
       {RACE_START_SQL} AS race_date,
       ci.location AS circuit_location,
       d.forename || ' ' || d.surname AS driver_name,
       d.number AS driver_number,
       d.nationality AS driver_nationality,
       c.name AS team,
       r.grid,
       r.fastestLap AS fastest_lap,
       r.time AS race_time,
       r.points,
       r.position
FROM results r
JOIN races ra ON r.raceId = ra.raceId
JOIN circuits ci ON ra.circuitId = ci.circuitId
JOIN drivers d ON r.driverId = d.driverId
JOIN constructors c ON r.constructorId = c.constructorId
"""
