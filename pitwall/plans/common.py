"""Inputs shared by the analyses: current results and the race calendar.

"Current" results are the deliveries reduced to one row per ``resultId``,
the version with the greatest ``file_date``: corrections replace earlier
versions and exact repeats count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import distinct_rows, latest_versions
from pitwall.sources import read_raw


def current_results(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw results at their latest version per ``resultId``."""
    return latest_versions(read_raw(spark, raw_root, "results"), ["resultId"])


def current_qualifying(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw qualifying at its latest version per ``qualifyId``."""
    return latest_versions(read_raw(spark, raw_root, "qualifying"), ["qualifyId"])


def race_calendar(spark: SparkSession, raw_root: str) -> DataFrame:
    """``raceId, race_year, date, round, circuitId`` of every race."""
    return read_raw(spark, raw_root, "races").select(
        "raceId", F.col("year").alias("race_year"), "date", "round", "circuitId"
    )


def results_in_known_races(spark: SparkSession, raw_root: str) -> DataFrame:
    """Current results joined to their race (season, date, circuit); unknown or NULL races drop out."""
    return current_results(spark, raw_root).join(race_calendar(spark, raw_root), "raceId")


def distinct_lap_times(spark: SparkSession, raw_root: str) -> DataFrame:
    """Lap times with exact repeats once (rows equal in race, driver and lap are copies)."""
    return distinct_rows(read_raw(spark, raw_root, "lap_times"), ["raceId", "driverId", "lap"])


def distinct_pit_stops(spark: SparkSession, raw_root: str) -> DataFrame:
    """Pit stops with exact repeats once (rows equal in race, driver and stop are copies)."""
    return distinct_rows(read_raw(spark, raw_root, "pit_stops"), ["raceId", "driverId", "stop"])


# Reference SQL fragments (DuckDB dialect) for the same inputs.
CURRENT_RESULTS_SQL = (
    "SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1"
)
CURRENT_QUALIFYING_SQL = (
    "SELECT * FROM qualifying QUALIFY row_number() OVER (PARTITION BY qualifyId ORDER BY file_date DESC) = 1"
)
KNOWN_RESULTS_SQL = (
    f"SELECT cur.*, ra.year AS race_year, ra.date AS race_date, ra.circuitId AS race_circuit "
    f"FROM ({CURRENT_RESULTS_SQL}) cur JOIN races ra ON cur.raceId = ra.raceId"
)
