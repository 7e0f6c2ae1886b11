"""The basic operations the loads and analyses are made of, each runnable on its own.

Reads, sinks, projections, filters, joins, aggregations, windows, sorts and
column functions, each applied to the raw tables the way the jobs apply it.
Where an operation is a single Spark call it is written here as that call,
so each function doubles as a worked example and as a check that the
operation behaves as the jobs rely on (NULL handling, types, ordering).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import count_where, full_name, load_time, position_points, start_timestamp
from pitwall.operators import rank_by, top_ranked
from pitwall.plans.dominance import dominant_drivers_ranking, dominant_teams_ranking
from pitwall.plans.marts import (
    CALCULATED_RACE_RESULTS_SQL,
    RACE_RESULTS_SQL,
    RACE_START_SQL,
    calculated_race_results_from_raw,
    race_results_from_raw,
)
from pitwall.sources import (
    RAW_SCHEMAS,
    Layer,
    create_table_as,
    fresh_folder,
    fresh_name,
    raw_path,
    read_csv_typed,
    read_raw,
    write_overwrite,
    write_partitioned,
)

DEFAULT_SEASON = 2020


def _layer(spark: SparkSession, label: str) -> Layer:
    return Layer(fresh_name(label), fresh_folder(spark, label)).create(spark)


# Scans and sinks ------------------------------------------------------------------------------


def scan_csv_typed(spark: SparkSession, raw_root: str) -> DataFrame:
    """Results written as CSV with a header, then read back against the declared schema."""
    folder = fresh_folder(spark, "results-csv")
    read_raw(spark, raw_root, "results").write.option("header", True).csv(folder)
    return read_csv_typed(spark, folder, RAW_SCHEMAS["results"])


def scan_parquet_path(spark: SparkSession, raw_root: str) -> DataFrame:
    """Results read by path; the schema comes from the Parquet footers."""
    return spark.read.parquet(raw_path(raw_root, "results"))


def scan_parquet_partitioned(spark: SparkSession, raw_root: str) -> DataFrame:
    """Races written one folder per season, read back with the season recovered from the folder names."""
    folder = fresh_folder(spark, "races-by-year")
    read_raw(spark, raw_root, "races").write.partitionBy("year").parquet(folder)
    return spark.read.parquet(folder)


def scan_catalog_table(spark: SparkSession, raw_root: str) -> DataFrame:
    """Drivers stored as a catalog table, read back by qualified name."""
    layer = _layer(spark, "catalog")
    write_overwrite(read_raw(spark, raw_root, "drivers"), layer, "drivers")
    return spark.table(layer.qualified("drivers"))


def sink_table_overwrite(spark: SparkSession, raw_root: str) -> DataFrame:
    """Constructors stored twice with overwrite: the second write replaces the first."""
    layer = _layer(spark, "overwrite")
    rows = read_raw(spark, raw_root, "constructors")
    write_overwrite(rows, layer, "constructors")
    write_overwrite(rows, layer, "constructors")
    return layer.read(spark, "constructors")


def sink_table_partitioned(spark: SparkSession, raw_root: str) -> DataFrame:
    """Pit stops stored twice, one folder per stop number; every partition is replaced."""
    layer = _layer(spark, "partitioned")
    rows = read_raw(spark, raw_root, "pit_stops")
    write_partitioned(rows, layer, "pitstops", ["stop"])
    write_partitioned(rows, layer, "pitstops", ["stop"])
    return layer.read(spark, "pitstops")


def sink_ctas(spark: SparkSession, raw_root: str) -> DataFrame:
    """The scored-finishes mart created as a new table (creation fails if the table exists)."""
    layer = _layer(spark, "ctas")
    create_table_as(calculated_race_results_from_raw(spark, raw_root), layer, "calculated_race_results")
    return layer.read(spark, "calculated_race_results")


def sink_database_location(spark: SparkSession, raw_root: str) -> DataFrame:
    """A database created at a root location; circuits stored in it land under that root."""
    root = fresh_folder(spark, "database")
    layer = Layer(fresh_name("located"), root)
    layer.create(spark)
    layer.create(spark)  # creating an existing database again is a no-op
    write_overwrite(read_raw(spark, raw_root, "circuits"), layer, "circuits")
    return spark.read.parquet(layer.path("circuits"))


# Projections and filters ----------------------------------------------------------------------


def project_drop(spark: SparkSession, raw_root: str) -> DataFrame:
    """Circuits without the url column."""
    return read_raw(spark, raw_root, "circuits").drop("url")


def project_rename(spark: SparkSession, raw_root: str) -> DataFrame:
    """Lap times with snake-case key names."""
    return read_raw(spark, raw_root, "lap_times").withColumnsRenamed({"raceId": "race_id", "driverId": "driver_id"})


def project_derive(spark: SparkSession, raw_root: str) -> DataFrame:
    """Races with the start timestamp appended."""
    return read_raw(spark, raw_root, "races").withColumns({"race_timestamp": start_timestamp("date", "time")})


def project_select(spark: SparkSession, raw_root: str) -> DataFrame:
    """Table-qualified result columns picked, ordered and renamed."""
    r = read_raw(spark, raw_root, "results").alias("r")
    return r.select(
        F.col("r.resultId").alias("result_id"),
        F.col("r.raceId").alias("race_id"),
        F.col("r.driverId").alias("driver_id"),
        F.col("r.position").alias("position"),
        F.col("r.points").alias("points"),
    )


def filter_comparison(spark: SparkSession, raw_root: str) -> DataFrame:
    """Results with position 10 or better; NULL positions fail the test."""
    return read_raw(spark, raw_root, "results").where(F.col("position") <= 10)


def filter_parameter(spark: SparkSession, raw_root: str, year: int = DEFAULT_SEASON) -> DataFrame:
    """Race entries of one season chosen at run time."""
    return race_results_from_raw(spark, raw_root).where(F.col("race_year") == F.lit(int(year)))


# Joins ----------------------------------------------------------------------------------------


def join_inner_equi(spark: SparkSession, raw_root: str) -> DataFrame:
    """Races with their circuit's location; races at unknown circuits drop out."""
    circuits = read_raw(spark, raw_root, "circuits").select("circuitId", "location", "country")
    return read_raw(spark, raw_root, "races").select("raceId", "year", "circuitId").join(circuits, "circuitId", "inner")


def join_star(spark: SparkSession, raw_root: str) -> DataFrame:
    """Results joined to their driver, team and race."""
    results = read_raw(spark, raw_root, "results").select("resultId", "raceId", "driverId", "constructorId", "points")
    drivers = read_raw(spark, raw_root, "drivers").select("driverId", "surname")
    teams = read_raw(spark, raw_root, "constructors").select("constructorId", F.col("name").alias("team"))
    races = read_raw(spark, raw_root, "races").select("raceId", "year")
    return results.join(drivers, "driverId").join(teams, "constructorId").join(races, "raceId")


def join_snowflake(spark: SparkSession, raw_root: str) -> DataFrame:
    """The race-entry mart: results joined to races, circuits (through races), drivers and teams."""
    return race_results_from_raw(spark, raw_root)


def join_semi_in(spark: SparkSession, raw_root: str, more_than: int = 50, top_n: int = 10) -> DataFrame:
    """Scored finishes of the drivers ranked ``top_n`` or better (a semi join on the name)."""
    scored = calculated_race_results_from_raw(spark, raw_root)
    leaders = dominant_drivers_ranking(scored, more_than).where(F.col("driver_rank") <= top_n).select("driver_name")
    return scored.join(leaders, "driver_name", "left_semi")


# Aggregations ---------------------------------------------------------------------------------


def agg_count_sum_avg(spark: SparkSession, raw_root: str) -> DataFrame:
    """Scored finishes, total and mean uniform score per team."""
    return calculated_race_results_from_raw(spark, raw_root).groupBy("team_name").agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").alias("total_points"),
        F.avg("calculated_points").alias("avg_points"),
    )


def agg_multi_key(spark: SparkSession, raw_root: str) -> DataFrame:
    """The same measures per season and team."""
    return calculated_race_results_from_raw(spark, raw_root).groupBy("race_year", "team_name").agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").alias("total_points"),
        F.avg("calculated_points").alias("avg_points"),
    )


def agg_sum_float(spark: SparkSession, raw_root: str) -> DataFrame:
    """Awarded (float) points summed as double per season and team."""
    return race_results_from_raw(spark, raw_root).groupBy("race_year", "team").agg(F.sum("points").alias("total_points"))


def agg_conditional_count(spark: SparkSession, raw_root: str) -> DataFrame:
    """Wins (position 1) per season and driver name; 0 when none."""
    return race_results_from_raw(spark, raw_root).groupBy("race_year", "driver_name").agg(
        count_where(F.col("position") == 1).alias("wins")
    )


def agg_having(spark: SparkSession, raw_root: str, more_than: int = 50) -> DataFrame:
    """Drivers with more than ``more_than`` scored finishes (the count filtered after grouping)."""
    return (
        calculated_race_results_from_raw(spark, raw_root)
        .groupBy("driver_name")
        .agg(F.count(F.lit(1)).alias("total_races"))
        .where(F.col("total_races") > more_than)
    )


# Windows, sorts, top-k ------------------------------------------------------------------------


def window_rank_global(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every team ranked by mean uniform score (ties share a rank and leave a gap)."""
    return dominant_teams_ranking(calculated_race_results_from_raw(spark, raw_root), more_than=0)


def window_rank_partitioned(spark: SparkSession, raw_root: str) -> DataFrame:
    """Teams ranked within each season by points, then wins."""
    totals = race_results_from_raw(spark, raw_root).groupBy("race_year", "team").agg(
        F.sum("points").alias("total_points"), count_where(F.col("position") == 1).alias("wins")
    )
    return rank_by(totals, [F.round("total_points", 6), "wins"], partition_by=["race_year"])


def sort_desc(spark: SparkSession, raw_root: str) -> DataFrame:
    """Scored finishes, newest season first."""
    return calculated_race_results_from_raw(spark, raw_root).orderBy(F.desc("race_year"))


def sort_multi_key(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per-season team measures, season ascending then mean score descending."""
    return agg_multi_key(spark, raw_root).orderBy(F.asc("race_year"), F.desc("avg_points"))


def topk_with_ties(spark: SparkSession, raw_root: str, k: int = 5) -> DataFrame:
    """Teams ranked ``k`` or better; ties at the edge are all kept."""
    return top_ranked(agg_count_sum_avg(spark, raw_root), ["avg_points"], k, name="team_rank")


# Column functions -----------------------------------------------------------------------------


def fn_concat(spark: SparkSession, raw_root: str) -> DataFrame:
    """Driver full names: forename, a space, surname; NULL when either part is NULL."""
    return read_raw(spark, raw_root, "drivers").select("driverId", full_name("forename", "surname").alias("name"))


def fn_compose_timestamp(spark: SparkSession, raw_root: str) -> DataFrame:
    """Race start timestamps from the date and an HH:mm:ss time; NULL when the time does not parse."""
    return read_raw(spark, raw_root, "races").select("raceId", start_timestamp("date", "time").alias("race_timestamp"))


def fn_ingestion_timestamp(spark: SparkSession, raw_root: str, at: _dt.datetime | None = None) -> DataFrame:
    """Circuits stamped with one load time for the whole run."""
    return read_raw(spark, raw_root, "circuits").withColumn("ingestion_date", load_time(at))


def fn_position_points(spark: SparkSession, raw_root: str) -> DataFrame:
    """The uniform score of every result: 11 - position (NULL for unclassified cars)."""
    results = read_raw(spark, raw_root, "results")
    return results.select("resultId", position_points("position").alias("calculated_points"))


def fn_conditional(spark: SparkSession, raw_root: str) -> DataFrame:
    """True for winners, NULL (not false) for everyone else."""
    return read_raw(spark, raw_root, "results").select(
        "resultId", F.when(F.col("position") == 1, F.lit(True)).alias("won")
    )


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
_TEAM_MEASURES_SQL = f"""
SELECT team_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM ({CALCULATED_RACE_RESULTS_SQL}) GROUP BY team_name
"""
_SEASON_TEAM_MEASURES_SQL = f"""
SELECT race_year, team_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM ({CALCULATED_RACE_RESULTS_SQL}) GROUP BY race_year, team_name
"""
_RANKED_TEAMS_SQL = (
    f"SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS team_rank FROM ({_TEAM_MEASURES_SQL})"
)

SCAN_CSV_TYPED_SQL = "SELECT * FROM results"

SCAN_PARQUET_PATH_SQL = "SELECT * FROM results"

SCAN_PARQUET_PARTITIONED_SQL = 'SELECT raceId, round, circuitId, name, date, "time", url, year FROM races'

SCAN_CATALOG_TABLE_SQL = "SELECT * FROM drivers"

SINK_TABLE_OVERWRITE_SQL = "SELECT * FROM constructors"

SINK_TABLE_PARTITIONED_SQL = (
    'SELECT raceId, driverId, lap, "time", duration, milliseconds, file_date, stop FROM pit_stops'
)

SINK_CTAS_SQL = CALCULATED_RACE_RESULTS_SQL

SINK_DATABASE_LOCATION_SQL = "SELECT * FROM circuits"

PROJECT_DROP_SQL = "SELECT * EXCLUDE (url) FROM circuits"

PROJECT_RENAME_SQL = (
    'SELECT raceId AS race_id, driverId AS driver_id, lap, position, "time", milliseconds, file_date '
    "FROM lap_times"
)

PROJECT_DERIVE_SQL = f"SELECT ra.*, {RACE_START_SQL} AS race_timestamp FROM races ra"

PROJECT_SELECT_SQL = (
    "SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, position, points FROM results"
)

FILTER_COMPARISON_SQL = "SELECT * FROM results WHERE position <= 10"

FILTER_PARAMETER_SQL = f"SELECT * FROM ({RACE_RESULTS_SQL}) WHERE race_year = {DEFAULT_SEASON}"

JOIN_INNER_EQUI_SQL = (
    "SELECT r.circuitId, r.raceId, r.year, c.location, c.country FROM races r "
    "JOIN circuits c ON r.circuitId = c.circuitId"
)

JOIN_STAR_SQL = (
    "SELECT r.raceId, r.constructorId, r.driverId, r.resultId, r.points, d.surname, c.name AS team, ra.year "
    "FROM results r JOIN drivers d ON r.driverId = d.driverId "
    "JOIN constructors c ON r.constructorId = c.constructorId JOIN races ra ON r.raceId = ra.raceId"
)

JOIN_SNOWFLAKE_SQL = RACE_RESULTS_SQL

JOIN_SEMI_IN_SQL = f"""
WITH m AS ({CALCULATED_RACE_RESULTS_SQL}),
g AS (SELECT driver_name, avg(calculated_points) AS a FROM m GROUP BY driver_name HAVING count(*) > 50),
r AS (SELECT driver_name, rank() OVER (ORDER BY a DESC) AS k FROM g)
SELECT driver_name, race_year, team_name, position, points, calculated_points FROM m
WHERE driver_name IN (SELECT driver_name FROM r WHERE k <= 10)
"""

AGG_COUNT_SUM_AVG_SQL = _TEAM_MEASURES_SQL

AGG_MULTI_KEY_SQL = _SEASON_TEAM_MEASURES_SQL

AGG_SUM_FLOAT_SQL = (
    f"SELECT race_year, team, CAST(sum(points) AS DOUBLE) AS total_points "
    f"FROM ({RACE_RESULTS_SQL}) GROUP BY 1, 2"
)

AGG_CONDITIONAL_COUNT_SQL = (
    f"SELECT race_year, driver_name, count(*) FILTER (WHERE position = 1) AS wins "
    f"FROM ({RACE_RESULTS_SQL}) GROUP BY 1, 2"
)

AGG_HAVING_SQL = (
    f"SELECT driver_name, count(*) AS total_races FROM ({CALCULATED_RACE_RESULTS_SQL}) "
    f"GROUP BY driver_name HAVING count(*) > 50"
)

WINDOW_RANK_GLOBAL_SQL = _RANKED_TEAMS_SQL

WINDOW_RANK_PARTITIONED_SQL = f"""
WITH g AS (SELECT race_year, team, CAST(sum(points) AS DOUBLE) AS total_points,
                  count(*) FILTER (WHERE position = 1) AS wins FROM ({RACE_RESULTS_SQL}) GROUP BY 1, 2)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS INTEGER) AS rank FROM g
"""

SORT_DESC_SQL = f"SELECT * FROM ({CALCULATED_RACE_RESULTS_SQL}) ORDER BY race_year DESC"

SORT_MULTI_KEY_SQL = f"SELECT * FROM ({_SEASON_TEAM_MEASURES_SQL}) ORDER BY race_year ASC, avg_points DESC"

TOPK_WITH_TIES_SQL = f"SELECT * FROM ({_RANKED_TEAMS_SQL}) WHERE team_rank <= 5"

FN_CONCAT_SQL = "SELECT driverId, forename || ' ' || surname AS name FROM drivers"

FN_COMPOSE_TIMESTAMP_SQL = f"SELECT ra.raceId, {RACE_START_SQL} AS race_timestamp FROM races ra"

FN_POSITION_POINTS_SQL = "SELECT resultId, CAST(11 - position AS INTEGER) AS calculated_points FROM results"

FN_CONDITIONAL_SQL = "SELECT resultId, CASE WHEN position = 1 THEN true END AS won FROM results"
