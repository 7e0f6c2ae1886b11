"""Data-quality reports and validation of raw deliveries.

Reports size the cleanup before loading (repeats, broken references, bad
start times, namesakes, column profiles, broken classifications) and the
quarantine jobs split a delivery into rows that pass every rule and rows that
fail, each failing row carrying every reason it fails. Reference checks
pre-aggregate the fact side to distinct keys before joining, so the skewed
keys (one driver, two teams) never reach a join as millions of rows.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pitwall.functions import CLOCK_TIME, NULL_MARKER, lap_time_ms
from pitwall.plans.common import CURRENT_RESULTS_SQL, current_results, distinct_lap_times
from pitwall.plans.ingest import LAP_TIMES, RESULTS, TableSpec
from pitwall.sources import (
    FACT_TABLES,
    RAW_SCHEMAS,
    Layer,
    fresh_folder,
    fresh_name,
    read_raw,
)

# Each reference checked by the orphan report: (table, column, referenced table, referenced key).
REFERENCES = (
    ("races", "circuitId", "circuits", "circuitId"),
    ("results", "raceId", "races", "raceId"),
    ("qualifying", "raceId", "races", "raceId"),
    ("pit_stops", "raceId", "races", "raceId"),
    ("lap_times", "raceId", "races", "raceId"),
    ("results", "driverId", "drivers", "driverId"),
    ("qualifying", "driverId", "drivers", "driverId"),
    ("pit_stops", "driverId", "drivers", "driverId"),
    ("lap_times", "driverId", "drivers", "driverId"),
    ("results", "constructorId", "constructors", "constructorId"),
    ("qualifying", "constructorId", "constructors", "constructorId"),
)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def duplicate_rows(table: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows, repeated rows and the largest number of identical copies of one table."""
    copies = df.groupBy(*df.columns).count()
    return copies.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.max("count"), F.lit(0)).cast("long").alias("most_copies"),
    ).select(
        F.lit(table).alias("table_name"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "most_copies",
    )


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact repeated rows of every raw table."""
    return _union([duplicate_rows(name, df) for name, df in tables.items()])


def orphan_keys(table: str, column: str, fact: DataFrame, dim_keys: DataFrame) -> DataFrame:
    """NULL references, rows pointing at nothing and the distinct dangling values of one reference.

    The fact side is first reduced to (value, rows) - a partial-then-final
    count - so the join sees one row per distinct value.
    """
    values = fact.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    known = dim_keys.select(F.col(dim_keys.columns[0]).alias("value")).distinct().withColumn("_known", F.lit(True))
    joined = values.join(known, "value", "left")
    orphan = F.col("value").isNotNull() & F.col("_known").isNull()
    return joined.agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_values"),
    ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*")


def orphan_keys_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Referential integrity of every reference column of the raw tables."""
    return _union(
        [
            orphan_keys(t, c, tables[t].select(c), tables[ref].select(key))
            for t, c, ref, key in REFERENCES
        ]
    )


def race_start_time_check(races: DataFrame) -> DataFrame:
    """Races whose start time is missing or not an ``HH:mm:ss`` clock time."""
    time = F.col("time")
    missing = time.isNull() | (time == F.lit(NULL_MARKER))
    return races.where(missing | ~time.rlike(CLOCK_TIME)).select(
        F.col("raceId").alias("race_id"),
        F.col("year").alias("race_year"),
        "time",
        F.when(missing, F.lit("missing")).otherwise(F.lit("malformed")).alias("problem"),
    )


def normalise_person_name(text: str | None) -> str | None:
    """Compatibility-decompose, drop combining marks, lower-case and collapse white space."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(stripped.lower().split())


@F.pandas_udf(StringType())
def _normalised_names(names: pd.Series) -> pd.Series:
    return names.map(normalise_person_name)


def driver_identity_candidates(drivers: DataFrame) -> DataFrame:
    """Normalised person-names held by two or more driver ids."""
    named = drivers.where(F.col("surname").isNotNull()).select(
        "driverId",
        _normalised_names(F.concat(F.coalesce("forename", F.lit("")), F.lit(" "), F.col("surname"))).alias("norm_name"),
    )
    return _shared_names(named, "norm_name", "driverId", "driver_ids")


def constructor_namesakes(constructors: DataFrame) -> DataFrame:
    """Team names (exact text) used by more than one constructor id."""
    named = constructors.where(F.col("name").isNotNull()).select("name", "constructorId")
    return _shared_names(named, "name", "constructorId", "constructor_ids")


def _shared_names(df: DataFrame, name: str, key: str, ids: str) -> DataFrame:
    return (
        df.groupBy(name)
        .agg(F.array_sort(F.collect_set(key)).alias(ids))
        .withColumn("n", F.size(ids).cast("long"))
        .where(F.col("n") >= 2)
    )


def column_profile(table: str, df: DataFrame) -> DataFrame:
    """Rows, NULLs, exact distinct values and min/max (as text) of every column of one table.

    Rows, NULLs, minimum and maximum come from one plain aggregate. Each
    column's distinct count is its own branch that reads only that column and
    removes repeats inside each task before shuffling, so the table moves
    about once in total instead of once per column (as several distinct
    aggregates in one ``agg`` would make it).
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs += [
            F.count(c).alias(f"_n{i}"),
            F.min(c).cast("string").alias(f"_lo{i}"),
            F.max(c).cast("string").alias(f"_hi{i}"),
        ]
    wide = df.agg(*aggs)
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    (F.col("_rows") - F.col(f"_n{i}")).alias("nulls"),
                    F.col(f"_lo{i}").alias("min_value"),
                    F.col(f"_hi{i}").alias("max_value"),
                )
                for i, c in enumerate(df.columns)
            ]
        )
    ).alias("p")
    basics = wide.select(F.col("_rows").alias("rows"), per_column).select(
        "p.column_name", "rows", "p.nulls", "p.min_value", "p.max_value"
    )
    distinct = _union(
        [
            df.select(c).where(F.col(c).isNotNull()).distinct().agg(F.count(F.lit(1)).alias("distinct_values"))
            .select(F.lit(c).alias("column_name"), "distinct_values")
            for c in df.columns
        ]
    )
    return basics.join(distinct, "column_name").select(
        F.lit(table).alias("table_name"), "column_name", "rows", "nulls", "distinct_values", "min_value", "max_value"
    )


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Column profile of every raw table."""
    return _union([column_profile(name, df) for name, df in tables.items()])


def position_order_gaps(current: DataFrame) -> DataFrame:
    """Races whose finishing order is not exactly 1..entries, or without exactly one winner."""
    per_race = current.where(F.col("raceId").isNotNull()).groupBy(F.col("raceId").alias("race_id")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.min("positionOrder").alias("_min"),
        F.max("positionOrder").alias("max_order"),
        F.countDistinct("positionOrder").alias("_distinct"),
        F.count("positionOrder").alias("_counted"),
        F.count_if(F.col("position") == 1).alias("winners"),
    )
    exact = (
        (F.col("_min") == 1)
        & (F.col("max_order") == F.col("entries"))
        & (F.col("_distinct") == F.col("entries"))
        & (F.col("_counted") == F.col("entries"))
    )
    return per_race.where(~exact | (F.col("winners") != 1)).select(
        "race_id",
        "entries",
        "max_order",
        (F.col("entries") - F.col("_distinct")).alias("repeated_orders"),
        "winners",
    )


def _reasons(*rules: tuple[Column, str]) -> Column:
    """The codes of the failed rules, ascending, each once.

    The rules are put in order here, not in every row, and rows that pass all of them build no list.
    """
    failed = F.array_compact(F.array(*[F.when(cond, F.lit(code)) for cond, code in sorted(rules, key=lambda r: r[1])]))
    return F.when(reduce(Column.__or__, (cond for cond, _ in rules)), failed).otherwise(F.array().cast("array<string>"))


def _key_flag(dim: DataFrame, key: str, flag: str) -> DataFrame:
    return dim.select(F.col(key)).distinct().withColumn(flag, F.lit(True))


def flag_results(results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Distinct delivered results with ``reasons``: every rule each row fails (empty when it passes)."""
    rows = results.dropDuplicates(["resultId", "file_date"])
    joined = (
        rows.join(_key_flag(races, "raceId", "_race"), "raceId", "left")
        .join(_key_flag(drivers, "driverId", "_driver"), "driverId", "left")
        .join(_key_flag(constructors, "constructorId", "_team"), "constructorId", "left")
    )
    pos, text = F.col("position"), F.col("positionText")
    mismatch = (pos.isNotNull() & ~text.eqNullSafe(pos.cast("string"))) | (
        pos.isNull() & F.coalesce(text.rlike(r"^[0-9]+\z"), F.lit(False))
    )
    reasons = _reasons(
        (F.col("raceId").isNull(), "null_race"),
        (F.col("raceId").isNotNull() & F.col("_race").isNull(), "unknown_race"),
        (F.col("_driver").isNull(), "unknown_driver"),
        (F.col("_team").isNull(), "unknown_constructor"),
        (mismatch, "position_mismatch"),
    )
    return joined.withColumn("reasons", reasons).select(*results.columns, "reasons")


def flag_lap_times(lap_times: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Distinct delivered lap times with ``reasons``: every rule each row fails (empty when it passes)."""
    rows = lap_times.dropDuplicates(["raceId", "driverId", "lap"])
    joined = rows.join(_key_flag(races, "raceId", "_race"), "raceId", "left").join(
        _key_flag(drivers, "driverId", "_driver"), "driverId", "left"
    )
    # A column of its own, so that each text is parsed once however often the rules use it.
    joined = joined.withColumn("_parsed", lap_time_ms("time"))
    time, ms, parsed = F.col("time"), F.col("milliseconds"), F.col("_parsed")
    reasons = _reasons(
        (F.col("_race").isNull(), "unknown_race"),
        (F.col("_driver").isNull(), "unknown_driver"),
        (time.isNull() | ms.isNull(), "missing_time"),
        (time.isNotNull() & ms.isNotNull() & (parsed.isNull() | (parsed != ms)), "time_mismatch"),
        (F.col("lap") < 1, "bad_lap"),
    )
    return joined.withColumn("reasons", reasons).select(*lap_times.columns, "reasons")


def split_by_reasons(flagged: DataFrame, layer: Layer, spec: TableSpec) -> None:
    """Store passing rows as the curated table of ``spec``, and failing rows as delivered, with ``reasons``.

    The rules are checked once: both tables are written from a stored copy of the flagged rows. It is a Parquet
    table, which is written faster and takes far less room than a checkpoint of rows. Passing and failing rows have
    a folder each there, so that neither table reads the rows of the other.
    """
    spark, copy = flagged.sparkSession, fresh_folder(flagged.sparkSession, "checked")
    marked = flagged.withColumn("_failing", F.size("reasons") > 0)
    # Tasks then write to both folders at once; they would sort their rows by folder if only two files could be open.
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "3")
    try:
        marked.write.partitionBy("_failing").parquet(copy)
    finally:
        spark.conf.set(setting, before)
    checked = spark.read.schema(marked.schema).parquet(copy)
    layer.write(spec.reshape(checked.where(~F.col("_failing"))), spec.curated)
    layer.write(checked.where("_failing").drop("_failing"), f"{spec.curated}_quarantine")


def load_audit(tables: dict[str, DataFrame], races: DataFrame) -> DataFrame:
    """Per fact table and delivery: rows, exact repeats, late rows and rows of unknown races.

    Identical rows are first collapsed with their counts, so the join with
    the races sees each distinct row once.
    """
    race_dates = races.select("raceId", F.col("date").alias("_race_date"))
    audits = []
    for name in FACT_TABLES:
        df = tables[name]
        copies = df.groupBy(*df.columns).count().join(race_dates, "raceId", "left")
        late = F.col("_race_date").isNotNull() & (F.col("file_date") > F.date_add("_race_date", 7))
        audits.append(
            copies.groupBy("file_date").agg(
                F.sum("count").cast("long").alias("rows"),
                F.count(F.lit(1)).alias("_distinct"),
                F.coalesce(F.sum(F.when(late, F.col("count"))), F.lit(0)).cast("long").alias("late_rows"),
                F.coalesce(F.sum(F.when(F.col("_race_date").isNull(), F.col("count"))), F.lit(0))
                .cast("long")
                .alias("unknown_race_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                "file_date",
                "rows",
                (F.col("rows") - F.col("_distinct")).alias("repeats"),
                "late_rows",
                "unknown_race_rows",
            )
        )
    return _union(audits)


def circuit_usage(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Per circuit id used by a race: races, seasons, first and last year, and whether the id is known."""
    used = races.where(F.col("circuitId").isNotNull()).groupBy(F.col("circuitId").alias("circuit_id")).agg(
        F.count(F.lit(1)).alias("races"),
        F.countDistinct("year").alias("seasons"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    listed = circuits.select(F.col("circuitId").alias("circuit_id"), "country", F.lit(True).alias("_known"))
    return used.join(listed, "circuit_id", "left").select(
        "circuit_id",
        "races",
        "seasons",
        "first_year",
        "last_year",
        F.coalesce("_known", F.lit(False)).alias("known"),
        "country",
    )


def race_calendar_gaps(races: DataFrame) -> DataFrame:
    """Days since the previous race of the same season, in calendar order."""
    order = Window.partitionBy("year").orderBy("date", "raceId")
    return races.select(
        F.col("raceId").alias("race_id"),
        F.col("year").alias("race_year"),
        "date",
        F.datediff("date", F.lag("date").over(order)).alias("gap_days"),
    )


def _raw(spark: SparkSession, raw_root: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, raw_root, name) for name in RAW_SCHEMAS}


def results_lap_reconciliation(current: DataFrame, laps: DataFrame) -> DataFrame:
    """Official results against lap timing: laps, race time and fastest lap of every car in a race with lap times.

    One row per result; results that share race and driver each get the same laps. ``time_diff_ms`` is NULL unless
    both sources have all laps and times, and ``fastest_diff_ms`` unless both have a fastest lap.
    """
    ms = F.col("milliseconds").cast("long")
    cars = laps.groupBy("raceId", "driverId").agg(
        F.count(F.lit(1)).alias("timed_laps"), F.count(ms).alias("with_time"), F.sum(ms).alias("total"), F.min(ms).alias("fastest")
    )
    timed_races = laps.select("raceId").distinct()
    whole = (F.col("timed_laps") == F.col("laps")) & (F.col("with_time") == F.col("timed_laps"))
    return (
        current.select("resultId", "raceId", "driverId", "laps", "milliseconds", "fastestLapTime")
        .join(timed_races, "raceId", "left_semi")
        .join(cars, ["raceId", "driverId"], "left")
        .select(
            F.col("resultId").alias("result_id"),
            F.col("raceId").alias("race_id"),
            F.col("driverId").alias("driver_id"),
            F.col("laps").alias("official_laps"),
            F.coalesce("timed_laps", F.lit(0)).alias("timed_laps"),
            F.when(whole, F.col("total") - ms).alias("time_diff_ms"),
            (F.col("fastest") - lap_time_ms("fastestLapTime")).alias("fastest_diff_ms"),
        )
    )


def run_results_lap_reconciliation(spark: SparkSession, raw_root: str) -> DataFrame:
    """Where the official results and the lap times disagree, car by car."""
    return results_lap_reconciliation(current_results(spark, raw_root), distinct_lap_times(spark, raw_root))


def run_duplicate_rows_report(spark: SparkSession, raw_root: str) -> DataFrame:
    """Exact repeats in each raw table."""
    return duplicate_rows_report(_raw(spark, raw_root))


def run_orphan_keys_report(spark: SparkSession, raw_root: str) -> DataFrame:
    """Dangling references in the raw tables."""
    return orphan_keys_report(_raw(spark, raw_root))


def run_race_start_time_check(spark: SparkSession, raw_root: str) -> DataFrame:
    """Races whose start time would not load."""
    return race_start_time_check(read_raw(spark, raw_root, "races"))


def run_driver_identity_candidates(spark: SparkSession, raw_root: str) -> DataFrame:
    """Drivers sharing a normalised person-name."""
    return driver_identity_candidates(read_raw(spark, raw_root, "drivers"))


def run_constructor_namesakes(spark: SparkSession, raw_root: str) -> DataFrame:
    """Team names shared by several constructor ids."""
    return constructor_namesakes(read_raw(spark, raw_root, "constructors"))


def run_table_profile(spark: SparkSession, raw_root: str) -> DataFrame:
    """Profile of every column of every raw table."""
    return table_profile(_raw(spark, raw_root))


def run_position_order_gaps(spark: SparkSession, raw_root: str) -> DataFrame:
    """Races with a broken classification order."""
    return position_order_gaps(current_results(spark, raw_root))


def _quality_layer(spark: SparkSession) -> Layer:
    return Layer(fresh_name("curated"), fresh_folder(spark, "curated")).create(spark)


def run_results_quarantine(spark: SparkSession, raw_root: str) -> DataFrame:
    """Validate delivered results; store passing and failing rows; return the failing ones."""
    raw = _raw(spark, raw_root)
    layer = _quality_layer(spark)
    flagged = flag_results(raw["results"], raw["races"], raw["drivers"], raw["constructors"])
    split_by_reasons(flagged, layer, RESULTS)
    return layer.read(spark, "results_quarantine").select(
        F.col("resultId").alias("result_id"), "file_date", "reasons"
    )


def run_lap_times_quarantine(spark: SparkSession, raw_root: str) -> DataFrame:
    """Validate delivered lap times; store passing and failing rows; return the failing ones."""
    raw = _raw(spark, raw_root)
    layer = _quality_layer(spark)
    flagged = flag_lap_times(raw["lap_times"], raw["races"], raw["drivers"])
    split_by_reasons(flagged, layer, LAP_TIMES)
    return layer.read(spark, "laptimes_quarantine").select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap", "reasons"
    )


def run_load_audit(spark: SparkSession, raw_root: str) -> DataFrame:
    """Audit every delivery of the fact tables; append to a stored audit table and return it."""
    raw = _raw(spark, raw_root)
    layer = _quality_layer(spark)
    layer.write(load_audit(raw, raw["races"]), "load_audit", mode="append")
    return layer.read(spark, "load_audit")


def run_circuit_usage(spark: SparkSession, raw_root: str) -> DataFrame:
    """How each circuit id was used by the race calendar."""
    return circuit_usage(read_raw(spark, raw_root, "races"), read_raw(spark, raw_root, "circuits"))


def run_race_calendar_gaps(spark: SparkSession, raw_root: str) -> DataFrame:
    """Days between consecutive races of a season."""
    return race_calendar_gaps(read_raw(spark, raw_root, "races"))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
def _duplicate_sql(table: str) -> str:
    cols = ", ".join(f'"{c}"' for c in RAW_SCHEMAS[table].fieldNames())
    return f"""
SELECT '{table}' AS table_name, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, max(n) AS most_copies
FROM (SELECT count(*) AS n FROM {table} GROUP BY {cols})
"""


DUPLICATE_ROWS_REPORT_SQL = " UNION ALL ".join(_duplicate_sql(t) for t in RAW_SCHEMAS)


def _orphan_sql(table: str, column: str, ref: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name,
       count(*) FILTER (WHERE f.{column} IS NULL) AS null_rows,
       count(*) FILTER (WHERE f.{column} IS NOT NULL AND d.k IS NULL) AS orphan_rows,
       count(DISTINCT f.{column}) FILTER (WHERE f.{column} IS NOT NULL AND d.k IS NULL) AS orphan_values
FROM {table} f LEFT JOIN (SELECT DISTINCT {key} AS k FROM {ref}) d ON f.{column} = d.k
"""


ORPHAN_KEYS_REPORT_SQL = " UNION ALL ".join(_orphan_sql(*r) for r in REFERENCES)

RACE_START_TIME_CHECK_SQL = """
SELECT raceId AS race_id, year AS race_year, time,
       CASE WHEN time IS NULL OR time = '\\N' THEN 'missing' ELSE 'malformed' END AS problem
FROM races
WHERE time IS NULL OR NOT regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
"""

CONSTRUCTOR_NAMESAKES_SQL = """
SELECT name, list_sort(list(DISTINCT constructorId)) AS constructor_ids, count(DISTINCT constructorId) AS n
FROM constructors WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT constructorId) >= 2
"""

POSITION_ORDER_GAPS_SQL = f"""
WITH a AS (
  SELECT raceId AS race_id, count(*) AS entries, min(positionOrder) AS mn, max(positionOrder) AS max_order,
         count(DISTINCT positionOrder) AS d, count(positionOrder) AS c,
         count(*) FILTER (WHERE position = 1) AS winners
  FROM ({CURRENT_RESULTS_SQL}) WHERE raceId IS NOT NULL GROUP BY raceId
)
SELECT race_id, entries, max_order, entries - d AS repeated_orders, winners FROM a
WHERE NOT (mn = 1 AND max_order = entries AND d = entries AND c = entries) OR winners <> 1
"""

_RESULT_REASONS_SQL = """
list_sort(list_distinct([
  CASE WHEN r.raceId IS NULL THEN 'null_race' END,
  CASE WHEN r.raceId IS NOT NULL AND ra.raceId IS NULL THEN 'unknown_race' END,
  CASE WHEN d.driverId IS NULL THEN 'unknown_driver' END,
  CASE WHEN c.constructorId IS NULL THEN 'unknown_constructor' END,
  CASE WHEN (r.position IS NOT NULL AND r.positionText IS DISTINCT FROM CAST(r.position AS VARCHAR))
         OR (r.position IS NULL AND coalesce(regexp_full_match(r.positionText, '[0-9]+'), false))
       THEN 'position_mismatch' END
]))
"""

RESULTS_QUARANTINE_SQL = f"""
WITH r AS (SELECT DISTINCT ON (resultId, file_date) * FROM results),
f AS (
  SELECT r.resultId AS result_id, r.file_date, {_RESULT_REASONS_SQL} AS reasons
  FROM r LEFT JOIN races ra ON r.raceId = ra.raceId
  LEFT JOIN drivers d ON r.driverId = d.driverId
  LEFT JOIN constructors c ON r.constructorId = c.constructorId
)
SELECT * FROM f WHERE len(reasons) > 0
"""

LAP_TIMES_QUARANTINE_SQL = """
WITH l AS (SELECT DISTINCT ON (raceId, driverId, lap) * FROM lap_times),
p AS (
  SELECT l.*, ra.raceId AS known_race, d.driverId AS known_driver,
         CASE WHEN regexp_full_match(l.time, '[0-9]+:[0-5][0-9]\\.[0-9]{3}') THEN
           CAST(split_part(l.time, ':', 1) AS BIGINT) * 60000
           + CAST(split_part(split_part(l.time, ':', 2), '.', 1) AS BIGINT) * 1000
           + CAST(split_part(l.time, '.', 2) AS BIGINT) END AS parsed
  FROM l LEFT JOIN races ra ON l.raceId = ra.raceId LEFT JOIN drivers d ON l.driverId = d.driverId
),
f AS (
  SELECT raceId AS race_id, driverId AS driver_id, lap, list_sort(list_distinct([
    CASE WHEN known_race IS NULL THEN 'unknown_race' END,
    CASE WHEN known_driver IS NULL THEN 'unknown_driver' END,
    CASE WHEN time IS NULL OR milliseconds IS NULL THEN 'missing_time' END,
    CASE WHEN time IS NOT NULL AND milliseconds IS NOT NULL AND (parsed IS NULL OR parsed <> milliseconds)
         THEN 'time_mismatch' END,
    CASE WHEN lap < 1 THEN 'bad_lap' END
  ])) AS reasons
  FROM p
)
SELECT * FROM f WHERE len(reasons) > 0
"""


def _audit_sql(table: str) -> str:
    cols = ", ".join(f'"{c}"' for c in RAW_SCHEMAS[table].fieldNames())
    return f"""
SELECT '{table}' AS table_name, g.file_date, CAST(sum(g.n) AS BIGINT) AS rows,
       CAST(sum(g.n) - count(*) AS BIGINT) AS repeats,
       CAST(coalesce(sum(g.n) FILTER (WHERE ra.date IS NOT NULL AND g.file_date > ra.date + 7), 0) AS BIGINT) AS late_rows,
       CAST(coalesce(sum(g.n) FILTER (WHERE ra.raceId IS NULL), 0) AS BIGINT) AS unknown_race_rows
FROM (SELECT {cols}, count(*) AS n FROM {table} GROUP BY {cols}) g
LEFT JOIN races ra ON g.raceId = ra.raceId
GROUP BY g.file_date
"""


LOAD_AUDIT_SQL = " UNION ALL ".join(_audit_sql(t) for t in FACT_TABLES)

CIRCUIT_USAGE_SQL = """
SELECT r.circuitId AS circuit_id, count(*) AS races, count(DISTINCT r.year) AS seasons,
       min(r.year) AS first_year, max(r.year) AS last_year, any_value(c.circuitId) IS NOT NULL AS known,
       any_value(c.country) AS country
FROM races r LEFT JOIN circuits c ON r.circuitId = c.circuitId
WHERE r.circuitId IS NOT NULL GROUP BY r.circuitId
"""

RACE_CALENDAR_GAPS_SQL = """
SELECT raceId AS race_id, year AS race_year, date,
       CAST(date - lag(date) OVER (PARTITION BY year ORDER BY date, raceId) AS INTEGER) AS gap_days
FROM races
"""

RESULTS_LAP_RECONCILIATION_SQL = f"""
WITH l AS (SELECT DISTINCT raceId, driverId, lap, milliseconds AS ms FROM lap_times),
c AS (SELECT raceId, driverId, count(*) AS n, count(ms) AS timed, sum(ms) AS total, min(ms) AS fastest FROM l GROUP BY raceId, driverId)
SELECT r.resultId AS result_id, r.raceId AS race_id, r.driverId AS driver_id, r.laps AS official_laps, coalesce(c.n, 0) AS timed_laps,
       CASE WHEN c.n = r.laps AND c.timed = c.n THEN CAST(c.total AS BIGINT) - r.milliseconds END AS time_diff_ms,
       c.fastest - CASE WHEN regexp_full_match(fastestLapTime, '[0-9]+:[0-5][0-9]\\.[0-9]{{3}}')
         THEN CAST(split_part(fastestLapTime, ':', 1) AS BIGINT) * 60000
              + CAST(replace(split_part(fastestLapTime, ':', 2), '.', '') AS BIGINT) END AS fastest_diff_ms
FROM ({CURRENT_RESULTS_SQL}) r LEFT JOIN c ON r.raceId = c.raceId AND r.driverId = c.driverId
WHERE r.raceId IN (SELECT raceId FROM l)
"""
