"""Ingestion: raw deliveries into the curated layer.

Each entity has one :class:`TableSpec` - raw name, curated name, output
columns (renames to snake case and derived columns, in stored order) and
partition keys. One loader applies any spec: read with the declared schema,
reshape in a single ``select``, stamp the load time, replace the stored table
and read it back. Nothing is filtered, de-duplicated, trimmed or re-cased:
the curated layer keeps every delivered row so later jobs decide how to treat
repeats and corrections.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import full_name, load_time, start_timestamp
from pitwall.sources import Layer, fresh_folder, fresh_name, read_raw

# A column source: a raw column name, or a function building the column.
Source = str | Callable[[], Column]


@dataclass(frozen=True)
class TableSpec:
    """How one raw entity becomes one curated table."""

    raw: str
    curated: str
    columns: tuple[tuple[str, Source], ...]
    partition_by: tuple[str, ...] = ()

    def reshape(self, raw: DataFrame, ingested_at: _dt.datetime | None = None) -> DataFrame:
        """The curated rows, in stored column order, without writing them."""
        cols = {name: F.col(src) if isinstance(src, str) else src() for name, src in self.columns}
        cols["ingestion_date"] = load_time(ingested_at)
        # A partition column is stored last; keep the in-memory frame in the same order.
        order = [n for n in cols if n not in self.partition_by] + list(self.partition_by)
        return raw.select(*[cols[n].alias(n) for n in order])


CIRCUITS = TableSpec(
    raw="circuits",
    curated="circuits",
    columns=(
        ("circuit_id", "circuitId"),
        ("circuit_ref", "circuitRef"),
        ("name", "name"),
        ("location", "location"),
        ("country", "country"),
        ("latitude", "lat"),
        ("longitude", "lng"),
        ("altitude", "alt"),
    ),
)

RACES = TableSpec(
    raw="races",
    curated="races",
    columns=(
        ("race_id", "raceId"),
        ("round", "round"),
        ("circuit_id", "circuitId"),
        ("name", "name"),
        ("race_timestamp", lambda: start_timestamp("date", "time")),
        ("race_year", "year"),
    ),
    partition_by=("race_year",),
)

CONSTRUCTORS = TableSpec(
    raw="constructors",
    curated="constructors",
    columns=(
        ("constructor_id", "constructorId"),
        ("constructor_ref", "constructorRef"),
        ("name", "name"),
        ("nationality", "nationality"),
    ),
)

DRIVERS = TableSpec(
    raw="drivers",
    curated="drivers",
    columns=(
        ("driver_id", "driverId"),
        ("driver_ref", "driverRef"),
        ("number", "number"),
        ("code", "code"),
        ("dob", "dob"),
        ("nationality", "nationality"),
        ("name", lambda: full_name("forename", "surname")),
    ),
)

RESULTS = TableSpec(
    raw="results",
    curated="results",
    columns=(
        ("result_id", "resultId"),
        ("driver_id", "driverId"),
        ("constructor_id", "constructorId"),
        ("number", "number"),
        ("grid", "grid"),
        ("position", "position"),
        ("position_text", "positionText"),
        ("position_order", "positionOrder"),
        ("points", "points"),
        ("laps", "laps"),
        ("time", "time"),
        ("milliseconds", "milliseconds"),
        ("fastest_lap", "fastestLap"),
        ("rank", "rank"),
        ("fastest_lap_time", "fastestLapTime"),
        ("fastest_lap_speed", "fastestLapSpeed"),
        ("statusId", "statusId"),
        ("file_date", "file_date"),
        ("race_id", "raceId"),
    ),
    partition_by=("race_id",),
)

PIT_STOPS = TableSpec(
    raw="pit_stops",
    curated="pitstops",
    columns=(
        ("race_id", "raceId"),
        ("driver_id", "driverId"),
        ("stop", "stop"),
        ("lap", "lap"),
        ("time", "time"),
        ("duration", "duration"),
        ("milliseconds", "milliseconds"),
        ("file_date", "file_date"),
    ),
)

LAP_TIMES = TableSpec(
    raw="lap_times",
    curated="laptimes",
    columns=(
        ("race_id", "raceId"),
        ("driver_id", "driverId"),
        ("lap", "lap"),
        ("position", "position"),
        ("time", "time"),
        ("milliseconds", "milliseconds"),
        ("file_date", "file_date"),
    ),
)

QUALIFYING = TableSpec(
    raw="qualifying",
    curated="qualifying",
    columns=(
        ("qualify_id", "qualifyId"),
        ("race_id", "raceId"),
        ("driver_id", "driverId"),
        ("constructor_id", "constructorId"),
        ("number", "number"),
        ("position", "position"),
        ("q1", "q1"),
        ("q2", "q2"),
        ("q3", "q3"),
        ("file_date", "file_date"),
    ),
)

# Every spec, in load order.
SPECS: dict[str, TableSpec] = {
    s.raw: s for s in (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
}


def curated_frames(
    spark: SparkSession, raw_root: str, ingested_at: _dt.datetime | None = None, fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """The eight curated tables, reshaped lazily from the raw layer, keyed by curated name."""
    return {
        spec.curated: spec.reshape(read_raw(spark, raw_root, spec.raw, fmt), ingested_at) for spec in SPECS.values()
    }


def ingest_table(
    spark: SparkSession,
    raw_root: str,
    spec: TableSpec,
    curated: Layer,
    ingested_at: _dt.datetime | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Load one raw table into the curated layer, replacing it, and read it back."""
    rows = spec.reshape(read_raw(spark, raw_root, spec.raw, fmt), ingested_at)
    curated.write(rows, spec.curated, partition_by=spec.partition_by)
    return curated.read(spark, spec.curated)


def _run(spark: SparkSession, raw_root: str, raw_name: str) -> DataFrame:
    layer = Layer(fresh_name("curated"), fresh_folder(spark, "curated")).create(spark)
    return ingest_table(spark, raw_root, SPECS[raw_name], layer)


def run_ingest_circuits(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load circuits: snake-case names, ``url`` dropped, load timestamp added."""
    return _run(spark, raw_root, "circuits")


def run_ingest_races(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load races: date and start time become ``race_timestamp``; one folder per season."""
    return _run(spark, raw_root, "races")


def run_ingest_constructors(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load constructors: snake-case names, ``url`` dropped, load timestamp added."""
    return _run(spark, raw_root, "constructors")


def run_ingest_drivers(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load drivers: forename and surname become one ``name``."""
    return _run(spark, raw_root, "drivers")


def run_ingest_results(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load results: snake-case names; one folder per race."""
    return _run(spark, raw_root, "results")


def run_ingest_pit_stops(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load pit stops into the ``pitstops`` table; no text is parsed."""
    return _run(spark, raw_root, "pit_stops")


def run_ingest_lap_times(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load lap times into the ``laptimes`` table."""
    return _run(spark, raw_root, "lap_times")


def run_ingest_qualifying(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load qualifying; the session times stay text."""
    return _run(spark, raw_root, "qualifying")
