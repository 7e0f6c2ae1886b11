"""Declared schemas of the raw deliveries.

Raw files are never schema-inferred: each entity has one fixed schema whose
column names and types are those of the source (camelCase). The four fact
tables also carry ``file_date``, the day of the delivery that brought the row.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_S, _I, _L, _D, _F, _DATE = StringType(), IntegerType(), LongType(), DoubleType(), FloatType(), DateType()

CIRCUITS = _schema(
    ("circuitId", _L), ("circuitRef", _S), ("name", _S), ("location", _S), ("country", _S),
    ("lat", _D), ("lng", _D), ("alt", _I), ("url", _S),
)

RACES = _schema(
    ("raceId", _L), ("year", _I), ("round", _I), ("circuitId", _L), ("name", _S),
    ("date", _DATE), ("time", _S), ("url", _S),
)

CONSTRUCTORS = _schema(
    ("constructorId", _L), ("constructorRef", _S), ("name", _S), ("nationality", _S), ("url", _S),
)

DRIVERS = _schema(
    ("driverId", _L), ("driverRef", _S), ("number", _I), ("code", _S), ("forename", _S),
    ("surname", _S), ("dob", _DATE), ("nationality", _S), ("url", _S),
)

RESULTS = _schema(
    ("resultId", _L), ("raceId", _L), ("driverId", _L), ("constructorId", _L), ("number", _I),
    ("grid", _I), ("position", _I), ("positionText", _S), ("positionOrder", _I), ("points", _F),
    ("laps", _I), ("time", _S), ("milliseconds", _I), ("fastestLap", _I), ("rank", _I),
    ("fastestLapTime", _S), ("fastestLapSpeed", _F), ("statusId", _S), ("file_date", _DATE),
)

PIT_STOPS = _schema(
    ("raceId", _L), ("driverId", _L), ("stop", _S), ("lap", _I), ("time", _S), ("duration", _S),
    ("milliseconds", _I), ("file_date", _DATE),
)

LAP_TIMES = _schema(
    ("raceId", _L), ("driverId", _L), ("lap", _I), ("position", _I), ("time", _S),
    ("milliseconds", _I), ("file_date", _DATE),
)

QUALIFYING = _schema(
    ("qualifyId", _L), ("raceId", _L), ("driverId", _L), ("constructorId", _L), ("number", _I),
    ("position", _I), ("q1", _S), ("q2", _S), ("q3", _S), ("file_date", _DATE),
)

# Raw table name -> declared schema, in load order.
RAW_SCHEMAS: dict[str, StructType] = {
    "circuits": CIRCUITS,
    "races": RACES,
    "constructors": CONSTRUCTORS,
    "drivers": DRIVERS,
    "results": RESULTS,
    "pit_stops": PIT_STOPS,
    "lap_times": LAP_TIMES,
    "qualifying": QUALIFYING,
}

FACT_TABLES = ("results", "qualifying", "pit_stops", "lap_times")
