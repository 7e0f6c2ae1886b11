"""Compare a Spark result with reference SQL run by DuckDB over the same raw tables."""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter
from pathlib import Path

import duckdb

RAW_TABLES = ("circuits", "races", "constructors", "drivers", "results", "qualifying", "pit_stops", "lap_times")


def duck(raw_root: str | Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{Path(raw_root) / name}.parquet')")
    return con


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) if abs(value) < 1e12 else float(f"{value:.{digits}g}")
    if isinstance(value, _dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist(), digits)
    return value


def spark_rows(df, digits: int = 6) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in row) for row in df.collect()]


def duck_rows(con, sql: str, digits: int = 6) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v, digits) for v in row) for row in rel.fetchall()]


def assert_same_rows(df, con, sql: str, digits: int = 6, ordered_by: tuple[str, ...] = ()) -> int:
    """Spark rows equal DuckDB rows as multisets (and columns match by name and order)."""
    cols, expected = duck_rows(con, sql, digits)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = spark_rows(df, digits)
    if Counter(got) != Counter(expected):
        missing = list((Counter(expected) - Counter(got)).elements())[:5]
        extra = list((Counter(got) - Counter(expected)).elements())[:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; missing {missing}; unexpected {extra}")
    places = [cols.index(c) for c in ordered_by]
    assert [[r[i] for i in places] for r in got if places] == [
        [r[i] for i in places] for r in expected if places
    ], f"order of {ordered_by} differs"
    return len(got)
