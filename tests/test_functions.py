"""Column functions on hand-made values, including malformed text."""

from __future__ import annotations

import datetime as dt

import pytest

from pitwall.functions import duration_ms, full_name, lap_time_ms, position_points, start_timestamp
from pitwall.plans.quality import normalise_person_name
from pitwall.plans.standings import season_year


def _eval(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_lap_time_parsing(spark):
    texts = ["1:27.452", "0:59.999", "12:00.001", "1:60.000", "1:27.45", "\\N", "", None, " 1:27.452", "1:27.4520", "x"]
    got = _eval(spark, [(t,) for t in texts], "t string", lap_time_ms("t"))
    assert got == [87452, 59999, 720001, None, None, None, None, None, None, None, None]


def test_duration_parsing_both_forms(spark):
    texts = ["23.227", "16:44.718", "0.5", "1:5.000", "120.000", "\\N"]
    got = _eval(spark, [(t,) for t in texts], "t string", duration_ms("t"))
    assert got == [23227, 1004718, None, None, 120000, None]


def test_start_timestamp_needs_a_clock_time(spark):
    rows = [(dt.date(2001, 4, 1), t) for t in ["13:00:00", "\\N", "TBC", "14:00", "24:00:00", " 13:00:00", None, "09:05:07"]]
    got = _eval(spark, rows, "d date, t string", start_timestamp("d", "t"))
    assert got == [
        dt.datetime(2001, 4, 1, 13), None, None, None, None, None, None, dt.datetime(2001, 4, 1, 9, 5, 7),
    ]


def test_full_name_and_points(spark):
    rows = [("Ada", "Ash", 1), ("", "Dune", 10), (None, "Cedar", None), ("Bo", None, 11)]
    df = spark.createDataFrame(rows, "f string, s string, p int")
    got = [tuple(r) for r in df.select(full_name("f", "s"), position_points("p")).collect()]
    assert got == [("Ada Ash", 10), (" Dune", 1), (None, None), (None, 0)]


def test_season_parameter():
    assert season_year(None) is None
    assert season_year(2001) == 2001
    assert season_year(" 2001 ") == 2001
    for bad in ("2001; DROP TABLE races", "twenty", "", "20.01", True):
        with pytest.raises(ValueError):
            season_year(bad)


def test_person_name_normalisation():
    # Made-up names exercising accents, case, compatibility forms and white space.
    assert normalise_person_name("  José   MÜLLER ") == "jose muller"
    assert normalise_person_name("ｊｏｓｅ\tmuller") == "jose muller"
    assert normalise_person_name("Ǆemal Ünal") == "dzemal unal"
    assert normalise_person_name(None) is None


def test_lap_time_arithmetic_never_overflows(spark):
    # Absurdly many minute digits must give NULL under ANSI mode, not an error.
    got = _eval(spark, [("99999999999999999999:00.000",)], "t string", lap_time_ms("t"))
    assert got == [None]
