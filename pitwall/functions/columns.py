"""Column expressions shared by the jobs.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A clock time written as two-digit hours, minutes and seconds: 00:00:00 to 23:59:59.
CLOCK_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
# A lap or session time: minutes:seconds.milliseconds, seconds below 60 (e.g. 1:27.452).
LAP_TIME = r"^([0-9]+):([0-5][0-9])\.([0-9]{3})\z"
# A stop duration in seconds: seconds.milliseconds (e.g. 23.227).
SECONDS_TIME = r"^([0-9]+)\.([0-9]{3})\z"
# Null marker used by the raw text columns.
NULL_MARKER = "\\N"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(forename: Column | str, surname: Column | str) -> Column:
    """Forename, one space, surname; NULL when either part is NULL, no trimming."""
    return F.concat(_col(forename), F.lit(" "), _col(surname))


def start_timestamp(date: Column | str, time: Column | str) -> Column:
    """Race start: the date and an ``HH:mm:ss`` clock time read together.

    Any other time text (``\\N``, ``TBC``, ``14:00``, surrounding spaces) gives
    NULL rather than midnight or an error, in both ANSI and legacy mode.
    """
    time = _col(time)
    text = F.concat(_col(date).cast("string"), F.lit(" "), time)
    return F.when(time.rlike(CLOCK_TIME), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def load_time(at: _dt.datetime | None = None) -> Column:
    """The load timestamp: one value for the whole run, or a fixed instant."""
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")


def position_points(position: Column | str, places: int = 10) -> Column:
    """Uniform score of a finish: ``places`` for a win down to 1, comparable across eras."""
    return F.lit(places + 1) - _col(position)


def _digits(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(text, pattern, group).try_cast("long")


def lap_time_ms(text: Column | str) -> Column:
    """Milliseconds of an ``M:SS.mmm`` lap time; NULL when the text has another form."""
    text = _col(text)
    # All but the minutes has a fixed width, so one match is enough and the parts are cut out by place.
    minutes = text.substr(F.lit(1), F.length(text) - 7).try_cast("long")
    seconds = F.substring(text, -6, 2).try_cast("long")
    millis = F.substring(text, -3, 3).try_cast("long")
    total = F.try_add(F.try_multiply(minutes, F.lit(60000)), seconds * 1000 + millis)
    return F.when(text.rlike(LAP_TIME), total)


def seconds_time_ms(text: Column | str) -> Column:
    """Milliseconds of an ``S.mmm`` duration; NULL when the text has another form."""
    text = _col(text)
    seconds = _digits(text, SECONDS_TIME, 1)
    millis = _digits(text, SECONDS_TIME, 2)
    return F.when(text.rlike(SECONDS_TIME), F.try_add(F.try_multiply(seconds, F.lit(1000)), millis))


def duration_ms(text: Column | str) -> Column:
    """Milliseconds of a pit-stop duration, in seconds (``S.mmm``) or minutes (``M:SS.mmm``) form."""
    return F.coalesce(seconds_time_ms(text), lap_time_ms(text))


def lower_median(c: Column | str) -> Column:
    """Aggregate: the value at position ceil(n/2) of the n values in ascending order."""
    name = c if isinstance(c, str) else None
    if name is None:
        raise TypeError("lower_median takes a column name")
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{name}`)")


def count_where(predicate: Column) -> Column:
    """Aggregate: rows where ``predicate`` holds; 0, never NULL, when there are none."""
    return F.count_if(predicate)
