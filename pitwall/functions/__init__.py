"""Column expressions shared by the jobs."""

from pitwall.functions.columns import (
    CLOCK_TIME,
    LAP_TIME,
    NULL_MARKER,
    count_where,
    duration_ms,
    full_name,
    lap_time_ms,
    load_time,
    lower_median,
    position_points,
    seconds_time_ms,
    start_timestamp,
)

__all__ = [
    "CLOCK_TIME",
    "LAP_TIME",
    "NULL_MARKER",
    "count_where",
    "duration_ms",
    "full_name",
    "lap_time_ms",
    "load_time",
    "lower_median",
    "position_points",
    "seconds_time_ms",
    "start_timestamp",
]
