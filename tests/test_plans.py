"""The physical plans Spark chooses for the jobs: pushdown, pruning, exchanges, group limits."""

from __future__ import annotations

import contextlib
import io
import re

from pitwall.plans import laps, marts, standings
from pitwall.plans.common import current_results
from pitwall.plans.ingest import curated_frames


def _plan(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _scans(df) -> list[str]:
    return [line for line in _plan(df).splitlines() if "FileScan parquet" in line]


def test_top_ten_filter_reaches_the_results_scan(spark, sf_small):
    scored = marts.calculated_race_results_from_raw(spark, sf_small)
    results_scan = [s for s in _scans(scored) if "results.parquet" in s]
    assert results_scan and "LessThanOrEqual(position,10)" in results_scan[0]


def test_standings_read_only_the_columns_they_use(spark, sf_small):
    results_scan = [s for s in _scans(standings.run_driver_standings(spark, sf_small)) if "results.parquet" in s]
    schema = re.search(r"ReadSchema: struct<([^>]*)>", results_scan[0]).group(1)
    assert set(f.split(":")[0] for f in schema.split(",")) == {"raceId", "driverId", "constructorId", "points", "position"}


def test_season_filter_reaches_the_races_scan(spark, sf_small):
    plan = _scans(standings.run_driver_standings(spark, sf_small, year=2001))
    races_scan = [s for s in plan if "races.parquet" in s]
    assert races_scan and "EqualTo(year,2001)" in races_scan[0]


def test_latest_version_is_limited_inside_each_task(spark, sf_small):
    # The plan prints top-down: the final limit, the shuffle, then the per-task (partial) limit below it.
    plan = _plan(current_results(spark, sf_small))
    assert plan.index("WindowGroupLimit") < plan.index("Exchange") < plan.rindex("WindowGroupLimit")
    assert plan.rindex("Partial") > plan.index("Exchange")


def test_lap_analyses_shuffle_lap_times_twice_at_most(spark, sf_small):
    plan = _plan(laps.run_gap_to_leader(spark, sf_small))
    assert plan.count("Exchange") <= 2


def test_repartitioned_input_changes_nothing(spark, sf_small):
    t = curated_frames(spark, sf_small)
    base = marts.race_results(t["results"], t["drivers"], t["constructors"], t["races"], t["circuits"])
    shuffled = marts.race_results(
        t["results"].repartition(7, "driver_id"), t["drivers"], t["constructors"], t["races"].repartition(3), t["circuits"]
    )
    a = standings.driver_standings(base).collect()
    b = standings.driver_standings(shuffled).collect()
    assert sorted(a, key=_order) == sorted(b, key=_order)


def _order(row) -> tuple:
    return tuple((v is not None, v) for v in row)


def test_pit_stop_position_changes_join_reuses_the_lap_shuffle(spark, sf_small):
    from pitwall.plans import pits

    plan = _plan(pits.run_pit_stop_position_changes(spark, sf_small))
    lap_scans = [s for s in _scans(pits.run_pit_stop_position_changes(spark, sf_small)) if "lap_times.parquet" in s]
    assert len(lap_scans) == 1
    assert plan.count("Exchange") - plan.count("BroadcastExchange") <= 3
