"""Hand-made deliveries, small enough to work out by hand: ties, NULLs, unknown keys, thresholds.

All names, places and values below are made up for the test. The raw files
are CSV with a header, read against the declared schemas, so the CSV reader's
behaviour (positional binding, extra and missing fields, quoted commas, the
``\\N`` marker) is part of what is checked.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pitwall.plans import dominance, ingest, marts, standings
from pitwall.plans.ingest import curated_frames

RAW = {
    "circuits": """circuitId,circuitRef,name,location,country,lat,lng,alt,url
1,alpha,Alpha Ring,Alphaville,Aland,10.5,20.25,7,u
2,beta,"Beta Park, North",Bétaville,Bland,-5.0,30.0,\\N,u
""",
    "races": """raceId,year,round,circuitId,name,date,time,url,extra
1,2001,1,1,Alpha GP,2001-03-04,\\N,u,x
2,2001,2,2,Beta GP,2001-04-01,13:00:00,u,x
3,2002,1,1,Alpha GP,2002-03-03,14:00:00,u,x
4,2002,2,99,Ghost GP,2002-04-07,14:00:00,u,x
""",
    "constructors": """constructorId,constructorRef,name,nationality,url
1,red,Red,Alandic,u
2,blue,Blue,Blandish,u
3,green,Green,Alandic,u
""",
    "drivers": """driverId,driverRef,number,code,forename,surname,dob,nationality,url
1,ash,7,ASH,Ada,Ash,1980-01-02,Alandic,u
2,birch,\\N,\\N,Bo,Birch,1981-03-04,Blandish,u
3,cedar,9,CED,Cy,Cedar,1982-05-06,Alandic,u
4,dune,\\N,\\N,,Dune,1983-07-08,Blandish,u
""",
    "results": """resultId,raceId,driverId,constructorId,number,grid,position,positionText,positionOrder,points,laps,time,milliseconds,fastestLap,rank,fastestLapTime,fastestLapSpeed,statusId,file_date
1,1,1,1,7,1,1,1,1,10,50,1:30:00.000,5400000,40,1,1:27.452,218.25,1,2001-03-05
2,1,2,2,8,2,2,2,2,6,50,+5.478,5405478,41,2,1:27.739,217.5,1,2001-03-05
3,1,3,3,9,3,3,3,3,4,50,+8.163,5408163,\\N,\\N,\\N,\\N,1,2001-03-05
4,1,4,3,4,4,\\N,R,4,0,12,\\N,\\N,\\N,\\N,\\N,\\N,5,2001-03-05
5,2,2,2,8,1,1,1,1,10,50,\\N,\\N,\\N,\\N,\\N,\\N,1,2001-04-02
6,2,1,1,7,2,2,2,2,6,50,\\N,\\N,\\N,\\N,\\N,\\N,1,2001-04-02
7,2,3,1,9,3,10,10,10,0.5,49,\\N,\\N,\\N,\\N,\\N,\\N,11,2001-04-02
8,2,4,3,4,4,11,11,11,0,49,\\N,\\N,\\N,\\N,\\N,\\N,11,2001-04-02
9,3,3,3,9,1,1,1,1,10,50,\\N,\\N,\\N,\\N,\\N,\\N,1,2002-03-04
10,3,1,1,7,2,2,2,2,10,50,\\N,\\N,\\N,\\N,\\N,\\N,1,2002-03-04
11,3,99,2,5,3,3,3,3,4,50,\\N,\\N,\\N,\\N,\\N,\\N,1,2002-03-04
12,3,2,2,8,4,\\N,R,4,0,3,\\N,\\N,\\N,\\N,\\N,\\N,5,2002-03-04
13,4,4,3,4,1,1,1,1,10,50,\\N,\\N,\\N,\\N,\\N,\\N,1,2002-04-08
14,4,2,2,8,2,2,2,2,6,50,\\N,\\N,\\N,\\N,\\N,\\N,1,2002-04-08
""",
    "pit_stops": """raceId,driverId,stop,lap,time,duration,milliseconds,file_date
1,1,1,15,14:25:17,23.227,23227,2001-03-05
1,1,2,30,14:50:02,16:44.718,1004718,2001-03-05
""",
    "lap_times": """raceId,driverId,lap,position,time,milliseconds,file_date
1,1,1,1,1:38.109,98109,2001-03-05
,2,1,2
""",
    "qualifying": """qualifyId,raceId,driverId,constructorId,number,position,q1,q2,q3,file_date
1,1,1,1,7,1,1:26.572,1:25.187,1:24.714,2001-03-03
2,1,4,3,4,4,1:29.000,\\N,,2001-03-03
""",
}


@pytest.fixture(scope="module")
def raw_root() -> str:
    root = Path(tempfile.mkdtemp(prefix="pitwall-edge-"))
    for name, text in RAW.items():
        (root / f"{name}.csv").write_text(text, encoding="utf-8")
    return str(root)


@pytest.fixture(scope="module")
def curated(spark, raw_root):
    return curated_frames(spark, raw_root, ingested_at=dt.datetime(2024, 1, 1), fmt="csv")


def _order(row: tuple) -> tuple:
    return tuple((v is not None, v) for v in row)


def rows(df, *cols):
    """The chosen columns of every row, sorted (NULLs first)."""
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_order)


def test_ingestion_keeps_every_row_and_reads_markers(curated):
    assert {k: v.count() for k, v in curated.items()} == {
        "circuits": 2, "races": 4, "constructors": 3, "drivers": 4, "results": 14,
        "pitstops": 2, "laptimes": 2, "qualifying": 2,
    }
    circuits = {r.circuit_id: r for r in curated["circuits"].collect()}
    assert circuits[2].name == "Beta Park, North" and circuits[2].altitude is None
    races = {r.race_id: r for r in curated["races"].collect()}
    assert races[1].race_timestamp is None
    assert races[2].race_timestamp == dt.datetime(2001, 4, 1, 13, 0, 0)
    assert curated["races"].columns[-1] == "race_year"
    drivers = {r.driver_id: r for r in curated["drivers"].collect()}
    assert drivers[2].number is None and drivers[2].code == "\\N"
    assert drivers[4].name is None and drivers[1].name == "Ada Ash"
    short = [r for r in curated["laptimes"].collect() if r.race_id is None]
    assert len(short) == 1 and short[0].time is None and short[0].milliseconds is None
    q = {r.qualify_id: r for r in curated["qualifying"].collect()}
    assert q[2].q2 == "\\N" and q[2].q3 is None
    assert curated["results"].select(F.countDistinct("ingestion_date")).first()[0] == 1


@pytest.fixture(scope="module")
def scored(curated):
    t = curated
    return marts.calculated_race_results(t["results"], t["drivers"], t["constructors"], t["races"])


@pytest.fixture(scope="module")
def entries(curated):
    t = curated
    return marts.race_results(t["results"], t["drivers"], t["constructors"], t["races"], t["circuits"])


def test_marts_keep_the_right_results(curated, scored, entries):
    # Scored finishes: results 1, 2, 3, 5, 6, 7, 9, 10, 13, 14 (position 10 in, 11 and NULL out;
    # the race at the unknown circuit kept, the unknown driver dropped).
    assert scored.count() == 10
    assert rows(scored, "race_year", "position", "calculated_points", "points") == sorted(
        [(2001, 1, 10, 10.0), (2001, 2, 9, 6.0), (2001, 3, 8, 4.0), (2001, 1, 10, 10.0), (2001, 2, 9, 6.0),
         (2001, 10, 1, 0.5), (2002, 1, 10, 10.0), (2002, 2, 9, 10.0), (2002, 1, 10, 10.0), (2002, 2, 9, 6.0)],
        key=_order,
    )
    assert scored.where(F.col("driver_name").isNull()).count() == 1
    # Race entries: results 1-10 and 12 (non-finishers kept; unknown driver and circuit dropped).
    assert entries.count() == 11
    assert rows(entries.where("race_year = 2002"), "grid", "points") == [(1, 10.0), (2, 10.0), (4, 0.0)]


def test_driver_standings_ties_and_team_switches(entries):
    got = rows(standings.driver_standings(entries, 2001), "driver_name", "team", "total_points", "wins", "rank")
    assert sorted(got, key=lambda r: r[4]) == [
        ("Ada Ash", "Red", 16.0, 1, 1),
        ("Bo Birch", "Blue", 16.0, 1, 1),
        ("Cy Cedar", "Green", 4.0, 0, 3),
        ("Cy Cedar", "Red", 0.5, 0, 4),
        (None, "Green", 0.0, 0, 5),
    ]
    got = rows(standings.driver_standings(entries, "2002"), "driver_name", "team", "total_points", "wins", "rank")
    assert sorted(got, key=lambda r: r[4]) == [
        ("Cy Cedar", "Green", 10.0, 1, 1),
        ("Ada Ash", "Red", 10.0, 0, 2),
        ("Bo Birch", "Blue", 0.0, 0, 3),
    ]


def test_constructor_standings_and_the_law_linking_them(entries):
    got = rows(standings.constructor_standings(entries, 2001), "team", "total_points", "wins", "rank")
    assert sorted(got, key=lambda r: r[3]) == [("Red", 16.5, 1, 1), ("Blue", 16.0, 1, 2), ("Green", 4.0, 0, 3)]
    teams = standings.constructor_standings(entries).select("race_year", "team", "total_points")
    summed = (
        standings.driver_standings(entries)
        .groupBy("race_year", "team")
        .agg(F.sum("total_points").alias("total_points"))
    )
    assert rows(teams, "race_year", "team", "total_points") == rows(summed, "race_year", "team", "total_points")


def test_season_filter_before_or_after_ranking_agree(entries):
    whole = standings.driver_standings(entries).where("race_year = 2002")
    assert rows(whole, "driver_name", "rank") == rows(standings.driver_standings(entries, 2002), "driver_name", "rank")


def test_season_parameter_refuses_text():
    with pytest.raises(ValueError):
        standings.season_year("2001; DROP TABLE races")


def test_dominance_thresholds_ties_and_null_names(scored):
    got = rows(dominance.dominant_teams_ranking(scored, 3), "team_name", "total_races", "total_points", "team_rank")
    assert got == [("Red", 4, 29, 1)]
    got = rows(dominance.dominant_teams_ranking(scored, 2), "team_name", "total_races", "total_points", "team_rank")
    assert got == [("Blue", 3, 28, 1), ("Green", 3, 28, 1), ("Red", 4, 29, 3)]
    got = rows(dominance.dominant_teams_trend(scored, 3, 1), "race_year", "team_name", "total_races", "total_points")
    assert got == [(2001, "Red", 3, 20), (2002, "Red", 1, 9)]
    got = rows(dominance.dominant_drivers_ranking(scored, 1), "driver_name", "total_races", "total_points", "driver_rank")
    assert got == [("Ada Ash", 3, 28, 1), ("Bo Birch", 3, 28, 1), ("Cy Cedar", 3, 19, 3)]
    got = rows(dominance.dominant_drivers_trend(scored, 1, 1), "race_year", "driver_name", "total_races", "total_points")
    assert got == [(2001, "Ada Ash", 2, 19), (2001, "Bo Birch", 2, 19), (2002, "Ada Ash", 1, 9), (2002, "Bo Birch", 1, 9)]
    assert dominance.dominant_drivers_trend(scored, 0, 1).count() == 0


def test_ingest_writes_partitioned_tables_and_reruns(spark, raw_root, tmp_path):
    from pitwall.sources import Layer, fresh_name

    layer = Layer(fresh_name("curated"), str(tmp_path / "curated")).create(spark)
    for _ in range(2):
        stored = ingest.ingest_table(spark, raw_root, ingest.SPECS["results"], layer, fmt="csv")
        assert stored.count() == 14
    assert stored.columns[-1] == "race_id"
    assert sorted(p.name for p in (tmp_path / "curated" / "results").glob("race_id=*")) == [
        "race_id=1", "race_id=2", "race_id=3", "race_id=4",
    ]
    races = ingest.ingest_table(spark, raw_root, ingest.SPECS["races"], layer, fmt="csv")
    assert dict(races.groupBy("race_year").count().collect()) == {2001: 2, 2002: 2}
