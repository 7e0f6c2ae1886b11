"""Loads, the full refresh and the reports without reference SQL, against plain-Python versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pandas as pd
import pytest

from pitwall.plans import ingest, quality, seasons
from pitwall.plans.common import results_in_known_races
from pitwall.sources import RAW_SCHEMAS, Layer, fresh_name, read_raw

# Stored column names and types of each curated table.
CURATED = {
    "circuits": "circuit_id bigint, circuit_ref string, name string, location string, country string, "
    "latitude double, longitude double, altitude int, ingestion_date timestamp",
    "races": "race_id bigint, round int, circuit_id bigint, name string, race_timestamp timestamp, "
    "ingestion_date timestamp, race_year int",
    "constructors": "constructor_id bigint, constructor_ref string, name string, nationality string, "
    "ingestion_date timestamp",
    "drivers": "driver_id bigint, driver_ref string, number int, code string, dob date, nationality string, "
    "name string, ingestion_date timestamp",
    "results": "result_id bigint, driver_id bigint, constructor_id bigint, number int, grid int, position int, "
    "position_text string, position_order int, points float, laps int, time string, milliseconds int, "
    "fastest_lap int, rank int, fastest_lap_time string, fastest_lap_speed float, statusId string, "
    "file_date date, ingestion_date timestamp, race_id bigint",
    "pitstops": "race_id bigint, driver_id bigint, stop string, lap int, time string, duration string, "
    "milliseconds int, file_date date, ingestion_date timestamp",
    "laptimes": "race_id bigint, driver_id bigint, lap int, position int, time string, milliseconds int, "
    "file_date date, ingestion_date timestamp",
    "qualifying": "qualify_id bigint, race_id bigint, driver_id bigint, constructor_id bigint, number int, "
    "position int, q1 string, q2 string, q3 string, file_date date, ingestion_date timestamp",
}


@pytest.fixture(scope="module")
def odd(data_dir):
    return str(data_dir / "odd")


@pytest.mark.parametrize("raw_name", sorted(ingest.SPECS))
def test_each_load_keeps_every_row_with_the_stored_schema(spark, odd, tmp_path, raw_name):
    spec = ingest.SPECS[raw_name]
    layer = Layer(fresh_name("curated"), str(tmp_path / "curated")).create(spark)
    stored = ingest.ingest_table(spark, odd, spec, layer, ingested_at=dt.datetime(2024, 5, 1, 12))
    assert stored.schema.simpleString() == f"struct<{CURATED[spec.curated].replace(' ', ':').replace(',:', ',')}>"
    raw = read_raw(spark, odd, raw_name)
    expected = spec.reshape(raw, dt.datetime(2024, 5, 1, 12)).select(*stored.columns)
    assert stored.exceptAll(expected).count() == 0
    assert expected.exceptAll(stored).count() == 0


def test_table_profile_matches_pandas(spark, odd):
    got = {(r.table_name, r.column_name): r for r in quality.run_table_profile(spark, odd).collect()}
    for table in RAW_SCHEMAS:
        frame = pd.read_parquet(f"{odd}/{table}.parquet")
        for column in frame.columns:
            values = frame[column].dropna()
            row = got[(table, column)]
            assert row.rows == len(frame)
            assert row.nulls == len(frame) - len(values)
            assert row.distinct_values == values.nunique()
            if len(values) == 0:
                assert row.min_value is None and row.max_value is None
            elif pd.api.types.is_numeric_dtype(values):
                assert float(row.min_value) == pytest.approx(float(values.min()))
                assert float(row.max_value) == pytest.approx(float(values.max()))
            else:
                texts = sorted(str(v) for v in values) if not isinstance(values.iloc[0], str) else None
                lo, hi = (texts[0], texts[-1]) if texts else (min(values, key=lambda s: s.encode("utf-8")),
                                                              max(values, key=lambda s: s.encode("utf-8")))
                assert (row.min_value, row.max_value) == (lo, hi)


def test_identity_candidates_match_python(spark, odd):
    drivers = pd.read_parquet(f"{odd}/drivers.parquet")
    groups = defaultdict(set)
    for _, d in drivers.iterrows():
        if d.surname is None:
            continue
        name = quality.normalise_person_name(f"{d.forename or ''} {d.surname}")
        groups[name].add(int(d.driverId))
    expected = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    got = {r.norm_name: list(r.driver_ids) for r in quality.run_driver_identity_candidates(spark, odd).collect()}
    assert got == expected


def test_championship_clinch_matches_brute_force(spark, data_dir):
    raw = str(data_dir / "sf0.01")
    rows = results_in_known_races(spark, raw).select("race_year", "raceId", "date", "driverId", "points", "position")
    by_season = defaultdict(list)
    for r in rows.collect():
        by_season[r.race_year].append(r)
    expected = {}
    for year, entries in by_season.items():
        races = sorted({(e.date, e.raceId) for e in entries})
        per_race = defaultdict(float)
        totals, wins = defaultdict(float), defaultdict(int)
        for e in entries:
            per_race[(e.raceId, e.driverId)] += e.points
            totals[e.driverId] += e.points
            wins[e.driverId] += e.position == 1
        champion = min(totals, key=lambda d: (-totals[d], -wins[d], d))
        best = max(per_race.values())
        cum = defaultdict(float)
        clinch = None
        for k, (_, race) in enumerate(races, start=1):
            for (rid, d), p in per_race.items():
                if rid == race:
                    cum[d] += p
            rival = max((v for d, v in cum.items() if d != champion), default=0.0)
            if clinch is None and cum[champion] - rival > (len(races) - k) * best:
                clinch = (race, k, len(races) - k)
        expected[year] = (champion, clinch)
    got = {
        r.race_year: (r.champion_id, (r.clinch_race_id, r.clinch_race_number, r.races_to_spare) if r.clinch_race_id else None)
        for r in seasons.run_championship_clinch(spark, raw).collect()
    }
    assert got == expected
