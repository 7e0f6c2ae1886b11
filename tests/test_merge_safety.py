"""Stored tables survive stopped, repeated and odd deliveries."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pitwall.operators import BucketedTable, keep_latest, keep_newest_delivery
from pitwall.operators.graph import bfs_hops, connected_components
from pitwall.plans import incremental

DAYS = [dt.date(2020, 1, d) for d in range(1, 9)]
RULE = keep_latest(["id"], "day")


def rows(spark, *values):
    return spark.createDataFrame(list(values), "id long, value string, day date")


def content(spark, table):
    return sorted(tuple(r) for r in spark.read.parquet(table.path).select("id", "value", "day").collect())


@pytest.fixture
def table(spark, tmp_path):
    table = BucketedTable(str(tmp_path / "table"), ("id",), 4)
    table.merge(spark, rows(spark, (1, "a", DAYS[0]), (2, "b", DAYS[0])), RULE, str(tmp_path / "first"))
    return table


def test_a_delivery_with_other_columns_is_refused_and_nothing_is_lost(spark, table, tmp_path):
    before = content(spark, table)
    odd = rows(spark, (1, "x", DAYS[1])).selectExpr("*", "1 AS extra")
    with pytest.raises(ValueError, match="columns"):
        table.merge(spark, odd, RULE, str(tmp_path / "second"))
    assert content(spark, table) == before


def test_a_second_call_continues_the_stored_table(spark, table, tmp_path):
    for day, value in ((DAYS[1], "c"), (DAYS[2], "d")):
        incremental.merge_deliveries(spark, table, [rows(spark, (1, value, day))], RULE, str(tmp_path))
    assert content(spark, table) == [(1, "d", DAYS[2]), (2, "b", DAYS[0])]


def test_a_merge_stopped_while_it_replaces_buckets_is_finished_from_the_staged_copy(spark, table, tmp_path, monkeypatch):
    delivery, staged = rows(spark, (1, "c", DAYS[1]), (3, "e", DAYS[1])), str(tmp_path / "second")
    table.merge(spark, delivery, RULE, staged)
    expected = content(spark, table)
    # As a stop in mid-replacement would leave it: the bucket of id 1 is gone.
    bucket = table.bucket_of(rows(spark, (1, "", None))).first()["_bucket"]
    for file in (tmp_path / "table" / f"_bucket={bucket}").iterdir():
        file.unlink()
    table.merge(spark, delivery, RULE, staged)
    assert content(spark, table) == expected


def test_a_merge_stopped_while_it_stages_starts_again(spark, table, tmp_path):
    half = tmp_path / "second" / "_bucket=0"
    half.mkdir(parents=True)
    (half / "part-00000.parquet").write_bytes(b"half a file")  # made up for the test
    table.merge(spark, rows(spark, (1, "c", DAYS[1])), RULE, str(tmp_path / "second"))
    assert content(spark, table) == [(1, "c", DAYS[1]), (2, "b", DAYS[0])]


def test_a_merge_sets_aside_only_the_rows_that_it_may_replace(spark, table, tmp_path):
    stored = {r["id"]: r["_bucket"] for r in spark.read.parquet(table.path).collect()}
    table.merge(spark, rows(spark, (1, "c", DAYS[1]), (1, "c", DAYS[1])), RULE, str(tmp_path / "second"))
    held = [{r["id"] for r in spark.read.parquet(str(tmp_path / name)).collect()} for name in ("first", "second")]
    assert held == [set(), {i for i, bucket in stored.items() if bucket == stored[1]}]
    assert content(spark, table) == [(1, "c", DAYS[1]), (2, "b", DAYS[0])]


def test_rows_without_key_and_deliveries_without_rows_can_be_merged(spark, tmp_path):
    table = BucketedTable(str(tmp_path / "table"), ("id",), 4)
    batches = [[], [(None, "a", DAYS[0]), (1, "b", None)], [], [(None, "c", DAYS[1]), (1, "d", DAYS[0])]]
    for i, batch in enumerate(batches):
        delivery = spark.createDataFrame(batch, "id long, value string, day date")
        table.merge(spark, delivery, RULE, str(tmp_path / f"batch-{i}"))
        assert table.read(spark, delivery.schema).count() == (2 if i else 0)
    assert {r["value"] for r in table.read(spark, delivery.schema).collect()} == {"c", "d"}


def test_a_season_that_loses_its_only_result_leaves_the_standings(spark, tmp_path):
    races = spark.createDataFrame([(1, 2001), (2, 2002)], "raceId long, year int")
    schema = "resultId long, raceId long, driverId long, points float, position int, file_date date"
    table = incremental.SeasonStandings(str(tmp_path), races, "driverId", "driver_id")
    table.apply(spark.createDataFrame([(5, 1, 7, 10.0, 1, DAYS[0])], schema), 0)
    moved = spark.createDataFrame([(5, 2, 7, 10.0, 1, DAYS[1])], schema)
    for _ in range(2):  # the second time as after a stop
        table.apply(moved, 1)
        assert [tuple(r) for r in table.read(spark).collect()] == [(2002, 7, 10.0, 1, 1)]
    assert table._touched_seasons(spark, moved, 2) == []


def test_undated_rows_stay_in_a_batch(spark):
    deliveries = rows(spark, (1, "a", DAYS[0]), (2, "b", None), (3, "c", DAYS[7]))
    for batches in (1, 2, 3):
        found = incremental.delivery_batches(deliveries, batches, "day")
        assert sorted(r["id"] for b in found for r in b.collect()) == [1, 2, 3]


def test_graph_jobs_never_return_unfinished_results(spark):
    chain = spark.createDataFrame([(i, i + d) for i in range(6) for d in (0, 1)], "node long, link long")
    with pytest.raises(RuntimeError):
        bfs_hops(chain, "node", ["link"], 0, max_hops=2)


def test_long_chains_are_one_component(spark):
    names = random.Random(4).sample(range(10_000), 5000)
    rows = [(name, i + d) for i, name in enumerate(names) if i != 3000 for d in (0, 1)]
    found = connected_components(spark.createDataFrame(rows, "node long, link long"), "node", ["link"]).collect()
    expected = {name: min(part) for part in (names[:3000], names[3001:]) for name in part}
    assert {r["node"]: r["component"] for r in found} == expected


def test_a_replaced_race_is_shuffled_once(spark):
    laps = spark.createDataFrame([(1, 1, "a", DAYS[0]), (1, 2, "b", DAYS[1]), (1, 2, "b", DAYS[1])], "race long, lap int, value string, day date")
    kept = keep_newest_delivery(["race"], ["race", "lap"], "day")(laps)
    assert [tuple(r) for r in kept.collect()] == [(1, 2, "b", DAYS[1])]
    plan = kept._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange") == 1
