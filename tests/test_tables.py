"""Ranking without gathering all rows, and how tables are written: large folders, second creates, load times."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from pitwall.operators import rank_by, top_ranked
from pitwall.plans import ingest, marts, operations, quality
from pitwall.sources import Layer, create_table_as, fresh_name, read_raw
from pitwall.sources.catalog import gathered_by


def test_ranks_share_ties_leave_gaps_and_put_missing_values_last(spark):
    rows = [(1, 9.5, "a"), (1, 9.5, "b"), (1, 3.0, "c"), (1, None, "d"), (None, 1.0, "e"), (None, 2.0, "f")]
    df = spark.createDataFrame(rows, "season int, points double, who string")
    ranked = {r.who: r["rank"] for r in rank_by(df, ["points"], partition_by=["season"]).collect()}
    assert ranked == {"a": 1, "b": 1, "c": 3, "d": 4, "e": 2, "f": 1}
    overall = {r.who: r["place"] for r in rank_by(df, ["points"], name="place").collect()}
    assert overall == {"a": 1, "b": 1, "c": 3, "f": 4, "e": 5, "d": 6}
    assert {r.who for r in top_ranked(df, ["points"], 1).collect()} == {"a", "b"}
    assert rank_by(df.limit(0), ["points"]).collect() == []


def test_only_counts_per_value_are_sorted_in_one_place(spark):
    df = spark.range(10_000).select("id", (F.col("id") % 3).alias("points"))
    ranked = rank_by(df, ["points"])
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("Exchange SinglePartition") :].splitlines()[1]
    assert "HashAggregate(keys=[_key0" in below
    assert {r["rank"]: r["count"] for r in ranked.groupBy("rank").count().collect()} == {1: 3333, 3334: 3333, 6667: 3334}


def test_rows_of_a_large_key_are_shared_out(spark):
    rows = spark.range(1_000).select("id", F.when(F.col("id") >= 10, F.col("id") % 2 * 0).alias("race"))
    spread = gathered_by(rows, ["race"], rows_per_task=100).withColumn("task", F.spark_partition_id())
    tasks = {r.race: r.tasks for r in spread.groupBy("race").agg(F.countDistinct("task").alias("tasks")).collect()}
    assert tasks[None] == 1
    assert tasks[0] > 1
    assert sorted(r.id for r in spread.collect()) == list(range(1_000))


def test_creating_a_table_twice_fails_and_keeps_the_first(spark, tmp_path):
    layer = Layer(fresh_name("created"), str(tmp_path / "created")).create(spark)
    create_table_as(spark.range(3), layer, "numbers")
    with pytest.raises(AnalysisException):
        create_table_as(spark.range(5), layer, "numbers")
    assert layer.read(spark, "numbers").count() == 3


def test_a_load_has_one_time_for_all_rows(spark, sf_small):
    at = dt.datetime(2024, 5, 1, 12, 30)
    given = operations.fn_ingestion_timestamp(spark, sf_small, at).select("ingestion_date").distinct().collect()
    assert [r[0] for r in given] == [at]
    before = spark.sql("SELECT current_timestamp()").first()[0]
    now = operations.fn_ingestion_timestamp(spark, sf_small).select("ingestion_date").distinct().collect()
    assert len(now) == 1
    assert dt.timedelta(0) <= now[0][0] - before < dt.timedelta(minutes=5)


def test_the_race_mart_can_be_built_from_results_that_passed(spark, data_dir, tmp_path):
    root = str(data_dir / "odd")
    raw = {name: read_raw(spark, root, name) for name in ("results", "races", "drivers", "constructors")}
    layer = Layer(fresh_name("checked"), str(tmp_path / "checked")).create(spark)
    flagged = quality.flag_results(raw["results"], raw["races"], raw["drivers"], raw["constructors"])
    quality.split_by_reasons(flagged, layer, ingest.RESULTS)
    passed, failed = layer.read(spark, "results"), layer.read(spark, "results_quarantine")
    assert passed.count() + failed.count() == flagged.count()
    t = ingest.curated_frames(spark, root)
    assert marts.race_results(passed, t["drivers"], t["constructors"], t["races"], t["circuits"]).count() > 0


@pytest.mark.parametrize("lowest", [0, 5, 99])
def test_passing_and_failing_rows_are_stored_without_reading_each_other(spark, lowest):
    """Lap times made up for the test; laps below 1 fail."""
    schema = "raceId long, driverId long, lap int, position int, time string, milliseconds int, file_date date"
    rows = [(1, 1, lap - 9, None, "1:20.000", 80000, None) for lap in range(20) if lap >= lowest]
    known = spark.sql("SELECT 1L AS raceId, 1L AS driverId")
    flagged = quality.flag_lap_times(spark.createDataFrame(rows, schema), known, known)
    stored, files = {}, {}

    class Recorded:
        def write(self, df, table):
            assert table == "laptimes" or df.columns == flagged.columns
            stored[table] = sorted(r["lap"] for r in df.collect())
            files[table] = {r[0] for r in df.select(F.input_file_name()).collect()}

    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    quality.split_by_reasons(flagged, Recorded(), ingest.LAP_TIMES)
    assert stored == {"laptimes": [r[2] for r in rows if r[2] >= 1], "laptimes_quarantine": [r[2] for r in rows if r[2] < 1]}
    assert files["laptimes"].isdisjoint(files["laptimes_quarantine"])
    assert spark.conf.get(setting) == before


def test_reasons_are_put_in_order_once_not_in_every_row(spark):
    schema = "raceId long, driverId long, lap int, position int, time string, milliseconds int, file_date date"
    rows = [(1, 1, 1, 1, "1:20.000", 80000, None), (9, 9, 0, 1, "1:20.000", 5, None), (1, 9, 2, 1, None, 5, None)]
    races, drivers = spark.sql("SELECT 1L AS raceId"), spark.sql("SELECT 1L AS driverId")
    flagged = quality.flag_lap_times(spark.createDataFrame(rows, schema), races, drivers)
    assert {r.lap: r.reasons for r in flagged.collect()} == {
        1: [],
        0: ["bad_lap", "time_mismatch", "unknown_driver", "unknown_race"],
        2: ["missing_time", "unknown_driver"],
    }
    assert "array_sort" not in flagged._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("managed", ["true", "false"])
def test_a_key_folder_holds_its_rows_in_one_file_and_nothing_else(spark, tmp_path, managed):
    conf = "spark.sql.hive.manageFilesourcePartitions"
    before = spark.conf.get(conf)
    spark.conf.set(conf, managed)
    try:
        layer = Layer(fresh_name("folders"), str(tmp_path / "with space")).create(spark)
        layer.write(spark.range(50).withColumn("race", F.col("id")), "results", ["race"])
        schema = "race long, points float, day date, at timestamp, who string, n int"
        rows = [(r, 0.5 * i, dt.date(1950, 5, i + 1), dt.datetime(2024, 5, 1, i), w, None) for r in (None, -1, 7) for i, w in enumerate(["\\N", "", None])]
        layer.write(spark.createDataFrame(rows, schema), "results", ["race"])
        stored = layer.read(spark, "results")
        assert stored.columns == ["points", "day", "at", "who", "n", "race"]
        assert sorted(map(str, stored.select("race", "points", "day", "at", "who", "n").collect())) == sorted(
            map(str, spark.createDataFrame(rows, schema).collect())
        )
    finally:
        spark.conf.set(conf, before)
    folders = {f.name: len(list(f.iterdir())) for f in (tmp_path / "with space" / "results").iterdir() if f.is_dir()}
    assert folders == {"race=__HIVE_DEFAULT_PARTITION__": 1, "race=-1": 1, "race=7": 1}
