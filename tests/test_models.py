"""Models beat their stated baselines on held-out seasons and use no information from the scored race."""

from __future__ import annotations

import math
import statistics

import pytest
from pyspark.sql import functions as F

from pitwall.plans import models
from pitwall.plans.common import results_in_known_races


@pytest.fixture(scope="module")
def raw_root(data_dir):
    return str(data_dir / "sf0.01")


def _labelled(spark, raw_root, label):
    known = results_in_known_races(spark, raw_root)
    return known.select("resultId", "race_year", "grid", label.alias("y"))


def test_podium_model_beats_grid_rates(spark, raw_root):
    rows = _labelled(spark, raw_root, F.coalesce(F.col("position").between(1, 3), F.lit(False)).cast("double"))
    train = rows.where("race_year <= 2015")
    overall = train.agg(F.avg("y")).first()[0]
    per_grid = dict(train.groupBy("grid").agg(F.avg("y")).collect())
    scored = models.run_podium_model(spark, raw_root).collect()
    truth = {r.resultId: (r.y, r.grid) for r in rows.where("race_year > 2015").collect()}
    assert {r.result_id for r in scored} == set(truth)

    def loss(p, y):
        p = min(max(p, 1e-12), 1 - 1e-12)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model = sum(loss(r.p_podium, truth[r.result_id][0]) for r in scored) / len(scored)
    base = sum(loss(per_grid.get(g, overall), y) for y, g in truth.values()) / len(truth)
    assert all(0.0 <= r.p_podium <= 1.0 for r in scored)
    assert model < base


def test_retirement_model_beats_constant_rate(spark, raw_root):
    rows = _labelled(spark, raw_root, F.col("position").isNull().cast("double"))
    overall = rows.where("race_year <= 2015").agg(F.avg("y")).first()[0]
    scored = models.run_retirement_model(spark, raw_root).collect()
    truth = {r.resultId: r.y for r in rows.where("race_year > 2015").collect()}
    assert {r.result_id for r in scored} == set(truth)
    model = sum((r.p_retire - truth[r.result_id]) ** 2 for r in scored) / len(scored)
    base = sum((overall - y) ** 2 for y in truth.values()) / len(truth)
    assert model <= 0.98 * base


def test_history_features_ignore_the_scored_race(spark, raw_root):
    known = results_in_known_races(spark, raw_root).withColumn("_podium", F.coalesce(F.col("position") <= 3, F.lit(False)))
    history = models._history(known, "constructorId", "_podium", "team")
    first_races = history.where("team_ytd_n = 0").groupBy("constructorId", "race_year").agg(F.count(F.lit(1)).alias("n"))
    assert first_races.where("n != 1").count() == 0


def test_style_clusters_cover_every_driver(spark, raw_root):
    clusters = models.run_driver_style_clusters(spark, raw_root)
    drivers = results_in_known_races(spark, raw_root).select("driverId").distinct().count()
    assert clusters.count() == drivers
    assert clusters.select("cluster").distinct().count() <= 4


def test_short_races_count_for_consistency(spark):
    times = {(1, 1): [100, 110, 90], (2, 1): [200, 220], (3, 2): [100, 110, 90, 100, 105], (4, 2): [50, 60], (5, 3): [70]}
    rows = [(race, driver, lap, ms) for (race, driver), laps in times.items() for lap, ms in enumerate(laps, 2)]
    laps = spark.createDataFrame(rows, "raceId long, driverId long, lap int, milliseconds long")
    found = {r["driverId"]: r["lap_cv"] for r in models.lap_consistency(laps).collect()}
    cv = {race: statistics.stdev(t) / statistics.mean(t) for (race, _), t in times.items() if len(t) > 1}
    assert found[1] == pytest.approx(((2 * cv[1] ** 2 + cv[2] ** 2) / 3) ** 0.5)
    assert found[2] == pytest.approx((cv[3] + cv[4]) / 2)
    assert found[3] is None


def test_profiles_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(value):
        computed.add(1)
        return value

    measures = [(F.col("id") * i % 5).cast("double").alias(name) for i, name in enumerate(models.STYLE_FEATURES, 1)]
    rows = spark.range(20).select(F.col("id").alias("driverId"), F.lit(3).alias("starts"), *measures)
    profiles = rows.withColumn("lap_cv", F.udf(counted, "double")("lap_cv"))
    assert models.driver_style_clusters(profiles).count() == 20
    assert computed.value == 20
