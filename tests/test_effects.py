"""Driver effects, medians and inversions against dense or brute-force versions."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from pitwall.operators import grouped_lower_medians
from pitwall.plans.common import results_in_known_races
from pitwall.plans.effects import driver_car_effects, run_driver_car_effects
from pitwall.plans.overtakes import inversions


def dense(rows, penalty=10.0):
    """Neutral scores from the full matrix of equations; rows are driver, car and score."""
    drivers, cars = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    score = np.array([r[2] for r in rows], dtype=float)
    x = np.zeros((len(rows), len(drivers) + len(cars)))
    for i, (d, c, _) in enumerate(rows):
        x[i, drivers.index(d)] = x[i, len(drivers) + cars.index(c)] = 1
    effects = np.linalg.solve(x.T @ x + penalty * np.eye(x.shape[1]), x.T @ (score - score.mean()))
    return {d: score.mean() + effects[i] for i, d in enumerate(drivers)}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_neutral_scores_equal_the_dense_solution(spark, data_dir, name):
    raw = str(data_dir / name)
    known = results_in_known_races(spark, raw).select("driverId", "constructorId", "race_year", "position").collect()
    rows = [(r[0], (r[1], r[2]), 11 - r[3] if r[3] and r[3] <= 10 else 0) for r in known]
    got = {r["driver_id"]: r for r in run_driver_car_effects(spark, raw).collect()}
    expected = dense(rows)
    assert set(got) == set(expected)
    assert max(abs(got[d]["neutral_score"] - s) for d, s in expected.items()) < 1e-4
    for d in list(got)[:50]:
        own = [r[2] for r in rows if r[0] == d]
        assert got[d]["entries"] == len(own) and got[d]["mean_score"] == pytest.approx(np.mean(own))


def test_effects_of_no_results(spark):
    empty = spark.createDataFrame([], "driverId long, constructorId long, race_year int, position int")
    assert driver_car_effects(empty).count() == 0


def test_lower_medians_of_large_and_small_groups(spark):
    random.seed(1)
    rows = [(g, random.randint(-5000, 90_000) if g < 3 else -7) for g in (0, 0, 0, 1, 1, 2, 3) for _ in range(random.randint(1, 800))]
    rows += [(4, None), (5, 3), (5, None), (6, 1), (6, 2), (None, 1)]
    expected = {}
    for g in {r[0] for r in rows} - {None}:
        values = sorted(v for k, v in rows if k == g and v is not None)
        if values:
            expected[g] = (len(values), values[(len(values) + 1) // 2 - 1])
    for width in (1, 7, 1000, 10**9):
        got = grouped_lower_medians(spark.createDataFrame(rows, "g long, v int"), ["g"], "v", width)
        assert {r["g"]: (r["n"], r["median"]) for r in got.collect()} == expected


def test_inversions_equal_all_pairs():
    random.seed(2)
    lists = [[random.randint(0, 40) for _ in range(random.randint(0, 30))] for _ in range(200)] + [[], [0], [3, 3], list(range(99, -1, -1))]
    expected = [sum(a > b for i, a in enumerate(x) for b in x[i + 1 :]) for x in lists]
    assert inversions(pa.array(lists, type=pa.list_(pa.int32()))).tolist() == expected
    assert inversions(pa.array([[9], *lists], type=pa.list_(pa.int32()))[1:]).tolist() == expected
