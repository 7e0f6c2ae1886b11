"""Graph search against comparing all vectors."""

from __future__ import annotations

import numpy as np

from pitwall.llm.neighbours import index, search


def test_most_neighbours_are_found_and_ranked_exactly(spark):
    random = np.random.default_rng(4)
    matrix = random.normal(size=(2500, 24)).astype(np.float32)
    matrix[100:400] = matrix[100]  # a very common vector
    matrix[401] = matrix[400]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(matrix)]
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] * 24), (5004, [float("inf")] * 24), (None, rows[0][1]), rows[7], rows[7]]
    vectors = spark.createDataFrame([(*r, 1, "x") for r in rows + odd], "vec_id long, embedding array<float>, node int, code string")
    queries = vectors.where("vec_id % 50 = 0 OR vec_id > 4999").withColumnRenamed("vec_id", "query_id")
    got = {}
    for r in sorted(search(index(vectors), queries, 10).collect()):
        got.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    assert sorted(got) == list(range(0, 2500, 50))
    hits = 0
    for q, found in got.items():
        apart = np.sqrt(((matrix.astype(float) - matrix[q].astype(float)) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(2500), apart)) if i != q][:10]
        assert found == sorted(found) and len(found) == 10
        assert np.allclose([s for s, _ in found], [apart[i] for _, i in found], rtol=1e-12)
        hits += len(set(best) & {i for _, i in found})
        if 100 <= q < 400:
            assert [i for _, i in found] == best  # copies, smallest ids first
    assert hits >= 0.95 * 10 * len(got)


def test_few_vectors_and_none(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.5]), (3, [1.0, 0.5]), (100, [0.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = search(index(vectors), vectors.where("vec_id = 100").withColumnRenamed("vec_id", "query_id"), 10)
    assert [tuple(r)[:3] for r in found.orderBy("rank").collect()] == [(100, 1, 2), (100, 2, 3), (100, 3, 1)]
    nothing = vectors.limit(0)
    assert search(index(nothing), vectors.withColumnRenamed("vec_id", "query_id"), 10).count() == 0
    one = vectors.limit(1)
    assert search(index(one), one.withColumnRenamed("vec_id", "query_id"), 10).count() == 0
