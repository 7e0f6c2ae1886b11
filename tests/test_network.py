"""Network queries against brute-force versions computed in plain Python on the same current results."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pytest

from pitwall.plans import network
from pitwall.plans.common import current_results


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def current_rows(request, spark, data_dir):
    raw = str(data_dir / request.param)
    rows = current_results(spark, raw).select("raceId", "driverId", "constructorId", "position").collect()
    return raw, rows


def _teams(rows):
    groups = defaultdict(set)
    for r in rows:
        if r.raceId is not None:
            groups[(r.raceId, r.constructorId)].add(r.driverId)
    return groups


def test_components_match_union_find(spark, current_rows):
    raw, rows = current_rows
    parent = {}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for members in _teams(rows).values():
        for d in members:
            parent.setdefault(d, d)
        first, *rest = sorted(members)
        for d in rest:
            ra, rb = find(first), find(d)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = defaultdict(list)
    for d in parent:
        comps[find(d)].append(d)
    expected = {d: (min(m), len(m)) for m in comps.values() for d in m}
    got = {r.driver_id: (r.component_id, r.component_size) for r in network.run_teammate_components(spark, raw).collect()}
    assert got == expected


def test_distance_matches_breadth_first_search(spark, current_rows):
    raw, rows = current_rows
    adj = defaultdict(set)
    for members in _teams(rows).values():
        for d in members:
            adj[d] |= members - {d}
            adj.setdefault(d, set())
    hops = {1: 0} if 1 in adj else {}
    queue = deque(hops)
    while queue:
        d = queue.popleft()
        for e in adj[d]:
            if e not in hops:
                hops[e] = hops[d] + 1
                queue.append(e)
    got = {r.driver_id: r.hops for r in network.run_teammate_distance(spark, raw, 1).collect()}
    assert got == hops


def test_beat_rank_matches_dense_pagerank(spark, current_rows):
    raw, rows = current_rows
    by_race = defaultdict(list)
    for r in rows:
        if r.raceId is not None and r.position is not None:
            by_race[r.raceId].append((r.driverId, r.position))
    weight = defaultdict(float)
    for cars in by_race.values():
        for a, pa in cars:
            for b, pb in cars:
                if a != b and pa > pb:
                    weight[(a, b)] += 1
    nodes = sorted({a for a, _ in weight} | {b for _, b in weight})
    index = {d: i for i, d in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (a, b), w in weight.items():
        m[index[b], index[a]] += w
    out = m.sum(axis=0)
    score = np.full(n, 1.0 / n)
    for _ in range(1000):
        spread = np.where(out > 0, score / np.where(out > 0, out, 1), 0.0)
        new = 0.15 / n + 0.85 * (m @ spread + score[out == 0].sum() / n)
        if np.abs(new - score).sum() < 1e-14:
            score = new
            break
        score = new
    got = {r.driver_id: r.score for r in network.run_beat_graph_rank(spark, raw).collect()}
    assert sorted(got) == nodes
    for d in nodes:
        assert got[d] == pytest.approx(score[index[d]], rel=1e-6, abs=1e-12)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_a_step_of_the_beat_rank_sorts_results_once(spark):
    # Made-up results; driver 1 has two cars in race 1.
    rows = spark.createDataFrame([(1, 1, 1), (1, 2, 2), (1, 1, 3), (2, 2, 1), (2, 3, 2)], "raceId long, driverId long, position int")
    nodes = spark.createDataFrame([(1, 1, 1), (2, 1, 0), (3, 1, 0)], "driverId long, out_links long, own_links long")
    scores = nodes.selectExpr("driverId", "1D / 3 AS score", "1D / 3 AS share")
    step = network._beat_step(rows, nodes, scores, 0.85, 3)
    got = {r.driverId: r.score for r in step.collect()}
    assert got == pytest.approx({1: 0.05 + 0.85 / 3, 2: 0.05 + 0.85 * 2 / 3, 3: 0.05})
    assert step._jdf.queryExecution().optimizedPlan().toString().count("Window [") == 1
