"""Graph algorithms against plain Python on small made-up graphs and on the trips."""

from collections import deque

import numpy as np
import pytest

from cabmeter import jobs
from cabmeter.operators.graph import connected_components, hops_from, pagerank
from cabmeter.plans.graph import trip_edges


def _numpy_pagerank(edges, damping=0.85):
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, d, x in edges:
        w[idx[s], idx[d]] += x
    out = w.sum(axis=1)
    pr = np.full(n, 1.0 / n)
    for _ in range(10000):
        spread = (pr[out > 0] / out[out > 0]) @ w[out > 0]
        new = (1 - damping) / n + damping * (spread + pr[out == 0].sum() / n)
        if np.abs(new - pr).sum() < 1e-15:
            pr = new
            break
        pr = new
    return dict(zip(nodes, pr))


# Made-up graph: a cycle, a dangling node, a self-loop and a separate pair.
SMALL = [(1, 2, 3), (2, 3, 1), (3, 1, 2), (3, 4, 1), (5, 5, 2), (5, 1, 1), (7, 8, 1)]


def test_pagerank_small(spark):
    edges = spark.createDataFrame(SMALL, "src int, dst int, weight long")
    got = {r.node: r.pagerank for r in pagerank(edges).collect()}
    want = _numpy_pagerank(SMALL)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9


def test_components_and_hops_small(spark):
    edges = spark.createDataFrame(SMALL, "src int, dst int, weight long")
    comp = {r.node: r.component for r in connected_components(edges).collect()}
    assert comp == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 7: 7, 8: 7}
    hops = {r.node: r.hops for r in hops_from(edges, 5).collect()}
    assert hops == {5: 0, 1: 1, 2: 2, 3: 3, 4: 4}


@pytest.fixture(scope="module")
def trip_graph(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    edges = [(r.src, r.dst, r.weight) for r in trip_edges(jobs.clean_trips(spark, data_dir)).collect()]
    return data_dir, edges


def test_zone_graph_against_python(spark, trip_graph):
    data_dir, edges = trip_graph
    want = _numpy_pagerank(edges)
    got = {r.location_id: r.pagerank for r in jobs.zone_pagerank(spark, data_dir).collect()}
    assert max(abs(got[k] - want[k]) for k in want) < 1e-9

    adj = {}
    for s, d, _ in edges:
        adj.setdefault(s, set()).add(d)
        adj.setdefault(d, set())
    und = {k: set() for k in adj}
    for s, d, _ in edges:
        und[s].add(d)
        und[d].add(s)
    comp = {}
    for start in sorted(und):
        if start in comp:
            continue
        seen, todo = {start}, [start]
        while todo:
            for m in und[todo.pop()]:
                if m not in seen:
                    seen.add(m)
                    todo.append(m)
        for m in seen:
            comp[m] = min(seen)
    got_comp = {r.location_id: (r.component_id, r.component_size)
                for r in jobs.zone_components(spark, data_dir).collect()}
    assert got_comp == {k: (v, sum(1 for x in comp.values() if x == v)) for k, v in comp.items()}

    dist = {142: 0} if 142 in adj else {}
    queue = deque(dist)
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    got_hops = {r.location_id: r.hops for r in jobs.zone_hops_from_hub(spark, data_dir).collect()}
    assert got_hops == dist


def test_long_chain_is_one_component(spark):
    chain = spark.range(40).selectExpr("id as src", "id + 1 as dst", "1L as weight")
    labels = connected_components(chain).collect()
    assert len(labels) == 41 and {r.component for r in labels} == {0}
