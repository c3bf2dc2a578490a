"""Weak and strong components and core numbers against brute-force answers on small graphs."""

from __future__ import annotations

import random

import pytest

from snapgraph.operators import components as C

from small_graphs import edges_df


def _brute_weak(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for s, d in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    comps = {}
    for v in list(parent):
        comps.setdefault(find(v), []).append(v)
    return {v: min(members) for members in comps.values() for v in members}


def _brute_strong(edges):
    nodes = {x for e in edges for x in e}
    adj = {v: set() for v in nodes}
    for s, d in edges:
        adj[s].add(d)

    def reach(v):
        seen, stack = {v}, [v]
        while stack:
            for w in adj[stack.pop()]:
                if w not in seen:
                    seen.add(w)
                    stack.append(w)
        return seen

    r = {v: reach(v) for v in nodes}
    return {v: min(u for u in nodes if u in r[v] and v in r[u]) for v in nodes}


def _brute_core(edges):
    nb = {}
    for s, d in edges:
        nb.setdefault(s, set())
        nb.setdefault(d, set())
        if s != d:
            nb[s].add(d)
            nb[d].add(s)
    core, alive, k = {}, set(nb), 0
    while alive:
        k = min(len(nb[v] & alive) for v in alive) if alive else 0
        while True:
            low = {v for v in alive if len(nb[v] & alive) <= k}
            if not low:
                break
            for v in low:
                core[v] = k
            alive -= low
    return core


def _random_graphs(seed=11):
    rng = random.Random(seed)
    graphs = {}
    for g in range(4):
        n = rng.randint(5, 25)
        m = rng.randint(0, 3 * n)
        graphs[f"r{g}"] = [(rng.randint(1, n), rng.randint(1, n)) for _ in range(m)] + [(n + 5, n + 5)]
    graphs["path"] = [(i, i + 1) for i in range(1, 12)]
    graphs["cycles"] = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 4), (6, 6)]
    return graphs


@pytest.fixture(scope="module")
def graphs(spark):
    g = _random_graphs()
    rows = [(name, s, d) for name, es in g.items() for s, d in es]
    return g, spark.createDataFrame(rows, "snapshot string, src bigint, dst bigint")


def test_weak_components(graphs):
    g, df = graphs
    got = {(r["snapshot"], r["id"]): r["component"] for r in C.weak_components(df).collect()}
    want = {(name, v): c for name, es in g.items() for v, c in _brute_weak(es).items()}
    assert got == want


def test_component_summary(graphs):
    g, df = graphs
    rows = {r["snapshot"]: r for r in C.component_summary(C.weak_components(df)).collect()}
    cyc = rows["cycles"]
    assert (cyc["vertices"], cyc["components"], cyc["largest"], cyc["singletons"]) == (6, 2, 5, 1)


def test_strong_components(graphs):
    g, df = graphs
    got = {(r["snapshot"], r["id"]): r["component"] for r in C.strong_components(df).collect()}
    want = {(name, v): c for name, es in g.items() for v, c in _brute_strong(es).items()}
    assert got == want


def test_core_numbers(graphs, spark):
    g, df = graphs
    got = {(r["snapshot"], r["id"]): r["core"] for r in C.core_numbers(df).collect()}
    want = {(name, v): c for name, es in g.items() for v, c in _brute_core(es).items()}
    assert got == want
    k4 = {r["id"]: r["core"] for r in C.core_numbers(edges_df(spark, ["k4"])).collect()}
    assert k4 == {1: 3, 2: 3, 3: 3, 4: 3}


def test_core_number_rounds_write_only_estimates_that_fell(spark, tmp_root):
    chain = [("g", v, v + 1) for v in range(4)]
    clique = [("g", a, b) for a in range(100, 105) for b in range(100, a)]
    edges = spark.createDataFrame(chain + clique, "snapshot string, src bigint, dst bigint")
    found = {r.id: r.core for r in C.core_numbers(edges, work_dir=tmp_root, hot_rows=3).collect()}
    assert found == {**dict.fromkeys(range(5), 1), **dict.fromkeys(range(100, 105), 4)}
    written = spark.read.parquet(f"{tmp_root}/core")
    # Each inner vertex of the chain falls once, from 2 to 1; nothing else changes.
    assert sorted(r.id for r in written.collect()) == [1, 2, 3]


def test_each_star_reads_a_stored_table(spark, monkeypatch):
    seen = []
    small_star = C._small_star

    def spy(e):
        seen.append(len(e.inputFiles()) > 0 and "Join" not in e._jdf.queryExecution().optimizedPlan().toString())
        return small_star(e)

    monkeypatch.setattr(C, "_small_star", spy)
    pairs = [(1, 2), (3, 2), (3, 4), (8, 9), (5, 4), (7, 7)]
    found = C.weak_components(spark.createDataFrame([("g", *p) for p in pairs], "snapshot string, src long, dst long")).collect()
    assert {r.id: r.component for r in found} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 7: 7, 8: 8, 9: 8}
    assert seen and all(seen)


def test_weak_components_set_leaves_aside_before_the_stars(spark, monkeypatch):
    read = []
    large_star = C._large_star

    def spy(e):
        read.append({(r.u, r.v) for r in e.collect()})
        return large_star(e)

    monkeypatch.setattr(C, "_large_star", spy)
    star = [(50, v) for v in range(10, 40)]
    square = [(60, 61), (61, 62), (62, 63), (63, 60), (63, 5)]
    rows = [("g", *p) for p in [*star, *square, (70, 71), (80, 80)]] + [(None, 1, 2)]
    found = C.weak_components(spark.createDataFrame(rows, "snapshot string, src long, dst long")).collect()
    of_g = {r.id: r.component for r in found if r.snapshot}
    assert of_g == {**dict.fromkeys([50, *range(10, 40)], 10), **dict.fromkeys([5, 60, 61, 62, 63], 5), 70: 70, 71: 70, 80: 80}
    assert sorted((r.id, r.component) for r in found if not r.snapshot) == [(1, 1), (2, 2)]
    assert len(found) == len(of_g) + 2
    assert read[0] == {(60, 61), (61, 62), (62, 63), (60, 63)}


def test_strong_components_look_for_arcs_among_those_left(spark, monkeypatch):
    read = []
    round_table = C._round_table

    def spy(df, work, name, i):
        if name == "live":
            read.append({path.split("/")[-3] for path in df.inputFiles()} & {"arcs", "live"})
        return round_table(df, work, name, i)

    monkeypatch.setattr(C, "_round_table", spy)
    arcs = [("g", v, v + 1) for v in range(1, 6)] + [("g", 8, 9), ("g", 9, 8)]
    found = C.strong_components(spark.createDataFrame(arcs, "snapshot string, src long, dst long")).collect()
    assert {r.id: r.component for r in found} == {**{v: v for v in range(1, 7)}, 8: 8, 9: 8}
    assert read[0] == {"arcs"} and len(read) > 2 and all(r == {"live"} for r in read[1:])
