"""Sampled betweenness, FastRP embeddings and the snapshot graph convolution against NumPy / brute force."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import deque

import numpy as np
import pytest
from snapgraph.operators import graph_events as G
from snapgraph.operators.graph import vertices
from snapgraph.plans import queries as q

from small_graphs import GRAPHS, edges_df


def _brandes(edges, sources=None):
    """Unnormalised directed betweenness on the simple graph, summed over ``sources``."""
    nodes = sorted({x for e in edges for x in e})
    adj = {v: set() for v in nodes}
    for s, d in edges:
        if s != d:
            adj[s].add(d)
    bc = {v: 0.0 for v in nodes}
    for s in sources if sources is not None else nodes:
        dist, sigma, order = {s: 0}, {s: 1.0}, []
        preds = {v: [] for v in nodes}
        queue = deque([s])
        while queue:
            v = queue.popleft()
            order.append(v)
            for w in sorted(adj[v]):
                if w not in dist:
                    dist[w] = dist[v] + 1
                    sigma[w] = 0.0
                    queue.append(w)
                if dist[w] == dist[v] + 1:
                    sigma[w] += sigma[v]
                    preds[w].append(v)
        delta = {v: 0.0 for v in nodes}
        for w in reversed(order):
            for v in preds[w]:
                delta[v] += sigma[v] / sigma[w] * (1 + delta[w])
            if w != s:
                bc[w] += delta[w]
    return bc


def _random_graph(seed, n=30, m=80):
    rnd = random.Random(seed)
    # Made-up edges with repeated rows, loops and opposite pairs mixed in.
    edges = [(rnd.randint(1, n), rnd.randint(1, n)) for _ in range(m)]
    edges += edges[:5] + [(b, a) for a, b in edges[5:12]]
    return edges


def _edges_frame(spark, graphs):
    rows = [(name, s, d, 100, 1.0) for name, edges in graphs.items() for s, d in edges]
    return spark.createDataFrame(rows, "snapshot string, src bigint, dst bigint, value_satoshi bigint, value_usd double")


def _fastrp_numpy(edges, start, weights):
    nodes = sorted(start)
    index = {v: i for i, v in enumerate(nodes)}
    a = np.zeros((len(nodes), len(nodes)))
    for s, d in edges:
        if s != d:
            a[index[s], index[d]] = a[index[d], index[s]] = 1.0
    deg = a.sum(axis=1)
    walk = np.divide(a, deg[:, None], out=np.zeros_like(a), where=deg[:, None] > 0)
    cur = np.array([start[v] for v in nodes])
    total = np.zeros_like(cur)
    for w in weights:
        cur = walk @ cur
        norms = np.linalg.norm(cur, axis=1)
        cur = np.divide(cur, norms[:, None], out=np.zeros_like(cur), where=norms[:, None] > 0)
        cur[deg == 0] = 0.0
        total += w * cur
    return {v: total[index[v]] for v in nodes}


def test_graph_convolution_matches_dense_numpy(spark):
    graphs = {"random": _random_graph(11), "messy": GRAPHS["messy"]}
    df = _edges_frame(spark, graphs)
    x0 = G.vertex_inputs(df)
    layers = [
        {(r.snapshot, r.id): np.array([getattr(r, c) for c in G.VERTEX_FEATURES]) for r in layer.collect()}
        for layer in G.propagate(df, x0, hops=2)
    ]
    for name, edges in graphs.items():
        nodes = sorted({x for e in edges for x in e})
        index = {v: i for i, v in enumerate(nodes)}
        a = np.eye(len(nodes))
        for s, d in edges:
            if s != d:
                a[index[s], index[d]] = a[index[d], index[s]] = 1.0
        inv = 1.0 / np.sqrt(a.sum(axis=1))
        norm = a * inv[:, None] * inv[None, :]
        ins = {v: sum(1 for s, d in edges if d == v) for v in nodes}
        outs = {v: sum(1 for s, d in edges if s == v) for v in nodes}
        x = np.array(
            [[math.log1p(ins[v]), math.log1p(outs[v]), math.log1p(100 * ins[v]), math.log1p(100 * outs[v])] for v in nodes]
        )
        for h in range(3):
            for v in nodes:
                assert np.allclose(layers[h][(name, v)], x[index[v]], atol=1e-9), (name, h, v)
            x = norm @ x


def test_snapshot_labels_follow_event_days(spark):
    snaps = spark.createDataFrame(
        [("year", "2011"), ("year", "2012"), ("hour", "2020-05-07-13"), ("hour", "2020-05-28-00")],
        "resolution string, snapshot string",
    )
    days = G.snapshot_days(snaps)
    events = spark.createDataFrame(
        [(dt.date(2010, 12, 30), dt.date(2011, 1, 2)), (dt.date(2020, 5, 4), dt.date(2020, 5, 27)), (dt.date(2020, 5, 29), None)],
        "event_date date, end_date date",
    )
    got = {r.snapshot: r.label for r in G.snapshot_labels(days, events).collect()}
    assert got == {"2011": 1, "2012": 0, "2020-05-07-13": 1, "2020-05-28-00": 0}


def test_snapshot_event_scores_on_tables_are_repeatable(spark, data_root, tmp_root):
    tables = f"{data_root}/sf0.01"
    edges = q._edges(spark, tables)
    events = spark.read.parquet(f"{tables}/market_events.parquet")
    first, auc = G.snapshot_event_scores(edges, events, f"{tmp_root}/m1")
    second, _ = G.snapshot_event_scores(edges, events, f"{tmp_root}/m2")
    a = {r.snapshot: r for r in first.collect()}
    b = {r.snapshot: r for r in second.collect()}
    assert set(a) == {r.snapshot for r in edges.select("snapshot").distinct().collect()}
    for s, r in a.items():
        assert 0.0 <= r.score <= 1.0
        assert r.score == pytest.approx(b[s].score, abs=1e-12)
        assert r.split == ("test" if s >= "2021" else "train")
    assert math.isnan(auc) or 0.0 <= auc <= 1.0


def test_event_scores_read_stored_readouts(spark, tmp_root):
    # Made-up amounts between made-up entities; one event in 2019 and one in 2021.
    edges = spark.createDataFrame(
        [("year", str(y), a, a % 3 + y % 2, 100 * a) for y in range(2017, 2023) for a in range(1, 6)],
        "resolution string, snapshot string, src long, dst long, value_satoshi long",
    )
    days = [(dt.date(2019, 5, 1), None), (dt.date(2021, 5, 1), None)]
    events = spark.createDataFrame(days, "event_date date, end_date date")
    scored, _ = G.snapshot_event_scores(edges, events, f"{tmp_root}/model")
    assert scored.count() == 6
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan
