"""Degrees, triangles, clustering, density and PageRank on small graphs with known answers."""

from __future__ import annotations

import pytest

from snapgraph.operators import clustering, degrees, graph, summary, triangles
from snapgraph.plans.metrics import vertex_metrics

from small_graphs import GRAPHS, SUMMARY, VERTEX, edges_df


def _by_snapshot(rows, cols):
    out = {}
    for r in sorted(rows, key=lambda r: (r["snapshot"], r["id"])):
        out.setdefault(r["snapshot"], []).append(tuple(r[c] for c in cols))
    return out


@pytest.fixture(scope="module")
def edges(spark):
    return edges_df(spark)


def test_degrees(edges):
    got = _by_snapshot(degrees.degrees(edges).collect(), ["in_degree", "out_degree", "degree"])
    for name, (ins, outs, *_rest) in VERTEX.items():
        assert [g[0] for g in got[name]] == ins, name
        assert [g[1] for g in got[name]] == outs, name
        assert [g[2] for g in got[name]] == [i + o for i, o in zip(ins, outs)], name


def test_vertex_metrics(edges):
    got = _by_snapshot(
        vertex_metrics(edges).collect(), ["triangles_count", "triangles_max_count", "lcc"]
    )
    for name, (_i, _o, tri, cap, lcc) in VERTEX.items():
        assert [g[0] for g in got[name]] == tri, name
        assert [g[1] for g in got[name]] == [float(c) for c in cap], name
        assert [g[2] for g in got[name]] == pytest.approx([float(x) for x in lcc]), name


def test_triangle_counts_include_loop_only_vertices(edges):
    got = _by_snapshot(triangles.triangle_counts(edges).collect(), ["triangles"])
    for name, (_i, _o, tri, _c, _l) in VERTEX.items():
        assert [g[0] for g in got[name]] == tri, name


def test_local_clustering_operator_matches_vertex_table(edges):
    deg = degrees.degrees(edges)
    tri = triangles.triangle_counts(edges)
    got = _by_snapshot(clustering.local_clustering(tri, deg).collect(), ["lcc"])
    for name, (*_x, lcc) in VERTEX.items():
        assert [g[0] for g in got[name]] == pytest.approx([float(x) for x in lcc]), name


def test_summary(edges):
    rows = {r["snapshot"]: r for r in summary.snapshot_metrics(vertex_metrics(edges)).collect()}
    for name, (gcc, acc, dens) in SUMMARY.items():
        r = rows[name]
        for got, want in ((r["global_cc"], gcc), (r["average_cc"], acc), (r["density"], dens)):
            if want is None:
                assert got is None, name
            else:
                assert got == pytest.approx(float(want)), name


def test_graph_size_and_parallel_density(spark):
    e = spark.createDataFrame([("parallel", 1, 2)] * 3, "snapshot string, src bigint, dst bigint")
    size = summary.graph_size(degrees.degrees(e)).collect()[0]
    assert (size["vertices"], size["edges"]) == (2, 3)
    assert summary.density(summary.graph_size(degrees.degrees(e))).collect()[0]["density"] == 1.5


def test_textbook_clustering_mutual_triangle_is_one(edges):
    rows = clustering.textbook_clustering(edges).where("snapshot = 'mutual'").collect()
    assert sorted(r["lcc"] for r in rows) == [1.0, 1.0, 1.0]
    loop = clustering.textbook_clustering(edges).where("snapshot = 'loop'").collect()
    assert [(r["neighbours"], r["triangles"], r["lcc"]) for r in loop] == [(0, 0, 0.0)]


def test_snapshot_isolation(spark, edges):
    together = {(r["snapshot"], r["id"], r["lcc"], r["degree"]) for r in vertex_metrics(edges).collect()}
    alone = set()
    for name in GRAPHS:
        one = edges_df(spark, [name])
        alone |= {(r["snapshot"], r["id"], r["lcc"], r["degree"]) for r in vertex_metrics(one).collect()}
    assert together == alone


def test_hub_has_no_wedges(spark):
    n = 20000
    hub = spark.range(1, n + 1).selectExpr("'hub' AS snapshot", "0L AS src", "id AS dst")
    vm = vertex_metrics(hub).where("id = 0").collect()[0]
    assert vm["triangles_max_count"] == n * (n - 1) / 2
    assert vm["triangles_count"] == 0
    o = triangles.oriented_pairs(graph.undirected_pairs(hub))
    assert o.where("u = 0").count() == 0


def test_only_vertices_with_two_neighbours_look_for_triangles(spark):
    paw = spark.createDataFrame([("g", 1, 2), ("g", 2, 3), ("g", 3, 1), ("g", 3, 4), ("g", 5, 6)], "snapshot string, src long, dst long")
    o = triangles.oriented_pairs(graph.undirected_pairs(paw)).collect()
    assert {frozenset((r.u, r.v)) for r in o} == {frozenset(p) for p in [(1, 2), (2, 3), (1, 3)]}
