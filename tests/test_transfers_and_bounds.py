"""Approximate queries against their stated bounds, the transfer stream's restart, the event model."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest

from snapgraph.plans import queries as q


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_triangle_total_matches_exact_count(spark, small):
    exact = {}
    for r in q.triangle_counts(spark, small).collect():
        exact[r["snapshot"]] = exact.get(r["snapshot"], 0) + r["triangles"]
    got = {r["snapshot"]: r["est_triangles"] for r in q.approx_triangle_total(spark, small).collect()}
    assert got == {k: v / 3 for k, v in exact.items()}


def test_triangle_total_of_a_dense_graph_is_exact(spark):
    from snapgraph.operators.triangles import triangle_totals

    n = 60
    rows = [("dense", i, j) for i in range(n) for j in range(i + 1, n)]
    edges = spark.createDataFrame(rows, "snapshot string, src bigint, dst bigint")
    assert triangle_totals(edges).collect()[0]["triangles"] == n * (n - 1) * (n - 2) // 6
