"""Physical plans stay JVM-side and pruned; graph invariants hold on random multigraphs."""

from __future__ import annotations

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapgraph.operators import degrees, triangles
from snapgraph.plans import queries as q
from snapgraph.plans.metrics import vertex_metrics

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]

STRUCTURE_QUERIES = [
    "snapshot_vertices",
    "vertex_degrees",
    "triangle_counts",
    "local_clustering",
    "graph_summary",
    "graph_size",
    "textbook_clustering",
    "degree_distribution",
    "reciprocity",
    "edge_overlap",
    "entity_churn",
]

OTHER_QUERIES = [
    "weighted_degrees",
    "amount_distribution",
    "snapshot_volume",
    "top_degree_entities",
    "service_flow_matrix",
    "hub_exposure",
    "coin_price_hourly",
    "price_volatility",
    "address_entity_map",
    "service_tag_resolution",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", STRUCTURE_QUERIES + OTHER_QUERIES)
def test_plan_has_no_cartesian_product_or_python(spark, small_dir, name):
    plan = _plan(getattr(q, name)(spark, small_dir))
    assert not [w for w in FORBIDDEN if w in plan]


@pytest.mark.parametrize("name", STRUCTURE_QUERIES)
def test_structure_queries_scan_only_endpoints(spark, small_dir, name):
    plan = _plan(getattr(q, name)(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for schema in schemas:
        if "source_file" in schema:
            assert "value_satoshi" not in schema and "value_usd" not in schema, schema


def test_snapshot_filter_reaches_the_scan(spark, small_dir):
    edges = q._edges(spark, small_dir, "hour")
    plan = _plan(degrees.degrees(edges))
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(src_id\)", plan)


edge_lists = st.lists(
    st.tuples(st.integers(1, 7), st.integers(1, 7)), min_size=1, max_size=25
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, edges, name="g"):
    return spark.createDataFrame(
        [(name, s, d, 1, 1.0) for s, d in edges],
        "snapshot string, src bigint, dst bigint, value_satoshi bigint, value_usd double",
    )


@SETTINGS
@given(edges=edge_lists)
def test_degree_sums_equal_edge_rows(spark, edges):
    row = degrees.degrees(_frame(spark, edges)).agg(
        F.sum("in_degree").alias("i"), F.sum("out_degree").alias("o"), F.min("degree").alias("m")
    ).collect()[0]
    assert row.i == row.o == len(edges) and row.m >= 1


@SETTINGS
@given(edges=edge_lists)
def test_triangles_ignore_direction_and_repeats(spark, edges):
    base = {(r.id, r.triangles) for r in triangles.triangle_counts(_frame(spark, edges)).collect()}
    changed = [(d, s) for s, d in edges] + edges[: len(edges) // 2]
    again = {(r.id, r.triangles) for r in triangles.triangle_counts(_frame(spark, changed)).collect()}
    assert base == again


@SETTINGS
@given(edges=edge_lists)
def test_clustering_between_zero_and_one(spark, edges):
    vm = vertex_metrics(_frame(spark, edges))
    row = vm.agg(F.min("lcc").alias("lo"), F.max("lcc").alias("hi")).collect()[0]
    assert 0.0 <= row.lo <= row.hi <= 1.0
