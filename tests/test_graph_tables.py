"""Any table as a graph, and the numbered graphs written for learning."""

from __future__ import annotations

import datetime as dt

from snapgraph.operators.graph import as_edges
from snapgraph.plans.graphs import graph_from_table, number_vertices

PAIRS = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 4), (1, 2), (None, 5), (6, None)]


def test_column_names_and_text_ends_change_nothing(spark, tmp_root):
    numbers = spark.createDataFrame([(a, b, "x", 7) for a, b in PAIRS], "payer long, payee long, src string, snapshot int")
    texts = spark.createDataFrame([(b and str(b), a and str(a)) for a, b in PAIRS], "`to` string, `from` string")
    got = {r.id: tuple(r)[1:] for r in graph_from_table(numbers, "payer", "payee", f"{tmp_root}/numbers").collect()}
    same = {int(r.id): tuple(r)[1:] for r in graph_from_table(texts, "from", "to", f"{tmp_root}/texts").collect()}
    assert got == same
    assert got[3] == (1, 2, 3, 1, 3.0, 1 / 3) and got[4] == (2, 1, 3, 0, 3.0, 0.0)
    edges = spark.read.parquet(f"{tmp_root}/numbers/edges")
    assert edges.columns == ["src", "dst", "src_", "snapshot"] and edges.count() == 6
    assert sorted(r.id for r in spark.read.parquet(f"{tmp_root}/numbers/vertices").collect()) == [1, 2, 3, 4]


def test_text_ends_are_compared_exactly(spark, tmp_root):
    table = spark.createDataFrame([("a", "A"), ("a ", "a")], "x string, y string")
    assert {r.id for r in graph_from_table(table, "x", "y", tmp_root + "/g").collect()} == {"a", "A", "a "}


def test_edges_keep_a_column_named_snapshot(spark):
    row = as_edges(spark.createDataFrame([(1, 2, "mine")], "a long, b long, snapshot string"), "a", "b").first()
    assert (row.src, row.dst, row.snapshot, row.snapshot_) == (1, 2, "all", "mine")


def test_numbers_have_no_gaps_when_a_snapshot_spans_tasks(spark, tmp_root):
    rows = [("big", 7 * i, 7 * i + 7) for i in range(3000)] + [("small", 5, 5), ("small", 9, 5)]
    edges = spark.createDataFrame(rows, "snapshot string, src long, dst long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = number_vertices(edges, f"{tmp_root}/places").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    places = spark.read.parquet(f"{tmp_root}/places").where("snapshot = 'big'")
    assert places.selectExpr("shiftright(place, 33) AS part").distinct().count() > 1
    assert {r.id: r.node for r in got if r.snapshot == "big"} == {7 * i: i for i in range(3001)}
    assert {r.id: r.node for r in got if r.snapshot == "small"} == {5: 0, 9: 1}
