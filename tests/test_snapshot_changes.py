"""What stays and what changes from one snapshot to the next."""

from __future__ import annotations

from itertools import pairwise

from snapgraph.operators.temporal import STRETCH, edge_overlap, entity_churn

KIND = "resolution string, snapshot string, src long, dst long"


def test_overlap_and_churn_over_many_snapshots(spark):
    """Against Python sets, with more snapshots than are compared in one group and rows that repeat."""
    days = {("hour", f"2020-01-{d:02d}-00"): {(i, i % d) for i in range(d % 5, 20, 1 + d % 3)} for d in range(1, 3 * STRETCH + 2)}
    days |= {("year", "2019"): {(1, 2), (3, 3)}, ("year", "2021"): {(8, 9)}}
    edges = spark.createDataFrame([(*day, *pair) for day, pairs in days.items() for pair in [*pairs, *pairs]], KIND)
    shared, kept = {}, {}
    for (old, before), (new, now) in pairwise(sorted(days.items())):
        if old[0] == new[0]:
            shared[new[1]] = (old[1], len(now & before), len(now | before), len(now & before) / len(now | before))
            a, b = ({x for pair in pairs for x in pair} for pairs in (before, now))
            kept[new[1]] = (old[1], len(a & b), len(b - a), len(a - b))
    assert {r.snapshot: tuple(r)[1:] for r in edge_overlap(edges).collect()} == shared
    assert {r.snapshot: tuple(r)[1:] for r in entity_churn(edges).collect()} == kept


def test_rows_without_a_snapshot_or_resolution(spark):
    """Rows without a snapshot are no predecessor; those without a resolution form one of their own."""
    rows = [("year", None, 1, 2), ("year", "2019", 1, 2), ("year", "2020", 1, 2), (None, "a", 5, 6), (None, "b", 5, 7)]
    got = {tuple(r) for r in edge_overlap(spark.createDataFrame(rows, KIND)).collect()}
    assert got == {("2020", "2019", 1, 1, 1.0), ("b", "a", 0, 2, 0.0)}
    assert edge_overlap(spark.createDataFrame([], KIND)).count() == 0


def test_items_are_shuffled_once(spark):
    edges = spark.createDataFrame([("year", "2019", 1, 2), ("year", "2020", 1, 2)], KIND)
    plan = edge_overlap(edges)._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange hashpartitioning" in line and "src" in line for line in plan.splitlines()) == 1
