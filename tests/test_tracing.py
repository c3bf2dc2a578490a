"""Traces forward in time against a search of every trail, on small made-up histories."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from snapgraph.operators.tracing import trace_forward

START = dt.datetime(2020, 1, 1)


def all_trails(transfers, sources):
    """Earliest arrival and fewest transfers, by following every (arrival, hops) that is not beaten in both."""
    reached, waiting = {}, [(s, None, 0) for s in sources]
    while waiting:
        entity, at, hops = waiting.pop()
        for source, target, ts in transfers:
            if source == entity and target not in sources and (at is None or ts > at):
                known = reached.setdefault(target, set())
                if not any(t <= ts and h <= hops + 1 for t, h in known):
                    known.add((ts, hops + 1))
                    waiting.append((target, ts, hops + 1))
    return {e: (min(t for t, _ in found), min(h for _, h in found)) for e, found in reached.items()}


def trace(spark, rows, sources):
    moves = spark.createDataFrame([(a, b, None if t is None else START + dt.timedelta(seconds=t)) for a, b, t in rows], "src_id long, dst_id long, ts timestamp")
    found = trace_forward(moves, spark.createDataFrame([(s,) for s in sources], "entity_id long")).collect()
    return {r["entity_id"]: (int((r["reached_at"] - START).total_seconds()), r["hops"]) for r in found}


@pytest.mark.parametrize("seed", range(4))
def test_traces_equal_a_search_of_all_trails(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.randrange(25), rng.randrange(25), rng.randrange(30)) for _ in range(rng.choice([40, 90]))]
    assert trace(spark, [*rows, *rows[:5], (None, 1, 3), (0, None, 3)], [0, 1]) == all_trails(rows, {0, 1})


def test_the_shortest_trail_may_be_a_later_one(spark):
    # 0 -> 1 -> 2 arrives at 2, the direct transfer at 9; 3 is reached early over 2, or late in two transfers.
    rows = [(0, 1, 1), (1, 2, 2), (0, 2, 9), (2, 3, 4), (2, 3, 10), (2, 4, 2), (3, 0, 5)]
    assert trace(spark, rows, [0]) == {1: (1, 1), 2: (2, 1), 3: (4, 2)}
    assert trace(spark, rows, []) == {}
