"""The transfer stream's tables stay the same however the stream is split, replayed or late."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

import pyarrow.parquet as pq
import pytest

from snapgraph.functions.paths import snapshot_of
from snapgraph.sources.edges import delivered_glob, read_edge_files
from snapgraph.streaming.totals import RunningTotals

UTC = dt.timezone.utc


def transfer(tx, year, src, dst, satoshi=10, usd=1.0, arrived=1):
    """A made-up transfer of June 1 that arrived so many hours later."""
    ts = dt.datetime(year, 6, 1, 12, tzinfo=UTC)
    return (tx, 0, ts, src, dst, satoshi, usd, None, ts + dt.timedelta(hours=arrived))


# Made-up transfers: a triangle, parallel transfers, loops, null ends and amounts, and copies that
# arrive before and after the first one read.
ROWS = [
    transfer("a", 2015, 1, 2),
    transfer("b", 2015, 2, 3, usd=None),
    transfer("c", 2016, 5, 5),
    transfer("a", 2015, 1, 2, arrived=9),
    transfer("d", 2015, 3, 1),
    transfer("e", 2016, 5, None),
    transfer("f", 2015, 1, 2, satoshi=3),
    transfer("d", 2015, 3, 1, arrived=-2),
    transfer("g", 2017, 8, 9, usd=None),
    transfer("d", 2015, 3, 1, arrived=-5),
]


def rows_of(table):
    return sorted((tuple(r) for r in table.collect()), key=repr)


def delivered(spark, job):
    files = read_edge_files(spark, delivered_glob(job.snapshots_root, "year"))
    return rows_of(files.select(snapshot_of("source_file"), "src_id", "dst_id", "value_satoshi", "value_usd"))


def test_totals_merge_few_folders(spark, tmp_path):
    totals = RunningTotals(spark, str(tmp_path / "totals"), "k long, v long", lambda rows: rows.groupBy("k").agg({"v": "sum"}).toDF("k", "v"))
    rng, expected = random.Random(1), {}
    assert totals.read().count() == 0
    for batch in range(11):
        changes = [(rng.randrange(5), rng.randrange(9)) for _ in range(rng.randrange(4))]
        for key, value in changes:
            expected[key] = expected.get(key, 0) + value
        for _ in range(2):  # each batch is replayed once
            totals.add(spark.createDataFrame(changes, "k long, v long"), batch)
        assert {r["k"]: r["v"] for r in totals.read().collect()} == expected
    assert spark.read.parquet(str(tmp_path / "totals" / "batch=7")).count() == len({*expected})
