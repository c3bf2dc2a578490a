"""Delivered files are loaded once each, whatever the number and order of the loads."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from snapgraph.sources.loading import load_delivered_files, loaded_edges, loaded_files

NAMES = {
    "year": "chain-year/SNAPSHOT/EDGES/year/chain-date-{}-file-id-{}.snappy.parquet",
    "hour": "chain-hour/SNAPSHOT/EDGES/hour/chain-date-{}-file-id-{}.snappy.parquet",
}
FILES = [  # name, ids, and the kind of number they are stored as
    (NAMES["year"].format("2015", 0), [(1, 2), (None, 3), (1, 2)], pa.int32()),
    (NAMES["year"].format("2015", 1), [(2**40, 2)], pa.int64()),
    (NAMES["hour"].format("2020-03-01-05", 7), [(4, 4), (4, None)], pa.int64()),
    (NAMES["year"].format("2016", 0), [], pa.int64()),
]


def deliver(root, files):
    for name, ids, kind in files:
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        source, target = zip(*ids, strict=True) if ids else ((), ())
        table = {
            "SRC_ID": pa.array(source, kind), "DST_ID": pa.array(target, kind),
            "VALUE_SATOSHI": pa.array([10] * len(ids), pa.int64()), "VALUE_USD": pa.array([None] * len(ids), pa.float64()),
        }
        pq.write_table(pa.table(table), path)


def rows(table):
    return sorted((tuple(r) for r in table.collect()), key=repr)


@pytest.fixture(scope="module")
def whole(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("one delivery+a"))  # names with signs that URIs encode
    deliver(root, FILES)
    table = os.path.join(root, "table")
    return rows(load_delivered_files(spark, root, table)), rows(loaded_edges(spark, table))


def test_every_file_is_accounted_for(whole):
    files, edges = whole
    assert files == sorted([
        (FILES[0][0], "year", "2015", 3, 2, 20), (FILES[1][0], "year", "2015", 1, 1, 10),
        (FILES[2][0], "hour", "2020-03-01-05", 2, 1, 10), (FILES[3][0], "year", "2016", 0, 0, 0),
    ], key=repr)
    assert sorted(e[3:5] for e in edges) == [(1, 2), (1, 2), (4, 4), (2**40, 2)]


def test_loads_in_several_deliveries_and_repeats_give_the_same(spark, whole, tmp_path):
    root, table = f"file://{tmp_path}/edges", str(tmp_path / "table")
    for file in reversed(FILES):
        deliver(str(tmp_path / "edges"), [file])
        for _ in range(2):
            load_delivered_files(spark, root, table)
    assert (rows(loaded_files(spark, table)), rows(loaded_edges(spark, table))) == whole


def test_a_load_that_stopped_leaves_nothing_that_counts(spark, whole, tmp_path):
    root, table = str(tmp_path / "edges"), str(tmp_path / "table")
    deliver(root, FILES[:1])
    load_delivered_files(spark, root, table)
    # Made up for the test: edges of a load that never wrote its record.
    loaded_edges(spark, table).write.partitionBy("resolution", "snapshot").parquet(f"{table}/edges/load=stopped")
    deliver(root, FILES[1:])
    load_delivered_files(spark, root, table)
    assert (rows(loaded_files(spark, table)), rows(loaded_edges(spark, table))) == whole


def test_a_missing_column_is_an_error_that_names_the_file(spark, tmp_path):
    root = str(tmp_path / "edges")
    deliver(root, FILES)
    bad = os.path.join(root, NAMES["year"].format("2017", 3))
    pq.write_table(pa.table({"SRC_ID": [1], "DST_ID": [2], "VALUE_SATOSHI": [1]}), bad)
    with pytest.raises(ValueError, match="2017-file-id-3.*value_usd"):
        load_delivered_files(spark, root, str(tmp_path / "table"))
    assert loaded_files(spark, str(tmp_path / "table")).count() == 0
