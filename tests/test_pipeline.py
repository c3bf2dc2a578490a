"""Compute, report, resume and refresh jobs over delivered edge files."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from snapgraph.plans import pipeline
from snapgraph.sources.edges import delivered_glob, read_edge_files
from snapgraph.sources.metric_store import MetricStore

from small_graphs import GRAPHS


def _write_file(root, res, date, n, edges, id_type=pa.int64(), drop=None):
    folder = os.path.join(root, f"chain-{res}", "SNAPSHOT", "EDGES", res)
    os.makedirs(folder, exist_ok=True)
    cols = {
        "SRC_ID": pa.array([s for s, _ in edges], id_type),
        "DST_ID": pa.array([d for _, d in edges], id_type),
        "VALUE_SATOSHI": pa.array([100] * len(edges), pa.int64()),
        "VALUE_USD": pa.array([1.0] * len(edges), pa.float64()),
    }
    if drop:
        cols.pop(drop)
    path = os.path.join(folder, f"chain-date-{date}-file-id-{n}.snappy.parquet")
    pq.write_table(pa.table(cols), path, compression="snappy")
    return path


@pytest.fixture()
def delivered(tmp_root):
    # 2009: the paw graph in a 32-bit file; 2010: k4 split over two files with a wide id;
    # 2011: an empty file.
    _write_file(tmp_root, "year", "2011", 2, [], pa.int32())
    _write_file(tmp_root, "year", "2009", 0, GRAPHS["paw"], pa.int32())
    _write_file(tmp_root, "year", "2010", 1, GRAPHS["k4"][:3])
    _write_file(tmp_root, "year", "2010", 3, GRAPHS["k4"][3:] + [(3_000_000_000, 1)])
    return tmp_root


def _files(spark, root, written=None):
    paths = sorted(
        os.path.join(dp, f) for dp, _, fs in os.walk(root) for f in fs if f.endswith(".snappy.parquet")
    )
    written = written or {}
    rows = [(p, "year", written.get(os.path.basename(p), dt.datetime(2020, 1, 1))) for p in paths]
    return spark.createDataFrame(rows, "file_path string, resolution string, written_at timestamp")


def test_read_edge_files_widens_ids_in_one_scan(spark, delivered):
    raw = read_edge_files(spark, delivered_glob(delivered, "year"))
    assert raw.schema["src_id"].dataType.typeName() == "long"
    assert raw.count() == 4 + 6 + 1
    assert raw.where("src_id = 3000000000").count() == 1


def test_missing_declared_column_fails(spark, tmp_root):
    _write_file(tmp_root, "year", "2012", 0, [(1, 2)], drop="VALUE_USD")
    with pytest.raises(ValueError, match="VALUE_USD|value_usd"):
        read_edge_files(spark, delivered_glob(tmp_root, "year"))


def test_compute_writes_tables_and_report_reads_them(spark, delivered, tmp_root):
    out = os.path.join(tmp_root, "out")
    raw = read_edge_files(spark, delivered_glob(delivered, "year"))
    files = _files(spark, delivered)
    scalar = {r["snapshot"]: r for r in pipeline.compute_snapshot_metrics(spark, raw, files, out).collect()}
    assert set(scalar) == {"2009", "2010"}
    assert scalar["2009"]["global_cc"] == pytest.approx(3 / 5)
    assert scalar["2010"]["vertices"] == 5 and scalar["2010"]["edges"] == 7
    store = MetricStore(spark, out, "year")
    assert store.read_table("degrees").count() == 9
    assert store.read_table("triangles").where("snapshot = '2009'").count() == 4
    committed = {r["snapshot"] for r in store.committed().collect()}
    assert committed == {"2009", "2010", "2011"}
    stats = pipeline.distribution_report(spark, out)
    rows = {(r["snapshot"], r["metric"]): r for r in stats.collect()}
    assert rows[("2009", "lcc")]["n"] == 3
    assert rows[("2009", "lcc")]["median"] == 1.0
    hist = store.read_table("histogram", log="report")
    assert hist.where("snapshot = '2009' AND metric = 'degree'").count() == 250


def test_resume_finishes_only_missing_snapshots(spark, delivered, tmp_root):
    out = os.path.join(tmp_root, "out")
    raw = read_edge_files(spark, delivered_glob(delivered, "year"))
    files = _files(spark, delivered)
    store = MetricStore(spark, out, "year")
    # An interrupted run: 2009 committed; 2010 written but never committed.
    only_2009 = files.where("file_path LIKE '%date-2009-%'")
    pipeline.compute_snapshot_metrics(spark, raw.where("source_file LIKE '%date-2009-%'"), only_2009, out)
    before = store.committed().collect()
    run_2009 = {r["snapshot"]: r["run"] for r in before}["2009"]
    partial = raw.where("source_file LIKE '%date-2010-%'")
    from snapgraph.plans.metrics import vertex_metrics
    from snapgraph.sources.edges import clean_edges

    vm = vertex_metrics(clean_edges(partial, "year"))
    store.write_table("degrees", vm.select("snapshot", "id", "in_degree", "out_degree", "degree"), "00000000-partial")
    assert store.read_table("degrees").where("snapshot = '2010'").count() == 0
    full = pipeline.resume_snapshot_metrics(spark, raw, files, out)
    assert {r["snapshot"] for r in full.collect()} == {"2009", "2010"}
    after = {r["snapshot"]: r["run"] for r in store.committed().collect()}
    assert after["2009"] == run_2009
    assert store.read_table("degrees").where("snapshot = '2010'").count() == 5
    again = pipeline.resume_snapshot_metrics(spark, raw, files, out)
    assert {r["snapshot"]: r["run"] for r in store.committed().collect()} == after
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, full.collect()))


def test_refresh_replaces_only_touched_snapshots(spark, delivered, tmp_root):
    out = os.path.join(tmp_root, "out")
    raw = read_edge_files(spark, delivered_glob(delivered, "year"))
    files = _files(spark, delivered)
    store = MetricStore(spark, out, "year")
    pipeline.compute_snapshot_metrics(spark, raw, files, out)
    runs = {r["snapshot"]: r["run"] for r in store.committed().collect()}
    # A late correction for 2009 lands.
    _write_file(delivered, "year", "2009", 9, [(4, 1), (4, 2)])
    late = {"chain-date-2009-file-id-9.snappy.parquet": dt.datetime(2023, 5, 1)}
    raw2 = read_edge_files(spark, delivered_glob(delivered, "year"))
    files2 = _files(spark, delivered, late)
    rows = pipeline.refresh_snapshots(spark, raw2, files2, out, dt.datetime(2022, 1, 1)).collect()
    assert [r["snapshot"] for r in rows] == ["2009"]
    assert rows[0]["edges"] == 6
    after = {r["snapshot"]: r["run"] for r in store.committed().collect()}
    assert after["2010"] == runs["2010"] and after["2009"] != runs["2009"]
    fresh = os.path.join(tmp_root, "fresh")
    pipeline.compute_snapshot_metrics(spark, raw2, files2, fresh)
    want = sorted(map(tuple, MetricStore(spark, fresh, "year").read_table("triangles").collect()))
    assert sorted(map(tuple, store.read_table("triangles").collect())) == want


def test_csv_store_round_trip_keeps_types(spark, delivered, tmp_root):
    out = os.path.join(tmp_root, "csv")
    raw = read_edge_files(spark, delivered_glob(delivered, "year"))
    pipeline.compute_snapshot_metrics(spark, raw, _files(spark, delivered), out, fmt="csv")
    tri = MetricStore(spark, out, "year", fmt="csv").read_table("triangles")
    assert dict(tri.dtypes)["lcc"] == "double" and dict(tri.dtypes)["triangles_count"] == "bigint"
    assert tri.where("snapshot = '2009' AND id = 3").collect()[0]["lcc"] == pytest.approx(1 / 3)
