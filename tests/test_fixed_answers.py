"""Answers worked out by hand for cases that are easy to get wrong."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

import pytest

from snapgraph.operators.components import core_numbers, strong_components
from snapgraph.operators.graph import as_edges
from snapgraph.operators.prices import hourly_price
from snapgraph.operators.services import normalise_category
from snapgraph.operators.temporal import anomaly_flags
from snapgraph.plans.metrics import vertex_metrics
from snapgraph.plans.queries import read_snapshot_edges
from snapgraph.sources.storage import arrow_filesystem
from snapgraph.sources.tables import TABLE_SCHEMAS

START = datetime(2020, 5, 1, 12, tzinfo=UTC)


def transfer(tx: str, minutes_late: int, hour: int = 0):
    ts = START + timedelta(hours=hour)
    return (tx, 0, ts, 1, 2, 10, 1.0, "ab" * 50, ts + timedelta(minutes=minutes_late))


def test_an_unknown_feed_never_beats_a_preferred_one(spark):
    rows = [(START, "aaa_feed", 5.0, 1.0), (START, "feed_b", 7.0, 1.0)]
    prices = spark.createDataFrame(rows, TABLE_SCHEMAS["coin_prices"])
    assert [r["price_source"] for r in hourly_price(prices).collect()] == ["feed_b"]


def test_categories_lose_all_surrounding_white_space(spark):
    df = spark.createDataFrame([("\tMining  Pool\n",)], "c string")
    assert df.select(normalise_category("c")).first()[0] == "mining_pool"


def test_a_chain_has_core_one_and_no_cycles(spark):
    edges = spark.createDataFrame([("s", i, i + 1) for i in range(12)], "snapshot string, src bigint, dst bigint")
    assert {r["core"] for r in core_numbers(edges).collect()} == {1}
    assert all(r["id"] == r["component"] for r in strong_components(edges).collect())


def test_hadoop_paths_open_in_tasks(tmp_root):
    for uri in (tmp_root, f"file:{tmp_root}", f"file://{tmp_root}"):
        files, path = arrow_filesystem(uri)
        assert files.type_name == "local" and path == tmp_root


def test_any_table_becomes_a_graph(spark):
    rows = [("a", "b", 1), ("b", "c", 2), ("c", "a", 3), ("a", "a", 4), ("a", None, 5), ("A", "b", 6)]
    edges = as_edges(spark.createDataFrame(rows, "payer string, payee string, note int"), "payer", "payee")
    assert set(edges.columns) == {"src", "dst", "note", "snapshot"} and edges.count() == 5
    found = {r["id"]: (r["in_degree"], r["out_degree"], r["triangles_count"], r["lcc"]) for r in vertex_metrics(edges).collect()}
    assert found == {"a": (2, 2, 1, 1 / 6), "b": (2, 1, 1, 1 / 3), "c": (1, 1, 1, 1.0), "A": (0, 1, 0, 0.0)}


def test_one_part_file_without_a_column_is_an_error(spark, tmp_root):
    whole = spark.createDataFrame([("year/x-date-2016-file-id-0.snappy.parquet", 1, 2, 3, 4.0)], TABLE_SCHEMAS["snapshot_edges"])
    whole.write.parquet(f"{tmp_root}/snapshot_edges.parquet")
    assert read_snapshot_edges(spark, tmp_root).count() == 1
    whole.drop("value_satoshi").write.mode("append").parquet(f"{tmp_root}/snapshot_edges.parquet")
    with pytest.raises(ValueError, match="value_satoshi"):
        read_snapshot_edges(spark, tmp_root)


def test_a_jump_after_a_full_day_is_flagged(spark):
    hours = [(f"2020-01-01-{h:02d}", 10 + h % 2, 5, 0.5) for h in range(24)] + [("2020-01-02-00", 20, 5, 0.5)]
    flags = anomaly_flags(spark.createDataFrame(hours, "snapshot string, edges long, vertices long, density double"))
    assert [(r["snapshot"], r["metric"], r["z"]) for r in flags.where("flagged").collect()] == [("2020-01-02-00", "edges", pytest.approx(19.0))]
