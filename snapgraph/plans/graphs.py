"""Jobs that write whole graphs as tables: any table as a graph, and numbered graphs for learning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapgraph.operators.graph import K, name_ends, vertices
from snapgraph.operators.graph_events import snapshot_days, snapshot_labels
from snapgraph.operators.skew import hot_sources, salt_links, small_side, spread_rows
from snapgraph.plans.metrics import vertex_metrics
from snapgraph.sources.storage import materialize, new_work_dir

#: ``monotonically_increasing_id`` keeps the partition number above this bit.
_PARTITION_BIT = 33


def graph_from_table(table: DataFrame, src_col: str, dst_col: str, root: str) -> DataFrame:
    """Write ``table`` as a graph and return every vertex's degrees, triangles and clustering.

    ``src_col`` and ``dst_col`` name the endpoint columns, numbers or text of
    one type; text is compared exactly.  ``root/edges`` gets the rows that
    have both ends, as ``src`` and ``dst`` with all other columns, and
    ``root/vertices`` the distinct ends as ``id``.
    """
    edges = materialize(name_ends(table, src_col, dst_col), f"{root}/edges")
    ends = edges.select(F.lit("all").alias("snapshot"), "src", "dst")
    vertices(ends).select("id").write.parquet(f"{root}/vertices")
    return vertex_metrics(ends).drop("snapshot")


def number_vertices(edges: DataFrame, path: str) -> DataFrame:
    """``(snapshot, id, node)``: the vertices of each snapshot numbered from 0 by ascending id.

    The vertices are sorted over range partitions and written to ``path`` with
    their place in the partition; the count of vertices in earlier partitions
    turns places into gap-free numbers.  A huge snapshot spans many tasks.
    """
    placed = materialize(
        vertices(edges)
        .repartitionByRange(*K)
        .sortWithinPartitions(*K)
        .select(*K, F.monotonically_increasing_id().alias("place")),
        path,
    ).withColumn("part", F.shiftright("place", _PARTITION_BIT))
    parts = placed.groupBy("snapshot", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("held"))
    earlier = Window.partitionBy("snapshot").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("held").over(earlier), F.lit(0)) - F.col("first")
    shifts = small_side(parts.select("snapshot", "part", shift.alias("shift")), "vertex-ranges")
    return placed.join(shifts, ["snapshot", "part"]).select(*K, (F.col("place") + F.col("shift")).alias("node"))


def _with_number(pairs: DataFrame, nodes: DataFrame, end: str, other: str) -> DataFrame:
    """``pairs`` plus ``<end>_node``; the pairs of a hub are spread over several tasks."""
    hot = hot_sources(pairs, key=end)
    numbers = spread_rows(nodes.select("snapshot", F.col("id").alias(end), F.col("node").alias(f"{end}_node")), hot, key=end)
    return salt_links(pairs, hot, key=end, spread=other).join(numbers, ["snapshot", end, "salt"]).drop("salt")


def write_learning_dataset(edges: DataFrame, features: DataFrame, events: DataFrame, root: str) -> DataFrame:
    """Write all snapshot graphs as tables of numbered edges, nodes and labelled graphs; return the edges.

    * ``root/edges``: one row per snapshot and ordered pair, loops included:
      ``src_node``, ``dst_node``, ``edges`` (rows of the pair), ``satoshi_total``;
    * ``root/nodes``: ``snapshot``, ``node``, ``id`` and the columns of ``features``;
    * ``root/graphs``: ``snapshot``, ``nodes`` and ``label``, 1 if the snapshot
      shares a day with any event.
    """
    spark = edges.sparkSession
    nodes = materialize(
        number_vertices(edges, f"{new_work_dir(spark, 'vertex-places')}/places").join(features, K), f"{root}/nodes"
    )
    pairs = materialize(
        edges.groupBy("snapshot", "src", "dst").agg(
            F.count(F.lit(1)).alias("edges"), F.coalesce(F.sum("value_satoshi"), F.lit(0)).cast("long").alias("satoshi_total")
        ),
        f"{new_work_dir(spark, 'snapshot-pairs')}/pairs",
    )
    numbered = _with_number(_with_number(pairs, nodes, "src", "dst"), nodes, "dst", "src")
    labels = snapshot_labels(snapshot_days(edges), events).select("snapshot", "label")
    nodes.groupBy("snapshot").agg(F.count(F.lit(1)).alias("nodes")).join(labels, "snapshot").write.parquet(f"{root}/graphs")
    return materialize(numbered.select("snapshot", "src_node", "dst_node", "edges", "satoshi_total"), f"{root}/edges")
