"""Graph-level metrics per snapshot: size, density, clustering summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgraph.operators.clustering import clustering_totals


def graph_size(degree_table: DataFrame) -> DataFrame:
    """``(snapshot, vertices, edges)`` from a degree table: n rows, m = sum of out-degrees."""
    return degree_table.groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("vertices"), F.sum("out_degree").cast("long").alias("edges")
    )


def density_of(edges_col: str = "edges", vertices_col: str = "vertices"):
    """Directed density m / (n(n-1)); NULL when n = 1; never clamped."""
    n = F.col(vertices_col).cast("double")
    return F.try_divide(F.col(edges_col).cast("double"), F.nullif(n * (n - F.lit(1.0)), F.lit(0.0)))


def density(size_table: DataFrame) -> DataFrame:
    return size_table.select("snapshot", density_of().alias("density"))


def snapshot_metrics(vertex_table: DataFrame) -> DataFrame:
    """One aggregate over the vertex metrics gives every graph-level number.

    ``vertex_table`` needs ``snapshot, out_degree, triangles_count,
    triangles_max_count, lcc``.  Returns ``(snapshot, vertices, edges,
    global_cc, average_cc, density)``.
    """
    agg = vertex_table.groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("vertices"),
        F.sum("out_degree").cast("long").alias("edges"),
        F.try_divide(
            F.sum("triangles_count").cast("double"), F.nullif(F.sum("triangles_max_count"), F.lit(0.0))
        ).alias("global_cc"),
        F.avg("lcc").alias("average_cc"),
    )
    return agg.select("snapshot", "vertices", "edges", "global_cc", "average_cc", density_of().alias("density"))


def graph_summary(vertex_table: DataFrame) -> DataFrame:
    """``(snapshot, global_cc, average_cc, density)``."""
    return snapshot_metrics(vertex_table).select("snapshot", "global_cc", "average_cc", "density")


__all__ = ["graph_size", "density", "density_of", "snapshot_metrics", "graph_summary", "clustering_totals"]
