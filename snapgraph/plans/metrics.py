"""The per-vertex metric table every graph job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgraph.operators.clustering import triangle_capacity
from snapgraph.operators.degrees import degrees
from snapgraph.operators.graph import K
from snapgraph.operators.triangles import triangles_per_vertex

VERTEX_METRIC_COLUMNS = [
    "snapshot",
    "id",
    "in_degree",
    "out_degree",
    "degree",
    "triangles_count",
    "triangles_max_count",
    "lcc",
]


def vertex_metrics(edges: DataFrame) -> DataFrame:
    """Degrees, triangles, capacity and lcc of every vertex of every snapshot.

    The degree table lists every vertex; the triangle counts (only vertices on
    a triangle) join onto it by ``(snapshot, id)``.  Both sides come out of
    aggregations hash-partitioned on that key, so the join adds no shuffle of
    its own.
    """
    deg = degrees(edges)
    tri = triangles_per_vertex(edges)
    t = F.coalesce(F.col("triangles"), F.lit(0)).cast("long")
    cap = triangle_capacity("degree")
    return deg.join(tri, K, "left").select(
        *K,
        "in_degree",
        "out_degree",
        "degree",
        t.alias("triangles_count"),
        cap.alias("triangles_max_count"),
        F.coalesce(F.try_divide(t.cast("double"), F.nullif(cap, F.lit(0.0))), F.lit(0.0)).alias("lcc"),
    )
