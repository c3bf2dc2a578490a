"""Clustering coefficients.

The project's local clustering divides undirected simple-graph triangles by a
capacity built from the *directed total* degree (edge rows in plus out), so
opposite and parallel edges and loops raise the denominator only: a triangle
with all six directed edges has lcc 1/6.  The degree table is an argument, so
a caller that passes distinct-neighbour counts gets the textbook value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapgraph.operators.graph import K, neighbour_counts, undirected_pairs, vertices
from snapgraph.operators.triangles import triangle_counts


def triangle_capacity(degree: Column | str) -> Column:
    """d(d-1)/2 in double: the most triangles a degree d allows."""
    d = (F.col(degree) if isinstance(degree, str) else degree).cast("double")
    return d * (d - F.lit(1.0)) / F.lit(2.0)


def local_clustering(triangles: DataFrame, degree_table: DataFrame) -> DataFrame:
    """``(snapshot, id, triangles_count, degree, triangles_max_count, lcc)``.

    ``triangles`` has ``(snapshot, id, triangles)``; ``degree_table`` has
    ``(snapshot, id, degree)``.  A vertex missing from either side gets 0
    there; lcc is 0 where the capacity is 0.
    """
    t = triangles.select(*K, F.col("triangles").alias("triangles_count"))
    d = degree_table.select(*K, "degree")
    joined = t.join(d, K, "full")
    tc = F.coalesce(F.col("triangles_count"), F.lit(0)).cast("long")
    deg = F.coalesce(F.col("degree"), F.lit(0)).cast("long")
    cap = triangle_capacity(deg)
    return joined.select(
        *K,
        tc.alias("triangles_count"),
        deg.alias("degree"),
        cap.alias("triangles_max_count"),
        F.coalesce(F.try_divide(tc.cast("double"), F.nullif(cap, F.lit(0.0))), F.lit(0.0)).alias("lcc"),
    )


def clustering_totals(lcc_table: DataFrame) -> DataFrame:
    """Per snapshot: ``global_cc`` = sum t / sum capacity (NULL when 0), ``average_cc`` = mean lcc."""
    return lcc_table.groupBy("snapshot").agg(
        F.try_divide(
            F.sum("triangles_count").cast("double"), F.nullif(F.sum("triangles_max_count"), F.lit(0.0))
        ).alias("global_cc"),
        F.avg("lcc").alias("average_cc"),
    )


def textbook_clustering(edges: DataFrame) -> DataFrame:
    """Watts-Strogatz local clustering on distinct neighbours.

    ``(snapshot, id, neighbours, triangles, lcc)``; lcc is 0 when fewer than
    two neighbours.  Every endpoint appears, including loop-only vertices.
    """
    pairs = undirected_pairs(edges)
    k = neighbour_counts(pairs)
    verts = vertices(edges)
    t = triangle_counts(edges, verts)
    joined = verts.join(k, K, "left").join(t, K, "left")
    kk = F.coalesce(F.col("k"), F.lit(0)).cast("long")
    tt = F.coalesce(F.col("triangles"), F.lit(0)).cast("long")
    cap = triangle_capacity(kk)
    return joined.select(
        *K,
        kk.alias("neighbours"),
        tt.alias("triangles"),
        F.when(kk < 2, F.lit(0.0)).otherwise(F.try_divide(tt.cast("double"), cap)).alias("lcc"),
    )
