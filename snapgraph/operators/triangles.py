"""Undirected triangles of every snapshot.

Pairing all neighbours of a vertex of degree d costs d(d-1)/2 rows, which is
ruinous at a hub.  Instead each undirected edge points from its lower-ranked to
its higher-ranked end, rank = (distinct-neighbour count, id), and only
out-neighbours are paired.  Every vertex then has at most sqrt(2m) out-
neighbours, each triangle is found exactly once (at its lowest-ranked corner),
and the total work is O(m^1.5) (Suri and Vassilvitskii, 2011).  A hub has the
highest rank, so its edges point *into* it and it pairs nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgraph.operators.graph import K, neighbour_counts, undirected_pairs
from snapgraph.sources.storage import materialize, new_work_dir


def oriented_pairs(pairs: DataFrame) -> DataFrame:
    """``(snapshot, u, v, kv)``: each simple edge directed from lower to higher rank.

    ``kv`` is the neighbour count of ``v`` so that the rank of ``v`` travels
    with the edge.  Edges of a vertex without a second neighbour are left out,
    since they lie on no triangle; in transfer graphs these are most of them.
    """
    k = neighbour_counts(pairs).where(F.col("k") > 1)
    ka = k.select("snapshot", F.col("id").alias("a"), F.col("k").alias("ka"))
    kb = k.select("snapshot", F.col("id").alias("b"), F.col("k").alias("kb"))
    ranked = pairs.join(ka, ["snapshot", "a"]).join(kb, ["snapshot", "b"])
    a_low = F.col("ka") <= F.col("kb")  # a < b, so equal counts keep a first
    return ranked.select(
        "snapshot",
        F.when(a_low, F.col("a")).otherwise(F.col("b")).alias("u"),
        F.when(a_low, F.col("b")).otherwise(F.col("a")).alias("v"),
        F.when(a_low, F.col("kb")).otherwise(F.col("ka")).alias("kv"),
    )


def triangle_list(edges: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Every triangle once: ``(snapshot, u, v, w)`` with u the lowest-ranked corner.

    The pairs feed the neighbour counts and the rank joins, and the oriented
    pairs both sides of the wedge join and the closing join; both are written
    once to the shared checkpoint folder so that the edge scan, the pair
    deduplication and the rank joins run once, not three times.
    """
    spark = edges.sparkSession
    work = work_dir or new_work_dir(spark, "triangles")
    pairs = materialize(undirected_pairs(edges), f"{work}/pairs")
    o = materialize(oriented_pairs(pairs), f"{work}/oriented")
    first = o.select("snapshot", "u", F.col("v").alias("v"), F.col("kv").alias("kv1"))
    second = o.select("snapshot", "u", F.col("v").alias("w"), F.col("kv").alias("kw"))
    lower = (F.col("kv1") < F.col("kw")) | ((F.col("kv1") == F.col("kw")) & (F.col("v") < F.col("w")))
    wedges = first.join(second, ["snapshot", "u"]).where(lower).select("snapshot", "u", "v", "w")
    # v ranks below w, so a closing edge, if any, is oriented v -> w.
    closing = o.select("snapshot", F.col("u").alias("v"), F.col("v").alias("w"))
    return wedges.join(closing, ["snapshot", "v", "w"]).select("snapshot", "u", "v", "w")


def triangles_per_vertex(edges: DataFrame) -> DataFrame:
    """``(snapshot, id, triangles)`` for the vertices that lie on a triangle."""
    return (
        triangle_list(edges)
        .select("snapshot", F.explode(F.array("u", "v", "w")).alias("id"))
        .groupBy(*K)
        .agg(F.count(F.lit(1)).alias("triangles"))
    )


def triangle_counts(edges: DataFrame, vertex_set: DataFrame | None = None) -> DataFrame:
    """Triangles through every vertex: ``(snapshot, id, triangles)``, 0 where none.

    ``vertex_set`` (``snapshot, id``) lists the vertices that must appear; by
    default every endpoint of ``edges``, loops included.
    """
    from snapgraph.operators.graph import vertices

    per_vertex = triangles_per_vertex(edges)
    base = vertices(edges) if vertex_set is None else vertex_set.select(*K)
    return base.join(per_vertex, K, "left").select(
        *K, F.coalesce(F.col("triangles"), F.lit(0)).cast("long").alias("triangles")
    )


def triangle_totals(edges: DataFrame) -> DataFrame:
    """Number of triangles per snapshot that has edges: ``(snapshot, triangles)``."""
    per_snapshot = triangle_list(edges).groupBy("snapshot").agg(F.count(F.lit(1)).alias("triangles"))
    snaps = edges.select("snapshot").distinct()
    return snaps.join(per_snapshot, "snapshot", "left").select(
        "snapshot", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles")
    )
