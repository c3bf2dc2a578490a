"""Vertex degrees, counting edge rows.

Parallel edges each count; a loop adds one to each side.  Each edge is
exploded into its two tagged endpoints and one grouped sum does the rest, so
the whole table costs a single shuffle with map-side partial sums.  A hub that
receives a third of all rows is pre-aggregated in every map task and never
reaches a reducer as more than one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgraph.operators.graph import K


def in_degrees(edges: DataFrame) -> DataFrame:
    """Edge rows arriving at each vertex; vertices with none are absent."""
    return edges.groupBy("snapshot", F.col("dst").alias("id")).agg(
        F.count(F.lit(1)).alias("in_degree")
    )


def out_degrees(edges: DataFrame) -> DataFrame:
    """Edge rows leaving each vertex; vertices with none are absent."""
    return edges.groupBy("snapshot", F.col("src").alias("id")).agg(
        F.count(F.lit(1)).alias("out_degree")
    )


def _endpoints(edges: DataFrame, *extra: str) -> DataFrame:
    """One row per edge end: ``(snapshot, id, is_in, is_out, extra...)``."""
    ends = F.array(
        F.struct(
            F.col("src").alias("id"),
            F.lit(0).alias("is_in"),
            F.lit(1).alias("is_out"),
            *[F.col(c) for c in extra],
        ),
        F.struct(
            F.col("dst").alias("id"),
            F.lit(1).alias("is_in"),
            F.lit(0).alias("is_out"),
            *[F.col(c) for c in extra],
        ),
    )
    return edges.select("snapshot", F.inline(ends))


def degrees(edges: DataFrame) -> DataFrame:
    """In, out and total degree of every vertex: ``(snapshot, id, in_degree, out_degree, degree)``."""
    return (
        _endpoints(edges)
        .groupBy(*K)
        .agg(F.sum("is_in").cast("long").alias("in_degree"), F.sum("is_out").cast("long").alias("out_degree"))
        .withColumn("degree", F.col("in_degree") + F.col("out_degree"))
    )


def degree_distribution(degree_table: DataFrame) -> DataFrame:
    """Number of vertices per total-degree value: ``(snapshot, degree, vertices)``."""
    return degree_table.groupBy("snapshot", "degree").agg(F.count(F.lit(1)).alias("vertices"))


def weighted_degrees(edges: DataFrame) -> DataFrame:
    """Amount-weighted in and out strength, in satoshi and dollars; nulls skipped, 0 when none."""
    ends = _endpoints(edges, "value_satoshi", "value_usd")
    inbound, outbound = F.col("is_in") == 1, F.col("is_out") == 1
    return ends.groupBy(*K).agg(
        F.coalesce(F.sum(F.when(inbound, F.col("value_satoshi"))), F.lit(0)).cast("long").alias("in_satoshi"),
        F.coalesce(F.sum(F.when(outbound, F.col("value_satoshi"))), F.lit(0)).cast("long").alias("out_satoshi"),
        F.coalesce(F.sum(F.when(inbound, F.col("value_usd"))), F.lit(0.0)).alias("in_usd"),
        F.coalesce(F.sum(F.when(outbound, F.col("value_usd"))), F.lit(0.0)).alias("out_usd"),
    )
