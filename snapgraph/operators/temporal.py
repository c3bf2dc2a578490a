"""Change between consecutive snapshots of one resolution.

Snapshots are ordered by their date text within a resolution.  The ordering
runs over the list of snapshots only (thousands of rows even for hourly
data); the large tables meet it through equi-joins on the snapshot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapgraph.operators.skew import small_side

#: Steps between snapshots that are compared in one group; each takes a flag per item, and fewer make more rows.
STRETCH = 4


def previous_snapshots(snapshots: DataFrame) -> DataFrame:
    """``(resolution, snapshot, previous_snapshot)`` from distinct ``(resolution, snapshot)``."""
    w = Window.partitionBy("resolution").orderBy("snapshot")
    return snapshots.select("resolution", "snapshot").distinct().withColumn(
        "previous_snapshot", F.lag("snapshot").over(w)
    )


def _overlap(items: DataFrame, keys: list[str]) -> DataFrame:
    """Per snapshot with a previous one: distinct items in both, in this, in the previous.

    ``items`` may repeat.  The snapshots, in order, are cut into stretches of ``STRETCH``
    steps; the last snapshot of a stretch also opens the next one, at place 0.  One
    grouping by stretch and item, with map-side partial results, tells in which of its
    snapshots an item lies, so few items are shuffled twice.
    """
    snaps = previous_snapshots(items.select("resolution", "snapshot"))
    number = F.row_number().over(Window.orderBy("resolution", "snapshot"))
    steps = small_side(
        snaps.withColumn("number", number).select(
            F.floor(F.col("number") / STRETCH).alias("stretch"),
            (F.col("number") % STRETCH + 1).alias("place"),
            "snapshot",
            "previous_snapshot",
        ),
        "snapshot-steps",
    )
    here = F.struct("stretch", "place")
    opening = F.struct((F.col("stretch") + 1).alias("stretch"), F.lit(0).alias("place"))
    places = F.when(F.col("place") == STRETCH, F.array(here, opening)).otherwise(F.array(here))
    found = (
        items.select("snapshot", *keys)
        .join(steps.select("snapshot", F.inline(places)), "snapshot")
        .groupBy("stretch", *keys)
        .agg(*[F.max(F.col("place") == i).alias(f"in_{i}") for i in range(STRETCH + 1)])
    )
    counts = [
        F.struct(
            F.lit(i).alias("place"),
            F.count_if(F.col(f"in_{i}") & F.col(f"in_{i - 1}")).alias("shared"),
            F.count_if(f"in_{i}").alias("size"),
            F.count_if(f"in_{i - 1}").alias("prev_size"),
        )
        for i in range(1, STRETCH + 1)
    ]
    sizes = found.groupBy("stretch").agg(F.array(*counts).alias("counts")).select("stretch", F.inline("counts"))
    return sizes.join(steps.where(F.col("previous_snapshot").isNotNull()), ["stretch", "place"]).select(
        "snapshot", "previous_snapshot", "shared", "size", "prev_size"
    )


def edge_overlap(edges: DataFrame) -> DataFrame:
    """Jaccard overlap of each snapshot's directed pairs with the previous snapshot's."""
    o = _overlap(edges, ["src", "dst"])
    union = F.col("size") + F.col("prev_size") - F.col("shared")
    return o.select(
        "snapshot",
        "previous_snapshot",
        "shared",
        union.cast("long").alias("union_pairs"),
        (F.col("shared") / union).alias("jaccard"),
    )


def _resolved_vertices(edges: DataFrame) -> DataFrame:
    return edges.select("resolution", "snapshot", F.explode(F.array("src", "dst")).alias("id")).distinct()


def entity_churn(edges: DataFrame) -> DataFrame:
    """Vertices retained from, arrived since and departed since the previous snapshot."""
    o = _overlap(_resolved_vertices(edges), ["id"])
    return o.select(
        "snapshot",
        "previous_snapshot",
        F.col("shared").alias("retained"),
        (F.col("size") - F.col("shared")).alias("arrived"),
        (F.col("prev_size") - F.col("shared")).alias("departed"),
    )


def new_entities(edges: DataFrame) -> DataFrame:
    """Per snapshot: vertices, those never seen before in the resolution, and returning ones."""
    verts = _resolved_vertices(edges)
    first = verts.groupBy("resolution", "id").agg(F.min("snapshot").alias("snapshot"))
    new_counts = first.groupBy("snapshot").agg(F.count(F.lit(1)).alias("new_vertices"))
    sizes = verts.groupBy("snapshot").agg(F.count(F.lit(1)).alias("vertices"))
    return sizes.join(new_counts, "snapshot", "left").select(
        "snapshot",
        F.col("vertices").cast("long").alias("vertices"),
        F.coalesce(F.col("new_vertices"), F.lit(0)).cast("long").alias("new_vertices"),
        (F.col("vertices") - F.coalesce(F.col("new_vertices"), F.lit(0))).cast("long").alias("returning"),
    )


def entity_lifespan(edges: DataFrame) -> DataFrame:
    """First and last snapshot, active snapshots and total degree of every vertex."""
    from snapgraph.operators.degrees import degrees

    return degrees(edges).groupBy("id").agg(
        F.min("snapshot").alias("first_snapshot"),
        F.max("snapshot").alias("last_snapshot"),
        F.count(F.lit(1)).alias("active_snapshots"),
        F.sum("degree").cast("long").alias("degree_total"),
    )


def metric_changes(metrics: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Change of each graph-level metric from the previous snapshot of the resolution.

    ``metrics`` has ``snapshot, vertices, edges, global_cc, average_cc,
    density``; ``resolutions`` maps ``snapshot`` to ``resolution``.
    """
    m = metrics.join(resolutions.select("resolution", "snapshot").distinct(), "snapshot")
    w = Window.partitionBy("resolution").orderBy("snapshot")
    names = ["vertices", "edges", "global_cc", "average_cc", "density"]
    out = m.select(
        "snapshot",
        F.lag("snapshot").over(w).alias("previous_snapshot"),
        *[(F.col(c) - F.lag(c).over(w)).alias(f"{c}_change") for c in names],
    )
    return out.select(
        "snapshot",
        "previous_snapshot",
        F.col("vertices_change").cast("long"),
        F.col("edges_change").cast("long"),
        "global_cc_change",
        "average_cc_change",
        "density_change",
    )


def hourly_rollup(hourly_metrics: DataFrame) -> DataFrame:
    """Daily roll-up of hourly snapshot metrics (snapshot text ``YYYY-MM-DD-HH``)."""
    return hourly_metrics.groupBy(F.to_date(F.substring("snapshot", 1, 10), "yyyy-MM-dd").alias("day")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum("edges").cast("long").alias("edges"),
        F.max("vertices").cast("long").alias("max_vertices"),
        F.avg("density").alias("mean_density"),
        F.avg("global_cc").alias("mean_global_cc"),
        F.avg("average_cc").alias("mean_average_cc"),
    )


def anomaly_flags(hourly_metrics: DataFrame, lookback: int = 24, threshold: float = 3.0) -> DataFrame:
    """z-scores of edges, vertices and density against the preceding ``lookback`` hourly snapshots.

    The window runs over one row per hourly snapshot, so its single ordered
    partition holds the snapshot list, not the edge rows.
    """
    long = hourly_metrics.select(
        "snapshot",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                    for m in ("edges", "vertices", "density")
                ]
            )
        ).alias("mv"),
    ).select("snapshot", "mv.metric", "mv.value")
    w = Window.partitionBy("metric").orderBy("snapshot").rowsBetween(-lookback, -1)
    stats = long.select(
        "snapshot",
        "metric",
        "value",
        F.count(F.lit(1)).over(w).alias("before"),
        F.avg("value").over(w).alias("mean"),
        F.stddev_pop("value").over(w).alias("sd"),
    )
    z = F.when(
        (F.col("before") >= lookback) & F.col("value").isNotNull() & (F.col("sd") != 0),
        (F.col("value") - F.col("mean")) / F.col("sd"),
    )
    return stats.select(
        "snapshot",
        "metric",
        "value",
        z.alias("z"),
        F.coalesce(F.abs(z) > F.lit(threshold), F.lit(False)).alias("flagged"),
    )
