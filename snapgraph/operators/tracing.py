"""Where coins can have gone: trails of transfers forward in time."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgraph.sources.storage import materialize, new_work_dir, remove_own, write_and_count


def trace_forward(transfers: DataFrame, sources: DataFrame) -> DataFrame:
    """``(entity_id, reached_at, hops)`` of every entity that a trail from ``sources`` reaches.

    ``transfers`` has src_id, dst_id and ts; ``sources`` has entity_id.  A trail is
    one or more transfers, each sent by the receiver of the one before at a strictly
    later time.  ``reached_at`` is the earliest arrival of any trail and ``hops`` the
    fewest transfers of any, which may be another one.  Sources have no row.

    After round ``h``, ``at`` is the earliest arrival over at most ``h`` transfers: a
    trail that comes earlier can go on wherever a later one could.  When an entity's
    arrival improves, only its transfers between the new and the old arrival open up,
    so each transfer is followed once, however many rounds there are.
    """
    spark, work = transfers.sparkSession, new_work_dir(transfers.sparkSession, "trace")
    both = F.col("src_id").isNotNull() & F.col("dst_id").isNotNull() & F.col("ts").isNotNull()
    moves = materialize(
        transfers.where(both).select("src_id", "dst_id", "ts").distinct().join(
            sources.select(F.col("entity_id").alias("dst_id")).distinct(), "dst_id", "left_anti"
        ),
        f"{work}/moves",
    )
    kind = transfers.schema["ts"].dataType
    # Sources hold their coins from the start; `before` is the arrival of the round before.
    state = sources.where(F.col("entity_id").isNotNull()).select(
        "entity_id", F.lit(None).cast(kind).alias("at"), F.lit(None).cast(kind).alias("before"), F.lit(0).alias("hops"), F.lit(True).alias("moved")
    ).distinct()
    state = materialize(state, f"{work}/round=0")
    for hop in itertools.count(1):
        front = state.where("moved").select(F.col("entity_id").alias("src_id"), "at", "before")
        opened = (F.col("at").isNull() | (F.col("ts") > F.col("at"))) & (F.col("before").isNull() | (F.col("ts") <= F.col("before")))
        arrivals = moves.join(front, "src_id").where(opened).groupBy(F.col("dst_id").alias("entity_id")).agg(F.min("ts").alias("new"))
        earlier = F.col("new").isNotNull() & (F.col("at").isNull() | (F.col("new") < F.col("at")))
        following = state.drop("before", "moved").join(arrivals, "entity_id", "full").select(
            "entity_id",
            F.least("at", "new").alias("at"),
            F.col("at").alias("before"),
            F.coalesce("hops", F.lit(hop)).alias("hops"),
            earlier.alias("moved"),
        )
        moved = write_and_count(following, f"{work}/round={hop}", F.col("moved"))
        state = spark.read.schema(following.schema).parquet(f"{work}/round={hop}")
        remove_own(spark, f"{work}/round={hop - 1}")
        if not moved:
            return state.where(F.col("hops") > 0).select("entity_id", F.col("at").alias("reached_at"), "hops")
