"""Spreading the links of hub vertices over several partitions.

Iterative jobs keep their adjacency cached and hash-partitioned by the
source vertex, so every round joins against it without reshuffling it.  A
hub that sends a third of all links would then sit in one task every
round.  Here each source with more than ``hot_rows`` links gets
``ceil(rows / hot_rows)`` buckets (at most ``max_buckets``); its links are
spread over them by a hash of the destination, and rows of the other side
of the join that belong to a hot source are copied once per bucket.  Cold
sources keep bucket 0.  When no source is hot, which is the common case,
no join is added at all: every row gets bucket 0.

The hot list has at most ``m / hot_rows`` rows.  It is written once to the
job's work folder, so the rounds that reuse it never recount the links, and
broadcast only when it is counted to be below ``broadcast_rows``; otherwise
it joins by shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgraph.sources.storage import new_work_dir, write_and_count

DEFAULT_HOT_ROWS = 1_000_000
DEFAULT_MAX_BUCKETS = 512
BROADCAST_ROWS = 200_000
#: Rows of a snapshot, a metric name and some numbers, about 100 bytes each.
SMALL_ROWS = 1_000_000
#: A task that sorts so many links of about 100 bytes stays within a few hundred MB.
LINKS_PER_TASK = 2_000_000


def small_side(table: DataFrame, purpose: str, broadcast_rows: int = SMALL_ROWS) -> DataFrame:
    """A table of a few columns per snapshot, written once and ready to be joined to a large one.

    It is broadcast when it is counted to have at most ``broadcast_rows`` rows,
    so that the large side stays where it is; a longer one joins by shuffle.
    """
    spark = table.sparkSession
    path = new_work_dir(spark, purpose)
    rows = write_and_count(table, path)
    stored = spark.read.schema(table.schema).parquet(path)
    return F.broadcast(stored) if rows <= broadcast_rows else stored


def hot_sources(
    links: DataFrame,
    key: str = "src",
    hot_rows: int = DEFAULT_HOT_ROWS,
    max_buckets: int = DEFAULT_MAX_BUCKETS,
    broadcast_rows: int = BROADCAST_ROWS,
    path: str | None = None,
) -> DataFrame | None:
    """``(snapshot, <key>, buckets)`` for every source with more than ``hot_rows`` links.

    ``None`` when there is no such source.  With ``path`` the list is written
    there and read back, so later uses do not recompute it from ``links``.
    """
    hot = (
        links.groupBy("snapshot", key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > F.lit(hot_rows))
        .select(
            "snapshot",
            key,
            F.least(F.lit(max_buckets), F.ceil(F.col("rows") / F.lit(hot_rows))).cast("int").alias("buckets"),
        )
    )
    if path is not None:
        hot.write.mode("overwrite").parquet(path)
        hot = links.sparkSession.read.parquet(path)
    rows = hot.limit(broadcast_rows + 1).count()
    if rows == 0:
        return None
    return F.broadcast(hot) if rows <= broadcast_rows else hot


def salt_links(links: DataFrame, hot: DataFrame | None, key: str = "src", spread: str = "dst") -> DataFrame:
    """``links`` plus ``salt``: a hot source's bucket chosen by a hash of ``spread``, else 0."""
    if hot is None:
        return links.withColumn("salt", F.lit(0))
    return links.join(hot, ["snapshot", key], "left").select(
        *links.columns,
        F.when(F.col("buckets").isNull(), F.lit(0))
        .otherwise(F.pmod(F.xxhash64(spread), F.col("buckets")))
        .cast("int")
        .alias("salt"),
    )


def keyed_links(links: DataFrame, hot: DataFrame | None, count: int, key: str = "src", spread: str = "dst") -> DataFrame:
    """``links`` with their ``salt``, laid out for rounds of joins on ``(snapshot, <key>, salt)``.

    Cached in this form they are neither shuffled nor sorted again.  Without hot
    sources the salt is a constant, which Spark leaves out of the join's keys, so
    it must not decide the partition either.  ``count``, about the number of links,
    decides how many partitions they need, so that a task's share doesn't grow
    with the graph.
    """
    usual = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = ["snapshot", key] if hot is None else ["snapshot", key, "salt"]
    parts = max(usual, -(-count // LINKS_PER_TASK))
    return salt_links(links, hot, key, spread).repartition(parts, *columns).sortWithinPartitions(*columns)


def spread_rows(rows: DataFrame, hot: DataFrame | None, key: str = "src") -> DataFrame:
    """``rows`` plus ``salt``: one copy per bucket for a hot ``key``, bucket 0 otherwise."""
    if hot is None:
        return rows.withColumn("salt", F.lit(0))
    return rows.join(hot, ["snapshot", key], "left").select(
        *rows.columns,
        F.explode(F.sequence(F.lit(0), F.coalesce(F.col("buckets"), F.lit(1)) - 1)).alias("salt"),
    )
