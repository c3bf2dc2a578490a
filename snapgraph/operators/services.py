"""Service entities: tag resolution, top-k tables, category flows, hub exposure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapgraph.operators.skew import small_side
from snapgraph.sources.storage import materialize, path_exists

RAW_TAG_COLUMNS = ["entity_id", "name", "category", "tag_source", "confidence", "tagged_at"]
TAG_COLUMNS = [*RAW_TAG_COLUMNS, "tag_count"]


def normalise_category(c: Column | str) -> Column:
    """Trim, lower-case and join inner runs of white space with one underscore."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.lower(F.regexp_replace(col, r"^\s+|\s+$", "")), r"\s+", "_")


def _tag_order() -> list[Column]:
    """Latest tag first, then smaller name, then smaller source."""
    return [F.col("tagged_at").desc(), F.col("name").asc(), F.col("tag_source").asc()]


def resolve_tags(tags: DataFrame) -> DataFrame:
    """One current tag per entity: latest ``tagged_at``, then smaller name, then smaller source.

    ``tag_count`` counts the entity's distinct tag rows; exact repeats count once.
    Two aggregates choose the winner, both combined map-side: the smallest
    (name, source) per entity and instant, then the latest instant per
    entity.  An entity with very many tag rows is never sorted in one task.
    """
    distinct = tags.select(*RAW_TAG_COLUMNS).distinct()
    per_instant = distinct.groupBy("entity_id", "tagged_at").agg(
        F.min(F.struct("name", "tag_source", "category", "confidence")).alias("best"),
        F.count(F.lit(1)).alias("rows"),
    )
    per_entity = per_instant.groupBy("entity_id").agg(
        F.max(F.struct("tagged_at", "best")).alias("w"), F.sum("rows").alias("tag_count")
    )
    return per_entity.select(
        "entity_id",
        F.col("w.best.name").alias("name"),
        normalise_category("w.best.category").alias("category"),
        F.col("w.best.tag_source").alias("tag_source"),
        F.col("w.best.confidence").alias("confidence"),
        F.col("w.tagged_at").alias("tagged_at"),
        F.col("tag_count").cast("long").alias("tag_count"),
    )


def merge_tags(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert raw tag rows that were not seen before into a resolved tag table, keyed by entity.

    An incoming tag replaces the stored one only when it wins the resolution
    rule; ``tag_count`` grows by the incoming distinct rows.
    """
    new = resolve_tags(incoming)
    both = current.select(*TAG_COLUMNS).withColumn("_new", F.lit(0)).unionByName(
        new.select(*TAG_COLUMNS).withColumn("_new", F.lit(1))
    )
    w = Window.partitionBy("entity_id").orderBy(*_tag_order(), F.col("_new").asc())
    counts = both.groupBy("entity_id").agg(F.sum("tag_count").cast("long").alias("_count"))
    winners = both.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return winners.join(counts, "entity_id").select(
        "entity_id", "name", "category", "tag_source", "confidence", "tagged_at", F.col("_count").alias("tag_count")
    )


def upsert_tags(tags: DataFrame, root: str) -> DataFrame:
    """Merge delivered tag rows into the table of current tags under ``root``; return the table.

    ``seen/version=<n>`` keeps the distinct rows that delivery n added, so a row
    delivered again is not counted again, and ``current/version=<n>`` the table
    after it.  A delivery counts from the moment its table is complete; what a
    stopped one left in ``seen`` is replaced by the next.
    """
    spark, version = tags.sparkSession, 0
    if path_exists(spark, f"{root}/current"):
        version = spark.read.parquet(f"{root}/current").agg(F.max("version")).first()[0] or 0
    new = tags.select(*RAW_TAG_COLUMNS)
    if version:
        seen = spark.read.parquet(f"{root}/seen").where(F.col("version") <= version)
        new = new.subtract(seen.select(*RAW_TAG_COLUMNS))
    new = materialize(new.distinct(), f"{root}/seen/version={version + 1}")
    merged = merge_tags(spark.read.parquet(f"{root}/current/version={version}"), new) if version else resolve_tags(new)
    return materialize(merged, f"{root}/current/version={version + 1}")


def add_to_tag_history(tags: DataFrame, root: str) -> DataFrame:
    """Merge delivered tag rows into the history of distinct tags under ``root``; return the history.

    A tag is all six columns, text as stored and nulls equal to nulls.  A new
    one adds a row, a repeated one raises its ``deliveries``.  Each delivery
    writes ``version=<n>`` from the complete version before it, so one that
    stopped half-way can be delivered again.
    """
    spark, version = tags.sparkSession, 0
    rows = tags.select(*RAW_TAG_COLUMNS, F.lit(1).cast("long").alias("deliveries"))
    if path_exists(spark, root):
        version = spark.read.parquet(root).agg(F.max("version")).first()[0]
        rows = rows.unionByName(spark.read.parquet(f"{root}/version={version}"))
    merged = rows.groupBy(*RAW_TAG_COLUMNS).agg(F.sum("deliveries").alias("deliveries"))
    return materialize(merged, f"{root}/version={version + 1}")


def top_k(table: DataFrame, order: list[Column], k: int = 10) -> DataFrame:
    """The first ``k`` rows of each snapshot in ``order``, numbered 1..k as ``rank``.

    The row-number filter lets Spark cut each snapshot to k rows per task
    before the shuffle (a window group limit), so a huge snapshot never goes
    through one task whole.
    """
    w = Window.partitionBy("snapshot").orderBy(*order)
    return table.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def with_service_names(ranked: DataFrame, resolved_tags: DataFrame) -> DataFrame:
    tags = resolved_tags.select(F.col("entity_id").alias("id"), F.col("name").alias("service_name"), "category")
    return ranked.join(tags, "id", "left")


def service_flow_matrix(edges: DataFrame, resolved_tags: DataFrame) -> DataFrame:
    """Edge rows and coins between service categories; untagged entities are ``other``."""
    cats = resolved_tags.select("entity_id", "category")
    src_cat = cats.select(F.col("entity_id").alias("src"), F.col("category").alias("src_category"))
    dst_cat = cats.select(F.col("entity_id").alias("dst"), F.col("category").alias("dst_category"))
    tagged = edges.join(src_cat, "src", "left").join(dst_cat, "dst", "left")
    return tagged.groupBy(
        "snapshot",
        F.coalesce("src_category", F.lit("other")).alias("src_category"),
        F.coalesce("dst_category", F.lit("other")).alias("dst_category"),
    ).agg(
        F.count(F.lit(1)).alias("edges"),
        F.coalesce(F.sum("value_satoshi"), F.lit(0)).cast("long").alias("satoshi_total"),
    )


def hub_exposure(edges: DataFrame, service_ids: DataFrame, degree_table: DataFrame) -> DataFrame:
    """Share of edge rows touching a tagged service, and of the busiest vertex.

    The busiest vertex (largest degree, ties by smaller id) is one row per
    snapshot; the edges meet it and the service list through equi-joins.
    """
    svc = service_ids.select(F.col("entity_id").alias("sid")).distinct()
    src_svc = svc.select(F.col("sid").alias("src"), F.lit(True).alias("src_svc"))
    dst_svc = svc.select(F.col("sid").alias("dst"), F.lit(True).alias("dst_svc"))
    top = degree_table.groupBy("snapshot").agg(
        F.max(F.struct(F.col("degree"), (-F.col("id")).alias("neg_id"))).alias("best")
    ).select("snapshot", (-F.col("best.neg_id")).alias("top_id"))
    top = small_side(top, "busiest-vertices")
    marked = edges.join(src_svc, "src", "left").join(dst_svc, "dst", "left").join(top, "snapshot")
    touches_top = (F.col("src") == F.col("top_id")) | (F.col("dst") == F.col("top_id"))
    agg = marked.groupBy("snapshot", "top_id").agg(
        F.count(F.lit(1)).alias("edges"),
        F.count_if(F.coalesce(F.col("src_svc"), F.lit(False)) | F.coalesce(F.col("dst_svc"), F.lit(False)))
        .cast("long")
        .alias("service_edges"),
        F.count_if(touches_top).cast("long").alias("top_rows"),
    )
    return agg.select(
        "snapshot",
        "edges",
        "service_edges",
        (F.col("service_edges") / F.col("edges")).alias("service_share"),
        "top_id",
        (F.col("top_rows") / F.col("edges")).alias("top_share"),
    )
