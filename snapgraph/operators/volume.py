"""Per-snapshot volume and pair statistics of the edge rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def amount_decade(value: str = "value_satoshi"):
    """floor(log10(v)) computed exactly from the digits of a positive integer; -1 for 0."""
    v = F.col(value)
    return F.when(v == 0, F.lit(-1)).when(v > 0, F.length(v.cast("string")) - 1).cast("int")


def amount_distribution(edges: DataFrame) -> DataFrame:
    """``(snapshot, decade, edges, satoshi_total)``: rows and coins per power-of-ten band."""
    return (
        edges.where(F.col("value_satoshi").isNotNull())
        .groupBy("snapshot", amount_decade().alias("decade"))
        .agg(F.count(F.lit(1)).alias("edges"), F.sum("value_satoshi").cast("long").alias("satoshi_total"))
    )


def snapshot_volume(edges: DataFrame) -> DataFrame:
    """Coins and dollars moved per snapshot, with counts of rows lacking an amount."""
    return edges.groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("edges"),
        F.coalesce(F.sum("value_satoshi"), F.lit(0)).cast("long").alias("satoshi_total"),
        F.sum("value_usd").alias("usd_total"),
        F.count_if(F.col("value_satoshi").isNull()).cast("long").alias("null_satoshi_rows"),
        F.count_if(F.col("value_usd").isNull()).cast("long").alias("null_usd_rows"),
    )


def reciprocity(edges: DataFrame) -> DataFrame:
    """Share of distinct directed pairs whose reverse pair also occurs.

    Rows are grouped once by their unordered pair, recording which directions
    occur; no self-join of the pair set is needed.
    """
    per_pair = (
        edges.where(F.col("src") != F.col("dst"))
        .groupBy("snapshot", F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .agg(
            F.max((F.col("src") < F.col("dst")).cast("int")).alias("fwd"),
            F.max((F.col("src") > F.col("dst")).cast("int")).alias("bwd"),
        )
        .select("snapshot", (F.col("fwd") + F.col("bwd")).alias("dirs"))
    )
    return (
        per_pair.groupBy("snapshot")
        .agg(
            F.sum("dirs").cast("long").alias("pairs"),
            F.sum(F.when(F.col("dirs") == 2, 2).otherwise(0)).cast("long").alias("reciprocated"),
        )
        .withColumn("reciprocity", F.col("reciprocated") / F.col("pairs"))
    )
