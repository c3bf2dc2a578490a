"""Address-to-entity lookup with validation and per-entity summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgraph.functions.addresses import address_problem, normalise_address


def address_validation(addresses: DataFrame) -> DataFrame:
    """Rows whose text cannot be an address: ``(address, entity_id, reason)``, repeats kept."""
    return addresses.select(
        "address", "entity_id", address_problem(normalise_address("address")).alias("reason")
    ).where(F.col("reason").isNotNull())


def address_entity_map(addresses: DataFrame) -> DataFrame:
    """One row per valid normalised address with its entity and a conflict flag."""
    valid = addresses.select(
        normalise_address("address").alias("address"), "entity_id", "kind", "first_seen"
    ).where(address_problem("address").isNull())
    agg = valid.groupBy("address").agg(
        F.count_distinct("entity_id").alias("n_entities"),
        F.min("entity_id").alias("some_entity"),
        F.count_distinct("kind").alias("n_kinds"),
        F.min("kind").alias("some_kind"),
        F.min("first_seen").alias("first_seen"),
    )
    return agg.select(
        "address",
        F.when(F.col("n_entities") == 1, F.col("some_entity")).alias("entity_id"),
        (F.col("n_entities") > 1).alias("conflicting"),
        F.when(F.col("n_kinds") == 1, F.col("some_kind")).alias("kind"),
        "first_seen",
    )


def write_address_map(addresses: DataFrame, map_path: str, quarantine_path: str) -> DataFrame:
    """Write the address map and the quarantine of invalid rows to new folders; return the stored map."""
    address_validation(addresses).write.parquet(quarantine_path)
    address_entity_map(addresses).write.parquet(map_path)
    return addresses.sparkSession.read.parquet(map_path)


def entity_address_summary(address_map: DataFrame) -> DataFrame:
    """Per entity: addresses controlled, distinct kinds among them, earliest first sighting."""
    return (
        address_map.where(F.col("entity_id").isNotNull())
        .groupBy("entity_id")
        .agg(
            F.count(F.lit(1)).alias("addresses"),
            F.count_distinct("kind").alias("kinds"),
            F.min("first_seen").alias("first_seen"),
        )
    )
