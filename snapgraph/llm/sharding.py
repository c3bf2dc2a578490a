"""Shards of limited size by extendible hashing.

Every row has a 64-bit code: 32 bits from its id, so that most of the layout
is stable, then 32 from its row number, so that rows repeating one id can
still be told apart.  All rows start in one bucket.  A bucket over the byte
limit splits on the next bit of the code; the others stay whole.  Splitting
works on a directory of summed sizes per code prefix, not on the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgraph.sources.storage import materialize, new_work_dir

#: Bits by which the directory deepens at a time; it has at most 2**16 cells per bucket still too large.
STEP = 16
CODE_BITS = 64


def assign_shards(docs: DataFrame, max_bytes: int, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_bytes, shard, shard_bytes, shard_rows.

    ``shard`` is the bucket's code prefix written in binary ("" when all fits
    in one).  No shard exceeds ``max_bytes``, except one whose only non-empty
    row is larger than that by itself.  A null text has no bytes; a null id is
    an id of its own.
    """
    work = new_work_dir(docs.sparkSession, "shards")
    by_id = F.shiftleft(F.xxhash64("id"), 32)
    by_row = F.shiftrightunsigned(F.xxhash64("row"), 32)
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        F.monotonically_increasing_id().alias("row"),
    )
    code = F.lpad(F.bin(by_id.bitwiseOR(by_row)), CODE_BITS, "0")
    rows = materialize(rows.select("id", "n_bytes", code.alias("code")), f"{work}/rows")

    # One pass per STEP bits; later passes see only what lies in buckets that are still too large.
    open_rows, directory = rows, None
    for depth in range(0, CODE_BITS, STEP):
        cells = materialize(
            open_rows.groupBy(F.substring("code", 1, depth + STEP).alias("cell")).agg(
                F.sum("n_bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"), F.max("n_bytes").alias("largest")
            ),
            f"{work}/cells-{depth}",
        )
        paths = cells.select("*", F.explode(F.sequence(F.lit(depth), F.lit(depth + STEP))).alias("bits")).withColumn(
            "shard", F.substring("cell", F.lit(1), F.col("bits"))
        )
        sizes = paths.groupBy("shard").agg(
            F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows"), F.max("largest").alias("largest")
        )
        whole = (F.col("shard_bytes") <= max_bytes) | (F.col("shard_bytes") == F.col("largest"))
        if depth + STEP == CODE_BITS:
            whole = whole | (F.length("shard") == CODE_BITS)
        fitting = materialize(sizes.where(whole).drop("largest"), f"{work}/fitting-{depth}")
        found = (
            paths.select("cell", "shard")
            .join(fitting, "shard")
            .groupBy("cell")
            .agg(F.min(F.struct(F.length("shard").alias("bits"), "shard", "shard_bytes", "shard_rows")).alias("leaf"))
        )
        found = materialize(found.select("cell", "leaf.shard", "leaf.shard_bytes", "leaf.shard_rows"), f"{work}/directory-{depth}")
        placed = open_rows.withColumn("cell", F.substring("code", 1, depth + STEP)).join(found, "cell", "left")
        done = placed.where(F.col("shard").isNotNull()).select("id", "n_bytes", "shard", "shard_bytes", "shard_rows")
        directory = done if directory is None else directory.unionByName(done)
        left = cells.join(found, "cell", "left_anti")
        if left.isEmpty():
            break
        open_rows = placed.where(F.col("shard").isNull()).select("id", "n_bytes", "code")
    return directory.withColumnRenamed("id", id_col)
