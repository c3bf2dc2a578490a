"""Loading delivered edge files into one table, each file once.

Layout of the table::

    <table>/edges/load=<id>/resolution=<res>/snapshot=<date>/part-*
    <table>/files/load=<id>/part-*

A load reads the files that no earlier load recorded, writes their edges and then,
as its last step, the record of its files.  Readers take the edges of recorded
loads only, so a load that stopped halfway leaves nothing behind that counts, and
the next one takes its files again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgraph.functions.paths import is_valid_file_name, resolution_of, snapshot_of
from snapgraph.sources.edges import file_footers, list_files, read_edge_files, require_columns
from snapgraph.sources.storage import materialize, new_work_dir, path_exists

FILE_SCHEMA = "source_file string, resolution string, snapshot string, file_rows bigint, edges bigint, satoshi_total bigint"
EDGE_SCHEMA = "source_file string, src_id bigint, dst_id bigint, value_satoshi bigint, value_usd double, load string, resolution string, snapshot string"


def _below(root: str, spark: SparkSession):
    """A function from full paths to paths relative to ``root``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    full = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString().rstrip("/")

    def relative(column: Column) -> Column:
        # Spark writes a local path with one or with three slashes after "file:".
        plain = F.regexp_replace(column, "^file:/+", "file:/")
        return F.substring(plain, len(full) + 2, F.length(plain))

    return relative


def loaded_files(spark: SparkSession, table: str) -> DataFrame:
    """One row per loaded file: its rows, the edges loaded from it and their coins."""
    path = f"{table.rstrip('/')}/files"
    if not path_exists(spark, path):
        return spark.createDataFrame([], FILE_SCHEMA)
    return spark.read.schema(FILE_SCHEMA).parquet(path).drop("load")


def loaded_edges(spark: SparkSession, table: str) -> DataFrame:
    """All loaded edges: source_file, resolution, snapshot, src_id, dst_id, value_satoshi, value_usd."""
    columns = ["source_file", "resolution", "snapshot", "src_id", "dst_id", "value_satoshi", "value_usd"]
    path = f"{table.rstrip('/')}/edges"
    if not path_exists(spark, path):
        return spark.createDataFrame([], EDGE_SCHEMA).select(*columns)
    record = spark.read.schema(f"{FILE_SCHEMA}, load string").parquet(f"{table.rstrip('/')}/files")
    loads = [r["load"] for r in record.select("load").distinct().collect()]
    return spark.read.schema(EDGE_SCHEMA).parquet(path).where(F.col("load").isin(loads)).select(*columns)


def load_delivered_files(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Load every delivered edge file below ``root`` into ``table``; return its record of files.

    ``root`` is a local path or a URI such as ``s3a://bucket/edges``.  Files are
    recognised by the delivered naming rule; others are left alone.  A file is known
    by its path below ``root`` and loaded once, so a repeated load adds nothing.  A
    file that lacks a declared column stops the load before anything is written,
    with an error that names it.  Edges are the rows with both ids.
    """
    table, relative = table.rstrip("/"), _below(root, spark)
    found = list_files(spark, root).withColumn("source_file", relative(F.col("path"))).where(is_valid_file_name("source_file"))
    new = found.join(loaded_files(spark, table).select("source_file"), "source_file", "left_anti")
    footers = materialize(file_footers(new), new_work_dir(spark, "footers"))
    require_columns(footers)
    paths = [r["path"] for r in footers.select("path").collect()]  # the driver lists them for the scan anyway
    if not paths:
        return loaded_files(spark, table)
    load = uuid.uuid4().hex
    raw = read_edge_files(spark, paths, check_columns=False).where(F.col("src_id").isNotNull() & F.col("dst_id").isNotNull())
    name = F.url_decode(F.replace(F.col("source_file"), F.lit("+"), F.lit("%2B")))  # Spark encodes the names of files it reads
    edges = raw.withColumn("source_file", relative(name)).select(
        "*", resolution_of("source_file").alias("resolution"), snapshot_of("source_file").alias("snapshot")
    )
    stored = f"{table}/edges/load={load}"
    edges.hint("rebalance", F.col("snapshot")).write.partitionBy("resolution", "snapshot").parquet(stored)
    totals = spark.read.schema(EDGE_SCHEMA).parquet(stored).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("edges"), F.sum("value_satoshi").alias("satoshi_total")
    )
    record = footers.select(relative(F.col("path")).alias("source_file"), "file_rows").join(totals, "source_file", "left")
    record.select(
        "source_file",
        resolution_of("source_file").alias("resolution"),
        snapshot_of("source_file").alias("snapshot"),
        "file_rows",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("edges", "satoshi_total")],
    ).write.parquet(f"{table}/files/load={load}")
    return loaded_files(spark, table)
