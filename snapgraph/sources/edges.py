"""Edge lists: delivered files, the consolidated edge table, and clean edges.

Raw edges carry ``source_file`` plus the four delivered columns.  Clean edges
(the graph every metric uses) are keyed by ``snapshot`` and drop rows with a
null endpoint; repeated rows, loops and parallel edges stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapgraph.functions.paths import resolution_of, snapshot_of
from snapgraph.sources.storage import arrow_filesystem
from snapgraph.sources.tables import read_table

# Columns of a delivered edge file, with ids read as 64-bit whether stored as
# 32- or 64-bit integers.
EDGE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("SRC_ID", T.LongType(), True),
        T.StructField("DST_ID", T.LongType(), True),
        T.StructField("VALUE_SATOSHI", T.LongType(), True),
        T.StructField("VALUE_USD", T.DoubleType(), True),
    ]
)

# Default glob of delivered files of one resolution below a root folder.
DELIVERED_GLOB = "*-{res}/SNAPSHOT/EDGES/{res}/*-date-*-file-id-*.snappy.parquet"

CLEAN_EDGE_COLUMNS = ["resolution", "snapshot", "src", "dst", "value_satoshi", "value_usd"]


def _read_footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.parquet as pq

    for batch in batches:
        found = []
        for path in batch["path"]:
            fs, local = arrow_filesystem(path)
            with fs.open_input_file(local) as file:
                footer = pq.ParquetFile(file)
                found.append((path, ",".join(footer.schema_arrow.names).lower(), footer.metadata.num_rows))
        yield pd.DataFrame(found, columns=["path", "columns", "file_rows"])


def file_footers(files: DataFrame) -> DataFrame:
    """``(path, file_rows, missing)`` of Parquet ``files`` (path): their rows and the declared edge columns they lack.

    Footers are read in parallel by the tasks.
    """
    footers = files.select("path").mapInPandas(_read_footers, "path string, columns string, file_rows long")
    wanted = F.array(*[F.lit(f.name.lower()) for f in EDGE_FILE_SCHEMA.fields])
    return footers.select("path", "file_rows", F.array_except(wanted, F.split("columns", ",")).alias("missing"))


def require_columns(footers: DataFrame) -> None:
    """Raise an error that names a file when any of ``footers`` lacks a declared column."""
    bad = footers.where(F.size("missing") > 0).agg(F.min(F.struct("path", "missing")).alias("first"), F.count(F.lit(1)).alias("files"))
    first, files = bad.first()
    if files:
        raise ValueError(f"{files} edge file(s) lack declared columns, first {first.path}: {first.missing}")


def list_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``(path)`` of every Parquet file at or below ``paths``; no content is read."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
    return reader.load(paths).select("path")


def read_edge_files(
    spark: SparkSession, paths: str | list[str], check_columns: bool = True
) -> DataFrame:
    """Scan delivered Parquet edge files in one pass, with the fixed schema.

    Returns raw edges ``(source_file, src_id, dst_id, value_satoshi, value_usd)``
    where ``source_file`` is the file each row came from.
    """
    if check_columns:
        require_columns(file_footers(list_files(spark, paths)))
    df = spark.read.schema(EDGE_FILE_SCHEMA).parquet(*([paths] if isinstance(paths, str) else paths))
    return df.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("SRC_ID").alias("src_id"),
        F.col("DST_ID").alias("dst_id"),
        F.col("VALUE_SATOSHI").alias("value_satoshi"),
        F.col("VALUE_USD").alias("value_usd"),
    )


def delivered_glob(root: str, resolution: str) -> str:
    return f"{root.rstrip('/')}/" + DELIVERED_GLOB.format(res=resolution)


def raw_edge_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consolidated edge table: delivered rows with their ``source_file``."""
    return read_table(spark, tables_dir, "snapshot_edges")


def clean_edges(raw: DataFrame, resolution: str | None = None) -> DataFrame:
    """Edges keyed by snapshot; rows with a null endpoint are dropped.

    ``resolution`` keeps only files of that resolution (``year`` or ``hour``).
    """
    df = raw.where(F.col("src_id").isNotNull() & F.col("dst_id").isNotNull())
    out = df.select(
        resolution_of("source_file").alias("resolution"),
        snapshot_of("source_file").alias("snapshot"),
        F.col("src_id").alias("src"),
        F.col("dst_id").alias("dst"),
        "value_satoshi",
        "value_usd",
    )
    if resolution is not None:
        out = out.where(F.col("resolution") == resolution)
    return out


def edge_table(spark: SparkSession, tables_dir: str, resolution: str | None = None) -> DataFrame:
    """Clean edges of the consolidated edge table in ``tables_dir``."""
    return clean_edges(raw_edge_table(spark, tables_dir), resolution)
