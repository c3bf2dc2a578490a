"""Writing Parquet files whose names are given.

Spark's writer chooses its own file names.  Here it writes one file per given
name into a folder of this run, and tasks then move the files to their names.  A
move replaces an earlier file of that name at once, so a reader sees the old file
or the new one, and a repeated write changes nothing.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgraph.sources.storage import arrow_filesystem, new_work_dir, remove_own


def _move_into(root: str):
    def move(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow.fs as pafs

        fs, base = arrow_filesystem(root)
        for batch in batches:
            moved = []
            for path in batch["path"]:
                _, source = arrow_filesystem(path)
                code = source.rsplit("/", 2)[1].removeprefix("file=")
                name = base64.urlsafe_b64decode(code + "=" * (-len(code) % 4)).decode()
                target = f"{base.rstrip('/')}/{name}"
                # A task that runs again finds the files it has moved gone.
                if fs.get_file_info(source).type != pafs.FileType.NotFound:
                    fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
                    fs.move(source, target)
                moved.append(name)
            yield pd.DataFrame({"name": moved})

    return move


def write_named_files(rows: DataFrame, root: str, name: str = "name") -> int:
    """Write ``rows`` below ``root``, one Parquet file for each path in column ``name``; return their number.

    The files hold the other columns.  All rows of a file go through one task.
    """
    spark = rows.sparkSession
    staged = new_work_dir(spark, "named-files")
    code = F.translate(F.base64(F.col(name).cast("binary")), "+/=\r\n", "-_")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.withColumn("file", code).drop(name).repartition(tasks, "file").write.option("maxRecordsPerFile", 0).partitionBy(
        "file"
    ).parquet(staged)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
    count = files.load(staged).select("path").mapInPandas(_move_into(root), "name string").count()
    remove_own(spark, staged)
    return count
