"""Where jobs keep intermediate and stored tables.

Iterative jobs cut their lineage by writing a table into the shared folder that
the cluster names in ``spark.checkpoint.dir``; a lost executor then costs one
round, not the whole history.  The folder is read from the session.  Only a
local-mode session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_OWN_ROOTS: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh one only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: iterative jobs need a shared folder to cut lineage"
        )
    root = _OWN_ROOTS.get(id(sc))
    if root is None:
        root = tempfile.mkdtemp(prefix="snapgraph-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir().rstrip("/")
        _OWN_ROOTS[id(sc)] = root
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A path under the shared root that no other run uses."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back, cutting its lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_and_count(df: DataFrame, path: str, condition: Column | None = None) -> int:
    """Write ``df`` as Parquet at ``path``; return how many written rows meet ``condition``.

    The count is observed while the rows are written, so an iterative job
    learns whether to go on without a second pass over the round's output.
    """
    obs = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    hit = F.lit(True) if condition is None else condition
    df.observe(obs, F.count_if(hit).alias("rows")).write.mode("overwrite").parquet(path)
    return int(obs.get["rows"])


def arrow_filesystem(uri: str):
    """PyArrow's file system for ``uri`` and the path within it.

    For tasks that write or read plain files.  PyArrow knows S3 as ``s3://``,
    which Hadoop calls ``s3a://`` or ``s3n://``, and Hadoop writes local paths
    with a single slash after ``file:``.
    """
    import re

    import pyarrow.fs as pafs

    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "/", re.sub(r"^s3[an]://", "s3://", uri)))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete ``path``, a folder this run created under the shared root."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def drop_old_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished rounds.

    It does so once the driver's garbage collector finds a shuffle unused, which on a
    roomy heap comes long after an iterative job has filled the executors' disks.
    """
    spark.sparkContext._jvm.System.gc()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
