"""The per-snapshot metric store.

Layout under an output root, per resolution::

    <root>/<resolution>/<table>/run=<run id>/snapshot=<date>/part-*
    <root>/<resolution>/_commits/<log>/run=<run id>/part-*   (snapshot, run)

A run first writes its tables, then one small commit file naming the
snapshots it finished.  Readers take, per snapshot, the latest committed run
and ignore everything else, so a snapshot's tables appear all together or not
at all, an interrupted run leaves nothing visible, and a rerun replaces only
the snapshots it commits.  Nothing is ever deleted or rewritten in place:
superseded runs simply stop being read.  Run ids sort by time.

Tables are written in parallel: adaptive execution splits a huge snapshot over
several tasks and merges tiny ones into few (the ``rebalance`` hint), and no
file exceeds ``rows_per_file`` rows.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapgraph.sources.storage import path_exists

_L, _D, _S, _I = T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType()


def _fields(*pairs):
    return [T.StructField(n, t, True) for n, t in pairs]


# Stored columns of each table, without the snapshot and run partition columns.
STORED_SCHEMAS: dict[str, list[T.StructField]] = {
    "degrees": _fields(("id", _L), ("in_degree", _L), ("out_degree", _L), ("degree", _L)),
    "triangles": _fields(
        ("id", _L), ("triangles_count", _L), ("degree", _L), ("triangles_max_count", _D), ("lcc", _D)
    ),
    "scalar": _fields(
        ("vertices", _L), ("edges", _L), ("global_cc", _D), ("average_cc", _D), ("density", _D)
    ),
    "histogram": _fields(("metric", _S), ("bin", _I), ("bin_lo", _D), ("bin_hi", _D), ("n", _L)),
    "statistics": _fields(("metric", _S), ("n", _L), ("mean", _D), ("median", _D)),
}

_COMMIT_SCHEMA = T.StructType(_fields(("snapshot", _S), ("committed_run", _S)))


def new_run_id() -> str:
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class MetricStore:
    """Versioned per-snapshot tables of one resolution under ``root``."""

    def __init__(self, spark: SparkSession, root: str, resolution: str, fmt: str = "parquet"):
        if fmt not in ("parquet", "csv"):
            raise ValueError("fmt must be 'parquet' or 'csv'")
        self.spark = spark
        self.base = f"{root.rstrip('/')}/{resolution}"
        self.fmt = fmt

    def _table_dir(self, table: str) -> str:
        return f"{self.base}/{table}"

    def _commit_dir(self, log: str) -> str:
        return f"{self.base}/_commits/{log}"

    # -- writing -----------------------------------------------------------
    def write_table(
        self, table: str, df: DataFrame, run_id: str, rows_per_file: int = 5_000_000
    ) -> None:
        """Write ``df`` (with ``snapshot`` and the stored columns) for run ``run_id``."""
        cols = [f.name for f in STORED_SCHEMAS[table]]
        out = df.select(*cols, "snapshot").hint("rebalance", F.col("snapshot"))
        writer = out.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).partitionBy("snapshot")
        path = f"{self._table_dir(table)}/run={run_id}"
        if self.fmt == "csv":
            writer.option("header", True).csv(path)
        else:
            writer.parquet(path)

    def commit(self, snapshots: DataFrame, run_id: str, log: str = "metrics") -> None:
        """Record that ``run_id`` holds the complete tables of these snapshots."""
        rows = snapshots.select("snapshot").distinct().select(
            "snapshot", F.lit(run_id).alias("committed_run")
        )
        rows.coalesce(1).write.mode("overwrite").option("header", True).csv(
            f"{self._commit_dir(log)}/run={run_id}"
        )

    # -- reading -----------------------------------------------------------
    def committed(self, log: str = "metrics") -> DataFrame:
        """``(snapshot, run)``: the latest committed run of every snapshot."""
        path = self._commit_dir(log)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], "snapshot string, run string")
        commits = (
            self.spark.read.schema(_COMMIT_SCHEMA)
            .option("header", True)
            .option("recursiveFileLookup", True)
            .csv(path)
        )
        return commits.groupBy("snapshot").agg(F.max("committed_run").alias("run"))

    def read_table(self, table: str, log: str = "metrics") -> DataFrame:
        """The committed rows of ``table``: ``snapshot`` plus its stored columns, all part files."""
        fields = STORED_SCHEMAS[table]
        schema = T.StructType(fields + _fields(("run", _S), ("snapshot", _S)))
        path = self._table_dir(table)
        cols = ["snapshot"] + [f.name for f in fields]
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], T.StructType(_fields(("snapshot", _S)) + fields))
        reader = self.spark.read.schema(schema)
        if self.fmt == "csv":
            df = reader.option("header", True).csv(path)
        else:
            df = reader.parquet(path)
        # At most one current run per snapshot; naming them keeps superseded runs' folders unread.
        committed = self.committed(log)
        runs = [r["run"] for r in committed.select("run").distinct().collect()]
        return df.where(F.col("run").isin(runs)).join(committed, ["snapshot", "run"], "left_semi").select(*cols)
