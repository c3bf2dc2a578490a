"""Totals per key that grow batch by batch, without rewriting all of them each time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from snapgraph.sources.storage import path_exists


class RunningTotals:
    """A table that is the merged sum of what its batches added.

    Every batch writes one folder.  The folder of batch ``b`` holds the merged
    changes of the last 1, 2, 4, ... batches, the largest such number that divides
    ``b + 1`` (a Fenwick tree over batches).  Of ``n`` batches, a reader merges at
    most ``log2(n)`` folders, and a change is rewritten at most ``log2(n)`` times.
    A replayed batch replaces its own folder and reads only earlier ones, so
    nothing is counted twice.

    ``merge`` turns rows with repeated keys into one row per key; merging in any
    order and grouping must give the same.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.merge = spark, path.rstrip("/"), schema, merge

    def _stored(self, batches: Iterator[int]) -> list[DataFrame]:
        paths = [f"{self.path}/batch={batch}" for batch in batches]
        return [self.spark.read.schema(self.schema).parquet(p) for p in paths if path_exists(self.spark, p)]

    def _merged(self, parts: list[DataFrame]) -> DataFrame:
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        return self.merge(rows)

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Store what batch ``batch_id`` changes."""

        def halves():
            step = 1
            while (batch_id + 1) % (2 * step) == 0:
                yield batch_id - step
                step *= 2

        merged = self._merged([changes, *self._stored(halves())])
        merged.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def last_batch(self) -> int | None:
        """The latest batch whose folder is complete."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.path}/batch=*/_SUCCESS")
        files = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        return max((int(f.getPath().getParent().getName().split("=")[1]) for f in files or []), default=None)

    def read(self, batch_id: int | None = None) -> DataFrame:
        """One row per key: the totals after ``batch_id``, or after the latest batch."""
        batch_id = self.last_batch() if batch_id is None else batch_id

        def ranges():
            count = 0 if batch_id is None else batch_id + 1
            while count:
                yield count - 1
                count &= count - 1

        stored = self._stored(ranges())
        if not stored:
            return self.spark.createDataFrame([], self.schema)
        return stored[0] if len(stored) == 1 else self._merged(stored)
