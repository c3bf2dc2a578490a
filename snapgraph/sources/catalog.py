"""The snapshot catalog: delivered files labelled by snapshot in date order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapgraph.functions.paths import snapshot_label, snapshot_of


def snapshot_catalog(files: DataFrame) -> DataFrame:
    """Label every listed file by its snapshot's position in date order.

    ``files`` has ``file_path`` and ``resolution``.  Within a resolution the
    distinct date texts are numbered from 0 in ascending order; files sharing
    a date share the number.  Listing order and arrival times play no part.
    The numbering runs over the distinct snapshots only, which number in the
    thousands even for hourly data, not over files or rows.
    """
    listed = files.select("file_path", "resolution", snapshot_of("file_path").alias("snapshot"))
    dates = listed.select("resolution", "snapshot").where(F.col("snapshot").isNotNull()).distinct()
    numbered = dates.withColumn(
        "snapshot_index",
        (F.dense_rank().over(Window.partitionBy("resolution").orderBy("snapshot")) - 1).cast("int"),
    )
    return listed.join(numbered, ["resolution", "snapshot"], "left").select(
        "file_path",
        "resolution",
        "snapshot",
        "snapshot_index",
        snapshot_label("resolution", "snapshot_index").alias("label"),
    )
