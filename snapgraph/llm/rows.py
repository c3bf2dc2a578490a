"""Numbers for rows that have no unique key."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapgraph.operators.skew import small_side
from snapgraph.sources.storage import materialize, new_work_dir


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def number_rows(docs: DataFrame, stored: bool = False, into: str = "_row") -> DataFrame:
    """``docs`` with ``into``, a unique number that is the same each time the rows are read.

    ``stored`` says that ``docs`` come straight from Parquet files, each row once.
    File and place in it then give the number, and no copy is written.  Rows that
    turn out to have no file are copied like any others.
    """
    if stored:
        try:
            file, place = docs.metadataColumn("_metadata")["file_path"], docs.metadataColumn("_metadata")["row_index"]
            placed = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"), file.alias("file"), place.alias("place"))
        except AnalysisException:
            return number_rows(docs, into=into)
        # As many rows as there are files, which the driver lists for every scan anyway.
        number = F.row_number().over(Window.orderBy("file"))
        files = small_side(placed.select("file").distinct().select("file", number.alias("number")), "numbered")
        row = F.shiftleft(F.col("number").cast("long"), 36) + F.col("place")
        return placed.join(files, "file").select("doc.*", row.alias(into))
    return materialize(docs.withColumn(into, F.monotonically_increasing_id()), new_work_dir(docs.sparkSession, "numbered"))
