"""Graph construction: edges from any table, vertex sets, the simple undirected view.

An edge DataFrame has at least ``snapshot``, ``src`` and ``dst``; it is the
whole graph, with no wrapper object.  ``K`` = ``["snapshot", "id"]`` keys every
per-vertex table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

K = ["snapshot", "id"]


def name_ends(df: DataFrame, src_col: str, dst_col: str, **others: str) -> DataFrame:
    """``df`` with its endpoint columns named ``src`` and ``dst``, without rows that lack an end.

    ``others`` gives further new names, as ``new=old``.  All remaining columns
    stay; one that already has a name given here gets a trailing underscore.
    """
    new_names = {src_col.lower(): "src", dst_col.lower(): "dst"} | {old.lower(): new for new, old in others.items()}
    taken = {c.lower() for c in df.columns}

    def renamed(c: str) -> str:
        if c.lower() in new_names:
            return new_names[c.lower()]
        if c.lower() in new_names.values():
            while c.lower() in taken:
                c += "_"
        return c

    return df.toDF(*[renamed(c) for c in df.columns]).where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def as_edges(
    df: DataFrame, src_col: str, dst_col: str, snapshot: str | None = None
) -> DataFrame:
    """Name a table's endpoint columns ``src`` and ``dst``; keep every other column.

    ``snapshot`` names the column holding the snapshot key; without it the
    whole table is one graph with snapshot ``"all"``.  Rows with a null
    endpoint cannot be edges and are dropped.  Other columns named ``src``,
    ``dst`` or ``snapshot`` get a trailing underscore.
    """
    if snapshot is None:
        # The constant takes the name first, so that a column of that name moves aside.
        key = "_whole_table"
        return name_ends(df.withColumn(key, F.lit("all")), src_col, dst_col, snapshot=key)
    return name_ends(df, src_col, dst_col, snapshot=snapshot)


def vertices(edges: DataFrame, name: str = "id") -> DataFrame:
    """Distinct endpoints per snapshot; a vertex seen only in a loop is included."""
    return edges.select("snapshot", F.explode(F.array("src", "dst")).alias(name)).distinct()


def undirected_pairs(edges: DataFrame) -> DataFrame:
    """The simple undirected graph: ``(snapshot, a, b)`` with ``a < b``.

    Direction is ignored, loops are dropped, and repeated, parallel and
    opposite edges merge into one pair.
    """
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(
            "snapshot",
            F.least("src", "dst").alias("a"),
            F.greatest("src", "dst").alias("b"),
        )
        .distinct()
    )


def neighbour_links(edges: DataFrame) -> DataFrame:
    """The simple undirected graph with every pair both ways round: ``(snapshot, x, y)``."""
    pairs = undirected_pairs(edges)
    return pairs.select("snapshot", F.col("a").alias("x"), F.col("b").alias("y")).unionByName(
        pairs.select("snapshot", F.col("b").alias("x"), F.col("a").alias("y"))
    )


def directed_pairs(edges: DataFrame) -> DataFrame:
    """Distinct ordered ``(snapshot, src, dst)`` pairs, loops included."""
    return edges.select("snapshot", "src", "dst").distinct()


def neighbour_counts(pairs: DataFrame) -> DataFrame:
    """Distinct-neighbour count ``k`` per vertex of the simple undirected graph."""
    return (
        pairs.select("snapshot", F.explode(F.array("a", "b")).alias("id"))
        .groupBy(*K)
        .agg(F.count(F.lit(1)).alias("k"))
    )
