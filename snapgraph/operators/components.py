"""Connectivity of snapshot graphs: weak components, strong components, k-cores.

All three are iterative.  Every round is a few joins and grouped aggregates
over the whole graph, keyed by snapshot, so all snapshots advance together;
each round's state is written to the shared checkpoint folder, which cuts the
lineage and bounds what a lost executor costs.  The driver learns only
whether another round is needed.
"""

from __future__ import annotations

import itertools

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapgraph.operators.graph import K, directed_pairs, undirected_pairs, vertices
from snapgraph.operators.skew import DEFAULT_HOT_ROWS, hot_sources, keyed_links, small_side, spread_rows
from snapgraph.sources.storage import drop_old_shuffles, materialize, new_work_dir, path_exists, remove_own, write_and_count


class NoConvergence(RuntimeError):
    """Raised at a round limit instead of returning a partial answer."""


def _round_table(df: DataFrame, work: str, name: str, i: int) -> DataFrame:
    return materialize(df, f"{work}/{name}/round={i}")


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select("snapshot", F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
        e.select("snapshot", F.col("v").alias("x"), F.col("u").alias("y"))
    )


def _large_star(e: DataFrame) -> DataFrame:
    """Link every larger neighbour of x to the smallest vertex of x's closed neighbourhood."""
    d = _both_ways(e)
    m = d.groupBy("snapshot", "x").agg(F.min("y").alias("my")).select(
        "snapshot", "x", F.least("x", "my").alias("m")
    )
    return (
        d.where(F.col("y") > F.col("x"))
        .join(m, ["snapshot", "x"])
        .select("snapshot", F.col("m").alias("u"), F.col("y").alias("v"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    """Link x and its smaller neighbours to the smallest of them."""
    # e holds (u, v) with u < v: for the larger end v, its smaller neighbours are the u's.
    m = e.groupBy("snapshot", F.col("v").alias("x")).agg(F.min("u").alias("m"))
    linked = (
        e.select("snapshot", F.col("u").alias("w"), F.col("v").alias("x"))
        .join(m, ["snapshot", "x"])
        .select("snapshot", F.col("m").alias("u"), F.col("w").alias("v"))
        .where(F.col("u") != F.col("v"))
    )
    own = m.select("snapshot", F.col("m").alias("u"), F.col("x").alias("v"))
    return linked.unionByName(own).distinct()


def _split_leaves(pairs: DataFrame) -> DataFrame:
    """``(snapshot, id, parent, inner)`` of each pair: ``inner`` if both ends have other neighbours, else ``id`` is a leaf of ``parent``.

    Of two vertices that only have each other, the larger is the leaf.
    """
    inner = _both_ways(pairs).groupBy("snapshot", "x").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    of_u = inner.select("snapshot", F.col("x").alias("u"), F.lit(True).alias("u_inner"))
    of_v = inner.select("snapshot", F.col("x").alias("v"), F.lit(True).alias("v_inner"))
    u_inner, v_inner = F.col("u_inner").isNotNull(), F.col("v_inner").isNotNull()
    u_is_leaf = v_inner & ~u_inner
    return pairs.join(of_u, ["snapshot", "u"], "left").join(of_v, ["snapshot", "v"], "left").select(
        "snapshot",
        F.when(u_is_leaf, F.col("u")).otherwise(F.col("v")).alias("id"),
        F.when(u_is_leaf, F.col("v")).otherwise(F.col("u")).alias("parent"),
        (u_inner & v_inner).alias("inner"),
    )


def weak_components(edges: DataFrame, max_rounds: int = 200, work_dir: str | None = None) -> DataFrame:
    """``(snapshot, id, component)``: the smallest id reachable ignoring direction.

    Alternating large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) contract every component to a
    star around its smallest vertex in O(log^2 n) rounds.  A vertex with a single
    neighbour shares its component, so each round first sets such leaves aside.
    Most vertices leave in the first two rounds, and later ones have little to
    read.  In the end the leaves take their component from their neighbours, those
    set aside last first.
    """
    spark = edges.sparkSession
    work = work_dir or new_work_dir(spark, "weak-components")
    in_snapshot = F.col("snapshot").isNotNull()
    e = undirected_pairs(edges.where(in_snapshot)).select("snapshot", F.col("a").alias("u"), F.col("b").alias("v"))
    e = _round_table(e, work, "edges", 0)
    for i in range(1, max_rounds + 1):
        left = write_and_count(_split_leaves(e), f"{work}/split/round={i}", F.col("inner"))
        remove_own(spark, f"{work}/edges/round={i - 1}")
        if not left:
            break
        rest = spark.read.parquet(f"{work}/split/round={i}").where("inner")
        # Written in between, since the small star reads the large one twice.
        large = _round_table(_large_star(rest.select("snapshot", F.col("parent").alias("u"), F.col("id").alias("v"))), work, "large", i)
        e = _round_table(_small_star(large), work, "edges", i)
        remove_own(spark, f"{work}/large/round={i}")
    else:
        raise NoConvergence(f"weak components did not converge in {max_rounds} rounds")

    found = None
    for j in range(i, 0, -1):
        leaves = spark.read.parquet(f"{work}/split/round={j}").where(~F.col("inner")).select(*K, F.col("parent").alias("component"))
        if found is not None:
            above = found.select("snapshot", F.col("id").alias("component"), F.col("component").alias("top"))
            leaves = leaves.join(above, ["snapshot", "component"], "left").select(*K, F.coalesce("top", "component").alias("component"))
            leaves = leaves.unionByName(found)
        found = small_side(leaves, "component-leaves")
    # A leaf may have a smaller id than the vertex that the others gathered around.
    smallest = found.groupBy("snapshot", "component").agg(F.least("component", F.min("id")).alias("smallest"))
    smallest = small_side(smallest, "smallest-ids")
    members = found.join(smallest, ["snapshot", "component"]).select(*K, F.col("smallest").alias("component"))
    centres = smallest.select("snapshot", F.col("component").alias("id"), F.col("smallest").alias("component"))
    alone = vertices(edges.where((F.col("src") == F.col("dst")) | ~in_snapshot)).withColumn("component", F.col("id"))
    return members.unionByName(centres).unionByName(alone).groupBy(*K).agg(F.min("component").alias("component"))


def component_summary(components: DataFrame) -> DataFrame:
    """Per snapshot: vertices, components, the largest one's size and share, singletons."""
    sizes = components.groupBy("snapshot", "component").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("snapshot").agg(
        F.sum("size").cast("long").alias("vertices"),
        F.count(F.lit(1)).alias("components"),
        F.max("size").cast("long").alias("largest"),
        F.count_if(F.col("size") == 1).cast("long").alias("singletons"),
    ).select(
        "snapshot",
        "vertices",
        "components",
        "largest",
        (F.col("largest") / F.col("vertices")).alias("largest_share"),
        "singletons",
    )


def _h_index(counts: DataFrame, count: str, name: str) -> DataFrame:
    """Per vertex the largest h such that h neighbours have an estimate of h or more."""
    w = Window.partitionBy(*K).orderBy(F.col("e").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn(name, F.least("e", F.sum(count).over(w)))


def core_numbers(edges: DataFrame, work_dir: str | None = None, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """``(snapshot, id, core)`` in the simple undirected graph; 0 without a neighbour.

    Each vertex starts at its neighbour count and repeatedly lowers its
    estimate to the h-index of its neighbours' estimates (Montresor, De
    Pellegrini and Miorandi, "Distributed k-Core Decomposition", 2013); the
    fixed point is the core number.

    The h-index needs only how many neighbours have which estimate.  These
    counts are written once; afterwards a vertex whose estimate fell tells its
    neighbours the old and the new value, and each round writes just the counts
    and estimates that changed.  Estimates above a vertex's own neighbour count
    are counted as that number, so a hub seldom has anything to tell.
    """
    spark = edges.sparkSession
    work = work_dir or new_work_dir(spark, "k-core")
    pairs = undirected_pairs(edges).select("snapshot", F.col("a").alias("u"), F.col("b").alias("v"))
    links = _round_table(_both_ways(pairs), work, "adjacency", 0)
    degree = _round_table(links.groupBy("snapshot", F.col("x").alias("id")).agg(F.count(F.lit(1)).alias("core")), work, "degree", 0)
    # x tells y; y's neighbour count caps what it needs to know.
    capped = links.join(degree.select("snapshot", F.col("id").alias("y"), F.col("core").alias("cap")), ["snapshot", "y"])
    hot = hot_sources(links, "x", hot_rows, path=f"{work}/hot")
    # A vertex with one neighbour has core number 1 from the start and needs no news.
    adj = keyed_links(capped.where(F.col("cap") > 1), hot, links.count(), "x", "y").persist(StorageLevel.MEMORY_AND_DISK)

    def told(changed: DataFrame) -> DataFrame:
        return adj.join(spread_rows(changed.withColumnRenamed("id", "x"), hot, "x"), ["snapshot", "x", "salt"])

    try:
        first = told(degree).groupBy("snapshot", F.col("y").alias("id"), F.least("core", "cap").alias("e")).agg(F.count(F.lit(1)).alias("c"))
        counts = _round_table(first, work, "counts", 0)
        lowered = _h_index(counts, "c", "h").groupBy(*K).agg(F.max("h").alias("core"), F.sum("c").alias("old"))
        for i in itertools.count(1):
            if write_and_count(lowered.where(F.col("core") < F.col("old")), f"{work}/core/round={i}") == 0:
                break
            news = told(spark.read.parquet(f"{work}/core/round={i}")).select(
                "snapshot", F.col("y").alias("id"), F.least("old", "cap").alias("before"), F.least("core", "cap").alias("now")
            )
            moves = F.array(
                F.struct(F.col("before").alias("e"), F.lit(-1).cast("long").alias("c")),
                F.struct(F.col("now").alias("e"), F.lit(1).cast("long").alias("c")),
            )
            shifts = news.where(F.col("before") != F.col("now")).select(*K, F.inline(moves)).groupBy(*K, "e").agg(F.sum("c").alias("c"))
            shifts = _round_table(shifts.where(F.col("c") != 0), work, "counts", i)
            known = spark.read.parquet(f"{work}/counts").join(shifts.select(*K).distinct(), K, "left_semi")
            both = known.groupBy(*K, "e").agg(
                F.sum("c").alias("c"), F.sum(F.when(F.col("round") < i, F.col("c")).otherwise(F.lit(0))).alias("c_before")
            )
            lowered = _h_index(_h_index(both, "c", "h"), "c_before", "h_before").groupBy(*K).agg(
                F.max("h").alias("core"), F.max("h_before").alias("old")
            )
            drop_old_shuffles(spark)
    finally:
        adj.unpersist()
    # Estimates only ever fall.
    lower = spark.read.parquet(f"{work}/core").select(*K, "core")
    est = degree.unionByName(lower).groupBy(*K).agg(F.min("core").alias("core"))
    return vertices(edges).join(est, K, "left").select(
        *K, F.coalesce(F.col("core"), F.lit(0)).cast("long").alias("core")
    )


def strong_components(edges: DataFrame, work_dir: str | None = None) -> DataFrame:
    """``(snapshot, id, component)``: the smallest id of each strongly connected component.

    Forward-backward colouring: every remaining vertex takes the smallest id
    that reaches it (min-label propagation along edges); a vertex whose colour
    is its own id is a root, and the vertices of its colour that reach it
    backwards form its component, named by the root, which is the smallest
    id in it.  Those vertices leave the graph and the next phase colours the
    rest.  Vertices without an in- or out-edge among the remaining ones are
    their own components and leave first (trimming).
    """
    spark = edges.sparkSession
    work = work_dir or new_work_dir(spark, "strong-components")
    arcs = _round_table(
        directed_pairs(edges).where(F.col("src") != F.col("dst")), work, "arcs", 0
    )
    remaining = _round_table(vertices(edges), work, "remaining", 0)
    done_parts = []
    step = 0

    def label(df: DataFrame, tag: str) -> DataFrame:
        nonlocal step
        step += 1
        done_parts.append(_round_table(df.select(*K, "component"), work, f"labels_{tag}", step))
        return done_parts[-1]

    while not remaining.isEmpty():
        # Arcs among the remaining vertices, found among those of the step before.
        live = arcs.join(remaining.select("snapshot", F.col("id").alias("src")), ["snapshot", "src"], "left_semi").join(
            remaining.select("snapshot", F.col("id").alias("dst")), ["snapshot", "dst"], "left_semi"
        )
        arcs = live = _round_table(live, work, "live", step)
        has_in = live.select("snapshot", F.col("dst").alias("id")).distinct()
        has_out = live.select("snapshot", F.col("src").alias("id")).distinct()
        trimmed = remaining.join(has_in, K, "left_anti").unionByName(remaining.join(has_out, K, "left_anti")).distinct()
        trimmed = label(trimmed.withColumn("component", F.col("id")), "trim")
        if not trimmed.isEmpty():
            remaining = _round_table(remaining.join(trimmed, K, "left_anti"), work, "remaining", step)
            continue
        # Forward colouring: colour(v) = min id reaching v.
        colour = remaining.select(*K, F.col("id").alias("c"))
        for i in itertools.count():
            incoming = live.join(colour.select("snapshot", F.col("id").alias("src"), "c"), ["snapshot", "src"]).groupBy(
                "snapshot", F.col("dst").alias("id")
            ).agg(F.min("c").alias("cin"))
            nxt = colour.join(incoming, K, "left").select(
                *K, F.least(F.col("c"), F.coalesce(F.col("cin"), F.col("c"))).alias("c"), F.col("c").alias("old")
            )
            nxt = _round_table(nxt, work, f"colour-{step}", i)
            colour = nxt.select(*K, "c")
            if i:
                remove_own(spark, f"{work}/colour-{step}/round={i - 1}")
            if nxt.where(F.col("c") != F.col("old")).isEmpty():
                break
        # Backward reach from each root within its colour.
        same = live.join(colour.select("snapshot", F.col("id").alias("src"), F.col("c").alias("cs")), ["snapshot", "src"]).join(
            colour.select("snapshot", F.col("id").alias("dst"), F.col("c").alias("cd")), ["snapshot", "dst"]
        ).where(F.col("cs") == F.col("cd")).select("snapshot", "src", "dst", F.col("cs").alias("c"))
        same = _round_table(same, work, "same", step)
        reached = colour.where(F.col("c") == F.col("id")).select(*K)
        for i in itertools.count():
            back = same.join(reached.select("snapshot", F.col("id").alias("dst")), ["snapshot", "dst"], "left_semi").select(
                "snapshot", F.col("src").alias("id")
            )
            grown = _round_table(reached.unionByName(back).distinct(), work, f"reached-{step}", i)
            if grown.count() == reached.count():
                reached = grown
                break
            reached = grown
        found = label(reached.join(colour, K).select(*K, F.col("c").alias("component")), "scc")
        remaining = _round_table(remaining.join(found, K, "left_anti"), work, "remaining", step)
    if not done_parts:
        return spark.createDataFrame([], "snapshot string, id bigint, component bigint")
    # Every phase wrote its labels under one of two folders; read them whole
    # instead of chaining one union per phase.
    parts = [
        spark.read.parquet(f"{work}/labels_{tag}").select(*K, "component")
        for tag in ("trim", "scc")
        if path_exists(spark, f"{work}/labels_{tag}")
    ]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
