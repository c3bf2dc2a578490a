"""The compute and report jobs, with restart and incremental refresh.

* ``compute_snapshot_metrics``: edge rows of one resolution -> per-snapshot
  ``degrees``, ``triangles`` and ``scalar`` tables in a metric store.
* ``distribution_report``: stored ``degrees`` and ``triangles`` -> per-snapshot
  ``histogram`` and ``statistics`` tables; no metric is recomputed from edges.
* ``compute_and_report``: both, under one output root.
* ``resume_snapshot_metrics``: after a stop, process only snapshots without a
  commit; committed ones are never rewritten.
* ``refresh_snapshots``: after new files land, recompute only the snapshots
  they touch, over all of their files, and commit the replacements.

All snapshots of a run go through one Spark plan; the snapshot is a key of
every join and aggregate, never a driver loop.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgraph.functions.paths import resolution_of, snapshot_of
from snapgraph.operators.distributions import metric_histogram, metric_stats
from snapgraph.operators.skew import small_side
from snapgraph.operators.summary import snapshot_metrics
from snapgraph.plans.metrics import vertex_metrics
from snapgraph.sources.edges import clean_edges
from snapgraph.sources.metric_store import MetricStore, new_run_id

SCALAR_COLUMNS = ["snapshot", "vertices", "edges", "global_cc", "average_cc", "density"]
STATS_COLUMNS = ["snapshot", "metric", "n", "mean", "median"]


def delivered_snapshots(files: DataFrame, resolution: str) -> DataFrame:
    """Distinct snapshots of one resolution named by a file listing (``file_path``)."""
    res = F.col("resolution") if "resolution" in files.columns else resolution_of("file_path")
    return (
        files.where(res == resolution)
        .select(snapshot_of("file_path").alias("snapshot"))
        .where(F.col("snapshot").isNotNull())
        .distinct()
    )


def compute_snapshots(
    store: MetricStore,
    raw_edges: DataFrame,
    resolution: str,
    snapshots: DataFrame,
    run_id: str,
    commit: bool = True,
    whole: bool = False,
) -> None:
    """Write the three metric tables of ``snapshots`` as run ``run_id``, then commit them.

    With ``commit=False`` the tables are written but stay invisible, as after
    a run that stopped before its commit.  ``whole`` says that ``snapshots``
    are all there are, so that no edge needs to be looked up among them.
    """
    edges = clean_edges(raw_edges, resolution)
    if not whole:
        edges = edges.join(small_side(snapshots, "wanted-snapshots"), "snapshot", "left_semi")
    vm = vertex_metrics(edges.select("snapshot", "src", "dst")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.write_table("degrees", vm.select("snapshot", "id", "in_degree", "out_degree", "degree"), run_id)
        store.write_table(
            "triangles",
            vm.select("snapshot", "id", "triangles_count", "degree", "triangles_max_count", "lcc"),
            run_id,
        )
        store.write_table("scalar", snapshot_metrics(vm), run_id)
    finally:
        vm.unpersist()
    if commit:
        store.commit(snapshots, run_id)


def compute_snapshot_metrics(
    spark: SparkSession,
    raw_edges: DataFrame,
    files: DataFrame,
    root: str,
    resolution: str = "year",
    fmt: str = "parquet",
) -> DataFrame:
    """Compute and store every snapshot of ``resolution``; return its scalar rows.

    ``raw_edges`` has ``source_file, src_id, dst_id`` (amounts optional);
    ``files`` lists the delivered files (``file_path``, optionally
    ``resolution``), so that an empty file still counts as processed.
    """
    store = MetricStore(spark, root, resolution, fmt)
    snapshots = delivered_snapshots(files, resolution).union(
        clean_edges(raw_edges, resolution).select("snapshot").distinct()
    ).distinct()
    compute_snapshots(store, raw_edges, resolution, snapshots, new_run_id(), whole=True)
    return store.read_table("scalar").select(*SCALAR_COLUMNS)


def stored_metric_values(store: MetricStore, upper: float = 5000.0) -> DataFrame:
    """Masked values of the six stored vertex metrics, read from the store only.

    Each stored table is unpivoted on its own and the two are unioned, so the
    report needs no join between them.
    """
    from snapgraph.operators.distributions import metric_values

    deg = metric_values(store.read_table("degrees"), ["in_degree", "out_degree", "degree"], upper)
    tri = metric_values(
        store.read_table("triangles"), ["triangles_count", "triangles_max_count", "lcc"], upper
    )
    return deg.unionByName(tri)


def distribution_report(
    spark: SparkSession,
    root: str,
    resolution: str = "year",
    fmt: str = "parquet",
    bins: int = 250,
    upper: float = 5000.0,
) -> DataFrame:
    """Histograms and statistics of the stored metrics; returns the statistics rows."""
    store = MetricStore(spark, root, resolution, fmt)
    values = stored_metric_values(store, upper).persist(StorageLevel.MEMORY_AND_DISK)
    run_id = new_run_id()
    try:
        store.write_table("histogram", metric_histogram(values, bins), run_id)
        store.write_table("statistics", metric_stats(values), run_id)
    finally:
        values.unpersist()
    store.commit(store.committed().select("snapshot"), run_id, log="report")
    return store.read_table("statistics", log="report").select(*STATS_COLUMNS)


def compute_and_report(
    spark: SparkSession,
    raw_edges: DataFrame,
    files: DataFrame,
    root: str,
    resolution: str = "year",
    fmt: str = "parquet",
) -> DataFrame:
    """The compute job, then the report job on the tables just written."""
    compute_snapshot_metrics(spark, raw_edges, files, root, resolution, fmt)
    return distribution_report(spark, root, resolution, fmt)


def resume_snapshot_metrics(
    spark: SparkSession,
    raw_edges: DataFrame,
    files: DataFrame,
    root: str,
    resolution: str = "year",
    fmt: str = "parquet",
) -> DataFrame:
    """Finish an interrupted compute run: only snapshots without a commit are processed."""
    store = MetricStore(spark, root, resolution, fmt)
    wanted = delivered_snapshots(files, resolution).union(
        clean_edges(raw_edges, resolution).select("snapshot").distinct()
    ).distinct()
    todo = wanted.join(store.committed(), "snapshot", "left_anti").persist()
    try:
        if not todo.isEmpty():
            compute_snapshots(store, raw_edges, resolution, todo, new_run_id())
    finally:
        todo.unpersist()
    return store.read_table("scalar").select(*SCALAR_COLUMNS)


def affected_snapshots(files: DataFrame, since) -> DataFrame:
    """``(resolution, snapshot)`` of files that landed after ``since``."""
    res = F.col("resolution") if "resolution" in files.columns else resolution_of("file_path")
    return (
        files.where(F.col("written_at") > F.lit(since))
        .select(res.alias("resolution"), snapshot_of("file_path").alias("snapshot"))
        .where(F.col("snapshot").isNotNull())
        .distinct()
    )


def refresh_snapshots(
    spark: SparkSession,
    raw_edges: DataFrame,
    files: DataFrame,
    root: str,
    since,
    fmt: str = "parquet",
    resolutions: tuple[str, ...] = ("year", "hour"),
) -> DataFrame:
    """Recompute the snapshots touched by files written after ``since``.

    Each affected snapshot is recomputed over all of its files, old and new,
    and committed as a new run, which replaces its stored rows; other
    snapshots are not touched.  Returns the scalar rows of the affected
    snapshots that have edges.
    """
    affected = affected_snapshots(files, since).persist()
    results = []
    try:
        for res in resolutions:
            store = MetricStore(spark, root, res, fmt)
            snaps = affected.where(F.col("resolution") == res).select("snapshot")
            if snaps.isEmpty():
                continue
            compute_snapshots(store, raw_edges, res, snaps, new_run_id())
            results.append(
                store.read_table("scalar").join(snaps, "snapshot", "left_semi").select(*SCALAR_COLUMNS)
            )
    finally:
        affected.unpersist()
    if not results:
        return spark.createDataFrame(
            [], "snapshot string, vertices bigint, edges bigint, global_cc double, average_cc double, density double"
        )
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out
