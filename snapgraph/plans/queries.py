"""One function per named query over a folder of tables.

Each takes ``(spark, tables_dir)``, where ``tables_dir`` holds the project's
tables as ``<name>.parquet``, and returns a DataFrame without running it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgraph.functions.timecols import utc_day
from snapgraph.operators import (
    addresses,
    clustering,
    components,
    degrees,
    event_signals,
    graph,
    prices,
    services,
    summary,
    tails,
    temporal,
    tracing,
    triangles,
    volume,
)
from snapgraph.plans import graphs, pipeline
from snapgraph.plans.metrics import vertex_metrics
from snapgraph.sources.catalog import snapshot_catalog as _catalog
from snapgraph.sources.edges import clean_edges, edge_table, file_footers, list_files, raw_edge_table, require_columns
from snapgraph.sources.storage import new_work_dir
from snapgraph.sources.tables import read_table, table_path

K = graph.K


def _edges(spark: SparkSession, tables_dir: str, resolution: str | None = None) -> DataFrame:
    return edge_table(spark, tables_dir, resolution)


def snapshot_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered files labelled by snapshot in date order."""
    return _catalog(read_table(spark, tables_dir, "snapshot_files"))


def read_snapshot_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean edge table keyed by resolution and snapshot.

    Every part file must have the edge columns; Spark would fill a missing one with nulls.
    """
    require_columns(file_footers(list_files(spark, table_path(tables_dir, "snapshot_edges"))))
    return clean_edges(raw_edge_table(spark, tables_dir))


def snapshot_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.vertices(_edges(spark, tables_dir))


def vertex_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return degrees.degrees(_edges(spark, tables_dir))


def triangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return triangles.triangle_counts(_edges(spark, tables_dir))


def local_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    vm = vertex_metrics(_edges(spark, tables_dir))
    return vm.select(*K, "triangles_count", "degree", "triangles_max_count", "lcc")


def graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.graph_summary(vertex_metrics(_edges(spark, tables_dir)))


def graph_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.graph_size(degrees.degrees(_edges(spark, tables_dir)))


def textbook_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clustering.textbook_clustering(_edges(spark, tables_dir))


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return degrees.degree_distribution(degrees.degrees(_edges(spark, tables_dir)))


def degree_tail_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the power-law tail of each snapshot's degrees begins, its exponent and its fit."""
    return tails.degree_tail_fit(degree_distribution(spark, tables_dir))


def weighted_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return degrees.weighted_degrees(_edges(spark, tables_dir))


def _vertex_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vertex_metrics(_edges(spark, tables_dir).select("snapshot", "src", "dst"))


def _store_root(spark: SparkSession) -> str:
    from snapgraph.sources.storage import new_work_dir

    return new_work_dir(spark, "metric-store")


def compute_snapshot_metrics(spark: SparkSession, tables_dir: str, resolution: str = "year") -> DataFrame:
    """The compute mode over one resolution, stored under a fresh root in the shared folder."""
    return pipeline.compute_snapshot_metrics(
        spark,
        raw_edge_table(spark, tables_dir),
        read_table(spark, tables_dir, "snapshot_files"),
        _store_root(spark),
        resolution,
    )


def distribution_report(spark: SparkSession, tables_dir: str, resolution: str | None = None) -> DataFrame:
    """Compute and store the metrics of ``resolution`` (both if none is given), then report from the store only."""
    root = _store_root(spark)
    raw = raw_edge_table(spark, tables_dir)
    files = read_table(spark, tables_dir, "snapshot_files")
    reports = []
    for res in [resolution] if resolution else ["year", "hour"]:
        pipeline.compute_snapshot_metrics(spark, raw, files, root, res)
        reports.append(pipeline.distribution_report(spark, root, res))
    return reduce(DataFrame.unionByName, reports)


def compute_and_report(spark: SparkSession, tables_dir: str, resolution: str = "year") -> DataFrame:
    return pipeline.compute_and_report(
        spark,
        raw_edge_table(spark, tables_dir),
        read_table(spark, tables_dir, "snapshot_files"),
        _store_root(spark),
        resolution,
    )


def amount_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volume.amount_distribution(_edges(spark, tables_dir))


def snapshot_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volume.snapshot_volume(_edges(spark, tables_dir))


def reciprocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volume.reciprocity(_edges(spark, tables_dir))


def edge_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temporal.edge_overlap(_edges(spark, tables_dir))


def entity_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temporal.entity_churn(_edges(spark, tables_dir))


def new_entities_per_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temporal.new_entities(_edges(spark, tables_dir))


def entity_lifespan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temporal.entity_lifespan(_edges(spark, tables_dir, "year"))


def _snapshot_metrics(edges: DataFrame) -> DataFrame:
    return summary.snapshot_metrics(vertex_metrics(edges.select("snapshot", "src", "dst")))


def snapshot_metric_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = _edges(spark, tables_dir)
    return temporal.metric_changes(_snapshot_metrics(e), e.select("resolution", "snapshot"))


def hourly_metric_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temporal.hourly_rollup(_snapshot_metrics(_edges(spark, tables_dir, "hour")))


def metric_anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temporal.anomaly_flags(_snapshot_metrics(_edges(spark, tables_dir, "hour")))


def _resolved_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return services.resolve_tags(read_table(spark, tables_dir, "service_tags"))


def service_tag_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all tag rows into a fresh table of current tags."""
    return services.upsert_tags(read_table(spark, tables_dir, "service_tags"), new_work_dir(spark, "service-tags"))


def service_tag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all tag rows into a fresh history of distinct tags and how often each was delivered."""
    return services.add_to_tag_history(
        read_table(spark, tables_dir, "service_tags"), f"{new_work_dir(spark, 'tag-history')}/history"
    )


def top_degree_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    deg = degrees.degrees(_edges(spark, tables_dir))
    ranked = services.top_k(deg, [F.col("degree").desc(), F.col("id").asc()])
    return services.with_service_names(ranked, _resolved_tags(spark, tables_dir)).select(
        "snapshot", "rank", "id", "degree", "in_degree", "out_degree", "service_name", "category"
    )


def service_flow_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return services.service_flow_matrix(_edges(spark, tables_dir, "year"), _resolved_tags(spark, tables_dir))


def hub_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = _edges(spark, tables_dir)
    return services.hub_exposure(e, read_table(spark, tables_dir, "service_tags"), degrees.degrees(e))


def approx_triangle_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    totals = triangles.triangle_totals(_edges(spark, tables_dir).select("snapshot", "src", "dst"))
    return totals.select("snapshot", F.col("triangles").cast("double").alias("est_triangles"))


def _transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "transfers")


def _stream_root(spark: SparkSession, purpose: str) -> str:
    from snapgraph.sources.storage import new_work_dir

    return new_work_dir(spark, purpose)


def _hourly_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.hourly_price(read_table(spark, tables_dir, "coin_prices"))


def coin_price_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _hourly_price(spark, tables_dir)


def price_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.monthly_volatility(prices.hourly_returns(_hourly_price(spark, tables_dir)))


def price_model_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.gbm_fit(prices.hourly_returns(_hourly_price(spark, tables_dir)))


def price_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, whether hourly returns look like a random walk or depend on the hour before."""
    return prices.compare_price_models(_hourly_price(spark, tables_dir))


def metric_price_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    hourly = _snapshot_metrics(_edges(spark, tables_dir, "hour"))
    return prices.metric_price_correlation(hourly, prices.hourly_returns(_hourly_price(spark, tables_dir)))


def event_price_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the coin price moved unusually far in the week after each market event."""
    return event_signals.price_response(_hourly_price(spark, tables_dir), read_table(spark, tables_dir, "market_events"))


def address_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the address map and the quarantine of rows that are no address; return the quarantine."""
    work = new_work_dir(spark, "addresses")
    addresses.write_address_map(read_table(spark, tables_dir, "addresses"), f"{work}/map", f"{work}/quarantine")
    return spark.read.parquet(f"{work}/quarantine")


def address_entity_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return addresses.address_entity_map(read_table(spark, tables_dir, "addresses"))


def entity_address_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return addresses.entity_address_summary(addresses.address_entity_map(read_table(spark, tables_dir, "addresses")))


def weak_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return components.weak_components(_edges(spark, tables_dir).select("snapshot", "src", "dst"))


def component_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return components.component_summary(weak_components(spark, tables_dir))


def strong_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return components.strong_components(_edges(spark, tables_dir).select("snapshot", "src", "dst"))


def k_core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return components.core_numbers(_edges(spark, tables_dir).select("snapshot", "src", "dst"))


def gnn_event_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every snapshot for a market event with a graph convolution read out per snapshot.

    Trains on the snapshots that end before 2021, stores the model and its ROC
    AUC on the later snapshots beside it, and returns every snapshot's score.
    """
    from snapgraph.operators.graph_events import snapshot_event_scores
    from snapgraph.sources.storage import new_work_dir

    work = new_work_dir(spark, "snapshot-event-model")
    scored, auc = snapshot_event_scores(
        _edges(spark, tables_dir), read_table(spark, tables_dir, "market_events"), f"{work}/model"
    )
    spark.createDataFrame([(auc,)], "roc_auc double").write.mode("overwrite").parquet(f"{work}/evaluation")
    return scored
