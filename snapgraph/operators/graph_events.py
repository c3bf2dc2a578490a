"""Scoring whole snapshot graphs for market events with a simplified graph convolution.

The model is a simplified graph convolutional network (Wu et al.,
"Simplifying Graph Convolutional Networks", 2019) used for graph
classification:

1. every vertex starts with its activity ``x0``: log in and out degree and log
   coins received and sent;
2. ``hops`` times, ``x(l+1) = D^-1/2 (A + I) D^-1/2 x(l)`` on the simple
   undirected graph, ``D`` counting neighbours plus the vertex itself; a hop
   is one join and one grouped sum with map-side partial sums;
3. each snapshot is read out as the mean and the maximum of every feature of
   every hop, plus its log vertex and edge-row counts;
4. a logistic regression (Spark MLlib) on the standardised read-outs gives the
   probability that the snapshot overlaps a dated event.

A snapshot's label is 1 when any event's ``[event_date, coalesce(end_date,
event_date)]`` shares a day with it: a year snapshot covers its calendar
year, an hour snapshot its day.  Training uses the snapshots that end before
``test_from``; every snapshot is scored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgraph.operators.graph import K, neighbour_links
from snapgraph.sources.storage import materialize, new_work_dir

VERTEX_FEATURES = ["log_in_degree", "log_out_degree", "log_in_satoshi", "log_out_satoshi"]
DEFAULT_HOPS = 2


def snapshot_days(edges: DataFrame) -> DataFrame:
    """``(resolution, snapshot, first_day, last_day, day_key)`` of every snapshot.

    ``day_key`` is the year for a year snapshot and the date for an hour
    snapshot, the text an event day must share to fall inside it.
    """
    snaps = edges.select("resolution", "snapshot").distinct()
    is_year = F.col("resolution") == "year"
    day_key = F.when(is_year, F.col("snapshot")).otherwise(F.substring("snapshot", 1, 10))
    first = F.when(is_year, F.make_date(F.col("snapshot").cast("int"), F.lit(1), F.lit(1))).otherwise(
        F.to_date(F.substring("snapshot", 1, 10))
    )
    last = F.when(is_year, F.make_date(F.col("snapshot").cast("int"), F.lit(12), F.lit(31))).otherwise(
        F.to_date(F.substring("snapshot", 1, 10))
    )
    return snaps.select(
        "resolution", "snapshot", first.alias("first_day"), last.alias("last_day"), day_key.alias("day_key")
    )


def snapshot_labels(snapshots: DataFrame, events: DataFrame) -> DataFrame:
    """``(resolution, snapshot, label)``: 1 when any event day falls in the snapshot.

    Event spans are expanded to their distinct days, each keyed both by year
    and by date, and matched to snapshots by an equality join.
    """
    spans = events.select("event_date", F.coalesce("end_date", "event_date").alias("end_date"))
    days = spans.select(F.explode(F.sequence("event_date", "end_date")).alias("day")).distinct()
    keys = days.select(
        F.explode(F.array(F.date_format("day", "yyyy"), F.date_format("day", "yyyy-MM-dd"))).alias("day_key")
    ).distinct()
    hit = snapshots.join(keys, "day_key", "left_semi").select("resolution", "snapshot", F.lit(1).alias("hit"))
    return snapshots.join(hit, ["resolution", "snapshot"], "left").select(
        "resolution", "snapshot", F.coalesce(F.col("hit"), F.lit(0)).cast("int").alias("label")
    )


def vertex_inputs(edges: DataFrame) -> DataFrame:
    """``(snapshot, id, log_in_degree, log_out_degree, log_in_satoshi, log_out_satoshi)``."""
    ends = F.array(
        F.struct(F.col("src").alias("id"), F.lit(0).alias("is_in"), F.col("value_satoshi").alias("sat")),
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("is_in"), F.col("value_satoshi").alias("sat")),
    )
    inbound = F.col("is_in") == 1
    per_vertex = (
        edges.select("snapshot", F.inline(ends))
        .groupBy(*K)
        .agg(
            F.count(F.when(inbound, F.lit(1))).alias("in_degree"),
            F.count(F.when(~inbound, F.lit(1))).alias("out_degree"),
            F.coalesce(F.sum(F.when(inbound, F.col("sat"))), F.lit(0)).alias("in_satoshi"),
            F.coalesce(F.sum(F.when(~inbound, F.col("sat"))), F.lit(0)).alias("out_satoshi"),
        )
    )
    return per_vertex.select(
        *K,
        *[
            F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(f"log_{c}")
            for c in ["in_degree", "out_degree", "in_satoshi", "out_satoshi"]
        ],
    )


def propagate(
    edges: DataFrame, x0: DataFrame, hops: int = DEFAULT_HOPS, work_dir: str | None = None
) -> list[DataFrame]:
    """``[x0, x1, ..., x_hops]``, each ``(snapshot, id, <features>)``, by normalised graph convolution."""
    spark = edges.sparkSession
    work = work_dir or new_work_dir(spark, "graph-convolution")
    x0 = materialize(x0, f"{work}/inputs")
    links = materialize(neighbour_links(edges), f"{work}/links")
    # D counts the distinct neighbours plus the vertex itself.
    scale = (
        x0.select(*K)
        .join(links.groupBy("snapshot", F.col("x").alias("id")).agg(F.count(F.lit(1)).alias("k")), K, "left")
        .select(*K, (F.lit(1.0) / F.sqrt(F.coalesce(F.col("k"), F.lit(0)) + F.lit(1.0))).alias("s"))
    )
    scale.write.mode("overwrite").parquet(f"{work}/scale")
    scale = spark.read.parquet(f"{work}/scale")
    closed = links.unionByName(scale.select("snapshot", F.col("id").alias("x"), F.col("id").alias("y")))
    out = [x0]
    current = x0
    for hop in range(1, hops + 1):
        sent = current.join(scale, K).select(
            "snapshot", F.col("id").alias("y"), *[(F.col(c) * F.col("s")).alias(c) for c in VERTEX_FEATURES]
        )
        summed = (
            closed.join(sent, ["snapshot", "y"])
            .groupBy("snapshot", F.col("x").alias("id"))
            .agg(*[F.sum(c).alias(c) for c in VERTEX_FEATURES])
        )
        nxt = summed.join(scale, K).select(*K, *[(F.col(c) * F.col("s")).alias(c) for c in VERTEX_FEATURES])
        path = f"{work}/hop={hop}"
        nxt.write.mode("overwrite").parquet(path)
        current = spark.read.parquet(path)
        out.append(current)
    return out


def readout_columns(hops: int = DEFAULT_HOPS) -> list[str]:
    names = ["log_vertices", "log_edge_rows"]
    for h in range(hops + 1):
        for c in VERTEX_FEATURES:
            names += [f"mean_{c}_{h}", f"max_{c}_{h}"]
    return names


def graph_readout(edges: DataFrame, layers: list[DataFrame]) -> DataFrame:
    """``(snapshot, <readout columns>)``: one row per snapshot."""
    tagged = None
    for h, layer in enumerate(layers):
        part = layer.select("snapshot", F.lit(h).alias("hop"), *VERTEX_FEATURES)
        tagged = part if tagged is None else tagged.unionByName(part)
    # First one row per snapshot and hop, so that a vertex takes part only in the figures of its own hop.
    figures = {f"{kind}_{c}": pool(c) for c in VERTEX_FEATURES for kind, pool in (("mean", F.avg), ("max", F.max))}
    per_hop = tagged.groupBy("snapshot", "hop").agg(
        F.count(F.lit(1)).alias("vertices"), *[figure.alias(name) for name, figure in figures.items()]
    )
    of_hop = [F.max(F.when(F.col("hop") == h, F.col(name))).alias(f"{name}_{h}") for h in range(len(layers)) for name in figures]
    pooled = per_hop.groupBy("snapshot").agg(F.max(F.when(F.col("hop") == 0, F.col("vertices"))).alias("vertices"), *of_hop)
    rows = edges.groupBy("snapshot").agg(F.count(F.lit(1)).alias("edge_rows"))
    return pooled.join(rows, "snapshot").select(
        "snapshot",
        F.log1p(F.col("vertices").cast("double")).alias("log_vertices"),
        F.log1p(F.col("edge_rows").cast("double")).alias("log_edge_rows"),
        *[c for c in readout_columns(len(layers) - 1) if c not in ("log_vertices", "log_edge_rows")],
    )


def fit_snapshot_model(train: DataFrame, features: list[str]) -> PipelineModel:
    stages = [
        VectorAssembler(inputCols=features, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.1, maxIter=100),
    ]
    return Pipeline(stages=stages).fit(train)


def snapshot_event_scores(
    edges: DataFrame,
    events: DataFrame,
    model_path: str,
    test_from: dt.date = dt.date(2021, 1, 1),
    hops: int = DEFAULT_HOPS,
) -> tuple[DataFrame, float]:
    """Train on snapshots ending before ``test_from``, store the model, score every snapshot.

    Returns ``(resolution, snapshot, label, score, split)`` and the area under
    the ROC curve on the test snapshots (NaN when they hold one class only).
    """
    e = edges.select("resolution", "snapshot", "src", "dst", "value_satoshi")
    days = snapshot_days(e)
    labels = snapshot_labels(days, events)
    layers = propagate(e, vertex_inputs(e), hops)
    table = (
        graph_readout(e, layers)
        .join(labels, "snapshot")
        .join(days.select("snapshot", "last_day"), "snapshot")
        .withColumn("split", F.when(F.col("last_day") < F.lit(test_from), "train").otherwise("test"))
    )
    # Fitting, scoring and testing read it about ten times.
    table = materialize(table, new_work_dir(edges.sparkSession, "snapshot-readouts"))
    features = readout_columns(hops)
    train = table.where(F.col("split") == "train")
    if train.isEmpty():
        raise ValueError(f"no snapshot ends before {test_from}: nothing to train on")
    fit_snapshot_model(train, features).write().overwrite().save(model_path)
    scored = (
        PipelineModel.load(model_path)
        .transform(table)
        .select(
            "resolution",
            "snapshot",
            "label",
            vector_to_array("probability").getItem(1).alias("score"),
            "split",
        )
    )
    test = scored.where(F.col("split") == "test")
    auc = float("nan")
    if test.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(test)
    return scored, auc
