"""Scoring days for market events from daily transfer activity.

Features are daily aggregates of the deduplicated transfers (counts,
distinct senders and receivers, volumes, self-transfer share), log-scaled and
standardised; a logistic regression (Spark MLlib, trained distributedly) maps
them to the probability that a day lies within a dated market event.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgraph.functions.timecols import utc_day

FEATURES = ["log_transfers", "log_senders", "log_receivers", "log_satoshi", "log_usd", "self_share", "log_big"]


def day_grid(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))


def event_labels(days: DataFrame, events: DataFrame) -> DataFrame:
    """``(day, label)``: 1 when the day lies inside any event's date range."""
    ev = events.select("event_date", F.coalesce("end_date", "event_date").alias("end_date")).distinct()
    spans = ev.select(F.explode(F.sequence("event_date", "end_date")).alias("day")).distinct()
    return days.join(spans.withColumn("hit", F.lit(1)), "day", "left").select(
        "day", F.coalesce(F.col("hit"), F.lit(0)).cast("int").alias("label")
    )


def daily_features(transfers: DataFrame, days: DataFrame) -> DataFrame:
    """One feature row per day of ``days``; quiet days get zeros."""
    per_day = transfers.groupBy(utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count_distinct("src_id").alias("senders"),
        F.count_distinct("dst_id").alias("receivers"),
        F.sum("value_satoshi").alias("satoshi"),
        F.sum("value_usd").alias("usd"),
        F.count_if(F.col("src_id") == F.col("dst_id")).alias("self_transfers"),
        F.count_if(F.col("value_satoshi") >= F.lit(100_000_000)).alias("big"),
    )
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("double")

    joined = days.join(per_day, "day", "left")
    return joined.select(
        "day",
        F.log1p(z("transfers")).alias("log_transfers"),
        F.log1p(z("senders")).alias("log_senders"),
        F.log1p(z("receivers")).alias("log_receivers"),
        F.log1p(z("satoshi")).alias("log_satoshi"),
        F.log1p(z("usd")).alias("log_usd"),
        F.coalesce(F.try_divide(z("self_transfers"), F.nullif(z("transfers"), F.lit(0.0))), F.lit(0.0)).alias(
            "self_share"
        ),
        F.log1p(z("big")).alias("log_big"),
    )


def fit_event_model(train: DataFrame) -> PipelineModel:
    """Standardised features into a regularised logistic regression."""
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ]
    return Pipeline(stages=stages).fit(train)


def score_days(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select(
        "day", "label", vector_to_array("probability").getItem(1).alias("score")
    )


def event_detection(
    transfers: DataFrame,
    events: DataFrame,
    model_path: str,
    first: dt.date = dt.date(2011, 1, 1),
    test_from: dt.date = dt.date(2021, 1, 1),
    last: dt.date = dt.date(2021, 12, 31),
) -> tuple[DataFrame, float]:
    """Train on days before ``test_from``, store the model, score the test days.

    Returns the test days' ``(day, label, score)`` and the area under the ROC
    curve on them (NaN when the test days hold one class only).
    """
    spark = transfers.sparkSession
    days = day_grid(spark, first, last)
    table = daily_features(transfers, days).join(event_labels(days, events), "day")
    train = table.where(F.col("day") < F.lit(test_from))
    test = table.where(F.col("day") >= F.lit(test_from))
    model = fit_event_model(train)
    model.write().overwrite().save(model_path)
    scored = score_days(PipelineModel.load(model_path), test)
    classes = scored.select("label").distinct().count()
    auc = float("nan")
    if classes == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scored)
    return scored, auc
