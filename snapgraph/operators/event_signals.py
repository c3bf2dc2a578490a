"""Market events against graph metrics and the coin price: do their days stand out from ordinary ones?"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapgraph.functions.timecols import utc_day
from snapgraph.operators.services import normalise_category

GRAPH_METRICS = ["vertices", "edges", "global_cc", "average_cc", "density"]


def daily_signals(daily: DataFrame, days: int = 28) -> DataFrame:
    """``(day, metric, signal)``: each metric less its mean over the ``days`` calendar days before.

    ``daily`` has a ``day`` and the columns of ``GRAPH_METRICS``.  A day whose
    value is null, or that has no value in the days before, has no signal.
    Windows run over one row per day, so their size is bounded by the calendar.
    """
    long = daily.select(
        "day",
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in GRAPH_METRICS])),
    )
    before = Window.partitionBy("metric").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    signal = F.round(F.col("value") - F.avg("value").over(before), 9)
    return long.select("day", "metric", signal.alias("signal")).where(F.col("signal").isNotNull())


def signal_strength(signals: DataFrame, events: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``(kind, metric, event_days, other_days, auc)`` over the days ``first`` to ``last``.

    ``auc`` is the share of pairs of an event day and a day without any event
    in which the event day's signal is larger, equal signals counting half.  It
    comes from running counts in the order of the signal, never from the pairs.
    """
    spans = events.select(
        normalise_category("kind").alias("kind"), F.explode(F.sequence("event_date", F.coalesce("end_date", "event_date"))).alias("day")
    ).distinct()
    kinds_of_day = spans.groupBy("day").agg(F.collect_set("kind").alias("kinds"))
    scored = signals.where(F.col("day").between(F.lit(first), F.lit(last))).join(kinds_of_day, "day", "left")
    other = F.col("kinds").isNull().cast("long")
    up_to = Window.partitionBy("metric").orderBy("signal").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = scored.select(
        "metric",
        "kinds",
        (F.sum(other).over(up_to) - F.sum(other).over(Window.partitionBy("metric", "signal")) / F.lit(2.0)).alias("wins"),
        F.sum(other).over(Window.partitionBy("metric")).alias("other_days"),
    )
    found = ranked.select(F.explode("kinds").alias("kind"), "metric", "wins").groupBy("kind", "metric").agg(
        F.count(F.lit(1)).alias("event_days"), F.sum("wins").alias("wins")
    )
    others = ranked.groupBy("metric").agg(F.max("other_days").alias("other_days"))
    rows = events.select(normalise_category("kind").alias("kind")).distinct().select(
        "kind", F.explode(F.array(*[F.lit(m) for m in GRAPH_METRICS])).alias("metric")
    )
    event_days, other_days = F.coalesce("event_days", F.lit(0)), F.coalesce("other_days", F.lit(0))
    return rows.join(found, ["kind", "metric"], "left").join(others, "metric", "left").select(
        "kind",
        "metric",
        event_days.cast("long").alias("event_days"),
        other_days.cast("long").alias("other_days"),
        F.try_divide(F.col("wins"), F.nullif(event_days * other_days, F.lit(0)).cast("double")).alias("auc"),
    )


def price_response(hourly: DataFrame, events: DataFrame) -> DataFrame:
    """``(event_id, kind, move, ordinary_days, unusual)``: how far the price moved in the week after an event.

    A day's ``move`` is the log of the price a week later over the price the
    day before, each the median of its day.  ``unusual`` is the share of the
    days from 365 to 9 days before the event whose move was at least as large,
    up or down.  Every event meets at most 357 days, by an equality join.
    """
    daily = hourly.where(F.col("price_usd") > 0).groupBy(utc_day("hour").alias("day")).agg(F.median("price_usd").alias("price"))
    later = daily.select(F.date_sub("day", 7).alias("day"), F.col("price").alias("later"))
    before = daily.select(F.date_add("day", 1).alias("day"), F.col("price").alias("before"))
    moves = later.join(before, "day").select("day", F.round(F.log(F.col("later") / F.col("before")), 9).alias("move"))
    once = events.select("event_id", normalise_category("kind").alias("kind"), F.col("event_date").alias("day")).distinct()
    moved = once.join(moves, "day", "left").withColumnRenamed("day", "event_date")
    ordinary = moves.select("day", F.abs("move").alias("size"))
    days = F.sequence(F.date_sub("event_date", 365), F.date_sub("event_date", 9))
    return (
        moved.withColumn("day", F.explode(days))
        .join(ordinary, "day", "left")
        .groupBy("event_id", "kind", "move")
        .agg(
            F.count("size").alias("ordinary_days"),
            F.avg((F.col("size") >= F.abs("move")).cast("double")).alias("unusual"),
        )
    )
