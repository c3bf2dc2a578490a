"""Hourly coin prices from two feeds, returns, volatility and the price model fit."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapgraph.functions.timecols import HOURS_PER_YEAR, utc_day, utc_hour_start, utc_year

# Feed preference: the first feed with a reading in an hour supplies its price.
FEED_PREFERENCE = ["feed_a", "feed_b"]


def hourly_price(prices: DataFrame, preference: list[str] = FEED_PREFERENCE) -> DataFrame:
    """``(hour, price_usd, price_source)``: the preferred feed's mean reading per UTC hour."""
    rank = F.coalesce(
        F.nullif(F.array_position(F.array(*[F.lit(p) for p in preference]), F.col("price_source")), F.lit(0)),
        F.lit(len(preference) + 1),
    )
    per_feed = (
        prices.where(F.col("price_usd").isNotNull())
        .groupBy(utc_hour_start("ts").alias("hour"), "price_source")
        .agg(F.avg("price_usd").alias("price_usd"))
        .withColumn("rank", rank)
    )
    best = per_feed.groupBy("hour").agg(
        F.min_by(F.struct("price_usd", "price_source"), F.struct("rank", "price_source")).alias("b")
    )
    return best.select("hour", "b.price_usd", "b.price_source")


def hourly_returns(hourly: DataFrame) -> DataFrame:
    """``(hour, r)`` with r = ln(price(h) / price(h - 1 hour)) where both hours have a price.

    The previous hour is found by an equi-join on the shifted hour, so no
    single ordered window over all hours is needed.
    """
    prev = hourly.select(
        (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"), F.col("price_usd").alias("prev_price")
    )
    return hourly.join(prev, "hour").select("hour", F.log(F.col("price_usd") / F.col("prev_price")).alias("r"))


def monthly_volatility(returns: DataFrame) -> DataFrame:
    """``(month, returns, mean_return, volatility)``; volatility annualised, NULL below two returns."""
    month = F.trunc(utc_day("hour"), "month")
    agg = returns.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("returns"), F.avg("r").alias("mean_return"), F.stddev_samp("r").alias("sd")
    )
    return agg.select(
        "month",
        "returns",
        "mean_return",
        F.when(F.col("returns") >= 2, F.col("sd") * F.lit(math.sqrt(HOURS_PER_YEAR))).alias("volatility"),
    )


def gbm_fit(returns: DataFrame) -> DataFrame:
    """Yearly geometric-Brownian-motion drift and volatility: ``(year, returns, mu, sigma)``."""
    agg = returns.groupBy(utc_year("hour").alias("year")).agg(
        F.count(F.lit(1)).alias("returns"), F.avg("r").alias("mean"), F.stddev_samp("r").alias("sd")
    )
    sigma = F.col("sd") * F.lit(math.sqrt(HOURS_PER_YEAR))
    return agg.where(F.col("returns") >= 2).select(
        F.col("year").cast("int"),
        "returns",
        (F.col("mean") * F.lit(float(HOURS_PER_YEAR)) + sigma * sigma / 2).alias("mu"),
        sigma.alias("sigma"),
    )


def usd_value_check(transfers: DataFrame, hourly: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Transfers whose dollar value is missing, unpriceable or off the hourly price."""
    priced = transfers.join(
        hourly.select("hour", F.col("price_usd").alias("price")),
        utc_hour_start(transfers["ts"]) == F.col("hour"),
        "left",
    )
    expected = F.col("value_satoshi") / F.lit(1e8) * F.col("price")
    reason = (
        F.when(F.col("value_usd").isNull() & F.col("price").isNotNull(), F.lit("missing_usd"))
        .when(F.col("value_usd").isNotNull() & F.col("price").isNull(), F.lit("no_price"))
        .when(
            F.col("value_usd").isNotNull()
            & F.col("price").isNotNull()
            & (F.abs(F.col("value_usd") - expected) > F.lit(tolerance) * expected),
            F.lit("mismatch"),
        )
    )
    return priced.select(
        "tx_hash", "output_index", "ts", "value_satoshi", "value_usd", expected.alias("expected_usd"), reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def metric_price_correlation(hourly_metrics: DataFrame, returns: DataFrame) -> DataFrame:
    """Population correlation of hourly graph metrics with the hourly price return."""
    from snapgraph.functions.timecols import hour_text_to_timestamp

    m = hourly_metrics.select(
        hour_text_to_timestamp("snapshot").alias("hour"),
        F.col("edges").cast("double").alias("edges"),
        F.col("vertices").cast("double").alias("vertices"),
        F.col("density").cast("double").alias("density"),
    ).join(returns, "hour")
    long = m.select(
        F.explode(
            F.array(*[F.struct(F.lit(x).alias("metric"), F.col(x).alias("v")) for x in ("edges", "vertices", "density")])
        ).alias("mv"),
        "r",
    ).select("mv.metric", "mv.v", "r").where(F.col("v").isNotNull())
    agg = long.groupBy("metric").agg(
        F.count(F.lit(1)).alias("hours"),
        F.covar_pop("v", "r").alias("cov"),
        F.stddev_pop("v").alias("sv"),
        F.stddev_pop("r").alias("sr"),
    )
    pearson = F.when(
        (F.col("hours") >= 2) & (F.col("sv") != 0) & (F.col("sr") != 0),
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("cov") / (F.col("sv") * F.col("sr")))),
    )
    metrics = long.sparkSession.createDataFrame([("edges",), ("vertices",), ("density",)], "metric string")
    return metrics.join(agg, "metric", "left").select(
        "metric", F.coalesce(F.col("hours"), F.lit(0)).cast("long").alias("hours"), pearson.alias("pearson")
    )


def compare_price_models(hourly: DataFrame, spike: float = 1.0, min_hours: int = 10) -> DataFrame:
    """Yearly maximum-likelihood fits of two models of the hourly log return, with their AIC.

    ``black_scholes`` is drift plus noise; ``langevin`` adds a share (``memory``)
    of the return an hour before.  Both use the same hours: those whose own
    return and the one before exist and lie within ``-spike..spike``.  Means,
    variances and the covariance are sums merged over partitions, and both
    fits follow from them.  Years with fewer than ``min_hours`` such hours or
    without variation are absent.
    """
    returns = hourly_returns(hourly.where(F.col("price_usd") > 0)).where(F.abs("r") <= F.lit(spike))
    before = returns.select((F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"), F.col("r").alias("prev"))
    sums = (
        returns.join(before, "hour")
        .groupBy(utc_year("hour").cast("int").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("hours"),
            F.avg("r").alias("mean"),
            F.avg("prev").alias("mean_prev"),
            F.var_pop("r").alias("var"),
            F.var_pop("prev").alias("var_prev"),
            F.covar_pop("r", "prev").alias("cov"),
        )
        .where((F.col("hours") >= min_hours) & (F.col("var") > 0) & (F.col("var_prev") > 0))
    )
    memory = F.col("cov") / F.col("var_prev")
    models = F.array(
        F.struct(
            F.lit("black_scholes").alias("model"), F.col("mean").alias("drift"), F.lit(0.0).alias("memory"),
            F.col("var").alias("noise2"), F.lit(2).alias("k"),
        ),
        F.struct(
            F.lit("langevin").alias("model"), (F.col("mean") - memory * F.col("mean_prev")).alias("drift"),
            memory.alias("memory"), F.greatest(F.lit(0.0), F.col("var") - memory * F.col("cov")).alias("noise2"),
            F.lit(3).alias("k"),
        ),
    )
    # A perfect fit has no noise and an unbounded likelihood.
    log_noise2 = F.when(F.col("noise2") > 0, F.log("noise2")).otherwise(F.lit(float("-inf")))
    aic = F.lit(2.0) * F.col("k") + F.col("hours") * (F.lit(math.log(2 * math.pi) + 1) + log_noise2)
    fitted = sums.select("year", "hours", F.inline(models)).withColumn("aic", aic)
    best = F.min(F.struct("aic", "model")).over(Window.partitionBy("year"))
    return fitted.select(
        "year", "model", "hours", "drift", "memory", F.sqrt("noise2").alias("noise"), "aic",
        (best["model"] == F.col("model")).alias("preferred"),
    )
