"""Power-law fits to the tail of each snapshot's degree distribution.

Every degree with enough vertices at or above it is tried as the start of the
tail; the one whose fitted curve stays closest to the observed shares wins
(Clauset, Shalizi and Newman, "Power-Law Distributions in Empirical Data",
2009).

The work starts from the histogram of degrees.  A snapshot with m edge rows has
at most ``2 * sqrt(m)`` distinct degrees, because they sum to at most 2m, so one
histogram fits a task even at 10^12 rows.  The candidates of a large
histogram are split over several tasks, each with its own copy.
"""

from __future__ import annotations

from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES_PER_TASK = 4096
_FIT = "snapshot string, xmin long, tail_vertices long, alpha double, ks double"


def _fits(min_tail: int):
    def fit(key: tuple[Any, ...], rows: pd.DataFrame) -> pd.DataFrame:
        snapshot, part = key
        rows = rows.sort_values("degree")
        degree = rows["degree"].to_numpy(np.float64)
        count = rows["vertices"].to_numpy(np.int64)
        tail = count[::-1].cumsum()[::-1]
        logs = (count * np.log(degree))[::-1].cumsum()[::-1]
        parts = int(rows["parts"].iloc[0])
        best = None
        for i in range(part, len(degree) - 1, parts):
            if tail[i] < min_tail:
                break
            start = degree[i] - 0.5
            alpha = 1 + tail[i] / (logs[i] - tail[i] * np.log(start))
            observed = 1 - np.append(tail[i + 1 :], 0) / tail[i]
            fitted = 1 - ((degree[i:] + 0.5) / start) ** (1 - alpha)
            ks = float(np.abs(observed - fitted).max())
            if best is None or round(ks, 9) < round(best[4], 9):
                best = (snapshot, int(rows["degree"].iloc[i]), int(tail[i]), float(alpha), ks)
        return pd.DataFrame([best] if best else [], columns=["snapshot", "xmin", "tail_vertices", "alpha", "ks"])

    return fit


def degree_tail_fit(
    distribution: DataFrame, min_tail: int = 50, candidates_per_task: int = CANDIDATES_PER_TASK
) -> DataFrame:
    """``(snapshot, xmin, tail_vertices, alpha, ks)`` from ``(snapshot, degree, vertices)``.

    A tail holds at least ``min_tail`` vertices and starts below the largest
    degree; snapshots without such a tail are absent.  ``ks`` is the largest
    distance between observed and fitted share of the tail up to a degree,
    compared at 9 decimals; the smaller start wins a tie.
    """
    degrees_of = F.count(F.lit(1)).over(Window.partitionBy("snapshot"))
    copies = distribution.withColumn("parts", F.ceil(degrees_of / F.lit(candidates_per_task)).cast("int")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    fits = copies.groupBy("snapshot", "part").applyInPandas(_fits(min_tail), _FIT)
    best = fits.groupBy("snapshot").agg(
        F.min_by(F.struct("xmin", "tail_vertices", "alpha", "ks"), F.struct(F.round("ks", 9), "xmin")).alias("fit")
    )
    return best.select("snapshot", "fit.*")
