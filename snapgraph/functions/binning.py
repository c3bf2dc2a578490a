"""Equal-width histogram bins that agree with NumPy's ``histogram``.

With ``lo`` and ``hi`` the extremes of the values, edge i is
``lo + i * ((hi - lo) / bins)`` and the last edge is ``hi`` itself.  Bins are
closed on the left; the last bin is closed on both sides.  When ``lo = hi`` the
range becomes ``[lo - 0.5, hi + 0.5]``.  The index ``floor((x - lo) * (bins /
(hi - lo)))`` is only a first guess: it moves one bin down when ``x`` lies
below that bin's left edge and one up when it reaches the right edge (except
in the last bin).  Spark's ``width_bucket`` does not fit: it puts ``hi`` in an
overflow bucket and returns NULL when ``lo = hi``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def widened_range(lo: Column | str, hi: Column | str) -> tuple[Column, Column]:
    """The histogram range: ``[lo - 0.5, hi + 0.5]`` when lo equals hi."""
    lo_c, hi_c = _col(lo).cast("double"), _col(hi).cast("double")
    same = lo_c == hi_c
    return (
        F.when(same, lo_c - F.lit(0.5)).otherwise(lo_c),
        F.when(same, hi_c + F.lit(0.5)).otherwise(hi_c),
    )


def bin_edge(lo: Column | str, hi: Column | str, i: Column | str, bins: int) -> Column:
    """Edge ``i`` (0..bins) of the range; edge ``bins`` is ``hi`` exactly."""
    lo_c, hi_c, i_c = _col(lo), _col(hi), _col(i)
    step = (hi_c - lo_c) / F.lit(float(bins))
    return F.when(i_c == bins, hi_c).otherwise(lo_c + i_c.cast("double") * step)


def bin_index(x: Column | str, lo: Column | str, hi: Column | str, bins: int) -> Column:
    """NumPy's bin of ``x`` for the (already widened) range ``[lo, hi]``."""
    x_c, lo_c, hi_c = _col(x).cast("double"), _col(lo), _col(hi)
    guess = F.floor((x_c - lo_c) * (F.lit(float(bins)) / (hi_c - lo_c))).cast("int")
    g1 = F.when(guess >= bins, F.lit(bins - 1)).otherwise(guess)
    g2 = F.when(x_c < bin_edge(lo_c, hi_c, g1, bins), g1 - 1).otherwise(g1)
    return F.when(
        (x_c >= bin_edge(lo_c, hi_c, g2 + 1, bins)) & (g2 != bins - 1), g2 + 1
    ).otherwise(g2)
