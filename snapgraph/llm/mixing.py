"""How often to take each document so that sources reach target shares.

Every source gets a target in words, and each of its documents should be taken
``target / size of the source`` times.  The whole part of that is certain; the
fraction is a chance that has to become 0 or 1.  Drawing each document by itself
would miss the target.  Pivotal rounding pairs two documents instead and moves
words from one chance to the other, in a random direction, until one of them is
settled.  The sum of words stays as it is, and so does each expected number.

Documents are paired in groups of bounded size, each of which leaves at most one
document unsettled.  Those meet in further groups, and so on like a tournament,
until one document per source is left; it alone moves the sum, by less than its
own size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapgraph.operators.skew import small_side
from snapgraph.sources.storage import materialize, new_work_dir

WEIGHTS = (5, 2, 1)
#: Words of the mix, as a share of all words.
SHARE = 1.5
#: No source is taken more often than this.
MOST = 2.0
#: Documents that one group pairs, about.
GROUP_ROWS = 2_000
#: A group is drawn again, so many times at most, while the document left over is longer than this share of it.
DRAWS, LEFT_OVER = 20, 0.0005


def _count_words(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        yield batch.map(lambda text: len(text.split()) if text else 0).astype("int64")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """``sizes`` (source, source_size), one row per source, with the ``target`` of each.

    Sources in order of code points, null last, weigh ``weights`` by turns and
    share ``share`` times the sum of all sizes.  A target stops at ``most`` times
    its source's size, and what lies above is shared by weight among the others.
    All rows meet in one task: there is one for each source.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(everything) - 1) % len(weights)
    limit = F.lit(float(most)) * F.col("source_size")
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)).withColumn("limit", limit)
    # Sources reach their limits in this order as the level, words per weight, rises.
    rising = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.lit(float(share)) * F.sum("source_size").over(whole) - F.sum("limit").over(rising) + F.col("limit")) / (
        F.sum("weight").over(whole) - F.sum("weight").over(rising) + F.col("weight")
    )
    return (
        weighed.withColumn("level", level)
        .withColumn("target", F.least("limit", F.max("level").over(whole) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def settle(sizes: np.ndarray, chances: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Chances moved to 0 or 1 in pairs, all but at most one; the sum of ``sizes * chances`` stays."""
    sizes, chances, draws = sizes.tolist(), chances.tolist(), draws.tolist()
    left = 0
    for i in range(1, len(sizes)):
        if chances[left] in (0.0, 1.0):
            left = i
            continue
        a, b, p, q = sizes[left], sizes[i], chances[left], chances[i]
        up, down = min(a * (1 - p), b * q), min(a * p, b * (1 - q))
        if draws[i] * (up + down) < down:  # words move to the one that is left, so that on average none do
            chances[left] = 1.0 if up == a * (1 - p) else p + up / a
            chances[i] = 0.0 if up == b * q else q - up / b
        else:
            chances[left] = 0.0 if down == a * p else p - down / a
            chances[i] = 1.0 if down == b * (1 - q) else q + down / b
        if chances[left] in (0.0, 1.0):
            left = i
    return np.array(chances)


def _settle_group(rows: pa.Table) -> pa.Table:
    """One group, long documents first, so that the one left over tends to be short."""
    rows = rows.sort_by([("size", "descending"), ("mark", "ascending")])
    sizes, chances = (rows.column(name).to_numpy().astype(np.float64) for name in ("size", "chance"))
    rng = np.random.default_rng(rows.column("mark")[0].as_py() & (2**63 - 1))
    least, best = np.inf, chances
    for _ in range(DRAWS):
        settled = settle(sizes, chances, rng.random(len(sizes)))
        left = (sizes * np.minimum(settled, 1 - settled)).sum()
        if left < least:
            least, best = left, settled
        if least <= LEFT_OVER * sizes.sum():
            break
    return rows.set_column(rows.column_names.index("chance"), "chance", pa.array(best))


def mix_sources(
    docs: DataFrame,
    weights: tuple = WEIGHTS,
    share: float = SHARE,
    most: float = MOST,
    id_col: str = "doc_id",
    text: str = "text",
    source: str = "source",
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """One row per row of ``docs``: id, size, source_size, target, copies and taken.

    ``size`` counts the words that white space separates, 0 for a null or empty
    text; such a document is never taken.  ``target`` is that of the document's
    source (see ``source_targets``), ``copies`` how often the mix takes the
    document, and ``taken`` the words that makes.  No document is taken more than
    ``most`` times, rounded up.  The same rows give the same mix again.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "mixing")
    count = F.pandas_udf(_count_words, "long")
    body = F.col(text)
    sized = materialize(
        docs.select(
            F.col(id_col).alias("id"), F.col(source).alias("source"), F.xxhash64(F.col(id_col), body).alias("mark"),
            count(body.cast("binary")).alias("size"),
        ),
        f"{work}/sized",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    totals = materialize(totals, f"{work}/totals")
    targets = source_targets(totals.select("source", "source_size"), weights, share, most).withColumnRenamed("source", "name")
    targets = targets.join(totals.select(F.col("source").alias("name2"), "rows"), F.col("name").eqNullSafe(F.col("name2"))).drop("name2")
    groups = F.ceil(F.col("rows") / group_rows)
    targets = small_side(targets.withColumn("groups", groups).drop("rows"), "mixing-targets")
    times = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    planned = (
        sized.join(targets, F.col("source").eqNullSafe(F.col("name")), "left")
        .withColumn("copies", F.when(F.col("size") > 0, F.floor(times)).otherwise(0).cast("long"))
        .withColumn("chance", F.when(F.col("size") > 0, times - F.floor(times)).otherwise(0.0))
        .withColumn("group", F.pmod("mark", "groups"))
        .select("id", "source", "mark", "size", "source_size", "target", "copies", "chance", "group", "groups")
    )
    kind = planned.schema.simpleString()[len("struct<") : -1]
    unsettled = (F.col("chance") > 0) & (F.col("chance") < 1)
    done, rows, level = [planned.where(~unsettled)], planned.where(unsettled), 0
    while True:
        level += 1
        paired = rows.groupBy("source", "group").applyInArrow(lambda group: _settle_group(group), kind)
        paired = materialize(paired, f"{work}/level={level}")
        done.append(paired.where(~unsettled))
        rows = paired.where(unsettled)
        widest = rows.agg(F.max("groups")).first()[0]
        if widest is None or widest == 1:
            break
        # One document is left of each group; they meet in fewer groups.
        fewer = F.ceil(F.col("groups") / group_rows)
        rows = rows.withColumn("groups", fewer).withColumn("group", F.pmod("mark", "groups"))
    # One document per source is left, and chance alone decides.
    drawn = F.pmod(F.xxhash64("mark"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    done.append(rows.withColumn("chance", (drawn < F.col("chance")).cast("double")))
    settled = done[0]
    for part in done[1:]:
        settled = settled.unionByName(part)
    copies = F.col("copies") + F.col("chance").cast("long")
    return settled.select(
        F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )
