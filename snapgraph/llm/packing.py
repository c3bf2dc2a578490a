"""Documents packed into training sequences of a fixed length.

Only the number of pieces of each length matters for a packing, and there are
at most ``capacity`` lengths.  So the driver plans with these counts alone,
whatever the size of the corpus: the gap beside the longest piece is closed by
one piece, or by two or three whose lengths add up to it exactly, as long as
the counts last; what no sum closes is filled best-fit.  A plan is a short
list of patterns with repetitions, and each piece finds its place in it from
its number among the pieces of its length.
"""

from __future__ import annotations

import base64
import itertools
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapgraph.llm.words import in_small_parts, pretokens
from snapgraph.operators.skew import small_side
from snapgraph.sources.storage import materialize, new_work_dir

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
#: How byte-level BPE splits a text into pre-tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts with more characters are split without the pattern, which fails on about a million blanks in a row.
LONG_TEXT = 200_000


def _exact_fill(gap: int, counts: np.ndarray) -> list[int] | None:
    """One, two or three available lengths that add up to ``gap``, long ones first."""
    if counts[gap]:
        return [gap]
    there = counts > 0

    def pair(total: int, free: np.ndarray) -> list[int] | None:
        low = np.arange(1, total // 2 + 1)
        fits = low[free[low] & free[total - low]]
        if len(fits) and fits[-1] * 2 == total and counts[fits[-1]] < 2:
            fits = fits[:-1]
        return [int(total - fits[0]), int(fits[0])] if len(fits) else None

    if found := pair(gap, there):
        return found
    for longest in np.flatnonzero(there[: gap - 1])[::-1].tolist():
        if longest * 3 < gap:
            break
        rest = pair(gap - longest, there)
        if rest and all(counts[length] >= n for length, n in Counter([longest, *rest]).items()):
            return [longest, *rest]
    return None


def plan_packing(lengths: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths within ``capacity``, and how often each is used.

    ``lengths`` says how many pieces have each length from 1 to ``capacity``;
    the patterns use up exactly these.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in lengths.items():
        counts[length] = n
    plan, unmatched = [], np.zeros_like(counts)

    def use(pattern: list[int]) -> None:
        need = Counter(pattern)
        times = min(int(counts[length]) // n for length, n in need.items())
        for length, n in need.items():
            counts[length] -= n * times
        plan.append((pattern, times))

    for longest in range(capacity, 0, -1):
        while counts[longest]:
            if longest == capacity:
                use([longest])
                continue
            counts[longest] -= 1  # so that it isn't its own filling
            fill = _exact_fill(capacity - longest, counts)
            counts[longest] += 1
            if fill is None:
                unmatched[longest], counts[longest] = counts[longest], 0
            else:
                use([longest, *fill])
    counts = unmatched
    while counts.any():
        pattern, gap = [], capacity
        left = counts.copy()
        while (fitting := np.flatnonzero(left[: gap + 1])).size:
            pattern.append(int(fitting[-1]))
            left[pattern[-1]] -= 1
            gap -= pattern[-1]
        use(pattern)
    return plan


def _slots(plan: list[tuple[list[int], int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted keys (length, first number) of each run of pieces, its first sequence and its offset."""
    used: Counter[int] = Counter()
    rows, sequence = [], 0
    for pattern, times in plan:
        offset = 0
        for length in pattern:
            rows.append((length << 48 | used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    keys, sequences, offsets = zip(*sorted(rows), strict=True) if rows else ((), (), ())
    return np.array(keys, np.int64), np.array(sequences, np.int64), np.array(offsets, np.int64)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows whose ``length`` is 1 to ``capacity``.

    The pieces of a sequence follow each other without gaps from offset 0.  Columns
    of ``pieces`` named ``sequence_id`` or ``offset`` are replaced; all others stay.
    """
    kept = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    pieces = pieces.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("piece"), F.col(length).alias("length"))
    work = new_work_dir(pieces.sparkSession, "packing")

    # Sorted by length where they are written, pieces of one length have consecutive rows.  So their numbers follow from the first
    # of these rows, no piece moves to another task, and the task that encodes the texts needs no second Python worker.
    placed = pieces.sortWithinPartitions("length").withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    stored = materialize(placed, f"{work}/pieces")
    per_part = materialize(stored.groupBy("_part", "length").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")), f"{work}/counts")
    totals = per_part.groupBy("length").agg(F.sum("_n").alias("n")).collect()  # at most ``capacity`` rows
    slots = pieces.sparkSession.sparkContext.broadcast(_slots(plan_packing({r["length"]: r["n"] for r in totals}, capacity)))

    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("_part", "length", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    numbered = stored.join(small_side(before, "pieces-before"), ["_part", "length"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        keys, sequences, offsets = slots.value
        own = lengths.to_numpy(np.int64) << 48 | numbers.to_numpy(np.int64)
        at = np.searchsorted(keys, own, side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + own - keys[at], "offset": offsets[at]})

    return numbered.withColumn("_place", place(F.col("length"), F.col("_shift") + F.col("_row"))).select(
        "piece.*", "_place.*"
    )


def _encoder(rank_file: bytes, pattern: str) -> Callable[[str], list[int]]:
    """An encoder that takes each match of ``pattern`` as a pre-token."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def token_pieces(
    docs: DataFrame,
    rank_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end: int = END_OF_DOCUMENT,
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per piece: id, piece, start, length, token_ids (little-endian unsigned 32-bit).

    A document is its ids and then ``end``.  Only documents over ``capacity``
    are cut; all their pieces but the first have exactly that length.  A null
    text is empty and gives a piece with ``end`` alone.  ``rank_path`` names the
    rank file of a byte-level BPE; strings of special tokens are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(rank_path).read_bytes())

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        # Python workers outlive their tasks, and an encoder takes tens of MB.  So it goes with its task, and the second is made if needed.
        encode_text = _encoder(shared.value, SPLIT_PATTERN)
        encode_word = cache(lambda: _encoder(shared.value, r"(?s).+"))

        def ids(text: str) -> bytes:
            short = len(text) <= LONG_TEXT
            found = encode_text(text) if short else itertools.chain.from_iterable(map(encode_word(), pretokens(text)))
            return np.array([*found, end], "<u4").tobytes()

        for texts in in_small_parts(batches):
            yield pd.Series([ids(text) for text in texts], dtype=object)

    total = F.octet_length("ids") / 4
    first = F.when(total % capacity == 0, capacity).otherwise(total % capacity).cast("long")
    starts = F.concat(F.array(F.lit(0).cast("long")), F.when(total > capacity, F.sequence(first, (total - 1).cast("long"), F.lit(capacity).cast("long"))).otherwise(F.array().cast("array<long>")))
    return (
        docs.select(F.col(id_col), F.pandas_udf(encode, "binary")(F.coalesce(F.col(text), F.lit(""))).alias("ids"))
        .select(id_col, "ids", first.alias("first"), F.posexplode(starts).alias("piece", "start"))
        .withColumn("length", F.when(F.col("piece") == 0, F.col("first")).otherwise(capacity).cast("long"))
        .select(
            id_col, "piece", "start", "length",
            F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")).alias("token_ids"),
        )
    )
