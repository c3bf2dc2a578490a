"""Stretches of words that repeat with a period, found by block convolution.

A run is a stretch in which words one period apart are identical, at least two
periods and 12 words long, and which no neighbouring word extends.  For periods
around 2 L the text is cut into blocks of L words.  Every run with such a period
holds a whole block that occurs again one period later, so each block is
compared with the window that follows it, at all distances at once: the sum of
squared differences comes from a number-theoretic transform, in whole numbers
modulo a prime, and is zero where the block occurs.  L doubles from scale to
scale, which covers all periods in O(n log^2 n).  A zero is only a seed; the
words themselves then say how far the run extends.

Texts of one batch are searched together, as one long text in which no two
documents share a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgraph.llm.words import in_small_parts

LEAST_WORDS = 12
#: 15 * 2**27 + 1: products of two residues fit in 64 bits, and blocks may have up to 2**25 words.
PRIME, GENERATOR = 2013265921, 31
#: Numbers transformed at a time, unless a single block has more.
TRANSFORMED = 1 << 18
#: Words of a block that must occur again at a fitting distance before it is compared.
PROBES = 16
RUN_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"

_P = np.uint64(PRIME)


@cache
def _powers(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < half:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % _P])
    return powers


def _transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each row, in bit-reversed order."""
    half = rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(a + b) % _P, (a + _P - b) * _powers(half, False) % _P], axis=2).reshape(len(rows), -1)
        half //= 2
    return rows


def _transform_back(rows: np.ndarray) -> np.ndarray:
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * _powers(half, True) % _P
        rows = np.stack([(a + b) % _P, (a + _P - b) % _P], axis=2).reshape(len(rows), -1)
        half *= 2
    return rows * np.uint64(pow(size, -1, PRIME)) % _P


def block_occurrences(values: np.ndarray, starts: np.ndarray, size: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, distance) of each block of ``size`` values that occurs again ``low`` to ``high`` later.

    ``values`` are below the prime and go on for ``size + high`` after the last
    start.  Differences whose squares sum to a multiple of the prime pass too.
    """
    found = []
    width = 4 * size  # holds the window of at most 3 * size + 1 values and the products without wrapping
    step = max(1, TRANSFORMED // width)
    distances = high - low + 1
    for at in range(0, len(starts), step):
        part = starts[at : at + step]
        blocks = np.zeros((len(part), width), np.uint64)
        windows = np.zeros((len(part), width), np.uint64)
        blocks[:, :size] = values[part[:, None] + np.arange(size - 1, -1, -1)]
        windows[:, : distances + size - 1] = values[part[:, None] + np.arange(low, high + size)]
        products = _transform_back(_transform(blocks) * _transform(windows) % _P)[:, size - 1 : size - 1 + distances]
        squares = np.cumsum(np.pad(windows * windows % _P, ((0, 0), (1, 0))), axis=1, dtype=np.uint64)
        own = (blocks * blocks % _P).sum(axis=1, dtype=np.uint64)[:, None]
        sums = own + squares[:, size : size + distances] - squares[:, :distances]
        row, distance = np.nonzero((sums + 2 * (_P - products)) % _P == 0)
        found.append((part[row], distance + low))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _agreement(words: np.ndarray, at: int, distance: int, step: int) -> int:
    """How many words from ``at`` on, going by ``step``, equal those ``distance`` later."""
    total, size = 0, 32
    while True:
        if step > 0:
            a = words[at + total : at + total + size]
            b = words[at + total + distance : at + total + distance + size]
        else:
            end = at - total + 1
            a = words[max(0, end - size) : end][::-1]
            b = words[max(0, end - size) + distance : end + distance][::-1]
        same = a[: len(b)] == b[: len(a)]
        if not same.all():
            return total + int(np.argmin(same))
        total += len(same)
        if len(same) < size:
            return total
        size *= 2


class _Cover:
    """For each place the run that began there or before and reaches farthest."""

    def __init__(self, length: int):
        self.reach, self.period = np.zeros(length, np.int64), np.ones(length, np.int64)

    def update(self, runs: dict[tuple[int, int], int]) -> None:
        table = np.array([(start, end, period) for (start, end), period in runs.items()], np.int64)
        table = table[np.lexsort((-table[:, 1], table[:, 0]))]
        farthest = np.maximum.accumulate(table[:, 1])
        best = np.maximum.accumulate(np.where(table[:, 1] == farthest, np.arange(len(table)), 0))
        last = np.searchsorted(table[:, 0], np.arange(len(self.reach)), side="right") - 1
        self.reach = np.where(last >= 0, farthest[last], 0)
        self.period = np.where(last >= 0, table[best[last], 2], 1)


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """Rows (start, length, period) of all runs in ``words``, an array of non-negative numbers.

    Sorted by start, then period.  ``longest`` bounds the length of any run.
    """
    n = len(words)
    longest = n if longest is None else longest
    order = np.argsort(words, kind="stable")
    keys = words[order] * (n + 1) + order  # where each word occurs, in order
    runs: dict[tuple[int, int], int] = {}
    cover = _Cover(n)
    size = 2
    while longest >= LEAST_WORDS and (size == 2 or 2 * (2 * size - 1) <= longest):
        low, high = (1 if size == 2 else 2 * size - 1), 4 * size - 2
        starts = np.arange(0, max(0, n - size - low + 1), size)
        # Inside a run of a shorter period, only multiples of that period can be found.
        known = (cover.period[starts] <= size) & (cover.reach[starts] >= starts + size + high)
        starts = starts[~known]
        for i in range(min(size, PROBES)):
            own = words[starts + i] * (n + 1) + starts + i
            following = np.searchsorted(keys, own + low)
            starts = starts[(following < n) & (keys[np.minimum(following, n - 1)] <= own + high)]
        if len(starts):
            padded = np.concatenate([words % (PRIME - 1), np.full(high + size, PRIME - 1)]).astype(np.uint64)
            before = len(runs)
            _extend(words, *block_occurrences(padded, starts, size, low, high), size, cover, runs)
            if len(runs) > before:
                cover.update(runs)
        size *= 2
    table = np.array([(start, end - start, period) for (start, end), period in runs.items()], np.int64).reshape(-1, 3)
    return table[np.lexsort((table[:, 2], table[:, 0]))]


def _extend(words, starts, distances, size, cover, runs) -> None:
    """Extend the seeds to runs, shorter distances first, and add those that are long enough to ``runs``."""
    redundant = (cover.reach[starts] >= starts + size + distances) & (distances % cover.period[starts] == 0)
    starts, distances = starts[~redundant], distances[~redundant]
    order = np.lexsort((starts, distances))
    done, done_distance = 0, 0
    for start, distance in zip(starts[order].tolist(), distances[order].tolist(), strict=True):
        if distance == done_distance and start < done:
            continue  # the same stretch as the seed before
        ahead = _agreement(words, start, distance, 1)
        if ahead < size:
            continue
        done, done_distance = start + ahead, distance
        begin = start - (_agreement(words, start - 1, distance, -1) if start else 0)
        end = start + ahead + distance
        if end - begin >= max(LEAST_WORDS, 2 * distance):
            runs.setdefault((begin, end), distance)


def _collapse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in in_small_parts(batches):
        texts = [(text or b"").split() for text in batch]
        lengths = np.array([len(t) for t in texts], np.int64)
        ends = np.cumsum(lengths)
        flat = np.empty(int(lengths.sum()), object)
        flat[:] = [word for text in texts for word in text]
        names, distinct = pd.factorize(flat)
        # A number of its own for each word of each document.
        names = names + np.repeat(np.arange(len(texts)), lengths) * len(distinct)
        found = find_runs(names.astype(np.int64), int(lengths.max(initial=0)))
        change = np.zeros(len(flat) + 1, np.int64)
        np.add.at(change, found[:, 0] + found[:, 2], 1)
        np.add.at(change, found[:, 0] + found[:, 1], -1)
        kept = np.cumsum(change)[:-1] == 0
        runs: list[list] = [[] for _ in texts]
        owners = np.searchsorted(ends, found[:, 0], side="right")
        for owner, (start, length, period) in zip(owners.tolist(), found.tolist(), strict=True):
            runs[owner].append({"start": start - int(ends[owner] - lengths[owner]), "length": length, "period": period})
        bodies = [
            b" ".join(text if not own else flat[end - len(text) : end][kept[end - len(text) : end]])
            for text, own, end in zip(texts, runs, ends.tolist(), strict=True)
        ]
        yield pd.DataFrame({"runs": runs, "collapsed": [body.decode("utf-8", "replace") for body in bodies]})


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with two more columns, ``runs`` and ``collapsed``.

    Words are what white space (blank, tab, line feed, vertical tab, form feed,
    carriage return) separates.  ``runs`` lists (start, length, period) of every
    run, in words, by start and then period.  ``collapsed`` is the text without
    the words that repeat a run's first period, joined by single blanks.  A null
    text has no words and gives no runs and an empty text.  Columns of ``docs``
    that have one of the two names are replaced; all others stay.
    """
    collapse = F.pandas_udf(_collapse, f"runs {RUN_TYPE}, collapsed string").asNondeterministic()
    others = [c for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    return docs.select(
        F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), collapse(F.col(text).cast("binary")).alias("found")
    ).select("row.*", "found.*")
