"""Splitting text into pre-tokens, and bounded memos of what was worked out per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import regex

LETTER, NUMBER, SPACE = 1, 2, 3
APOSTROPHE, BLANK = ord("'"), ord(" ")


class Memo(dict):
    """A dict that computes missing values and empties itself at ``limit`` entries.

    Words repeat, so work per distinct word is cheap; emptying only costs
    recomputation and never changes a result.
    """

    def __init__(self, compute: Callable, limit: int = 300_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, word):
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.compute(word)
        return value


def in_small_parts(batches: Iterator[pd.Series], rows: int = 500) -> Iterator[pd.Series]:
    """The same values in series of at most ``rows``, so that results don't pile up in memory."""
    for batch in batches:
        for i in range(0, max(1, len(batch)), rows):
            yield batch.iloc[i : i + rows]


@cache
def _char_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or 0 for the rest."""
    classes = np.zeros(0x110000, np.uint8)
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    chars, at = "".join(map(chr, points)), np.array(points)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, chars):
            classes[at[m.start() : m.end()]] = kind
    return classes


def pretokens(text: str) -> list[str]:
    """The matches of the byte-level BPE split pattern in ``text``, in order.

    The pattern takes contractions ('s 't 're 've 'm 'll 'd), runs of letters,
    of numbers or of other signs, each with one blank before it, and runs of
    white space without the character that a following word leaves behind.
    The cuts follow from the characters' classes, found for the whole text at
    once; this is several times faster than matching the pattern.
    """
    if not text:
        return []
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    n, kinds = len(points), _char_classes()[points]
    starts = np.concatenate(([0], np.flatnonzero(kinds[1:] != kinds[:-1]) + 1))
    cut = np.zeros(n + 1, bool)
    cut[starts] = True
    after_space = starts[1:][kinds[starts[1:] - 1] == SPACE]
    cut[after_space - 1] = True
    cut[after_space[points[after_space - 1] == BLANK]] = False
    quotes = np.flatnonzero((points == APOSTROPHE) & cut[:n])
    for p in quotes[(quotes + 1 < n)].tolist():
        end = text[p + 1 : p + 3]
        size = 2 if end[0] in "stmd" else 3 if end in ("re", "ve", "ll") else 0
        if size:
            cut[p + 1] = False
            cut[p + size] = True
    cuts = np.flatnonzero(cut[:n]).tolist()
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], n], strict=True)]
