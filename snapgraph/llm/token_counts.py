"""Token counts by greedy longest match, without building the tokens.

The vocabulary becomes a trie whose nodes carry a failure link and a count.
When no token continues the match, the count says how many whole tokens the
text read so far gives up, and the link leads to the node of what remains.
Every byte is therefore read once, however often the match fails.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgraph.llm.rows import free_name
from snapgraph.llm.words import Memo, pretokens


class LongestMatch:
    """Counts the tokens of a word when the longest one is taken from the left each time.

    The vocabulary must hold every single byte, so that each word has a result.
    """

    def __init__(self, vocabulary: list[bytes]):
        self.step: dict[int, int] = {}
        ends, children = [False], [[]]
        for token in vocabulary:
            node = 0
            for byte in token:
                key = node << 8 | byte
                if key not in self.step:
                    self.step[key] = len(ends)
                    children[node].append((byte, len(ends)))
                    ends.append(False)
                    children.append([])
                node = self.step[key]
            ends[node] = True
        self.fail, self.popped = [0] * len(ends), [0] * len(ends)
        level = [0]
        while level:
            following = []
            for parent in level:
                for byte, node in children[parent]:
                    if ends[node]:
                        self.popped[node] = 1
                    else:
                        count, back = self.popped[parent], self.fail[parent]
                        while back << 8 | byte not in self.step:
                            count += self.popped[back]
                            back = self.fail[back]
                        self.popped[node], self.fail[node] = count, self.step[back << 8 | byte]
                    following.append(node)
            level = following
        self.memo = Memo(lambda word: self.count(word.encode()))

    def count(self, word: bytes) -> int:
        step, node, total = self.step, 0, 0
        for byte in word:
            while (key := node << 8 | byte) not in step:
                total += self.popped[node]
                node = self.fail[node]
            node = step[key]
        while node:
            total += self.popped[node]
            node = self.fail[node]
        return total


@lru_cache(maxsize=2)
def _matcher(rank_file: bytes) -> LongestMatch:
    return LongestMatch([base64.b64decode(line.split()[0]) for line in rank_file.splitlines() if line])


def count_tokens(docs: DataFrame, rank_path: str, text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``n_tokens``: pre-tokens, and their tokens by longest match.

    Null and empty texts have none of either.  Columns of ``docs`` with one of the
    two names are replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(rank_path).read_bytes())

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counts = _matcher(shared.value).memo
        for texts in batches:
            words = map(pretokens, texts)
            rows = [(len(w), sum(map(counts.__getitem__, w))) for w in words]
            yield pd.DataFrame(rows, columns=["n_words", "n_tokens"], dtype="int64")

    counted = F.pandas_udf(count, "n_words long, n_tokens long")(F.coalesce(F.col(text), F.lit("")))
    both = free_name(docs, "counted")
    return docs.withColumn(both, counted).withColumns(
        {"n_words": F.col(both)["n_words"], "n_tokens": F.col(both)["n_tokens"]}
    ).drop(both)
