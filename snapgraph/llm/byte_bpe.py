"""Byte-level BPE: texts to token ids and back.

A pre-token that is itself a vocabulary entry is resolved by one probe of a
minimal perfect hash over the vocabulary.  Any other pre-token is merged from
its bytes: a heap holds the possible merges by rank, and links between the
remaining parts keep each merge constant-time, so a very long word costs
n log n.  Ids are kept as little-endian unsigned 32-bit integers in a binary
column, the form in which token files store them.
"""

from __future__ import annotations

import base64
import heapq
import itertools
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapgraph.llm.words import Memo, in_small_parts, pretokens

_MIX, _SPREAD, _MASK = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, (1 << 64) - 1


class PerfectHash:
    """Minimal perfect hash from a fixed set of byte strings to 0..n-1.

    Keys fall into buckets of about two.  From the largest bucket on, each
    gets the first seed that sends its keys to free slots; single keys take
    the remaining slots directly (stored as a negative seed).
    """

    def __init__(self, keys: list[bytes]):
        self.n = len(keys)
        self.seeds = [0] * max(1, self.n // 2)
        self.keys: list[bytes] = [b""] * self.n
        self.values = [-1] * self.n
        buckets: list[list[tuple[int, int]]] = [[] for _ in self.seeds]
        for i, key in enumerate(keys):
            h = xxhash.xxh64_intdigest(key)
            buckets[h % len(self.seeds)].append((h, i))
        free = bytearray(b"\x01" * self.n)
        rest = []
        for b in sorted(range(len(buckets)), key=lambda b: -len(buckets[b])):
            if len(buckets[b]) < 2:
                rest += [(b, i) for _, i in buckets[b]]
                continue
            seed = 1
            while True:
                slots = {self._slot(h, seed) for h, _ in buckets[b]}
                if len(slots) == len(buckets[b]) and all(free[s] for s in slots):
                    break
                seed += 1
            self.seeds[b] = seed
            for h, i in buckets[b]:
                self._put(self._slot(h, seed), keys[i], i, free)
        open_slots = (s for s in range(self.n) if free[s])
        for b, i in rest:
            slot = next(open_slots)
            self.seeds[b] = -slot - 1
            self._put(slot, keys[i], i, free)

    def _slot(self, h: int, seed: int) -> int:
        return ((((h ^ (seed * _MIX)) & _MASK) * _SPREAD & _MASK) >> 32) % self.n

    def _put(self, slot: int, key: bytes, value: int, free: bytearray) -> None:
        self.keys[slot], self.values[slot] = key, value
        free[slot] = 0

    def get(self, key: bytes) -> int:
        """The key's position in the list it was built from, or -1."""
        h = xxhash.xxh64_intdigest(key)
        seed = self.seeds[h % len(self.seeds)]
        slot = -seed - 1 if seed < 0 else self._slot(h, seed)
        return self.values[slot] if self.keys[slot] == key else -1


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from a file with one base64 token and its rank per line."""
    lines = [line.split() for line in rank_file.splitlines() if line]
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class ByteBpe:
    """Encoder for a rank file."""

    def __init__(self, rank_file: bytes):
        ranks = read_ranks(rank_file)
        keys = list(ranks)
        self.ids = list(ranks.values())
        self.whole = PerfectHash(keys)
        self.bytes = [ranks[bytes([b])] for b in range(256)]
        # Two neighbouring parts merge when their joined bytes are a token, whatever the cut.
        self.pairs = {
            ranks[t[:i]] << 32 | ranks[t[i:]]: rank
            for t, rank in ranks.items()
            for i in range(1, len(t))
            if t[:i] in ranks and t[i:] in ranks
        }
        self.memo = Memo(self._encode_word, 600_000)

    def _encode_word(self, word: str) -> bytes:
        data = word.encode()
        at = self.whole.get(data)
        return np.array([self.ids[at]] if at >= 0 else self.merge(data), "<u4").tobytes()

    def merge(self, data: bytes) -> list[int]:
        """Ids of ``data``: the lowest-ranked merge first, the leftmost among equals."""
        ids, n, find = [self.bytes[b] for b in data], len(data), self.pairs.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # The rank at which each part merges with the next one, -1 where it doesn't.
        ranks = [find(a << 32 | b, -1) for a, b in itertools.pairwise(ids)] + [-1]
        heap = [rank << 32 | i for i, rank in enumerate(ranks) if rank >= 0]
        heapq.heapify(heap)
        while heap:
            top = heapq.heappop(heap)
            rank, i = top >> 32, top & 0xFFFFFFFF
            if ranks[i] != rank:
                continue  # one of the two parts has been merged since
            j = after[i]
            ids[i], ids[j], ranks[i], ranks[j] = rank, -1, -1, -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                new = ranks[i] = find(rank << 32 | ids[k], -1)
                if new >= 0:
                    heapq.heappush(heap, new << 32 | i)
            h = before[i]
            if h >= 0:
                new = ranks[h] = find(ids[h] << 32 | rank, -1)
                if new >= 0:
                    heapq.heappush(heap, new << 32 | h)
        return [i for i in ids if i >= 0]

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.memo.__getitem__, pretokens(text)))


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes) -> Callable[[str], bytes]:
    """Built once per Python worker, not once per task."""
    return ByteBpe(rank_file).encode


@lru_cache(maxsize=2)
def _decoder(rank_file: bytes) -> Callable[[bytes], bytes]:
    """Needs the tokens alone, so it is ready much sooner than an encoder."""
    tokens = {rank: token for token, rank in read_ranks(rank_file).items()}
    return lambda ids: b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _per_value(df: DataFrame, rank_path: str, build: Callable[[bytes], Callable]) -> Column:
    shared = df.sparkSession.sparkContext.broadcast(Path(rank_path).read_bytes())

    def convert(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = build(shared.value)
        for values in in_small_parts(batches):
            yield pd.Series([codec(v) for v in values], dtype=object)

    return F.pandas_udf(convert, "binary")


def encode_texts(docs: DataFrame, rank_path: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add ``into``: the text's ids as little-endian unsigned 32-bit integers.

    A null text counts as empty and gives no ids.  Strings that look like
    special tokens are ordinary text.
    """
    encode = _per_value(docs, rank_path, _encoder)
    return docs.withColumn(into, encode(F.coalesce(F.col(text), F.lit(""))))


def decode_ids(docs: DataFrame, rank_path: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add ``into``: the bytes that the ids stand for; null ids count as none."""
    decode = _per_value(docs, rank_path, _decoder)
    return docs.withColumn(into, decode(F.coalesce(F.col(ids), F.lit(b""))))
