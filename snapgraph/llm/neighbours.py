"""Approximate nearest neighbours by inner product over robust-pruned graphs.

Vectors are dealt into shards of a few thousand, and each shard gets a
directed graph of bounded degree (Subramanya et al., "DiskANN", 2019): a
greedy search proposes neighbours for every vector, and a candidate is dropped
when a chosen neighbour is clearly nearer to it, which keeps edges in diverse
directions.  A beam search then answers queries in every shard, a block of
queries at a time, and the best of all shards are the result.

Adding one coordinate gives all vectors the same norm, so that the largest
inner product becomes the smallest distance.  Vectors of very different norm
would lie almost on one point then, so each range of norms has its own shards
and scale.  Equal vectors are one node.
"""

from __future__ import annotations

import io
import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapgraph.sources.storage import materialize, new_work_dir

SHARD_VECTORS = 8192
#: The longest vector of a shard has at most so many times the norm of the shortest.
NORM_RANGE = 16
DEGREE, BUILD_BEAM, SEARCH_BEAM = 32, 64, 160
#: A candidate goes when a chosen neighbour is nearer to it by this factor.
RELAX = 1.2
QUERY_BLOCK = 1024
STEP_WIDTH = 4


class PrunedGraph:
    """Graph over unit-norm vectors; ``search`` finds the largest inner products."""

    def __init__(self, vectors: np.ndarray, links: np.ndarray, start: int):
        self.vectors, self.links, self.start = vectors, links, start

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 5, batch: int = 512) -> PrunedGraph:
        n, rng = len(vectors), np.random.default_rng(seed)
        start = int((vectors @ vectors.mean(axis=0)).argmax())
        links = rng.integers(0, n, (n, DEGREE)).astype(np.int32)
        links[links == np.arange(n)[:, None]] = -1
        graph = cls(vectors, links, start)
        order = rng.permutation(n)
        for i in range(0, n, batch):
            nodes = order[i : i + batch]
            found, _ = graph.search(vectors[nodes], BUILD_BEAM)
            graph.links[nodes] = graph._prune(nodes, np.concatenate([found, graph.links[nodes]], axis=1))
            graph._link_back(nodes)
        return graph

    def _prune(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """For each node at most ``DEGREE`` of its candidates (-1: none), nearest first, in diverse directions."""
        candidates = np.sort(candidates, axis=1)
        candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
        candidates[candidates == nodes[:, None]] = -1
        points = self.vectors[candidates]
        apart = 1 - np.einsum("bcd,bd->bc", points, self.vectors[nodes])
        apart[candidates < 0] = np.inf
        between = 1 - points @ points.transpose(0, 2, 1)
        rows, chosen = np.arange(len(nodes)), np.full((len(nodes), DEGREE), -1, np.int32)
        for k in range(DEGREE):
            best = apart.argmin(axis=1)
            alive = np.isfinite(apart[rows, best])
            if not alive.any():
                break
            chosen[alive, k] = candidates[rows, best][alive]
            apart[(RELAX * between[rows, best] <= apart) & alive[:, None]] = np.inf
            apart[rows, best] = np.inf
        return chosen

    def _link_back(self, nodes: np.ndarray) -> None:
        """Offer each node to those it links to; lists that get too long are pruned."""
        targets, sources = self.links[nodes].ravel(), np.repeat(nodes, DEGREE)
        sources, targets = sources[targets >= 0], targets[targets >= 0]
        order = np.argsort(targets, kind="stable")
        sources, targets = sources[order], targets[order]
        own, first, counts = np.unique(targets, return_index=True, return_counts=True)
        # In rounds of as many newcomers as a list has places, so that memory stays bounded.
        for i in range(0, int(counts.max(initial=0)), DEGREE):
            open_ = counts > i
            offered = np.full((int(open_.sum()), DEGREE), -1, np.int32)
            for k in range(DEGREE):
                has = counts[open_] > i + k
                offered[has, k] = sources[first[open_][has] + i + k]
            for b in range(0, len(offered), 512):
                to = own[open_][b : b + 512]
                self.links[to] = self._prune(to, np.concatenate([self.links[to], offered[b : b + 512]], axis=1))

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Node numbers (-1: none) and inner products of the ``beam`` best found, best first."""
        b, rows = len(queries), np.arange(len(queries))[:, None]
        nodes = np.full((b, beam), -1, np.int32)
        scores = np.full((b, beam), -np.inf, np.float32)
        done = np.ones((b, beam), bool)
        nodes[:, 0], scores[:, 0], done[:, 0] = self.start, queries @ self.vectors[self.start], False
        while not done.all():
            ahead = np.argsort(done, axis=1, kind="stable")[:, :STEP_WIDTH]  # the best not yet expanded
            fresh = ~done[rows, ahead]
            done[rows, ahead] = True
            new = self.links[nodes[rows, ahead]]
            new[~fresh] = -1
            new = np.sort(new.reshape(b, -1), axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            near = np.einsum("bcd,bd->bc", self.vectors[new], queries)
            near[new < 0] = -np.inf
            all_nodes = np.concatenate([nodes, new], axis=1)
            all_scores = np.concatenate([scores, near], axis=1)
            all_done = np.concatenate([done, new < 0], axis=1)
            # A node met again has the same number; the copy that is already in the beam stays.
            order = np.lexsort((~all_done, all_nodes), axis=1)
            again = np.zeros_like(all_done)
            ordered = all_nodes[rows, order]
            again[rows, order[:, 1:]] = (ordered[:, 1:] == ordered[:, :-1]) & (ordered[:, 1:] >= 0)
            all_scores[again] = -np.inf
            all_done |= again
            all_nodes[again] = -1
            best = np.argsort(-all_scores, axis=1, kind="stable")[:, :beam]
            nodes, scores, done = all_nodes[rows, best], all_scores[rows, best], all_done[rows, best]
        return nodes, scores

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, vectors=self.vectors, links=self.links, start=self.start)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> PrunedGraph:
        parts = np.load(io.BytesIO(data))
        return cls(parts["vectors"], parts["links"], int(parts["start"]))


def usable(vector: Column) -> Column:
    """True for vectors that are neither null nor zero and hold finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _norm(vector: Column) -> Column:
    """Euclidean norm, kept finite and above zero where the squares leave the range of doubles."""
    squares = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x)
    return F.sqrt(F.greatest(F.least(squares, F.lit(sys.float_info.max)), F.lit(sys.float_info.min)))


def _level(vectors: np.ndarray, norm: float) -> np.ndarray:
    """Unit vectors with one more coordinate, whose inner products order like the originals'."""
    scaled = vectors / norm
    rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1, keepdims=True)))
    return np.concatenate([scaled, rest], axis=1).astype(np.float32)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` rows of ``vectors`` found nearest to each row of ``queries``.

    Returns query_id, rank (from 1), vec_id and score, the inner product in
    double precision; ties go to the smaller id.  A query's own id is no
    answer.  Vectors that are not ``usable`` take no part, nor do null ids;
    vectors of different length never meet.  Of rows that repeat an id and its
    vector one counts.
    """
    spark = vectors.sparkSession
    work = new_work_dir(spark, "neighbours")

    def rows(df: DataFrame) -> DataFrame:
        kept = df.where(F.col(id_col).isNotNull() & usable(F.col(vector)))
        return kept.select(F.col(id_col).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).distinct()

    # Of equal vectors, only the k + 1 smallest ids can be among a query's k nearest others.
    smallest = Window.partitionBy("vector").orderBy("id")
    nodes = materialize(
        rows(vectors)
        .withColumn("place", F.row_number().over(smallest))
        .where(F.col("place") <= k + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .withColumn("size", F.size("vector"))
        .withColumn("length", _norm(F.col("vector")))
        # Rounded, so that norms around 1 are in the middle of a range.
        .withColumn("range", F.round(F.log("length") / math.log(NORM_RANGE)).cast("int")),
        f"{work}/nodes",
    )
    sizes = nodes.groupBy("size", "range").agg(F.count(F.lit(1)).alias("n"), F.max("length").alias("norm"))
    sizes = materialize(sizes.withColumn("shards", F.ceil(F.col("n") / SHARD_VECTORS)), f"{work}/sizes")

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        original = np.stack(shard["vector"].to_numpy())
        graph = PrunedGraph.build(_level(original, shard["norm"].iloc[0]))
        packed = io.BytesIO()
        np.savez(packed, original=original, ids=np.concatenate(shard["ids"].to_numpy()), counts=shard["ids"].str.len())
        return shard[["size", "range", "shard"]][:1].assign(graph=[graph.to_bytes()], rows=[packed.getvalue()])

    shard = F.pmod(F.xxhash64("vector"), F.col("shards")).alias("shard")
    graphs = materialize(
        nodes.join(sizes, ["size", "range"])
        .select("size", "range", shard, "norm", "vector", "ids")
        .groupBy("size", "range", "shard")
        .applyInPandas(build, "size int, range int, shard long, graph binary, rows binary"),
        f"{work}/graphs",
    )

    asked = rows(queries).withColumn("size", F.size("vector"))
    asked = asked.withColumn("blocks", F.ceil(F.lit(queries.count()) / QUERY_BLOCK)).select(
        "size", "id", "vector", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block")
    )
    asked = materialize(asked, f"{work}/queries")
    to_shards = asked.join(sizes, "size").select(
        "size", "range", "block", "id", "vector", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
    )
    blocks = materialize(asked.select("size", "block").distinct(), f"{work}/blocks")
    to_blocks = graphs.join(blocks, "size")

    def answer(block: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        found: list[pd.DataFrame] = []
        if len(block) and len(index):
            graph, held = PrunedGraph.from_bytes(index["graph"].iloc[0]), np.load(io.BytesIO(index["rows"].iloc[0]))
            original, ids, counts = held["original"], held["ids"], held["counts"]
            ends = np.cumsum(counts)
            for i in range(0, len(block), 256):
                part = block.iloc[i : i + 256]
                asking = np.stack(part["vector"].to_numpy())
                unit = asking / np.linalg.norm(asking, axis=1, keepdims=True)
                level = np.concatenate([unit, np.zeros((len(unit), 1))], axis=1).astype(np.float32)
                near, _ = graph.search(level, max(SEARCH_BEAM, 2 * k))
                near = near[:, : 2 * k]
                for query, vector_, best in zip(part["id"], asking, near, strict=True):
                    best = best[best >= 0]
                    score = np.repeat((original[best] * vector_).sum(axis=1), counts[best])
                    owners = np.concatenate([ids[ends[b] - counts[b] : ends[b]] for b in best])
                    other = owners != query
                    order = np.lexsort((owners[other], -score[other]))[:k]
                    found.append(pd.DataFrame({"query_id": query, "vec_id": owners[other][order], "score": score[other][order]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["size", "range", "shard", "block"]
    answers = to_shards.groupBy(*keys).cogroup(to_blocks.groupBy(*keys)).applyInPandas(answer, "query_id long, vec_id long, score double")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return answers.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
