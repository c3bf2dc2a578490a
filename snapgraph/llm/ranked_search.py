"""The best documents for each query text, by summed impacts of its terms.

Documents are searched part by part.  A part has a posting list per term, with
the document's impact, and above each list a sparse table that names the largest
impact of any stretch in constant time.  The search keeps open intervals of
documents, each bounded by the sum of its terms' largest impacts.  It takes the
intervals with the highest bounds, scores the document of the largest impact in
each, and splits the interval there.  An interval that cannot reach the tenth
best score so far is never opened, so most documents are never scored.

Scores need the number of documents, their total length and how many documents
hold a term; one pass over the texts counts those and writes down, per document,
the terms that any query uses.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapgraph.sources.storage import materialize, new_work_dir

BEST = 10
#: Queries whose terms are sent to the tasks at a time.
QUERY_BLOCK = 5000
#: Intervals that a query splits per step.
SPLIT = 64

# Letters and digits of ASCII and everything beyond it belong to terms; A-Z count as a-z.
_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order; a null text has none."""
    return (text or b"").translate(_BYTES).split()


def _count_terms(numbers: dict[bytes, int]):
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths, terms, times = [], [], []
            for text in batch:
                words = terms_of(text)
                found = Counter(map(numbers.get, words))
                found.pop(None, None)
                lengths.append(len(words))
                terms.append(list(found))
                times.append(list(found.values()))
            yield pd.DataFrame({"length": lengths, "terms": terms, "times": times})

    return count


def impacts(times: np.ndarray, lengths: np.ndarray, weights: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What a term adds to a document's score: falls with the document's length, levels off with repeats."""
    measure = 10 + (90 * lengths * documents) // total
    return weights * ((1_000_000_000 * times) // (1000 * times + 8 * measure))


class Postings:
    """Posting lists of some documents, by term, with range-maximum tables above them."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impact: np.ndarray, documents: int):
        order = np.argsort(terms * documents + docs, kind="stable")
        self.documents, self.docs, self.impact = documents, docs[order], impact[order]
        self.keys = terms[order] * documents + self.docs
        best = np.arange(len(order), dtype=np.int32)
        self.tables, reach = [best], 1
        longest = int(np.bincount(terms).max(initial=0))
        while 2 * reach <= longest:
            a, b = best[:-reach], best[reach:]
            best = np.concatenate([np.where(self.impact[b] > self.impact[a], b, a), best[-reach:]])
            self.tables.append(best)
            reach *= 2
        self.table = np.stack(self.tables)

    def places(self, terms: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Where the posting of each document, or else the next one, stands in the term's list."""
        return np.searchsorted(self.keys, terms * self.documents + docs)

    def largest(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest impact from ``first`` up to before ``last`` and its place; 0 where that is empty."""
        size = last - first
        some = size > 0
        level = np.frexp(np.maximum(size, 1))[1] - 1
        a = self.table[level, np.where(some, first, 0)]
        b = self.table[level, np.where(some, last - (1 << level), 0)]
        place = np.where(self.impact[b] > self.impact[a], b, a)
        return np.where(some, self.impact[place], 0), place


def search(postings: Postings, terms: np.ndarray, best: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """(documents, scores) of all that may be among the ``best`` and score at least ``least``.

    Ties at the last place are all returned.
    """
    docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = postings.places(terms, np.zeros_like(terms))[None, :]
    last = postings.places(terms, np.full_like(terms, postings.documents))[None, :]
    value, place = postings.largest(first, last)
    bound = value.sum(axis=1)
    while True:
        open_ = bound >= least
        first, last, value, place, bound = (x[open_] for x in (first, last, value, place, bound))
        if not len(bound):
            return docs, scores
        if len(bound) > SPLIT:
            order = np.argpartition(-bound, SPLIT)
            now, later = order[:SPLIT], order[SPLIT:]
        else:
            now, later = np.arange(len(bound)), np.zeros(0, np.int64)
        a, b = first[now], last[now]
        split = postings.docs[place[now, np.argmax(value[now], axis=1)]][:, None]
        cut = np.clip(postings.places(terms, split), a, b)
        inside = cut < b
        at = np.where(inside, cut, 0)
        held = inside & (postings.docs[at] == split)
        docs = np.concatenate([docs, split[:, 0]])
        scores = np.concatenate([scores, np.where(held, postings.impact[at], 0).sum(axis=1)])
        if len(scores) > best:
            least = max(least, int(np.partition(scores, -best)[-best]))
            good = scores >= least
            docs, scores = docs[good], scores[good]
        new_first, new_last = np.concatenate([a, cut + held]), np.concatenate([cut, b])
        new_value, new_place = postings.largest(new_first, new_last)
        first, last = np.concatenate([first[later], new_first]), np.concatenate([last[later], new_last])
        value, place = np.concatenate([value[later], new_value]), np.concatenate([place[later], new_place])
        bound = np.concatenate([bound[later], new_value.sum(axis=1)])


def _search_parts(queries: list[np.ndarray], weights: np.ndarray, documents: int, total: int, best: int):
    """Best documents of one partition for every query, carried from batch to batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[list] = [[] for _ in queries]
        kind = None
        for batch in batches:
            kind = batch.schema.field("id").type
            ids, terms = batch.column("id").to_pylist(), batch.column("terms")
            lengths = batch.column("length").to_numpy(zero_copy_only=False)
            doc = np.repeat(np.arange(len(ids)), np.diff(terms.offsets.to_numpy()))
            if not len(doc):
                continue
            terms = terms.flatten().to_numpy().astype(np.int64)
            times = batch.column("times").flatten().to_numpy().astype(np.int64)
            postings = Postings(terms, doc, impacts(times, lengths[doc], weights[terms], documents, total), len(ids))
            for number, query in enumerate(queries):
                top = found[number]
                docs, scores = search(postings, query, best, -top[-1][0] if len(top) == best else 1)
                if len(docs):
                    # Highest score first, then the smallest id, null before all others.
                    top += [(-score, ids[d] is not None, ids[d]) for d, score in zip(docs.tolist(), scores.tolist(), strict=True)]
                    top.sort()
                    del top[best:]
        rows = [(number, name, -score) for number, top in enumerate(found) for score, _, name in top]
        if rows:
            query, names, scores = zip(*rows, strict=True)
            columns = [pa.array(query, pa.int64()), pa.array(names, kind), pa.array(scores, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["query", "id", "score"])

    return run


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    id_col: str = "doc_id",
    query_id: str = "item_id",
    text: str = "text",
    best: int = BEST,
) -> DataFrame:
    """(``query_id``, rank, ``id_col``, score) of the ``best`` documents for each query, highest first.

    Only documents that hold a term of the query are ranked, so a query may have
    fewer rows or none.  Equal scores go by ascending id, null first.  Each row of
    ``docs`` is a document of its own, repeated rows included; a null text has no
    terms.  Rows of ``queries`` with one id are one query with the terms of all.
    Queries are taken in blocks of a few thousand, each in one pass over ``docs``.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "ranked-search")
    split = F.pandas_udf(lambda texts: texts.map(lambda t: sorted(set(terms_of(t)))), "array<binary>")
    wanted = queries.select(F.col(query_id).alias("query_id"), F.explode(split(F.col(text).cast("binary"))).alias("term"))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    wanted = materialize(
        wanted.distinct().withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks))), f"{work}/queries"
    )
    kind = docs.schema[id_col].dataType.simpleString()
    slim = docs.select(F.col(id_col).alias("id"), F.col(text).cast("binary").alias("text"))
    found = []
    for block in range(blocks):
        rows = wanted.where(F.col("block") == block).groupBy("query_id").agg(F.collect_list("term").alias("terms")).collect()
        numbers = {bytes(term): i for i, term in enumerate(sorted({bytes(t) for r in rows for t in r["terms"]}))}
        part = _rank_block(slim, [r["terms"] for r in rows], numbers, best, kind, f"{work}/block={block}")
        names = spark.createDataFrame([(i, r["query_id"]) for i, r in enumerate(rows)], f"query long, query_id {queries.schema[query_id].dataType.simpleString()}")
        found.append(part.join(F.broadcast(names), "query"))
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out.select(F.col("query_id").alias(query_id), "rank", F.col("id").alias(id_col), "score")


def _rank_block(slim: DataFrame, queries: list[list[bytes]], numbers: dict[bytes, int], best: int, kind: str, work: str) -> DataFrame:
    """(query, rank, id, score) for the queries of one block, numbered by their place."""
    count = F.pandas_udf(_count_terms(numbers), "length long, terms array<int>, times array<int>").asNondeterministic()
    counted = materialize(slim.select("id", count("text").alias("found")).select("id", "found.*"), f"{work}/counted")
    documents, total = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    frequency = np.zeros(max(1, len(numbers)), np.int64)
    for term, rows in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = rows
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * frequency + 1))).astype(np.int64)
    own = [np.array(sorted(numbers[bytes(t)] for t in terms), np.int64) for terms in queries]
    held = counted.where(F.size("terms") > 0)
    near = held.mapInArrow(_search_parts(own, weights, documents, total, best), f"query long, id {kind}, score long")
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("id").asc())
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
