"""Source mixing, ranked search and periodic runs against plain Python, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapgraph.llm import mixing, periodic_runs, queries, ranked_search

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BIG = 2**53 + 1


def brute_runs(words):
    """(start, length, period) of every run, one period at a time."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(12, 2 * period):
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def random_words(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 5, 40])) for _ in range(rng.randint(0, 140))]
    for _ in range(rng.randint(0, 3)):  # periodic stretches, nested and next to each other
        if len(words) > 4:
            start = rng.randrange(len(words))
            period = rng.randint(1, max(1, (len(words) - start) // 2))
            for i in range(start + period, rng.randint(start, len(words))):
                words[i] = words[i - period]
    return words


def test_runs_equal_a_search_period_by_period():
    rng = random.Random(5)
    for _ in range(600):
        words = random_words(rng)
        found = periodic_runs.find_runs(np.array(words, np.int64))
        assert list(map(tuple, found.tolist())) == sorted(brute_runs(words), key=lambda r: (r[0], r[2]))


def test_blocks_are_found_where_they_occur_again():
    rng = np.random.default_rng(2)
    values = rng.integers(0, 2, 600)
    padded = np.concatenate([values, np.full(100, 7)]).astype(np.uint64)
    starts = np.arange(0, 600 - 8, 8)
    found = set(zip(*(x.tolist() for x in periodic_runs.block_occurrences(padded, starts, 8, 15, 30)), strict=True))
    expected = {(s, d) for s in starts.tolist() for d in range(15, 31) if (padded[s : s + 8] == padded[s + d : s + d + 8]).all()}
    assert found == expected and expected


@pytest.fixture(scope="module")
def run_docs(spark):
    rng = random.Random(9)
    texts = [" ".join(f"w{w}" for w in random_words(rng)) for _ in range(60)]
    odd = [None, "", " \t\n", "a b " * 9000, "é x y " * 30, "x" * 5000, "one two\x0bthree\x1cfour " * 8, *texts[:3]]
    return spark.createDataFrame([(BIG + i, t, i, "kept") for i, t in enumerate(texts + odd)], "doc_id long, text string, runs int, row string")


def test_run_digests_equal_plain_python(run_docs):
    rows = {r["doc_id"]: r for r in queries.run_digests(run_docs).collect()}
    assert len(rows) == run_docs.count()
    for doc in run_docs.collect():
        words, row = WORD.findall(doc["text"] or ""), rows[doc["doc_id"]]
        runs = brute_runs(words) if len(words) < 5000 else [(0, len(words), 2)]
        runs.sort(key=lambda r: (r[0], r[2]))
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        left = " ".join(w for i, w in enumerate(words) if i not in repeated)
        assert row["n_runs"] == len(runs)
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        assert (row["start"], row["length"], row["period"]) == (best or (None,) * 3)
        assert row["exponent_milli"] == (best and 1000 * best[1] // best[2])
        assert row["runs_sha256"] == hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(left.encode()).hexdigest()


def test_collapsing_keeps_other_columns_and_takes_empty_tables(run_docs):
    out = periodic_runs.collapse_runs(run_docs)
    assert out.columns == ["doc_id", "text", "row", "runs", "collapsed"]
    assert {r["row"] for r in out.collect()} == {"kept"}
    assert periodic_runs.collapse_runs(run_docs.limit(0)).count() == 0


def brute_ranking(docs, items, best=10):
    """Every document scored for every item by the written-out formula."""
    held = [(d, Counter(TERM.findall((t or "").translate(FOLD)))) for d, t in docs]
    count, total = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    frequency = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc, terms in held:
            score = 0
            for term in set(TERM.findall((text or "").translate(FOLD))) & terms.keys():
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * frequency[term] + 1)))
                measure = 10 + (90 * sum(terms.values()) * count) // total
                score += weight * ((1_000_000_000 * terms[term]) // (1000 * terms[term] + 8 * measure))
            if score > 0:
                scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


def test_ranking_equals_scoring_every_document(spark):
    rng = random.Random(4)
    vocabulary = [f"{a}{b}" for a in "abcdeéXY" for b in "abc日9"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]

    def text(n):
        return rng.choice([" ", "-", "\n", "\x7f"]).join(rng.choices(vocabulary, weights, k=rng.randint(0, n)))

    docs = [(BIG + i, text(60)) for i in range(400)]
    docs += [(10 + i, docs[5][1]) for i in range(30)]  # ties beyond the tenth place
    docs += [(1, None), (2, ""), (3, "..."), (4, "aa " * 30_000)]
    items = [(i, text(12)) for i in range(40)] + [(100, None), (101, ""), (102, "unheard"), (103, docs[5][1])]
    found = ranked_search.rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame([*items, items[0]], "item_id long, text string"),
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == brute_ranking(docs, items)


def test_ranking_takes_queries_in_blocks_and_null_ids(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_BLOCK", 2)
    docs = spark.createDataFrame([(None, "red fox"), (BIG, "red fox"), (3, "blue")], "doc_id long, text string")
    items = spark.createDataFrame([(i, "fox") for i in range(5)] + [(9, "blue")], "item_id long, text string")
    found = sorted((r["item_id"], r["rank"], r["doc_id"]) for r in ranked_search.rank_documents(docs, items).collect())
    assert found == [row for i in range(5) for row in ((i, 1, None), (i, 2, BIG))] + [(9, 1, 3)]
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0


def shared_targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Share out by weight; cut what is too much and share that again, until nothing is."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), share * sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > most * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in open_}
        target |= {s: most * sizes[s] for s in over}
        left -= sum(most * sizes[s] for s in over)
        open_ -= over
    return target


@pytest.fixture(scope="module")
def mix_docs(spark):
    rng = random.Random(8)
    rows = [(BIG + i, "word " * rng.randint(0, 80), rng.choice(["a", "b", "B", "é", None, *"aaaa"])) for i in range(3000)]
    rows += [(None, "no id", "a"), (None, None, "a"), (1, "", "only empty"), (2, "x " * 20_000, "a"), rows[0], rows[0]]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


@pytest.mark.parametrize("group_rows", [2_000, 40])
def test_mix_meets_targets(mix_docs, group_rows):
    rows = mixing.mix_sources(mix_docs.withColumn("size", F.lit("clash")), group_rows=group_rows).collect()
    docs = mix_docs.collect()
    assert len(rows) == len(docs)
    source = {(d["doc_id"], len((d["text"] or "").split())): d["source"] for d in docs}
    sizes, taken, longest = Counter(), Counter(), Counter()
    for d in docs:
        size = len((d["text"] or "").split())
        sizes[d["source"]] += size
        longest[d["source"]] = max(longest[d["source"]], size)
    expected = shared_targets(sizes)
    for row in rows:
        own = source[row["doc_id"], row["size"]]
        assert row["source_size"] == sizes[own] and math.isclose(row["target"], expected[own], abs_tol=1e-6)
        assert row["taken"] == row["copies"] * row["size"] <= 2 * row["size"]
        taken[own] += row["taken"]
    for name, target in expected.items():
        assert abs(taken[name] - target) <= longest[name]


def test_mix_is_the_same_again_and_right_on_average(spark, mix_docs):
    def copies(docs):
        return sorted((r["doc_id"] or 0, r["size"], r["copies"]) for r in mixing.mix_sources(docs).collect())

    assert copies(mix_docs) == copies(mix_docs.repartition(5))
    assert mixing.mix_sources(mix_docs.limit(0)).count() == 0
    rng = np.random.default_rng(1)
    sizes, chances = np.array([50.0, 20, 20, 7, 3, 1]), np.array([0.3, 0.8, 0.3, 0.5, 0.5, 0.1])
    settled = np.array([mixing.settle(sizes, chances, rng.random(6)) for _ in range(20_000)])
    assert np.allclose(settled @ sizes, sizes @ chances) and ((settled > 0) & (settled < 1)).sum(axis=1).max() <= 1
    assert np.allclose(settled.mean(axis=0), chances, atol=0.02)
