"""Near-duplicate texts by weighted MinHash and banded joining.

A text is its five-word shingles, each weighted by how often it occurs.  An
element of weight w owns w unit regions, into which darts fall at exponential
gaps; position, rank and coordinate of every dart follow from hashes alone, so
equal regions get equal darts in all texts.  The earliest dart per coordinate
is the signature (Christiani, "DartMinHash", 2020): two texts agree in a
coordinate with a probability equal to their weighted Jaccard similarity.

Two texts are similar when most words of the longer one lie in passages of five
words or more that both have.  A changed word then costs one word, where it would
cost five of the shingles.

Texts that agree in a whole band share a bucket.  Members of a bucket are compared
on the shingles themselves, inside the tasks, in blocks of bounded size.  A large
bucket is first compared within its blocks, then by one text for each class of
linked texts in a block, and last between those blocks whose classes still differ.
A piece of work returns at most one link per member, so a group of thousands of
copies becomes neither a list nor a comparison of all its pairs.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgraph.llm.rows import free_name, number_rows
from snapgraph.llm.words import Memo, in_small_parts
from snapgraph.operators.components import weak_components
from snapgraph.sources.storage import materialize, new_work_dir

SHINGLE = 5
SIMILARITY = 0.8
#: With 25 bands of 4 coordinates, two texts that have 60 % of all their shingles in common miss each other with
#: probability 0.03, and with 80 % next to never.
BANDS, ROWS = 25, 4
EARLY_BANDS = 5
COORDINATES = BANDS * ROWS
#: Members of a bucket that are compared with as many others at a time.
BLOCK = 512
#: Size of the bitmap that picks the documents to read again: 8 MB.
SIEVE_BITS = 1 << 26
EDGE_SIGNS = "\"'`.,;:!?()[]{}<>|*_-–—…«»“”‘’"


def _mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hash(word: str) -> int:
    """Hash of the word without signs at its edges, 0 when nothing is left."""
    word = word.strip(EDGE_SIGNS)
    return xxhash.xxh64_intdigest(word) | 1 if word else 0


def word_hashes(text: str, memo: Memo) -> np.ndarray:
    """Hashes of the lower-cased words of ``text``, in order."""
    hashes = np.fromiter(map(memo.__getitem__, text.lower().split()), np.uint64)
    return hashes[hashes != 0]


def shingle_regions(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes, one for each occurrence of each shingle, in the order of the texts, and their number per text.

    ``words`` holds the words of several texts one after the other, and ``sizes``
    how many each has.  A text of one to four words is a single shingle; one
    without words has none.
    """
    counts = np.where(sizes < SHINGLE, np.minimum(sizes, 1), sizes - SHINGLE + 1)
    text = np.repeat(np.arange(len(sizes)), counts)
    start = np.arange(len(text)) + np.repeat(np.cumsum(sizes) - sizes - np.cumsum(counts) + counts, counts)
    length, padded = np.minimum(sizes, SHINGLE)[text], np.concatenate((words, np.zeros(SHINGLE, np.uint64)))
    shingles = np.zeros(len(text), np.uint64)
    for i in range(SHINGLE):
        shingles = np.where(i < length, _mix(shingles + padded[start + i]), shingles)
    order = np.argsort(shingles, kind="stable")  # equal shingles stay in order of their texts
    shingles, text = shingles[order], text[order]
    first = np.ones(len(text), bool)
    first[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    places = np.arange(len(shingles))
    occurrence = places - np.maximum.accumulate(np.where(first, places, 0))
    regions = np.empty_like(shingles)
    regions[order] = _mix(shingles + occurrence.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return regions, counts


def dart_signatures(regions: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each text a row with the hash of the earliest dart per coordinate in any of its regions.

    ``regions`` holds ``counts`` regions of each text; the row of a text without regions is 0.
    """
    signatures = np.zeros((len(counts), COORDINATES), np.uint64)
    owner = np.repeat(np.arange(len(counts)), counts)
    darts = COORDINATES * (math.log(COORDINATES) + 3)
    while len(regions):
        latest = (darts / np.maximum(counts, 1))[owner]
        seeds, texts, ranks, found = regions, owner, np.zeros(len(regions)), []
        while len(seeds):
            seeds = _mix(seeds + np.uint64(0xD1B54A32D192ED03))
            ranks = ranks - np.log((seeds >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54)
            early = ranks < latest
            seeds, texts, ranks, latest = seeds[early], texts[early], ranks[early], latest[early]
            found.append((seeds, texts, ranks))
        seeds, texts, ranks = map(np.concatenate, zip(*found, strict=True))
        place = texts * COORDINATES + (_mix(seeds) % np.uint64(COORDINATES)).astype(np.int64)
        earliest = np.full(signatures.size, np.inf)
        np.minimum.at(earliest, place, ranks)
        first = ranks == earliest[place]
        signatures.reshape(-1)[place[first]] = seeds[first]
        # Texts with an empty coordinate are tried again with more darts.
        again = ~signatures.all(axis=1)[owner]
        regions, owner, darts = regions[again], owner[again], darts * 2
    return signatures


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key per text and band; equal keys mean equal coordinates in that band."""
    rows, keys = signatures.reshape(-1, BANDS, ROWS), np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        keys = _mix(keys + rows[:, :, i])
    return keys.view(np.int64)


def _text_key(text: str, words: np.ndarray) -> bytes:
    """Equal for texts with the same words; texts without words must be identical."""
    return xxhash.xxh128_digest(words.tobytes() if len(words) else text.encode())


def _keys_and_regions(batches: Iterator[pd.Series]) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """Text keys, regions and regions per text, of a hundred texts at a time."""
    memo = Memo(_word_hash, 50_000)
    for texts in in_small_parts(batches, 100):
        words = [word_hashes(text, memo) for text in texts]
        sizes = np.array([len(w) for w in words], np.int64)
        yield list(map(_text_key, texts, words)), *shingle_regions(np.concatenate([*words, np.zeros(0, np.uint64)]), sizes)


def _sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for keys, regions, counts in _keys_and_regions(batches):
        bands = band_keys(dart_signatures(regions, counts))
        yield pd.DataFrame({"text_key": keys, "bands": [row if n else row[:0] for row, n in zip(bands, counts, strict=True)]})


def _regions(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for keys, regions, counts in _keys_and_regions(batches):
        # Half of each hash is enough to tell a few thousand shingles apart.
        halves = (regions >> np.uint64(32)).astype(np.uint32).view(np.int32)
        yield pd.DataFrame({"text_key": keys, "regions": np.split(halves, np.cumsum(counts))[:-1]})


def shared_counts(values: list[np.ndarray]) -> np.ndarray:
    """How many of its distinct values each array shares with each other one."""
    n = len(values)
    row = np.repeat(np.arange(n), [len(v) for v in values])
    _, column, texts = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
    shared = texts[column] > 1
    row, column = row[shared], column[shared]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((n, n), np.float32)
    at = 0
    while at < len(column):  # values a few thousand at a time, as columns of a 0/1 matrix
        end = int(np.searchsorted(column, column[at] + 4096))
        names, own = np.unique(column[at:end], return_inverse=True)
        has = np.zeros((n, len(names)), np.float32)
        has[row[at:end], own] = 1
        both += has @ has.T
        at = end
    return both


def similar_texts(regions: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each text the first one that similar texts, step by step, connect it to."""
    n = len(regions)
    # A common passage of k words has k - 4 common shingles, and k - 5 pairs of neighbouring ones.
    pairs = [r[:-1].astype(np.int64) << 32 | r[1:].view(np.uint32) for r in regions]
    words = SHINGLE * shared_counts(regions) - (SHINGLE - 1) * shared_counts(pairs)
    sizes = np.array([len(r) + SHINGLE - 1 for r in regions])
    similar = words >= similarity * np.maximum(sizes[:, None], sizes)
    np.fill_diagonal(similar, True)
    first = np.arange(n)
    while True:
        reached = np.where(similar, first, n).min(axis=1)
        if (reached == first).all():
            return first
        first = reached


def _link(similarity: float):
    """Links between the rows of each (band, low, high), which come in order."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = pd.DataFrame()
        for batch in itertools.chain(batches, [None]):
            rows = waiting if batch is None else pd.concat([waiting, batch], ignore_index=True)
            if not len(rows):
                continue
            keys = rows[["band", "low", "high"]].to_numpy()
            starts = np.concatenate(([0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, [len(rows)]))
            if batch is not None:
                starts = starts[:-1]  # the last group may go on in the next batch
            classes, regions, found = rows["class"].to_numpy(), rows["regions"].to_list(), []
            for a, b in itertools.pairwise(starts.tolist()):
                first = classes[a:b][similar_texts(regions[a:b], similarity)]
                linked = first != classes[a:b]
                found.append(np.stack([first[linked], classes[a:b][linked]], axis=1))
            waiting = rows.iloc[starts[-1] :]
            if found:
                yield pd.DataFrame(np.concatenate(found), columns=["a", "b"]).drop_duplicates()

    return link


def _merge_classes(found: DataFrame | None, links: DataFrame, work: str) -> DataFrame:
    """(node, class) of every node in ``found`` or ``links``, after ``links`` (a, b) joined classes.

    A class has the number of one of its nodes, and a node in no class its own.
    """
    edges = links.select(F.lit("").alias("snapshot"), F.col("a").alias("src"), F.col("b").alias("dst"))
    merged = weak_components(edges, work_dir=f"{work}-rounds").select(F.col("id").alias("node"), F.col("component").alias("class"))
    if found is not None:
        merged = materialize(merged, f"{work}-merged")
        into = merged.select(F.col("node").alias("class"), F.col("class").alias("into"))
        moved = found.join(into, "class", "left").select("node", F.coalesce("into", "class").alias("class"))
        merged = moved.unionByName(merged.join(found, "node", "left_anti"))
    return materialize(merged, work)


def _with_class(members: DataFrame, found: DataFrame | None) -> DataFrame:
    if found is None:
        return members.withColumn("class", F.col("node"))
    return members.join(found.withColumnRenamed("class", "known"), "node", "left").select(
        *members.columns, F.coalesce("known", "node").alias("class")
    )


def _sift(rows: DataFrame, wanted: DataFrame, path: str) -> DataFrame:
    """``rows`` whose id is in ``wanted``, with a few others, found without moving them.

    The wanted ids become marks in a bitmap of ``SIEVE_BITS``, whatever their
    number, so it can always be broadcast; ids that share a mark pass as well.
    """
    mark = F.pmod(F.xxhash64("id"), F.lit(SIEVE_BITS)) + 1
    sieve = wanted.select(mark.alias("mark")).groupBy(F.bitmap_bucket_number("mark").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("bits")
    )
    sieve = F.broadcast(materialize(sieve, path))
    place = F.bitmap_bit_position(mark).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, place % 8) == 1
    return rows.join(sieve, F.bitmap_bucket_number(mark) == F.col("bucket")).where(marked).select(*rows.columns)


def _in_blocks(members: DataFrame) -> DataFrame:
    """``members`` (band, node, blocks) with ``own``, the block of each among the ``blocks`` of its bucket."""
    return members.withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))


def _compare(pairs: DataFrame, regions: DataFrame, similarity: float, path: str) -> DataFrame:
    """Links (a, b) between the classes of texts that share a pair of blocks: band, low, high, node, class."""
    pieces = pairs.join(regions, "node").repartition("band", "low", "high")
    # In order of node, so that a group that shares several buckets gives the same links in each.
    pieces = pieces.sortWithinPartitions("band", "low", "high", "node")
    return materialize(pieces.mapInPandas(_link(similarity), "a long, b long").distinct(), path)


def _link_buckets(
    members: DataFrame, regions: DataFrame, similarity: float, work: str, found: DataFrame | None = None
) -> DataFrame:
    """``found`` classes (node, class), joined where texts of a bucket are similar.

    Every pair of texts that share a bucket is compared, unless both turned out to
    be of one class before.
    """
    within = _with_class(members, found).select("band", "node", "class", F.col("own").alias("low"), F.col("own").alias("high"))
    found = _merge_classes(found, _compare(within, regions, similarity, f"{work}/links"), f"{work}/classes")
    large = members.where(F.col("blocks") > 1)
    if large.isEmpty():
        return found

    # One text for each class in a block; these meet in blocks of their own.
    firsts = _with_class(large, found).groupBy("band", "own", "class").agg(F.min("node").alias("node"))
    firsts = materialize(firsts.select("band", "node", "class"), f"{work}/firsts")
    sizes = firsts.groupBy("band").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = _in_blocks(firsts.join(sizes, "band")).select("band", "node", "class", "own", other.alias("other")).select(
        "band", "node", "class", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    )
    found = _merge_classes(found, _compare(pairs, regions, similarity, f"{work}/links-of-firsts"), f"{work}/classes-of-firsts")

    # Blocks whose classes still differ; blocks without a second text of any class have been compared.
    placed = materialize(_with_class(large, found), f"{work}/large")
    blocks = placed.groupBy("band", "own", "blocks").agg(
        F.min("class").alias("least"), F.max("class").alias("most"), (F.count(F.lit(1)) > F.count_distinct("class")).alias("more")
    )
    blocks = materialize(blocks, f"{work}/blocks")
    following = F.explode(F.sequence("own", F.col("blocks") - 1)).alias("high")
    low = blocks.select("band", F.col("own").alias("low"), following, "least", "most", "more").where(F.col("low") < F.col("high"))
    high = blocks.select("band", F.col("own").alias("high"), *[F.col(c).alias(f"{c}2") for c in ("least", "most", "more")])
    differ = F.least("least", "least2") < F.greatest("most", "most2")
    open_ = materialize(
        low.join(high, ["band", "high"]).where(differ & (F.col("more") | F.col("more2"))).select("band", "low", "high"), f"{work}/open"
    )
    if open_.isEmpty():
        return found
    sides = [placed.select("band", "node", "class", F.col("own").alias(side)).join(open_, ["band", side]) for side in ("low", "high")]
    links = _compare(sides[0].unionByName(sides[1]), regions, similarity, f"{work}/links-of-blocks")
    return _merge_classes(found, links, f"{work}/classes-of-blocks")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    similarity: float = SIMILARITY,
    row: str | None = None,
) -> DataFrame:
    """One row per row of ``docs``: id, class_id, class_size and kept.

    Texts are linked when at least ``similarity`` of the longer one's words lie in
    passages of five words or more that both have, and a class is what links connect;
    texts with the same words always share one.  The row with the largest id
    stays, and gives the class its id.  A null text counts as empty; texts without
    words are copies only when identical.  ``row`` may name a column with a unique number
    per row, which is then returned as well.
    """
    work = new_work_dir(docs.sparkSession, "near-duplicates")
    body = F.coalesce(F.col(text), F.lit(""))
    sign = F.pandas_udf(_sign, "text_key binary, bands array<long>")
    signed = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            (F.monotonically_increasing_id() if row is None else F.col(row)).alias("row"),
            sign(body).alias("signed"),
        ).select("id", "row", "signed.*"),
        f"{work}/signed",
    )
    texts = materialize(
        signed.groupBy("text_key").agg(F.min("row").alias("node"), F.min("id").alias("id"), F.first("bands").alias("bands")),
        f"{work}/texts",
    )
    buckets = texts.select("node", F.posexplode("bands").alias("place", "band"))
    crowded = buckets.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    crowded = materialize(crowded.select("band", F.ceil(F.col("size") / BLOCK).alias("blocks")), f"{work}/crowded")
    members = materialize(buckets.join(crowded, "band"), f"{work}/members")

    # The shingles of texts that share a bucket, read again from the documents.
    shared = texts.join(members.select("node").distinct(), "node", "left_semi")
    shared = materialize(shared, f"{work}/shared")
    again = _sift(docs.select(F.col(id_col).alias("id"), body.alias("body")), shared.select("id"), f"{work}/sieve")
    # Declared so that no filter on its result runs the function a second time.
    read = F.pandas_udf(_regions, "text_key binary, regions array<int>").asNondeterministic()
    regions = (
        again.select(read("body").alias("read")).select("read.*").join(shared, "text_key").select("node", "regions").dropDuplicates(["node"])
    )
    regions = materialize(regions, f"{work}/regions")

    # Most copies are found in the first bands; buckets that they leave with one class need no comparison.
    early = members.where(F.col("place") < EARLY_BANDS)
    found = _link_buckets(_in_blocks(early.drop("place")), regions, similarity, f"{work}/early")
    late = _with_class(members.where(F.col("place") >= EARLY_BANDS).drop("place"), found)
    differ = late.groupBy("band").agg(F.min("class").alias("least"), F.max("class").alias("most")).where(F.col("least") < F.col("most"))
    late = late.drop("class").join(materialize(differ.select("band"), f"{work}/differing"), "band", "left_semi")
    found = _link_buckets(_in_blocks(late), regions, similarity, f"{work}/late", found)
    classes = materialize(
        texts.select("text_key", "node")
        .join(found, "node", "left")
        .select("text_key", F.coalesce("class", "node").alias("component")),
        f"{work}/classes",
    )
    labelled = materialize(
        signed.drop("bands").join(classes, "text_key").select("id", "row", "component"), f"{work}/labelled"
    )
    kept = materialize(
        labelled.groupBy("component")
        .agg(F.max(F.struct("id", "row")).alias("keep"), F.count(F.lit(1)).alias("class_size"))
        .where(F.col("class_size") > 1),
        f"{work}/kept",
    )
    out = labelled.join(kept, "component", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("class_size").isNull(), F.col("id")).otherwise(F.col("keep.id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"),
        "row",
    )
    return out if row else out.drop("row")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", stored: bool = False) -> DataFrame:
    """``docs`` with one row of each class of near duplicates, all columns unchanged.

    ``stored`` is as in ``number_rows``.
    """
    work = new_work_dir(docs.sparkSession, "without-near-duplicates")
    row = free_name(docs, "_row")
    numbered = number_rows(docs, stored, row)
    found = near_duplicates(numbered, id_col, text, row=row)
    dropped = materialize(found.where(~F.col("kept")).select(F.col("row").alias(row)), f"{work}/dropped")
    return numbered.join(dropped, row, "left_anti").drop(row)
