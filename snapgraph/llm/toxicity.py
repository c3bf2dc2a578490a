"""Toxic texts found by a small convolutional classifier.

A word's vector is the sum of hashed embeddings of the word and of its first
four and five letters, so that inflected and compound forms of an insult are
known by how they begin; filters one, two and three words wide slide
over a text, and the strongest response of each, wherever it occurs, goes into
a logistic output.  One insult in a very long text therefore counts as much as
in a short one.  Embeddings start at zero, so words never seen in training
stay neutral.  Scores are calibrated by the language that a text's own common
words suggest: each language's best threshold is moved to ``THRESHOLD``.

Every labelled text takes part in training.  The texts are dealt into groups of a
few thousand; the tasks train one copy of the network on each group in numpy, Spark
averages the copies, and the next round goes on from the average.  The driver holds
only the network, whose size is fixed.  Scoring reads every text whole.
"""

from __future__ import annotations

import copy
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgraph.llm.rows import free_name
from snapgraph.llm.words import Memo
from snapgraph.operators.skew import small_side
from snapgraph.sources.storage import materialize, new_work_dir, remove_own

BUCKET_BITS, SIZE, FILTERS, WIDTHS = 20, 8, 8, (1, 2, 3)
BUCKETS = 1 << BUCKET_BITS
#: How many letters of a word are hashed; the longest stands for the whole word.
BEGINNINGS = (4, 5, 1 << 20)
THRESHOLD = 0.7
#: About so many texts train one copy of the network.
TEXTS_PER_COPY = 6000
#: How often the copies are averaged, and how often each reads its texts in between.
ROUNDS, EPOCHS = 2, 3
SIGNS = "\"'`.,;:!?()[]{}<>|*_-–—…«»“”‘’¡¿"
#: Common words of each language, without those that it shares with another one here.
COMMON_WORDS = {
    "en": "the and of to that is was for with this are be have not",
    "de": "der die das und ist nicht mit ein eine auf für den von zu",
    "fr": "le les et est du dans pour une au sur pas que la des",
    "es": "el los y es del las para por un con una que la en",
}
LANGUAGES = ["", *COMMON_WORDS]


def _word_codes() -> Memo:
    """Memo from a lower-case word to its buckets, side by side, with the languages it is common in above them."""
    common: dict[str, int] = {}
    for i, words in enumerate(COMMON_WORDS.values()):
        for word in words.split():
            common[word] = common.get(word, 0) | 1 << i

    def code(word: str) -> int:
        word = word.strip(SIGNS)
        packed = common.get(word, 0)
        for size in BEGINNINGS:
            # Bucket 0 is kept for padding and for words that are signs only.
            bucket = zlib.crc32(b"%d:" % min(size, 99) + word[:size].encode()) % (BUCKETS - 1) + 1 if word else 0
            packed = packed << BUCKET_BITS | bucket
        return packed

    return Memo(code, 50_000)


def _read(text: str, codes: Memo) -> tuple[np.ndarray, int]:
    """Buckets of the words (one row each), padded to the widest filter, and the language's index."""
    codes_ = np.fromiter(map(codes.__getitem__, text.lower().split()), np.uint64)
    flags = (codes_ >> np.uint64(BUCKET_BITS * len(BEGINNINGS))).astype(np.int64)
    hits = [int(np.count_nonzero(flags & 1 << i)) for i in range(len(COMMON_WORDS))]
    language = int(np.argmax(hits)) + 1 if any(hits) else 0
    words = np.zeros((len(codes_) + max(WIDTHS) - 1 + (not len(codes_)), len(BEGINNINGS)), np.int32)
    for i in range(len(BEGINNINGS)):
        words[: len(codes_), i] = codes_ >> np.uint64(BUCKET_BITS * i) & np.uint64(BUCKETS - 1)
    return words, language


@dataclass
class TextClassifier:
    """Weights of the network, and by language the logit at which a text counts as toxic."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    offset: float = 0.0
    cuts: np.ndarray = field(default_factory=lambda: np.zeros(len(LANGUAGES)))
    #: Summed squared gradients of each bucket, and of all other weights as ``dense`` lists them.
    seen: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS, np.float32))
    seen_dense: np.ndarray | None = None

    @classmethod
    def start(cls, seed: int = 7) -> TextClassifier:
        rng = np.random.default_rng(seed)
        return cls(
            np.zeros((BUCKETS, SIZE), np.float32),
            [rng.normal(0, 0.5, (width, SIZE, FILTERS)).astype(np.float32) for width in WIDTHS],
            np.full(len(WIDTHS) * FILTERS, 0.1, np.float32),
            rng.normal(0, 0.5, len(WIDTHS) * FILTERS).astype(np.float32),
        )

    def dense(self) -> np.ndarray:
        """All weights but the embeddings in one row."""
        return np.concatenate([*(f.ravel() for f in self.filters), self.biases, self.output, [self.offset]])

    def set_dense(self, values: np.ndarray) -> None:
        *filters, self.biases, self.output, offset = self._parts(values.astype(np.float32))
        self.filters, self.offset = filters, float(offset[0])

    def _parts(self, values: np.ndarray) -> list[np.ndarray]:
        """``values``, laid out as in ``dense``, cut into arrays of the weights' shapes."""
        shapes = [*(f.shape for f in self.filters), self.biases.shape, self.output.shape, (1,)]
        ends = np.cumsum([int(np.prod(shape)) for shape in shapes])
        return [part.reshape(shape).copy() for part, shape in zip(np.split(values, ends[:-1]), shapes, strict=True)]

    def part_for(self, texts: list[np.ndarray]) -> tuple[TextClassifier, np.ndarray]:
        """A copy with the embeddings of the buckets in ``texts`` only, and these buckets in order.

        Padding makes bucket 0 the first of them.
        """
        met = np.zeros(BUCKETS, bool)
        for words in texts:
            met[words] = True
        buckets = np.flatnonzero(met)
        part = copy.deepcopy(replace(self, embeddings=self.embeddings[buckets], seen=self.seen[buckets]))
        return part, buckets

    def pooled(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter over the text, and where it begins."""
        vectors, n = sum(self.embeddings[words[:, i]] for i in range(words.shape[1])), len(words) - max(WIDTHS) + 1
        best, places = [], []
        for weights in self.filters:
            response = sum(vectors[i : n + i] @ w for i, w in enumerate(weights))
            at = response.argmax(axis=0)
            places.append(at)
            best.append(response[at, np.arange(FILTERS)])
        return np.concatenate(best) + self.biases, np.concatenate(places)

    def logit(self, words: np.ndarray) -> float:
        return float(np.maximum(self.pooled(words)[0], 0) @ self.output + self.offset)

    def score(self, words: np.ndarray, language: int) -> float:
        """Between 0 and 1; ``THRESHOLD`` lies at the language's cut."""
        x = self.logit(words) - self.cuts[language] + np.log(THRESHOLD / (1 - THRESHOLD))
        return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))

    def train(self, texts: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS, rate: float = 0.1, seed: int = 7) -> None:
        """Adagrad on the logistic loss, text by text in a random order per epoch; goes on from earlier training."""
        rng = np.random.default_rng(seed)
        tiny = 1e-6
        earlier = np.zeros(len(self.dense())) if self.seen_dense is None else self.seen_dense
        *of_filters, of_biases, of_output, of_offset = self._parts(earlier)
        seen = [self.seen, of_filters, of_output, of_biases, float(of_offset[0])]
        kind = np.repeat(np.arange(len(WIDTHS)), FILTERS)
        for _ in range(epochs):
            for t in rng.permutation(len(texts)):
                response, places = self.pooled(texts[t])
                active = np.maximum(response, 0)
                logit = active @ self.output + self.offset
                error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[t]
                if abs(error) < 0.01:
                    continue
                to_filter = np.where(response > 0, error * self.output, 0).astype(np.float32)
                seen[2] += (error * active) ** 2
                self.output -= (rate * error * active / np.sqrt(seen[2] + tiny)).astype(np.float32)
                seen[4] += error**2
                self.offset -= rate * error / np.sqrt(seen[4] + tiny)
                seen[3] += to_filter**2
                self.biases -= (rate * to_filter / np.sqrt(seen[3] + tiny)).astype(np.float32)
                for k, weights in enumerate(self.filters):
                    own, at = to_filter[kind == k], places[kind == k]
                    for i in range(len(weights)):
                        words = texts[t][at + i]
                        to_words = np.repeat(weights[i].T * own[:, None], words.shape[1], axis=0)
                        to_weights = self.embeddings[words].sum(axis=1).T * own
                        words = words.ravel()
                        seen[1][k][i] += to_weights**2
                        weights[i] -= rate * to_weights / np.sqrt(seen[1][k][i] + tiny)
                        np.add.at(seen[0], words, (to_words**2).mean(axis=1))
                        np.add.at(self.embeddings, words, -rate * to_words / np.sqrt(seen[0][words] + tiny)[:, None])
                self.embeddings[0] = 0
        self.seen_dense = np.concatenate([*(f.ravel() for f in seen[1]), seen[3], seen[2], [seen[4]]])

    def calibrate(self, counts: pd.DataFrame) -> None:
        """Put each language's cut where its labelled texts have the fewest errors.

        ``counts`` has the number of ``toxic`` and ``clean`` texts by ``language`` and ``logit``.
        Languages with fewer than 20 texts of either label take the cut of all.
        """

        def best_cut(chosen: pd.DataFrame) -> float:
            by_logit = chosen.groupby("logit")[["toxic", "clean"]].sum().sort_index()
            x, toxic, clean = by_logit.index.to_numpy(), by_logit["toxic"].to_numpy(), by_logit["clean"].to_numpy()
            errors = np.concatenate(([0], np.cumsum(toxic))) + np.concatenate((np.cumsum(clean[::-1])[::-1], [0]))
            lowest = np.flatnonzero(errors == errors.min())
            edges = np.concatenate(([x[0] - 1], x, [x[-1] + 1]))
            return float((edges[lowest[0]] + edges[lowest[-1] + 1]) / 2)

        if counts["toxic"].sum() and counts["clean"].sum():
            self.cuts[:] = best_cut(counts)
        for i in range(len(LANGUAGES)):
            own = counts[counts["language"] == i]
            if min(own["toxic"].sum(), own["clean"].sum()) >= 20:
                self.cuts[i] = best_cut(own)


#: A bucket's embedding and squared gradients, or as many of the other weights under a negative key.
_WEIGHTS = [f"w{i}" for i in range(SIZE + 1)]


def _train_round(texts: DataFrame, model: TextClassifier, seed: int) -> None:
    """Train a copy of ``model`` on each group of ``texts`` and set ``model`` to their average.

    A bucket's embedding is averaged over the copies that met it in their texts.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def train(group: pd.DataFrame) -> pd.DataFrame:
        codes, group = _word_codes(), group.sort_values("_id")
        words = [_read(t, codes)[0] for t in group["_text"]]
        own, buckets = shared.value.part_for(words)
        before = own.seen.copy()
        own.train([np.searchsorted(buckets, w) for w in words], group["_label"].to_numpy(float), seed=seed)
        met = np.flatnonzero(own.seen != before)
        rest = np.concatenate([own.dense(), own.seen_dense])
        rest = np.pad(rest, (0, -len(rest) % len(_WEIGHTS))).reshape(-1, len(_WEIGHTS))
        rows = np.concatenate([np.column_stack([own.embeddings[met], own.seen[met]]), rest])
        found = pd.DataFrame(rows, columns=_WEIGHTS)
        found.insert(0, "key", np.concatenate([buckets[met], -1 - np.arange(len(rest))]))
        return found

    copies = texts.groupBy("_group").applyInPandas(train, "key long, " + ", ".join(f"{w} double" for w in _WEIGHTS))
    mean = copies.groupBy("key").agg(*[F.avg(w).alias(w) for w in _WEIGHTS]).toPandas().sort_values("key")
    keys, values = mean["key"].to_numpy(), mean[_WEIGHTS].to_numpy()
    met = keys >= 0
    model.embeddings[keys[met]], model.seen[keys[met]] = values[met, :SIZE], values[met, SIZE]
    rest, size = values[~met][::-1].ravel(), len(model.dense())
    model.set_dense(rest[:size])
    model.seen_dense = rest[size : 2 * size]
    shared.destroy()


def _logit_counts(texts: DataFrame, model: TextClassifier) -> pd.DataFrame:
    """Toxic and clean texts by language and logit, to a thousandth between -30 and 30."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def logits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = _word_codes()
        for batch in batches:
            read = [_read(t, codes) for t in batch["_text"]]
            found = [round(float(np.clip(shared.value.logit(words), -30, 30)), 3) for words, _ in read]
            yield pd.DataFrame({"language": [language for _, language in read], "logit": found, "label": batch["_label"].to_numpy()})

    found = texts.select("_text", "_label").mapInPandas(logits, "language long, logit double, label long")
    return found.groupBy("language", "logit").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).toPandas()


def _one_row_per_id(texts: DataFrame, path: str) -> DataFrame:
    """Stored ``texts`` without further rows of an ``_id``, which are written to ``path`` if any id repeats.

    Ids are unique as a rule, and comparing them alone spares a shuffle of all texts.
    """
    rows, ids = texts.agg(F.count("_id"), F.count_distinct("_id")).first()
    return texts if rows == ids else materialize(texts.dropDuplicates(["_id"]), path)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    texts_per_copy: int = TEXTS_PER_COPY,
) -> TextClassifier:
    """A classifier from all labelled texts.

    Three quarters of them train the network, the rest calibrates the cuts;
    which is which depends on the id alone.  An id with several labels counts
    as toxic if one of them says so; null ids, labels and texts are left out.
    Without both labels present every text scores at its neutral start.
    """
    spark, model = docs.sparkSession, TextClassifier.start()
    known = labels.where(F.col(id_col).isNotNull() & F.col(label).isin(0, 1)).groupBy(F.col(id_col).alias("_id")).agg(
        F.max(label).cast("long").alias("_label")
    )
    work = new_work_dir(spark, "labelled-texts")
    texts = materialize(
        docs.select(F.col(id_col).alias("_own_id"), F.col(text).alias("_text"))
        .where(F.col("_text").isNotNull())
        .join(small_side(known, "text-labels"), F.col("_own_id") == F.col("_id"))
        .select("_id", "_label", "_text", F.xxhash64(F.col("_id").cast("string")).alias("_hash")),
        f"{work}/all",
    )
    texts = _one_row_per_id(texts, f"{work}/once")
    aside = F.pmod("_hash", F.lit(4)) == 0
    count, toxic = texts.where(~aside).agg(F.count(F.lit(1)), F.coalesce(F.sum("_label"), F.lit(0))).first()
    if 0 < toxic < count:
        groups = -(-count // texts_per_copy)
        dealt = texts.where(~aside).select("_id", "_label", "_text", F.pmod(F.xxhash64("_hash"), F.lit(groups)).alias("_group"))
        for i in range(ROUNDS):
            _train_round(dealt, model, seed=7 + i)
        model.calibrate(_logit_counts(texts.where(aside), model))
    remove_own(spark, work)
    model.seen, model.seen_dense = np.zeros(0, np.float32), None
    return model


def score_toxicity(docs: DataFrame, model: TextClassifier, text: str = "text", into: str = "score") -> DataFrame:
    """Add ``into``: 0 to 1, higher for texts that are likelier toxic, from ``THRESHOLD`` on rejected.

    A null text is scored as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codes = _word_codes()
        for texts in batches:
            yield pd.Series([shared.value.score(*_read(t, codes)) for t in texts], dtype="float64")

    return docs.withColumn(into, F.pandas_udf(score, "double")(F.coalesce(F.col(text), F.lit(""))))


def drop_toxic(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the texts that a classifier trained on ``labels`` rejects."""
    score = free_name(docs, "_score")
    scored = score_toxicity(docs, train_classifier(docs, labels, text=text), text, score)
    return scored.where(F.col(score) < THRESHOLD).drop(score)
