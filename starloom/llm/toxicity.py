"""Toxicity scores from a small convolutional text classifier trained in numpy.

Words are hashed to embeddings, filters of several widths slide over them, and each filter
keeps its highest value in the text. Those maxima, through a logistic layer, give the score,
so one passage decides for a text of any length. Decision thresholds are calibrated for each
language on labelled texts that the training did not see; the score itself ignores language.

All labelled texts take part. They are dealt into shards once. In every round each shard trains the
present weights further, and the mean of all shards' weights begins the next round. A task trains one shard
after the other and sends only their mean, so what a round sends depends on the cluster, not on the texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from copy import deepcopy
from itertools import groupby
from math import isqrt
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from starloom.llm.frames import join_small, small_batches, stored, utf8
from starloom.llm.textops import TextBlock, chunks

BUCKETS = 1 << 20
LEAST_SHARE = 500
"""A word needs to occur in one of this many training texts, and in three, to have an embedding."""
DIM, FILTERS = 8, 6
WIDTHS = (1, 2, 3)
ROUNDS = 12
SHARD_TEXTS = 5000
"""About this many labelled texts train one after the other, before weights are averaged."""
BATCH_TEXTS, BATCH_WORDS = 64, 1 << 18
"""A training step takes this many texts, or fewer if they are long."""
SAMPLE_BYTES = 1 << 15
"""Longer labelled texts are left out of a ``labelled_sample``, so that it holds at most its number of rows times this."""
BINS = 1000
"""Thresholds are exact to one of this many parts of a unit of log-odds."""
CUT = 0.3
"""Scores are scaled so that this value is the best common threshold."""
STATE = "texts long, state binary"
MARKS = np.isin(np.arange(256), np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", np.uint8))


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of each word, words per text); ASCII case and marks around words do not matter."""
    texts = [t.lower().translate(SPACED) for t in texts]
    block = TextBlock(texts)
    return (block.word_hashes() % np.uint64(BUCKETS)).astype(np.int64), block.word_counts


SPACED = bytes(32 if MARKS[b] else b for b in range(256))


class TextCnn:
    """Embeddings, filters and output weights, with their training."""

    def __init__(self, seed: int = 9):
        rng = np.random.default_rng(seed)
        self.known = np.zeros(BUCKETS, np.int32)
        """The embedding of each hashed word; 0 for words that training saw in too few texts."""
        self.embedding = np.zeros((1, DIM), np.float32)
        self.filters = [rng.normal(0, 0.3, (w, DIM, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.bias = [np.zeros(FILTERS, np.float32) for _ in WIDTHS]
        self.out = np.full(FILTERS * len(WIDTHS), 0.3, np.float32)
        self.shift = np.zeros(1, np.float32)
        self.offset = 0.0
        self.thresholds: dict[str | None, float] = {}

    def pooled(self, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each text's highest value of every filter, and the word where that filter began (-1: none)."""
        n, total = len(counts), len(words)
        top = np.zeros((n, FILTERS * len(WIDTHS)), np.float32)
        where = np.full(top.shape, -1)
        ends = np.cumsum(counts)
        left = np.repeat(ends, counts) - np.arange(total)
        for i, width in enumerate(WIDTHS):
            # Texts shorter than a filter leave it at zero.
            fits, texts = np.flatnonzero(left >= width), np.flatnonzero(counts >= width)
            if not len(fits):
                continue
            values = np.repeat(self.bias[i][None], len(fits), axis=0)
            for k in range(width):
                values += (self.embedding @ self.filters[i][k])[words[fits + k]]
            starts = np.cumsum(counts[texts] - width + 1) - (counts[texts] - width + 1)
            best = np.maximum.reduceat(values, starts, axis=0)
            own = slice(i * FILTERS, (i + 1) * FILTERS)
            top[texts, own] = np.maximum(best, 0)
            if self.training:
                group = np.repeat(np.arange(len(texts)), counts[texts] - width + 1)
                hit = values == best[group]
                for f in range(FILTERS):
                    at = np.flatnonzero(hit[:, f])[::-1]
                    first = np.full(len(texts), -1)
                    first[group[at]] = fits[at]
                    where[texts, i * FILTERS + f] = np.where(best[:, f] > 0, first, -1)
        return top, where

    training = False

    def odds(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The log-odds of texts of hashed words; a text without words has those of the bias alone."""
        return self.pooled(self.known[words], counts)[0] @ self.out + self.shift

    def score(self, texts: list[bytes]) -> np.ndarray:
        found = [np.zeros(0), *(self.odds(*hashed_words(texts[low:high])) for low, high in chunks(texts))]
        return 1 / (1 + np.exp(-np.clip(np.concatenate(found) + self.offset, -30, 30)))

    def begin(self, words: np.ndarray, seen: np.ndarray, sizes: np.ndarray, seed: int = 5) -> None:
        """Give each of ``words`` an embedding, which says from the start to which label the word leans.

        ``seen`` counts the texts of either label that hold a word, ``sizes`` all texts of either label.
        """
        self.known[words] = np.arange(1, len(words) + 1)
        share = (seen + 0.5) / (sizes[:, None] + 1)
        self.embedding = np.zeros((len(words) + 1, DIM), np.float32)
        self.embedding[1:] = np.random.default_rng(seed).normal(0, 0.05, (len(words), DIM))
        self.embedding[1:, 0] = np.clip(np.log(share[1] / share[0]), -2, 4) / 2
        for filters in self.filters:
            filters[:, 0] = np.abs(filters[:, 0]) + 0.3
        self.shift[:] = -2
        self.weight = 0.5 * sizes.sum() / np.maximum(sizes, 1)
        self.slots = [np.full_like(x, 1e-4) for x in self.weights()]

    def weights(self) -> list[np.ndarray]:
        """What AdaGrad trains, in place."""
        return [self.embedding, self.out, *self.filters, *self.bias]

    def state(self) -> np.ndarray:
        """All numbers that training changes, as one vector."""
        return np.concatenate([x.ravel() for x in (self.shift, *self.weights(), *self.slots)])

    def resume(self, state: np.ndarray) -> None:
        """Go on from a vector that ``state`` gave, or from the mean of several."""
        for x in (self.shift, *self.weights(), *self.slots):
            x[...] = state[: x.size].reshape(x.shape)
            state = state[x.size :]

    def learn(self, texts: list[np.ndarray], labels: np.ndarray, rate: float = 0.03) -> None:
        """One step of AdaGrad on a few texts of hashed words."""
        words, counts = self.known[np.concatenate(texts)], np.array([len(t) for t in texts])
        self.training = True
        top, where = self.pooled(words, counts)
        self.training = False
        error = ((1 / (1 + np.exp(-(top @ self.out + self.shift))) - labels) * self.weight[labels] / len(labels)).astype(np.float32)
        back = error[:, None] * self.out[None]
        grads = [np.zeros_like(self.embedding), top.T @ error, *map(np.zeros_like, self.filters), *map(np.zeros_like, self.bias)]
        for i, width in enumerate(WIDTHS):
            for f in range(FILTERS):
                column = i * FILTERS + f
                used = where[:, column] >= 0
                at, g = where[used, column], back[used, column]
                grads[2 + len(WIDTHS) + i][f] = g.sum()
                for k in range(width):
                    grads[2 + i][k, :, f] = g @ self.embedding[words[at + k]]
                    np.add.at(grads[0], words[at + k], g[:, None] * self.filters[i][k, :, f])
        self.shift -= np.float32(0.3 * error.sum())
        for x, g, s in zip(self.weights(), grads, self.slots):
            s += g * g
            x -= rate * g / np.sqrt(s)


def best_cut(bins: pd.DataFrame) -> float:
    """The log-odds in the middle of the widest best split by F1, from the texts and those of label 1 in each bin; above all bins if no label is 1."""
    if not len(bins):
        return 0.0
    bins = bins.sort_values("bin", ascending=False)
    s, n, hits = (bins[c].to_numpy(np.float64) for c in ("bin", "n", "hits"))
    if not hits.any():
        return float(s[0] / BINS + 1)
    f1 = 2 * np.cumsum(hits) / (np.cumsum(n) + hits.sum())
    best, below = np.flatnonzero(f1 == f1.max()), np.append(s[1:], s[-1] - 1)
    i = best[int(np.argmax((s - below)[best]))]
    return float((s[i] + below[i]) / 2 / BINS)


def known_labels(labels: DataFrame, label: str, use: Column, id_col: str) -> DataFrame:
    """(id, _label): one label for each id where ``use`` holds; null ids and labels are left out."""
    return labels.where(use & F.col(label).isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max(label).cast("int").alias("_label"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, use: Column, rows: int, id_col: str = "doc_id", text_col: str = "text") -> pd.DataFrame:
    """At most about ``rows`` labelled texts where ``use`` holds, half of them of the rarer label if there are as many.

    Rows are chosen by a hash of their id, so reruns agree. Null ids, texts and labels are left out, and so are texts above ``SAMPLE_BYTES``.
    """
    known = known_labels(labels, label, use, id_col)
    counts = {r[0]: r[1] for r in known.groupBy("_label").count().collect()}
    half = rows // 2
    sizes = {k: min(n, max(half, rows - sum(v for o, v in counts.items() if o != k))) for k, n in counts.items()}
    rate = F.lit(0.0)
    for k, n in sizes.items():
        rate = F.when(F.col("_label") == k, min(1.0, n / counts[k])).otherwise(rate)
    known = known.where(F.pmod(F.xxhash64(id_col, F.lit(3)), F.lit(1 << 30)) < rate * (1 << 30))
    text = docs.select(F.col(id_col).alias("_id"), utf8(F.col(text_col)).alias("data")).where(F.octet_length(text_col) <= SAMPLE_BYTES)
    found = text.join(F.broadcast(known), F.col("_id") == F.col(id_col)).select("_id", "data", F.col("_label").alias("label"))
    return found.toPandas().sort_values(["_id", "data"], ignore_index=True)


def steps(rows: Iterable[tuple[int, bytes, int]]) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """The hashed words and labels of a few texts at a time."""
    texts, labels, size = [], [], 0
    for _, words, label in rows:
        if texts and (len(texts) == BATCH_TEXTS or size + len(words) // 4 > BATCH_WORDS):
            yield texts, np.array(labels)
            texts, labels, size = [], [], 0
        texts.append(np.frombuffer(words, np.int32))
        labels.append(label)
        size += len(words) // 4
    if texts:
        yield texts, np.array(labels)


@F.pandas_udf(BinaryType())
def word_buckets(data: pd.Series) -> pd.Series:
    """The hashed words of each text, four bytes each."""
    out, texts = [], data.tolist()
    for low, high in chunks(texts):
        words, counts = hashed_words(texts[low:high])
        out += [x.tobytes() for x in np.split(words.astype(np.int32), np.cumsum(counts)[:-1])]
    return pd.Series(out, dtype=object)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of either label each hashed word stands."""
    seen = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for words, label in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            seen[label, np.unique(np.frombuffer(words, np.int32))] += 1
    found = np.flatnonzero(seen.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (found, *seen[:, found])], ["word", "zeros", "ones"])


def mean_state(states: Iterable[tuple[int, np.ndarray]]) -> tuple[int, np.ndarray]:
    """(texts, state): the mean of several states, each weighted by the number of texts it was trained on."""
    total, n = np.zeros(1), 0
    for texts, state in states:
        total, n = total + texts * state.astype(np.float64), n + texts
    return n, (total / max(n, 1)).astype(np.float32)


def merge_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of the states that reach a task."""
    n, state = mean_state((texts.as_py(), np.frombuffer(own.as_py(), np.float32)) for batch in batches for texts, own in zip(*batch.columns))
    if n:
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([state.tobytes()])], ["texts", "state"])


def train(docs: DataFrame, labels: DataFrame, use: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", label: str = "toxic") -> TextCnn:
    """A classifier fitted to all labelled texts where ``use`` holds; about every fourth of them only calibrates thresholds.

    Without labelled rows of both kinds nothing can be learnt, and every score is low.
    """
    spark, model = docs.sparkSession, TextCnn()
    known = stored(known_labels(labels, label, use, id_col).toDF("_id", "label"))
    shards = 1 + known.count() // SHARD_TEXTS
    tasks = min(shards, spark.sparkContext.defaultParallelism)
    rows = docs.select(F.col(id_col).alias("_id"), utf8(F.col(text_col)).alias("data"), F.col(lang_col).alias("lang"))
    texts = join_small(rows, known, ["_id"], "inner").withColumn("order", F.xxhash64("_id", "data"))
    shard, held = F.pmod(F.shiftright("order", 8), F.lit(shards)), F.pmod("order", F.lit(4)) == 3
    with small_batches(spark):
        texts = stored(
            texts.select(shard.alias("shard"), word_buckets("data").alias("words"), "label", held.alias("held"), "lang", "order")
            .repartitionById(tasks, F.col("shard").cast("int")).sortWithinPartitions("shard", "order")
        )
        counts = {r["label"]: r["count"] for r in texts.where("not held").groupBy("label").count().collect()}
        sizes = np.array([counts.get(kind, 0) for kind in (0, 1)])
        if not sizes.all():
            model.offset = -5.0
            return model
        training = texts.where("not held").select("shard", "words", "label")
        # A word in one of LEAST_SHARE texts: there can only be so many, however many texts there are.
        common = training.mapInArrow(count_words, "word long, zeros long, ones long").groupBy("word").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"))
        common = common.where(F.col("zeros") + F.col("ones") >= max(3, int(sizes.sum()) // LEAST_SHARE)).toPandas().sort_values("word")
        model.begin(common["word"].to_numpy(np.int64), common[["zeros", "ones"]].to_numpy(np.float64).T, sizes)

        def fit(rows: Iterable[tuple[int, bytes, int]]) -> tuple[int, np.ndarray]:
            """The number of a shard's texts, and the state after one more round over them."""
            fitted, size = deepcopy(model), 0
            for words, marks in steps(rows):
                fitted.learn(words, marks)
                size += len(marks)
            return size, fitted.state()

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """The mean state of all shards of a task."""
            rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
            n, state = mean_state(fit(own) for _, own in groupby(rows, key=itemgetter(0)))
            if n:
                yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([state.tobytes()])], ["texts", "state"])

        for _ in range(ROUNDS):
            # Tasks of a second stage merge the states, so that a large cluster's don't all meet in the driver.
            states = training.mapInArrow(learn, STATE).repartition(isqrt(tasks)).mapInArrow(merge_states, STATE).collect()
            model.resume(mean_state((r["texts"], np.frombuffer(r["state"], np.float32)) for r in states)[1])
        calibrate(model, texts.where("held"))
    return model


def calibrate(model: TextCnn, texts: DataFrame) -> None:
    """Choose the common threshold from all the texts given, and one for each language with enough of them of both kinds."""

    @F.pandas_udf("long")
    def binned(data: pd.Series) -> pd.Series:
        odds = [model.odds(np.concatenate(own), np.array([len(t) for t in own])) for own, _ in steps((0, words, 0) for words in data)]
        return pd.Series(np.round(np.clip(np.concatenate([np.zeros(0), *odds]), -50, 50) * BINS).astype(np.int64))

    def language_cut(bins: pd.DataFrame) -> pd.DataFrame:
        enough = min(bins["hits"].sum(), (bins["n"] - bins["hits"]).sum()) >= 10
        return pd.DataFrame({"lang": bins["lang"][:1], "cut": best_cut(bins)})[: int(enough)]

    bins = stored(texts.select("lang", "label", binned("words").alias("bin")).groupBy("lang", "bin").agg(F.count("*").alias("n"), F.sum("label").alias("hits")))
    model.offset = float(np.log(CUT / (1 - CUT)) - best_cut(bins.groupBy("bin").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")).toPandas()))
    cuts = bins.where("lang is not null").groupBy("lang").applyInPandas(language_cut, "lang string, cut double").collect()
    model.thresholds = {r["lang"]: float(1 / (1 + np.exp(-r["cut"] - model.offset))) for r in cuts}


def toxicity(model: TextCnn, text: Column) -> Column:
    """The score of a text, from 0 to 1; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(data: pd.Series) -> pd.Series:
        return pd.Series(model.score(data.tolist()))

    return score(utf8(text))


def is_toxic(model: TextCnn, score: Column, lang: Column) -> Column:
    """Whether a score reaches the threshold of the text's language, or the common one where that has none."""
    cut = F.lit(CUT)
    for language, own in sorted(model.thresholds.items()):
        cut = F.when(lang == language, own).otherwise(cut)
    return score >= cut
