"""Toxicity scores from a convolutional text classifier trained in numpy.

A word's vector is the sum of hashed embeddings of the word and of its first
letters, so inflected forms of an insult share most of their vector. Filters
of several widths slide over the words of the whole text, each filter keeps its
strongest response (max pooling), and a logistic layer turns the responses
into a score. The classifier is fitted on a bounded sample of labelled
documents; a part of that sample is held back to calibrate the score and to
choose a rejection threshold for each language.

Defined results: a null or empty text is scored as a text without words;
repeated rows are scored alike; without usable labels of both classes every
score is 0 and nothing is rejected.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.words import split_words
from basketflow.sources.tables import read_table

WIDTHS = (1, 2, 3)
PREFIXES = (3, 4, 5, 6)
FILTERS = 8
DIMENSIONS = 12
BUCKETS = 1 << 16
PAD = max(WIDTHS) - 1


def word_pieces(words: Iterable[bytes]) -> np.ndarray:
    """Rows of the embedding table that make up each word: the word and its first letters."""
    crc = zlib.crc32
    return np.array([[crc(w) % BUCKETS] + [crc(w[:n], n) % BUCKETS for n in PREFIXES] for w in words], dtype=np.int64)


def word_numbers(texts: list, vocabulary: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Words of all texts as numbers, and where each text starts; number 0 separates texts.

    Words that ``vocabulary`` lacks are added to it.
    """
    ids, starts, number = [], [], vocabulary.setdefault
    for text in texts:
        starts.append(len(ids))
        ids.extend([number(w, len(vocabulary)) for w in split_words(text)])
        ids.extend([0] * PAD)
    ids.extend([0] * PAD)
    return np.array(ids, dtype=np.int64), np.array(starts, dtype=np.int64)


class Batch:
    """Words of several texts as indices into a table of hashed word pieces."""

    def __init__(self, texts: list):
        vocabulary: dict[bytes, int] = {b"": 0}
        self.ids, self.starts = word_numbers(texts, vocabulary)
        self.pieces = word_pieces(vocabulary)


@dataclass
class TextClassifier:
    """Weights of the classifier; ``scale`` and ``shift`` calibrate its logit."""

    embeddings: np.ndarray
    filters: dict[int, np.ndarray]
    biases: dict[int, np.ndarray]
    weights: np.ndarray
    bias: float = 0.0
    scale: float = 1.0
    shift: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def initial(cls, seed: int) -> TextClassifier:
        rng = np.random.default_rng(seed)
        normal = lambda spread, *shape: rng.normal(0, spread, shape).astype(np.float32)
        return cls(
            normal(0.1, BUCKETS, DIMENSIONS),
            {w: normal(0.3, w, DIMENSIONS, FILTERS) for w in WIDTHS},
            {w: np.zeros(FILTERS, np.float32) for w in WIDTHS},
            normal(0.3, len(WIDTHS) * FILTERS),
        )

    def responses(self, batch: Batch) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Word vectors, and each width's filter responses at every word."""
        vectors = self.embeddings[batch.pieces].sum(axis=1)
        vectors[0] = 0
        n = len(batch.ids) - PAD
        found = {}
        for w in WIDTHS:
            total = np.repeat(self.biases[w][None], n, axis=0)
            for j in range(w):
                total += (vectors @ self.filters[w][j])[batch.ids[j : n + j]]
            found[w] = total
        return vectors, found

    def logits(self, batch: Batch) -> np.ndarray:
        _, found = self.responses(batch)
        pooled = np.hstack([np.maximum.reduceat(found[w], batch.starts, axis=0) for w in WIDTHS])
        return np.maximum(pooled, 0) @ self.weights + self.bias


class Scorer:
    """Scores texts, keeping the filter responses of words already met.

    Most words of a text have been seen before, so a word is hashed and passed
    through the filters once. The store starts afresh beyond ``limit`` words.
    """

    def __init__(self, model: TextClassifier, limit: int = 300_000):
        self.model, self.limit = model, limit
        self.projection = np.concatenate([model.filters[w][j] for w in WIDTHS for j in range(w)], axis=1)
        self._forget()

    def _forget(self) -> None:
        self.words: dict[bytes, int] = {b"": 0}
        self.known = np.zeros((1 << 14, self.projection.shape[1]), np.float32)

    def _learn(self, new: list[bytes], first: int) -> None:
        while first + len(new) > len(self.known):
            self.known = np.concatenate([self.known, np.zeros_like(self.known)])
        self.known[first : first + len(new)] = self.model.embeddings[word_pieces(new)].sum(axis=1) @ self.projection

    def __call__(self, texts: list) -> np.ndarray:
        """Calibrated score of each text, from 0 to 1."""
        if not len(texts):
            return np.zeros(0)
        if len(self.words) > self.limit:
            self._forget()
        first = len(self.words)
        ids, starts = word_numbers(texts, self.words)
        if len(self.words) > first:
            self._learn(list(islice(self.words, first, None)), first)
        n, pooled, column = len(ids) - PAD, [], 0
        for w in WIDTHS:
            total = np.repeat(self.model.biases[w][None], n, axis=0)
            for j in range(w):
                total += self.known[ids[j : n + j], column : column + FILTERS]
                column += FILTERS
            pooled.append(np.maximum.reduceat(total, starts, axis=0))
        z = np.maximum(np.hstack(pooled), 0) @ self.model.weights + self.model.bias
        return 1 / (1 + np.exp(-np.clip(z.astype(np.float64) * self.model.scale + self.model.shift, -40, 40)))


def _step(model: TextClassifier, batch: Batch, labels: np.ndarray, cost: np.ndarray, sums: dict, rate: float) -> None:
    """One gradient step (Adagrad) on a batch; only the pooled positions carry gradient."""
    vectors, found = model.responses(batch)
    ends = np.append(batch.starts[1:], len(batch.ids) - PAD)
    at = {w: np.array([a + found[w][a:b].argmax(axis=0) for a, b in zip(batch.starts, ends)]) for w in WIDTHS}
    top = np.hstack([np.take_along_axis(found[w], at[w], axis=0) for w in WIDTHS])
    z = np.maximum(top, 0) @ model.weights + model.bias
    error = ((1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels) * cost / len(labels)).astype(np.float32)
    back = error[:, None] * model.weights * (top > 0)

    def update(name, values, gradient, rows=slice(None)):
        sums[name][rows] += gradient**2
        values[rows] -= rate * gradient / np.sqrt(sums[name][rows] + 1e-8)

    by_word = np.zeros_like(vectors)
    changes = []
    for k, w in enumerate(WIDTHS):
        g = back[:, k * FILTERS : (k + 1) * FILTERS]
        slope = np.empty_like(model.filters[w])
        for j in range(w):
            words = batch.ids[at[w] + j]
            slope[j] = np.einsum("nf,nfd->df", g, vectors[words])
            np.add.at(by_word, words, g[:, :, None] * model.filters[w][j].T)
        changes.append((w, slope, g.sum(axis=0)))
    update("weights", model.weights, error @ np.maximum(top, 0))
    model.bias -= rate * float(error.sum())
    for w, slope, bias in changes:
        update(("filters", w), model.filters[w], slope)
        update(("biases", w), model.biases[w], bias)
    by_word[0] = 0
    touched = np.flatnonzero(np.abs(by_word).sum(axis=1))
    rows, place = np.unique(batch.pieces[touched], return_inverse=True)
    gradient = np.zeros((len(rows), DIMENSIONS), np.float32)
    np.add.at(gradient, place.reshape(len(touched), -1), by_word[touched][:, None])
    update("embeddings", model.embeddings, gradient, rows)


def fit_classifier(texts: list, labels: np.ndarray, languages: list, epochs: int = 12, seed: int = 7,
                   batch_size: int = 64, rate: float = 0.1) -> TextClassifier | None:
    """Train on four fifths of the rows; calibrate the score and the thresholds on the rest.

    Returns None unless both classes have at least two rows.
    """
    labels = np.asarray(labels, dtype=np.float32)
    if min((labels == 1).sum(), (labels == 0).sum()) < 2:
        return None
    rng = np.random.default_rng(seed)
    order = np.concatenate([rng.permutation(np.flatnonzero(labels == y)) for y in (0, 1)])
    held = order[::5]
    train = rng.permutation(np.setdiff1d(order, held))
    # Both classes weigh the same in training, however rare one of them is.
    share = labels[train].mean()
    cost = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    model = TextClassifier.initial(seed)
    sums = {"embeddings": np.zeros_like(model.embeddings), "weights": np.zeros_like(model.weights)}
    for w in WIDTHS:
        sums["filters", w], sums["biases", w] = np.zeros_like(model.filters[w]), np.zeros_like(model.biases[w])
    batches = [
        (Batch([texts[i] for i in rows]), labels[rows], cost[rows])
        for rows in np.array_split(train, max(1, len(train) // batch_size))
    ]
    for _ in range(epochs):
        for k in rng.permutation(len(batches)):
            _step(model, *batches[k], sums, rate)
    z = np.concatenate([model.logits(Batch([texts[i] for i in rows])) for rows in np.array_split(held, max(1, len(held) // 256))])
    _calibrate(model, z.astype(np.float64), labels[held], [languages[i] for i in held])
    return model


def _best_cut(z: np.ndarray, y: np.ndarray) -> float:
    """The logit cut with the fewest errors, midway between the rows beside it."""
    order = np.argsort(z, kind="stable")
    z, y = z[order], y[order]
    errors = np.concatenate([[0], np.cumsum(y == 1)]) + np.concatenate([np.cumsum((y == 0)[::-1])[::-1], [0]])
    edges = np.concatenate([[z[0] - 1], (z[1:] + z[:-1]) / 2, [z[-1] + 1]])
    best = np.flatnonzero(errors == errors.min())
    return float(edges[best[len(best) // 2]])


def _calibrate(model: TextClassifier, z: np.ndarray, y: np.ndarray, languages: list) -> None:
    """Centre the score on the overall cut; give each language with both classes its own threshold."""
    model.scale = 1.0
    model.shift = -_best_cut(z, y)
    tags = np.array([str(x) for x in languages])
    for tag in np.unique(tags):
        own = tags == tag
        if min((y[own] == 1).sum(), (y[own] == 0).sum()) >= 10:
            cut = _best_cut(z[own], y[own]) + model.shift
            model.thresholds[str(tag)] = float(1 / (1 + np.exp(-np.clip(cut, -30, 30))))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: CRC-32 of its id, as text, is a multiple of 5."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> TextClassifier | None:
    """Fit a classifier on at most ``sample`` labelled documents that are not held out.

    The sample is the first rows in the order of a hash of the id, so it does
    not depend on how the tables are stored. Labels other than 0 and 1 and
    null ids are left out; a document with several labels counts as toxic if
    one of them says so.
    """
    marks = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    language = F.col("lang") if "lang" in docs.columns else F.lit(None)
    rows = (
        docs.select("doc_id", "text", language.cast("string").alias("lang"))
        .join(F.broadcast(marks), "doc_id")
        .orderBy(F.xxhash64("doc_id", "text"))
        .limit(sample)
        .toPandas()
    )
    return fit_classifier(rows["text"].tolist(), rows["toxic"].to_numpy(), rows["lang"].tolist())


def toxicity_score(model: TextClassifier | None, text: str = "text") -> Column:
    """Score of the text column, from 0 to 1; it sees nothing but the text."""
    if model is None:
        return F.lit(0.0)
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(shared.value)
        for part in texts:
            rows = part.tolist()
            yield pd.Series(np.concatenate([np.zeros(0), *(scorer(rows[i : i + 200]) for i in range(0, len(rows), 200))]))

    return score(text)


def rejection_threshold(model: TextClassifier | None, docs: DataFrame) -> Column:
    """The threshold of each document's language; 0.5 for languages that the labels do not cover."""
    limit = F.lit(0.5)
    if model is not None and "lang" in docs.columns:
        for tag, cut in sorted(model.thresholds.items()):
            limit = F.when(F.col("lang") == tag, cut).otherwise(limit)
    return limit


def remove_toxic(docs: DataFrame, model: TextClassifier | None) -> DataFrame:
    """The documents whose score is below the threshold of their language, columns unchanged."""
    return docs.where(toxicity_score(model) < rejection_threshold(model, docs))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; say which ones were held out of training."""
    docs = read_table(spark, folder, "documents")
    model = train_on_labels(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", "lang", toxicity_score(model).alias("score"))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        (F.col("score") >= rejection_threshold(model, scored)).alias("rejected"),
    )
