"""Quality scores from supervised subword embeddings, trained in numpy.

Each word of a text is the mean of learned vectors: one for the word and one
for each of its character n-grams, found by hash. The document is the mean of
its words, and a softmax layer turns it into the chance of either label. All
vectors are learned together by stochastic gradient descent on a bounded
sample of labelled documents. Words keep their case and punctuation, as junk
often shows there, and a word that repeats the one before it also counts as the
pair "ditto", whatever the word is.

Defined results: a null or empty text is scored as a text without words;
repeated rows are scored alike; without usable labels of both classes every
score is 1, so nothing is judged bad.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.storage import bounded_rows
from basketflow.sources.tables import read_table

BUCKETS = 1 << 17
DIMENSIONS = 16
NGRAMS = (2, 3, 4)
# Longer words, such as encoded data, are cut into parts of this length.
WORD_CHARS = 40
# Characters of the texts that are scored together.
PORTION_CHARS = 2_000_000
# A score from here on means good quality.
GOOD = 0.7
# The row of the embedding table that stands for a repeated word.
DITTO = 0


def word_rows(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the embedding table for words and their character n-grams, and the word each row belongs to."""
    codes = np.frombuffer("".join([f"<{w}>" for w in words]).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    word, ends = np.repeat(np.arange(len(words)), lengths), np.repeat(np.cumsum(lengths), lengths)
    whole = [zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in words]
    hashes, owners = [np.array(whole, np.uint32)], [np.arange(len(words))]
    for n in NGRAMS:
        count = max(0, len(codes) - n + 1)
        hashed = np.full(count, n, np.uint32)
        for j in range(n):
            hashed = (hashed ^ codes[j : count + j]) * np.uint32(0x9E3779B1)
            hashed ^= hashed >> np.uint32(15)
        inside = np.arange(count) + n <= ends[:count]
        hashes.append(hashed[inside])
        owners.append(word[:count][inside])
    return 1 + np.concatenate(hashes).astype(np.int64) % (BUCKETS - 1), np.concatenate(owners)


def split_text(text: str | None) -> list[str]:
    """Words of the whole text, very long ones in parts."""
    words = (text or "").split()
    if words and max(map(len, words)) > WORD_CHARS:
        words = [w[i : i + WORD_CHARS] for w in words for i in range(0, len(w), WORD_CHARS)]
    return words or [""]


@dataclass
class QualityModel:
    """Embeddings of pieces and the softmax layer; ``shift`` calibrates the score."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    shift: float = 0.0


class Scorer:
    """Scores texts, keeping how far each word already met speaks for good quality."""

    def __init__(self, model: QualityModel, limit: int = 500_000):
        # With a softmax over two labels only the difference of their logits matters.
        self.pieces = model.embeddings @ (model.weights[:, 1] - model.weights[:, 0])
        self.offset = float(model.bias[1] - model.bias[0]) + model.shift
        self.evidence: dict[str, float] = {}
        self.limit = limit

    def logits(self, texts: Iterable) -> np.ndarray:
        split = [split_text(t) for t in texts]
        if len(self.evidence) > self.limit:
            self.evidence.clear()
        new = list(set().union(*split) - self.evidence.keys())
        if new:
            rows, word = word_rows(new)
            self.evidence.update(zip(new, (np.bincount(word, self.pieces[rows]) / np.bincount(word)).tolist()))
        ditto, known = float(self.pieces[DITTO]), self.evidence.__getitem__
        return self.offset + np.array(
            [(sum(map(known, words)) + ditto * sum(map(eq, words, words[1:]))) / len(words) for words in split]
        )

    def __call__(self, texts: Iterable) -> np.ndarray:
        """Calibrated score of each text, from 0 to 1."""
        return 1 / (1 + np.exp(-np.clip(self.logits(texts), -40, 40)))


def _document_pieces(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the embedding table that make up a document, and the weight of each."""
    words = split_text(text)
    counts = Counter(words)
    rows, word = word_rows(list(counts))
    weights = (np.array(list(counts.values())) / np.bincount(word))[word]
    unique, place = np.unique(np.append(rows, DITTO), return_inverse=True)
    total = np.bincount(place, np.append(weights, sum(map(eq, words, words[1:]))))
    return unique, (total / len(words)).astype(np.float32)


def fit_quality(texts: list, labels: np.ndarray, epochs: int = 5, rate: float = 2.0, seed: int = 11) -> QualityModel | None:
    """Train on nine tenths of the rows, one document at a time; calibrate on the rest.

    Returns None unless both labels have at least two rows.
    """
    labels = np.asarray(labels, dtype=np.int64)
    if min((labels == 1).sum(), (labels == 0).sum()) < 2:
        return None
    rng = np.random.default_rng(seed)
    order = np.concatenate([rng.permutation(np.flatnonzero(labels == y)) for y in (0, 1)])
    held, train = order[::10], np.delete(order, np.s_[::10])
    model = QualityModel(
        rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32),
        np.zeros((DIMENSIONS, 2), np.float32),
        np.zeros(2, np.float32),
    )
    documents = {i: _document_pieces(texts[i]) for i in train}
    # Both labels weigh the same in training, however rare one of them is.
    cost = 0.5 * len(train) / np.bincount(labels[train], minlength=2)
    steps, done = epochs * len(train), 0
    for _ in range(epochs):
        for i in rng.permutation(train):
            step = rate * (1 - done / steps) * cost[labels[i]]
            done += 1
            rows, weights = documents[i]
            vector = weights @ model.embeddings[rows]
            z = vector @ model.weights + model.bias
            chance = np.exp(z - z.max())
            error = chance / chance.sum()
            error[labels[i]] -= 1
            back = model.weights @ error
            model.weights -= min(step, 0.5) * np.outer(vector, error)
            model.bias -= min(step, 0.5) * 0.1 * error
            model.embeddings[rows] -= step * np.outer(weights, back)
    _calibrate(model, [texts[i] for i in held], labels[held])
    return model


def _calibrate(model: QualityModel, texts: list, labels: np.ndarray) -> None:
    """Shift the logits so that the cut with the fewest errors scores ``GOOD``."""
    z = Scorer(model).logits(texts)
    order = np.argsort(z, kind="stable")
    z, y = z[order], labels[order]
    errors = np.concatenate([[0], np.cumsum(y == 1)]) + np.concatenate([np.cumsum((y == 0)[::-1])[::-1], [0]])
    edges = np.concatenate([[z[0] - 1], (z[1:] + z[:-1]) / 2, [z[-1] + 1]])
    best = edges[errors == errors.min()]
    model.shift = float(np.log(GOOD / (1 - GOOD)) - best[len(best) // 2])


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: CRC-32 of its id, as text, leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame, sample: int = 4000, sample_chars: int = 10_000_000) -> QualityModel | None:
    """Fit a model on labelled documents that are not held out.

    At most ``sample`` documents with ``sample_chars`` characters in all are
    used: the first ones in the order of a hash of the id, so the model does
    not depend on how the tables are stored. A document with several labels
    counts as good only if all of them say so.
    """
    marks = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    rows = bounded_rows(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(marks), "doc_id")
        .orderBy(F.xxhash64("doc_id", "text"))
        .limit(sample),
        sample_chars,
    )
    return fit_quality([r["text"] for r in rows], np.array([r["quality"] for r in rows], dtype=np.int64))


def quality_score(model: QualityModel | None, text: str = "text") -> Column:
    """Score of the text column, from 0 (junk) to 1 (good); it sees nothing but the text."""
    if model is None:
        return F.lit(1.0)
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(shared.value)
        for part in texts:
            # A portion of texts ends where its characters pass the next multiple of the limit.
            portion = part.str.len().fillna(0).cumsum() // PORTION_CHARS
            yield pd.concat([pd.Series(scorer(texts)) for _, texts in part.groupby(portion)] or [pd.Series(dtype="float64")])

    return score(text)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; say which ones were held out of training."""
    docs = read_table(spark, folder, "documents")
    model = train_on_labels(docs, read_table(spark, folder, "labels"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD).cast("int")
    )
