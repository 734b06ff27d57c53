"""Finding benchmark passages in training documents.

Every window of ten consecutive words of a benchmark item goes into a hash
set that each task holds in memory; the windows of every document are looked up
in it and hits are verified word by word. An item shorter than a window is one
window of its own length. The set is built from blocks of the benchmark of
bounded size, one pass over the documents for each block, so it never outgrows
a task.

Defined results: null and empty texts have no words and no hits; repeated
items are reported once; an item without words or without an id is never
named, though its words still count as hit; an empty benchmark hits nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.storage import saved, unused_name
from basketflow.llm.words import split_words
from basketflow.sources.tables import read_table

WINDOW = 10
# Bytes of benchmark text whose windows one task holds at a time: about 12
# million windows of 16 bytes for ordinary words.
BLOCK_BYTES = 64 << 20

OVERLAP = "n_words long, n_hit long, starts array<long>, ends array<long>, items array<string>"


class WindowSet:
    """Windows of benchmark items, keyed by a rolling hash of their words."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        words = [split_words(text) for _, text in items]
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        self.names = [name for name, _ in items]
        self.codes = np.array(
            [self.numbers.setdefault(w, len(self.numbers) + 1) for item in words for w in item], dtype=np.int64
        )
        self.first = np.cumsum(lengths) - lengths
        # Odd random numbers give each word its value; number 0 is any other word.
        self.values = np.random.default_rng(11).integers(1, 1 << 62, len(self.numbers) + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.tables = {}
        spans = np.minimum(lengths, window)
        for span in np.unique(spans[spans > 0]).tolist():
            own = np.flatnonzero(spans == span)
            starts = np.concatenate([np.arange(self.first[i], self.first[i] + lengths[i] - span + 1) for i in own])
            owners = np.repeat(own, lengths[own] - span + 1)
            hashes = self._rolling(self.codes, span)[starts]
            order = np.lexsort((owners, hashes))
            hashes, starts, owners = hashes[order], starts[order], owners[order]
            # An item that repeats a window holds it once.
            twins = 1 + np.flatnonzero((hashes[1:] == hashes[:-1]) & (owners[1:] == owners[:-1]))
            kept = np.ones(len(hashes), bool)
            kept[twins] = ~self._equal(starts[twins], starts[twins - 1], span)
            self.tables[span] = hashes[kept], starts[kept]

    def _equal(self, left: np.ndarray, right: np.ndarray, span: int) -> np.ndarray:
        """Whether the windows that start at ``left`` and ``right`` have the same words."""
        same = np.ones(len(left), bool)
        for j in range(span):
            same &= self.codes[left + j] == self.codes[right + j]
        return same

    def _rolling(self, codes: np.ndarray, span: int) -> np.ndarray:
        values, total = self.values[codes], np.zeros(max(0, len(codes) - span + 1), np.uint64)
        for j in range(span):
            total = total * np.uint64(0x9E3779B97F4A7C15) + values[j : len(total) + j]
        return total

    def find(self, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, hit word ranges (end exclusive) and ids of the items hit."""
        words = split_words(text)
        get = self.numbers.get
        codes = np.array([get(w, 0) for w in words], dtype=np.int64)
        ranges, items = [], set()
        known: dict[bytes, bool] = {}
        for span, (hashes, starts) in self.tables.items():
            found = self._rolling(codes, span)
            left = np.searchsorted(hashes, found)
            near = np.flatnonzero(hashes[np.minimum(left, len(hashes) - 1)] == found)
            right = np.searchsorted(hashes, found[near], side="right")
            for at, a, b in zip(near.tolist(), left[near].tolist(), right.tolist()):
                # A text that repeats a window looks for its items once.
                window = codes[at : at + span].tobytes()
                if window not in known:
                    places = starts[a:b]
                    same = (self.codes[places[:, None] + np.arange(span)] == codes[at : at + span]).all(axis=1)
                    known[window] = bool(same.any())
                    owners = np.searchsorted(self.first, places[same], side="right") - 1
                    items.update(self.names[i] for i in np.unique(owners) if self.names[i] is not None)
                if known[window]:
                    ranges.append((at, at + span))
        return len(words), ranges, items


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _overlap_with(windows: WindowSet, spark: SparkSession):
    """A column function of the text and the overlap found so far."""
    shared = spark.sparkContext.broadcast(windows)

    @F.pandas_udf(OVERLAP)
    def overlap(parts: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        for texts, before in parts:
            rows = []
            for text, starts, ends, named in zip(texts, before["starts"], before["ends"], before["items"]):
                n, ranges, items = shared.value.find(text)
                ranges = _merged(ranges + list(zip(starts, ends)))
                rows.append((
                    n, sum(b - a for a, b in ranges), [a for a, _ in ranges], [b for _, b in ranges], sorted(items.union(named))
                ))
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "starts", "ends", "items"])

    return overlap


def find_overlaps(docs: DataFrame, benchmark: DataFrame, name: str, window: int = WINDOW,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a struct column ``name``: words, hit words, hit ranges and hit items.

    ``benchmark`` has ``item_id`` and ``text``. Repeated items are read once.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    nothing = F.struct(*[F.lit(None).cast("long").alias(c) for c in ("n_words", "n_hit")],
                       *[F.array().cast(t).alias(c) for c, t in (("starts", "array<long>"), ("ends", "array<long>"), ("items", "array<string>"))])
    out = docs.withColumn(name, nothing)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        windows = WindowSet([tuple(r) for r in own.collect()], window)
        out = out.withColumn(name, _overlap_with(windows, spark)(F.col("text"), F.col(name)))
        if block + 1 < blocks:
            out = saved(out, "overlaps")
    return out


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, columns unchanged."""
    name = unused_name(docs, "overlap")
    return find_overlaps(docs, benchmark, name).where(F.col(f"{name}.n_hit") == 0).select(*docs.columns)


def _digest(items: Column) -> Column:
    return F.sha2(F.array_join(items, ","), 256)


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its words, how many a benchmark window covers, and which items hit."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_overlaps(docs, read_table(spark, folder, "benchmark"), "overlap").select("doc_id", "overlap.*")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _digest(F.col("items")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "items",
    )
