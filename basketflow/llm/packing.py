"""Best-fit packing of documents into training sequences of fixed length.

A sequence (bin) never holds two documents of one duplicate group, nor of one
source, so no sequence repeats itself or speaks with one voice. Where one
source is so large that this leaves sequences half empty, ``split_sources``
deals it into parts that count as sources of their own. Open bins are
kept in the order of their free space, each with a bitmap of its sources and
one of its duplicate groups. A document goes to the tightest bin that it fits
and does not conflict with: the search starts at the smallest sufficient space
and moves on to the next larger until a compatible bin is found.

Documents are dealt at random into groups of bounded size that are packed
independently, so packing scales out and the unused space of the last bins of
a group stays small. A text longer than a bin is cut into pieces.

Defined results: null texts count as empty; empty texts take no space but
still get a place; null sources never conflict; repeated rows are packed in
different bins.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.sources.tables import read_table

CAPACITY = 8192
GROUP_PIECES = 4096


def _parts(sources: list, bins: int) -> list:
    """Each piece's source with the number of its part; a part has half as many pieces as there are bins at most."""
    counts, seen = Counter(sources), Counter()
    parts = []
    for source in sources:
        number = -(-2 * counts[source] // bins)
        parts.append(None if source is None else (source, seen[source] % number))
        seen[source] += 1
    return parts


def pack(sizes: list[int], sources: list, clusters: list, capacity: int, split_sources: bool = False) -> list[tuple[int, int]]:
    """Bin and offset of each piece; larger pieces are placed first.

    Two pieces that share a source or a cluster never share a bin; ``None``
    shares nothing. ``split_sources`` lets a bin hold one piece of each part
    of a large source.
    """
    if split_sources:
        sources = _parts(sources, max(1, -(-sum(sizes) // capacity)))
    bits: dict = {None: 0}
    source_bits = [bits.setdefault(s, 1 << (len(bits) - 1)) for s in sources]
    bits = {None: 0}
    cluster_bits = [bits.setdefault(c, 1 << (len(bits) - 1)) for c in clusters]
    free: list[tuple[int, int]] = []  # (free space, bin), tightest first
    held_sources: list[int] = []
    held_clusters: list[int] = []
    placed = [(0, 0)] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at = bisect_left(free, (sizes[i], -1))
        while at < len(free) and (held_sources[free[at][1]] & source_bits[i] or held_clusters[free[at][1]] & cluster_bits[i]):
            at += 1
        if at < len(free):
            space, number = free.pop(at)
        else:
            space, number = capacity, len(held_sources)
            held_sources.append(0)
            held_clusters.append(0)
        placed[i] = number, capacity - space
        held_sources[number] |= source_bits[i]
        held_clusters[number] |= cluster_bits[i]
        insort(free, (space - sizes[i], number))
    return placed


def pack_documents(docs: DataFrame, cluster: str | None = None, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES,
                   split_sources: bool = False) -> DataFrame:
    """Pack every document into bins of ``capacity`` characters.

    ``cluster`` names the column of duplicate groups; without it, texts that
    are equal but for letter case and white space form a group. Returns one row
    for each piece: ``bin_id``, ``offset`` in the bin, ``doc_id``, ``source``,
    ``start`` in the document, ``size`` and ``text``.
    """
    text = F.coalesce("text", F.lit(""))
    plain = F.xxhash64(F.lower(F.regexp_replace(F.trim(text), r"\s+", " ")))
    cuts = F.sequence(F.lit(0), F.greatest(F.length("text") - 1, F.lit(0)), F.lit(capacity))
    pieces = (
        docs.select(
            "doc_id", (F.col("source").cast("string") if "source" in docs.columns else F.lit(None).cast("string")).alias("source"),
            text.alias("text"), (F.col(cluster).cast("string") if cluster else plain.cast("string")).alias("cluster"),
            F.monotonically_increasing_id().alias("row"),
        )
        .select("*", F.explode(cuts).alias("start"))
        .withColumns({"text": F.substring("text", F.col("start") + 1, F.lit(capacity)), "start": F.col("start").cast("long")})
        .withColumn("size", F.length("text").cast("long"))
    )
    count = docs.agg(F.sum(1 + F.floor(F.coalesce(F.length("text"), F.lit(0)) / capacity))).first()[0] or 0
    groups = 1 + count // group_pieces

    def pack_group(rows: pa.Table) -> pa.Table:
        # Plain Python orders the pieces: Arrow's own sort uses a thread pool,
        # which can stall in a worker that has a single thread.
        columns = {c: rows[c].to_pylist() for c in ("row", "start", "size", "source", "cluster")}
        order = sorted(range(len(rows)), key=lambda i: (columns["row"][i], columns["start"][i]))
        sizes, sources, clusters = ([columns[c][i] for i in order] for c in ("size", "source", "cluster"))
        placed = [(0, 0)] * len(rows)
        for i, place in zip(order, pack(sizes, sources, clusters, capacity, split_sources)):
            placed[i] = place
        group = rows["group"][0].as_py() << 32
        return pa.table({
            "bin_id": pa.array([group + b for b, _ in placed], pa.int64()), "offset": pa.array([o for _, o in placed], pa.int64()),
            "doc_id": rows["doc_id"], "source": rows["source"], "start": rows["start"], "size": rows["size"], "text": rows["text"],
        })

    return (
        pieces.withColumn("group", F.pmod(F.xxhash64("row", "start"), F.lit(groups)))
        .groupBy("group")
        .applyInArrow(pack_group, "bin_id long, offset long, doc_id long, source string, start long, size long, text string")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 8,192 characters."""
    return pack_documents(read_table(spark, folder, "documents"), split_sources=True)
