"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint has a bit set where more than half of a text's word shingles
have it set in their 64-bit hash. Two fingerprints that differ in few bits
must agree in whole blocks of bits, so fingerprints are joined on every
choice of blocks that a close pair is bound to share, and the bit distance is
then checked. Exact copies share one fingerprint and enter the join once.

Defined results: null and empty texts have fingerprint 0 and are linked like
any other; a text with fewer words than a shingle is one shingle; repeated
rows belong to one group; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.components import connected_components
from basketflow.llm.storage import saved, unused_name
from basketflow.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of the white-space separated, lower-cased words of ``text``."""
    words = text.encode("utf-8").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    # Where each word starts in the joined text; a shingle is then one slice.
    edges = np.cumsum([0] + [len(w) + 1 for w in words]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a : b - 1], 42) for a, b in zip(edges, edges[min(shingle_words, len(words)) :])]
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        part = np.array(hashes[i : i + 65536], dtype="<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of the text column as a long."""

    @F.pandas_udf("long")
    def compute(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([simhash(t, shingle_words) for t in part.tolist()], dtype="int64")

    return compute(text)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def close_pairs(prints: DataFrame, max_distance: int = MAX_DISTANCE, spare_blocks: int = 3) -> DataFrame:
    """Pairs ``a < b`` of the distinct longs in ``prints.fingerprint`` within ``max_distance`` bits.

    The 64 bits are cut into ``max_distance + spare_blocks`` blocks; a close
    pair agrees in at least ``spare_blocks`` of them. A pair that agrees in
    more is reported only for the first blocks it shares, so once.
    """
    count = max_distance + spare_blocks
    edges = [64 * i // count for i in range(count + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    keys = F.array(*[
        F.struct(
            F.lit(number).alias("choice"),
            F.lit(chosen[-1]).alias("last"),
            F.col("fingerprint").bitwiseAND(F.lit(_signed(sum(masks[i] for i in chosen)))).alias("bits"),
        )
        for number, chosen in enumerate(combinations(range(count), spare_blocks))
    ])
    one = prints.select("fingerprint", F.inline(keys))
    left = one.select(F.col("fingerprint").alias("a"), "choice", "bits", "last")
    right = one.select(F.col("fingerprint").alias("b"), "choice", "bits")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    shared = sum(
        F.when((F.lit(i) <= F.col("last")) & (differing.bitwiseAND(F.lit(_signed(m))) == 0), 1).otherwise(0)
        for i, m in enumerate(masks)
    )
    # The planner takes the keys for as small as the fingerprints that they were made from, and
    # would gather them in one place; a merge join keeps them spread over the tasks.
    l, r = left.alias("l"), right.hint("merge").alias("r")
    return l.join(
        r,
        (F.col("l.choice") == F.col("r.choice")) & (F.col("l.bits") == F.col("r.bits")) & (F.col("a") < F.col("b"))
        & (F.bit_count(differing) <= max_distance) & (shared == spare_blocks),
    ).select("a", "b")


def duplicate_groups(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Map each distinct ``fingerprint`` to the ``root`` fingerprint of its group."""
    distinct = prints.select("fingerprint").distinct()
    groups = connected_components(close_pairs(distinct, max_distance)).hint("merge")
    return distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root")
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Keep one document of each group: the one with the smallest ``doc_id``.

    Of repeated rows with that id, any one stays. A group whose ids are all
    null also keeps one row. The columns are those of ``docs``.
    """
    row, mark = unused_name(docs, "row_number"), unused_name(docs, "fingerprint")
    rows = saved(docs.withColumn(row, F.monotonically_increasing_id()).withColumn(mark, fingerprint("text", shingle_words)), "documents")
    marks = rows.select("doc_id", F.col(row).alias("row"), F.col(mark).alias("fingerprint"))
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("best")
    # Copies are reduced to one row per fingerprint before groups are formed.
    first = marks.groupBy("fingerprint").agg(best)
    keep = (
        first.join(duplicate_groups(marks, max_distance).hint("merge"), "fingerprint")
        .groupBy("root").agg(F.min("best").alias("best"))
        .select(F.col("best.row").alias(row))
    )
    return rows.join(keep, row, "left_semi").select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest ``doc_id`` of its near-duplicate group.

    The joined tables have about a row for each document, so merge joins keep
    them spread over the tasks; the planner would gather them in the driver.
    """
    docs = read_table(spark, folder, "documents")
    marks = saved(docs.select("doc_id", fingerprint().alias("fingerprint")), "fingerprints")
    lowest = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    groups = saved(lowest.join(duplicate_groups(marks).hint("merge"), "fingerprint"), "groups")
    named = groups.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    members = groups.select("fingerprint", "root").join(named.hint("merge"), "root").select("fingerprint", "component_id")
    return marks.join(members.hint("merge"), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
