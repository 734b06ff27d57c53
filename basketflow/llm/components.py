"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.storage import saved


def _lowest(edges: DataFrame) -> DataFrame:
    """For each ``u`` the smaller of ``u`` and its lowest neighbour."""
    return edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node of ``links`` (columns ``a`` and ``b``) to its component's smallest node.

    Returns ``node`` and ``root``. Every round hooks each node's neighbours to
    the lowest node around it, first upwards then downwards, so the graph
    becomes a set of stars in a logarithmic number of rounds. Only grouped
    minima and joins run; no neighbour list is ever gathered. Links from a
    node to itself and links with a null end are ignored.
    """
    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links",
    )
    before = None
    while True:
        state = edges.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct()
            )
        before = state
        both = edges.union(edges.select("v", "u"))
        large = both.join(_lowest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = _lowest(large)
        small = large.join(low, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = saved(small.union(low.select("u", "m")).distinct(), "links")
