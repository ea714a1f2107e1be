"""Connected components of an edge table by alternating large-star and small-star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modwarden.session import cut_lineage


def _lowest(edges: DataFrame) -> DataFrame:
    """Per node ``u`` its lowest neighbour.  Written out, so that the join that follows
    shuffles both sides itself and adaptive execution can split a node with many edges."""
    return cut_lineage(edges.groupBy("u").agg(F.min("v").alias("low")))


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, root`` for every node that an edge touches; ``root`` is the component's smallest node.

    Each round hangs every node's neighbours on the smallest node it knows, so paths shorten
    geometrically and the table never outgrows the number of edges.  Null ends and loops are
    ignored; an empty edge table gives an empty result.
    """
    known = edges.where(F.col(a) != F.col(b))
    stars = cut_lineage(known.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    seen = None
    while True:
        state = stars.agg(F.count("u").alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("x")).first()
        if state == seen or not state.n:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                stars.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        seen = state
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = cut_lineage(
            both.join(_lowest(both), "u").where("v > u")
            .select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct())
        low = _lowest(large)
        stars = cut_lineage(
            large.join(low, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
            .unionByName(low.select("u", F.col("low").alias("v"))).distinct())
