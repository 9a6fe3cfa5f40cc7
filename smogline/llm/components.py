"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.sources.paths import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of `edges` (a, b) with the smallest node it is connected to: node, label.

    Alternates two steps until nothing changes: every node points its larger
    neighbours, then itself and its smaller neighbours, to its smallest
    neighbour. The number of rounds grows with the logarithm of the graph,
    and no step gathers the neighbours of a node in one place.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u")
        edges = (smaller.select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", F.col("m").alias("v"))).where("u != v").distinct())
        edges = materialize(edges, "components")
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before = state
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("label"))
            .union(edges.select("v", "v").distinct()))
