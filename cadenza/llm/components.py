"""Connected components of a link table, with nothing collected and no hot task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.common import materialise


def connected(links: DataFrame, label: str = "components") -> DataFrame:
    """(node, root) for every node of ``links`` (a long, b long); root is the component's
    smallest node.

    Repeats two steps until nothing changes: each node passes its smallest neighbour on to its
    larger neighbours, then to its smaller ones. Links turn into stars around the roots, and
    their number never grows. Minima are combined before the shuffle, so a node with very
    many links is not gathered anywhere.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))

    edges = materialise(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                     F.least("a", "b").alias("b")).distinct(), label)
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        spread = (both.join(smallest(both), "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        spread = materialise(spread, label)
        lowest = smallest(spread)
        drawn = (spread.join(lowest, "a").select("b", "m").where("b <> m")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")))
        edges = materialise(drawn.union(lowest.select("a", F.col("m").alias("b"))).distinct(), label)
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
