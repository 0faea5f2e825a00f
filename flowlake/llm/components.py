"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.llm.frames import stage


def components(links: DataFrame, folder: str) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); ``root`` is the smallest node of its component.

    Each round hangs a node's larger neighbours below its smallest neighbour,
    then its smaller ones too, until only stars are left; that takes a number
    of rounds in the order of the logarithm of the longest path. A node's
    neighbours are never gathered: only their minimum is, which Spark combines
    before the shuffle.
    """
    edges = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a <> b").distinct(), folder, "edges0")
    turn = 0
    while True:
        turn += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = (both.join(least, "a").where("b > a AND b <> root")
                 .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())
        below = large.groupBy("a").agg(F.min("b").alias("root"))
        small = (large.join(below, "a").select(F.explode(F.array(
            F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("e"))
            .select("e.*").where("a <> b").distinct())
        edges = stage(small, folder, f"edges{turn}")
        # In a forest of stars no node is both below another and above one, nor below two.
        tangled = edges.join(edges.select(F.col("b").alias("a")), "a", "left_semi")
        twice = edges.groupBy("a").count().where("count > 1")
        if tangled.isEmpty() and twice.isEmpty():
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
