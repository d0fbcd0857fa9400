"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchferry.llm.common import settled


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    links has two long columns a and b.  Every round joins each node's
    neighbours to the smallest of them, first the larger and then the smaller
    ones, until nothing moves; a long chain takes a number of rounds that grows
    with its logarithm.  No node's neighbours are ever gathered.

    Returns node, root for every node with a link to another one.
    """
    edges = settled(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b")
        edges = settled(smaller.unionByName(least.select("a", F.col("root").alias("b"))).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
