"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import materialize


# Parts into which each node's links are dealt where they meet the node's smallest neighbour.
SHARES = 16


def _with_least(links: DataFrame, least: DataFrame) -> DataFrame:
    """Each link with the smallest neighbour of its node a; the links of one node go to several tasks."""
    dealt = links.withColumn("share", F.pmod(F.xxhash64("b"), F.lit(SHARES)).cast("int"))
    copies = least.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return dealt.join(copies, ["a", "share"])


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each linked node reaches.

    ``links`` has two columns a and b of one type. Each round hangs every node's neighbours on the
    smallest of them, first over all links, then over those to smaller nodes. Long chains halve in
    every round, and no step gathers a node's neighbours in one place.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = materialize(_with_least(both, least).where("b > a and b != least")
                            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "component-links")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = _with_least(large, least).where("b != least").select(F.greatest("b", "least").alias("a"), F.least("b", "least").alias("b"))
        edges = materialize(small.unionByName(least.withColumnRenamed("least", "b")).distinct(), "component-links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
