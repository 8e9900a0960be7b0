"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def _state(links: DataFrame) -> tuple:
    """Count and checksum of the links: equal only if nothing moved."""
    mixed = F.xxhash64("a", "b").cast("decimal(20,0)")
    return tuple(links.agg(F.count("*"), F.sum(mixed)).first())


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every linked node.

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): links turn towards
    smaller nodes until every component is a star around its smallest one.
    Only minima are gathered for a node, so a node with very many links costs
    no more memory than any other. NULL nodes and links to itself are ignored.
    """
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    links = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    before = None
    while (now := _state(links)) != before:
        before = now
        # large star: all larger neighbours of a node point to its smallest one
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m"))
        smallest = smallest.select("a", F.least("a", "m").alias("m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), "m").distinct()
        large = stored(large.withColumnRenamed("m", "b"), "links")
        # small star: a node and its smaller neighbours point to the smallest
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(smallest, "a").where("b > m").select(F.col("b").alias("a"), "m")
        small = moved.unionAll(smallest).distinct()
        links = stored(small.withColumnRenamed("m", "b"), "links")
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        roots.select("node", F.col("node").alias("component"))
    )
