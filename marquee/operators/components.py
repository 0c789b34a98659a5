"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` for every node of the links (columns ``a`` and ``b``).

    ``component`` is one of the component's nodes. Each round gives the nodes a new
    random order, lets every node follow its first neighbour twice, and keeps only the links
    between the nodes so reached. Rounds thus grow with the logarithm of the longest
    chain, and links never grow in number. Rows with a null end count as no link.
    """
    links = staged(_undirected(links.select("a", "b")), "links")
    followed: list[DataFrame] = []
    while not links.isEmpty():
        order = F.struct(F.xxhash64("b", F.lit(len(followed))), "b")
        own = F.struct(F.xxhash64("a", F.lit(len(followed))), F.col("a").alias("b"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = staged(both.groupBy("a").agg(F.min(order).alias("first")).select(F.col("a").alias("node"), F.least(own, "first")["b"].alias("next")), "followed")
        second = first.select(F.col("node").alias("next"), F.col("next").alias("component"))
        reached = staged(first.join(second, "next").select("node", "component"), "reached")
        followed.append(reached)
        for end in ("a", "b"):
            links = links.join(reached.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("component", end)
        links = staged(_undirected(links), "links")
    if not followed:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = followed.pop()
    while followed:
        later = found.select(F.col("node").alias("component"), F.col("component").alias("last"))
        found = followed.pop().join(later, "component", "left").select("node", F.coalesce("last", "component").alias("component"))
    return found


def _undirected(links: DataFrame) -> DataFrame:
    """Each link once, its smaller end first, without links from a node to itself."""
    return links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
