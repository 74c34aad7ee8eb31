"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherframe.session import materialize


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node with a link: the smallest node that it is connected to.

    ``links`` has columns ``a`` and ``b``. In turns, each node hands its larger and its smaller
    neighbours to the smallest one, until every component is a star around its smallest node.
    That takes a number of turns logarithmic in a component's size. Every turn is written to the
    shared folder. An empty table has no nodes.
    """
    tidy = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = materialize(tidy.distinct(), "links")
    before = _fingerprint(links)
    while before[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        larger = (
            both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        ).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        handed = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = materialize(handed.union(least.select("a", "m")).distinct(), "links")
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.union(links.select("b", "b").distinct())
