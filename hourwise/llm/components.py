"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.llm.storage import BROADCAST_ROWS, stored


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node that has a link to another one.

    ``component`` is the smallest node that can be reached. Each pass points every node's larger
    neighbours, then its smaller ones, at the smallest known neighbour, so that a chain of n nodes
    shrinks to a star in about log n passes. Links with a null end are ignored.
    """
    pairs = links.select(F.greatest(left, right).alias("hi"), F.least(left, right).alias("lo"))
    pairs = stored(pairs.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("hi") > F.col("lo"))).distinct(), "components")
    seen = _fingerprint(pairs)
    while seen[0]:
        # A node may have most of the links, so the table of nodes is sent to them while it is small.
        side = F.broadcast if 2 * seen[0] <= BROADCAST_ROWS else lambda nodes: nodes
        both = pairs.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(
            pairs.select(F.col("lo").alias("node"), F.col("hi").alias("other"))
        )
        lowest = both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m"))
        large = both.where("other > node").join(side(lowest), "node").select(F.col("other").alias("hi"), F.col("m").alias("lo"))
        large = large.distinct()
        lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(side(lowest), "hi").where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        pairs = stored(small.union(lowest.select("hi", F.col("m").alias("lo"))).distinct(), "components")
        last, seen = seen, _fingerprint(pairs)
        if seen == last:
            break
    return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        pairs.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    )


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())
