"""Connected components of a link table by alternating star contraction.

Every round points nodes at the smallest neighbour they know: first the larger
neighbours of each node, then the smaller ones. Chains halve and groups become
stars, so the number of rounds grows with the logarithm of the longest chain.
Links stay in distributed tables; the driver sees one checksum row per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.storage import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a`` and ``b``, long).

    The component is the smallest node reachable. Self-links, repeated links
    and links with a null end are ignored; an empty table gives no rows.
    """
    pairs = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
    ends_known = links["a"].isNotNull() & links["b"].isNotNull() & (links["a"] != links["b"])
    stars, path = scratch.store_at(pairs.where(ends_known).distinct())
    before = _checksum(stars)
    while before[0]:
        following, new_path = scratch.store_at(_small_star(_large_star(stars)))
        after = _checksum(following)
        scratch.remove(path)
        stars, path = following, new_path
        if after == before:
            break
        before = after
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.select("node", F.col("low").alias("component")).unionByName(roots)


def _checksum(stars: DataFrame) -> tuple:
    mixed = F.xxhash64("node", "low").cast("decimal(38,0)")
    return tuple(stars.select(F.count("*"), F.sum(mixed)).first())


def _large_star(stars: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = stars.unionByName(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
    smallest = both.groupBy("node").agg(F.min("low").alias("least"))
    smallest = smallest.select("node", F.least("node", "least").alias("least"))
    return (
        both.join(smallest, "node")
        .where(F.col("low") > F.col("node"))
        .select(F.col("low").alias("node"), F.col("least").alias("low"))
        .distinct()
    )


def _small_star(stars: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node itself, to the smallest of them."""
    smallest = stars.groupBy("node").agg(F.min("low").alias("least"))
    moved = (
        stars.join(smallest, "node")
        .where(F.col("low") != F.col("least"))
        .select(F.col("low").alias("node"), F.col("least").alias("low"))
    )
    return moved.unionByName(smallest.select("node", F.col("least").alias("low"))).distinct()
