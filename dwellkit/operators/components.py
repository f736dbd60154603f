"""Connected components of a link table, by alternating star contractions.

Each round points every node at the smallest node near it, first among all
neighbours, then among the smaller ones.  The links end as stars around the
smallest node of each component, after a number of rounds that grows with
the logarithm of the components' size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellkit.session import cut_lineage


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Point each node's larger (or not larger) neighbours at the smallest node around it."""
    both = links.select("a", "b").union(links.select("b", "a")) if larger else links
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    joined = both.join(least, "a")
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    inward = joined.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return inward.union(least.select("a", F.col("least").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """Rows ``node, root`` for every node of ``links(a, b)``; ``root`` is its component's least node.

    Links may repeat, point either way or lead from a node to itself; links
    with a null end are left out.
    """
    ends = links.where("a is not null and b is not null")
    now = cut_lineage(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .distinct())
    state = None
    while True:
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == state:
            break
        state = tuple(found)
        wide = _stars(now, larger=True).where("a <> b").distinct()
        loops = now.where("a = b")
        now = cut_lineage(_stars(wide, larger=False).union(loops).distinct())
    roots = now.groupBy("a").agg(F.min("b").alias("root"))
    tops = now.select(F.col("b").alias("a"), F.col("b").alias("root"))
    return (roots.union(tops).groupBy(F.col("a").alias("node"))
            .agg(F.min("root").alias("root")))
