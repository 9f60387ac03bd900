"""Connected components of a graph that no single machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.shared import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node for every linked node: (node, root).

    ``links`` has (a, b), in any order and direction. Each pass ties every node's larger
    neighbours, then its smaller ones, to its smallest neighbour. That keeps the
    components, shortens all paths, and ends when each component is a star around its
    smallest node; the number of passes grows with the logarithm of the longest path.
    """
    stars = saved(_ordered(links), "links")
    state = None
    while (now := _state(stars)) != state:
        state = now
        stars = saved(_tie(_tie(stars, larger=True), larger=False), "links")
    root = stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return root.unionByName(stars.select(F.col("a").alias("node"), F.col("b").alias("root")))


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node a to the smaller node b."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _tie(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or else the smaller) neighbours of each node to its smallest one.

    With larger, a node's smallest neighbour may be itself. Else the node goes along.
    """
    both = links.select(F.col("a").alias("of"), F.col("b").alias("near"))
    if larger:
        both = both.union(links.select(F.col("b").alias("of"), F.col("a").alias("near")))
    smallest = both.groupBy(F.col("of").alias("centre")).agg(F.min("near").alias("least_near"))
    joined = both.join(smallest, F.col("of") == F.col("centre"))
    if larger:
        tied = joined.where("near > of").select(F.col("near").alias("a"), F.least("of", "least_near").alias("b"))
    else:
        tied = joined.select(F.col("near").alias("a"), F.col("least_near").alias("b")).union(
            smallest.select(F.col("centre").alias("a"), F.col("least_near").alias("b"))
        )
    return _ordered(tied)
