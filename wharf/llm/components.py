"""Connected components of a table of links, in rounds that each shuffle the links once or twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.llm.tables import saved, splittable


def _to_smallest_neighbour(links: DataFrame) -> DataFrame:
    """Tie all larger neighbours of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return (
        both.join(splittable(smallest), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    )


def _to_smallest_below(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("least"))
    down = links.join(splittable(smallest), "a").select("b", "least").where("b > least")
    return smallest.select("a", F.col("least").alias("b")).unionByName(down.toDF("a", "b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """For links ``a``, ``b`` between numbers: every linked node as ``node``, with the smallest one it reaches as ``root``.

    Each round turns the links into flatter stars, until every node points
    straight at its root; long chains shrink by a constant factor each time.
    Roots themselves are not listed.  Links of a node to itself, NULLs and
    repeats are ignored.
    """
    links = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.toDF("node", "root")
        before = state
        links = saved(_to_smallest_below(_to_smallest_neighbour(links)), "links")
