"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcycle.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node, as columns ``node`` and ``component``.

    ``links`` holds two node columns of one orderable type; direction, repeats and
    loops do not matter, links with a null end are ignored, and a node without any
    link to another node is not returned.

    Alternating large-star and small-star steps move every node towards the
    smallest one it can see until each component is a star around its minimum,
    after a number of rounds that grows with the logarithm of the longest path.  A
    hub with very many links never forms a group in one task: minima are
    pre-aggregated, written, and joined back by a join that Spark may split.
    """
    first, second = links.columns
    pairs = links.select(
        F.greatest(first, second).alias("node"), F.least(first, second).alias("other")
    ).filter(f"`{first}` is not null and `{second}` is not null and node > other")
    stars, before = saved(pairs.distinct(), "links"), None
    while True:
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == before or not now[0]:
            return stars.withColumnRenamed("other", "component").unionByName(
                stars.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
            )
        stars, before = _small_star(_large_star(stars)), now


def _smallest(links: DataFrame) -> DataFrame:
    nearest = links.groupBy("node").agg(F.min("other").alias("smallest"))
    return saved(nearest.withColumn("smallest", F.least("node", "smallest")), "smallest")


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest node it sees."""
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    joined = both.join(_smallest(both), "node").filter("other > node")
    return saved(joined.select(F.col("other").alias("node"), F.col("smallest").alias("other")).distinct(), "links")


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = _smallest(links)
    moved = links.join(smallest, "node").filter("other > smallest")
    return saved(
        moved.select(F.col("other").alias("node"), F.col("smallest").alias("other"))
        .unionByName(smallest.withColumnRenamed("smallest", "other"))
        .distinct(),
        "links",
    )
