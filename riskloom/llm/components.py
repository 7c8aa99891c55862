"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from riskloom.session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Every node links its larger neighbours to the smallest node around it."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
    return (both.join(least, "high").where(F.col("low") > F.col("high"))
            .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Every node links itself and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where(F.col("low") > F.col("least"))
    return (moved.select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionByName(least.select("high", F.col("least").alias("low"))).distinct())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """For every node of a link, the smallest node it can reach: (node, root).

    Alternates two star contractions until the links no longer change; each halves long chains, so
    the number of rounds grows with the logarithm of the graph's size.  Each round is written to
    the shared folder, so a lost executor repeats one round at most.  Nodes without links (also
    links of a node to itself or to NULL) are not in the result.
    """
    links = links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
    links = materialize(links.where(F.col(left) != F.col(right)).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = materialize(_small_star(_large_star(links)), "links")
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(roots)
