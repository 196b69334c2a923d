"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appmart.llm.storage import stored


def _to_minimum(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and the node itself.

    The minimum is aggregated before it is joined back, so the many links of
    one node never meet in one task.
    """
    if larger_only:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = links.join(least, "a")
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b"))
        )
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link.

    ``links`` has two columns of one orderable type; direction, repeated
    links and links from a node to itself don't matter, and links with a
    NULL end are ignored. Returns ``node`` and ``component``, the smallest
    node reachable. Each round replaces links by links to smaller nodes
    (alternating large and small stars), so the number of rounds grows with
    the logarithm of the longest path. The links never reach the driver.
    """
    one, two = (F.col(f"`{c}`") for c in links.columns)
    current = stored(
        links.select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b"), one.alias("x"), two.alias("y"))
        .where("a > b and x is not null and y is not null")
        .select("a", "b")
        .distinct()
    )
    before = None
    while True:
        now = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if now == before or now[0] == 0:
            break
        before = now
        current = stored(_to_minimum(_to_minimum(current, True), False))
    nodes = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
