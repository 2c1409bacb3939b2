"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.settings import checkpoint_root


def _stars(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node, then every smaller one, on the least node near it."""
    both = links.union(links.select("b", "a")).toDF("node", "near")
    least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    large = both.where("near > node").join(least, "node").select(F.col("near").alias("a"), F.col("least").alias("b")).where("a != b")
    large = large.distinct()
    root = large.groupBy("a").agg(F.min("b").alias("least"))
    small = large.join(root, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return small.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node, component`` for every node of ``links(a, b)``: the least node reachable.

    Nothing but a count and a checksum reaches the driver. Each round is checkpointed, so a lost
    executor repeats one round at most. Repeated links, links both ways and links of a node to
    itself are allowed; nodes that have only the latter are left out.
    """
    checkpoint_root(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        links = links.checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before, links = now, _stars(links)
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
