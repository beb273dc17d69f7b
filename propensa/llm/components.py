"""Connected components of a link table, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``): the smallest reachable node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours likewise. The
    links then form one star per component, after a number of rounds that
    grows with the logarithm of the largest component. Each round's links are
    checkpointed to the shared folder, so a lost executor repeats one round.
    """
    checkpoint_dir(links.sparkSession)
    edges = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hubs = both.groupBy("a").agg(F.least("a", F.min("b")).alias("hub"))
        large = (both.where("b > a").join(hubs, "a")
                 .select(F.col("b").alias("a"), F.col("hub").alias("b")).where("a <> b").distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("hub"))
        edges = (large.join(lowest, "a").select(F.explode(F.array(
                     F.struct(F.col("a"), F.col("hub").alias("b")),
                     F.struct(F.col("b").alias("a"), F.col("hub").alias("b")))).alias("e"))
                 .select("e.a", "e.b").where("a <> b").distinct().checkpoint())
        now = tuple(edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
