"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir, free_finished


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node in ``edges`` (a long, b long).

    ``component`` is the smallest node reachable.  Each round points the
    larger neighbours of every node, then its smaller ones, to its smallest
    neighbour, until every edge leads to the root of a star.  Rounds are
    hash aggregates with map-side minima and joins on the node, so a node with
    very many neighbours is never gathered in one task, and each round is
    checkpointed in the shared folder.  Null ends and loops are ignored; an empty
    table gives an empty result.
    """
    checkpoint_dir(edges.sparkSession)
    pairs = (edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .where("a is not null and b is not null and a <> b").distinct().checkpoint())
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (large.join(least, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .union(least.select("u", F.col("low").alias("v"))).distinct())
        pairs = small.checkpoint()
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        free_finished(edges.sparkSession)
    roots = pairs.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
