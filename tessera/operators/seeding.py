"""Seeding of k-means: a random start and k-means++ with weight D.

Randomness comes from :mod:`tessera.functions.hashing`, so a choice depends
only on the seed and the ids, never on partitioning.  Each pick is one
``min(struct(key, id, ...))`` aggregate, which Spark computes partially on
every partition before a single tiny merge; no global sort is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import race_key, text_key, uniform
from tessera.functions.vectors import min_distance


def random_start(points: DataFrame, k: int, seed: int = 1, id_col: str = "id") -> list:
    """The k rows with the least (u('seed:init:id'), id), in that order.

    Uses ``orderBy(...).limit(k)``, which Spark runs as a per-partition
    top-k followed by a merge of k rows per partition.
    """
    u = uniform(text_key(F.lit(seed), F.lit("init"), F.col(id_col)))
    return points.orderBy(u, F.col(id_col)).limit(k).collect()


def smallest_ids(points: DataFrame, k: int, id_col: str = "id") -> list:
    """The k rows with the smallest ids, in id order (a deterministic start)."""
    return points.orderBy(F.col(id_col)).limit(k).collect()


def kmeanspp(points: DataFrame, k: int, seed: int = 1, id_col: str = "id", metric: str = "l1") -> list[dict]:
    """k-means++ seeding weighted by the distance D (not D squared).

    Round 0 takes the row with the least (-ln u('seed:pp:0:id'), id).  Round
    r takes, among unchosen rows with positive distance w to their nearest
    chosen point, the least (-ln u('seed:pp:r:id') / w, id).  Returns one
    dict per round with the id, its point and its weight (None in round 0).
    """
    chosen: list[dict] = []
    for r in range(k):
        key_text = text_key(F.lit(seed), F.lit("pp"), F.lit(r), F.col(id_col))
        if r == 0:
            cand = points.select(F.col(id_col).alias("id"), "x", F.lit(None).cast("double").alias("w"))
            key = race_key(key_text)
        else:
            centres = [c["x"] for c in chosen]
            ids = [c["id"] for c in chosen]
            cand = (
                points.where(~F.col(id_col).isin(ids))
                .select(F.col(id_col).alias("id"), "x", min_distance(F.col("x"), centres, metric).alias("w"))
                .where(F.col("w") > 0)
            )
            key_text = text_key(F.lit(seed), F.lit("pp"), F.lit(r), F.col("id"))
            key = race_key(key_text, F.col("w"))
        best = cand.select(F.struct(key.alias("key"), "id", "x", "w").alias("s")).agg(F.min("s").alias("s")).first()["s"]
        if best is None:
            raise ValueError(f"fewer than {k} distinct points: k-means++ cannot choose centre {r}")
        chosen.append({"id": best["id"], "x": list(best["x"]), "w": best["w"]})
    return chosen


def weighted_pick_per_group(df: DataFrame, group: Column, weight: Column, key_text: Column, id_col: str) -> DataFrame:
    """One row per group drawn with probability weight / group total.

    Rows with weight <= 0 (or null) do not take part.  The draw is the row
    with the least (-ln u(key_text) / weight, id); it is a grouped min with
    partial aggregation, so a group holding a third of all rows costs no
    more than any other.
    """
    s = F.struct(race_key(key_text, weight).alias("key"), F.col(id_col).alias("id"), weight.alias("weight"))
    return (
        df.where(weight > 0)
        .groupBy(group.alias("group"))
        .agg(F.min(s).alias("s"))
        .select("group", F.col("s.id").alias(id_col), F.col("s.weight").alias("weight"))
    )


def seed_shares(points: DataFrame, chosen: Sequence[Sequence[float]], chosen_ids: Sequence, id_col: str = "id",
                metric: str = "l1") -> DataFrame:
    """Distance of each unchosen point to its nearest chosen point, and its share."""
    cand = points.where(~F.col(id_col).isin(list(chosen_ids))).select(
        id_col, min_distance(F.col("x"), chosen, metric).alias("distance"))
    total = cand.agg(F.sum("distance").alias("t")).first()["t"]
    if not total:
        raise ValueError("all candidate distances are 0: no point can be drawn")
    return cand.select(id_col, "distance", (F.col("distance") / F.lit(float(total))).alias("weight"))
