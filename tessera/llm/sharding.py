"""Shards of nearly equal bytes that keep equal texts together.

Texts are dealt by hash into an ordered row of small buckets, the atomic groups:
equal texts share one.  A binary search finds the smallest capacity for which a
greedy pass puts the buckets, in order, into the wanted number of shards; the
row is cut there.  The driver sees one sum and one count per bucket, whatever the number of
documents.  A bucket above an even share, made by one text with very many
copies, has a shard of its own and the others share the rest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 40
BUCKETS = 1 << 17
ROW_BYTES = 16
#: Buckets with more rows, made by one text with very many copies, are numbered in parts of about so many.
NUMBERED_ROWS = 100_000


def stored_bytes(text: Column | str) -> Column:
    """UTF-8 bytes of a text, null having none, and a fixed cost of the row."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def _greedy_ends(sums: np.ndarray, capacity: int, shards: int) -> list[int] | None:
    """Ends of the shards filled one after the other; None if they don't hold all."""
    ends, at, before = [], 0, 0
    for _ in range(shards):
        at = int(np.searchsorted(sums, before + capacity, side="right"))
        ends.append(at)
        before = int(sums[at - 1]) if at else 0
    return ends if at == len(sums) else None


def minimax_cuts(sizes: np.ndarray, shards: int) -> tuple[np.ndarray, int]:
    """(shard of each group, capacity) of the contiguous partition with the smallest largest shard.

    Of the partitions with that capacity, the one whose cuts lie nearest to even
    ones is taken, so the last shards aren't left empty.
    """
    sums = np.cumsum(sizes, dtype=np.int64)
    total = int(sums[-1]) if len(sums) else 0
    low, high = max(int(sizes.max(initial=0)), -(-total // shards)), total
    while low < high:
        middle = (low + high) // 2
        if _greedy_ends(sums, middle, shards):
            high = middle
        else:
            low = middle + 1
    latest = _greedy_ends(sums, low, shards) or []
    backwards = _greedy_ends(np.cumsum(sizes[::-1], dtype=np.int64), low, shards) or []
    earliest = [len(sizes) - e for e in backwards[::-1]][1:] + [len(sizes)]
    cuts, before = [], 0
    for j, (first, last) in enumerate(zip(earliest, latest, strict=True)):
        even = total * (j + 1) / shards
        at = int(np.searchsorted(sums, even))
        at += at < len(sums) and sums[at] - even < even - (sums[at - 1] if at else 0)
        reach = int(np.searchsorted(sums, before + low, side="right"))
        at = min(max(at, first), last, reach)
        cuts.append(at)
        before = int(sums[at - 1]) if at else 0
    return np.searchsorted(np.array(cuts), np.arange(len(sizes)), side="right"), low


def shards_of_groups(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each group; groups above an even share of what is left are alone in the last shards."""
    out, open_groups, left = np.zeros(len(sizes), np.int64), np.ones(len(sizes), bool), shards
    while left > 1:
        rest = int(sizes[open_groups].sum())
        largest = int(np.argmax(np.where(open_groups, sizes, -1))) if len(sizes) else 0
        if not rest or sizes[largest] * left <= rest or open_groups.sum() == 1:
            break
        left -= 1
        out[largest], open_groups[largest] = left, False
    out[open_groups] = minimax_cuts(sizes[open_groups], left)[0]
    return out


def sharded(docs: DataFrame, group: Column, size: Column, shards: int = SHARDS, id_col: str = "doc_id", buckets: int = BUCKETS,
            numbered_rows: int = NUMBERED_ROWS) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's gapless place in it.

    Rows that are equal in ``group`` share a shard, nulls among them; ``size`` is a column of
    positive whole numbers.  Repeated rows get slots of their own, and rows without
    an id are placed like others.  Columns of ``docs`` with these two names are replaced.
    """
    spark = docs.sparkSession
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")]
    rows = docs.select(F.struct(*kept).alias("row"), F.pmod(F.xxhash64(group), F.lit(buckets)).cast("int").alias("bucket"),
                       F.col(id_col).alias("own_id"), size.alias("size"))
    stats = rows.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("size").alias("size")).toPandas().sort_values("bucket", ignore_index=True)
    stats["shard"] = shards_of_groups(stats["size"].to_numpy(np.int64), shards)
    stats["parts"] = -(-stats["n"] // numbered_rows)
    stats["before"] = stats.groupby("shard")["n"].cumsum() - stats["n"]
    places = F.broadcast(spark.createDataFrame(stats[["bucket", "shard", "parts", "before"]], "bucket int, shard int, parts long, before long"))
    placed = rows.drop("size").join(places, "bucket").withColumn("part", F.pmod(F.xxhash64(F.lit(7), "own_id"), "parts"))
    if (stats["parts"] > 1).any():
        counts = placed.where("parts > 1").groupBy("bucket", "part").count()
        earlier = F.sum("count").over(Window.partitionBy("bucket").orderBy("part")) - F.col("count")
        placed = placed.join(F.broadcast(counts.select("bucket", "part", earlier.alias("earlier"))), ["bucket", "part"], "left")
    else:
        placed = placed.withColumn("earlier", F.lit(0))
    number = F.row_number().over(Window.partitionBy("bucket", "part").orderBy("own_id"))
    return (placed.withColumn("number", number)
            .select("row.*", "shard", (F.col("before") + F.coalesce("earlier", F.lit(0)) + F.col("number") - 1).alias("slot")))
