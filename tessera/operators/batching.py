"""Training batches: order, batch and slot, padding and shifted targets.

Batch positions come from a global row index (see
:mod:`tessera.operators.indexing`), either in corpus order or in a seeded
hash order that is a reproducible permutation independent of partitioning.
Padding to the longest sequence of a batch is a window over batches of 16
rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.encoding import pad_to
from tessera.operators.indexing import global_index

BATCH_SIZE = 16
KEY = ["shard", "line_no"]


def in_corpus_order(bodies: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Bodies numbered in corpus order (shard, line_no) with batch_id and slot."""
    idx = global_index(bodies, [F.col("shard"), F.col("line_no")], "position")
    return idx.withColumn("batch_id", F.floor(F.col("position") / batch_size).cast("long")) \
              .withColumn("slot", (F.col("position") % batch_size).cast("int"))


def shuffle_key(seed: int, epoch: F.Column | int) -> F.Column:
    e = F.lit(epoch) if isinstance(epoch, int) else epoch
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("shuffle"), e.cast("string"), F.col("shard"), F.col("line_no").cast("string")))


def shuffled_epochs(bodies: DataFrame, epochs: int, seed: int = 1, batch_size: int = BATCH_SIZE) -> DataFrame:
    """One permutation per epoch: (epoch, shard, line_no, position, batch_id, slot, ...).

    The permutation orders bodies by the MD5 of (seed, epoch, shard,
    line_no), so it repeats for a seed, differs between epochs and does not
    depend on partitioning.  The first digits of the MD5 deal the bodies evenly to
    ordered buckets, whose sizes give every bucket its place: ``bodies`` is computed once.
    """
    if epochs < 1:
        raise ValueError("epochs must be at least 1")
    buckets = int(bodies.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = bodies.select("*", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"))
    rows = rows.withColumn("__h", shuffle_key(seed, F.col("epoch")))
    bucket = F.shiftright(F.conv(F.substring("__h", 1, 8), 16, 10).cast("long") * buckets, 32)
    in_bucket = Window.partitionBy("epoch", "__b").orderBy("__h", "shard", "line_no")
    ranked = (rows.withColumn("__b", bucket).withColumn("__r", F.row_number().over(in_bucket) - 1)
              .drop("__h").persist(StorageLevel.MEMORY_AND_DISK))
    before = Window.partitionBy("epoch").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)  # one row per bucket
    offsets = ranked.groupBy("epoch", "__b").agg(F.count(F.lit(1)).alias("n")).select(
        "epoch", "__b", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__off"))
    out = ranked.join(F.broadcast(offsets), ["epoch", "__b"]).withColumn("position", F.col("__off") + F.col("__r")).drop("__b", "__r", "__off")
    return out.withColumn("batch_id", F.floor(F.col("position") / batch_size).cast("long")) \
              .withColumn("slot", (F.col("position") % batch_size).cast("int"))


def pad_to_batch_max(batched: DataFrame, batch_cols: list[str] | None = None) -> DataFrame:
    """Adds ``padded``: ids right-padded with [PAD] to the longest in the batch."""
    w = Window.partitionBy(*(batch_cols or ["batch_id"]))
    return batched.withColumn("padded", pad_to(F.col("ids"), F.max(F.size("ids")).over(w)))


def shift(padded: str = "padded") -> list[F.Column]:
    """x = all ids but the last, y = all ids but the first."""
    p = F.col(padded)
    n = F.size(p)
    return [F.slice(p, 1, n - 1).alias("x"), F.slice(p, 2, n - 1).alias("y")]
