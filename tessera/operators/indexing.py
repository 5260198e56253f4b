"""Global row numbers in a total order, without a single-partition window.

The rows are range-partitioned on the order columns (Spark samples the keys
to pick balanced bounds, so a hot shard is split by line number) and sorted
within partitions.  ``monotonically_increasing_id`` then holds each row's
position inside its partition, and a broadcast table of per-partition
offsets (one row per partition) turns it into a global number.  The order
columns must form a unique key.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOW_BITS = (1 << 33) - 1


def global_index(df: DataFrame, order: list[Column | str], name: str = "idx", partitions: int | None = None) -> DataFrame:
    """``df`` with a 0-based ``name`` column numbering rows in ``order``.

    The result is persisted; the caller may unpersist it when done.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("__pid"), F.monotonically_increasing_id().alias("__mid"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    counts = sorted((r["__pid"], r["count"]) for r in tagged.groupBy("__pid").count().collect())
    offsets, running = [], 0
    for pid, c in counts:
        offsets.append((pid, running))
        running += c
    if not offsets:
        return tagged.drop("__pid", "__mid").withColumn(name, F.lit(None).cast("long"))
    off = spark.createDataFrame(offsets, "__pid int, __off long")
    return (
        tagged.join(F.broadcast(off), "__pid")
        .withColumn(name, F.col("__off") + F.col("__mid").bitwiseAND(F.lit(LOW_BITS)))
        .drop("__pid", "__mid", "__off")
    )
