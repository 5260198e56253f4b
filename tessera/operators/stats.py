"""Exact order statistics and deviation aggregates without one-task buffers.

Spark's ``median``/``percentile`` keep every distinct value of a group in one
aggregation buffer, so a high-cardinality column or a group holding a third
of all rows would be sorted in a single task.  :func:`exact_medians` instead
narrows each wanted rank down by value ranges: every pass splits the current
range of a target into 65,536 equal-width buckets, counts rows per bucket with
map-side partial aggregation, and keeps the bucket holding the rank.  The
bucket function is monotone, so ranks are preserved exactly, and a range
collapses to one value after a few passes.  Only per-bucket counts are
shuffled, never the values themselves.

Medians start from a bracket given by ``percentile_approx`` (computed in the
same aggregate as the group sizes): the first pass counts every value, with
values below or above the bracket in two outer buckets, so the result stays
exact even when the approximate bracket misses the middle rank, and the
narrow bracket usually collapses in that single pass.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import join_null_safe

BUCKETS = 65536
MAX_PASSES = 256
BROADCAST_STATE_ROWS = 1_000_000
# Accuracy of the approximate bracket: its ends are within n / ACCURACY ranks
# of the requested quantiles 0.5 -/+ 2 / ACCURACY.
ACCURACY = 10_000


def to_long_form(df: DataFrame, value_cols: list[str], group_cols: list[str]) -> DataFrame:
    """(group..., feature, x) rows, one per non-null value."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in value_cols])
    return (
        df.select(*group_cols, F.inline(pairs))
        .where(F.col("x").isNotNull())
    )


def _bucket(x: Column, lo: Column, hi: Column) -> Column:
    half_span = hi * 0.5 - lo * 0.5
    ratio = (x * 0.5 - lo * 0.5) / half_span
    scaled = F.when(F.isnan(ratio), F.lit(BUCKETS // 2)).otherwise(
        F.least(F.lit(BUCKETS - 1), F.greatest(F.lit(0), F.floor(ratio * BUCKETS).cast("int")))
    )
    return F.when(x == hi, F.lit(BUCKETS - 1)).when(x == lo, F.lit(0)).otherwise(scaled)


def exact_ranks(long_df: DataFrame, keys: list[str], ranks: DataFrame, bracketed: bool = False) -> DataFrame:
    """Value at a 0-based rank within each key group, exactly.

    ``long_df`` holds (keys..., x); ``ranks`` holds (keys..., target, k, lo,
    hi) with 0 <= k < group size.  Without ``bracketed``, [lo, hi] is the
    group's value range.  With it, [lo, hi] is only a guess: the first pass
    then counts all values, those outside the guess in two outer buckets.
    Returns (keys..., target, value).  One Spark action per pass.
    """
    tkeys = keys + ["target"]
    state = ranks.select(*tkeys, "k", "lo", "hi").persist(StorageLevel.MEMORY_AND_DISK)
    cached = [state]
    finished: list[DataFrame] = []
    for p in range(MAX_PASSES):
        whole = bracketed and p == 0
        if whole:
            open_state = state
        else:
            finished.append(state.where(F.col("lo") == F.col("hi")).select(*tkeys, F.col("lo").alias("value")))
            open_state = state.where(F.col("lo") != F.col("hi"))
        n_open = open_state.count()
        if n_open == 0:
            break
        side = F.broadcast(open_state) if n_open <= BROADCAST_STATE_ROWS else open_state
        joined = join_null_safe(long_df, side, keys)
        x, lo, hi = F.col("x"), F.col("lo"), F.col("hi")
        if whole:
            bucket = F.when(x < lo, F.lit(-1)).when(x > hi, F.lit(BUCKETS)).otherwise(_bucket(x, lo, hi))
        else:
            joined = joined.where((x >= lo) & (x <= hi))
            bucket = _bucket(x, lo, hi)
        counts = (
            joined.select(*tkeys, "k", "x", bucket.alias("b"))
            .groupBy(*tkeys, "k", "b")
            .agg(F.count(F.lit(1)).alias("c"), F.min("x").alias("bmin"), F.max("x").alias("bmax"))
        )
        w = Window.partitionBy(*tkeys).orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cum = counts.withColumn("upto", F.sum("c").over(w))
        state = (
            cum.where((F.col("upto") - F.col("c") <= F.col("k")) & (F.col("k") < F.col("upto")))
            .select(*tkeys, (F.col("k") - (F.col("upto") - F.col("c"))).alias("k"),
                    F.col("bmin").alias("lo"), F.col("bmax").alias("hi"))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        cached.append(state)
    else:
        raise RuntimeError("exact rank selection did not converge")
    result = finished[0]
    for part in finished[1:]:
        result = result.unionByName(part)
    result = result.persist(StorageLevel.MEMORY_AND_DISK)
    result.count()
    for c in cached:
        c.unpersist()
    return result


def exact_medians(long_df: DataFrame, keys: list[str]) -> DataFrame:
    """Exact median per key group: (keys..., n, median).

    For an even count the median is the mean of the two middle values,
    computed as ``lo + (hi - lo) * 0.5``.
    """
    step = 2.0 / ACCURACY
    bracket = F.percentile_approx("x", F.array(F.lit(max(0.0, 0.5 - step)), F.lit(min(1.0, 0.5 + step))), ACCURACY)
    sizes = long_df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), bracket.alias("q")).select(
        *keys, "n", F.col("q")[0].alias("lo"), F.col("q")[1].alias("hi")).persist(StorageLevel.MEMORY_AND_DISK)
    ranks = sizes.select(
        *keys, "lo", "hi",
        F.inline(F.array(
            F.struct(F.lit("lo").alias("target"), F.floor((F.col("n") - 1) / 2).cast("long").alias("k")),
            F.struct(F.lit("hi").alias("target"), F.floor(F.col("n") / 2).cast("long").alias("k")),
        )),
    )
    picked = exact_ranks(long_df, keys, ranks, bracketed=True)
    lo = picked.where(F.col("target") == "lo").select(*keys, F.col("value").alias("v_lo"))
    hi = picked.where(F.col("target") == "hi").select(*keys, F.col("value").alias("v_hi"))
    medians = (
        join_null_safe(join_null_safe(sizes.select(*keys, "n"), lo, keys), hi, keys)
        .select(*keys, "n", F.when(F.col("v_lo") == F.col("v_hi"), F.col("v_lo"))
                .otherwise(F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * 0.5).alias("median"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    medians.count()
    sizes.unpersist()
    picked.unpersist()
    return medians


def median_abs_profile(long_df: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., n, median, mad): exact median and mean |x - median| per group.

    ``keys`` always holds at least the feature name column.
    """
    med = exact_medians(long_df, keys)
    mad = (
        join_null_safe(long_df, med.select(*keys, "median"), keys)
        .groupBy(*keys)
        .agg(F.avg(F.abs(F.col("x") - F.col("median"))).alias("mad"))
    )
    return join_null_safe(med, mad, keys).select(*keys, "n", "median", "mad")
