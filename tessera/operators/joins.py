"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key.

    Group keys such as a missing breed form their own group; a plain join
    would drop them.  Spark still plans this as a hash or sort-merge join.
    """
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


# Largest number of rows a lookup table may have to be shipped to every
# executor.  Callers pass tables whose size is bounded by a parameter or by
# the number of Unicode code points, never by the corpus size.
BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``limit`` rows.

    The row count is measured (one small job), so the decision rests on the
    actual size, not on an optimizer estimate.  Larger tables are returned
    unmarked and Spark plans a shuffle join, with adaptive execution
    splitting skewed partitions.
    """
    n = df.count()
    return F.broadcast(df) if n <= limit else df
