"""Raw verse lines: resolving re-delivered lines to their latest version.

A file may be loaded again, so one (shard, line_no) can have several rows.
The version that counts is the non-null one with the latest ``loaded_at``,
then the largest ``line_id``.  Choosing it is a ``max(struct(...))``
aggregate keyed by (shard, line_no), combined map-side; the output stays
hash-partitioned by that key, which later per-line steps reuse without
another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import strip_one_cr

KEY = ["shard", "line_no"]


def latest_versions(lines: DataFrame) -> DataFrame:
    """(shard, line_no, loaded_at, line_id, line): the chosen version per key."""
    v = F.max(F.struct("loaded_at", "line_id", "line")).alias("v")
    return (
        lines.where(F.col("line").isNotNull())
        .groupBy(*KEY).agg(v)
        .select(*KEY, "v.loaded_at", "v.line_id", strip_one_cr(F.col("v.line")).alias("line"))
    )


def corpus_lines(lines: DataFrame) -> DataFrame:
    """(shard, line_no, line): one line per position, latest version, CR removed."""
    return latest_versions(lines).select(*KEY, "line")
