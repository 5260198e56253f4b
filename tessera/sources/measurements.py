"""Measurement records: one row per record, usable rows and rejects.

Records may be delivered more than once as identical rows, so rows are
deduplicated by ``measure_id`` (an aggregation with map-side combine; a key
has only a few copies).  A record is usable for clustering when both height
and weight are present and not NaN; other values (zero, negative, outliers)
are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["height", "weight"]


def _bad(c: str) -> Column:
    return F.col(c).isNull() | F.isnan(F.col(c))


def distinct_records(measurements: DataFrame) -> DataFrame:
    """One row per measure_id.

    Rows sharing a measure_id are identical copies, so a whole-row
    ``distinct`` (a hash aggregate, combined map-side) keeps exactly one.
    """
    return measurements.distinct()


def valid_measurements(measurements: DataFrame) -> DataFrame:
    """One row per measure_id with non-null, non-NaN height and weight."""
    rows = measurements.where(~_bad("height") & ~_bad("weight"))
    return distinct_records(rows).select("measure_id", "breed", "height", "weight")


def rejected_measurements(measurements: DataFrame) -> DataFrame:
    """Records that cannot be clustered, with the reason."""
    reason = (
        F.when(F.col("height").isNull(), "null_height")
        .when(F.isnan("height"), "nan_height")
        .when(F.col("weight").isNull(), "null_weight")
        .otherwise("nan_weight")
    )
    rows = measurements.where(_bad("height") | _bad("weight"))
    return distinct_records(rows).select("measure_id", "breed", "height", "weight", reason.alias("reason"))


def breed_key(col: Column) -> Column:
    """Breed grouping key: trimmed of white space and lower-cased."""
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))
