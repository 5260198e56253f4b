"""Robust scaling about the median by the mean absolute deviation.

Each feature is mapped to ``(x - m) / a`` where ``m`` is the exact median and
``a`` the mean absolute deviation about it; a feature with ``a = 0`` maps to
0.0.  This differs from MLlib's StandardScaler (mean and standard deviation)
and RobustScaler (median and interquartile range).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.stats import median_abs_profile, to_long_form


@dataclass(frozen=True)
class FeatureScale:
    feature: str
    n: int
    median: float
    mad: float

    def apply(self, x: Column) -> Column:
        if self.mad == 0.0:
            return F.lit(0.0)
        return (x - F.lit(self.median)) / F.lit(self.mad)


def fit_scales(df: DataFrame, features: list[str]) -> list[FeatureScale]:
    """Exact median and mean absolute deviation of each feature column.

    The result holds two numbers per feature, so it is collected.
    """
    prof = median_abs_profile(to_long_form(df, features, []), ["feature"]).collect()
    by_name = {r["feature"]: r for r in prof}
    return [FeatureScale(f, int(by_name[f]["n"]), float(by_name[f]["median"]), float(by_name[f]["mad"])) for f in features]


def apply_scales(df: DataFrame, scales: list[FeatureScale], prefix: str = "scaled_") -> DataFrame:
    return df.select("*", *[s.apply(F.col(s.feature)).alias(prefix + s.feature) for s in scales])


def approx_centres(df: DataFrame, features: list[str], accuracy: int = 100_000) -> dict[str, float]:
    """Approximate median of each feature with ``percentile_approx``.

    The returned value is a value of the column whose rank is within
    ``n / accuracy`` of the middle rank; one pass, bounded memory.
    """
    row = df.agg(*[F.percentile_approx(F.col(f), 0.5, accuracy).alias(f) for f in features]).first()
    return {f: float(row[f]) for f in features}


def mean_abs_about(df: DataFrame, centres: dict[str, float]) -> dict[str, float]:
    row = df.agg(*[F.avg(F.abs(F.col(f) - F.lit(c))).alias(f) for f, c in centres.items()]).first()
    return {f: float(row[f]) for f in centres}
