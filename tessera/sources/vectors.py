"""Labelled feature vectors: validation into usable rows and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMS = 4


def vector_status(features: str = "features", dims: int = DIMS):
    f = F.col(features)
    return (
        F.when(f.isNull(), "null_vector")
        .when(F.size(f) != dims, "wrong_length")
        .when(F.exists(f, lambda v: v.isNull()), "null_element")
        .when(F.exists(f, lambda v: F.isnan(v)), "nan_element")
        .otherwise("ok")
    )


def validate_vectors(vectors: DataFrame, dims: int = DIMS) -> DataFrame:
    """(vec_id, status, features, species): status 'ok' or the first failing reason."""
    return vectors.select(
        "vec_id", vector_status("features", dims).alias("status"),
        F.col("features").cast("array<double>").alias("features"), "species")


def valid_vectors(vectors: DataFrame, dims: int = DIMS) -> DataFrame:
    return validate_vectors(vectors, dims).where(F.col("status") == "ok").drop("status")
