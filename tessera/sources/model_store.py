"""A saved next-character model: vocabulary, counts and settings tables.

Each save writes a new version folder ``<root>/<version>/`` holding the
``vocabulary`` and ``counts`` tables and, last, the one-row ``settings``
table, which acts as the commit marker.  Loading reads the settings of every
version with one glob, takes the newest committed version and reads all
tables from that one folder with explicit schemas.  A save that stops half
way leaves a folder without settings, which is never loaded, so a reader
never mixes versions and never sees a partial model; a newer save replaces
the older model as a whole.  Nothing is deleted: versions are kept for
audit and can be removed by retention tooling.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

VOCABULARY = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("token_id", T.IntegerType()),
])

COUNTS = T.StructType([
    T.StructField("context", T.ArrayType(T.IntegerType())),
    T.StructField("token_id", T.IntegerType()),
    T.StructField("count", T.LongType()),
    T.StructField("context_total", T.LongType()),
])

SETTINGS = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("order", T.IntegerType()),
    T.StructField("min_count", T.IntegerType()),
    T.StructField("max_body_chars", T.IntegerType()),
    T.StructField("vocab_size", T.IntegerType()),
    T.StructField("loss", T.DoubleType()),
])


@dataclass
class SavedModel:
    version: str
    order: int
    min_count: int
    max_body_chars: int
    vocab_size: int
    loss: float | None
    vocabulary: DataFrame
    counts: DataFrame


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def save(spark: SparkSession, root: str, vocabulary: DataFrame, counts: DataFrame, order: int,
         min_count: int, max_body_chars: int, loss: float | None = None) -> str:
    """Write a new model version under ``root``; returns its version name.

    ``counts`` holds (context array<int>, token_id, count, context_total).
    """
    version = _new_version()
    path = f"{root.rstrip('/')}/{version}"
    vocabulary.select("token", "token_id").write.mode("errorifexists").parquet(f"{path}/vocabulary")
    counts.select("context", "token_id", "count", "context_total").write.mode("errorifexists").parquet(f"{path}/counts")
    v = spark.read.schema(VOCABULARY).parquet(f"{path}/vocabulary").count()
    settings = spark.createDataFrame([(version, order, min_count, max_body_chars, int(v), loss)], SETTINGS)
    settings.coalesce(1).write.mode("errorifexists").parquet(f"{path}/settings")
    return version


def latest_version(spark: SparkSession, root: str) -> dict | None:
    """Settings of the newest committed version under ``root``, or None."""
    try:
        rows = spark.read.schema(SETTINGS).parquet(f"{root.rstrip('/')}/*/settings")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    best = rows.orderBy(F.desc("version")).limit(1).collect()
    return best[0].asDict() if best else None


def load(spark: SparkSession, root: str) -> SavedModel:
    """The newest committed model under ``root``, read by explicit schema."""
    s = latest_version(spark, root)
    if s is None:
        raise FileNotFoundError(f"no saved model under {root}")
    path = f"{root.rstrip('/')}/{s['version']}"
    return SavedModel(
        s["version"], s["order"], s["min_count"], s["max_body_chars"], s["vocab_size"], s["loss"],
        spark.read.schema(VOCABULARY).parquet(f"{path}/vocabulary"),
        spark.read.schema(COUNTS).parquet(f"{path}/counts"),
    )
