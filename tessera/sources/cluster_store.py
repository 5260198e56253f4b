"""A saved clustering: how to scale a record, and the centres to compare it with.

A model is k x d numbers, so each version is one row in a folder of its own.  Spark
moves the row's file into place when the write is complete, so a stopped save leaves
nothing that a reader would take, and the newest version counts.  Older ones stay, and
labels given with them can be traced.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.vectors import nearest
from tessera.operators.scaling import FeatureScale
from tessera.sources import shard_tables

SCHEMA = "version string, scales array<struct<feature: string, n: bigint, median: double, mad: double>>, centres array<array<double>>, metric string"


@dataclass(frozen=True)
class SavedClustering:
    version: str
    scales: list[FeatureScale]
    centres: list[list[float]]
    metric: str

    def scaled(self) -> list[Column]:
        """The features of a record on the scale of the records that the model was fitted on."""
        return [s.apply(F.col(s.feature)) for s in self.scales]

    def label(self, records: DataFrame) -> DataFrame:
        """``records`` with ``scaled_<feature>``, ``cluster_id`` and ``distance``; ties go to the lowest cluster."""
        names = [f"scaled_{s.feature}" for s in self.scales]
        scaled = records.withColumns(dict(zip(names, self.scaled(), strict=True)))
        cluster, distance = nearest(F.array(*names), self.centres, self.metric)
        return scaled.withColumns({"cluster_id": cluster, "distance": distance})


def save(spark: SparkSession, root: str, scales: list[FeatureScale], centres: list[list[float]], metric: str = "l1") -> str:
    """Write a new version under ``root``; returns its name."""
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    row = (version, [(s.feature, s.n, s.median, s.mad) for s in scales], [list(map(float, c)) for c in centres], metric)
    spark.createDataFrame([row], SCHEMA).coalesce(1).write.mode("errorifexists").parquet(f"{root.rstrip('/')}/{version}")
    return version


def load(spark: SparkSession, root: str) -> SavedClustering | None:
    """The newest version under ``root``, or None before the first save."""
    schema = spark.createDataFrame([], SCHEMA).schema
    rows = shard_tables.read(spark, f"{root.rstrip('/')}/*", schema)
    newest = rows and rows.orderBy(F.desc("version")).first()
    if not newest:
        return None
    return SavedClustering(newest["version"], [FeatureScale(*s) for s in newest["scales"]], [list(c) for c in newest["centres"]], newest["metric"])
