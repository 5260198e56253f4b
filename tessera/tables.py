"""Explicit schemas and readers for the input tables.

Tables are read with a fixed schema rather than an inferred one, so a file
whose types drift fails at read time instead of producing wrong numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSE_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("shard", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

VERSE_PROMPTS = T.StructType([
    T.StructField("prompt_id", T.LongType()),
    T.StructField("head", T.StringType()),
    T.StructField("samples", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
])

MEASUREMENTS = T.StructType([
    T.StructField("measure_id", T.LongType()),
    T.StructField("breed", T.StringType()),
    T.StructField("height", T.DoubleType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("measured_at", T.TimestampType()),
])

MEASURE_CSV = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

LABELED_VECTORS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("species", T.IntegerType()),
])

PAGE_TEXTS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("text", T.StringType()),
])

SCHEMAS = {
    "verse_lines": VERSE_LINES,
    "verse_prompts": VERSE_PROMPTS,
    "measurements": MEASUREMENTS,
    "measure_csv": MEASURE_CSV,
    "labeled_vectors": LABELED_VECTORS,
    "page_texts": PAGE_TEXTS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
