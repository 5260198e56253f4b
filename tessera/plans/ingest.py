"""Ingest jobs: raw measurement CSV files and raw verse lines into clean tables.

The verse ingest is incremental.  Each run appends the raw rows that it doesn't hold yet,
told by their ``line_id``, to the table ``versions``.  From it come two tables, the clean
corpus and the quarantine (null lines, superseded versions, lines that fail cleaning),
partitioned by a hash of the file name.  Every partition of them says from how many raw rows it was
made, and those that lag behind are written anew.  So a batch costs what its files hold,
and a run that stops between any two writes is made good by the next one.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import MAX_BODY_CHARS, body_of, normalize_colons, strip_one_cr
from tessera.operators.cleaning import rejection_reason
from tessera.operators.joins import broadcast_if_small
from tessera.session import RunFolder, job_dir
from tessera.sources import measure_csv, shard_tables
from tessera.sources.measurements import distinct_records
from tessera.tables import read_table

KEY = ["shard", "line_no"]
ROW = ["shard", "line_no", "line_id", "loaded_at", "line"]

VERSIONS = T.StructType([
    T.StructField("shard", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])

#: Partitions of the clean corpus and of the quarantine.
BUCKETS = 64
CLEAN = T.StructType([T.StructField("shard", T.StringType()), T.StructField("line_no", T.IntegerType()), T.StructField("body", T.StringType()),
                      T.StructField("made_from", T.LongType()), T.StructField("bucket", T.LongType())])
QUARANTINE = T.StructType([*VERSIONS.fields[:5], T.StructField("reason", T.StringType()), T.StructField("made_from", T.LongType()), T.StructField("bucket", T.LongType())])

#: Parsed CSV lines, good and bad ones, and the files that they were read from.  ``version`` tells the runs apart.
CSV_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("breed", T.StringType()),
    T.StructField("height", T.DoubleType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("version", T.LongType()),
])
CSV_FILES = T.StructType([T.StructField("file", T.StringType()), T.StructField("digest", T.StringType()), T.StructField("version", T.LongType())])


# ---------------------------------------------------------------- CSV files

def measure_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of raw measurement CSV lines, parsed by each file's header.

    Writes good rows to a typed table and bad lines (file, line_no, raw
    text, reason) to a quarantine table in a fresh run folder.
    """
    parsed = measure_csv.parse(read_table(spark, folder, "measure_csv"))
    out = RunFolder(spark, "measure_csv_ingest", folder)
    path = out.write(parsed.select(*measure_csv.OUTPUT_COLUMNS, "line"), "parsed")
    parsed = spark.read.parquet(path)
    out.write(parsed.where(F.col("status") == "ok").select("file", "line_no", "breed", "height", "weight", "age"),
              "measurements")
    out.write(parsed.where(F.col("status") != "ok").select("file", "line_no", "line", F.col("status").alias("reason")),
              "quarantine")
    return parsed.select(*measure_csv.OUTPUT_COLUMNS)


def merged_files(spark: SparkSession, root: str) -> DataFrame:
    """(file, digest, version) of the newest version of every CSV file merged under ``root``."""
    files = shard_tables.read(spark, f"{root}/files", CSV_FILES)
    if files is None:
        return spark.createDataFrame([], CSV_FILES)
    return files.groupBy("file").agg(F.max(F.struct("version", "digest")).alias("newest")).select("file", "newest.digest", "newest.version")


def merge_csv_files(spark: SparkSession, raw: DataFrame, root: str) -> None:
    """Parse the CSV files in ``raw`` (measure_csv columns) that are new or have changed, and add their lines under ``root``.

    A file is told by its name, and its content by a digest of its lines.  Lines are only ever added, under a new version, and a
    file's new version counts once it is listed, after its lines are written.  So a run that stops
    leaves the earlier version in force, and merging the same files again writes nothing.
    """
    raw = raw.withColumn("file", F.coalesce("file", F.lit("")))
    lines = F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)"))
    found = raw.groupBy("file").agg(F.concat_ws(":", F.count(F.lit(1)), lines).alias("digest"))
    changed = found.join(merged_files(spark, root), ["file", "digest"], "left_anti").persist()
    if not changed.isEmpty():
        version = F.lit(time.time_ns()).alias("version")
        parsed = measure_csv.parse(raw.join(broadcast_if_small(changed.select("file")), "file", "left_semi"))
        parsed.select(*CSV_LINES.names[:-1], version).write.mode("append").partitionBy("version").parquet(f"{root}/lines")
        changed.select("file", "digest", version).write.mode("append").parquet(f"{root}/files")
    changed.unpersist()


def merged_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """The parsed lines of the newest version of every file under ``root``; those with a ``status`` other than ok are its quarantine."""
    lines = shard_tables.read(spark, f"{root}/lines", CSV_LINES)
    if lines is None:
        return spark.createDataFrame([], CSV_LINES)
    return lines.join(broadcast_if_small(merged_files(spark, root).select("file", "version")), ["file", "version"], "left_semi")


def measurement_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The typed measurements together with the good lines of all CSV files merged so far, one row per record.

    A changed file replaces its earlier lines.  Only CSV lines are stored, see :func:`merge_csv_files`; the
    typed measurements are read where they are.
    """
    root = job_dir(spark, "measurement_merge/files", folder)
    merge_csv_files(spark, read_table(spark, folder, "measure_csv"), root)
    csv_rows = merged_csv_lines(spark, root).where(F.col("status") == "ok").select(
        F.concat("file", F.lit("#"), F.col("line_no").cast("string")).alias("record_key"), F.lit("csv").alias("source"), "breed", "height", "weight")
    table_rows = distinct_records(read_table(spark, folder, "measurements")).select(
        F.col("measure_id").cast("string").alias("record_key"), F.lit("table").alias("source"), "breed", "height", "weight")
    return table_rows.unionByName(csv_rows).where(F.col("record_key").isNotNull())


# ---------------------------------------------------------------- verse lines

def versions(spark: SparkSession, root: str) -> DataFrame:
    """Every raw verse row taken in under ``root``."""
    rows = shard_tables.read(spark, f"{root}/versions", VERSIONS)
    return spark.createDataFrame([], VERSIONS) if rows is None else rows


def merge_verse_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int | None = None) -> None:
    """Add the raw verse rows (verse_lines columns) that aren't under ``root`` yet, and bring its tables up to date.

    With a ``batch_id`` the batch replaces what an earlier try of the same batch wrote.
    """
    known, path = versions(spark, root), f"{root}/versions"
    if batch_id is not None:
        known = known.where(F.col("batch_id") != batch_id)
    new = batch.select(*ROW).dropDuplicates(["line_id"]).join(known.select("line_id"), "line_id", "left_anti").select(*ROW)
    if batch_id is None:
        new.withColumn("batch_id", F.lit(-1).cast("long")).write.mode("append").partitionBy("batch_id").parquet(path)
    else:
        shard_tables.replace_partitions(new.withColumn("batch_id", F.lit(batch_id).cast("long")), path, "batch_id")
    refresh_tables(spark, root)


def refresh_tables(spark: SparkSession, root: str) -> None:
    """Write the partitions of the clean corpus and the quarantine that weren't made from all raw rows.

    A row without a line in each partition holds that number, also where nothing else is left.
    """
    bucket = F.pmod(F.xxhash64("shard"), F.lit(BUCKETS))
    held = {r["bucket"]: r["count"] for r in versions(spark, root).groupBy(bucket.alias("bucket")).count().collect()}  # one row per bucket
    outcomes = {"clean": F.col("outcome") == "kept", "quarantine": F.col("outcome") != "kept"}
    columns = {"clean": ["shard", "line_no", "body"], "quarantine": [*ROW, "reason"]}
    for table, schema in (("clean", CLEAN), ("quarantine", QUARANTINE)):
        written = shard_tables.read(spark, f"{root}/{table}", schema)
        made_from = {} if written is None else {r["bucket"]: r["made_from"] for r in written.where("made_from is not null").select("bucket", "made_from").collect()}
        late = [(b, n) for b, n in held.items() if made_from.get(b) != n]
        if late:
            rows = classified(versions(spark, root).where(bucket.isin([b for b, _ in late]))).where(outcomes[table]).withColumnRenamed("outcome", "reason")
            marks = spark.createDataFrame(late, "bucket long, made_from long")
            out = rows.select(*columns[table], bucket.alias("bucket")).unionByName(marks, allowMissingColumns=True)
            shard_tables.replace_partitions(out, f"{root}/{table}", "bucket")


def classified(rows: DataFrame) -> DataFrame:
    """Raw verse rows with ``outcome``, ``kept`` or the reason why not, and the ``body`` of those kept."""
    latest = F.max(F.when(F.col("line").isNotNull(), F.struct("loaded_at", "line_id"))).over(Window.partitionBy(*KEY))
    text = strip_one_cr(F.col("line"))
    outcome = (F.when(F.col("line").isNull(), "null_line").when(F.struct("loaded_at", "line_id") != F.col("latest"), "superseded")
               .otherwise(rejection_reason(text, MAX_BODY_CHARS)))
    return (rows.select(*ROW, latest.alias("latest")).select(*ROW, outcome.alias("outcome"))
            .withColumn("body", F.when(F.col("outcome") == "kept", body_of(normalize_colons(text)))))


def _lines(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    rows = shard_tables.read(spark, f"{root}/{table}", schema)
    return spark.createDataFrame([], schema) if rows is None else rows.where("made_from is null")


def clean_lines(spark: SparkSession, root: str) -> DataFrame:
    """(shard, line_no, body) of the clean corpus table under ``root``."""
    return _lines(spark, root, "clean", CLEAN).select("shard", "line_no", "body")


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table under ``root``: every other raw row with the reason."""
    return _lines(spark, root, "quarantine", QUARANTINE).select(*ROW, "reason")


def ingest_verse(spark: SparkSession, folder: str, root: str, until=None) -> None:
    """Take in every row of the folder's verse lines (loaded up to ``until``) that is new."""
    rows = read_table(spark, folder, "verse_lines")
    merge_verse_batch(spark, root, rows if until is None else rows.where(F.col("loaded_at") <= F.lit(until)))


def corpus_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the clean corpus and quarantine tables up to date with every verse line loaded so far."""
    root = job_dir(spark, "corpus_ingest", folder)
    ingest_verse(spark, folder, root)
    return clean_lines(spark, root)
