"""Streaming jobs over verse lines and acrostic requests.

Each job reads its input table as a file stream and applies every
micro-batch with ``foreachBatch`` to tables under the job folder; the
stream's checkpoint (offsets and commits) lives in the same shared folder.
The batch functions are idempotent, so a micro-batch that is replayed after
a failure or a restart leaves the tables as one clean run would:

* verse lines are added to the same table as by the batch ingest
  (the latest version wins whatever the arrival order);
* a micro-batch's changes to the character counts, from the lines it adds or
  supersedes, replace its own partition;
* acrostic requests already answered by an earlier micro-batch are skipped,
  and a micro-batch's answers replace its own partition.

Runs use ``availableNow``: they process everything present and stop, which
suits scheduled runs; a long-running deployment uses a processing-time
trigger with the same functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import code_points
from tessera.operators import generation
from tessera.plans import ingest
from tessera.plans.language_model import current_model, requested_samples, sampling_model
from tessera.session import job_dir
from tessera.sources import shard_tables
from tessera.tables import SCHEMAS

COUNTS = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("freq", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])

ANSWERS = T.StructType([
    T.StructField("prompt_id", T.LongType()),
    T.StructField("sample_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("truncated", T.BooleanType()),
    T.StructField("clauses", T.IntegerType()),
    T.StructField("batch_id", T.LongType()),
])


def stream_of(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Table ``name`` under ``folder`` read as a file stream with its explicit schema.

    The pattern matches a table stored as one file or as a folder of files.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet*")


def _run(stream: DataFrame, each, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def record_count_changes(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    """Write how micro-batch ``batch_id`` changes the character counts of the clean corpus.

    Only lines at the batch's positions are counted: as they were with all
    earlier batches, taken off, and as they are with this one.
    """
    at_keys = ingest.versions(spark, root).where(F.col("batch_id") <= batch_id).join(batch.select(*ingest.KEY).distinct(), ingest.KEY, "left_semi")

    def counts(rows: DataFrame, sign: int) -> DataFrame:
        kept = ingest.classified(rows).where(F.col("outcome") == "kept")
        return kept.select(F.explode(code_points(F.col("body"))).alias("token"), F.lit(sign).alias("change"))

    changes = counts(at_keys, 1).union(counts(at_keys.where(F.col("batch_id") < batch_id), -1)).groupBy("token").agg(F.sum("change").cast("long").alias("freq"))
    shard_tables.replace_partitions(changes.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{root}/counts", "batch_id")


def stream_verse(spark: SparkSession, source: DataFrame, root: str, counts: bool = False) -> None:
    """Apply a stream of verse_lines rows to the state under ``root``."""

    def each(batch: DataFrame, batch_id: int) -> None:
        ingest.merge_verse_batch(spark, root, batch, batch_id)
        if counts:
            record_count_changes(spark, root, batch, batch_id)

    _run(source, each, f"{root}/checkpoint")


def corpus_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the clean corpus current from a stream of verse lines; returns it."""
    root = job_dir(spark, "corpus_stream_ingest", folder)
    stream_verse(spark, stream_of(spark, folder, "verse_lines"), root)
    return ingest.clean_lines(spark, root)


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    counts = shard_tables.read(spark, f"{root}/counts", COUNTS)
    if counts is None:
        return spark.createDataFrame([], "token string, freq bigint")
    return (counts.where(F.col("token").isNotNull()).groupBy("token")
            .agg(F.sum("freq").cast("long").alias("freq")).where(F.col("freq") > 0))


def token_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Keep character counts of the clean corpus current from a stream of verse lines."""
    root = job_dir(spark, "token_counts_stream", folder)
    stream_verse(spark, stream_of(spark, folder, "verse_lines"), root, counts=True)
    return token_counts(spark, root)


def stream_prompts(spark: SparkSession, source: DataFrame, root: str, model: generation.Sampler) -> None:
    """Answer a stream of verse_prompts rows, each request once."""
    answers = f"{root}/answers"

    def each(batch: DataFrame, batch_id: int) -> None:
        todo = requested_samples(batch)
        earlier = shard_tables.read(spark, answers, ANSWERS)
        if earlier is not None:
            done = earlier.where(F.col("batch_id") < batch_id).select("prompt_id").distinct()
            todo = todo.join(done, "prompt_id", "left_anti")
        verses = model.generate(todo).withColumn("batch_id", F.lit(batch_id).cast("long"))
        shard_tables.replace_partitions(verses, answers, "batch_id")

    _run(source, each, f"{root}/checkpoint")


def prompt_stream_generate(spark: SparkSession, folder: str) -> DataFrame:
    """Answer acrostic requests from a stream, each (prompt_id, sample_no) exactly once."""
    root = job_dir(spark, "prompt_stream_generate", folder)
    saved = current_model(spark, folder)
    model = sampling_model(spark, saved.vocabulary, saved.counts, saved.order, saved.vocab_size)
    stream_prompts(spark, stream_of(spark, folder, "verse_prompts"), root, model)
    answers = shard_tables.read(spark, f"{root}/answers", ANSWERS)
    if answers is None:
        return spark.createDataFrame([], generation.OUTPUT_SCHEMA)
    return answers.drop("batch_id")
