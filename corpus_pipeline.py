"""From raw documents to shards of training text, stage by stage.

Each stage takes (spark, docs, folder of input tables) and returns the documents
that go on.  ``run`` writes every stage's result as Parquet in the shared
checkpoint folder and reads it again for the next one, so a lost executor costs
no more than the stage at work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.decontamination import decontamination_report
from tessera.llm.mixing import mixture, word_count
from tessera.llm.near_duplicates import near_duplicate_components
from tessera.llm.sharding import sharded, stored_bytes
from tessera.llm.toxicity import fit_on_labels, without_toxic
from tessera.session import job_dir
from tessera.sources import shard_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model fitted on the labelled ones doesn't find toxic."""
    return without_toxic(docs, fit_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; repeated rows count as copies, rows without an id stay."""
    owners = near_duplicate_components(docs).where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(owners, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null"))


def remove_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    hit = decontamination_report(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).where("contaminated").select("doc_id")
    return docs.join(hit, "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that a mixture of the sources draws, as often as it does, shard by shard in their shuffled order."""
    mix, _ = mixture(docs, word_count(F.col("text")))
    return mix.repartitionByRange("mix_shard", "mix_order").sortWithinPartitions("mix_shard", "mix_order").select(*docs.columns)


def cut_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their shard and their slot in it."""
    return sharded(docs, F.coalesce("text", F.lit("")), stored_bytes(F.col("text")))


#: Written behind the documents of a stage, so that half-written ones are never taken for whole.
FINISHED = T.StructType([T.StructField("attempt", T.StringType())])

STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def finished(spark: SparkSession, folder: str) -> str | None:
    """The documents of a stage that has been written to its end under ``folder``, or None."""
    attempts = shard_tables.read(spark, f"{folder}/*/finished", FINISHED)
    first = attempts and attempts.agg(F.min("attempt")).first()[0]
    return first and f"{folder}/{first}/documents"


def run(spark: SparkSession, sf_dir: str, run_name: str | None = None) -> DataFrame:
    """All stages over the documents of a folder; returns the sharded result.

    A run that was stopped goes on behind its last finished stage when it is started again with the same
    ``run_name``.  Without a name every run starts anew.
    """
    docs, root = spark.read.parquet(f"{sf_dir}/documents.parquet"), f"{job_dir(spark, 'corpus_pipeline', sf_dir)}/{run_name or uuid.uuid4().hex}"
    for name, stage in STAGES:
        path = finished(spark, f"{root}/{name}") if run_name else None
        if path is None:
            attempt = uuid.uuid4().hex
            path = f"{root}/{name}/{attempt}/documents"
            stage(spark, docs, sf_dir).write.parquet(path)
            if run_name:
                spark.createDataFrame([(attempt,)], FINISHED).write.parquet(f"{root}/{name}/{attempt}/finished")
        docs = spark.read.parquet(path)
    return docs
