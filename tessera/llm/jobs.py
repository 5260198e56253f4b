"""Jobs over the tables of an input folder, each (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.boilerplate import without_boilerplate
from tessera.llm.decontamination import decontamination_report
from tessera.llm.exact_duplicates import exact_duplicates
from tessera.llm.fill_in_middle import fill_in_middle, restored
from tessera.llm.mixing import mixture, word_count
from tessera.llm.near_duplicates import near_duplicate_components
from tessera.llm.repeated_passages import without_repeated_passages
from tessera.llm.secrets_scan import scan_secrets
from tessera.llm.sharding import SHARDS, sharded, stored_bytes
from tessera.llm.source_divergence import source_divergence
from tessera.llm.toxicity import THRESHOLD, fit_on_labels, toxicity_scores
from tessera.llm.url_filter import judge_urls
from tessera.session import checkpoint_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return near_duplicate_components(read(spark, folder, "documents"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its words and items of the benchmark."""
    report = decontamination_report(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return report.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "items")


def document_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return without_boilerplate(read(spark, folder, "documents"))


def document_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its equals."""
    return exact_duplicates(read(spark, folder, "documents"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL with the rule that fits it and the verdict."""
    return judge_urls(read(spark, folder, "pages"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words that a mixture of the sources takes from it, and the shard and place of each draw."""
    checkpoint_dir(spark)
    sized = read(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    mix, targets = mixture(sized, F.col("size"))
    times = mix.groupBy("doc_id").agg(F.count("*").alias("times"), F.sort_array(F.collect_list(F.struct("mix_shard", "mix_order"))).alias("draws"))
    return (sized.join(times, "doc_id", "left").join(F.broadcast(targets.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.coalesce("times", F.lit(0))).alias("taken"), "source",
                    *(F.coalesce(f"draws.{c}", F.array().cast(f"array<{kind}>")).alias(f"{c}s") for c, kind in (("mix_shard", "int"), ("mix_order", "long")))))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its shard and slot; shards hold nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, folder, "documents").select("doc_id", stored_bytes(F.col("text")).alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("same"))
    placed = sharded(docs, F.col("same"), F.col("size"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with counts and places of the secrets in it."""
    def listed(spans: str) -> str:
        return f"array_join(transform({spans}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"

    counts = [F.expr(f"cast(size(filter(plain, x -> x.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return scan_secrets(read(spark, folder, "documents")).select("doc_id", *counts, F.sha2(F.expr(listed("plain")), 256).alias("base_sha256"), F.expr(listed("spans")).alias("spans"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its toxicity, by a model that saw two thirds of the labels."""
    docs, held_out = read(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_on_labels(docs, read(spark, folder, "labels").where(~held_out))
    return toxicity_scores(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "worst_start", "worst_end")


def document_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-middle example, with digests of the example and of the text rebuilt from it."""
    return fill_in_middle(read(spark, folder, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """What sets the sources of each language apart: the other sources by distance, and the terms a source has more of."""
    return source_divergence(read(spark, folder, "documents"))


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with what is left of it without passages of 400 bytes that also stand elsewhere."""
    found = without_repeated_passages(read(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
