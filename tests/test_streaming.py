"""Streaming ingest and generation: arrival order, restarts and retries."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.jobs import JOBS
from tessera.plans import ingest
from tessera.plans.language_model import current_model, sampling_model
from tessera.streaming import verse
from tests.conftest import data_dir


def _deliver(spark, df, path: str) -> None:
    df.coalesce(1).write.mode("append").parquet(path)


def test_verse_stream_handles_late_versions_and_restarts(spark, tmp_path):
    folder = data_dir("odd")
    lines = spark.read.parquet(f"{folder}/verse_lines.parquet")
    # Newest rows first, so older versions of re-delivered lines arrive late.
    ranked = lines.withColumn("part", F.ntile(3).over(Window.orderBy(F.desc("loaded_at"), F.desc("line_id"))))
    source = str(tmp_path / "source")
    root = str(tmp_path / "state")
    for part in (1, 2, 3):
        _deliver(spark, ranked.where(F.col("part") == part).drop("part"), f"{source}/verse_lines.parquet")
        verse.stream_verse(spark, verse.stream_of(spark, source, "verse_lines"), root, counts=True)
    verse.stream_verse(spark, verse.stream_of(spark, source, "verse_lines"), root, counts=True)
    got = sorted(tuple(r) for r in ingest.clean_lines(spark, root).collect())
    want = sorted(tuple(r) for r in JOBS["clean_corpus"](spark, folder).collect())
    assert got == want
    counts = sorted(tuple(r) for r in verse.token_counts(spark, root).collect())
    exact = sorted((r["token"], r["freq"]) for r in JOBS["token_frequencies"](spark, folder).collect())
    assert counts == exact


def test_prompt_stream_answers_each_request_once(spark, tmp_path):
    folder = data_dir("sf0.001")
    prompts = spark.read.parquet(f"{folder}/verse_prompts.parquet")
    source = str(tmp_path / "source")
    root = str(tmp_path / "answers")
    saved = current_model(spark, folder)
    model = sampling_model(spark, saved.vocabulary, saved.counts, saved.order, saved.vocab_size)
    _deliver(spark, prompts, f"{source}/verse_prompts.parquet")
    verse.stream_prompts(spark, verse.stream_of(spark, source, "verse_prompts"), root, model)
    _deliver(spark, prompts, f"{source}/verse_prompts.parquet")  # every request retried
    verse.stream_prompts(spark, verse.stream_of(spark, source, "verse_prompts"), root, model)
    rows = spark.read.parquet(f"{root}/answers").collect()
    keys = [(r["prompt_id"], r["sample_no"]) for r in rows]
    assert len(keys) == len(set(keys))
    batch = sorted((r["prompt_id"], r["sample_no"], r["text"]) for r in JOBS["acrostic_requests"](spark, folder).collect())
    assert sorted((r["prompt_id"], r["sample_no"], r["text"]) for r in rows) == batch
