"""Laws of mixtures and shards."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corpus_pipeline import mix_sources
from tessera.llm.jobs import document_mixture
from tessera.llm.mixing import capped_targets, mixture, split_quotas, word_count
from tessera.llm.sharding import minimax_cuts, sharded, stored_bytes


def test_targets_share_the_excess_of_full_sources():
    assert capped_targets([10, 100, 100], [3, 1, 2], 150) == [20.0, 130 / 3, 260 / 3]
    assert capped_targets([0, 0], [1, 1], 0) == [0, 0]


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=5), st.integers(1, 9))
def test_shards_get_every_block_once(quotas, shards):
    dealt = split_quotas(np.array(quotas), shards, np.random.default_rng(1))
    assert dealt.shape == (shards, len(quotas)) and dealt.sum(axis=0).tolist() == quotas
    assert np.ptp(dealt.sum(axis=1)) <= max(1, int(np.log2(shards)) + 1)


def test_mixture_meets_its_targets_and_repeats_itself(spark):
    rows = [(i, " ".join("w" * (1 + i % 30)), None if i % 5 == 4 else f"s{i % 5}", i) for i in range(1500)] + [(9000, None, "s0", 0), (9001, " ", "s1", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_shard int")
    mix, targets = mixture(docs, word_count(F.col("text")))
    taken = {r["source"]: r["n"] for r in mix.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("n")).collect()}
    for r in targets.collect():
        assert abs(taken[r["source"]] - r["target"]) <= 30
    assert mix.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2
    again, _ = mixture(docs.repartition(7), word_count(F.col("text")))
    assert sorted(mix.select("doc_id", "mix_shard", "mix_order").collect()) == sorted(again.select("doc_id", "mix_shard", "mix_order").collect())
    assert mixture(docs.limit(0), word_count(F.col("text")))[0].collect() == []


def test_mixed_documents_come_in_the_order_dealt(spark, table_folder):
    folder = table_folder("documents", [(i, f"some text {i}", f"s{i % 3}") for i in range(900)], "doc_id long, text string, source string")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mix, _ = mixture(docs, word_count(F.col("text")))
    dealt = sorted((r["mix_shard"], r["mix_order"], r["doc_id"]) for r in mix.collect())
    assert [r["doc_id"] for r in mix_sources(spark, docs, folder).collect()] == [i for _, _, i in dealt]
    rows = document_mixture(spark, folder).collect()
    assert sorted((s, o, r["doc_id"]) for r in rows for s, o in zip(r["mix_shards"], r["mix_orders"], strict=True)) == dealt


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=12), st.integers(1, 5))
def test_largest_shard_is_the_smallest_possible(sizes, shards):
    def best(rest, k):
        return sum(rest) if k == 1 else min(max(sum(rest[:i]), best(rest[i:], k - 1)) for i in range(len(rest) + 1))

    of, capacity = minimax_cuts(np.array(sizes), shards)
    sums = np.bincount(of, sizes, minlength=shards)
    assert capacity == best(sizes, shards) == sums.max() and len(sums) == shards and (np.diff(of) >= 0).all()


def test_shards_keep_equal_texts_together_with_gapless_slots(spark):
    rows = [(i % 700, f"text {i % 400}" if i % 3 else "copied", i) for i in range(2000)] + [(None, None, 1), (5, "", 2), (5, "", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    got = sharded(docs, F.coalesce("text", F.lit("")), stored_bytes(F.col("text")), 8, numbered_rows=100).toPandas()
    assert len(got) == len(rows)
    assert got.fillna({"text": ""}).groupby("text")["shard"].nunique().max() == 1
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])
    sizes = got[got["text"] != "copied"].groupby("shard")["text"].apply(lambda t: t.fillna("").str.len().sum() + 16 * len(t))
    assert len(sizes) == 7 and sizes.max() < 1.1 * sizes.min()
    assert sharded(docs.limit(0), F.col("text"), stored_bytes(F.col("text"))).collect() == []
