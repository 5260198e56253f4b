"""Saved models: newest committed version wins; half-written versions are ignored."""

from __future__ import annotations

from tessera.sources import model_store


def test_newest_committed_version_is_loaded(spark, tmp_path):
    root = str(tmp_path / "model")
    vocab = spark.createDataFrame([("[PAD]", 0), ("a", 4)], model_store.VOCABULARY)
    c1 = spark.createDataFrame([([2], 4, 1, 1)], model_store.COUNTS)
    c2 = spark.createDataFrame([([2], 4, 5, 5)], model_store.COUNTS)
    model_store.save(spark, root, vocab, c1, 2, 8, 61, 1.0)
    v2 = model_store.save(spark, root, vocab, c2, 2, 8, 61, 0.5)
    # A save that stopped before its settings were written.
    vocab.write.parquet(f"{root}/99999999999999999999-partial/vocabulary")
    loaded = model_store.load(spark, root)
    assert loaded.version == v2 and loaded.loss == 0.5
    assert [tuple(r) for r in loaded.counts.collect()] == [([2], 4, 5, 5)]
