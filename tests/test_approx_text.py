"""Approximate character statistics stay inside their stated error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import code_points
from tessera.jobs import JOBS
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_distinct_characters_within_five_percent(spark, scale):
    folder = data_dir(scale)
    tokens = JOBS["clean_corpus"](spark, folder).select("shard", F.explode(code_points(F.col("body"))).alias("t"))
    exact = {r["shard"]: r["n"] for r in tokens.groupBy("shard").agg(F.countDistinct("t").alias("n")).collect()}
    exact[None] = tokens.select("t").distinct().count()
    est = {r["shard"]: r["est_distinct"] for r in JOBS["distinct_chars_approx"](spark, folder).collect()}
    assert set(est) >= set(exact)
    for shard, n in exact.items():
        assert abs(est[shard] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_heavy_tokens_band(spark, scale):
    folder = data_dir(scale)
    freqs = {r["token"]: r["freq"] for r in JOBS["token_frequencies"](spark, folder).collect()}
    total = sum(freqs.values())
    heavy = {r["token"]: r["est_freq"] for r in JOBS["heavy_tokens_approx"](spark, folder).collect()}
    assert all(t in heavy for t, f in freqs.items() if f >= 0.005 * total)
    assert all(freqs[t] >= 0.004 * total for t in heavy)
    assert all(abs(heavy[t] - freqs[t]) <= 0.0005 * total for t in heavy)
