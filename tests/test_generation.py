"""Laws of acrostic sampling, and the Spark path against the plain sampler."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import TERMINATORS
from tessera.operators import generation
from tessera.plans import language_model as lm
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def fitted(spark):
    fit = lm.Fitted(spark, data_dir("sf0.001"))
    sampler = lm.sampling_model(spark, fit.prep.vocab, lm._as_context_array(fit.counts), 2, fit.vocab_size)
    return fit, sampler


def _requests(spark, heads):
    rows = [(i, s, h) for i, h in enumerate(heads) for s in range(3)]
    return spark.createDataFrame(rows, "prompt_id long, sample_no int, head string")


HEADS = ["春花秋月", "", " x𠀀", "，。"]


def test_clauses_follow_the_head(spark, fitted):
    _, sampler = fitted
    out = sampler.generate(_requests(spark, HEADS)).collect()
    assert len(out) == len(HEADS) * 3
    for r in out:
        head = HEADS[r["prompt_id"]]
        assert r["clauses"] == len(head)
        if head == "":
            assert r["text"] == ""
            continue
        assert r["text"].startswith(head[0])
        if not r["truncated"] and not any(t in head for t in TERMINATORS):
            clauses, cur = [], ""
            for ch in r["text"]:
                cur += ch
                if ch in TERMINATORS:
                    clauses.append(cur)
                    cur = ""
            assert [c[0] for c in clauses] == list(head)


def test_draws_come_from_the_top_k(fitted):
    model = fitted[1].model
    allowed = {key: set(ids.tolist()) for key, (ids, _) in model.table.items()}
    for key, ids in allowed.items():
        assert len(ids) <= generation.TOP_K and min(ids) >= 3


def test_spark_path_equals_plain_sampler_and_ignores_partitioning(spark, fitted):
    model = fitted[1].model
    req = _requests(spark, HEADS)
    a = sorted(tuple(r) for r in generation.generate(req, model).collect())
    b = sorted(tuple(r) for r in generation.generate(req.repartition(5), model).collect())
    assert a == b
    plain = sorted((i, s, *generation.sample_verse(model, h, i, s), len(h))
                   for i, h in enumerate(HEADS) for s in range(3))
    assert a == plain


def test_vocabulary_without_terminator_is_rejected(spark, fitted):
    fit, _ = fitted
    vocab = fit.prep.vocab.where(~F.col("token").isin(*TERMINATORS))
    with pytest.raises(ValueError):
        lm.sampling_model(spark, vocab, lm._as_context_array(fit.counts), 2, fit.vocab_size)
