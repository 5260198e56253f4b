"""Held-out losses, and counts of several model orders, against plain loops."""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict

import pytest

from tessera.jobs import JOBS
from tests.conftest import data_dir


def occurrences(ids, n):
    return [(tuple(([2] * n + ids[:j])[-(n - 1):]) if n > 1 else (), ids[j]) for j in range(1, len(ids))]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_equals_separate_fits_without_each_fold(spark, scale):
    folder = data_dir(scale)
    bodies = {(r["shard"], r["line_no"]): r["body"] for r in JOBS["clean_corpus"](spark, folder).collect()}
    encoded = {(r["shard"], r["line_no"]): list(r["ids"]) for r in JOBS["encode_corpus"](spark, folder).collect()}
    size = JOBS["build_vocabulary"](spark, folder).count()
    folds = defaultdict(list)
    for key, body in bodies.items():
        folds[int(hashlib.md5(body.encode()).hexdigest()[:8], 16) % 5].append(encoded[key])
    want, mean = {}, {}
    for n in range(1, 5):
        losses = []
        for fold, held in folds.items():
            pairs = Counter(x for f, some in folds.items() if f != fold for ids in some for x in occurrences(ids, n))
            contexts = Counter()
            for (context, _), count in pairs.items():
                contexts[context] += count
            own = [-math.log((pairs[c, t] + 1) / (contexts[c] + size)) for ids in held for c, t in occurrences(ids, n)]
            want[n, fold] = (len(held), len(own), sum(own) / len(own))
            losses += own
        mean[n] = sum(losses) / len(losses)
    best = min(mean, key=lambda n: (mean[n], -n))
    got = {(r["n"], r["fold"]): r for r in JOBS["lm_cross_validate"](spark, folder).collect()}
    assert set(got) == set(want)
    for (n, fold), (sequences, targets, loss) in want.items():
        row = got[n, fold]
        assert (row["sequences"], row["targets"], row["loss"], row["best"]) == (sequences, targets, pytest.approx(loss, rel=1e-9), n == best)
