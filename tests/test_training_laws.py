"""Laws of the end-to-end training-data and preview jobs."""

from __future__ import annotations

from collections import Counter

from tessera.jobs import JOBS
from tests.conftest import data_dir


def test_prepared_batches(spark):
    folder = data_dir("sf0.001")
    rows = JOBS["prepare_training_batches"](spark, folder).collect()
    encoded = {(r["shard"], r["line_no"]): r["ids"] for r in JOBS["encode_corpus"](spark, folder).collect()}
    assert sorted((r["shard"], r["line_no"]) for r in rows) == sorted(encoded)
    sizes = Counter(r["batch_id"] for r in rows)
    last = max(sizes)
    assert all(n == 16 for b, n in sizes.items() if b != last) and 1 <= sizes[last] <= 16
    assert sorted(sizes) == list(range(last + 1))
    longest = {}
    for r in rows:
        longest[r["batch_id"]] = max(longest.get(r["batch_id"], 0), len(encoded[(r["shard"], r["line_no"])]))
    for r in rows:
        ids = encoded[(r["shard"], r["line_no"])]
        padded = ids + [0] * (longest[r["batch_id"]] - len(ids))
        assert r["x"] == padded[:-1] and r["y"] == padded[1:]


def test_preview_uses_the_best_model_and_first_head(spark):
    folder = data_dir("sf0.001")
    best = [r["n"] for r in JOBS["select_best_model"](spark, folder).collect() if r["best"]]
    bodies = sorted((r["shard"], r["line_no"], r["body"]) for r in JOBS["clean_corpus"](spark, folder).collect())
    head = "".join(list(next(b for _, _, b in bodies if b))[:4])
    rows = JOBS["train_select_preview"](spark, folder).collect()
    assert sorted(r["sample_no"] for r in rows) == [0, 1, 2, 3, 4]
    assert all(r["n"] == best[0] and r["head"] == head and r["text"].startswith(head[0]) for r in rows)
