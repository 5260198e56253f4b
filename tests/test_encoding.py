"""Encoding and decoding by arrays of ids."""

from __future__ import annotations

import pytest

from tessera.operators import encoding
from tessera.plans.vectors import settled

VOCAB = [("[PAD]", 0), ("[UNK]", 1), ("[CLS]", 2), ("[SEP]", 3), ("春", 4), ("a", 5), ("𠀀", 6), (",", 7), ("\n", 8), (" ", 9), ("\\", 10)]


@pytest.fixture
def vocab(spark):
    return spark.createDataFrame(VOCAB, "token string, token_id int")


def test_known_and_unknown_characters(spark, vocab):
    bodies = spark.createDataFrame([("s", 0, "a春𠀀,\n \\"), ("s", 1, ""), ("s", 2, "b冬[a"), ("s", 3, None)], "shard string, line_no int, body string")
    ids = encoding.encode(bodies, vocab)
    assert {r.line_no: list(r.ids) for r in ids.collect()} == {0: [2, 5, 4, 6, 7, 8, 9, 10, 3], 1: [2, 3], 2: [2, 1, 1, 1, 5, 3], 3: [2, 3]}
    assert {r.line_no: r.text for r in encoding.decode(ids, vocab).collect()} == {0: "a春𠀀,\n \\", 1: "", 2: "[UNK][UNK][UNK]a", 3: ""}
    plan = ids._jdf.queryExecution().optimizedPlan().toString()
    assert not any(word in plan for word in ("Generate", "Join", "Aggregate"))


@pytest.mark.parametrize("unknown", [11, -1, None])
def test_ids_outside_the_vocabulary_fail(spark, vocab, unknown):
    rows = spark.createDataFrame([("s", 0, [2, 5, unknown, 3])], "shard string, line_no int, ids array<int>")
    with pytest.raises(Exception, match="not in the vocabulary"):
        encoding.decode(rows, vocab).collect()


def test_euclidean_clusters_of_large_values_settle(spark):
    """Values around 1e8 whose means differ in the last digits with the order of their sums."""
    points = [(i, [1e8 * (i % 3 + 1) + i / 7, 3e8 - i / 3]) for i in range(600)]
    result = settled(spark.createDataFrame(points, "id long, x array<double>").repartition(7), [[1e8, 3e8], [1.1e8, 3e8], [3e8, 3e8]])
    assert sorted(result.sizes) == [200, 200, 200]
