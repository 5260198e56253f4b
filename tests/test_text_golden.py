"""Cleaning, vocabulary, encoding and padding on a hand-written corpus.

The corpus lines are made up for the test; each exercises one cleaning rule.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import batching, cleaning, encoding, vocabulary

LINES = [
    (0, "甲：春花，秋月。"),  # kept; full-width colon normalised
    (1, "乙:春风，秋水。"),  # kept
    (2, "无题"),  # dropped: no colon
    (3, "丙:春：秋"),  # dropped: two colons after normalising
    (4, "丁:春（花）"),  # dropped: blocklist
    (5, "《戊》:春月。"),  # kept; the title is not checked
    (6, "己:a__b"),  # dropped: blocklist
    (7, "庚:_"),  # kept; a single underscore passes
    (8, "辛:"),  # kept; empty body
]


@pytest.fixture
def bodies(spark):
    lines = spark.createDataFrame([("a.txt", n, line) for n, line in LINES], "shard string, line_no int, line string")
    return cleaning.clean(lines).persist()


@pytest.fixture
def vocab(bodies):
    return vocabulary.build_vocabulary(vocabulary.token_frequencies(bodies), min_count=2).persist()


def test_cleaning_keeps_the_right_lines(bodies):
    got = {r["line_no"]: r["body"] for r in bodies.collect()}
    assert got == {0: "春花，秋月。", 1: "春风，秋水。", 5: "春月。", 7: "_", 8: ""}


def test_vocabulary_order(vocab):
    got = sorted((r["token_id"], r["token"]) for r in vocab.collect())
    assert got == [(0, "[PAD]"), (1, "[UNK]"), (2, "[CLS]"), (3, "[SEP]"),
                   (4, "春"), (5, "。"), (6, "，"), (7, "秋"), (8, "月")]


def test_encode_decode(bodies, vocab):
    enc = encoding.encode(bodies, vocab).persist()
    ids = {r["line_no"]: r["ids"] for r in enc.collect()}
    assert ids[0] == [2, 4, 1, 6, 7, 8, 5, 3]
    assert ids[8] == [2, 3]
    text = {r["line_no"]: r["text"] for r in encoding.decode(enc, vocab).collect()}
    assert text[0] == "春[UNK]，秋月。"
    assert text[8] == ""


def test_unknown_id_fails_decoding(spark, vocab):
    bad = spark.createDataFrame([("a.txt", 0, [2, 99, 3])], "shard string, line_no int, ids array<int>")
    with pytest.raises(Exception, match="not in the vocabulary"):
        encoding.decode(bad, vocab).collect()


def test_padding_and_shift(bodies, vocab):
    enc = encoding.encode(bodies, vocab)
    row = enc.where(F.col("line_no") == 5).select(encoding.pad_to(F.col("ids"), 8).alias("p")).first()
    assert row["p"] == [2, 4, 8, 5, 3, 0, 0, 0]
    shifted = enc.where(F.col("line_no") == 5).select(encoding.pad_to(F.col("ids"), 8).alias("padded")).select(
        *batching.shift("padded")).first()
    assert shifted["x"] == [2, 4, 8, 5, 3, 0, 0] and shifted["y"] == [4, 8, 5, 3, 0, 0, 0]
    cut = enc.where(F.col("line_no") == 0).select(encoding.pad_to(F.col("ids"), 4).alias("p")).first()
    assert cut["p"] == [2, 4, 1, 6]


def test_batches_of_two(bodies):
    batched = batching.in_corpus_order(bodies, batch_size=2).collect()
    sizes = {}
    for r in batched:
        sizes[r["batch_id"]] = sizes.get(r["batch_id"], 0) + 1
    assert sizes == {0: 2, 1: 2, 2: 1}
    assert sorted((r["line_no"], r["position"]) for r in batched) == [(0, 0), (1, 1), (5, 2), (7, 3), (8, 4)]


def test_length_limit_and_code_points(spark):
    long_ok = "春" * 61
    too_long = "春" * 62
    rows = [("a.txt", 0, "t:" + long_ok), ("a.txt", 1, "t:" + too_long), ("a.txt", 2, "t:𠀀á")]
    lines = spark.createDataFrame(rows, "shard string, line_no int, line string")
    kept = cleaning.clean(lines)
    assert sorted(r["line_no"] for r in kept.collect()) == [0, 2]
    toks = vocabulary.tokenize(kept.where("line_no = 2")).first()["tokens"]
    assert toks == ["𠀀", "a", "́"]
