from collections import Counter

import numpy as np
import pytest

from tessera.llm import repeated_passages as rp


def by_hand(texts, length):
    """(bytes, removed, runs, kept) of every text, from a count of all strings."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in data for i in range(len(t) - length + 1))
    out = []
    for t in data:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(b for b, g in zip(t, gone[:-1], strict=True) if not g)
        out.append((len(t), int(gone.sum()), int(np.count_nonzero(gone[:-1] & ~gone[1:])), kept))
    return out


def odd_texts(seed, length):
    rng = np.random.default_rng(seed)

    def noise(n, letters="abcdefgh é漢"):
        return "".join(rng.choice(list(letters), n))

    shared, long = noise(3 * length), noise(12 * length)
    texts = [None, "", noise(length - 3), shared, shared, "ab" * (2 * length), "a" * (3 * length), noise(40, "ab") * 9, long, long[:5 * length] + "X" + long[5 * length + 1:]]
    for _ in range(25):  # parts of the same passages between other text, of lengths around the limit
        a, size = int(rng.integers(0, 2 * length)), int(length + rng.integers(-3, 6))
        texts.append(noise(int(rng.integers(0, 60))) + shared[a:a + size] + noise(int(rng.integers(0, 60))) + long[a:a + 2 * size])
    near = list(long)
    for i in rng.integers(0, len(near), 6):
        near[i] = "Z"
    return [*texts, "".join(near), noise(length) + texts[3][:length] + texts[3][:length], noise(500, "ab")]


@pytest.mark.parametrize("length", [24, 40])
def test_pieces_of_a_long_text_have_the_same_places(monkeypatch, length):
    monkeypatch.setattr(rp, "PIECE", 130)
    for text in filter(None, odd_texts(2, length)):
        data = np.frombuffer(text.encode(), np.uint8)
        if len(data) >= length:
            whole, pieces = rp.places(data, np.array([0, len(data)]), length), list(rp.places_of_long_text(data, length))
            use = whole["reach"] > 0
            for name in ("i", "reach", "first", "starts", "name", "around"):
                assert np.array_equal(np.concatenate([x[name][x["reach"] > 0] for x in pieces]), whole[name][use]), name


@pytest.mark.parametrize(("seed", "length"), [(1, 24), (2, 40), (3, 100)])
def test_equals_a_count_of_all_strings(spark, seed, length):
    texts = odd_texts(seed, length)
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)]
    found = rp.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, spans string, row int"), length=length)
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in sorted(found.collect())] == by_hand(texts, length)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    text = "".join(chr(97 + i * i % 26) for i in range(60)) + "end of it"
    docs = spark.createDataFrame([(1, text), (1, text), (None, "other text that nobody has, long enough"), (None, None), (2, "short")], "doc_id long, text string")
    found = rp.without_repeated_passages(docs, length=32)
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in found.collect()) == [(0, 0, 0), (0, 39, 0), (1, 69, 69), (1, 69, 69), (2, 5, 0)]
    assert rp.without_repeated_passages(docs.limit(0)).count() == 0


def test_many_spans_of_few_texts_are_joined_by_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr(rp, "BROADCAST_SPANS", 3)
    texts = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "row long, text string")
    spans = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], "row long, spans array<int>")
    for some, sent in ((spans, False), (spans.where("row = 1"), True)):
        joined = rp.with_spans(texts, some, "spans", "left")
        assert ("strategy=broadcast" in joined._jdf.queryExecution().logical().toString()) == sent
        assert {r.row: r.spans for r in joined.collect()} == {1: [1, 2], 2: None if sent else [3, 4], 3: None}


def test_result_is_the_same_without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(rp, "BROADCAST_SPANS", 0)
    test_equals_a_count_of_all_strings(spark, 2, 40)


def test_finished_steps_are_freed_before_texts_are_joined(spark, monkeypatch):
    freed = []
    monkeypatch.setattr(rp, "free_finished", freed.append)
    texts = spark.createDataFrame([(1, "a")], "row long, text string")
    rp.with_spans(texts, spark.createDataFrame([(1, [1, 2])], "row long, spans array<int>"), "spans")
    assert freed == [spark]


def test_texts_that_repeat_nothing_are_not_joined_with_spans(spark, monkeypatch):
    joined = []

    def with_spans(texts, *args, join=rp.with_spans):
        joined.append(texts.count())
        return join(texts, *args)

    monkeypatch.setattr(rp, "with_spans", with_spans)
    rng = np.random.default_rng(5)
    alone = ["".join(rng.choice(list("abcdefgh"), 90)) for _ in range(300)]
    texts = [*alone, alone[0] + "x" + alone[1][:60], alone[2][20:70] + alone[3]]
    found = rp.without_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), length=32)
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in sorted(found.collect())] == by_hand(texts, 32)
    assert len(joined) == 2 and max(joined) <= 10


def test_marks_miss_no_text_with_spans(spark):
    texts = spark.range(-2000, 2000).selectExpr("xxhash64(id) row", "id")
    found = rp.marked(texts, texts.where("id % 4 = 0").select("row")).groupBy((texts.id % 4 == 0).alias("has")).agg({"marked": "min", "*": "count"})
    assert {r.has: r[1:] for r in found.collect()} == {True: (True, 1000), False: (False, 3000)}
