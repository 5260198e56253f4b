"""Properties over generated inputs: round trips, partitions of rows, sums.

The generated corpus lines are made up for the test from a small alphabet
that includes the delimiters, blocklisted brackets, terminators, a character
beyond U+FFFF and a combining mark.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators import batching, cleaning, encoding, kmeans, vocabulary

ALPHABET = list("春花秋月，。:：(_ab") + ["𠀀", "́", " "]
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=25)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _lines(spark, texts):
    rows = [("s%d.txt" % (i % 3), i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "shard string, line_no int, line string")


@SETTINGS
@given(texts=LINES)
def test_decode_inverts_encode_for_known_characters(spark, texts):
    bodies = cleaning.clean(_lines(spark, texts)).persist()
    vocab = vocabulary.build_vocabulary(vocabulary.token_frequencies(bodies), min_count=1)
    enc = encoding.encode(bodies, vocab)
    got = {(r["shard"], r["line_no"]): r["text"] for r in encoding.decode(enc, vocab).collect()}
    want = {(r["shard"], r["line_no"]): r["body"] for r in bodies.collect()}
    assert got == want
    sizes = enc.select(F.size("ids").alias("n"), "shard", "line_no").collect()
    lengths = {(r["shard"], r["line_no"]): len(r["body"]) for r in bodies.collect()}
    assert all(r["n"] == lengths[(r["shard"], r["line_no"])] + 2 for r in sizes)
    bodies.unpersist()


@SETTINGS
@given(texts=LINES, seed=st.integers(0, 5))
def test_every_body_is_in_one_batch_per_epoch(spark, texts, seed):
    bodies = cleaning.clean(_lines(spark, texts)).select("shard", "line_no").persist()
    n = bodies.count()
    rows = batching.shuffled_epochs(bodies, 2, seed, batch_size=4).collect()
    for e in (0, 1):
        pos = sorted(r["position"] for r in rows if r["epoch"] == e)
        assert pos == list(range(n))
        keys = [(r["shard"], r["line_no"]) for r in rows if r["epoch"] == e]
        assert len(set(keys)) == n
    again = batching.shuffled_epochs(bodies.repartition(3), 2, seed, batch_size=4).collect()
    assert sorted(tuple(r) for r in rows) == sorted(tuple(r) for r in again)
    bodies.unpersist()


@SETTINGS
@given(points=st.lists(st.tuples(st.integers(-5, 5), st.integers(-5, 5)), min_size=4, max_size=30))
def test_kmeans_does_not_depend_on_partitioning(spark, points):
    rows = [(i, [float(x), float(y)]) for i, (x, y) in enumerate(points)]
    df = spark.createDataFrame(rows, "id long, x array<double>")
    start = [list(map(float, p)) for p in points[:3]]
    a = kmeans.fit(df, start, 10)
    b = kmeans.fit(df.repartition(5), start, 10)
    assert a.centres == b.centres and a.sizes == b.sizes and a.iterations == b.iterations
    assert sum(a.sizes) == len(points)
