"""Exact duplicates against grouping in plain Python, and the trie's own laws."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm import exact_duplicates as module
from tessera.llm.exact_duplicates import RadixTrie, exact_duplicates


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.text("ab", max_size=8).map(str.encode), st.integers(0, 9) | st.none())))
def test_trie_holds_smallest_owners_and_counts(rows):
    trie, expected = RadixTrie(), defaultdict(list)
    for text, owner in rows:
        trie.add(text, owner, 1)
        expected[text].append(owner)
    got = {t: (o, n) for t, o, n in trie.items()}
    assert got == {t: (min((o for o in v if o is not None), default=None), len(v)) for t, v in expected.items()}


def test_rows_equal_those_grouped_in_python(spark, monkeypatch):
    rows = [(9, "a  b"), (4, "a\tb"), (5, "a b "), (6, "A b"), (7, None), (2, ""), (8, " "), (3, "\n \r"), (1, "a b"), (10, "x" * 100_000), (11, "x" * 100_000), (11, "x" * 100_000),
            (12, "x" * 99_999), (None, "a b"), (None, "alone")]
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(i)
    expected = sorted(((i, min((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256(text.encode()).hexdigest())
                       for text, ids in groups.items() for i in ids), key=str)
    df = spark.createDataFrame([(*r, "k") for r in rows], "doc_id long, text string, bucket string").repartition(3)
    got = exact_duplicates(df).collect()
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got), key=str) == expected
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in got)
    assert exact_duplicates(df.limit(0)).collect() == []


def test_tries_flushed_early_give_the_same(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(module, "HELD_BYTES", 300)
    texts = [b"aa", b"ab", b"aa", b"b", b"aa"]
    batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array([5, 4, 3, 2, 1]), pa.array([1] * 5)], ["text", "owner", "n"])
    parts = list(module._merged_early(iter([batch])))
    assert len(parts) > 1
    assert sum(sum(p.column("n").to_pylist()) for p in parts) == 5
