"""Owners of equal texts, found by whole byte strings in radix tries.

White space runs count as one space.  Texts are dealt out by a hash of their
length and content, and each task puts the full byte strings into compressed
radix tries whose terminal nodes hold the smallest id and the number of rows.
The hash only deals texts out; equality is that of all bytes.

Copies are merged in tries over the input partitions before the shuffle, so a
text that a third of all rows hold crosses it once per task.  After the shuffle
Spark's sort, which spills to disk, brings one bucket of hashes after the
other; each has a subtree of its own, written out and freed when it is
complete, so memory is bounded by a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Distinct bytes of text a task holds before the shuffle.
HELD_BYTES = 32 << 20
#: Buckets of hashes, each a subtree.
BUCKETS = 1 << 24
ROW = "text binary, owner long, n long"


def one_spaced(text: Column | str) -> Column:
    """Text with every run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


class RadixTrie:
    """Byte strings with their smallest owner and row count; chains of single children are one edge."""

    def __init__(self) -> None:
        self.root: list = [b"", {}, None]
        self.held = 0

    def add(self, text: bytes, owner: int | None, n: int) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                child = node[1][text[at]] = [text[at:], {}, None]
                self.held += len(text) - at + 200
                node, at = child, len(text)
                continue
            shared = _shared_length(child[0], text, at)
            if shared < len(child[0]):
                upper = [child[0][:shared], {child[0][shared]: child}, None]
                child[0] = child[0][shared:]
                child = node[1][text[at]] = upper
            node, at = child, at + shared
        if node[2] is None:
            node[2] = [owner, n]
        else:
            node[2][0] = owner if node[2][0] is None else node[2][0] if owner is None else min(owner, node[2][0])
            node[2][1] += n

    def items(self) -> Iterator[tuple[bytes, int | None, int]]:
        stack = [(b"", self.root)]
        while stack:
            before, (edge, children, value) = stack.pop()
            text = before + edge
            if value:
                yield text, *value
            stack += [(text, child) for child in children.values()]


def _shared_length(edge: bytes, text: bytes, at: int) -> int:
    if text.startswith(edge, at):
        return len(edge)
    low, high = 0, min(len(edge), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if edge[:middle] == text[at:at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _rows(trie: RadixTrie) -> Iterator[pa.RecordBatch]:
    columns, size = ([], [], []), 0
    for row in trie.items():
        for column, value in zip(columns, row, strict=True):
            column.append(value)
        size += len(row[0])
        if size > 4 << 20:
            yield _batch(columns)
            columns, size = ([], [], []), 0
    if columns[0]:
        yield _batch(columns)


def _batch(columns: tuple[list, list, list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())], ["text", "owner", "n"])


def _merged_early(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie = RadixTrie()
    for batch in batches:
        for text, owner, n in zip(*(batch.column(c) for c in ("text", "owner", "n")), strict=True):
            trie.add(text.as_py(), owner.as_py(), n.as_py())
            if trie.held > HELD_BYTES:
                yield from _rows(trie)
                trie = RadixTrie()
    yield from _rows(trie)


def _merged_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by bucket to one row for each distinct text."""
    trie, current, done, size = RadixTrie(), None, ([], [], []), 0
    for batch in batches:
        for bucket, text, owner, n in zip(*(batch.column(c) for c in ("bucket", "text", "owner", "n")), strict=True):
            if (bucket := bucket.as_py()) != current:
                for row in trie.items():
                    for column, value in zip(done, row, strict=True):
                        column.append(value)
                    size += len(row[0])
                if size > 4 << 20:
                    yield _digests(done)
                    done, size = ([], [], []), 0
                trie, current = RadixTrie(), bucket
            trie.add(text.as_py(), owner.as_py(), n.as_py())
    for row in trie.items():
        for column, value in zip(done, row, strict=True):
            column.append(value)
    if done[0]:
        yield _digests(done)


def _digests(columns: tuple[list, list, list]) -> pa.RecordBatch:
    import hashlib

    digests = pa.array([hashlib.sha256(t).hexdigest() for t in columns[0]], pa.string())
    return pa.RecordBatch.from_arrays([digests, pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())], ["text_sha256", "keep_id", "group_size"])


def text_owners(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(text_sha256, keep_id, group_size) for each distinct text of ``docs``."""
    rows = docs.select(one_spaced(F.col(text_col)).cast("binary").alias("text"), F.col(id_col).cast("long").alias("owner"), F.lit(1).cast("long").alias("n"))
    dealt = (rows.mapInArrow(_merged_early, ROW)
             .withColumn("key", F.xxhash64(F.length("text"), "text")).withColumn("bucket", F.pmod("key", F.lit(BUCKETS)))
             .repartition("bucket").sortWithinPartitions("bucket").select("bucket", "text", "owner", "n"))
    return dealt.mapInArrow(_merged_by_bucket, "text_sha256 string, keep_id long, group_size long")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Of equal texts the row with the smallest id stays.  A row without an id stays
    only if no row of its group has one.  Rows repeated under one id count one by one in
    ``group_size`` and share their verdict.  An empty table gives an empty result.
    """
    marked = docs.select(F.col(id_col), F.sha2(one_spaced(F.col(text_col)), 256).alias("text_sha256"))
    return (marked.join(text_owners(docs, id_col, text_col), "text_sha256")
            .select(id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
