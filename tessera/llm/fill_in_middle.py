"""Fill-in-middle training examples: a text cut at two line ends, its middle moved to the end.

The line ends of a text are kept in a compressed set of byte offsets, as roaring
bitmaps do it: the offsets are split by their high bits into containers of 65,536
values, and each container is a sorted array, a bitmap or a list of runs, whichever
is smallest.  The n-th line end is found by a search of the containers' cumulative
sizes and a selection within one container, so a cut costs the same wherever it falls.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
#: Percentage of the texts that are cut at all, and of those that put the suffix first.
CUT_PERCENT = 100
SUFFIX_FIRST_PERCENT = 50

CONTAINER_BITS = 16
BITMAP_BYTES = (1 << CONTAINER_BITS) // 8
SCHEMA = "id long, n long, form string, prefix_chars long, middle_chars long, output string"


class SortedArray(NamedTuple):
    """Few values: as they are."""

    values: np.ndarray

    def select(self, rank: int) -> int:
        return int(self.values[rank])


class Bitmap(NamedTuple):
    """Many scattered values: a bit each, with the number of bits set up to each 64-bit word."""

    words: np.ndarray
    upto: np.ndarray

    def select(self, rank: int) -> int:
        word = int(np.searchsorted(self.upto, rank, side="right"))
        before = int(self.upto[word - 1]) if word else 0
        bits = np.unpackbits(self.words[word:word + 1].view(np.uint8), bitorder="little")
        return 64 * word + int(np.flatnonzero(bits)[rank - before])


class Runs(NamedTuple):
    """Values that follow each other: the first of each run, with the number of values up to its end."""

    firsts: np.ndarray
    upto: np.ndarray

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.upto, rank, side="right"))
        return int(self.firsts[run]) + rank - (int(self.upto[run - 1]) if run else 0)


def container(low: np.ndarray) -> SortedArray | Bitmap | Runs:
    """The smallest container for sorted distinct values below 65,536."""
    first = np.flatnonzero(np.r_[True, low[1:] != low[:-1] + 1])
    if 4 * len(first) < min(2 * len(low), BITMAP_BYTES):
        return Runs(low[first].astype(np.uint16), np.r_[first[1:], len(low)])
    if 2 * len(low) <= BITMAP_BYTES:
        return SortedArray(low.astype(np.uint16))
    bits = np.zeros(8 * BITMAP_BYTES, np.uint8)
    bits[low] = 1
    words = np.packbits(bits, bitorder="little").view(np.uint64)
    return Bitmap(words, np.cumsum(np.bitwise_count(words), dtype=np.int64))


class BoundarySet:
    """A sorted set of offsets that finds its n-th member."""

    def __init__(self, offsets: np.ndarray):
        high = offsets >> CONTAINER_BITS
        starts = np.flatnonzero(np.r_[True, high[1:] != high[:-1]][:len(offsets)])
        self.keys = high[starts]
        self.upto = np.r_[starts[1:], len(offsets)][:len(starts)]
        self.containers = [container(part & ((1 << CONTAINER_BITS) - 1)) for part in np.split(offsets, starts[1:])] if len(offsets) else []

    def __len__(self) -> int:
        return int(self.upto[-1]) if len(self.upto) else 0

    def select(self, rank: int) -> int:
        """The member that ``rank`` members precede."""
        at = int(np.searchsorted(self.upto, rank, side="right"))
        before = int(self.upto[at - 1]) if at else 0
        return (int(self.keys[at]) << CONTAINER_BITS) + self.containers[at].select(rank - before)


def line_ends(text: np.ndarray) -> BoundarySet:
    """Offsets after every line feed of UTF-8 bytes, and after a last line without one."""
    ends = np.flatnonzero(text == 0x0A) + 1
    return BoundarySet(ends if not len(text) or text[-1] == 0x0A else np.r_[ends, len(text)])


def draws(seed: int, key: int | None) -> tuple[int, int, int, int]:
    """Four numbers below 2 ** 32 that only depend on the seed and the id."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return tuple(int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4))


def characters(text: bytes) -> int:
    """Code points of UTF-8 bytes."""
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def example(key: int | None, text: bytes, seed: int, cut_percent: int, suffix_first_percent: int) -> tuple:
    """(n, form, prefix_chars, middle_chars, output) of one text."""
    ends = line_ends(np.frombuffer(text, np.uint8))
    n = len(ends)
    one, other, whether, order = draws(seed, key)
    if not text or any(mark.encode() in text for mark in (PREFIX, SUFFIX, MIDDLE)) or whether % 100 >= cut_percent:
        return n, "plain", None, None, text
    a, b = (ends.select(lines - 1) if lines else 0 for lines in sorted((one % (n + 1), other % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    if order % 100 < suffix_first_percent:
        return n, "spm", characters(prefix), characters(middle), s + suffix + p + prefix + m + middle
    return n, "psm", characters(prefix), characters(middle), p + prefix + s + suffix + m + middle


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED,
                   cut_percent: int = CUT_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """(id, n, form, prefix_chars, middle_chars, output) for every row of ``docs``.

    ``n`` counts lines.  ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix
    first) or ``plain`` for a text that stays as it is: an empty one, one that contains a
    marker already, and those left out by ``cut_percent``.  Both cuts depend on ``seed``
    and the id alone, so runs agree and repeated rows give equal examples.  Null texts
    count as empty; rows without an id draw as if it were empty.  Ids are integers.  Other
    columns of ``docs`` are ignored, and an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                ids, texts = part.column("id"), part.column("text").cast(pa.binary())
                rows = [example(i.as_py(), t.as_py() or b"", seed, cut_percent, suffix_first_percent) for i, t in zip(ids, texts, strict=True)]
                n, form, prefix, middle, output = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                    ["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, SCHEMA).withColumnRenamed("id", id_col)


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made from; every marker stands in it once."""
    last = F.substring_index(output, MIDDLE, -1)
    body = F.substring_index(output, MIDDLE, 1)
    prefix_first = F.concat(F.substring_index(F.substring_index(body, SUFFIX, 1), PREFIX, -1), last, F.substring_index(body, SUFFIX, -1))
    suffix_first = F.concat(F.substring_index(body, PREFIX, -1), last, F.substring_index(F.substring_index(body, PREFIX, 1), SUFFIX, -1))
    return F.when(form == "psm", prefix_first).when(form == "spm", suffix_first).otherwise(output)
