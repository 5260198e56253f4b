"""Passages that also stand elsewhere, removed byte by byte.

Every byte that lies in a string of ``length`` bytes which starts at a second place goes,
in the same document or in another.  The strings are found by prefix doubling, as it
builds a suffix array, over places that the text itself picks out:

* A place is where the hash of a few bytes is least among ``length // 4`` neighbours.
  Equal strings have the same places, so about one byte in fifty has to be sorted.
  A place stands for the starts before it whose strings see it first.
* The places are sorted by the text up to the next one and get the rank of their equals;
  a place without an equal is out.  Then pairs of ranks at offset 1, 2, 4, ... places are
  sorted and ranked anew, until a place is out or its rank covers all
  that equal strings are sure to share.
* What is left are classes of places with equal text after them.  If the text around a place equals
  that around another one, all its starts repeat.  Only where a repeated passage begins
  or ends do starts have to be told apart, by sorting a hash of each string.

Sorting deals equal places out to several tasks, and ranks are matched where
partitions meet.  So a passage that a third of all documents have needs no task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.words import SLICE_BYTES, mix, text_slices, utf8
from tessera.session import checkpoint_dir, free_finished

#: Bytes of the shortest repeated string that is removed.
LENGTH = 400
#: Texts are searched in pieces of about this many bytes, which bounds a task's memory.
PIECE = 1 << 20
#: Places or spans, of all texts together, that are sent to every task at most; more are joined by a shuffle.
BROADCAST_SPANS = 1_000_000
#: Texts with spans are marked in so many slots of 64 bits at most, which every task gets.
SLOT_BITS = 20

#: A rank is made of a round, a partition and a row in it.
ROUND_BIT, PART_BIT = 58, 36
LAST_ROW = (1 << PART_BIT) - 1

BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(400).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLACES = "row long, i int, reach int, first int, starts int, salt int, sure boolean, name long, around long"
_powers: list[np.ndarray] = []


class StringHashes:
    """Hashes of any strings within some bytes, each from two running sums."""

    def __init__(self, data: np.ndarray):
        if not _powers or len(_powers[0]) <= len(data):
            steps = [np.full(max(SLICE_BYTES, len(data)) + 1, b, np.uint64) for b in (BASE, pow(BASE, -1, 1 << 64))]
            for x in steps:
                x[0] = 1
            _powers[:] = [np.cumprod(x, dtype=np.uint64) for x in steps]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * _powers[0][:len(data)], out=self.sums[1:])

    def raw(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * _powers[1][starts]

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix(self.raw(starts, ends) + (ends - starts).astype(np.uint64)).view(np.int64)

    def all_of(self, size: int) -> np.ndarray:
        """Of every string of ``size`` bytes; the upper bits are well mixed."""
        n = len(self.sums) - size
        return (self.sums[size:] - self.sums[:n]) * _powers[1][:n]


def least_of_windows(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest value of every window, from running minima of blocks in both directions."""
    blocks = np.full((-(-len(values) // size), size), np.iinfo(np.uint64).max, np.uint64)
    blocks.ravel()[:len(values)] = values
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - size + 1
    return np.minimum(back[:n], ahead[size - 1:size - 1 + n])


def sizes(length: int) -> tuple[int, int, int]:
    """Neighbours among which a place is least, bytes hashed for that, and how far after a place equal strings have equal places for sure."""
    near, gram = length // 4, min(16, length // 8)
    return near, gram, length - 2 * near - gram + 2


def places(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The places of texts that follow each other in ``data``.

    ``text`` and ``i`` number them; ``at``: where they are; ``reach``: places that follow for sure in equal
    strings; ``first``, ``starts``: the starts that a place stands for; ``name``: the text up to the next place;
    ``around``: all text of its strings.
    """
    near, gram, sure = sizes(length)
    hashes = StringHashes(data)
    values = hashes.all_of(gram) & np.uint64(0xFFFFFFFF00000000)
    values |= np.arange(len(values), dtype=np.uint64)
    least = least_of_windows(values, near).astype(np.uint32).view(np.int32)  # the lower half: where it is
    new = np.zeros(len(least), bool)
    new[1:] = least[1:] != least[:-1]
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        new[begin:begin + 1] = True
        new[max(begin, end - near - gram + 2):end] = False  # windows that reach into the next text
    of = np.cumsum(new, dtype=np.int32) - 1
    first = np.flatnonzero(new)
    at = least[first].astype(np.int64)
    text = np.searchsorted(offsets, first, side="right") - 1
    final = offsets[text + 1] - near - gram + 1
    reach = of[np.minimum(at + sure, final)] - np.arange(len(at))
    last = np.minimum(np.minimum(np.r_[first[1:], len(least)] - 1, final), offsets[text + 1] - length)
    starts = np.maximum(last - first + 1, 0)
    following = np.where(reach > 0, np.r_[at[1:], 0] + gram, at)
    return {"text": text, "i": np.arange(len(at)) - np.searchsorted(text, text), "at": at, "reach": reach, "first": first - offsets[text], "starts": starts,
            "name": hashes(at, following), "around": hashes(first, np.where(starts > 0, last + length, first))}


def places_of_long_text(data: np.ndarray, length: int) -> Iterator[dict[str, np.ndarray]]:
    """The same for one text, from pieces that overlap by all that decides about a place."""
    near, gram, _ = sizes(length)
    number = 0
    for begin in range(0, len(data), PIECE):
        low = max(0, begin - near)
        piece = data[low:begin + PIECE + length + 2 * near + gram]
        if len(piece) < near + gram:
            return
        found = places(piece, np.array([0, len(piece)]), length)
        own = (found["at"] >= begin - low) & (found["at"] < begin - low + PIECE)
        found = {name: x[own] for name, x in found.items()}
        found["i"] = number + np.arange(len(found["i"]))
        found["first"] += low
        number += len(found["i"])
        yield found


def _places(length: int):
    """(row, text) batches to the places of the texts.

    ``sure``: the name occurs again in the same batch.  Of those, all but the first get a ``salt``, so that names
    found everywhere are dealt out to many tasks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                data, offsets = utf8(part.column("text"))
                for found in [places(data, offsets, length)] if len(data) <= SLICE_BYTES else places_of_long_text(data, length):
                    use = found["reach"] > 0
                    found = {name: x[use] for name, x in found.items()}
                    _, one, at, n = np.unique(found["name"], return_index=True, return_inverse=True, return_counts=True)
                    salt = np.arange(len(at))
                    salt[one] = 0
                    yield pa.RecordBatch.from_arrays(
                        [part.column("row").take(pa.array(found["text"])), *(pa.array(x.astype(np.int32)) for x in (found["i"], found["reach"], found["first"], found["starts"], salt)),
                         pa.array(n[at] > 1), pa.array(found["name"]), pa.array(found["around"])],
                        ["row", "i", "reach", "first", "starts", "salt", "sure", "name", "around"])

    return run


def _rank(neighbours: dict[int, tuple], turn: int):
    """Sorted rows with keys (major, minor) to the same with the rank of their equals.

    ``alone``: no other row has its keys.  ``ends``: the last one of its equals.  ``mixed``,
    right for those: other rows may have the same ``major`` only.  A row is passed on when the next
    one is known, so equals are never gathered.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, row, before = None, 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            if before is None:
                part = batch.column("part")[0].as_py()
                before, after, rank, last_rank = neighbours.get(part, (None, None, None, None))
                major_before = before[0] if before else None  # of the keys before these; the same if equals may lie in another partition
                base = turn << ROUND_BIT | part << PART_BIT
                before = before or ()
            both = pa.Table.from_batches([x for x in (held, batch) if x is not None]).combine_chunks()
            out, before, rank, major_before = ranks(both, len(both) - 1, None, before, rank, major_before, base + row, after, last_rank)
            row += len(both) - 1
            held = both.slice(len(both) - 1).to_batches()[0]
            yield from out
        if held is not None:
            yield from ranks(pa.Table.from_batches([held]), 1, after, before, rank, major_before, base + row, after, last_rank)[0]

    def ranks(rows: pa.Table, n: int, following: tuple | None, before: tuple, rank: int | None, major_before: int | None, base: int, after: tuple | None, last_rank: int):
        if not n:
            return [], before, rank, major_before
        major, minor = (rows.column(c).to_numpy() for c in ("major", "minor"))
        begins, ends, more = (np.ones(n, bool) for _ in range(3))
        begins[1:] = (major[1:n] != major[:n - 1]) | (minor[1:n] != minor[:n - 1])
        begins[0] = not before or before != (major[0], minor[0])
        ends[:-1] = begins[1:]
        more[:-1] = major[1:n] == major[:n - 1]
        next_keys = (major[n], minor[n]) if len(major) > n else following
        ends[-1] = not next_keys or next_keys != (major[n - 1], minor[n - 1])
        more[-1] = bool(next_keys) and next_keys[0] == major[n - 1]
        since = np.maximum.accumulate(np.where(begins, np.arange(n), -1))
        majors = np.r_[before[0] if before else major[0], major[:n - 1]]
        known = np.r_[bool(before), np.ones(n - 1, bool)]
        others = np.where(since >= 0, known[since] & (majors[since] == major[:n]), major_before is not None and major_before == major[:n])
        found = np.where(since >= 0, base + since, rank if rank is not None else 0)
        if after:
            found[(major[:n] == after[0]) & (minor[:n] == after[1])] = last_rank
        s = int(since[-1])
        if s >= 0:
            major_before = int(majors[s]) if known[s] else None
        flags = [pa.array(x) for x in (begins & ends, ends, more | others)]
        table = rows.slice(0, n).drop_columns(["minor", "part"])
        for name, column in zip(("rank", "alone", "ends", "mixed"), (pa.array(found), *flags), strict=True):
            table = table.append_column(name, column)
        return table.to_batches(), (int(major[n - 1]), int(minor[n - 1])), int(found[-1]), major_before

    return run


def ranked(rows: DataFrame, major: str, minor: str, ties: list[str], turn: int, keep: str) -> DataFrame:
    """``rows`` sorted by two whole numbers, ranked as in :func:`_rank`; those that meet ``keep``, checkpointed.

    Equals are dealt out by ``ties`` to as many partitions as they fill, and ranks agree where partitions meet.
    """
    spark = rows.sparkSession
    keyed = with_keys(rows, major, minor)
    order = ["major", "minor", *ties]
    ordered = keyed.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()).persist()
    keys = F.struct("major", "minor")
    edges = [(r.part, tuple(r.low), tuple(r.high)) for r in ordered.groupBy("part").agg(F.min(keys).alias("low"), F.max(keys).alias("high")).orderBy("part").collect()]
    neighbours, before, last_rank = {}, None, None
    for (part, low, high), following in zip(edges, [*edges[1:], None][:len(edges)], strict=True):
        rank = last_rank if before == low else None
        last_rank = rank if rank is not None and low == high else turn << ROUND_BIT | part << PART_BIT | LAST_ROW
        neighbours[part] = (before, following and following[1], rank, last_rank)
        before = high
    result = ordered.mapInArrow(_rank(neighbours, turn), ranked_schema(keyed)).where(keep).checkpoint()
    ordered.unpersist()
    del ordered, keyed, rows
    free_finished(spark)
    return result


def compared(rows: DataFrame, major: str, minor: str, by: list[str], keep: str) -> DataFrame:
    """The same for equals that meet in one partition, dealt by a hash of ``by``; ranks are of no use then."""
    spark = rows.sparkSession
    keyed = with_keys(rows, major, minor)
    ordered = keyed.repartition(*(x if x not in (major, minor) else {major: "major", minor: "minor"}[x] for x in by)).sortWithinPartitions("major", "minor").withColumn("part", F.spark_partition_id())
    result = ordered.mapInArrow(_rank({}, 0), ranked_schema(keyed)).where(keep).drop("rank").checkpoint()
    del ordered, keyed, rows
    free_finished(spark)
    return result


def with_keys(rows: DataFrame, major: str, minor: str) -> DataFrame:
    return rows.select(*(c for c in rows.columns if c not in (major, minor)), F.col(major).alias("major"), F.col(minor).alias("minor"))


def ranked_schema(keyed: DataFrame) -> str:
    kept = [f"{f.name} {f.dataType.simpleString()}" for f in keyed.schema if f.name != "minor"]
    return ", ".join([*kept, "rank long", "alone boolean", "ends boolean", "mixed boolean"])


def _strings(length: int):
    """(row, text, open) batches to (row, start, sole, rank, string): a hash of the string at each start in question."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                data, offsets = utf8(part.column("text"))
                spans = part.column("open")
                text = np.repeat(np.arange(len(part)), pc.list_value_length(spans).to_numpy())
                first, starts, rank, sole = (x.to_numpy(zero_copy_only=False) for x in spans.flatten().flatten())
                begins = first + offsets[text]
                order = np.argsort(begins, kind="stable")
                i = 0
                while i < len(order):  # strings within a bounded piece of the data at a time
                    j = int(np.searchsorted(begins[order], begins[order[i]] + PIECE, side="right"))
                    some, i = order[i:j], j
                    n, low = starts[some], int(begins[some[0]])
                    each = np.repeat(some, n)
                    step = np.arange(len(each)) - np.repeat(np.cumsum(n) - n, n)
                    at = begins[each] - low + step
                    string = StringHashes(data[low:low + int(at.max()) + length])(at, at + length)
                    yield pa.RecordBatch.from_arrays([part.column("row").take(pa.array(text[each])), pa.array((first[each] + step).astype(np.int32)), pa.array(sole[each]), pa.array(rank[each]), pa.array(string)],
                                                     ["row", "start", "sole", "rank", "string"])

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text, spans) batches to the texts without these spans of bytes."""
    for batch in batches:
        for part in text_slices(batch):
            out = []
            for text, spans in zip(part.column("text").cast(pa.binary()), part.column("spans").to_pylist(), strict=True):
                text, spans = text.as_py() or b"", sorted((x["start"], x["end"]) for x in spans or ())
                ends = [0, *(b for _, b in spans)]
                kept = b"".join(text[a:b] for a, b in zip(ends, [*(a for a, _ in spans), len(text)], strict=True)) if spans else text
                out.append((len(text), len(text) - len(kept), len(spans), kept))
            n, removed, count, kept = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays([part.column("id"), *(pa.array(x, pa.int64()) for x in (n, removed, count)), pa.array(kept, pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def marked(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """``texts`` with the column ``marked``: false only where none of ``spans`` has the text's row.

    Texts are told apart by some bits of their row, so the marks have a bounded size for any number of spans, and a
    few texts without spans are marked too.  Most texts repeat nothing and need not be shuffled to find that out.
    """
    slot, bit = F.shiftrightunsigned("row", 64 - SLOT_BITS), F.shiftrightunsigned("row", 58 - SLOT_BITS).bitwiseAND(63).cast("int")
    marks = spans.select(slot.alias("slot"), bit.alias("bit")).groupBy("slot").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("marks"))
    found = texts.withColumn("slot", slot).join(F.broadcast(marks), "slot", "left")
    return found.withColumn("marked", F.coalesce(F.getbit("marks", bit) == 1, F.lit(False))).drop("slot", "marks")


def with_spans(texts: DataFrame, spans: DataFrame, column: str, how: str = "inner") -> DataFrame:
    """``texts`` with the array ``column`` of ``spans``, joined by row.

    A text can have any number of spans, so what the driver and every task would have to hold is told by the spans, not by the texts that have some.
    """
    n = spans.agg(F.sum(F.size(column))).first()[0] or 0
    free_finished(texts.sparkSession)  # the join may write all texts to the disk
    return texts.join(F.broadcast(spans) if n <= BROADCAST_SPANS else spans, "row", how)


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """(row, start, end) of the longest spans of bytes covered by repeated strings, for texts (row, text)."""
    found = texts.mapInArrow(_places(length), PLACES).withColumn("none", F.lit(0).cast("long"))
    live = compared(found, "name", "none", ["name", "salt"], "sure or not alone").withColumnRenamed("major", "rank").drop("salt", "sure", "alone", "ends", "mixed")
    done, offset, turn = None, 1, 0
    while True:
        over = live.where((F.col("reach") < 2 * offset) & (F.col("starts") > 0)).select("row", "first", "starts", "rank", "around")
        done = over if done is None else done.union(over)
        if live.where(F.col("reach") >= 2 * offset).isEmpty():
            break
        later = F.first("rank").over(Window.partitionBy("row").orderBy("i").rangeBetween(offset, offset))
        turn += 1
        live = ranked(live.withColumn("later", later).where((F.col("reach") >= 2 * offset) & F.col("later").isNotNull()), "rank", "later", ["row", "i"], turn, "not alone").drop("major", "alone", "ends", "mixed")
        offset *= 2
    # ``around`` decides for all starts of a place at once; a class with several of them has starts that must be told apart.
    classes = ranked(done, "rank", "around", ["row", "first"], turn + 1, "not alone or mixed")
    del live, done, over
    unclear = classes.where("ends and mixed")
    unclear = unclear.groupBy("row").agg(F.collect_list(F.struct("first", "starts", F.col("major").alias("rank"), "alone")).alias("open")).checkpoint()
    strings = with_spans(marked(texts, unclear).where("marked"), unclear, "open").select("row", "text", "open").mapInArrow(_strings(length), "row long, start int, sole boolean, rank long, string long")
    edges = compared(strings, "rank", "string", ["rank", "string"], "sole and not alone")

    spans = (classes.where("not alone").select("row", F.col("first").alias("start"), (F.col("first") + F.col("starts") - 1 + length).alias("end"))
             .union(edges.select("row", "start", (F.col("start") + length).alias("end"))))
    by_start = Window.partitionBy("row").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("apart", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("apart").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("row", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("run"))


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) for every row of ``docs``.

    ``kept`` holds the bytes of the text that no repeated string of ``length`` bytes covers; all places
    of such a string lose it, the first one too.  It is binary, since a cut can fall inside a
    character.  ``n_spans`` counts the removed runs.  Strings are judged on the texts
    as given and never reach from one into another.  Null texts count as empty, texts
    under ``length`` bytes stay whole, and repeated rows repeat each other.  Rows need no id.
    An empty table gives an empty result.  ``length`` is 16 at least.
    """
    if length < 16:
        raise ValueError("strings must have 16 bytes at least")
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).withColumn("row", F.xxhash64("id", "text"))
    spans = repeated_spans(texts.where(F.octet_length("text") >= length).select("row", "text"), length)
    spans = spans.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans")).checkpoint()
    id_type = texts.schema["id"].dataType.simpleString()
    texts = marked(texts, spans)
    whole = texts.where(~F.col("marked")).select("id", "text", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"))
    return (with_spans(texts.where("marked"), spans, "spans", "left").select("id", "text", "spans").union(whole)
            .mapInArrow(_cut, f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col))
