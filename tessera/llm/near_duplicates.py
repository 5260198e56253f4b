"""Documents that share most of their word shingles, joined exactly.

Two documents link when the Jaccard similarity of their sets of ``k``-word
shingles reaches a threshold.  Every pair that does is found:

* Shingles are put in one global order, common ones last.  A set of size n
  that reaches a similarity of t with another can miss at most
  m = floor((1 - t) n) of its own shingles there.  A prefix that holds more
  than m + (what each class allows to be shared without a hit) must meet the
  other's prefix in an index entry.
* Rare shingles are index entries alone.  Common ones are entries in pairs:
  they are dealt into small classes by hash, and a prefix is extended by one
  shingle for each class it uses, since a class may share one shingle without
  sharing a pair.  So a sentence found in a third of all documents makes no
  entry with all of them.
* Documents under one entry are first compared with the one that has most common shingles, in a few rounds
  with another one each, which merges groups of near copies at a linear cost.
  That settles all pairs with this one there, so it leaves the entry. Only pairs still in different components are
  compared after that, under the first of the entries that follow each other in both sets.
* A pair is compared by parity bits first.  Every shingle flips one bit of its
  set's sketch, so two sets differ in at least as many shingles as their sketches
  do in bits.  A short form of the sketch is compared within the join, the whole
  one after it, and only pairs that pass have their texts brought together.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.words import mix, shingle_sets, text_slices, words_of
from tessera.operators.joins import broadcast_if_small
from tessera.session import checkpoint_dir, free_finished

SHINGLE_WORDS = 5
SIMILARITY = Fraction(4, 5)
#: A shingle is common when more documents than this would be indexed by it.  Only the cost depends on it.
COMMON_FROM = 50
#: Bound of the common shingles known to every task: 32 MB.
MOST_COMMON = 4_000_000
#: Rounds of comparing the documents under an entry with one of them.
ROUNDS = 2
#: 64-bit words of the short sketch that joins with one document compare, and of the one for all pairs under an entry.
MARKS, PAIR_MARKS = 4, 16
MARK_COLUMNS, PAIR_MARK_COLUMNS = [f"mark{i}" for i in range(MARKS)], [f"pair_mark{i}" for i in range(PAIR_MARKS)]


def set_key(s: np.ndarray) -> tuple[int, int, int]:
    """Size and two 64-bit sums that tell shingle sets apart."""
    return len(s), int(np.sum(s, dtype=np.uint64)), int(np.sum(mix(s ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64))


def sketch(s: np.ndarray) -> np.ndarray:
    """Parity bits of a shingle set, as 64-bit words: two to four bits a shingle, and at least ``PAIR_MARKS`` words."""
    bits = max(64 * PAIR_MARKS, 2 << len(s).bit_length())
    at = (s & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits(np.bincount(at, minlength=bits).astype(np.uint8) & 1).view(np.uint64)


def folded(sketch: np.ndarray, words: int) -> np.ndarray:
    """The sketch that the same set has in fewer words: words at the same place of each part are added up."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, words), axis=0)


def may_reach(a: np.ndarray, b: np.ndarray, both: int, similarity: Fraction) -> bool:
    """Whether sets with these sketches, of ``both`` shingles taken together, can be so similar."""
    words = min(len(a), len(b))
    differing = int(np.bitwise_count(folded(a, words) ^ folded(b, words)).sum())
    return differing * (similarity.denominator + similarity.numerator) <= both * (similarity.denominator - similarity.numerator)


def _set_keys(k: int):
    """(id, text) batches to (id, n_shingles, k1, k2, marks, sketch): a 128-bit key of each shingle set, and its sketches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                n, k1, k2, sketches = zip(*((*set_key(s), sketch(s)) for s in shingle_sets(words_of(part.column("text")), k)), strict=True)
                marks = np.array([folded(x, PAIR_MARKS) for x in sketches]).T
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(n, pa.int64()), *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in (k1, k2, *marks)), pa.array([x.tobytes() for x in sketches], pa.binary())],
                    ["id", "n_shingles", "k1", "k2", *PAIR_MARK_COLUMNS, "sketch"])

    return run


def common_shingles(docs: DataFrame, k: int, similarity: Fraction, common_from: int) -> np.ndarray:
    """Sorted hashes of the shingles that more than ``common_from`` documents would be indexed by.

    They are sent to every task, so at most the ``MOST_COMMON`` commonest are taken.  Links
    don't depend on which shingles count as common.
    """
    alone = docs.sparkSession.sparkContext.broadcast(np.empty(0, np.uint64))
    counts = docs.mapInArrow(_index(k, similarity, alone), "entry long, id long, rare long").groupBy("entry").count().where(F.col("count") > common_from)
    rows = counts.orderBy(F.desc("count"), "entry").limit(MOST_COMMON).select("entry").toPandas()
    return np.sort(rows["entry"].to_numpy(np.int64).view(np.uint64))


def index_entries(s: np.ndarray, common: np.ndarray, similarity: Fraction) -> np.ndarray:
    """Index entries of one shingle set: see the module's description.

    ``common`` marks the common ones of the sorted set ``s``.  Sets of
    similar size that straddle a power of two would deal their common shingles
    into different classes, so a set just below one also has the entries of the
    next level.
    """
    n = len(s)
    need = n - -(-n * similarity.numerator // similarity.denominator) + 1
    rare = s[~common]
    if len(rare) >= need:
        return rare[:need]
    rest, entries = s[common], [rare]
    level = n.bit_length()
    levels = [level] + [level + 1] * (n * similarity.denominator >= (1 << level) * similarity.numerator)
    for at in levels:
        classes = max(1, (1 << at) // 32)
        of = mix(rest ^ np.uint64(at)) % np.uint64(classes)
        order = np.argsort(of, kind="stable")
        first = np.r_[True, of[order][1:] != of[order][:-1]]
        gain = np.ones(len(rest), np.int64)
        gain[order[first]] = 0  # the first of a class makes no pair
        upto = int(np.searchsorted(np.cumsum(gain), need - len(rare))) + 1
        used, of = rest[:upto], of[:upto]
        order = np.argsort(of, kind="stable")
        used, of = used[order], of[order]
        for gap in range(1, len(used)):
            same = of[gap:] == of[:-gap]
            if not same.any():
                break
            entries.append(mix(used[:-gap][same] * np.uint64(0x9E3779B97F4A7C15) + mix(used[gap:][same] + np.uint64(at))))
    return np.concatenate(entries)


def _index(k: int, similarity: Fraction, common):
    """(id, text) batches to (entry, id, rare); copies within a task are indexed once.  ``rare``: percentage of the set's shingles that aren't common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen = common.value, set()
        for batch in batches:
            for part in text_slices(batch):
                ids, rare, counts, out = [], [], [], []
                for i, s in zip(part.column("id").to_pylist(), shingle_sets(words_of(part.column("text")), k), strict=True):
                    key = set_key(s)
                    if len(s) < 4 or key in seen:  # sets of under four only reach the threshold when equal
                        continue
                    seen.add(key)
                    at = np.searchsorted(known, s)
                    often = known[np.minimum(at, len(known) - 1)] == s if len(known) else np.zeros(len(s), bool)
                    entries = index_entries(s, often, similarity)
                    ids.append(i)
                    rare.append(100 - 100 * int(often.sum()) // len(s))
                    counts.append(len(entries))
                    out.append(entries)
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(out).view(np.int64)), *(pa.array(np.repeat(np.array(x, np.int64), counts)) for x in (ids, rare))], ["entry", "id", "rare"])

    return run


def _promising(similarity: Fraction):
    """(a, b, n, n_b, sketch, sketch_b) batches to the (a, b) that may reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = pc.add(batch.column("n"), batch.column("n_b")).to_pylist()
            sketches = zip(batch.column("sketch").to_pylist(), batch.column("sketch_b").to_pylist(), both, strict=True)
            keep = [may_reach(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), n, similarity) for x, y, n in sketches]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _similar(k: int, similarity: Fraction):
    """(a, b, text, text_b) batches to the (a, b) whose sets reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                last, other, keep = None, None, []
                left = shingle_sets(words_of(part.column("text")), k)
                for i, (b, x) in enumerate(zip(part.column("b").to_pylist(), left, strict=True)):
                    if b != last:
                        last, other = b, next(shingle_sets(words_of(part.column("text_b").slice(i, 1)), k))
                    both = len(x) + len(other)
                    shared = both - len(np.union1d(x, other)) if min(len(x), len(other)) * similarity.denominator >= max(len(x), len(other)) * similarity.numerator else 0
                    keep.append(shared > 0 and shared * similarity.denominator >= (both - shared) * similarity.numerator)
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def may_link(a: str, b: str, marks: list[str], similarity: Fraction) -> Column:
    """Whether the sizes and marks of two rows allow a link; joins test it before they make a row."""
    both = F.col(f"{a}.n") + F.col(f"{b}.n")
    differing = sum((F.bit_count(F.col(f"{a}.{x}").bitwiseXOR(F.col(f"{b}.{x}"))) for x in marks), F.lit(0))
    sizes_fit = F.least(f"{a}.n", f"{b}.n") * similarity.denominator >= F.greatest(f"{a}.n", f"{b}.n") * similarity.numerator
    return sizes_fit & (differing * (similarity.denominator + similarity.numerator) <= both * (similarity.denominator - similarity.numerator))


def leader(turn: int) -> Column:
    """The row that all others under its entry are compared with in a round."""
    return F.min(F.struct("rare", F.xxhash64(F.lit(turn), "node").alias("rank"), "node", "n", "part", *MARK_COLUMNS)).over(Window.partitionBy("entry"))


def still_open(lists: DataFrame, turn: int) -> DataFrame:
    """``lists`` after a round: without its leaders, and without entries whose other rows are all in one part."""
    low, high = (f("part").over(Window.partitionBy("entry")) for f in (F.min, F.max))
    return (lists.withColumn("leader", leader(turn)).where("node <> leader.node").drop("leader")
            .withColumn("low", low).withColumn("high", high).where("low < high").drop("low", "high"))


def open_pairs(lists: DataFrame, marks: DataFrame, similarity: Fraction) -> DataFrame:
    """(a, b) of different parts that meet under an entry of ``lists`` and may link, by the ``marks`` of each node.

    Near copies meet under very many entries. Where the entry before is the same for both, they have met there,
    so the pair is made only where it differs; a pair can still come more than once.
    """
    earlier = F.lag("entry").over(Window.partitionBy("node").orderBy("entry"))
    rows = lists.select("entry", "node", "n", "part", earlier.alias("earlier")).join(marks, "node")
    apart = (F.col("l.part") < F.col("r.part")) & F.coalesce(F.col("l.earlier") != F.col("r.earlier"), F.lit(True))
    return (rows.alias("l").join(rows.alias("r"), (F.col("l.entry") == F.col("r.entry")) & apart & may_link("l", "r", PAIR_MARK_COLUMNS, similarity))
            .select(F.greatest("l.node", "r.node").alias("a"), F.least("l.node", "r.node").alias("b")))


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = SHINGLE_WORDS,
                              similarity: Fraction = SIMILARITY, common_from: int = COMMON_FROM) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included.  ``id_col`` is an integer column that is unique but for repeated rows.
    Null and blank texts have no shingles and no links.  A row without an id gets
    a null component and links nothing.  Thresholds below 4/5 would need links
    between smaller sets and are refused.
    """
    if similarity < SIMILARITY or similarity > 1:
        raise ValueError("the similarity must be from 4/5 to 1")
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    keyed = docs.mapInArrow(_set_keys(k), f"id long, n_shingles long, k1 long, k2 long, {', '.join(f'{x} long' for x in PAIR_MARK_COLUMNS)}, sketch binary").checkpoint()
    named = keyed.where("id is not null and n_shingles > 0")
    nodes = named.groupBy("n_shingles", "k1", "k2").agg(F.min("id").alias("node"))
    marks = [reduce(Column.bitwiseXOR, map(F.col, PAIR_MARK_COLUMNS[i::MARKS])).alias(x) for i, x in enumerate(MARK_COLUMNS)]
    members = named.join(nodes, ["n_shingles", "k1", "k2"]).select("id", "node", F.col("n_shingles").alias("n"), *marks).distinct().checkpoint()
    sketches = keyed.select("id", "sketch").join(members.where("id = node"), "id").select("node", "n", "sketch").dropDuplicates(["node"])

    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs.where("id is not null"), k, similarity, common_from))
    free_finished(docs.sparkSession)
    index = docs.where("id is not null").mapInArrow(_index(k, similarity, common), "entry long, id long, rare long").where("entry is not null and id is not null").repartition("entry")
    # Read twice, shuffled once: that takes the same columns in both readings, so this one has the always true condition on ``rare``.
    shared = (index.groupBy("entry").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.max("rare").alias("rarest"))
              .where("low < high and rarest >= 0").select("entry"))
    open_lists = (index.join(shared, "entry").join(members, "id").select("entry", "node", "n", "rare", *MARK_COLUMNS).distinct()
                  .withColumn("part", F.col("node"))).checkpoint()
    free_finished(docs.sparkSession)

    def linked(pairs: DataFrame) -> DataFrame:
        """Those of the (a, b) pairs that reach the similarity."""
        near = (pairs.join(sketches.withColumnRenamed("node", "a"), "a").join(sketches.withColumnsRenamed({"node": "b", "n": "n_b", "sketch": "sketch_b"}), "b")
                .mapInArrow(_promising(similarity), "a long, b long").checkpoint())
        compared = broadcast_if_small(near.select(F.explode(F.array("a", "b")).alias("id")).distinct())
        texts = docs.join(compared, "id").dropDuplicates(["id"])
        return (near.join(texts.withColumnRenamed("id", "a"), "a").join(texts.withColumnsRenamed({"id": "b", "text": "text_b"}), "b")
                .mapInArrow(_similar(k, similarity), "a long, b long").checkpoint())

    links, compared = None, None
    for turn in range(ROUNDS):
        led = open_lists.withColumn("r", leader(turn)).alias("l").where((F.col("l.part") != F.col("r.part")) & may_link("l", "r", MARK_COLUMNS, similarity))
        pairs = led.select(F.greatest("l.node", "r.node").alias("a"), F.least("l.node", "r.node").alias("b")).distinct()
        pairs = (pairs if compared is None else pairs.join(compared, ["a", "b"], "left_anti")).checkpoint()
        compared = pairs if compared is None else compared.union(pairs)
        links = linked(pairs) if links is None else links.union(linked(pairs))
        parts = connected_components(links)
        placed = open_lists.drop("part").join(parts, "node", "left").select("entry", "node", "n", "rare", *MARK_COLUMNS, F.coalesce("component", "node").alias("part"))
        open_lists = still_open(placed, turn).checkpoint()
        free_finished(docs.sparkSession)
    rest = open_pairs(open_lists, keyed.select(F.col("id").alias("node"), *PAIR_MARK_COLUMNS).dropDuplicates(["node"]), similarity)
    rest = rest.distinct().join(compared, ["a", "b"], "left_anti")
    parts = connected_components(links.union(linked(rest)))

    found = members.join(parts, "node", "left").groupBy("id").agg(F.min(F.coalesce("component", "node")).alias("component_id"))
    return (keyed.select("id", "n_shingles").join(found, "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))
