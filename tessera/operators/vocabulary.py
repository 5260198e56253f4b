"""Character counts and the vocabulary.

Characters are counted within batches of bodies before anything is shuffled,
so a very frequent character (a comma on every line) costs one row per batch.  The vocabulary is ranked with one
window over the distinct frequent tokens; its size is bounded by the number
of Unicode code points, never by the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import code_points

# Reserved tokens and their ids: padding, unknown character, sequence start,
# sequence end.
SPECIALS = [("[PAD]", 0), ("[UNK]", 1), ("[CLS]", 2), ("[SEP]", 3)]
PAD, UNK, CLS, SEP = 0, 1, 2, 3
MIN_COUNT = 8

KEY = ["shard", "line_no"]


def tokenize(bodies: DataFrame) -> DataFrame:
    """(shard, line_no, tokens array<string>)."""
    return bodies.select(*KEY, code_points(F.col("body")).alias("tokens"))


def token_occurrences(bodies: DataFrame) -> DataFrame:
    """(shard, line_no, pos, token): one row per character of every body."""
    return bodies.select(*KEY, F.posexplode(code_points(F.col("body"))).alias("pos", "token"))


def specials_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(SPECIALS, "token string, token_id int")


# First position within a shard is packed as line_no * 2**POS_BITS + pos, a
# long that orders by both; bodies are far shorter than 2**24.
POS_BITS = 24


def _counted():
    """(shard, line_no, body) batches to one row for each character of a batch: how often it occurs, and where first.

    Everything that the tasks need is in the function itself, so they don't import this package.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.table({"shard": batch["shard"], "unplaced": batch["line_no"].is_null().cast(pa.int8()), "line_no": batch["line_no"]})
            order = pc.sort_indices(rows, sort_keys=[(c, "ascending") for c in rows.column_names], null_placement="at_start")
            bodies = batch["body"].take(order).fill_null("")
            ends = np.cumsum(pc.utf8_length(bodies).to_numpy())
            codes = np.frombuffer("".join(bodies.to_pylist()).encode("utf-32-le"), np.uint32)
            found, first, n = np.unique(codes, return_index=True, return_counts=True)
            row = np.searchsorted(ends, first, side="right")
            pos = first - np.r_[0, ends][row]
            at = order.take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [pa.array([chr(c) for c in found.tolist()], pa.string()), pa.array(n, pa.int64()), batch["shard"].take(at), batch["line_no"].take(at), pa.array(pos, pa.int32())],
                ["token", "n", "shard", "line_no", "pos"])

    return run


def token_frequencies(bodies: DataFrame) -> DataFrame:
    """(token, freq, first_shard, first_line_no, first_pos).

    Characters are counted where the bodies stand, many bodies at a time.  So what is shuffled is
    at most one row per character and batch, however many shards the corpus has.
    """
    counted = bodies.select(*KEY, "body").mapInArrow(_counted(), "token string, n long, shard string, line_no int, pos int")
    packed = F.col("line_no").cast("long") * F.lit(1 << POS_BITS) + F.col("pos")
    per_token = counted.groupBy("token").agg(
        F.sum("n").cast("long").alias("freq"), F.min(F.struct("shard", packed.isNull().alias("unplaced"), packed.alias("first"))).alias("f"))
    return per_token.select(
        "token", "freq", F.col("f.shard").alias("first_shard"),
        F.shiftright(F.col("f.first"), POS_BITS).cast("int").alias("first_line_no"),
        (F.col("f.first").bitwiseAND(F.lit((1 << POS_BITS) - 1))).cast("int").alias("first_pos"))


def frequent_tokens(freqs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    return freqs.where(F.col("freq") >= min_count)


def build_vocabulary(freqs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(token, token_id): the specials, then frequent tokens by falling count.

    Ties keep first-appearance order in the corpus.
    """
    spark: SparkSession = freqs.sparkSession
    w = Window.orderBy(F.desc("freq"), "first_shard", "first_line_no", "first_pos")
    ranked = frequent_tokens(freqs, min_count).select(
        "token", (F.row_number().over(w) + len(SPECIALS) - 1).cast("int").alias("token_id"))
    return specials_frame(spark).unionByName(ranked)
