"""Verse corpus jobs: from raw lines to a clean corpus, vocabulary and batches.

Corpus lines are the latest non-null version of every (shard, line_no); the
clean corpus keeps the bodies of lines with exactly one colon (after
full-width colons become ASCII ones), no blocklisted substring and at most 61
code points.  Corpus order is shard (by code point), then line_no.  Tokens are
single code points; the vocabulary holds four special tokens and then every
character seen at least 8 times, numbered by falling count with ties in order
of first appearance.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import BLOCKLIST, MAX_BODY_CHARS, code_points, strip_one_cr
from tessera.operators import batching, cleaning, encoding, vocabulary
from tessera.operators.joins import broadcast_if_small
from tessera.session import RunFolder
from tessera.sources.verse import KEY, corpus_lines as latest_lines
from tessera.tables import read_table

BATCH_SIZE = 16
SEQ_LEN = 64
EPOCHS = 3
SHUFFLE_SEED = 1
MIN_COUNT = vocabulary.MIN_COUNT
#: Ids that a maximum training length sets aside, so that 64 admits bodies of 61 code points.
MARKS = SEQ_LEN - MAX_BODY_CHARS
SWEPT_LENGTHS = (32, 64, 128, 256)
SWEPT_COUNTS = (1, 2, 4, 8, 16, 32)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return latest_lines(read_table(spark, folder, "verse_lines"))


def _clean(spark: SparkSession, folder: str, max_chars: int = MAX_BODY_CHARS, blocklist: Sequence[str] = BLOCKLIST) -> DataFrame:
    return cleaning.clean(_lines(spark, folder), max_chars, blocklist)


@dataclass
class PreparedCorpus:
    """The clean corpus and its vocabulary, persisted for reuse within a job, and the settings they were made with."""

    bodies: DataFrame
    freqs: DataFrame
    vocab: DataFrame
    min_count: int = MIN_COUNT
    max_chars: int = MAX_BODY_CHARS

    def release(self) -> None:
        for df in (self.vocab, self.freqs, self.bodies):
            df.unpersist()


def prepare(spark: SparkSession, folder: str, min_count: int = MIN_COUNT, max_chars: int = MAX_BODY_CHARS,
            blocklist: Sequence[str] = BLOCKLIST) -> PreparedCorpus:
    bodies = _clean(spark, folder, max_chars, blocklist).persist(StorageLevel.MEMORY_AND_DISK)
    freqs = vocabulary.token_frequencies(bodies).persist(StorageLevel.MEMORY_AND_DISK)
    vocab = vocabulary.build_vocabulary(freqs, min_count).persist(StorageLevel.MEMORY_AND_DISK)
    return PreparedCorpus(bodies, freqs, vocab, min_count, max_chars)


def corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One line per (shard, line_no): the latest non-null version, one CR removed."""
    return _lines(spark, folder)


def normalize_delimiter(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus lines with every full-width colon replaced by an ASCII colon."""
    return cleaning.normalize_delimiter(_lines(spark, folder))


def filter_single_delimiter(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised corpus lines holding exactly one colon."""
    return cleaning.filter_single_delimiter(cleaning.normalize_delimiter(_lines(spark, folder)))


def extract_body(spark: SparkSession, folder: str) -> DataFrame:
    """Title and body of every single-colon line, both untrimmed."""
    return cleaning.extract_body(
        cleaning.filter_single_delimiter(cleaning.normalize_delimiter(_lines(spark, folder))))


def filter_blocklist(spark: SparkSession, folder: str) -> DataFrame:
    """Bodies free of every blocklisted bracket and of a double underscore."""
    return cleaning.filter_blocklist(extract_body(spark, folder))


def filter_max_length(spark: SparkSession, folder: str) -> DataFrame:
    """Allowed bodies of at most 61 code points; longer ones are dropped whole."""
    return cleaning.filter_max_length(filter_blocklist(spark, folder), MAX_BODY_CHARS)


def clean_corpus(spark: SparkSession, folder: str, max_chars: int = MAX_BODY_CHARS, blocklist: Sequence[str] = BLOCKLIST) -> DataFrame:
    """(shard, line_no, body) of every line that passes all cleaning rules."""
    return _clean(spark, folder, max_chars, blocklist)


def char_tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean body as an array of one-code-point strings."""
    return vocabulary.tokenize(_clean(spark, folder))


def token_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Count of every character of the clean corpus and its first appearance."""
    return vocabulary.token_frequencies(_clean(spark, folder))


def filter_min_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Characters seen at least 8 times in the clean corpus."""
    return vocabulary.frequent_tokens(token_frequencies(spark, folder), MIN_COUNT).select("token", "freq")


def build_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Special tokens, then frequent characters numbered by falling count."""
    return vocabulary.build_vocabulary(token_frequencies(spark, folder), MIN_COUNT)


def token_to_id(spark: SparkSession, folder: str) -> DataFrame:
    """Every character occurrence of the clean corpus with its vocabulary id."""
    prep = prepare(spark, folder)
    return encoding.token_ids(prep.bodies, prep.vocab)


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean body as [CLS], its character ids, [SEP]."""
    prep = prepare(spark, folder)
    return encoding.encode(prep.bodies, prep.vocab)


def decode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Encoded bodies decoded back to text, [CLS] and [SEP] skipped."""
    prep = prepare(spark, folder)
    return encoding.decode(encoding.encode(prep.bodies, prep.vocab), prep.vocab)


def pad_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every encoded body padded with [PAD] or cut on the right to 64 ids."""
    return encode_corpus(spark, folder).select(*KEY, encoding.pad_to(F.col("ids"), SEQ_LEN).alias("padded"))


def assign_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Clean bodies numbered in corpus order and cut into batches of 16."""
    return batching.in_corpus_order(_clean(spark, folder), BATCH_SIZE).select(*KEY, "batch_id", "slot")


def _padded_in_order(spark: SparkSession, folder: str) -> tuple[DataFrame, PreparedCorpus]:
    prep = prepare(spark, folder)
    encoded = encoding.encode(prep.bodies, prep.vocab)
    return batching.pad_to_batch_max(batching.in_corpus_order(encoded, BATCH_SIZE)), prep


def pad_to_batch_max(spark: SparkSession, folder: str) -> DataFrame:
    """Each encoded body padded with [PAD] to the longest in its batch."""
    padded, _ = _padded_in_order(spark, folder)
    return padded.select("batch_id", "slot", F.col("padded").alias("ids"))


def shift_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Inputs (all but the last id) and targets (all but the first) per batch row."""
    padded, _ = _padded_in_order(spark, folder)
    return padded.select("batch_id", "slot", *batching.shift("padded"))


def one_hot_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse one-hot targets: one row per target position with its hot index."""
    padded, prep = _padded_in_order(spark, folder)
    depth = prep.vocab.count()
    shifted = padded.select("batch_id", "slot", *batching.shift("padded"))
    return shifted.select(
        "batch_id", "slot", F.posexplode("y").alias("pos", "hot_index")
    ).select("batch_id", "slot", F.col("pos").cast("int"), F.col("hot_index").cast("int"),
             F.lit(depth).cast("int").alias("depth"))


def _stats(prep: PreparedCorpus, batch_size: int = BATCH_SIZE) -> DataFrame:
    """One row of sizes; characters outside the vocabulary are those of rare tokens.

    Each figure is a single aggregate, so only four numbers reach the driver.
    """
    spark = prep.bodies.sparkSession
    v = prep.vocab.count()
    sequences = prep.bodies.count()
    chars = prep.freqs.agg(
        F.coalesce(F.sum("freq"), F.lit(0)).cast("long").alias("characters"),
        F.coalesce(F.sum(F.when(F.col("freq") < prep.min_count, F.col("freq"))), F.lit(0)).cast("long").alias("unknown"),
    ).first()
    row = (sequences, v, chars["characters"], chars["unknown"], batch_size,
           sequences // batch_size, -(-sequences // batch_size))
    return spark.createDataFrame([row], "sequences bigint, vocab_size int, characters bigint, unknown bigint, "
                                        "batch_size int, steps_per_epoch bigint, batches_per_epoch bigint")


def dataset_stats(spark: SparkSession, folder: str, min_count: int = MIN_COUNT, max_chars: int = MAX_BODY_CHARS,
                  blocklist: Sequence[str] = BLOCKLIST, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Sequences, vocabulary size, characters, unknown characters and batches per epoch."""
    return _stats(prepare(spark, folder, min_count, max_chars, blocklist), batch_size)


def training_settings_sweep(spark: SparkSession, folder: str, max_lens: Sequence[int] = SWEPT_LENGTHS,
                            min_counts: Sequence[int] = SWEPT_COUNTS, blocklist: Sequence[str] = BLOCKLIST) -> DataFrame:
    """Size of the training data under every pair of maximum length and minimum character count.

    A maximum length includes the ``MARKS`` ids that training adds to a body.  The corpus is counted once, by character and the
    shortest maximum length that admits the body; all settings are then summed up from that small table.
    """
    lens = F.array(*[F.lit(n) for n in sorted(max_lens)])
    bodies = cleaning.clean(_lines(spark, folder), max(max_lens) - MARKS, blocklist)
    least = F.filter(lens, lambda n: n >= F.length("body") + MARKS)[0]
    # A null token stands for the body itself, so that one pass counts bodies and characters.
    tokens = bodies.select(least.alias("least"), F.explode(F.concat(F.array(F.lit(None).cast("string")), code_points(F.col("body")))).alias("token"))
    counts = tokens.groupBy("least", "token").agg(F.count(F.lit(1)).alias("n"))
    by_length = (counts.withColumn("max_len", F.explode(F.filter(lens, lambda n: n >= F.col("least"))))
                 .groupBy("max_len", "token").agg(F.sum("n").alias("n")))
    settings = by_length.withColumn("min_count", F.explode(F.array(*[F.lit(n) for n in min_counts])))
    is_token, known = F.col("token").isNotNull(), F.col("n") >= F.col("min_count")
    sizes = settings.groupBy("max_len", "min_count").agg(
        F.sum(F.when(~is_token, F.col("n"))).alias("sequences"), F.count(F.when(is_token & known, 1)).alias("kept"),
        F.sum(F.when(is_token, F.col("n"))).alias("characters"), F.sum(F.when(is_token & ~known, F.col("n"))).alias("unknown"))
    grid = spark.createDataFrame([(a, b) for a in max_lens for b in min_counts], "max_len int, min_count int")

    def or_none(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("long")

    return grid.join(sizes, ["max_len", "min_count"], "left").select(
        "max_len", "min_count", or_none("sequences").alias("sequences"), (or_none("kept") + len(vocabulary.SPECIALS)).cast("int").alias("vocab_size"),
        or_none("characters").alias("characters"), or_none("unknown").alias("unknown"))


def shuffled_epochs(spark: SparkSession, folder: str, epochs: int = EPOCHS, seed: int = SHUFFLE_SEED, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Reproducible permutations of the clean corpus, one for each epoch, cut into batches."""
    bodies = _clean(spark, folder).select(*KEY)
    return batching.shuffled_epochs(bodies, epochs, seed, batch_size).select(
        F.col("epoch").cast("int"), *KEY, "position", "batch_id", "slot")


def corpus_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw verse rows counted by the first reason cleaning gave them."""
    rows = read_table(spark, folder, "verse_lines")
    version = F.struct("loaded_at", "line_id")
    chosen = F.max(F.when(F.col("line").isNotNull(), version)).over(Window.partitionBy(*KEY))
    reason = (
        F.when(F.col("line").isNull(), "null_line")
        .when(version != F.col("chosen"), "superseded")
        .otherwise(cleaning.rejection_reason(strip_one_cr(F.col("line")), MAX_BODY_CHARS))
    )
    return (
        rows.select("line", "loaded_at", "line_id", chosen.alias("chosen"))
        .groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("n"))
    )


def prompt_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per acrostic request: head length and how many head characters are unknown."""
    vocab = build_vocabulary(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    requests = distinct_requests(read_table(spark, folder, "verse_prompts"))
    chars = requests.select("prompt_id", F.posexplode_outer(code_points(F.col("head"))).alias("pos", "token"))
    looked = chars.join(broadcast_if_small(vocab), "token", "left")
    return looked.groupBy("prompt_id").agg(
        F.count("pos").cast("int").alias("length"),
        F.count(F.when(F.col("pos").isNotNull() & F.col("token_id").isNull(), 1)).cast("int").alias("unknown"),
    ).select("prompt_id", "length", "unknown", (F.col("length") == 0).alias("empty"))


def distinct_requests(prompts: DataFrame) -> DataFrame:
    """One row per prompt_id with a head; retried requests are identical rows."""
    return prompts.where(F.col("head").isNotNull()).dropDuplicates(["prompt_id"])


def distinct_chars_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct characters per shard and (shard null) overall.

    HyperLogLog++ sketches are built per partition and merged, so memory per
    group stays fixed however many characters a shard holds.
    """
    tokens = _clean(spark, folder).select("shard", F.explode_outer(code_points(F.col("body"))).alias("token"))
    return tokens.rollup("shard").agg(F.approx_count_distinct("token", 0.01).cast("long").alias("est_distinct"))


HEAVY_SHARE = 0.0045


def heavy_tokens_approx(spark: SparkSession, folder: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Characters holding at least ``share`` of all character occurrences.

    Characters are single code points, so the count table is bounded by the
    size of Unicode whatever the corpus size; the counts are exact (partial
    aggregation per partition, one shuffle of at most one row per character
    and partition), which is within any error a sketch would be allowed.
    """
    freqs = token_frequencies(spark, folder).select("token", "freq").persist(StorageLevel.MEMORY_AND_DISK)
    total = freqs.agg(F.sum("freq")).first()[0] or 0
    return freqs.where(F.col("freq") >= F.lit(share * total)).select("token", F.col("freq").alias("est_freq"))


def _shuffled_batches(prep: PreparedCorpus, seed: int = SHUFFLE_SEED, batch_size: int = BATCH_SIZE) -> DataFrame:
    encoded = encoding.encode(prep.bodies, prep.vocab).persist(StorageLevel.MEMORY_AND_DISK)
    padded = batching.pad_to_batch_max(batching.shuffled_epochs(encoded, 1, seed, batch_size))
    return padded.select(*KEY, "batch_id", "slot", *batching.shift("padded"))


def prepare_training_batches(spark: SparkSession, folder: str, min_count: int = MIN_COUNT, max_chars: int = MAX_BODY_CHARS,
                             blocklist: Sequence[str] = BLOCKLIST, batch_size: int = BATCH_SIZE, seed: int = SHUFFLE_SEED) -> DataFrame:
    """Raw verse to shuffled, encoded, padded and shifted batches.

    Writes the vocabulary, the batches and the dataset statistics to a fresh
    run folder and returns the batches as written.
    """
    prep = prepare(spark, folder, min_count, max_chars, blocklist)
    out = RunFolder(spark, "prepare_training_batches", folder)
    out.write(prep.vocab, "vocabulary")
    path = out.write(_shuffled_batches(prep, seed, batch_size), "batches")
    out.write(_stats(prep, batch_size), "dataset_stats")
    prep.release()
    return spark.read.parquet(path)
