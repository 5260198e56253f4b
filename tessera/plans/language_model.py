"""Next-character model jobs: fit, score, select, save and load, and sample verse.

The model is an add-one smoothed n-gram over encoded clean bodies (order 2
unless a job says otherwise): it plays the part of a recurrent network as
the next-character predictor of the pipeline, with exactly computable
probabilities.  Saved models live in versioned folders (see
:mod:`tessera.sources.model_store`): ``current`` for the model trained by
:func:`lm_train_save`, ``best`` for the one chosen by
:func:`select_best_model`.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import MAX_BODY_CHARS, clauses
from tessera.operators import encoding, generation, ngram
from tessera.operators.joins import broadcast_if_small
from tessera.plans.corpus import MIN_COUNT, PreparedCorpus, clean_corpus, distinct_requests, prepare
from tessera.session import job_dir
from tessera.sources import shard_tables
from tessera.sources import model_store
from tessera.sources.verse import KEY
from tessera.tables import read_table

ORDER = 2
ORDERS = range(1, 5)
FOLDS = 5
TOP_K = generation.TOP_K
DEFAULT_SAMPLES = 5
PREVIEW_SAMPLES = 5
PREVIEW_HEAD_CHARS = 4


class Fitted:
    """The clean corpus, its vocabulary, encoded bodies and order-2 counts."""

    def __init__(self, spark: SparkSession, folder: str, min_count: int = MIN_COUNT, max_chars: int = MAX_BODY_CHARS):
        self.prep: PreparedCorpus = prepare(spark, folder, min_count, max_chars)
        self.encoded = encoding.encode(self.prep.bodies, self.prep.vocab).persist(StorageLevel.MEMORY_AND_DISK)
        self.counts = ngram.pair_counts(ngram.bigram_targets(self.encoded)).persist(StorageLevel.MEMORY_AND_DISK)
        self.vocab_size = self.prep.vocab.count()

    def release(self) -> None:
        self.counts.unpersist()
        self.encoded.unpersist()
        self.prep.release()


def lm_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Count each (previous id, next id) pair over the encoded corpus."""
    fit = Fitted(spark, folder)
    return fit.counts.select("context_id", "token_id", "count", "context_total")


def lm_next_token(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed next-character probability for every (context id, token id) pair."""
    fit = Fitted(spark, folder)
    return ngram.next_token(spark, fit.counts, fit.vocab_size)


def _top_k(spark: SparkSession, fit: Fitted, k: int = TOP_K) -> DataFrame:
    contexts = ngram.all_contexts(spark, fit.vocab_size, fit.counts)
    return ngram.top_k(fit.counts, contexts, fit.vocab_size, k)


def top_k_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """For each context id, the 100 likeliest sampled next characters."""
    return _top_k(spark, Fitted(spark, folder)).select("context_id", "token_id", "rank", "prob")


def renormalize_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The kept top-100 probabilities of each context rescaled to sum to one."""
    return ngram.renormalize(_top_k(spark, Fitted(spark, folder))).select("context_id", "token_id", "p")


def _loss_row(counts: DataFrame, vocab_size: int) -> DataFrame:
    return ngram.cross_entropy(counts, vocab_size).select(
        "targets", "loss", F.exp("loss").alias("perplexity"))


def lm_cross_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Mean negative log-likelihood of the clean corpus under the order-2 model."""
    fit = Fitted(spark, folder)
    return _loss_row(fit.counts, fit.vocab_size)


def lm_loss_by_shard(spark: SparkSession, folder: str) -> DataFrame:
    """Per source file: sequences, targets, mean loss and unknown characters."""
    fit = Fitted(spark, folder)
    # Looked up where the bodies stand: a count by shard and pair would be nearly as long as the corpus if files are many.
    scored = ngram.bigram_targets(fit.encoded, keep=["shard"]).join(broadcast_if_small(fit.counts), ["context_id", "token_id"]).select(
        "shard", (-F.log(ngram.smoothed_prob(F.col("count"), F.col("context_total"), fit.vocab_size))).alias("nll"))
    losses = scored.groupBy("shard").agg(
        F.count(F.lit(1)).alias("targets"), F.avg("nll").alias("loss"))
    sizes = fit.encoded.groupBy("shard").agg(
        F.count(F.lit(1)).alias("sequences"),
        F.sum(F.size(F.filter("ids", lambda i: i == F.lit(1)))).cast("long").alias("unknown"))
    return sizes.join(losses, "shard").select("shard", "sequences", "targets", "loss", "unknown")


def _with_totals(counts: DataFrame) -> DataFrame:
    return counts.withColumn("context_total", F.sum("count").over(Window.partitionBy("context")))


def _candidates(fit: Fitted) -> tuple[DataFrame, DataFrame]:
    counts = ngram.order_counts(fit.encoded, ORDERS).persist(StorageLevel.MEMORY_AND_DISK)
    scores = ngram.grouped_losses(counts, fit.vocab_size, ["n"]).select(F.col("n").cast("int"), "loss")
    best = F.row_number().over(Window.orderBy("loss", F.desc("n"))) == 1  # one row per candidate order
    return counts, scores.select("n", "loss", best.alias("best"))


def _save(spark: SparkSession, root: str, fit: Fitted, counts: DataFrame, order: int, loss: float | None) -> str:
    return model_store.save(spark, root, fit.prep.vocab, counts, order, fit.prep.min_count, fit.prep.max_chars, loss)


def _select_and_save(spark: SparkSession, folder: str) -> tuple[Fitted, DataFrame, int, DataFrame]:
    fit = Fitted(spark, folder)
    counts, scored = _candidates(fit)
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    chosen = scored.where("best").first()
    order = int(chosen["n"])
    best_counts = _with_totals(counts.where(F.col("n") == order).drop("n"))
    _save(spark, job_dir(spark, "models/best", folder), fit, best_counts, order, float(chosen["loss"]))
    return fit, scored, order, best_counts


def select_best_model(spark: SparkSession, folder: str) -> DataFrame:
    """Training loss of order 1 to 4 models; the lowest (ties: larger order) is saved."""
    _, scored, _, _ = _select_and_save(spark, folder)
    return scored


def lm_cross_validate(spark: SparkSession, folder: str, folds: int = FOLDS) -> DataFrame:
    """Loss of order 1 to 4 models on verses they were not trained on, fold by fold, with the best order marked.

    A body's fold comes from a hash of its text, so equal bodies are never split between
    training and test.  The order with the lowest loss over all folds is the best, the larger one of equals.
    """
    prep = prepare(spark, folder)
    fold = (F.conv(F.substring(F.md5("body"), 1, 8), 16, 10).cast("long") % folds).cast("int")
    encoded = encoding.encode(prep.bodies.withColumn("fold", fold), prep.vocab, [*KEY, "fold"]).persist(StorageLevel.MEMORY_AND_DISK)
    losses = ngram.held_out_losses(ngram.order_counts(encoded, ORDERS, ["fold"]), prep.vocab.count(), folds).persist(StorageLevel.MEMORY_AND_DISK)
    means = {r["n"]: r["loss"] for r in losses.groupBy("n").agg((F.sum("nll") / F.sum("targets")).alias("loss")).collect()}  # one row per order
    best = min(means, key=lambda n: (means[n], -n), default=0)
    sizes = encoded.groupBy("fold").agg(F.count(F.lit(1)).alias("sequences"))
    return losses.join(F.broadcast(sizes), "fold").select("n", "fold", "sequences", "targets", (F.col("nll") / F.col("targets")).alias("loss"), (F.col("n") == best).alias("best"))


def _as_context_array(counts: DataFrame) -> DataFrame:
    return counts.select(F.array(F.col("context_id")).alias("context"), "token_id", "count", "context_total")


def model_save_load(spark: SparkSession, folder: str) -> DataFrame:
    """Save the order-2 model with vocabulary and settings, reload it, return its counts."""
    fit = Fitted(spark, folder)
    root = job_dir(spark, "models/saved", folder)
    _save(spark, root, fit, _as_context_array(fit.counts), ORDER, None)
    saved = model_store.load(spark, root)
    return saved.counts.select(F.element_at("context", 1).alias("context_id"), "token_id", "count", "context_total")


def _train_and_save(spark: SparkSession, folder: str, min_count: int = MIN_COUNT, max_chars: int = MAX_BODY_CHARS) -> tuple[Fitted, dict]:
    fit = Fitted(spark, folder, min_count, max_chars)
    loss = _loss_row(fit.counts, fit.vocab_size).first()
    _save(spark, job_dir(spark, "models/current", folder), fit, _as_context_array(fit.counts), ORDER, float(loss["loss"]))
    row = {"sequences": fit.prep.bodies.count(), "vocab_size": fit.vocab_size, "targets": loss["targets"],
           "loss": float(loss["loss"]), "perplexity": float(loss["perplexity"])}
    return fit, row


def lm_train_save(spark: SparkSession, folder: str, min_count: int = MIN_COUNT, max_chars: int = MAX_BODY_CHARS) -> DataFrame:
    """Train the order-2 model from raw verse, save it as the current model, report its loss."""
    _, row = _train_and_save(spark, folder, min_count, max_chars)
    return spark.createDataFrame([row], "sequences bigint, vocab_size int, targets bigint, loss double, perplexity double")


def sampling_model(spark: SparkSession, vocab: DataFrame, counts: DataFrame, order: int, vocab_size: int,
                   k: int = TOP_K, max_rows: int = generation.MAX_MODEL_ROWS) -> generation.Sampler:
    """Top-k sampling tables from saved counts (context array<int>, token_id, count, context_total)."""
    totals = counts.groupBy("context").agg(F.first("context_total").alias("context_total"))
    if order == 2:
        ids = spark.range(vocab_size).select(F.array(F.col("id").cast("int")).alias("context"))
        contexts = ids.join(broadcast_if_small(totals), "context", "left").select(
            "context", F.coalesce("context_total", F.lit(0)).cast("long").alias("context_total"))
    else:
        contexts = totals
    topk = ngram.top_k(counts, contexts, vocab_size, k, context="context")
    return generation.Sampler(vocab, topk, order, k, max_rows)


def generate_acrostic(spark: SparkSession, folder: str, top_k: int = TOP_K, seed: int = generation.SEED,
                      max_draws: int = generation.MAX_DRAWS) -> DataFrame:
    """One acrostic verse per distinct request, sampled from the order-2 model."""
    fit = Fitted(spark, folder)
    model = sampling_model(spark, fit.prep.vocab, _as_context_array(fit.counts), ORDER, fit.vocab_size, top_k)
    requests = distinct_requests(read_table(spark, folder, "verse_prompts")).select(
        "prompt_id", "head").persist(StorageLevel.MEMORY_AND_DISK)
    verses = model.generate(requests.withColumn("sample_no", F.lit(0)), seed, max_draws)
    return verses.join(requests, "prompt_id").select("prompt_id", "head", "text", "truncated", "clauses")


def current_model(spark: SparkSession, folder: str) -> model_store.SavedModel:
    root = job_dir(spark, "models/current", folder)
    if model_store.latest_version(spark, root) is None:
        _train_and_save(spark, folder)
    return model_store.load(spark, root)


def requested_samples(prompts: DataFrame, default: int = DEFAULT_SAMPLES) -> DataFrame:
    """(prompt_id, sample_no, head) for every requested sample; 0 samples gives none."""
    n = F.coalesce(F.col("samples"), F.lit(default))
    return (
        distinct_requests(prompts).where(n > 0)
        .select("prompt_id", "head", F.explode(F.sequence(F.lit(0), n - 1)).alias("sample_no"))
    )


def answer_requests(spark: SparkSession, requests: DataFrame, model: generation.Sampler,
                    answers_root: str) -> DataFrame:
    """Answer requests not answered under ``answers_root`` yet; returns the answers to ``requests``.

    Every call writes its new answers to a fresh folder under the root, so a
    rerun (or a run after a stop) only samples what is missing.
    """
    done = _read_answers(spark, answers_root)
    todo = requests
    if done is not None:
        todo = requests.join(done.select("prompt_id", "sample_no"), ["prompt_id", "sample_no"], "left_anti")
    todo = todo.persist(StorageLevel.MEMORY_AND_DISK)
    if not todo.isEmpty():
        import time
        import uuid
        path = f"{answers_root.rstrip('/')}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        model.generate(todo).write.mode("errorifexists").parquet(path)
    todo.unpersist()
    answers = _read_answers(spark, answers_root)
    if answers is None:
        return spark.createDataFrame([], generation.OUTPUT_SCHEMA)
    return answers.join(requests.select("prompt_id", "sample_no"), ["prompt_id", "sample_no"], "left_semi")


def _read_answers(spark: SparkSession, root: str) -> DataFrame | None:
    return shard_tables.read(spark, f"{root.rstrip('/')}/*", generation.OUTPUT_SCHEMA)


def acrostic_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every acrostic request answered with its requested number of verses.

    Uses the saved current model (training and saving one first if none
    exists) and keeps answers keyed by (prompt_id, sample_no) so that a rerun
    samples only unanswered requests.
    """
    saved = current_model(spark, folder)
    model = sampling_model(spark, saved.vocabulary, saved.counts, saved.order, saved.vocab_size)
    requests = requested_samples(read_table(spark, folder, "verse_prompts"))
    return answer_requests(spark, requests, model, job_dir(spark, "acrostic_requests/answers", folder))


def reviewed(verses: DataFrame, bodies: DataFrame) -> DataFrame:
    """``verses`` with the number of their clauses, whether all are of one length, and how many stand in ``bodies`` as they are.

    Clauses are compared through a join, so neither the verses nor the corpus has to fit in memory.
    A text without clauses has 0 of them and null for ``regular``.
    """
    known = bodies.select(F.explode(clauses(F.col("body"))).alias("clause")).distinct().withColumn("known", F.lit(True))
    parts = clauses(F.coalesce("text", F.lit("")))
    lengths = F.array_distinct(F.transform(parts, F.length))
    shape = verses.select("*", F.size(parts).alias("clauses"), F.when(F.size(parts) > 0, F.size(lengths) == 1).alias("regular"))
    found = shape.select("*", F.explode_outer(parts).alias("clause")).join(known, "clause", "left")
    return found.groupBy(*shape.columns).agg(F.count("known").cast("int").alias("copied"))


def acrostic_review(spark: SparkSession, folder: str) -> DataFrame:
    """Every verse written for the acrostic requests: is its form regular, and how many clauses are copied from the corpus?"""
    verses = acrostic_requests(spark, folder).select("prompt_id", "sample_no", "text")
    return reviewed(verses, clean_corpus(spark, folder))


def preview_head(bodies: DataFrame, chars: int = PREVIEW_HEAD_CHARS) -> str:
    """The first ``chars`` code points of the first non-empty body in corpus order."""
    first = bodies.where(F.length("body") > 0).orderBy(*KEY).select("body").limit(1).collect()
    if not first:
        raise ValueError("the clean corpus has no non-empty body to take a preview head from")
    return "".join(list(first[0]["body"])[:chars])


def train_select_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Fit order 1 to 4 models, save the best, and preview five verses from it."""
    fit, _, order, best_counts = _select_and_save(spark, folder)
    model = sampling_model(spark, fit.prep.vocab, best_counts, order, fit.vocab_size)
    head = preview_head(fit.prep.bodies)
    requests = spark.range(PREVIEW_SAMPLES).select(
        F.lit(0).cast("long").alias("prompt_id"), F.col("id").cast("int").alias("sample_no"), F.lit(head).alias("head"))
    verses = model.generate(requests)
    return verses.select("sample_no", F.lit(order).alias("n"), F.lit(head).alias("head"), "text", "truncated")

