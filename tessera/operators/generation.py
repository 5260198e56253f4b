"""Acrostic sampling from a top-k n-gram model.

Each verse is inherently sequential (every draw depends on the previous
ones), so the parallelism is across requests and samples: the request table
is spread over tasks and one ``mapInPandas`` pass writes every verse of a
task.  The top-k table is shipped to executors as a broadcast variable after
its row count is checked against a bound: it holds at most k rows per
context, and for the order-2 model the contexts are the vocabulary ids.
Larger tables are sampled by :func:`generate_by_joins`, one join per draw
step, with identical results (:class:`Sampler` chooses).

Draws are reproducible and independent of partitioning: draw ``step`` of
sample ``s`` of request ``r`` uses ``u = u('seed:r:s:step')`` (see
:mod:`tessera.functions.hashing`) against the integer weights count + 1 of
the context's top-k row, which are proportional to the renormalised
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import hashing
from tessera.functions.hashing import text_key, uniform, uniform_py
from tessera.functions.text import TERMINATORS, code_points
from tessera.operators.joins import broadcast_if_small
from tessera.operators.ngram import FIRST_SAMPLED_ID
from tessera.operators.vocabulary import CLS, SEP, UNK
from tessera.session import checkpoint_dir

MAX_DRAWS = 64
TOP_K = 100
SEED = 1
# Largest top-k table (rows) that is shipped to every executor.
MAX_MODEL_ROWS = 5_000_000

OUTPUT_SCHEMA = "prompt_id long, sample_no int, text string, truncated boolean, clauses int"


@dataclass
class SamplingModel:
    """Everything a task needs to sample verses, small enough to broadcast."""

    order: int
    tokens: list[str]
    ids: dict[str, int]
    table: dict[tuple, tuple[np.ndarray, np.ndarray]]
    default: tuple[np.ndarray, np.ndarray]
    terminators: frozenset[int] = field(default_factory=frozenset)

    def distribution(self, context: list[int]) -> tuple[np.ndarray, np.ndarray]:
        n = self.order - 1
        if n == 0:
            key: tuple = ()
        else:
            tail = context[-n:]
            key = tuple([CLS] * (n - len(tail)) + tail)
        return self.table.get(key, self.default)


def build_model(vocab: DataFrame, topk: DataFrame, order: int, k: int = TOP_K,
                terminators: list[str] = TERMINATORS, max_rows: int = MAX_MODEL_ROWS) -> SamplingModel:
    """Collect the vocabulary and the top-k table into a :class:`SamplingModel`.

    ``topk`` holds (context array<int>, token_id, rank, count).  Contexts
    absent from it were never seen; their distribution is uniform, so their
    top k are the lowest sampled ids.
    """
    topk = topk.select("context", "token_id", "rank", "count").persist()
    n_rows = topk.count()
    if n_rows > max_rows:
        raise ValueError(f"top-k table has {n_rows} rows, over the broadcast bound of {max_rows}")
    vrows = vocab.select("token", "token_id").collect()
    size = max(r["token_id"] for r in vrows) + 1
    tokens = [""] * size
    for r in vrows:
        tokens[r["token_id"]] = r["token"]
    ids = {r["token"]: r["token_id"] for r in vrows}
    rows = topk.toPandas()
    table = {}
    if len(rows):
        width = max(order - 1, 0)
        ctx = np.array(rows["context"].tolist(), dtype=np.int64).reshape(len(rows), width)
        rank = rows["rank"].to_numpy(dtype=np.int64)
        idx = np.lexsort([rank] + [ctx[:, j] for j in reversed(range(width))])
        ctx = ctx[idx]
        token_ids = rows["token_id"].to_numpy(dtype=np.int64)[idx]
        weights = rows["count"].to_numpy(dtype=np.int64)[idx] + 1
        change = np.flatnonzero(np.any(ctx[1:] != ctx[:-1], axis=1)) + 1 if width else np.array([], dtype=np.int64)
        bounds = [0, *change.tolist(), len(rows)]
        for a, b in zip(bounds[:-1], bounds[1:]):
            table[tuple(ctx[a].tolist())] = (token_ids[a:b], np.cumsum(weights[a:b]))
    last = min(size - 1, FIRST_SAMPLED_ID + k - 1)
    default_ids = np.arange(FIRST_SAMPLED_ID, last + 1, dtype=np.int64)
    default = (default_ids, np.arange(1, len(default_ids) + 1, dtype=np.int64))
    terms = frozenset(ids[t] for t in terminators if t in ids)
    if not terms:
        raise ValueError("no clause terminator is in the vocabulary: a clause could never end")
    return SamplingModel(order, tokens, ids, table, default, terms)


def sample_verse(model: SamplingModel, head: str, prompt_id: int, sample_no: int, seed: int = SEED,
                 max_draws: int = MAX_DRAWS) -> tuple[str, bool]:
    """One acrostic verse for ``head``: (text, truncated)."""
    context = [CLS]
    out: list[str] = []
    truncated = False
    step = 0
    for ch in head:
        out.append(ch)
        context.append(model.ids.get(ch, UNK))
        for draws in range(1, max_draws + 1):
            cand, cum = model.distribution(context)
            u = uniform_py(f"{seed}:{prompt_id}:{sample_no}:{step}")
            step += 1
            t = int(cand[int(np.searchsorted(cum, u * cum[-1], side="right"))])
            context.append(t)
            if t != SEP:
                out.append(model.tokens[t])
            if t in model.terminators:
                break
            if draws == max_draws:
                truncated = True
    return "".join(out), truncated


def _ship_by_value() -> None:
    """Pickle the sampler and its helpers by value for the Python workers.

    The sampling code then runs on executors whether or not this package is
    installed there; everything else runs in the JVM.
    """
    for module in (sys.modules[__name__], hashing):
        cloudpickle.register_pickle_by_value(module)


def generate(requests: DataFrame, model: SamplingModel, seed: int = SEED, max_draws: int = MAX_DRAWS) -> DataFrame:
    """Verses for (prompt_id, sample_no, head) rows: (prompt_id, sample_no, text, truncated, clauses)."""
    _ship_by_value()
    spark = requests.sparkSession
    # Broadcast values are pickled by reference to their classes, so only
    # built-in containers and arrays are shipped; the task rebuilds the model.
    shared = spark.sparkContext.broadcast(dict(vars(model)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = SamplingModel(**shared.value)
        for b in batches:
            texts, cut, clauses = [], [], []
            for pid, sno, head in zip(b["prompt_id"], b["sample_no"], b["head"]):
                text, trunc = sample_verse(m, head, int(pid), int(sno), seed, max_draws)
                texts.append(text)
                cut.append(trunc)
                clauses.append(len(head))
            yield pd.DataFrame({"prompt_id": b["prompt_id"].astype("int64"), "sample_no": b["sample_no"].astype("int32"),
                                "text": texts, "truncated": cut, "clauses": pd.Series(clauses, dtype="int32")})

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = requests.select("prompt_id", F.col("sample_no").cast("int"), "head").repartition(parts, "prompt_id", "sample_no")
    return spread.mapInPandas(run, OUTPUT_SCHEMA)


def _context_rows(vocab: DataFrame, topk: DataFrame) -> DataFrame:
    """One row per context: its top-k ids, cumulative weights and tokens, in rank order."""
    w = Window.partitionBy("context").orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = topk.join(broadcast_if_small(vocab.select("token_id", "token")), "token_id").select(
        "context", "rank", "token_id", "token", F.sum(F.col("count") + 1).over(w).alias("cum"))
    grouped = ranked.groupBy("context").agg(F.sort_array(F.collect_list(F.struct("rank", "token_id", "cum", "token"))).alias("s"))
    return grouped.select("context", F.transform("s", lambda x: x["token_id"]).alias("ids"),
                          F.transform("s", lambda x: x["cum"]).alias("cum"),
                          F.transform("s", lambda x: x["token"]).alias("tokens"))


def _shift(ctx: Column, new_id: Column, width: int) -> Column:
    """The last ``width`` ids of ``ctx`` followed by ``new_id``."""
    if width == 0:
        return F.array().cast("array<int>")
    return F.slice(F.concat(ctx, F.array(new_id.cast("int"))), 2, width)


def generate_by_joins(requests: DataFrame, vocab: DataFrame, topk: DataFrame, order: int, k: int = TOP_K,
                      seed: int = SEED, max_draws: int = MAX_DRAWS, terminators: list[str] = TERMINATORS) -> DataFrame:
    """Verses like :func:`generate`, for top-k tables too large to broadcast.

    All unfinished samples advance one draw per round: the state table (one
    row per sample) joins the per-context top-k table on the context, picks
    the id whose cumulative weight first exceeds ``u * total`` (the same
    draw as the broadcast path) and moves on; finished samples leave the
    round.  The state is checkpointed to the shared checkpoint folder every
    round, so the plan stays one join deep and a lost executor costs at
    most one round.
    """
    spark = requests.sparkSession
    checkpoint_dir(spark)
    width = max(order - 1, 0)
    vrows = {r["token"]: r["token_id"] for r in vocab.select("token", "token_id").collect()}
    terms = [vrows[t] for t in terminators if t in vrows]
    if not terms:
        raise ValueError("no clause terminator is in the vocabulary: a clause could never end")
    table = _context_rows(vocab, topk).persist()
    size = max(vrows.values()) + 1
    last = min(size - 1, FIRST_SAMPLED_ID + k - 1)
    id_to_token = {v: t for t, v in vrows.items()}
    default_ids = list(range(FIRST_SAMPLED_ID, last + 1))
    d_ids = F.array(*[F.lit(i) for i in default_ids])
    d_cum = F.array(*[F.lit(j + 1).cast("long") for j in range(len(default_ids))])
    d_tok = F.array(*[F.lit(id_to_token.get(i, "")) for i in default_ids])

    lookup = broadcast_if_small(vocab.select(F.col("token").alias("ch"), "token_id"))
    chars = requests.select("prompt_id", "sample_no", F.posexplode_outer(code_points(F.col("head"))).alias("i", "ch"))
    heads = chars.join(lookup, "ch", "left").groupBy("prompt_id", "sample_no").agg(
        F.sort_array(F.collect_list(F.when(F.col("i").isNotNull(),
                                           F.struct("i", "ch", F.coalesce("token_id", F.lit(UNK)).alias("id"))))).alias("h"))
    start_ctx = F.array(*[F.lit(CLS)] * width).cast("array<int>") if width else F.array().cast("array<int>")
    state = heads.select(
        "prompt_id", F.col("sample_no").cast("int"),
        F.transform("h", lambda x: x["ch"]).alias("head_chars"),
        F.transform("h", lambda x: x["id"]).cast("array<int>").alias("head_ids"),
        F.lit(0).alias("clause"), F.lit(0).alias("draws"), F.lit(0).cast("long").alias("step"),
        F.when(F.size("h") > 0, _shift(start_ctx, F.col("h")[0]["id"], width)).otherwise(start_ctx).alias("ctx"),
        F.when(F.size("h") > 0, F.array(F.col("h")[0]["ch"])).otherwise(F.array().cast("array<string>")).alias("out"),
        F.lit(False).alias("truncated"), (F.size("h") == 0).alias("done"),
    ).checkpoint(eager=True)
    finished = []
    while True:
        active = state.where(~F.col("done"))
        finished.append(state.where(F.col("done")))
        if active.isEmpty():
            break
        j = active.join(table, active["ctx"] == table["context"], "left").drop("context")
        ids = F.coalesce("ids", d_ids)
        cum = F.coalesce("cum", d_cum)
        toks = F.coalesce("tokens", d_tok)
        u = uniform(text_key(F.lit(seed), F.col("prompt_id"), F.col("sample_no"), F.col("step")))
        target = u * F.element_at(cum, -1).cast("double")
        idx = F.size(F.filter(cum, lambda c: c.cast("double") <= target)) + 1
        drawn = j.select("*", F.element_at(ids, idx).alias("t"), F.element_at(toks, idx).alias("tok"))
        t = F.col("t")
        ended_by_term = t.isin(*terms)
        draws = F.col("draws") + 1
        ended = ended_by_term | (draws >= max_draws)
        nxt = F.col("clause") + 1
        more = nxt < F.size("head_chars")
        out = F.when(t != SEP, F.concat("out", F.array("tok"))).otherwise(F.col("out"))
        ctx = _shift(F.col("ctx"), t, width)
        state = drawn.select(
            "prompt_id", "sample_no", "head_chars", "head_ids",
            F.when(ended, nxt).otherwise(F.col("clause")).alias("clause"),
            F.when(ended, 0).otherwise(draws).alias("draws"),
            (F.col("step") + 1).alias("step"),
            F.when(ended & more, _shift(ctx, F.element_at("head_ids", nxt + 1), width)).otherwise(ctx).alias("ctx"),
            F.when(ended & more, F.concat(out, F.array(F.element_at("head_chars", nxt + 1)))).otherwise(out).alias("out"),
            (F.col("truncated") | (~ended_by_term & (draws >= max_draws))).alias("truncated"),
            (ended & ~more).alias("done"),
        ).checkpoint(eager=True)
    table.unpersist()
    result = finished[0]
    for part in finished[1:]:
        result = result.unionByName(part)
    return result.select("prompt_id", "sample_no", F.array_join("out", "").alias("text"), "truncated",
                         F.size("head_chars").cast("int").alias("clauses"))


class Sampler:
    """Samples verses from a top-k table, broadcasting it when it is small enough.

    Up to ``max_rows`` rows the table is collected into a
    :class:`SamplingModel` and verses are written in one ``mapInPandas``
    pass; beyond that :func:`generate_by_joins` advances all samples with one
    join per draw.  Both give the same verses.
    """

    def __init__(self, vocab: DataFrame, topk: DataFrame, order: int, k: int = TOP_K,
                 max_rows: int = MAX_MODEL_ROWS):
        self.vocab, self.order, self.k = vocab, order, k
        self.topk = topk.select("context", "token_id", "rank", "count").persist()
        self.model = build_model(vocab, self.topk, order, k) if self.topk.count() <= max_rows else None

    def generate(self, requests: DataFrame, seed: int = SEED, max_draws: int = MAX_DRAWS) -> DataFrame:
        if self.model is not None:
            return generate(requests, self.model, seed, max_draws)
        return generate_by_joins(requests, self.vocab, self.topk, self.order, self.k, seed, max_draws)
