"""A mixture of sources at target sizes, drawn block by block.

Each source is cut into blocks of documents by a hash of their ids.  A target
above a source's size takes whole passes over it first; the rest is made up of
blocks drawn in a random order without repeats.  A splitting tree then deals
the exact number of blocks of every source to the output shards: each node
halves its shards and draws, from the multivariate hypergeometric distribution,
how many blocks of each source go left.  So every shard has its share of blocks,
mixed as if all blocks had been shuffled, while only block counts are known in
one place: at most ``blocks`` rows for each source.  Rows are shuffled within
their shard by a hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = 1024
SHARDS = 16
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_PASSES = 2.0


def word_count(text: Column | str) -> Column:
    """Number of runs of characters other than white space; null has none."""
    spaced = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", "     ")
    return F.size(F.array_remove(F.split(spaced, " "), "")).cast("long")


def capped_targets(sizes: list[float], weights: list[float], total: float, most: float = MOST_PASSES) -> list[float]:
    """``total`` shared by weight, none above ``most`` times its size; the excess is shared again."""
    targets, open_ones, left = [0.0] * len(sizes), set(range(len(sizes))), total
    while open_ones:
        unit = left / sum(weights[i] for i in open_ones)
        full = {i for i in open_ones if weights[i] * unit >= most * sizes[i]}
        for i in full or open_ones:
            targets[i] = most * sizes[i] if full else weights[i] * unit
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ones -= full
    return targets


def _seeded(*parts: object) -> np.random.Generator:
    return np.random.default_rng(int(hashlib.sha256(repr(parts).encode()).hexdigest()[:16], 16))


def drawn_blocks(sizes: dict[int, int], target: float, rng: np.random.Generator) -> list[int]:
    """Blocks, repeats included, whose sizes add up to nearly ``target``."""
    whole = sum(sizes.values())
    passes = int(target // whole) if whole else 0
    order = [int(b) for b in rng.permutation(sorted(sizes))]
    drawn, left = order * passes, target - passes * whole
    for block in order if passes < MOST_PASSES else []:
        if 0 < sizes[block] <= 2 * left:  # nearer to the target with it than without
            drawn.append(block)
            left -= sizes[block]
    return drawn


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows), drawn down a binary tree."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    share = int(quotas.sum()) * left // shards
    taken = rng.multivariate_hypergeometric(quotas, share, method="marginals")
    return np.vstack([split_quotas(taken, left, rng), split_quotas(quotas - taken, shards - left, rng)])


def mixture(docs: DataFrame, size: Column, weight_of: Callable[[int], float] = lambda i: WEIGHTS[i % len(WEIGHTS)], share: float = SHARE,
            id_col: str = "doc_id", source_col: str = "source", blocks: int = BLOCKS, shards: int = SHARDS, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """(mix, targets).

    ``mix`` has the columns of ``docs`` for every document drawn, once for each
    time, with ``mix_shard`` and ``mix_order``, its place in the shard; columns of
    ``docs`` with these names are replaced.  ``targets`` has (source, source_size,
    target) in units of ``size``, a column of whole numbers.  Sources are ordered by code point, null
    last, and weigh ``weight_of(position)``.  Documents of size 0 come with their block.
    Repeated rows are drawn together, as are all rows without an id.  There may be as many sources as a
    mixing table has, thousands at most.  An empty table gives empty results.
    """
    spark = docs.sparkSession
    name = F.col(source_col).cast("string")
    block = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(blocks)).cast("int")
    sized: dict[str | None, dict[int, int]] = {}
    for source, b, n in docs.groupBy(name.alias("source"), block.alias("block")).agg(F.sum(size).alias("size")).collect():
        sized.setdefault(source, {})[b] = n
    sources = sorted(sized, key=lambda s: (s is None, s or ""))
    sizes = [sum(sized[s].values()) for s in sources]
    targets = capped_targets(sizes, [weight_of(i) for i in range(len(sources))], share * sum(sizes))
    drawn = [drawn_blocks(sized[s], t, _seeded(seed, "blocks", s)) for s, t in zip(sources, targets, strict=True)]
    quotas = split_quotas(np.array([len(d) for d in drawn], np.int64), shards, _seeded(seed, "shards")) if sources else np.zeros((shards, 0), int)
    plan = [(source, b, shard, at) for source, taken, quota in zip(sources, drawn, quotas.T, strict=True)
            for at, (b, shard) in enumerate(zip(taken, np.repeat(np.arange(shards), quota).tolist(), strict=True))]
    dealt = (spark.createDataFrame(plan, "of string, block int, mix_shard int, at int")
             .groupBy("of", "block").agg(F.collect_list(F.struct("mix_shard", "at")).alias("draws")))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("mix_shard", "mix_order")]
    rows = docs.select(F.struct(*kept).alias("row"), name.alias("own_source"), block.alias("own_block"), F.col(id_col).alias("own_id"))
    mix = (rows.join(F.broadcast(dealt), F.col("own_source").eqNullSafe(F.col("of")) & (F.col("own_block") == F.col("block")))
           .select("row", "own_id", F.inline("draws"))
           .select("row.*", "mix_shard", F.xxhash64(F.lit(seed), "own_id", "at").alias("mix_order")))
    return mix, spark.createDataFrame(list(zip(sources, sizes, targets, strict=True)), "source string, source_size long, target double")
